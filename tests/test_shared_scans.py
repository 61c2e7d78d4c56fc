"""Tests for sharing scans across queries that match recurring templates. All SQL statements here are synthetic."""

import itertools
import random
import re

import pytest

from tests.builders import (
    make_anomaly,
    timestamp_at,
    make_df,
    get_physical_plan,
    collect_dicts,
    make_subscriber_stat,
    stats,
    values,
)
from wiretone import schemas
from wiretone.jobs import shared_scans, statements
from wiretone.jobs.adhoc import run_select
from wiretone.sources.datasets import load_traffic, traffic_tables

NAMES = ("ada", "Ada ", "O''Neil", "xn--b", "x'' and subscriber = ''ada")
QUERY_TEMPLATES = (
    "SELECT second_party, SUM(bytes) AS moved FROM subscriber_stats {} GROUP BY second_party ORDER BY moved DESC",
    "select count(distinct second_party) as Hosts,max(last_seen) as seen, COUNT(*) AS n\nfrom subscriber_stats {}",
    "SELECT second_party, subscriber, min(bytes) AS bytes FROM subscriber_stats {} GROUP BY subscriber, second_party "
    "ORDER BY bytes",
    "SELECT * FROM subscriber_stats {} ORDER BY bytes DESC",
    "SELECT severity , current_value FROM traffic_anomalies {} ORDER BY anomaly_score ASC",
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(0)
    folder = tmp_path_factory.mktemp("tables")
    subscribers = [name.replace("''", "'") for name in NAMES]
    events = [
        (900 * rng.randint(-110, 3), size, rng.choice(subscribers))
        for size in rng.sample(range(10**9), 400)
    ]
    alerts = [
        make_anomaly(time, subscriber=name, anomaly_score=size, current_value=size)
        for time, size, name in events
    ]
    stored_tables = traffic_tables(spark, folder)
    stored_tables.subscriber_stats.append(
        stats(
            spark,
            [make_subscriber_stat(*event, f"host{event[1] % 7}") for event in events],
        )
    )
    stored_tables.traffic_anomalies.append(
        make_df(spark, schemas.TRAFFIC_ANOMALIES, alerts)
    )
    stored_tables.global_stats.create()
    return load_traffic(spark, folder)


def make_statements_df(spark, sql_texts):
    return spark.createDataFrame(
        [(sql, False) for sql in set(sql_texts)], "sql_text string, is_reviewed boolean"
    )


def generate_statements(count: int, seed: int) -> list[str]:
    rng, sql_texts = random.Random(seed), []
    for template in itertools.islice(itertools.cycle(QUERY_TEMPLATES), count):
        interval = rng.choice(
            [f"{rng.randrange(30)} HOUR", f"{15 * rng.randrange(99)} minutes", "1 DAY"]
        )
        name = rng.choice([*NAMES, f"nobody {rng.random()}"])
        conditions = (
            f"subscriber = '{name}'",
            f"record_timestamp > now() - INTERVAL {interval}",
        )
        where = " AND ".join(rng.sample(conditions, rng.choice([0, 1, 2, 2, 2])))
        suffix = rng.choice(["", ";", " LIMIT 0", " limit 3", " LIMIT 9"])
        sql_texts.append(template.format(where and f"WHERE {where}") + suffix)
    return sql_texts


@pytest.mark.parametrize("is_huge", [False, True])
def test_shared_scan_results_match_standalone_execution(
    spark, tables, request, is_huge
):
    sql_texts = set(generate_statements(30, seed=is_huge))
    expected = {}
    for sql in sql_texts:
        standalone_df = run_select(
            spark, sql.replace("now()", f"TIMESTAMP '{timestamp_at(0)}'"), tables
        )
        json_df = standalone_df.limit(99).selectExpr(
            "to_json(struct(*), map('ignoreNullFields', 'false'))"
        )
        rows = [row for (row,) in json_df.collect()]
        expected[sql] = (
            (rows, False) if "limit" in sql.lower() else (rows[:5], len(rows) > 5)
        )
    if is_huge:
        request.getfixturevalue("as_if_huge")
    results = collect_dicts(
        shared_scans.answer_recurring_queries(
            make_statements_df(spark, sql_texts),
            tables,
            timestamp_at(0),
            row_cap=5,
            max_rows=9,
        )
    )
    assert {
        row["sql_text"]: (row["answer"], row["is_cut"]) for row in results
    } == expected


def test_scan_count_does_not_grow_with_query_count(spark, tables, monkeypatch):
    plans, materialize = [], shared_scans.materialize
    monkeypatch.setattr(
        shared_scans,
        "materialize",
        lambda *args: plans.append(get_physical_plan(args[0])) or materialize(*args),
    )
    monkeypatch.setattr(
        statements, "run_select", lambda *_: pytest.fail("A statement ran on its own")
    )
    for count in (10, 1_000):
        results = statements.run_statements(
            make_statements_df(spark, generate_statements(count, seed=2)),
            tables,
            timestamp_at(0),
            row_cap=100,
        )
        assert set(values(results, "outcome")) == {("answered",)}
    scans_per_plan = [
        re.findall(r"\) Scan parquet *\nOutput.*record_timestamp", plan)
        for plan in plans
    ]
    assert list(map(len, scans_per_plan)) == [3, 3]


def test_shared_scans_skip_unsupported_statements(spark, tables):
    two_time_filters = " AND ".join(
        f"{column} > now() - INTERVAL 1 HOUR"
        for column in ("record_timestamp", "last_seen")
    )
    sql_texts = [
        "SELECT severity FROM subscriber_stats",
        "SELECT subscriber, sum(bytes) AS moved FROM subscriber_stats",
        "SELECT subscriber FROM subscriber_stats GROUP BY subscriber",
        "SELECT sum(DISTINCT bytes) AS moved FROM subscriber_stats",
        "SELECT max(*) AS most FROM subscriber_stats",
        "SELECT Bytes FROM subscriber_stats",
        "SELECT bytes FROM subscriber_stats WHERE bytes = '05'",
        "SELECT bytes FROM subscriber_stats WHERE subscriber = 'a\\'' OR true",
        "SELECT bytes FROM subscriber_stats ORDER BY 1",
        "SELECT bytes FROM subscriber_stats LIMIT 10",
        f"SELECT bytes FROM subscriber_stats WHERE {two_time_filters}",
    ]
    assert (
        shared_scans.answer_recurring_queries(
            make_statements_df(spark, sql_texts),
            tables,
            timestamp_at(0),
            row_cap=5,
            max_rows=9,
        ).collect()
        == []
    )


def test_sum_overflow_fails_only_affected_statement(spark):
    tables = {
        "subscriber_stats": stats(
            spark,
            [
                make_subscriber_stat(0, 2**62),
                make_subscriber_stat(0, 2**62),
                make_subscriber_stat(0, 7, "bo"),
            ],
        )
    }
    sql_texts = [
        f"SELECT sum(bytes) AS n FROM subscriber_stats WHERE subscriber = '{name}'"
        for name in ("ada", "bo")
    ]
    results = statements.run_statements(
        make_statements_df(spark, sql_texts), tables, timestamp_at(0), row_cap=100
    )
    assert values(results, "outcome", "answer") == [
        ("answered", ['{"n":7}']),
        ("failed", None),
    ]
