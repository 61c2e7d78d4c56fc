"""Tests for reports and ad-hoc SQL."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import ParseException
from pyspark.sql.functions import desc, lit

from tests.builders import (
    make_anomaly,
    timestamp_at,
    make_df,
    get_physical_plan,
    make_subscriber_stat,
    stats,
    values,
)
from wiretone import schemas
from wiretone.functions.text import format_bytes
from wiretone.jobs.adhoc import query_tables
from wiretone.operators import reports
from wiretone.sources.datasets import load_table, open_stored_table


def test_lookback_includes_end_and_optionally_start(spark):
    df = stats(
        spark,
        [
            make_subscriber_stat(seconds, size)
            for size, seconds in enumerate((-1, 0, 3_600, 3_601))
        ],
    )
    assert values(reports.filter_lookback(df, 1, timestamp_at(3_600)), "bytes") == [
        (1,),
        (2,),
    ]
    assert values(
        reports.filter_lookback(
            df, 1, timestamp_at(3_600).replace(tzinfo=None), include_start=False
        ),
        "bytes",
    ) == [(2,)]


def test_lookback_defaults_to_now(spark):
    recent = make_subscriber_stat(0, 7) | {
        "record_timestamp": datetime.now(UTC) - timedelta(minutes=5)
    }
    assert values(
        reports.total_usage(stats(spark, [make_subscriber_stat(0), recent])),
        "total_bytes",
    ) == [(7,)]
    assert values(reports.total_usage(stats(spark, [])), "total_bytes") == [(0,)]


def test_reports_prune_partitions_and_columns(spark, tmp_path):
    open_stored_table(spark, tmp_path, "subscriber_stats").append(
        stats(spark, [make_subscriber_stat(86_400 * day) for day in range(5)])
    )
    report = reports.top_subscribers(
        load_table(spark, tmp_path, "subscriber_stats"), as_of=timestamp_at(2 * 86_400)
    )
    plan = get_physical_plan(report)
    assert (
        "PartitionFilters" in plan
        and ">= 2025-03-11" in plan
        and "<= 2025-03-12" in plan
    )
    assert (
        "GreaterThan(record_timestamp" in plan
        and "TakeOrderedAndProject" in plan
        and "last_seen" not in plan
    )
    assert values(report, "subscriber", "total_bytes") == [("ada", 100)]


def test_filter_values_are_treated_as_literals(spark):
    df = stats(
        spark,
        [
            make_subscriber_stat(0, subscriber=name)
            for name in ("o'x", "O'X", "o'x ", "' OR '1'='1")
        ],
    )
    assert reports.filter_equal(df, subscriber="o'x").count() == 1
    assert reports.filter_equal(df, subscriber="' OR '1'='1").count() == 1
    assert reports.filter_equal(df, subscriber="").count() == 4


def test_ties_are_broken_by_name_in_code_point_order(spark):
    df = stats(
        spark,
        [
            make_subscriber_stat(0, subscriber=name)
            for name in ("🛰", "Ａ", "a", "B", "")
        ],
    )
    summary_df = reports.subscriber_summary(df, as_of=timestamp_at(0), limit=4)
    assert values(summary_df, "rank", "subscriber") == [
        (1, ""),
        (2, "B"),
        (3, "a"),
        (4, "Ａ"),
    ]


def test_dashboard_sorts_unknown_severities_last(spark):
    rows = [
        make_anomaly(0, severity=severity)
        for severity in ("high", "LOW", "", "CRITICAL", "LOW")
    ]
    dashboard_df = reports.dashboard(
        stats(spark, []),
        make_df(spark, schemas.TRAFFIC_ANOMALIES, rows),
        as_of=timestamp_at(0),
    )
    expected = [(1, "CRITICAL", 1), (2, "LOW", 2), (3, "", 1), (4, "high", 1)]
    assert values(dashboard_df, "rank", "label", "row_count") == expected


def test_only_non_overlapping_windows_are_summed(spark):
    rows = [
        {"record_timestamp": timestamp_at(seconds), "second_party": "x", "packets": 1}
        for seconds in (599, 600, 629, 630)
    ]
    assert values(
        reports.destinations_by_packets(make_df(spark, schemas.GLOBAL_STATS, rows)),
        "total_packets",
    ) == [(2,)]


def test_format_bytes_returns_human_readable_sizes(spark):
    sizes = {
        0: "0 B",
        7: "7.00 B",
        1_023: "1023.00 B",
        1_152: "1.13 KB",
        2**20 - 1: "1024.00 KB",
        2**30: "1.00 GB",
    }
    sizes |= {2**50: "1024.00 TB", None: None}
    row = (
        spark.range(1)
        .select([format_bytes(lit(size).cast("long")) for size in sizes])
        .first()
    )
    assert list(row) == list(sizes.values())


def test_adhoc_sql_caps_rows_preserves_order_and_leaves_no_views(spark, data_dir):
    statement = "WITH s AS (SELECT bytes, '{x}' AS mark FROM subscriber_stats) SELECT * FROM s ORDER BY bytes DESC;"
    top_rows = (
        load_table(spark, data_dir, "subscriber_stats").orderBy(desc("bytes")).take(3)
    )
    assert query_tables(spark, statement, data_dir, row_cap=3).collect() == [
        (row.bytes, "{x}") for row in top_rows
    ]
    assert not spark.catalog.tableExists("subscriber_stats")


def test_adhoc_sql_rejects_write_statements(spark, data_dir):
    with pytest.raises(ParseException):
        query_tables(
            spark, "INSERT INTO global_stats SELECT * FROM global_stats", data_dir
        )
