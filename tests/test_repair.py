"""Tests for removing duplicate rows inserted by restarts."""

from collections import Counter

import pytest

from tests.builders import (
    make_anomaly,
    timestamp_at,
    make_df,
    collect_dicts,
    make_subscriber_stat,
    stats,
    values,
)
from wiretone import schemas
from wiretone.jobs import repair
from wiretone.sources.datasets import load_traffic, traffic_tables

DAY = 86_400


@pytest.fixture
def history(spark):
    later_duplicate = make_subscriber_stat(60) | {"record_timestamp": timestamp_at(DAY)}
    null_subscriber = make_subscriber_stat(60, 7, subscriber=None)
    global_stat = {
        "record_timestamp": timestamp_at(30),
        "second_party": "far.example",
        "packets": 1,
        "bytes": 9,
        "last_seen": timestamp_at(1),
    }
    duplicate_anomaly = make_anomaly(60, record_timestamp=timestamp_at(90))
    return {
        "subscriber_stats": stats(
            spark,
            [
                *[later_duplicate] * 2,
                *[make_subscriber_stat(60)] * 6,
                make_subscriber_stat(60, 100, "Ada"),
                *[null_subscriber] * 2,
            ],
        ),
        "global_stats": make_df(
            spark,
            schemas.GLOBAL_STATS,
            [
                global_stat,
                global_stat,
                global_stat | {"record_timestamp": timestamp_at(60)},
            ],
        ),
        "traffic_anomalies": make_df(
            spark,
            schemas.TRAFFIC_ANOMALIES,
            [duplicate_anomaly, make_anomaly(60), make_anomaly(120)],
        ),
    }


def make_target_tables(spark, folder):
    return traffic_tables(spark, folder), traffic_tables(spark, folder / "removed")


def assert_every_row_is_in_one_target(history, targets):
    for source_df, repaired, removed in zip(history.values(), *targets):
        assert Counter(
            repaired.read().union(removed.read()).select(source_df.columns).collect()
        ) == Counter(source_df.collect())


def test_repair_keeps_earliest_row_per_key_and_is_idempotent(
    spark, history, tmp_path, monkeypatch, as_if_huge
):
    monkeypatch.setattr(repair, "COPIES_AT_ONCE", 2)
    targets = make_target_tables(spark, tmp_path / "once")
    second_targets = make_target_tables(spark, tmp_path / "twice")
    repair.repair_history(history, *targets)
    assert [
        tuple(row.values())
        for row in collect_dicts(
            repair.repair_report(*targets), "target", "record_hour"
        )
    ] == [
        ("global_stats", timestamp_at(0), 2, 1, 18, 9),
        ("subscriber_stats", timestamp_at(0), 3, 6, 207, 507),
        ("subscriber_stats", timestamp_at(DAY), 0, 2, 0, 200),
        ("traffic_anomalies", timestamp_at(0), 2, 1, 1_000, 500),
    ]
    assert values(targets[1].traffic_anomalies.read(), "record_timestamp") == [
        (timestamp_at(90),)
    ]
    assert_every_row_is_in_one_target(history, targets)

    repair.repair_history(load_traffic(spark, tmp_path / "once"), *second_targets)
    assert repair.repair_report(*second_targets).groupBy().sum(
        "kept_rows", "removed_rows"
    ).first() == (7, 0)


def test_rerun_after_failure_does_not_lose_or_duplicate_rows(
    spark, history, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError("power cut")

    repaired, removed = make_target_tables(spark, tmp_path)
    monkeypatch.setattr(removed.subscriber_stats, "replace", fail_write)
    with pytest.raises(OSError, match="power cut"):
        repair.repair_history(history, repaired, removed)
    targets = make_target_tables(spark, tmp_path)
    repair.repair_history(history, *targets)
    assert_every_row_is_in_one_target(history, targets)
    with pytest.raises(ValueError, match="cannot also be a target"):
        repair.repair_history(load_traffic(spark, tmp_path), *targets)
