"""Tests for traffic attribution, window aggregations, sessionization and running totals."""

import pytest

from tests.builders import (
    timestamp_at,
    make_df,
    make_packet,
    packets,
    get_physical_plan,
    collect_dicts,
    registry,
    values,
)
from tests.comparison import assert_same_rows, run_duckdb
from wiretone import schemas
from wiretone.operators import attribution, rollups, totals
from wiretone.queries import traffic

ENDPOINT_CASES = [
    {"dest_ip": "10.0.0.2"},
    {},
    {"source_ip": "203.0.113.9", "source_hostname": None, "dest_ip": "10.0.0.2"},
    {"dest_ip": None, "dest_hostname": None},
    {"dest_hostname": ""},
    {"source_ip": "10.0.0.3", "dest_ip": "10.0.0.1"},
    {"dest_ip": "10.0.0.3"},
    {"source_ip": None},
]


def test_attribution_covers_all_endpoint_combinations(spark):
    attributed_df = attribution.attribute_traffic(
        packets(spark, [make_packet(0, **endpoints) for endpoints in ENDPOINT_CASES]),
        registry(spark),
    )
    assert values(
        attributed_df,
        "seq",
        "traffic_type",
        "subscriber",
        "subscriber_machine",
        "second_party",
    ) == [
        (0, "internal", "ada", "laptop", "bo"),
        (1, "out", "ada", "laptop", "far.example"),
        (2, "in", "bo", "phone", "203.0.113.9"),
        (3, "out", "ada", "laptop", "unknown"),
        (4, "out", "ada", "laptop", ""),
        (5, "internal", "unknown", None, "ada"),
        (6, "internal", "ada", "laptop", "unknown"),
        (7, "unknown", "unknown", "unknown", "unknown"),
    ]


def test_first_match_prefers_source_endpoint(spark):
    packets_df = packets(
        spark, [make_packet(0, **endpoints) for endpoints in ENDPOINT_CASES]
    )
    attributed_df = attribution.attribute_first_match(packets_df, registry(spark))
    actual = values(
        attributed_df, "seq", "traffic_type", "subscriber", "subscriber_mac"
    )
    assert [actual[seq][1:] for seq in (0, 2, 5, 7)] == [
        ("out", "ada", "02:00:00:00:00:01"),
        ("in", "bo", "02:00:00:00:00:02"),
        ("out", "unknown", ""),
        ("unknown", "unknown", ""),
    ]


def test_empty_registry_attributes_traffic_as_unknown(spark):
    attributed_df = attribution.attribute_traffic(
        packets(spark, [make_packet(0)]), make_df(spark, schemas.SUBSCRIBERS, [])
    )
    assert values(attributed_df, *attributed_df.columns[-5:]) == [("unknown",) * 5]


def test_small_registry_uses_broadcast_join_and_column_pruning(spark, data_dir):
    plan = get_physical_plan(traffic.subscriber_windows(spark, data_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.count("hashpartitioning") == 1
    assert "source_port" not in plan and "Python" not in plan and "Arrow" not in plan


@pytest.mark.usefixtures("as_if_huge")
def test_large_registry_uses_salted_join_and_matches_reference_sql(spark, data_dir):
    attributed_df = traffic.attribute_traffic(spark, data_dir)
    assert "Broadcast" not in get_physical_plan(
        attributed_df
    ) and "_salt" in get_physical_plan(attributed_df)
    assert_same_rows(
        attributed_df, run_duckdb(traffic.ATTRIBUTED_TRAFFIC_SQL, data_dir)
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (traffic.subscriber_windows, traffic.SUBSCRIBER_WINDOWS_SQL),
        (traffic.destination_windows, traffic.DESTINATION_WINDOWS_SQL),
        (traffic.known_subscriber_usage, traffic.DAILY_USAGE_SQL),
        (traffic.connection_sessions, traffic.SESSIONS_SQL),
    ],
    ids=["minutes", "sliding", "days", "sessions"],
)
def test_rollups_preaggregate_by_flow_before_joining_large_registry(
    spark, data_dir, query, sql
):
    rollup_df = query(spark, data_dir)
    first_shuffle = next(
        line
        for line in get_physical_plan(rollup_df).splitlines()
        if "hashpartitioning" in line
    )
    assert "dest_hostname" in first_shuffle and "_salt" not in first_shuffle
    assert_same_rows(rollup_df, run_duckdb(sql, data_dir))


def user_traffic(spark, rows):
    return attribution.user_traffic(packets(spark, rows), registry(spark))


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    rows = [
        make_packet(0),
        make_packet(59.999999, frame_len=None),
        make_packet(60),
        make_packet(0, event_time=None),
    ]
    windows_df = rollups.subscriber_windows(user_traffic(spark, rows))
    assert values(
        windows_df, "window_start", "window_end", "packets", "bytes", "last_seen"
    ) == [
        (timestamp_at(0), timestamp_at(60), 2, 100, timestamp_at(59.999999)),
        (timestamp_at(60), timestamp_at(120), 1, 100, timestamp_at(60)),
    ]


def test_each_packet_counts_in_twenty_sliding_windows(spark):
    rows = [
        make_packet(30, frame_len=2**31 - 1),
        make_packet(61, frame_len=2**31 - 1),
        make_packet(-2_000_000_000.5),
    ]
    windows = collect_dicts(
        rollups.destination_windows(user_traffic(spark, rows)), "window_start"
    )
    assert sum(window["packets"] for window in windows) == 60
    assert all(
        window["window_start"] <= window["last_seen"] < window["window_end"]
        for window in windows
    )
    assert (windows[20]["window_start"], windows[-1]["window_end"]) == (
        timestamp_at(-540),
        timestamp_at(660),
    )
    assert windows[21]["bytes"] == 2**32 - 2


def test_window_duration_must_be_multiple_of_slide(spark):
    with pytest.raises(ValueError, match="no multiple"):
        rollups.destination_windows(user_traffic(spark, []), seconds=100, slide=30)


def test_gap_of_exactly_five_minutes_continues_session(spark):
    rows = [
        make_packet(seconds) for seconds in (0, 0, 300, 600, 900.000001, 1_199, 1_201)
    ]
    sessions_df = rollups.connection_sessions(user_traffic(spark, rows))
    assert values(sessions_df, "session_start", "session_end", "packets") == [
        (timestamp_at(0), timestamp_at(600), 4),
        (timestamp_at(900.000001), timestamp_at(1_201), 3),
    ]


def test_running_totals_handle_empty_input(spark):
    assert totals.running_protocol_totals(packets(spark, [])).collect() == []
