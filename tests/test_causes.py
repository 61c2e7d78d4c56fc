"""Tests for the breakdown of traffic spikes and drops by device, direction and protocol."""

import pytest

from tests.builders import (
    DEVICES,
    TLS,
    timestamp_at,
    make_df,
    make_packet,
    packets,
    values,
)
from wiretone import schemas
from wiretone.operators.causes import anomaly_causes

RESULT_COLUMNS = (
    "rank",
    "subscriber_machine",
    "traffic_type",
    "protocol",
    "current_bytes",
    "baseline_bytes",
)


def compute_causes(spark, rows):
    devices_df = make_df(
        spark, schemas.SUBSCRIBERS, [*DEVICES, {"ip": "10.0.0.9", "subscriber": "ada"}]
    )
    return anomaly_causes(packets(spark, rows), devices_df)


@pytest.mark.usefixtures("as_if_huge")
def test_spike_breakdown_uses_exactly_ten_baseline_windows(spark):
    inbound_fields = {
        "source_ip": "203.0.113.9",
        "source_hostname": "far.example",
        "dest_ip": "10.0.0.1",
    }
    rows = [
        make_packet(-86_400, protocol="forgotten"),
        *(make_packet(600 * i - 3_000) for i in range(10)),
    ]
    rows += [
        make_packet(0, frame_len=5, protocol=None),
        make_packet(1, frame_len=None, protocol="empty"),
    ]
    rows += [
        make_packet(9_000, frame_len=400, source_ip="10.0.0.9"),
        make_packet(9_001, frame_len=400, lag=7_200, **inbound_fields),
    ]
    causes_df = compute_causes(spark, rows)
    assert set(values(causes_df, "window_end", "anomaly_type")) == {
        (timestamp_at(9_060), "TRAFFIC_SPIKE")
    }
    assert values(causes_df, *RESULT_COLUMNS) == [
        (1, "laptop", "in", TLS, 400, 0.0),
        (2, "unknown", "out", TLS, 400, 0.0),
        (3, "laptop", "out", "empty", 0, 0.0),
        (4, "laptop", "out", "", 0, 0.5),
        (5, "laptop", "out", TLS, 0, 100.0),
    ]


def test_drop_breakdown_ranks_largest_decrease_first(spark):
    sizes = {"a": 50, "b": 9_000}
    baseline_rows = [
        make_packet(60 * minute, frame_len=sizes[protocol], protocol=protocol)
        for minute in range(3)
        for protocol in sizes
    ]
    causes_df = compute_causes(
        spark, [*baseline_rows, *[make_packet(180, frame_len=40, protocol="a")] * 2]
    )
    assert values(causes_df, *RESULT_COLUMNS) == [
        (1, "laptop", "out", "b", 0, 9_000.0),
        (2, "laptop", "out", "a", 80, 50.0),
    ]
