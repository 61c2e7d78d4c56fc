"""Tests for baselines, anomaly rule thresholds, alert formatting and destination context."""

import random
import statistics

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
from wiretone.operators import anomalies, baselines

SPIKE = "TRAFFIC_SPIKE"
NEW = ("NEW_CONNECTION", "LOW")
DROP = ("TRAFFIC_DROP", "MEDIUM")

# Maps a connection's byte counts in consecutive minutes to the anomalies expected in the last minute.
CASES = {
    (100, 100, 99_999): set(),
    (100, 100, 100, 299): set(),
    (100, 100, 100, 300): {(SPIKE, "MEDIUM")},
    (100, 100, 100, 400): {(SPIKE, "HIGH")},
    (100, 100, 100, 500): {(SPIKE, "CRITICAL")},
    (0, 0, 0, 500): set(),
    (1_000, 1_000, 1_000, 1_000): set(),
    (1_000, 1_000, 1_000, 1_001): {NEW},
    (1_000, 1_000, 1_000, 1_000, 1_001): set(),
    (1_000, 1_000, 1_000, 5_000): {(SPIKE, "CRITICAL"), NEW},
    (20_000, 20_000, 20_000, 1_500): {NEW, DROP},
    (2_000, 2_000, 2_000, 200): set(),
    (2_000, 2_000, 2_000, 199): {DROP},
    (2_000, 2_000, 2_000, 0): {DROP},
    (1_000, 1_000, 1_000, 0): set(),
    (99_999, *[100] * 9, 300): {DROP},
    (99_999, *[100] * 10, 300): {(SPIKE, "MEDIUM")},
}


def detect_last_minute_anomalies(spark, histories, rules=anomalies.STANDARD_RULES):
    rows = [
        make_subscriber_stat(60 * (n + 1 - len(sizes)), size, str(sizes))
        for sizes in histories
        for n, size in enumerate(sizes)
    ]
    detected = collect_dicts(
        anomalies.detect_anomalies(stats(spark, rows), "record_timestamp", rules)
    )
    last_minute_rows = [
        row for row in detected if row["record_timestamp"] == timestamp_at(0)
    ]
    return {
        sizes: [row for row in last_minute_rows if row["subscriber"] == str(sizes)]
        for sizes in histories
    }


def test_rules_at_threshold_boundaries(spark):
    detected = detect_last_minute_anomalies(spark, CASES)
    assert {
        sizes: {(row["anomaly_type"], row["severity"]) for row in rows}
        for sizes, rows in detected.items()
    } == CASES
    assert detected[2_000, 2_000, 2_000, 0][0]["anomaly_score"] == 2_000


def test_descriptions_round_half_up(spark):
    histories = [
        (100, 100, 100, 325),
        (2, 2, 3, 3, 10),
        (2_000, 2_001, 2_000, 2_001, 7),
        (900, 900, 900, 1_001),
    ]
    assert [
        rows[0]["description"]
        for rows in detect_last_minute_anomalies(spark, histories).values()
    ] == [
        "Traffic 3.3x above baseline (325 bytes vs 100 bytes avg)",
        "Traffic 4.0x above baseline (10 bytes vs 3 bytes avg)",
        "Traffic dropped significantly (7 bytes vs 2001 bytes avg)",
        "New communication pattern detected: (900, 900, 900, 1001) -> far.example",
    ]


def test_z_score_severity_at_threshold_boundaries(spark):
    severity_by_size = {
        105: None,
        106: "LOW",
        120: "MEDIUM",
        130: "HIGH",
        140: "CRITICAL",
    }
    expected = {
        (90, 110, 90, 110, size): severity
        for size, severity in severity_by_size.items()
    } | {(7, 7, 7, 900): None}
    detected = detect_last_minute_anomalies(spark, expected, [anomalies.HighTraffic()])
    assert {
        sizes: rows[0]["severity"] if rows else None for sizes, rows in detected.items()
    } == expected


def test_baselines_span_days_without_connection_key_collisions(spark):
    rng = random.Random(1)
    rows = [
        make_subscriber_stat(seconds, rng.randrange(5_000), *connection)
        for connection, count in (
            (("a-b", "c"), 200),
            (("a", "b-c"), 25),
            (("a", ""), 2),
        )
        for seconds in sorted(rng.sample(range(6 * 86_400), count))
    ]
    baseline_rows = collect_dicts(
        baselines.rolling_baseline(stats(spark, rows), "record_timestamp")
    )
    assert len(baseline_rows) == len(rows)
    for row in baseline_rows:
        connection_rows = [
            other
            for other in rows
            if all(other[name] == row[name] for name in schemas.CONNECTION)
        ]
        history = [
            other["bytes"]
            for other in connection_rows
            if other["record_timestamp"] < row["record_timestamp"]
        ][-10:]
        assert row["sample_count"] == len(history)
        assert row["avg_bytes"] == pytest.approx(statistics.mean(history or [0]))
        assert row["stddev_bytes"] == pytest.approx(statistics.pstdev(history or [0]))


def test_stored_samples_are_deduplicated(spark):
    assert values(
        baselines.stored_samples(
            stats(
                spark,
                [
                    make_subscriber_stat(0, 5),
                    make_subscriber_stat(0, 9),
                    make_subscriber_stat(0, 9),
                ],
            )
        ),
        "bytes",
    ) == [(9,)]


def test_threshold_sweep_returns_all_settings_for_empty_input(spark):
    sweep_df = anomalies.spike_threshold_sweep(stats(spark, []), "record_timestamp")
    assert (
        values(sweep_df, "judged", "spikes", "affected_subscribers") == [(0, 0, 0)] * 15
    )


def test_alert_lines_handle_rounding_and_non_finite_values(spark):
    rows = [
        make_anomaly(0.0019, anomaly_score=1.005, baseline_value=1_234_567.25),
        make_anomaly(0, anomaly_score=float("nan"), baseline_value=float("-inf")),
    ]
    prefix = "ANOMALY[CRITICAL] TRAFFIC_SPIKE: ada->far.example | surge "
    assert values(
        anomalies.alert_lines(make_df(spark, schemas.TRAFFIC_ANOMALIES, rows)),
        "alert_line",
    ) == [
        (prefix + "(score: 1.01, current: 500, baseline: 1234567.3) - 1741564800001",),
        (prefix + "(score: NaN, current: 500, baseline: -Infinity) - 1741564800000",),
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_destination_context_uses_latest_stats_regardless_of_age(spark):
    samples = [
        (100, 1, 10),
        (200, 9, 20),
        (200, 2, 30),
        (200, 3, 30),
        (200, 3, 30),
        (900_000, 4, 40),
    ]
    history = [
        {
            "record_timestamp": timestamp_at(seconds),
            "second_party": "far.example",
            "packets": packets,
            "bytes": size,
        }
        for seconds, packets, size in samples
    ]
    rows = [make_anomaly(seconds) for seconds in (99, 100, 200, 200, 899_999)] + [
        make_anomaly(900_001, second_party="other")
    ]
    enriched_df = anomalies.with_destination_context(
        make_df(spark, schemas.TRAFFIC_ANOMALIES, rows),
        make_df(spark, schemas.GLOBAL_STATS, history),
    )
    assert values(
        enriched_df, "detection_time", "context_timestamp", "context_packets"
    ) == [
        (timestamp_at(99), None, None),
        (timestamp_at(100), timestamp_at(100), 1),
        (timestamp_at(200), timestamp_at(200), 3),
        (timestamp_at(200), timestamp_at(200), 3),
        (timestamp_at(899_999), timestamp_at(200), 3),
        (timestamp_at(900_001), None, None),
    ]
