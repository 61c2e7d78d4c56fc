"""Tests for revising alerts on late packets and bootstrapping a new job from stored baselines."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tests.builders import (
    timestamp_at,
    message,
    make_messages,
    make_packet,
    packets,
    registry,
    make_subscriber_stat,
    stats,
    values,
)
from tests.comparison import assert_same_rows
from tests.deliveries import FailOnceSink, deliver_batches, rerun_on_failure, split
from wiretone.jobs.alerts import WITHDRAWN, AlertFeed
from wiretone.jobs.compaction import roll_up_old_rows
from wiretone.operators import attribution, rollups
from wiretone.operators.anomalies import (
    HighTraffic,
    alert_lines,
    as_stored_anomalies,
    detect_anomalies,
)
from wiretone.operators.baselines import HISTORY_SIZE, last_samples
from wiretone.operators.grains import with_grain
from wiretone.operators.messages import parse_packets
from wiretone.sources.datasets import open_stored_table, traffic_tables
from wiretone.sources.registry import write_registry
from wiretone.sources.topics import MessageFolder
from wiretone.streaming import monitor, timelines
from wiretone.streaming.anomalies import Cutover, stream_anomalies
from wiretone.streaming.histories import with_history
from wiretone.streaming.revisions import AlertLog, stream_anomaly_revisions
from wiretone.streaming.runs import Mode, StreamRun


class FakeMapState(dict):
    """In-memory fake of Spark's MapState that counts reads."""

    reads = 0
    updateValue = dict.__setitem__

    def getValue(self, key):
        self.reads += 1
        return self.get(key)

    def removeKey(self, key):
        self.pop(key, None)


@pytest.mark.parametrize("seed", range(8))
def test_net_readings_match_final_samples(monkeypatch, seed):
    monkeypatch.setattr(timelines, "PAGE_SAMPLES", HISTORY_SIZE + 1)
    rng = random.Random(seed)
    heads = FakeMapState()
    pages = FakeMapState()
    samples = Counter()
    net_readings = Counter()
    max_lateness = 40 if seed % 2 else 1_000
    for now in range(600):
        time, value = now - rng.choice(
            [0, 0, rng.randrange(max_lateness)]
        ), rng.randrange(5)
        timeline, pages.reads = (
            timelines.Timeline(("ada", "far.example"), heads, pages),
            0,
        )
        for reading in timeline.add(time, value):
            assert reading.is_first == (reading.sample_time not in samples)
            net_readings[
                reading.sample_time, reading.sample_value, *reading.history
            ] += reading.weight
        samples[time] += value
        timeline.forget_before(now - max_lateness)
        timeline.save()
        assert pages.reads <= 3 and min(net_readings.values()) >= 0
    times, sizes = zip(*sorted(samples.items()))
    assert +net_readings == Counter(
        (time, sizes[n], *sizes[:n][-HISTORY_SIZE:]) for n, time in enumerate(times)
    )
    assert len(pages) < 6 if seed % 2 else len(pages) > 20


@pytest.mark.parametrize("by_mac", [False, True])
def test_lagging_partition_output_matches_in_order_delivery(spark, tmp_path, by_mac):
    rng = random.Random(0)
    sizes = [rng.choice([40, 900, 1_500, 30_000]) for _ in range(150)]
    rows = [
        make_packet(
            16 * n, frame_len=sizes[n], dest_hostname="ab"[n % 2], dest_mac="ab"[n % 2]
        )
        for n in range(150)
    ]
    topic = make_messages(spark, list(map(message, rows)))
    tables = traffic_tables(spark, tmp_path)
    is_lagging = pmod(F.hash("message_id"), lit(3)) == 0
    is_early = col("message_id") < 70
    batches = (
        topic.filter(~is_lagging & is_early),
        topic.filter(is_lagging == is_early),
        topic.filter(is_lagging & ~is_early),
    )
    devices = write_registry(registry(spark), tmp_path / "registry")
    source = MessageFolder(f"{tmp_path}/inbox")
    flaky_sink = FailOnceSink(tables.traffic_anomalies, after="correct")
    feed = AlertFeed(spark, tmp_path / "alerts")
    targets = tmp_path / "archive", tables._replace(traffic_anomalies=flaky_sink)

    def run_monitor(run):
        if by_mac:
            monitor.monitor_mac_traffic(run, source, *targets)
        else:
            monitor.monitor_traffic(
                run, source, devices, *targets, feed, starting="earliest"
            )

    for run in deliver_batches(tmp_path, *batches):
        rerun_on_failure(run, run_monitor)

    traffic = attribution.user_traffic(parse_packets(topic), registry(spark))
    if by_mac:
        traffic = traffic.withColumns(
            {"subscriber": col("source_mac"), "second_party": col("dest_mac")}
        )
    minute_stats = rollups.as_stored_stats(
        rollups.subscriber_windows(traffic, "arrival_time")
    )
    anomalies_df = detect_anomalies(
        minute_stats, "window_end", *([[HighTraffic()]] if by_mac else [])
    )
    anomalies_df = as_stored_anomalies(anomalies_df, "window_end")
    assert flaky_sink.has_failed
    for table, expected in (
        (tables.subscriber_stats, minute_stats),
        (tables.traffic_anomalies, anomalies_df),
    ):
        assert_same_rows(table.typed(table.read()), table.typed(expected))
    if not by_mac:
        lines = [line for (line,) in feed.lines.read().collect()]
        withdrawn = Counter(
            line.removeprefix(WITHDRAWN) for line in lines if line.startswith(WITHDRAWN)
        )
        active = Counter(line for (line,) in alert_lines(anomalies_df).collect())
        assert (
            withdrawn
            and Counter(line for line in lines if not line.startswith(WITHDRAWN))
            == active + withdrawn
        )


def test_alerts_are_emitted_at_window_end_and_revised_by_late_packets(spark, tmp_path):
    def make_packet_to(host, seconds, size, **fields):
        return make_packet(seconds, frame_len=size, dest_hostname=host, **fields)

    fourth_minute_bytes = {
        "steady": 500,
        "grows": 500,
        "hidden": 100,
        "false": 500,
        "early": 100,
    }
    rows = [
        make_packet_to(host, 60 * minute, 100)
        for minute in range(3)
        for host in fourth_minute_bytes
    ]
    rows += [
        make_packet_to("early", 200, 400, lag=-70),
        make_packet_to("ahead", 86_400, 1, lag=-86_250),
    ]
    rows += [
        make_packet_to(host, 180, size) for host, size in fourth_minute_bytes.items()
    ]
    first_split = len(rows) + 1
    rows += [
        make_packet_to("grows", 239, 100, lag=1),
        make_packet_to("hidden", 190, 400, lag=110),
        make_packet_to("false", 5, 900, lag=400),
    ]
    rows += [
        make_packet(480, protocol="eth:ethertype:arp"),
        make_packet(481, event_time=None),
        make_packet_to("false", 181, 1, lag=400),
    ]
    log = AlertLog(spark, tmp_path / "alerts")
    snapshots = []
    flaky_sink = FailOnceSink(log)
    inbox = tmp_path / "inbox"
    for run in deliver_batches(
        tmp_path, *split(packets(spark, rows), "seq", first_split, len(rows) - 1)
    ):
        rerun_on_failure(
            run,
            lambda attempt: stream_anomaly_revisions(
                attempt, inbox, registry(spark), flaky_sink
            ),
        )
        snapshots.append(
            values(log.verdicts(), "second_party", "status", "current_value")
        )

    assert snapshots[0] == [
        (host, "confirmed", 500) for host in ("early", "false", "grows", "steady")
    ]
    assert (
        snapshots[1]
        == snapshots[2]
        == [
            ("early", "confirmed", 500),
            ("false", "withdrawn", 500),
            ("grows", "corrected", 600),
            ("hidden", "raised_late", 500),
            ("steady", "confirmed", 500),
        ]
    )
    assert (
        values(
            log.verdicts(as_of=timestamp_at(299)),
            "second_party",
            "status",
            "current_value",
        )
        == snapshots[0]
    )
    late_changes = log.changes.read().filter("known_at > window_end")
    assert sorted(values(late_changes, "known_at", "second_party", "weight")) == [
        (timestamp_at(300), "grows", -1),
        (timestamp_at(300), "grows", 1),
        (timestamp_at(360), "hidden", 1),
        (timestamp_at(420), "false", -1),
    ]


def test_new_monitor_resumes_from_stored_baselines(spark, tmp_path):
    window_ends = {"old": range(0, 300, 60), "third": range(0, 180, 60), "young": [600]}
    history = [
        make_subscriber_stat(end, 2_000, second_party=host)
        for host in window_ends
        for end in window_ends[host]
    ]
    history += [
        make_subscriber_stat(0, 7, second_party="third"),
        make_subscriber_stat(601, 9, second_party="old"),
    ]
    rows = [make_packet(599, frame_len=5, dest_hostname="old")]
    rows += [
        make_packet(600 + 60 * n, frame_len=2_000, dest_hostname=host)
        for n in range(3)
        for host in ("third", "young")
    ]
    rows += [make_packet(790, frame_len=6_000, dest_hostname="old")]
    topic = make_messages(spark, list(map(message, rows)))
    tables = traffic_tables(spark, tmp_path)
    sources = MessageFolder(f"{tmp_path}/inbox"), write_registry(
        registry(spark), tmp_path / "registry"
    )
    targets = tmp_path / "archive", tables, AlertFeed(spark, tmp_path / "alerts")
    tables.subscriber_stats.append(stats(spark, history))
    for run in deliver_batches(tmp_path, *split(topic, "message_id", 5)):
        monitor.monitor_traffic(
            run,
            *sources,
            *targets,
            Cutover(tables.subscriber_stats.read(), timestamp_at(600)),
        )

    assert values(
        tables.traffic_anomalies.read(),
        "record_timestamp",
        "second_party",
        "anomaly_type",
    ) == [
        (timestamp_at(660), "third", "NEW_CONNECTION"),
        (timestamp_at(780), "young", "NEW_CONNECTION"),
        (timestamp_at(840), "old", "TRAFFIC_SPIKE"),
    ]
    assert tables.subscriber_stats.read().count() == len(history) + len(rows) - 1
    traffic = attribution.user_traffic(parse_packets(topic), registry(spark))
    sliding_windows = rollups.destination_windows(traffic, "arrival_time")
    post_cutover_df = rollups.as_stored_stats(
        sliding_windows.filter(col("window_end") > timestamp_at(600))
    )
    assert_same_rows(
        *map(tables.global_stats.typed, (tables.global_stats.read(), post_cutover_df))
    )
    with pytest.raises(ValueError, match="began with a takeover"):
        monitor.monitor_traffic(
            StreamRun(spark, tmp_path / "checkpoint", Mode.FINISH), *sources, *targets
        )


def test_cutover_to_fresh_checkpoint_does_not_duplicate_new_connection_alerts(
    spark, tmp_path
):
    old_df, new_df = (
        stats(spark, [make_subscriber_stat(60 * n, 2_000) for n in minutes])
        for minutes in (range(5), range(5, 10))
    )
    table = open_stored_table(spark, tmp_path, "traffic_anomalies")
    for name, df, cutover in (
        ("lost", old_df, None),
        ("fresh", new_df, Cutover(old_df, timestamp_at(240))),
    ):
        df.write.mode("append").parquet(str(tmp_path / "stats"))
        stream_anomalies(
            StreamRun(spark, tmp_path / name, Mode.FINISH),
            tmp_path / "stats",
            table,
            takeover=cutover,
        )
    assert values(table.read(), "record_timestamp", "anomaly_type") == [
        (timestamp_at(180), "NEW_CONNECTION")
    ]


def test_cutover_expands_hourly_rollup_into_minute_samples(spark):
    minute_stats = [make_subscriber_stat(60 * n, 10 * n) for n in range(1, 14)] + [
        make_subscriber_stat(3_600, 5),
        make_subscriber_stat(3_660, 6),
        make_subscriber_stat(3_720, 7),
    ]
    compacted_df = roll_up_old_rows(
        with_grain(stats(spark, minute_stats)), timestamp_at(3_600)
    )
    samples = values(
        last_samples(compacted_df, timestamp_at(3_660)), "record_timestamp", "bytes"
    )
    assert [size for _, size in samples] == [70] * 8 + [5, 6]


def test_ttl_evicts_state_for_idle_connections(spark, tmp_path):
    idle_rows = [
        make_subscriber_stat(0, subscriber=f"passer-by {n}") for n in range(300)
    ]
    recurring_rows = [
        make_subscriber_stat(seconds, seconds) for seconds in (0, 600, 1_201, 1_260)
    ]
    late_row = make_subscriber_stat(1_300, 9) | {"last_seen": timestamp_at(5)}
    state_row_counts = []
    for run in deliver_batches(
        tmp_path,
        stats(spark, idle_rows + recurring_rows[:2]),
        stats(spark, [*recurring_rows[2:], late_row]),
    ):
        run.decided_once("state-buckets", 1)
        samples = run.read_parquet(tmp_path / "inbox", stats(spark, []).schema)
        readings = with_history(
            run, samples, "last_seen", col("bytes"), "record_timestamp", ttl_seconds=600
        )
        with run:
            run.start(
                "all",
                readings.writeStream.format("parquet").option(
                    "path", str(tmp_path / "readings")
                ),
            )
            (query,) = spark.streams.active
        state_row_counts.append(query.lastProgress.stateOperators[0].numRowsTotal)
    subscriber_df = spark.read.parquet(str(tmp_path / "readings")).filter(
        "subscriber = 'ada'"
    )
    assert [
        history for _, history in values(subscriber_df, "record_timestamp", "history")
    ] == [[], [0], [], [1_201], []]
    assert state_row_counts[0] - state_row_counts[1] == len(idle_rows)
