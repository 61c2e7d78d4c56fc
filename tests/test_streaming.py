"""Tests that streaming jobs match their batch equivalents across restarts, failures and late packets."""

import json
import logging
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import (
    START,
    timestamp_at,
    make_df,
    message,
    make_messages,
    make_packet,
    packets,
    collect_dicts,
    registry,
    make_subscriber_stat,
    stats,
    values,
)
from tests.comparison import assert_same_rows, run_duckdb
from tests.deliveries import FailOnceSink, deliver_batches, rerun_on_failure, split
from tests.restatements import STREAMING_QUERIES, REFERENCE_SQL
from wiretone import schemas
from wiretone.jobs.alerts import AlertFeed
from wiretone.operators import attribution, filters, rollups
from wiretone.operators.anomalies import STANDARD_RULES, HighTraffic, detect_anomalies
from wiretone.operators.baselines import stored_samples
from wiretone.operators.messages import parse_packets
from wiretone.operators.totals import running_protocol_totals, running_subscriber_totals
from wiretone.plans.ordered import range_bucket_id
from wiretone.sources import topics
from wiretone.sources.datasets import open_stored_table, traffic_tables
from wiretone.sources.registry import write_registry
from wiretone.sources.tables import FileTable
from wiretone.streaming import anomalies, monitor, totals
from wiretone.streaming import packets as packet_jobs
from wiretone.streaming.archive import read_archive
from wiretone.streaming.histories import with_history
from wiretone.streaming.publisher import publish_captures
from wiretone.streaming.replay import Replay
from wiretone.streaming.runs import Mode, StreamRun


def test_monitor_recovers_from_restarts_and_failure_between_writes(
    spark, tmp_path, caplog
):
    rows = [
        make_packet(0),
        make_packet(70),
        make_packet(130),
        make_packet(140, event_time=None),
        make_packet(190, frame_len=700),
    ]
    rows += [
        make_packet(200, protocol="eth:ethertype:arp"),
        make_packet(-9_000, lag=9_210, frame_len=800),
    ]
    # The malformed payload is synthetic test data.
    messages_df = make_messages(
        spark,
        [*map(message, rows), {"arrival_time": timestamp_at(220), "payload": "{bad"}],
    )
    registry_path = write_registry(registry(spark), tmp_path / "registry")
    tables = traffic_tables(spark, tmp_path)
    source = topics.MessageFolder(str(tmp_path / "inbox"))
    alerts = FailOnceSink(AlertFeed(spark, tmp_path / "alerts"))
    failing_tables = tables._replace(global_stats=FailOnceSink(tables.global_stats))

    def run_job(run):
        sinks = tmp_path / "archive", failing_tables, alerts
        monitor.monitor_traffic(run, source, registry_path, *sinks, starting="earliest")

    with caplog.at_level(logging.WARNING, "wiretone"):
        for run in deliver_batches(tmp_path, *split(messages_df, "message_id", 3, 5)):
            rerun_on_failure(run, run_job)

    assert alerts.has_failed and "'malformed_messages': 1" in caplog.text
    assert values(
        tables.subscriber_stats.read(), "record_timestamp", "bytes", "last_seen"
    ) == [
        (timestamp_at(60), 100, timestamp_at(0)),
        (timestamp_at(120), 100, timestamp_at(70)),
        (timestamp_at(180), 200, timestamp_at(130)),
        (timestamp_at(240), 1_500, timestamp_at(190)),
    ]
    assert values(tables.traffic_anomalies.read(), "anomaly_type") == [
        ("NEW_CONNECTION",),
        ("TRAFFIC_SPIKE",),
    ]
    assert alerts.sink.lines.read().count() == 2
    archived_df = read_archive(spark, tmp_path / "archive")
    assert_same_rows(archived_df, parse_packets(messages_df))
    windows_df = rollups.destination_windows(
        attribution.user_traffic(archived_df, registry(spark)), "arrival_time"
    )
    columns = schemas.GLOBAL_STATS.names
    assert_same_rows(
        tables.global_stats.read().select(columns),
        rollups.as_stored_stats(windows_df).select(columns),
    )


def test_follow_mode_starts_at_latest_message_without_registry(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    tables = traffic_tables(spark, tmp_path)
    make_messages(spark, [message(make_packet(0, frame_len=1))]).write.parquet(
        input_dir
    )
    run = StreamRun(spark, tmp_path / "checkpoint", Mode.FOLLOW, interval_seconds=1)
    run.first_started()
    sinks = tmp_path / "archive", tables, AlertFeed(spark, tmp_path / "alerts")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            monitor.monitor_traffic,
            run,
            topics.MessageFolder(input_dir),
            tmp_path / "absent",
            *sinks,
        )
        try:
            time.sleep(3)
            make_messages(
                spark, [message(make_packet(1)), message(make_packet(500))]
            ).coalesce(1).write.mode("append").parquet(input_dir)
            deadline = time.monotonic() + 120
            while not (
                future.done()
                or tables.subscriber_stats.dates()
                or time.monotonic() > deadline
            ):
                time.sleep(0.2)
        finally:
            run.stop()
        future.result()
    assert values(tables.subscriber_stats.read(), "subscriber", "bytes") == [
        ("unknown", 100)
    ]
    assert spark.streams.active == []


def test_live_topic_closes_windows_by_wall_clock_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(topics.MessageFolder, "is_live", lambda _: True)
    topic = topics.MessageFolder(str(tmp_path / "inbox"))
    tables = traffic_tables(spark, tmp_path)
    five_minutes_ago = time.time() - START.timestamp() - 300
    make_messages(spark, [message(make_packet(five_minutes_ago))]).write.parquet(
        topic.path
    )
    for _ in range(2):
        run = StreamRun(spark, tmp_path / "checkpoint", Mode.CATCH_UP)
        sinks = tmp_path / "archive", tables, AlertFeed(spark, tmp_path / "alerts")
        monitor.monitor_traffic(
            run, topic, tmp_path / "absent", *sinks, starting="earliest"
        )
    assert values(tables.subscriber_stats.read(), "bytes") == [(100,)]
    assert 9 <= tables.global_stats.read().count() < 20


def test_late_message_corrects_stored_windows(spark, tmp_path):
    arrival_seconds = 50, 130, 1_000, 55, 3, 1_001, 2_000, 56
    messages_df = make_messages(
        spark, [message(make_packet(seconds)) for seconds in arrival_seconds]
    )
    tables = traffic_tables(spark, tmp_path)
    registry_path = write_registry(registry(spark), tmp_path / "registry")
    source = topics.MessageFolder(f"{tmp_path}/inbox")
    sinks = tmp_path / "archive", tables, AlertFeed(spark, tmp_path / "alerts")
    for run in deliver_batches(tmp_path, *split(messages_df, "message_id", 3, 7)):
        monitor.monitor_traffic(run, source, registry_path, *sinks, starting="earliest")
        assert run.counts["rows_too_late"] == 0
    minute_stats_df = tables.subscriber_stats.read()
    assert values(minute_stats_df, "record_timestamp", "bytes", "last_seen")[0] == (
        timestamp_at(60),
        400,
        timestamp_at(56),
    )
    assert minute_stats_df.count() == 4
    traffic_df = attribution.user_traffic(parse_packets(messages_df), registry(spark))
    windows_df = rollups.destination_windows(traffic_df, "arrival_time")
    columns = schemas.GLOBAL_STATS.names
    assert_same_rows(
        tables.global_stats.read().select(columns),
        rollups.as_stored_stats(windows_df).select(columns),
    )


def test_out_of_order_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    tables = traffic_tables(spark, tmp_path)
    for seconds in (900, 0, 400):
        make_messages(spark, [message(make_packet(seconds))]).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
    run = StreamRun(spark, tmp_path / "checkpoint", Mode.FINISH, batch_bytes=1)
    monitor.monitor_mac_traffic(
        run, topics.MessageFolder(input_dir), tmp_path / "archive", tables
    )
    assert len(list(tmp_path.glob("archive/load=*-[0-9]"))) == 3
    assert values(tables.global_stats.read(), "record_timestamp", "bytes") == [
        (timestamp_at(end), 100) for end in (60, 420, 960)
    ]


def test_published_lines_are_aggregated_in_order_with_unique_ids(spark, tmp_path):
    log_dir = tmp_path / "logs"
    topic = topics.LineFolder(str(tmp_path / "topic"))
    log_dir.mkdir()
    for file_index, sizes in enumerate([(1, 2, 3, 4, 5, 5), (7, 6)]):
        lines = [
            json.dumps(
                {"timestamp": "5", "layers": {"frame": {"frame_frame_len": f"{size}"}}}
            )
            for size in sizes
        ]
        (log_dir / f"{file_index}.log").write_text("\n".join(lines))
        run = StreamRun(spark, tmp_path / "publishing", Mode.CATCH_UP)
        publish_captures(run, log_dir, topic, make_df(spark, schemas.REVERSE_DNS, []))
    sinks = totals.get_json_sinks(spark, tmp_path)
    totals.stream_running_totals(
        StreamRun(spark, tmp_path / "adding", Mode.FINISH),
        topic,
        tmp_path / "absent",
        *sinks,
    )
    _, running_totals, message_ids = zip(
        *values(sinks[1].read(), "packet_count", "total_bytes", "message_id")
    )
    assert (
        running_totals == (1, 3, 6, 10, 15, 20, 27, 33) and len(set(message_ids)) == 8
    )


def test_state_store_reads_are_independent_of_idle_connection_count(spark, tmp_path):
    def measure_state_reads(num_idle: int) -> tuple:
        work_dir = tmp_path / str(num_idle)
        idle_df = spark.range(num_idle).withColumns(
            {name: lit(value) for name, value in make_subscriber_stat(0).items()}
        )
        idle_df = idle_df.withColumns(
            {"subscriber": col("id").cast("string"), "bytes": col("id")}
        )
        for run in deliver_batches(
            work_dir, idle_df, stats(spark, [make_subscriber_stat(60, subscriber="7")])
        ):
            samples_df = run.read_parquet(work_dir / "inbox", schemas.SUBSCRIBER_STATS)
            history_df = with_history(run, samples_df, "record_timestamp", col("bytes"))
            with run:
                run.start("all", history_df.writeStream.format("noop"))
                (query,) = spark.streams.active
        metrics = query.lastProgress.stateOperators[0].customMetrics
        return (
            metrics["rocksdbGetCount"],
            metrics["rocksdbTotalBytesReadThroughIterator"],
        )

    assert measure_state_reads(10) == measure_state_reads(5_000)


def test_publisher_resumes_and_reports_counts(spark, tmp_path):
    def make_log_line(source_ip):
        return json.dumps(
            {"timestamp": "5", "layers": {"frame": {}, "ip": {"ip_ip_src": source_ip}}}
        )

    log_dir = tmp_path / "logs"
    topic = topics.LineFolder(str(tmp_path / "topic"))
    log_dir.mkdir()
    reverse_dns_df = make_df(
        spark, schemas.REVERSE_DNS, [{"ip": "a", "hostname": "a.example"}] * 2
    )
    run_counts = []
    for file_index, lines in enumerate(
        [
            [make_log_line("a"), "", "listening", make_log_line("own")],
            [make_log_line("a"), make_log_line("b")],
        ]
    ):
        (log_dir / f"{file_index}.log").write_text("\n".join(lines))
        run = StreamRun(spark, tmp_path / "progress", Mode.CATCH_UP)
        counts = publish_captures(
            run, log_dir, topic, reverse_dns_df, excluded_hosts=["own"]
        )
        run_counts.append((counts["lines_read"], counts["packets_sent"]))
    assert run_counts == [(4, 1), (2, 2)]
    payloads = [json.loads(row.value) for row in spark.read.text(topic.path).collect()]
    assert sorted(payload["sourceHostname"] for payload in payloads) == [
        "a.example",
        "a.example",
        "b",
    ]
    assert all(
        list(payload) == list(schemas.WIRE_NAMES) and payload["frameLen"] == 0
        for payload in payloads
    )


LATE_PACKETS = [
    make_packet(0),
    make_packet(180),
    make_packet(60, lag=120),
    make_packet(60, lag=120),
    make_packet(59, lag=121),
    make_packet(999, lag=-800),
]
LATE_PACKETS += [
    make_packet(180, lag=30),
    make_packet(211, event_time=None),
    make_packet(-86_400, lag=87_000),
    make_packet(700),
]


@pytest.mark.parametrize(
    ("job", "batch_job"),
    [
        (packet_jobs.stream_subscriber_windows, rollups.subscriber_windows),
        (packet_jobs.stream_destination_windows, rollups.destination_windows),
    ],
)
@pytest.mark.usefixtures("as_if_huge")
def test_windows_count_only_on_time_packets(spark, tmp_path, job, batch_job):
    packets_df = packets(spark, LATE_PACKETS)
    for run in deliver_batches(tmp_path, *split(packets_df, "seq", 2, 6)):
        job(run, tmp_path / "inbox", registry(spark), tmp_path / "windows")
    expected_df = batch_job(
        attribution.user_traffic(
            packets_df.filter(filters.is_on_time()), registry(spark)
        )
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "windows")).drop("record_date"), expected_df
    )


def test_deduplicates_packets_across_restarts(spark, tmp_path):
    missing_ip_rows = (
        make_packet(700, dest_ip=None),
        make_packet(700, lag=1, dest_ip=None),
        make_packet(700, dest_ip=""),
    )
    packets_df = packets(spark, [*LATE_PACKETS, *missing_ip_rows])
    for run in deliver_batches(tmp_path, *split(packets_df, "seq", 2, 3, 11)):
        packet_jobs.stream_distinct_packets(
            run, tmp_path / "inbox", tmp_path / "distinct"
        )
    distinct_df = spark.read.parquet(str(tmp_path / "distinct"))
    assert values(distinct_df, "event_time") == [
        (timestamp_at(seconds),) for seconds in (0, 60, 180, 700, 700, 700)
    ]

    with pytest.raises(ValueError, match="was finished"):
        restarted_run = StreamRun(spark, tmp_path / "checkpoint", Mode.CATCH_UP)
        packet_jobs.stream_distinct_packets(
            restarted_run, tmp_path / "inbox", tmp_path / "distinct"
        )


def test_late_packets_correct_stored_windows(spark, tmp_path):
    packets_df = packets(spark, LATE_PACKETS)
    table = packet_jobs.corrected_windows(spark, tmp_path / "windows")
    for run in deliver_batches(tmp_path, *split(packets_df, "seq", 2, 6)):
        table.consolidate(min_loads=2)
        packet_jobs.stream_late_corrections(
            run, tmp_path / "inbox", registry(spark), table
        )
    expected_df = rollups.subscriber_windows(
        attribution.user_traffic(packets_df, registry(spark))
    )
    assert_same_rows(table.read().drop("late_packets", "record_date"), expected_df)
    assert values(
        table.read().filter("late_packets = 1"), "window_start", "packets"
    ) == [(timestamp_at(-86_400), 1), (timestamp_at(0), 2)]


def test_latest_totals_use_last_packet_by_arrival_order(spark, tmp_path):
    packets_df = packets(
        spark,
        [
            make_packet(50),
            make_packet(50, event_time=None, dest_hostname=None, frame_len=None),
            make_packet(10),
        ],
    )
    table = totals.get_latest_totals_table(spark, tmp_path / "totals")
    for run in deliver_batches(tmp_path, *split(packets_df, "seq", 1, 2)):
        table.consolidate(min_loads=2)
        totals.stream_latest_totals(run, tmp_path / "inbox", registry(spark), table)
    assert values(
        table.read(), "packet_count", "total_bytes", "last_seen", "dest_hostname"
    ) == [(3, 200, None, None)]


def test_running_totals_resume_after_restarts_and_sink_failure(spark, tmp_path):
    protocols = None, "", "udp"
    rows = [
        make_packet(
            n // 2, frame_len=n, protocol=protocols[n % 3], source_ip=f"10.0.0.{n % 4}"
        )
        for n in range(30)
    ]
    messages_df = make_messages(spark, list(map(message, rows)))
    source = topics.MessageFolder(str(tmp_path / "inbox"))
    registry_path = write_registry(registry(spark), tmp_path / "registry")
    subscriber_sink, protocol_sink = totals.get_json_sinks(spark, tmp_path)
    failing_sink = FailOnceSink(protocol_sink)

    def run_job(run):
        totals.stream_running_totals(
            run, source, registry_path, subscriber_sink, failing_sink
        )

    for run in deliver_batches(tmp_path, *split(messages_df, "message_id", 7, 9)):
        rerun_on_failure(run, run_job)
    traffic_df = attribution.attribute_first_match(
        parse_packets(messages_df), registry(spark)
    )
    assert failing_sink.has_failed
    assert_same_rows(
        subscriber_sink.read(), running_subscriber_totals(traffic_df, "message_id")
    )
    assert_same_rows(
        protocol_sink.read(), running_protocol_totals(traffic_df, "message_id")
    )


def test_sample_split_across_batches_is_evaluated_once_with_max_bytes(spark, tmp_path):
    history = [
        make_subscriber_stat(0, 99_999),
        *(make_subscriber_stat(60 * minute) for minute in range(1, 11)),
    ]
    batches = [
        history[:6],
        [*history[6:], make_subscriber_stat(660, 1)],
        [make_subscriber_stat(660, 400)],
        [make_subscriber_stat(660, 300)],
    ]
    table = open_stored_table(spark, tmp_path, "traffic_anomalies")
    for run in deliver_batches(tmp_path, *(stats(spark, rows) for rows in batches)):
        anomalies.stream_anomalies(run, tmp_path / "inbox", table)
    spikes_df = table.read().filter("anomaly_type = 'TRAFFIC_SPIKE'")
    assert values(spikes_df, "record_timestamp", "current_value", "baseline_value") == [
        (timestamp_at(660), 400, 100.0)
    ]


def test_stateful_anomaly_detection_matches_batch(spark, data_dir):
    replay = Replay(spark, data_dir, "subscriber_stats", "record_timestamp", runs=2)
    table = open_stored_table(spark, replay.folder, "traffic_anomalies")
    rules = [*STANDARD_RULES, HighTraffic()]
    for run in replay:
        anomalies.stream_anomalies(run, replay.source, table, rules)
        assert run.counts["batches"] > 1
    expected_df = detect_anomalies(
        stored_samples(replay.rows), "record_timestamp", rules
    )
    assert_same_rows(table.read().select(expected_df.columns), expected_df)


def test_silence_alert_fires_once_without_waiting_for_connection_to_resume(
    spark, tmp_path
):
    def make_unrelated_stat(seconds):
        return make_subscriber_stat(seconds, subscriber=f"passer-by at {seconds}")

    batches = [
        [make_subscriber_stat(0), make_subscriber_stat(60), make_subscriber_stat(120)],
        [make_subscriber_stat(120), make_unrelated_stat(720)],
        [make_subscriber_stat(720), make_unrelated_stat(1_320.000001)],
        [
            make_unrelated_stat(2_000),
            make_subscriber_stat(3_000),
            make_subscriber_stat(3_601),
        ],
    ]
    table = FileTable(spark, tmp_path / "alerts", anomalies.SILENCE_ALERTS)
    failing_sink = FailOnceSink(table)
    alert_counts = []
    for run in deliver_batches(tmp_path, *(stats(spark, rows) for rows in batches)):
        rerun_on_failure(
            run,
            lambda attempt: anomalies.stream_silent_connections(
                attempt, tmp_path / "inbox", failing_sink
            ),
        )
        alert_counts.append(table.read().count())
    assert alert_counts == [0, 0, 1, 2]
    assert values(table.read(), "silent_since", "alert_time", "samples_seen") == [
        (timestamp_at(720), timestamp_at(1_320), 4),
        (timestamp_at(3_000), timestamp_at(3_600), 5),
    ]


@pytest.mark.parametrize("query", STREAMING_QUERIES, ids=lambda query: query.__name__)
def test_replay_with_restarts_matches_reference_sql(spark, data_dir, query):
    assert_same_rows(
        query(spark, data_dir, runs=3), run_duckdb(REFERENCE_SQL[query], data_dir)
    )


def test_range_buckets_preserve_order_and_keep_ties_together(spark):
    packets_df = packets(
        spark,
        [make_packet(seconds) for seconds in (9, 1, 1, 1, 1, 1, 5, 3, 7, 8, 2, 4)],
    )
    bucketed_rows = values(
        packets_df.withColumn("slice", range_bucket_id(packets_df, "arrival_time", 4)),
        "arrival_time",
        "slice",
    )
    assert [bucket_id for _, bucket_id in bucketed_rows] == [
        1,
        1,
        1,
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        3,
        3,
    ]


def test_folder_topic_is_readable_before_first_publish(spark, tmp_path):
    assert (
        topics.open_topic(str(tmp_path / "new")).read(spark).columns
        == schemas.PACKET_MESSAGES.names
    )


def test_kafka_records_convert_to_messages_in_offset_order(spark):
    schema = schemas.struct(
        value=schemas.BINARY,
        partition=schemas.INT,
        offset=schemas.LONG,
        timestamp=schemas.TIME,
    )
    rows = [
        {
            "value": "é".encode(),
            "partition": p,
            "offset": o,
            "timestamp": timestamp_at(0),
        }
        for p, o in ((1, 2**40), (0, 0))
    ]
    assert collect_dicts(
        topics.from_kafka_records(make_df(spark, schema, rows)), "message_id"
    ) == [
        {"message_id": 0, "arrival_time": timestamp_at(0), "payload": "é"},
        {"message_id": 2**56 + 1, "arrival_time": timestamp_at(0), "payload": "é"},
    ]
    assert topics.open_topic("kafka://one:9092,two:9092/packets") == topics.KafkaTopic(
        "one:9092,two:9092", "packets"
    )
