"""Streaming monitors that compute subscriber statistics, destination statistics and anomalies from the packet topic.

One query decodes and attributes the topic into a Parquet archive. Two downstream queries read only the columns they
need from it. Windows use arrival time, so packets with a wrong or missing capture time are still counted.

Every packet is counted and evaluated for anomalies. Windows wait `skew_seconds` for lagging partitions or files. Data
that arrives later corrects the stored windows, and its minute and the next ten are re-evaluated, which raises,
corrects or retracts their anomalies. The final tables are therefore independent of message delivery order.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wiretone.operators import rollups
from wiretone.operators.anomalies import STANDARD_RULES, HighTraffic, Rule
from wiretone.operators.attribution import attribute_traffic
from wiretone.operators.filters import exclude_protocols, valid_packets
from wiretone.plans.workspace import run_concurrently
from wiretone.schemas import CONNECTION
from wiretone.sources.corrections import WEIGHT, net_changes
from wiretone.sources.datasets import TrafficTables
from wiretone.sources.registry import read_registry
from wiretone.sources.tables import Batch, CorrectableSink, FileTable
from wiretone.sources.topics import Topic
from wiretone.streaming import lateness
from wiretone.streaming.anomalies import Detector, Cutover
from wiretone.streaming.archive import StartingPosition, archive_topic
from wiretone.streaming.runs import StreamRun

CLOCK_SKEW_SECONDS = 10


def monitor_traffic(
    run: StreamRun,
    topic: Topic,
    registry_path: str,
    archive: str,
    tables: TrafficTables,
    alerts: CorrectableSink,
    starting: StartingPosition | Cutover = "latest",
    rules: Sequence[Rule] = STANDARD_RULES,
    skew_seconds: int = CLOCK_SKEW_SECONDS,
    ttl_seconds: int | None = None,
) -> None:
    """Populate the tables by subscriber and second party, and also send every anomaly and revision to `alerts`.

    When started from a `Cutover`, the monitor writes windows that end after the cutover time. Minute windows count
    messages arriving from that time on, while the first sliding windows also include earlier messages retained by the
    topic. Such a monitor needs its own archive. `ttl_seconds` bounds the state: connections idle for longer lose their
    baselines, and packets later than the TTL are still counted but not evaluated for anomalies.
    """
    detector = Detector(
        rules, starting if isinstance(starting, Cutover) else None, ttl_seconds
    )
    attribute_by_registry = partial(
        attribute_traffic,
        subscribers=run.snapshot(read_registry(run.spark, registry_path)),
    )
    window_seconds = rollups.DESTINATION_WINDOW_SECONDS
    slide_seconds = rollups.DESTINATION_SLIDE_SECONDS
    cutover_time = detector.cut(run)
    with run:
        start_position = (
            cutover_time - timedelta(seconds=window_seconds)
            if cutover_time
            else starting
        )
        packets_df, ticks_df = archive_topic(
            run, topic, archive, start_position, skew_seconds, attribute_by_registry
        )
        traffic_df = exclude_protocols(packets_df)
        post_cutover_df = (
            traffic_df.filter(col("arrival_time") >= cutover_time)
            if cutover_time
            else traffic_df
        )
        minute_stats_df = lateness.windows(run, post_cutover_df, ticks_df, CONNECTION)
        _write_minute_stats(
            run, minute_stats_df, tables, detector, [tables.traffic_anomalies, alerts]
        )
        _write_destination_stats(
            run,
            lateness.windows(
                run,
                traffic_df,
                ticks_df,
                ["second_party"],
                window_seconds,
                slide_seconds,
            ),
            tables,
            cutover_time,
        )


def monitor_mac_traffic(
    run: StreamRun,
    topic: Topic,
    archive: str,
    tables: TrafficTables,
    min_score: float = HighTraffic.min_score,
    starting: StartingPosition | Cutover = "earliest",
    skew_seconds: int = CLOCK_SKEW_SECONDS,
    ttl_seconds: int | None = None,
) -> None:
    """Populate the tables by MAC address, which needs no registry, and flag anomalous minutes by z-score.

    The source MAC is used as the subscriber and the destination MAC as the second party. Destination statistics use
    one-minute tumbling windows. Otherwise this behaves like `monitor_traffic`.
    """

    def attribute_by_mac(messages_df: DataFrame) -> DataFrame:
        return messages_df.withColumns(
            {"subscriber": col("source_mac"), "second_party": col("dest_mac")}
        )

    detector = Detector(
        [HighTraffic(min_score)],
        starting if isinstance(starting, Cutover) else None,
        ttl_seconds,
    )
    with run:
        packets_df, ticks_df = archive_topic(
            run,
            topic,
            archive,
            detector.cut(run) or starting,
            skew_seconds,
            attribute_by_mac,
        )
        aggregate_per_minute = partial(
            lateness.windows, run, valid_packets(packets_df), ticks_df
        )
        _write_minute_stats(
            run,
            aggregate_per_minute(CONNECTION),
            tables,
            detector,
            [tables.traffic_anomalies],
        )
        _write_destination_stats(run, aggregate_per_minute(["second_party"]), tables)


def _write_minute_stats(
    run: StreamRun,
    minute_stats_df: DataFrame,
    tables: TrafficTables,
    detector: Detector,
    sinks: Sequence[CorrectableSink],
) -> None:
    def write_batch(readings_df: DataFrame, batch: Batch) -> None:
        initial_df = readings_df.filter("is_first")
        revised_df = readings_df.filter("NOT is_first")
        writes = [
            (tables.subscriber_stats.append, initial_df),
            *((sink.append, detector.judge(initial_df)) for sink in sinks),
        ]
        if not revised_df.isEmpty():
            late_totals_df = revised_df.filter(
                (col(WEIGHT) > 0) & (col("sample_time") == col("record_timestamp"))
            )
            changes_df = net_changes(detector.judge(revised_df))
            writes += [
                (tables.subscriber_stats.correct, late_totals_df),
                *((sink.correct, changes_df) for sink in sinks),
            ]
        run_concurrently(
            run.spark, *(partial(write, df, batch) for write, df in writes)
        )

    for table in tables:
        if isinstance(table, FileTable):
            table.create()
    run.each_staged_batch(
        "subscribers", detector.readings(run, minute_stats_df, "known_at"), write_batch
    )


def _write_destination_stats(
    run: StreamRun,
    windows_df: DataFrame,
    tables: TrafficTables,
    cutover_time: datetime | None = None,
) -> None:
    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        post_cutover_df = (
            batch_df.filter(col("record_timestamp") > cutover_time)
            if cutover_time
            else batch_df
        )
        tables.global_stats.append(
            post_cutover_df.filter("known_at = record_timestamp"), batch
        )
        if not (
            late_df := post_cutover_df.filter("known_at > record_timestamp")
        ).isEmpty():
            tables.global_stats.correct(late_df, batch)

    run.each_staged_batch("destinations", windows_df, write_batch)
