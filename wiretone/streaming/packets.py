"""Event-time (capture time) streaming jobs over Parquet files of packets delivered in arrival order.

Lateness is determined by each packet's own lag rather than by Spark's current watermark, so the results do not depend
on batch sizes or restarts. The watermark only bounds the state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from wiretone.functions.times import utc_date
from wiretone.operators import rollups
from wiretone.operators.attribution import user_traffic
from wiretone.operators.filters import ALLOWED_LAG_SECONDS, is_late, is_on_time
from wiretone.schemas import (
    CAPTURED_FIELDS,
    CONNECTION,
    DATE_COLUMN,
    LONG,
    PACKETS,
    TEXT,
    TIME,
    struct,
)
from wiretone.sources.corrections import aggregate_merge
from wiretone.sources.tables import Batch, FileTable
from wiretone.streaming.runs import StreamRun

_WINDOW_BOUNDS = struct(window_start=TIME, window_end=TIME)
_TOTALS = struct(second_party=TEXT, packets=LONG, bytes=LONG, last_seen=TIME)
SUBSCRIBER_WINDOWS = struct(_WINDOW_BOUNDS, struct(subscriber=TEXT), _TOTALS)
DESTINATION_WINDOWS = struct(_WINDOW_BOUNDS, _TOTALS)


def stream_subscriber_windows(
    run: StreamRun,
    packet_folder: str,
    subscribers: DataFrame,
    target: str,
    allowed_lag: int = ALLOWED_LAG_SECONDS,
) -> None:
    """Append finalized per-minute totals by subscriber and second party to the Parquet table `target`."""
    traffic_df = _drop_late_packets(
        run,
        user_traffic(run.read_parquet(packet_folder, PACKETS), subscribers),
        allowed_lag,
    )
    _append_by_date(run, rollups.subscriber_windows(traffic_df), "window_start", target)


def stream_destination_windows(
    run: StreamRun,
    packet_folder: str,
    subscribers: DataFrame,
    target: str,
    allowed_lag: int = ALLOWED_LAG_SECONDS,
) -> None:
    """Append finalized sliding-window totals by second party to the Parquet table `target`."""
    traffic_df = _drop_late_packets(
        run,
        user_traffic(run.read_parquet(packet_folder, PACKETS), subscribers),
        allowed_lag,
    )
    _append_by_date(
        run, rollups.destination_windows(traffic_df), "window_start", target
    )


def stream_distinct_packets(
    run: StreamRun,
    packet_folder: str,
    target: str,
    allowed_lag: int = ALLOWED_LAG_SECONDS,
) -> None:
    """Deduplicate packets, appending each to the Parquet table `target` once no more duplicates can arrive on time.

    Uses `groupBy` instead of `dropDuplicates`, which on a stream would send an entire retry storm to a single task.
    """
    packets_df = _drop_late_packets(
        run, run.read_parquet(packet_folder, PACKETS), allowed_lag
    )
    _append_by_date(
        run,
        packets_df.groupBy(*CAPTURED_FIELDS).agg(count("*").alias("copies")),
        "event_time",
        target,
    )


def corrected_windows(spark: SparkSession, path: str) -> FileTable:
    """Return the target table for `stream_late_corrections`."""
    merge = aggregate_merge(
        [*_WINDOW_BOUNDS.names, *CONNECTION],
        packets=F.sum,
        bytes=F.sum,
        last_seen=F.max,
        late_packets=F.sum,
    )
    return FileTable(
        spark,
        path,
        struct(SUBSCRIBER_WINDOWS, late_packets=LONG),
        dated_by="window_start",
        merge=merge,
    )


def stream_late_corrections(
    run: StreamRun,
    packet_folder: str,
    subscribers: DataFrame,
    target: FileTable,
    allowed_lag: int = ALLOWED_LAG_SECONDS,
) -> None:
    """Upsert per-minute totals into `target`, adding every packet to its window no matter how late it arrives."""

    def upsert_batch(traffic_df: DataFrame, batch: Batch) -> None:
        late_count = count_if(is_late(allowed_lag)).alias("late_packets")
        windows_df = rollups.with_window_bounds(
            rollups.aggregate_panes(
                traffic_df, CONNECTION, rollups.WINDOW_SECONDS, "event_time", late_count
            )
        )
        target.upsert(windows_df, batch)

    with run:
        run.each_batch(
            "corrections",
            user_traffic(run.read_parquet(packet_folder, PACKETS), subscribers),
            upsert_batch,
        )


def _drop_late_packets(
    run: StreamRun, packets_df: DataFrame, allowed_lag: int
) -> DataFrame:
    # Spark also drops rows exactly at the watermark, so add one second to the delay.
    return run.watermarked(
        packets_df.filter(is_on_time(allowed_lag)), "event_time", allowed_lag + 1
    )


def _append_by_date(run: StreamRun, df: DataFrame, time_col: str, target: str) -> None:
    writer = (
        df.withColumn(DATE_COLUMN, utc_date(time_col))
        .writeStream.format("parquet")
        .partitionBy(DATE_COLUMN)
    )
    with run:
        run.start("append", writer.option("path", str(target)))
