"""Windowed packet and byte totals per key. The window aggregations support both batch and streaming input."""

from collections.abc import Sequence
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from wiretone.functions.text import or_default
from wiretone.functions.times import (
    MICROS,
    add_seconds,
    floor_time,
    micros_between,
    utc_date,
)
from wiretone.operators.filters import known_subscribers, valid_packets
from wiretone.schemas import CONNECTION, UNKNOWN

WINDOW_SECONDS = 60
DESTINATION_WINDOW_SECONDS = 600
DESTINATION_SLIDE_SECONDS = 30
SESSION_GAP_SECONDS = 300
# Number of consecutive sliding windows per key that are aggregated in the same partition.
WINDOWS_PER_SPAN = 2_048


def packet_bytes() -> Column:
    """Return the packet size in bytes, or 0 if unknown."""
    return or_default("frame_len", 0)


class Grain(Enum):
    """The granularity of a traffic row."""

    PACKET = auto()
    # Packets between two endpoints, pre-aggregated over one period: `packets` is the count, `frame_len` is the total
    # size, and `first_seen` and `event_time` bound the time range.
    FLOW = auto()

    def packet_count(self) -> Column:
        """Return the aggregate expression for a group's packet count."""
        return (F.sum("packets") if self is Grain.FLOW else count("*")).alias("packets")

    def first_seen(self) -> Column:
        """Return the aggregate expression for a group's earliest packet timestamp."""
        return F.min("first_seen" if self is Grain.FLOW else "event_time").alias(
            "first_seen"
        )


def packet_totals(grain: Grain = Grain.PACKET) -> list[Column]:
    """Return the `packets`, `bytes` and `last_seen` aggregate expressions for a group of packets or flows."""
    return [
        grain.packet_count(),
        F.sum(packet_bytes()).alias("bytes"),
        F.max("event_time").alias("last_seen"),
    ]


def merged_totals() -> list[Column]:
    """Return the aggregate expressions that merge partial `packet_totals` results."""
    return [
        F.sum("packets").alias("packets"),
        F.sum("bytes").alias("bytes"),
        F.max("last_seen").alias("last_seen"),
    ]


def aggregate_panes(
    packets: DataFrame,
    keys: Sequence[str],
    seconds: int,
    time: str = "event_time",
    *extra_aggs: Column,
    grain: Grain = Grain.PACKET,
) -> DataFrame:
    """Compute totals and `extra_aggs` per key and tumbling `window` of `seconds`, dropping rows with a null `time`."""
    return packets.groupBy(F.window(time, f"{seconds} seconds"), *keys).agg(
        *packet_totals(grain), *extra_aggs
    )


def merge_panes(panes: DataFrame, keys: Sequence[str], seconds: int) -> DataFrame:
    """Roll up panes to fewer keys or a multiple of their duration without rescanning the packets."""
    return panes.groupBy(F.window("window", f"{seconds} seconds"), *keys).agg(
        *merged_totals()
    )


def with_window_bounds(windows: DataFrame) -> DataFrame:
    """Flatten the `window` struct into `window_start` (inclusive) and `window_end` (exclusive)."""
    bounds = col("window.start").alias("window_start"), col("window.end").alias(
        "window_end"
    )
    return windows.select(*bounds, *windows.drop("window").columns)


def panes_to_sliding_windows(
    panes: DataFrame, keys: Sequence[str], seconds: int, slide: int
) -> DataFrame:
    """Aggregate panes of `slide` seconds into sliding windows of `seconds` that start every `slide` seconds.

    The cost of replicating a pane to its windows is independent of its packet count. In batch mode, panes are first
    repartitioned by key and time span so the exploded rows are aggregated within their partition.
    """
    if seconds % slide:
        raise ValueError(
            f"A window of {seconds} s is no multiple of its slide of {slide} s"
        )
    if panes.isStreaming:
        window = F.window("window", f"{seconds} seconds", f"{slide} seconds")
        return with_window_bounds(panes.groupBy(window, *keys).agg(*merged_totals()))
    # Streaming needs `window` for its watermark. Batch uses `explode`, which preserves partitioning and saves a shuffle.
    last_start = unix_seconds("window.start")
    span = WINDOWS_PER_SPAN * slide
    first_start = last_start - (seconds - slide)
    span_start = col("_span") * span
    spans = explode(sequence(floor(first_start / span), floor(last_start / span)))
    starts = sequence(
        greatest(first_start, span_start),
        least(last_start, span_start + span - slide),
        lit(slide),
    )
    exploded = (
        panes.withColumn("_span", spans)
        .repartition(*keys, "_span")
        .withColumn("_start", explode(starts))
    )
    windows = (
        exploded.groupBy("_start", "_span", *keys).agg(*merged_totals()).drop("_span")
    )
    start = timestamp_seconds("_start")
    bounds = start.alias("window_start"), add_seconds(start, seconds).alias(
        "window_end"
    )
    return windows.select(*bounds, *windows.drop("_start").columns)


def subscriber_windows(
    traffic: DataFrame,
    time: str = "event_time",
    seconds: int = WINDOW_SECONDS,
    grain: Grain = Grain.PACKET,
) -> DataFrame:
    """Aggregate traffic per subscriber and second party over tumbling windows (one minute by default)."""
    return with_window_bounds(
        aggregate_panes(traffic, CONNECTION, seconds, time, grain=grain)
    )


def destination_windows(
    traffic: DataFrame,
    time: str = "event_time",
    seconds: int = DESTINATION_WINDOW_SECONDS,
    slide: int = DESTINATION_SLIDE_SECONDS,
    grain: Grain = Grain.PACKET,
) -> DataFrame:
    """Aggregate traffic per second party over sliding windows.

    With the default ten-minute window and 30-second slide, each packet is counted in 20 rows.
    """
    return panes_to_sliding_windows(
        aggregate_panes(traffic, ["second_party"], slide, time, grain=grain),
        ["second_party"],
        seconds,
        slide,
    )


def mac_pair_windows(packets: DataFrame, time: str = "event_time") -> DataFrame:
    """Aggregate valid packets per minute, source MAC address and destination MAC address."""
    return with_window_bounds(
        aggregate_panes(
            valid_packets(packets), ["source_mac", "dest_mac"], WINDOW_SECONDS, time
        )
    )


def dest_mac_windows(packets: DataFrame, time: str = "event_time") -> DataFrame:
    """Aggregate valid packets per minute and destination MAC address."""
    return with_window_bounds(
        aggregate_panes(valid_packets(packets), ["dest_mac"], WINDOW_SECONDS, time)
    )


def as_stored_stats(windows: DataFrame) -> DataFrame:
    """Format windows for the stats tables: set `record_timestamp` to the window end and floor `last_seen` to seconds."""
    return windows.withColumns(
        {"record_timestamp": col("window_end"), "last_seen": floor_time("last_seen", 1)}
    )


def daily_usage(traffic: DataFrame, grain: Grain = Grain.PACKET) -> DataFrame:
    """Aggregate usage per UTC date, subscriber and device, split by direction. Unattributed traffic is excluded."""
    bytes_by_direction = [
        F.sum(
            when(col("traffic_type") == direction, packet_bytes()).otherwise(0)
        ).alias(f"bytes_{direction}")
        for direction in ("in", "out", "internal")
    ]
    return (
        known_subscribers(traffic)
        .filter(col("event_time").isNotNull())
        .groupBy(
            utc_date("event_time").alias("usage_date"),
            "subscriber",
            or_default("subscriber_machine", UNKNOWN).alias("subscriber_machine"),
        )
        .agg(
            grain.packet_count(),
            *bytes_by_direction,
            countDistinct("second_party").alias("second_parties"),
        )
    )


def connection_sessions(
    traffic: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    grain: Grain = Grain.PACKET,
) -> DataFrame:
    """Sessionize each connection, starting a new session after more than `gap_seconds` of inactivity.

    A time bucket of `gap_seconds` cannot contain packets from two sessions, so each bucket is pre-aggregated to one
    row. Only those rows are sorted, regardless of the connection's packet volume.
    """
    buckets = (
        traffic.filter(col("event_time").isNotNull())
        .groupBy(*CONNECTION, floor_time("event_time", gap_seconds))
        .agg(grain.first_seen(), *packet_totals(grain))
    )
    connection_window = Window.partitionBy(*CONNECTION).orderBy("first_seen")
    is_same_session = (
        micros_between(lag("last_seen").over(connection_window), "first_seen")
        <= gap_seconds * MICROS
    )
    sessionized = buckets.withColumn(
        "starts", when(is_same_session, 0).otherwise(1)
    ).withColumn(
        "session",
        F.sum("starts").over(
            connection_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    sessions = sessionized.groupBy(*CONNECTION, "session").agg(
        F.min("first_seen").alias("session_start"),
        F.max("last_seen").alias("session_end"),
        F.sum("packets").alias("packets"),
        F.sum("bytes").alias("bytes"),
    )
    return sessions.drop("session")
