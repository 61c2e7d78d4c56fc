"""Streaming window aggregation that emits late packets as increments to their window instead of dropping them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, timestamp_micros, unix_micros

from wiretone.functions.times import floor_time, micros_between
from wiretone.operators import rollups
from wiretone.streaming.runs import StreamRun


def windows(
    run: StreamRun,
    traffic: DataFrame,
    ticks: DataFrame,
    keys: Sequence[str],
    seconds: int = rollups.WINDOW_SECONDS,
    slide: int | None = None,
    time: str = "arrival_time",
) -> DataFrame:
    """Aggregate archived traffic by `keys`, window on `time`, and `known_at`. The window end is `record_timestamp`.

    For packets counted before the window ends, `known_at` is the window end. Late packets are aggregated in the windows
    of their `counted_at`, separately from on-time packets, and then shifted back by their lateness. A packet whose
    `time` is in the future is not counted until then.
    """
    pane_seconds = slide or seconds
    group_keys = [*keys, "lateness"]
    timestamped_df = traffic.filter(col(time).isNotNull()).withColumn(
        "counted_at", greatest("counted_at", time)
    )
    lateness = micros_between(
        floor_time(time, pane_seconds), floor_time("counted_at", pane_seconds)
    )
    watermarked_df = run.watermarked(timestamped_df, "counted_at", 0, ticks).withColumn(
        "lateness", lateness
    )
    panes_df = rollups.aggregate_panes(
        watermarked_df, group_keys, pane_seconds, "counted_at"
    )
    windows_df = (
        rollups.panes_to_sliding_windows(panes_df, group_keys, seconds, slide)
        if slide
        else rollups.with_window_bounds(panes_df)
    )
    end_micros = unix_micros("window_end")
    timestamp_columns = {
        "known_at": timestamp_micros(end_micros),
        "window_end": timestamp_micros(end_micros - col("lateness")),
    }
    return rollups.as_stored_stats(windows_df.withColumns(timestamp_columns)).drop(
        "window_start", "window_end", "lateness"
    )
