"""Roll up old subscriber statistics from minute to hourly grain."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wiretone.functions.times import HOUR, as_utc, floor_time
from wiretone.operators.grains import minute_rows
from wiretone.schemas import CONNECTION, SUBSCRIBER_STATS
from wiretone.sources.datasets import open_writable_table


def roll_up_old_rows(stats: DataFrame, cutoff: datetime) -> DataFrame:
    """Aggregate rows before `cutoff` by hour and connection, leaving the rest unchanged. The rollup is idempotent."""
    is_before_cutoff = col("record_timestamp") < as_utc(cutoff)
    hour_keys = lit("hour").alias("grain"), floor_time("record_timestamp", HOUR).alias(
        "record_timestamp"
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("bytes", "source_rows")]
    hourly_stats = (
        stats.filter(is_before_cutoff)
        .groupBy(*hour_keys, *CONNECTION)
        .agg(F.max("last_seen").alias("last_seen"), *sum_aggs)
    )
    return hourly_stats.unionByName(stats.filter(~is_before_cutoff))


def compact_stats(spark: SparkSession, data_dir: str, cutoff: datetime) -> DataFrame:
    """Roll up the stored subscriber statistics before `cutoff` in place, and return the full table.

    Only date partitions that still have minute rows to roll up are rewritten. Reports weight each hourly row by its
    `source_rows`. Baselines and quantiles are defined at minute grain, so they exclude hourly rows.
    """
    table = open_writable_table(spark, data_dir, "subscriber_stats")
    eligible_rows = minute_rows(table.read()).filter(
        col("record_timestamp") < as_utc(cutoff)
    )
    if dates := table.dates_of(eligible_rows):
        table.rewrite(
            lambda existing: roll_up_old_rows(table.typed(existing), cutoff), dates
        )
    return table.read().select("grain", *SUBSCRIBER_STATS.names, "source_rows")
