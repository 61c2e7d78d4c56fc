"""Rolling traffic baselines computed over each connection's previous active minutes.

A sample is a connection's `bytes` at one timestamp. Inactive minutes are not gap-filled and samples never expire, so
the history is the previous N samples, regardless of their age or whether they were anomalous.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    size,
    sqrt,
    stddev_pop,
    timestamp_micros,
    unix_micros,
)

from wiretone.functions.text import or_default
from wiretone.functions.times import as_utc
from wiretone.operators.grains import minute_rows, with_grain
from wiretone.plans.ordered import add_rolling_metrics
from wiretone.plans.ranking import top_per_key
from wiretone.schemas import CONNECTION

HISTORY_SIZE = 10
MIN_HISTORY = 3


def stored_samples(stats: DataFrame) -> DataFrame:
    """Deduplicate samples by connection and `record_timestamp`, keeping the maximum `bytes`.

    Restarts write duplicate rows. Compacted hourly rows are excluded.
    """
    return (
        minute_rows(stats)
        .groupBy("record_timestamp", *CONNECTION)
        .agg(F.max("bytes").alias("bytes"))
    )


def last_samples(stats: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the stored samples in each connection's history as of `cutoff`, regardless of age.

    Compacted hourly rows are expanded into synthetic samples holding the mean bytes of their source rows, so that a
    connection that has since been inactive still has a history.
    """
    prior_stats = with_grain(stats.filter(col("record_timestamp") <= as_utc(cutoff)))
    num_samples = least("source_rows", lit(HISTORY_SIZE))
    exploded = prior_stats.filter("grain = 'hour'").withColumn(
        "nth", explode(sequence(-num_samples, lit(-1)))
    )
    synthetic_samples = exploded.select(
        timestamp_micros(unix_micros("record_timestamp") + col("nth")).alias(
            "record_timestamp"
        ),
        *CONNECTION,
        expr("bytes div source_rows").alias("bytes"),
    )
    samples = stored_samples(prior_stats).unionByName(synthetic_samples)
    return top_per_key(
        samples, CONNECTION, [desc("record_timestamp")], HISTORY_SIZE
    ).drop("rank")


def history_length(window_spec: WindowSpec, history_size: int) -> Column:
    """Return the number of preceding samples, capped at `history_size`."""
    return least(row_number().over(window_spec) - 1, lit(history_size))


def history_mean(column: str, window_spec: WindowSpec, history_size: int) -> Column:
    """Return the mean of an integer column over the previous `history_size` samples, or 0 if there are none.

    The sum is exact, so rules evaluate correctly at their thresholds. It is computed as the difference of two
    cumulative sums, because Spark re-aggregates a sliding frame for every row.
    """

    def cumsum(offset: int) -> Column:
        return or_default(
            F.sum(column).over(
                window_spec.rowsBetween(Window.unboundedPreceding, offset)
            ),
            0,
        )

    return (cumsum(-1) - cumsum(-1 - history_size)) / greatest(
        history_length(window_spec, history_size), lit(1)
    )


def rolling_baseline(
    samples: DataFrame,
    time_col: str,
    history_size: int = HISTORY_SIZE,
    more: Callable[[WindowSpec], dict[str, Column]] | None = None,
) -> DataFrame:
    """Add `sample_count`, `avg_bytes`, `stddev_bytes` and, if `packets` exists, `avg_packets` over prior samples.

    `more` builds additional columns over the connection's window and may look back at most `history_size` rows.
    """

    def build_metrics(window_spec: WindowSpec) -> dict[str, Column]:
        metrics = {
            "sample_count": history_length(window_spec, history_size),
            "avg_bytes": history_mean("bytes", window_spec, history_size),
            "stddev_bytes": or_default(
                stddev_pop("bytes").over(window_spec.rowsBetween(-history_size, -1)),
                0.0,
            ),
        }
        if "packets" in samples.columns:
            metrics["avg_packets"] = history_mean("packets", window_spec, history_size)
        return metrics | (more(window_spec) if more else {})

    return add_rolling_metrics(
        samples, CONNECTION, time_col, history_size, build_metrics
    )


def baseline_from_history(samples: DataFrame) -> DataFrame:
    """Compute the same baseline as `rolling_baseline` from a `history` array column of previous byte counts."""
    divisor = greatest("sample_count", lit(1))
    total = aggregate("history", lit(0).cast("long"), lambda acc, x: acc + x)
    sum_squared_deviations = aggregate(
        "history", lit(0.0), lambda acc, x: acc + (x - col("avg_bytes")) ** 2
    )
    return (
        samples.withColumn("sample_count", size("history"))
        .withColumn("avg_bytes", total / divisor)
        .withColumn("stddev_bytes", sqrt(sum_squared_deviations / divisor))
    )
