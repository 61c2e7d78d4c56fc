"""Order-dependent calculations per key that never send a key's whole history to one task."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    floor,
    from_json,
    last,
    lead,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_element_at,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)

from wiretone.functions.binding import let
from wiretone.functions.times import DAY, HOUR, floor_time
from wiretone.plans.lookups import lookup_join
from wiretone.schemas import TIME

RANGES_PER_PARTITION = 8
MAX_RANGES = 16_384
SAMPLES_PER_RANGE = 16


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    amounts: Mapping[str, Column],
    row_count: int | None = None,
) -> DataFrame:
    """Add the cumulative sum of each of `amounts` per key. Keys, amounts and the bigint `order_by` must not be null.

    Rows are partitioned into ranges of about equal size, so a hot key spans many ranges while a typical key fits in
    one. Each range is summed independently and then offset by the totals of the key's earlier ranges. Only keys that
    cross a range boundary need an offset, which limits the broadcast offsets to two rows per boundary.

    `row_count` only sizes the sample used to pick the boundaries; pass it when it is cheaper to get than `df.count()`.
    """
    key_hash = xxhash64(*keys)
    sort_key = array(key_hash, *order_by)
    bounds = _compute_range_bounds(
        df, sort_key, df.count() if row_count is None else row_count
    )
    is_split = key_hash.isin(sorted({bound[0] for bound in bounds}))
    with_range = df.withColumn(
        "_range", when(is_split, _find_range_index(sort_key, bounds)).otherwise(0)
    )

    earlier_ranges = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        with_range.filter(is_split)
        .groupBy(*keys, "_range")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *keys,
            "_range",
            *(
                F.sum(name).over(earlier_ranges).alias(f"_before_{name}")
                for name in amounts
            ),
        )
    )
    within_range = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = [
        (F.sum(amount).over(within_range) + coalesce(f"_before_{name}", lit(0))).alias(
            name
        )
        for name, amount in amounts.items()
    ]
    return with_range.join(broadcast(offsets), [*keys, "_range"], "left").select(
        *df.columns, *sums
    )


def _compute_range_bounds(
    df: DataFrame, sort_key: Column, row_count: int
) -> list[list[int]]:
    """Sample sorted boundaries that split the rows evenly. They affect only load balancing, never the sums."""
    num_ranges = min(
        RANGES_PER_PARTITION
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MAX_RANGES,
    )
    fraction = min(1.0, num_ranges * SAMPLES_PER_RANGE / max(row_count, 1))
    sample = sorted(
        row[0] for row in df.select(sort_key).sample(fraction, seed=0).collect()
    )
    return sample[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]


def _find_range_index(sort_key: Column, bounds: list[list[int]]) -> Column:
    """Count the sorted `bounds` that are less than or equal to `sort_key`, using binary search."""
    bounds_array = from_json(lit(json.dumps(bounds)), "array<array<bigint>>")
    strides = lit(
        [1 << bit for bit in reversed(range(max(len(bounds).bit_length(), 1)))]
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return when(
                try_element_at(bounds_array, index + stride) <= target, index + stride
            ).otherwise(index)

        return aggregate(strides, lit(0), advance)

    return let(sort_key, binary_search)


def range_bucket_id(df: DataFrame, order_col: str, num_buckets: int) -> Column:
    """Return each row's zero-based bucket among `num_buckets` quantile ranges of a bigint or timestamp `order_col`."""
    if num_buckets == 1:
        return lit(0)
    sort_key = (
        unix_micros(order_col)
        if df.schema[order_col].dataType == TIME
        else col(order_col)
    )
    bounds = df.select(
        percentile_approx(sort_key, [n / num_buckets for n in range(1, num_buckets)])
    ).first()[0]
    return _find_range_index(array(sort_key), [[bound] for bound in bounds or []])


def add_rolling_metrics(
    samples: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: int,
    metrics: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window `metrics` over at most `lookback` preceding rows. A key must have at most one sample per timestamp.

    Metrics are first computed per key and day, which is correct for all but each day's first `lookback` rows. Those are
    recomputed over only the first and last `lookback` rows of every day, which always include their preceding rows.
    """
    within_day = Window.partitionBy(*keys, "_day").orderBy(time_col)
    across_days = Window.partitionBy(*keys).orderBy(time_col)
    flagged = samples.withColumn("_day", floor_time(time_col, DAY)).withColumns(
        {
            "_opens_day": row_number().over(within_day) <= lookback,
            "_closes_day": lead(time_col, lookback).over(within_day).isNull(),
        }
    )
    is_day_start = col("_opens_day")
    rest_of_day = flagged.withColumns(metrics(within_day)).filter(~is_day_start)
    day_start = (
        flagged.filter(is_day_start | col("_closes_day"))
        .withColumns(metrics(across_days))
        .filter(is_day_start)
    )
    return rest_of_day.unionByName(day_start).drop("_day", "_opens_day", "_closes_day")


def as_of_join(
    events: DataFrame, history: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Add `value_col` from the latest `history` row with the same key at or before each event, or null if none exists.

    Both sides must have `key_col` and `time_col`; timestamp ties in `history` resolve to the greatest value. The sides
    are merged into one timeline of distinct timestamps and forward-filled in hourly partitions, so the cost grows with
    the sum of their sizes rather than the product.
    """
    readings = history.select(
        key_col,
        time_col,
        struct(time_col, value_col).alias("_reading"),
        lit(False).alias("_asked"),
    )
    event_times = events.select(key_col, time_col, lit(True).alias("_asked"))
    agg_exprs = F.max("_reading").alias("_reading"), F.max("_asked").alias("_asked")
    timeline = (
        readings.unionByName(event_times, allowMissingColumns=True)
        .filter(col(time_col).isNotNull())
        .groupBy(key_col, time_col)
        .agg(*agg_exprs)
        # With a nullable hour, Catalyst would filter only one use of the timeline and so compute it twice.
        .withColumn("_hour", coalesce(floor(unix_seconds(time_col) / HOUR), lit(0)))
    )
    last_reading = last("_reading", ignorenulls=True)
    earlier_hours = (
        Window.partitionBy(key_col)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_readings = (
        timeline.groupBy(key_col, "_hour")
        .agg(*agg_exprs)
        .withColumn("_carried", last_reading.over(earlier_hours))
        .filter("_asked")
        .select(key_col, "_hour", "_carried")
    )
    within_hour = (
        Window.partitionBy(key_col, "_hour")
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    as_of_values = (
        timeline.withColumn("_reading", last_reading.over(within_hour))
        .filter("_asked")
        .join(prior_readings, [key_col, "_hour"])
        .select(
            key_col,
            time_col,
            coalesce("_reading", "_carried")[value_col].alias(value_col),
        )
    )
    return lookup_join(
        events, as_of_values, [key_col, time_col], spread_by=events.columns, salts=4
    )
