"""Approximate traffic statistics using fixed-size, mergeable sketches instead of one row per distinct value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from wiretone.functions.times import DAY, floor_time
from wiretone.operators.grains import minute_rows
from wiretone.schemas import BINARY, LONG, TEXT, TIME, struct

REACH_SUMMARIES = struct(
    record_timestamp=TIME, second_party=TEXT, bytes=LONG, subscribers=BINARY
)

# 2**13 registers: at most 8 KB per sketch, with a standard error of about 1.2%.
REACH_PRECISION = 13


def daily_reach_summaries(stats: DataFrame) -> DataFrame:
    """Compute exact byte totals and a HyperLogLog sketch of subscribers per UTC day and second party."""
    # The sketch skips empty strings, so names are hashed first.
    sketch = hll_sketch_agg(xxhash64("subscriber"), REACH_PRECISION)
    day = floor_time("record_timestamp", DAY).alias("record_timestamp")
    return stats.groupBy(day, "second_party").agg(
        F.sum("bytes").alias("bytes"), sketch.alias("subscribers")
    )


def destination_reach(summaries: DataFrame) -> DataFrame:
    """Merge the given daily summaries into total bytes and approximate distinct subscribers per second party."""
    return summaries.groupBy("second_party").agg(
        F.sum("bytes").alias("total_bytes"),
        hll_sketch_estimate(hll_union_agg("subscribers")).alias("unique_subscribers"),
    )


def bytes_quantiles(stats: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each subscriber's median, 95th and 99th percentile of bytes per connection per minute."""
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        "bytes", [percentile / 100 for percentile in percentiles], int(1 / rank_error)
    )
    return (
        minute_rows(stats)
        .groupBy("subscriber")
        .agg(
            count("*").alias("row_count"),
            *(
                quantiles[index].alias(f"p{percentile}_bytes")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(packets: DataFrame, inverse_support: int = 100) -> DataFrame:
    """Return the source IPs that account for at least `1 / inverse_support` of the packets.

    A frequent-items pass with `2 * inverse_support` counters finds candidates with no false negatives. A second pass
    counts only those candidates, so the reported counts are exact.
    """
    senders = packets.filter(col("source_ip") != "").select("source_ip")
    candidates = senders.freqItems(["source_ip"], 0.5 / inverse_support).first()[0]
    candidate_ip = when(col("source_ip").isin(candidates), col("source_ip")).alias(
        "source_ip"
    )
    counts = senders.groupBy(candidate_ip).agg(count("*").alias("estimated_packets"))
    # The unpartitioned window holds only one row per candidate, plus one for all other IPs.
    counts_with_total = counts.withColumn(
        "total_packets", F.sum("estimated_packets").over(Window.partitionBy())
    )
    is_heavy_hitter = col("estimated_packets") * inverse_support >= col("total_packets")
    return counts_with_total.filter(col("source_ip").isNotNull() & is_heavy_hitter)
