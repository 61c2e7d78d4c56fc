"""Distributed suffix array and longest common prefix (LCP) construction, using only built-in Spark functions.

The input is a materialized table of integer sequences of any total length, with one row per non-negative `symbol`. Each
sequence has consecutive `position` values and is identified by its `end`, the position after its last symbol.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    spark_partition_id,
    struct,
    when,
    zip_with,
)

from wiretone.llm.frames import SaveTable, skew_aware_lookup_join


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("end").orderBy("position")


def suffix_array(symbols: DataFrame, save: SaveTable) -> DataFrame:
    """Return each suffix's `position`, its `index` in sorted order, and its `lcp` with the previous suffix.

    Suffixes stop at the end of their sequence. Equal suffixes are ordered by position.
    """
    ranked = _rank_by_doubling(symbols, save).orderBy("ranks", "position")
    return _compute_lcp(_with_global_index(ranked, save), symbols, save)


def _rank_by_doubling(symbols: DataFrame, save: SaveTable) -> DataFrame:
    """Rank each suffix by its first 1, 2, 4, ... symbols while it is tied. Sorting by `ranks` gives suffix order.

    A sequence is excluded once none of its suffixes is tied, so later passes only process long repeats. Ranks are
    assigned to distinct pairs and joined back, so that a frequent prefix does not send all its suffixes to one task.
    """
    suffixes = symbols.select(
        "position",
        "end",
        lag("symbol").over(_sequence_window()).alias("preceded_by"),
        col("symbol").alias("rank"),
        array("symbol").alias("ranks"),
        lit(True).alias("is_tied"),
    )
    has_ties = F.max("is_tied").over(
        _sequence_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    pair_columns = ["rank", "next_rank"]
    resolved_dfs = []
    prefix_length = 1
    while True:
        next_rank = lead("rank", prefix_length, -1).over(_sequence_window())
        suffixes = save(
            suffixes.withColumns({"next_rank": next_rank, "is_open": has_ties}),
            "suffixes",
        )
        resolved_dfs.append(
            suffixes.filter("NOT is_open").select(
                "position", "end", "preceded_by", "ranks"
            )
        )
        suffixes = suffixes.filter("is_open")
        if suffixes.isEmpty():
            return reduce(DataFrame.union, resolved_dfs)
        rank_pairs = (
            suffixes.groupBy(pair_columns)
            .agg(count("*").alias("copies"))
            .orderBy(pair_columns)
        )
        rank_pairs = save(
            rank_pairs.withColumn("pair_rank", monotonically_increasing_id()),
            "rank-pairs",
        )
        prefix_length *= 2
        suffixes = skew_aware_lookup_join(
            suffixes, rank_pairs, pair_columns, spread_by="position"
        ).select(
            "position",
            "end",
            "preceded_by",
            col("pair_rank").alias("rank"),
            expr("IF(is_tied, array_append(ranks, pair_rank), ranks)").alias("ranks"),
            (
                (col("copies") > 1) & (col("end") - col("position") >= prefix_length)
            ).alias("is_tied"),
        )


def _with_global_index(sorted_df: DataFrame, save: SaveTable) -> DataFrame:
    """Add a gapless `index` to sorted rows. Only one count per partition is gathered and broadcast."""
    df = sorted_df.withColumns(
        {"part": spark_partition_id(), "slot": monotonically_increasing_id()}
    )
    df = save(df, "sorted-suffixes")
    partition_stats = df.groupBy("part").agg(
        count("*").alias("size"), F.max("slot").alias("last_slot")
    )
    offsets = partition_stats.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - 1 - col("last_slot")).alias(
            "shift"
        ),
    )
    indexed = df.join(broadcast(offsets), "part").withColumn(
        "index", col("slot") + col("shift")
    )
    return indexed.drop("part", "slot", "shift")


def _compute_lcp(suffixes: DataFrame, symbols: DataFrame, save: SaveTable) -> DataFrame:
    """Compute the LCP of adjacent suffixes: bound it within a factor of two by shared ranks, then compare symbols.

    Adjacent suffixes preceded by the same symbol need no comparison, because their LCP is one less than that of the
    suffixes starting at that symbol. This leaves at most n log n symbols to compare (Kärkkäinen et al., "Permuted
    Longest-Common-Prefix Array").
    """
    previous = suffixes.select(
        (col("index") + 1).alias("index"), struct("*").alias("other")
    )
    shared_ranks = size(
        F.filter(
            zip_with("ranks", "other.ranks", lambda a, b: a == b),
            lambda is_equal: is_equal,
        )
    )
    neighbours = suffixes.join(previous, "index", "left").withColumn(
        "shared", greatest(shared_ranks, lit(0))
    )
    upper_bound = expr("shiftleft(1L, shared)")
    max_lcp = least(
        upper_bound - 1,
        col("end") - col("position"),
        col("other.end") - col("other.position"),
    )
    neighbours = neighbours.select(
        "position",
        "end",
        "index",
        col("other.position").alias("other_position"),
        least(shiftright(upper_bound, 1), max_lcp).alias("at_least"),
        max_lcp.alias("at_most"),
        coalesce(col("preceded_by") == col("other.preceded_by"), lit(False)).alias(
            "is_reducible"
        ),
    )
    neighbours = save(neighbours, "neighbouring-suffixes")

    key_columns = ["position", "end", "index"]
    is_lcp_known = col("at_least") == col("at_most")
    needs_comparison = ~is_lcp_known & ~col("is_reducible")
    offset = explode(sequence("at_least", col("at_most") - 1))
    comparisons = neighbours.filter(needs_comparison).withColumn("step", offset)
    for side in ("position", "other_position"):
        symbol_lookup = symbols.select(
            col("position").alias("at"), col("symbol").alias(f"symbol_at_{side}")
        )
        comparisons = comparisons.withColumn("at", col(side) + col("step")).join(
            symbol_lookup, "at"
        )
    is_mismatch = col("symbol_at_position") != col("symbol_at_other_position")
    computed_lcps = comparisons.groupBy(key_columns).agg(
        F.min(when(is_mismatch, col("step")).otherwise(col("at_most"))).alias("lcp")
    )
    lcps = computed_lcps.union(
        neighbours.filter(~needs_comparison).select(
            *key_columns, when(is_lcp_known, col("at_most"))
        )
    )
    running_window = _sequence_window().rowsBetween(Window.unboundedPreceding, 0)
    match_end = last(col("position") + col("lcp"), ignorenulls=True).over(
        running_window
    )
    return lcps.select("position", "index", (match_end - col("position")).alias("lcp"))


def lcp_intervals(suffixes: DataFrame, depths: Sequence[int]) -> DataFrame:
    """Add `intervals` to a materialized suffix array: for each depth, the first index sharing a prefix of that length.

    The array is partitioned into blocks of about sqrt(n) rows, and one value per block is carried forward to the next,
    so that intervals can be arbitrarily large.
    """
    df = suffixes.withColumn(
        "block", floor(col("index") / (math.isqrt(suffixes.count()) + 1))
    )
    starts = {
        f"start_{depth}": when(col("lcp") < depth, col("index")) for depth in depths
    }
    blocks = df.groupBy("block").agg(
        *(F.max(start).alias(name) for name, start in starts.items())
    )
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev_starts = blocks.withColumns(
        {name: F.max(name).over(preceding_blocks) for name in starts}
    )
    block_window = (
        Window.partitionBy("block")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    intervals = array(
        *(
            coalesce(F.max(start).over(block_window), name)
            for name, start in starts.items()
        )
    )
    return (
        df.join(broadcast(prev_starts), "block")
        .withColumn("intervals", intervals)
        .drop("block", *starts)
    )
