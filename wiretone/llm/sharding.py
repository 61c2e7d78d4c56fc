"""Permute rows uniformly at random and split them into equal-sized shards, using a single shuffle of the data.

See Gustedt, "Efficient sampling of random permutations": if the row counts sent from each source to each target follow
the multivariate hypergeometric distribution, permuting locally before and after makes every order equally likely.
"""

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_distinct,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wiretone.llm.frames import unused_name
from wiretone.plans.ordered import running_sums
from wiretone.plans.workspace import materialize, new_scratch_path
from wiretone.sources.files import Folder

# `monotonically_increasing_id` stores the row index in this many low bits, and the partition id in the upper bits.
ROW_BITS = 33
# Spark pads part file numbers to five digits, so with more tasks the file names would not sort in slot order.
MAX_TASKS = 100_000


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, matrix_side: int = 2048
) -> DataFrame:
    """Assign each row a zero-based `shard` and a zero-based, gapless `slot` in it. Shard sizes differ by at most one.

    Assignment ignores row values, so nulls, long texts and duplicates need no special handling and there are no hot
    keys. With fewer rows than shards, the last shards are empty. Empty input gives empty output. The order is
    deterministic for the same seed and input partitions.

    Each shard is split into cells of consecutive slots, so that it does not have to fit in one task. The communication
    matrix is broadcast, so it is capped at `matrix_side` squared entries, or one per shard. If the input has more
    partitions, the matrix is only the first sampling stage: partitions share a source, tasks share a cell, and the
    executors split the counts at random. Parallelism on both sides of the shuffle therefore scales with the input, and
    the permutation stays uniform.
    """
    if min(num_shards, matrix_side) < 1:
        raise ValueError("shards and matrix_side must be at least 1")
    row_id, cell_id, task_id, bounds, first_slot = map(
        unused_name, ("origin", "cell", "task", "bounds", "first_slot")
    )
    keyed = df.withColumn(row_id, xxhash64(lit(seed), monotonically_increasing_id()))
    # Materialize so that the counts below still match the rows if tasks are retried.
    permuted = materialize(
        keyed.sortWithinPartitions(row_id).withColumn(
            row_id, monotonically_increasing_id()
        ),
        "mixed",
    )

    def random_key(salt: str) -> Column:
        # The hash is a bijection on 64-bit integers, so every row gets a unique key.
        return xxhash64(lit(seed), lit(salt), row_id)

    partition_id = shiftright(row_id, ROW_BITS)
    sort_key = col(row_id) % 2**ROW_BITS
    source = (
        partition_id % max(1, matrix_side**2 // max(matrix_side, num_shards))
    ).alias("source")
    source_stats = sorted(
        permuted.groupBy(source)
        .agg(F.count("*"), count_distinct(partition_id))
        .collect()
    )
    source_sizes = {src: size for src, size, _ in source_stats}
    num_partitions = sum(n for *_, n in source_stats)
    total_rows = sum(source_sizes.values())

    num_cells = num_shards * _split_factor(
        num_shards, wanted=num_partitions, most=matrix_side
    )
    # Cell c belongs to shard c % num_shards. The first `remainder` cells get an extra row, which also balances shards.
    cell_size, remainder = divmod(total_rows, num_cells)
    matrix = sample_communication_matrix(
        list(source_sizes.values()),
        cell_size + (np.arange(num_cells) < remainder),
        seed,
    )
    bounds_df = _build_bounds_table(df.sparkSession, list(source_sizes), matrix)
    if num_partitions > len(source_stats):
        sort_key = random_key("turn")
        bounds_df = _rank_bounds_to_sort_keys(
            bounds_df, permuted.select(source, sort_key.alias("lot")), total_rows
        )
    routed = permuted.join(
        broadcast(bounds_df.select(struct("*").alias(bounds))),
        source == col(bounds)["source"],
    )
    routed = routed.withColumn(cell_id, lit(0))
    for bit in reversed(range(num_cells.bit_length())):
        candidate_cell = col(cell_id) + 2**bit
        meets_lower_bound = get(col(bounds)["first_turns"], candidate_cell) <= sort_key
        routed = routed.withColumn(
            cell_id, when(meets_lower_bound, candidate_cell).otherwise(col(cell_id))
        )

    tasks_per_cell = _split_factor(num_cells, wanted=num_partitions, most=MAX_TASKS)
    shard = col(cell_id) % num_shards
    routed = routed.drop(bounds).withColumn(
        task_id,
        (col(cell_id) * tasks_per_cell + pmod(random_key("task"), tasks_per_cell)).cast(
            "int"
        ),
    )
    task_sizes = routed.groupBy(shard.alias("shard"), task_id).count()
    task_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(task_id)
    ) - col("count")
    first_slots = materialize(
        task_sizes.select(task_id, task_offset.alias(first_slot)), "first-slots"
    )
    # An inner join would push a null check down through the binary search above, tripling its size with each bit.
    shuffled = routed.repartitionById(num_cells * tasks_per_cell, task_id).join(
        broadcast(first_slots), task_id, "left"
    )
    rank_in_task = row_number().over(
        Window.partitionBy(task_id).orderBy(random_key("slot"))
    )
    sharded = shuffled.withColumns(
        {"shard": shard, "slot": col(first_slot) + rank_in_task - 1}
    )
    return sharded.drop(row_id, cell_id, task_id, first_slot)


def _split_factor(count: int, wanted: int, most: int) -> int:
    """Return how many ways to split each of `count` items to get `wanted` parts, capped at `most` parts if possible."""
    return max(1, min(math.ceil(wanted / count), most // count))


def sample_communication_matrix(
    source_sizes: list[int], target_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Sample how many rows each source sends to each target, drawing from the targets' remaining capacity."""
    rng = np.random.default_rng(seed)
    remaining_capacity = np.array(target_sizes, np.int64)
    matrix = np.zeros((len(source_sizes), len(remaining_capacity)), np.int64)
    for row, size in zip(matrix, source_sizes):
        row[:] = _draw_without_replacement(rng, remaining_capacity, size)
        remaining_capacity -= row
    return matrix


def _draw_without_replacement(
    rng: np.random.Generator, capacities: np.ndarray, wanted: int
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample. NumPy's implementation is limited to a population of one billion.

    Each iteration selects free slots, or releases selected ones, independently and with equal probability, until
    exactly `wanted` are selected. All slots are treated symmetrically, so every subset of that size is equally likely.
    """
    selected = np.zeros_like(capacities)
    while deficit := wanted - selected.sum():
        pool = capacities - selected if deficit > 0 else selected
        selected += np.sign(deficit) * rng.binomial(pool, abs(deficit) / pool.sum())
    return selected


def _build_bounds_table(
    spark: SparkSession, sources: list[int], matrix: np.ndarray
) -> DataFrame:
    """Build a lookup table with the rank, within each `source`, of the first row routed to each cell."""
    start_ranks = (np.cumsum(matrix, axis=1) - matrix).tolist()
    lines = (
        json.dumps({"source": source, "first_turns": ranks})
        for source, ranks in zip(sources, start_ranks)
    )
    folder = Folder(spark, new_scratch_path(spark, "communication-matrix"))
    folder.publish_text("matrix.json", "\n".join(lines))
    return spark.read.schema("source long, first_turns array<long>").json(folder.path)


def _rank_bounds_to_sort_keys(
    bounds: DataFrame, sort_keys: DataFrame, row_count: int
) -> DataFrame:
    """Replace each rank bound with the sort key (`lot`) at that rank, for sources that span several partitions.

    Only the keys are sorted. Splitting at these keys divides a source's counts among its partitions hypergeometrically.
    """
    ranked = running_sums(
        sort_keys, ["source"], [col("lot")], {"nth": lit(1)}, row_count
    )
    split_ranks = bounds.select("source", explode("first_turns").alias("rank"))
    splits = split_ranks.join(
        ranked.withColumn("rank", col("nth") - 1), ["source", "rank"]
    )
    return materialize(
        splits.groupBy("source").agg(
            sort_array(collect_list("lot")).alias("first_turns")
        ),
        "cuts",
    )


def write_shards(sharded: DataFrame, output_path: str) -> None:
    """Write the result of `shuffle_into_shards` as Parquet, partitioned by shard. File names sort in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )
