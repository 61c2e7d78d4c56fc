"""All-pairs comparisons between the rows of a cell, partitioned into tiles of bounded size."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, explode, lit, pmod, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wiretone.plans.lookups import lookup_join
from wiretone.plans.workspace import materialize

# Rows per task from each side; the resulting score matrix takes 128 MB.
PROBES_PER_TILE = 2_048
TARGETS_PER_TILE = 8_192


def compare_within_cells(
    probes: DataFrame,
    targets: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Run `compare(probes, targets)` so that each probe is compared with each target in its `cell` exactly once.

    Both sides must have `cell` and `id` columns. Each cell is hash-partitioned by id into as many tiles as its size
    requires, and a task emits only the output of `compare`. Cells with an empty side are skipped.
    """
    sides = probes.select("cell", lit(True).alias("is_probe")).union(
        targets.select("cell", lit(False))
    )
    grid = sides.groupBy("cell").agg(
        ceil(count_if("is_probe") / PROBES_PER_TILE).alias("_rows"),
        ceil(count_if(~col("is_probe")) / TARGETS_PER_TILE).alias("_columns"),
    )
    grid = materialize(grid.where((col("_rows") > 0) & (col("_columns") > 0)), "tiles")

    def to_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        return (
            lookup_join(df, grid, ["cell"], spread_by=["id"])
            .withColumn(hash_axis, pmod(F.hash("id"), col(f"{hash_axis}s")))
            .withColumn(
                replicate_axis, explode(sequence(lit(0), col(f"{replicate_axis}s") - 1))
            )
            .select(
                [col(name).alias(name) for name in (*df.columns, "_row", "_column")]
            )
        )

    def compare_tile(tile_probes: pa.Table, tile_targets: pa.Table) -> pa.Table:
        has_pairs = tile_probes.num_rows and tile_targets.num_rows
        return (
            compare(tile_probes, tile_targets)
            if has_pairs
            else to_arrow_schema(schema).empty_table()
        )

    keys = "cell", "_row", "_column"
    tiles = (
        to_tiles(probes, "_row", "_column")
        .groupBy(*keys)
        .cogroup(to_tiles(targets, "_column", "_row").groupBy(*keys))
    )
    return tiles.applyInArrow(compare_tile, schema)
