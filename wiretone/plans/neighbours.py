"""Approximate nearest neighbours, by cosine similarity, for every row of a table.

Every vector has two roles. As a *candidate* (`resides` is true) it is assigned to one cell; as a *query* it probes that
cell and a few nearby ones, and is compared only with their candidates. The whole table, and then every oversized cell,
is split by hierarchical k-means, so the cost is close to linear in the number of rows. Each split fits its centroids
on a sample of `SEED_ROWS_PER_CENTRE` candidates per centroid, and then assigns every row.
"""

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    flatten,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from wiretone.functions import matrices
from wiretone.plans.kmeans import SEED_ROWS_PER_CENTRE, fit_balanced_centres, in_sample
from wiretone.plans.lookups import lookup_join
from wiretone.plans.ranking import top_per_key
from wiretone.plans.tiles import compare_within_cells
from wiretone.plans.workspace import IterationCheckpointer, materialize
from wiretone.schemas import BINARY, DOUBLE, LONG, TEXT, struct

CELL_SIZE = 256
CROWDED_SIZE = 16 * CELL_SIZE
# A cell that needs more children than this is split over several levels.
MAX_CHILDREN = 512
# Quantization step: unit vectors that round to the same values count as duplicates when selecting candidates.
DIRECTION_STEP = 1e-5


class Probes(NamedTuple):
    """Number of child cells a query probes when its own cell (`home`) or another probed cell (`away`) is split."""

    home: int = 8
    away: int = 3


def nearest_neighbours(
    points: DataFrame, dim: int, k: int, probes: Probes | None = Probes()
) -> DataFrame:
    """Return `k` neighbours per `id` as `rank`, `neighbour_id` and exact `similarity`. Each `vector` must be valid.

    More `probes` improve recall. With None, the search is exact: every query is compared with every candidate in tiles.
    """
    fingerprint = concat_ws(":", xxhash64("vector"), xxhash64(lit(1), "vector"))
    points = points.select("id", "vector", fingerprint.alias("fingerprint"))
    row_checkpointer = IterationCheckpointer("cells")
    size_checkpointer = IterationCheckpointer("crowded-cells")
    rows = row_checkpointer.save(
        _build_root_cell(points, dim, k + 1, "direction" if probes else "fingerprint")
    )
    cells_to_split = size_checkpointer.save(_cell_sizes(rows))
    prev_sizes = None
    # Stop once k-means makes no more progress. Any remaining oversized cells are compared in tiles.
    while (
        probes
        and (sizes := cells_to_split.agg(F.count("*"), F.sum("count")).first())[0]
        and sizes != prev_sizes
    ):
        rows = row_checkpointer.save(
            _split_cells(rows, cells_to_split, dim, k + 1, probes)
        )
        cells_to_split = size_checkpointer.save(
            _cell_sizes(rows).filter(col("count") > CROWDED_SIZE)
        )
        prev_sizes = sizes

    merged = F.slice(sort_array(flatten(collect_list("nearest"))), 1, k + 1)
    neighbour_lists = (
        _top_neighbours_per_cell(rows, dim, k + 1)
        .groupBy("fingerprint")
        .agg(merged.alias("nearest"))
    )
    without_self = F.slice(
        F.filter("nearest", lambda neighbour: neighbour["id"] != col("id")), 1, k
    )
    joined = lookup_join(
        points.drop("vector"),
        neighbour_lists,
        ["fingerprint"],
        spread_by=["id"],
        salts=2,
    )
    return joined.select("id", posexplode(without_self).alias("place", "near")).select(
        "id",
        (col("place") + 1).alias("rank"),
        col("near.id").alias("neighbour_id"),
        (-col("near.negated_similarity")).alias("similarity"),
    )


def _cell_sizes(rows: DataFrame) -> DataFrame:
    return rows.filter("resides").groupBy("cell").count()


def _build_root_cell(
    points: DataFrame, dim: int, max_neighbours: int, dedup_key: str
) -> DataFrame:
    """Put all candidates and queries in one cell, deduplicated so that large groups of duplicates do not inflate it.

    Identical vectors have the same neighbours, so they share one query. Of the vectors with the same `dedup_key`
    (direction or fingerprint), only `max_neighbours` are needed as candidates, since no more fit in a neighbour list.
    """
    schema = struct(
        id=points.schema["id"].dataType,
        vector=BINARY,
        fingerprint=TEXT,
        direction=BINARY,
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quantized = np.rint(
                matrices.unit_matrix(batch["vector"], dim) / DIRECTION_STEP
            ).astype(np.int32)
            directions = [
                blake2b(row.tobytes(), digest_size=16).digest() for row in quantized
            ]
            columns = [
                batch["id"],
                matrices.pack_vectors(batch["vector"], dim),
                batch["fingerprint"],
                directions,
            ]
            yield pa.record_batch(columns, schema.names)

    packed = materialize(points.mapInArrow(pack_batches, schema), "packed-vectors")
    candidates = top_per_key(packed, [dedup_key], ["id"], max_neighbours).withColumn(
        "resides", lit(True)
    )
    queries = top_per_key(packed, ["fingerprint"], ["id"], 1).withColumn(
        "resides", lit(False)
    )
    root_cols = lit(0).cast("long").alias("cell"), lit(True).alias("at_home")
    return candidates.union(queries).select(*points.columns, "resides", *root_cols)


def _split_cells(
    rows: DataFrame,
    cells_to_split: DataFrame,
    dim: int,
    min_candidates: int,
    probes: Probes,
) -> DataFrame:
    """Reassign rows in `cells_to_split` to child cells, giving every query at least `min_candidates` candidates."""

    def fit_children(sample: pa.Table) -> pa.Table:
        points = matrices.unit_matrix(sample.sort_by("id")["vector"], dim)
        centroids = fit_balanced_centres(points, sample["children"][0].as_py())
        return pa.table(
            {
                "cell": sample["cell"][: len(centroids)],
                "id": np.arange(len(centroids)),
                "centre": matrices.to_vectors(centroids),
                "sampled": np.bincount(
                    matrices.nearest_centroid(points, centroids),
                    minlength=len(centroids),
                ),
            }
        )

    def assign_rows(parent_rows: pa.Table, children: pa.Table) -> pa.Table:
        children = children.sort_by("id")
        is_candidate = parent_rows["resides"].to_numpy()
        in_home_cell = parent_rows["at_home"].to_numpy()
        row_idx, child_idx, probe_rank = matrices.cells_to_probe(
            matrices.unit_matrix(parent_rows["vector"], dim),
            matrices.to_matrix(children["centre"], dim),
            children["sampled"].to_numpy(),
            np.where(in_home_cell, probes.home, probes.away),
            min_candidates,
        )
        mask = (probe_rank == 0) | ~is_candidate[row_idx]
        assigned = parent_rows.select(
            ["id", "vector", "fingerprint", "resides", "cell"]
        ).take(row_idx[mask])
        assigned = assigned.append_column(
            "at_home", pa.array((in_home_cell[row_idx] & (probe_rank == 0))[mask])
        )
        return assigned.append_column("child", pa.array(child_idx[mask]))

    with_counts = lookup_join(rows, cells_to_split, ["cell"], spread_by=["id"])
    to_split = with_counts.filter(col("count").isNotNull())
    child_count = least(
        ceil(greatest(col("count") / CELL_SIZE, sqrt("count") / 1.5)), lit(MAX_CHILDREN)
    )
    is_sampled = col("resides") & in_sample(
        child_count * SEED_ROWS_PER_CENTRE / col("count")
    )
    samples = (
        to_split.filter(is_sampled).withColumn("children", child_count).groupBy("cell")
    )
    children = samples.applyInArrow(
        fit_children, "cell long, id long, centre array<double>, sampled long"
    )
    split = compare_within_cells(
        to_split,
        materialize(children, "centres"),
        assign_rows,
        struct(rows.schema, child=LONG),
    )
    unsplit = with_counts.filter(col("count").isNull()).drop("count")
    return unsplit.unionByName(
        split.withColumn("cell", xxhash64("cell", "child")).drop("child")
    )


def _top_neighbours_per_cell(rows: DataFrame, dim: int, count: int) -> DataFrame:
    """Return the `nearest` candidates per query and probed cell. Similarity is negated so the best sorts first."""

    def find_nearest(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("id")
        cosines = (
            matrices.unit_matrix(queries["vector"], dim)
            @ matrices.unit_matrix(candidates["vector"], dim).T
        )
        _, col_idx, similarity = matrices.top_k_per_row(
            cosines, np.full(len(cosines), count)
        )
        matches = pa.table(
            {"negated_similarity": -similarity, "id": candidates["id"].take(col_idx)}
        ).to_struct_array()
        offsets = np.arange(len(cosines) + 1, dtype=np.int32) * min(
            count, candidates.num_rows
        )
        nearest = pa.ListArray.from_arrays(offsets, matches.combine_chunks())
        return pa.table({"fingerprint": queries["fingerprint"], "nearest": nearest})

    match_type = struct(negated_similarity=DOUBLE, id=rows.schema["id"].dataType)
    schema = struct(fingerprint=TEXT, nearest=ArrayType(match_type))
    return compare_within_cells(
        rows.filter(~col("resides")), rows.filter("resides"), find_nearest, schema
    )
