"""Hard negative mining for embedding models: find rows with a different label that score almost as high as a positive.

Rows are hash-partitioned into cover trees of bounded size, so frequent labels and duplicate vectors cannot cause skew.
The trees are built once and searched twice, first for positives and then for negatives. A *tile* pairs one tree with
one bounded bucket of anchors and emits only its local top-k, which Spark then ranks globally.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType
from pyspark.sql.pandas.types import to_arrow_schema

from wiretone.llm.cover_tree import (
    NODE_DTYPE,
    CoverTree,
    WindowSearch,
    build_cover_tree,
)
from wiretone.llm.frames import scratch_tables
from wiretone.plans.ranking import top_per_key
from wiretone.plans.workspace import materialize
from wiretone.schemas import BINARY, LONG, struct

ROWS_PER_TREE = 8_192
ANCHORS_PER_TILE = 4_096
# Above this many tiles, each task processes several tiles sequentially.
MAX_TASKS = 100_000

# An inner product never exceeds the larger of the two squared norms, so this limit keeps scores within 64 bits.
_MAX_SQUARED_NORM = 2.0**62
_UNBOUNDED_SCORE = 2**63 - 1


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent_range: tuple[int, int] = (80, 100),
    scale: float = 256,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return triplets: `anchor_id`, `positive_id`, 1-based `rank`, `negative_id`, `positive_score`, `negative_score`.

    A score is the exact inner product with the anchor after quantising each component x to floor(`scale` * x). Rows are
    ranked by descending score, then ascending id with nulls last. An anchor's positives are the top `positives` other
    rows with the same label. For each positive, the negatives are the top `negatives` rows with a different label that
    score within `percent_range` (inclusive) of the positive's score. A positive scoring below zero therefore has none.

    Rows are excluded if the label or vector is null, a component is null or non-finite, or the norm is too large for
    64-bit scores. Vectors with fewer dimensions are zero-padded. Duplicate rows count separately and are positives of
    each other. Other columns are ignored, and the result is empty if there are no anchors.
    """
    if min(positives, negatives) < 1:
        raise ValueError("A triple needs at least one positive and one negative")
    with scratch_tables() as save:
        rows = save(
            _quantise_embeddings(
                embeddings, is_anchor, scale, id_column, label_column, vector_column
            ),
            "candidates",
        )
        row_count, anchor_count = rows.agg(F.count("*"), count_if("is_anchor")).first()
        cores = embeddings.sparkSession.sparkContext.defaultParallelism
        grid = max(math.ceil(row_count / ROWS_PER_TREE), cores), max(
            math.ceil(anchor_count / ANCHORS_PER_TILE), 1
        )
        search = partial(
            _top_k_in_score_ranges,
            save(_build_trees(rows.drop("is_anchor"), grid[0]), "cover-trees"),
            grid,
        )

        anchors = rows.where("is_anchor").drop("is_anchor")
        unbounded_range = {
            "lows": lit([-_UNBOUNDED_SCORE]),
            "highs": lit([_UNBOUNDED_SCORE]),
        }
        matches = search(
            anchors.withColumns(unbounded_range), positives, same_label=True
        )
        top_k = collect_list(F.struct("id", "score")).alias("best")
        matched = save(
            anchors.join(matches.groupBy(col("anchor").alias("row")).agg(top_k), "row"),
            "positives",
        )

        negative_ranges = _score_ranges(col("best.score"), *percent_range)
        hard_negatives = search(
            matched.withColumns(negative_ranges), negatives, same_label=False
        )
        anchor_columns = col("row").alias("anchor"), col("id").alias("anchor_id")
        positive_pairs = matched.select(
            *anchor_columns, posexplode("best").alias("window", "positive")
        )
        triplets = hard_negatives.join(positive_pairs, ["anchor", "window"]).select(
            "anchor_id",
            col("positive.id").alias("positive_id"),
            "rank",
            col("id").alias("negative_id"),
            col("positive.score").alias("positive_score"),
            col("score").alias("negative_score"),
        )
        return materialize(triplets, "hard-negatives")


def _quantise_embeddings(
    embeddings: DataFrame,
    is_anchor: Column,
    scale: float,
    id_column: str,
    label_column: str,
    vector_column: str,
) -> DataFrame:
    """Drop invalid rows, quantise the vectors and assign a unique `row` id."""
    scaled = transform(vector_column, lambda x: x.cast("double") * scale)
    # A null component makes the sum null, and NaN compares greater than any number, so both fail this check.
    is_valid = (
        aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < _MAX_SQUARED_NORM
    )
    return embeddings.where(col(label_column).isNotNull() & is_valid).select(
        monotonically_increasing_id().alias("row"),
        col(id_column).alias("id"),
        col(label_column).alias("label"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
        is_anchor.alias("is_anchor"),
    )


def _score_ranges(
    scores: Column, min_percent: int, max_percent: int
) -> dict[str, Column]:
    decimal_scores = scores.cast("array<decimal(19, 0)>")
    return {
        "lows": transform(
            decimal_scores, lambda score: ceil(score * min_percent / 100).cast("long")
        ),
        "highs": transform(
            decimal_scores, lambda score: floor(score * max_percent / 100).cast("long")
        ),
    }


def _build_trees(rows: DataFrame, trees: int) -> DataFrame:
    """Return one row per `tree`, with its serialised arrays and its `members` in tie-break order."""

    def build_tree(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("id", "ascending"), ("row", "ascending")]
        ).combine_chunks()
        members = pa.ListArray.from_arrays(
            [0, len(group)], group.select(member_type.names).to_struct_array().chunk(0)
        )
        arrays = [
            [array.tobytes()]
            for array in build_cover_tree(_pad_to_matrix(group["vector"]))
        ]
        return pa.table([group["tree"][:1], members, *arrays], names=schema.names).cast(
            to_arrow_schema(schema)
        )

    member_type = struct(
        row=LONG, id=rows.schema["id"].dataType, label=rows.schema["label"].dataType
    )
    schema = struct(
        tree=LONG,
        members=ArrayType(member_type),
        **dict.fromkeys(CoverTree._fields, BINARY),
    )
    partitioned = rows.withColumn(
        "tree", pmod(xxhash64("row"), lit(trees))
    ).repartition(trees, "tree")
    return partitioned.groupBy("tree").applyInArrow(build_tree, schema)


def _top_k_in_score_ranges(
    trees: DataFrame,
    grid: tuple[int, int],
    anchors: DataFrame,
    count: int,
    same_label: bool,
) -> DataFrame:
    """Return the top rows' `id`, `score` and `rank` per `anchor` and score range (`window`) in `lows` and `highs`."""
    tree_count, bucket_count = grid

    def explode_range(n: int) -> Column:
        return explode(sequence(lit(0), lit(n - 1).cast("long")))

    def search_tile(queries: pa.Table, tree_row: pa.Table) -> pa.Table:
        columns = (
            _search_tile(queries, tree_row, count, same_label)
            if len(queries) and len(tree_row)
            else None
        )
        return pa.table(
            columns or dict.fromkeys(schema.names, []), to_arrow_schema(schema)
        )

    id_type = trees.schema["members"].dataType.elementType["id"].dataType
    schema = struct(anchor=LONG, window=LONG, row=LONG, id=id_type, score=LONG)
    bucket = pmod(xxhash64("row", lit("share")), lit(bucket_count)).alias("share")
    queries = anchors.select(
        "row",
        "label",
        "vector",
        "lows",
        "highs",
        bucket,
        explode_range(tree_count).alias("tree"),
    )
    # Tiles are small but compute-heavy, so partition by tile count rather than by data size.
    grouped_queries, grouped_trees = (
        df.repartition(
            min(tree_count * bucket_count, MAX_TASKS), "tree", "share"
        ).groupBy("tree", "share")
        for df in (queries, trees.withColumn("share", explode_range(bucket_count)))
    )
    hits = grouped_queries.cogroup(grouped_trees).applyInArrow(search_tile, schema)
    return top_per_key(
        hits, ["anchor", "window"], [desc("score"), asc_nulls_last("id"), "row"], count
    )


def _search_tile(
    queries: pa.Table, tree_row: pa.Table, count: int, same_label: bool
) -> dict[str, object]:
    members = pa.RecordBatch.from_struct_array(tree_row["members"][0].values)
    dtypes = {"points": np.int64, "order": np.int32, "nodes": NODE_DTYPE}
    points, order, nodes = (
        np.frombuffer(tree_row[name][0].as_py(), dtype)
        for name, dtype in dtypes.items()
    )
    points = points.reshape(len(members), len(points) // len(members))
    query_vectors = _pad_to_matrix(queries["vector"], points.shape[1])[
        :, : points.shape[1]
    ]

    labels = (
        pa.concat_arrays([members["label"], *queries["label"].chunks])
        .dictionary_encode()
        .indices.to_numpy()
    )
    member_labels, query_labels = np.split(labels, [len(members)])
    member_rows = members["row"].to_numpy()
    query_rows = queries["row"].to_numpy()

    def is_valid_pair(query_idx: np.ndarray, hit_idx: np.ndarray) -> np.ndarray:
        label_mask = (
            query_labels[query_idx, None] == member_labels[hit_idx]
        ) == same_label
        return label_mask & (query_rows[query_idx, None] != member_rows[hit_idx])

    # Anchors with fewer score ranges are padded with empty ranges (low > high).
    lows = _pad_to_matrix(queries["lows"], fill=1)
    highs = _pad_to_matrix(queries["highs"])
    search = WindowSearch(
        CoverTree(points, order, nodes),
        query_vectors,
        lows,
        highs,
        count,
        is_valid_pair,
    )
    query_idx, windows, hit_idx, scores = search.run()
    ids = members["id"].take(hit_idx)
    return {
        "anchor": query_rows[query_idx],
        "window": windows,
        "row": member_rows[hit_idx],
        "id": ids,
        "score": scores,
    }


def _pad_to_matrix(
    lists: pa.ChunkedArray, min_width: int = 0, fill: int = 0
) -> np.ndarray:
    """Stack integer lists into a matrix, right-padding each row with `fill`."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lists), max(lengths.max(), min_width)), fill, np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix
