"""A persistent inverted file (IVF) index for approximate cosine search, with vectors partitioned by k-means cell.

A search compares the query vector with the centroids and reads only the partitions of the nearest cells. The cell count
is the square root of the corpus size, and a search probes a multiple of the square root of the cell count, so the
fraction of vectors scored shrinks as the corpus grows. Centroids are initialized from randomly sampled vectors and
refined on the full corpus. Later vectors are appended as a new *part* and assigned to the existing centroids.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, xxhash64

from wiretone.functions import matrices
from wiretone.functions.vectors import is_finite_nonzero
from wiretone.operators.search import (
    DEFAULT_TOP_K,
    SINGLE_WEIGHT,
    TEXT_SEARCH,
    Modality,
    top_k_documents,
)
from wiretone.plans.batches import map_small_batches
from wiretone.plans.kmeans import in_sample, refine_centres
from wiretone.plans.workspace import staged
from wiretone.schemas import BINARY, INT, TEXT, struct
from wiretone.sources.files import Folder

# Convergence threshold: k-means stops once at most this fraction of the vectors would be reassigned.
SETTLED_SHARE = 0.1
MIN_CANDIDATES_PER_HIT = 8
# Every task holds all centroids in memory. At this limit the cell count is capped and the cells grow instead.
MAX_CENTRE_BYTES = 64 * 1024**2
_INCREMENT_PREFIX = "added-"
_ENTRIES_SCHEMA = struct(id=TEXT, vector=BINARY, cell=INT)
_CENTROIDS_SCHEMA = "cell int, centre array<double>"


def build_index(corpus: DataFrame, path: str, modality: Modality = TEXT_SEARCH) -> None:
    """Write an index of the valid vectors to a new directory. The cells table is written last and marks it complete."""
    vectors = _select_valid_vectors(corpus, modality)
    _write_part(vectors, _fit_cells(vectors, modality.dim), modality.dim, path)


def extend_index(
    corpus: DataFrame, path: str, modality: Modality = TEXT_SEARCH
) -> None:
    """Append the valid vectors whose ids are not yet indexed, so resubmitting a batch or the corpus is idempotent.

    The append is atomic and does not block searches. If two appends run concurrently, one fails and can be retried.
    Centroids are not retrained, so rebuild the index once the corpus has grown severalfold.
    """
    spark = corpus.sparkSession
    folder = Folder(corpus.sparkSession, path)
    parts = _parts(folder)
    staging_dir = f"_drafts/{uuid4().hex}"
    indexed_ids = _read_entries(spark, parts).select(col("id").alias("doc_id"))
    with staged(
        corpus.select("doc_id").join(indexed_ids, "doc_id", "left_anti"), "new-vectors"
    ) as new_ids:
        vectors = _select_valid_vectors(
            corpus.join(new_ids, "doc_id", "left_semi"), modality
        )
        if not vectors.isEmpty():
            cells = _read_cells(spark, parts).drop_columns("count")
            cells = cells if cells.num_rows else _fit_cells(vectors, modality.dim)
            _write_part(vectors, cells, modality.dim, f"{folder.path}/{staging_dir}")
            folder.rename(staging_dir, f"{_INCREMENT_PREFIX}{len(parts)}")


def _select_valid_vectors(corpus: DataFrame, modality: Modality) -> DataFrame:
    vectors = corpus.select(
        col("doc_id").alias("id"), col(modality.vector).alias("vector")
    )
    return vectors.filter(is_finite_nonzero(col("vector"), modality.dim))


def _fit_cells(vectors: DataFrame, dim: int) -> pa.Table:
    to_unit_matrix = partial(matrices.unit_matrix, dim=dim)
    row_count = vectors.count()
    cell_count = min(
        math.isqrt(row_count) + 1, MAX_CENTRE_BYTES // (dim * np.dtype(float).itemsize)
    )
    sample = vectors.filter(in_sample(lit((2 * cell_count + 32) / max(row_count, 1))))
    centroids = np.unique(
        to_unit_matrix(
            sample.orderBy(xxhash64("id")).limit(cell_count).toArrow()["vector"]
        ),
        axis=0,
    )
    if row_count:
        centroids = refine_centres(
            vectors, centroids, to_unit_matrix, SETTLED_SHARE * row_count
        ).means
    return pa.table(
        {
            "cell": pa.array(range(len(centroids)), pa.int32()),
            "centre": matrices.to_vectors(centroids),
        }
    )


def _write_part(vectors: DataFrame, cells: pa.Table, dim: int, path: str) -> None:
    spark = vectors.sparkSession
    cell_ids = cells["cell"].to_numpy()
    centroids = matrices.to_matrix(cells["centre"], dim)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            assignments = cell_ids[
                matrices.nearest_centroid(
                    matrices.unit_matrix(batch["vector"], dim), centroids
                )
            ]
            yield pa.record_batch(
                [batch["id"], matrices.pack_vectors(batch["vector"], dim), assignments],
                _ENTRIES_SCHEMA.names,
            )

    entries = map_small_batches(vectors, assign_cells, _ENTRIES_SCHEMA)
    entries.hint("rebalance", "cell").write.partitionBy("cell").parquet(
        f"{path}/vectors"
    )
    cell_sizes = _read_entries(spark, [path]).groupBy("cell").count()
    cell_sizes.join(
        spark.createDataFrame(cells, _CENTROIDS_SCHEMA), "cell"
    ).write.parquet(f"{path}/cells")


def search_index(
    requests: DataFrame,
    path: str,
    modality: Modality = TEXT_SEARCH,
    hits: int = DEFAULT_TOP_K,
    probe_factor: float = 1.0,
) -> DataFrame:
    """Return the top `hits` documents from the nearest cells for each valid request.

    Scores are exact; a higher `probe_factor` probes more cells.
    """
    spark = requests.sparkSession
    parts = _parts(Folder(requests.sparkSession, path))
    cells = _read_cells(spark, parts)
    cell_ids = cells["cell"].to_numpy()
    cell_sizes = cells["count"].to_numpy()
    centroids = matrices.to_matrix(cells["centre"], modality.dim)
    min_cells = math.ceil(probe_factor * math.sqrt(len(centroids)))

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_vectors = matrices.unit_matrix(batch[modality.vector], modality.dim)
            row_idx, cell_idx, _ = matrices.cells_to_probe(
                query_vectors,
                centroids,
                cell_sizes,
                min_cells,
                MIN_CANDIDATES_PER_HIT * hits,
            )
            yield batch.take(row_idx).append_column(
                "cell", pa.array(cell_ids[cell_idx])
            )

    request_vectors = requests.select(col("request_id").alias("id"), modality.vector)
    request_vectors = request_vectors.filter(
        is_finite_nonzero(col(modality.vector), modality.dim)
    )
    probes = map_small_batches(
        request_vectors, generate_probes, struct(request_vectors.schema, cell=INT)
    )
    probed_cells = [row.cell for row in probes.select("cell").distinct().collect()]
    documents = _read_entries(spark, parts).filter(col("cell").isin(probed_cells))
    queries = probes.withColumns(
        {"top_k": lit(hits), modality.weight: lit(SINGLE_WEIGHT)}
    )
    return top_k_documents(
        queries, documents.withColumnRenamed("vector", modality.vector), [modality]
    ).drop("total")


def _parts(index: Folder) -> list[str]:
    return [
        index.path,
        *(f"{index.path}/{name}" for name in index.numbered(_INCREMENT_PREFIX)),
    ]


def _read_cells(spark: SparkSession, parts: list[str]) -> pa.Table:
    cells = spark.read.schema(f"{_CENTROIDS_SCHEMA}, count long").parquet(
        *(f"{part}/cells" for part in parts)
    )
    if len(parts) > 1:
        cells = cells.groupBy("cell").agg(
            first("centre").alias("centre"), F.sum("count").alias("count")
        )
    return cells.toArrow().sort_by("cell")


def _read_entries(spark: SparkSession, parts: list[str]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            spark.read.schema(_ENTRIES_SCHEMA).parquet(f"{part}/vectors")
            for part in parts
        ),
    )
