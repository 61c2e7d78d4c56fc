"""Exact top-k search of the audio corpus by text embedding, audio embedding, or both.

A score is 1 plus the weighted sum of cosine similarities. All requests share a single scan of the corpus embeddings:
each task scores its documents with a matrix multiplication and keeps only its local top-k, and only the final hits are
joined to their transcripts.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    row_number,
    when,
)

from wiretone.functions.matrices import top_k_per_row, unit_matrix
from wiretone.functions.text import or_default
from wiretone.functions.vectors import is_finite_nonzero
from wiretone.plans.batches import map_small_batches
from wiretone.plans.tiles import compare_within_cells
from wiretone.schemas import AUDIO_DIM, DOUBLE, INT, LONG, TEXT_DIM, struct

DEFAULT_TOP_K = 10
SINGLE_WEIGHT = 0.7
HYBRID_WEIGHT = 0.5
# Document columns returned with each hit.
HIT_DETAILS = ("filename", "transcription", "lang", "duration")

# Broadcast up to this many query vectors (about 32 MB); larger query sets are shuffled to corpus tiles.
MAX_BROADCAST_QUERIES = 16_384
MAX_BROADCAST_HITS = 200_000
QUERIES_PER_MATMUL = 512
# Number of groups used to partially merge a request's per-task hits before the final merge.
MERGE_GROUPS = 256


class Modality(NamedTuple):
    """A search modality: the embedding column shared by requests and documents, and the request's weight column."""

    vector: str
    weight: str
    dim: int


TEXT_SEARCH = Modality("text_embedding", "text_weight", TEXT_DIM)
AUDIO_SEARCH = Modality("audio_embedding", "audio_weight", AUDIO_DIM)


def search_by_text(requests: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return the clips whose transcripts are most similar to each request's text embedding."""
    return search(requests, corpus, [TEXT_SEARCH], SINGLE_WEIGHT)


def search_by_audio(requests: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return the clips most similar to each request's audio embedding."""
    return search(requests, corpus, [AUDIO_SEARCH], SINGLE_WEIGHT)


def hybrid_search(requests: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return the top clips for each request using whichever embeddings it has. Weights are not renormalized."""
    return search(requests, corpus, [TEXT_SEARCH, AUDIO_SEARCH], HYBRID_WEIGHT)


def request_error(modalities: Sequence[Modality]) -> Column:
    """Return a request's validation error, or null if it is valid."""
    vectors = [col(modality.vector) for modality in modalities]
    error = when(coalesce(*vectors).isNull(), "nothing to search by")
    for vector, (name, _, dim) in zip(vectors, modalities):
        is_invalid = vector.isNotNull() & ~is_finite_nonzero(vector, dim)
        error = error.when(
            is_invalid, f"{name} needs {dim} finite values that are not all zero"
        )
    return error


def search(
    requests: DataFrame,
    corpus: DataFrame,
    modalities: Sequence[Modality],
    default_weight: float,
) -> DataFrame:
    """Return the `top_k` hits for each valid request, with the `total` number of documents eligible for scoring."""

    def weight_or_default(name: str) -> Column:
        return (
            when(F.abs(name) < float("inf"), col(name))
            .otherwise(default_weight)
            .alias(name)
        )

    vector_cols = [modality.vector for modality in modalities]
    global_cell = lit(0).alias("cell")
    queries = requests.filter(request_error(modalities).isNull()).select(
        col("request_id").alias("id"),
        global_cell,
        requested_top_k(),
        *vector_cols,
        *(weight_or_default(modality.weight) for modality in modalities),
    )
    documents = corpus.select(col("doc_id").alias("id"), global_cell, *vector_cols)
    return with_details(
        top_k_documents(queries.filter(col("top_k") > 0), documents, modalities), corpus
    )


def requested_top_k() -> Column:
    """Return a request's `top_k`, or the default if it is not set."""
    return or_default("top_k", DEFAULT_TOP_K).cast("int").alias("top_k")


def with_details(hits: DataFrame, corpus: DataFrame) -> DataFrame:
    """Join ranked hits to the `HIT_DETAILS` columns of their documents."""
    enriched = corpus.select("doc_id", *HIT_DETAILS).join(hits, "doc_id")
    return enriched.select(
        "request_id", "rank", "doc_id", "score", *HIT_DETAILS, "total"
    )


def top_k_documents(
    queries: DataFrame, documents: DataFrame, modalities: Sequence[Modality]
) -> DataFrame:
    """Return the `top_k` documents for each query `id`, ranked across the cells that the query is assigned to."""
    request_id_type = queries.schema["id"].dataType
    doc_id_type = documents.schema["id"].dataType
    schema = struct(
        request_id=request_id_type,
        top_k=INT,
        doc_id=doc_id_type,
        score=DOUBLE,
        scored=LONG,
    )
    query_table = queries.limit(MAX_BROADCAST_QUERIES + 1).toArrow()
    if query_table.num_rows > MAX_BROADCAST_QUERIES:
        candidates = compare_within_cells(
            queries,
            documents,
            lambda *tile: _score_documents(*tile, modalities),
            schema,
        )
        return merge_top_k_hits(candidates.select("*", merge_group()))

    queries_bc = queries.sparkSession.sparkContext.broadcast(query_table)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch["cell"].unique():
                cell_queries, cell_docs = (
                    rows.filter(pc.equal(rows["cell"], cell))
                    for rows in (queries_bc.value, batch)
                )
                if cell_queries.num_rows:
                    yield from _score_documents(
                        cell_queries, pa.table(cell_docs), modalities
                    ).to_batches()

    hits = merge_top_k_hits(
        map_small_batches(documents, score_batches, schema).select("*", merge_group())
    )
    return (
        broadcast(hits)
        if sum(query_table["top_k"].to_pylist()) <= MAX_BROADCAST_HITS
        else hits
    )


def _score_documents(
    queries: pa.Table, documents: pa.Table, modalities: Sequence[Modality]
) -> pa.Table:
    """Return each query's top-k among `documents`. Its first row holds the eligible document count in `scored`."""
    documents = documents.sort_by("id")
    doc_matrices = [
        unit_matrix(documents[modality.vector], modality.dim) for modality in modalities
    ]
    results = []
    for start in range(0, queries.num_rows, QUERIES_PER_MATMUL):
        batch = queries.slice(start, QUERIES_PER_MATMUL)
        similarity = np.zeros((batch.num_rows, documents.num_rows))
        eligible = np.ones(similarity.shape, bool)
        for modality, doc_matrix in zip(modalities, doc_matrices):
            query_matrix = unit_matrix(batch[modality.vector], modality.dim)
            similarity += batch[modality.weight].to_numpy()[:, None] * (
                query_matrix @ doc_matrix.T
            )
            # A document needs a valid vector for every modality that the query uses.
            eligible &= ~query_matrix.any(axis=1)[:, None] | doc_matrix.any(axis=1)
        row, column, score = top_k_per_row(
            np.where(eligible, similarity + 1, -np.inf), batch["top_k"].to_numpy()
        )
        hits = {
            "request_id": batch["id"].take(row),
            "top_k": batch["top_k"].take(row),
            "doc_id": documents["id"].take(column),
            "score": score,
            "scored": np.where(
                np.diff(row, prepend=-1) > 0, eligible.sum(axis=1)[row], 0
            ),
        }
        results.append(pa.table(hits))
    return pa.concat_tables(results)


def merge_group() -> Column:
    """Return the hash bucket (`group`) of a document for the partial top-k merge."""
    return pmod(F.hash("doc_id"), lit(MERGE_GROUPS)).alias("group")


def merge_top_k_hits(candidates: DataFrame) -> DataFrame:
    """Keep each request's `top_k` by `score`, first per `merge_group` and then overall. Sum `scored` into `total`."""
    hits = candidates
    for window in (
        Window.partitionBy("request_id", "group"),
        Window.partitionBy("request_id"),
    ):
        rank = row_number().over(window.orderBy(desc("score"), "doc_id"))
        hits = (
            hits.withColumns({"rank": rank, "total": F.sum("scored").over(window)})
            .filter(col("rank") <= col("top_k"))
            .withColumn("scored", when(col("rank") == 1, col("total")).otherwise(0))
        )
    return hits.select("request_id", "rank", "doc_id", "score", "total")
