"""Batch search jobs. Invalid or failed requests are written to `errors` without failing the rest of the batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    length,
    lit,
    nullif,
    raise_error,
    when,
)

from wiretone.functions.sound import Decoder
from wiretone.functions.vectors import is_finite
from wiretone.models import TextModel
from wiretone.operators import search
from wiretone.operators.audio import audio_embeddings
from wiretone.operators.text_vectors import embed_texts
from wiretone.plans.workspace import materialize
from wiretone.schemas import AUDIO_CORPUS, LONG, TEXT, TEXT_DIM, struct
from wiretone.sources.tables import FileTable, Sink

REQUEST_ERRORS_SCHEMA = struct(request_id=LONG, error=TEXT)
_HYBRID_MODALITIES = search.TEXT_SEARCH, search.AUDIO_SEARCH


def search_by_vectors(
    requests: DataFrame, corpus: DataFrame, errors: Sink
) -> DataFrame:
    """Run a hybrid search using each request's precomputed text and audio embeddings."""
    return search.hybrid_search(
        _validate_requests(
            requests.withColumn("error", lit(None)), _HYBRID_MODALITIES, errors
        ),
        corpus,
    )


def encode_transcripts(
    corpus: DataFrame, load_model: Callable[[], TextModel]
) -> DataFrame:
    """Recompute the corpus's text embeddings with the given model, for when the original is retired or unavailable.

    Documents without a transcription get a null embedding. If any other document gets a missing or invalid embedding,
    evaluating the result raises an error with its id, because it would otherwise become unsearchable.
    """
    transcripts = corpus.drop("text_embedding").withColumn("text", col("transcription"))
    embedding = col("text_embedding")
    reason = coalesce("error", lit("its values are not all finite"))
    validation_error = raise_error(
        format_string("No text vector for document %s: %s", "doc_id", reason)
    )
    validated_embedding = when(
        col("transcription").isNull() | is_finite(embedding, TEXT_DIM), embedding
    ).otherwise(validation_error)
    return (
        embed_texts(transcripts, "text", load_model)
        .withColumn("text_embedding", validated_embedding)
        .select(corpus.columns)
    )


def reindex(
    corpus: DataFrame, target_path: str, load_model: Callable[[], TextModel]
) -> DataFrame:
    """Write the corpus to `target_path` with new text embeddings and other fields unchanged, then read it back.

    The target is overwritten only after every embedding passes validation, so a faulty model or an interrupted run
    leaves the existing documents intact. No shuffle is required.
    """
    table = FileTable(corpus.sparkSession, target_path, corpus.schema)
    table.replace(encode_transcripts(corpus, load_model))
    return table.read()


def read_reindexed(spark: SparkSession, target_path: str) -> DataFrame:
    """Read the columns needed for search from the corpus that `reindex` last wrote to `target_path`."""
    return FileTable(spark, target_path, AUDIO_CORPUS).read().drop("metadata")


def reindex_and_search(
    corpus: DataFrame,
    target_path: str,
    requests: DataFrame,
    errors: Sink,
    load_model: Callable[[], TextModel],
) -> DataFrame:
    """Reindex the corpus with a new text model and run text searches on it. Later searches need only `search_by_words`."""
    return search_by_words(
        requests, reindex(corpus, target_path, load_model), errors, load_model
    )


def search_by_words(
    requests: DataFrame,
    corpus: DataFrame,
    errors: Sink,
    load_model: Callable[[], TextModel],
) -> DataFrame:
    """Search by each request's `query_text`. The model must be the one used to embed the corpus's transcripts."""
    embedded = _embed_query_text(
        requests.select("request_id", "query_text", "top_k", "text_weight"), load_model
    )
    valid_requests = _validate_requests(
        materialize(embedded, "query-vectors"), [search.TEXT_SEARCH], errors
    )
    return search.search_by_text(valid_requests, corpus)


def search_by_samples(
    requests: DataFrame, corpus: DataFrame, errors: Sink, decoder: Decoder | None = None
) -> DataFrame:
    """Search by the audio sample in each request's `sample_bytes`."""
    embedded = _embed_query_samples(
        requests.select("request_id", "sample_bytes", "top_k", "audio_weight"), decoder
    )
    valid_requests = _validate_requests(
        materialize(embedded, "query-vectors"), [search.AUDIO_SEARCH], errors
    )
    return search.search_by_audio(valid_requests, corpus)


def search_by_text_and_samples(
    requests: DataFrame,
    corpus: DataFrame,
    errors: Sink,
    load_model: Callable[[], TextModel],
    decoder: Decoder | None = None,
) -> DataFrame:
    """Run a hybrid search on each request's query text, audio sample or both. Failure to embed either is an error.

    An empty text or sample is treated as not provided.
    """
    flagged_requests = requests.drop("text_embedding", "audio_embedding").withColumns(
        {
            "has_words": length("query_text") > 0,
            "has_sample": length("sample_bytes") > 0,
        }
    )
    text_embedded = _embed_query_text(flagged_requests, load_model).withColumnRenamed(
        "error", "words_error"
    )
    error = coalesce(
        when(col("has_words"), col("words_error")),
        when(col("has_sample"), col("error")),
    )
    embedded = _embed_query_samples(text_embedded, decoder).withColumn("error", error)
    return search.hybrid_search(
        _validate_requests(
            materialize(embedded, "query-vectors"), _HYBRID_MODALITIES, errors
        ),
        corpus,
    )


def _embed_query_text(
    requests: DataFrame, load_model: Callable[[], TextModel]
) -> DataFrame:
    return embed_texts(
        requests.withColumn("query_text", nullif("query_text", lit(""))),
        "query_text",
        load_model,
    )


def _embed_query_samples(requests: DataFrame, decoder: Decoder | None) -> DataFrame:
    return audio_embeddings(
        requests.withColumnRenamed("sample_bytes", "audio_bytes"), decoder
    )


def _validate_requests(
    requests: DataFrame, modalities: Sequence[search.Modality], errors: Sink
) -> DataFrame:
    """Append requests with an `error` or no usable embeddings to `errors`, and return the valid ones."""
    validated = requests.withColumn(
        "error", coalesce("error", search.request_error(modalities))
    )
    errors.append(validated.filter(col("error").isNotNull()))
    return validated.filter(col("error").isNull())
