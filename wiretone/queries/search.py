"""Search and clustering queries over the audio corpus. The text model defaults to a placeholder."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wiretone.functions.sound import Decoder
from wiretone.functions.text import WORD_CHARACTERS
from wiretone.jobs import keyword_index, searches, vector_index
from wiretone.models import TextModel, word_counter, word_hasher
from wiretone.operators import clusters, search
from wiretone.plans.neighbours import Probes
from wiretone.plans.sizing import repartition_if_small
from wiretone.plans.workspace import materialize, new_scratch_path
from wiretone.queries.audio import is_finite_sql
from wiretone.queries.settings import INDEX_BUILT_AT
from wiretone.sources.datasets import load_table
from wiretone.sources.tables import FileTable


def _load_requests_and_corpus(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "search_requests"), load_table(
        spark, data_dir, "audio_corpus"
    )


def _create_error_table(spark: SparkSession) -> FileTable:
    return FileTable(
        spark, new_scratch_path(spark, "search-errors"), searches.REQUEST_ERRORS_SCHEMA
    )


def search_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact nearest-neighbour search over the transcripts for each request's text embedding."""
    return search.search_by_text(*_load_requests_and_corpus(spark, data_dir))


def search_by_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact nearest-neighbour search over the clips for each request's audio embedding."""
    return search.search_by_audio(*_load_requests_and_corpus(spark, data_dir))


def hybrid_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search by weighted text and audio similarity, writing invalid requests to an error table."""
    return searches.search_by_vectors(
        *_load_requests_and_corpus(spark, data_dir), _create_error_table(spark)
    )


def search_request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that fail hybrid search validation, with their error messages."""
    error = search.request_error([search.TEXT_SEARCH, search.AUDIO_SEARCH])
    requests = load_table(spark, data_dir, "search_requests")
    return requests.filter(error.isNotNull()).select("request_id", error.alias("error"))


def _is_valid_vector_sql(vector: str, dim: int) -> str:
    return f"({is_finite_sql(vector, dim)} AND list_distinct({vector}) <> [0])"


REQUEST_ERRORS_SQL = f"""
    SELECT request_id,
           CASE WHEN text_embedding IS NULL AND audio_embedding IS NULL THEN 'nothing to search by'
                WHEN text_embedding IS NOT NULL AND NOT {_is_valid_vector_sql("text_embedding", 384)}
                     THEN 'text_embedding needs 384 finite values that are not all zero'
                WHEN audio_embedding IS NOT NULL AND NOT {_is_valid_vector_sql("audio_embedding", 128)}
                     THEN 'audio_embedding needs 128 finite values that are not all zero' END AS error
    FROM search_requests WHERE error IS NOT NULL
"""


def _hits_sql(default_weight: float, *modalities: search.Modality) -> str:
    score_terms = [
        f"""if(r.{vector} IS NULL, 0, if(isfinite(r.{weight}), r.{weight}, {default_weight})
                                      * list_cosine_similarity(r.usable_{vector}, d.usable_{vector}))"""
        for vector, weight, _ in modalities
    ]
    validated_vectors = ", ".join(
        f"if({_is_valid_vector_sql(vector, dim)}, {vector}::DOUBLE[], NULL) AS usable_{vector}"
        for vector, _, dim in modalities
    )
    return f"""
        WITH documents AS MATERIALIZED (SELECT *, {validated_vectors} FROM audio_corpus),
        scored AS (
            SELECT request_id, top_k, d.*, round({" + ".join(score_terms)} + 1, 6) AS score
            FROM (SELECT *, {validated_vectors} FROM search_requests) r
            JOIN documents d ON coalesce({", ".join(f"r.{modality.vector}" for modality in modalities)}) IS NOT NULL)
        SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, doc_id))::INT AS rank,
               doc_id, score, filename, transcription, lang, duration, count(*) OVER (PARTITION BY request_id) AS total
        FROM scored WHERE score IS NOT NULL QUALIFY rank <= coalesce(top_k, 10)
    """


TEXT_HITS_SQL = _hits_sql(0.7, search.TEXT_SEARCH)
AUDIO_HITS_SQL = _hits_sql(0.7, search.AUDIO_SEARCH)
HYBRID_HITS_SQL = _hits_sql(0.5, search.TEXT_SEARCH, search.AUDIO_SEARCH)


def _encode_corpus(
    spark: SparkSession, data_dir: str, load_model: Callable[[], TextModel]
) -> DataFrame:
    corpus = repartition_if_small(load_table(spark, data_dir, "audio_corpus"), "doc_id")
    return materialize(
        searches.encode_transcripts(corpus, load_model), "encoded-corpus"
    )


def text_search_job(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], TextModel] = word_hasher,
) -> DataFrame:
    """Embed the transcripts and query text with the same model, and return the best-matching clips."""
    requests = load_table(spark, data_dir, "search_requests")
    corpus = _encode_corpus(spark, data_dir, load_model)
    return searches.search_by_words(
        requests, corpus, _create_error_table(spark), load_model
    )


def reindex_and_search_job(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], TextModel] = word_counter,
) -> DataFrame:
    """Write a copy of the corpus with text embeddings from a new model, then search it by query text."""
    (requests, corpus), target = _load_requests_and_corpus(
        spark, data_dir
    ), new_scratch_path(spark, "reindexed-corpus")
    corpus = repartition_if_small(corpus, "doc_id")
    return searches.reindex_and_search(
        corpus, target, requests, _create_error_table(spark), load_model
    )


def keyword_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full-text index of the transcripts and search it for each request's query terms."""
    requests, corpus = _load_requests_and_corpus(spark, data_dir)
    return keyword_index.index_and_search(
        corpus, new_scratch_path(spark, "keyword-index"), requests
    )


def incremental_keyword_search(
    spark: SparkSession, data_dir: str, built_at: datetime = INDEX_BUILT_AT
) -> DataFrame:
    """Build the full-text index as of `built_at`, incrementally add newer clips, and search the updated index."""
    requests, corpus = _load_requests_and_corpus(spark, data_dir)
    index = keyword_index.KeywordIndex(spark, new_scratch_path(spark, "keyword-index"))
    index.build(corpus.filter(col("upload_timestamp") < built_at))
    index.add(corpus)
    return index.search(requests)


KEYWORD_HITS_SQL = f"""
    WITH clips AS MATERIALIZED (
        SELECT doc_id, regexp_extract_all(lower(transcription), '[{WORD_CHARACTERS}]+') AS words
        FROM audio_corpus WHERE len(words) > 0),
    postings AS (
        SELECT doc_id, word, size, count(*) AS occurrences, count(*) OVER (PARTITION BY word) AS holders
        FROM (SELECT doc_id, len(words) AS size, unnest(words) AS word FROM clips) GROUP BY doc_id, word, size),
    asked AS (
        SELECT DISTINCT request_id, top_k, unnest(regexp_extract_all(lower(query_text), '[{WORD_CHARACTERS}]+')) AS word
        FROM search_requests),
    scored AS (
        SELECT request_id, top_k, doc_id,
               round(sum(ln(1 + (clips - holders + 0.5) / (holders + 0.5)) * occurrences
                         / (occurrences + 1.2 * (0.25 + 0.75 * size / mean_size))), 6) AS score
        FROM asked JOIN postings USING (word), (SELECT count(*) AS clips, avg(len(words)) AS mean_size FROM clips)
        GROUP BY ALL)
    SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, doc_id))::INT AS rank,
           doc_id, score, filename, transcription, lang, duration, count(*) OVER (PARTITION BY request_id) AS total
    FROM scored JOIN audio_corpus USING (doc_id) QUALIFY rank <= coalesce(top_k, 10)
"""


def audio_sample_search_job(
    spark: SparkSession, data_dir: str, decoder: Decoder | None = None
) -> DataFrame:
    """Decode each request's audio sample and return the most acoustically similar clips."""
    return searches.search_by_samples(
        *_load_requests_and_corpus(spark, data_dir), _create_error_table(spark), decoder
    )


def words_and_sample_search_job(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], TextModel] = word_hasher,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Embed each request's query text and audio sample, where present, and search by weighted similarity."""
    requests = load_table(spark, data_dir, "search_requests")
    corpus = _encode_corpus(spark, data_dir, load_model)
    return searches.search_by_text_and_samples(
        requests, corpus, _create_error_table(spark), load_model, decoder
    )


def approx_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cosine index of the transcript embeddings and run an approximate nearest-neighbour search."""
    (requests, corpus), path = _load_requests_and_corpus(
        spark, data_dir
    ), new_scratch_path(spark, "text-index")
    vector_index.build_index(corpus, path)
    return vector_index.search_index(requests, path)


def incremental_text_search(
    spark: SparkSession, data_dir: str, built_at: datetime = INDEX_BUILT_AT
) -> DataFrame:
    """Build the cosine index as of `built_at`, incrementally add newer clips, and run an approximate search."""
    (requests, corpus), path = _load_requests_and_corpus(
        spark, data_dir
    ), new_scratch_path(spark, "text-index")
    vector_index.build_index(corpus.filter(col("upload_timestamp") < built_at), path)
    vector_index.extend_index(corpus, path)
    return vector_index.search_index(requests, path)


def approx_similar_clips(
    spark: SparkSession, data_dir: str, probes: Probes | None = Probes()
) -> DataFrame:
    """Precompute each indexed clip's ten nearest neighbours by audio embedding. Exact if `probes` is None."""
    return clusters.similar_clips(
        load_table(spark, data_dir, "audio_corpus"), probes=probes
    )


def cluster_audio_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the indexed clips into 16 clusters by audio embedding."""
    return clusters.cluster_clips(load_table(spark, data_dir, "audio_corpus"))
