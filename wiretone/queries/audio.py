"""Queries that ingest, measure, embed and index uploaded audio clips. The models default to stubs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, map_keys, sha2, when

from wiretone.functions.sound import Decoder
from wiretone.functions.vectors import standardize
from wiretone.jobs.audio_index import STORED, Corpus, with_doc_id
from wiretone.jobs.clip_catalogue import ClipCatalogue
from wiretone.jobs.transcription import Transcripts
from wiretone.models import (
    SpeechModel,
    TextModel,
    frame_counter,
    pitch_namer,
    word_hasher,
)
from wiretone.operators import audio, corpus, text_vectors
from wiretone.plans.ordered import range_bucket_id
from wiretone.plans.sizing import repartition_if_small
from wiretone.plans.workspace import new_scratch_path
from wiretone.sources.audio_files import read_upload_folder, write_upload_folder
from wiretone.sources.datasets import load_table


def _load_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        load_table(spark, data_dir, "audio_clips"), "upload_id"
    ).select("upload_id", "audio_bytes")


def read_audio_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the uploads as files, read them back, and keep those with an audio content type."""
    upload_dir = new_scratch_path(spark, "uploads")
    write_upload_folder(load_table(spark, data_dir, "audio_clips"), upload_dir)
    size = length("audio_bytes").cast("long")
    checksum = sha2("audio_bytes", 256)
    files = read_upload_folder(
        spark, upload_dir, content=[size.alias("size_bytes"), checksum.alias("sha256")]
    )
    return files.filter(corpus.is_declared_audio()).drop("upload_timestamp", "metadata")


AUDIO_FILES_SQL = """
    SELECT upload_id, filename, content_type, octet_length(audio_bytes) AS size_bytes, sha256(audio_bytes) AS sha256
    FROM audio_clips WHERE content_type LIKE 'audio/%'
"""


def audio_durations(
    spark: SparkSession, data_dir: str, decoder: Decoder | None = None
) -> DataFrame:
    """Compute the duration of every clip, flagging those that cannot be read."""
    durations = audio.audio_durations(_load_clips(spark, data_dir), decoder)
    return durations.select(
        "upload_id", "readable", "sample_rate", "channels", "frames", "duration"
    )


def audio_embeddings(
    spark: SparkSession, data_dir: str, decoder: Decoder | None = None
) -> DataFrame:
    """Compute the audio embedding of each 16-bit, 16 kHz clip. `audio_embedding_errors` reports the other clips."""
    return audio.audio_embeddings(_load_clips(spark, data_dir), decoder).drop("error")


def audio_embedding_errors(
    spark: SparkSession, data_dir: str, decoder: Decoder | None = None
) -> DataFrame:
    """List each clip that cannot be embedded without conversion, with the reason."""
    return audio.embedding_errors(_load_clips(spark, data_dir), decoder)


def resampled_audio_embeddings(
    spark: SparkSession, data_dir: str, decoder: Decoder | None = None
) -> DataFrame:
    """Compute the audio embedding of every readable clip, converting its sample rate and bit depth as needed."""
    return audio.audio_embeddings(_load_clips(spark, data_dir), decoder, convert=True)


def transcribe_clips(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], SpeechModel] = pitch_namer,
) -> DataFrame:
    """Transcribe every clip, returning its text, language and timestamped segments, or an error."""
    return audio.transcribe(_load_clips(spark, data_dir), load_model)


def transcript_segments_job(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], SpeechModel] = frame_counter,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Transcribe the uploads into new transcript, segment and error tables, and return the timestamped segments."""
    transcripts = Transcripts(spark, new_scratch_path(spark, "transcripts"))
    transcripts.add(
        load_table(spark, data_dir, "audio_clips"),
        load_model,
        decoder,
        contents=_load_clips(spark, data_dir),
    )
    return transcripts.segments.read()


def embed_texts(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], TextModel] = word_hasher,
) -> DataFrame:
    """Compute an embedding of each document's full text."""
    documents = repartition_if_small(load_table(spark, data_dir, "documents"), "doc_id")
    return text_vectors.embed_texts(documents, "text", load_model)


def audio_index_job(
    spark: SparkSession,
    data_dir: str,
    load_speech_model: Callable[[], SpeechModel] = pitch_namer,
    load_text_model: Callable[[], TextModel] = word_hasher,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Index the uploads into a new corpus, and return each upload's document or rejection reason."""
    uploads = load_table(spark, data_dir, "audio_clips")
    target = Corpus(spark, new_scratch_path(spark, "corpus"))
    target.index(
        uploads,
        load_speech_model,
        load_text_model,
        decoder,
        contents=_load_clips(spark, data_dir),
    )
    outcomes = with_doc_id(uploads.select("upload_id")).join(
        _with_array_sizes(target.outcomes()), "doc_id"
    )
    is_stored = col("status") == STORED
    doc_cols = (
        "doc_id",
        "duration",
        "metadata_keys",
        "text_dim",
        "audio_dim",
        "transcription",
        "lang",
        "audio_embedding",
    )
    return outcomes.select(
        "upload_id",
        "filename",
        "upload_timestamp",
        when(is_stored, "indexed").otherwise(col("status")).alias("status"),
        *(when(is_stored, col(name)).alias(name) for name in doc_cols),
    )


def write_audio_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the corpus documents, write them to a new corpus, and read back the outcome of each."""
    target = Corpus(spark, new_scratch_path(spark, "corpus"))
    target.add(load_table(spark, data_dir, "audio_corpus"))
    size_cols = "text_dim", "audio_dim", "metadata_keys"
    return _with_array_sizes(target.outcomes()).select(
        "doc_id", "status", "filename", "lang", "duration", *size_cols
    )


def _with_array_sizes(documents: DataFrame) -> DataFrame:
    array_cols = {
        "text_dim": "text_embedding",
        "audio_dim": "audio_embedding",
        "metadata_keys": map_keys("metadata"),
    }
    return documents.withColumns(
        {name: array_size(array_col) for name, array_col in array_cols.items()}
    )


def is_finite_sql(vector: str, dim: int | str) -> str:
    """Build a SQL predicate that checks that a vector has exactly `dim` values, all of them finite."""
    return f"coalesce(len({vector}) = {dim} AND len([x FOR x IN {vector} IF isfinite(x)]) = {dim}, false)"


VALIDATED_CORPUS_SQL = f"""
    SELECT doc_id,
           CASE WHEN NOT {is_finite_sql("text_embedding", 384)} THEN 'bad_text_vector'
                WHEN NOT {is_finite_sql("audio_embedding", 128)} THEN 'bad_audio_vector' ELSE 'stored' END AS status,
           filename, lang, duration, len(text_embedding)::INT AS text_dim, len(audio_embedding)::INT AS audio_dim,
           list_unique(json_keys(if(json_valid(metadata), metadata, 'null')))::INT AS metadata_keys
    FROM audio_corpus
"""


def upsert_audio_uploads(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Upsert the uploads into a catalogue in time-ordered batches. A re-uploaded file updates its existing entry."""
    uploads = load_table(spark, data_dir, "audio_clips")
    catalogue = ClipCatalogue(spark, new_scratch_path(spark, "catalogue"))
    batch_id_col = range_bucket_id(uploads, "upload_timestamp", batches)
    for batch_id in range(batches):
        catalogue.merge(uploads.filter(batch_id_col == batch_id))
    return catalogue.read()


CLIP_CATALOGUE_SQL = """
    SELECT upload_id, clip_id, filename, metadata, upload_timestamp,
           min(upload_timestamp) OVER clip AS first_uploaded, count(*) OVER clip AS uploads
    FROM (SELECT *, sha256(concat(sha256(audio_bytes), filename)) AS clip_id FROM audio_clips)
    WHERE content_type LIKE 'audio/%'
    WINDOW clip AS (PARTITION BY audio_bytes, coalesce(filename, ''))
    QUALIFY row_number() OVER (clip ORDER BY upload_timestamp DESC, upload_id DESC) = 1
"""


def list_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first 50 indexed clips without their embeddings, along with the total document count."""
    return corpus.list_audio(load_table(spark, data_dir, "audio_corpus"))


CORPUS_LISTING_SQL = """
    SELECT doc_id, filename, transcription, lang, duration, upload_timestamp, count(*) OVER () AS total
    FROM audio_corpus ORDER BY doc_id LIMIT 50
"""


def standardize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each stored audio embedding to mean 0 and standard deviation 1."""
    documents = load_table(spark, data_dir, "audio_corpus")
    return documents.select(
        "doc_id", standardize(col("audio_embedding")).alias("standardized")
    )


STANDARDIZED_VECTORS_SQL = f"""
    SELECT doc_id, [(x - mean) / (deviation + 1e-8) FOR x IN vector] AS standardized
    FROM (SELECT doc_id, list_avg(vector) AS mean, list_stddev_pop(vector) AS deviation, vector
          FROM (SELECT doc_id, if({is_finite_sql("audio_embedding", "nullif(len(audio_embedding), 0)")},
                                  audio_embedding::DOUBLE[], NULL) AS vector
                FROM audio_corpus))
"""
