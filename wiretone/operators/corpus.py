"""Validation rules and document listing for the audio corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, create_map, when

from wiretone.functions import strict_json
from wiretone.functions.text import or_default
from wiretone.functions.vectors import is_finite
from wiretone.schemas import AUDIO_DIM, CLIP_DETAILS, TEXT_DIM


def is_declared_audio() -> Column:
    """Return whether the client declared an audio content type for the upload. Never null."""
    return or_default(col("content_type").startswith("audio/"), False)


def vector_error(text_dim: int = TEXT_DIM, audio_dim: int = AUDIO_DIM) -> Column:
    """Return 'bad_text_vector' or 'bad_audio_vector' if an invalid embedding should prevent storage, otherwise null."""
    invalid_text = ~is_finite(col("text_embedding"), text_dim)
    invalid_audio = ~is_finite(col("audio_embedding"), audio_dim)
    return when(invalid_text, "bad_text_vector").when(invalid_audio, "bad_audio_vector")


def metadata_map(metadata: Column) -> Column:
    """Parse a JSON object into a map of strings. Any other input returns an empty map."""
    return coalesce(
        strict_json.deduplicate_members(strict_json.parse_object(metadata)),
        create_map(),
    )


def list_audio(corpus: DataFrame, limit: int = 50) -> DataFrame:
    """Return the first `limit` documents by ID, without embeddings and with the corpus row count as `total`."""
    total = corpus.select(count("*")).scalar()
    return (
        corpus.select(CLIP_DETAILS.names)
        .orderBy("doc_id")
        .limit(limit)
        .withColumn("total", total)
    )
