"""Load the searchable corpus from prepared documents or raw uploads."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when

from wiretone.functions.sound import Decoder
from wiretone.jobs.uploads import iter_upload_batches, get_latest_failures_table
from wiretone.models import SpeechModel, TextModel
from wiretone.operators.audio import analyse_clips
from wiretone.operators.corpus import is_declared_audio, metadata_map, vector_error
from wiretone.operators.text_vectors import embed_texts
from wiretone.plans.workspace import run_concurrently, staged
from wiretone.schemas import STORED_CORPUS, TEXT, struct
from wiretone.sources.datasets import (
    is_plain_parquet_only,
    load_table,
    open_stored_table,
)

STORED = "stored"
UPLOADS_PER_PASS = 1_000_000
REJECTED_DOCUMENTS_SCHEMA = struct(STORED_CORPUS, status=TEXT, error=TEXT)


class Corpus:
    """The corpus table and the rejected documents table in a data directory.

    Ids that are already stored are skipped, so any batch can be resubmitted. Rejected ids are retried on each
    submission, for example with a decoder that was previously missing. A corpus that exists only as plain Parquet is
    imported before the first write, because the written table supersedes it.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.documents = open_stored_table(spark, data_dir, "audio_corpus")
        self.rejects = get_latest_failures_table(
            spark, f"{data_dir}/audio_rejects", REJECTED_DOCUMENTS_SCHEMA, "doc_id"
        )
        self._data_dir = data_dir

    def outcomes(self) -> DataFrame:
        """Return every submitted document with its `status`: 'stored' or the latest rejection reason."""
        stored = self.documents.read().withColumn("status", lit(STORED))
        return stored.unionByName(
            self._not_stored(self.rejects.read().drop("tried_at")),
            allowMissingColumns=True,
        )

    def add(self, documents: DataFrame) -> None:
        """Append new documents with valid embeddings, and write the invalid ones to the rejects table."""
        self._take_in_plain_corpus()
        self._store(
            self._not_stored(documents).withColumns(
                {"status": vector_error(), "error": lit(None)}
            )
        )

    def index(
        self,
        uploads: DataFrame,
        load_speech_model: Callable[[], SpeechModel],
        load_text_model: Callable[[], TextModel],
        decoder: Decoder | None = None,
        contents: DataFrame | None = None,
    ) -> None:
        """Index each new upload as a document, or reject it as 'not_audio', 'unreadable' or 'analysis_failed'.

        'analysis_failed' means a model or the decoder failed on a readable clip, so a retry may succeed. The audio can
        be passed separately as `contents`, with `upload_id` and `audio_bytes` columns.

        New uploads are detected by id only. They are indexed and written in batches of about `UPLOADS_PER_PASS`, and
        each batch's ids are broadcast to avoid shuffling the audio bytes.
        """
        self._take_in_plain_corpus()
        with staged(
            self._not_stored(with_doc_id(uploads.drop("audio_bytes"))),
            "pending-uploads",
        ) as pending:
            for batch, clips in iter_upload_batches(
                pending, uploads if contents is None else contents, UPLOADS_PER_PASS
            ):
                analysed = analyse_clips(
                    clips, load_speech_model, decoder
                ).withColumnRenamed("error", "clip_error")
                embedded = embed_texts(
                    analysed.withColumn("text", col("transcription")),
                    "text",
                    load_text_model,
                )
                joined = batch.join(embedded, "upload_id", "left")
                # Stage the result so the models run only once per clip, even though it feeds two tables.
                with staged(
                    joined.withColumns(_rejection_columns()), "analysed-clips"
                ) as validated:
                    self._store(validated)

    def _take_in_plain_corpus(self) -> None:
        """Import a plain Parquet corpus. Documents with one invalid embedding are kept: they can still be listed, or found by the other."""
        if is_plain_parquet_only(self.documents.spark, self._data_dir, "audio_corpus"):
            plain_corpus = load_table(
                self.documents.spark, self._data_dir, "audio_corpus"
            )
            self.documents.append(
                plain_corpus.withColumn("metadata", metadata_map(col("metadata")))
            )

    def _not_stored(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.documents.read().select("doc_id"), "doc_id", "left_anti")

    def _store(self, validated: DataFrame) -> None:
        has_string_metadata = validated.schema["metadata"].dataType == TEXT
        documents = (
            validated.withColumn("metadata", metadata_map(col("metadata")))
            if has_string_metadata
            else validated
        )
        run_concurrently(
            validated.sparkSession,
            lambda: self.documents.append(documents.filter(col("status").isNull())),
            lambda: self.rejects.correct(documents.filter(col("status").isNotNull())),
        )


def _rejection_columns() -> dict[str, Column]:
    """Build the `status` and `error` columns that explain why an upload was rejected."""
    failure = coalesce("analysis_error", "error")
    status = when(~is_declared_audio(), "not_audio").when(
        col("duration").isNull(), "unreadable"
    )
    return {
        "status": status.when(
            coalesce(failure, vector_error()).isNotNull(), "analysis_failed"
        ),
        "error": coalesce(
            "clip_error", failure, when(col("duration").isNotNull(), vector_error())
        ),
    }


def with_doc_id(uploads: DataFrame) -> DataFrame:
    """Add a deterministic `doc_id` derived from `upload_id`, which makes reruns idempotent."""
    return uploads.withColumn(
        "doc_id", concat(lit("upload-"), col("upload_id").cast("string"))
    )
