"""Transcription of audio uploads into timestamped segments."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, posexplode, when

from wiretone.functions.sound import Decoder
from wiretone.functions.speech import SpeechModel
from wiretone.jobs.uploads import iter_upload_batches, get_latest_failures_table
from wiretone.operators.corpus import is_declared_audio
from wiretone.operators.transcripts import timed_transcripts
from wiretone.plans.workspace import run_concurrently, staged
from wiretone.schemas import DOUBLE, INT, LONG, SEGMENTS, TEXT, struct
from wiretone.sources.tables import FileTable

UPLOADS_PER_PASS = 1_000_000
TRANSCRIPTS_SCHEMA = struct(
    upload_id=LONG, duration=DOUBLE, transcription=TEXT, lang=TEXT
)
TRANSCRIPT_SEGMENTS_SCHEMA = struct(
    struct(upload_id=LONG, segment_no=INT), SEGMENTS.elementType, lang=TEXT
)
TRANSCRIPT_ERRORS_SCHEMA = struct(upload_id=LONG, status=TEXT, error=TEXT)


class Transcripts:
    """The transcript, segment and transcription error tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.texts = FileTable(spark, f"{data_dir}/transcripts", TRANSCRIPTS_SCHEMA)
        self.segments = FileTable(
            spark, f"{data_dir}/transcript_segments", TRANSCRIPT_SEGMENTS_SCHEMA
        )
        self._failures = get_latest_failures_table(
            spark,
            f"{data_dir}/transcript_errors",
            TRANSCRIPT_ERRORS_SCHEMA,
            "upload_id",
        )

    def errors(self) -> DataFrame:
        """Return the latest `status` and `error` for each failed upload that still has no transcript."""
        return _exclude_existing_uploads(self.texts, self._failures.read())

    def add(
        self,
        uploads: DataFrame,
        load_model: Callable[[], SpeechModel],
        decoder: Decoder | None = None,
        contents: DataFrame | None = None,
    ) -> None:
        """Transcribe new uploads, recording failures as 'not_audio', 'unreadable' or 'analysis_failed'.

        Segments are numbered chronologically from 1; a silent clip has an empty transcript and no segments. The
        transcript is written last and marks an upload as complete, so a rerun, even after an interruption, skips
        completed uploads and writes no duplicate segments. Audio bytes may be supplied separately as `contents`.
        """
        with staged(
            _exclude_existing_uploads(
                self.texts, uploads.select("upload_id", "content_type")
            ),
            "pending-uploads",
        ) as pending:
            for batch, clips in iter_upload_batches(
                pending, uploads if contents is None else contents, UPLOADS_PER_PASS
            ):
                self._store(batch, timed_transcripts(clips, load_model, decoder))

    def _store(self, uploads: DataFrame, transcripts: DataFrame) -> None:
        segments = _exclude_existing_uploads(self.segments, transcripts).select(
            "upload_id", "lang", posexplode("segments")
        )
        numbered_segments = segments.select(
            "upload_id", (col("pos") + 1).alias("segment_no"), "col.*", "lang"
        )
        status = when(~is_declared_audio(), "not_audio").when(
            col("error").isNotNull(), "unreadable"
        )
        error_message = coalesce(
            "error", "analysis_error", format_string("declared as %s", "content_type")
        )
        failures = uploads.join(transcripts, "upload_id", "left").filter(
            col("transcription").isNull()
        )
        failures = failures.withColumns(
            {"status": status.otherwise("analysis_failed"), "error": error_message}
        )
        run_concurrently(
            transcripts.sparkSession,
            lambda: self.segments.append(numbered_segments),
            lambda: self._failures.correct(failures),
        )
        self.texts.append(transcripts.filter(col("transcription").isNotNull()))


def _exclude_existing_uploads(table: FileTable, df: DataFrame) -> DataFrame:
    return df.join(
        table.read().select("upload_id").distinct(), "upload_id", "left_anti"
    )
