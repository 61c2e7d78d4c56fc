"""A deduplicated catalogue of uploads, with one entry per clip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, lit, sha2

from wiretone.functions.text import or_default
from wiretone.operators.corpus import is_declared_audio
from wiretone.plans.lookups import lookup_join
from wiretone.plans.workspace import staged
from wiretone.schemas import LONG, TEXT, TIME, struct
from wiretone.sources.corrections import aggregate_merge, last_value_by
from wiretone.sources.tables import FileTable

UPLOAD_LOG_SCHEMA = struct(
    upload_id=LONG, clip_id=TEXT, filename=TEXT, metadata=TEXT, upload_timestamp=TIME
)
CATALOGUE_SCHEMA = struct(UPLOAD_LOG_SCHEMA, first_uploaded=TIME, uploads=LONG)


class ClipCatalogue:
    """A clip catalogue derived from a log of upload ids, so batches may overlap, repeat or arrive out of order."""

    def __init__(self, spark: SparkSession, path: str):
        self.log = FileTable(spark, f"{path}/uploads", UPLOAD_LOG_SCHEMA)
        # The log is append-only, so a clip's current entry is the one with the highest upload count.
        merge_rules = dict.fromkeys(
            (name for name in CATALOGUE_SCHEMA.names if name != "clip_id"),
            last_value_by("uploads"),
        )
        self.entries = FileTable(
            spark,
            f"{path}/clips",
            CATALOGUE_SCHEMA,
            merge=aggregate_merge(["clip_id"], **merge_rules),
        )

    def merge(self, uploads: DataFrame) -> None:
        """Upsert the audio uploads into the catalogue. Clips are keyed by a hash of their content and filename."""
        clip_id = sha2(
            concat(sha2("audio_bytes", 256), or_default("filename", "")), 256
        )
        audio_uploads = uploads.filter(is_declared_audio()).withColumn(
            "clip_id", clip_id
        )
        with staged(
            audio_uploads.select(UPLOAD_LOG_SCHEMA.names), "uploads"
        ) as staged_uploads:
            self.log.append(
                staged_uploads.join(self.log.read(), "upload_id", "left_anti")
            )
            affected_clips = staged_uploads.select(
                "clip_id", lit(True).alias("is_touched")
            ).distinct()
            history = lookup_join(
                self.log.read(), affected_clips, ["clip_id"], ["upload_id"], salts=4
            ).filter("is_touched")
            entries = history.groupBy("clip_id").agg(
                F.max(
                    F.struct("upload_timestamp", "upload_id", "filename", "metadata")
                ).alias("newest"),
                F.min("upload_timestamp").alias("first_uploaded"),
                count("*").alias("uploads"),
            )
            self.entries.correct(
                entries.select("clip_id", "newest.*", "first_uploaded", "uploads")
            )
        self.entries.consolidate()

    def read(self) -> DataFrame:
        """Return one row per clip, with the attributes of its latest upload."""
        return self.entries.read()
