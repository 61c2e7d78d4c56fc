"""Shared helpers for jobs that process uploaded audio clips."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, now
from pyspark.sql.types import StructType

from wiretone.operators.corpus import is_declared_audio
from wiretone.plans.ordered import range_bucket_id
from wiretone.schemas import TIME, struct
from wiretone.sources.corrections import aggregate_merge, last_value_by
from wiretone.sources.tables import FileTable


def iter_upload_batches(
    pending: DataFrame, contents: DataFrame, batch_size: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield batches of about `batch_size` pending uploads, each with the `audio_bytes` of those declared as audio.

    Each batch is an id range, which enables file skipping. Its ids are broadcast to avoid shuffling the audio bytes.
    """
    batch_id = range_bucket_id(
        pending, "upload_id", max(1, math.ceil(pending.count() / batch_size))
    )
    id_ranges = (
        pending.withColumn("pass", batch_id)
        .groupBy("pass")
        .agg(F.min("upload_id"), F.max("upload_id"))
        .collect()
    )
    for _, min_id, max_id in sorted(id_ranges):
        batch, clips = (
            df.filter(col("upload_id").between(min_id, max_id))
            for df in (pending, contents)
        )
        audio_ids = broadcast(batch.filter(is_declared_audio()).select("upload_id"))
        yield batch, clips.select("upload_id", "audio_bytes").join(
            audio_ids, "upload_id", "left_semi"
        )


def get_latest_failures_table(
    spark: SparkSession, path: str, schema: StructType, key: str
) -> FileTable:
    """Return a failures table with last-write-wins semantics per `key`."""
    schema = struct(schema, tried_at=TIME)
    merge_rules = dict.fromkeys(
        (name for name in schema.names if name != key), last_value_by("tried_at")
    )
    return FileTable(
        spark,
        path,
        schema,
        defaults={"tried_at": now()},
        merge=aggregate_merge([key], **merge_rules),
    )
