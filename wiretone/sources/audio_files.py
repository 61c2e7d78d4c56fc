"""Readers and writers for audio clip files.

An upload folder contains one file per upload in `clips/`, named by upload ID, and client-supplied metadata in
`manifest/`. Client filenames are never used as paths, since they may be missing, be duplicated or contain slashes.
"""

from collections.abc import Iterator, Sequence
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    map_from_arrays,
    substring_index,
    try_element_at,
    xxhash64,
)

from wiretone.schemas import LONG, TEXT, TIME, struct
from wiretone.sources.files import Folder

MANIFEST = struct(
    upload_id=LONG,
    upload_timestamp=TIME,
    filename=TEXT,
    content_type=TEXT,
    metadata=TEXT,
)

# MIME types for common audio file extensions.
AUDIO_TYPES = {
    "flac": "audio/flac",
    "m4a": "audio/mp4",
    "mp3": "audio/mpeg",
    "ogg": "audio/ogg",
    "wav": "audio/wav",
}


def write_upload_folder(uploads: DataFrame, path: str) -> None:
    """Export uploads to a new upload folder. Tasks write each clip to a hidden temporary file, then rename it."""
    uploads.select(MANIFEST.names).write.parquet(f"{path}/manifest")
    clips_folder = Folder(uploads.sparkSession, f"{path}/clips")
    clips_folder.create()
    # Spark cannot write individual binary files. PyArrow supports the same filesystems but uses s3:// for s3a://.
    clips_uri = clips_folder.uri().replace("s3a://", "s3://")

    def write_partition(rows: Iterator[Row]) -> None:
        filesystem, folder = fs.FileSystem.from_uri(clips_uri)
        temp_path = f"{folder}/.draft-{uuid4().hex}"
        for upload_id, content in rows:
            with filesystem.open_output_stream(temp_path, compression=None) as file:
                file.write(content)
            filesystem.move(temp_path, f"{folder}/{upload_id}")

    uploads.select("upload_id", "audio_bytes").foreachPartition(write_partition)


def open_upload_folder(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the manifest and a separate DataFrame with the `upload_id` and `audio_bytes` of each non-empty file."""
    upload_id = col("_metadata.file_name").try_cast("long").alias("upload_id")
    files = spark.read.format("binaryFile").load(f"{path}/clips")
    manifest = spark.read.schema(MANIFEST).parquet(f"{path}/manifest")
    return manifest, files.select(upload_id, col("content").alias("audio_bytes"))


def read_upload_folder(
    spark: SparkSession, path: str, content: Sequence[Column | str] = ("audio_bytes",)
) -> DataFrame:
    """Read an upload folder, joining each manifest row to its file's content as `audio_bytes`.

    If only a derived value such as a checksum is needed, pass it in `content` to avoid shuffling the raw bytes.
    """
    manifest, files = open_upload_folder(spark, path)
    # Spark's binaryFile source skips empty files.
    empty_files = manifest.join(files, "upload_id", "left_anti").select(
        "upload_id", lit(b"")
    )
    return manifest.join(
        files.union(empty_files).select("upload_id", *content), "upload_id"
    )


def read_files_as_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read files as uploads, deriving the ID from a path hash and the content type from the extension."""
    files = spark.read.format("binaryFile").load(str(path), recursiveFileLookup=True)
    mime_types = map_from_arrays(
        lit(list(AUDIO_TYPES)), lit(list(AUDIO_TYPES.values()))
    )
    return files.select(
        xxhash64("path").alias("upload_id"),
        col("modificationTime").alias("upload_timestamp"),
        substring_index("path", "/", -1).alias("filename"),
        try_element_at(mime_types, lower(substring_index("path", ".", -1))).alias(
            "content_type"
        ),
        lit(None).cast("string").alias("metadata"),
        col("content").alias("audio_bytes"),
    )
