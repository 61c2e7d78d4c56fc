"""Streaming sources and sinks for packet messages, backed by Kafka topics or folders."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from wiretone.schemas import LONG, PACKET_MESSAGES
from wiretone.sources.files import Folder

BATCH_BYTES_PER_CORE = 64 * 1024**2
# Approximate message size, needed because the Kafka source limits batches by message count rather than bytes.
MESSAGE_BYTES = 400
LINES_PER_FILE = 100_000


def default_batch_bytes(spark: SparkSession) -> int:
    """Return the default input size limit for a micro-batch, in bytes."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def file_stream(spark: SparkSession, batch_bytes: int | None) -> DataStreamReader:
    """Return a stream reader that processes files oldest first, in size-limited batches regardless of backlog."""
    return spark.readStream.option(
        "maxBytesPerTrigger", batch_bytes or default_batch_bytes(spark)
    )


class Topic(Protocol):
    """A stream of messages."""

    def read(
        self,
        spark: SparkSession,
        since: datetime | None = None,
        batch_bytes: int | None = None,
    ) -> DataFrame:
        """Stream `message_id`, `arrival_time` and `payload`, starting from the earliest message or from `since`."""

    def is_live(self) -> bool:
        """Return whether arrival times track wall-clock time."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector on the classpath.

    Configure the topic with `message.timestamp.type=LogAppendTime` so that its timestamps reflect arrival time.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self,
        spark: SparkSession,
        since: datetime | None = None,
        batch_bytes: int | None = None,
    ) -> DataFrame:
        starting_offsets = "latest" if since else "earliest"
        reader = spark.readStream.format("kafka").options(
            subscribe=self.name, startingOffsets=starting_offsets
        )
        reader = reader.option(
            "maxOffsetsPerTrigger",
            (batch_bytes or default_batch_bytes(spark)) // MESSAGE_BYTES + 1,
        )
        return from_kafka_records(reader.options(**self._client_options()).load())

    def is_live(self) -> bool:
        return True

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes each `payload` as a message without a key."""
        values_df = messages_df.select(col("payload").alias("value"))
        return values_df.writeStream.format("kafka").options(
            topic=self.name, **self._client_options()
        )

    def _client_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. The ID packs the offset (high bits) and the partition (low 16 bits)."""
    return records_df.select(
        (shiftleft("offset", 16) + col("partition")).alias("message_id"),
        col("timestamp").alias("arrival_time"),
        col("value").cast("string").alias("payload"),
    )


@dataclass(frozen=True)
class LineFolder:
    """A topic backed by text files with one payload per line. Arrival time is the file's modification time.

    Large files are split across tasks. Each task numbers its lines starting from the path hash plus the split offset.
    A split has no more lines than bytes, so IDs are unique and ordered within a file, with gaps between splits.
    """

    path: str

    def read(
        self,
        spark: SparkSession,
        since: datetime | None = None,
        batch_bytes: int | None = None,
    ) -> DataFrame:
        # Create the folder in case the consumer starts before the producer.
        lines_df = file_stream(spark, batch_bytes).text(
            Folder(spark, self.path).create(), lineSep="\n"
        )
        # A line that starts exactly on a split boundary belongs to the previous split.
        offset = col("_metadata.file_block_start")
        base_id = (
            shiftrightunsigned(xxhash64("_metadata.file_path"), 2)
            + offset
            + (offset > 0).cast(LONG)
        )
        return _filter_modified_since(lines_df, since).select(
            arrow_udf(_add_sequence_offsets, LONG)
            .asNondeterministic()(base_id)
            .alias("message_id"),
            col("_metadata.file_modification_time").alias("arrival_time"),
            col("value").alias("payload"),
        )

    def is_live(self) -> bool:
        return True

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each `payload` as a line, with exactly-once semantics."""
        writer = messages_df.select("payload").writeStream.format("text")
        return writer.options(path=self.path, maxRecordsPerFile=LINES_PER_FILE)


@dataclass(frozen=True)
class MessageFolder:
    """A topic backed by Parquet files that include message IDs and arrival times and are added in arrival order."""

    path: str

    def read(
        self,
        spark: SparkSession,
        since: datetime | None = None,
        batch_bytes: int | None = None,
    ) -> DataFrame:
        return _filter_modified_since(
            file_stream(spark, batch_bytes).schema(PACKET_MESSAGES).parquet(self.path),
            since,
        )

    def is_live(self) -> bool:
        return False


def _add_sequence_offsets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Offset each base ID by its index in a run of equal IDs within the task. Payloads need not pass through the UDF."""
    previous_id, run_length = -1, 0
    for batch in batches:
        base_ids = batch.to_numpy()
        indices = np.arange(len(batch))
        offsets = indices - np.maximum.accumulate(
            np.where(np.diff(base_ids, prepend=previous_id) != 0, indices, -run_length)
        )
        if len(batch):
            previous_id = base_ids[-1]
            run_length = offsets[-1] + 1
        yield pa.array(base_ids + offsets)


def _filter_modified_since(df: DataFrame, since: datetime | None) -> DataFrame:
    return df.filter(col("_metadata.file_modification_time") >= since) if since else df


def open_topic(address: str) -> KafkaTopic | MessageFolder | LineFolder:
    """Open a topic from `kafka://SERVERS/NAME`, `parquet:FOLDER` or a plain path to a folder of text files."""
    if address.startswith("kafka://"):
        return KafkaTopic(*address.removeprefix("kafka://").split("/", 1))
    if address.startswith("parquet:"):
        return MessageFolder(address.removeprefix("parquet:"))
    return LineFolder(address)


def read_capture_logs(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read a folder of packet capture logs as a batch or streaming DataFrame with a `raw_line` column."""
    reader = file_stream(spark, batch_bytes) if streaming else spark.read
    return reader.text(str(path), lineSep="\n").withColumnRenamed("value", "raw_line")
