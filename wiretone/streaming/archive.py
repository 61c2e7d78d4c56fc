"""Parquet archive for the monitors: each topic message is decoded and attributed once, with one partition per batch.

The archive also tracks the monitors' logical clock, which trails the latest arrival time. Each batch ends with a
*tick*, a heartbeat row holding the clock value, and a packet's `counted_at` is the later of its arrival and the clock.
Windows on that column therefore never see late rows, regardless of how a reader splits the files into batches.

A batch's partition, or *load*, is committed under `_open`, the only directory downstream queries list on each trigger.
Once all of them have read past it, it moves to its permanent location in the archive root. This keeps the cost of a
trigger constant as the archive grows.
"""

import time
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import reduce
from typing import Literal, get_args
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from wiretone.functions.times import MICROS
from wiretone.operators.messages import (
    DECODED_MESSAGES,
    STATUS_OK,
    decode_messages,
    filter_well_formed,
)
from wiretone.plans.workspace import materialize
from wiretone.schemas import PACKETS, TEXT, TIME, struct
from wiretone.sources.files import Folder
from wiretone.sources.tables import Batch
from wiretone.sources.topics import Topic
from wiretone.streaming.runs import END_OF_TIME, Mode, StreamRun

StartingPosition = Literal["earliest", "latest"]
# Adds the subscriber and second_party columns to a batch, and may drop columns that the job does not need.
Attribution = Callable[[DataFrame], DataFrame]

TICK = "tick"
ARCHIVED_MESSAGES = struct(
    DECODED_MESSAGES, subscriber=TEXT, second_party=TEXT, counted_at=TIME
)

_OPEN, _WRITING_QUERY = "_open", "decode"
_EPOCH = datetime.fromtimestamp(0, UTC)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read packets from a monitor's archive, or any other Parquet directory of packets, for a backfill.

    Safe to call while the monitor runs. Its few open loads are copied to shared storage because they will be moved.
    """
    folder = Folder(spark, archive)
    reader = spark.read.schema(DECODED_MESSAGES)
    snapshots = {}
    for load_dir in folder.names(f"{_OPEN}/load=*"):
        try:
            snapshot_df = materialize(
                reader.parquet(f"{folder.path}/{load_dir}"), "open-load"
            )
        except (PySparkException, Py4JJavaError):
            if folder.exists(load_dir):
                raise
        else:
            # If the load was moved during the copy, read it from its final location instead.
            if folder.exists(load_dir):
                snapshots[load_dir.partition("=")[2]] = snapshot_df
    finalized_df = reader.parquet(folder.path)
    if snapshots and "load" in finalized_df.columns:
        finalized_df = finalized_df.filter(~col("load").isin(*snapshots))
    messages_df = reduce(
        DataFrame.union,
        (
            df.select(DECODED_MESSAGES.names)
            for df in (finalized_df, *snapshots.values())
        ),
    )
    return filter_well_formed(messages_df.fillna(STATUS_OK, "status"))


def archive_topic(
    run: StreamRun,
    topic: Topic,
    archive: str,
    starting: StartingPosition | datetime,
    skew_seconds: int,
    attribution_fn: Attribution,
) -> tuple[DataFrame, DataFrame]:
    """Start archiving the topic from a position or an arrival time, and return the packet and tick streams.

    Malformed messages are counted in the log and archived with their payload and failure reason. The clock trails by
    `skew_seconds`. Once the job has caught up with a live topic, it follows the wall clock so that windows still close
    when there is no traffic. At the end of the input, a final tick advances it to `END_OF_TIME`.
    """
    if starting not in get_args(StartingPosition) and not isinstance(
        starting, datetime
    ):
        raise ValueError(
            f"A job starts at the earliest or the latest message, not at {starting!r}"
        )
    messages_df = topic.read(
        run.spark,
        run.first_started() if starting == "latest" else None,
        run.batch_bytes,
    )
    if isinstance(starting, datetime):
        messages_df = messages_df.filter(col("arrival_time") >= starting)
    metrics = count("*").alias("messages"), count_if(col("status") != STATUS_OK).alias(
        "malformed_messages"
    )
    decoded = decode_messages(messages_df).observe("decoded", *metrics)
    if topic.is_live():
        # Emitting a row on every trigger makes Spark run a batch even when the topic has no new messages.
        heartbeat_df = run.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        decoded = decoded.unionByName(
            heartbeat_df.select(lit(TICK).alias("status")), allowMissingColumns=True
        )
    return _start_archiving(
        run, decoded, archive, attribution_fn, skew_seconds, topic.is_live()
    )


def archive_packets(
    run: StreamRun, packet_folder: str, archive: str, attribution_fn: Attribution
) -> tuple[DataFrame, DataFrame]:
    """Archive Parquet files of already decoded packets, and return the same streams as `archive_topic`."""
    packets_df = run.read_parquet(packet_folder, PACKETS).withColumn(
        "status", lit(STATUS_OK)
    )
    return _start_archiving(
        run, packets_df, archive, attribution_fn, skew_seconds=0, is_live=False
    )


def _start_archiving(
    run: StreamRun,
    decoded: DataFrame,
    archive: str,
    attribution_fn: Attribution,
    skew_seconds: int,
    is_live: bool,
) -> tuple[DataFrame, DataFrame]:
    # A job with a new checkpoint and an existing archive reads back only its own batches.
    loads = _ArchiveLoads(
        run.spark, archive, run.decided_once("archive-writer", uuid4().hex)
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if loads.has(batch.number):
            return
        if loads.has("end") and not batch_df.filter(col("status") != TICK).isEmpty():
            raise ValueError(
                f"The input of {run.checkpoint} was finished, so no further message can be counted"
            )
        staging_dir = loads.new_draft()
        observation = Observation()
        start_micros = time.time_ns() // 1_000
        clock_micros = loads.clock_after(batch.number - 1) if batch.number else 0
        last_arrival = F.max(unix_micros("arrival_time")).alias("last")
        output_df = attribution_fn(batch_df.filter(col("status") != TICK))
        output_df = output_df.withColumn(
            "counted_at", greatest("arrival_time", timestamp_micros(lit(clock_micros)))
        )
        output_df = output_df.select(
            [name for name in ARCHIVED_MESSAGES.names if name in output_df.columns]
        )
        output_df.observe(observation, last_arrival).write.parquet(
            f"{loads.folder.path}/{staging_dir}"
        )
        latest_micros = observation.get["last"] or (start_micros if is_live else 0)
        loads.seal(
            staging_dir,
            batch.number,
            max(clock_micros, latest_micros - skew_seconds * MICROS),
        )
        if watermark := run.slowest_watermark(besides=_WRITING_QUERY):
            loads.file(before=watermark)

    run.each_batch(_WRITING_QUERY, decoded, write_batch)
    run.finish_stage()
    if run.mode is Mode.FINISH and not run.is_stopped and not loads.has("end"):
        loads.seal(loads.new_draft(), "end", int(END_OF_TIME.timestamp()) * MICROS)
    run.when_caught_up(loads.file)
    archived_df = run.read_parquet(
        f"{loads.folder.path}/{loads.open_pattern}", ARCHIVED_MESSAGES
    )
    return filter_well_formed(archived_df), archived_df.filter(col("status") == TICK)


class _ArchiveLoads:
    """Manages one writer's open and finalized loads, keyed by batch ID. The end-of-input load has the ID `end`."""

    def __init__(self, spark: SparkSession, archive: str, writer: str):
        self._spark = spark
        self._prefix = Batch(writer, 0).folder.removesuffix("0")
        self.folder, self.open_pattern = (
            Folder(spark, archive),
            f"{_OPEN}/{self._prefix}*",
        )
        Folder(spark, f"{self.folder.path}/{_OPEN}").create()

    def has(self, batch_id: int | str) -> bool:
        """Return whether the batch has been committed."""
        return self.folder.exists(self._place(batch_id))

    def clock_after(self, batch_id: int) -> int:
        """Return the clock value set by the batch's tick, in microseconds."""
        return self._clock(self._place(batch_id))

    def new_draft(self) -> str:
        """Return a unique staging path within the archive that readers ignore."""
        return f"_drafts/{uuid4().hex}"

    def seal(self, staging_dir: str, batch_id: int | str, clock_micros: int) -> None:
        """Append the tick row to a staged batch and commit the batch atomically."""
        null_columns = {
            field.name: lit(None).cast(field.dataType) for field in ARCHIVED_MESSAGES
        }
        tick_columns = null_columns | {
            "status": lit(TICK),
            "counted_at": timestamp_micros(lit(clock_micros)),
        }
        tick_df = (
            self._spark.range(1, numPartitions=1).withColumns(tick_columns).drop("id")
        )
        tick_df.write.mode("append").parquet(f"{self.folder.path}/{staging_dir}")
        self.folder.publish_text(f"{staging_dir}/_clock", str(clock_micros))
        self.folder.rename(staging_dir, f"{_OPEN}/{self._prefix}{batch_id}")

    def file(self, before: datetime | None = None) -> None:
        """Move open loads to the archive root: all of them, or those whose tick is `before` the readers' watermark.

        This is safe because that watermark comes from a later load's tick, and files are read in write order.
        """
        for load_dir in self.folder.names(self.open_pattern):
            if (
                before is None
                or _EPOCH + timedelta(microseconds=self._clock(load_dir)) < before
            ):
                self.folder.rename(load_dir, load_dir.removeprefix(f"{_OPEN}/"))

    def _place(self, batch_id: int | str) -> str:
        final_dir = f"{self._prefix}{batch_id}"
        return final_dir if self.folder.exists(final_dir) else f"{_OPEN}/{final_dir}"

    def _clock(self, load_dir: str) -> int:
        return int(self.folder.read_text(f"{load_dir}/_clock"))
