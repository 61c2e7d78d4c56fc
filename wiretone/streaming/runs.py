"""Manage the checkpoint directory, trigger and query lifecycle for a single run of a streaming job."""

import logging
from collections import Counter
from collections.abc import Callable
from datetime import UTC, datetime
from enum import StrEnum
from uuid import uuid4

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wiretone.plans.workspace import (
    is_single_machine,
    session_settings,
    staged,
    write_and_reload,
)
from wiretone.sources.files import Folder
from wiretone.sources.tables import Batch, Sink
from wiretone.sources.topics import file_stream

log = logging.getLogger(__name__)

SAVE_INTERVAL_SECONDS = 60
# A record takes up to four triggers to pass through a job's queries, and total latency should not exceed one interval.
TRIGGERS_PER_INTERVAL = 4
STATE_BUCKETS_PER_PARTITION = 4
END_OF_TIME = datetime(9999, 1, 1, tzinfo=UTC)

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
STREAM_SETTINGS = {
    # Use RocksDB because state can outgrow the heap and is looked up by key. Checkpoint changelogs, not snapshots.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
}
# The local file system already provides atomic renames and checksums, and Spark's default checkpoint file manager
# spawns several processes for each file it writes there.
LOCAL_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

BatchHandler = Callable[[DataFrame, Batch], None]


class Mode(StrEnum):
    """Execution mode that determines when a run terminates."""

    # Run until stopped, checkpointing several times per interval.
    FOLLOW = "follow"
    # Process the available input, then stop. Open windows stay in state for the next run.
    CATCH_UP = "catch-up"
    # Like CATCH_UP, but treat the input as complete: close and emit all windows.
    FINISH = "finish"


class StreamRun:
    """Context manager for the streaming queries of a job.

    Start queries inside `with run:`. Exiting the block awaits their termination and stops all of them if one fails.
    Each micro-batch reads at most `batch_bytes` of input (default: 64 MB per core).
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        mode: Mode = Mode.FOLLOW,
        interval_seconds: float = SAVE_INTERVAL_SECONDS,
        batch_bytes: int | None = None,
    ):
        self.spark = spark
        self.checkpoint = str(checkpoint).rstrip("/")
        self.mode = Mode(mode)
        self.interval_seconds = interval_seconds
        self.batch_bytes = batch_bytes
        # Query metrics, summed over all micro-batches in this run.
        self.counts: Counter[str] = Counter()
        self._last_batches: dict[StreamingQuery, int] = {}
        self.is_stopped = False
        self._end_markers: Folder | None = None
        self._windowed_writers: dict[str, DataStreamWriter] = {}
        self._queries: dict[str, StreamingQuery] = {}
        self._has_all_queries = False
        self._closing_actions: list[Callable[[], None]] = []

    def __enter__(self) -> "StreamRun":
        if self.is_stopped:
            raise ValueError(
                "This run is over; resume with a new one on the same checkpoint"
            )
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        try:
            if exc_type is None:
                self._has_all_queries = True
                self._wait()
                self._close_windows()
                if self.mode is not Mode.FOLLOW and not self.is_stopped:
                    for callback in self._closing_actions:
                        callback()
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries in this run. May be called from another thread to end a run in FOLLOW mode."""
        self.is_stopped = True
        for query in list(self._last_batches):
            query.stop()

    def decided_once(self, name: str, value: object) -> str:
        """Return the value stored under `name` in the checkpoint, initializing it to `value` on first use."""
        folder = Folder(self.spark, self.checkpoint)
        if not folder.exists(name):
            folder.publish_text(name, str(value))
        return folder.read_text(name)

    def first_started(self) -> datetime:
        """Return when the job first ran with this checkpoint. Reads that start at the latest message begin here."""
        return datetime.fromisoformat(
            self.decided_once("first-started", datetime.now(UTC).isoformat())
        )

    def state_buckets(self) -> int:
        """Return the number of key hash buckets for stateful Python operators, which is fixed per checkpoint."""
        return int(
            self.decided_once(
                "state-buckets",
                STATE_BUCKETS_PER_PARTITION * _state_partitions(self.spark),
            )
        )

    def read_parquet(self, folder: str, schema: StructType) -> DataFrame:
        """Stream Parquet files from `folder` recursively, in order of modification time."""
        return (
            file_stream(self.spark, self.batch_bytes)
            .schema(schema)
            .parquet(str(folder), recursiveFileLookup=True)
        )

    def snapshot(self, df: DataFrame) -> DataFrame:
        """Snapshot a static DataFrame to isolate this run from changes to its source."""
        return write_and_reload(df, f"{self.checkpoint}/snapshots/{uuid4().hex}")

    def watermarked(
        self,
        df: DataFrame,
        time_col: str,
        delay_seconds: int,
        ticks_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return `df` with a watermark that advances to `END_OF_TIME` when the input is complete.

        Spark closes a window only after seeing a later event, so the final windows would stay open forever. An
        end-of-input marker from an otherwise empty source supplies that event and is dropped after the watermark
        operator. If `ticks_df` is given, only its ticks advance the watermark, including at the end of input. Apply
        filters before this call: Catalyst would push later filters down and drop markers and ticks too early.
        """

        def with_watermark(stream_df: DataFrame) -> DataFrame:
            # Only a predicate on the event-time column is guaranteed not to be pushed below the watermark.
            is_data_row = col(time_col) < col("_kept_before")
            return (
                stream_df.withWatermark(time_col, f"{delay_seconds} seconds")
                .filter(is_data_row)
                .drop("_kept_before")
            )

        clock_df = (
            self._end_marker().select(lit(END_OF_TIME).alias(time_col))
            if ticks_df is None
            else ticks_df.select(time_col)
        )
        clock_df = clock_df.withColumn("_kept_before", col(time_col))
        # Clock rows are null in all other columns, and the state schema's nullability must not change when one arrives.
        nullable_cols = {
            f.name: when(col(time_col).isNotNull(), col(f.name))
            for f in df.schema
            if not f.nullable
        }
        data_df = df.withColumns({**nullable_cols, "_kept_before": lit(END_OF_TIME)})
        merged_df = with_watermark(
            data_df.unionByName(clock_df, allowMissingColumns=True)
        )
        # Spark uses the minimum watermark, so a separate one on the ticks keeps data rows from advancing it past them.
        return (
            merged_df
            if ticks_df is None
            else merged_df.unionByName(
                with_watermark(clock_df), allowMissingColumns=True
            )
        )

    def start(self, name: str, writer: DataStreamWriter) -> None:
        """Start a query with its own checkpoint under `name`."""
        if self.mode is Mode.FOLLOW:
            writer = writer.trigger(
                processingTime=f"{self.interval_seconds / TRIGGERS_PER_INTERVAL:.3f} seconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        if self._end_markers:
            self._windowed_writers[name] = writer
        settings = {
            **STREAM_SETTINGS,
            PARTITIONS_SETTING: _state_partitions(self.spark),
        }
        if Folder(self.spark, self.checkpoint).uri().startswith("file:"):
            settings |= LOCAL_FOLDER_SETTINGS
        # No-data micro-batches only close windows, which is redundant when the end-of-input marker is pending.
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = (
            not self._is_marker_due()
        )
        with session_settings(self.spark, settings):
            query = self._queries[name] = writer.start(
                checkpointLocation=f"{self.checkpoint}/{name}"
            )
            self._last_batches[query] = -1

    def each_batch(
        self,
        name: str,
        df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> None:
        """Start a query that calls `handler` on each micro-batch. A failed batch is replayed on restart."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so batches from a new checkpoint are never mistaken for replays.
            handler(
                batch_df,
                Batch(
                    self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_id,
                ),
            )

        self.start(
            name, df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def each_staged_batch(
        self,
        name: str,
        df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> None:
        """Like `each_batch`, for a `handler` that reads the batch multiple times. Empty batches are skipped.

        Each batch is first staged in the shared directory. Caching is not enough: Spark misses the cache when a plan
        references the batch twice, and would then re-execute the query's stateful operators.
        """

        def process_staged_batch(batch_df: DataFrame, batch: Batch) -> None:
            with staged(batch_df, name) as staged_df:
                if not staged_df.isEmpty():
                    handler(staged_df, batch)

        self.each_batch(name, df, process_staged_batch, output_mode)

    def append_to(self, name: str, df: DataFrame, sink: Sink) -> None:
        """Start a query that appends `df` to `sink`."""

        def append_batch(batch_df: DataFrame, batch: Batch) -> None:
            if sink.has_applied(batch):
                # The batch is already in the sink, but it must still be evaluated to update the query's state.
                batch_df.write.format("noop").mode("append").save()
            else:
                sink.append(batch_df, batch)

        self.each_batch(name, df, append_batch)

    def finish_stage(self) -> None:
        """Await the queries started so far, so downstream queries see their complete output. No-op in FOLLOW mode."""
        if self.mode is not Mode.FOLLOW:
            self._wait()

    def when_caught_up(self, callback: Callable[[], None]) -> None:
        """Register `callback` to be called if the run completes, that is, once every query has committed all input."""
        self._closing_actions.append(callback)

    def slowest_watermark(self, besides: str) -> datetime | None:
        """Return the minimum committed watermark of all queries except `besides`, or None until each reports one."""
        if not self._has_all_queries:
            return None
        progress_reports = [
            query.lastProgress
            for name, query in self._queries.items()
            if name != besides
        ]
        watermarks = [
            progress and progress.eventTime.get("watermark")
            for progress in progress_reports
        ]
        return (
            min(map(datetime.fromisoformat, watermarks))
            if watermarks and all(watermarks)
            else None
        )

    def _end_marker(self) -> DataFrame:
        """Return a stream that receives a single marker row when a FINISH run reaches the end of its input."""
        self._end_markers = Folder(self.spark, f"{self.checkpoint}/end-of-input")
        if self.mode is not Mode.FINISH and self._end_markers.exists("marker"):
            raise ValueError(
                f"The input of {self.checkpoint} was finished, so any further row would count as late"
            )
        return self.spark.readStream.text(self._end_markers.create())

    def _is_marker_due(self) -> bool:
        return (
            self.mode is Mode.FINISH
            and self._end_markers is not None
            and not self._end_markers.exists("marker")
        )

    def _close_windows(self) -> None:
        """Publish and process the end-of-input marker. Call only after the last batch, or unread rows become late."""
        if self._is_marker_due() and not self.is_stopped:
            self._end_markers.publish_text("marker", "end\n")
            for name, writer in list(self._windowed_writers.items()):
                self.start(name, writer)
            self._wait()

    def _wait(self) -> None:
        pending_queries = list(self._last_batches)
        try:
            while pending_queries and not self.is_stopped:
                for query in list(pending_queries):
                    if query.awaitTermination(1):
                        pending_queries.remove(query)
                    self._note_progress(query)
        except StreamingQueryException:
            # A batch interrupted by `stop` reports a failure, which is safe to ignore because the next run replays it.
            if not self.is_stopped:
                raise

    def _note_progress(self, query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            if (
                progress.batchId <= self._last_batches[query]
                or not progress.numInputRows
            ):
                continue
            self._last_batches[query] = progress.batchId
            batch_counts = Counter(
                rows_too_late=sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                )
            )
            batch_counts["batches"] = 1
            for metrics in progress.observedMetrics.values():
                batch_counts.update(metrics.asDict())
            self.counts.update(batch_counts)
            level = (
                logging.WARNING
                if batch_counts["rows_too_late"] or batch_counts["malformed_messages"]
                else logging.INFO
            )
            log.log(
                level,
                "Batch %d of %s: %s",
                progress.batchId,
                self.checkpoint,
                dict(batch_counts),
            )


def _state_partitions(spark: SparkSession) -> int:
    """Return the state partition count for a new query. An untuned single machine gets one per core instead of 200."""
    is_untuned = (
        is_single_machine(spark) and spark.conf.get(PARTITIONS_SETTING, None) is None
    )
    return (
        spark.sparkContext.defaultParallelism
        if is_untuned
        else int(spark.conf.get(PARTITIONS_SETTING))
    )
