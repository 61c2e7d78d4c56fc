"""Tables with idempotent writes, so that failed jobs can retry without losing or duplicating rows."""

from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple, Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from wiretone.functions.times import utc_date
from wiretone.schemas import DATE, DATE_COLUMN, struct
from wiretone.sources.corrections import MergeStrategy
from wiretone.sources.files import Folder

# Compaction interval, in batches, for streams that write only corrections. This is one hour by default.
BATCHES_PER_FOLD = 240

_CORRECTIONS = "load=corrections-"
_REWRITE = "load=rewrite-"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that Catalyst recognizes as empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .select(
            [lit(None).cast(column.dataType).alias(column.name) for column in schema]
        )
        .limit(0)
    )


class Batch(NamedTuple):
    """Idempotency key for a write: a writer ID and that writer's monotonically increasing batch number."""

    writer: str
    number: int

    @property
    def folder(self) -> str:
        """The batch's folder name. The `x` prefix stops Spark from inferring a numeric or date partition type."""
        return f"load=x{self.writer}-{self.number}"


class Sink(Protocol):
    """A destination that a job can append rows to."""

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether the sink has a record of committing this batch."""

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append rows unless the batch has already been applied."""


class CorrectableSink(Sink, Protocol):
    """A sink that also accepts corrections to previously written rows."""

    def correct(self, corrections_df: DataFrame, batch: Batch | None = None) -> None:
        """Append corrections unless this batch's corrections have already been applied."""


class FileTable:
    """A file-based table in which each write creates a `load=...` subfolder, committed by Spark's `_SUCCESS` marker.

    Files are never modified, moved or deleted, so writers never conflict and running queries keep a consistent
    snapshot. A load contains appended rows, corrections that `read` applies using the `merge` strategy, or rewritten
    partitions with a manifest of the folders they supersede.

    If `dated_by` is set, rows are partitioned by the UTC date of that column, exposed as `record_date`. `defaults`
    provides values for columns that a writer may omit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        dated_by: str | None = None,
        file_format: str = "parquet",
        defaults: Mapping[str, object] | None = None,
        merge: MergeStrategy | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.dated_by = dated_by
        self.file_format = file_format
        self.defaults = defaults or {}
        self.merge = merge
        self._folder = Folder(spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self._folder.exists("_created") or bool(self._finished_loads())

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        Folder(self.spark, f"{self.path}/_created").create()

    def dates(self) -> set[str]:
        """Return the ISO dates of the partitions that contain rows."""
        return set(map(_parse_partition_date, self._current()))

    def dates_of(self, rows: DataFrame) -> set[str]:
        """Return the ISO dates of the partitions that `rows` would be written to."""
        return set(
            rows.agg(collect_set(utc_date(self.dated_by).cast("string"))).first()[0]
        )

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to the given ISO dates. Partitions without corrections skip the merge."""
        return self._corrected(self._current(dates))

    def typed(self, rows: DataFrame, *more: StructType) -> DataFrame:
        """Conform `rows` to the table schema plus any `more` schemas by applying defaults, selecting and casting."""
        default_cols = {
            name: lit(value)
            for name, value in self.defaults.items()
            if name not in rows.columns
        }
        columns = [
            col(column.name).cast(column.dataType)
            for column in struct(self.schema, *more)
        ]
        return rows.withColumns(default_cols).select(columns)

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether this batch has been appended, even if its rows were later rewritten."""
        return batch is not None and self._next_attempt(batch.folder) is None

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append rows, creating the table if needed. A batch that has already been applied is skipped."""
        if load := self._next_attempt((batch or Batch(uuid4().hex, 0)).folder):
            self._write(self.typed(rows), load)

    def correct(self, corrections_df: DataFrame, batch: Batch | None = None) -> None:
        """Append corrections that upsert by key, without reading the table. Idempotent per batch."""
        writer_id, batch_number = batch or Batch(uuid4().hex, 0)
        if load := self._next_attempt(f"{_CORRECTIONS}{writer_id}-{batch_number}"):
            self._write(self.typed(corrections_df, self.merge.marks), load)

    def upsert(self, changes_df: DataFrame, batch: Batch) -> None:
        """Call `correct` and periodically compact the table. Intended for streams that write only corrections."""
        self.correct(changes_df, batch)
        if (batch.number + 1) % BATCHES_PER_FOLD == 0:
            self.consolidate()

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        dates: Collection[str] | None = None,
    ) -> None:
        """Atomically rewrite the table, or the partitions for the given ISO dates, by applying `transform`.

        Concurrent appends and corrections are preserved. If two rewrites cover a partition, the one started last wins.
        """
        started_rewrites = self._folder.names(f"{_REWRITE}*")
        committed_loads = self._finished_loads()
        load = f"{_REWRITE}{int(started_rewrites[-1].removeprefix(_REWRITE)) + 1 if started_rewrites else 0:08}"
        source_folders = self._current(dates)
        partitions = {source.partition("/")[2] for source in source_folders}
        preempted_folders = [
            f"{prior_load}/{partition}".rstrip("/")
            for prior_load in started_rewrites
            if prior_load not in committed_loads
            for partition in partitions
        ]
        self._folder.publish_text(
            f"{load}/_stands_for", "\n".join(source_folders + preempted_folders)
        )
        self._write(self.typed(transform(self._corrected(source_folders))), load)

    def replace(self, rows: DataFrame, dates: Collection[str] | None = None) -> None:
        """Overwrite the table, or the partitions for the given ISO dates, with `rows`."""
        self.rewrite(lambda _: rows, dates)

    def consolidate(self, min_loads: int = 16) -> None:
        """Compact each date partition that spans at least `min_loads` loads, merging in its corrections."""
        load_counts = Counter(map(_parse_partition_date, self._current()))
        if dates_to_compact := [
            date for date in load_counts if load_counts[date] >= min_loads
        ]:
            self.rewrite(lambda rows: rows, dates_to_compact)

    def superseded(self) -> list[str]:
        """List superseded folders in safe deletion order. Queries started before a rewrite may still read them."""
        names = set(self._written(self._finished_loads())).difference(self._current())
        return [
            f"{self.path}/{name}"
            for name in sorted(
                names, key=lambda name: (name.startswith(_REWRITE), name)
            )
        ]

    def _finished_loads(self) -> set[str]:
        return {
            name.partition("/")[0] for name in self._folder.names("load=*/_SUCCESS")
        }

    def _written(self, loads: set[str]) -> list[str]:
        """List the data folders of `loads`: their date partitions, or the load folders if unpartitioned."""
        names = (
            self._folder.names(f"load=*/{DATE_COLUMN}=*") if self.dated_by else loads
        )
        return sorted(name for name in names if name.partition("/")[0] in loads)

    def _current(self, dates: Collection[str] | None = None) -> list[str]:
        loads = self._finished_loads()
        manifests = (
            self._folder.read_text(f"{load}/_stands_for")
            for load in loads
            if load.startswith(_REWRITE)
        )
        superseded_folders = {
            name for manifest in manifests for name in manifest.splitlines()
        }
        candidates = (
            name
            for name in self._written(loads)
            if dates is None or _parse_partition_date(name) in dates
        )
        return [name for name in candidates if name not in superseded_folders]

    def _next_attempt(self, load: str) -> str | None:
        """Return an unused folder name for the load's next attempt, or None if it has already been committed."""
        for name in (f"{load}.{attempt}" if attempt else load for attempt in count()):
            if self._folder.exists(f"{name}/_SUCCESS"):
                return None
            if not self._folder.exists(name):
                return name

    def _corrected(self, folders: list[str]) -> DataFrame:
        correction_folders = {name for name in folders if name.startswith(_CORRECTIONS)}
        if not correction_folders:
            return self._scan(folders)
        dates = set(map(_parse_partition_date, correction_folders))
        affected_folders = {
            name for name in folders if _parse_partition_date(name) in dates
        }
        merged_df = self.merge.apply(
            self._scan(affected_folders - correction_folders),
            self._scan(correction_folders, self.merge.marks),
        )
        return self._scan(set(folders) - affected_folders).union(merged_df)

    def _scan(self, folders: Collection[str], *more: StructType) -> DataFrame:
        schema = struct(
            self.schema, *more, **({DATE_COLUMN: DATE} if self.dated_by else {})
        )
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .option("basePath", self.path)
        )
        return reader.load(
            [f"{self.path}/{name}" for name in sorted(folders)], lineSep="\n"
        ).select(schema.names)

    def _write(self, rows: DataFrame, load: str) -> None:
        writer = rows.write
        if self.dated_by:
            # Rebalance to write a few well-sized files per date and spread skewed dates across tasks.
            rebalanced_df = rows.withColumn(DATE_COLUMN, utc_date(self.dated_by)).hint(
                "rebalance", DATE_COLUMN
            )
            writer = rebalanced_df.write.partitionBy(DATE_COLUMN)
        writer.save(
            f"{self.path}/{load}",
            self.file_format,
            "append",
            timeZone="UTC",
            **_SUCCESS_MARKER_OPTIONS,
        )


def _parse_partition_date(folder: str) -> str:
    return folder.partition(f"/{DATE_COLUMN}=")[2]


@dataclass(frozen=True)
class JdbcTable:
    """A database table, created on first write. `options` are passed to Spark's JDBC writer and must include `url`.

    Delivery is at-least-once: a partially written batch is retried in full.
    """

    name: str
    schema: StructType
    options: Mapping[str, str]
    merge: MergeStrategy

    def has_applied(self, batch: Batch | None) -> bool:
        """Always return False, because the database does not track batches."""
        return False

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Insert rows in parallel from all tasks."""
        self._insert(rows.select(self.schema.names), self.name)

    def correct(self, corrections_df: DataFrame, batch: Batch | None = None) -> None:
        """Insert additive corrections as extra rows to be summed. Those with `merge.marks` go to `NAME_corrections`."""
        correction_cols = self.merge.marks.names
        self._insert(
            corrections_df.select(self.schema.names + correction_cols),
            f"{self.name}_corrections" if correction_cols else self.name,
        )

    def _insert(self, rows: DataFrame, table: str) -> None:
        rows.write.save(format="jdbc", mode="append", dbtable=table, **self.options)
