"""Access to the named tables in an installation's data directory."""

from collections.abc import Mapping
from typing import Generic, NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretone.schemas import (
    CONNECTION,
    MINUTE_GRAIN,
    STORED_CORPUS,
    STORED_STATS,
    TABLE_SCHEMAS,
)
from wiretone.sources.corrections import aggregate_merge, retractable_merge
from wiretone.sources.files import Folder
from wiretone.sources.tables import Batch, CorrectableSink, FileTable, JdbcTable

Table = TypeVar("Table", bound=CorrectableSink)


class TrafficTables(NamedTuple, Generic[Table]):
    """The three tables that the traffic jobs write and the reports read."""

    subscriber_stats: Table
    global_stats: Table
    traffic_anomalies: Table


TRAFFIC_TABLE_NAMES = TrafficTables._fields
_MERGE_STRATEGIES = {
    "subscriber_stats": aggregate_merge(
        ["record_timestamp", *CONNECTION, "grain"], bytes=F.sum, last_seen=F.max
    ),
    "global_stats": aggregate_merge(
        ["record_timestamp", "second_party"],
        packets=F.sum,
        bytes=F.sum,
        last_seen=F.max,
    ),
    "traffic_anomalies": retractable_merge(
        ["record_timestamp", *CONNECTION, "anomaly_type"]
    ),
}


def traffic_tables(spark: SparkSession, data_dir: str) -> TrafficTables[FileTable]:
    """Open the traffic tables under `data_dir` for writing."""
    return TrafficTables(
        *(open_writable_table(spark, data_dir, name) for name in TRAFFIC_TABLE_NAMES)
    )


def open_writable_table(spark: SparkSession, data_dir: str, name: str) -> FileTable:
    """Open a table for writing. A new table is backfilled from any plain Parquet history, which it supersedes."""
    table = open_stored_table(spark, data_dir, name)
    if is_plain_parquet_only(spark, data_dir, name):
        table.append(load_table(spark, data_dir, name), Batch("plain-history", 0))
    return table


def database_traffic_tables(options: Mapping[str, str]) -> TrafficTables[JdbcTable]:
    """Return the traffic tables in the database specified by the JDBC `options`."""
    tables = (
        JdbcTable(name, TABLE_SCHEMAS[name], options, _MERGE_STRATEGIES[name])
        for name in TRAFFIC_TABLE_NAMES
    )
    return TrafficTables(*tables)


def open_stored_table(spark: SparkSession, data_dir: str, name: str) -> FileTable:
    """Open the named table under `data_dir` with its storage schema, partitioning, defaults and merge strategy."""
    schema = {
        **TABLE_SCHEMAS,
        "audio_corpus": STORED_CORPUS,
        "subscriber_stats": STORED_STATS,
    }[name]
    timestamp_col = "record_timestamp" if name in TRAFFIC_TABLE_NAMES else None
    defaults = MINUTE_GRAIN if name == "subscriber_stats" else None
    return FileTable(
        spark,
        f"{data_dir}/{name}",
        schema,
        timestamp_col,
        defaults=defaults,
        merge=_MERGE_STRATEGIES.get(name),
    )


def is_plain_parquet_only(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists as `name.parquet` but no job has written it yet."""
    return (
        Folder(spark, data_dir).exists(f"{name}.parquet")
        and not open_stored_table(spark, data_dir, name).exists()
    )


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the stored table `name` from `data_dir`, falling back to the plain Parquet dataset `name.parquet`."""
    table = open_stored_table(spark, data_dir, name)
    if table.exists():
        return table.read()
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_traffic(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three traffic tables from `data_dir`, keyed by table name."""
    return {name: load_table(spark, data_dir, name) for name in TRAFFIC_TABLE_NAMES}
