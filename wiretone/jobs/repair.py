"""Deduplicate the traffic tables. Rows reinserted by restarted writers would otherwise inflate every report."""

from collections.abc import Mapping
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from wiretone.functions.times import HOUR, floor_time
from wiretone.plans.lookups import lookup_join
from wiretone.plans.workspace import run_concurrently, staged
from wiretone.sources.datasets import TRAFFIC_TABLE_NAMES, TrafficTables
from wiretone.sources.files import Folder
from wiretone.sources.tables import FileTable

# A restarted writer may reinsert a row with a new timestamp. global_stats is excluded because its overlapping sliding
# windows can legitimately repeat values, so rows with different timestamps are not duplicates there.
RESTAMPABLE_TABLES = ("subscriber_stats", "traffic_anomalies")
# Maximum copies generated per chunk when a duplicate count is exploded back into rows.
COPIES_AT_ONCE = 100_000


def repair_history(
    tables: Mapping[str, DataFrame],
    repaired: TrafficTables[FileTable],
    removed: TrafficTables[FileTable],
) -> None:
    """Deduplicate each table, writing the earliest row of each group to `repaired` and its duplicates to `removed`.

    Rows are duplicates if all columns match under null-safe equality, ignoring `record_timestamp` for tables in
    `RESTAMPABLE_TABLES`. Run this before compaction: duplicates already in an hourly rollup cannot be removed.

    The targets are overwritten and `tables` are only read, so the job is idempotent and safe to rerun after a failure.
    For that reason, a target cannot also be a source table.
    """
    for target in (*repaired, *removed):
        if any(_is_read_from(rows, target) for rows in tables.values()):
            raise ValueError(
                f"{target.path} is being repaired and cannot also be a target"
            )
    repairs = (
        partial(
            _deduplicate_table,
            repaired_table.typed(tables[name]),
            name in RESTAMPABLE_TABLES,
            repaired_table,
            removed_table,
        )
        for name, repaired_table, removed_table in zip(
            TRAFFIC_TABLE_NAMES, repaired, removed
        )
    )
    run_concurrently(repaired.subscriber_stats.spark, *repairs)


def repair_report(
    repaired: TrafficTables[FileTable], removed: TrafficTables[FileTable]
) -> DataFrame:
    """Summarise the rows and bytes kept and removed per table and UTC hour, based on the repair's target tables."""
    tables_by_outcome = {"kept": repaired, "removed": removed}
    rows = None
    for outcome, targets in tables_by_outcome.items():
        for name, table in targets._asdict().items():
            table_rows = (
                table.read()
                .withColumnRenamed("current_value", "bytes")
                .select("record_timestamp", "bytes")
            )
            table_rows = table_rows.withColumns(
                {"target": lit(name), "outcome": lit(outcome)}
            )
            rows = table_rows if rows is None else rows.union(table_rows)
    has_outcome = {outcome: col("outcome") == outcome for outcome in tables_by_outcome}
    return rows.groupBy(
        "target", floor_time("record_timestamp", HOUR).alias("record_hour")
    ).agg(
        *(
            count_if(has_outcome[outcome]).alias(f"{outcome}_rows")
            for outcome in tables_by_outcome
        ),
        *(
            zeroifnull(F.sum(when(has_outcome[outcome], col("bytes")))).alias(
                f"{outcome}_bytes"
            )
            for outcome in tables_by_outcome
        ),
    )


def _is_read_from(rows: DataFrame, table: FileTable) -> bool:
    table_uri = urlsplit(Folder(table.spark, table.path).uri())
    input_uris = map(urlsplit, rows.inputFiles())
    return any(
        uri.netloc == table_uri.netloc
        and uri.path.startswith(f"{table_uri.path.rstrip('/')}/")
        for uri in input_uris
    )


def _deduplicate_table(
    rows: DataFrame, may_be_restamped: bool, repaired: FileTable, removed: FileTable
) -> None:
    """Deduplicate using only aggregations and a lookup join, so no task receives all the rows of a skewed key."""
    key_columns = (
        rows.drop("record_timestamp").columns if may_be_restamped else rows.columns
    )
    groups = rows.groupBy(key_columns).agg(
        F.min("record_timestamp").alias("first"), count("*").alias("copies")
    )
    # Use a struct as the join key because, unlike plain columns, its null fields compare as equal.
    join_key = struct(key_columns).alias("content")
    with (
        staged(groups, "row-groups") as groups,
        staged(
            groups.filter(col("copies") > 1).select(join_key, "first"),
            "repeated-groups",
        ) as duplicate_groups,
    ):
        duplicate_lookup = duplicate_groups.withColumn("is_repeated", lit(True))
        keyed_rows = rows.select("*", join_key, spark_partition_id().alias("origin"))
        duplicates = lookup_join(
            keyed_rows,
            duplicate_lookup,
            ["content"],
            spread_by=["record_timestamp", "origin"],
        ).filter("is_repeated")
        row_counts = duplicates.groupBy(*rows.columns, "first").count()
        copies_to_remove = col("count") - col("record_timestamp").eqNullSafe(
            col("first")
        ).cast("long")
        run_concurrently(
            rows.sparkSession,
            lambda: removed.replace(
                _explode_copies(row_counts.withColumn("copies", copies_to_remove))
            ),
            lambda: repaired.replace(
                groups.withColumn("record_timestamp", col("first"))
            ),
        )


def _explode_copies(row_counts: DataFrame) -> DataFrame:
    """Replicate each row `copies` times, splitting large counts into chunks that are spread across tasks."""
    chunk_starts = explode(sequence(lit(1), "copies", lit(COPIES_AT_ONCE)))
    chunks = (
        row_counts.filter(col("copies") > 0)
        .withColumn("start", chunk_starts)
        .hint("rebalance")
    )
    chunk_end = least("copies", col("start") + COPIES_AT_ONCE - 1)
    return chunks.withColumn("copy", explode(sequence("start", chunk_end)))
