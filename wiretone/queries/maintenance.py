"""Table maintenance jobs, run against copies of the stored traffic tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, countDistinct, lit

from wiretone.functions.times import utc_date
from wiretone.jobs import daily
from wiretone.jobs.backfill import backfill
from wiretone.jobs.compaction import compact_stats
from wiretone.jobs.repair import repair_history, repair_report
from wiretone.operators.estimates import destination_reach
from wiretone.plans.workspace import run_concurrently, new_scratch_path
from wiretone.queries.anomalies import PACKET_ANOMALIES_SQL
from wiretone.queries.settings import BACKFILL_CUTOFF, COMPACTION_CUTOFF
from wiretone.queries.traffic import (
    DESTINATION_WINDOWS_SQL,
    SUBSCRIBER_WINDOWS_SQL,
    load_packets_and_subscribers,
)
from wiretone.schemas import DATE_COLUMN
from wiretone.sources.datasets import (
    load_table,
    load_traffic,
    open_stored_table,
    traffic_tables,
)


def traffic_backfill_job(
    spark: SparkSession, data_dir: str, cut: datetime = BACKFILL_CUTOFF
) -> DataFrame:
    """Backfill copies of the three traffic tables from the packet archive and summarize each table by date."""
    tables = traffic_tables(spark, new_scratch_path(spark, "backfill"))
    targets = tables._asdict().items()
    run_concurrently(
        spark,
        *(
            partial(table.append, load_table(spark, data_dir, name))
            for name, table in targets
        ),
    )
    backfill(*load_packets_and_subscribers(spark, data_dir), tables, cut)
    subscriber_rows, global_rows, anomaly_rows = (
        table.read()
        .withColumnRenamed("current_value", "bytes")
        .select(lit(name).alias("target"), DATE_COLUMN, "second_party", "bytes")
        for name, table in targets
    )
    by_date = (
        subscriber_rows.union(global_rows)
        .union(anomaly_rows)
        .groupBy("target", DATE_COLUMN)
    )
    return by_date.agg(
        count("*").alias("row_count"),
        F.sum("bytes").alias("total_bytes"),
        countDistinct("second_party").alias("second_parties"),
    )


BACKFILLED_DATES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS target, timezone('UTC', record_timestamp)::DATE AS record_date, count(*) AS row_count,
           sum({bytes_col})::BIGINT AS total_bytes, count(DISTINCT second_party) AS second_parties
    FROM (SELECT record_timestamp, second_party, {bytes_col} FROM {table} WHERE record_timestamp <= '{BACKFILL_CUTOFF}'
          UNION ALL
          SELECT window_end, second_party, {bytes_col} FROM ({backfill_sql}) WHERE window_end > '{BACKFILL_CUTOFF}')
    GROUP BY ALL
    """
    for table, bytes_col, backfill_sql in (
        ("subscriber_stats", "bytes", SUBSCRIBER_WINDOWS_SQL),
        ("global_stats", "bytes", DESTINATION_WINDOWS_SQL),
        ("traffic_anomalies", "current_value", PACKET_ANOMALIES_SQL),
    )
)


def history_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the three traffic tables without duplicates caused by restarts, and report rows kept and removed by hour."""
    repaired, removed = (
        traffic_tables(spark, new_scratch_path(spark, name))
        for name in ("repaired", "removed")
    )
    repair_history(load_traffic(spark, data_dir), repaired, removed)
    return repair_report(repaired, removed)


REPAIRED_HOURS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS target, time_bucket(INTERVAL 1 HOUR, record_timestamp) AS record_hour,
           count(*) FILTER (nth = 1) AS kept_rows, count(*) FILTER (nth > 1) AS removed_rows,
           sum(if(nth = 1, {bytes_col}, 0))::BIGINT AS kept_bytes, sum(if(nth > 1, {bytes_col}, 0))::BIGINT AS removed_bytes
    FROM (SELECT *, row_number() OVER (PARTITION BY second_party, {bytes_col}, {extra_keys} ORDER BY record_timestamp) AS nth
          FROM {table})
    GROUP BY ALL
    """
    for table, bytes_col, extra_keys in (
        ("subscriber_stats", "bytes", "subscriber, last_seen"),
        ("global_stats", "bytes", "record_timestamp, packets, last_seen"),
        (
            "traffic_anomalies",
            "current_value",
            "detection_time, subscriber, anomaly_type, severity, anomaly_score, baseline_value, description",
        ),
    )
)


def compact_old_stats(
    spark: SparkSession, data_dir: str, cut: datetime = COMPACTION_CUTOFF
) -> DataFrame:
    """Copy the subscriber statistics, roll up rows before the cutoff to hourly grain, and return the full table."""
    scratch_dir = new_scratch_path(spark, "compaction")
    open_stored_table(spark, scratch_dir, "subscriber_stats").append(
        load_table(spark, data_dir, "subscriber_stats")
    )
    return compact_stats(spark, scratch_dir, cut)


COMPACTED_STATS_SQL = f"""
    SELECT 'minute' AS grain, *, 1::BIGINT AS source_rows
    FROM subscriber_stats WHERE record_timestamp >= '{COMPACTION_CUTOFF}'
    UNION ALL
    SELECT 'hour', time_bucket(INTERVAL 1 HOUR, record_timestamp), subscriber, second_party, sum(bytes)::BIGINT,
           max(last_seen), count(*)
    FROM subscriber_stats WHERE record_timestamp < '{COMPACTION_CUTOFF}' GROUP BY ALL
"""


def upsert_connection_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lifetime connection inventory from the first half of the days, then upsert the second half."""
    stats = load_table(spark, data_dir, "subscriber_stats")
    inventory = daily.ConnectionInventory(spark, new_scratch_path(spark, "inventory"))
    days = sorted(stats.agg(collect_set(utc_date("record_timestamp"))).first()[0])
    initial_days = days[: len(days) // 2]
    incremental_days = days[len(days) // 2 :]
    inventory.update(stats, initial_days)
    if initial_days:
        inventory.fold(initial_days[-1])
    inventory.update(stats, incremental_days)
    return inventory.read()


CONNECTION_INVENTORY_SQL = """
    SELECT subscriber, second_party, min(record_timestamp) AS first_recorded, max(last_seen) AS last_seen,
           sum(bytes)::BIGINT AS total_bytes, count(*) AS connection_count,
           count(DISTINCT timezone('UTC', record_timestamp)::DATE) AS active_days
    FROM subscriber_stats GROUP BY subscriber, second_party
"""


def approx_destination_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a compact summary per day and destination, then estimate distinct subscribers per destination from them."""
    summaries = daily.get_reach_summary_table(spark, new_scratch_path(spark, "reach"))
    daily.update_reach_summaries(
        summaries, load_table(spark, data_dir, "subscriber_stats")
    )
    return destination_reach(summaries.read())
