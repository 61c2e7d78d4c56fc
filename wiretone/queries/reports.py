"""Reports, the dashboard and ad-hoc SQL over the three stored traffic tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wiretone.jobs.adhoc import DEFAULT_ROW_CAP, query_tables
from wiretone.operators import reports
from wiretone.queries.settings import AS_OF, WATCHED_SUBSCRIBER
from wiretone.schemas import TABLE_SCHEMAS
from wiretone.sources.datasets import load_table


def _period_sql(
    hours: int, since: str = ">=", time_col: str = "record_timestamp"
) -> str:
    return f"{time_col} {since} TIMESTAMPTZ '{AS_OF}' - INTERVAL {hours} HOUR AND {time_col} <= TIMESTAMPTZ '{AS_OF}'"


def _latest_records_sql(
    table: str, condition: str, time_col: str = "record_timestamp"
) -> str:
    order_by = ", ".join([f"{time_col} DESC", *TABLE_SCHEMAS[table].names])
    return f"""
        SELECT (row_number() OVER (ORDER BY {order_by}))::INT AS rank, * FROM {table} WHERE {condition} QUALIFY rank <= 100
    """


def _top_by_bytes_sql(
    group_key: str, measures: str, since: str = ">=", limit: int = 10
) -> str:
    return f"""
        SELECT {group_key}, (row_number() OVER (ORDER BY sum(bytes) DESC, {group_key}))::INT AS rank, {measures}
        FROM subscriber_stats WHERE {_period_sql(24, since)} GROUP BY {group_key} QUALIFY rank <= {limit}
    """


_BYTES = "sum(bytes)::BIGINT AS total_bytes"
_CONNECTIONS = "count(*) AS connection_count"
_DESTINATIONS = "count(DISTINCT second_party) AS unique_destinations"
_SUBSCRIBERS = "count(DISTINCT subscriber) AS unique_subscribers"


def subscriber_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top 10 subscribers by bytes in the last 24 hours, with connection and destination counts."""
    return reports.subscriber_summary(
        load_table(spark, data_dir, "subscriber_stats"), as_of=as_of
    )


SUBSCRIBER_SUMMARY_SQL = _top_by_bytes_sql(
    "subscriber", f"{_BYTES}, {_CONNECTIONS}, {_DESTINATIONS}"
)


def subscriber_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each subscriber's traffic totals, destination count and latest activity in the last 24 hours."""
    return reports.subscriber_activity(
        load_table(spark, data_dir, "subscriber_stats"), as_of=as_of
    )


SUBSCRIBER_ACTIVITY_SQL = f"""
    SELECT subscriber, {_CONNECTIONS}, {_BYTES}, {_DESTINATIONS}, max(record_timestamp) AS last_activity
    FROM subscriber_stats WHERE {_period_sql(24)} GROUP BY subscriber
"""


def top_subscribers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top 10 subscribers by bytes in the last 24 hours."""
    return reports.top_subscribers(
        load_table(spark, data_dir, "subscriber_stats"), as_of=as_of
    )


TOP_SUBSCRIBERS_SQL = _top_by_bytes_sql("subscriber", _BYTES, since=">")


def top_destinations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top 10 destinations by bytes in the last 24 hours, with connection and subscriber counts."""
    return reports.top_destinations(
        load_table(spark, data_dir, "subscriber_stats"), as_of=as_of
    )


TOP_DESTINATIONS_SQL = f"""
    SELECT * RENAME (second_party AS destination)
    FROM ({_top_by_bytes_sql("second_party", f"{_CONNECTIONS}, {_BYTES}, {_SUBSCRIBERS}")})
"""


def destination_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top 10 destinations by bytes in the last 24 hours, with their last-seen timestamps."""
    return reports.destination_activity(
        load_table(spark, data_dir, "subscriber_stats"), as_of=as_of
    )


DESTINATION_ACTIVITY_SQL = _top_by_bytes_sql(
    "second_party", f"{_BYTES}, {_SUBSCRIBERS}, max(last_seen) AS last_seen"
)


def common_destinations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top 20 destinations by bytes in the last 24 hours."""
    return reports.common_destinations(
        load_table(spark, data_dir, "subscriber_stats"), as_of=as_of
    )


COMMON_DESTINATIONS_SQL = _top_by_bytes_sql(
    "second_party", f"{_CONNECTIONS}, {_BYTES}", since=">", limit=20
)


def total_usage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the total bytes transferred in the last six hours."""
    return reports.total_usage(
        load_table(spark, data_dir, "subscriber_stats"), as_of=as_of
    )


TOTAL_USAGE_SQL = f"""
    SELECT coalesce(sum(bytes), 0)::BIGINT AS total_bytes FROM subscriber_stats WHERE {_period_sql(6, ">")}
"""


def destinations_by_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total packets per destination, without double-counting across overlapping windows."""
    return reports.destinations_by_packets(load_table(spark, data_dir, "global_stats"))


DESTINATIONS_BY_PACKETS_SQL = """
    SELECT second_party, sum(packets)::BIGINT AS total_packets FROM global_stats
    WHERE epoch_us(record_timestamp) // 30000000 % 20 = 0 GROUP BY second_party
"""


def recent_subscriber_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest subscriber statistics from the last hour."""
    stats = load_table(spark, data_dir, "subscriber_stats")
    return reports.recent_subscriber_stats(stats, as_of=as_of).drop("last_seen")


RECENT_SUBSCRIBER_STATS_SQL = f"SELECT * EXCLUDE (last_seen) FROM ({_latest_records_sql('subscriber_stats', _period_sql(1))})"


def subscriber_traffic_lookup(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    subscriber: str = WATCHED_SUBSCRIBER,
) -> DataFrame:
    """Return a subscriber's latest traffic records from the last 24 hours."""
    return reports.recent_subscriber_stats(
        load_table(spark, data_dir, "subscriber_stats"), 24, as_of, subscriber
    )


SUBSCRIBER_TRAFFIC_SQL = _latest_records_sql(
    "subscriber_stats", f"{_period_sql(24)} AND subscriber = '{WATCHED_SUBSCRIBER}'"
)


def recent_global_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest destination statistics from the last hour."""
    return reports.recent_global_stats(
        load_table(spark, data_dir, "global_stats"), as_of=as_of
    )


RECENT_GLOBAL_STATS_SQL = _latest_records_sql("global_stats", _period_sql(1))


def recent_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest anomalies by detection time among those recorded in the last hour."""
    return reports.recent_anomalies(
        load_table(spark, data_dir, "traffic_anomalies"), as_of=as_of
    )


RECENT_ANOMALIES_SQL = _latest_records_sql(
    "traffic_anomalies", _period_sql(1), "detection_time"
)


def subscriber_anomaly_lookup(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    subscriber: str = WATCHED_SUBSCRIBER,
) -> DataFrame:
    """Return a subscriber's most recently detected anomalies from the last 24 hours."""
    return reports.recent_anomalies(
        load_table(spark, data_dir, "traffic_anomalies"), 24, as_of, subscriber
    )


SUBSCRIBER_ANOMALIES_SQL = _latest_records_sql(
    "traffic_anomalies",
    f"{_period_sql(24)} AND subscriber = '{WATCHED_SUBSCRIBER}'",
    "detection_time",
)


def high_severity_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, severity: str = "HIGH"
) -> DataFrame:
    """Return the most recently recorded anomalies of the given severity from the last 24 hours."""
    anomalies = load_table(spark, data_dir, "traffic_anomalies")
    return reports.recent_anomalies(
        anomalies, 24, as_of, severity=severity, newest_by="record_timestamp"
    )


HIGH_SEVERITY_ANOMALIES_SQL = _latest_records_sql(
    "traffic_anomalies", f"{_period_sql(24)} AND severity = 'HIGH'"
)


def critical_last_hour(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the critical anomalies detected in the last hour."""
    return reports.critical_anomalies(
        load_table(spark, data_dir, "traffic_anomalies"), as_of=as_of
    )


CRITICAL_LAST_HOUR_SQL = _latest_records_sql(
    "traffic_anomalies",
    f"{_period_sql(1, '>', 'detection_time')} AND severity = 'CRITICAL'",
    "detection_time",
)


def spikes_today(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the traffic spikes detected from the start of the UTC day up to `as_of`."""
    return reports.spikes_today(load_table(spark, data_dir, "traffic_anomalies"), as_of)


SPIKES_TODAY_SQL = f"""
    SELECT * FROM traffic_anomalies
    WHERE anomaly_type = 'TRAFFIC_SPIKE' AND timezone('UTC', detection_time)::DATE = DATE '{AS_OF.date()}'
      AND detection_time <= TIMESTAMPTZ '{AS_OF}'
"""


def severity_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count anomalies and affected subscribers by severity over the last 24 hours."""
    return reports.severity_summary(
        load_table(spark, data_dir, "traffic_anomalies"), as_of=as_of
    )


SEVERITY_SUMMARY_SQL = f"""
    SELECT severity, list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'], severity) AS severity_rank,
           count(*) AS anomaly_count, count(DISTINCT subscriber) AS affected_subscribers
    FROM traffic_anomalies WHERE {_period_sql(24)} GROUP BY severity
"""


def anomaly_type_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count anomalies by severity and type over the last 24 hours."""
    return reports.anomaly_type_summary(
        load_table(spark, data_dir, "traffic_anomalies"), as_of=as_of
    )


ANOMALY_TYPE_SUMMARY_SQL = f"""
    SELECT severity, anomaly_type, count(*) AS anomaly_count FROM traffic_anomalies WHERE {_period_sql(24)} GROUP BY ALL
"""


def dashboard_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, hours: float = 24
) -> DataFrame:
    """Build the dashboard of top subscribers, top destinations and anomaly severities, with human-readable sizes."""
    stats = load_table(spark, data_dir, "subscriber_stats")
    anomalies = load_table(spark, data_dir, "traffic_anomalies")
    return reports.dashboard(stats, anomalies, hours, as_of)


DASHBOARD_SQL = f"""
    WITH panels AS (
        SELECT 'subscribers' AS panel, rank, subscriber AS label, connection_count AS row_count,
               unique_destinations AS distinct_count, total_bytes
        FROM ({SUBSCRIBER_SUMMARY_SQL})
        UNION ALL
        SELECT 'destinations', rank, destination, connection_count, unique_subscribers, total_bytes
        FROM ({TOP_DESTINATIONS_SQL})
        UNION ALL
        SELECT 'severities', (row_number() OVER (ORDER BY severity_rank NULLS LAST, severity))::INT, severity,
               anomaly_count, affected_subscribers, NULL
        FROM ({SEVERITY_SUMMARY_SQL})),
    scaled AS (SELECT *, len([unit FOR unit IN [1, 2, 3, 4] IF total_bytes >= 1024 ** unit]) AS exponent FROM panels)
    SELECT * EXCLUDE (exponent),
           if(total_bytes = 0, '0 B', round((total_bytes / 1024 ** exponent)::VARCHAR::DECIMAL(38, 18), 2) || ' '
                                      || ['B', 'KB', 'MB', 'GB', 'TB'][exponent + 1]) AS size_text
    FROM scaled
"""

# Valid in both Spark SQL and DuckDB.
ANOMALOUS_DESTINATIONS_SQL = """
    SELECT second_party, total_bytes, peak_packets, anomaly_count
    FROM (SELECT second_party, CAST(sum(bytes) AS BIGINT) AS total_bytes FROM subscriber_stats GROUP BY 1)
    JOIN (SELECT second_party, max(packets) AS peak_packets FROM global_stats GROUP BY 1) USING (second_party)
    JOIN (SELECT second_party, count(*) AS anomaly_count FROM traffic_anomalies GROUP BY 1) USING (second_party)
    ORDER BY anomaly_count DESC, second_party
"""
TOP_ANOMALOUS_DESTINATIONS_SQL = f"{ANOMALOUS_DESTINATIONS_SQL} LIMIT {DEFAULT_ROW_CAP}"


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = ANOMALOUS_DESTINATIONS_SQL
) -> DataFrame:
    """Return the first 100 rows of a trusted SELECT. The default query ranks destinations by anomaly count."""
    return query_tables(spark, statement, data_dir)
