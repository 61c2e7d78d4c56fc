"""Reports over the stored traffic tables.

Lookback windows end at `as_of`, which defaults to now; pass it to make a report reproducible. Ties are broken on the
remaining columns so limits are deterministic. `connection_count` counts stored rows (active minutes), including those
since rolled up into hourly rows. Use `rollups.connection_sessions` to count actual sessions.
"""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    count,
    countDistinct,
    desc,
    lit,
    nullifzero,
    row_number,
)

from wiretone.functions.text import format_bytes, or_default
from wiretone.functions.times import as_utc, floor_time
from wiretone.operators.grains import with_grain
from wiretone.operators.rollups import (
    DESTINATION_SLIDE_SECONDS,
    DESTINATION_WINDOW_SECONDS,
)
from wiretone.plans.ranking import top_ranked
from wiretone.schemas import (
    DATE_COLUMN,
    GLOBAL_STATS,
    SUBSCRIBER_STATS,
    TRAFFIC_ANOMALIES,
)

# Ordered from most to least severe.
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")


def filter_lookback(
    df: DataFrame,
    hours: float,
    as_of: datetime | None = None,
    time_column: str = "record_timestamp",
    include_start: bool = True,
) -> DataFrame:
    """Filter to the `hours` up to and including `as_of`, pruning date partitions where possible."""
    end = _moment(as_of)
    start = end - timedelta(hours=hours)
    if time_column == "record_timestamp" and DATE_COLUMN in df.columns:
        df = df.filter(col(DATE_COLUMN).between(start.date(), end.date()))
    return df.filter(
        (col(time_column) >= start if include_start else col(time_column) > start)
        & (col(time_column) <= end)
    )


def filter_equal(df: DataFrame, **filters: str | None) -> DataFrame:
    """Apply an equality filter for each given column, skipping values that are None or ''."""
    for column, value in filters.items():
        if value:
            df = df.filter(col(column) == value)
    return df


def severity_rank(severity: str) -> Column:
    """Rank severity from 1 (CRITICAL) to 4 (LOW), returning null for unrecognized values."""
    return nullifzero(array_position(lit(list(SEVERITIES)), col(severity))).cast("int")


def recent_subscriber_stats(
    stats: DataFrame,
    hours: float = 1,
    as_of: datetime | None = None,
    subscriber: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Return the latest subscriber statistics, optionally filtered to one subscriber."""
    return _latest_rows(
        filter_equal(filter_lookback(stats, hours, as_of), subscriber=subscriber),
        SUBSCRIBER_STATS.names,
        limit,
    )


def recent_global_stats(
    global_stats: DataFrame,
    hours: float = 1,
    as_of: datetime | None = None,
    limit: int = 100,
) -> DataFrame:
    """Return the latest destination statistics. Their windows overlap, so the rows must not be summed."""
    return _latest_rows(
        filter_lookback(global_stats, hours, as_of), GLOBAL_STATS.names, limit
    )


def recent_anomalies(
    anomalies: DataFrame,
    hours: float = 1,
    as_of: datetime | None = None,
    subscriber: str | None = None,
    severity: str | None = None,
    limit: int = 100,
    newest_by: str = "detection_time",
) -> DataFrame:
    """Return the latest anomalies recorded in the lookback window, optionally filtered by subscriber or severity."""
    filtered = filter_equal(
        filter_lookback(anomalies, hours, as_of),
        subscriber=subscriber,
        severity=severity,
    )
    return _latest_rows(filtered, TRAFFIC_ANOMALIES.names, limit, newest_by)


def critical_anomalies(
    anomalies: DataFrame,
    hours: float = 1,
    as_of: datetime | None = None,
    limit: int = 100,
) -> DataFrame:
    """Return the latest critical anomalies detected less than `hours` ago, regardless of when they were recorded."""
    recent = filter_lookback(
        anomalies, hours, as_of, "detection_time", include_start=False
    )
    return _latest_rows(
        filter_equal(recent, severity="CRITICAL"),
        TRAFFIC_ANOMALIES.names,
        limit,
        "detection_time",
    )


def spikes_today(anomalies: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return all traffic spikes detected since midnight UTC."""
    end = _moment(as_of)
    is_today = col("detection_time").between(
        end.replace(hour=0, minute=0, second=0, microsecond=0), end
    )
    return filter_equal(
        anomalies.filter(is_today), anomaly_type="TRAFFIC_SPIKE"
    ).select(TRAFFIC_ANOMALIES.names)


def subscriber_activity(
    stats: DataFrame, hours: float = 24, as_of: datetime | None = None
) -> DataFrame:
    """Return traffic totals, destination count and last activity per subscriber, sorted by bytes descending."""
    last_activity = F.max("record_timestamp").alias("last_activity")
    by_subscriber = with_grain(filter_lookback(stats, hours, as_of)).groupBy(
        "subscriber"
    )
    activity = by_subscriber.agg(
        _connection_count(), _total_bytes(), _unique_destinations(), last_activity
    )
    return activity.orderBy(desc("total_bytes"), "subscriber")


def subscriber_summary(
    stats: DataFrame, hours: float = 24, as_of: datetime | None = None, limit: int = 10
) -> DataFrame:
    """Return the top subscribers by bytes, with connection and distinct destination counts."""
    measures = _total_bytes(), _connection_count(), _unique_destinations()
    return _top_by_bytes(
        filter_lookback(stats, hours, as_of), "subscriber", measures, limit
    )


def top_subscribers(
    stats: DataFrame, hours: float = 24, as_of: datetime | None = None, limit: int = 10
) -> DataFrame:
    """Return the top subscribers by bytes over rows less than `hours` old."""
    return _top_by_bytes(
        filter_lookback(stats, hours, as_of, include_start=False),
        "subscriber",
        [_total_bytes()],
        limit,
    )


def top_destinations(
    stats: DataFrame, hours: float = 24, as_of: datetime | None = None, limit: int = 10
) -> DataFrame:
    """Return the top destinations by bytes, with connection and distinct subscriber counts."""
    recent = filter_lookback(stats, hours, as_of).withColumnRenamed(
        "second_party", "destination"
    )
    return _top_by_bytes(
        recent,
        "destination",
        [_connection_count(), _total_bytes(), _unique_subscribers()],
        limit,
    )


def destination_activity(
    stats: DataFrame, hours: float = 24, as_of: datetime | None = None, limit: int = 10
) -> DataFrame:
    """Return the top second parties by bytes, with distinct subscriber count and last packet time."""
    measures = (
        _total_bytes(),
        _unique_subscribers(),
        F.max("last_seen").alias("last_seen"),
    )
    return _top_by_bytes(
        filter_lookback(stats, hours, as_of), "second_party", measures, limit
    )


def common_destinations(
    stats: DataFrame, hours: float = 24, as_of: datetime | None = None, limit: int = 20
) -> DataFrame:
    """Return the top second parties by bytes over rows less than `hours` old, with connection counts."""
    recent = filter_lookback(stats, hours, as_of, include_start=False)
    return _top_by_bytes(
        recent, "second_party", [_connection_count(), _total_bytes()], limit
    )


def total_usage(
    stats: DataFrame, hours: float = 6, as_of: datetime | None = None
) -> DataFrame:
    """Return a single row with the total bytes of all rows less than `hours` old."""
    return filter_lookback(stats, hours, as_of, include_start=False).agg(_total_bytes())


def destinations_by_packets(global_stats: DataFrame) -> DataFrame:
    """Return packet totals per second party in descending order, summing only non-overlapping windows."""
    window_end = floor_time("record_timestamp", DESTINATION_SLIDE_SECONDS)
    non_overlapping = global_stats.filter(
        window_end == floor_time("record_timestamp", DESTINATION_WINDOW_SECONDS)
    )
    totals = non_overlapping.groupBy("second_party").agg(
        F.sum("packets").alias("total_packets")
    )
    return totals.orderBy(desc("total_packets"), "second_party")


def severity_summary(
    anomalies: DataFrame, hours: float = 24, as_of: datetime | None = None
) -> DataFrame:
    """Count anomalies and affected subscribers per severity, most severe first."""
    counts = count("*").alias("anomaly_count"), countDistinct("subscriber").alias(
        "affected_subscribers"
    )
    return (
        filter_lookback(anomalies, hours, as_of)
        .groupBy("severity")
        .agg(severity_rank("severity").alias("severity_rank"), *counts)
        .orderBy(asc_nulls_last("severity_rank"), "severity")
    )


def anomaly_type_summary(
    anomalies: DataFrame, hours: float = 24, as_of: datetime | None = None
) -> DataFrame:
    """Count anomalies per severity and type, most frequent first."""
    return (
        filter_lookback(anomalies, hours, as_of)
        .groupBy("severity", "anomaly_type")
        .agg(count("*").alias("anomaly_count"))
        .orderBy(desc("anomaly_count"), "severity", "anomaly_type")
    )


def dashboard(
    stats: DataFrame,
    anomalies: DataFrame,
    hours: float = 24,
    as_of: datetime | None = None,
) -> DataFrame:
    """Union the top subscriber, top destination and anomaly severity panels into one dashboard table."""
    as_of = _moment(as_of)

    def build_panel(
        name: str, report: DataFrame, label: str, row_count: str, distinct_count: str
    ) -> DataFrame:
        return report.select(
            lit(name).alias("panel"),
            "rank",
            col(label).alias("label"),
            col(row_count).alias("row_count"),
            col(distinct_count).alias("distinct_count"),
            "total_bytes",
        )

    subscribers = subscriber_summary(stats, hours, as_of)
    destinations = top_destinations(stats, hours, as_of)
    # An unpartitioned window is safe here because there is only one row per severity.
    severity_window = Window.orderBy(asc_nulls_last("severity_rank"), "severity")
    severities = severity_summary(anomalies, hours, as_of).withColumns(
        {
            "rank": row_number().over(severity_window),
            "total_bytes": lit(None).cast("long"),
        }
    )
    return (
        build_panel(
            "subscribers",
            subscribers,
            "subscriber",
            "connection_count",
            "unique_destinations",
        )
        .union(
            build_panel(
                "destinations",
                destinations,
                "destination",
                "connection_count",
                "unique_subscribers",
            )
        )
        .union(
            build_panel(
                "severities",
                severities,
                "severity",
                "anomaly_count",
                "affected_subscribers",
            )
        )
        .withColumn("size_text", format_bytes(col("total_bytes")))
    )


def _moment(as_of: datetime | None) -> datetime:
    return as_utc(as_of) if as_of else datetime.now(UTC)


def _latest_rows(
    df: DataFrame,
    columns: Sequence[str],
    limit: int,
    time_column: str = "record_timestamp",
) -> DataFrame:
    return top_ranked(
        df.select(*columns),
        [desc(time_column), *(name for name in columns if name != time_column)],
        limit,
    )


def _top_by_bytes(
    stats: DataFrame, key: str, measures: Sequence[Column], limit: int
) -> DataFrame:
    ranked = top_ranked(
        with_grain(stats).groupBy(key).agg(*measures), [desc("total_bytes"), key], limit
    )
    return ranked.select(key, *ranked.drop(key).columns)


def _total_bytes() -> Column:
    return or_default(F.sum("bytes"), 0).alias("total_bytes")


def _connection_count() -> Column:
    return F.sum("source_rows").alias("connection_count")


def _unique_destinations() -> Column:
    return countDistinct("second_party").alias("unique_destinations")


def _unique_subscribers() -> Column:
    return countDistinct("subscriber").alias("unique_subscribers")
