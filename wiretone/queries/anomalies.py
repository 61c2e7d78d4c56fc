"""Baseline and anomaly queries over archived packets or stored statistics."""

from pyspark.sql import DataFrame, SparkSession

from wiretone.jobs.alerts import AlertFeed
from wiretone.operators import anomalies, baselines, causes
from wiretone.plans.workspace import new_scratch_path
from wiretone.queries.traffic import (
    SUBSCRIBER_WINDOWS_SQL,
    load_packets_and_subscribers,
    subscriber_windows,
    user_traffic_sql,
    windows_sql,
)
from wiretone.schemas import CONNECTION
from wiretone.sources.datasets import load_table

STORED_SAMPLES_SQL = """
    SELECT record_timestamp, subscriber, second_party, max(bytes) AS bytes FROM subscriber_stats GROUP BY ALL
"""


def rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each connection's baseline from its previous ten active minutes."""
    minute_windows = subscriber_windows(spark, data_dir).drop(
        "window_start", "last_seen"
    )
    return baselines.rolling_baseline(minute_windows, "window_end")


def baseline_sql(
    samples_query: str,
    time_col: str = "record_timestamp",
    size: int = 10,
    more: str = "",
) -> str:
    """Build SQL that adds rolling statistics to each sample. Extra columns in `more` can use the `history` window."""
    return f"""
        SELECT *, (count(*) OVER history)::INT AS sample_count,
               coalesce((sum(bytes) OVER history)::DOUBLE / (count(*) OVER history), 0) AS avg_bytes,
               if(min(bytes) OVER history < max(bytes) OVER history, stddev_pop(bytes) OVER history, 0) AS stddev_bytes,
               {more}
        FROM ({samples_query})
        WINDOW history AS (PARTITION BY subscriber, second_party ORDER BY {time_col}
                           ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING)
    """


ROLLING_BASELINE_SQL = baseline_sql(
    f"SELECT * EXCLUDE (window_start, last_seen) FROM ({SUBSCRIBER_WINDOWS_SQL})",
    "window_end",
    more="coalesce(avg(packets) OVER history, 0) AS avg_packets",
)


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes, new connections and drops in the archived packets."""
    return anomalies.detect_anomalies(subscriber_windows(spark, data_dir), "window_end")


def anomalies_sql(samples_query: str, time_col: str = "record_timestamp") -> str:
    """Build SQL that applies the three standard anomaly rules to samples."""
    return findings_sql(baseline_sql(samples_query, time_col), time_col)


def findings_sql(baseline_query: str, time_col: str) -> str:
    """Build SQL that applies the rules to baselines. Casting via text to decimal makes descriptions round half up."""
    return f"""
        WITH judged AS (
            SELECT *, bytes / nullif(avg_bytes, 0) AS ratio,
                   round(avg_bytes::VARCHAR::DECIMAL(38, 18))::VARCHAR AS mean_text
            FROM ({baseline_query}) WHERE sample_count >= 3)
        SELECT {time_col}, subscriber, second_party, 'TRAFFIC_SPIKE' AS anomaly_type,
               CASE WHEN ratio >= 5 THEN 'CRITICAL' WHEN ratio >= 4 THEN 'HIGH' ELSE 'MEDIUM' END AS severity,
               ratio AS anomaly_score, bytes AS current_value, avg_bytes AS baseline_value,
               concat('Traffic ', round(ratio::VARCHAR::DECIMAL(38, 18), 1), 'x above baseline (', bytes, ' bytes vs ',
                      mean_text, ' bytes avg)') AS description
        FROM judged WHERE avg_bytes > 0 AND ratio >= 3
        UNION ALL
        SELECT {time_col}, subscriber, second_party, 'NEW_CONNECTION', 'LOW', 1, bytes, 0,
               concat('New communication pattern detected: ', subscriber, ' -> ', second_party)
        FROM judged WHERE sample_count = 3 AND bytes > 1000
        UNION ALL
        SELECT {time_col}, subscriber, second_party, 'TRAFFIC_DROP', 'MEDIUM', avg_bytes / greatest(bytes, 1), bytes,
               avg_bytes, concat('Traffic dropped significantly (', bytes, ' bytes vs ', mean_text, ' bytes avg)')
        FROM judged WHERE avg_bytes > 1000 AND bytes < avg_bytes * 0.1::DOUBLE
    """


PACKET_ANOMALIES_SQL = anomalies_sql(SUBSCRIBER_WINDOWS_SQL, "window_end")
STORED_ANOMALIES_SQL = anomalies_sql(STORED_SAMPLES_SQL)


def anomaly_causes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each spike and drop in the archived packets to the devices, directions and protocols that changed."""
    return causes.anomaly_causes(*load_packets_and_subscribers(spark, data_dir))


_CAUSE_SQL = "subscriber, second_party, subscriber_machine, traffic_type, protocol"
_NAMED_TRAFFIC_SQL = f"""
    SELECT * REPLACE (coalesce(subscriber_machine, 'unknown') AS subscriber_machine, coalesce(protocol, '') AS protocol)
    FROM ({user_traffic_sql()})
"""
ANOMALY_CAUSES_SQL = f"""
    WITH shares AS MATERIALIZED (
        SELECT *, dense_rank() OVER (PARTITION BY subscriber, second_party ORDER BY window_end) AS nth
        FROM ({windows_sql(_NAMED_TRAFFIC_SQL, _CAUSE_SQL)})),
    found AS (
        SELECT DISTINCT window_end, subscriber, second_party, anomaly_type, nth AS own, least(nth - 1, 10) AS samples
        FROM ({PACKET_ANOMALIES_SQL}) JOIN shares USING (window_end, subscriber, second_party)
        WHERE anomaly_type <> 'NEW_CONNECTION'),
    split AS (
        SELECT found.window_end, anomaly_type, {_CAUSE_SQL}, samples,
               sum(if(nth = own, bytes, 0))::BIGINT AS current_bytes, sum(if(nth < own, bytes, 0)) AS history_bytes
        FROM found JOIN shares USING (subscriber, second_party) WHERE nth BETWEEN own - 10 AND own GROUP BY ALL)
    SELECT window_end, subscriber, second_party, anomaly_type, subscriber_machine, traffic_type, protocol,
           (row_number() OVER strongest)::INT AS rank, current_bytes, history_bytes::DOUBLE / samples AS baseline_bytes
    FROM split
    WINDOW strongest AS (
        PARTITION BY window_end, subscriber, second_party
        ORDER BY (current_bytes * samples - history_bytes) * if(anomaly_type = 'TRAFFIC_DROP', 1, -1), {_CAUSE_SQL})
"""


def _detect_stored_anomalies(
    spark: SparkSession, data_dir: str, rule: anomalies.Rule
) -> DataFrame:
    samples = baselines.stored_samples(load_table(spark, data_dir, "subscriber_stats"))
    return anomalies.detect_anomalies(samples, "record_timestamp", [rule])


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescan the stored statistics for minutes with traffic at least three times the connection's baseline."""
    return _detect_stored_anomalies(spark, data_dir, anomalies.Spike())


SPIKES_SQL = f"FROM ({STORED_ANOMALIES_SQL}) WHERE anomaly_type = 'TRAFFIC_SPIKE'"


def new_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescan the stored statistics for newly established connections."""
    return _detect_stored_anomalies(spark, data_dir, anomalies.NewConnection())


NEW_CONNECTIONS_SQL = (
    f"FROM ({STORED_ANOMALIES_SQL}) WHERE anomaly_type = 'NEW_CONNECTION'"
)


def traffic_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescan the stored statistics for minutes with traffic below 10% of the connection's baseline."""
    return _detect_stored_anomalies(spark, data_dir, anomalies.Drop())


DROPS_SQL = f"FROM ({STORED_ANOMALIES_SQL}) WHERE anomaly_type = 'TRAFFIC_DROP'"


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescan the stored statistics for minutes with a high traffic z-score."""
    return _detect_stored_anomalies(spark, data_dir, anomalies.HighTraffic()).drop(
        "description"
    )


def high_traffic_sql(samples_query: str) -> str:
    """Build SQL that applies the z-score rule to samples."""
    return f"""
        SELECT record_timestamp, subscriber, second_party, 'HIGH_TRAFFIC' AS anomaly_type,
               CASE WHEN z >= 4 THEN 'CRITICAL' WHEN z >= 3 THEN 'HIGH' WHEN z >= 2 THEN 'MEDIUM' ELSE 'LOW' END
                   AS severity,
               z AS anomaly_score, bytes AS current_value, avg_bytes AS baseline_value
        FROM (SELECT *, round((bytes - avg_bytes) / nullif(stddev_bytes, 0), 6) AS z FROM ({baseline_sql(samples_query)}))
        WHERE sample_count >= 3 AND z > 0.5
    """


HIGH_TRAFFIC_SQL = high_traffic_sql(STORED_SAMPLES_SQL)


def spike_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the spikes detected for each combination of history size and threshold."""
    samples = baselines.stored_samples(load_table(spark, data_dir, "subscriber_stats"))
    return anomalies.spike_threshold_sweep(samples, "record_timestamp")


SPIKE_SWEEP_SQL = " UNION ALL ".join(f"""
    SELECT {size} AS history_size, {threshold} AS threshold, count(*) AS judged,
           count(*) FILTER (bytes / avg_bytes >= {threshold}) AS spikes,
           count(DISTINCT subscriber) FILTER (bytes / avg_bytes >= {threshold}) AS affected_subscribers
    FROM ({baseline_sql(STORED_SAMPLES_SQL, size=size)}) WHERE sample_count >= 3 AND avg_bytes > 0
    """ for size in (5, 10, 20) for threshold in (2, 3, 4, 5, 10))


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one alert line per stored anomaly to a feed, and read those lines back."""
    feed = AlertFeed(spark, new_scratch_path(spark, "alert-feed"))
    feed.append(load_table(spark, data_dir, "traffic_anomalies"))
    return feed.lines.read()


def _format_decimal_sql(expr: str, scale: int) -> str:
    return f"""CASE WHEN isnan({expr}) THEN 'NaN' WHEN isinf({expr}) THEN if({expr} > 0, 'Infinity', '-Infinity')
                    ELSE round({expr}::VARCHAR::DECIMAL(38, 18), {scale})::VARCHAR END"""


ALERT_LINES_SQL = f"""
    SELECT concat('ANOMALY[', severity, '] ', anomaly_type, ': ', subscriber, '->', second_party, ' | ', description,
                  ' (score: ', {_format_decimal_sql("anomaly_score", 2)}, ', current: ', current_value,
                  ', baseline: ', {_format_decimal_sql("baseline_value", 1)}, ') - ', epoch_us(detection_time) // 1000)
           AS alert_line
    FROM traffic_anomalies
"""


def anomaly_destination_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored anomaly with its destination's network-wide traffic as of the detection time."""
    anomalies_df = load_table(spark, data_dir, "traffic_anomalies")
    summary_df = anomalies_df.select(
        "detection_time", *CONNECTION, "anomaly_type", "severity", "current_value"
    )
    return anomalies.with_destination_context(
        summary_df, load_table(spark, data_dir, "global_stats")
    )


DESTINATION_CONTEXT_SQL = """
    SELECT detection_time, subscriber, a.second_party, anomaly_type, severity, current_value,
           g.record_timestamp AS context_timestamp, packets AS context_packets, bytes AS context_bytes
    FROM traffic_anomalies a
    ASOF LEFT JOIN (
        FROM global_stats
        QUALIFY row_number() OVER (PARTITION BY second_party, record_timestamp ORDER BY bytes DESC, packets DESC) = 1
    ) g ON a.second_party = g.second_party AND detection_time >= g.record_timestamp
"""
