"""Streaming jobs run against a replay of an archived table. With `runs` > 1, a job stops and resumes mid-replay."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from wiretone.jobs.alerts import AlertFeed
from wiretone.queries.anomalies import (
    PACKET_ANOMALIES_SQL,
    STORED_SAMPLES_SQL,
    anomalies_sql,
    findings_sql,
    high_traffic_sql,
)
from wiretone.queries.ingest import PARSED_PACKETS_SQL
from wiretone.queries.settings import CUTOVER_TIME
from wiretone.queries.traffic import (
    RUNNING_SUBSCRIBER_TOTALS_SQL,
    first_match_sql,
    running_totals_sql,
    user_traffic_sql,
    valid_packets_sql,
    windows_sql,
)
from wiretone.schemas import CONNECTION, DATE_COLUMN, PACKET_FIELDS
from wiretone.sources.datasets import (
    TrafficTables,
    load_table,
    open_stored_table,
    traffic_tables,
)
from wiretone.sources.registry import write_registry
from wiretone.sources.tables import FileTable
from wiretone.sources.topics import MessageFolder
from wiretone.streaming import anomalies, monitor, packets, revisions, totals
from wiretone.streaming.replay import Replay


def _replay_topic(
    spark: SparkSession, data_dir: str, runs: int
) -> tuple[Replay, MessageFolder]:
    replay = Replay(spark, data_dir, "packet_messages", "arrival_time", runs)
    return replay, MessageFolder(replay.source)


def _replay_packets(spark: SparkSession, data_dir: str, runs: int) -> Replay:
    return Replay(spark, data_dir, "packets", "arrival_time", runs)


def traffic_monitor_job(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Stream the topic into subscriber statistics, destination statistics and anomalies, and return their union."""
    replay, topic = _replay_topic(spark, data_dir, runs)
    registry = write_registry(
        load_table(spark, data_dir, "subscribers"), f"{replay.folder}/registry"
    )
    tables = traffic_tables(spark, replay.folder)
    alerts = AlertFeed(spark, f"{replay.folder}/alerts")
    for run in replay:
        monitor.monitor_traffic(
            run,
            topic,
            registry,
            f"{replay.folder}/archive",
            tables,
            alerts,
            starting="earliest",
        )
    measures = (
        "packets",
        "bytes",
        "last_seen",
        "severity",
        "anomaly_score",
        "description",
    )
    return _union_traffic_tables(tables).select(
        "target", "record_timestamp", *CONNECTION, "anomaly_type", *measures
    )


def _window_stats_sql(
    traffic: str, keys: str, seconds: int = 60, slide: int = 60
) -> str:
    return f"""
        SELECT window_end AS record_timestamp, {keys}, packets, bytes, date_trunc('second', last_seen) AS last_seen
        FROM ({windows_sql(traffic, keys, seconds, slide, "arrival_time")})
    """


MONITOR_TABLES_SQL = f"""
    WITH traffic AS MATERIALIZED ({user_traffic_sql(PARSED_PACKETS_SQL)}),
    minutes AS ({_window_stats_sql("FROM traffic", "subscriber, second_party")})
    SELECT 'subscriber_stats' AS target, record_timestamp, subscriber, second_party, '' AS anomaly_type,
           NULL AS packets, bytes, last_seen, NULL AS severity, NULL AS anomaly_score, NULL AS description
    FROM minutes
    UNION ALL
    SELECT 'global_stats', record_timestamp, '', second_party, '', packets, bytes, last_seen, NULL, NULL, NULL
    FROM ({_window_stats_sql("FROM traffic", "second_party", 600, 30)})
    UNION ALL
    SELECT 'traffic_anomalies', record_timestamp, subscriber, second_party, anomaly_type, NULL, current_value, NULL,
           severity, anomaly_score, description
    FROM ({anomalies_sql("FROM minutes")})
"""


def monitor_takeover_job(
    spark: SparkSession, data_dir: str, runs: int = 1, cut: datetime = CUTOVER_TIME
) -> DataFrame:
    """Start a new monitor at cutover, seed its baselines from stored statistics, and return its anomalies."""
    replay, topic = _replay_topic(spark, data_dir, runs)
    registry = write_registry(
        load_table(spark, data_dir, "subscribers"), f"{replay.folder}/registry"
    )
    tables = traffic_tables(spark, replay.folder)
    alerts = AlertFeed(spark, f"{replay.folder}/alerts")
    cutover = anomalies.Cutover(load_table(spark, data_dir, "subscriber_stats"), cut)
    for run in replay:
        monitor.monitor_traffic(
            run,
            topic,
            registry,
            f"{replay.folder}/archive",
            tables,
            alerts,
            starting=cutover,
        )
    return tables.traffic_anomalies.read().drop("detection_time", DATE_COLUMN)


_POST_CUTOVER_TRAFFIC_SQL = user_traffic_sql(
    f"FROM ({PARSED_PACKETS_SQL}) WHERE arrival_time >= '{CUTOVER_TIME}'"
)
CUTOVER_ANOMALIES_SQL = f"""
    WITH samples AS MATERIALIZED (
        FROM ({STORED_SAMPLES_SQL}) WHERE record_timestamp <= '{CUTOVER_TIME}'
        UNION ALL BY NAME
        FROM ({_window_stats_sql(_POST_CUTOVER_TRAFFIC_SQL, "subscriber, second_party")}))
    FROM ({anomalies_sql("FROM samples")}) WHERE record_timestamp > '{CUTOVER_TIME}'
"""


def anomaly_revision_job(
    spark: SparkSession, data_dir: str, runs: int = 1
) -> DataFrame:
    """Emit alerts as each minute ends, revise them as late packets arrive, and return each alert's final status."""
    replay = _replay_packets(spark, data_dir, runs)
    subscribers = load_table(spark, data_dir, "subscribers")
    alert_log = revisions.AlertLog(spark, f"{replay.folder}/alerts")
    for run in replay:
        revisions.stream_anomaly_revisions(run, replay.source, subscribers, alert_log)
    return alert_log.verdicts()


REVISED_ALERTS_SQL = f"""
    WITH arrivals AS MATERIALIZED (
        SELECT time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end, subscriber, second_party,
               time_bucket(INTERVAL 1 MINUTE, arrival_time) AS arrived, sum(coalesce(frame_len, 0)) AS bytes
        FROM ({user_traffic_sql()}) WHERE event_time IS NOT NULL GROUP BY ALL),
    known_then AS (
        SELECT own.window_end, subscriber, second_party, sum(other.bytes) AS size,
               row_number() OVER (PARTITION BY own.window_end, subscriber, second_party ORDER BY other.window_end DESC)
                   AS nth
        FROM (SELECT DISTINCT window_end, subscriber, second_party FROM arrivals WHERE arrived < window_end) own
        JOIN arrivals other USING (subscriber, second_party)
        WHERE other.window_end <= own.window_end AND other.arrived < own.window_end
        GROUP BY own.window_end, subscriber, second_party, other.window_end QUALIFY nth <= 11),
    baselines_then AS (
        SELECT window_end, subscriber, second_party, (sum(size) FILTER (nth = 1))::BIGINT AS bytes,
               count(*) - 1 AS sample_count, (sum(size) FILTER (nth > 1))::DOUBLE / (count(*) - 1) AS avg_bytes
        FROM known_then GROUP BY ALL),
    verdicts AS (
        SELECT *, false AS is_final FROM ({findings_sql("FROM baselines_then", "window_end")})
        UNION ALL
        SELECT *, true FROM ({PACKET_ANOMALIES_SQL}))
    SELECT window_end, subscriber, second_party, anomaly_type,
           CASE WHEN NOT is_final THEN 'withdrawn' WHEN count(*) OVER alert = 1 THEN 'raised_late'
                WHEN count(DISTINCT (current_value, baseline_value)) OVER alert = 1 THEN 'confirmed'
                ELSE 'corrected' END AS status,
           severity, anomaly_score, current_value, baseline_value, description
    FROM verdicts WINDOW alert AS (PARTITION BY window_end, subscriber, second_party, anomaly_type)
    QUALIFY is_final = max(is_final) OVER alert
"""


def mac_traffic_job(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Stream the topic into per-minute MAC address statistics and z-score anomalies, and union the three tables."""
    replay, topic = _replay_topic(spark, data_dir, runs)
    tables = traffic_tables(spark, replay.folder)
    for run in replay:
        monitor.monitor_mac_traffic(run, topic, f"{replay.folder}/archive", tables)
    measures = "packets", "bytes", "severity", "anomaly_score"
    return _union_traffic_tables(tables).select(
        "target", "record_timestamp", *CONNECTION, *measures
    )


MAC_MONITOR_TABLES_SQL = f"""
    WITH traffic AS MATERIALIZED (
        SELECT *, source_mac AS subscriber, dest_mac AS second_party {valid_packets_sql(PARSED_PACKETS_SQL)}),
    minutes AS ({_window_stats_sql("FROM traffic", "subscriber, second_party")})
    SELECT 'subscriber_stats' AS target, record_timestamp, subscriber, second_party, NULL AS packets, bytes,
           NULL AS severity, NULL AS anomaly_score
    FROM minutes
    UNION ALL
    SELECT 'global_stats', record_timestamp, '', second_party, packets, bytes, NULL, NULL
    FROM ({_window_stats_sql("FROM traffic", "second_party")})
    UNION ALL
    SELECT 'traffic_anomalies', record_timestamp, subscriber, second_party, NULL, current_value, severity, anomaly_score
    FROM ({high_traffic_sql("FROM minutes")})
"""


def _union_traffic_tables(tables: TrafficTables[FileTable]) -> DataFrame:
    """Union the three tables, tagging each row with its table name in `target`."""
    union_df, *other_dfs = (
        table.read().withColumn("target", lit(name))
        for name, table in tables._asdict().items()
    )
    for df in other_dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return union_df.withColumn("bytes", coalesce("bytes", "current_value")).fillna(
        "", ["subscriber", "anomaly_type"]
    )


def running_totals_job(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Stream the topic into the subscriber and protocol running-total sinks, and return their union."""
    replay, topic = _replay_topic(spark, data_dir, runs)
    registry = write_registry(
        load_table(spark, data_dir, "subscribers"), f"{replay.folder}/registry"
    )
    subscriber_sink, protocol_sink = totals.get_json_sinks(spark, replay.folder)
    for run in replay:
        totals.stream_running_totals(
            run, topic, registry, subscriber_sink, protocol_sink
        )
    by_subscriber = subscriber_sink.read().select(lit("subscriber").alias("scope"), "*")
    by_protocol = protocol_sink.read().withColumnRenamed("aggregation_type", "scope")
    return by_subscriber.unionByName(by_protocol, allowMissingColumns=True)


RUNNING_FEEDS_SQL = f"""
    WITH traffic AS MATERIALIZED ({first_match_sql(PARSED_PACKETS_SQL)})
    SELECT 'subscriber' AS scope, message_id, subscriber, protocol, traffic_type, packet_count, total_bytes, last_seen,
           source_hostname, dest_hostname
    FROM ({running_totals_sql("FROM traffic", "subscriber, protocol", "message_id")})
    UNION ALL
    SELECT 'global', message_id, NULL, protocol, NULL, packet_count, total_bytes, last_seen, NULL, NULL
    FROM ({running_totals_sql("FROM traffic", "protocol", "message_id")})
"""


def stream_latest_totals(
    spark: SparkSession, data_dir: str, runs: int = 1
) -> DataFrame:
    """Maintain a table of the latest totals per subscriber and protocol from the packet stream."""
    replay = _replay_packets(spark, data_dir, runs)
    subscribers = load_table(spark, data_dir, "subscribers")
    table = totals.get_latest_totals_table(spark, f"{replay.folder}/totals")
    for run in replay:
        totals.stream_latest_totals(run, replay.source, subscribers, table)
    return table.read().drop("arrival_time", "seq")


LATEST_TOTALS_SQL = f"""
    SELECT subscriber, protocol, packet_count, total_bytes, traffic_type, last_seen, source_hostname, dest_hostname
    FROM ({RUNNING_SUBSCRIBER_TOTALS_SQL})
    QUALIFY packet_count = max(packet_count) OVER (PARTITION BY subscriber, protocol)
"""


def stream_subscriber_windows(
    spark: SparkSession, data_dir: str, runs: int = 1
) -> DataFrame:
    """Stream per-minute subscriber statistics by event time, with two minutes of allowed lateness."""
    replay = _replay_packets(spark, data_dir, runs)
    subscribers = load_table(spark, data_dir, "subscribers")
    for run in replay:
        packets.stream_subscriber_windows(
            run, replay.source, subscribers, f"{replay.folder}/windows"
        )
    return _written(spark, f"{replay.folder}/windows", packets.SUBSCRIBER_WINDOWS)


def stream_destination_windows(
    spark: SparkSession, data_dir: str, runs: int = 1
) -> DataFrame:
    """Stream sliding ten-minute destination statistics by event time, with two minutes of allowed lateness."""
    replay = _replay_packets(spark, data_dir, runs)
    subscribers = load_table(spark, data_dir, "subscribers")
    for run in replay:
        packets.stream_destination_windows(
            run, replay.source, subscribers, f"{replay.folder}/windows"
        )
    return _written(spark, f"{replay.folder}/windows", packets.DESTINATION_WINDOWS)


def stream_drop_resent_packets(
    spark: SparkSession, data_dir: str, runs: int = 1
) -> DataFrame:
    """Deduplicate the packet stream, dropping copies caused by producer retries."""
    replay = _replay_packets(spark, data_dir, runs)
    for run in replay:
        packets.stream_distinct_packets(run, replay.source, f"{replay.folder}/packets")
    return _written(spark, f"{replay.folder}/packets", PACKET_FIELDS)


def _written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(schema.names)


_ON_TIME_SQL = "FROM packets WHERE event_time BETWEEN arrival_time - INTERVAL 120 SECOND AND arrival_time"
ON_TIME_SUBSCRIBER_WINDOWS_SQL = windows_sql(
    user_traffic_sql(_ON_TIME_SQL), "subscriber, second_party"
)
ON_TIME_DESTINATION_WINDOWS_SQL = windows_sql(
    user_traffic_sql(_ON_TIME_SQL), "second_party", 600, 30
)
DISTINCT_PACKETS_SQL = f"SELECT DISTINCT * EXCLUDE (seq, arrival_time) {_ON_TIME_SQL}"


def stream_late_corrections(
    spark: SparkSession, data_dir: str, runs: int = 1
) -> DataFrame:
    """Keep per-minute subscriber statistics complete by correcting stored windows when late packets arrive."""
    replay = _replay_packets(spark, data_dir, runs)
    subscribers = load_table(spark, data_dir, "subscribers")
    table = packets.corrected_windows(spark, f"{replay.folder}/windows")
    for run in replay:
        packets.stream_late_corrections(run, replay.source, subscribers, table)
    return table.read().select(table.schema.names)


CORRECTED_WINDOWS_SQL = windows_sql(
    user_traffic_sql(),
    "subscriber, second_party",
    more="count(*) FILTER (arrival_time > event_time + INTERVAL 120 SECOND) AS late_packets",
)


def stream_anomalies(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Detect anomalies in the statistics stream against a rolling ten-sample baseline per connection."""
    replay = Replay(spark, data_dir, "subscriber_stats", "record_timestamp", runs)
    table = open_stored_table(spark, replay.folder, "traffic_anomalies")
    for run in replay:
        anomalies.stream_anomalies(run, replay.source, table)
    return table.read().select(table.schema.names).drop("detection_time")


def stream_silent_connections(
    spark: SparkSession, data_dir: str, runs: int = 1
) -> DataFrame:
    """Alert when an established connection has had no traffic for ten minutes."""
    replay = Replay(spark, data_dir, "subscriber_stats", "record_timestamp", runs)
    table = FileTable(spark, f"{replay.folder}/alerts", anomalies.SILENCE_ALERTS)
    for run in replay:
        anomalies.stream_silent_connections(run, replay.source, table)
    return table.read()


SILENT_CONNECTIONS_SQL = """
    SELECT subscriber, second_party, record_timestamp AS silent_since,
           record_timestamp + INTERVAL 600 SECOND AS alert_time, row_number() OVER in_order AS samples_seen
    FROM (SELECT DISTINCT subscriber, second_party, record_timestamp FROM subscriber_stats)
    WINDOW in_order AS (PARTITION BY subscriber, second_party ORDER BY record_timestamp)
    QUALIFY samples_seen >= 3
        AND coalesce(lead(record_timestamp) OVER in_order, max(record_timestamp) OVER ()) > alert_time
"""
