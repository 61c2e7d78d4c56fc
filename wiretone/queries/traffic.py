"""Subscriber attribution and rollup queries over archived packets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wiretone.functions.times import DAY
from wiretone.operators import attribution, capture, reports, rollups, totals
from wiretone.operators.rollups import Grain
from wiretone.operators.filters import CONTROL_STACKS
from wiretone.plans.sizing import repartition_if_small
from wiretone.queries.ingest import PUBLISHED_PACKETS_SQL, epoch_millis_sql
from wiretone.queries.settings import CAPTURE_AS_OF, MONITORING_HOSTS
from wiretone.sources.datasets import load_table


def load_packets_and_subscribers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the packet archive and device registry from `data_dir`."""
    return load_table(spark, data_dir, "packets"), load_table(
        spark, data_dir, "subscribers"
    )


def _load_flows(spark: SparkSession, data_dir: str, bucket_seconds: int) -> DataFrame:
    return attribution.user_flows(
        *load_packets_and_subscribers(spark, data_dir), bucket_seconds
    )


def attribute_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute every packet to a subscriber, device, direction and second party."""
    traffic = attribution.attribute_traffic(
        *load_packets_and_subscribers(spark, data_dir)
    )
    owner_cols = "subscriber", "subscriber_machine", "subscriber_mac"
    return traffic.select(
        "seq",
        "event_time",
        "protocol",
        "frame_len",
        *owner_cols,
        "traffic_type",
        "second_party",
    )


def _attributed_sql(packets: str) -> str:
    return f"""
        SELECT p.*,
               CASE WHEN s.ip IS NOT NULL THEN if(d.ip IS NULL, 'out', 'internal')
                    WHEN d.ip IS NOT NULL THEN 'in' ELSE 'unknown' END AS traffic_type,
               coalesce(if(traffic_type = 'in', d.subscriber, s.subscriber), 'unknown') AS subscriber,
               CASE traffic_type WHEN 'unknown' THEN 'unknown' WHEN 'in' THEN d.machine_id ELSE s.machine_id END
                   AS subscriber_machine,
               CASE traffic_type WHEN 'unknown' THEN 'unknown' WHEN 'in' THEN d.mac ELSE s.mac END AS subscriber_mac,
               coalesce(CASE traffic_type WHEN 'internal' THEN d.subscriber
                                          WHEN 'out' THEN coalesce(dest_hostname, dest_ip)
                                          WHEN 'in' THEN coalesce(source_hostname, source_ip) END,
                        'unknown') AS second_party
        FROM ({packets}) p LEFT JOIN subscribers s ON s.ip = source_ip LEFT JOIN subscribers d ON d.ip = dest_ip
    """


def user_traffic_sql(packets: str = "FROM packets") -> str:
    """Build SQL for the attributed packets used in statistics, excluding control protocols."""
    return _attributed_sql(
        f"FROM ({packets}) WHERE protocol IS NULL OR protocol NOT IN {CONTROL_STACKS}"
    )


ATTRIBUTED_TRAFFIC_SQL = f"""
    SELECT seq, event_time, protocol, frame_len, subscriber, subscriber_machine, subscriber_mac, traffic_type,
           second_party
    FROM ({_attributed_sql("FROM packets")})
"""


def attribute_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute every packet to its first registered endpoint (source, then destination), keeping all columns."""
    return attribution.attribute_first_match(
        *load_packets_and_subscribers(spark, data_dir)
    )


def first_match_sql(packets: str) -> str:
    """Build SQL that attributes each packet to its first registered endpoint."""
    return f"""
        SELECT p.* EXCLUDE (sent), coalesce(e.subscriber, 'unknown') AS subscriber,
               coalesce(e.machine_id, 'unknown') AS subscriber_machine, coalesce(e.mac, '') AS subscriber_mac,
               CASE WHEN sent THEN 'out' WHEN e.ip IS NOT NULL THEN 'in' ELSE 'unknown' END AS traffic_type
        FROM (SELECT *, source_ip IN (SELECT ip FROM subscribers) AS sent FROM ({packets})) p
        LEFT JOIN subscribers e ON e.ip = if(sent, source_ip, dest_ip)
    """


FIRST_MATCH_SQL = first_match_sql("FROM packets")


def subscriber_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate packets by minute, subscriber and second party."""
    return rollups.subscriber_windows(
        _load_flows(spark, data_dir, rollups.WINDOW_SECONDS), grain=Grain.FLOW
    )


def destination_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate packets by second party in ten-minute windows that slide every 30 seconds."""
    return rollups.destination_windows(
        _load_flows(spark, data_dir, rollups.DESTINATION_SLIDE_SECONDS),
        grain=Grain.FLOW,
    )


def mac_pair_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid packets by minute and MAC address pair."""
    return rollups.mac_pair_windows(load_table(spark, data_dir, "packets"))


def dest_mac_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid packets by minute and destination MAC address."""
    return rollups.dest_mac_windows(load_table(spark, data_dir, "packets"))


def windows_sql(
    packets: str,
    keys: str,
    seconds: int = 60,
    slide: int = 60,
    time: str = "event_time",
    more: str = "",
) -> str:
    """Build SQL for windowed totals, exploding each packet into every window that contains it."""
    return f"""
        SELECT window_start, window_start + INTERVAL {seconds} SECOND AS window_end, {keys}, count(*) AS packets,
               sum(coalesce(frame_len, 0))::BIGINT AS bytes, max(event_time) AS last_seen, {more}
        FROM (SELECT *, time_bucket(INTERVAL {slide} SECOND, {time}) - to_seconds(unnest(range(0, {seconds}, {slide})))
                        AS window_start
              FROM ({packets}) WHERE {time} IS NOT NULL)
        GROUP BY ALL
    """


def valid_packets_sql(packets: str = "FROM packets") -> str:
    """Build SQL that selects packets with both MAC addresses and a positive frame length."""
    return f"FROM ({packets}) WHERE source_mac IS NOT NULL AND dest_mac IS NOT NULL AND frame_len > 0"


SUBSCRIBER_WINDOWS_SQL = windows_sql(user_traffic_sql(), "subscriber, second_party")
DESTINATION_WINDOWS_SQL = windows_sql(user_traffic_sql(), "second_party", 600, 30)
MAC_PAIR_WINDOWS_SQL = windows_sql(valid_packets_sql(), "source_mac, dest_mac")
DEST_MAC_WINDOWS_SQL = windows_sql(valid_packets_sql(), "dest_mac")


def running_subscriber_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running packet and byte totals by subscriber and protocol, one row per packet."""
    packets, subscribers = load_packets_and_subscribers(spark, data_dir)
    traffic = attribution.attribute_first_match(packets, subscribers)
    return totals.running_subscriber_totals(traffic, row_count=packets.count())


def running_protocol_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide running packet and byte totals by protocol, one row per packet."""
    return totals.running_protocol_totals(load_table(spark, data_dir, "packets"))


def running_totals_sql(packets: str, keys: str, id_col: str = "seq") -> str:
    """Build SQL that adds running totals per key in arrival order."""
    return f"""
        SELECT *, count(*) OVER so_far AS packet_count,
               (sum(coalesce(frame_len, 0)) OVER so_far)::BIGINT AS total_bytes, event_time AS last_seen
        FROM (SELECT * REPLACE (coalesce(protocol, '') AS protocol) FROM ({packets}))
        WINDOW so_far AS (PARTITION BY {keys} ORDER BY arrival_time, {id_col})
    """


RUNNING_SUBSCRIBER_TOTALS_SQL = f"""
    SELECT seq, subscriber, protocol, traffic_type, packet_count, total_bytes, last_seen, source_hostname, dest_hostname
    FROM ({running_totals_sql(FIRST_MATCH_SQL, "subscriber, protocol")})
"""
RUNNING_PROTOCOL_TOTALS_SQL = f"""
    SELECT seq, 'global' AS aggregation_type, protocol, packet_count, total_bytes, last_seen
    FROM ({running_totals_sql("FROM packets", "protocol")})
"""


def known_subscriber_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily usage of each known subscriber and device, split by direction."""
    return rollups.daily_usage(_load_flows(spark, data_dir, DAY), Grain.FLOW)


DAILY_USAGE_SQL = f"""
    SELECT timezone('UTC', event_time)::DATE AS usage_date, subscriber,
           coalesce(subscriber_machine, 'unknown') AS subscriber_machine, count(*) AS packets,
           coalesce(sum(frame_len) FILTER (traffic_type = 'in'), 0)::BIGINT AS bytes_in,
           coalesce(sum(frame_len) FILTER (traffic_type = 'out'), 0)::BIGINT AS bytes_out,
           coalesce(sum(frame_len) FILTER (traffic_type = 'internal'), 0)::BIGINT AS bytes_internal,
           count(DISTINCT second_party) AS second_parties
    FROM ({user_traffic_sql()}) WHERE subscriber <> 'unknown' AND event_time IS NOT NULL GROUP BY 1, 2, 3
"""


def connection_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each connection's packets using a five-minute inactivity gap."""
    return rollups.connection_sessions(
        _load_flows(spark, data_dir, rollups.SESSION_GAP_SECONDS), grain=Grain.FLOW
    )


SESSIONS_SQL = f"""
    WITH gaps AS (
        SELECT *, epoch_us(event_time)
                  - lag(epoch_us(event_time)) OVER (PARTITION BY subscriber, second_party ORDER BY event_time) AS gap
        FROM ({user_traffic_sql()}) WHERE event_time IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (gap > 300e6) OVER (PARTITION BY subscriber, second_party ORDER BY event_time) AS run
        FROM gaps)
    SELECT subscriber, second_party, min(event_time) AS session_start, max(event_time) AS session_end,
           count(*) AS packets, sum(coalesce(frame_len, 0))::BIGINT AS bytes
    FROM numbered GROUP BY subscriber, second_party, run
"""


def capture_to_top_subscribers(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURE_AS_OF
) -> DataFrame:
    """Compute the top ten subscribers by 24-hour traffic volume directly from raw sniffer logs."""
    lines = repartition_if_small(
        load_table(spark, data_dir, "capture_lines"), "line_id"
    )
    packets = capture.packets_to_publish(
        lines, load_table(spark, data_dir, "reverse_dns"), MONITORING_HOSTS
    )
    subscribers = load_table(spark, data_dir, "subscribers")
    flows = attribution.user_flows(
        capture.with_event_time(packets), subscribers, rollups.WINDOW_SECONDS
    )
    minute_stats = rollups.subscriber_windows(flows, grain=Grain.FLOW)
    return reports.subscriber_summary(
        rollups.as_stored_stats(minute_stats), as_of=as_of
    )


TOP_CAPTURED_SUBSCRIBERS_SQL = f"""
    WITH captured AS (SELECT *, {epoch_millis_sql("capture_ms")} AS event_time FROM ({PUBLISHED_PACKETS_SQL}))
    SELECT subscriber, (row_number() OVER (ORDER BY sum(bytes) DESC, subscriber))::INT AS rank,
           sum(bytes)::BIGINT AS total_bytes, count(*) AS connection_count,
           count(DISTINCT second_party) AS unique_destinations
    FROM ({windows_sql(user_traffic_sql("FROM captured"), "subscriber, second_party")})
    WHERE window_end BETWEEN TIMESTAMPTZ '{CAPTURE_AS_OF}' - INTERVAL 24 HOUR AND TIMESTAMPTZ '{CAPTURE_AS_OF}'
    GROUP BY subscriber QUALIFY rank <= 10
"""
