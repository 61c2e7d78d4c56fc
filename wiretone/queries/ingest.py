"""Parse raw logs, topic messages and registry files into typed rows, and audit the dropped records."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from wiretone.operators import audits, capture, filters, hostnames, messages
from wiretone.plans.sizing import repartition_if_small
from wiretone.plans.workspace import new_scratch_path
from wiretone.queries.settings import MONITORING_HOSTS
from wiretone.schemas import INT, TEXT, WIRE_NAMES, struct
from wiretone.sources.datasets import load_table
from wiretone.sources.registry import read_registry, write_registry
from wiretone.sources.topics import LineFolder
from wiretone.streaming.publisher import publish_captures
from wiretone.streaming.replay import Replay


def classify_capture_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sniffer log line as a packet record or an index, status or malformed line."""
    return capture.classify_lines(
        repartition_if_small(load_table(spark, data_dir, "capture_lines"), "line_id")
    )


_CLASSIFIED_LINES_SQL = r"""
    SELECT line_id, sniffer, doc,
           CASE WHEN line = '' THEN 'blank'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
                WHEN list_contains(json_keys(doc), 'index') THEN 'index'
                WHEN coalesce(json_extract(doc, '$.layers')::VARCHAR, 'null') IN ('null', '{}') THEN 'no_layers'
                WHEN list_distinct(json_type(doc, ['$.layers', '$.layers.frame', '$.layers.eth', '$.layers.ip',
                                                   '$.layers.tcp', '$.layers.udp'])) <> ['OBJECT'] THEN 'bad_field'
                WHEN length <> '' AND (NOT regexp_full_match(length, '-?[0-9]+') OR TRY_CAST(length AS INT) IS NULL)
                     THEN 'bad_field'
                ELSE 'packet' END AS line_kind
    FROM (SELECT line_id, sniffer, regexp_replace(raw_line, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS line,
                 if(json_valid(line), line, NULL) AS doc,
                 json_extract_string(doc, '$.layers.frame.frame_frame_len') AS length
          FROM capture_lines)
"""
LINE_KINDS_SQL = f"SELECT line_id, sniffer, line_kind FROM ({_CLASSIFIED_LINES_SQL})"


def flatten_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested packet records in the sniffer logs into twelve columns."""
    lines = load_table(spark, data_dir, "capture_lines").drop("sniffer")
    return capture.flatten_capture(repartition_if_small(lines, "line_id"))


def _scalar_sql(path: str) -> str:
    return f"if(json_type(doc, '$.{path}') IN ('ARRAY', 'OBJECT'), NULL, json_extract_string(doc, '$.{path}'))"


FLAT_CAPTURE_SQL = f"""
    SELECT line_id,
           coalesce({_scalar_sql("timestamp")}, '') AS capture_ms,
           coalesce({_scalar_sql("layers.ip.ip_ip_src")}, '') AS source_ip,
           coalesce({_scalar_sql("layers.ip.ip_ip_dst")}, '') AS dest_ip,
           coalesce({_scalar_sql("layers.ip.ip_ip_src_host")}, source_ip) AS source_hostname,
           coalesce({_scalar_sql("layers.ip.ip_ip_dst_host")}, dest_ip) AS dest_hostname,
           coalesce({_scalar_sql("layers.eth.eth_eth_src")}, '') AS source_mac,
           coalesce({_scalar_sql("layers.eth.eth_eth_dst")}, '') AS dest_mac,
           coalesce({_scalar_sql("layers.frame.frame_frame_protocols")}, '') AS protocol,
           coalesce(if(over_tcp, {_scalar_sql("layers.tcp.tcp_tcp_srcport")},
                                 {_scalar_sql("layers.udp.udp_udp_srcport")}), '') AS source_port,
           coalesce(if(over_tcp, {_scalar_sql("layers.tcp.tcp_tcp_dstport")},
                                 {_scalar_sql("layers.udp.udp_udp_dstport")}), '') AS dest_port,
           coalesce({_scalar_sql("layers.ip.ip_ip_proto")}, '') AS ip_proto,
           coalesce(TRY_CAST({_scalar_sql("layers.frame.frame_frame_len")} AS INT), 0) AS frame_len
    FROM (SELECT *, len(json_keys(doc, '$.layers.tcp')) > 0 AS over_tcp
          FROM ({_CLASSIFIED_LINES_SQL}) WHERE line_kind = 'packet')
"""


def resolve_hostnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in unresolved source and destination hostnames in the archived packets using reverse DNS."""
    packets = load_table(spark, data_dir, "packets")
    reverse_dns = load_table(spark, data_dir, "reverse_dns")
    resolved = hostnames.resolve_hostnames(packets, reverse_dns)
    return resolved.select(
        "seq", "source_ip", "dest_ip", "source_hostname", "dest_hostname"
    )


def _resolve_hostnames_sql(packets_sql: str) -> str:
    return f"""
        WITH names AS (SELECT ip, min(hostname) AS name FROM reverse_dns WHERE hostname <> '' AND ip <> '' GROUP BY ip)
        SELECT p.* REPLACE (coalesce(s.name, source_hostname) AS source_hostname,
                            coalesce(d.name, dest_hostname) AS dest_hostname)
        FROM ({packets_sql}) p
        LEFT JOIN names s ON s.ip = source_ip AND s.ip = source_hostname
        LEFT JOIN names d ON d.ip = dest_ip AND d.ip = dest_hostname
    """


RESOLVED_HOSTNAMES_SQL = _resolve_hostnames_sql(
    "SELECT seq, source_ip, dest_ip, source_hostname, dest_hostname FROM packets"
)


def capture_to_topic_job(
    spark: SparkSession,
    data_dir: str,
    runs: int = 1,
    excluded_hosts: Collection[str] = MONITORING_HOSTS,
) -> DataFrame:
    """Replay the sniffer logs through the publisher and return the published messages."""
    replay = Replay(
        spark, data_dir, "capture_lines", "line_id", runs, text_column="raw_line"
    )
    topic = LineFolder(f"{replay.folder}/topic")
    reverse_dns = load_table(spark, data_dir, "reverse_dns")
    for run in replay:
        publish_captures(run, replay.source, topic, reverse_dns, excluded_hosts)
    published = spark.read.schema(
        struct(**{**dict.fromkeys(WIRE_NAMES, TEXT), "frameLen": INT})
    ).json(topic.path)
    return published.withColumnsRenamed({**WIRE_NAMES, "timestamp": "capture_ms"})


PUBLISHED_PACKETS_SQL = _resolve_hostnames_sql(f"""
    SELECT * EXCLUDE (line_id) FROM ({FLAT_CAPTURE_SQL})
    WHERE source_ip NOT IN {MONITORING_HOSTS} AND dest_ip NOT IN {MONITORING_HOSTS}
""")


def parse_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse topic messages into typed packets. Malformed messages are quarantined, partitioned by failure reason."""
    archive_path = new_scratch_path(spark, "decoded-messages")
    raw_messages = repartition_if_small(
        load_table(spark, data_dir, "packet_messages"), "message_id"
    )
    messages.decode_messages(raw_messages).write.partitionBy("status").parquet(
        archive_path
    )
    return messages.filter_well_formed(
        spark.read.schema(messages.DECODED_MESSAGES).parquet(archive_path)
    )


def malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed topic messages with their failure reasons, to help trace a faulty producer."""
    raw_messages = repartition_if_small(
        load_table(spark, data_dir, "packet_messages"), "message_id"
    )
    return messages.filter_malformed(messages.decode_messages(raw_messages))


_DECODED_MESSAGES_SQL = f"""
    SELECT message_id, arrival_time, payload,
           {", ".join(f"json_extract_string(doc, '$.{field}') AS {column}" for field, column in WIRE_NAMES.items())},
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
                WHEN list_has_any(json_type(doc, {[f"$.{field}" for field in WIRE_NAMES]}), ['ARRAY', 'OBJECT'])
                     THEN 'nested_field'
                WHEN frame_len <> ''
                     AND (NOT regexp_full_match(frame_len, '-?[0-9]+') OR TRY_CAST(frame_len AS INT) IS NULL)
                     THEN 'bad_frame_len'
                ELSE 'ok' END AS status
    FROM (SELECT *, if(json_valid(payload), payload, NULL) AS doc FROM packet_messages)
"""


def epoch_millis_sql(expr: str) -> str:
    """Return SQL that parses a string of 1 to 13 digits as an epoch-millisecond timestamp."""
    return f"make_timestamptz(if(regexp_full_match({expr}, '[0-9]{{1,13}}'), {expr}, NULL)::BIGINT * 1000)"


PARSED_PACKETS_SQL = f"""
    SELECT * EXCLUDE (payload, status)
             REPLACE ({epoch_millis_sql("event_time")} AS event_time, TRY_CAST(frame_len AS INT) AS frame_len)
    FROM ({_DECODED_MESSAGES_SQL}) WHERE status = 'ok'
"""
MALFORMED_MESSAGES_SQL = f"""
    SELECT message_id, arrival_time, payload, status FROM ({_DECODED_MESSAGES_SQL}) WHERE status <> 'ok'
"""


def load_subscriber_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the subscribers table to registry files and load them the way the streaming jobs do."""
    files = write_registry(
        load_table(spark, data_dir, "subscribers"),
        new_scratch_path(spark, "registry-files"),
    )
    return read_registry(spark, files)


REGISTRY_SQL = "SELECT ip, subscriber, machine_id, mac FROM subscribers"


def filtered_packets(
    spark: SparkSession,
    data_dir: str,
    excluded_hosts: Collection[str] = MONITORING_HOSTS,
) -> DataFrame:
    """Return the archived packets that pass the host, control-traffic and validity filters."""
    packets = load_table(spark, data_dir, "packets")
    return filters.valid_packets(
        filters.exclude_protocols(filters.exclude_hosts(packets, excluded_hosts))
    )


def packet_filter_audit(
    spark: SparkSession,
    data_dir: str,
    excluded_hosts: Collection[str] = MONITORING_HOSTS,
) -> DataFrame:
    """Count the packets dropped by each filter and those that pass all three, per protocol stack."""
    return audits.filter_audit(load_table(spark, data_dir, "packets"), excluded_hosts)


_FILTER_FLAGS_SQL = f"""
    SELECT *, coalesce(source_ip IN {MONITORING_HOSTS} OR dest_ip IN {MONITORING_HOSTS}, false) AS host,
           coalesce(protocol IN {filters.CONTROL_STACKS}, false) AS control,
           source_mac IS NULL OR dest_mac IS NULL OR coalesce(frame_len, 0) <= 0 AS invalid,
           NOT (host OR control OR invalid) AS kept
    FROM packets
"""
FILTERED_PACKETS_SQL = f"SELECT * EXCLUDE (host, control, invalid, kept) FROM ({_FILTER_FLAGS_SQL}) WHERE kept"
FILTER_AUDIT_SQL = f"""
    SELECT coalesce(protocol, '') AS protocol, count(*) AS packets, count(*) FILTER (host) AS host_dropped,
           count(*) FILTER (control) AS control_dropped, count(*) FILTER (invalid) AS invalid_dropped,
           count(*) FILTER (kept) AS kept_packets, coalesce(sum(frame_len) FILTER (kept), 0)::BIGINT AS kept_bytes
    FROM ({_FILTER_FLAGS_SQL}) GROUP BY 1
"""


def registry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find local source IPs that are missing from the registry or registered with a different MAC address."""
    return audits.registry_gaps(
        load_table(spark, data_dir, "packets"),
        load_table(spark, data_dir, "subscribers"),
    )


REGISTRY_GAPS_SQL = """
    SELECT source_ip, lower(source_mac) AS seen_mac, if(ip IS NULL, 'unregistered', 'mac_mismatch') AS finding,
           subscriber, mac AS registered_mac, count(*) AS packets, sum(coalesce(frame_len, 0))::BIGINT AS bytes,
           max(event_time) AS last_seen
    FROM packets LEFT JOIN subscribers ON ip = source_ip
    WHERE source_ip LIKE '10.%' AND source_mac <> '' AND (ip IS NULL OR mac <> '' AND lower(mac) <> lower(source_mac))
    GROUP BY ALL
"""


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize packet arrival lag per hour."""
    return audits.arrival_lag_report(load_table(spark, data_dir, "packets"))


ARRIVAL_LAG_SQL = """
    SELECT time_bucket(INTERVAL 1 HOUR, arrival_time) AS hour_start, count(*) AS packets,
           count(*) FILTER (delay IS NULL) AS no_time, count(*) FILTER (delay < 0) AS early,
           count(*) FILTER (delay BETWEEN 0 AND 120e6) AS on_time, count(*) FILTER (delay > 120e6) AS late,
           count(*) FILTER (date_trunc('minute', event_time) <> date_trunc('minute', arrival_time)) AS other_minute,
           floor(max(delay) / 1000)::BIGINT AS max_lag_ms
    FROM (SELECT *, epoch_us(arrival_time) - epoch_us(event_time) AS delay FROM packets) GROUP BY 1
"""
