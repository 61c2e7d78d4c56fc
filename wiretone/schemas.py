"""Explicit schemas. Reading a table triggers no schema inference job, and missing columns are read as null."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampType()
DATE = DateType()
BINARY = BinaryType()
VECTOR = ArrayType(FloatType())

TEXT_DIM = 384
AUDIO_DIM = 128

UNKNOWN = "unknown"

# Partition column for date-partitioned tables.
DATE_COLUMN = "record_date"

# Composite key that identifies a connection.
CONNECTION = ("subscriber", "second_party")

# Maps the twelve captured fields from their topic message names to column names.
WIRE_NAMES = {
    "timestamp": "event_time",
    "sourceIP": "source_ip",
    "destIP": "dest_ip",
    "sourceHostname": "source_hostname",
    "destHostname": "dest_hostname",
    "sourceMAC": "source_mac",
    "destMAC": "dest_mac",
    "protocols": "protocol",
    "sourcePort": "source_port",
    "destPort": "dest_port",
    "ipProto": "ip_proto",
    "frameLen": "frame_len",
}
CAPTURED_FIELDS = tuple(WIRE_NAMES.values())

# Columns that distinguish a high-traffic host's packets, including resent ones. Each ingestion stage has a subset.
PACKET_IDENTITY_COLUMNS = (
    "seq",
    "message_id",
    "line_id",
    "capture_ms",
    "event_time",
    "frame_len",
)


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `fields` as nullable columns."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


PACKET_FIELDS = struct(
    event_time=TIME,
    source_ip=TEXT,
    dest_ip=TEXT,
    source_hostname=TEXT,
    dest_hostname=TEXT,
    source_mac=TEXT,
    dest_mac=TEXT,
    protocol=TEXT,
    source_port=TEXT,
    dest_port=TEXT,
    ip_proto=TEXT,
    frame_len=INT,
)
PACKETS = struct(struct(seq=LONG, arrival_time=TIME), PACKET_FIELDS)
PACKET_MESSAGES = struct(message_id=LONG, arrival_time=TIME, payload=TEXT)
CAPTURE_LINES = struct(line_id=LONG, sniffer=TEXT, raw_line=TEXT)
SUBSCRIBERS = struct(ip=TEXT, subscriber=TEXT, machine_id=TEXT, mac=TEXT)
REVERSE_DNS = struct(ip=TEXT, hostname=TEXT)

SUBSCRIBER_STATS = struct(
    record_timestamp=TIME,
    subscriber=TEXT,
    second_party=TEXT,
    bytes=LONG,
    last_seen=TIME,
)
# Stored rows also record their grain (minute or compacted hour) and how many minute rows they aggregate.
STORED_STATS = struct(SUBSCRIBER_STATS, grain=TEXT, source_rows=LONG)
MINUTE_GRAIN = {"grain": "minute", "source_rows": 1}
GLOBAL_STATS = struct(
    record_timestamp=TIME, second_party=TEXT, packets=LONG, bytes=LONG, last_seen=TIME
)
TRAFFIC_ANOMALIES = struct(
    record_timestamp=TIME,
    detection_time=TIME,
    subscriber=TEXT,
    second_party=TEXT,
    anomaly_type=TEXT,
    severity=TEXT,
    anomaly_score=DOUBLE,
    current_value=LONG,
    baseline_value=DOUBLE,
    description=TEXT,
)

AUDIO_CLIPS = struct(
    upload_id=LONG,
    upload_timestamp=TIME,
    filename=TEXT,
    content_type=TEXT,
    metadata=TEXT,
    audio_bytes=BINARY,
)
SEGMENTS = ArrayType(
    struct(start_seconds=DOUBLE, end_seconds=DOUBLE, segment_text=TEXT)
)
CLIP_DETAILS = struct(
    doc_id=TEXT,
    filename=TEXT,
    transcription=TEXT,
    lang=TEXT,
    duration=DOUBLE,
    upload_timestamp=TIME,
)
AUDIO_CORPUS = struct(
    CLIP_DETAILS, metadata=TEXT, text_embedding=VECTOR, audio_embedding=VECTOR
)
STORED_CORPUS = struct(
    CLIP_DETAILS,
    metadata=MapType(TEXT, TEXT),
    text_embedding=VECTOR,
    audio_embedding=VECTOR,
)
SEARCH_REQUESTS = struct(
    request_id=LONG,
    query_text=TEXT,
    text_embedding=VECTOR,
    audio_embedding=VECTOR,
    sample_bytes=BINARY,
    top_k=INT,
    text_weight=DOUBLE,
    audio_weight=DOUBLE,
)
DOCUMENTS = struct(doc_id=LONG, text=TEXT)

SQL_QUESTIONS = struct(question_id=LONG, asked_at=TIME, question=TEXT, completion=TEXT)

TABLE_SCHEMAS = {
    "packets": PACKETS,
    "packet_messages": PACKET_MESSAGES,
    "capture_lines": CAPTURE_LINES,
    "subscribers": SUBSCRIBERS,
    "reverse_dns": REVERSE_DNS,
    "subscriber_stats": SUBSCRIBER_STATS,
    "global_stats": GLOBAL_STATS,
    "traffic_anomalies": TRAFFIC_ANOMALIES,
    "audio_clips": AUDIO_CLIPS,
    "audio_corpus": AUDIO_CORPUS,
    "search_requests": SEARCH_REQUESTS,
    "documents": DOCUMENTS,
    "sql_questions": SQL_QUESTIONS,
}
