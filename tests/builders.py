"""Builders for small test inputs. All names, addresses and texts are synthetic."""

import json
import struct
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wiretone import schemas

START = datetime(2025, 3, 10, tzinfo=UTC)
TLS = "eth:ethertype:ip:tcp:tls"
DEVICES = [
    {
        "ip": "10.0.0.1",
        "subscriber": "ada",
        "machine_id": "laptop",
        "mac": "02:00:00:00:00:01",
    },
    {
        "ip": "10.0.0.2",
        "subscriber": "bo",
        "machine_id": "phone",
        "mac": "02:00:00:00:00:02",
    },
    {"ip": "10.0.0.3"},
]


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dictionaries, filling omitted columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def collect_dicts(rows: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect the rows as dictionaries, sorted by `sort_columns` if given."""
    table = rows.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by the first column."""
    return [
        tuple(row.values()) for row in collect_dicts(rows.select(*columns), columns[0])
    ]


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def make_packet(seconds: float, lag: float = 0, **fields: object) -> dict:
    """Build a 100-byte outbound packet with its event time at `seconds`, arriving `lag` seconds later."""
    return {
        "arrival_time": timestamp_at(seconds + lag),
        "event_time": timestamp_at(seconds),
        "source_ip": "10.0.0.1",
        "dest_ip": "203.0.113.9",
        "source_hostname": "10.0.0.1",
        "dest_hostname": "far.example",
        "source_mac": "02:00:00:00:00:01",
        "dest_mac": "02:00:00:00:00:ff",
        "protocol": TLS,
        "source_port": "40000",
        "dest_port": "443",
        "ip_proto": "6",
        "frame_len": 100,
        **fields,
    }


def packets(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a packets DataFrame, assigning `seq` in input order."""
    return make_df(
        spark, schemas.PACKETS, [{"seq": seq, **row} for seq, row in enumerate(rows)]
    )


def message(row: dict) -> dict:
    """Serialize a packet as a topic message with a JSON payload."""
    payload = {name: row[column] for name, column in schemas.WIRE_NAMES.items()}
    payload["timestamp"] = row["event_time"] and str(
        round(row["event_time"].timestamp() * 1000)
    )
    return {"arrival_time": row["arrival_time"], "payload": json.dumps(payload)}


def make_messages(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a messages DataFrame, assigning `message_id` in input order."""
    return make_df(
        spark,
        schemas.PACKET_MESSAGES,
        [{"message_id": i, **row} for i, row in enumerate(rows)],
    )


def registry(spark: SparkSession) -> DataFrame:
    """Create a subscriber registry with two fully populated devices and one that has only an IP address."""
    return make_df(spark, schemas.SUBSCRIBERS, DEVICES)


def make_subscriber_stat(
    seconds: float,
    num_bytes: int = 100,
    subscriber: str = "ada",
    second_party: str = "far.example",
) -> dict:
    """Build a subscriber statistics record."""
    return {
        "record_timestamp": timestamp_at(seconds),
        "subscriber": subscriber,
        "second_party": second_party,
        "bytes": num_bytes,
        "last_seen": timestamp_at(seconds - 1),
    }


def stats(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a subscriber statistics DataFrame."""
    return make_df(spark, schemas.SUBSCRIBER_STATS, rows)


def make_anomaly(seconds: float, **fields: object) -> dict:
    """Build an anomaly record in its stored format."""
    return {
        "record_timestamp": timestamp_at(seconds),
        "detection_time": timestamp_at(seconds),
        "subscriber": "ada",
        "second_party": "far.example",
        "anomaly_type": "TRAFFIC_SPIKE",
        "severity": "CRITICAL",
        "anomaly_score": 5.0,
        "current_value": 500,
        "baseline_value": 100.0,
        "description": "surge",
        **fields,
    }


def make_sine_wave(
    frequency_hz: float, seconds: float = 0.3, rate: int = 16_000, loudness: float = 0.5
) -> np.ndarray:
    """Generate a sine wave with amplitude `loudness`, where 1 is full scale."""
    return loudness * np.sin(
        2 * np.pi * frequency_hz * np.arange(round(seconds * rate)) / rate
    )


def wave_file(
    sound: np.ndarray,
    rate: int = 16_000,
    bits: int = 16,
    encoding: int = 1,
    extra: bytes = b"",
) -> bytes:
    """Encode samples in [-1, 1] (one column per channel) as a WAV file, with `extra` chunks before the data chunk."""
    channels = 1 if sound.ndim == 1 else sound.shape[1]
    width = bits // 8
    quantized = np.round(sound.ravel() * 2 ** (bits - 1)).astype("<i8") + (
        128 if bits == 8 else 0
    )
    data = quantized.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()
    fmt_chunk = struct.pack(
        "<HHIIHH",
        encoding,
        channels,
        rate,
        rate * channels * width,
        channels * width,
        bits,
    )
    body = (
        b"WAVEfmt "
        + struct.pack("<I", 16)
        + fmt_chunk
        + extra
        + b"data"
        + struct.pack("<I", len(data))
        + data
    )
    return b"RIFF" + struct.pack("<I", len(body)) + body


def uploads(spark: SparkSession, rows: list[bytes | dict]) -> DataFrame:
    """Create an audio uploads DataFrame with sequential IDs. Each row is raw bytes or a dictionary of column values."""
    records = [
        {
            "upload_id": i,
            "upload_timestamp": timestamp_at(i),
            "filename": "clip.wav",
            "content_type": "audio/wav",
        }
        | (row if isinstance(row, dict) else {"audio_bytes": row})
        for i, row in enumerate(rows)
    ]
    return make_df(spark, schemas.AUDIO_CLIPS, records)


def make_audio_corpus(spark: SparkSession, embeddings: np.ndarray) -> DataFrame:
    """Create an audio corpus with one document per row of `embeddings`."""
    rows = [
        {"doc_id": f"d{n:05}", "audio_embedding": list(vector)}
        for n, vector in enumerate(embeddings)
    ]
    return make_df(spark, schemas.AUDIO_CORPUS, rows)
