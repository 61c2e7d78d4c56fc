"""Running packet and byte totals, emitted for every packet and never reset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros

from wiretone.functions.text import or_default
from wiretone.operators.rollups import packet_bytes
from wiretone.plans.ordered import running_sums

SUBSCRIBER_KEYS = ("subscriber", "protocol")
PROTOCOL_KEYS = ("protocol",)


def prepare_for_totals(packets: DataFrame) -> DataFrame:
    """Default a missing `protocol` to '' and copy `event_time` to `last_seen`."""
    return packets.withColumns(
        {"protocol": or_default("protocol", ""), "last_seen": col("event_time")}
    )


def running_subscriber_totals(
    traffic: DataFrame, packet_id: str = "seq", row_count: int | None = None
) -> DataFrame:
    """Return running totals by subscriber and protocol, with one row per attributed packet.

    Packets are ordered by arrival time and then `packet_id`. Passing `row_count` avoids an extra scan of the input.
    """
    value_cols = (
        "traffic_type",
        "packet_count",
        "total_bytes",
        "last_seen",
        "source_hostname",
        "dest_hostname",
    )
    return _running_totals(traffic, SUBSCRIBER_KEYS, packet_id, row_count).select(
        packet_id, *SUBSCRIBER_KEYS, *value_cols
    )


def running_protocol_totals(
    packets: DataFrame, packet_id: str = "seq", row_count: int | None = None
) -> DataFrame:
    """Return network-wide running totals by protocol for each packet, accumulated by arrival time and `packet_id`."""
    return _running_totals(packets, PROTOCOL_KEYS, packet_id, row_count).select(
        packet_id,
        lit("global").alias("aggregation_type"),
        "protocol",
        "packet_count",
        "total_bytes",
        "last_seen",
    )


def _running_totals(
    packets: DataFrame, keys: Sequence[str], packet_id: str, row_count: int | None
) -> DataFrame:
    arrival_order = [unix_micros("arrival_time"), col(packet_id)]
    increments = {"packet_count": lit(1), "total_bytes": packet_bytes()}
    return running_sums(
        prepare_for_totals(packets), keys, arrival_order, increments, row_count
    )
