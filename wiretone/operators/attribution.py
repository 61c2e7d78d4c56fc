"""Attribute packets to subscribers by joining their source and destination IPs to the device registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from wiretone.functions.text import or_default
from wiretone.functions.times import floor_time
from wiretone.operators.filters import exclude_protocols
from wiretone.plans.lookups import lookup_join
from wiretone.plans.sizing import fits_broadcast
from wiretone.schemas import PACKET_IDENTITY_COLUMNS, UNKNOWN


def attribute_traffic(packets: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Add the subscriber, device, traffic direction and second party to each packet.

    Traffic between two registered devices is 'internal' and is attributed only to the sender, with the receiving
    subscriber as the second party. If one endpoint is registered, the traffic is 'out' or 'in', and the second party is
    the other endpoint's hostname, falling back to its IP. If neither is registered, all added columns are 'unknown'.
    """
    source, dest = col("_source"), col("_dest")
    source_matched = source.isNotNull()
    dest_matched = dest.isNotNull()
    device = coalesce(source, dest)
    direction = (
        when(source_matched & dest_matched, "internal")
        .when(source_matched, "out")
        .when(dest_matched, "in")
    )
    second_party = (
        when(source_matched & dest_matched, dest["subscriber"])
        .when(source_matched, coalesce("dest_hostname", "dest_ip"))
        .when(dest_matched, coalesce("source_hostname", "source_ip"))
    )
    attribution_cols = {
        "subscriber": or_default(device["subscriber"], UNKNOWN),
        "subscriber_machine": when(
            source_matched | dest_matched, device["machine_id"]
        ).otherwise(UNKNOWN),
        "subscriber_mac": when(source_matched | dest_matched, device["mac"]).otherwise(
            UNKNOWN
        ),
        "traffic_type": direction.otherwise(UNKNOWN),
        "second_party": or_default(second_party, UNKNOWN),
    }
    return (
        _with_devices(packets, subscribers)
        .withColumns(attribution_cols)
        .drop("_source", "_dest")
    )


def attribute_first_match(packets: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Attribute each packet to its source if registered, otherwise its destination. No second party is added."""
    source, dest = col("_source"), col("_dest")
    device = coalesce(source, dest)
    attribution_cols = {
        "subscriber": or_default(device["subscriber"], UNKNOWN),
        "subscriber_machine": or_default(device["machine_id"], UNKNOWN),
        "subscriber_mac": or_default(device["mac"], ""),
        "traffic_type": when(source.isNotNull(), "out")
        .when(dest.isNotNull(), "in")
        .otherwise(UNKNOWN),
    }
    return (
        _with_devices(packets, subscribers)
        .withColumns(attribution_cols)
        .drop("_source", "_dest")
    )


def user_traffic(packets: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Return the attributed packets used for statistics, excluding network control traffic."""
    return attribute_traffic(exclude_protocols(packets), subscribers)


def user_flows(
    packets: DataFrame, subscribers: DataFrame, bucket_seconds: int
) -> DataFrame:
    """Return user traffic at `Grain.FLOW`, for batch jobs that only aggregate over multiples of `bucket_seconds`.

    Flows are not necessarily fully aggregated. Pre-aggregation costs a shuffle, so it is applied only when the registry
    is too large to broadcast and the joins would otherwise shuffle every packet twice.
    """
    endpoint_cols = "source_ip", "dest_ip", "source_hostname", "dest_hostname"
    metrics = lit(1).cast("long").alias("packets"), col("frame_len").cast("long")
    flows = exclude_protocols(packets).select(
        *endpoint_cols, *metrics, col("event_time").alias("first_seen"), "event_time"
    )
    if not fits_broadcast(subscribers):
        agg_fns = {
            "packets": F.sum,
            "frame_len": F.sum,
            "first_seen": F.min,
            "event_time": F.max,
        }
        grouped = flows.groupBy(
            floor_time("event_time", bucket_seconds), *endpoint_cols
        )
        flows = grouped.agg(
            *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
        ).select(flows.columns)
    return attribute_traffic(flows, subscribers)


def _with_devices(packets: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Add each endpoint's registry entry as a `_source` or `_dest` struct, which is null for unregistered IPs."""
    for endpoint in ("source", "dest"):
        device_lookup = subscribers.select(
            col("ip").alias(f"{endpoint}_ip"),
            struct("subscriber", "machine_id", "mac").alias(f"_{endpoint}"),
        )
        packets = lookup_join(
            packets,
            device_lookup,
            [f"{endpoint}_ip"],
            spread_by=PACKET_IDENTITY_COLUMNS,
        )
    return packets
