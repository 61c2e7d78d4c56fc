"""Data quality reports on archived packets: filter drop counts, arrival lag and device registry gaps."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    lower,
    when,
)

from wiretone.functions.text import or_default
from wiretone.functions.times import HOUR, MINUTE, floor_time
from wiretone.operators import filters
from wiretone.operators.rollups import packet_totals
from wiretone.plans.lookups import lookup_join


def filter_audit(packets: DataFrame, excluded_hosts: Collection[str]) -> DataFrame:
    """Count, per protocol stack, the packets each filter would drop independently and those that pass all three."""
    drop_conditions = {
        "host_dropped": filters.matches_hosts(excluded_hosts),
        "control_dropped": filters.is_control(),
        "invalid_dropped": ~filters.is_valid(),
    }
    passes_filters = ~greatest(*drop_conditions.values())
    return packets.groupBy(or_default("protocol", "").alias("protocol")).agg(
        count("*").alias("packets"),
        *(
            count_if(is_dropped).alias(name)
            for name, is_dropped in drop_conditions.items()
        ),
        count_if(passes_filters).alias("kept_packets"),
        F.sum(when(passes_filters, col("frame_len")).otherwise(0)).alias("kept_bytes"),
    )


def arrival_lag_report(
    packets: DataFrame, allowed_lag: int = filters.ALLOWED_LAG_SECONDS
) -> DataFrame:
    """Count, per arrival hour, the packets that event-time windowing would drop or assign to a different minute."""
    lag = filters.lag_micros()
    return packets.groupBy(floor_time("arrival_time", HOUR).alias("hour_start")).agg(
        count("*").alias("packets"),
        count_if(lag.isNull()).alias("no_time"),
        count_if(lag < 0).alias("early"),
        count_if(filters.is_on_time(allowed_lag)).alias("on_time"),
        count_if(filters.is_late(allowed_lag)).alias("late"),
        count_if(
            floor_time("event_time", MINUTE) != floor_time("arrival_time", MINUTE)
        ).alias("other_minute"),
        floor(F.max(lag) / 1_000).alias("max_lag_ms"),
    )


def registry_gaps(
    packets: DataFrame, subscribers: DataFrame, local_prefix: str = "10."
) -> DataFrame:
    """Find local senders missing from the registry ('unregistered') or registered with another MAC ('mac_mismatch').

    Packets are aggregated by source IP and MAC address before joining to the registry.
    """
    senders = (
        packets.filter(
            col("source_ip").startswith(local_prefix) & (col("source_mac") != "")
        )
        .groupBy("source_ip", lower("source_mac").alias("seen_mac"))
        .agg(*packet_totals())
    )
    device_lookup = subscribers.select(
        col("ip").alias("source_ip"),
        "subscriber",
        col("mac").alias("registered_mac"),
        lit(True).alias("listed"),
    )
    is_mac_mismatch = (col("registered_mac") != "") & (
        lower("registered_mac") != col("seen_mac")
    )
    finding = when(col("listed").isNull(), "unregistered").when(
        is_mac_mismatch, "mac_mismatch"
    )
    return (
        lookup_join(
            senders, device_lookup, ["source_ip"], spread_by=["seen_mac"], salts=2
        )
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
        .select(
            "source_ip",
            "seen_mac",
            "finding",
            "subscriber",
            "registered_mac",
            "packets",
            "bytes",
            "last_seen",
        )
    )
