"""Reverse DNS resolution implemented as a join, avoiding a network call per packet."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    nullif,
    when,
)

from wiretone.plans.sizing import fits_broadcast
from wiretone.plans.workspace import materialize
from wiretone.schemas import PACKET_IDENTITY_COLUMNS

# Number of most frequent IPs to always broadcast. This bounds skew: no other IP exceeds 1 / HOT_ADDRESSES of lookups.
HOT_ADDRESSES = 10_000

_ENDPOINTS = ("source", "dest")


def resolve_hostnames(
    packets: DataFrame, reverse_dns: DataFrame, skip_prefixes: Collection[str] = ()
) -> DataFrame:
    """Replace source and destination hostnames that equal their IP with its lexicographically smallest known name.

    Failed lookups (null or empty) and IPs that start with one of `skip_prefixes` are ignored.

    A lookup table too large to broadcast is first filtered to the packets' unresolved IPs, which often makes it fit.
    Otherwise the most frequent IPs are broadcast and only packets that remain unresolved are shuffled. Streams cannot
    be counted in advance, so all their unresolved packets are shuffled and Spark handles any skewed keys.
    """
    valid_dns = reverse_dns.filter((col("ip") != "") & (col("hostname") != ""))
    for prefix in skip_prefixes:
        valid_dns = valid_dns.filter(~col("ip").startswith(prefix))
    names = valid_dns.groupBy(col("ip").alias("_ip")).agg(
        F.min("hostname").alias("_name")
    )
    ips = {side: col(f"{side}_ip") for side in _ENDPOINTS}
    join_keys = {
        f"_{side}": when((col(f"{side}_hostname") == ip) & (ip != ""), ip)
        for side, ip in ips.items()
    }
    keyed = packets.withColumns(join_keys)

    can_broadcast = fits_broadcast(names)
    if not can_broadcast and not packets.isStreaming:
        ip_counts = (
            keyed.select(explode(array(*join_keys)).alias("_ip"))
            .dropna()
            .groupBy("_ip")
            .count()
        )
        names = materialize(
            ip_counts.join(names, "_ip", "left").withColumnRenamed("count", "_asks"),
            "wanted-names",
        )
        if not (can_broadcast := fits_broadcast(names)):
            keyed = _join_hostnames(
                keyed,
                broadcast(names.orderBy(desc("_asks"), "_ip").limit(HOT_ADDRESSES)),
            )
    if can_broadcast:
        return _join_hostnames(keyed, broadcast(names)).select(packets.columns)
    is_unresolved = coalesce(*join_keys).isNotNull()
    return (
        keyed.filter(~is_unresolved)
        .union(_join_hostnames(keyed.filter(is_unresolved), names, scatter=True))
        .select(packets.columns)
    )


def _join_hostnames(
    packets: DataFrame, names: DataFrame, scatter: bool = False
) -> DataFrame:
    """Fill in hostnames from `names` and set matched join keys to null so they are not looked up again.

    With `scatter`, null join keys are replaced by a per-packet salt to avoid skew in the shuffle.
    """
    salt = F.hash(
        *(name for name in PACKET_IDENTITY_COLUMNS if name in packets.columns), lit(0)
    ).cast("string")
    for side in _ENDPOINTS:
        address = col(f"_{side}")
        hostname = f"{side}_hostname"
        joined = packets.join(
            names,
            (coalesce(address, salt) if scatter else address) == col("_ip"),
            "left",
        )
        name = coalesce(when(address.isNotNull(), col("_name")), hostname)
        packets = joined.withColumns(
            {hostname: name, f"_{side}": nullif(address, "_ip")}
        ).select(packets.columns)
    return packets
