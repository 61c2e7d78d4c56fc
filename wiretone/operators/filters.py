"""Packet filters and predicates. The predicates never evaluate to null, so they are safe to negate."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wiretone.functions.times import MICROS, micros_between
from wiretone.schemas import UNKNOWN

# Protocol stacks for network control traffic. Matching is exact, so longer stacks are treated as regular traffic.
CONTROL_STACKS = (
    "eth:ethertype:ip:udp:mdns",
    "eth:ethertype:ip:udp:dns",
    "eth:ethertype:ip:udp:dhcp",
    "eth:ethertype:ip:icmp",
    "eth:ethertype:ipv6:udp:dhcpv6",
    "eth:ethertype:ipv6:udp:mdns",
    "eth:ethertype:ipv6:icmpv6",
    "eth:ethertype:ipv6:ipv6.hopopts:icmpv6",
    "eth:ethertype:arp",
)

# Maximum delay between capture and arrival for a packet to be considered on time.
ALLOWED_LAG_SECONDS = 120


def _is_one_of(column: str, values: Collection[str]) -> Column:
    return col(column).isNotNull() & col(column).isin(list(values))


def matches_hosts(hosts: Collection[str]) -> Column:
    """Return whether the source or destination IP is in `hosts`."""
    return _is_one_of("source_ip", hosts) | _is_one_of("dest_ip", hosts)


def is_control(stacks: Collection[str] = CONTROL_STACKS) -> Column:
    """Return whether the packet is network control traffic. False if the protocol is missing."""
    return _is_one_of("protocol", stacks)


def is_valid() -> Column:
    """Return whether the packet has non-null source and destination MAC addresses and a positive frame length."""
    length = col("frame_len")
    return (
        col("source_mac").isNotNull()
        & col("dest_mac").isNotNull()
        & length.isNotNull()
        & (length > 0)
    )


def lag_micros() -> Column:
    """Return the delay from capture to arrival in microseconds, or null if the capture time is missing."""
    return micros_between("event_time", "arrival_time")


def is_on_time(allowed_lag: int = ALLOWED_LAG_SECONDS) -> Column:
    """Return whether the packet arrived between 0 and `allowed_lag` seconds after capture, inclusive."""
    return col("event_time").isNotNull() & lag_micros().between(0, allowed_lag * MICROS)


def is_late(allowed_lag: int = ALLOWED_LAG_SECONDS) -> Column:
    """Return whether the packet arrived more than `allowed_lag` seconds after capture."""
    return col("event_time").isNotNull() & (lag_micros() > allowed_lag * MICROS)


def exclude_hosts(packets: DataFrame, hosts: Collection[str]) -> DataFrame:
    """Drop packets to or from `hosts`, typically the monitoring machines."""
    return packets.filter(~matches_hosts(hosts))


def exclude_protocols(
    packets: DataFrame, stacks: Collection[str] = CONTROL_STACKS
) -> DataFrame:
    """Drop network control traffic."""
    return packets.filter(~is_control(stacks))


def valid_packets(packets: DataFrame) -> DataFrame:
    """Filter to packets that are valid for aggregation by MAC address."""
    return packets.filter(is_valid())


def known_subscribers(traffic: DataFrame) -> DataFrame:
    """Drop attributed packets whose subscriber is unknown."""
    return traffic.filter(col("subscriber") != UNKNOWN)
