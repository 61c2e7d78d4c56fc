"""Parse raw packet capture logs into flat packet records.

A log mixes packet records in tshark's EK JSON format with index, status and malformed lines. Each line is parsed once
against a minimal schema; only the few with an ambiguous result fall back to field-by-field parsing.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    exists,
    get,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    size,
    transform_values,
    try_element_at,
    when,
    zip_with,
)

from wiretone.functions import strict_json
from wiretone.functions.binding import let, with_column_once
from wiretone.functions.text import or_default, strip, to_int32
from wiretone.functions.times import from_epoch_millis
from wiretone.operators.filters import exclude_hosts
from wiretone.operators.hostnames import resolve_hostnames
from wiretone.schemas import TEXT, struct

# Fields to extract from each protocol layer, mapping tshark field names to internal names.
LAYER_FIELDS = {
    "frame": {"frame_frame_len": "frame_len", "frame_frame_protocols": "protocol"},
    "eth": {"eth_eth_src": "source_mac", "eth_eth_dst": "dest_mac"},
    "ip": {
        "ip_ip_src": "source_ip",
        "ip_ip_dst": "dest_ip",
        "ip_ip_src_host": "source_hostname",
        "ip_ip_dst_host": "dest_hostname",
        "ip_ip_proto": "ip_proto",
    },
    "tcp": {"tcp_tcp_srcport": "tcp_source", "tcp_tcp_dstport": "tcp_dest"},
    "udp": {"udp_udp_srcport": "udp_source", "udp_udp_dstport": "udp_dest"},
}
_FIELDS = [
    (layer, key, name)
    for layer, fields in LAYER_FIELDS.items()
    for key, name in fields.items()
]
_LAYERS_SCHEMA = struct(
    **{
        layer: struct(**dict.fromkeys(fields, TEXT))
        for layer, fields in LAYER_FIELDS.items()
    }
)
_LINE_SCHEMA = struct(index=TEXT, timestamp=TEXT, layers=_LAYERS_SCHEMA)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Replace `raw_line` with its `line_kind`: blank, not_json, index, no_layers, bad_field or packet."""
    return _parse_lines(lines).drop("_record")


def flatten_capture(lines: DataFrame) -> DataFrame:
    """Filter to packet lines and flatten `raw_line` into twelve non-null columns.

    The capture time remains a string, in `capture_ms`. Missing hostnames default to the IP. Ports are read from the TCP
    layer whenever it is non-empty, even if it has no port fields, and from the UDP layer otherwise.
    """
    is_tcp = col("_record.over_tcp")
    string_cols = {
        "capture_ms": col("_record.timestamp"),
        "source_ip": _get_field("source_ip"),
        "dest_ip": _get_field("dest_ip"),
        "source_hostname": coalesce(
            _get_field("source_hostname"), _get_field("source_ip")
        ),
        "dest_hostname": coalesce(_get_field("dest_hostname"), _get_field("dest_ip")),
        "source_mac": _get_field("source_mac"),
        "dest_mac": _get_field("dest_mac"),
        "protocol": _get_field("protocol"),
        "source_port": when(is_tcp, _get_field("tcp_source")).otherwise(
            _get_field("udp_source")
        ),
        "dest_port": when(is_tcp, _get_field("tcp_dest")).otherwise(
            _get_field("udp_dest")
        ),
        "ip_proto": _get_field("ip_proto"),
    }
    packet_lines = _parse_lines(lines).filter(col("line_kind") == "packet")
    return packet_lines.select(
        *lines.drop("raw_line").columns,
        *(or_default(column, "").alias(name) for name, column in string_cols.items()),
        or_default(to_int32(_get_field("frame_len")), 0).alias("frame_len"),
    )


def packets_to_publish(
    lines: DataFrame, reverse_dns: DataFrame, excluded_hosts: Collection[str]
) -> DataFrame:
    """Flatten packet lines, drop traffic to or from `excluded_hosts`, and resolve hostnames."""
    return resolve_hostnames(
        exclude_hosts(flatten_capture(lines), excluded_hosts), reverse_dns
    )


def with_event_time(packets: DataFrame) -> DataFrame:
    """Replace the `capture_ms` string with an `event_time` timestamp, which is null for invalid values."""
    return packets.withColumn("event_time", from_epoch_millis(col("capture_ms"))).drop(
        "capture_ms"
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    line = col("raw_line")
    parsed = with_column_once(
        lines, "_json", strict_json.parse_object(line, _LINE_SCHEMA)
    )
    records = with_column_once(
        parsed,
        "_record",
        coalesce(_parse_record_fast(line), _parse_record_fallback(strip(line))),
    )
    kind = col("_record.kind")
    frame_len = _get_field("frame_len")
    has_invalid_length = (
        (kind == "packet") & (frame_len != "") & to_int32(frame_len).isNull()
    )
    line_kind = when(has_invalid_length, "bad_field").otherwise(kind)
    return records.withColumn("line_kind", line_kind).drop("raw_line", "_json")


def _record_struct(
    kind: Column, timestamp: Column, values: Column, is_tcp: Column
) -> Column:
    """Build the struct for a parsed line. `values` follows the order of `_FIELDS`."""
    return F.struct(
        kind.alias("kind"),
        timestamp.alias("timestamp"),
        values.alias("values"),
        is_tcp.alias("over_tcp"),
    )


def _get_field(field_name: str) -> Column:
    return get("_record.values", [name for _, _, name in _FIELDS].index(field_name))


def _parse_record_fast(line: Column) -> Column:
    """Parse a typical index or packet line, returning null if the minimal schema may have lost information."""
    timestamp = col("_json.timestamp")
    tcp = col("_json.layers.tcp")
    values = array(*(f"_json.layers.{layer}.{key}" for layer, key, _ in _FIELDS))
    is_index = col("_json.index").isNotNull()
    # The schema cannot distinguish a null field from a missing one, or a layer of unknown keys from an empty one.
    may_have_explicit_null = line.contains("null") & line.rlike(
        rf'"(?:index|{"|".join(LAYER_FIELDS)})"\s*:\s*null|\\'
    )
    may_have_unknown_keys = tcp.isNotNull() & tcp["tcp_tcp_srcport"].isNull()
    has_ambiguous_value = strict_json.any_ambiguous(array_append(values, timestamp))
    is_packet = col("_json.layers.frame").isNotNull() & ~(
        may_have_explicit_null | may_have_unknown_keys | has_ambiguous_value
    )
    kind = when(is_index, "index").otherwise("packet")
    return when(
        is_index | is_packet, _record_struct(kind, timestamp, values, tcp.isNotNull())
    )


def _parse_record_fallback(line: Column) -> Column:
    """Parse an arbitrary line by reading each nesting level as a map, which preserves all keys."""
    layer_names = array(*map(lit, LAYER_FIELDS))

    def parse_members(members: Column) -> Column:
        layers = strict_json.get_member(members, "layers")
        known_layers = map_filter(
            strict_json.parse_nested_members(layers),
            lambda name, _: array_contains(layer_names, name),
        )
        parsed_layers = transform_values(
            known_layers, lambda _, text: strict_json.parse_nested_members(text)
        )
        return let(
            strict_json.deduplicate_members(parsed_layers),
            lambda layer_map: build_record(members, layers, layer_map),
        )

    def build_record(members: Column, layers: Column, layer_map: Column) -> Column:
        def extract_field(layer: Column, key: Column) -> Column:
            # Treat arrays and objects as missing, except in the frame length, where they must invalidate the line.
            value = strict_json.get_member(try_element_at(layer_map, layer), key)
            return when(key == "frame_frame_len", value).otherwise(
                strict_json.scalar_text(value)
            )

        kind = (
            when(line == "", "blank")
            .when(members.isNull(), "not_json")
            .when(map_contains_key(members, "index"), "index")
            .when(layers.isNull() | (layers == "{}"), "no_layers")
            .when(
                layer_map.isNull()
                | exists(map_values(layer_map), lambda layer: layer.isNull()),
                "bad_field",
            )
            .otherwise("packet")
        )
        values = zip_with(
            lit([layer for layer, _, _ in _FIELDS]),
            lit([key for _, key, _ in _FIELDS]),
            extract_field,
        )
        is_tcp = size(try_element_at(layer_map, lit("tcp"))) > 0
        return _record_struct(
            kind,
            strict_json.scalar_text(strict_json.get_member(members, "timestamp")),
            values,
            is_tcp,
        )

    is_object = strict_json.parse_object(line).isNotNull()
    return let(
        when(
            is_object, strict_json.parse_nested_members(strict_json.disambiguate(line))
        ),
        parse_members,
    )
