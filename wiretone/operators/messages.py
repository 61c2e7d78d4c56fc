"""Serialization and parsing of topic messages, with one flat JSON object per packet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    from_json,
    get,
    lit,
    to_json,
    transform,
    when,
)

from wiretone.functions import strict_json
from wiretone.functions.binding import let, with_column_once
from wiretone.functions.text import to_int32
from wiretone.functions.times import from_epoch_millis
from wiretone.schemas import (
    CAPTURED_FIELDS,
    PACKET_FIELDS,
    PACKET_MESSAGES,
    TEXT,
    WIRE_NAMES,
    struct,
)

STATUS_OK = "ok"
DECODED_MESSAGES = struct(PACKET_MESSAGES, PACKET_FIELDS, status=TEXT)

# Read every field as a string because producers send lengths quoted and ports unquoted.
_MESSAGE_SCHEMA = struct(**dict.fromkeys(WIRE_NAMES, TEXT))


def encode_messages(packets: DataFrame) -> DataFrame:
    """Serialize each flat packet to a JSON `payload`, using the `capture_ms` string as the timestamp."""
    columns = {**WIRE_NAMES, "timestamp": "capture_ms"}
    message = F.struct(
        *(col(column).alias(wire_name) for wire_name, column in columns.items())
    )
    return packets.select(to_json(message).alias("payload"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each message, adding the twelve packet fields and a `status`.

    The status is 'ok' or an error code: 'not_json_object', 'nested_field' or 'bad_frame_len'. Only malformed messages
    keep their `payload`. Unknown fields are ignored and missing fields are null. An invalid timestamp yields a null
    `event_time` but does not mark the message as malformed.
    """
    payload = col("payload")
    wire_values = let(
        strict_json.parse_object(payload, _MESSAGE_SCHEMA),
        lambda message: _exact_values(payload, message),
    )
    fields = {
        name: get("_wire.values", index) for index, name in enumerate(CAPTURED_FIELDS)
    }
    frame_len = fields["frame_len"]
    status = (
        when(col("_wire").isNull(), "not_json_object")
        .when(col("_wire.nested"), "nested_field")
        .when((frame_len != "") & to_int32(frame_len).isNull(), "bad_frame_len")
        .otherwise(STATUS_OK)
    )
    decoded = {
        "payload": when(status != STATUS_OK, payload),
        **fields,
        "event_time": from_epoch_millis(fields["event_time"]),
        "frame_len": to_int32(frame_len),
        "status": status,
    }
    return (
        with_column_once(messages, "_wire", wire_values)
        .withColumns(decoded)
        .drop("_wire")
    )


def filter_well_formed(decoded: DataFrame) -> DataFrame:
    """Return successfully decoded packets without the `payload` and `status` columns."""
    return decoded.filter(col("status") == STATUS_OK).drop("payload", "status")


def filter_malformed(decoded: DataFrame) -> DataFrame:
    """Return malformed messages with their raw payload and the error code in `status`."""
    return decoded.filter(col("status") != STATUS_OK).drop(*CAPTURED_FIELDS)


def parse_packets(messages: DataFrame) -> DataFrame:
    """Replace `payload` with typed packet fields and drop malformed messages."""
    return filter_well_formed(decode_messages(messages))


def _exact_values(payload: Column, message: Column) -> Column:
    """Return the twelve fields as strings and a nested-value flag, reparsing the payload only if any is ambiguous."""

    def extract_values(parsed: Column) -> Column:
        return array(*(parsed[name] for name in WIRE_NAMES))

    def build_result(values: Column, has_nested: Column) -> Column:
        return F.struct(values.alias("values"), has_nested.alias("nested"))

    def decode_reparsed(reparsed: Column) -> Column:
        values = extract_values(reparsed)
        return build_result(
            transform(values, strict_json.scalar_text),
            exists(values, strict_json.is_container),
        )

    initial_values = extract_values(message)
    reparsed_result = let(
        from_json(strict_json.disambiguate(payload), _MESSAGE_SCHEMA), decode_reparsed
    )
    is_ambiguous = strict_json.any_ambiguous(initial_values)
    return when(is_ambiguous, reparsed_result).when(
        message.isNotNull(), build_result(initial_values, lit(False))
    )
