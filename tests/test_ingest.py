"""Tests for parsing capture lines and topic messages. All malformed JSON here is synthetic."""

import json
import random
import re

from tests.builders import (
    timestamp_at,
    make_df,
    make_messages,
    make_packet,
    packets,
    get_physical_plan,
    collect_dicts,
    values,
)
from wiretone import schemas
from wiretone.operators import audits, capture, filters
from wiretone.operators.messages import decode_messages, encode_messages, parse_packets
from wiretone.sources.datasets import load_table
from wiretone.sources.topics import read_capture_logs

FRAME = '"frame":{"frame_frame_len":"60"}'
UDP = '"udp":{"udp_udp_srcport":"53","udp_udp_dstport":"54"}'


def make_capture_line(layers: str, extra_fields: str = "") -> str:
    return f'{{"timestamp":"1741564800000","layers":{{{layers}}}{extra_fields}}}'


def lines(spark, texts):
    return make_df(
        spark,
        schemas.CAPTURE_LINES,
        [{"line_id": n, "raw_line": text} for n, text in enumerate(texts)],
    )


LINE_KINDS = {
    "": "blank",
    " \t\xa0\u3000": "blank",
    "Capturing on wlan0": "not_json",
    "null": "not_json",
    "[{}]": "not_json",
    "{'index':{}}": "not_json",
    '{"index":NaN}': "not_json",
    '{"index":{},}': "not_json",
    '{"index":{}} trailing': "not_json",
    '{"index":{}}{}': "not_json",
    '{"index":{}},{"_seal":"1"}]}': "not_json",
    '{"index":"tab\t}': "not_json",
    make_capture_line(FRAME)[:-1]: "not_json",
    ' {"index":{}}\r': "index",
    '{"index":null}': "index",
    make_capture_line(FRAME, ',"index" : null'): "index",
    make_capture_line(FRAME, r',"\u0069ndex":null'): "index",
    '{"index":{},"layers":[]}': "index",
    "{}": "no_layers",
    '{"layers":null}': "no_layers",
    '{"layers":{ }}': "no_layers",
    '{"Layers":{"frame":{}}}': "no_layers",
    make_capture_line(FRAME, ',"layers":{}'): "no_layers",
    '{"layers":[]}': "bad_field",
    '{"layers":""}': "bad_field",
    '{"layers":"{}"}': "bad_field",
    '{"layers":0}': "bad_field",
    make_capture_line(f'{FRAME},"ip":[{{}}]'): "bad_field",
    make_capture_line(f'{FRAME},"ip":"{{}}"'): "bad_field",
    make_capture_line(f'{FRAME},"udp":null'): "bad_field",
    make_capture_line(f'{FRAME},"eth":""'): "bad_field",
    make_capture_line('"frame":{"frame_frame_len":"abc"}'): "bad_field",
    make_capture_line('"frame":{"frame_frame_len":" 60"}'): "bad_field",
    make_capture_line('"frame":{"frame_frame_len":60.0}'): "bad_field",
    make_capture_line('"frame":{"frame_frame_len":true}'): "bad_field",
    make_capture_line('"frame":{"frame_frame_len":[60]}'): "bad_field",
    make_capture_line('"frame":{"frame_frame_len":2147483648}'): "bad_field",
    make_capture_line('"frame":{"frame_frame_len":2147483647}'): "packet",
    make_capture_line('"frame":{"frame_frame_len":null,"index":null}'): "packet",
    make_capture_line('"frame":{"frame_frame_len":""}'): "packet",
    make_capture_line(
        '"frame":{"frame_frame_len":"x","frame_frame_len":"1"}'
    ): "packet",
    make_capture_line(f'{FRAME},"ip":[],"ip":{{}}'): "packet",
    make_capture_line('"tls":[1]'): "packet",
}


def test_lines_are_classified_strictly(spark):
    classified = collect_dicts(
        capture.classify_lines(lines(spark, LINE_KINDS)), "line_id"
    )
    assert dict(zip(LINE_KINDS, (row["line_kind"] for row in classified))) == LINE_KINDS


def test_flatten_capture_extracts_exact_field_values(spark):
    cases = {
        '{"layers":{"frame":{}}}': {
            "capture_ms": "",
            "source_ip": "",
            "protocol": "",
            "frame_len": 0,
        },
        '{"timestamp":17,"layers":{"frame":{"frame_frame_len":7}}}': {
            "capture_ms": "17",
            "frame_len": 7,
        },
        '{"timestamp":[17],"layers":{"frame":{}}}': {"capture_ms": ""},
        make_capture_line(f'{FRAME},{UDP},"tcp":{{"tcp_tcp_srcport":"1"}}'): {
            "source_port": "1",
            "dest_port": "",
        },
        make_capture_line(f'{FRAME},{UDP},"tcp":{{"tcp_tcp_flags":"2"}}'): {
            "source_port": "",
            "dest_port": "",
        },
        make_capture_line(f'{FRAME},{UDP},"tcp":{{}}'): {
            "source_port": "53",
            "dest_port": "54",
        },
        make_capture_line(f'{FRAME},"ip":{{"ip_ip_src":"a","ip_ip_src_host":["b"]}}'): {
            "source_hostname": "a"
        },
        make_capture_line(f'{FRAME},"ip":{{"ip_ip_src":"a","ip_ip_src_host":""}}'): {
            "source_hostname": ""
        },
        make_capture_line(f'{FRAME},"ip":{{"ip_ip_src":"[::1]","ip_ip_dst":"~x"}}'): {
            "source_ip": "[::1]",
            "dest_hostname": "~x",
        },
        make_capture_line(
            FRAME + r',"ip":{"ip_ip_src":"\u005b\"[","ip_ip_dst":"a\":1"}'
        ): {"source_ip": '["[', "dest_ip": 'a":1'},
        make_capture_line(f'{FRAME},"ip":{{"ip_ip_proto":1.50,"ip_ip_src":1e3}}'): {
            "ip_proto": "1.50",
            "source_ip": "1e3",
        },
        make_capture_line('"eth":{"eth_eth_src":"a","eth_eth_src":"b"}'): {
            "source_mac": "b"
        },
    }
    flattened = collect_dicts(
        capture.flatten_capture(lines(spark, cases).drop("sniffer")), "line_id"
    )
    assert [
        {name: row[name] for name in expected}
        for row, expected in zip(flattened, cases.values())
    ] == list(cases.values())
    assert all(value is not None for row in flattened for value in row.values())


def load_strict_json(text: str) -> object:
    """Parse JSON with the standard library, keeping numbers as their source text and rejecting NaN and Infinity."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    return json.loads(
        text, parse_int=str, parse_float=str, parse_constant=reject_constant
    )


def is_int32(text: object) -> bool:
    return (
        isinstance(text, str)
        and bool(re.fullmatch("-?[0-9]+", text))
        and -(2**31) <= int(text) < 2**31
    )


def reference_flatten(text: str) -> str | tuple:
    """Return the twelve fields of a packet line, or the line kind for any other line."""
    try:
        record = {**load_strict_json(text.strip())}
    except (TypeError, ValueError):
        return "not_json" if text.strip() else "blank"
    layers = record.get("layers")
    if "index" in record or layers is None or layers == {}:
        return "index" if "index" in record else "no_layers"
    if not isinstance(layers, dict) or not all(
        isinstance(layers.get(name, {}), dict) for name in capture.LAYER_FIELDS
    ):
        return "bad_field"
    length = layers.get("frame", {}).get("frame_frame_len")
    if length not in (None, "") and not is_int32(length):
        return "bad_field"

    def get_field(key: str, default: str = "") -> str:
        value = (
            record if key == "timestamp" else layers.get(key.split("_")[0], {})
        ).get(key)
        return (
            value
            if isinstance(value, str)
            else json.dumps(value) if isinstance(value, bool) else default
        )

    ips = (get_field("ip_ip_src"), get_field("ip_ip_dst"))
    port_prefix = "tcp_tcp" if layers.get("tcp") else "udp_udp"
    hosts = get_field("ip_ip_src_host", ips[0]), get_field("ip_ip_dst_host", ips[1])
    other_keys = (
        "eth_eth_src",
        "eth_eth_dst",
        "frame_frame_protocols",
        f"{port_prefix}_srcport",
        f"{port_prefix}_dstport",
    )
    return (
        get_field("timestamp"),
        *ips,
        *hosts,
        *map(get_field, other_keys),
        get_field("ip_ip_proto"),
        int(length or 0),
    )


def random_line(rng: random.Random) -> str:
    """Generate a packet line with missing, duplicate or wrongly typed fields and an occasional corrupt character."""
    edge_cases = [
        '""',
        "7",
        "-1.50",
        "2E3",
        "null",
        "true",
        "[]",
        '["a"]',
        "{}",
        '{"a":null}',
        '"[x"',
        '"{}"',
        '"~"',
        '"1.5"',
    ]
    edge_cases += [r'"\\"', r'"\"[\":1"', r'"\n["', '"null"']

    def random_value(schema: dict | None) -> str:
        if rng.random() < 0.06:
            return rng.choice(edge_cases)
        if schema is None:
            return f'"{rng.randrange(100)}"'
        keys = rng.choices([*schema, "other"], k=rng.randrange(2 * len(schema) + 1))
        return (
            "{"
            + ",".join(
                f'"{key}"{rng.choice([":", " : "])}{random_value(schema.get(key))}'
                for key in keys
            )
            + "}"
        )

    layers = {
        layer: dict.fromkeys(fields) for layer, fields in capture.LAYER_FIELDS.items()
    }
    index = f',"index":{rng.choice(edge_cases)}' if rng.random() < 0.05 else ""
    text = (
        f'{{"timestamp":{random_value(None)},"layers":{random_value(layers)}{index}}}'
    )
    position = rng.randrange(len(text) * 6)
    return (
        text[:position] + rng.choice('"\\,:]}{\t ') + text[position + 1 :]
        if position <= len(text)
        else text
    )


def test_fuzzed_lines_match_strict_reference_parser(spark):
    rng = random.Random(7)
    texts = [random_line(rng) for _ in range(20_000)]
    actual = dict(
        values(capture.classify_lines(lines(spark, texts)), "line_id", "line_kind")
    )
    actual |= {
        row[0]: row[2:]
        for row in capture.flatten_capture(lines(spark, texts)).collect()
    }
    assert [
        (text, actual[n])
        for n, text in enumerate(texts)
        if actual[n] != reference_flatten(text)
    ] == []


def reference_parse(payload: str | None) -> dict | None:
    try:
        parsed = load_strict_json(payload)
        raw_fields = {
            column: parsed.get(name) for name, column in schemas.WIRE_NAMES.items()
        }
    except (TypeError, ValueError, AttributeError):
        return None
    if any(isinstance(value, list | dict) for value in raw_fields.values()):
        return None
    fields = {
        column: json.dumps(value) if isinstance(value, bool) else value
        for column, value in raw_fields.items()
    }
    length = fields["frame_len"]
    millis = fields["event_time"]
    if length and not is_int32(length):
        return None
    is_valid_time = millis and re.fullmatch("[0-9]{1,13}", millis)
    return fields | {
        "frame_len": int(length) if length else None,
        "event_time": int(millis) if is_valid_time else None,
    }


def test_parsed_messages_match_strict_reference_parser(spark):
    texts = [
        '"60"',
        "60",
        "-1",
        '""',
        "null",
        "true",
        "1.50",
        "6e1",
        "1e999",
        "[60]",
        "{}",
        '"[60]"',
        '"{}"',
        '"~"',
    ]
    texts += [
        '"60\\n"',
        '"٦٠"',
        "2147483648",
        '"1741564800000"',
        '"17415648000000"',
        r'"\"q"',
        "NaN",
        "01",
    ]
    payloads = [
        f'{{"{name}": {text}}}'
        for name in ("frameLen", "timestamp", "sourceIP", "other")
        for text in texts
    ]
    payloads += [
        None,
        "",
        " ",
        "{}",
        " {}\t",
        "null",
        "[]",
        "[{}]",
        "17",
        '"text"',
        "{bad",
        "{}{}",
        "{},{}",
        "{}]",
    ]
    payloads += [
        '{"destIP":[1],"destIP":"a"}',
        '{"destIP":"a","destIP":null}',
        '{"DESTIP":"a"}',
        '{"_seal":"x"}',
    ]
    payloads += [
        '{"destIP":"[a","sourceIP":"~b","x":{"frameLen":"n/a"}}',
        '{"sourceIP":"a"',
        "{'sourceIP':'a'}",
    ]
    parsed = collect_dicts(
        parse_packets(
            make_messages(spark, [{"payload": text} for text in payloads])
        ).drop("arrival_time")
    )
    actual = {
        payloads[row.pop("message_id")]: row
        | {"event_time": (t := row["event_time"]) and round(t.timestamp() * 1000)}
        for row in parsed
    }
    assert actual == {
        text: fields for text in payloads if (fields := reference_parse(text))
    }


def test_malformed_messages_keep_their_payload_and_reason(spark):
    payloads = ["{}", "{bad", '{"destIP":{}}', '{"frameLen":"n/a"}']
    decoded_df = decode_messages(
        make_messages(spark, [{"payload": text} for text in payloads])
    )
    assert values(decoded_df, "message_id", "status", "payload") == [
        (0, "ok", None),
        (1, "not_json_object", payloads[1]),
        (2, "nested_field", payloads[2]),
        (3, "bad_frame_len", payloads[3]),
    ]


def test_packet_round_trips_through_encode_and_parse(spark, tmp_path):
    text = make_capture_line(
        FRAME + ',"ip":{"ip_ip_src":"10.0.0.1","ip_ip_dst_host":"zoë \\"x\\""}'
    )
    (tmp_path / "sniffer.log").write_text(
        f'{{"index":{{}}}}\r\n\n{text}\r\n', encoding="utf-8"
    )
    flattened_df = capture.flatten_capture(read_capture_logs(spark, tmp_path))
    (parsed,) = collect_dicts(parse_packets(encode_messages(flattened_df)))
    assert parsed == collect_dicts(capture.with_event_time(flattened_df))[0]
    assert (parsed["event_time"], parsed["dest_hostname"]) == (
        timestamp_at(0),
        'zoë "x"',
    )


def test_downstream_filters_do_not_duplicate_json_parsing(spark, data_dir):
    def count_from_json_calls(df):
        return get_physical_plan(df).count("from_json")

    messages_df = load_table(spark, data_dir, "packet_messages")
    assert count_from_json_calls(
        filters.valid_packets(parse_packets(messages_df))
    ) == count_from_json_calls(decode_messages(messages_df))


def test_exclude_protocols_drops_only_exact_control_stack_matches(spark):
    allowed_stacks = [
        None,
        "",
        "eth:ethertype:ipv6:udp:dns",
        "eth:ethertype:ip:icmp:data",
        "ETH:ETHERTYPE:ARP",
    ]
    packets_df = packets(
        spark,
        [
            make_packet(0, protocol=stack)
            for stack in (*allowed_stacks, *filters.CONTROL_STACKS)
        ],
    )
    assert [
        stack
        for _, stack in values(filters.exclude_protocols(packets_df), "seq", "protocol")
    ] == allowed_stacks


def test_host_and_validity_filters_handle_nulls(spark):
    overrides = [
        {"source_ip": None},
        {"dest_ip": "10.9.9.9"},
        {"source_mac": ""},
        {"dest_mac": None},
    ]
    packets_df = packets(
        spark,
        [
            make_packet(0, **fields)
            for fields in (*overrides, {"frame_len": 0}, {"frame_len": None})
        ],
    )
    assert values(filters.exclude_hosts(packets_df, ["10.9.9.9"]), "seq") == [
        (0,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert filters.exclude_hosts(packets_df, []).count() == 6
    assert values(filters.valid_packets(packets_df), "seq") == [(0,), (1,), (2,)]


def test_lag_limits_are_inclusive(spark):
    rows = [make_packet(10, lag) for lag in (-0.0015, 0, 120, 120.000001)] + [
        make_packet(10, event_time=None)
    ]
    (report,) = collect_dicts(audits.arrival_lag_report(packets(spark, rows)))
    counts = {
        "packets": 5,
        "no_time": 1,
        "early": 1,
        "on_time": 2,
        "late": 1,
        "other_minute": 2,
    }
    assert report == {"hour_start": timestamp_at(0), **counts, "max_lag_ms": 120_000}
    assert values(
        audits.arrival_lag_report(packets(spark, rows[:1])), "max_lag_ms"
    ) == [(-2,)]
