"""Tests for hostname resolution, registry I/O and line numbering, including inputs too large for one task."""

import json
import random
import re

import pytest
from pyspark.sql.functions import col, md5, spark_partition_id

from tests.builders import (
    make_df,
    make_packet,
    packets,
    get_physical_plan,
    collect_dicts,
    values,
)
from tests.comparison import assert_same_rows
from wiretone import schemas
from wiretone.operators import hostnames
from wiretone.operators.hostnames import resolve_hostnames
from wiretone.plans.workspace import materialize, session_settings
from wiretone.sources.registry import read_registry, write_registry
from wiretone.sources.topics import LineFolder
from wiretone.streaming.runs import Mode, StreamRun


def count_shuffled_rows(df) -> list[int]:
    """Execute a query and return the number of records written by each shuffle."""
    df.collect()
    counts = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return counts


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_only_unresolved_hostnames_are_looked_up(spark, monkeypatch, threshold):
    monkeypatch.setattr(hostnames, "HOT_ADDRESSES", 1)
    dns_records = [
        ("a", "z.example"),
        ("a", "b.example"),
        ("a", "b.example"),
        ("a", ""),
        ("c", None),
        ("", "nobody"),
    ]
    reverse_dns_df = make_df(
        spark,
        schemas.REVERSE_DNS,
        [{"ip": ip, "hostname": name} for ip, name in dns_records],
    )
    destinations = [
        ("a", "a"),
        ("a", "kept"),
        ("a", None),
        ("c", "c"),
        ("", ""),
        (None, None),
    ]
    packets_df = packets(
        spark,
        [make_packet(0, dest_ip=ip, dest_hostname=name) for ip, name in destinations],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        resolved = [
            name
            for _, name in values(
                resolve_hostnames(packets_df, reverse_dns_df), "seq", "dest_hostname"
            )
        ]
        assert resolved == ["b.example", "kept", None, "c", "", None]
        assert values(
            resolve_hostnames(packets_df, reverse_dns_df, skip_prefixes=["a"]),
            "seq",
            "dest_hostname",
        )[0] == (0, "a")


def test_large_dns_table_is_pruned_and_joined_only_to_unresolved_packets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(hostnames, "HOT_ADDRESSES", 2)
    dns_columns = col("id").cast("string").alias("ip"), md5(
        col("id").cast("string")
    ).alias("hostname")
    reverse_dns_df = materialize(spark.range(20_000).select(*dns_columns), "names")
    unresolved_ips = ["7"] * 500 + [str(i) for i in range(19_990, 20_020)]
    rows = [make_packet(0)] * 1_000 + [
        make_packet(0, dest_ip=ip, dest_hostname=ip) for ip in unresolved_ips
    ]
    packets(spark, rows).write.parquet(str(tmp_path / "packets"))
    packets_df = spark.read.parquet(str(tmp_path / "packets"))
    expected = resolve_hostnames(packets_df, reverse_dns_df).toArrow()

    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "50k",
            "spark.sql.adaptive.enabled": False,
        },
    ):
        broadcast_join_df = resolve_hostnames(packets_df, reverse_dns_df)
        assert not re.search(r"\) Exchange", get_physical_plan(broadcast_join_df))
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        shuffle_join_df = resolve_hostnames(packets_df, reverse_dns_df)
        assert max(count_shuffled_rows(shuffle_join_df)) == 32
        with StreamRun(spark, tmp_path / "checkpoint", Mode.FINISH) as run:
            stream_df = resolve_hostnames(
                run.read_parquet(tmp_path / "packets", schemas.PACKETS), reverse_dns_df
            )
            run.start(
                "resolve",
                stream_df.writeStream.option("path", str(tmp_path / "streamed")),
            )
    for resolved_df in (
        broadcast_join_df,
        shuffle_join_df,
        spark.read.parquet(str(tmp_path / "streamed")),
    ):
        assert_same_rows(resolved_df, expected)


def test_registry_round_trips_through_multi_file_export(spark, tmp_path):
    name = ' O\'Neil "Jr"\n🛰'
    devices = [
        {"ip": f"10.0.0.{n}", "subscriber": name, "machine_id": "", "mac": None}
        for n in range(9)
    ]
    devices.append({"ip": "", "subscriber": None, "machine_id": None, "mac": None})
    folder = write_registry(
        make_df(spark, schemas.SUBSCRIBERS, devices),
        tmp_path / "registry",
        devices_per_file=2,
    )
    assert len(list((tmp_path / "registry").glob("part-*"))) > 1
    assert collect_dicts(read_registry(spark, folder), "ip") == sorted(
        devices, key=lambda device: device["ip"]
    )


def test_registry_tolerates_missing_file_and_duplicate_keys_but_rejects_malformed_json(
    spark, tmp_path
):
    file = tmp_path / "devices.json"
    assert read_registry(spark, file).count() == 0
    file.write_text(
        '{"a": {"subscriber": "old"},\n "a": {"subscriber": "new", "room": [4]}}'
    )
    assert collect_dicts(read_registry(spark, file)) == [
        {"ip": "a", "subscriber": "new", "machine_id": None, "mac": None}
    ]
    file.write_text('{"a": {"subscriber": ')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_registry(spark, file).collect()


def test_split_registry_read_keeps_last_entry_per_ip(spark, tmp_path):
    rng, latest_by_ip = random.Random(0), {}

    def random_special_chars() -> str:
        return "".join(
            rng.choices(
                ['"', "{", "}", "\\", ",", ":", "é", "\n", '"}, "x": {'],
                k=rng.randrange(4),
            )
        )

    def generate_entry() -> str:
        device = {
            "subscriber": random_special_chars(),
            "rooms": [{random_special_chars(): {}}, {}],
            "machineId": random_special_chars(),
            "mac": random_special_chars(),
        }
        latest_by_ip[ip := random_special_chars()] = entry = rng.choice(
            [device, device, {}, None]
        )
        return f"{json.dumps(ip)} : {json.dumps(entry, ensure_ascii=False, indent=rng.choice([None, 1]))}"

    for name, count, suffix in (
        ("a", 600, "}"),
        ("b", 1, "}"),
        ("c", 300, "\n}\n"),
        ("d", 0, " " * 300 + "}"),
    ):
        (tmp_path / f"{name}.json").write_text(
            "{" + ",".join(generate_entry() for _ in range(count)) + suffix
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4_000}):
        actual = values(
            read_registry(spark, tmp_path, whole_file_bytes=290),
            *schemas.SUBSCRIBERS.names,
        )
    fields = "subscriber", "machineId", "mac"
    assert actual == sorted(
        (ip, *map((entry or {}).get, fields)) for ip, entry in latest_by_ip.items()
    )


@pytest.mark.parametrize(
    "text", ['{"a": {}, "b": {}', '{"a": {}, "b": {}\n', '{"a": {} "b": {}}']
)
def test_split_registry_read_rejects_malformed_json(spark, tmp_path, text):
    (tmp_path / "devices.json").write_text(text)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_registry(spark, tmp_path, whole_file_bytes=1).collect()


def test_message_ids_preserve_line_order_across_partitions(spark, tmp_path):
    lines = [
        line
        for i in range(600)
        for line in [f"é{i}", *[""] * (900 if i == 0 else i % 3)]
    ]
    (tmp_path / "topic").mkdir()
    (tmp_path / "topic" / "messages").write_text("\n" * 1_000 + "\n".join(lines) + "\n")
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": 400,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with (
        session_settings(spark, small_partition_conf),
        StreamRun(spark, tmp_path / "checkpoint", Mode.FINISH) as run,
    ):
        messages_df = (
            LineFolder(str(tmp_path / "topic"))
            .read(spark)
            .withColumn("task", spark_partition_id())
        )
        run.start(
            "copy", messages_df.writeStream.option("path", str(tmp_path / "copy"))
        )
    ids, payloads, partition_ids = zip(
        *values(
            spark.read.parquet(str(tmp_path / "copy")), "message_id", "payload", "task"
        )
    )
    assert (
        list(payloads) == [""] * 1_000 + lines
        and len(set(ids)) == len(ids)
        and len(set(partition_ids)) > 10
    )
