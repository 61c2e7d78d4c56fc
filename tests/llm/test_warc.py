import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.errors import PythonException

from tests.llm.samples import random_text, with_conflicting_columns
from wiretone.llm import warc

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(block: bytes, uri_suffix: int | str = 0) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: urn:{uri_suffix}\r\ncontent-length:\r\n {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


# Synthetic test data: consecutive well-formed records to embed in a payload.
DECOY_RECORDS = b"".join(make_warc_record(b"decoy" * 9) for _ in range(12))


def make_inventory_row(
    page_id: int | None, html: str | None, refers_to: int | None = None
) -> tuple:
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        len(payload),
        digest,
        "response" if refers_to is None else "revisit",
        refers_to,
    )


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_with_revisits_and_embedded_records(
    spark, tmp_path, few_hot_keys, compress
):
    responses = [
        (1, "é same"),
        (2, None),
        (3, DECOY_RECORDS.decode()),
        (4, random_text(0, 50_000)),
        (None, "no id"),
        (1, "reused"),
    ]
    responses += [(page_id, random_text(page_id, 20)) for page_id in range(20, 50)]
    revisits = [
        (1, "é same", 1),
        (9, "é same", 1),
        (None, "é same", 1),
        (7, "", 2),
        (8, DECOY_RECORDS.decode(), 3),
    ]
    urls = [
        None,
        "http://example.com/a b\r\nContent-Length: 0\r\n\r\n",
        "http://example.com/" + "é" * 9000,
    ]
    rows = [
        (page[0], urls[index % 3], page[1])
        for index, page in enumerate(revisits + responses)
    ]
    output_dir = str(tmp_path / "new archives")
    warc.write_warc(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA)),
        output_dir,
        compress=compress,
    )
    records_df = warc.read_warc(spark, output_dir, split_bytes=700)
    payloads = [
        bytes(row.payload)
        for row in records_df.filter("record_type = 'response'").collect()
    ]
    assert sorted(payloads) == sorted((html or "").encode() for _, html in responses)
    expected = Counter(make_inventory_row(*page) for page in responses + revisits)
    assert Counter(map(tuple, warc.page_inventory(records_df).collect())) == expected


def test_payloads_below_revisit_threshold_are_written_as_responses(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], PAGES_SCHEMA
    )
    warc.write_warc(pages_df, str(tmp_path / "out"), min_revisit_bytes=3)
    inventory = warc.page_inventory(
        warc.read_warc(spark, str(tmp_path / "out"))
    ).collect()
    assert {row.page_id: row.refers_to for row in inventory} == {
        1: None,
        2: None,
        3: None,
        4: 3,
    }
    with pytest.raises(FileExistsError):
        warc.write_warc(pages_df, str(tmp_path / "out"))


def test_ignores_embedded_records_ending_at_real_record_boundary(spark, tmp_path):
    oversized_record_header = b"WARC/1.0\r\nContent-Length: 999999999999\r\n\r\n"
    blocks = [
        DECOY_RECORDS[:-4],
        b"",
        oversized_record_header,
        gzip.compress(make_warc_record(b"x")) * 9,
    ] * 3
    records = [make_warc_record(block, index) for index, block in enumerate(blocks)]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "stored.warc.gz").write_bytes(
        b"".join(gzip.compress(data, compresslevel=0) for data in records)
    )
    (tmp_path / "empty.warc").touch()
    actual = [
        (row.url, bytes(row.payload))
        for row in warc.read_warc(spark, str(tmp_path), split_bytes=97).collect()
    ]
    assert sorted(actual) == sorted(
        [(f"urn:{index}", block) for index, block in enumerate(blocks)] * 2
    )


def test_reads_megabytes_of_false_record_markers_in_linear_time(spark, tmp_path):
    markers = (
        b"WARC/1.0 ",
        b"WARC/1.0\r\n",
        b"x: WARC/1.1\r\n",
        b"Content-Length: 0\r\nx: WARC/1.0\r\n",
    )
    blocks = [
        marker * (2_000_000 // len(marker)) + suffix
        for marker in markers
        for suffix in (b"", b"\r\n" * 3)
    ]
    (tmp_path / "magic.warc").write_bytes(
        b"".join(make_warc_record(block, index) for index, block in enumerate(blocks))
    )
    assert [
        bytes(row.payload)
        for row in warc.read_warc(spark, str(tmp_path)).orderBy("offset").collect()
    ] == blocks


def test_accepts_header_value_ending_with_record_marker(spark, tmp_path):
    (tmp_path / "odd.warc").write_bytes(
        b"".join(
            make_warc_record(b"block %d" % index, "WARC/1.1") for index in range(9)
        )
    )
    assert warc.read_warc(spark, str(tmp_path), split_bytes=250).count() == 9


def test_truncated_file_raises_only_in_strict_mode(spark, tmp_path):
    # Deliberately truncate the second record.
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"whole") + make_warc_record(DECOY_RECORDS)[:-30]
    )
    with pytest.raises(PythonException, match="no whole WARC record"):
        warc.read_warc(spark, str(tmp_path)).collect()
    assert [
        bytes(row.payload)
        for row in warc.read_warc(spark, str(tmp_path), strict=False).collect()
    ] == [b"whole"]
