"""Write pages to WARC archives, and read archives of any size in parallel.

A reader starting mid-file cannot distinguish a real record from one embedded in a payload. Tasks therefore first list
every candidate record with its successor's offset, and only records reachable from offset 0 are accepted.

Tasks open files through PyArrow, which supports mounted directories, HDFS, S3 and GCS.
"""

import base64
import gzip
import math
import re
import string
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import UUID, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    conv,
    count,
    explode,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sha1,
    sha2,
    struct,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wiretone.llm.frames import (
    id_sort_key,
    skew_aware_lookup_join,
    scratch_tables,
    to_utf8_bytes,
)
from wiretone.plans.workspace import materialize
from wiretone.sources.files import Folder

RECORD_MAGIC = rb"WARC/1\.[01]\r\n"
GZIP_MAGIC = rb"\x1f\x8b\x08"
VERSION_BYTES = len("WARC/1.0")
BLANK_LINE = b"\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
READ_BYTES = 4096
TASK_BYTES = 128 * 1024**2

LINK_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "successor": pa.int64()}
)
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

ReadAt = Callable[[int, int], bytes]


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, the format used in WARC headers."""
    groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(groups, lambda group: lpad(conv(group, 16, 32), 8, "0")), ""
    )
    return translate(
        digits,
        string.digits + string.ascii_uppercase[:22],
        string.ascii_uppercase + "234567",
    )


def write_warc(
    pages: DataFrame, output_dir: str, min_revisit_bytes: int = 0, compress: bool = True
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html` to `output_dir`, which must not already exist.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID becomes a response record,
    and the rest become revisit records that reference it and omit the payload. Null IDs sort last, and duplicate rows
    produce only one response. Null HTML becomes an empty payload, a null URL becomes `about:blank`, and a null ID omits
    the `Page-ID` header. Other columns are ignored, and an empty DataFrame produces an empty directory.

    With `compress`, each record is a separate gzip member. Files become visible only once complete, and a retried task
    overwrites its own file.
    """
    folder = Folder(pages.sparkSession, output_dir)
    if folder.exists():
        raise FileExistsError(f"{output_dir} already exists")
    folder.create()
    pages = pages.select("page_id", "url", to_utf8_bytes("html").alias("payload"))
    pages = pages.withColumns({"size": F.length("payload"), "sha1": sha1("payload")})
    # Deduplicate on SHA-256 because SHA-1 has known collisions.
    is_large = col("size") >= min_revisit_bytes
    large_pages = pages.where(is_large).withColumn("content", sha2("payload", 256))
    row_id = monotonically_increasing_id().cast("string")
    with scratch_tables() as save:
        metadata = save(
            large_pages.drop("payload").withColumn("name", row_id), "listed-pages"
        )
        first = F.min(id_sort_key("page_id", "url", "name")).alias("first")
        dupes = save(
            metadata.groupBy("content")
            .agg(first, count("*").alias("copies"))
            .where("copies > 1"),
            "shared",
        )
        revisits = skew_aware_lookup_join(
            metadata, dupes, ["content"], spread_by="name"
        ).where("name != first.name")
        revisits = revisits.withColumns(
            {"original": col("content"), "original_url": col("first.url")}
        )
        responses = large_pages.groupBy(col("content").alias("name")).agg(
            F.min(id_sort_key("page_id", "url", "size", "sha1", "payload")).alias(
                "page"
            )
        )
        records = responses.select("name", "page.*").drop("has_no_id")
        records = records.unionByName(
            revisits.drop("content", "first", "copies"), allowMissingColumns=True
        )
        if min_revisit_bytes > 0:
            small_pages = pages.where(~is_large).withColumn(
                "name", concat(lit("small-"), row_id)
            )
            records = records.unionByName(small_pages, allowMissingColumns=True)
        write = partial(
            _write_archive,
            folder=folder.uri(),
            crawl=uuid4(),
            date=datetime.now(UTC),
            compress=compress,
        )
        records.mapInArrow(write, "path string").write.format("noop").mode(
            "append"
        ).save()


def _write_archive(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    crawl: UUID,
    date: datetime,
    compress: bool,
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    fs, path = _file_system(folder)
    temp_path = f"{path}/_draft-{uuid4().hex}"
    archive_path = f"{path}/part-{TaskContext.get().partitionId():06}.warc{'.gz' if compress else ''}"
    with fs.open_output_stream(temp_path, buffer_size=1024**2) as stream:
        for page in chain([first_page], pages):
            record = _format_record(page, crawl, date)
            stream.write(
                gzip.compress(record, compresslevel=1, mtime=0) if compress else record
            )
    fs.move(temp_path, archive_path)
    yield pa.record_batch({"path": [archive_path]})


def _format_record(page: dict, crawl: UUID, date: datetime) -> bytes:
    block = HTTP_HEAD % page["size"] + (page["payload"] or b"")
    headers = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": f"<{uuid5(crawl, page['name']).urn}>",
        "WARC-Date": f"{date:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _escape_header_value(page["url"] or "about:blank"),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["sha1"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = _escape_header_value(str(page["page_id"]))
    if page["original"]:
        headers["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = f"<{uuid5(crawl, page['original']).urn}>"
        headers["WARC-Refers-To-Target-URI"] = _escape_header_value(
            page["original_url"] or "about:blank"
        )
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def _escape_header_value(value: str) -> str:
    return quote(value, safe=string.punctuation)


def _file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 4 * 1024**2, strict: bool = True
) -> DataFrame:
    """Read the records under `path` as rows of file `path`, `offset`, `record_type`, `url`, `headers` and `payload`.

    Header names are lowercased, and the payload of an HTTP message is its body. `.gz` files must contain one gzip
    member per record. Record-like text inside a payload is never returned as a record. Empty files and directories
    yield no rows. A corrupt or truncated file fails the read if `strict` is set, and is otherwise read up to its last
    valid record. Each task buffers one split of `split_bytes` at a time, plus the records that start in it. Its work
    is linear in the split size regardless of how many false record starts a payload contains.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select(col("_metadata.file_path").alias("path"), "length")
    )
    files = files.where("length > 0")
    total_bytes, max_bytes = (
        size or 0 for size in files.agg(F.sum("length"), F.max("length")).first()
    )
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / TASK_BYTES)
    )
    split_starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits = files.select("path", split_starts.alias("offset")).repartition(num_tasks)
    links = splits.mapInArrow(
        partial(_candidate_links, split_bytes=split_bytes),
        from_arrow_schema(LINK_SCHEMA),
    )
    offsets = _find_reachable_offsets(
        files.select("path", lit(0).cast("long").alias("offset")),
        links,
        max_bytes // split_bytes,
    )
    read = partial(_read_records, split_bytes=split_bytes, strict=strict)
    return offsets.repartition(num_tasks).mapInArrow(
        read, from_arrow_schema(RECORD_SCHEMA)
    )


def _find_reachable_offsets(
    file_starts: DataFrame, links: DataFrame, max_hops: int
) -> DataFrame:
    """Find the offsets reachable from each file's start by pointer jumping, doubling the stride on each pass."""
    keys = ["path", "offset"]
    target_cols = ("path", col("successor").alias("offset"))
    with scratch_tables() as save:
        links = save(links, "candidate-records")
        links = links.join(
            links.select(*target_cols).union(file_starts).distinct(), keys, "left_semi"
        )
        reachable = file_starts
        for _ in range(max(max_hops, 1).bit_length()):
            links = save(links, "record-jumps")
            reachable = save(
                reachable.union(links.join(reachable, keys).select(*target_cols)),
                "reached-records",
            )
            next_hops = links.select(
                "path",
                col("offset").alias("successor"),
                col("successor").alias("further"),
            )
            links = links.join(next_hops, ["path", "successor"]).select(
                *keys, col("further").alias("successor")
            )
        return materialize(reachable, "verified-records")


def _candidate_links(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Link each candidate record to its first successor beyond the split, resolving hops within the split locally."""
    for path, start, end, read in _open_splits(batches, split_bytes):
        magic, find_links = (
            (GZIP_MAGIC, _gzip_successors)
            if path.endswith(".gz")
            else (RECORD_MAGIC, _plain_successors)
        )
        matches = re.finditer(magic, read(start, end - start + VERSION_BYTES + 1))
        candidates, successors = [
            offset for match in matches if (offset := start + match.start()) < end
        ], {}
        for offset, successor in find_links(read, reversed(candidates)):
            successors[offset] = successors.get(successor, successor)
        outgoing = {
            offset: successor
            for offset, successor in successors.items()
            if successor >= end
        }
        yield pa.record_batch(
            [[path] * len(outgoing), list(outgoing), list(outgoing.values())],
            LINK_SCHEMA,
        )


def _plain_successors(
    read: ReadAt, descending: Iterable[int]
) -> Iterator[tuple[int, int]]:
    """Yield (offset, successor) for uncompressed candidate records, given their offsets in descending order.

    A candidate whose header overlaps the next one reuses its header end and content length, so no line is read twice.
    """
    next_start = header_end = length = None
    for offset in descending:
        data = (
            read(offset, next_start + VERSION_BYTES + len(BLANK_LINE) - offset)
            if next_start
            else _read_head(read, offset)
        )
        header, blank_line, _ = data.partition(BLANK_LINE)
        if blank_line:
            header_end = offset + len(header) + len(BLANK_LINE)
            length = None
        next_start = offset
        length = (
            _parse_headers(header).get("content-length") if length is None else length
        )
        if header_end and (successor := _record_end(read, header_end, length)):
            yield offset, successor


def _gzip_successors(
    read: ReadAt, descending: Iterable[int]
) -> Iterator[tuple[int, int]]:
    return (
        (offset, record[0])
        for offset in descending
        if (record := _parse_gzip_record(read, offset))
    )


def _read_records(
    batches: Iterator[pa.RecordBatch], split_bytes: int, strict: bool
) -> Iterator[pa.RecordBatch]:
    """Read records from each verified offset to the end of its split."""
    for path, offset, end, read in _open_splits(batches, split_bytes):
        parse = _parse_gzip_record if path.endswith(".gz") else _parse_plain_record
        rows = []
        buffered_bytes = 0
        while offset < end and (record := parse(read, offset)):
            successor, headers, load_block = record
            payload = load_block()
            if headers.get("content-type", "").startswith("application/http"):
                payload = payload.partition(BLANK_LINE)[2]
            values = (
                path,
                offset,
                headers.get("warc-type"),
                headers.get("warc-target-uri"),
                headers,
                payload,
            )
            rows.append(dict(zip(RECORD_SCHEMA.names, values)))
            offset = successor
            buffered_bytes = buffered_bytes + len(payload)
            if buffered_bytes >= split_bytes:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        if strict and offset < end:
            raise ValueError(f"{path} has no whole WARC record at offset {offset}")
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _open_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[tuple[str, int, int, ReadAt]]:
    """Yield (path, offset, split end, reader) for each input row, prefetching from the offset to the split end."""
    for path, start in (
        row for batch in batches for row in zip(*batch.to_pydict().values())
    ):
        fs, fs_path = _file_system(path)
        with fs.open_input_file(fs_path) as file:
            end = min((start // split_bytes + 1) * split_bytes, file.size())
            if start < end:
                yield path, start, end, partial(
                    _read_at, file, start, file.read_at(end - start, start)
                )


def _read_at(
    file: pa.NativeFile, fetched_start: int, fetched: bytes, offset: int, size: int
) -> bytes:
    if offset + size <= fetched_start + len(fetched):
        return fetched[offset - fetched_start : offset - fetched_start + size]
    return (
        file.read_at(min(size, file.size() - offset), offset)
        if offset < file.size()
        else b""
    )


def _parse_plain_record(
    read: ReadAt, offset: int
) -> tuple[int, dict[str, str], Callable[[], bytes]] | None:
    """Parse the record at `offset` into (successor offset, headers, block loader), or return None if malformed."""
    header = _read_head(read, offset)
    headers = _parse_headers(header.removesuffix(BLANK_LINE))
    block_start = offset + len(header)
    if re.match(RECORD_MAGIC, header) and (
        successor := _record_end(read, block_start, headers.get("content-length"))
    ):
        return (
            successor,
            headers,
            partial(read, block_start, int(headers["content-length"])),
        )
    return None


def _read_head(read: ReadAt, offset: int) -> bytes:
    """Read through the next blank line, or return empty bytes if the search stops at EOF or a non-header line."""
    size = READ_BYTES
    while BLANK_LINE not in (data := read(offset, size)):
        if len(data) < size or not all(
            b":" in line or line[:1].isspace() for line in data.split(b"\r\n")[1:-1]
        ):
            return b""
        size *= 4
    return data[: data.index(BLANK_LINE) + len(BLANK_LINE)]


def _parse_headers(header: bytes) -> dict[str, str]:
    _, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _record_end(read: ReadAt, block_start: int, length: str | None) -> int | None:
    if (
        not re.fullmatch("[0-9]{1,18}", length or "")
        or read(block_start + int(length), len(BLANK_LINE)) != BLANK_LINE
    ):
        return None
    return block_start + int(length) + len(BLANK_LINE)


def _parse_gzip_record(
    read: ReadAt, offset: int
) -> tuple[int, dict[str, str], Callable[[], bytes]] | None:
    """Parse a gzip member containing exactly one record. See `_parse_plain_record` for the return value."""
    decompressor = zlib.decompressobj(wbits=31)
    parts = []
    while not decompressor.eof:
        if not (chunk := read(offset, READ_BYTES)):
            return None
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            return None
        offset += len(chunk)
    member = b"".join(parts)
    record = _parse_plain_record(lambda start, size: member[start : start + size], 0)
    return (
        (offset - len(decompressor.unused_data), *record[1:])
        if record and record[0] == len(member)
        else None
    )


def page_inventory(records: DataFrame) -> DataFrame:
    """Summarize each response and revisit from `read_warc` as `page_id`, `payload_bytes`, `payload_digest`,
    `record_type` and `refers_to`, the ID of the page that a revisit duplicates.

    Sizes and digests are computed from the payloads as read. A revisit inherits them from the response it references,
    or gets nulls if that response is missing from `records`.
    """
    headers = col("headers")
    metadata = records.where(col("record_type").isin("response", "revisit")).select(
        "record_type",
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("original_id"),
        struct(
            headers["page-id"].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            payload_digest(col("payload")).alias("payload_digest"),
        ).alias("own"),
    )
    metadata = materialize(metadata, "measured-records")
    reference_counts = metadata.groupBy("original_id").agg(count("*").alias("copies"))
    originals = metadata.select(
        col("record_id").alias("original_id"), col("own").alias("original")
    )
    originals = materialize(
        originals.join(reference_counts, "original_id"), "revisited-records"
    )
    is_revisit = col("record_type") == "revisit"
    revisits = skew_aware_lookup_join(
        metadata.where(is_revisit), originals, ["original_id"], spread_by="record_id"
    )
    resolved = revisits.drop("copies").unionByName(
        metadata.where(~is_revisit).withColumn("original", col("own"))
    )
    refers_to = when(is_revisit, col("original.page_id")).alias("refers_to")
    return resolved.select(
        "own.page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        refers_to,
    )
