"""Exact substring deduplication: remove every long byte string that occurs more than once in the corpus.

The corpus is too large to index in one task, so it is first split into overlapping chunks. The *anchor* of a window is
its minimizer, the smallest hash of a shorter substring in it, and a chunk is a run of windows with the same anchor.
Equal windows have equal anchors, so each anchor's chunks can be searched independently without missing a match. Chunks
with a unique anchor, which make up most of a corpus, are never shuffled. Identical chunks are counted and treated as
repeated in full; they are searched once, and only if a non-duplicated chunk shares their anchor. Anchors that are
adjacent in a text are searched together, so that the Burrows-Wheeler transform (BWT) stores their overlap only once.

One search handles two window lengths. Equal long windows start with equal short windows, so the anchors of the short
windows work for both, and the common prefixes from a single BWT give the repeats of either length.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    floor,
    inline,
    least,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from wiretone.functions.binding import let
from wiretone.llm.blocks import (
    BLOCK_BYTES,
    RollingHash,
    TextBlock,
    lengths_to_offsets,
    slices_by_size,
)
from wiretone.llm.bwt import substring_equivalence_classes
from wiretone.llm.frames import (
    SaveTable,
    join_document_results,
    document_key,
    skew_aware_lookup_join,
    scratch_tables,
    unused_name,
    to_utf8_bytes,
)
from wiretone.plans.workspace import materialize

# Maximum windows per chunk. Needed because a text that repeats one short string has the same anchor throughout.
MAX_CHUNK_WINDOWS = 4096
# Each recursive search divides the slack (window length minus anchor length) by this. At 400 bytes: 300, 16 and 0.
SLACK_DIVISOR = 18
# Target bytes of chunk data per search task.
TASK_BYTES = 16 * 1024**2
# Anchors that first occur in the same range of this many bytes are co-located, unless their chunks exceed this size.
HOME_BYTES = 8 * 1024

# Sentinel `scope` for a text that is searched at every window width. Any other scope is the only width to search.
_ALL_WIDTHS = 0


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    report_bytes: int | None = None,
) -> DataFrame:
    """Add `removed_spans`, the maximal repeated byte ranges (`start`, `end`), and `kept_bytes`, the remaining bytes.

    A byte of the UTF-8 text is removed if it is part of a substring of `min_bytes` that also occurs elsewhere, in the
    same document or another. All occurrences are removed, including overlapping ones, and matches never cross document
    boundaries. A span may split a character, so `kept_bytes` is binary. Setting a smaller `report_bytes` adds
    `reported_spans`, computed by the same rule for that length. These only flag repeats that are too short to remove.

    Null and empty texts have no spans and no kept bytes. Duplicate rows count as repeats of each other, ids may be null
    or non-unique, and empty input gives empty output. One anchor may take up `block_bytes` of a BWT, which holds at
    most seven times that; the setting does not affect the result. Each text is chunked in one go regardless of length,
    using tens of bytes of memory per input byte.
    """
    widths = {"removed_spans": min_bytes} | (
        {} if report_bytes is None else {"reported_spans": report_bytes}
    )
    if (
        not 1
        <= (min_width := min(widths.values()))
        <= max(widths.values())
        == min_bytes
        <= block_bytes
        <= BLOCK_BYTES
    ):
        raise ValueError(
            f"From 1 to {BLOCK_BYTES}, the sizes must be report_bytes <= min_bytes <= block_bytes"
        )
    key = document_key(id_column, text_column)
    data = to_utf8_bytes(text_column)
    texts = docs.select(
        key.alias("key"), lit(_ALL_WIDTHS).alias("scope"), data.alias("data")
    )
    with scratch_tables() as save:
        spans = _find_repeated_spans(
            texts, sorted(set(widths.values())), 3 * min_width // 4, block_bytes, save
        )
        doc_spans = materialize(
            _merged(spans).withColumnRenamed("spans", "finding"), "repeated-spans"
        )
    spans_column = unused_name("spans")

    def get_spans_for_width(width: int) -> Column:
        matching_spans = F.filter(spans_column, lambda span: span["width"] == width)
        return coalesce(
            transform(matching_spans, lambda span: span.dropFields("width")), array()
        )

    annotated = join_document_results(docs, doc_spans, key, spans_column)
    annotated = annotated.withColumns(
        {name: get_spans_for_width(width) for name, width in widths.items()}
    )
    return annotated.withColumn(
        "kept_bytes", _remove_spans(data, col("removed_spans"))
    ).drop(spans_column)


def _find_repeated_spans(
    texts: DataFrame, widths: list[int], slack: int, block_bytes: int, save: SaveTable
) -> DataFrame:
    """Return possibly overlapping spans (`key`, `width`, `start`, `end`) that cover the repeated windows in `texts`.

    Anchors are `slack` bytes shorter than the shortest window. An anchor whose distinct chunks do not fit in a block is
    skewed (`is_crowded`). Its chunks are spread across many blocks. Each block resolves its local repeats and emits one
    copy of every window, and these are searched recursively at the same width with longer anchors. The recursion
    terminates because, with zero slack, an anchor has only one distinct chunk for a given width.
    """
    schema = "key binary, scope int, start int, length int, windows int, anchor long, recurs boolean, digest binary"
    chunks = texts.mapInArrow(
        partial(_chunk_batches, widths=widths, slack=slack), schema
    )
    chunks = save(chunks.withColumn("row", monotonically_increasing_id()), "pieces")
    row_count = F.count("*").alias("copies")
    anchors = chunks.groupBy("anchor").agg(row_count, F.max("recurs").alias("recurs"))
    anchors = save(
        anchors.filter("copies > 1 OR recurs").select("anchor", "copies"), "anchors"
    )
    chunks = (
        skew_aware_lookup_join(chunks, anchors, ["anchor"], spread_by="row")
        .filter("copies IS NOT NULL")
        .drop("copies")
    )
    chunks = save(chunks, "anchored-pieces")

    # Deduplicate chunks by content, regardless of which texts they occur in.
    example = F.min(struct("key", "start")).alias("example")
    distinct_chunks = save(
        chunks.groupBy("anchor", "digest", "scope", "length", "windows").agg(
            row_count, example
        ),
        "forms",
    )
    anchor_bytes = F.sum("length")
    first_seen = F.min("example")
    locality_key = when(
        anchor_bytes <= HOME_BYTES,
        xxhash64(first_seen["key"], floor(first_seen["start"] / HOME_BYTES)),
    ).alias("home")
    all_duplicated = (F.min("copies") > 1).alias("is_settled")
    anchor_stats = save(
        distinct_chunks.groupBy("anchor").agg(
            row_count, anchor_bytes.alias("load"), all_duplicated, locality_key
        ),
        "anchor-loads",
    )
    distinct_chunks = save(
        skew_aware_lookup_join(
            distinct_chunks.withColumnRenamed("copies", "weight"),
            anchor_stats,
            ["anchor"],
            "digest",
        ),
        "forms",
    )
    pending_chunks = distinct_chunks.filter("NOT is_settled")
    pending_bytes = anchor_stats.filter("NOT is_settled").agg(F.sum("load")).first()[0]
    can_recurse = lit(slack > 0) | (col("scope") == _ALL_WIDTHS)
    contents = _read_distinct_chunks(texts, pending_chunks, save).withColumn(
        "is_crowded", (col("load") > block_bytes) & can_recurse
    )
    search_results = save(
        _search_distinct_chunks(contents, pending_bytes or 0, widths, block_bytes),
        "searched",
    )
    spans = search_results.filter("data IS NULL").drop("data")
    residual_texts = search_results.filter("data IS NOT NULL").select(
        unhex(md5(concat_ws(":", F.hex("key"), "width", "start"))).alias("key"),
        col("width").alias("scope"),
        "data",
        col("key").alias("form"),
        col("start").alias("shift"),
    )
    if not residual_texts.isEmpty():
        residual_spans = _find_repeated_spans(
            residual_texts.select(texts.columns),
            widths,
            slack // SLACK_DIVISOR,
            block_bytes,
            save,
        )
        spans = spans.union(
            _shift_spans(residual_spans.join(residual_texts, "key"), "form")
        )

    spans_by_digest = (
        _merged(spans)
        .withColumnRenamed("key", "digest")
        .join(pending_chunks.select("digest", "weight"), "digest")
    )
    duplicate_spans = distinct_chunks.filter("is_settled").select(
        "digest", _full_chunk_spans(widths).alias("spans"), "weight"
    )
    spans_by_digest = spans_by_digest.union(duplicate_spans).withColumnRenamed(
        "weight", "copies"
    )
    chunk_spans = skew_aware_lookup_join(
        chunks, save(spans_by_digest, "form-spans"), ["digest"], spread_by="row"
    )
    return _shift_spans(
        chunk_spans.select("key", col("start").alias("shift"), inline("spans")), "key"
    )


def _full_chunk_spans(widths: list[int]) -> Column:
    """Return the spans for a chunk in which every window is repeated."""

    def build_span(width: int) -> Column:
        end = least("length", col("windows") + width - 1)
        has_windows = col("scope").isin(_ALL_WIDTHS, width) & (end >= width)
        return when(
            has_windows,
            struct(lit(width).alias("width"), lit(0).alias("start"), end.alias("end")),
        )

    return array_compact(array(*map(build_span, widths)))


def _shift_spans(spans: DataFrame, key_column: str) -> DataFrame:
    shifted_bounds = (
        (col(bound) + col("shift")).alias(bound) for bound in ("start", "end")
    )
    return spans.select(col(key_column).alias("key"), "width", *shifted_bounds)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], widths: list[int], slack: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for scope in batch["scope"].unique().to_pylist():
            min_width = scope or widths[0]
            max_width = scope or widths[-1]
            is_long_enough = pc.greater_equal(
                pc.binary_length(batch["data"]), min_width
            )
            texts = batch.filter(
                pc.and_(pc.equal(batch["scope"], scope), is_long_enough)
            )
            for row_slice in slices_by_size(
                pc.binary_length(texts["data"]).to_numpy(), BLOCK_BYTES
            ):
                yield _chunk_texts(texts[row_slice], min_width, max_width, slack)


def _chunk_texts(
    texts: pa.RecordBatch, min_width: int, max_width: int, slack: int
) -> pa.RecordBatch:
    """Split texts into chunks that cover `windows` start positions and up to `max_width` bytes from the last one."""
    block = TextBlock(texts["data"])
    hashes = RollingHash(block.data).windows(min_width - slack).view(np.int64)
    anchors = _sliding_minimum(hashes, slack + 1)
    window_ends = block.offsets[1:] - min_width + 1
    is_same_anchor = anchors[1:] == anchors[:-1]
    splits = np.unique(
        np.concatenate(
            [np.flatnonzero(~is_same_anchor) + 1, block.offsets[:-1], window_ends]
        )
    )
    oversized = (
        splits[i : i + 2] for i in np.flatnonzero(np.diff(splits) > MAX_CHUNK_WINDOWS)
    )
    splits = np.unique(
        np.concatenate(
            [splits, *(np.arange(*bounds, MAX_CHUNK_WINDOWS) for bounds in oversized)]
        )
    )
    is_within_text = splits[:-1] < window_ends[block.owners(splits[:-1])]
    starts = splits[:-1][is_within_text]
    last_starts = splits[1:][is_within_text] - 1
    # A chunk can contain an internal repeat only if its anchor slides out of the window and the minimum is unchanged.
    recurrences = np.flatnonzero(
        is_same_anchor & (anchors == hashes[: len(anchors)])[:-1]
    )
    row_indices = block.owners(starts)
    data = block.data.tobytes()
    ends = np.minimum(last_starts + max_width, block.offsets[row_indices + 1])
    window_counts = last_starts + 1 - starts
    extents = zip(starts.tolist(), ends.tolist(), window_counts.tolist())
    return pa.record_batch(
        {
            "key": texts["key"].take(row_indices),
            "scope": texts["scope"].take(row_indices),
            "start": (starts - block.offsets[row_indices]).astype(np.int32),
            "length": (ends - starts).astype(np.int32),
            "windows": window_counts.astype(np.int32),
            "anchor": anchors[starts],
            "recurs": np.searchsorted(recurrences, starts)
            < np.searchsorted(recurrences, last_starts),
            "digest": [
                xxhash.xxh3_128_digest(data[start:end] + count.to_bytes(2))
                for start, end, count in extents
            ],
        }
    )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while step := min(current_size, window_size - current_size):
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _read_distinct_chunks(
    texts: DataFrame, chunks: DataFrame, save: SaveTable
) -> DataFrame:
    """Read each distinct chunk's `data` from offset `start` of its `source` text, using its digest as `key`."""
    metadata_columns = "scope", "windows", "weight", "anchor", "load", "home"
    request = struct(
        col("digest").alias("key"), *metadata_columns, "example.start", "length"
    )
    by_text = chunks.groupBy(col("example.key").alias("key"))
    requests = save(by_text.agg(collect_list(request).alias("forms")), "wanted-forms")

    def extract_chunks(text: Column) -> Column:
        def with_data(chunk: Column) -> Column:
            return chunk.withField(
                "data", substring(text, chunk["start"] + 1, chunk["length"])
            )

        return transform("forms", with_data)

    # Every read of a binary column copies it, so bind the text once for all of its chunks.
    source_texts = texts.join(requests.hint("shuffle_hash"), "key")
    contents = source_texts.select(
        col("key").alias("source"), inline(let(col("data"), extract_chunks))
    )
    return save(contents.drop("length").distinct(), "form-contents")


def _search_distinct_chunks(
    chunks: DataFrame, total_bytes: int, widths: list[int], block_bytes: int
) -> DataFrame:
    num_tasks = max(
        chunks.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / TASK_BYTES),
    )
    num_buckets = total_bytes // (5 * block_bytes) + 1
    anchor = when(col("is_crowded"), xxhash64("key")).otherwise(col("anchor"))
    locality_key = when(col("is_crowded") | col("home").isNull(), anchor).otherwise(
        col("home")
    )
    chunks = chunks.withColumns({"anchor": anchor, "home": locality_key})
    bucketed = chunks.withColumn(
        "bucket", pmod(xxhash64("home"), lit(num_buckets))
    ).repartition(num_tasks, "bucket")

    def search_bucket(bucket: pa.Table) -> pa.Table:
        bucket = (
            bucket.sort_by([("home", "ascending"), ("anchor", "ascending")])
            .combine_chunks()
            .to_batches()[0]
        )
        bounds = np.append(
            np.sort(np.unique(bucket["anchor"], return_index=True)[1]), len(bucket)
        )
        sizes = np.add.reduceat(
            pc.binary_length(bucket["data"]).to_numpy(), bounds[:-1]
        )
        blocks = (
            bucket[bounds[part.start] : bounds[part.stop]]
            for part in slices_by_size(sizes, 6 * block_bytes)
        )
        return pa.concat_tables(
            spans for block in blocks for spans in _search_block(block, widths)
        )

    return bucketed.groupBy("bucket").applyInArrow(
        search_bucket, "key binary, width int, start int, end int, data binary"
    )


def _search_block(chunks: pa.RecordBatch, widths: list[int]) -> Iterator[pa.Table]:
    """Yield the chunks' repeated spans and, for skewed anchors, the spans to search recursively with their `data`."""
    chunks = chunks.sort_by([("source", "ascending"), ("start", "ascending")])
    block = TextBlock(chunks["data"])
    scopes = chunks["scope"].to_numpy()
    data, positions = _merge_overlapping_excerpts(
        block, chunks["source"], chunks["start"].to_numpy()
    )
    for width, class_ids in zip(widths, substring_equivalence_classes(data, widths)):
        max_windows = np.clip(
            np.diff(block.offsets) - width + 1, 0, chunks["windows"].to_numpy()
        )
        window_counts = max_windows * np.isin(scopes, [_ALL_WIDTHS, width])
        row_indices = np.repeat(np.arange(len(block)), window_counts)
        starts = (
            np.arange(len(row_indices)) - lengths_to_offsets(window_counts)[row_indices]
        )
        class_ids = class_ids[positions[row_indices] + starts]
        repeated = np.flatnonzero(
            np.bincount(class_ids, chunks["weight"].to_numpy()[row_indices])[class_ids]
            > 1
        )
        skewed = np.flatnonzero(
            chunks["is_crowded"].to_numpy(zero_copy_only=False)[row_indices]
        )
        first_occurrences = np.sort(
            skewed[np.unique(class_ids[skewed], return_index=True)[1]]
        )
        for windows, include_data in ((repeated, False), (first_occurrences, True)):
            yield _windows_to_spans(
                chunks, width, row_indices[windows], starts[windows], include_data
            )


def _merge_overlapping_excerpts(
    excerpts: TextBlock, sources: pa.Array, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged bytes and each excerpt's offset in them. Excerpts must be sorted by source and start."""
    lengths = np.diff(excerpts.offsets)
    starts = (
        sources.dictionary_encode().indices.to_numpy().astype(np.int64) << 32
    ) + starts
    prev_max_ends = np.maximum.accumulate(np.append(0, starts + lengths))[:-1]
    overlaps = np.maximum(prev_max_ends - starts, 0)
    new_lengths = np.maximum(lengths - overlaps, 0)
    is_new_byte = np.repeat(
        np.tile([False, True], len(lengths)),
        np.column_stack([lengths - new_lengths, new_lengths]).ravel(),
    )
    return excerpts.data[is_new_byte], lengths_to_offsets(new_lengths)[:-1] - overlaps


def _windows_to_spans(
    chunks: pa.RecordBatch,
    width: int,
    row_indices: np.ndarray,
    starts: np.ndarray,
    include_data: bool,
) -> pa.Table:
    """Collapse each run of consecutive windows in a chunk into one span."""
    bounds = np.flatnonzero(
        np.diff((row_indices << 32) + starts, prepend=-2, append=-2) != 1
    )
    span_rows = row_indices[bounds[:-1]]
    span_starts = starts[bounds[:-1]]
    span_ends = starts[bounds[1:] - 1] + width
    data = pa.nulls(len(span_rows), pa.binary())
    if include_data:
        contents = chunks["data"].take(span_rows).to_pylist()
        data = pa.array(
            [
                content[start:end]
                for content, start, end in zip(contents, span_starts, span_ends)
            ],
            data.type,
        )
    span_columns = np.array(
        [np.full(len(span_rows), width), span_starts, span_ends], np.int32
    )
    return pa.table(
        [chunks["key"].take(span_rows), *span_columns, data],
        names=["key", "width", "start", "end", "data"],
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Return the sorted `spans` for each key, merging overlapping or adjacent spans of the same width."""
    window_spec = Window.partitionBy("key", "width").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = (
        spans.distinct()
        .repartition("key")
        .withColumn("follows_gap", col("start") > prev_max_end)
    )
    runs = gaps.withColumn("run", count_if("follows_gap").over(window_spec)).groupBy(
        "key", "width", "run"
    )
    merged_spans = runs.agg(
        struct("width", F.min("start").alias("start"), F.max("end").alias("end")).alias(
            "span"
        )
    )
    return merged_spans.groupBy("key").agg(
        sort_array(collect_list("span")).alias("spans")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def concat_remaining_bytes(text: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(length(text)))
        parts = zip_with(
            starts,
            ends,
            lambda start, end: substring(text, start + 1, end - start).cast("string"),
        )
        return array_join(parts, "").cast("binary")

    return let(data, concat_remaining_bytes)
