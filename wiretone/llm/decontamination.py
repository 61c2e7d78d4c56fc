"""Benchmark decontamination of training data based on word n-gram overlap."""

import math
import re
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from wiretone.llm.blocks import (
    RollingHash,
    TextBlock,
    coverage_mask,
    map_blocks,
    lengths_to_offsets,
)
from wiretone.llm.frames import unused_name, to_utf8_bytes, with_struct_fields
from wiretone.plans.lookups import lookup_join
from wiretone.plans.workspace import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = rb"[0-9A-Za-z\x80-\xff]+"
# A `bytes.translate` table that lowercases A-Z and replaces non-word bytes with spaces.
BYTE_NORMALISATION_TABLE = b"".join(
    bytes([code]).lower() if re.match(WORD_PATTERN, bytes([code])) else b" "
    for code in range(256)
)
# Bytes of benchmark text per broadcast. The resulting index is about eight times this size.
PASS_BYTES = 8 * 1024**2
BROADCASTS_PER_SCAN = 4

_HIT_COLUMNS = ("hit_words", "item_ids")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_percent: int = 5,
    text_column: str = "text",
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with `benchmark`, a table of `item_id` and `text`.

    An n-gram is `ngram_size` consecutive words of an item, or the whole item if it is shorter. Matching ignores
    punctuation and ASCII case. A document word is a hit if it is part of a matching n-gram. The added columns are
    `n_words`, `hit_words` (zero-based positions), `item_ids` (distinct, sorted strings), `n_hit`, and `contaminated`
    (true if there are hits and they make up at least `min_percent` of the words).

    Null texts in either table have no words. Items with a null id produce hits but are omitted from `item_ids`.
    Duplicate documents are preserved, benchmark items are deduplicated, and either table may be empty.

    Distinct n-grams are broadcast as a hash set. Each hash match is verified word for word, only once regardless of how
    many items share the n-gram. Texts are never truncated; scanning uses tens of bytes of memory per input byte. The
    benchmark is sharded into broadcasts covering about `pass_bytes` of text each. Up to `BROADCASTS_PER_SCAN` shards
    need one scan and no shuffle. Any additional scans materialize only their hits, which are joined to the final scan.
    """
    items = benchmark.select(
        col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    ).distinct()
    shards = range(
        max(
            1,
            math.ceil(
                (items.agg(F.sum(F.length("text"))).first()[0] or 0) / pass_bytes
            ),
        )
    )

    def broadcast_index(shard: int) -> Broadcast:
        shard_items = items.filter(
            pmod(F.hash("item_id", "text"), lit(len(shards))) == shard
        ).toArrow()
        return docs.sparkSession.sparkContext.broadcast(
            _index_windows(shard_items, ngram_size)
        )

    *prior_scans, final_scan = (
        shards[start : start + BROADCASTS_PER_SCAN]
        for start in shards[::BROADCASTS_PER_SCAN]
    )
    prior_hits = [
        _materialize_hits(docs, text_column, list(map(broadcast_index, scan)))
        for scan in prior_scans
    ]
    docs = with_struct_fields(
        docs, _scan_text_column(text_column, list(map(broadcast_index, final_scan)))
    )
    if prior_hits:
        docs = _join_materialized_hits(
            docs, reduce(lambda acc, df: acc.union(df), prior_hits), text_column
        )
    hit_count = size("hit_words").cast("long")
    is_contaminated = (hit_count > 0) & (
        100 * hit_count >= min_percent * col("n_words")
    )
    return docs.withColumns({"n_hit": hit_count, "contaminated": is_contaminated})


def _scan_text_column(text_column: str, indexes: list[Broadcast]) -> Column:
    schema = "n_words long, hit_words array<int>, item_ids array<string>"
    return map_blocks(text_column, partial(_scan, indexes=indexes), schema)


def _materialize_hits(
    docs: DataFrame, text_column: str, indexes: list[Broadcast]
) -> DataFrame:
    scanned = docs.select(
        sha2(to_utf8_bytes(text_column), 256).alias("digest"),
        _scan_text_column(text_column, indexes).alias("found"),
    )
    hits = materialize(
        scanned.select("digest", "found.*").filter(size("hit_words") > 0),
        "benchmark-hits",
    )
    for index in indexes:
        index.unpersist()
    return hits


def _join_materialized_hits(
    docs: DataFrame, hits: DataFrame, text_column: str
) -> DataFrame:
    hits_agg = struct(
        *(flatten(collect_set(name)).alias(name) for name in _HIT_COLUMNS)
    ).alias("stored")
    by_digest = materialize(hits.groupBy("digest").agg(hits_agg), "benchmark-hits")
    temp_col = unused_name("stored")
    digest = sha2(to_utf8_bytes(text_column), 256).alias("digest")
    partition_id = spark_partition_id().alias("origin")
    joined = lookup_join(
        docs.select(struct("*").alias("row"), digest, partition_id),
        by_digest,
        ["digest"],
        ["origin"],
    )
    merged = {
        name: sort_array(array_union(name, coalesce(col(temp_col)[name], name)))
        for name in _HIT_COLUMNS
    }
    return (
        joined.select("row.*", col("stored").alias(temp_col))
        .withColumns(merged)
        .drop(temp_col)
    )


def remove_hit_spans(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Remove matched spans from the texts returned by `find_contamination`, as an alternative to dropping documents."""

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, hit_words: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_words, texts.to_pylist(), hit_words.to_pylist()), pa.binary()
        )

    return docs.withColumn(
        text_column,
        remove_spans(col(text_column).cast("binary"), "hit_words").cast("string"),
    )


def _remove_words(text: bytes | None, positions: list[int]) -> bytes | None:
    if not positions:
        return text
    segments = re.split(b"(%s)" % WORD_PATTERN, text)
    hit_positions = set(positions)
    for position in positions:
        segments[2 * position + 1] = b""
        if position - 1 in hit_positions:
            segments[2 * position] = b""
    return b"".join(segments)


class _TokenizedBlock:
    """The normalised words of a block, indexed consecutively across all of its texts."""

    def __init__(self, block: TextBlock):
        self.text = block.data.tobytes().translate(BYTE_NORMALISATION_TABLE)
        data = np.frombuffer(self.text, np.uint8)
        self.starts, self.ends = block.runs(data != ord(" "))
        self.owners = block.owners(self.starts)
        self.counts = np.bincount(self.owners, minlength=len(block))
        self.hashes = RollingHash(RollingHash(data).between(self.starts, self.ends))

    def within_one_text(self, ngram_starts: np.ndarray, length: int) -> np.ndarray:
        """Filter `ngram_starts` to the n-grams of `length` words that do not cross a text boundary."""
        return ngram_starts[
            self.owners[ngram_starts] == self.owners[ngram_starts + length - 1]
        ]


def _index_windows(items: pa.Table, ngram_size: int) -> dict:
    """Build an inverted index from distinct n-grams to items, sorted by hash, with a hash slot bitmap as prefilter."""
    words = _TokenizedBlock(TextBlock(items["text"].combine_chunks()))
    lengths = np.minimum(words.counts, ngram_size)[words.owners]
    starts = np.flatnonzero(
        np.arange(len(lengths)) + lengths <= np.cumsum(words.counts)[words.owners]
    )
    ends = starts + lengths[starts]
    hashes = words.hashes.between(starts, ends)
    occupied = np.zeros(1 << (8 * len(hashes) + 2**20).bit_length(), bool)
    occupied[hashes.view(np.int64) & (len(occupied) - 1)] = True
    order = np.argsort(hashes)
    hashes = hashes[order]
    spans = np.column_stack([words.starts[starts], words.ends[ends - 1]])[order]
    canonical_ids = np.arange(len(hashes))
    seen = {}
    duplicates = np.flatnonzero(hashes[1:] == hashes[:-1])
    for ngram_id in np.union1d(duplicates, duplicates + 1).tolist():
        canonical_ids[ngram_id] = seen.setdefault(
            b" ".join(words.text[slice(*spans[ngram_id])].split()), ngram_id
        )
    postings = np.unique(canonical_ids << 32 | words.owners[starts][order])
    distinct_ids, posting_offsets = np.unique(postings >> 32, return_index=True)
    return {
        "lengths": np.unique(lengths).tolist(),
        "occupied": occupied,
        "hashes": hashes[distinct_ids],
        "extents": spans[distinct_ids].astype(np.uint32),
        "first_items": np.append(posting_offsets, len(postings)).astype(np.uint32),
        "items": postings.astype(np.uint32),
        "text": words.text,
        "item_ids": items["item_id"].to_pylist(),
    }


def _find_occurrences(words: _TokenizedBlock, index: dict, length: int) -> np.ndarray:
    """Return the starting word position and n-gram id of each verified match of `length` words."""
    hashes = words.hashes.windows(length)
    candidates = np.flatnonzero(
        index["occupied"][hashes.view(np.int64) & (len(index["occupied"]) - 1)]
    )
    candidates = words.within_one_text(candidates, length)
    lows, highs = (
        np.searchsorted(index["hashes"], hashes[candidates], side)
        for side in ("left", "right")
    )
    matches = []
    for pos, low, high in np.column_stack([candidates, lows, highs])[
        lows < highs
    ].tolist():
        ngram = words.text[words.starts[pos] : words.ends[pos + length - 1]].split()
        bucket = enumerate(index["extents"][low:high].tolist(), low)
        matches += [
            (pos, ngram_id)
            for ngram_id, (start, end) in bucket
            if index["text"][start:end].split() == ngram
        ]
    return np.array(matches, np.int64).reshape(-1, 2).T


def _scan(block: TextBlock, indexes: list[Broadcast]) -> dict:
    words = _TokenizedBlock(block)
    is_hit = np.zeros(len(words.starts), bool)
    item_ids = [set() for _ in range(len(block))]
    for index, length in (
        (broadcast.value, length)
        for broadcast in indexes
        for length in broadcast.value["lengths"]
    ):
        starts, ngram_ids = _find_occurrences(words, index, length)
        if len(starts):
            is_hit |= coverage_mask(starts, length, len(is_hit))
            doc_indices, match_offsets = np.unique(
                words.owners[starts], return_index=True
            )
            for doc_index, doc_ngram_ids in zip(
                doc_indices, np.split(ngram_ids, match_offsets[1:])
            ):
                postings = [
                    index["items"][slice(*index["first_items"][i : i + 2])]
                    for i in np.unique(doc_ngram_ids)
                ]
                item_ids[doc_index].update(
                    index["item_ids"][item]
                    for item in np.unique(np.concatenate(postings))
                )
    hits = np.flatnonzero(is_hit)
    doc_offsets = lengths_to_offsets(words.counts)
    return {
        "n_words": words.counts,
        "hit_words": np.split(
            hits - doc_offsets[words.owners[hits]],
            np.searchsorted(hits, doc_offsets[1:-1]),
        ),
        "item_ids": [sorted(ids - {None}) for ids in item_ids],
    }
