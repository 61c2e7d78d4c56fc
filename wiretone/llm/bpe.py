"""Byte-level BPE encoding and decoding that applies merges to the distinct words of the corpus.

The first scan collects the distinct words and encodes them partition by partition. The second scan encodes each text by
looking up its words. Texts are never shuffled: encoded words are broadcast in a size-limited lexicon that prioritises
the most frequent ones, and rare words that do not fit are encoded locally in each block.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, floor, length, log2

from wiretone.llm.blocks import (
    BLOCK_BYTES,
    TextBlock,
    map_blocks,
    lengths_to_offsets,
    slices_by_size,
)
from wiretone.llm.frames import scratch_tables, to_utf8_bytes, with_struct_fields
from wiretone.llm.word_split import SPLIT_PATTERN, expand_indices, split_words

MAX_LEXICON_BYTES = 16 * 1024**2
NO_MERGE = np.iinfo(np.int32).max

# Words are bucketed by log2 of their block frequency, with this many buckets per doubling (at most 512 in total).
_STEPS_PER_DOUBLING = 8


class Vocabulary:
    """A ranked BPE vocabulary. Two tokens can merge if their concatenation is a token; lower ranks merge first."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.pattern = pattern
        self.tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs = np.array([pair for pair, _ in merges] + [np.iinfo(np.int64).max])
        self._merged = np.array([rank for _, rank in merges] + [NO_MERGE], np.int32)
        self.byte_merges = self.merged(
            self.byte_tokens[:, None], self.byte_tokens[None, :]
        )

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a `.tiktoken` file with one base64 token and its rank per line. Executors do not need the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or `NO_MERGE` if the pair cannot merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], NO_MERGE)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    block_bytes: int = 3 * 1024**2,
    and_decode: bool = False,
    lexicon_bytes: int = MAX_LEXICON_BYTES,
) -> DataFrame:
    """Add a `token_ids` column with the BPE encoding of each text, without special tokens.

    Each task processes about `block_bytes` of text at a time and the broadcast lexicon is capped at `lexicon_bytes`, so
    memory use does not grow with the corpus. Neither setting affects the ids. Null and empty texts produce no tokens,
    duplicate rows are preserved, and empty input gives empty output. Texts are never truncated; encoding uses tens of
    bytes of memory per input byte.

    Set `and_decode` to also add the `decoded` column from `decode` without sending the ids to a second Python worker.
    """
    lexicon = build_corpus_lexicon(
        docs, vocabulary, text_column, block_bytes, lexicon_bytes
    )
    lexicon_broadcast = docs.sparkSession.sparkContext.broadcast(lexicon)

    def process_block(block: TextBlock) -> dict:
        ids = _encode_block(block, vocabulary, lexicon_broadcast.value)
        return {
            "token_ids": ids,
            "decoded": _decode_lists(ids, vocabulary.tokens) if and_decode else None,
        }

    schema = (
        "token_ids array<int>, decoded binary" if and_decode else "token_ids array<int>"
    )
    return with_struct_fields(
        docs, map_blocks(text_column, process_block, schema, block_bytes)
    )


def build_corpus_lexicon(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str,
    block_bytes: int,
    max_bytes: int,
) -> pa.Table:
    """Build a `word` to `token_ids` lookup table of up to `max_bytes`, prioritising words found in the most blocks."""

    def extract_block_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in _iter_blocks(batches, block_bytes):
            yield pa.record_batch(
                {"word": split_words(TextBlock(texts), pattern).distinct}
            )

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pa.chunked_array(
            [batch["word"] for batch in batches], pa.binary()
        ).combine_chunks()
        yield pa.record_batch(
            {"word": words, "token_ids": _MergeReplay(words, vocabulary).run()}
        )

    pattern = vocabulary.pattern
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    frequency_bucket = floor(_STEPS_PER_DOUBLING * log2(count("*"))).alias("spread")
    # Each entry stores two offsets, the word's bytes, and at most one token id per byte.
    entry_bytes = 8 + 5 * length("word").cast("long")
    with scratch_tables() as save_table:
        block_words = docs.select(to_utf8_bytes(text_column)).mapInArrow(
            extract_block_words, "word binary"
        )
        words = save_table(block_words.groupBy("word").agg(frequency_bucket), "words")
        buckets = sorted(
            words.groupBy("spread").agg(F.sum(entry_bytes).alias("bytes")).collect(),
            reverse=True,
        )
        cumulative_bytes = accumulate(bucket.bytes for bucket in buckets)
        top_buckets = [
            bucket.spread
            for bucket, total in zip(buckets, cumulative_bytes)
            if total <= max_bytes
        ]
        top_words = (
            words.filter(col("spread").isin(top_buckets))
            .select("word")
            .repartition(num_partitions)
        )
        return (
            top_words.mapInArrow(encode_words, "word binary, token_ids array<int>")
            .toArrow()
            .combine_chunks()
        )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Array]:
    for texts in (batch.column(0) for batch in batches):
        yield from (
            texts[row_slice]
            for row_slice in slices_by_size(
                pc.binary_length(texts).to_numpy(), block_bytes
            )
        )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary `decoded` column. Null lists and lists with a null or unknown id give null."""
    tokens = vocabulary.tokens

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in slices_by_size(np.diff(id_lists.offsets), BLOCK_BYTES):
                yield _decode_lists(id_lists[row_slice], tokens)

    return encoded.withColumn("decoded", decode_batches(ids_column))


def _decode_lists(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
    )
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    return pc.binary_join(
        pa.ListArray.from_arrays(
            offsets, tokens.take(valid_ids), mask=id_lists.is_null()
        ),
        b"",
    )


def _encode_block(
    block: TextBlock, vocabulary: Vocabulary, lexicon: pa.Table
) -> pa.ListArray:
    words = split_words(block, vocabulary.pattern)
    matched = lexicon.filter(pc.is_in(lexicon["word"], words.distinct))
    missing = words.distinct.filter(
        pc.invert(pc.is_in(words.distinct, matched["word"]))
    )
    entries = pa.concat_tables(
        [
            matched,
            pa.table(
                [missing, _MergeReplay(missing, vocabulary).run()], matched.schema
            ),
        ]
    )
    word_token_ids = entries["token_ids"].take(
        pc.index_in(words.distinct, entries["word"])
    )
    return expand_indices(words.texts, word_token_ids.combine_chunks())


class _MergeReplay:
    """Applies BPE merges using a linked list of tokens per word and an inverted index from rank to pair positions.

    Each token is stored at the position of its first byte. One extra position, `sentinel`, terminates every list at
    both ends.
    """

    GONE = -1

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        block = TextBlock(words)
        self.vocabulary = vocabulary
        self.offsets = block.offsets
        sentinel = len(block.data)
        self.tokens = np.append(vocabulary.byte_tokens[block.data], np.int32(self.GONE))
        self.before = np.arange(-1, sentinel, dtype=np.int32)
        self.after = np.arange(1, sentinel + 2, dtype=np.int32)
        self.before[self.offsets[:-1]] = self.after[self.offsets[1:] - 1] = sentinel
        self.pending = np.full(sentinel + 1, NO_MERGE, np.int32)
        self.pending[: max(sentinel - 1, 0)] = vocabulary.byte_merges[
            block.data[:-1], block.data[1:]
        ]
        self.pending[self.offsets[1:] - 1] = NO_MERGE

        # A word in the vocabulary is encoded as a single token, even if the merges would not produce it.
        word_ids = pc.index_in(words, vocabulary.tokens).fill_null(self.GONE).to_numpy()
        matched_positions = np.flatnonzero(
            np.repeat(word_ids != self.GONE, np.diff(self.offsets))
        )
        self.tokens[matched_positions], self.pending[matched_positions] = (
            self.GONE,
            NO_MERGE,
        )
        self.tokens[self.offsets[:-1][word_ids != self.GONE]] = word_ids[
            word_ids != self.GONE
        ]

        self.places: dict[int, list[np.ndarray]] = {}
        self.ranks: list[int] = []
        self._index(np.arange(sentinel))

    def run(self) -> pa.ListArray:
        """Apply every merge in rank order and return the tokens of each word."""
        while self.ranks:
            rank = heapq.heappop(self.ranks)
            candidates = np.concatenate(self.places.pop(rank))
            left_pos = np.sort(candidates[self.pending[candidates] == rank])
            if len(left_pos):
                self._merge(self._due(left_pos, rank), rank)
        remaining = np.flatnonzero(self.tokens != self.GONE)
        return pa.ListArray.from_arrays(
            np.searchsorted(remaining, self.offsets), self.tokens[remaining]
        )

    def _due(self, left_pos: np.ndarray, rank: int) -> np.ndarray:
        """Select the pairs of this rank that can merge in one batch with the same result as merging left to right."""
        word_indices = np.searchsorted(self.offsets, left_pos, "right")
        same_word_as_prev = np.concatenate(
            [[False], word_indices[1:] == word_indices[:-1]]
        )
        if not same_word_as_prev.any():
            return left_pos
        if self._enables_lower_rank(left_pos[:-1][same_word_as_prev[1:]], rank):
            self._index(left_pos[same_word_as_prev])
            return left_pos[~same_word_as_prev]
        # In a run of overlapping pairs, such as "aaaa", merge every other pair.
        indices = np.arange(len(left_pos))
        overlaps = np.concatenate([[False], self.after[left_pos[:-1]] == left_pos[1:]])
        return left_pos[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]

    def _enables_lower_rank(self, left_pos: np.ndarray, rank: int) -> bool:
        ids = np.full(len(left_pos), rank)
        prev_ids = self.tokens[self.before[left_pos]]
        next_ids = self.tokens[self.after[self.after[left_pos]]]
        new_ranks = self.vocabulary.merged(
            np.concatenate([prev_ids, ids, ids]), np.concatenate([ids, ids, next_ids])
        )
        return new_ranks.min() < rank

    def _merge(self, left_pos: np.ndarray, rank: int) -> None:
        right_pos = self.after[left_pos]
        self.tokens[left_pos], self.tokens[right_pos], self.pending[right_pos] = (
            rank,
            self.GONE,
            NO_MERGE,
        )
        self.after[left_pos] = next_pos = self.after[right_pos]
        self.before[next_pos] = left_pos
        prev_pos = self.before[left_pos]
        affected = np.concatenate(
            [left_pos, prev_pos[:1], prev_pos[1:][prev_pos[1:] != left_pos[:-1]]]
        )
        affected = affected[affected < len(self.tokens) - 1]
        self.pending[affected] = self.vocabulary.merged(
            self.tokens[affected], self.tokens[self.after[affected]]
        )
        self._index(affected)

    def _index(self, positions: np.ndarray) -> None:
        positions = positions[self.pending[positions] != NO_MERGE]
        if not len(positions):
            return
        entries = np.sort(self.pending[positions].astype(np.int64) << 32 | positions)
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self.places:
                heapq.heappush(self.ranks, rank)
            self.places.setdefault(rank, []).append(positions[start:end])
