"""Document quality scoring using heuristic rules and a model that labels each line as content or boilerplate."""

import math
import string
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, xxhash64

from wiretone.llm.blocks import (
    TextBlock,
    binary_array,
    coverage_mask,
    map_blocks,
    lengths_to_offsets,
)
from wiretone.llm.crf import LinearChainCRF, fit_crf
from wiretone.llm.frames import bounded_sample, with_struct_fields
from wiretone.plans.workspace import staged

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
# Repetition is detected on n-grams of 2 ** REPEAT_DOUBLINGS words.
REPEAT_DOUBLINGS = 3
# Character classes, each mapped to the fraction of a line that ordinary prose rarely exceeds.
CHARACTER_KINDS = {
    SYMBOLS: 0.03,
    string.ascii_uppercase: 0.25,
    string.digits: 0.25,
    "!?": 0.05,
    ".,;:": 0.2,
    "\"'()+-/=@[\\]^_`{}~": 0.1,
}
FEATURE_COUNT = len(CHARACTER_KINDS) + 5
TRAINING_SEQUENCE_LINES = 16


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 2000,
    max_lines: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LinearChainCRF:
    """Train the line classifier from `labels`, which maps a subset of document ids to a `quality` of 1 or 0.

    Lines inherit their document's label, but lines of low-quality documents with no clear boilerplate signal are
    dropped. Documents of both classes are then concatenated in random order, so the model also learns the transition
    rates between content and boilerplate. The sample has up to `max_documents` documents, half per label, and up to
    `max_lines` lines from each. The lines start at an offset derived from a hash of the text and wrap around, so
    footers are as likely to be sampled as headers.

    Null labels and ids are ignored. If either label has no lines, the model classifies every line as content.
    """
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    doc_labels = labels.select(col(id_column).alias("id"), col("quality").cast("int"))
    sample = _collect_training_sample(texts, doc_labels, max_documents, max_lines)
    line_labels = np.array(
        [
            label
            for _, label, values in sample
            for _ in range(len(values) // FEATURE_COUNT)
        ],
        int,
    )
    features = np.array([value for _, _, values in sample for value in values]).reshape(
        -1, FEATURE_COUNT
    )
    train_idx = np.flatnonzero(
        (line_labels == 1) | (features[:, 1:].max(axis=1) >= 0.5)
    )
    if len(set(line_labels[train_idx])) < 2:
        return LinearChainCRF(np.zeros(FEATURE_COUNT), np.zeros((2, 2)))
    sequences = np.resize(
        train_idx,
        (math.ceil(len(train_idx) / TRAINING_SEQUENCE_LINES), TRAINING_SEQUENCE_LINES),
    )
    return fit_crf(features[sequences], line_labels[sequences])


def _collect_training_sample(
    texts: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> list[Row]:
    """Collect the hash, label and flattened line features of each sampled document, sorted by hash."""
    feature_struct = map_blocks(
        "text",
        partial(_training_features, max_lines=max_lines),
        "features array<double>",
    )
    with staged(
        labels.join(texts.select("id").distinct(), "id"), "known-labels"
    ) as matched:
        neg, pos = (
            bounded_sample(matched.filter(col("quality") == label), max_documents // 2)
            for label in (0, 1)
        )
        sample = texts.join(broadcast(neg.union(pos)), "id").distinct()
        sample = (
            sample.withColumn("order", xxhash64("text", "id", "quality"))
            .orderBy("order")
            .limit(max_documents)
        )
        return sorted(
            sample.select("order", "quality", feature_struct["features"]).collect()
        )


def score_quality(
    docs: DataFrame,
    model: LinearChainCRF,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_content_share: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add document-level quality metrics and a `kept` flag. Words are split on ASCII whitespace, lines on `\\n`.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `SYMBOLS`).
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by 8-grams that occur more than once in the text.
    - `content_lines`: the model's Viterbi label for each non-blank line, true for content.
    - `content_share`: the fraction of `word_chars` in content lines.
    - `base_failed`: the text has fewer than `min_words` words, or more than `max_repeat_percent` of them are repeated.
    - `kept`: not `base_failed`, and `content_share` is at least `min_content_share`.

    Null and empty texts score zero on every metric and are not kept. Duplicate rows are scored independently, and empty
    input gives empty output. Requires no shuffle.
    """
    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "content_lines array<boolean>, content_share double"
    )
    scored = with_struct_fields(
        docs,
        map_blocks(text_column, partial(_compute_quality_metrics, model=model), schema),
    )
    word_count = col("n_words")
    fails_rules = (word_count < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * word_count
    )
    passes_filter = ~fails_rules & (col("content_share") >= min_content_share)
    return scored.withColumns({"base_failed": fails_rules, "kept": passes_filter})


def _character_mask(data: np.ndarray, characters: str) -> np.ndarray:
    lookup_table = bytes(chr(code) in characters for code in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as 0-based integer codes in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


class _LineStats:
    """Statistics for each non-blank line in a block."""

    def __init__(self, block: TextBlock):
        in_word = ~_character_mask(block.data, WHITE_SPACE)
        in_line = block.data != ord("\n")
        word_starts, word_ends = block.runs(in_word)
        word_bytes = block.data[in_word]
        word_offsets = lengths_to_offsets(word_ends - word_starts)
        word_ids = _factorize(
            block.owners(word_starts) << 32
            | _factorize(binary_array(word_bytes, word_offsets))
        )
        ngrams = word_ids
        for length in (2**step for step in range(REPEAT_DOUBLINGS)):
            ngrams = _factorize(ngrams[:-length] << 32 | ngrams[length:])
        is_repeat = coverage_mask(
            np.flatnonzero(np.bincount(ngrams)[ngrams] > 1),
            2**REPEAT_DOUBLINGS,
            len(word_ids),
        )

        line_starts, line_ends = block.runs(in_line)
        line_text_ids = _factorize(
            binary_array(
                block.data[in_line], lengths_to_offsets(line_ends - line_starts)
            )
        )
        first_word_idx = np.searchsorted(word_starts, line_starts)
        has_word = first_word_idx < np.searchsorted(word_starts, line_ends)
        word_bounds = np.append(first_word_idx[has_word], len(word_ids))
        byte_bounds = word_offsets[word_bounds]

        def count_true(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))

        self.owners = block.owners(line_starts[has_word])
        line_ids = _factorize(self.owners << 32 | line_text_ids[has_word])
        self.is_duplicate = np.diff(np.maximum.accumulate(line_ids), prepend=-1) == 0
        self.words = np.diff(word_bounds)
        self.repeat_words = count_true(is_repeat, word_bounds)
        self.echoed_words = count_true(np.diff(word_ids, prepend=-1) == 0, word_bounds)
        self.characters = np.diff(byte_bounds) - count_true(
            word_bytes >> 6 == 0b10, byte_bounds
        )
        self.by_kind = {
            chars: count_true(_character_mask(word_bytes, chars), byte_bounds)
            for chars in CHARACTER_KINDS
        }
        self.ends_sentence = _character_mask(word_bytes[byte_bounds[1:] - 1], ".!?")

    def features(self) -> np.ndarray:
        """Return a bias term and boilerplate features in [0, 1] per line. Unfamiliar prose styles trigger none."""
        char_counts = np.maximum(self.characters, 1)
        ratios = (
            self.by_kind[chars] / char_counts / threshold
            for chars, threshold in CHARACTER_KINDS.items()
        )
        return np.column_stack(
            [
                np.ones(len(self.words)),
                self.repeat_words / self.words,
                self.echoed_words / self.words,
                self.is_duplicate,
                (self.words <= 3) & ~self.ends_sentence,
                *(np.clip(ratio - 1, 0, 1) for ratio in ratios),
            ]
        )

    def by_text(self, values: np.ndarray, text_count: int) -> list[np.ndarray]:
        """Split per-line values into one array per text."""
        return np.split(values, np.searchsorted(self.owners, np.arange(1, text_count)))


def _training_features(block: TextBlock, max_lines: int) -> dict:
    stats = _LineStats(block)
    features = []
    for text, line_features in zip(
        block.array.to_pylist(), stats.by_text(stats.features(), len(block))
    ):
        is_sampled = np.roll(
            np.arange(len(line_features)) < max_lines, zlib.crc32(text)
        )
        features.append(line_features[is_sampled].ravel())
    return {"features": features}


def _compute_quality_metrics(block: TextBlock, model: LinearChainCRF) -> dict:
    stats = _LineStats(block)
    is_content = model.viterbi(stats.features(), np.diff(stats.owners, prepend=-1) != 0)

    def sum_per_text(counts: np.ndarray) -> np.ndarray:
        return np.bincount(stats.owners, counts, len(block)).astype(np.int64)

    return {
        "n_words": sum_per_text(stats.words),
        "word_chars": sum_per_text(stats.characters),
        "n_symbols": sum_per_text(stats.by_kind[SYMBOLS]),
        "n_dup_lines": sum_per_text(stats.is_duplicate),
        "n_repeat_words": sum_per_text(stats.repeat_words),
        "content_lines": stats.by_text(is_content, len(block)),
        "content_share": sum_per_text(stats.characters * is_content)
        / np.maximum(sum_per_text(stats.characters), 1),
    }
