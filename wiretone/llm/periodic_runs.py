"""Detect periodic runs (consecutively repeated word sequences), a common artifact of broken scrapers and models.

Some rotation of a run's period is a Lyndon word, under both the symbol ordering and its inverse. Under one of the two,
it ends exactly at the next smaller suffix (Bannai et al., "The 'Runs' Theorem"). This gives two candidate roots per
word. Suffix trees of the text and the reversed text then determine how far each root's period extends on either side.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wiretone.llm.blocks import TextBlock, binary_array, map_blocks, lengths_to_offsets
from wiretone.llm.frames import with_struct_fields
from wiretone.llm.suffix_tree import TERMINATOR, SparseTable, SuffixTrees

_OUTPUT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed_text binary"
)
# Small enough for a block's suffix trees to fit in the CPU cache.
_BLOCK_BYTES = 64 * 1024


def find_periodic_runs(
    docs: DataFrame,
    min_words: int = 6,
    min_exponent: int = 4,
    text_column: str = "text",
) -> DataFrame:
    """Add each text's `runs`, sorted by `start` and then `period`, and its `collapsed_text`. Requires no shuffle.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a span of words whose smallest
    period cannot be extended in either direction, with a `length` of at least `min_words` words and `min_exponent`
    periods. Runs may overlap or nest. The collapsed text drops every word after the first period of any run and joins
    the remaining words with single spaces.

    Null and empty texts have no runs and collapse to ''. Rows are processed independently, so duplicate rows get the
    same results and empty input gives empty output. Texts of any length are processed whole, using about 500 bytes of
    memory per word.
    """
    if min_exponent < 2:
        raise ValueError("A run holds its period at least twice")
    find_runs = partial(
        _find_runs_in_block, min_words=min_words, min_exponent=min_exponent
    )
    with_runs = with_struct_fields(
        docs, map_blocks(text_column, find_runs, _OUTPUT_SCHEMA, _BLOCK_BYTES)
    )
    return with_runs.withColumn("collapsed_text", col("collapsed_text").cast("string"))


def find_maximal_runs(
    symbols: np.ndarray, min_length: int, min_exponent: int
) -> np.ndarray:
    """Return the starts, lengths and periods of the runs. Each text must have a `TERMINATOR` on both sides."""
    forward_trees = SuffixTrees(symbols)
    reverse_trees = SuffixTrees(symbols[::-1])
    terminators = np.flatnonzero(symbols == TERMINATOR)
    text_ends = np.repeat(terminators, np.diff(terminators, prepend=-1))
    runs_by_ordering = []
    for ranks in (forward_trees.ranks, -forward_trees.ranks):
        root_ends = SparseTable(ranks, forward_trees.longest).next_smaller()
        root_starts = np.flatnonzero(root_ends <= text_ends)
        root_ends = root_ends[root_starts]
        periods = root_ends - root_starts
        left_lce = reverse_trees.common_extension(
            len(symbols) - root_starts, len(symbols) - root_ends
        )
        lengths = (
            left_lce + periods + forward_trees.common_extension(root_starts, root_ends)
        )
        # Every occurrence of the root yields the same run, so deduplicate by keeping only the first.
        is_run = (left_lce < periods) & (
            lengths >= np.maximum(min_length, min_exponent * periods)
        )
        runs_by_ordering.append(
            np.array(
                [
                    column[is_run]
                    for column in (root_starts - left_lce, lengths, periods)
                ]
            )
        )
    starts, _, periods = runs = np.concatenate(runs_by_ordering, axis=1)
    return runs[:, np.lexsort((periods, starts))]


def _find_runs_in_block(
    block: TextBlock, min_words: int, min_exponent: int
) -> dict[str, pa.Array]:
    in_word = (block.data != ord(" ")) & (
        (block.data < ord("\t")) | (block.data > ord("\r"))
    )
    word_starts, word_ends = block.runs(in_word)
    words = binary_array(
        block.data[in_word], lengths_to_offsets(word_ends - word_starts)
    )
    doc_offsets = np.searchsorted(word_starts, block.offsets)
    symbols = np.insert(
        words.dictionary_encode().indices.to_numpy() + 1, doc_offsets, TERMINATOR
    )

    symbol_starts, lengths, periods = find_maximal_runs(
        symbols, min_words, min_exponent
    )
    run_offsets = np.searchsorted(
        symbol_starts, doc_offsets + np.arange(len(doc_offsets))
    )
    doc_idx = np.repeat(np.arange(len(block)), np.diff(run_offsets))
    starts = symbol_starts - doc_idx - 1
    runs = pa.StructArray.from_arrays(
        [starts - doc_offsets[doc_idx], lengths, periods], ["start", "length", "period"]
    )

    start_counts, end_counts = (
        np.bincount(starts + offset, minlength=len(words) + 1)
        for offset in (periods, lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    remaining_words = pa.LargeListArray.from_arrays(
        lengths_to_offsets(keep_mask)[doc_offsets], words.filter(keep_mask)
    )
    return {
        "runs": pa.ListArray.from_arrays(run_offsets, runs),
        "collapsed_text": pc.binary_join(remaining_words, pa.scalar(b" ", words.type)),
    }
