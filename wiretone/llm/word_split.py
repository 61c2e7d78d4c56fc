"""Pre-tokenize text blocks into words. A byte-level tokenizer never merges across these word boundaries."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from wiretone.llm.blocks import TextBlock, binary_array

# The pre-tokenization regex used by GPT-2-style tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# UTF-8 whitespace starts with a control character, a space, or one of these four lead bytes.
_IS_NON_SPACE_START = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class Words(NamedTuple):
    """A dictionary-encoded block: its `distinct` words, and its `texts` as lists of indices into them."""

    distinct: pa.Array
    texts: pa.ListArray


def split_words(block: TextBlock, pattern: str) -> Words:
    """Split each text into matches of `pattern`. `SPLIT_PATTERN` runs only once per distinct chunk of the block."""
    is_boundary = np.zeros(len(block.data) + 1, bool)
    is_boundary[block.offsets] = True
    if pattern == SPLIT_PATTERN:
        is_boundary[find_word_boundaries(block)] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = binary_array(block.data, boundaries).dictionary_encode()
    split = partial(regex.compile(pattern).findall, concurrent=False)
    matches = pa.array(
        [split(chunk) for chunk in decoded(chunks.dictionary)], pa.list_(pa.binary())
    )
    words = matches.values.dictionary_encode()
    chunks_by_text = pa.ListArray.from_arrays(
        np.searchsorted(boundaries, block.offsets), chunks.indices
    )
    words_by_chunk = pa.ListArray.from_arrays(matches.offsets, words.indices)
    return Words(words.dictionary, expand_indices(chunks_by_text, words_by_chunk))


def expand_indices(indices: pa.ListArray, lookup: pa.ListArray) -> pa.ListArray:
    """Replace each list of indices with the concatenation of the corresponding lists in `lookup`."""
    selected = lookup.take(indices.values)
    return pa.ListArray.from_arrays(
        selected.offsets.take(indices.offsets), selected.values
    )


def decoded(chunks: pa.Array) -> list[str]:
    """Decode byte strings as UTF-8, substituting the replacement character for invalid sequences."""
    return [
        chunk.decode(errors="replace")
        for chunk in chunks.to_numpy(zero_copy_only=False)
    ]


def find_word_boundaries(block: TextBlock) -> np.ndarray:
    """Return byte offsets where the block can be split without changing the matches of `SPLIT_PATTERN`."""
    before = block.data[:-2]
    current = block.data[1:-1]
    after = block.data[2:]
    spaces = np.flatnonzero(current == ord(" "))
    newlines = np.flatnonzero(current == ord("\n"))
    # A text's trailing space belongs to the preceding whitespace, regardless of how the next text starts.
    spaces = spaces[~np.isin(spaces + 2, block.offsets)]
    punct = np.flatnonzero((current == ord(",")) | (current == ord(".")))
    ends_line = (before[newlines] == ord(".")) | _IS_LETTER[before[newlines]]
    line_ends = newlines[ends_line & _IS_NON_SPACE_START[after[newlines]]]
    boundaries = (
        spaces[_IS_NON_SPACE_START[after[spaces]]],
        punct[_IS_LETTER[before[punct]]],
        line_ends,
        line_ends + 1,
    )
    return np.concatenate(boundaries) + 1
