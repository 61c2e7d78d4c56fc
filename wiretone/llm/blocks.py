"""Vectorized processing of text blocks as flat byte arrays inside Spark tasks."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wiretone.llm.frames import to_utf8_bytes

# Small enough for a block's working arrays to roughly fit in the CPU cache.
BLOCK_BYTES = 256 * 1024


class TextBlock:
    """Complete texts in a contiguous byte buffer: text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, texts: pa.Array):
        self.array = texts.cast(pa.large_binary())
        _, offsets, data = self.array.buffers()
        bounds = np.frombuffer(offsets, np.int64)[self.array.offset :][: len(texts) + 1]
        self.data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
        self.offsets = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.array)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position. `positions` must be in ascending order."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.offsets))
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the maximal runs of True in `mask`. Runs never cross text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )


class RollingHash:
    """Polynomial hashes, modulo 2**64, of arbitrary spans of an integer sequence."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values), self.BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(values), pow(self.BASE, -1, 2**64), np.uint64)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(powers * values, out=self._sums[1:])

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each half-open span [start, end)."""
        hashes = (
            (self._sums[ends] - self._sums[starts])
            * self._inverse_powers[starts]
            * np.uint64(self.BASE)
        )
        return hashes ^ (hashes >> np.uint64(32))

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of `length` values, indexed by start position."""
        return self.between(
            slice(max(len(self._sums) - length, 0)), slice(length, None)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence of items into slices that exceed `target_size` by at most the size of their last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array over `data`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of `size` positions marking those covered by windows of `length` at the distinct `starts`."""
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] += 1
    deltas[starts + length] -= 1
    return np.cumsum(deltas[:-1]) > 0


def map_blocks(
    text_column: str,
    compute: Callable[[TextBlock], Mapping],
    schema_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `compute` to blocks of texts and return a struct column matching `schema_ddl`.

    `compute` returns each field's values for one block. Null texts are treated as empty.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block_slice in slices_by_size(
                pc.binary_length(texts).to_numpy(), block_bytes
            ):
                values = compute(TextBlock(texts[block_slice]))
                arrays = [
                    pa.array(values[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # Mark the UDF as nondeterministic so that a filter on one field does not make Spark evaluate it twice.
    return arrow_udf(apply, schema).asNondeterministic()(to_utf8_bytes(text_column))
