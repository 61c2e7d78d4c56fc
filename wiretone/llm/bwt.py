"""Repeated substring detection within a bounded block of bytes, using the Burrows-Wheeler transform (BWT).

The LCP array construction follows Beller et al., "Computing the longest common prefix array based on the
Burrows-Wheeler transform". It finds LCP values in increasing order, so it can stop at the maximum length required.
"""

from collections.abc import Iterator, Sequence

import numpy as np

# Sorting packs two ranks and a position into one 64-bit word, which limits the size of a block.
POSITION_BITS = 21


def substring_equivalence_classes(
    data: np.ndarray, lengths: Sequence[int]
) -> Iterator[np.ndarray]:
    """For each length, yield a class id per position. Ids match if and only if the substrings of that length match."""
    codes = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint16)
    symbols = np.append(codes[data], np.uint16(0))
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols[suffix_array - 1], max(lengths))
    for length in lengths:
        class_ids = np.empty(len(symbols), np.int32)
        class_ids[suffix_array] = np.cumsum(lcp < length, dtype=np.int32)
        yield class_ids[:-1]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Symbols must be small integers ending in a unique 0 sentinel.

    Each round sorts only the suffixes that are still tied, within the slots they already occupy.
    """
    size, mask = len(symbols), 2**POSITION_BITS - 1
    if size > mask:
        raise ValueError(f"A block holds fewer than {mask} bytes")
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    keys = np.zeros(size, np.int64)
    length = min(2 * POSITION_BITS // symbol_bits, size)
    for offset in range(length):
        keys <<= symbol_bits
        keys[: size - offset] |= symbols[offset:]
    tied = slots = np.arange(size, dtype=np.int32)
    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int32)
    while len(tied):
        keys <<= POSITION_BITS
        keys |= tied
        keys.sort()
        suffix_array[slots] = tied = keys & mask
        keys >>= POSITION_BITS
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[tied] = group_starts = np.maximum.accumulate(slots * is_boundary[:-1])
        unresolved = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied.take(unresolved)
        slots = slots.take(unresolved)
        keys = np.left_shift(
            group_starts.take(unresolved), POSITION_BITS, dtype=np.int64
        ) | ranks.take(tied + length)
        length *= 2
    return suffix_array


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor, capped at `max_lcp`.

    Suffixes with a common prefix form an interval. Step n extends the queued intervals backwards by every preceding
    symbol. If a new interval ends at an unvisited boundary, the LCP at that boundary is n. Only those intervals are
    queued, so there is at most one per suffix overall.
    """
    index = _WaveletMatrix(bwt)
    lcp = np.full(len(bwt) + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, -1]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([len(bwt)], np.int32)
    for length in range(max_lcp):
        starts, ends = index.extend(starts, ends)
        unvisited = (lcp.take(ends) == max_lcp).nonzero()[0]
        if not len(unvisited):
            break
        starts = starts.take(unvisited)
        ends = ends.take(unvisited)
        lcp[ends] = length
    return lcp[:-1]


class _WaveletMatrix:
    """A wavelet matrix over the BWT, storing cumulative zero-bit counts for each pass of an LSD radix sort.

    Traversing all levels splits an interval by symbol and maps each subinterval to its position in sorted order, which
    gives the backward extension for each symbol.
    """

    def __init__(self, bwt: np.ndarray):
        self.sorted_place = np.empty(len(bwt), np.int32)
        self.sorted_place[np.argsort(bwt, kind="stable")] = np.arange(
            len(bwt), dtype=np.int32
        )
        run_ends = np.append(np.flatnonzero(bwt[1:] != bwt[:-1]) + 1, len(bwt)).astype(
            np.int32
        )
        self.run_end = np.repeat(run_ends, np.diff(run_ends, prepend=0))
        self.levels = np.zeros((int(bwt.max()).bit_length(), len(bwt) + 1), np.int32)
        for bit, zeros_before in enumerate(self.levels):
            is_zero = bwt & (1 << bit) == 0
            np.cumsum(is_zero, dtype=np.int32, out=zeros_before[1:])
            bwt = np.concatenate([bwt.compress(is_zero), bwt.compress(~is_zero)])

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all backward extensions. Most intervals lie within a single-symbol run and skip the traversal."""
        is_run = self.run_end.take(starts) >= ends
        runs = is_run.nonzero()[0]
        mixed = (~is_run).nonzero()[0]
        bounds = np.array([starts.take(mixed), ends.take(mixed)])
        for zeros_before in self.levels:
            zero_counts = zeros_before.take(bounds)
            child_bounds = np.concatenate(
                [zero_counts, bounds - zero_counts + zeros_before[-1]], axis=1
            )
            bounds = child_bounds.compress(child_bounds[0] < child_bounds[1], axis=1)
        mapped = self.sorted_place.take(starts.take(runs))
        return np.concatenate([mapped, bounds[0]]), np.concatenate(
            [mapped + (ends - starts).take(runs), bounds[1]]
        )
