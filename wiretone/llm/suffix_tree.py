"""Longest common extension (LCE) queries over texts, using suffix trees.

The LCE of two positions is the string depth of the lowest common ancestor of their leaves. That ancestor is the
shallowest node between the leaves in an Euler tour, so a range minimum query on a sparse table finds it in O(1).
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from wiretone.llm.blocks import lengths_to_offsets

TERMINATOR = 0
_NO_NODE = -1


class SuffixTrees:
    """One suffix tree per text, built from concatenated texts of positive symbols that each end with `TERMINATOR`.

    `ranks` orders the suffixes of each text lexicographically, and `longest` is the length of the longest text.
    """

    def __init__(self, symbols: np.ndarray):
        offsets = np.append(0, np.flatnonzero(symbols == TERMINATOR) + 1)
        parents, starts, depths = _build_ukkonen_trees(
            symbols.tolist(), offsets.tolist()
        )
        tour, first_visits = _euler_tour(
            parents, depths, symbols[starts + _parent_depths(depths, parents)]
        )
        is_leaf = np.zeros(len(tour), bool)
        is_leaf[first_visits[: len(symbols)]] = True
        self.longest = int(np.diff(offsets).max())
        self.ranks = (
            np.cumsum(is_leaf, dtype=np.int32)[first_visits[: len(symbols)]] - 1
        )
        # Queries only involve leaves, so store just the minimum depth between consecutive leaves.
        self._tour = SparseTable(
            np.minimum.reduceat(tour, np.flatnonzero(is_leaf)), self.longest
        )

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the common prefix length of the suffixes at each pair of distinct positions in the same text."""
        left, right = self.ranks[left], self.ranks[right]
        return self._tour.minimum(np.minimum(left, right), np.maximum(left, right))


class SparseTable:
    """Precomputed minima of all power-of-two ranges of `values`, for range minimum queries up to `max_span` long."""

    def __init__(self, values: np.ndarray, max_span: int):
        # Each row ends with a minimum-value sentinel so that searches stay in bounds.
        self._rows = np.full(
            (max_span.bit_length(), len(values) + 1), np.iinfo(np.int32).min, np.int32
        )
        self._rows[0, :-1] = values
        for level, (prev_row, row) in enumerate(pairwise(self._rows)):
            np.minimum(
                prev_row[: -(2**level)], prev_row[2**level :], out=row[: -(2**level)]
            )

    def minimum(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each half-open range [start, end)."""
        levels = np.frexp(ends - starts)[1] - 1
        row_offsets = levels * np.int64(self._rows.shape[1])
        return np.minimum(
            self._rows.take(row_offsets + starts),
            self._rows.take(row_offsets + ends - (1 << levels)),
        )

    def next_smaller(self) -> np.ndarray:
        """Return the index of each value's next smaller value, or an index beyond `max_span` if none is in range."""
        values = self._rows[0, :-1]
        indices = np.arange(1, len(values) + 1)
        for level in reversed(range(len(self._rows))):
            indices += (self._rows[level].take(indices) >= values) * np.int64(2**level)
        return indices


def _build_ukkonen_trees(
    symbols: list[int], offsets: list[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build suffix trees with Ukkonen's algorithm and return each node's parent, start and string depth.

    The path label of node `n` is the `depth[n]` symbols from `start[n]`, and leaves are numbered first. Each new symbol
    implicitly extends every leaf. Pending suffixes, from `suffix` onward, get a leaf once the symbol distinguishes them
    from all earlier suffixes. `node` is the active node, an ancestor of the point where the longest pending one ends.
    """
    num_leaves = len(symbols)
    parent = [0] * num_leaves
    start = list(range(num_leaves))
    depth = [num_leaves] * num_leaves
    link = [0] * num_leaves
    children = [None] * num_leaves
    for suffix, end in pairwise(offsets):
        node = root = len(parent)
        parent[suffix:end], root_edges = [root] * (end - suffix), {}
        for column, value in (
            (parent, _NO_NODE),
            (start, suffix),
            (depth, 0),
            (link, root),
            (children, root_edges),
        ):
            column.append(value)
        for position in start[suffix:end]:
            # The internal node awaiting a suffix link. Leaf 0 is the sentinel for none, as its link is never followed.
            symbol, unlinked = symbols[position], 0
            while suffix < position:
                edge = symbols[suffix + depth[node]]
                child = children[node].setdefault(edge, suffix)
                if child == suffix:
                    parent[suffix] = link[unlinked] = node
                    unlinked = 0
                elif depth[child] <= (match_length := position - suffix):
                    node = child
                    continue
                elif (expected := symbols[start[child] + match_length]) == symbol:
                    link[unlinked] = node
                    break
                else:
                    children[node][edge] = parent[child] = parent[suffix] = link[
                        unlinked
                    ] = unlinked = len(parent)
                    children.append({expected: child, symbol: suffix})
                    parent.append(node)
                    start.append(suffix)
                    depth.append(match_length)
                    link.append(root)
                suffix += 1
                node = link[node]
            else:
                if symbol not in root_edges:
                    root_edges[symbol] = position
                    suffix += 1
    starts = np.append(np.arange(num_leaves), start[num_leaves:])
    depths = np.append(np.full(num_leaves, num_leaves), depth[num_leaves:])
    return np.fromiter(parent, np.int64, len(parent)), starts, depths


def _euler_tour(
    parents: np.ndarray, depths: np.ndarray, edge_symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forest's Euler tour depths and each node's first-visit index, ordering children by `edge_symbols`."""
    subtree_sizes = np.ones(len(parents), np.int64)
    for nodes, ancestors in _doubling_ancestors(parents):
        np.add.at(subtree_sizes, ancestors, subtree_sizes[nodes])
    sibling_order = np.argsort(parents * (edge_symbols.max() + 1) + edge_symbols)
    tour_offsets = lengths_to_offsets(2 * subtree_sizes[sibling_order])[:-1]
    is_first_child = np.diff(parents[sibling_order], prepend=_NO_NODE) != 0
    first_visits = np.empty(len(parents), np.int64)
    first_visits[sibling_order] = (
        1 + tour_offsets - np.maximum.accumulate(tour_offsets * is_first_child)
    )
    for nodes, ancestors in _doubling_ancestors(parents):
        first_visits[nodes] += first_visits[ancestors]
    tour = np.zeros(2 * len(parents) + 1, np.int32)
    tour[first_visits], tour[first_visits + 2 * subtree_sizes - 1] = (
        depths,
        _parent_depths(depths, parents),
    )
    return tour, first_visits


def _parent_depths(depths: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.append(depths, 0)[parents]


def _doubling_ancestors(parents: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (nodes, ancestors) at distances 1, 2, 4, ... by binary lifting, omitting nodes with no such ancestor."""
    jumps = parents.copy()
    nodes = np.flatnonzero(parents != _NO_NODE)
    while len(nodes):
        yield nodes, (ancestors := jumps[nodes])
        jumps[nodes] = next_ancestors = jumps[ancestors]
        nodes = nodes[next_ancestors != _NO_NODE]
