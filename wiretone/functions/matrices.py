"""NumPy operations on an Arrow batch of vectors. Pairwise comparisons use a single matrix multiplication."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limits the distance matrix to 32 MB, regardless of the number of centroids.
MAX_DISTANCES_PER_BATCH = 4_000_000


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert lists or packed vectors to rows of doubles. A list without exactly `dim` finite values becomes zeros."""
    if not pa.types.is_nested(vectors.type):
        return (
            np.frombuffer(b"".join(vectors.to_pylist()), np.float32)
            .reshape(-1, dim)
            .astype(float)
        )
    has_valid_length = pc.fill_null(pc.equal(pc.list_value_length(vectors), dim), False)
    values = pc.list_flatten(vectors.filter(has_valid_length)).to_numpy(
        zero_copy_only=False
    )
    matrix = np.zeros((len(vectors), dim))
    matrix[has_valid_length.to_numpy(zero_copy_only=False)] = values.reshape(-1, dim)
    matrix[~np.isfinite(matrix).all(axis=1)] = 0
    return matrix


def pack_vectors(vectors: pa.Array, dim: int) -> pa.Array:
    """Serialize vectors as float32 bytes, which Spark writes and shuffles many times faster than arrays."""
    return pa.array(
        [vector.tobytes() for vector in to_matrix(vectors, dim).astype(np.float32)],
        pa.binary(),
    )


def unit_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors with `to_matrix` and L2-normalize each nonzero row."""
    matrix = to_matrix(vectors, dim)
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=matrix, where=norms > 0)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[-1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def top_k_per_row(
    scores: np.ndarray, k_per_row: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and values of each row's top k scores above -inf, highest first.

    Ties go to the lowest column index. Scores are rounded half up to six decimals before comparison, so
    floating-point noise does not break ties.
    """
    max_k = min(int(k_per_row.max()), scores.shape[1])
    thresholds = np.partition(scores, -max_k, axis=1)[:, -max_k] - 2e-6
    rows, columns = np.nonzero(
        scores >= np.maximum(thresholds, np.finfo(float).min)[:, None]
    )
    candidates = scores[rows, columns]
    rounded = np.sign(candidates) * np.floor(np.abs(candidates) * 1e6 + 0.5) / 1e6
    order = np.lexsort((columns, -rounded, rows))
    top_indices = order[
        np.arange(len(rows)) - np.searchsorted(rows, rows) < k_per_row[rows]
    ]
    return rows[top_indices], columns[top_indices], rounded[top_indices]


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared point-to-centroid distances, rounded so that equal points get the same nearest centroid."""
    distances = points @ (-2 * centroids.T)
    distances += np.einsum("ij,ij->i", points, points)[:, None]
    distances += (centroids**2).sum(axis=1)
    return np.maximum(distances, 0, out=distances).round(12, out=distances)


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    batches = np.array_split(
        points, len(points) * len(centroids) // MAX_DISTANCES_PER_BATCH + 1
    )
    return np.concatenate(
        [squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def cells_to_probe(
    points: np.ndarray,
    centroids: np.ndarray,
    sizes: np.ndarray,
    min_cells: np.ndarray | int,
    min_size: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select each point's `min_cells` nearest cells, adding more until their `sizes` total at least `min_size`.

    Returns the point indices, the cell indices and each cell's zero-based distance rank for its point.
    """
    sorted_cells = np.argsort(
        squared_distances(points, centroids), axis=1, kind="stable"
    )
    preceding_size = np.cumsum(sizes[sorted_cells], axis=1) - sizes[sorted_cells]
    rows, ranks = np.nonzero(
        (np.arange(len(centroids)) < np.reshape(min_cells, (-1, 1)))
        | (preceding_size < min_size)
    )
    return rows, sorted_cells[rows, ranks], ranks


def group_sums(
    points: np.ndarray, groups: np.ndarray, group_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and sum of the points in each group."""
    sizes = np.bincount(groups, minlength=group_count)
    sums = np.zeros((group_count, points.shape[1]))
    if len(points):
        offsets = (sizes.cumsum() - sizes)[sizes > 0]
        sums[sizes > 0] = np.add.reduceat(
            points[np.argsort(groups, kind="stable")], offsets
        )
    return sizes, sums
