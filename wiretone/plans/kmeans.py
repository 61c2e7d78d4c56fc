"""K-means clustering over a DataFrame with `id` and `vector` columns.

Unlike MLlib's k-means, the result does not depend on row order or partitioning: the initial centres come from rows
sampled by a hash of their id. Every refinement iteration then scans all rows.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from wiretone.functions.matrices import (
    group_sums,
    nearest_centroid,
    squared_distances,
    to_vectors,
)
from wiretone.plans.batches import map_small_batches
from wiretone.schemas import DOUBLE, INT, struct

log = logging.getLogger(__name__)

SEED_ROWS_PER_CENTRE = 48

# Converts a vector column to the points to cluster, for example by normalizing to unit length.
PointConverter = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model. Points are assigned to the nearest of `centres`; `means` holds each cluster's mean."""

    centres: np.ndarray
    means: np.ndarray
    as_points: PointConverter

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's `cluster_id` and its squared `distance` from that cluster's mean."""

        def label_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = self.as_points(batch["vector"])
                labels = nearest_centroid(points, self.centres)
                distances = ((points - self.means[labels]) ** 2).sum(axis=1)
                labelled = batch.append_column(
                    "cluster_id", pa.array(labels, pa.int32())
                )
                yield labelled.append_column("distance", pa.array(distances))

        return map_small_batches(
            df, label_batches, struct(df.schema, cluster_id=INT, distance=DOUBLE)
        )


def fit_kmeans(
    df: DataFrame,
    k: int,
    as_points: PointConverter,
    tolerance: float = 0.02,
    max_iterations: int = 50,
) -> Clustering:
    """Fit up to `k` clusters, iterating until at most a `tolerance` fraction of the rows would change cluster.

    If this does not converge within `max_iterations`, log a warning and return the current clusters.
    """
    row_count = df.count()
    if not row_count:
        return Clustering(np.empty((0, 0)), np.empty((0, 0)), as_points)
    centres = init_centres(df, row_count, k, as_points)
    return refine_centres(df, centres, as_points, tolerance * row_count, max_iterations)


def refine_centres(
    df: DataFrame,
    centres: np.ndarray,
    as_points: PointConverter,
    max_reassigned: float,
    max_iterations: int = 50,
) -> Clustering:
    """Iteratively move the centres to their cluster means until at most `max_reassigned` rows change cluster."""
    clustering, reassigned = _run_refinement_pass(df, as_points, centres)
    for _ in range(max_iterations):
        refined, reassigned = _run_refinement_pass(
            df, as_points, clustering.means, clustering.centres
        )
        if reassigned <= max_reassigned:
            return clustering
        clustering = refined
    log.warning(
        "K-means stopped after %d passes with %d rows still changing their cluster",
        max_iterations,
        reassigned,
    )
    return clustering


def init_centres(
    df: DataFrame, row_count: int, k: int, as_points: PointConverter
) -> np.ndarray:
    """Fit up to `k` initial centres in a single task, using a sample whose size depends only on `k`."""

    def fit_sample(sample: pa.Table) -> pa.Table:
        return pa.table(
            {
                "centre": to_vectors(
                    fit_kmeans_plus_plus(as_points(sample.sort_by("id")["vector"]), k)
                )
            }
        )

    sample = df.filter(
        in_sample(lit(SEED_ROWS_PER_CENTRE * k / max(row_count, 1)))
    ).select("id", "vector")
    return np.array(
        sorted(
            row.centre
            for row in sample.groupBy()
            .applyInArrow(fit_sample, "centre array<double>")
            .collect()
        )
    )


def in_sample(fraction: Column) -> Column:
    """Return a predicate that deterministically samples a `fraction` of the rows by hashing `id`."""
    return shiftrightunsigned(xxhash64("id"), 11) / 2.0**53 < fraction


def fit_balanced_centres(sample: np.ndarray, k: int) -> np.ndarray:
    """Fit up to `k` centres with roughly equal cluster sizes, suitable for index cells."""
    unique_points = np.array(
        list({point.tobytes(): point for point in sample}.values())
    )
    return _run_lloyd_iterations(
        sample, np.random.default_rng(0).permutation(unique_points)[:k]
    )


def fit_kmeans_plus_plus(sample: np.ndarray, k: int, n_init: int = 6) -> np.ndarray:
    """Fit up to `k` centres using the best of `n_init` greedy k-means++ runs. Also finds small, distant clusters."""
    rng = np.random.default_rng(0)

    def fit_once() -> np.ndarray:
        centre_indices = [rng.integers(len(sample))]
        min_distances = squared_distances(sample, sample[centre_indices])[:, 0]
        while len(centre_indices) < k and min_distances.any():
            candidates = rng.choice(
                len(sample), size=4, p=min_distances / min_distances.sum()
            )
            candidate_distances = np.minimum(
                min_distances[:, None], squared_distances(sample, sample[candidates])
            )
            best = candidate_distances.sum(axis=0).argmin()
            centre_indices.append(candidates[best])
            min_distances = candidate_distances[:, best]
        return _run_lloyd_iterations(sample, sample[centre_indices])

    def compute_inertia(centres: np.ndarray) -> float:
        return squared_distances(sample, centres).min(axis=1).sum()

    return min((fit_once() for _ in range(n_init)), key=compute_inertia)


def _run_lloyd_iterations(
    sample: np.ndarray, centres: np.ndarray, num_iterations: int = 8
) -> np.ndarray:
    for _ in range(num_iterations):
        sizes, sums = group_sums(
            sample, nearest_centroid(sample, centres), len(centres)
        )
        centres = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _run_refinement_pass(
    df: DataFrame,
    as_points: PointConverter,
    centres: np.ndarray,
    prev_centres: np.ndarray | None = None,
) -> tuple[Clustering, int]:
    """Assign all points to `centres`. Return the clustering and the number reassigned since `prev_centres`."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # One row per centre: point count, reassigned count and vector sum.
        totals = np.zeros((len(centres), 2 + centres.shape[1]))
        for batch in batches:
            points = as_points(batch["vector"])
            labels = nearest_centroid(points, centres)
            reassigned = (
                np.ones(len(points))
                if prev_centres is None
                else labels != nearest_centroid(points, prev_centres)
            )
            totals += np.column_stack(
                group_sums(np.column_stack([reassigned, points]), labels, len(centres))
            )
        yield pa.record_batch({"slot": np.arange(totals.size), "total": totals.ravel()})

    partial_totals = map_small_batches(
        df.select("vector"), aggregate_partition, "slot long, total double"
    )
    totals = (
        partial_totals.groupBy("slot")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("slot")["total"]
    )
    sizes, reassigned, sums = np.hsplit(
        totals.to_numpy().reshape(len(centres), -1), [1, 2]
    )
    means = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return Clustering(centres, means, as_points), int(reassigned.sum())
