import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.samples import with_conflicting_columns
from wiretone.llm import cover_tree, hard_negatives
from wiretone.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, asks boolean"


def reference_triplets(
    rows: list[tuple],
    num_positives: int = 5,
    num_negatives: int = 5,
    percent_range: tuple = (80, 100),
) -> Counter:
    valid_rows = [
        (vec_id, label, [math.floor(256 * x) for x in vector], is_anchor)
        for vec_id, label, vector, is_anchor in rows
        if label is not None
        and vector is not None
        and all(x is not None and abs(x) < 1e7 for x in vector)
    ]
    triplets = Counter()
    for i, (anchor, label, vector, is_anchor) in enumerate(valid_rows):
        candidates = valid_rows[:i] + valid_rows[i + 1 :] if is_anchor else []
        scored = [
            (sum(x * y for x, y in zip(vector, row[2])), row[0], row[1])
            for row in candidates
        ]
        scored.sort(key=lambda row: (-row[0], row[1] is None, row[1]))
        for positive_score, positive, _ in [row for row in scored if row[2] == label][
            :num_positives
        ]:
            low, high = (percent * positive_score for percent in percent_range)
            negatives = [
                row for row in scored if row[2] != label and low <= 100 * row[0] <= high
            ]
            ranked = enumerate(negatives[:num_negatives], 1)
            triplets.update(
                (anchor, positive, rank, negative, positive_score, score)
                for rank, (score, negative, _) in ranked
            )
    return triplets


def make_clustered_vectors(
    seed: int, count: int, dim: int, cluster_std: float
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, dim)) * rng.uniform(0.3, 1, (12, 1))
    return (
        centroids[rng.integers(12, size=count)]
        + rng.normal(size=(count, dim)) * cluster_std
    )


@pytest.mark.parametrize("dim", [1, 3, 40])
def test_cover_tree_satisfies_nesting_covering_and_separation_invariants(dim):
    points = (make_clustered_vectors(dim, 400, dim, 0.2) * 20).astype(np.int64)
    tree = cover_tree.build_cover_tree(points, leaf_points=1)
    unit_points = cover_tree.lift_to_unit_sphere(points)
    assert sorted(tree.order) == list(range(400)) and np.linalg.norm(
        unit_points, axis=1
    ) == pytest.approx(1)
    for start, end, level, first_child, end_child in tree.nodes.tolist():
        members = unit_points[tree.order[start:end]]
        children = tree.nodes[first_child:end_child]
        assert (
            np.linalg.norm(members - members[0], axis=1).max()
            <= cover_tree.BASE**level + 1e-9
        )
        if not len(children):
            assert (members == members[0]).all()
            continue
        assert [*children["start"], end] == [start, *children["end"]] and (
            children["level"] < level
        ).all()
        for left, right in itertools.combinations(
            unit_points[tree.order[children["start"]]], 2
        ):
            assert np.linalg.norm(left - right) > cover_tree.BASE ** (level - 1) - 1e-9


@pytest.mark.parametrize(("dim", "size"), [(2, 3), (4, 1_000), (30, 100), (3, 2**28)])
def test_window_search_is_exact_and_prunes_candidates(dim, size):
    points = (make_clustered_vectors(dim, 3_000, dim, 0.05) * size).astype(np.int64)
    queries = points[:40]
    scores = points[:40] @ points.T
    evaluated = Counter()
    upper_bounds = np.sort(scores, axis=1)[:, [-1, -700, 5]]
    lower_bounds = upper_bounds - np.abs(upper_bounds) // 5

    def is_eligible_pair(
        query_indices: np.ndarray, point_indices: np.ndarray
    ) -> np.ndarray:
        evaluated["pairs"] += len(query_indices) * len(point_indices)
        return (query_indices[:, None] + point_indices) % 3 > 0

    tree = cover_tree.build_cover_tree(points, leaf_points=8)
    hits = cover_tree.WindowSearch(
        tree, queries, lower_bounds, upper_bounds, 4, is_eligible_pair
    ).run()
    expected = []
    for query, window in np.ndindex(upper_bounds.shape):
        candidates = np.flatnonzero(
            (scores[query] >= lower_bounds[query, window])
            & (scores[query] <= upper_bounds[query, window])
        )
        ranked = sorted(
            (point for point in candidates if (query + point) % 3),
            key=lambda point: -scores[query, point],
        )
        expected += [
            (query, window, point, scores[query, point]) for point in ranked[:4]
        ]
    assert (
        sorted(zip(*hits)) == sorted(expected)
        and evaluated["pairs"] < scores.size * 0.7
    )


@pytest.mark.parametrize(
    ("dim", "options"),
    [(2, (5, 5, (80, 100))), (16, (5, 5, (80, 100))), (6, (2, 9, (35, 110)))],
)
def test_triplets_match_brute_force_across_trees_and_tiles(
    spark, monkeypatch, dim, options
):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_TILE", 20)
    vectors = (make_clustered_vectors(dim, 1_500, dim, 0.5) / 50).tolist()
    rows = [
        (n, n % 4, vectors[0] if n % 3 == 0 else vector, n % 25 == 0)
        for n, vector in enumerate(vectors)
    ]
    triplets_df = mine_hard_negatives(
        spark.createDataFrame(rows, SCHEMA), col("asks"), *options
    )
    expected = reference_triplets(rows, *options)
    assert (
        len(expected) > 500 and Counter(map(tuple, triplets_df.collect())) == expected
    )


def test_triplets_match_brute_force_on_edge_cases(spark):
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [1e30, 1.0],
        [-1.0, -1.0],
    ]
    vectors += [
        [1.0, 0.9, 0.5],
        [1.0, 1.0],
        [0.9, 1.0],
        [4e6 + 0.01, 3e6],
        [4e6, 3e6 + 0.01],
        [4e6, 3e6],
    ]
    rows = [
        (n, label, vector, True)
        for n, (label, vector) in enumerate(itertools.product([0, 1, None], vectors))
    ]
    rows += [
        (None, 1, [1.0, 1.0], True),
        *[(99, 0, [0.95, 1.0], True)] * 2,
        (100, 7, [1.0, 1.0], True),
    ]
    rows += [(101, 8, [1.0, 1.0], True), (102, 8, [-1.0, -1.0], None)]
    triplets_df = mine_hard_negatives(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), col("asks")
    )
    assert Counter(map(tuple, triplets_df.collect())) == reference_triplets(rows)


def test_supports_string_ids_string_labels_and_empty_input(spark):
    rows = [
        ("a", "cat", [1.0]),
        ("b", "cat", [1.0]),
        ("é", "dog", [0.875]),
        ("z", "dog", [0.875]),
        ("x", "dog", [2.0]),
    ]
    df = spark.createDataFrame(rows, "name string, kind string, vector array<float>")
    columns = {"id_column": "name", "label_column": "kind", "vector_column": "vector"}
    triplets_df = mine_hard_negatives(df, col("name") == "a", scale=8, **columns)
    assert sorted(triplets_df.collect()) == [
        ("a", "b", 1, "z", 64, 56),
        ("a", "b", 2, "é", 64, 56),
    ]
    assert mine_hard_negatives(df.limit(0), lit(True), **columns).collect() == []
