from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    random_text,
    with_conflicting_columns,
)
from wiretone.llm import sharding
from wiretone.plans.workspace import session_settings


@pytest.mark.parametrize("side", [2048, 2])
@pytest.mark.parametrize(("shards", "partitions"), [(1, 4), (3, 11), (7, 2), (200, 3)])
def test_assigns_unique_contiguous_slots_in_balanced_shards(
    spark, shards, partitions, side
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(0, 50_000)]),
        *[(None, "copy")] * 93,
    ]
    sharded = sharding.shuffle_into_shards(
        with_conflicting_columns(documents(spark, rows, partitions)),
        shards,
        matrix_side=side,
    )
    sharded = collect_and_check_passthrough(sharded)
    assert Counter((row.doc_id, row.text) for row in sharded) == Counter(rows)
    assert sorted((row.slot, row.shard) for row in sharded) == [
        divmod(index, shards) for index in range(len(rows))
    ]


def test_shuffle_is_uncorrelated_reproducible_and_uses_one_exchange(spark, tmp_path):
    input_df = spark.range(20_000, numPartitions=9)
    sharded_df, same_seed_df, other_seed_df = (
        sharding.shuffle_into_shards(input_df, 4, seed) for seed in (1, 1, 2)
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count(" Exchange ") == 1 and "Python" not in plan
    orders = [
        df.toPandas().sort_values(["shard", "slot"])["id"].tolist()
        for df in (sharded_df, same_seed_df, other_seed_df)
    ]
    assert orders[0] == orders[1] != orders[2]
    assert abs(np.corrcoef(orders[0], range(20_000))[0, 1]) < 0.03
    assert abs(np.corrcoef(orders[0][1:], orders[0][:-1])[0, 1]) < 0.03
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert [
        row_id
        for file in files
        for row_id in pq.ParquetFile(file).read()["id"].to_pylist()
    ] == orders[0]


def test_task_count_scales_when_input_partitions_exceed_matrix_size(spark, tmp_path):
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1g"}):
        sharded_df = sharding.shuffle_into_shards(
            spark.range(24_000, numPartitions=24), 2, matrix_side=4
        )
        sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    parts = [
        pq.ParquetFile(file).read()
        for file in sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    ]
    assert [part.num_rows for part in parts] == pytest.approx([1_000] * 24, abs=150)
    assert (
        np.concatenate([part["slot"] for part in parts]).tolist()
        == [*range(12_000)] * 2
    )
    order = np.concatenate([part["id"] for part in parts])
    assert sorted(order) == list(range(24_000))
    # For independent source and target partitions, Pearson's chi-squared has mean 23 * 23 and standard deviation 33.
    observed = np.histogram2d(order, range(24_000), bins=24)[0]
    assert ((observed - observed.mean()) ** 2 / observed.mean()).sum() == pytest.approx(
        529, abs=130
    )


@pytest.mark.parametrize("side", [2048, 1])
def test_four_row_permutations_are_uniformly_distributed(spark, side):
    sharded_pdf = sharding.shuffle_into_shards(
        spark.range(48_000, numPartitions=4), 3, matrix_side=side
    ).toPandas()
    positions = sharded_pdf.sort_values(["shard", "slot"])["id"].to_numpy().argsort()
    adjacent_groups = positions.reshape(-1, 4)
    cross_partition_groups = positions.reshape(4, -1).T
    for groups in (adjacent_groups, cross_partition_groups):
        order_counts = Counter(map(tuple, groups.argsort(axis=1).tolist()))
        assert [
            order_counts[order] for order in permutations(range(4))
        ] == pytest.approx([500] * 24, abs=90)


def test_query_plan_stays_small_for_thousands_of_shards(spark):
    sharded_df = sharding.shuffle_into_shards(spark.range(100, numPartitions=2), 4096)
    assert len(sharded_df._jdf.queryExecution().optimizedPlan().toString()) < 20_000


def test_communication_matrix_follows_hypergeometric_distribution():
    first_cell_counts = Counter(
        sharding.sample_communication_matrix([3, 4], np.array([3, 2, 2]), seed)[0, 0]
        for seed in range(3500)
    )
    assert [first_cell_counts[value] for value in range(4)] == pytest.approx(
        [400, 1800, 1200, 100], abs=75
    )


def test_communication_matrix_has_exact_marginals_for_a_trillion_rows():
    matrix = sharding.sample_communication_matrix(
        [6 * 10**11, 0, 4 * 10**11], np.full(8, 125 * 10**9), seed=0
    )
    assert matrix.sum(axis=1).tolist() == [6 * 10**11, 0, 4 * 10**11]
    assert matrix.sum(axis=0).tolist() == [125 * 10**9] * 8
