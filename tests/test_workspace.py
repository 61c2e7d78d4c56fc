from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from wiretone.plans import graphs
from wiretone.plans.workspace import IterationCheckpointer, get_checkpoint_dir
from wiretone.sources.files import Folder


def test_failed_iteration_leaves_previous_checkpoint_readable(spark):
    checkpointer = IterationCheckpointer("numbers")
    previous_df = checkpointer.save(spark.range(3))
    with pytest.raises(Exception, match="lost pass"):
        checkpointer.save(
            previous_df.select(raise_error("lost pass").cast("long").alias("id"))
        )
    assert sorted(
        checkpointer.save(previous_df.select((col("id") + 1).alias("id"))).collect()
    ) == [(1,), (2,), (3,)]


def test_nearest_origins_retains_only_latest_checkpoints(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.iterdir())
    edges_df = spark.createDataFrame([(0, 1), (1, 2), (2, 3), (2, 4)], "a long, b long")
    distances_df = graphs.nearest_origins(edges_df, spark.range(1).toDF("node"))
    assert {row.node: row.hops for row in distances_df.collect()} == {
        0: 0,
        1: 1,
        2: 2,
        3: 3,
        4: 3,
    }
    assert sorted(
        path.name.partition("-")[0]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    ) == ["arcs", "distances"]


def test_folders_are_listed_in_lexicographic_and_numeric_order(spark, tmp_path):
    for name in ("part-10/é, x", "part-9/b", "other/c"):
        (tmp_path / "a b" / name).mkdir(parents=True)
    folder = Folder(spark, tmp_path / "a b")
    assert folder.names("part-*/*") == ["part-10/é, x", "part-9/b"]
    assert folder.numbered("part-") == ["part-9", "part-10"]
    assert folder.names("absent") == folder.names("absent/*") == []
