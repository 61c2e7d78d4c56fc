import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark import Accumulator, AccumulatorParam
from pyspark.sql import SparkSession

from wiretone.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large, fractional UTC offset (+05:30) to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Simulate large inputs by disabling auto-broadcast joins and partition coalescing, and shrinking Arrow batches."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def largest_batch(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Accumulator:
    """Track the maximum `mapInArrow` input or output batch size in bytes, starting from Spark's default limit."""

    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, _):
            return 0

        def addInPlace(self, acc, value):
            return max(acc, value)

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    max_batch_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def track_batch_sizes(batches):
        for batch in batches:
            max_batch_bytes.add(batch.nbytes)
            yield batch

    def map_with_tracking(df, func, schema):
        return original_map_in_arrow(
            df,
            lambda batches: track_batch_sizes(func(track_batch_sizes(batches))),
            schema,
        )

    monkeypatch.setattr(df_class, "mapInArrow", map_with_tracking)
    return max_batch_bytes
