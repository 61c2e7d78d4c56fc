from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from wiretone.llm import frames


@pytest.fixture
def few_hot_keys(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Force lookups on small tables to exercise both the broadcast join and shuffle join paths."""
    monkeypatch.setattr(frames, "HOT_KEYS", 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def empty_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of empty tables with the same schemas as the test data."""
    output_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "pages", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
