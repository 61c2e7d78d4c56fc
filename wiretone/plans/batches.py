"""Pass wide rows, such as clips and vectors, to Python workers in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A Python worker uses several times its batch size in memory, and there is one worker per core for each step of a stage.
MAX_BATCH_BYTES = 4 * 1024**2

Batches = Iterator[pa.RecordBatch]


def map_small_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow` with batches that exceed `MAX_BATCH_BYTES` by at most one row.

    The limit is a session-wide setting that Spark reads at execution time, so it is not restored afterwards. If the
    session already has a lower limit, it is left unchanged.
    """
    spark = df.sparkSession
    if (
        spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        > MAX_BATCH_BYTES
    ):
        spark.conf.set(BATCH_BYTES_SETTING, MAX_BATCH_BYTES)
    return df.mapInArrow(func, schema)
