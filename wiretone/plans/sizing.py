"""Planning decisions based on input size. These helpers read file statistics and do not trigger a Spark job."""

from pyspark.sql import DataFrame

# Spark does not split files into scan tasks smaller than 4 MB.
SMALL_BYTES_PER_CORE = 3 * 1024**2


def estimated_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate for a batch DataFrame."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_max_rows(limited_df: DataFrame) -> int:
    """Return the maximum row count of a query that ends in a LIMIT, regardless of how the limit is expressed."""
    return limited_df._jdf.queryExecution().optimizedPlan().maxRows().get()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def underutilizes_cores(df: DataFrame) -> bool:
    """Return whether a table is so small that scanning it creates fewer tasks than there are cores."""
    return (
        estimated_bytes(df)
        <= df.sparkSession.sparkContext.defaultParallelism * SMALL_BYTES_PER_CORE
    )


def repartition_if_small(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work. Large tables are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores, id_col) if underutilizes_cores(df) else df
