"""Ad-hoc SQL over the stored traffic tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wiretone.sources.datasets import load_traffic

DEFAULT_ROW_CAP = 100


def run_select(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Plan a query with `tables` exposed as named CTEs, without modifying the session's views.

    The statement is wrapped in a subquery, so anything other than a query fails to parse. It can still call any
    function and read any path available to the session, so it must come from a trusted source.
    """
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    subquery = statement.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} SELECT * FROM (\n{subquery}\n)", **tables)


def query_tables(
    spark: SparkSession, statement: str, data_dir: str, row_cap: int = DEFAULT_ROW_CAP
) -> DataFrame:
    """Run a trusted SELECT over the three traffic tables, returning at most `row_cap` rows regardless of its LIMIT."""
    return run_select(spark, statement, load_traffic(spark, data_dir)).limit(row_cap)
