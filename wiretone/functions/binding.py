"""Helpers for evaluating an expensive expression once and reusing the result."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, inside a single expression."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters read instead of recomputing.

    Catalyst pushes a filter below a plain projection by inlining the column's expression, which would reparse a JSON
    string for every field the filter references. A generator blocks this predicate pushdown.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(name)))
