"""Template matching for recurring SQL queries with different filter values and lookback periods.

Nearly every query has one of two single-table shapes, with optional filters, ordering and limit:

    projection    SELECT a, b FROM t WHERE c = 'name' AND time > now() - INTERVAL 6 HOUR ORDER BY d DESC LIMIT 10
    aggregation   SELECT a, sum(b) AS total FROM t WHERE ... GROUP BY a ORDER BY total DESC LIMIT 10

A single regex matches only these shapes. The filter values, lookback and limit are the query's *parameters*. The rest,
normalized for case and whitespace, is its *template*, represented by `Form`.
"""

import json
import re
from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    make_dt_interval,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from wiretone.functions.times import HOUR, MICROS, MINUTE, as_utc, micros_between
from wiretone.schemas import LONG, TEXT, TIME, struct

# Sentinel lookback (`reach`) for queries without a time filter.
ALL_TIME = 2**62
# Timestamp column used for the lookback unless the query specifies another.
DEFAULT_TIME_COLUMN = "record_timestamp"


class Measure(NamedTuple):
    """An aggregate: 'sum', 'min', 'max', 'count' or 'countdistinct' over a column, or 'count' over '*'."""

    function: str
    column: str

    def suits(self, data_type: DataType | None) -> bool:
        """Return whether this aggregate gives the same result for `data_type` regardless of partitioning."""
        if self.function == "sum":
            return data_type == LONG
        return (
            self.function in ("min", "max", "count", "countdistinct")
            if data_type
            else self == ("count", "*")
        )


class Form(NamedTuple):
    """A query template that selects `shown` columns and aliased `measures`, with equality filters on `about` columns.

    Every lookback used with a template is a multiple of its `grain`, in microseconds.
    """

    table: str
    shown: list[str]
    measures: list[tuple[str, Measure]]
    about: list[str]
    time: str
    grain: int
    grouped: list[str]
    order: str
    is_descending: bool

    @classmethod
    def from_json(cls, text: str) -> "Form":
        """Deserialize a template from the JSON produced by `match_query_templates`."""
        fields = json.loads(text)
        return cls(
            **fields
            | {
                "measures": [
                    (alias, Measure(*measure)) for alias, *measure in fields["measures"]
                ]
            }
        )

    def suits(self, schema: StructType) -> bool:
        """Return whether this template's queries are valid in Spark against `schema` without implicit casts."""
        column_types = {column.name: column.dataType for column in schema}
        aliases = [alias for alias, _ in self.measures]
        filters_valid = [
            column_types.get(name) for name in (self.time, *self.about)
        ] == [TIME] + [TEXT] * len(self.about)
        if not filters_valid or not set(self.shown) <= {*column_types, "*"}:
            return False
        if not self.measures:
            return not self.grouped and self.order in ("", *column_types)
        output_columns = [*self.shown, *map(str.lower, aliases)]
        measure_checks = (
            measure.suits(column_types.get(measure.column))
            for _, measure in self.measures
        )
        grouping_valid = set(self.grouped) == set(self.shown) and self.order in (
            "",
            *self.shown,
            *aliases,
        )
        return (
            grouping_valid
            and len(set(output_columns)) == len(output_columns)
            and all(measure_checks)
        )


def match_query_templates(
    statements: DataFrame, tables: Mapping[str, DataFrame], as_of: datetime
) -> DataFrame:
    """Return the statements that match a template, with the template as JSON (`form`) and its parameters.

    `names` holds the equality filter values, `reach` the lookback from `as_of` in microseconds, and `own_limit` the
    statement's LIMIT, or null if it has none.
    """
    column = f"(?-i:{'|'.join(sorted({re.escape(name) for df in tables.values() for name in df.columns}))})\\b"
    columns = rf"{column}(?:\s*,\s*{column})*"
    measure = rf"(sum|min|max|count)\s*\(\s*(?:(distinct)\s+)?({column}|\*)\s*\)\s+as\s+([a-z]\w*)"
    equality = rf"({column})\s*=\s*'((?:[^'\\$]++|'')*+)'"
    time_filter = rf"({column})\s*>\s*now\(\s*\)\s*-\s*interval\s+(\d{{1,5}})\s+(minute|hour|day)s?"
    condition = f"(?:{equality}|{time_filter})"
    clause_patterns = {
        "listed": rf"\*|{columns}",
        "shown": columns,
        "measures": rf"{measure}(?:\s*,\s*{measure})*",
        "table": f"(?-i:{'|'.join(map(re.escape, tables))})",
        "conditions": rf"{condition}(?:\s+and\s+{condition})*",
        "grouped": columns,
        "order": r"\w+",
        "direction": "asc|desc",
        "limit": r"\d{1,9}",
    }
    query_pattern = (
        r"(?i)\A\s*select\s+(?:{listed}|(?:{shown}\s*,\s*)?{measures})\s+from\s+{table}(?:\s+where\s+{conditions})?"
        r"(?:\s+group\s+by\s+{grouped})?(?:\s+order\s+by\s+{order}(?:\s+{direction})?)?(?:\s+limit\s+{limit})?[\s;]*\z"
    ).format(
        **{
            name: f"({_make_groups_non_capturing(pattern)})"
            for name, pattern in clause_patterns.items()
        }
    )
    parsed = statements.select(
        "sql_text",
        *(
            regexp_extract("sql_text", query_pattern, index).alias(name)
            for index, name in enumerate(clause_patterns, 1)
        ),
    ).filter(col("sql_text").rlike(query_pattern))

    def extract_matches(clause: str, pattern: str, *fields: str) -> Column:
        """Return an array with one struct of capture groups per match of `pattern` in the clause."""
        groups = (
            regexp_extract_all(clause, lit(f"(?i){pattern}"), group + 1)
            for group in range(len(fields))
        )
        return arrays_zip(*groups).cast(
            ArrayType(struct(**dict.fromkeys(fields, TEXT)))
        )

    def extract_column_names(clause: Column | str) -> Column:
        return regexp_extract_all(clause, lit(r"[\w*]+"), 0)

    conditions = extract_matches(
        "conditions", condition, "column", "name", "time", "amount", "unit"
    )
    equalities = F.filter(conditions, lambda match: match["column"] != "")
    time_filters = F.filter(conditions, lambda match: match["time"] != "")
    lookback_micros = _reach(get(time_filters, 0), as_utc(as_of))
    measures = transform(
        extract_matches("measures", measure, "function", "distinct", "column", "label"),
        lambda match: array(
            match["label"],
            lower(concat(match["function"], match["distinct"])),
            match["column"],
        ),
    )
    template = F.struct(
        "table",
        extract_column_names(concat("listed", "shown")).alias("shown"),
        measures.alias("measures"),
        equalities["column"].alias("about"),
        coalesce(get(time_filters, 0)["time"], lit(DEFAULT_TIME_COLUMN)).alias("time"),
        when(lookback_micros % (HOUR * MICROS) != 0, MINUTE * MICROS)
        .otherwise(HOUR * MICROS)
        .alias("grain"),
        extract_column_names("grouped").alias("grouped"),
        "order",
        (lower("direction") == "desc").alias("is_descending"),
    )
    return parsed.filter(size(time_filters) <= 1).select(
        "sql_text",
        to_json(template).alias("form"),
        transform(
            equalities["name"], lambda text: replace(text, lit("''"), lit("'"))
        ).alias("names"),
        coalesce(lookback_micros, lit(ALL_TIME)).alias("reach"),
        col("limit").try_cast("int").alias("own_limit"),
    )


def _make_groups_non_capturing(pattern: str) -> str:
    return re.sub(r"(?<!\\)\((?!\?)", "(?:", pattern)


def _reach(time_filter: Column, as_of: datetime) -> Column:
    """Return the lookback in microseconds, using Spark interval arithmetic so DST is handled as in the query."""
    amount = time_filter["amount"].try_cast("int")
    unit = lower(time_filter["unit"])
    days, hours, minutes = (
        when(unit != name, 0).otherwise(amount) for name in ("day", "hour", "minute")
    )
    return micros_between(
        lit(as_of) - make_dt_interval(days, hours, minutes), lit(as_of)
    )
