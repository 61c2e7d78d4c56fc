"""Batch execution of recurring query forms by joining a table of their parameters to the data.

Each table is scanned once for all listing queries and once for all aggregate queries, regardless of the number of
queries, filter values and lookback windows. Rows that match no request are filtered out first. The rest are reduced per
form, filter values and hour to partial aggregates or top-k candidates, and only those are then replicated to every
window that contains their hour.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    countDistinct,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from wiretone.functions.times import as_utc, micros_between, utc_date
from wiretone.operators.question_forms import (
    ALL_TIME,
    DEFAULT_TIME_COLUMN,
    Form,
    Measure,
    match_query_templates,
)
from wiretone.plans.lookups import lookup_join
from wiretone.plans.ranking import top_per_key
from wiretone.plans.workspace import materialize, session_settings, staged
from wiretone.schemas import CONNECTION, DATE_COLUMN

# Only the most frequent forms share the scans, because each additional form slows them down.
MAX_QUERY_FORMS = 64

# Maps each function to its hourly partial aggregate and the aggregate that merges the partials.
_AGGREGATES = {
    "sum": (F.sum, F.sum),
    "min": (F.min, F.min),
    "max": (F.max, F.max),
    "count": (count, F.sum),
}
_SUBJECT_KEYS = ("form", "names")
_REQUEST_KEYS = (*_SUBJECT_KEYS, "reach")
_TOP_K_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

# Maps a form to the (output column, source column) pairs of its result.
Outputs = Callable[[Form], list[tuple[str, str]]]


class _FormRequirements(NamedTuple):
    """A query form, serialized and parsed, with the maximum lookback and row limit across its queries."""

    text: str
    form: Form
    reach: int
    depth: int


def answer_recurring_queries(
    statements: DataFrame,
    tables: Mapping[str, DataFrame],
    as_of: datetime,
    row_cap: int,
    max_rows: int,
) -> DataFrame:
    """Return `answer` (JSON rows) and `is_cut` for each `sql_text` that matches a frequent form.

    An explicit LIMIT is honoured; otherwise the result is truncated to `row_cap` rows. Statements that match no
    frequent form, or whose LIMIT exceeds `max_rows`, are left to the caller.
    """
    matched = match_query_templates(statements, tables, as_of).withColumn(
        "wanted", coalesce("own_limit", lit(row_cap + 1))
    )
    with staged(
        matched.filter(coalesce("own_limit", lit(0)) <= max_rows),
        "recurring-statements",
    ) as matched:
        requirements = _find_frequent_forms(matched, tables)
        serialized_forms = lit([req.text for req in requirements.values()]).cast(
            "array<string>"
        )
        queries = matched.withColumn(
            "form", array_position(serialized_forms, col("form"))
        ).filter(col("form") > 0)
        scans = defaultdict(dict)
        for form_id, req in requirements.items():
            scans[req.form.table, bool(req.form.measures)][form_id] = req

        with staged(
            queries.groupBy(*_REQUEST_KEYS).agg(F.max("wanted").alias("wanted")),
            "requests",
        ) as requests:
            results = requests.limit(0).select(
                *_REQUEST_KEYS, array(lit("")).alias("rows")
            )
            for (table, has_measures), scan_requirements in scans.items():
                scan = _SharedScan(
                    tables[table], scan_requirements, requests, as_utc(as_of)
                )
                results = results.union(
                    scan.totals() if has_measures else scan.listings()
                )
            empty_result = _case_by_form(
                {form_id: req.form for form_id, req in requirements.items()},
                _empty_input_result,
            )
            rows = coalesce("rows", empty_result)
            answers = queries.join(results, list(_REQUEST_KEYS), "left").select(
                "sql_text",
                F.slice(rows, 1, coalesce("own_limit", lit(row_cap))).alias("answer"),
                (col("own_limit").isNull() & (size(rows) > row_cap)).alias("is_cut"),
            )
            # For limits up to this threshold, each task keeps only its local top-k rows before the shuffle.
            with session_settings(
                statements.sparkSession, {_TOP_K_SETTING: max(max_rows, row_cap + 1)}
            ):
                return materialize(answers, "recurring-answers")


def _find_frequent_forms(
    matched: DataFrame, tables: Mapping[str, DataFrame]
) -> dict[int, _FormRequirements]:
    form_stats = matched.groupBy("form").agg(
        F.max("reach"), F.max("wanted"), count("*").alias("uses")
    )
    top_forms = form_stats.orderBy(desc("uses"), "form").take(MAX_QUERY_FORMS)
    requirements = (
        _FormRequirements(text, Form.from_json(text), lookback, limit)
        for text, lookback, limit, _ in top_forms
    )
    return dict(
        enumerate(
            (
                req
                for req in requirements
                if req.form.suits(tables[req.form.table].schema)
            ),
            1,
        )
    )


class _SharedScan:
    """A single table scan that serves the `requests` of several query forms, keyed by form id."""

    def __init__(
        self,
        table: DataFrame,
        requirements: Mapping[int, _FormRequirements],
        requests: DataFrame,
        as_of: datetime,
    ):
        self.table = table.filter(
            reduce(
                or_,
                (
                    _build_time_filter(table, req, as_of)
                    for req in requirements.values()
                ),
            )
        )
        self.forms = {form_id: req.form for form_id, req in requirements.items()}
        self.depth = max(req.depth for req in requirements.values())
        self.requests, self.as_of = requests, as_of

    def listings(self) -> DataFrame:
        """Return the result `rows` of each listing (non-aggregate) request."""

        def get_outputs(form: Form) -> list[tuple[str, str]]:
            return [
                (name, name)
                for name in (self.table.columns if form.shown == ["*"] else form.shown)
            ]

        order = self._order(get_outputs)
        candidates = top_per_key(
            self._wanted_rows(), [*_SUBJECT_KEYS, "age"], order, self.depth
        ).drop("rank")
        return self._as_answers(self._by_request(candidates), order, get_outputs)

    def totals(self) -> DataFrame:
        """Return the result `rows` of each aggregate request. Count-distinct columns stay grouping keys of the partials."""

        def get_group_keys(form: Form) -> list[str]:
            return [
                *form.shown,
                *(
                    column
                    for _, (function, column) in form.measures
                    if function not in _AGGREGATES
                ),
            ]

        def get_outputs(form: Form) -> list[tuple[str, str]]:
            measure_outputs = [
                (alias, agg_names[measure]) for alias, measure in form.measures
            ]
            return [(name, f"shown_{name}") for name in form.shown] + measure_outputs

        measures = sorted(
            {measure for form in self.forms.values() for _, measure in form.measures}
        )
        agg_names = {measure: f"measure_{i}" for i, measure in enumerate(measures)}
        group_keys = self._only_where_used(get_group_keys, "")
        partials = (
            _AGGREGATES[m.function][0](m.column).alias(agg_names[m])
            for m in measures
            if m.function in _AGGREGATES
        )
        hourly_aggs = (
            self._wanted_rows()
            .groupBy(*_SUBJECT_KEYS, "age", *group_keys)
            .agg(count("*").alias("size"), *partials)
        )
        dimensions = self._only_where_used(lambda form: form.shown, "shown_")
        grouped = self._by_request(hourly_aggs).groupBy(
            *_REQUEST_KEYS, "wanted", *dimensions
        )
        merged = grouped.agg(
            *(
                _merge_partial_aggregates(measure, name).alias(name)
                for measure, name in agg_names.items()
            )
        )
        return self._as_answers(merged, self._order(get_outputs), get_outputs)

    def _wanted_rows(self) -> DataFrame:
        """Return each row once per form that requests it, with its filter values (`names`) and `age` bucket."""

        def build_age_bucket(form: Form) -> Column:
            micros = micros_between(form.time, lit(self.as_of))
            return coalesce(micros - pmod(micros, lit(form.grain)), lit(ALL_TIME - 1))

        filter_values = _case_by_form(
            self.forms, lambda form: array(*form.about).cast("array<string>")
        )
        exploded = self.table.withColumn(
            "form", explode(lit(list(self.forms)).cast("array<long>"))
        )
        exploded = exploded.withColumns(
            {
                "names": filter_values,
                "age": greatest(_case_by_form(self.forms, build_age_bucket), lit(-1)),
            }
        )
        max_lookbacks = self.requests.groupBy(*_SUBJECT_KEYS).agg(
            F.max("reach").alias("reach")
        )
        return (
            lookup_join(exploded, max_lookbacks, _SUBJECT_KEYS, [DEFAULT_TIME_COLUMN])
            .filter("age < reach")
            .drop("reach")
        )

    def _only_where_used(
        self, get_columns: Callable[[Form], list[str]], prefix: str
    ) -> list[Column]:
        used_columns = sorted(
            {name for form in self.forms.values() for name in get_columns(form)}
        )
        form_ids = {
            name: [
                form_id
                for form_id, form in self.forms.items()
                if name in get_columns(form)
            ]
            for name in used_columns
        }
        return [
            when(col("form").isin(form_ids[name]), col(name)).alias(prefix + name)
            for name in used_columns
        ]

    def _by_request(self, partial_results: DataFrame) -> DataFrame:
        return lookup_join(
            partial_results, self.requests, _SUBJECT_KEYS, ["age", *CONNECTION]
        ).filter("age < reach")

    def _order(self, get_outputs: Outputs) -> list[Column]:
        """Return each form's sort key (null for all other forms), followed by the output columns as tie-breakers."""
        sort_keys = []
        for form_id, form in self.forms.items():
            if form.order:
                key = when(
                    col("form") == form_id,
                    col(dict(get_outputs(form)).get(form.order, form.order)),
                )
                sort_keys.append(key.desc() if form.is_descending else key.asc())
        return sort_keys + sorted(
            {source for form in self.forms.values() for _, source in get_outputs(form)}
        )

    def _as_answers(
        self, rows: DataFrame, order: list[Column], get_outputs: Outputs
    ) -> DataFrame:
        def serialize_row(form: Form) -> Column:
            return row_to_json(
                struct(*(col(source).alias(name) for name, source in get_outputs(form)))
            )

        top_rows = top_per_key(rows, _REQUEST_KEYS, order, self.depth).filter(
            "rank <= wanted"
        )
        return top_rows.groupBy(*_REQUEST_KEYS).agg(
            in_order(col("rank"), _case_by_form(self.forms, serialize_row)).alias(
                "rows"
            )
        )


def row_to_json(row: Column) -> Column:
    """Serialize a result row to JSON, keeping null fields."""
    return to_json(row, {"ignoreNullFields": "false"})


def in_order(place: Column, row: Column) -> Column:
    """Return an aggregate expression that collects `row` values into an array sorted by `place`."""
    return sort_array(collect_list(struct(place, row.alias("row"))))["row"]


def _case_by_form(
    forms: Mapping[int, Form], build_expr: Callable[[Form], Column]
) -> Column:
    return coalesce(
        *(
            when(col("form") == form_id, build_expr(form))
            for form_id, form in forms.items()
        ),
        lit(None),
    )


def _merge_partial_aggregates(measure: Measure, partial_column: str) -> Column:
    if measure.function in _AGGREGATES:
        return _AGGREGATES[measure.function][1](partial_column)
    return countDistinct(measure.column)


def _build_time_filter(
    table: DataFrame, req: _FormRequirements, as_of: datetime
) -> Column:
    """Build a predicate that prunes date partitions and row groups older than a form's maximum lookback."""
    if req.reach == ALL_TIME:
        return lit(True)
    start = timestamp_micros(unix_micros(lit(as_of)) - req.reach)
    can_prune_dates = (
        req.form.time == DEFAULT_TIME_COLUMN and DATE_COLUMN in table.columns
    )
    return (col(req.form.time) > start) & (
        col(DATE_COLUMN) >= utc_date(start) if can_prune_dates else lit(True)
    )


def _empty_input_result(form: Form) -> Column:
    """Return a form's result when no rows match. An ungrouped aggregate still yields one row."""
    defaults = {
        alias: 0 if measure.function.startswith("count") else None
        for alias, measure in form.measures
    }
    return lit(
        [] if form.shown else [json.dumps(defaults, separators=(",", ":"))]
    ).cast("array<string>")
