"""Execution of a table of generated SQL statements against the traffic tables.

Nearly all statements match a recurring query form and use shared scans. The rest run as one job per *template*:
statements that differ only in their first filter literal or their LIMIT share a template, and are batched with a
lateral join. Batching is only an optimization: if Spark cannot run statements that way, they run individually.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial
from threading import Lock
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    size,
    when,
)
from pyspark.sql.types import ArrayType

from wiretone.jobs.adhoc import run_select
from wiretone.jobs.shared_scans import answer_recurring_queries, row_to_json, in_order
from wiretone.operators.statement_checks import CheckedStatement, StatementChecker
from wiretone.plans.lookups import lookup_join
from wiretone.plans.sizing import get_max_rows
from wiretone.plans.workspace import materialize, run_concurrently, new_scratch_path
from wiretone.schemas import INT, TEXT, struct
from wiretone.sources.files import Folder

ANSWERED = "answered"
FAILED = "failed"
NEEDS_APPROVAL = "needs_approval"
# A result is stored as a single array value, so a statement that requests more rows than this must be reviewed first.
MAX_UNREVIEWED_ROWS = 10_000
WORKERS = 16

_TOO_MANY_ROWS_ERROR = f"It asks for over {MAX_UNREVIEWED_ROWS} rows"
_NAME_COLUMN = "_asked._name"
_FIRST_LITERAL_PATTERN = r"(?i)\A([^'\"`]*\swhere\s+\w+\s*=\s*)('(?:[^'\\$]++|'')*+')(?=\s*\z|\s+(?:and|group|order)\s)"
_TRAILING_LIMIT_PATTERN = r"(?i)\s+limit\s+([0-9]{1,9})\z"
_RESULTS_SCHEMA = struct(
    template_id=TEXT,
    literal=TEXT,
    outcome=TEXT,
    error=TEXT,
    rows=ArrayType(TEXT),
    cap=INT,
)
# SQLSTATE classes caused by the statement rather than by a disk or executor failure: unsupported feature, cardinality
# violation, data exception, external routine, syntax or name resolution, program limit, and user-raised error.
_USER_ERROR_SQLSTATE_CLASSES = ("0A", "21", "22", "38", "42", "54", "P0")


def run_statements(
    statements: DataFrame,
    tables: Mapping[str, DataFrame],
    as_of: datetime,
    row_cap: int,
) -> DataFrame:
    """Run each statement and return its `outcome` with either its `answer` (JSON rows) or its `error`.

    `statements` holds distinct `sql_text` values with an `is_reviewed` flag. An explicit LIMIT is honoured; otherwise
    the result is capped at `row_cap` rows, and `is_cut` indicates whether it was truncated.
    """
    try:
        shared_results = answer_recurring_queries(
            statements, tables, as_of, row_cap, MAX_UNREVIEWED_ROWS
        )
    except PySparkException as error:
        _get_user_error_or_raise(error)
        return _run_by_template(statements, tables, as_of, row_cap)
    template_results = _run_by_template(
        statements.join(shared_results, "sql_text", "left_anti"), tables, as_of, row_cap
    )
    return template_results.unionByName(
        shared_results.withColumn("outcome", lit(ANSWERED)), allowMissingColumns=True
    )


def _get_user_error_or_raise(error: PySparkException) -> str:
    """Return the first line of a user error. Re-raise any other error so it fails the job instead of being recorded."""
    if (error.getSqlState() or "")[
        :2
    ] not in _USER_ERROR_SQLSTATE_CLASSES and not isinstance(error, AnalysisException):
        raise error
    return str(error).strip().splitlines()[0]


def _run_by_template(
    statements: DataFrame,
    tables: Mapping[str, DataFrame],
    as_of: datetime,
    row_cap: int,
) -> DataFrame:
    spark, lock = statements.sparkSession, Lock()
    templated = materialize(_with_templates(statements), "templates")
    exceeds_row_limit = coalesce(
        col("own_limit") > MAX_UNREVIEWED_ROWS, lit(False)
    ) & ~col("is_reviewed")
    runnable = templated.filter(~exceeds_row_limit)
    templates = runnable.groupBy("template_id", "template", "is_reviewed").agg(
        F.max(coalesce("own_limit", lit(row_cap + 1))).alias("wanted_rows"),
        F.min("literal").alias("first_literal"),
        (F.min("literal") != F.max("literal")).alias("is_shared"),
    )
    runner = _TemplateRunner(runnable, tables, as_of, row_cap)
    pending_templates = templates.toLocalIterator()

    def next_template() -> Row | None:
        with lock:
            return next(pending_templates, None)

    def run_worker() -> None:
        for template in iter(next_template, None):
            runner.run(template)

    run_concurrently(spark, *[run_worker] * WORKERS)
    results = lookup_join(
        templated, runner.results(), ["template_id", "literal"], ["sql_text"], salts=2
    )
    outcome = when(exceeds_row_limit, NEEDS_APPROVAL).otherwise(
        coalesce("outcome", lit(ANSWERED))
    )
    rows = coalesce("rows", array())
    limit = coalesce("own_limit", "cap", lit(row_cap))
    return results.select(
        "sql_text",
        outcome.alias("outcome"),
        when(exceeds_row_limit, _TOO_MANY_ROWS_ERROR)
        .otherwise(col("error"))
        .alias("error"),
        when(outcome == ANSWERED, F.slice(rows, 1, limit)).alias("answer"),
        when(
            outcome == ANSWERED, col("own_limit").isNull() & (size(rows) > limit)
        ).alias("is_cut"),
    )


def _with_templates(statements: DataFrame) -> DataFrame:
    """Split each statement into its `template`, its `literal` parameter ('' if none), and its `own_limit`."""
    text = regexp_replace("sql_text", r"[\s;]+\z", "")
    # A SQL comment or pipe operator could change what the two patterns mean, so such statements are not split.
    can_split = ~col("sql_text").rlike(r"(?i)--|/\*|\|>|_asked")
    body = when(can_split, regexp_replace(text, _TRAILING_LIMIT_PATTERN, "")).otherwise(
        text
    )
    parts = {
        "own_limit": when(
            can_split, regexp_extract(text, _TRAILING_LIMIT_PATTERN, 1).try_cast("int")
        ),
        "literal": when(
            can_split, regexp_extract(body, _FIRST_LITERAL_PATTERN, 2)
        ).otherwise(""),
        "template": when(
            can_split, regexp_replace(body, _FIRST_LITERAL_PATTERN, f"$1{_NAME_COLUMN}")
        ).otherwise(body),
    }
    template_id = sha2(
        concat_ws(";", "is_reviewed", col("literal") == "", "template"), 256
    )
    return statements.withColumns(parts).withColumn("template_id", template_id)


class _TemplateRunner:
    """Runs each template as a Spark job that writes its results to a shared directory."""

    def __init__(
        self,
        statements: DataFrame,
        tables: Mapping[str, DataFrame],
        as_of: datetime,
        row_cap: int,
    ):
        self.spark = statements.sparkSession
        self.statements = statements
        self.tables = tables
        self.row_cap = row_cap
        self.checker = StatementChecker(self.spark, tables, as_of)
        self.folder = Folder(
            self.spark, new_scratch_path(self.spark, "answers")
        ).create()

    def results(self) -> DataFrame:
        """Return one row per template and literal, omitting literals for which a batched run returned no rows."""
        return self.spark.read.schema(_RESULTS_SCHEMA).parquet(
            self.folder, recursiveFileLookup=True
        )

    def run(self, template: Row) -> None:
        """Run all statements of a template, recording a result or an error for each."""
        if not template.is_shared:
            self._run_alone(template, template.first_literal)
            return
        literals = (
            self.statements.filter(col("template_id") == template.template_id)
            .select("literal")
            .distinct()
        )
        if not self._try_together(template, literals):
            for (literal,) in literals.toLocalIterator():
                self._run_alone(template, literal)

    def _try_together(self, template: Row, literals: DataFrame) -> bool:
        unquoted = replace(
            expr("substring(literal, 2, length(literal) - 2)"), lit("''"), lit("'")
        )
        params = literals.select(
            col("literal").alias("_literal"), unquoted.alias("_name")
        )
        try:
            checked = self.checker.check(template.template)
            if checked.objection or not checked.is_simple or checked.sort_keys is None:
                return False
            lateral_sql = f"SELECT _literal, found.*, struct(found.*) AS _row FROM _asked, LATERAL ({checked.sql}) found"
            results = run_select(
                self.spark, lateral_sql, {**self._tables_in(checked), "_asked": params}
            )
            serialized = results.withColumn("_row", row_to_json(col("_row")))
            order_by = ", ".join([*checked.sort_keys, "_row"])
            row_number = expr(
                f"row_number() OVER (PARTITION BY _literal ORDER BY {order_by})"
            )
            top_rows = serialized.withColumn("_place", row_number).filter(
                col("_place") <= template.wanted_rows
            )
            self._write(
                template,
                top_rows.groupBy(col("_literal").alias("literal")).agg(
                    _collect_ordered_rows()
                ),
            )
        except (PySparkException, Py4JJavaError):
            return False
        return True

    def _run_alone(self, template: Row, literal: str) -> None:
        write_result = partial(self._write, template, literal=literal)
        try:
            checked = self.checker.check(
                template.template.replace(_NAME_COLUMN, literal or _NAME_COLUMN)
            )
            if checked.objection and not template.is_reviewed:
                write_result(
                    self.spark.range(1, numPartitions=1),
                    outcome=NEEDS_APPROVAL,
                    error=checked.objection,
                )
                return
            results = run_select(self.spark, checked.sql, self._tables_in(checked))
            max_rows = get_max_rows(results) if checked.has_limit else self.row_cap
            if (
                checked.has_limit
                and max_rows > MAX_UNREVIEWED_ROWS
                and not template.is_reviewed
            ):
                write_result(
                    self.spark.range(1, numPartitions=1),
                    outcome=NEEDS_APPROVAL,
                    error=_TOO_MANY_ROWS_ERROR,
                )
                return
            # After a limit, the rows are in a single partition with their order preserved.
            projection = row_to_json(F.struct("*")).alias(
                "_row"
            ), monotonically_increasing_id().alias("_place")
            fetch_limit = max_rows if checked.has_limit else template.wanted_rows
            write_result(
                results.limit(fetch_limit)
                .select(*projection)
                .agg(_collect_ordered_rows()),
                cap=max_rows,
            )
        except PySparkException as error:
            write_result(
                self.spark.range(1, numPartitions=1),
                outcome=FAILED,
                error=_get_user_error_or_raise(error),
            )

    def _tables_in(self, checked: CheckedStatement) -> dict[str, DataFrame]:
        return {
            name: df for name, df in self.tables.items() if name in checked.sql.lower()
        } or dict(self.tables)

    def _write(self, template: Row, results: DataFrame, **constants: object) -> None:
        columns = {
            name: lit(value)
            for name, value in {
                "template_id": template.template_id,
                **constants,
            }.items()
        }
        results.withColumns(columns).write.parquet(f"{self.folder}/{uuid4().hex}")


def _collect_ordered_rows() -> Column:
    return in_order(col("_place"), col("_row")).alias("rows")
