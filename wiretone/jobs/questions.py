"""Batch text-to-SQL jobs that answer natural-language questions about the traffic tables."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit
from pyspark.sql.types import ArrayType

from wiretone.functions.text import or_default
from wiretone.jobs.adhoc import DEFAULT_ROW_CAP
from wiretone.jobs.statements import run_statements
from wiretone.models import LanguageModel
from wiretone.operators.generated_sql import ACCEPTED, triage_questions
from wiretone.operators.prompts import generate_completions
from wiretone.plans.lookups import lookup_join
from wiretone.plans.workspace import cached, materialize, run_concurrently
from wiretone.schemas import DOUBLE, LONG, TEXT, struct
from wiretone.sources.tables import FileTable, empty_dataframe

_QUESTION_SCHEMA = struct(question_id=LONG, status=TEXT, sql_text=TEXT)
ACCEPTED_STATEMENTS_SCHEMA = struct(
    _QUESTION_SCHEMA, warnings=ArrayType(TEXT), explanation=TEXT, confidence=DOUBLE
)
REFUSED_QUESTIONS_SCHEMA = struct(_QUESTION_SCHEMA, reason=TEXT)


def route_questions(
    questions: DataFrame,
    accepted: FileTable,
    refused: FileTable,
    whole_words: bool = False,
) -> None:
    """Write accepted statements and their annotations to `accepted`, and all other questions to `refused` with a reason.

    Both tables are overwritten, so the job can be rerun when new questions or completions arrive.
    """
    is_accepted = col("status") == ACCEPTED
    with cached(triage_questions(questions, whole_words)) as triaged:
        run_concurrently(
            questions.sparkSession,
            partial(accepted.replace, triaged.filter(is_accepted)),
            partial(refused.replace, triaged.filter(~is_accepted)),
        )


def answer_questions(
    questions: DataFrame,
    tables: Mapping[str, DataFrame],
    load_model: Callable[[], LanguageModel],
    as_of: datetime,
    row_cap: int = DEFAULT_ROW_CAP,
    reviewed: DataFrame | None = None,
) -> DataFrame:
    """Return each question's `answer` as JSON rows, or the `reason` it has none, using `as_of` as the current time.

    The model generates any missing completions. A statement that passes validation runs if it reads only `tables` and
    calls only safe built-in functions; its `status` is then 'answered' or 'failed'. Otherwise it is 'needs_approval'
    until a reviewer lists its `sql_text` in `reviewed`. All other statuses come from `triage_questions`.

    An explicit LIMIT is respected. Without one, results are limited to `row_cap` rows and `is_cut` flags truncation.
    """
    triaged = materialize(
        triage_questions(
            _fill_missing_completions(questions, load_model), whole_words=True
        ),
        "triaged-questions",
    )
    approvals = (
        empty_dataframe(questions.sparkSession, struct(sql_text=TEXT))
        if reviewed is None
        else reviewed
    )
    approvals = approvals.select("sql_text", lit(True).alias("is_reviewed")).distinct()
    is_accepted = col("status") == ACCEPTED
    statements = (
        triaged.filter(is_accepted)
        .select("sql_text")
        .distinct()
        .join(approvals, "sql_text", "left")
    )
    statements = statements.withColumn("is_reviewed", or_default("is_reviewed", False))
    answers = run_statements(statements, tables, as_of, row_cap)
    return lookup_join(
        triaged, answers, ["sql_text"], spread_by=["question_id"], salts=4
    ).select(
        "question_id",
        coalesce("outcome", "status").alias("status"),
        "sql_text",
        coalesce("reason", "model_error", "error").alias("reason"),
        "warnings",
        "explanation",
        "confidence",
        array_size("answer").alias("row_count"),
        "is_cut",
        "answer",
    )


def _fill_missing_completions(
    questions: DataFrame, load_model: Callable[[], LanguageModel]
) -> DataFrame:
    generated = generate_completions(questions, load_model)
    completions = generated.select(
        "question_id",
        col("completion").alias("reply"),
        col("error").alias("model_error"),
    )
    joined = questions.join(completions, "question_id", "left")
    return joined.withColumn("completion", coalesce("completion", "reply")).drop(
        "reply"
    )
