"""Text-to-SQL queries over logged questions and language model completions. The model defaults to a stub."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wiretone.jobs.questions import (
    ACCEPTED_STATEMENTS_SCHEMA,
    REFUSED_QUESTIONS_SCHEMA,
    answer_questions,
    route_questions,
)
from wiretone.models import LanguageModel, example_picker
from wiretone.operators import generated_sql, prompts
from wiretone.plans.sizing import repartition_if_small
from wiretone.plans.workspace import new_scratch_path
from wiretone.queries.settings import AS_OF
from wiretone.sources.datasets import load_table, load_traffic
from wiretone.sources.tables import FileTable


def _load_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        load_table(spark, data_dir, "sql_questions"), "question_id"
    )


def _load_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    completions = _load_questions(spark, data_dir).filter(col("completion").isNotNull())
    return generated_sql.extract_sql(completions)


def generate_completions(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], LanguageModel] = example_picker,
) -> DataFrame:
    """Generate SQL with a language model for every non-empty question that has no completion yet."""
    return prompts.generate_completions(
        load_table(spark, data_dir, "sql_questions"), load_model
    )


def extract_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the SQL statement from each completion."""
    return _load_statements(spark, data_dir).select(
        "question_id", "sql_text", "found_in"
    )


_SPACE = r"[\t-\r\x85\pZ]"
_SQL_FENCE_PATTERN = rf"'(?is)```sql{_SPACE}*\n(.*?)\n```'"
_PLAIN_FENCE_PATTERN = rf"'(?s)```{_SPACE}*\n(.*?)\n```'"
_TRIM_PATTERN = f"'^{_SPACE}+|{_SPACE}+$'"
_STATEMENTS_SQL = f"""
    SELECT *, CASE WHEN regexp_matches(completion, {_SQL_FENCE_PATTERN}) THEN 'sql_fence'
                   WHEN regexp_matches(completion, {_PLAIN_FENCE_PATTERN}) THEN 'bare_fence' ELSE 'whole_text' END AS found_in,
           regexp_replace(CASE found_in WHEN 'sql_fence' THEN regexp_extract(completion, {_SQL_FENCE_PATTERN}, 1)
                                        WHEN 'bare_fence' THEN regexp_extract(completion, {_PLAIN_FENCE_PATTERN}, 1)
                                        ELSE completion END, {_TRIM_PATTERN}, '', 'g') AS sql_text,
           upper(sql_text) AS shouted
    FROM sql_questions WHERE completion IS NOT NULL
"""
EXTRACTED_STATEMENTS_SQL = (
    f"SELECT question_id, sql_text, found_in FROM ({_STATEMENTS_SQL})"
)


def screen_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check statements for forbidden keywords by substring match, and warn about missing limits and filters."""
    return generated_sql.validate_sql(_load_statements(spark, data_dir)).select(
        "question_id", "is_valid", "warnings"
    )


def screen_sql_whole_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate statements using whole-word keyword matching, so that TRAFFIC_DROP is not mistaken for DROP."""
    validated = generated_sql.validate_sql(
        _load_statements(spark, data_dir), whole_words=True
    )
    return validated.select("question_id", "is_valid", "warnings")


def _screened_sql(word_boundary: str = "") -> str:
    return f"""
        SELECT *, forbidden IS NULL AND shouted LIKE 'SELECT%' AS is_valid,
               CASE WHEN forbidden IS NOT NULL THEN ['Forbidden keyword detected: ' || forbidden]
                    WHEN shouted NOT LIKE 'SELECT%' THEN ['Query must be a SELECT statement']
                    ELSE if(shouted LIKE '%LIMIT%', [], ['No LIMIT clause - adding LIMIT 100 for safety'])
                         || CASE WHEN shouted NOT LIKE '%WHERE%'
                                 THEN ['No WHERE clause - query may be slow on large datasets']
                                 WHEN NOT regexp_matches(shouted, 'TIMESTAMP|DETECTION_TIME')
                                 THEN ['No timestamp filter - query may be slow'] ELSE [] END END AS warnings
        FROM (SELECT *, [word FOR word IN {list(generated_sql.FORBIDDEN_KEYWORDS)}
                         IF regexp_matches(shouted, '{word_boundary}' || word || '{word_boundary}')][1] AS forbidden
              FROM ({_STATEMENTS_SQL}))
    """


_WORD_BOUNDARY = r"\b"
SCREENED_STATEMENTS_SQL = (
    f"SELECT question_id, is_valid, warnings FROM ({_screened_sql()})"
)
WORD_SCREENED_STATEMENTS_SQL = (
    f"SELECT question_id, is_valid, warnings FROM ({_screened_sql(_WORD_BOUNDARY)})"
)


def annotate_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each statement with an explanation and a confidence score."""
    annotated = generated_sql.annotate_sql(_load_statements(spark, data_dir))
    return annotated.select(
        "question_id", "explanation", "confidence", "confidence_band"
    )


ANNOTATED_STATEMENTS_SQL = f"""
    SELECT question_id,
           if(length(prose) < 10, 'Generated SQL query to answer: ' || sql_text[:100] || '...', prose) AS explanation,
           if(shouted LIKE '%SELECT%' AND shouted LIKE '%FROM%', 0.9, 0.5)::DOUBLE AS confidence,
           CASE WHEN confidence >= 0.8 THEN 'high' WHEN confidence >= 0.6 THEN 'medium' ELSE 'low' END
               AS confidence_band
    FROM (SELECT *, regexp_replace(regexp_replace(regexp_replace(completion, {_SQL_FENCE_PATTERN}, '', 'g'), {_PLAIN_FENCE_PATTERN}, '', 'g'),
                                   {_TRIM_PATTERN}, '', 'g') AS prose
          FROM ({_STATEMENTS_SQL}))
"""


def sql_screen_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SQL validation outcomes per day."""
    return generated_sql.sql_validation_audit(_load_questions(spark, data_dir))


SCREEN_AUDIT_SQL = f"""
    SELECT timezone('UTC', asked_at)::DATE AS asked_date, count(*) AS completions,
           count(*) FILTER (s.is_valid) AS accepted, count(*) FILTER (s.is_valid AND s.warnings <> []) AS warned,
           count(*) FILTER (NOT s.is_valid) AS rejected,
           count(*) FILTER (NOT s.is_valid AND by_word.is_valid) AS rejected_inside_word
    FROM ({_screened_sql()}) s JOIN ({WORD_SCREENED_STATEMENTS_SQL}) by_word USING (question_id) GROUP BY 1
"""


def question_to_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each question to the accepted or refused table and return the union of both."""
    scratch_dir = new_scratch_path(spark, "questions")
    accepted = FileTable(spark, f"{scratch_dir}/accepted", ACCEPTED_STATEMENTS_SCHEMA)
    refused = FileTable(spark, f"{scratch_dir}/refused", REFUSED_QUESTIONS_SCHEMA)
    route_questions(_load_questions(spark, data_dir), accepted, refused)
    return refused.read().unionByName(accepted.read(), allowMissingColumns=True)


CLASSIFIED_QUESTIONS_SQL = f"""
    SELECT question_id,
           CASE WHEN coalesce(q.question, '') = '' THEN 'no_question' WHEN q.completion IS NULL THEN 'no_completion'
                WHEN is_valid THEN 'accepted' ELSE 'rejected' END AS status,
           if(status IN ('accepted', 'rejected'), s.sql_text, NULL) AS sql_text,
           if(status = 'rejected', 'Invalid SQL generated: ' || s.warnings[1], NULL) AS reason,
           if(status = 'accepted', s.warnings, NULL) AS warnings,
           if(status = 'accepted', a.explanation, NULL) AS explanation,
           if(status = 'accepted', a.confidence, NULL) AS confidence
    FROM sql_questions q
    LEFT JOIN ({_screened_sql()}) s USING (question_id)
    LEFT JOIN ({ANNOTATED_STATEMENTS_SQL}) a USING (question_id)
"""


def answer_questions_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    load_model: Callable[[], LanguageModel] = example_picker,
) -> DataFrame:
    """Generate missing SQL for the questions, validate it, and run the accepted statements on the stored tables."""
    return answer_questions(
        _load_questions(spark, data_dir),
        load_traffic(spark, data_dir),
        load_model,
        as_of,
    )
