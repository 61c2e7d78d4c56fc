"""Extract, validate and annotate SQL from LLM completions. This module never executes the statements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    substring,
    upper,
    when,
)

from wiretone.functions.text import or_default, strip
from wiretone.functions.times import utc_date
from wiretone.schemas import SQL_QUESTIONS

# Patterns for fenced code blocks, with an SQL language tag or with no tag.
SQL_FENCE = r"(?isU)```sql\s*\n(.*?)\n```"
BARE_FENCE = r"(?sU)```\s*\n(.*?)\n```"

# Keywords that indicate a write operation, in order of reporting priority.
FORBIDDEN_KEYWORDS = (
    "DROP",
    "DELETE",
    "UPDATE",
    "INSERT",
    "ALTER",
    "CREATE",
    "TRUNCATE",
    "GRANT",
    "REVOKE",
)

# Clients display these messages and match on their text.
FORBIDDEN_KEYWORD_MESSAGE = "Forbidden keyword detected: "
NOT_SELECT_MESSAGE = "Query must be a SELECT statement"
NO_LIMIT_MESSAGE = "No LIMIT clause - adding LIMIT 100 for safety"
NO_WHERE_MESSAGE = "No WHERE clause - query may be slow on large datasets"
NO_TIME_FILTER_MESSAGE = "No timestamp filter - query may be slow"
REJECTED_MESSAGE = "Invalid SQL generated: "
DEFAULT_EXPLANATION = "Generated SQL query to answer: %s..."

ACCEPTED = "accepted"


def extract_sql(completions: DataFrame) -> DataFrame:
    """Extract `sql_text` from each `completion`, setting `found_in` to sql_fence, bare_fence or whole_text."""
    completion = col("completion")
    code_blocks = {
        "_tagged": _extract_first_code_block(completion, SQL_FENCE),
        "_bare": _extract_first_code_block(completion, BARE_FENCE),
    }
    found_in = when(col("_tagged").isNotNull(), "sql_fence").when(
        col("_bare").isNotNull(), "bare_fence"
    )
    output_cols = {
        "sql_text": strip(coalesce("_tagged", "_bare", completion)),
        "found_in": found_in.otherwise("whole_text"),
    }
    return (
        completions.withColumns(code_blocks).withColumns(output_cols).drop(*code_blocks)
    )


def validate_sql(statements: DataFrame, whole_words: bool = False) -> DataFrame:
    """Validate `sql_text`, adding `is_valid` and `warnings` (a single rejection reason, or any performance warnings).

    By default, forbidden keywords match as substrings, which also rejects a SELECT that only mentions TRAFFIC_DROP;
    set `whole_words` to allow such queries. In both modes this is a text-based check, not a sandbox.
    """
    upper_sql = col("_upper")
    reason = col("_objection")
    has_time_filter = upper_sql.contains("TIMESTAMP") | upper_sql.contains(
        "DETECTION_TIME"
    )
    performance_warnings = array(
        when(~upper_sql.contains("LIMIT"), NO_LIMIT_MESSAGE),
        when(~upper_sql.contains("WHERE"), NO_WHERE_MESSAGE).when(
            ~has_time_filter, NO_TIME_FILTER_MESSAGE
        ),
    )
    warnings = when(reason.isNull(), array_compact(performance_warnings)).otherwise(
        array(reason)
    )
    return (
        statements.withColumn("_upper", upper("sql_text"))
        .withColumn("_objection", _rejection_reason(upper_sql, whole_words))
        .withColumns({"is_valid": reason.isNull(), "warnings": warnings})
        .drop("_upper", "_objection")
    )


def annotate_sql(statements: DataFrame) -> DataFrame:
    """Add an `explanation` (the completion's prose, or a default if it is too short) and a heuristic `confidence`."""
    prose = strip(
        regexp_replace(regexp_replace("completion", SQL_FENCE, ""), BARE_FENCE, "")
    )
    default_explanation = format_string(
        DEFAULT_EXPLANATION, substring("sql_text", 1, 100)
    )
    upper_sql = upper("sql_text")
    confidence = when(
        upper_sql.contains("SELECT") & upper_sql.contains("FROM"), 0.9
    ).otherwise(0.5)
    band = (
        when(col("confidence") >= 0.8, "high")
        .when(col("confidence") >= 0.6, "medium")
        .otherwise("low")
    )
    explanation = when(length("explanation") < 10, default_explanation).otherwise(
        col("explanation")
    )
    annotated = statements.withColumns({"explanation": prose, "confidence": confidence})
    return annotated.withColumns({"explanation": explanation, "confidence_band": band})


def triage_questions(questions: DataFrame, whole_words: bool = False) -> DataFrame:
    """Set each question's `status`: no_question, no_completion, rejected with a `reason`, or accepted with annotations.

    Columns outside the `SQL_QUESTIONS` schema are passed through.
    """
    status = (
        when(or_default("question", "") == "", "no_question")
        .when(col("completion").isNull(), "no_completion")
        .when(col("is_valid"), ACCEPTED)
        .otherwise("rejected")
    )
    is_accepted = col("status") == ACCEPTED
    is_rejected = col("status") == "rejected"
    classified = annotate_sql(
        validate_sql(extract_sql(questions), whole_words)
    ).withColumn("status", status)
    return classified.select(
        "question_id",
        "status",
        when(is_accepted | is_rejected, col("sql_text")).alias("sql_text"),
        when(is_rejected, concat(lit(REJECTED_MESSAGE), get("warnings", 0))).alias(
            "reason"
        ),
        *(
            when(is_accepted, col(name)).alias(name)
            for name in ("warnings", "explanation", "confidence")
        ),
        *questions.drop(*SQL_QUESTIONS.names).columns,
    )


def sql_validation_audit(questions: DataFrame) -> DataFrame:
    """Count validation outcomes per UTC day, including rejections caused only by a keyword inside a longer word."""
    validated = validate_sql(
        extract_sql(questions.filter(col("completion").isNotNull()))
    )
    is_valid = col("is_valid")
    passes_whole_word_check = _rejection_reason(
        upper("sql_text"), whole_words=True
    ).isNull()
    return validated.groupBy(utc_date("asked_at").alias("asked_date")).agg(
        count("*").alias("completions"),
        count_if(is_valid).alias("accepted"),
        count_if(is_valid & (size("warnings") > 0)).alias("warned"),
        count_if(~is_valid).alias("rejected"),
        count_if(~is_valid & passes_whole_word_check).alias("rejected_inside_word"),
    )


def _extract_first_code_block(completion: Column, pattern: str) -> Column:
    """Return the first matching block's content. Unlike `regexp_extract`, distinguish an empty block from no match."""
    return get(regexp_extract_all(completion, lit(pattern), 1), 0)


def _rejection_reason(upper_sql: Column, whole_words: bool) -> Column:
    def has_keyword(keyword: str) -> Column:
        has_substring = upper_sql.contains(keyword)
        return (
            has_substring & upper_sql.rlike(rf"(?<!\w){keyword}(?!\w)")
            if whole_words
            else has_substring
        )

    keyword_errors = [
        when(has_keyword(keyword), FORBIDDEN_KEYWORD_MESSAGE + keyword)
        for keyword in FORBIDDEN_KEYWORDS
    ]
    return coalesce(
        *keyword_errors, when(~upper_sql.startswith("SELECT"), NOT_SELECT_MESSAGE)
    )
