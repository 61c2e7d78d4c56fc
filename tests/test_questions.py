"""Tests for the text-to-SQL pipeline. All questions and model completions here are synthetic."""

import json
import re
from uuid import uuid4

import pytest
from pyspark.errors import ParseException

from tests.builders import (
    make_anomaly,
    timestamp_at,
    make_df,
    collect_dicts,
    make_subscriber_stat,
    stats,
    values,
)
from tests.comparison import run_duckdb
from wiretone import schemas
from wiretone.jobs import questions as jobs
from wiretone.jobs.adhoc import query_tables, run_select
from wiretone.models import example_picker
from wiretone.operators import generated_sql, prompts
from wiretone.operators.statement_checks import StatementChecker
from wiretone.queries import questions as queries
from wiretone.queries.settings import AS_OF
from wiretone.sources.datasets import TRAFFIC_TABLE_NAMES, load_table
from wiretone.sources.tables import FileTable

VALID_SQL = "SELECT * FROM global_stats WHERE record_timestamp > now() LIMIT 5"


def make_questions_df(spark, completions, question="why?"):
    rows = [
        {"question_id": n, "question": question, "completion": text}
        for n, text in enumerate(completions)
    ]
    return make_df(spark, schemas.SQL_QUESTIONS, rows)


def test_extraction_prefers_sql_code_fence(spark):
    cases = {
        "```\nbare\n```\ntext\n```SQL \r\n\ttagged\r\n```": ("tagged", "sql_fence"),
        "```\N{EM SPACE}\n\N{NO-BREAK SPACE}two\nlines\n```": (
            "two\nlines",
            "bare_fence",
        ),
        "```sql\n\n```": ("", "sql_fence"),
        " ```sql\nnever closed ": ("```sql\nnever closed", "whole_text"),
        "```sql inline```": ("```sql inline```", "whole_text"),
        "": ("", "whole_text"),
    }
    extracted = values(
        generated_sql.extract_sql(make_questions_df(spark, cases)),
        "question_id",
        "sql_text",
        "found_in",
    )
    assert [row[1:] for row in extracted] == list(cases.values())


@pytest.mark.parametrize("whole_words", [False, True])
def test_validation_returns_one_rejection_reason_or_warnings(spark, whole_words):
    drop_rejection = False, ["Forbidden keyword detected: DROP"]
    cases = {
        VALID_SQL: (True, []),
        "select 1": (
            True,
            [generated_sql.NO_LIMIT_MESSAGE, generated_sql.NO_WHERE_MESSAGE],
        ),
        "SELECT * FROM global_stats WHERE bytes > 0 LIMIT 5": (
            True,
            [generated_sql.NO_TIME_FILTER_MESSAGE],
        ),
        "alter table t drop column c": drop_rejection,
        "WITH a AS (SELECT 1) SELECT * FROM a": (
            False,
            [generated_sql.NOT_SELECT_MESSAGE],
        ),
        VALID_SQL.replace("*", "'TRAFFIC_DROP'"): (
            (True, []) if whole_words else drop_rejection
        ),
        VALID_SQL.replace("*", "'éDROP'"): drop_rejection,
    }
    validated_df = generated_sql.validate_sql(
        generated_sql.extract_sql(make_questions_df(spark, cases)), whole_words
    )
    assert [
        row[1:] for row in values(validated_df, "question_id", "is_valid", "warnings")
    ] == list(cases.values())


def test_short_explanation_falls_back_to_default(spark):
    fenced_sql = f"```sql\nSELECT '{'🛰' * 200}'\n```"
    statements_df = generated_sql.extract_sql(
        make_questions_df(spark, ["👍" * 9 + fenced_sql, "👍" * 10 + fenced_sql])
    )
    annotated_df = generated_sql.annotate_sql(statements_df)
    assert values(
        annotated_df, "question_id", "explanation", "confidence", "confidence_band"
    ) == [
        (0, f"Generated SQL query to answer: SELECT '{'🛰' * 92}...", 0.5, "low"),
        (1, "👍" * 10, 0.5, "low"),
    ]


def test_routing_rerun_picks_up_new_questions_and_late_completions(spark, tmp_path):
    accepted = FileTable(spark, tmp_path / "accepted", jobs.ACCEPTED_STATEMENTS_SCHEMA)
    refused = FileTable(spark, tmp_path / "refused", jobs.REFUSED_QUESTIONS_SCHEMA)
    for completions in ([None, "no"], [VALID_SQL, "no", None]):
        jobs.route_questions(make_questions_df(spark, completions), accepted, refused)
    assert values(accepted.read(), "question_id", "confidence") == [(0, 0.9)]
    assert values(refused.read(), "question_id", "status", "reason") == [
        (1, "rejected", "Invalid SQL generated: Query must be a SELECT statement"),
        (2, "no_completion", None),
    ]


def test_model_generates_one_completion_per_distinct_question(spark):
    def fake_model(texts, sampling):
        if any("crash" in text for text in texts):
            raise TimeoutError("overloaded")
        return [f"{sampling.max_tokens} {uuid4()}" for _ in texts]

    questions = [
        ("same", None),
        ("same", None),
        ("crash", None),
        ("", None),
        (None, None),
        ("same", "kept"),
    ]
    rows = [
        {"question_id": n, "question": question, "completion": completion}
        for n, (question, completion) in enumerate(questions)
    ]
    completions_df = prompts.generate_completions(
        make_df(spark, schemas.SQL_QUESTIONS, rows), lambda: fake_model
    )
    first, second, failed = collect_dicts(completions_df, "question_id")
    assert first["completion"] == second["completion"] and first[
        "completion"
    ].startswith("500 ")
    assert (
        failed["completion"] is None and failed["error"] == "TimeoutError: overloaded"
    )


def test_generated_completions_match_direct_model_output(spark, data_dir):
    pending_df = load_table(spark, data_dir, "sql_questions").filter(
        "completion IS NULL AND question <> ''"
    )
    prompt_texts = [
        prompts.build_prompt(text)
        for _, text in values(pending_df, "question_id", "question")
    ]
    generated = values(
        queries.generate_completions(spark, data_dir), "question_id", "completion"
    )
    assert [completion for _, completion in generated] == [
        completion.strip() for completion in example_picker()(prompt_texts, None)
    ]
    assert all(column in prompt_texts[0] for column in schemas.TRAFFIC_ANOMALIES.names)


def test_checker_approves_only_allowlisted_tables_and_functions(spark):
    safe_statements = [
        VALID_SQL,
        "WITH a AS (TABLE global_stats), b AS (FROM a SELECT *) SELECT rank() OVER (ORDER BY bytes) FROM B -- reflect(",
        "select count(distinct subscriber) from subscriber_stats where second_party = 'from reflect(`'",
    ]
    unsafe_statements = [
        "SELECT reflect('java.lang.System', 'exit', 1) FROM global_stats",
        "SELECT java_method\n('a', 'b') FROM global_stats",
        "SELECT reflect/**/('a', 'b') FROM global_stats",
        "SELECT `reflect`('a', 'b') FROM global_stats",
        "SELECT other.sum(bytes) FROM global_stats",
        "SELECT * FROM text.`/etc/passwd`",
        "SELECT * FROM payroll",
        "SELECT * FROM global_stats, payroll",
        "SELECT * FROM global_stats JOIN payroll",
        "SELECT * FROM global_stats WHERE true UNION TABLE payroll",
        "SELECT * FROM global_stats WHERE true |> JOIN payroll",
        "SELECT (SELECT max(pay) FROM payroll) FROM global_stats",
        "SELECT TRANSFORM(bytes) USING 'sh' FROM global_stats",
        "SELECT '\\'', reflect('a', 'b'), '\\'' FROM global_stats",
        'SELECT "\'", reflect("a", "b"), "\'" FROM global_stats',
        "SELECT '${env:HOME}' FROM global_stats",
        "WITH payroll AS (SELECT * FROM payroll) SELECT * FROM payroll",
        "SELECT * FROM (WITH payroll AS (SELECT 1) SELECT 2), payroll",
        "SELECT * FROM IDENTIFIER('pay' || 'roll')",
        "SELECT IDENTIFIER('reflect')('a', 'b')",
        "SELECT CASE WHEN true THEN transform(array(1), x -> TRY_REFLECT('a', 'b')) END",
        "SELECT sum(bytes) OVER w FROM global_stats WINDOW w AS (ORDER BY reflect('a', 'b'))",
        "SELECT * FROM range(1000000000000)",
    ]
    checker = StatementChecker(spark, TRAFFIC_TABLE_NAMES, timestamp_at(0))
    assert [
        statement
        for statement in safe_statements + unsafe_statements
        if not checker.check(statement).objection
    ] == safe_statements
    with pytest.raises(ParseException):
        checker.check("SELECT 1 FROM global_stats; SET x = 1")


def test_answers_have_expected_values_row_limits_and_as_of_time(spark):
    rows = [make_subscriber_stat(40_000 - 100 * n, n) for n in range(600)]
    anomalies_df = make_df(spark, schemas.TRAFFIC_ANOMALIES, [make_anomaly(0)])
    tables = {"subscriber_stats": stats(spark, rows), "traffic_anomalies": anomalies_df}
    join_clause = "subscriber_stats JOIN traffic_anomalies USING (subscriber)"
    today_template = "SELECT count(*) AS n FROM subscriber_stats WHERE '🛰' <> 'now()' AND to_date(record_timestamp) = {}"
    reviewed_sql = "SELECT reflect('java.lang.Math', 'abs', -3) AS n"
    expected = {
        "SELECT cast(sum(bytes) AS double) / 1000 AS n FROM subscriber_stats": [179.7],
        f"SELECT max(bytes + current_value) AS n FROM {join_clause}": [1_099],
        # Midnight in the session time zone is 5.5 hours before midnight UTC.
        **{
            today_template.format(date_expr): [599]
            for date_expr in ("current_date", "CURDATE( )", "to_date(now())")
        },
        "SELECT unix_timestamp() - unix_timestamp(timestamp(localtimestamp())) AS n": [
            0
        ],
        "SELECT max(bytes) AS n FROM subscriber_stats WHERE subscriber = 'nobody'": [
            None
        ],
        "SELECT bytes AS n FROM subscriber_stats ORDER BY n LIMIT 500;": list(
            range(500)
        ),
        "SELECT bytes AS n FROM subscriber_stats ORDER BY n LIMIT 200 OFFSET 5": list(
            range(5, 205)
        ),
        reviewed_sql: ["3"],
        "SELECT bytes AS n FROM subscriber_stats ORDER BY n": list(range(100)),
    }
    questions_df = make_questions_df(
        spark,
        [
            *expected,
            "SELECT * FROM subscriber_stats LIMIT 10001",
            reviewed_sql.replace("3", "4"),
        ],
    )
    reviewed_df = make_questions_df(spark, [reviewed_sql]).withColumnRenamed(
        "completion", "sql_text"
    )
    answers_df = jobs.answer_questions(
        questions_df, tables, example_picker, timestamp_at(40_000), reviewed=reviewed_df
    )
    *answered, over_limit, unreviewed = collect_dicts(answers_df, "question_id")
    assert [
        [json.loads(text)["n"] for text in row["answer"]] for row in answered
    ] == list(expected.values())
    assert [row["is_cut"] for row in answered] == [False] * (len(expected) - 1) + [True]
    assert (
        over_limit["status"] == unreviewed["status"] == "needs_approval"
        and unreviewed["reason"] == "It calls reflect"
    )


def test_reviewed_limit_is_applied_regardless_of_syntax(spark):
    tables = {"subscriber_stats": spark.range(30_000).toDF("bytes")}
    limits = "20000", "20000 OFFSET 5", "20000 -- all", "2 * 10000"
    statements = [
        f"SELECT bytes FROM subscriber_stats ORDER BY bytes LIMIT {limit}"
        for limit in limits
    ]
    questions_df = make_questions_df(
        spark,
        [
            *statements,
            *(statement.replace("ORDER BY bytes", "") for statement in statements),
        ],
    )
    reviewed_df = make_questions_df(spark, statements).withColumnRenamed(
        "completion", "sql_text"
    )
    answers_df = jobs.answer_questions(
        questions_df, tables, example_picker, timestamp_at(0), reviewed=reviewed_df
    )
    expected = [("answered", 20_000, False)] * 4 + [("needs_approval", None, None)] * 4
    assert [
        row[1:]
        for row in values(answers_df, "question_id", "status", "row_count", "is_cut")
    ] == expected


def test_missing_input_file_fails_job_instead_of_statement(spark, tmp_path):
    stats(spark, [make_subscriber_stat(0)]).coalesce(1).write.parquet(
        str(tmp_path / "stats")
    )
    tables = {"subscriber_stats": spark.read.parquet(str(tmp_path / "stats"))}
    next(tmp_path.glob("stats/part-*")).unlink()
    questions_df = make_questions_df(spark, ["SELECT avg(bytes) FROM subscriber_stats"])
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        jobs.answer_questions(questions_df, tables, example_picker, timestamp_at(0))


def test_ad_hoc_query_enforces_row_cap(spark, data_dir):
    for limit_clause, expected_count in (
        ("LIMIT 5000;", 100),
        ("", 100),
        ("LIMIT 7", 7),
    ):
        assert (
            query_tables(
                spark, f"SELECT * FROM global_stats {limit_clause}", data_dir
            ).count()
            == expected_count
        )


def test_shared_scans_match_individual_statement_results(spark):
    names = ["ada", "O'Neil", "now() or limit 1"]
    rows = [
        make_subscriber_stat(-1_000 * n, 3 + n * n, names[n % 3], f"host{n % 4}")
        for n in range(24)
    ]
    anomalies_df = make_df(spark, schemas.TRAFFIC_ANOMALIES, [make_anomaly(0)])
    tables = {"subscriber_stats": stats(spark, rows), "traffic_anomalies": anomalies_df}
    time_filter = "record_timestamp > NOW() - INTERVAL 4 HOUR"
    templates = [
        f"SELECT second_party, SUM(bytes) AS moved FROM subscriber_stats WHERE subscriber = ? AND {time_filter} "
        "GROUP BY second_party ORDER BY moved DESC LIMIT 3",
        "SELECT count(DISTINCT second_party) AS n, max(bytes) AS top FROM subscriber_stats WHERE subscriber = ?",
        "SELECT * FROM subscriber_stats WHERE subscriber = ? ORDER BY second_party, bytes DESC",
        "SELECT coalesce(NULL, bytes, 0) AS size FROM subscriber_stats WHERE subscriber = ? ORDER BY bytes LIMIT 2",
        "SELECT sum(bytes) AS moved FROM subscriber_stats WHERE subscriber = ? AND bytes > 9 OR bytes < 5",
    ]
    quoted_names = ["'" + name.replace("'", "''") + "'" for name in (*names, "nobody")]
    statements = [
        template.replace("?", name) for template in templates for name in quoted_names
    ]
    statements.append(
        "SELECT subscriber FROM traffic_anomalies WHERE anomaly_type = 'TRAFFIC_DROP' LIMIT 0"
    )
    edge_cases = [
        "SELECT nothing FROM subscriber_stats",
        "SELECT bytes / 0 FROM subscriber_stats",
    ]
    edge_cases += ["SELECT * FROM payroll", "DROP TABLE x", None]

    questions_df = make_questions_df(spark, statements + edge_cases)
    answers = collect_dicts(
        jobs.answer_questions(
            questions_df, tables, example_picker, timestamp_at(0), row_cap=5
        ),
        "question_id",
    )
    for statement, row in zip(statements, answers):
        expected_df = run_select(
            spark, statement.replace("NOW()", f"TIMESTAMP '{timestamp_at(0)}'"), tables
        ).limit(5)
        expected_json_df = expected_df.selectExpr(
            "to_json(struct(*), map('ignoreNullFields', 'false'))"
        )
        assert row["answer"] == [
            text for (text,) in expected_json_df.collect()
        ], statement
    statuses = [row["status"] for row in answers[len(statements) :]]
    assert statuses == ["failed", "failed", "needs_approval", "rejected", "answered"]


def test_model_error_is_reported_in_status_and_reason(spark):
    def failing_model(texts, sampling):
        raise TimeoutError("overloaded")

    tables = {"subscriber_stats": stats(spark, [])}
    answers_df = jobs.answer_questions(
        make_questions_df(spark, [None]), tables, lambda: failing_model, timestamp_at(0)
    )
    assert values(answers_df, "status", "reason", "answer") == [
        ("no_completion", "TimeoutError: overloaded", None)
    ]


def test_most_logged_questions_are_answered(spark, data_dir):
    answers = collect_dicts(queries.answer_questions_job(spark, data_dir))
    assert len(answers) == load_table(spark, data_dir, "sql_questions").count()
    answered = [row for row in answers if row["status"] == "answered"]
    assert len(answered) > 0.8 * len(answers) and all(
        len(row["answer"]) == row["row_count"] for row in answered
    )
    aggregate_answers = {
        row["sql_text"]: row
        for row in answered
        if re.search(r"(?i) as (moved|peak|people)\b", row["sql_text"])
    }
    assert len(aggregate_answers) > 100
    for statement, row in aggregate_answers.items():
        expected = run_duckdb(
            re.sub(r"(?i)now\(\)", f"TIMESTAMPTZ '{AS_OF}'", statement), data_dir
        ).columns[-1]
        actual = [list(json.loads(text).values())[-1] for text in row["answer"]]
        assert (
            actual == expected.to_pylist()[: 100 if row["is_cut"] else None]
        ), statement
