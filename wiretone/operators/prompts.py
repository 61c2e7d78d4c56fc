"""Prompt construction and batch LLM inference for translating questions to Spark SQL."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wiretone.models import LanguageModel, SamplingParams
from wiretone.plans.inference import InferenceStep, apply_inference_step
from wiretone.plans.lookups import lookup_join
from wiretone.plans.workspace import materialize
from wiretone.schemas import TABLE_SCHEMAS, TEXT, struct

TABLE_DESCRIPTIONS = {
    "subscriber_stats": "One row per minute in which a subscriber talked to a second party.",
    "global_stats": "Ten-minute totals every 30 seconds. Rows overlap, so never add them up.",
    "traffic_anomalies": (
        "One row per alert. anomaly_type is TRAFFIC_SPIKE, TRAFFIC_DROP or NEW_CONNECTION, "
        "and severity is LOW, MEDIUM, HIGH or CRITICAL."
    ),
}

INSTRUCTIONS = """\
Answer with one Spark SQL SELECT over only these tables, in a fenced block tagged sql, and one sentence on what it
shows. Never change data. Filter on record_timestamp, over the past day unless the question names a period, and end
with a LIMIT of at most 100.

Question: Who moved the most bytes today?
Reply:
```sql
SELECT subscriber, sum(bytes) AS moved FROM subscriber_stats
WHERE record_timestamp > now() - INTERVAL 24 HOUR GROUP BY subscriber ORDER BY moved DESC LIMIT 5
```
The five heaviest subscribers of the past day.

Question: Were there any serious alerts or surges within six hours?
Reply:
```sql
SELECT detection_time, subscriber, description FROM traffic_anomalies
WHERE severity = 'CRITICAL' AND record_timestamp > now() - INTERVAL 6 HOUR ORDER BY detection_time DESC LIMIT 50
```
The newest critical alerts of the past six hours.

Question: How busy did each host get at its peak?
Reply:
```sql
SELECT second_party, max(packets) AS peak FROM global_stats
WHERE record_timestamp > now() - INTERVAL 24 HOUR GROUP BY second_party ORDER BY peak DESC LIMIT 25
```
The most packets that each host saw in ten minutes of the past day.
"""


def build_prompt(question: str) -> str:
    """Build a few-shot prompt for the question. Column lists come from the table schemas so they stay in sync."""
    tables = "".join(
        f"Table {name}({', '.join(column.simpleString() for column in TABLE_SCHEMAS[name])})\n{description}\n\n"
        for name, description in TABLE_DESCRIPTIONS.items()
    )
    return f"{tables}{INSTRUCTIONS}\nQuestion: {' '.join(question.split())}\nReply:\n"


def generate_completions(
    questions: DataFrame,
    load_model: Callable[[], LanguageModel],
    sampling: SamplingParams = SamplingParams(),
    batch_size: int = 16,
) -> DataFrame:
    """Return the non-empty, unanswered questions, each with a generated `completion` or an `error`.

    Inference runs once per distinct question. Completions are materialized before use so that recomputation neither
    repeats the inference cost nor samples a different result.
    """

    def load_step() -> InferenceStep:
        model = load_model()
        return lambda texts: [
            (output.strip(),)
            for output in model([build_prompt(text) for text in texts], sampling)
        ]

    unanswered = questions.filter(
        col("completion").isNull() & (col("question") != "")
    ).drop("completion")
    deduplicated = unanswered.select(
        "question", col("question").alias("text")
    ).distinct()
    # Rows are small but inference is slow, so partition by cluster parallelism rather than data size.
    deduplicated = deduplicated.repartition(
        questions.sparkSession.sparkContext.defaultParallelism, "question"
    )
    completions = apply_inference_step(
        deduplicated, "text", load_step, struct(completion=TEXT), batch_size
    )
    return lookup_join(
        unanswered,
        materialize(completions, "completions"),
        ["question"],
        spread_by=["question_id"],
        salts=4,
    )
