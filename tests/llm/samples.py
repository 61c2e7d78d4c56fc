"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' internal columns, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "id",
    "row",
    "copies",
    "first",
    "finding",
    "position",
    "data",
    "count",
    "a.b",
    "odd `name`",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "Two WORDS",
    "É\u00a0é\u2003x\x1cy\x85z 😀 \x00 ǅ İ \u212a",
)


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` tuples."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each of `CONFLICTING_COLUMN_NAMES`, with its own name as the value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def collect_and_check_passthrough(df: DataFrame) -> list:
    """Collect the rows and assert that the columns from `with_conflicting_columns` passed through unchanged."""
    rows = df.collect()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of `num_words` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubcdlmnrstéß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )
