"""Shared DataFrame helpers for the corpus operators, using only built-in Spark functions."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    desc,
    lit,
    md5,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)

from wiretone.plans.workspace import session_settings, staged

# Number of most frequent keys to broadcast in a lookup join. Every other key has less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 10_000
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SaveTable = Callable[[DataFrame, str], DataFrame]


@contextmanager
def scratch_tables() -> Iterator[SaveTable]:
    """Yield a function that writes a DataFrame to a temporary table in the shared folder. Tables are deleted on exit.

    Shuffle files are cleaned up as soon as each table is written, so they do not accumulate in multi-step jobs.
    """

    def save_table(rows: DataFrame, purpose: str) -> DataFrame:
        with session_settings(rows.sparkSession, {SHUFFLE_CLEANUP_SETTING: "true"}):
            return stack.enter_context(staged(rows, purpose))

    with ExitStack() as stack:
        yield save_table


def unused_name(purpose: str) -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"_{purpose}_{uuid4().hex[:12]}"


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = unused_name("fields")
    df = rows.withColumn(temp_col, fields)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def to_utf8_bytes(text: str | Column) -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Hash the id and text into a 16-byte key that distinguishes documents even when ids are null or duplicated.

    Rows with the same id and text share a key.
    """
    return unhex(
        md5(
            concat_ws(
                ":", xxhash64(to_utf8_bytes(text_column)), col(id_column).cast("string")
            )
        )
    )


def id_sort_key(id_column: str, *tie_breakers: str) -> Column:
    """Return a struct that sorts by id, with nulls last."""
    return struct(col(id_column).isNull().alias("has_no_id"), id_column, *tie_breakers)


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """Sample at most `size` distinct rows by hashing their values, so the result is independent of partitioning."""
    hash_fraction = pmod(xxhash64(*rows.columns), lit(2**52)) / 2**52
    candidates = rows.filter(hash_fraction <= 2 * size / max(rows.count(), 1))
    return candidates.distinct().orderBy(hash_fraction).limit(size)


def skew_aware_lookup_join(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join a materialized `table` that has one row per key and a `copies` column with the key's count in `rows`.

    The `HOT_KEYS` most frequent keys use a broadcast join, and their rows are distributed by `spread_by` in the
    shuffle. This prevents any key from overloading a task and, unlike salting, does not replicate the lookup table.
    """
    values = [name for name in table.columns if name not in join_keys]
    hot = (
        table.orderBy(desc("copies"), *join_keys)
        .limit(HOT_KEYS)
        .select(*join_keys, struct(*values).alias("_hot"))
    )
    fallback = table.select(
        *join_keys, F.hash(*join_keys).alias("_route"), struct(*values).alias("_other")
    )
    shuffle_key = when(col("_hot").isNull(), F.hash(*join_keys)).otherwise(
        F.hash(spread_by)
    )
    hot_joined = rows.join(broadcast(hot), list(join_keys), "left").withColumn(
        "_route", shuffle_key
    )
    joined = hot_joined.join(fallback, [*join_keys, "_route"], "left")
    return joined.select(
        *rows.columns,
        *(coalesce("_hot", "_other")[name].alias(name) for name in values),
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, key: Column, name: str
) -> DataFrame:
    """Left-join `results` on `key`, adding `finding` as column `name`. A shuffle hash join avoids sorting the texts."""
    key_column = unused_name("key")
    renamed = results.select(col("key").alias(key_column), col("finding").alias(name))
    return (
        docs.withColumn(key_column, key)
        .join(renamed.hint("shuffle_hash"), key_column, "left")
        .drop(key_column)
    )
