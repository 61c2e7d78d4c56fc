"""Parallel reader for files containing one large JSON object of objects, without loading a whole file in any task.

Each file is read as text and split at every closing brace. A fragment alone does not show whether its brace closes a
top-level member, closes a nested object or is part of a string. Running sums over the file resolve this: the quote
count identifies string literals, and the count of braces outside them gives the nesting depth.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    repeat,
    replace,
    sort_array,
    struct,
    when,
)

from wiretone.plans.ordered import running_sums
from wiretone.plans.workspace import materialize

# Prepended to every chunk after the first, so that the chunk's leading comma is also parsed and validated.
_PLACEHOLDER = '{"": null'


def read_object_chunks(
    spark: SparkSession, path: str, file_filter: Column
) -> DataFrame:
    """Split each `file` matching `file_filter` into small JSON objects (`value`), numbered in file order (`part`).

    Every chunk after part 0 starts with a placeholder member. A malformed file produces a malformed chunk.
    """
    fragments_df = (
        spark.read.text(str(path), lineSep="}")
        .filter(file_filter)
        .select(
            "value",
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_size").alias("file_size"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("line"),
            regexp_replace("value", r'(?s)\\.|[^"{\\]+', "").alias("marks"),
        )
    )
    quote_count = length(replace("marks", lit("{")))
    counted_df = _add_running_sums(
        fragments_df, quotes_so_far=quote_count, end=octet_length("value") + 1
    )

    has_brace = col("end") <= col("file_size")
    closes_object = has_brace & (col("quotes_so_far") % 2 == 0)
    requoted_tokens = concat(
        repeat(lit('"'), ((col("quotes_so_far") - quote_count) % 2).cast("int")),
        "marks",
    )
    open_brace_count = length(regexp_replace(requoted_tokens, r'"[^"]*"?', ""))
    ends_chunk = (closes_object & (col("depth") <= 1)).cast("int")
    numbered_df = _add_running_sums(
        _add_running_sums(
            counted_df, depth=open_brace_count - closes_object.cast("int")
        ),
        parts_ended=ends_chunk,
    )

    fragment = struct(
        "end", concat("value", when(has_brace, "}").otherwise("")).alias("text")
    )
    chunks_df = numbered_df.groupBy(
        "file", "file_size", (col("parts_ended") - ends_chunk).alias("part")
    ).agg(
        array_join(sort_array(collect_list(fragment))["text"], "").alias("text"),
        max_by("depth", "end").alias("depth"),
        F.max("end").alias("end"),
    )
    needs_closing_brace = (col("depth") == 1) & (col("end") < col("file_size"))
    chunk_json = concat(
        when(col("part") > 0, _PLACEHOLDER).otherwise(""),
        "text",
        when(needs_closing_brace, "}").otherwise(""),
    )
    return chunks_df.filter((col("depth") > 0) | col("text").rlike(r"\S")).select(
        "file", "part", chunk_json.alias("value")
    )


def _add_running_sums(fragments_df: DataFrame, **increments: Column) -> DataFrame:
    return running_sums(
        materialize(fragments_df, "json-fragments"),
        ["file"],
        [col("split"), col("line")],
        increments,
    )
