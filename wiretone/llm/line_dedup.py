"""Line-level deduplication: remove repeated runs of lines using a corpus-wide suffix array."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lead,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from wiretone.functions.binding import let
from wiretone.llm.frames import (
    SaveTable,
    join_document_results,
    document_key,
    id_sort_key,
    skew_aware_lookup_join,
    scratch_tables,
    unused_name,
)
from wiretone.llm.suffix_array import lcp_intervals, suffix_array
from wiretone.plans.workspace import materialize


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 2,
    min_chars: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    removed_column: str = "removed_lines",
) -> DataFrame:
    """Remove runs of lines that also start earlier in the corpus, and record their line numbers in `removed_column`.

    A run qualifies if it has at least `min_lines` lines, or if its duplicates total at least `min_chars` characters. A
    single line of any length, such as a header or footer, therefore qualifies if it is frequent enough: shorter lines
    are more likely to repeat by chance, so they need more duplicates. Lines with no letter or digit, such as a closing
    brace, count as zero characters.

    Occurrences are ordered by document id and then line number, so the first occurrence of a line is never removed.
    Lines are split on `\\n`, numbered from 0 and compared by 128-bit digest. Blank lines do not interrupt a run and are
    removed only when inside one. Runs never cross document boundaries.

    Every row is returned, with empty text if all its lines are removed. Null and empty texts are unchanged. Null ids
    sort last, and ties on id are broken by a hash of the text. Among rows with the same id and text, an arbitrary one
    is treated as the first and the rest as duplicates. Empty input gives empty output. A repeated run of n lines takes
    log2(n) passes over its lines.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    key = document_key(id_column, text_column)
    texts = docs.select(
        col(id_column).alias("id"), key.alias("key"), col(text_column).alias("text")
    )
    with scratch_tables() as save:
        lines = save(
            _with_runs(_find_duplicate_lines(texts, save), min_lines), "recurring-lines"
        )
        suffixes = save(
            lines.join(suffix_array(lines, save), "position"), "line-suffixes"
        )
        duplicate_runs = _find_duplicate_runs(suffixes, min_lines, min_chars, save)
        lines_to_remove = duplicate_runs.withColumn(
            "cut", explode(sequence("number", "run_end"))
        )
        fields = {"first": when(~col("only_in_copies"), col("cut")), "copy": col("cut")}
        removal_lists = struct(
            *(
                sort_array(collect_set(expr)).alias(name)
                for name, expr in fields.items()
            )
        )
        removals = materialize(
            lines_to_remove.groupBy("key").agg(removal_lists.alias("finding")), "cuts"
        )
    lines_col = unused_name("lines")
    joined = _select_row_removals(
        join_document_results(docs, removals, key, lines_col), removals, key, lines_col
    )
    text = when(col(lines_col).isNull(), col(text_column)).otherwise(
        _remove_lines(text_column, col(lines_col))
    )
    return joined.withColumns(
        {text_column: text, removed_column: coalesce(lines_col, array())}
    ).drop(lines_col)


def _select_row_removals(
    joined: DataFrame, removals: DataFrame, key: Column, lines_col: str
) -> DataFrame:
    """Resolve `lines_col` to each row's `first` or `copy` removal list. Only duplicate rows, if any, need row ids."""
    first_removals = col(lines_col)["first"]
    copy_removals = col(lines_col)["copy"]
    if removals.filter("finding.first <> finding.copy").isEmpty():
        return joined.withColumn(lines_col, first_removals)
    row_columns = (
        struct("*").alias("whole"),
        key.alias("key"),
        monotonically_increasing_id().alias("row"),
    )
    duplicate_rows = materialize(
        joined.filter(first_removals != copy_removals).select(*row_columns),
        "repeated-rows",
    )
    groups = duplicate_rows.groupBy("key").agg(
        F.min("row").alias("first_row"), count("*").alias("copies")
    )
    with_first_row = skew_aware_lookup_join(
        duplicate_rows, materialize(groups, "first-rows"), ["key"], spread_by="row"
    )
    removal_lists = col("whole")[lines_col]
    row_removals = when(
        col("row") == col("first_row"), removal_lists["first"]
    ).otherwise(removal_lists["copy"])
    resolved = with_first_row.select(
        col("whole").withField(lines_col, row_removals).alias("whole")
    ).select("whole.*")
    return (
        joined.filter(first_removals.eqNullSafe(copy_removals))
        .withColumn(lines_col, first_removals)
        .union(resolved)
    )


def _find_duplicate_lines(texts: DataFrame, save: SaveTable) -> DataFrame:
    """Return lines that occur more than once, as sequences for `suffix_array`. A unique line ends a sequence."""
    lines = texts.withColumn("row", monotonically_increasing_id()).select(
        "id", "key", "row", posexplode(split("text", "\n")).alias("number", "line")
    )
    char_count = when(col("line").rlike(r"[\p{L}\p{N}]"), length("line")).otherwise(0)
    lines = lines.filter(col("line").rlike(r"\S")).withColumns(
        {
            "position": monotonically_increasing_id(),
            "digest": unhex(md5("line")),
            "chars": char_count,
        }
    )
    lines = save(lines.drop("line"), "lines")
    counts = lines.groupBy("digest").agg(
        F.min("position").alias("symbol"), count("*").alias("copies")
    )
    duplicates = skew_aware_lookup_join(
        lines,
        save(counts.filter("copies > 1"), "line-ids"),
        ["digest"],
        spread_by="position",
    )
    island_id = col("position") - row_number().over(
        Window.partitionBy("row").orderBy("position")
    )
    duplicates = duplicates.filter("symbol IS NOT NULL").withColumn(
        "stretch", island_id
    )
    end = F.max("position").over(Window.partitionBy("row", "stretch")) + 1
    return duplicates.withColumn("end", end).drop("digest", "copies", "stretch")


def _with_runs(lines: DataFrame, min_lines: int) -> DataFrame:
    """Add `runs`: total `chars` and last line `run_end` (or null) for runs of 1 to `min_lines` lines from each line."""
    sequence_window = Window.partitionBy("row", "end").orderBy("position")
    runs = [
        struct(
            F.sum("chars").over(sequence_window.rowsBetween(0, offset)).alias("chars"),
            lead("number", offset).over(sequence_window).alias("run_end"),
        )
        for offset in range(min_lines)
    ]
    return lines.withColumn("runs", array(*runs)).drop("chars")


def _find_duplicate_runs(
    suffixes: DataFrame, min_lines: int, min_chars: int, save: SaveTable
) -> DataFrame:
    """Return the `key`, start line `number` and `run_end` of qualifying runs, except the first in each LCP interval.

    A longer repeat is the union of its `min_lines`-line windows, so deeper intervals would be redundant.
    """
    intervals = lcp_intervals(suffixes, range(1, min_lines + 1))
    runs = intervals.select("*", posexplode("intervals").alias("depth", "interval"))
    runs = runs.withColumns(
        {
            "run": get("runs", "depth"),
            "place": id_sort_key("id", "key", "number", "row"),
        }
    )
    group_keys = ["depth", "interval"]
    runs = save(
        runs.filter("run.run_end IS NOT NULL").select(*group_keys, "place", "run.*"),
        "line-runs",
    )
    run_counts = runs.groupBy(group_keys).agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    runs = skew_aware_lookup_join(
        runs,
        save(run_counts.filter("copies > 1"), "repeats"),
        group_keys,
        spread_by="place",
    )
    qualifies = (col("depth") + 1 == min_lines) | (
        col("chars") * (col("copies") - 1) >= min_chars
    )
    only_in_copies = F.expr(
        "place.key = first.key AND place.number = first.number"
    ).alias("only_in_copies")
    return (
        runs.filter(qualifies)
        .filter("place > first")
        .select("place.key", "place.number", "run_end", only_in_copies)
    )


def _remove_lines(text_column: str, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: get(lines, i)), "\n")

    return let(split(text_column, "\n"), join_remaining_lines)
