"""Corpus pipeline: quality filtering, line deduplication, near-duplicate removal, decontamination and tokenization.

Each stage takes the session, the previous stage's output and the data directory, and all but the last preserve the
input columns. Every stage handles nulls, duplicate rows and empty input, processes texts of any length without
truncation, requires only `doc_id` and `text`, and is safe against name collisions with other columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, size, struct, when

from wiretone.llm import decontamination, line_dedup, quality, simhash
from wiretone.llm.frames import unused_name
from wiretone.llm.queries import default_vocabulary, read_table, token_digests
from wiretone.plans.workspace import materialize

# Thresholds for documents with removed lines: word count (same as the quality rules) and fraction of original bytes.
MIN_REMAINING_WORDS = 20
MIN_REMAINING_RATIO = 0.2


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or mostly boilerplate, including null and empty texts."""
    model = quality.train_line_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        quality.score_quality(_with_row_struct(docs), model)
        .filter("kept")
        .select("row.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and update `n_chars` if present. Null and empty texts are kept.

    Drop a document if too little text remains after removing lines. The remainder is usually just the edited lines
    of a near duplicate, which no longer resemble the original and would escape near-duplicate detection.
    """
    removed_col = unused_name("removed")
    original_bytes_col = unused_name("size")
    deduped_df = line_dedup.remove_repeated_lines(
        docs.withColumn(original_bytes_col, octet_length("text")),
        removed_column=removed_col,
    )
    is_unchanged = size(removed_col) == 0
    has_min_words = col("text").rlike(rf"\A(?:\s*+\S++){{{MIN_REMAINING_WORDS}}}")
    filtered_df = deduped_df.filter(
        is_unchanged
        | (
            has_min_words
            & (octet_length("text") > MIN_REMAINING_RATIO * col(original_bytes_col))
        )
    )
    if "n_chars" in docs.columns:
        filtered_df = filtered_df.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
    return filtered_df.drop(removed_col, original_bytes_col)


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark items. Other documents are unchanged."""
    flagged_df = decontamination.find_contamination(
        _with_row_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids` to each row, with digests of the IDs and the decoded text. Null text yields no tokens."""
    return token_digests(docs, default_vocabulary())


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select `text` and nest all columns in a `row` struct so operators cannot overwrite the caller's columns."""
    return docs.select("text", struct("*").alias("row"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
