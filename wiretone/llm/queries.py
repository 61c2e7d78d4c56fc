"""Queries that run each corpus operator on a full table in a data directory, summarising large outputs as digests."""

import os
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_count,
    sha2,
    size,
    struct,
    substring,
    transform,
    zeroifnull,
)

from wiretone.functions.binding import let
from wiretone.llm import (
    bpe,
    decontamination,
    packing,
    quality,
    secret_scan,
    sharding,
    simhash,
    url_filter,
    warc,
)
from wiretone.llm.frames import to_utf8_bytes
from wiretone.llm.line_dedup import remove_repeated_lines
from wiretone.llm.substring_dedup import remove_repeated_strings
from wiretone.plans.workspace import new_scratch_path

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SHARDS = 40
# Per-document storage overhead in a shard, excluding the text.
RECORD_OVERHEAD_BYTES = 16
# Fifty four-letter words plus spaces. Repeats at least this long are reported, but the removal threshold is higher.
PASSAGE_BYTES = 250
# Each URL rule is a (verdict, host, path) tuple.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages`, `labels`, `benchmark` or `embeddings` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50,000-token vocabulary from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return bpe.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files in the shared scratch directory, then read them back and return their inventory."""
    warc_path = new_scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), warc_path)
    return warc.page_inventory(warc.read_warc(spark, warc_path))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under `URL_RULES`. Pages that match no rule are allowed."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_array).toDF("verdict", "host", "path")
    verdicts = url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def _lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


URL_VERDICTS_SQL = f"""
    SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM (SELECT page_id, row_number() OVER () AS page,
                 {_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
                 regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
          FROM pages) urls
    LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) rules(verdict, host, path)
        ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(rule) DESC) = 1
"""


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after shuffling into shards with equal row counts."""
    return sharding.shuffle_into_shards(
        read_table(spark, data_dir, "documents"), SHARDS
    ).select(
        "doc_id",
        (length(to_utf8_bytes("text")).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of pattern-matched secrets, plus all spans including model detections.

    The span of an assignment starts at its keyword.
    """
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.train_randomness_model(
        secret_scan.generate_labelled_samples(docs)
    )

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    return secret_scan.find_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        sha2(format_spans(filter_secrets(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def token_digests(docs: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Encode and decode documents, returning `token_ids` with digests of the ids and the decoded bytes."""
    return bpe.encode(docs, vocabulary, and_decode=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    return token_digests(
        read_table(spark, data_dir, "documents"), default_vocabulary()
    ).drop("token_ids")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words in each document overlap benchmark items, with a count and digest of the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = rf"""regexp_extract_all({_lower_sql("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words"""
BENCHMARK_OVERLAP_SQL = f"""
    WITH docs AS MATERIALIZED (SELECT doc_id, row_number() OVER () AS doc, {_WORDS_SQL} FROM documents),
    items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL}, least(len(words), 13) AS size FROM benchmark),
    windows AS (
        SELECT item, size, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS gram
        FROM items WHERE size > 0),
    grams AS (
        SELECT doc, unnest(range(1, len(words) - size + 2)) AS first,
               unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS gram
        FROM docs, (SELECT DISTINCT size FROM windows)),
    hits AS (
        SELECT doc, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item) FILTER (item IS NOT NULL)) AS ids
        FROM (SELECT doc, item, unnest(range(first, first + size)) AS word FROM grams JOIN windows USING (gram))
        GROUP BY doc)
    SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
           sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM docs LEFT JOIN hits USING (doc)
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after corpus-wide line deduplication, with the removed line numbers."""
    deduped = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id",
        "text",
        size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 400-byte substrings, with a digest of the remainder.

    A fifty-word paragraph is usually below that threshold, so `n_passage_bytes` counts the bytes covered by duplicate
    substrings of length `PASSAGE_BYTES`, and `longest_passage_words` is the maximum word count of any such span.
    """

    def count_words(data: Column) -> Column:
        passages = transform(
            "reported_spans",
            lambda span: substring(data, span.start + 1, span.end - span.start),
        )
        return transform(
            passages.cast("array<string>"),
            lambda passage: regexp_count(passage, lit(r"\S+")),
        )

    passage_bytes = aggregate(
        "reported_spans", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_strings(
        read_table(spark, data_dir, "documents"), report_bytes=PASSAGE_BYTES
    ).select(
        "doc_id",
        length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        (length(to_utf8_bytes("text")) - length("kept_bytes"))
        .cast("long")
        .alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        passage_bytes.cast("long").alias("n_passage_bytes"),
        zeroifnull(array_max(let(to_utf8_bytes("text"), count_words)))
        .cast("long")
        .alias("longest_passage_words"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and `kept` flag, using a line classifier trained on the `labels` table."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(
        docs, quality.train_line_model(docs, read_table(spark, data_dir, "labels"))
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(
        "doc_id", *metric_columns, "base_failed", "kept", "content_share"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's sequence and offset after packing, with a checksum of its token ids."""
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    chunks = packing.tokenize_into_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        tokenizer_file,
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", crc32("tokens")).drop("tokens")
    )
