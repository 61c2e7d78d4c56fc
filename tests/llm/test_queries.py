"""Tests for the built-in corpus queries against stored and empty tables."""

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows, run_duckdb
from tests.llm.samples import documents, random_text
from tests.llm.test_line_dedup import reference_removed_lines
from tests.llm.test_packing import (
    check_bin_fill_levels,
    reference_best_fit,
    reference_chunks,
    tokenizer_file,
)
from tests.llm.test_quality import reference_quality_metrics
from tests.llm.test_secret_scan import reference_known_secrets
from tests.llm.test_simhash import components, find_near_pairs, reference_fingerprint
from tests.llm.test_substring_dedup import reference_duplicate_masks, reference_spans
from tests.llm.test_warc import make_inventory_row
from wiretone.llm import bpe, queries


def read_sorted_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return sorted(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def collect_first_columns(df, n_columns: int) -> list[tuple]:
    return sorted(row[:n_columns] for row in df.collect())


@pytest.fixture(scope="module")
def docs(data_dir) -> list[tuple]:
    return read_sorted_rows(data_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["urls", "benchmark"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), run_duckdb(sql, data_dir))


def reference_components(docs) -> list[tuple]:
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    groups = components(
        set(fingerprints.values()), find_near_pairs(set(fingerprints.values()), 2)
    )
    min_doc_ids = {
        groups[value]: doc_id
        for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    return [
        (doc_id, f"{value:016x}", min_doc_ids[groups[value]])
        for doc_id, value in fingerprints.items()
    ]


def test_fingerprints_and_components(spark, data_dir, docs):
    assert collect_first_columns(
        queries.simhash_components(spark, data_dir), 3
    ) == reference_components(docs)


def test_removed_lines(spark, data_root):
    ids, texts = zip(
        *read_sorted_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    )
    result_df = queries.deduplicated_lines(spark, str(data_root / "sf0.001")).select(
        "doc_id", "removed_lines"
    )
    assert sorted(result_df.collect()) == list(
        zip(ids, reference_removed_lines(texts, 2, 50))
    )


def test_warc_round_trip(spark, data_dir):
    expected = [
        make_inventory_row(*page)
        for page in read_sorted_rows(data_dir, "pages", "page_id", "html")
    ]
    assert (
        collect_first_columns(queries.warc_round_trip(spark, data_dir), 5) == expected
    )


def test_sharded_texts(spark, data_dir, docs):
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for doc_id, text in docs
    ]
    assert (
        collect_first_columns(queries.shuffled_shards(spark, data_dir), 4) == expected
    )


def test_secret_digests(spark, data_dir, docs):
    def summarize(secrets: list[tuple]) -> tuple:
        kinds = [kind for kind, _, _ in secrets]
        serialized = ",".join(":".join(map(str, secret)) for secret in secrets)
        return *map(kinds.count, ("assign", "access", "hex")), sha256(serialized)

    expected = [
        (doc_id, *summarize(reference_known_secrets(text, group=0)))
        for doc_id, text in docs
    ]
    assert collect_first_columns(queries.secret_spans(spark, data_dir), 5) == expected


def test_assignment_span_starts_at_keyword_and_min_length_applies_to_value(
    spark, tmp_path
):
    # These are fake credentials for testing.
    cases = [
        ('😀 Token = "0123456789abcdef"', (1, 0, 1), "assign:2:27,hex:11:27"),
        ("my_API_KEY:AKIA0123456789WXYZ", (1, 1, 0), "assign:3:29,access:11:29"),
        ("password = too.short.1", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (doc_id, *counts, sha256(spans), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]
    assert (
        collect_first_columns(queries.secret_spans(spark, str(tmp_path)), 6) == expected
    )


def test_token_digests(spark, data_dir, docs):
    ranks = {
        token: rank
        for rank, token in enumerate(queries.default_vocabulary().tokens.to_pylist())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = [(doc_id, encoding.encode_ordinary(text), text) for doc_id, text in docs]
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert collect_first_columns(queries.bpe_round_trip(spark, data_dir), 4) == expected


def test_substring_dedup_matches_reference_and_reports_51_word_passages(
    spark, data_root, tmp_path
):
    def summarize(data: bytes) -> tuple:
        kept_bytes = bytes(
            byte for byte, masked in zip(data, removed_masks[data]) if not masked
        )
        passages = [
            data[start:end] for start, end in reference_spans(reported_masks[data])
        ]
        max_passage_words = max(
            (len(passage.split()) for passage in passages), default=0
        )
        counts = (
            len(data),
            len(data) - len(kept_bytes),
            len(reference_spans(removed_masks[data])),
        )
        return *counts, sha256(kept_bytes), sum(map(len, passages)), max_passage_words

    # Two synthetic documents that share a passage shorter than 400 bytes.
    overlapping_docs = [
        (
            -seed,
            f"{random_text(seed, 90)}.\n{random_text(0, 51)}\n{random_text(10 + seed, 90)}",
        )
        for seed in (2, 1)
    ]
    rows = [
        *overlapping_docs,
        *read_sorted_rows(data_root / "sf0.001", "documents", "doc_id", "text"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    removed_masks, reported_masks = (
        reference_duplicate_masks([text.encode() for _, text in rows], width)
        for width in (400, 250)
    )
    actual = collect_first_columns(queries.repeated_substrings(spark, str(tmp_path)), 7)
    assert actual == [(doc_id, *summarize(text.encode())) for doc_id, text in rows]
    assert any(row[2] for row in actual) and all(
        row[2] == 0 and row[6] >= 51 for row in actual[:2]
    )


def test_quality_metrics(spark, data_dir, docs):
    expected = [(doc_id, *reference_quality_metrics(text)) for doc_id, text in docs]
    assert (
        collect_first_columns(queries.quality_verdicts(spark, data_dir), 7) == expected
    )


def test_sequence_packing(spark, data_dir, docs):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    packed = queries.packed_pieces(spark, data_dir).collect()
    encoded = [
        (doc_id, [*tokenizer.encode(text, add_special_tokens=False).ids, 0])
        for doc_id, text in docs
    ]
    chunks = [
        (doc_id, *chunk)
        for doc_id, ids in encoded
        for chunk in reference_chunks(ids, 2_048)
    ]
    assert sorted(row[:5] for row in packed) == [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    ]
    placements = [(row.sequence_id, row.offset, row.length) for row in packed]
    assert check_bin_fill_levels(placements) == reference_best_fit(
        [chunk[3] for chunk in chunks], 2_048
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_components,
        queries.warc_round_trip,
        queries.url_verdicts,
        queries.shuffled_shards,
        queries.secret_spans,
        queries.bpe_round_trip,
        queries.benchmark_overlap,
        queries.deduplicated_lines,
        queries.repeated_substrings,
        queries.quality_verdicts,
        queries.packed_pieces,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
