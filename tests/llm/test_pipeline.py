import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from tests.llm.samples import (
    collect_and_check_passthrough,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import reference_overlap
from tests.llm.test_line_dedup import reference_removed_lines
from tests.llm.test_queries import reference_components, sha256, read_sorted_rows
from wiretone.llm.queries import quality_verdicts, read_table
from wiretone.plans.workspace import materialize


def test_each_stage_removes_expected_documents_and_keeps_clean_ones(spark, data_root):
    input_dir = str(data_root / "sf0.001")
    first_id = 10**6
    benchmark_text = max(
        pq.read_table(f"{input_dir}/benchmark.parquet")["text"].to_pylist(), key=len
    ).replace("\n", " ")
    clean_text, passage, unique_text, long_text = (
        f"{random_text(seed, n_words)}."
        for seed, n_words in enumerate([300, 60, 80, 40_000])
    )
    # All of these documents are synthetic test data.
    injected_docs = {
        "clean": clean_text,
        "long": long_text,
        "first with the passage": f"{random_text(4, 70)}.\n{passage}",
        "second with the passage": f"{passage}\n{unique_text}",
        "null": None,
        "empty": "",
        "menu": random_text(5, 90).replace(" ", " | "),
        "copy": clean_text,
        "near copy": clean_text.replace(" ", "  ", 1),
        "leak": f"{random_text(6, 60)}. {benchmark_text}",
    }
    rows = [
        *enumerate(injected_docs.values(), first_id),
        (first_id, clean_text),
        (None, f"{random_text(7, 90)}."),
    ]
    injected_df = documents(spark, rows).withColumn("n_chars", length("text"))
    docs_df = read_table(spark, input_dir, "documents").unionByName(
        injected_df, allowMissingColumns=True
    )
    docs_df = with_conflicting_columns(docs_df).withColumns(
        dict.fromkeys(["kept", "n_words", "removed_lines"], lit("mine"))
    )
    expected_dtypes = docs_df.dtypes
    remaining_names = set(injected_docs)
    removed_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, input_dir), name)
        retained_rows = collect_and_check_passthrough(
            docs_df.filter(col("source").isNull())
        )
        retained_names = {
            list(injected_docs)[row.doc_id - first_id]
            for row in retained_rows
            if row.doc_id
        }
        assert docs_df.dtypes == expected_dtypes
        removed_by_stage.append(remaining_names - retained_names)
        remaining_names = retained_names
    assert removed_by_stage == [
        {"null", "empty", "menu"},
        {"copy"},
        {"near copy"},
        {"leak"},
    ]
    texts = sorted(
        [
            clean_text,
            long_text,
            injected_docs["first with the passage"],
            unique_text,
            rows[-1][1],
        ]
    )
    assert sorted((row.text, row.n_chars) for row in retained_rows) == [
        (text, len(text)) for text in texts
    ]
    encoded = corpus_pipeline.encode_tokens(
        spark, docs_df.filter(col("source").isNull()), input_dir
    ).collect()
    assert {row.decoded_sha256 for row in encoded} == {
        hashlib.sha256(text.encode()).hexdigest() for text in texts
    }


def test_pipeline_matches_reference_stages_after_quality_filter(spark, data_root):
    input_dir = str(data_root / "sf0.001")
    passing_ids = {
        row.doc_id
        for row in quality_verdicts(spark, input_dir).filter("kept").collect()
    }
    docs = [
        row
        for row in read_sorted_rows(input_dir, "documents", "doc_id", "text")
        if row[0] in passing_ids
    ]
    deduped = {}
    for (doc_id, text), removed in zip(
        docs, reference_removed_lines([text for _, text in docs], 2, 50)
    ):
        remaining_text = "\n".join(
            line for index, line in enumerate(text.split("\n")) if index not in removed
        )
        if not removed or (
            len(remaining_text.encode().split()) >= 20
            and 5 * len(remaining_text.encode()) > len(text.encode())
        ):
            deduped[doc_id] = remaining_text
    items = read_sorted_rows(input_dir, "benchmark", "item_id", "text")
    canonical_ids = {row[2] for row in reference_components(deduped.items())}
    expected = {
        doc_id: sha256(deduped[doc_id])
        for doc_id in canonical_ids
        if not reference_overlap(deduped[doc_id], items)[-1]
    }
    assert (
        dict(
            corpus_pipeline.run(spark, input_dir)
            .select("doc_id", "decoded_sha256")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("line_dedup", [1, 2, 3, 4]),
        ("simhash_near_dedup", [1, 3, 4]),
        ("benchmark_decontamination", [1, 2, 3, 3, 4, 5]),
        ("bpe_encoding", [1, 2, 3, 3, 4, 5]),
    ],
)
def test_downstream_stage_handles_edge_cases_with_minimal_schema(
    spark, data_dir, name, kept
):
    long_text = f"{random_text(0, 30_000)}\n{random_text(1, 30)}"
    rows = [
        (1, None),
        (2, ""),
        (3, random_text(2, 30)),
        (3, random_text(2, 30)),
        (4, long_text),
        (5, f"{long_text}!"),
    ]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, with_conflicting_columns(documents(spark, rows)), data_dir
    )
    assert sorted(row.doc_id for row in result_df.collect()) == kept


def test_empty_corpus_returns_no_rows(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
