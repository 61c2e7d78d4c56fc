import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    random_text,
    with_conflicting_columns,
)
from wiretone.llm import crf, quality
from wiretone.llm.queries import read_table

WORD_PATTERN = r"[^\x20\x09-\x0d]+"


@pytest.fixture(scope="module")
def model(spark, large_data_dir):
    docs_df, labels_df = (
        read_table(spark, large_data_dir, name) for name in ("documents", "labels")
    )
    return quality.train_line_model(docs_df, labels_df.filter("doc_id % 2 = 0"))


def reference_quality_metrics(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force(spark, model, as_if_huge):
    rng = random.Random(0)
    parts = ["a b c d ", "a b c d\n", "é ", "\n", " \r\n", "#<x> ", "a\u00a0b "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        *[None] * 100,
        *[random_text(0, 30)] * 6,
        random_text(1, 30_000) * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    rows = collect_and_check_passthrough(quality.score_quality(docs_df, model))
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        metrics = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert metrics == reference_quality_metrics(row.text or "")
        assert row.kept == (not row.base_failed and row.content_share >= 0.5)


def test_held_out_predictions_match_labels(spark, large_data_dir, model):
    docs_df, labels_df = (
        read_table(spark, large_data_dir, name) for name in ("documents", "labels")
    )
    scored_df = quality.score_quality(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), model
    ).filter("NOT base_failed")
    counts = Counter(map(tuple, scored_df.select("quality", "kept").collect()))
    assert (
        counts[1, False] <= 0.002 * counts[1, True]
        and counts[0, True] <= 0.03 * counts[0, False]
    )


def test_labels_menu_between_paragraphs_as_boilerplate(spark, model):
    menu = "Home | About | Products | Contact | Login"
    text = "\n".join(
        [
            f"{random_text(1, 40)}.",
            f"{random_text(2, 40)}.",
            menu,
            "",
            f"{menu} | Help",
            f"{random_text(3, 40)}.",
        ]
    )
    scored_row = quality.score_quality(documents(spark, [(1, text)]), model).first()
    assert (
        scored_row.content_lines == [True, True, False, False, True] and scored_row.kept
    )


def test_keeps_prose_in_unseen_styles(spark, model):
    texts = [
        "\n".join(random_text(line, 8) for line in range(20)),
        random_text(0, 99).title(),
        " ".join(map(hex, range(99))),
    ]
    assert (
        quality.score_quality(documents(spark, list(enumerate(texts))), model)
        .filter("NOT kept")
        .isEmpty()
    )


def test_learns_trailing_boilerplate_from_long_documents(spark):
    def make_page(seed: int, has_menu: bool) -> str:
        lines = [f"{random_text(100 * seed + line, 12)}." for line in range(48)]
        return "\n".join(
            lines[:32]
            + [line.replace(" ", " | ") if has_menu else line for line in lines[32:]]
        )

    docs_df = documents(
        spark,
        [(doc_id, make_page(doc_id, has_menu=doc_id % 2 == 0)) for doc_id in range(40)],
    )
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(40)], "doc_id long, quality int"
    )
    fitted_model = quality.train_line_model(docs_df, labels_df)
    scored_row = quality.score_quality(
        documents(spark, [(99, make_page(99, has_menu=True))]), fitted_model
    ).first()
    assert scored_row.content_lines == [True] * 32 + [False] * 16
    assert np.array_equal(
        quality.train_line_model(docs_df.repartition(5), labels_df).weights,
        fitted_model.weights,
    )


def test_model_trained_on_single_class_does_not_reject_documents(spark):
    docs_df = documents(spark, [(1, random_text(1, 30)), (2, None), (None, "x")])
    labels_df = spark.createDataFrame(
        [(1, 0), (1, 0), (2, 1), (None, 1), (1, None)], "doc_id long, quality int"
    )
    assert (
        quality.score_quality(
            docs_df,
            quality.train_line_model(with_conflicting_columns(docs_df), labels_df),
        )
        .filter("kept")
        .count()
        == 1
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_optimal_label_sequence(seed):
    rng = np.random.default_rng(seed)
    model = crf.LinearChainCRF(np.ones(1), rng.normal(size=(2, 2)))
    scores = rng.normal(size=13)

    def find_best_labels(emissions: np.ndarray) -> tuple:
        def score(labels: tuple) -> float:
            return emissions @ labels + sum(
                model.transitions[pair] for pair in pairwise(labels)
            )

        return max(product((0, 1), repeat=len(emissions)), key=score)

    actual = model.viterbi(scores[:, None], np.isin(np.arange(13), [0, 7, 8]))
    assert actual.tolist() == [
        *find_best_labels(scores[:7]),
        *find_best_labels(scores[7:8]),
        *find_best_labels(scores[8:]),
    ]


def test_fit_crf_recovers_known_chain_parameters():
    rng = np.random.default_rng(0)
    labels = (
        np.cumsum(rng.random((600, 16)) < 0.1, axis=1) + np.arange(600)[:, None]
    ) % 2
    fitted_model = crf.fit_crf(
        (labels - 0.5 + rng.normal(size=labels.shape))[:, :, None], labels
    )
    (trans_00, trans_01), (trans_10, trans_11) = fitted_model.transitions
    assert fitted_model.weights[0] == pytest.approx(1, abs=0.1)
    assert (trans_00 + trans_11 - trans_01 - trans_10) / 2 == pytest.approx(
        np.log(9), abs=0.15
    )
