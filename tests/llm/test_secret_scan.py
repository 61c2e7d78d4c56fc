"""Tests for secret scanning. All keys, tokens and passwords in this module are fake."""

import base64
import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    random_text,
    with_conflicting_columns,
)
from wiretone.llm import secret_scan

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = documents(
        spark,
        [(doc_id, random_text(doc_id, 200)) for doc_id in range(30)] + [(None, None)],
    )
    return secret_scan.train_randomness_model(
        secret_scan.generate_labelled_samples(corpus_df, per_label=4000)
    )


def reference_known_secrets(text: str, group: int = 2) -> list[tuple]:
    secrets = [
        ("assign", *match.span(group))
        for match in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 12
    ]
    secrets += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    secrets += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def test_known_secret_patterns_match_brute_force(spark, model):
    rng = random.Random(0)
    parts = [
        "Token",
        "API_key",
        "to\u212aen",
        "=",
        " : ",
        '"',
        "AKIA",
        "0123456",
        "abcdef01",
        "XYZ1234",
        *"😀 \n",
    ]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token=0123456789",
        random_text(1, 50_000) + " passwd: '0123456789abcdef'",
    ] * 2
    docs_df = with_conflicting_columns(documents(spark, [(1, text) for text in texts]))
    rows = collect_and_check_passthrough(secret_scan.find_secrets(docs_df, model))
    assert Counter(row.text for row in rows) == Counter(texts)
    assert {secret.kind for row in rows for secret in row.secrets} == {
        "assign",
        "access",
        "hex",
        "random",
    }
    for row in rows:
        assert [
            tuple(secret) for secret in row.secrets if secret.kind != "random"
        ] == reference_known_secrets(row.text or "")


def test_detects_held_out_keys_and_ignores_identifiers(spark, model):
    rng = random.Random(99)
    encoders = (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    )
    keys = [rng.choice(encoders)(rng.randbytes(30)).decode() for _ in range(300)]
    identifiers = [
        random_text(1000 + index, 8).replace(" ", "_") for index in range(300)
    ]
    identifiers += ["calculateMonthlyInterestRate", "MAXIMUM_RETRY_ATTEMPTS_2024"]
    identifiers += ["internationalization", "src/main/scala/Parser"]
    rows = secret_scan.find_secrets(
        documents(spark, [(0, f"é {text} x") for text in keys + identifiers]), model
    ).collect()
    spans = {row.text[2:-2]: [tuple(secret) for secret in row.secrets] for row in rows}
    assert sum(("random", 2, 2 + len(key)) in spans[key] for key in keys) >= 295
    assert not any(spans[identifier] for identifier in identifiers)


def test_detects_short_held_out_keys_by_score_and_ignores_short_identifiers(
    spark, model
):
    rng = random.Random(98)
    lengths = [*range(12, 20)] * 40
    keys = [base64.b64encode(rng.randbytes(15)).decode()[:length] for length in lengths]
    words = (
        re.findall("[a-z]+", random_text(2000 + index, 12))
        for index in range(len(lengths))
    )
    identifiers = ["_".join(parts)[:length] for parts, length in zip(words, lengths)]
    identifiers += [
        "interestRate",
        "MAX_ATTEMPTS",
        "parseHttpHeader",
        "responsibility",
        "src/main/scala",
        "invoice_2024",
    ]
    rows = secret_scan.find_secrets(
        documents(spark, [(0, f"é {text} x") for text in keys + identifiers]), model
    ).collect()
    spans = {row.text[2:-2]: [tuple(secret) for secret in row.secrets] for row in rows}
    detected_keys = [key for key in keys if ("random", 2, 2 + len(key)) in spans[key]]
    assert detected_keys == [key for key in keys if model.score(key) > 8]
    assert len(detected_keys) >= 0.9 * len(keys) and set(
        map(len, detected_keys)
    ) == set(lengths)
    assert not any(spans[identifier] for identifier in identifiers)


def test_known_secret_is_not_also_reported_as_random(spark, model):
    row = secret_scan.find_secrets(
        documents(spark, [(1, "secret: q7ZpX2vKw9LmB4tRj8YcN3fH")]), model
    ).first()
    assert [tuple(secret) for secret in row.secrets] == [("assign", 8, 32)]


def test_model_without_valid_samples_scores_zero(spark):
    samples_df = spark.createDataFrame(
        [(None, True), ("abc", None)], "sample string, is_random boolean"
    )
    assert secret_scan.train_randomness_model(samples_df).score("q7ZpX2vKw9") == 0


def test_markov_scores_and_spans_match_reference_bigram_model(spark):
    rng = random.Random(0)
    alphabet_size = len(secret_scan.ALPHABET)
    keys = [
        "".join(rng.choices(secret_scan.KEY_ALPHABETS[0], k=rng.randint(10, 30)))
        for _ in range(400)
    ]
    identifiers = [
        "_".join(rng.choices(secret_scan.CODE_WORDS, k=3)) for _ in range(400)
    ]
    samples = [(key, True) for key in keys[100:]] + [
        (identifier, False) for identifier in identifiers[100:]
    ]
    bigram_counts = Counter(
        (is_random, *bigram)
        for sample, is_random in samples
        for bigram in pairwise(f" {sample}")
    )
    context_counts = Counter(bigram[:2] for bigram in bigram_counts.elements())

    def log_likelihood(token: str, is_random: bool) -> float:
        probs = (
            (bigram_counts[is_random, a, b] + 1 / alphabet_size)
            / (context_counts[is_random, a] + 1)
            for a, b in pairwise(f" {token}")
        )
        return sum(math.log(0.95 * prob + 0.05 / alphabet_size) for prob in probs)

    scores = {
        token: log_likelihood(token, True) - log_likelihood(token, False)
        for token in keys[:100] + identifiers[:100]
    }
    model = secret_scan.train_randomness_model(
        spark.createDataFrame(samples, "sample string, is_random boolean")
    )
    assert {token: model.score(token) for token in scores} == pytest.approx(scores)
    text = " ".join(rng.sample(list(scores), len(scores)))
    spans = [
        ("random", *match.span())
        for match in re.finditer(r"\S{12,}", text)
        if scores[match[0]] > 8
    ]
    assert (
        len(spans) > 50
        and secret_scan.find_secrets(documents(spark, [(1, text)]), model)
        .first()
        .secrets
        == spans
    )
