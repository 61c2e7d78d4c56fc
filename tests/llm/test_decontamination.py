import random
import re

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    random_text,
    with_conflicting_columns,
)
from wiretone.llm import decontamination
from wiretone.llm.blocks import RollingHash

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_tokenize(text: str | None) -> tuple:
    return tuple(
        re.findall(
            r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower().decode()
        )
    )


def reference_overlap(text: str | None, items: list[tuple]) -> tuple:
    words = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, reference_tokenize(item))
        for item_id, item in items
        if reference_tokenize(item)
    ):
        ngram_size = min(13, len(item))
        ngrams = {
            item[start : start + ngram_size]
            for start in range(len(item) - ngram_size + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        len(hit_positions),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("pass_bytes", [10**6, 80])
def test_overlap_matches_brute_force(spark, pass_bytes):
    rng = random.Random(0)
    long_item = random_text(1, 40)
    short_item = random_text(2, 13)
    items = [
        (9, long_item),
        (9, long_item),
        (10, long_item[:120]),
        (3, short_item),
        (4, "two, words"),
        (None, "one"),
        (6, None),
        (7, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *["two", "words"] * 4,
        short_item + " x" * 247,
        short_item + " x" * 248,
        f"{random_text(3, 30_000)} {long_item}",
    ]
    for i in range(150):
        excerpt = rng.choice([" ", "_", ",\n"]).join(
            long_item.split()[rng.randrange(30) :][: rng.randint(10, 20)]
        )
        texts.append(
            f"{random_text(100 + i, rng.randrange(300))} {excerpt.replace('a', 'A')}"
        )
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    flagged_df = decontamination.find_contamination(
        docs, spark.createDataFrame(items, BENCHMARK_SCHEMA), pass_bytes=pass_bytes
    )
    rows = collect_and_check_passthrough(flagged_df)
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row.n_words,
            row.hit_words,
            row.item_ids,
            row.n_hit,
            row.contaminated,
        ) == reference_overlap(row.text, items)


def test_ngram_shared_by_many_items_is_verified_once(spark):
    preamble = random_text(0, 40)
    items = [(i, f"{preamble} question{i}") for i in range(4_000)] + [
        (-1, "0 " * 100_000)
    ]
    docs = documents(spark, [(1, f"{preamble} then " * 500), (2, "0 " * 200_000)])
    flagged_df = decontamination.find_contamination(
        docs, spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    expected = [(1, 20_000, sorted(map(str, range(4_000)))), (2, 200_000, ["-1"])]
    assert (
        sorted(flagged_df.select("doc_id", "n_hit", "item_ids").collect()) == expected
    )


def test_hash_collision_is_not_a_match(spark):
    word, colliding_word = (
        "".join(letters[n.bit_count() % 2] for n in range(2048))
        for letters in ("ab", "ba")
    )
    assert (
        len(
            {
                RollingHash(np.frombuffer(text.encode(), np.uint8)).windows(2048)[0]
                for text in (word, colliding_word)
            }
        )
        == 1
    )
    docs = documents(spark, [(1, word), (2, colliding_word)])
    benchmark_df = spark.createDataFrame([(1, word)], BENCHMARK_SCHEMA)
    assert dict(
        decontamination.find_contamination(docs, benchmark_df)
        .select("doc_id", "n_hit")
        .collect()
    ) == {1: 1, 2: 0}


def test_removes_matched_spans(spark):
    docs = documents(
        spark, [(1, "Keep é. What, is THIS? Keep too"), (2, None), (3, "what is")]
    )
    flagged_df = decontamination.find_contamination(
        docs, spark.createDataFrame([(1, "what is this")], BENCHMARK_SCHEMA)
    )
    texts = dict(
        decontamination.remove_hit_spans(flagged_df).select("doc_id", "text").collect()
    )
    assert texts == {1: "Keep é. ? Keep too", 2: None, 3: "what is"}


def test_empty_benchmark_produces_no_matches(spark):
    flagged_df = decontamination.find_contamination(
        documents(spark, [(1, "a b")]), spark.createDataFrame([], BENCHMARK_SCHEMA)
    )
    assert tuple(flagged_df.select("n_words", "n_hit", "contaminated").first()) == (
        2,
        0,
        False,
    )
