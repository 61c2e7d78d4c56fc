import itertools
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    random_text,
    with_conflicting_columns,
)
from wiretone.llm.periodic_runs import find_periodic_runs, find_maximal_runs
from wiretone.llm.suffix_tree import SuffixTrees


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_periodic_runs(
    words: list, min_words: int = 6, min_exponent: int = 4
) -> list[tuple[int, int, int]]:
    """Find (start, length, period) runs by brute force, keeping only the smallest period for each span."""
    periods = {}
    symbols = np.unique(words, return_inverse=True)[1]
    for period in range(1, len(words) // min_exponent + 1):
        min_matches = max(min_words, min_exponent * period) - period
        for match in re.finditer(
            b"\x01{%d,}" % min_matches,
            (symbols[period:] == symbols[:-period]).tobytes(),
        ):
            periods.setdefault(
                (match.start(), match.end() + period - match.start()), period
            )
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse_runs(words: list[str], runs: list[tuple]) -> str:
    dropped = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return " ".join(word for index, word in enumerate(words) if index not in dropped)


@pytest.mark.parametrize("seed", range(25))
def test_suffix_ranks_and_common_extensions_match_brute_force(seed):
    rng = random.Random(seed)
    texts = [
        rng.choices(range(1, rng.choice([2, 3, 9])), k=rng.randrange(9))
        * rng.randint(1, 4)
        for _ in range(3)
    ]
    trees, offset = (
        SuffixTrees(np.array([symbol for text in texts for symbol in (*text, 0)])),
        0,
    )
    for text in texts:
        suffixes = {offset + start: text[start:] for start in range(len(text) + 1)}
        assert sorted(suffixes, key=trees.ranks.__getitem__) == sorted(
            suffixes, key=suffixes.get
        )
        pairs = list(itertools.permutations(suffixes, 2))
        actual = trees.common_extension(*np.array(pairs, int).reshape(-1, 2).T)
        assert actual.tolist() == [
            len(commonprefix([suffixes[left], suffixes[right]]))
            for left, right in pairs
        ]
        offset += len(suffixes)


def test_maximal_runs_match_brute_force_for_all_short_ternary_texts():
    texts = [
        text for size in range(8) for text in itertools.product((1, 2, 3), repeat=size)
    ]
    symbols, expected = [0], []
    for text in texts:
        expected += [
            [len(symbols) + start, length, period]
            for start, length, period in reference_periodic_runs(text, 2, 2)
        ]
        symbols += [*text, 0]
    assert find_maximal_runs(np.array(symbols), 2, 2).T.tolist() == expected


@pytest.mark.parametrize(("min_words", "min_exponent"), [(6, 4), (2, 2), (13, 3)])
def test_runs_and_collapsed_texts_match_brute_force(spark, min_words, min_exponent):
    rng = random.Random(min_words)

    def generate_nested_repeats(depth: int) -> list[str]:
        if not depth:
            return [rng.choice(["a", "A", "é", "b."])]
        return [
            word
            for _ in range(rng.randint(1, 2))
            for word in generate_nested_repeats(depth - 1) * rng.randint(1, 6)
        ]

    texts = [
        "".join(word + rng.choice(" \t\n\r\v\f") for word in generate_nested_repeats(3))
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "a a a",
        "a a a",
        "x y " * 3 + "x",
        "x y " * 4,
        "x " * 9,
    ]
    rows = [
        *enumerate(texts),
        *[(None, f"{random_text(0, 40)} {f'{random_text(1, 30)} ' * 5}end")] * 2,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "runs", lit("replaced")
    )
    actual = collect_and_check_passthrough(
        find_periodic_runs(docs_df, min_words, min_exponent)
    )
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        runs = reference_periodic_runs(
            reference_tokenize(row.text), min_words, min_exponent
        )
        assert list(map(tuple, row.runs)) == runs
        assert row.collapsed_text == reference_collapse_runs(
            reference_tokenize(row.text), runs
        )


def test_finds_complete_runs_in_very_long_texts(spark):
    passage = " ".join(f"w{index}" for index in range(40_000))
    rows = [
        (0, "start " + "la " * 200_000 + "end"),
        (1, f"{passage} " * 4 + "w0 w1 stop"),
    ]
    result_df = find_periodic_runs(documents(spark, rows)).select(
        "doc_id", "runs", "collapsed_text"
    )
    assert sorted(result_df.collect()) == [
        (0, [(1, 200_000, 1)], "start la end"),
        (1, [(0, 160_002, 40_000)], f"{passage} stop"),
    ]


def test_handles_empty_input_and_null_text(spark):
    assert find_periodic_runs(documents(spark, [])).collect() == []
    assert find_periodic_runs(documents(spark, [(1, None)])).collect() == [
        (1, None, [], "")
    ]
