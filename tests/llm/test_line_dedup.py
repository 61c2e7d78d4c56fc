import random
from collections import Counter
from os.path import commonprefix

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    random_text,
    with_conflicting_columns,
)
from wiretone.llm.frames import scratch_tables
from wiretone.llm.line_dedup import remove_repeated_lines
from wiretone.llm.suffix_array import suffix_array


def reference_line_runs(text: str | None) -> list[tuple]:
    lines = [
        (line_no, line)
        for line_no, line in enumerate((text or "").split("\n"))
        if line.strip(" \t\r\v\f")
    ]
    return [
        tuple(zip(*lines[start:end]))
        for start in range(len(lines))
        for end in range(start + 1, len(lines) + 1)
    ]


def reference_removed_lines(
    texts: list, min_lines: int, min_chars: int
) -> list[list[int]]:
    run_counts = Counter(run for text in texts for _, run in reference_line_runs(text))
    seen, result = set(), []
    for text in texts:
        removed = set()
        for line_numbers, run in reference_line_runs(text):
            num_chars = sum(len(line) for line in run if any(map(str.isalnum, line)))
            if run in seen and (
                len(run) >= min_lines or num_chars * (run_counts[run] - 1) >= min_chars
            ):
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(run)
        result.append(sorted(removed))
    return result


def test_suffix_array_and_lcp_match_naive_sort(spark, few_hot_keys):
    rng = random.Random(0)
    base_seq = rng.choices(range(3), k=29)
    sequences = [base_seq, base_seq, base_seq[:22] + [5] + base_seq[23:], [1] * 19, [7]]
    sequences += [rng.choices(range(3), k=rng.randint(1, 12)) for _ in range(40)]
    seq_by_start = {100 * i: seq for i, seq in enumerate(sequences)}
    suffixes = sorted(
        (seq[offset:], start + offset)
        for start, seq in seq_by_start.items()
        for offset in range(len(seq))
    )
    rows = [
        (position, position + len(suffix), suffix[0]) for suffix, position in suffixes
    ]
    with scratch_tables() as save:
        symbols_df = save(
            spark.createDataFrame(rows, "position long, end long, symbol long"),
            "symbols",
        )
        actual = (
            suffix_array(symbols_df, save).select("index", "position", "lcp").collect()
        )
    expected_lcp = [
        len(commonprefix([a, b]))
        for (a, _), (b, _) in zip([([], 0), *suffixes], suffixes)
    ]
    assert sorted(map(tuple, actual)) == [
        (i, position, expected_lcp[i]) for i, (_, position) in enumerate(suffixes)
    ]


@pytest.mark.parametrize(("min_lines", "min_chars"), [(2, 50), (4, 12), (4, 60)])
def test_removed_lines_match_brute_force(spark, few_hot_keys, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = [
        "a",
        "b",
        "};",
        "a ",
        "",
        " \r",
        "é" * 6,
        "seven 7",
        "x" * 50,
        *(f"{i}" for i in range(6)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 7))) for _ in range(120)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *texts[:5],
        "z\n" * 6,
        *[f"{random_text(0, 30_000)}\nend"] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, list(enumerate(texts))))
    rows = sorted(
        collect_and_check_passthrough(remove_repeated_lines(docs, min_lines, min_chars))
    )
    assert [row.removed_lines for row in rows] == reference_removed_lines(
        texts, min_lines, min_chars
    )
    for row, text in zip(rows, texts):
        remaining_lines = (
            line
            for line_no, line in enumerate((text or "").split("\n"))
            if line_no not in row.removed_lines
        )
        assert row.text == (text and "\n".join(remaining_lines))


def test_removes_frequent_short_footer_but_keeps_braces_and_incidental_duplicates(
    spark,
):
    bodies = [
        f"{random_text(i, 12)} {{\n}}\n{random_text(100 + i, 3)}" for i in range(60)
    ]
    pages = [(i, f"{body}\nContact us") for i, body in enumerate(bodies)]
    incidental_duplicates = [(100, "Is it so?\nYes."), (101, "Yes.\nSo it is.")]
    deduped_df = remove_repeated_lines(
        documents(spark, pages + incidental_duplicates)
    ).select("doc_id", "text")
    assert sorted(map(tuple, deduped_df.collect())) == [
        pages[0],
        *enumerate(bodies[1:], 1),
        *incidental_duplicates,
    ]


def test_null_ids_sort_last_and_identical_rows_count_as_duplicates(spark, few_hot_keys):
    rows = [
        *[(None, "a\nx")] * 3,
        (5, "a\nb"),
        (5, "a\nb"),
        (6, "b\nc"),
        (6, "b\nc"),
        (7, "d\ne"),
        (7, "f\nd"),
    ]
    deduped_rows = collect_and_check_passthrough(
        remove_repeated_lines(
            with_conflicting_columns(documents(spark, rows)), min_lines=1
        )
    )
    texts = sorted(row.text for row in deduped_rows)
    assert texts in (
        ["", "", "", "", "a\nb", "c", *tie_outcome, "x"]
        for tie_outcome in (["d\ne", "f"], ["e", "f\nd"])
    )
