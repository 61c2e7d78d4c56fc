import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    random_text,
    with_conflicting_columns,
)
from wiretone.llm import bwt
from wiretone.llm.substring_dedup import remove_repeated_strings


def reference_duplicate_masks(texts: list[bytes], width: int) -> dict[bytes, bytearray]:
    """Return a mask for each text, with "x" at every byte covered by a duplicate window."""
    window_counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    masks = {text: bytearray(len(text)) for text in texts}
    for text in masks:
        for start in (
            start
            for start in range(len(text))
            if window_counts[text[start : start + width]] > 1
        ):
            masks[text][start : start + width] = b"x" * width
    return masks


def reference_spans(mask: bytearray) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(b"x+", mask)]


def assert_equals_brute_force(
    spark, rows: list[tuple], width: int, report_bytes: int, **options
) -> None:
    texts = [(text or "").encode() for _, text in rows]
    removed_masks = reference_duplicate_masks(texts, width)
    reported_masks = reference_duplicate_masks(texts, report_bytes)
    actual = remove_repeated_strings(
        with_conflicting_columns(documents(spark, rows)),
        width,
        report_bytes=report_bytes,
        **options,
    )
    actual = collect_and_check_passthrough(actual)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        text = (row.text or "").encode()
        assert list(map(tuple, row.removed_spans)) == reference_spans(
            removed_masks[text]
        )
        assert list(map(tuple, row.reported_spans)) == reference_spans(
            reported_masks[text]
        )
        assert row.kept_bytes == bytes(
            byte for byte, masked in zip(text, removed_masks[text]) if not masked
        )


@pytest.mark.parametrize("seed", range(30))
def test_suffix_and_lcp_arrays_match_brute_force(seed):
    rng = random.Random(seed)
    symbols = [
        *rng.choices(range(1, rng.choice([2, 3, 257])), k=seed) * rng.randint(1, 4),
        0,
    ]
    suffix_array = bwt.build_suffix_array(np.array(symbols, np.uint16))
    max_lcp = rng.randint(1, 20)
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in suffix_array] == suffixes
    expected_lcp = [
        min(len(commonprefix([a, b])), max_lcp)
        for a, b in zip([[], *suffixes], suffixes)
    ]
    assert (
        bwt.build_lcp_array(
            np.array(symbols, np.uint16)[suffix_array - 1], max_lcp
        ).tolist()
        == expected_lcp
    )


def test_duplicates_at_length_threshold_boundaries(spark):
    passage = random_text(0, 200).encode("ascii", "ignore").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{passage[:400]}>",
        f"({passage[:400]})",
        f"[{passage[450:849]}]",
        f"{{{passage[450:849]}}}",
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "é" * 20_000,
        f"{random_text(1, 60_000)} {random_text(2, 90)} | {random_text(2, 90)}",
        "c" * 300,
    ]
    rows = [
        *enumerate(texts),
        (1, "c" * 300),
        *[(None, random_text(3, 100))] * 3,
        (2, random_text(4, 100)),
    ]
    rows += [
        (3, f"{sep}{passage[::-1][:250]}{sep}{passage[::-1][300:549]}{sep}")
        for sep in "+-"
    ]
    assert_equals_brute_force(spark, rows, 400, report_bytes=250)


def test_near_duplicates_with_overlapping_segments_in_a_block(spark):
    rng, rows = random.Random(0), []
    for seed, n_copies in enumerate([2, 2, 3, 5, 40]):
        words = random_text(seed, 3_000).split(" ")
        rows += [
            (seed, " ".join(word if rng.random() > 0.01 else "?" for word in words))
            for _ in range(n_copies)
        ]
    assert_equals_brute_force(spark, rows, 400, report_bytes=250, block_bytes=50_000)


def test_removes_entire_multi_megabyte_duplicate(spark):
    long_text = random.Random(0).randbytes(1_500_000).hex()
    result_df = remove_repeated_strings(
        documents(spark, [(1, f"{long_text}!"), (2, f"<<{long_text}")])
    )
    assert sorted(
        result_df.select("doc_id", "removed_spans", "kept_bytes").collect()
    ) == [
        (1, [(0, len(long_text))], b"!"),
        (2, [(2, len(long_text) + 2)], b"<<"),
    ]


def test_skewed_anchors_are_reprocessed_without_missing_duplicates(spark, few_hot_keys):
    rng = random.Random(0)
    shared_line = "a line shared by every text"

    def generate_noise() -> str:
        return "".join(rng.choices("abéè", k=rng.randrange(30)))

    rows = [
        (doc_id, generate_noise() + shared_line + generate_noise())
        for doc_id in range(300)
    ]
    assert_equals_brute_force(spark, rows, 33, report_bytes=21, block_bytes=200)
