import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    random_text,
    with_conflicting_columns,
)
from wiretone.llm import packing
from wiretone.llm.best_fit import plan_best_fit


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_chunks(token_ids: list[int], capacity: int) -> list[tuple]:
    ends = range(len(token_ids), 0, -capacity)[::-1]
    spans = [(max(end - capacity, 0), end) for end in ends]
    return [
        (n, start, end - start, np.array(token_ids[start:end], "<u4").tobytes())
        for n, (start, end) in enumerate(spans)
    ]


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted bin fill levels from sequential best-fit decreasing packing."""
    fill_levels = []
    for length in sorted(lengths, reverse=True):
        if best_fill := max(
            (fill for fill in fill_levels if fill + length <= capacity), default=0
        ):
            fill_levels.remove(best_fill)
        fill_levels.append(best_fill + length)
    return sorted(fill_levels)


def check_bin_fill_levels(placements: list[tuple]) -> list[int]:
    """Assert that the `(bin_id, offset, length)` placements are contiguous and return the sorted bin fill levels."""
    fill_levels = defaultdict(int)
    for bin_id, offset, length in sorted(placements):
        assert offset == fill_levels[bin_id]
        fill_levels[bin_id] += length
    assert list(fill_levels) == list(range(len(fill_levels)))
    return sorted(fill_levels.values())


@pytest.mark.parametrize("seed", range(60))
def test_plan_matches_sequential_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 7, 16, 100])
    lengths = rng.choices(
        rng.choices(range(1, capacity + 1), k=rng.randint(1, 30)), k=rng.randrange(300)
    )
    placements = [
        (
            step.first_bin + i // step.per_bin,
            step.first_offset + i % step.per_bin * step.length,
            step.length,
        )
        for step in plan_best_fit(Counter(lengths), capacity)
        for i in range(step.last_item - step.first_item + 1)
    ]
    assert Counter(length for *_, length in placements) == Counter(lengths)
    assert check_bin_fill_levels(placements) == reference_best_fit(lengths, capacity)


def test_plan_for_trillion_items_is_compact_with_high_utilization():
    counts = {length: 10**11 // length + length for length in range(1, 2_049)}
    plan = plan_best_fit(counts, 2_048)
    num_bins = (
        max(
            step.first_bin + (step.last_item - step.first_item) // step.per_bin
            for step in plan
        )
        + 1
    )
    assert (
        len(plan) < 20_000
        and sum(length * count for length, count in counts.items())
        > 0.9999 * 2_048 * num_bins
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_match_full_text_tokenization(spark, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    fragments = [*"ab1é,.'\n\n   \t  　\x85\x1c語…", "'s", "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1_500)]
    rows = [
        *enumerate(
            [*texts, *EDGE_CASE_TEXTS, " a" * 15, " a" * 16, random_text(0, 20_000)]
        ),
        *[(None, "a copy")] * 2,
    ]
    chunks_df = packing.tokenize_into_chunks(
        with_conflicting_columns(documents(spark, rows)),
        tokenizer_file(name),
        16,
        end_token=7,
    )
    actual = [
        (row.doc_id, row.piece, row.start, row.length, row.tokens)
        for row in collect_and_check_passthrough(chunks_df)
    ]
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, *chunk)
        for doc_id, token_ids in encoded
        for chunk in reference_chunks([*token_ids, 7], 16)
    ]
    assert Counter(actual) == Counter(expected)


def test_packing_skewed_lengths_matches_sequential_best_fit(spark):
    lengths = [*random.Random(0).choices(range(1, 65), k=2_000), *[9] * 1_500]
    chunks_df = spark.createDataFrame(
        [(length, "mine") for length in [*lengths, None, 0, 65]],
        "length int, offset string",
    )
    packed = collect_and_check_passthrough(
        packing.pack_chunks(with_conflicting_columns(chunks_df), capacity=64)
    )
    assert {row.length for row in packed if row.sequence_id is None} == {
        None,
        0,
        65,
    } and len(packed) == 3_503
    placements = [
        (row.sequence_id, row.offset, row.length)
        for row in packed
        if row.sequence_id is not None
    ]
    assert check_bin_fill_levels(placements) == reference_best_fit(lengths, 64)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [random_text(seed, seed % 23) for seed in range(80)]
    chunks_df = packing.tokenize_into_chunks(
        documents(spark, list(enumerate(texts))), tokenizer_file(), capacity=50
    )
    chunks_by_doc = defaultdict(dict)
    for row in packing.assemble_sequences(
        packing.pack_chunks(chunks_df, 50), 50, pad_token=50_256
    ).collect():
        tokens = np.frombuffer(row.tokens, "<u4").tolist()
        assert tokens[row.length :] == [50_256] * (50 - row.length)
        for chunk in row.pieces:
            chunks_by_doc[chunk.doc_id][chunk.piece] = tokens[chunk.offset :][
                : chunk.length
            ]
    tokens_by_doc = [
        [
            token
            for _, chunk_tokens in sorted(chunks_by_doc[doc_id].items())
            for token in chunk_tokens
        ]
        for doc_id in range(len(texts))
    ]
    assert (
        Tokenizer.from_file(tokenizer_file()).decode_batch(
            [doc_tokens[:-1] for doc_tokens in tokens_by_doc]
        )
        == texts
    )


def test_handles_empty_input_and_null_text(spark):
    empty_df, null_text_df = (
        packing.tokenize_into_chunks(documents(spark, rows), tokenizer_file())
        for rows in ([], [(1, None)])
    )
    assert packing.assemble_sequences(packing.pack_chunks(empty_df)).collect() == []
    assert packing.pack_chunks(null_text_df).select(
        F.hex("tokens"), "sequence_id", "offset"
    ).collect() == [("00000000", 0, 0)]
