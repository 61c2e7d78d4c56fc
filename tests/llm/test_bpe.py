import random
from itertools import product

import pyarrow as pa
import pytest
import regex
import tiktoken

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    random_text,
    with_conflicting_columns,
)
from wiretone.llm import bpe
from wiretone.llm.blocks import TextBlock
from wiretone.llm.queries import default_vocabulary
from wiretone.llm.word_split import SPLIT_PATTERN, split_words


def assert_equals_tiktoken(
    spark, vocabulary: bpe.Vocabulary, texts: list, block_bytes: int, **options
) -> None:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    reference = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    encoded_df = bpe.encode(docs, vocabulary, block_bytes=block_bytes, **options)
    rows = collect_and_check_passthrough(bpe.decode(encoded_df, vocabulary))
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


@pytest.mark.parametrize(
    ("block_bytes", "lexicon_bytes"),
    [(1, 2_000), (10**6, 0), (10**6, bpe.MAX_LEXICON_BYTES)],
)
def test_encoding_matches_tiktoken_on_edge_cases(spark, block_bytes, lexicon_bytes):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(0, 30_000),
        "a" * 5001,
        " " * 300 + "x",
        "=-" * 999,
        "I'll <|endoftext|> 'S",
    ]
    texts += [
        "".join(
            f"a{chr(code_point)}1 {chr(code_point)} " for code_point in range(0x500)
        )
    ]
    texts += ["".join(rng.choices("aeht 's\n0.é語😀\u2003", k=200)) for _ in range(50)]
    assert_equals_tiktoken(
        spark, default_vocabulary(), texts, block_bytes, lexicon_bytes=lexicon_bytes
    )


@pytest.mark.parametrize("seed", range(3))
def test_encoding_matches_tiktoken_with_random_merge_ranks(spark, seed):
    rng = random.Random(seed)
    merges = rng.sample(
        [bytes(word) for size in range(2, 6) for word in product(b"ab", repeat=size)],
        40,
    )
    vocabulary = bpe.Vocabulary(
        {
            token: rank
            for rank, token in enumerate([bytes([b]) for b in range(256)] + merges)
        }
    )
    texts = ["".join(rng.choices("aaaaabbbbb ", k=80)) for _ in range(300)]
    assert_equals_tiktoken(spark, vocabulary, texts, 10**6)


def test_lexicon_deduplicates_and_prioritizes_frequent_words(spark):
    texts = [f"shared words {i}" for i in range(200)]
    docs = documents(spark, list(enumerate(texts)))
    vocabulary = default_vocabulary()
    full_lexicon, capped_lexicon = (
        bpe.build_corpus_lexicon(docs, vocabulary, "text", 1, max_bytes)
        for max_bytes in (10**6, 500)
    )
    assert sorted(full_lexicon["word"].to_pylist()) == sorted(
        [b"shared", b" words", *(b" %d" % n for n in range(200))]
    )
    assert (
        sorted(capped_lexicon["word"].to_pylist()) == [b" words", b"shared"]
        and capped_lexicon.nbytes <= 500
    )


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\S+\s*|\s+"])
def test_block_splitting_matches_per_text_splitting(pattern):
    # The invalid UTF-8 bytes are synthetic test input.
    fragments = [
        *map(str.encode, "ast'  \n\n\t\r0.,é語😀\x1c\x85\xa0\u2003\u3000"),
        b"\xff",
        b"\xe2",
    ]
    rng = random.Random(0)
    texts = [
        b"".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(5_000)
    ]
    words = split_words(TextBlock(pa.array(texts)), pattern)
    distinct_words = [word.decode() for word in words.distinct.to_pylist()]
    actual = [
        [distinct_words[index] for index in indices]
        for indices in words.texts.to_pylist()
    ]
    assert actual == [
        regex.findall(pattern, text.decode(errors="replace")) for text in texts
    ]


def test_decode_returns_null_for_invalid_token_ids(spark):
    rows = [(0, None), (1, []), (2, [64, None]), (3, [-1]), (4, [10**6]), (5, [64, 65])]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "n int, token_ids array<int>").coalesce(1),
        default_vocabulary(),
    )
    assert [row.decoded for row in sorted(decoded_df.collect())] == [
        None,
        b"",
        None,
        None,
        None,
        b"ab",
    ]
