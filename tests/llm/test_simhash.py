import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    random_text,
    with_conflicting_columns,
)
from wiretone.llm import simhash


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes: set, edges: list[tuple]) -> dict:
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    return groups


def find_near_pairs(fingerprints: set[int], max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_near_duplicate_groups_match_brute_force(spark, few_hot_keys):
    texts = [
        f"{random_text(base_seed, 500)} {random_text(100 + variant, variant % 4)}"
        for base_seed in range(4)
        for variant in range(12)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, random_text(9, 20_000)]),
        (3, texts[3]),
        (None, texts[20]),
        (5, "a reused id"),
    ]
    actual = simhash.near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    groups = components(fingerprints, find_near_pairs(fingerprints, 2))
    assert max(map(len, groups.values())) > 2
    min_doc_ids = {
        value: min(
            i
            for i, other in doc_fingerprints
            if other in groups[value] and i is not None
        )
        for value in fingerprints
    }
    expected = Counter(
        (doc_id, value, min_doc_ids[value]) for doc_id, value in doc_fingerprints
    )
    assert (
        Counter(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
        )
        == expected
    )


@pytest.mark.parametrize("distance", range(5))
def test_edges_preserve_hamming_distance_components(spark, distance):
    rng = random.Random(distance)
    fingerprints = [0, -1]
    for _ in range(80):
        flip_mask = sum(
            rng.sample(
                [-(2**63), *(2**bit for bit in range(63))], rng.randint(1, distance + 2)
            )
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in set(fingerprints)], "fingerprint long"
    )
    edges = [
        tuple(row)
        for row in simhash.build_fingerprint_edges(fingerprints_df, distance).collect()
    ]
    assert len(edges) == len(set(edges))
    assert components(set(fingerprints), edges) == components(
        set(fingerprints), find_near_pairs(set(fingerprints), distance)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = random_text(1, 100)
    other_text = random_text(2, 100)
    rows = [
        (None, text),
        (4, text.replace("a", "A")),
        (2, text),
        (2, text),
        (2, other_text),
    ]
    rows += [(8, None), (7, ""), (None, "x")]
    deduped_rows = collect_and_check_passthrough(
        simhash.drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    )
    assert Counter((row.doc_id, row.text) for row in deduped_rows) == Counter(
        [(2, text), (2, other_text), (7, ""), (None, "x")]
    )
