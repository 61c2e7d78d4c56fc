"""Near-duplicate detection with SimHash, using a meet-in-the-middle search over Hamming distance."""

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
)

from wiretone.llm.blocks import TextBlock, map_blocks
from wiretone.llm.frames import (
    join_document_results,
    document_key,
    id_sort_key,
    skew_aware_lookup_join,
    scratch_tables,
    unused_name,
)
from wiretone.plans.graphs import connected_components
from wiretone.plans.workspace import materialize

BITS = 64
HASH_SEED = 42


def fingerprint(text_column: str = "text", shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the full text as a signed long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64 of more
    than half of the shingles, counting duplicates. A text shorter than a shingle is treated as one shingle. Null texts
    and texts with no words hash to zero.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return map_blocks(text_column, compute, "fingerprint long")["fingerprint"]


def _compute_fingerprints(block: TextBlock, shingle_words: int) -> dict:
    majority_bits = np.zeros((len(block), BITS), bool)
    for row_index, text in enumerate(block.array.to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        majority_bits[row_index] = bit_counts > len(hashes) // 2
    return {"fingerprint": np.packbits(majority_bits).view(np.int64)}


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values that differ by at most `max_distance` bits.

    The edges give the same connected components as all such pairs would. Each fingerprint emits its variants within
    half the distance, so any two within range share a variant. The fingerprint nearest to a variant is within range of
    all the others there if any is, so edges to it replace the pairwise edges. A variant cannot become a hot key: its
    fingerprint count is bounded by the size of the Hamming ball, which is 65 for a `max_distance` of 2.
    """
    if not 0 <= max_distance <= BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS}")
    variants = fingerprints.select(
        "fingerprint", col("fingerprint").alias("variant"), lit(BITS).alias("bit")
    )
    for _ in range((max_distance + 1) // 2):
        # Flip bits in descending order so that each combination is generated once; -1 means no more flips.
        lower_bits = sequence(lit(-1), greatest(col("bit") - 1, lit(-1)))
        variants = variants.withColumn("bit", explode(lower_bits))
        variants = variants.withColumn(
            "variant", expr("IF(bit < 0, variant, variant ^ shiftleft(1L, bit))")
        )
    flip_masks = variants.select(
        "variant", col("variant").bitwiseXOR(col("fingerprint")).alias("flips")
    )
    nearest_mask = first("flips").over(
        Window.partitionBy("variant")
        .orderBy(bit_count("flips"), "flips")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    candidate_pairs = flip_masks.select(
        col("variant").bitwiseXOR(col("flips")).alias("a"),
        col("variant").bitwiseXOR(nearest_mask).alias("b"),
    )
    edges = candidate_pairs.filter(
        bit_count(col("a").bitwiseXOR(col("b"))).between(1, max_distance)
    )
    return edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its near-duplicate component.

    Null and empty texts have fingerprint zero and are matched like any other. Duplicate rows and rows with duplicate
    ids are preserved and grouped by text only. A component whose ids are all null has a null `component_id`. Other
    input columns are ignored, and empty input gives empty output.
    """
    members = _assign_components(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return members.select(
        col("id").alias(id_column), "fingerprint", col("first.id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the text.
    """
    members = _assign_components(
        docs, shingle_words, max_distance, id_column, text_column
    )
    canonical_keys = (
        members.filter(col("key") == col("first.key"))
        .select("key", lit(True).alias("finding"))
        .distinct()
    )
    key = unused_name("key")
    is_canonical = unused_name("is_first")
    distinct_docs = docs.withColumn(
        key, document_key(id_column, text_column)
    ).dropDuplicates([key])
    return (
        join_document_results(distinct_docs, canonical_keys, col(key), is_canonical)
        .filter(is_canonical)
        .drop(key, is_canonical)
    )


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's `id`, `key`, `fingerprint` and `first`, the id and key of its component's canonical row."""
    members = docs.select(
        col(id_column).alias("id"),
        document_key(id_column, text_column).alias("key"),
        fingerprint(text_column, shingle_words).alias("fingerprint"),
        monotonically_increasing_id().alias("row"),
    )
    members = materialize(members, "fingerprints")
    with scratch_tables() as save:
        aggregations = F.min(id_sort_key("id", "key")).alias("first"), count("*").alias(
            "copies"
        )
        nodes = save(
            members.groupBy("fingerprint").agg(*aggregations), "fingerprint-classes"
        )
        edges = build_fingerprint_edges(nodes.select("fingerprint"), max_distance)
        roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
        nodes_with_root = nodes.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        nodes_with_root = save(nodes_with_root, "rooted-classes")
        components = nodes_with_root.groupBy("root").agg(
            F.min("first").alias("first"), F.sum("copies").alias("copies")
        )
        components = save(components.filter("copies > 1"), "components")
        node_sizes = nodes_with_root.select(
            "fingerprint", "root", col("copies").alias("size")
        )
        group_lookup = skew_aware_lookup_join(
            node_sizes, components, ["root"], spread_by="fingerprint"
        ).filter("first IS NOT NULL")
        group_lookup = materialize(
            group_lookup.select("fingerprint", "first", col("size").alias("copies")),
            "near-groups",
        )
    members = skew_aware_lookup_join(
        members, group_lookup, ["fingerprint"], spread_by="row"
    )
    return members.withColumn("first", coalesce("first", id_sort_key("id", "key")))
