"""Exact set membership as a column expression, for keys from a universe that is known in advance.

The first Bloom filter holds the members, the second holds the first's false positives (non-members), the third holds
the second's false positives (members), and so on until a level has none. See Larisch et al., "CRLite: A Scalable System
for Pushing All TLS Revocations to All Browsers".
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    forall,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    xxhash64,
)

from wiretone.llm.frames import scratch_tables

# Caps each level's false positive rate at about 1 in 2 ** MIN_HASHES, which keeps the cascade shallow.
MIN_HASHES = 4


@dataclass(frozen=True)
class BloomFilter:
    """One level of a cascade. Its `depth` seeds the hashes so that false positives are independent across levels."""

    depth: int
    hashes: int
    words: Sequence[int]

    def might_contain(self, key: Column) -> Column:
        """Test whether `key` may be in the filter. False positives are rare, and there are no false negatives."""
        # A single string that Spark constant-folds into an array is far cheaper to send than one literal per word.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<long>")
        return forall(
            sequence(lit(1), lit(self.hashes)),
            lambda hash_index: _is_set(
                words, _bit(key, self.depth, hash_index, len(self.words))
            ),
        )


def _bit(key: Column, depth: int, hash_index: Column, word_count: int) -> Column:
    return pmod(xxhash64(lit(depth), hash_index, key), lit(64 * word_count))


def _is_set(words: Column, bit: Column) -> Column:
    return (
        getbit(get(words, shiftright(bit, 6).cast("int")), (bit % 64).cast("int")) == 1
    )


def _build_filter(
    keys: DataFrame, key_count: int, negative_count: int, depth: int
) -> BloomFilter:
    """Build a filter of `key_count` keys with at most that many expected false positives among `negative_count` keys."""
    hash_count = max(
        MIN_HASHES, math.ceil(math.log2(max(negative_count, 1) / key_count))
    )
    words = [0] * math.ceil(key_count * hash_count / math.log(2) / 64)
    hash_inputs = keys.select(
        "key", explode(sequence(lit(1), lit(hash_count))).alias("number")
    )
    bits = hash_inputs.select(
        _bit(col("key"), depth, col("number"), len(words)).alias("bit")
    )
    for index, word in (
        bits.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, bit % 64))"))
        .collect()
    ):
        words[index] = word
    return BloomFilter(depth, hash_count, words)


def build_cascade(members: DataFrame, universe: DataFrame) -> list[BloomFilter]:
    """Build a cascade that distinguishes `members` from all other keys in `universe`. Both need a `key` column.

    For n members among u keys, the cascade takes about n * (1.44 * log2(u / n) + 7) bits: under ten bytes per member
    for any corpus. Keys are deduplicated, and an empty `members` yields an empty cascade.
    """
    flagged = members.select("key", lit(True).alias("is_member")).union(
        universe.select("key", lit(False))
    )
    remaining_keys = flagged.groupBy("key").agg(F.max("is_member").alias("is_member"))
    levels = []
    with scratch_tables() as save:
        for depth in count():
            remaining_keys = save(remaining_keys, "cascade-keys")
            should_insert = col("is_member") == (depth % 2 == 0)
            key_count, negative_count = remaining_keys.agg(
                count_if(should_insert), count_if(~should_insert)
            ).first()
            if not key_count:
                return levels
            levels.append(
                _build_filter(
                    remaining_keys.filter(should_insert),
                    key_count,
                    negative_count,
                    depth,
                )
            )
            remaining_keys = remaining_keys.filter(
                should_insert | levels[-1].might_contain(col("key"))
            )


def is_member(cascade: Sequence[BloomFilter], key: Column) -> Column:
    """Test whether `key` is a member. The result is exact for the members and universe the cascade was built from."""
    return reduce(
        lambda acc, level: level.might_contain(key) & ~acc,
        reversed(cascade),
        lit(False),
    )
