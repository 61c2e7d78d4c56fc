"""Lookup joins that handle both large lookup tables and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

from wiretone.plans.sizing import fits_broadcast


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    salts: int = 16,
) -> DataFrame:
    """Left-join a batch or streaming `df` to `lookup_df`.

    A lookup table within the broadcast threshold is broadcast. A larger one is replicated `salts` times, and each row
    of `df` is salted with a hash of whichever `spread_by` columns it has, spreading a hot key across that many tasks.
    This also works in stateful streams, which have no adaptive skew handling; elsewhere Spark splits any partitions
    that are still too large. Use few salts when `lookup_df` is nearly as large as `df`.
    """
    columns = df.columns + [name for name in lookup_df.columns if name not in join_keys]
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), "left").select(columns)
    salt_hash = F.hash(*(name for name in spread_by if name in df.columns))
    salted = df.withColumn("_salt", pmod(salt_hash, lit(salts)))
    replicated = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    return salted.join(replicated, [*join_keys, "_salt"], "left").select(columns)
