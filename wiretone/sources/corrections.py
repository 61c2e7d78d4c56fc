"""Merge-on-read strategies for applying corrections to stored rows.

Stored rows are immutable. Jobs append corrections, so write cost depends on batch size rather than table size, and
readers merge them with the stored rows. The result is independent of the order in which corrections were written.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by
from pyspark.sql.types import StructType

from wiretone.schemas import INT, struct

WEIGHT = "weight"


@dataclass(frozen=True)
class MergeStrategy:
    """Merge rules: `combine` receives all rows for the corrected `keys`; `marks` defines correction-only columns.

    Keys must be non-null and, on a date-partitioned table, must determine the partition.
    """

    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    marks: StructType = field(default_factory=struct)

    def apply(self, stored_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
        """Merge corrections into `stored_df`. Unmatched rows pass through unchanged, including duplicates."""
        corrected_keys = corrections_df.select(*self.keys).distinct()
        matched_df, unmatched_df = (
            stored_df.join(corrected_keys, list(self.keys), how)
            for how in ("left_semi", "left_anti")
        )
        merged_df = self.combine(
            matched_df.unionByName(corrections_df, allowMissingColumns=True)
        )
        return unmatched_df.unionByName(merged_df).select(stored_df.columns)


def aggregate_merge(
    keys: Sequence[str], **aggregates: Callable[[str], Column]
) -> MergeStrategy:
    """Build a strategy that reduces stored rows and corrections to one row per key using per-column aggregates."""

    def combine(df: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in aggregates.items()
        )
        return df.groupBy(df.drop(*aggregates).columns).agg(*agg_exprs)

    return MergeStrategy(keys, combine)


def last_value_by(*order_cols: str) -> Callable[[str], Column]:
    """Return an aggregate function that selects a column's last value when ordered by `order_cols`."""
    return lambda name: max_by(name, F.struct(*order_cols))


def retractable_merge(keys: Sequence[str]) -> MergeStrategy:
    """Build a strategy in which a correction with `weight` 1 inserts a row and -1 retracts an identical row."""

    def combine(df: DataFrame) -> DataFrame:
        return net_changes(df.fillna(1, WEIGHT)).filter(col(WEIGHT) > 0).drop(WEIGHT)

    return MergeStrategy(keys, combine, struct(**{WEIGHT: INT}))


def net_changes(changes_df: DataFrame) -> DataFrame:
    """Sum the weights of identical rows, dropping those whose inserts and retractions cancel out."""
    net_df = changes_df.groupBy(changes_df.drop(WEIGHT).columns).agg(
        F.sum(WEIGHT).cast(INT).alias(WEIGHT)
    )
    return net_df.filter(col(WEIGHT) != 0)
