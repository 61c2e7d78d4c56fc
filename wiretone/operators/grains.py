"""Time grain helpers for subscriber statistics, which are stored per minute until compaction rolls them up by hour."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from wiretone.schemas import MINUTE_GRAIN, STORED_STATS


def with_grain(stats: DataFrame) -> DataFrame:
    """Fill missing or null `grain` and `source_rows` columns with the defaults for a single minute."""
    for name, value in MINUTE_GRAIN.items():
        default = lit(value).cast(STORED_STATS[name].dataType)
        stats = stats.withColumn(
            name, coalesce(name, default) if name in stats.columns else default
        )
    return stats


def minute_rows(stats: DataFrame) -> DataFrame:
    """Filter to minute-grain rows so that their traffic volumes can be compared or ranked."""
    return (
        with_grain(stats)
        .filter(col("grain") == MINUTE_GRAIN["grain"])
        .drop(*MINUTE_GRAIN)
    )
