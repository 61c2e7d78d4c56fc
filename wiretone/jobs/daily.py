"""Tables loaded incrementally from subscriber statistics, in whole UTC days.

Each table is partitioned by day, and loading a day overwrites its partition. Runs are therefore idempotent, and
late-arriving or backfilled rows are handled by reloading the affected day.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wiretone.functions.times import utc_date
from wiretone.operators.estimates import REACH_SUMMARIES, daily_reach_summaries
from wiretone.operators.grains import with_grain
from wiretone.schemas import CONNECTION, DATE, DATE_COLUMN, LONG, TEXT, TIME, struct
from wiretone.sources.tables import FileTable

CONNECTION_DAYS_SCHEMA = struct(
    subscriber=TEXT,
    second_party=TEXT,
    first_recorded=TIME,
    last_seen=TIME,
    total_bytes=LONG,
    connection_count=LONG,
)
INVENTORY_SCHEMA = struct(CONNECTION_DAYS_SCHEMA, active_days=LONG)


class ConnectionInventory:
    """Every connection ever seen, with its lifetime totals.

    An update writes only its own daily partitions. Reads combine them with the rollup precomputed by `fold`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.days = FileTable(
            spark, f"{path}/days", CONNECTION_DAYS_SCHEMA, dated_by="first_recorded"
        )
        self.folded = FileTable(
            spark, f"{path}/folded", struct(INVENTORY_SCHEMA, through=DATE)
        )

    def update(self, stats: DataFrame, days: Collection[date] | None = None) -> None:
        """Load the given `days` from `stats` (default: all days present), leaving other partitions unchanged.

        Reloading a day that is already rolled up invalidates the rollup, so only `fold` days unlikely to change.
        """
        daily_totals = with_grain(_filter_by_days(stats, days)).groupBy(
            *CONNECTION, utc_date("record_timestamp")
        )
        daily_totals = daily_totals.agg(
            F.min("record_timestamp").alias("first_recorded"),
            F.max("last_seen").alias("last_seen"),
            F.sum("bytes").alias("total_bytes"),
            F.sum("source_rows").alias("connection_count"),
        )
        dates = _get_partition_dates(self.days, daily_totals, days)
        rollup = self.folded.read()
        if dates and min(dates) <= _get_last_rollup_date(rollup):
            self.folded.replace(rollup.limit(0))
        self.days.replace(daily_totals, dates)

    def fold(self, through: date) -> None:
        """Pre-aggregate all days up to and including `through` to speed up reads. Totals are unchanged."""
        if through.isoformat() > _get_last_rollup_date(self.folded.read()):
            self.folded.rewrite(
                lambda rollup: self._totals(rollup, through).withColumn(
                    "through", lit(through)
                )
            )

    def read(self) -> DataFrame:
        """Return one row of lifetime totals per connection."""
        return self._totals(self.folded.read(), date.max)

    def _totals(self, rollup: DataFrame, through: date) -> DataFrame:
        last_rollup_date = _get_last_rollup_date(rollup)
        recent = self.days.read(
            [
                day
                for day in self.days.dates()
                if last_rollup_date < day <= through.isoformat()
            ]
        )
        rows = (
            recent.withColumn("active_days", lit(1))
            .select(INVENTORY_SCHEMA.names)
            .union(rollup.select(INVENTORY_SCHEMA.names))
        )
        sum_aggs = (
            F.sum(name).alias(name)
            for name in ("total_bytes", "connection_count", "active_days")
        )
        time_aggs = F.min("first_recorded").alias("first_recorded"), F.max(
            "last_seen"
        ).alias("last_seen")
        return rows.groupBy(*CONNECTION).agg(*time_aggs, *sum_aggs)


def _get_last_rollup_date(rollup: DataFrame) -> str:
    return "".join(row.through.isoformat() for row in rollup.select("through").take(1))


def get_reach_summary_table(spark: SparkSession, path: str) -> FileTable:
    """Return the table queried by `destination_reach`, with one compact summary per day and second party."""
    return FileTable(spark, path, REACH_SUMMARIES, dated_by="record_timestamp")


def update_reach_summaries(
    summaries: FileTable, stats: DataFrame, days: Collection[date] | None = None
) -> None:
    """Recompute summaries for the given `days` of `stats` (default: all days present), leaving other days unchanged."""
    rows = daily_reach_summaries(_filter_by_days(stats, days))
    summaries.replace(rows, _get_partition_dates(summaries, rows, days))


def _filter_by_days(stats: DataFrame, days: Collection[date] | None) -> DataFrame:
    date_col = (
        col(DATE_COLUMN)
        if DATE_COLUMN in stats.columns
        else utc_date("record_timestamp")
    )
    return stats if days is None else stats.filter(date_col.isin(list(days)))


def _get_partition_dates(
    table: FileTable, rows: DataFrame, days: Collection[date] | None
) -> set[str]:
    return table.dates_of(rows) if days is None else {day.isoformat() for day in days}
