"""Backfill the three traffic tables from archived packets."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wiretone.functions.times import as_utc
from wiretone.operators import rollups
from wiretone.operators.anomalies import (
    STANDARD_RULES,
    Rule,
    as_stored_anomalies,
    detect_anomalies,
)
from wiretone.operators.attribution import user_flows
from wiretone.plans.workspace import run_concurrently, staged
from wiretone.schemas import CONNECTION, DATE_COLUMN
from wiretone.sources.datasets import TrafficTables
from wiretone.sources.tables import FileTable


def backfill(
    archive: DataFrame,
    subscribers: DataFrame,
    tables: TrafficTables[FileTable],
    cut: datetime,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> None:
    """Overwrite all rows after the cutoff `cut` with rows recomputed from the archive, preserving earlier rows.

    Baselines are computed from the archive only, so it should include some history before the cutoff. The archive is
    scanned once and pre-aggregated into short panes, from which all three tables are derived. The job is idempotent
    and safe to rerun after a failure.
    """
    slide = rollups.DESTINATION_SLIDE_SECONDS
    flows = user_flows(archive, subscribers, slide)
    with staged(
        rollups.aggregate_panes(flows, CONNECTION, slide, grain=rollups.Grain.FLOW),
        "backfill-panes",
    ) as panes:
        updates = zip(tables, _build_table_rows(panes, rules))
        run_concurrently(
            panes.sparkSession,
            *(partial(_replace_after, *update, as_utc(cut)) for update in updates)
        )


def _build_table_rows(
    panes: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return subscriber statistics, destination statistics and anomalies, in `TrafficTables` order."""
    slide = rollups.DESTINATION_SLIDE_SECONDS
    destination_keys = ["second_party"]
    minute_stats = rollups.with_window_bounds(
        rollups.merge_panes(panes, CONNECTION, rollups.WINDOW_SECONDS)
    )
    destination_panes = rollups.merge_panes(panes, destination_keys, slide)
    sliding_stats = rollups.panes_to_sliding_windows(
        destination_panes, destination_keys, rollups.DESTINATION_WINDOW_SECONDS, slide
    )
    anomalies = as_stored_anomalies(
        detect_anomalies(minute_stats, "window_end", rules), "window_end"
    )
    return (
        rollups.as_stored_stats(minute_stats),
        rollups.as_stored_stats(sliding_stats),
        anomalies,
    )


def _replace_after(table: FileTable, computed: DataFrame, cut: datetime) -> None:
    """Overwrite the rows after `cut` without reading earlier date partitions."""
    is_after_cutoff = col("record_timestamp") > cut
    dates = [day for day in table.dates() if day >= cut.date().isoformat()]
    is_retained = (col(DATE_COLUMN) == cut.date()) & ~is_after_cutoff
    new_rows = table.typed(computed.filter(is_after_cutoff))
    table.rewrite(
        lambda existing: table.typed(existing.filter(is_retained)).union(new_rows),
        dates,
    )
