"""Event-time (capture time) alerts that are emitted immediately and revised when late packets arrive.

A minute is evaluated as soon as the stream passes its end, using the packets received so far. Each late packet updates
its minute and the baselines of the next ten, and the affected alerts are raised, corrected or retracted.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, when

from wiretone.functions.times import as_utc
from wiretone.operators.anomalies import STANDARD_RULES, Rule
from wiretone.operators.attribution import attribute_traffic
from wiretone.operators.filters import exclude_protocols
from wiretone.schemas import CONNECTION, DOUBLE, INT, LONG, TEXT, TIME, struct
from wiretone.sources.corrections import WEIGHT, net_changes
from wiretone.sources.tables import Batch, FileTable
from wiretone.streaming import lateness
from wiretone.streaming.anomalies import Detector
from wiretone.streaming.archive import archive_packets
from wiretone.streaming.runs import StreamRun

_ALERT = struct(window_end=TIME, subscriber=TEXT, second_party=TEXT, anomaly_type=TEXT)
_FINDING = struct(
    severity=TEXT,
    anomaly_score=DOUBLE,
    current_value=LONG,
    baseline_value=DOUBLE,
    description=TEXT,
)
ALERT_CHANGES = struct(_ALERT, _FINDING, known_at=TIME, **{WEIGHT: INT})


class AlertLog:
    """Timestamped changelog of raised (`weight` 1) and retracted (-1) alerts. A correction is one row of each.

    The log is append-only, so `changes` also serves as a change feed for paging or ticketing systems.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.changes = FileTable(spark, path, ALERT_CHANGES, dated_by="window_end")

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether this batch has already been written to the log."""
        return self.changes.has_applied(batch)

    def append(self, changes_df: DataFrame, batch: Batch | None = None) -> None:
        """Append the net changes, skipping alerts that are retracted and raised again with identical values."""
        self.changes.append(net_changes(changes_df.select(ALERT_CHANGES.names)), batch)

    def verdicts(self, as_of: datetime | None = None) -> DataFrame:
        """Return each alert that was raised at its window end or is active now (or at `as_of`), with its `status`.

        The status is 'confirmed' if it is unchanged since first raised, 'corrected' if its bytes or baseline changed,
        'raised_late' if only late packets triggered it, and 'withdrawn' if they caused its retraction. Withdrawn alerts
        show their original values, and all others their latest values.
        """
        changes_df = self.changes.read()
        as_of_df = (
            changes_df.filter(col("known_at") <= as_utc(as_of)) if as_of else changes_df
        )
        raised_finding = when(col(WEIGHT) > 0, F.struct(_FINDING.names))
        alerts_df = as_of_df.groupBy(_ALERT.names).agg(
            F.first(
                when(col("known_at") == col("window_end"), raised_finding),
                ignorenulls=True,
            ).alias("first"),
            max_by(raised_finding, F.struct("known_at", WEIGHT)).alias("last"),
        )
        first, last = col("first"), col("last")
        status = (
            when(last.isNull(), "withdrawn")
            .when(first.isNull(), "raised_late")
            .when(first == last, "confirmed")
        )
        classified_df = alerts_df.withColumns(
            {"status": status.otherwise("corrected"), "shown": coalesce(last, first)}
        )
        return classified_df.filter("shown IS NOT NULL").select(
            *_ALERT.names, "status", "shown.*"
        )


def stream_anomaly_revisions(
    run: StreamRun,
    packet_folder: str,
    subscribers: DataFrame,
    target: AlertLog,
    rules: Sequence[Rule] = STANDARD_RULES,
    ttl_seconds: int | None = None,
) -> None:
    """Keep the alerts in `target` consistent with `detect_anomalies` over the completed minutes of all packets so far.

    A change's `known_at` is the end of the minute in which its packets arrived, so with files in arrival order the log
    is independent of restarts and batch sizes. A delayed file is treated as arriving when it is read. With
    `ttl_seconds`, idle connections lose their baselines, and packets later than the TTL are not evaluated.
    """
    detector = Detector(rules, ttl_seconds=ttl_seconds)
    attribute_by_registry = partial(
        _select_attributed_traffic, run.snapshot(subscribers)
    )
    with run:
        packets_df, ticks_df = archive_packets(
            run, packet_folder, f"{run.checkpoint}/traffic", attribute_by_registry
        )
        minute_stats_df = lateness.windows(
            run, exclude_protocols(packets_df), ticks_df, CONNECTION, time="event_time"
        )
        changes_df = detector.judge(
            detector.readings(
                run, minute_stats_df.drop("packets", "last_seen"), "known_at"
            ),
            "known_at",
        )
        run.append_to(
            "revisions",
            changes_df.withColumnRenamed("record_timestamp", "window_end"),
            target,
        )


def _select_attributed_traffic(subscribers: DataFrame, packets: DataFrame) -> DataFrame:
    required_columns = (
        "status",
        "arrival_time",
        "event_time",
        "protocol",
        "frame_len",
        *CONNECTION,
    )
    return attribute_traffic(packets, subscribers).select(*required_columns)
