"""Streaming alerts on subscriber statistics, which arrive as Parquet files in `record_timestamp` order."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    session_window,
    timestamp_millis,
    unix_micros,
)

from wiretone.functions.times import add_seconds, as_utc
from wiretone.operators.anomalies import (
    STANDARD_RULES,
    Rule,
    apply_rules,
    as_stored_anomalies,
)
from wiretone.operators.baselines import (
    MIN_HISTORY,
    baseline_from_history,
    last_samples,
    stored_samples,
)
from wiretone.operators.grains import minute_rows
from wiretone.schemas import CONNECTION, LONG, STORED_STATS, TEXT, TIME, struct
from wiretone.sources.corrections import WEIGHT
from wiretone.sources.tables import Sink
from wiretone.streaming.histories import with_history, with_running_total
from wiretone.streaming.runs import StreamRun

SILENCE_ALERTS = struct(
    subscriber=TEXT,
    second_party=TEXT,
    silent_since=TIME,
    alert_time=TIME,
    samples_seen=LONG,
)

SILENCE_SECONDS = 600


@dataclass(frozen=True)
class Cutover:
    """Initial state for resuming a previous job from an empty checkpoint, after an upgrade or checkpoint loss.

    Subscriber `stats` up to and including the `cut` timestamp seed the baselines without emitting alerts, so known
    connections are not reported as new. Later stored rows are ignored. Pass the same cutover on every restart:
    the state is seeded only once, but `cut` continues to filter the input.
    """

    stats: DataFrame
    cut: datetime


@dataclass(frozen=True)
class Detector:
    """A streaming anomaly detector configured with rules, an optional cutover and an optional idle state TTL."""

    rules: Sequence[Rule] = STANDARD_RULES
    takeover: Cutover | None = None
    ttl_seconds: int | None = None

    def cut(self, run: StreamRun) -> datetime | None:
        """Return the cutover time, validating that it matches the one first recorded in the checkpoint."""
        cutover_time = self.takeover and as_utc(self.takeover.cut)
        if (recorded_time := run.decided_once("takeover-cut", cutover_time)) != str(
            cutover_time
        ):
            raise ValueError(
                f"{run.checkpoint} began with a takeover at {recorded_time}, not at {cutover_time}"
            )
        return cutover_time

    def readings(
        self, run: StreamRun, minute_stats_df: DataFrame, known_at: str | None = None
    ) -> DataFrame:
        """Apply `with_history` to a stream of `bytes` samples ordered by `record_timestamp`."""
        initial_samples_df = self.takeover and last_samples(
            self.takeover.stats, self.takeover.cut
        )
        return with_history(
            run,
            minute_stats_df,
            "record_timestamp",
            col("bytes"),
            known_at,
            initial_samples_df,
            self.ttl_seconds,
        )

    def judge(self, readings_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Apply the rules and return anomalies in the table schema, plus `weight` and `passthrough_cols`."""
        samples_df = readings_df.withColumns(
            {"record_timestamp": col("sample_time"), "bytes": col("sample_value")}
        )
        anomalies_df = apply_rules(
            baseline_from_history(samples_df),
            "record_timestamp",
            self.rules,
            kept=[WEIGHT, *passthrough_cols],
        )
        return as_stored_anomalies(anomalies_df, "record_timestamp")


def stream_anomalies(
    run: StreamRun,
    stats_folder: str,
    sink: Sink,
    rules: Sequence[Rule] = STANDARD_RULES,
    takeover: Cutover | None = None,
    ttl_seconds: int | None = None,
) -> None:
    """Emit each anomaly once. A sample is evaluated when the watermark rules out a duplicate with a larger value.

    If `takeover` is set, only rows after the cutover time are evaluated. If `ttl_seconds` is set, the baseline and
    state of any connection that is idle for longer are evicted.
    """
    detector = Detector(rules, takeover, ttl_seconds)
    minute_stats_df = _read_minute_stats(run, stats_folder)
    if cutover_time := detector.cut(run):
        minute_stats_df = minute_stats_df.filter(col("record_timestamp") > cutover_time)
    samples_df = stored_samples(
        run.watermarked(minute_stats_df, "record_timestamp", delay_seconds=1)
    )
    with run:
        run.append_to(
            "anomalies", detector.judge(detector.readings(run, samples_df)), sink
        )


def stream_silent_connections(
    run: StreamRun,
    stats_folder: str,
    sink: Sink,
    silence_seconds: int = SILENCE_SECONDS,
) -> None:
    """Alert once when an established connection has no samples for `silence_seconds`, which drop rules cannot detect.

    Inactivity is detected when a session window closes. The watermark follows the latest `record_timestamp` across
    all connections, so an alert does not depend on new data from the inactive one.
    """
    # Watermarks have millisecond precision. Scale event time by 1,000 to preserve microsecond resolution.
    scaled_time = timestamp_millis(unix_micros("record_timestamp")).alias("stretched")
    events_df = _read_minute_stats(run, stats_folder).select(
        *CONNECTION, "record_timestamp", scaled_time
    )
    samples_df = events_df.withWatermark("stretched", "1 millisecond").dropDuplicates()
    sessions = samples_df.groupBy(
        session_window("stretched", f"{1_000 * silence_seconds} seconds"), *CONNECTION
    )
    closed_sessions_df = sessions.agg(
        F.max("record_timestamp").alias("silent_since"), count("*").alias("samples")
    )
    totals_df = with_running_total(
        run, closed_sessions_df.drop("session_window"), "silent_since", col("samples")
    )
    alerts_df = totals_df.withColumnRenamed("running_total", "samples_seen").filter(
        col("samples_seen") >= MIN_HISTORY
    )
    with run:
        run.append_to(
            "silence",
            alerts_df.withColumn(
                "alert_time", add_seconds("silent_since", silence_seconds)
            ),
            sink,
        )


def _read_minute_stats(run: StreamRun, stats_folder: str) -> DataFrame:
    return minute_rows(run.read_parquet(stats_folder, STORED_STATS))
