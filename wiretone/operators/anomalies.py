"""Rule-based anomaly detection against per-connection baselines, with alert formatting and enrichment."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    format_string,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    unix_millis,
    when,
)

from wiretone.functions.text import or_default
from wiretone.operators.baselines import (
    HISTORY_SIZE,
    MIN_HISTORY,
    history_length,
    history_mean,
    rolling_baseline,
)
from wiretone.plans.ordered import as_of_join, add_rolling_metrics
from wiretone.schemas import CONNECTION


class Rule(Protocol):
    """An anomaly detection rule evaluated on the output columns of `rolling_baseline`."""

    def finding(self) -> Column:
        """Return the `anomaly_when` struct, which is null unless the rule matches."""


def anomaly_when(
    condition: Column,
    anomaly_type: str,
    severity: Column | str,
    score: Column,
    baseline: Column,
    description: Column,
) -> Column:
    """Return an anomaly struct where `condition` is true, and null otherwise."""
    anomaly = struct(
        lit(anomaly_type).alias("anomaly_type"),
        lit(severity).alias("severity"),
        score.alias("anomaly_score"),
        col("bytes").alias("current_value"),
        baseline.alias("baseline_value"),
        description.alias("description"),
    )
    return when(condition, anomaly)


# Message templates for each anomaly type. Consumers of the alert feed match on this exact wording.
SPIKE_TEMPLATE = "Traffic %.1fx above baseline (%d bytes vs %.0f bytes avg)"
NEW_CONNECTION_TEMPLATE = "New communication pattern detected: %s -> %s"
DROP_TEMPLATE = "Traffic dropped significantly (%d bytes vs %.0f bytes avg)"
HIGH_TRAFFIC_TEMPLATE = (
    "Traffic %.1f standard deviations above baseline (%d bytes vs %.0f bytes avg)"
)
ALERT_TEMPLATE = (
    "ANOMALY[%s] %s: %s->%s | %s (score: %.2f, current: %d, baseline: %.1f) - %d"
)


@dataclass(frozen=True)
class Spike:
    """Flags byte counts that reach a multiple of the mean. Each field is the minimum ratio for that severity."""

    medium: float = 3.0
    high: float = 4.0
    critical: float = 5.0

    def finding(self) -> Column:
        mean = col("avg_bytes")
        ratio = try_divide("bytes", mean)
        severity = (
            when(ratio >= self.critical, "CRITICAL")
            .when(ratio >= self.high, "HIGH")
            .otherwise("MEDIUM")
        )
        description = format_string(SPIKE_TEMPLATE, ratio, "bytes", mean)
        return anomaly_when(
            (mean > 0) & (ratio >= self.medium),
            "TRAFFIC_SPIKE",
            severity,
            ratio,
            mean,
            description,
        )


@dataclass(frozen=True)
class NewConnection:
    """Flags a connection's first sample with enough history to evaluate, if it exceeds `min_bytes`."""

    min_bytes: int = 1_000
    after_samples: int = MIN_HISTORY

    def finding(self) -> Column:
        is_new = (col("sample_count") == self.after_samples) & (
            col("bytes") > self.min_bytes
        )
        description = format_string(NEW_CONNECTION_TEMPLATE, *CONNECTION)
        return anomaly_when(
            is_new, "NEW_CONNECTION", "LOW", lit(1.0), lit(0.0), description
        )


@dataclass(frozen=True)
class Drop:
    """Flags byte counts below `fraction` of the mean on connections whose mean exceeds `min_mean`."""

    min_mean: float = 1_000.0
    fraction: float = 0.1

    def finding(self) -> Column:
        mean, current = col("avg_bytes"), col("bytes")
        is_drop = (mean > self.min_mean) & (current < mean * self.fraction)
        description = format_string(DROP_TEMPLATE, current, mean)
        return anomaly_when(
            is_drop,
            "TRAFFIC_DROP",
            "MEDIUM",
            mean / greatest(current, lit(1)),
            mean,
            description,
        )


@dataclass(frozen=True)
class HighTraffic:
    """Flags byte counts whose z-score exceeds `min_score`. Samples with a zero-variance history are skipped."""

    min_score: float = 0.5

    def finding(self) -> Column:
        mean = col("avg_bytes")
        # Round before comparing so that floating-point error cannot flip a score that is exactly on a threshold.
        score = F.round(try_divide(col("bytes") - mean, "stddev_bytes"), 6)
        severity = (
            when(score >= 4, "CRITICAL")
            .when(score >= 3, "HIGH")
            .when(score >= 2, "MEDIUM")
            .otherwise("LOW")
        )
        description = format_string(HIGH_TRAFFIC_TEMPLATE, score, "bytes", mean)
        return anomaly_when(
            score > self.min_score, "HIGH_TRAFFIC", severity, score, mean, description
        )


STANDARD_RULES = (Spike(), NewConnection(), Drop())


def apply_rules(
    baselines: DataFrame,
    time_col: str,
    rules: Sequence[Rule],
    min_history: int = MIN_HISTORY,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Return one row per `rolling_baseline` sample and matching rule, with `kept` columns. Rules are independent."""
    eligible = baselines.filter(col("sample_count") >= min_history)
    anomalies = eligible.select(
        time_col, *CONNECTION, inline(array(*(rule.finding() for rule in rules))), *kept
    )
    return anomalies.filter(col("anomaly_type").isNotNull())


def detect_anomalies(
    samples: DataFrame,
    time_col: str,
    rules: Sequence[Rule] = STANDARD_RULES,
    history_size: int = HISTORY_SIZE,
) -> DataFrame:
    """Compare each sample with its connection's rolling baseline, evaluating all rules in a single pass."""
    return apply_rules(
        rolling_baseline(samples, time_col, history_size), time_col, rules
    )


def as_stored_anomalies(anomalies: DataFrame, time_col: str) -> DataFrame:
    """Add the table's record and detection timestamps, both set to the event time so replays are deterministic."""
    return anomalies.withColumns(
        {"record_timestamp": col(time_col), "detection_time": col(time_col)}
    )


def alert_line() -> Column:
    """Format a stored anomaly as a monitoring alert message."""
    details = (
        "description",
        "anomaly_score",
        "current_value",
        "baseline_value",
        unix_millis("detection_time"),
    )
    return format_string(
        ALERT_TEMPLATE, "severity", "anomaly_type", *CONNECTION, *details
    )


def alert_lines(anomalies: DataFrame) -> DataFrame:
    """Return one `alert_line` message per stored anomaly."""
    return anomalies.select(alert_line().alias("alert_line"))


def spike_threshold_sweep(
    samples: DataFrame,
    time_col: str,
    history_sizes: Sequence[int] = (5, 10, 20),
    thresholds: Sequence[int] = (2, 3, 4, 5, 10),
) -> DataFrame:
    """Count the spikes and affected subscribers for each combination of history size and threshold.

    Each combination is computed as a column in a single pass, so the samples are neither duplicated nor rescanned.
    """

    def compute_ratios(window: WindowSpec) -> dict[str, Column]:
        eligible = history_length(window, MIN_HISTORY) == MIN_HISTORY
        means = {size: history_mean("bytes", window, size) for size in history_sizes}
        return {
            f"ratio_{size}": when(eligible & (mean > 0), col("bytes") / mean)
            for size, mean in means.items()
        }

    param_grid = [
        (size, threshold) for size in history_sizes for threshold in thresholds
    ]
    scored = add_rolling_metrics(
        samples, CONNECTION, time_col, max(MIN_HISTORY, *history_sizes), compute_ratios
    )
    per_subscriber = scored.groupBy("subscriber").agg(
        *(count(f"ratio_{size}").alias(f"judged_{size}") for size in history_sizes),
        *(
            count_if(col(f"ratio_{size}") >= threshold).alias(f"spikes_{index}")
            for index, (size, threshold) in enumerate(param_grid)
        ),
    )
    outcomes = [
        struct(
            lit(size).alias("history_size"),
            lit(threshold).alias("threshold"),
            or_default(F.sum(f"judged_{size}"), 0).alias("judged"),
            or_default(F.sum(f"spikes_{index}"), 0).alias("spikes"),
            count_if(col(f"spikes_{index}") > 0).alias("affected_subscribers"),
        )
        for index, (size, threshold) in enumerate(param_grid)
    ]
    return per_subscriber.agg(array(*outcomes).alias("outcomes")).select(
        inline("outcomes")
    )


def with_destination_context(
    anomalies: DataFrame, global_stats: DataFrame
) -> DataFrame:
    """As-of join each anomaly to the second party's network-wide load, to distinguish local from global spikes."""
    load = struct("bytes", "packets", "record_timestamp").alias("_load")
    history = global_stats.select(
        "second_party", col("record_timestamp").alias("detection_time"), load
    )
    context = {
        "context_timestamp": col("_load.record_timestamp"),
        "context_packets": col("_load.packets"),
        "context_bytes": col("_load.bytes"),
    }
    return (
        as_of_join(anomalies, history, "second_party", "detection_time", "_load")
        .withColumns(context)
        .drop("_load")
    )
