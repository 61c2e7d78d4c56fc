"""Root cause analysis of traffic spikes and drops by device, direction and protocol."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lag, row_number, when

from wiretone.functions.text import or_default
from wiretone.operators import rollups
from wiretone.operators.anomalies import Drop, Rule, Spike, apply_rules
from wiretone.operators.attribution import user_traffic
from wiretone.operators.baselines import HISTORY_SIZE, rolling_baseline
from wiretone.plans.workspace import materialize
from wiretone.schemas import CONNECTION, UNKNOWN

CAUSE_KEYS = ("subscriber_machine", "traffic_type", "protocol")
_ANOMALY_KEYS = ("window_end", *CONNECTION, "anomaly_type")


def anomaly_causes(
    archive: DataFrame,
    subscribers: DataFrame,
    rules: Sequence[Rule] = (Spike(), Drop()),
) -> DataFrame:
    """Break down each anomaly into `current_bytes` and `baseline_bytes` per cause, and `rank` the causes.

    A cause is a (device, direction, protocol stack) combination with packets in the anomalous minute or its history.
    Rank 1 has the largest increase (decrease for a drop), with ties broken by ascending cause keys. Late and duplicate
    packets are included.

    The archive is scanned once and aggregated by minute, connection and cause. Each anomaly is then exploded into its
    eleven current and history minutes, which allows an equi-join and spreads a hot connection across its minutes.
    """
    filled_cols = {
        "subscriber_machine": or_default("subscriber_machine", UNKNOWN),
        "protocol": or_default("protocol", ""),
    }
    traffic = user_traffic(archive, subscribers).withColumns(filled_cols)
    cause_totals = rollups.with_window_bounds(
        rollups.aggregate_panes(
            traffic, [*CONNECTION, *CAUSE_KEYS], rollups.WINDOW_SECONDS
        )
    )
    cause_totals = materialize(
        cause_totals.select("window_end", *CONNECTION, *CAUSE_KEYS, "bytes"),
        "cause-minutes",
    )
    connection_totals = cause_totals.groupBy("window_end", *CONNECTION).agg(
        F.sum("bytes").alias("bytes")
    )
    baselines = rolling_baseline(
        connection_totals, "window_end", more=_current_and_history_minutes
    )
    anomalies = apply_rules(
        baselines, "window_end", rules, kept=["sample_count", "minutes"]
    )

    anomaly_minutes = anomalies.select(
        *_ANOMALY_KEYS, "sample_count", explode("minutes").alias("minute")
    )
    is_current = col("minute") == col("window_end")
    causes = (
        anomaly_minutes.join(
            cause_totals.withColumnRenamed("window_end", "minute"),
            ["minute", *CONNECTION],
        )
        .groupBy(*_ANOMALY_KEYS, *CAUSE_KEYS, "sample_count")
        .agg(
            _sum_bytes_if(is_current).alias("current_bytes"),
            _sum_bytes_if(~is_current).alias("history_bytes"),
        )
    )
    # Scale the delta by the sample count so that it stays an integer and comparisons are exact.
    scaled_delta = col("current_bytes") * col("sample_count") - col("history_bytes")
    sort_key = when(col("anomaly_type") == "TRAFFIC_DROP", scaled_delta).otherwise(
        -scaled_delta
    )
    rank = row_number().over(
        Window.partitionBy(*_ANOMALY_KEYS).orderBy(sort_key, *CAUSE_KEYS)
    )
    baseline = col("history_bytes") / col("sample_count")
    return causes.select(
        *_ANOMALY_KEYS,
        *CAUSE_KEYS,
        rank.alias("rank"),
        "current_bytes",
        baseline.alias("baseline_bytes")
    )


def _current_and_history_minutes(in_order: WindowSpec) -> dict[str, Column]:
    history = (
        lag("window_end", offset).over(in_order)
        for offset in range(1, HISTORY_SIZE + 1)
    )
    return {"minutes": array("window_end", *history)}


def _sum_bytes_if(condition: Column) -> Column:
    return F.sum(when(condition, col("bytes")).otherwise(0))
