"""Forecast a connection's traffic for its next minute using a learned baseline.

Byte counts are heavy-tailed, so a single burst inflates a simple moving average for ten samples. To be robust to such
outliers, the model is a linear regression on the log-transformed recent samples and their quartiles.
"""

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    element_at,
    expm1,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    log1p,
    size,
    sort_array,
)

from wiretone.functions.times import MICROS, as_utc, micros_between
from wiretone.operators.baselines import HISTORY_SIZE, MIN_HISTORY, history_mean
from wiretone.plans.ordered import add_rolling_metrics
from wiretone.plans.workspace import materialize
from wiretone.schemas import CONNECTION

FEATURES = (
    "last",
    "second_last",
    "third_last",
    "mean_log",
    "low",
    "median",
    "high",
    "idle_time",
)

# Upper bound on predictions in log space: the log of the maximum bigint value.
MAX_LOG_BYTES = 43.6


def forecast_bytes(samples: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Train on samples before `train_cutoff`, then predict each remaining sample that has enough history.

    Predictions use only the model and the connection's earlier samples. `baseline_bytes` is the simple moving average,
    included for comparison. With insufficient training data, predictions fall back to the history's geometric mean.
    """
    features = materialize(_build_features(samples), "forecast-examples")
    is_training = col("record_timestamp") < as_utc(train_cutoff)
    log_prediction = col("mean_log") + _fit_residual_model(features.filter(is_training))
    clamped = least(greatest(log_prediction, lit(0.0)), lit(MAX_LOG_BYTES))
    return features.filter(~is_training).select(
        "record_timestamp",
        *CONNECTION,
        "actual_bytes",
        "baseline_bytes",
        expm1(clamped).alias("predicted_bytes"),
    )


def _log_bytes(column: str) -> Column:
    return log1p(greatest(column, lit(0)))


def _build_features(samples: DataFrame) -> DataFrame:
    def build_metrics(window_spec: WindowSpec) -> dict[str, Column]:
        history_window = window_spec.rowsBetween(-HISTORY_SIZE, -1)
        return {
            "baseline_bytes": history_mean("bytes", window_spec, HISTORY_SIZE),
            "mean_log": avg("log_bytes").over(history_window),
            "logs": collect_list("log_bytes").over(history_window),
            "previous_time": lag("record_timestamp").over(window_spec),
        }

    def quantile(fraction: float) -> Column:
        return get(sort_array("logs"), floor(size("logs") * fraction).cast("int"))

    log_samples = samples.withColumn("log_bytes", _log_bytes("bytes"))
    rolling_metrics = add_rolling_metrics(
        log_samples, CONNECTION, "record_timestamp", HISTORY_SIZE, build_metrics
    )
    return rolling_metrics.filter(size("logs") >= MIN_HISTORY).select(
        "record_timestamp",
        *CONNECTION,
        col("bytes").alias("actual_bytes"),
        "baseline_bytes",
        element_at("logs", -1).alias("last"),
        element_at("logs", -2).alias("second_last"),
        element_at("logs", -3).alias("third_last"),
        "mean_log",
        quantile(0.25).alias("low"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("high"),
        log1p(micros_between("previous_time", "record_timestamp") / MICROS).alias(
            "idle_time"
        ),
    )


def _fit_residual_model(training_data: DataFrame) -> Column:
    """Fit a regression on the residual of log bytes from `mean_log`, and return its prediction as an expression."""
    if training_data.limit(len(FEATURES) + 1).count() <= len(FEATURES):
        return lit(0.0)
    labelled = training_data.withColumn(
        "label", _log_bytes("actual_bytes") - col("mean_log")
    )
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(labelled)
    model = LinearRegression(solver="normal", regParam=0.001).fit(assembled)
    return sum(
        (
            col(name) * float(weight)
            for name, weight in zip(FEATURES, model.coefficients)
        ),
        model.intercept,
    )
