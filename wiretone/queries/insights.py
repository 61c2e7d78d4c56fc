"""Approximate aggregations, graph analysis and machine learning on traffic data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wiretone.functions.times import as_utc
from wiretone.operators import clusters, estimates, forecasts, network, protocols
from wiretone.operators.baselines import stored_samples
from wiretone.queries.settings import (
    AS_OF,
    FORECAST_TRAINING_END,
    PROTOCOL_TRAINING_END,
)
from wiretone.sources.datasets import load_table


def approx_bytes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of bytes per connection minute for each subscriber."""
    return estimates.bytes_quantiles(load_table(spark, data_dir, "subscriber_stats"))


def approx_heavy_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the source IPs that send at least 1% of all packets, without keeping a counter for every IP."""
    return estimates.find_heavy_hitters(load_table(spark, data_dir, "packets"))


HEAVY_TALKERS_SQL = """
    SELECT source_ip, count(*) AS estimated_packets, (sum(count(*)) OVER ())::BIGINT AS total_packets
    FROM packets WHERE source_ip <> '' GROUP BY source_ip QUALIFY estimated_packets * 100 >= total_packets
"""


def subscriber_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the subscriber graph formed by internal traffic."""
    stats = load_table(spark, data_dir, "subscriber_stats")
    subscribers = load_table(spark, data_dir, "subscribers")
    return network.subscriber_groups(stats, subscribers)


_MEMBERS_AND_LINKS_SQL = """
    members AS (SELECT DISTINCT subscriber FROM subscribers WHERE subscriber <> 'unknown'),
    talks AS (SELECT subscriber AS a, second_party AS b FROM subscriber_stats
              WHERE subscriber <> second_party AND subscriber IN (FROM members) AND second_party IN (FROM members)),
    links AS (SELECT a, b FROM talks UNION SELECT b, a FROM talks)
"""
SUBSCRIBER_GROUPS_SQL = f"""
    WITH RECURSIVE {_MEMBERS_AND_LINKS_SQL},
    reach(subscriber, other) AS (
        SELECT subscriber, subscriber FROM members UNION SELECT subscriber, b FROM reach JOIN links ON a = other)
    SELECT subscriber, min(other) AS group_name, count(*) AS group_size,
           (SELECT count(*) FROM links WHERE a = subscriber) AS peers
    FROM reach GROUP BY subscriber
"""


def anomaly_exposure(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find subscribers reachable via internal traffic from a subscriber with a critical anomaly in the last hour."""
    tables = (
        load_table(spark, data_dir, name)
        for name in ("traffic_anomalies", "subscriber_stats", "subscribers")
    )
    return network.anomaly_exposure(*tables, as_of=as_of)


ANOMALY_EXPOSURE_SQL = f"""
    WITH RECURSIVE {_MEMBERS_AND_LINKS_SQL},
    exposed(subscriber, hops, origin) USING KEY (subscriber) AS (
        SELECT DISTINCT subscriber, 0, subscriber FROM traffic_anomalies
        WHERE severity = 'CRITICAL' AND subscriber IN (FROM members)
          AND detection_time > TIMESTAMPTZ '{AS_OF}' - INTERVAL 1 HOUR AND detection_time <= TIMESTAMPTZ '{AS_OF}'
        UNION ALL
        SELECT b, min(hops) + 1, min(origin) FROM exposed JOIN links ON a = subscriber
        WHERE b NOT IN (SELECT subscriber FROM recurring.exposed) GROUP BY b)
    FROM exposed
"""


def cluster_subscriber_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subscribers by their time-of-day usage patterns."""
    return clusters.cluster_usage_patterns(
        load_table(spark, data_dir, "subscriber_stats")
    )


def forecast_connection_bytes(
    spark: SparkSession, data_dir: str, train_before: datetime = FORECAST_TRAINING_END
) -> DataFrame:
    """Train a model to improve on the ten-sample mean baseline and apply it to the held-out samples."""
    return forecasts.forecast_bytes(
        stored_samples(load_table(spark, data_dir, "subscriber_stats")), train_before
    )


def classify_protocols(
    spark: SparkSession, data_dir: str, train_before: datetime = PROTOCOL_TRAINING_END
) -> DataFrame:
    """Train a classifier on ports and sizes, then predict protocol stacks for held-out and unlabeled packets."""
    packets = load_table(spark, data_dir, "packets")
    is_training = col("protocol").isNotNull() & (
        col("arrival_time") < as_utc(train_before)
    )
    model = protocols.train_protocol_model(packets.filter(is_training))
    predictions = protocols.predict_protocols(packets.filter(~is_training), model)
    return predictions.select("seq", "protocol", "predicted_protocol")
