"""Graph analysis of internal traffic between subscribers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
)

from wiretone.functions.text import or_default
from wiretone.operators.reports import filter_lookback, filter_equal
from wiretone.plans.graphs import connected_components, nearest_origins
from wiretone.plans.lookups import lookup_join
from wiretone.plans.workspace import materialize
from wiretone.schemas import CONNECTION, UNKNOWN


def registered_subscribers(subscribers: DataFrame) -> DataFrame:
    """Return the distinct subscribers in the registry, excluding the `UNKNOWN` placeholder."""
    return (
        subscribers.filter(col("subscriber") != UNKNOWN).select("subscriber").distinct()
    )


def internal_links(stats: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Return one undirected edge, with `a` < `b`, per pair of registered subscribers that exchanged traffic."""
    edges = stats.select(
        least(*CONNECTION).alias("a"), greatest(*CONNECTION).alias("b")
    )
    edges = edges.filter(col("a") != col("b")).distinct()
    for side, other_side in (("a", "b"), ("b", "a")):
        members = registered_subscribers(subscribers).select(
            col("subscriber").alias(side), lit(True).alias("is_member")
        )
        edges = (
            lookup_join(edges, members, [side], spread_by=[other_side], salts=4)
            .filter("is_member")
            .drop("is_member")
        )
    return edges


def subscriber_groups(stats: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Return each subscriber's connected component (named after its smallest member), component size and peer count."""
    edges = materialize(internal_links(stats, subscribers), "internal-links")
    components = connected_components(edges)
    degrees = (
        edges.select(explode(array("a", "b")).alias("subscriber"))
        .groupBy("subscriber")
        .count()
    )
    group_sizes = components.groupBy(col("root").alias("group_name")).agg(
        (count("*") + 1).alias("group_size")
    )
    memberships = (
        registered_subscribers(subscribers)
        .join(components.withColumnRenamed("node", "subscriber"), "subscriber", "left")
        .join(degrees, "subscriber", "left")
        .withColumn("group_name", coalesce("root", "subscriber"))
    )
    return lookup_join(
        memberships, group_sizes, ["group_name"], spread_by=["subscriber"], salts=4
    ).select(
        "subscriber",
        "group_name",
        or_default("group_size", 1).alias("group_size"),
        or_default("count", 0).alias("peers"),
    )


def anomaly_exposure(
    anomalies: DataFrame,
    stats: DataFrame,
    subscribers: DataFrame,
    hours: float = 1,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return subscribers reachable from one with a critical anomaly in the last `hours`, with the shortest distance."""
    critical = filter_equal(
        filter_lookback(anomalies, hours, as_of, "detection_time", include_start=False),
        severity="CRITICAL",
    )
    origins = registered_subscribers(subscribers).join(
        critical.select("subscriber").distinct(), "subscriber", "left_semi"
    )
    exposed = nearest_origins(
        internal_links(stats, subscribers),
        origins.withColumnRenamed("subscriber", "node"),
    )
    return exposed.withColumnRenamed("node", "subscriber")
