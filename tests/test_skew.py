"""Tests for data skew: partitions stay balanced even when every row has the same key."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds

from tests.builders import START, make_packet, registry
from wiretone.operators import anomalies, attribution, baselines, totals

pytestmark = pytest.mark.usefixtures("as_if_huge")

ROWS = 20_000


def make_single_connection_packets(spark, interval_seconds: int) -> DataFrame:
    """Build packets that differ only in sequence number and timestamp."""
    timestamp = timestamp_seconds(col("id") * interval_seconds + int(START.timestamp()))
    fields = {name: lit(value) for name, value in make_packet(0).items()} | {
        "arrival_time": timestamp,
        "event_time": timestamp,
    }
    key_columns = {"subscriber": lit("ada"), "second_party": lit("far.example")}
    return (
        spark.range(ROWS)
        .withColumns(fields | key_columns)
        .withColumnRenamed("id", "seq")
    )


def check_balanced_partitions(df: DataFrame):
    """Return the rows as a pandas DataFrame, asserting the row count and that each partition holds under a third."""
    result_pdf = df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    assert len(result_pdf) == ROWS and result_pdf.task.value_counts().max() < ROWS / 3
    return result_pdf


def test_registry_lookup_handles_skew_with_duplicate_packets(spark):
    attributed_pdf = check_balanced_partitions(
        attribution.attribute_traffic(
            make_single_connection_packets(spark, 0), registry(spark)
        )
    )
    assert set(attributed_pdf.traffic_type) == {"out"}


def test_running_totals_handle_skew_with_identical_timestamps(spark):
    totals_pdf = check_balanced_partitions(
        totals.running_protocol_totals(make_single_connection_packets(spark, 0))
    )
    assert (totals_pdf.packet_count == totals_pdf.seq + 1).all() and (
        totals_pdf.total_bytes == 100 * totals_pdf.packet_count
    ).all()


def test_rolling_baseline_handles_skew(spark):
    samples = make_single_connection_packets(spark, 600).withColumn("bytes", col("seq"))
    baseline_pdf = check_balanced_partitions(
        baselines.rolling_baseline(samples, "event_time")
    ).query("seq >= 10")
    assert (baseline_pdf.avg_bytes == baseline_pdf.seq - 5.5).all()


def test_destination_context_join_handles_skew(spark):
    alerts = make_single_connection_packets(spark, 30).withColumnRenamed(
        "event_time", "detection_time"
    )
    destination_stats = make_single_connection_packets(spark, 90).withColumnsRenamed(
        {"event_time": "record_timestamp", "seq": "packets", "frame_len": "bytes"}
    )
    joined_pdf = check_balanced_partitions(
        anomalies.with_destination_context(alerts, destination_stats)
    )
    assert (joined_pdf.context_packets == joined_pdf.seq // 3).all()
