"""Streaming jobs that maintain cumulative totals over the packet stream."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from wiretone.operators import totals
from wiretone.operators.attribution import attribute_first_match
from wiretone.operators.messages import parse_packets
from wiretone.operators.rollups import packet_bytes
from wiretone.plans.lookups import lookup_join
from wiretone.plans.workspace import run_concurrently
from wiretone.schemas import LONG, PACKETS, TEXT, TIME, struct
from wiretone.sources.corrections import aggregate_merge, last_value_by
from wiretone.sources.registry import read_registry
from wiretone.sources.tables import Batch, FileTable, Sink
from wiretone.sources.topics import Topic
from wiretone.streaming.runs import StreamRun

COUNTERS = struct(packet_count=LONG, total_bytes=LONG)
_LAST_SEEN_FIELDS = struct(last_seen=TIME, source_hostname=TEXT, dest_hostname=TEXT)
_PACKET_DETAILS_SCHEMA = struct(struct(traffic_type=TEXT), _LAST_SEEN_FIELDS)
SUBSCRIBER_TOTALS_SCHEMA = struct(
    struct(message_id=LONG, subscriber=TEXT, protocol=TEXT, traffic_type=TEXT),
    COUNTERS,
    _LAST_SEEN_FIELDS,
)
PROTOCOL_TOTALS_SCHEMA = struct(
    struct(message_id=LONG, aggregation_type=TEXT, protocol=TEXT),
    COUNTERS,
    last_seen=TIME,
)
LATEST_TOTALS_SCHEMA = struct(
    struct(subscriber=TEXT, protocol=TEXT),
    COUNTERS,
    _PACKET_DETAILS_SCHEMA,
    arrival_time=TIME,
    seq=LONG,
)


def get_json_sinks(spark: SparkSession, path: str) -> tuple[FileTable, FileTable]:
    """Return the JSON Lines sinks under `path` for the per-subscriber and per-protocol totals."""
    return (
        FileTable(
            spark, f"{path}/by_subscriber", SUBSCRIBER_TOTALS_SCHEMA, file_format="json"
        ),
        FileTable(
            spark, f"{path}/by_protocol", PROTOCOL_TOTALS_SCHEMA, file_format="json"
        ),
    )


def stream_running_totals(
    run: StreamRun,
    topic: Topic,
    registry_path: str,
    subscriber_sink: Sink,
    protocol_sink: Sink,
) -> None:
    """Emit running totals by (subscriber, protocol) and by protocol for every packet from the start of the topic.

    Traffic is heavily skewed toward one protocol, so a per-key stateful operator would send most of each batch to one
    task. Instead, a streaming aggregation maintains the totals, and its updates are unioned with each batch's packets.
    The per-packet running sums are then computed across all tasks.
    """
    subscribers = run.snapshot(read_registry(run.spark, registry_path))

    def write_batch(rows: DataFrame, batch: Batch) -> None:
        run_concurrently(
            run.spark,
            partial(
                _write_running_totals,
                rows,
                totals.SUBSCRIBER_KEYS,
                totals.running_subscriber_totals,
                subscriber_sink,
                batch,
            ),
            partial(
                _write_running_totals,
                rows,
                totals.PROTOCOL_KEYS,
                totals.running_protocol_totals,
                protocol_sink,
                batch,
            ),
        )

    messages_df = topic.read(run.spark, batch_bytes=run.batch_bytes)
    required_cols = (
        "message_id",
        "arrival_time",
        "event_time",
        "frame_len",
        *totals.SUBSCRIBER_KEYS,
        *_PACKET_DETAILS_SCHEMA.names,
    )
    packets_df = totals.prepare_for_totals(
        attribute_first_match(parse_packets(messages_df), subscribers)
    ).select(*required_cols)
    # A null subscriber marks the rollup across all subscribers.
    exploded_df = packets_df.withColumn(
        "subscriber", explode(array("subscriber", lit(None)))
    )
    totals_df = exploded_df.groupBy(*totals.SUBSCRIBER_KEYS).agg(
        *_build_packet_aggregations()
    )
    with run:
        combined_df = packets_df.unionByName(totals_df, allowMissingColumns=True)
        run.each_staged_batch(
            "running-totals", combined_df, write_batch, output_mode="update"
        )


def _write_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    sum_up: Callable[..., DataFrame],
    feed: Sink,
    batch: Batch,
) -> None:
    """Write per-packet running totals, starting from the cumulative totals minus this batch's contribution."""
    if feed.has_applied(batch):
        return
    is_packet = col("packet_count").isNull()
    packets_df = rows.filter(is_packet).drop(*COUNTERS.names)
    totals_df = rows.filter(
        ~is_packet & (col("subscriber").isNotNull() == ("subscriber" in keys))
    )
    signed_counts_df = totals_df.select(*keys, *COUNTERS.names).union(
        packets_df.select(*keys, lit(-1), -packet_bytes().cast(LONG))
    )
    prior_totals_df = signed_counts_df.groupBy(*keys).agg(
        F.struct(*_sum_counters()).alias("before")
    )
    batch_totals_df = lookup_join(
        sum_up(packets_df, "message_id"),
        prior_totals_df,
        keys,
        spread_by=["message_id"],
    )
    feed.append(
        batch_totals_df.withColumns(
            {name: col(name) + col("before")[name] for name in COUNTERS.names}
        ),
        batch,
    )


def get_latest_totals_table(spark: SparkSession, path: str) -> FileTable:
    """Return the target table for `stream_latest_totals`."""
    last_packet_aggs = dict.fromkeys(
        [*_PACKET_DETAILS_SCHEMA.names, "arrival_time", "seq"],
        last_value_by("arrival_time", "seq"),
    )
    merge = aggregate_merge(
        totals.SUBSCRIBER_KEYS,
        **dict.fromkeys(COUNTERS.names, F.sum),
        **last_packet_aggs,
    )
    return FileTable(spark, path, LATEST_TOTALS_SCHEMA, merge=merge)


def stream_latest_totals(
    run: StreamRun, packet_folder: str, subscribers: DataFrame, target: FileTable
) -> None:
    """Upsert one row per subscriber and protocol with its totals and the details of its latest packet by arrival."""

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        increments_df = target.typed(
            batch_df.withColumns(
                {"packet_count": lit(1), "total_bytes": packet_bytes()}
            )
        )
        target.upsert(target.merge.combine(increments_df), batch)

    packets_df = totals.prepare_for_totals(
        attribute_first_match(run.read_parquet(packet_folder, PACKETS), subscribers)
    )
    with run:
        run.each_batch("latest-totals", packets_df, upsert_batch)


def _build_packet_aggregations() -> list[Column]:
    return [
        count("*").alias("packet_count"),
        F.sum(packet_bytes()).alias("total_bytes"),
    ]


def _sum_counters() -> list[Column]:
    return [F.sum(name).alias(name) for name in COUNTERS.names]
