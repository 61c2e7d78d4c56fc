"""Publish packets from sniffer logs to the packet topic."""

from collections import Counter
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from wiretone.operators.capture import packets_to_publish
from wiretone.operators.messages import encode_messages
from wiretone.sources.topics import KafkaTopic, LineFolder, read_capture_logs
from wiretone.streaming.runs import StreamRun


def publish_captures(
    run: StreamRun,
    log_dir: str,
    topic: KafkaTopic | LineFolder,
    reverse_dns_df: DataFrame,
    excluded_hosts: Collection[str] = (),
) -> Counter[str]:
    """Publish one flat JSON message per packet in `log_dir`, skipping non-packet lines.

    Logs the `lines_read` and `packets_sent` metrics for each batch and returns their totals for the run.
    """
    lines_df = read_capture_logs(
        run.spark, log_dir, streaming=True, batch_bytes=run.batch_bytes
    )
    lines_df = lines_df.observe("read", count("*").alias("lines_read"))
    messages_df = encode_messages(
        packets_to_publish(lines_df, reverse_dns_df, excluded_hosts)
    )
    with run:
        run.start(
            "publish",
            topic.writer(messages_df.observe("sent", count("*").alias("packets_sent"))),
        )
    return run.counts
