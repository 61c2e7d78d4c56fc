"""Tests that monitors list only unprocessed batches while the archive remains complete and readable."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import message, make_messages, make_packet, packets, values
from tests.deliveries import FailOnceSink
from wiretone.sources.datasets import traffic_tables
from wiretone.sources.topics import MessageFolder
from wiretone.streaming import archive
from wiretone.streaming.monitor import monitor_mac_traffic
from wiretone.streaming.runs import Mode, StreamRun


def write_input_batch(spark, tmp_path, minute):
    messages_df = make_messages(
        spark, [message(make_packet(60 * minute, frame_len=minute + 1))]
    )
    messages_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "inbox"))


def monitor(run, tmp_path, tables):
    monitor_mac_traffic(
        run, MessageFolder(str(tmp_path / "inbox")), tmp_path / "archive", tables
    )


def collect_sorted_values(df, column):
    return sorted(value for (value,) in values(df, column))


def test_batch_stays_open_until_all_queries_commit(spark, tmp_path):
    tables = traffic_tables(spark, tmp_path)
    failing_tables = tables._replace(global_stats=FailOnceSink(tables.global_stats))
    write_input_batch(spark, tmp_path, 4)
    with pytest.raises(StreamingQueryException, match="power cut"):
        monitor(
            StreamRun(spark, tmp_path / "checkpoint", Mode.FINISH),
            tmp_path,
            failing_tables,
        )
    assert not list(tmp_path.glob("archive/load=*"))
    before_restart_df = archive.read_archive(spark, tmp_path / "archive")

    monitor(
        StreamRun(spark, tmp_path / "checkpoint", Mode.FINISH), tmp_path, failing_tables
    )
    assert not list(tmp_path.glob("archive/_open/load=*"))
    after_restart_df = archive.read_archive(spark, tmp_path / "archive")
    assert (
        collect_sorted_values(before_restart_df, "frame_len")
        == collect_sorted_values(after_restart_df, "frame_len")
        == [5]
    )
    assert (
        collect_sorted_values(tables.global_stats.read(), "bytes")
        == collect_sorted_values(tables.subscriber_stats.read(), "bytes")
        == [5]
    )


def test_running_monitor_finalizes_batches_and_resumes_without_data_loss(
    spark, tmp_path
):
    tables = traffic_tables(spark, tmp_path)
    run = StreamRun(spark, tmp_path / "checkpoint", interval_seconds=1)
    write_input_batch(spark, tmp_path, 0)
    batch_count, deadline = 1, time.monotonic() + 180
    with ThreadPoolExecutor() as pool:
        future = pool.submit(monitor, run, tmp_path, tables)
        try:
            while not (
                future.done()
                or list(tmp_path.glob("archive/load=*"))
                or time.monotonic() > deadline
            ):
                time.sleep(1)
                write_input_batch(spark, tmp_path, batch_count)
                batch_count += 1
        finally:
            run.stop()
        future.result()
    assert list(tmp_path.glob("archive/load=*")) and list(
        tmp_path.glob("archive/_open/load=*")
    )

    monitor(StreamRun(spark, tmp_path / "checkpoint", Mode.FINISH), tmp_path, tables)
    expected_sizes = list(range(1, batch_count + 1))
    assert (
        collect_sorted_values(
            archive.read_archive(spark, tmp_path / "archive"), "frame_len"
        )
        == expected_sizes
    )
    assert (
        collect_sorted_values(tables.subscriber_stats.read(), "bytes")
        == collect_sorted_values(tables.global_stats.read(), "bytes")
        == expected_sizes
    )


@pytest.mark.parametrize("is_copied_first", [False, True])
def test_batches_finalized_during_archive_read_appear_exactly_once(
    spark, tmp_path, monkeypatch, is_copied_first
):
    batch_dirs = [tmp_path / "_open" / f"load=xa-{batch_id}" for batch_id in range(3)]
    for size, batch_dir in enumerate(batch_dirs, 1):
        packets(spark, [make_packet(0, frame_len=size)]).write.parquet(str(batch_dir))
    materialize = archive.materialize
    moves_per_call = iter([[], batch_dirs[:2], []])

    def materialize_with_concurrent_moves(df, purpose):
        materialized_df = materialize(df, purpose) if is_copied_first else None
        for batch_dir in next(moves_per_call):
            batch_dir.rename(tmp_path / batch_dir.name)
        return materialized_df if is_copied_first else materialize(df, purpose)

    monkeypatch.setattr(archive, "materialize", materialize_with_concurrent_moves)
    assert collect_sorted_values(
        archive.read_archive(spark, tmp_path), "frame_len"
    ) == [1, 2, 3]
