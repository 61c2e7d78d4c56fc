"""Tests for stored tables, the shared checkpoint directory and batch table maintenance jobs."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from tests.builders import (
    make_anomaly,
    timestamp_at,
    make_df,
    make_packet,
    packets,
    get_physical_plan,
    collect_dicts,
    registry,
    make_subscriber_stat,
    stats,
    values,
)
from tests.comparison import assert_same_rows
from wiretone import schemas
from wiretone.jobs import daily
from wiretone.jobs.backfill import backfill
from wiretone.jobs.compaction import compact_stats
from wiretone.operators.baselines import stored_samples
from wiretone.operators.estimates import bytes_quantiles, destination_reach
from wiretone.operators.reports import subscriber_summary
from wiretone.plans import workspace
from wiretone.sources import tables as storage
from wiretone.sources.corrections import aggregate_merge
from wiretone.sources.datasets import (
    database_traffic_tables,
    load_table,
    open_stored_table,
    traffic_tables,
)
from wiretone.sources.tables import Batch, FileTable

DAY = 86_400


def assert_readable_as_parquet(table: FileTable) -> None:
    """Delete superseded directories and assert that a plain Parquet read returns the table's rows."""
    expected = table.read().toArrow()
    for directory in table.superseded():
        shutil.rmtree(directory)
    assert_same_rows(table.spark.read.parquet(table.path).drop("load"), expected)
    assert_same_rows(table.read(), expected)


def test_batch_appends_are_idempotent_per_writer(spark, tmp_path):
    table = open_stored_table(spark, tmp_path, "subscriber_stats")
    for size, batch in enumerate(
        [
            Batch("a", 0),
            Batch("a", 0),
            Batch("a", 1),
            Batch("a", 0),
            Batch("b", 0),
            None,
        ]
    ):
        table.append(stats(spark, [make_subscriber_stat(0, size)]), batch)
    assert values(table.read(), "bytes") == [(0,), (2,), (4,), (5,)]


def test_concurrent_appends_and_consolidation_preserve_committed_rows(spark, tmp_path):
    def write_batches(writer_id: int) -> None:
        table = open_stored_table(spark, tmp_path, "subscriber_stats")
        for batch_id in range(5):
            table.append(
                stats(spark, [make_subscriber_stat(0, 5 * writer_id + batch_id)]),
                Batch(f"writer{writer_id}", batch_id),
            )
            if writer_id == 0:
                table.consolidate(min_loads=2)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write_batches, range(4)))
    assert values(load_table(spark, tmp_path, "subscriber_stats"), "bytes") == [
        (size,) for size in range(20)
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = open_stored_table(spark, tmp_path, "subscriber_stats")
    table.append(
        stats(spark, [make_subscriber_stat(0, 1), make_subscriber_stat(DAY, 2)])
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.rewrite(lambda df: df.withColumn("bytes", raise_error("disk on fire")))
    assert values(table.read(), "bytes") == [(1,), (2,)]
    table.replace(stats(spark, [make_subscriber_stat(DAY, 3)]), ["2025-03-11"])
    assert values(table.read(), "bytes", "record_date") == [
        (1, date(2025, 3, 10)),
        (3, date(2025, 3, 11)),
    ]
    assert_readable_as_parquet(table)


def test_uncommitted_writes_are_ignored_and_can_be_retried(spark, tmp_path):
    table = open_stored_table(spark, tmp_path, "subscriber_stats")
    table.append(
        stats(spark, [make_subscriber_stat(0, 1), make_subscriber_stat(DAY, 2)])
    )
    existing_markers = set(tmp_path.glob("*/*/_SUCCESS"))

    def apply_writes() -> None:
        table.replace(stats(spark, [make_subscriber_stat(0, 3)]), ["2025-03-10"])
        table.append(stats(spark, [make_subscriber_stat(60, 4)]), Batch("stream", 0))
        table.correct(stats(spark, [make_subscriber_stat(DAY, 5)]), Batch("stream", 0))

    apply_writes()
    for marker in set(tmp_path.glob("*/*/_SUCCESS")) - existing_markers:
        marker.unlink()
    assert values(table.read(), "bytes") == [(1,), (2,)] and not table.has_applied(
        Batch("stream", 0)
    )
    apply_writes()
    assert values(load_table(spark, tmp_path, "subscriber_stats"), "bytes") == [
        (3,),
        (4,),
        (7,),
    ]


def test_rewrite_preserves_concurrent_writes_and_partition_overwrites(spark, tmp_path):
    table = open_stored_table(spark, tmp_path, "subscriber_stats")
    table.append(
        stats(spark, [make_subscriber_stat(0, 1), make_subscriber_stat(DAY, 2)])
    )

    def multiply_with_concurrent_writes(df):
        table.replace(stats(spark, [make_subscriber_stat(DAY, 3)]), ["2025-03-11"])
        table.append(stats(spark, [make_subscriber_stat(60, 4)]))
        table.correct(stats(spark, [make_subscriber_stat(0, 5)]))
        return df.withColumn("bytes", col("bytes") * 100)

    table.rewrite(multiply_with_concurrent_writes)
    assert values(table.read(), "bytes") == [(3,), (4,), (105,)]


def test_reads_are_snapshot_isolated_from_corrections_and_rewrites(spark, tmp_path):
    table = open_stored_table(spark, tmp_path, "subscriber_stats")
    table.append(
        stats(spark, [make_subscriber_stat(60, 1), make_subscriber_stat(120, 2)])
    )
    reports = []
    for apply_change in (
        lambda: table.correct(stats(spark, [make_subscriber_stat(60, 4)])),
        lambda: compact_stats(spark, tmp_path, timestamp_at(DAY)),
    ):
        reports.append(
            subscriber_summary(
                load_table(spark, tmp_path, "subscriber_stats"), as_of=timestamp_at(600)
            )
        )
        apply_change()
    reports.append(subscriber_summary(table.read(), as_of=timestamp_at(600)))
    table.replace(stats(spark, []))
    assert [
        values(report_df, "total_bytes", "connection_count") for report_df in reports
    ] == [[(3, 2)], [(7, 2)], [(7, 2)]]


def test_corrections_affect_only_matching_rows_and_skip_join_for_other_partitions(
    spark, tmp_path
):
    table = open_stored_table(spark, tmp_path, "subscriber_stats")
    table.append(
        stats(
            spark,
            [
                make_subscriber_stat(60, 1),
                make_subscriber_stat(120, 2),
                make_subscriber_stat(120, 2),
                make_subscriber_stat(DAY, 8),
            ],
        )
    )
    table.correct(
        stats(
            spark,
            [
                make_subscriber_stat(60, 4) | {"last_seen": timestamp_at(59.5)},
                make_subscriber_stat(180, 16),
            ],
        )
    )
    expected = [
        (2, timestamp_at(119)),
        (2, timestamp_at(119)),
        (5, timestamp_at(59.5)),
        (8, timestamp_at(DAY - 1)),
        (16, timestamp_at(179)),
    ]
    assert values(table.read(), "bytes", "last_seen") == expected
    assert "Join" in get_physical_plan(
        table.read()
    ) and "Join" not in get_physical_plan(table.read(["2025-03-11"]))
    table.consolidate(min_loads=2)
    assert values(
        table.read(), "bytes", "last_seen"
    ) == expected and "Join" not in get_physical_plan(table.read())
    assert_readable_as_parquet(table)


def test_anomaly_retractions_and_inserts_apply_in_any_order(spark, tmp_path):
    table = open_stored_table(spark, tmp_path, "traffic_anomalies")
    weighted_rows = []
    table.append(
        make_df(
            spark,
            table.schema,
            [make_anomaly(60), make_anomaly(120), make_anomaly(180)],
        )
    )
    for seconds, size, weight in [
        (60, 600, -1),
        (60, 700, 1),
        (120, 500, -1),
        (60, 500, -1),
        (60, 600, 1),
    ]:
        weighted_rows.append(make_anomaly(seconds, current_value=size, weight=weight))
    for changes in (weighted_rows[:3], weighted_rows[3:]):
        table.correct(
            make_df(spark, schemas.struct(table.schema, table.merge.marks), changes)
        )
    assert values(table.read(), "record_timestamp", "current_value") == [
        (timestamp_at(60), 700),
        (timestamp_at(180), 500),
    ]


def test_consolidation_preserves_rows_and_applied_batches(spark, tmp_path):
    table = open_stored_table(spark, tmp_path, "subscriber_stats")
    for batch_id in range(3):
        table.append(
            stats(
                spark, [make_subscriber_stat(0), make_subscriber_stat(DAY * batch_id)]
            ),
            Batch("stream", batch_id),
        )
    expected = table.read().toArrow()
    table.consolidate(min_loads=2)
    assert_readable_as_parquet(table)
    assert len(table.read().inputFiles()) == 3 and all(
        table.has_applied(Batch("stream", n)) for n in range(3)
    )
    assert_same_rows(table.read(), expected)


def test_upserts_are_idempotent_and_periodically_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "BATCHES_PER_FOLD", 16)
    schema = schemas.struct(name=schemas.TEXT, total=schemas.LONG)
    table = FileTable(
        spark,
        tmp_path / "with space",
        schema,
        merge=aggregate_merge(["name"], total=F.sum),
    )
    for batch_id, names in enumerate(["z", "ab", "a", "ac", "a", "b"] * 3):
        batch_df = make_df(
            spark, schema, [{"name": name, "total": 1} for name in names]
        ).coalesce(1)
        for _ in range(2):
            table.upsert(batch_df, Batch("counter", batch_id))
    assert values(table.read(), "name", "total") == [
        ("a", 12),
        ("b", 6),
        ("c", 3),
        ("z", 3),
    ]
    assert len(table.read().inputFiles()) == 3 and len(table.superseded()) == 16


def test_jdbc_append_writes_only_schema_columns():
    mock_df = Mock()
    database_traffic_tables({"url": "jdbc:example:stats"}).global_stats.append(mock_df)
    mock_df.select.assert_called_once_with(schemas.GLOBAL_STATS.names)
    expected_options = {
        "format": "jdbc",
        "mode": "append",
        "dbtable": "global_stats",
        "url": "jdbc:example:stats",
    }
    mock_df.select().write.save.assert_called_once_with(**expected_options)


def test_jdbc_appends_late_totals_and_writes_anomaly_corrections_to_separate_table():
    mock_df = Mock()
    tables = database_traffic_tables({"url": "jdbc:example:stats"})
    tables.global_stats.correct(mock_df)
    tables.traffic_anomalies.correct(mock_df)
    mock_df.select.assert_called_with([*schemas.TRAFFIC_ANOMALIES.names, "weight"])
    written_tables = [
        call.kwargs["dbtable"] for call in mock_df.select().write.save.call_args_list
    ]
    assert written_tables == ["global_stats", "traffic_anomalies_corrections"]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = workspace.materialize(spark.range(1).coalesce(1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_staging_cleans_up_only_its_own_directory(spark):
    materialized_df = workspace.materialize(spark.range(2), "numbers")
    existing_paths = set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())
    with workspace.staged(spark.range(3), "numbers") as staged_df:
        assert staged_df.count() == 3
    assert (
        set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir()) == existing_paths
        and materialized_df.count() == 2
    )


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_backfill_overwrites_rows_after_cutoff_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    tables = traffic_tables(spark, tmp_path)
    existing_rows = [
        make_subscriber_stat(-DAY, 1),
        make_subscriber_stat(120, 2),
        make_subscriber_stat(120, 2),
        make_subscriber_stat(121, 3),
        make_subscriber_stat(9 * DAY, 4),
    ]
    tables.subscriber_stats.append(stats(spark, existing_rows))
    archived_df = packets(
        spark,
        [
            make_packet(0),
            make_packet(60),
            make_packet(120),
            make_packet(180.5, frame_len=500),
        ],
    )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(
            tables.global_stats, "_write", Mock(side_effect=OSError("stopped"))
        )
        backfill(archived_df, registry(spark), tables, timestamp_at(120))
    backfill(archived_df, registry(spark), tables, timestamp_at(120))

    assert values(
        tables.subscriber_stats.read(), "record_timestamp", "bytes", "last_seen"
    ) == [
        (timestamp_at(-DAY), 1, timestamp_at(-DAY - 1)),
        (timestamp_at(120), 2, timestamp_at(119)),
        (timestamp_at(120), 2, timestamp_at(119)),
        (timestamp_at(180), 100, timestamp_at(120)),
        (timestamp_at(240), 500, timestamp_at(180)),
    ]
    assert values(tables.traffic_anomalies.read(), "detection_time", "severity") == [
        (timestamp_at(240), "CRITICAL")
    ]
    assert values(tables.global_stats.read(), "record_timestamp") == [
        (timestamp_at(end),) for end in range(150, 781, 30)
    ]
    for table in tables:
        assert_readable_as_parquet(table)


def test_compaction_preserves_total_bytes_and_is_idempotent_and_incremental(
    spark, tmp_path
):
    table = open_stored_table(spark, tmp_path, "subscriber_stats")
    table.append(
        stats(
            spark,
            [
                make_subscriber_stat(60, 1),
                make_subscriber_stat(60, 2),
                make_subscriber_stat(1_800, 4),
                make_subscriber_stat(3_599, 8),
                make_subscriber_stat(DAY, 16),
            ],
        )
    )
    compacted_df = compact_stats(spark, tmp_path, timestamp_at(1_800))
    columns = "record_timestamp", "grain", "bytes", "source_rows"
    assert values(compacted_df, *columns)[:2] == [
        (timestamp_at(0), "hour", 3, 2),
        (timestamp_at(1_800), "minute", 4, 1),
    ]

    files = set(table.read().inputFiles())
    assert_same_rows(compact_stats(spark, tmp_path, timestamp_at(1_800)), compacted_df)
    assert set(table.read().inputFiles()) == files

    recompacted_df = compact_stats(spark, tmp_path, timestamp_at(7_200))
    assert values(recompacted_df, *columns) == [
        (timestamp_at(0), "hour", 15, 4),
        (timestamp_at(DAY), "minute", 16, 1),
    ]
    assert values(load_table(spark, tmp_path, "subscriber_stats"), "bytes") == [
        (15,),
        (16,),
    ]
    assert_readable_as_parquet(table)


def test_hourly_rollups_are_excluded_from_baselines_and_preserve_summaries(
    spark, tmp_path
):
    table = open_stored_table(spark, tmp_path, "subscriber_stats")
    table.append(stats(spark, [make_subscriber_stat(600 * i) for i in range(15)]))
    expected_summary = subscriber_summary(
        table.read(), as_of=timestamp_at(DAY)
    ).toArrow()
    compact_stats(spark, tmp_path, timestamp_at(7_200))
    compacted_df = load_table(spark, tmp_path, "subscriber_stats")
    assert_same_rows(
        subscriber_summary(compacted_df, as_of=timestamp_at(DAY)), expected_summary
    )
    assert values(stored_samples(compacted_df), "bytes") == [(100,)] * 3
    assert values(bytes_quantiles(compacted_df), "p99_bytes") == [(100,)]


def test_inventory_does_not_double_count_when_reprocessing_days_with_late_rows(
    spark, tmp_path
):
    future_last_seen_row = make_subscriber_stat(5, 1) | {
        "last_seen": timestamp_at(9 * DAY)
    }
    rows = [
        future_last_seen_row,
        make_subscriber_stat(DAY, 4),
        make_subscriber_stat(5, 2),
        make_subscriber_stat(3 * DAY, 8),
        make_subscriber_stat(7, 16, second_party="once"),
    ]
    inventory = daily.ConnectionInventory(spark, tmp_path)
    inventory.update(
        stats(
            spark,
            [*rows[:2], make_subscriber_stat(9, second_party="later backfilled away")],
        )
    )
    for days in ([10], [13], [10, 13], [13]):
        inventory.fold(date(2025, 3, 11))
        inventory.update(stats(spark, rows), [date(2025, 3, day) for day in days])
    recurring_connection, one_off_connection = collect_dicts(
        inventory.read().drop("subscriber"), "second_party"
    )
    assert list(recurring_connection.values()) == [
        "far.example",
        timestamp_at(5),
        timestamp_at(9 * DAY),
        15,
        4,
        3,
    ]
    assert list(one_off_connection.values()) == [
        "once",
        timestamp_at(7),
        timestamp_at(6),
        16,
        1,
        1,
    ]
    assert all(
        "/folded/" in file or "2025-03-13" in file
        for file in inventory.read().inputFiles()
    )


def test_destination_reach_supports_any_date_range(spark, tmp_path):
    rows = [
        make_subscriber_stat(day * DAY, subscriber=name)
        for day, name in ((0, "ada"), (0, ""), (1, "ada"), (2, "bo"))
    ]
    summary_table = daily.get_reach_summary_table(spark, tmp_path / "reach")
    for new_rows in (rows[1:], rows[:1], []):
        open_stored_table(spark, tmp_path, "subscriber_stats").append(
            stats(spark, new_rows)
        )
        daily.update_reach_summaries(
            summary_table, load_table(spark, tmp_path, "subscriber_stats")
        )
    columns = "total_bytes", "unique_subscribers"
    assert values(destination_reach(summary_table.read()), *columns) == [(400, 3)]
    assert values(
        destination_reach(summary_table.read(["2025-03-10", "2025-03-11"])), *columns
    ) == [(300, 2)]
