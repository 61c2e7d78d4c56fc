"""End-to-end tests that chain jobs through the CLI, as in a real deployment."""

import json
import shutil

from tests.builders import (
    make_packet,
    packets,
    registry,
    make_sine_wave,
    values,
    wave_file,
)
from wiretone.cli import main
from wiretone.sources.datasets import load_table
from wiretone.sources.registry import write_registry
from wiretone.streaming.totals import get_json_sinks


def run(command: str, **options: object) -> None:
    main(
        [
            *command.split("|"),
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_capture_logs_to_dashboard_pipeline(spark, data_dir, tmp_path, capsys):
    layers = {
        "frame": {"frame_frame_len": "768"},
        "ip": {"ip_ip_src": "10.9.9.1", "ip_ip_dst_host": "far.example"},
    }
    (tmp_path / "logs").mkdir()
    line = json.dumps({"timestamp": "1741564800000", "layers": layers})
    (tmp_path / "logs" / "radio.log").write_text(f"{line}\n{line}\n")
    (tmp_path / "devices.json").write_text(
        json.dumps({"10.9.9.1": {"subscriber": "ada"}})
    )
    shutil.copy(f"{data_dir}/reverse_dns.parquet", tmp_path)
    stream_options = {"topic": tmp_path / "topic", "data": tmp_path, "mode": "finish"}
    source_options = {
        "registry": tmp_path / "devices.json",
        "archive": tmp_path / "archive",
    }

    run(
        "publish",
        logs=tmp_path / "logs",
        checkpoint=tmp_path / "publishing",
        **stream_options,
    )
    run(
        "monitor",
        starting="earliest",
        checkpoint=tmp_path / "monitoring",
        **stream_options,
        **source_options,
    )
    run(
        "running-totals",
        registry=source_options["registry"],
        checkpoint=tmp_path / "totalling",
        **stream_options,
    )
    run(
        "sql|SELECT subscriber, bytes FROM subscriber_stats",
        data=tmp_path,
        output=tmp_path / "result",
    )
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [("ada", 1_536)]
    assert values(
        get_json_sinks(spark, tmp_path / "running_totals")[0].read(), "total_bytes"
    ) == [(768,), (1_536,)]

    run("backfill", data=tmp_path, cut="2025-03-09", **source_options)
    run("compact", data=tmp_path, cut="2025-03-11")
    run("dashboard", data=tmp_path, as_of="2025-03-10T00:00:00")
    assert "1.50 KB" in capsys.readouterr().out
    run("superseded", data=tmp_path)
    for directory in capsys.readouterr().out.splitlines():
        shutil.rmtree(directory)
    assert spark.read.parquet(f"{tmp_path}/subscriber_stats").count() == 1
    assert load_table(spark, tmp_path, "subscriber_stats").count() == 1


def test_packets_to_revised_alerts_and_causes_pipeline(spark, tmp_path, capsys):
    rows = [
        *(make_packet(60 * minute) for minute in range(4)),
        make_packet(181, lag=600, frame_len=400, protocol="backup"),
    ]
    packets(spark, rows).coalesce(1).write.parquet(str(tmp_path / "packets"))
    registry_path = write_registry(registry(spark), tmp_path / "registry")
    stream_options = {
        "checkpoint": tmp_path / "revising",
        "mode": "finish",
        "ttl": 3_600,
    }

    run(
        "revise-alerts",
        packets=tmp_path / "packets",
        registry=registry_path,
        data=tmp_path,
        **stream_options,
    )
    run("alerts", data=tmp_path)
    run(
        "causes",
        archive=tmp_path / "packets",
        registry=registry_path,
        output=tmp_path / "causes",
    )
    assert "raised_late" in capsys.readouterr().out
    assert values(spark.read.parquet(str(tmp_path / "causes")), "rank", "protocol")[
        0
    ] == (1, "backup")


def test_compaction_preserves_plain_parquet_history(spark, data_dir, tmp_path):
    shutil.copy(f"{data_dir}/subscriber_stats.parquet", tmp_path)
    for _ in range(2):
        run("compact", data=tmp_path, cut="2025-03-09")
    before_df, after_df = (
        load_table(spark, directory, "subscriber_stats")
        for directory in (data_dir, tmp_path)
    )
    assert after_df.count() < before_df.count()
    assert (
        after_df.groupBy().sum("bytes").first()
        == before_df.groupBy().sum("bytes").first()
    )


def test_audio_files_to_search_hits_pipeline(spark, data_dir, tmp_path, capsys):
    (tmp_path / "clips").mkdir()
    for frequency_hz in (440, 3_000):
        (tmp_path / "clips" / f"{frequency_hz}.wav").write_bytes(
            wave_file(make_sine_wave(frequency_hz))
        )
    shutil.copy(f"{data_dir}/search_requests.parquet", tmp_path)
    models = {
        "speech_model": "wiretone.models:pitch_namer",
        "text_model": "wiretone.models:word_hasher",
    }

    run("index-audio", uploads=tmp_path / "clips", data=tmp_path, **models)
    run("search", data=tmp_path, by="samples", output=tmp_path / "hits")
    assert {
        row.filename for row in spark.read.parquet(str(tmp_path / "hits")).collect()
    } == {"440.wav", "3000.wav"}
    run("query|audio.list_audio", data=tmp_path)
    assert "tone3000" in capsys.readouterr().out
    run(
        "transcribe",
        uploads=tmp_path / "clips",
        data=tmp_path,
        speech_model=models["speech_model"],
    )
    segments_df = spark.read.parquet(str(tmp_path / "transcript_segments"))
    assert values(segments_df, "segment_text", "end_seconds") == [
        ("tone3000", 0.3),
        ("tone440", 0.3),
    ]


def test_search_uses_keyword_index_and_reindexed_corpus(spark, data_dir, tmp_path):
    for name in ("audio_corpus", "search_requests"):
        shutil.copy(f"{data_dir}/{name}.parquet", tmp_path)
    model = "wiretone.models:word_counter"
    corpus_dir = tmp_path / "reindexed"

    run("index-keywords", data=tmp_path)
    run("add-keywords", data=tmp_path)
    run("search", data=tmp_path, by="keywords", output=tmp_path / "spoken")
    run("reindex", data=tmp_path, target=corpus_dir, text_model=model)
    run(
        "search",
        data=tmp_path,
        corpus=corpus_dir,
        by="words",
        query_model=model,
        output=tmp_path / "similar",
    )
    keyword_hits_df, vector_hits_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("spoken", "similar")
    )
    assert keyword_hits_df.join(vector_hits_df, ["request_id", "doc_id"]).count() > 0


def test_repair_output_is_readable_as_data_directory(spark, data_dir, tmp_path):
    run("repair", data=data_dir, target=tmp_path)
    directories = data_dir, tmp_path, tmp_path / "removed"
    original_count, retained_count, removed_count = (
        load_table(spark, directory, "subscriber_stats").count()
        for directory in directories
    )
    assert removed_count > 0 and retained_count + removed_count == original_count
