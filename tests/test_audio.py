"""Tests for decoding, embedding, transcribing and indexing clips. The corrupt files are synthetic."""

import math
import re
import shutil
import struct

import numpy as np
from pyspark.sql.functions import col, lit

from tests.brute_force import cosine, read_with_wave_module, reference_audio_embedding
from tests.builders import (
    timestamp_at,
    make_df,
    get_physical_plan,
    collect_dicts,
    make_sine_wave,
    uploads,
    values,
    wave_file,
)
from tests.comparison import assert_same_rows
from wiretone import schemas
from wiretone.jobs import audio_index
from wiretone.jobs.audio_index import Corpus
from wiretone.jobs.clip_catalogue import ClipCatalogue
from wiretone.models import pitch_namer, word_hasher
from wiretone.operators import audio
from wiretone.operators.corpus import metadata_map
from wiretone.operators.text_vectors import embed_texts
from wiretone.queries import audio as queries
from wiretone.sources.audio_files import (
    open_upload_folder,
    read_files_as_uploads,
    read_upload_folder,
    write_upload_folder,
)
from wiretone.sources.datasets import load_table

A440 = wave_file(make_sine_wave(440))


def test_stored_clips_match_wave_module_and_reference_embedding(spark, large_data_dir):
    clips = collect_dicts(load_table(spark, large_data_dir, "audio_clips"), "upload_id")
    durations = collect_dicts(
        queries.audio_durations(spark, large_data_dir), "upload_id"
    )
    embeddings = collect_dicts(
        queries.audio_embeddings(spark, large_data_dir), "upload_id"
    )
    errors = dict(
        values(
            queries.audio_embedding_errors(spark, large_data_dir), "upload_id", "error"
        )
    )
    for clip, duration_row, embedding_row in zip(
        clips, durations, embeddings, strict=True
    ):
        expected = [False, None, None, None, None]
        if decoded := read_with_wave_module(clip["audio_bytes"]):
            rate, channels, width, data = decoded
            expected = [
                True,
                rate,
                channels,
                len(data) // channels // width,
                len(data) // channels // width / rate,
            ]
        assert list(duration_row.values()) == [clip["upload_id"], *expected]
        vector = reference_audio_embedding(clip["audio_bytes"])
        assert (
            (vector is None)
            == (embedding_row["audio_embedding"] is None)
            == (clip["upload_id"] in errors)
        )
        assert vector is None or np.allclose(
            embedding_row["audio_embedding"], vector, rtol=0, atol=1e-9
        )


def test_durations_handle_edge_case_files(spark):
    unreadable = (False, None, None, None)
    cases = {
        A440: (True, 16_000, 1, 4_800),
        A440[:-101]: (True, 16_000, 1, 4_749),
        A440 + b"junkjunk": (True, 16_000, 1, 4_800),
        A440[:44]: (True, 16_000, 1, 0),
        wave_file(
            make_sine_wave(440), extra=b"LIST" + struct.pack("<I", 3) + b"odd\0"
        ): (True, 16_000, 1, 4_800),
        wave_file(np.zeros((5, 2)), rate=44_100, bits=24): (True, 44_100, 2, 5),
        A440[:43]: unreadable,
        A440[:30]: unreadable,
        wave_file(make_sine_wave(440), bits=32, encoding=3): unreadable,
        wave_file(make_sine_wave(440), rate=0): unreadable,
        b"": unreadable,
        b"plain text": unreadable,
    }
    durations_df = audio.audio_durations(uploads(spark, cases))
    actual = values(
        durations_df, "upload_id", "readable", "sample_rate", "channels", "frames"
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_embeddings_ignore_amplitude_and_use_only_first_30_seconds(spark):
    long_signal = make_sine_wave(440, seconds=30)
    signals = [
        make_sine_wave(440),
        make_sine_wave(440, loudness=0.25),
        make_sine_wave(3_000),
        long_signal,
        np.append(long_signal, make_sine_wave(3_000, 1)),
        np.zeros(99),
    ]
    embeddings = values(
        audio.audio_embeddings(uploads(spark, map(wave_file, signals))),
        "upload_id",
        "audio_embedding",
    )
    baseline, quiet, high_pitch, half_minute, longer, silence = (
        vector for _, vector in embeddings
    )
    assert cosine(baseline, quiet) > 0.999 > 0.5 > cosine(baseline, high_pitch)
    assert half_minute == longer and silence == [0.0] * 128


def test_sample_rate_and_bit_depth_are_converted_when_enabled(spark):
    formats = [
        (16_000, 16),
        (44_100, 16),
        (8_000, 16),
        (16_000, 24),
        (48_000, 32),
        (16_000, 8),
    ]
    clips_df = uploads(
        spark,
        [
            wave_file(make_sine_wave(440, rate=rate), rate, bits)
            for rate, bits in formats
        ],
    )
    assert audio.audio_embeddings(clips_df).filter("error IS NOT NULL").count() == 5
    converted = collect_dicts(
        audio.audio_embeddings(clips_df, convert=True), "upload_id"
    )
    baseline, *others = (row["audio_embedding"] for row in converted)
    assert all(cosine(baseline, other) > 0.98 for other in others[:-1])
    assert np.argmax(others[-1]) == np.argmax(baseline)


def test_fallback_decoder_handles_unsupported_formats(spark):
    def decoder(content):
        return np.sin(np.arange(int(content))), 8_000

    clips_df = uploads(spark, [A440, b"4000", b"neither"])
    assert values(
        audio.audio_durations(clips_df, decoder), "upload_id", "duration"
    ) == [(0, 0.3), (1, 0.5), (2, None)]
    assert (
        audio.audio_embeddings(clips_df, decoder)
        .filter("size(audio_embedding) = 128")
        .count()
        == 2
    )


def test_fallback_decoder_handles_wav_with_unsupported_sample_rate(spark):
    clips_df = uploads(
        spark,
        [
            A440,
            wave_file(make_sine_wave(440, rate=44_100), 44_100),
            wave_file(make_sine_wave(3_000)),
        ],
    )
    embeddings_df = audio.audio_embeddings(
        clips_df, decoder=lambda content, signal=make_sine_wave(3_000): (signal, 16_000)
    )
    low_pitch, decoded, high_pitch = (
        vector for _, vector in values(embeddings_df, "upload_id", "audio_embedding")
    )
    assert cosine(decoded, high_pitch) > 0.99 > 0.5 > cosine(decoded, low_pitch)


def test_transcription_covers_the_whole_clip(spark):
    clips_df = uploads(
        spark,
        [
            wave_file(np.concatenate([np.zeros(31 * 16_000), make_sine_wave(900, 1)])),
            b"broken",
        ],
    )
    transcribed, failed = collect_dicts(
        audio.transcribe(clips_df, pitch_namer), "upload_id"
    )
    assert (
        transcribed["transcription"],
        transcribed["lang"],
        transcribed["error"],
    ) == ("silence " * 31 + "tone900", "unknown", None)
    assert failed["transcription"] is None and "WAVE" in failed["error"]


def test_text_embedding_errors_are_isolated_per_row(spark):
    def load_model():
        return lambda texts: [[1 / len(text)] * 384 for text in texts]

    rows = [{"doc_id": n, "text": text} for n, text in enumerate(["a", "", None, "bb"])]
    texts_df = make_df(spark, schemas.DOCUMENTS, rows)
    embeddings_df = embed_texts(texts_df.coalesce(1), "text", load_model).withColumn(
        "first", col("text_embedding")[0]
    )
    assert values(embeddings_df, "doc_id", "first", "error") == [
        (0, 1.0, None),
        (1, None, "ZeroDivisionError: division by zero"),
        (2, None, "ValueError: no text"),
        (3, 0.5, None),
    ]


def test_inference_on_stored_texts_and_clips_matches_direct_model_output(
    spark, data_dir
):
    texts = [
        text
        for _, text in values(
            load_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    ]
    text_embeddings = [
        vector
        for _, vector in values(
            queries.embed_texts(spark, data_dir), "doc_id", "text_embedding"
        )
    ]
    assert np.allclose(text_embeddings, word_hasher()(texts), atol=1e-7)

    durations = collect_dicts(queries.audio_durations(spark, data_dir), "upload_id")
    transcripts = collect_dicts(queries.transcribe_clips(spark, data_dir), "upload_id")
    resampled_embeddings = collect_dicts(
        queries.resampled_audio_embeddings(spark, data_dir), "upload_id"
    )
    for duration_row, transcript_row, embedding_row in zip(
        durations, transcripts, resampled_embeddings, strict=True
    ):
        assert len((transcript_row["transcription"] or "").split()) == math.ceil(
            duration_row["duration"] or 0
        )
        assert (transcript_row["error"] is None) == duration_row["readable"]
        assert (embedding_row["error"] is None) == bool(duration_row["frames"])


def test_index_job_reports_on_every_stored_upload(spark, data_dir):
    clips = collect_dicts(load_table(spark, data_dir, "audio_clips"), "upload_id")
    for clip, row in zip(
        clips,
        collect_dicts(queries.audio_index_job(spark, data_dir), "upload_id"),
        strict=True,
    ):
        decoded = read_with_wave_module(clip["audio_bytes"])
        status = "indexed" if decoded and decoded[3] else "unreadable"
        assert row["status"] == (
            status if (clip["content_type"] or "").startswith("audio/") else "not_audio"
        )
        assert all(
            (value is not None) == (row["status"] == "indexed")
            for value in list(row.values())[4:]
        )
        if (
            row["status"] == "indexed"
            and (vector := reference_audio_embedding(clip["audio_bytes"])) is not None
        ):
            assert (row["text_dim"], row["audio_dim"]) == (384, 128)
            assert np.allclose(row["audio_embedding"], vector, atol=1e-5)


def test_index_rerun_adds_only_new_uploads(spark, tmp_path):
    rows = [
        A440,
        b"broken",
        {"audio_bytes": A440, "content_type": "Audio/WAV"},
        A440[:44],
        A440,
    ]
    for count in (3, 5, 5):
        Corpus(spark, tmp_path).index(
            uploads(spark, rows[:count]), pitch_namer, word_hasher
        )
    outcomes = values(Corpus(spark, tmp_path).outcomes(), "doc_id", "status", "error")
    assert [status for _, status, _ in outcomes] == [
        "stored",
        "unreadable",
        "not_audio",
        "unreadable",
        "stored",
    ]
    assert outcomes[3][2] == "ValueError: no frames"
    assert load_table(spark, tmp_path, "audio_corpus").count() == 2


def test_rejected_upload_can_be_retried_and_copied_to_another_corpus(spark, tmp_path):
    corpus = Corpus(spark, tmp_path / "corpus")
    target_corpus = Corpus(spark, tmp_path / "copy")
    for decoder in (None, lambda content: (np.ones(len(content)), 8_000)):
        corpus.index(
            uploads(spark, [b"another format"]), pitch_namer, word_hasher, decoder
        )
    assert values(corpus.outcomes(), "status") == [("stored",)]
    target_corpus.add(corpus.documents.read())
    assert_same_rows(target_corpus.documents.read(), corpus.documents.read())


def test_corpus_rejects_embeddings_with_wrong_dimension(spark, tmp_path):
    corpus = Corpus(spark, tmp_path)
    corpus.index(
        uploads(spark, [A440]),
        pitch_namer,
        lambda: lambda texts: [[1.0] * 3] * len(texts),
    )
    assert (
        values(corpus.outcomes(), "status") == [("analysis_failed",)]
        and corpus.documents.read().isEmpty()
    )


def test_model_failure_is_distinct_from_unreadable_clip_and_retried(spark, tmp_path):
    def failing_model(clip):
        raise TimeoutError("overloaded")

    corpus = Corpus(spark, tmp_path)
    clips_df = uploads(spark, [A440, b"broken"])
    corpus.index(clips_df, lambda: failing_model, word_hasher)
    assert values(corpus.outcomes(), "status", "error") == [
        ("analysis_failed", "TimeoutError: overloaded"),
        ("unreadable", "ValueError: not a WAVE file"),
    ]
    corpus.index(clips_df, pitch_namer, word_hasher)
    assert values(corpus.outcomes(), "status") == [("stored",), ("unreadable",)]


def test_append_to_plain_parquet_corpus_preserves_existing_documents(
    spark, data_dir, tmp_path
):
    shutil.copy(f"{data_dir}/audio_corpus.parquet", tmp_path)
    vectors = {"text_embedding": [1.0] * 384, "audio_embedding": [1.0] * 128}
    Corpus(spark, tmp_path).add(
        make_df(
            spark,
            schemas.AUDIO_CORPUS,
            [{"doc_id": doc_id, **vectors} for doc_id in "abc"],
        )
    )
    count_before, count_after = (
        load_table(spark, directory, "audio_corpus").count()
        for directory in (data_dir, tmp_path)
    )
    assert count_after == count_before + 3


def test_incremental_indexing_does_not_shuffle_audio_bytes(
    spark, tmp_path, monkeypatch, as_if_huge
):
    corpus = Corpus(spark, tmp_path)
    plans = []
    staged = audio_index.staged
    corpus.index(uploads(spark, [A440]), pitch_namer, word_hasher)
    write_upload_folder(
        uploads(spark, [A440, A440, b"", A440, A440]), tmp_path / "uploads"
    )
    monkeypatch.setattr(audio_index, "UPLOADS_PER_PASS", 2)
    monkeypatch.setattr(
        audio_index,
        "staged",
        lambda df, name: plans.append(get_physical_plan(df)) or staged(df, name),
    )
    manifest, contents = open_upload_folder(spark, tmp_path / "uploads")
    corpus.index(manifest, pitch_namer, word_hasher, contents=contents)
    exchange_inputs = re.findall(r"Exchange\nInput.*", "".join(plans))
    assert exchange_inputs and not any(
        "audio_bytes" in columns or "content#" in columns for columns in exchange_inputs
    )
    assert values(corpus.outcomes(), "status") == [("stored",)] * 4 + [("unreadable",)]


def test_metadata_is_parsed_only_from_json_objects(spark):
    cases = {
        '{"a": 1, "b": {"c": 2}, "a": "x", "d": null}': {
            "a": "x",
            "b": '{"c":2}',
            "d": None,
        }
    }
    cases |= dict.fromkeys(
        [None, "", "free text", '{"a": "cu', '[{"a": 1}]', '{"a": 1} and more'], {}
    )
    row = (
        spark.range(1)
        .select([metadata_map(lit(text).cast("string")) for text in cases])
        .first()
    )
    assert list(row) == list(cases.values())


def test_upload_folder_round_trip_preserves_all_uploads(spark, tmp_path):
    names = [None, "../up.wav", "same", "same", "_hidden"]
    clips_df = uploads(
        spark,
        [
            {"audio_bytes": A440[: 7 * size], "filename": name}
            for size, name in enumerate(names)
        ],
    )
    write_upload_folder(clips_df, tmp_path / "with space")
    assert_same_rows(read_upload_folder(spark, tmp_path / "with space"), clips_df)


def test_content_type_is_inferred_from_file_extension(spark, tmp_path):
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "call.WAV").write_bytes(A440)
    (tmp_path / "notes.txt").write_bytes(b"notes")
    files = values(
        read_files_as_uploads(spark, tmp_path),
        "filename",
        "content_type",
        "audio_bytes",
    )
    assert files == [("call.WAV", "audio/wav", A440), ("notes.txt", None, b"notes")]


def test_catalogue_merge_handles_overlapping_replayed_and_out_of_order_batches(
    spark, tmp_path
):
    rows = [
        {"filename": None},
        *(
            {"filename": name, "upload_timestamp": timestamp_at(9)}
            for name in ("", None)
        ),
    ]
    rows += [{"filename": "other"}, {"filename": None, "content_type": None}]
    clips_df = uploads(spark, [row | {"audio_bytes": b"same"} for row in rows])
    catalogue = ClipCatalogue(spark, tmp_path)
    for ids in ([2, 3], [0, 1, 2, 4], [2, 3]):
        catalogue.merge(clips_df.filter(col("upload_id").isin(ids)))
    assert values(
        catalogue.read(), "upload_id", "filename", "first_uploaded", "uploads"
    ) == [
        (2, None, timestamp_at(0), 3),
        (3, "other", timestamp_at(3), 1),
    ]


def test_indexing_limits_batch_memory(spark, tmp_path, largest_batch):
    large_clip = wave_file(
        make_sine_wave(440), extra=b"JUNK" + struct.pack("<I", 500_000) + bytes(500_000)
    )
    corpus = Corpus(spark, str(tmp_path))
    corpus.index(
        uploads(spark, [large_clip] * 30).coalesce(1), pitch_namer, word_hasher
    )
    assert [
        row["status"] for row in collect_dicts(corpus.outcomes().select("status"))
    ] == ["stored"] * 30
    assert len(large_clip) < largest_batch.value < 5 * 1024**2


def test_clip_exceeding_batch_size_is_not_truncated(spark):
    clips_df = uploads(
        spark, [wave_file(np.zeros(frames)) for frames in (10, 3_000_000, 20)]
    ).coalesce(1)
    assert [
        row["frames"]
        for row in collect_dicts(audio.audio_durations(clips_df), "upload_id")
    ] == [10, 3_000_000, 20]


def test_embedding_many_short_texts_limits_output_batch_size(spark, largest_batch):
    texts_df = spark.range(5_000, numPartitions=1).withColumn(
        "text", col("id").cast("string")
    )
    embeddings = embed_texts(texts_df, "text", word_hasher).toArrow().sort_by("id")
    expected = np.float32(word_hasher()([str(number) for number in range(5_000)]))
    assert np.array_equal(np.stack(embeddings["text_embedding"].to_numpy()), expected)
    assert 0 < largest_batch.value < 1024**2
