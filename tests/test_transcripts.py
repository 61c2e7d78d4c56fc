"""Tests for timestamped transcripts, using synthetic audio and stub speech models."""

import io
import itertools
import random
import wave
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from tests.brute_force import read_with_wave_module
from tests.builders import collect_dicts, make_sine_wave, uploads, values, wave_file
from wiretone.functions.sound import Clip, decode
from wiretone.functions.speech import WINDOW_SECONDS, transcribe_windows
from wiretone.jobs.transcription import Transcripts
from wiretone.models import frame_counter
from wiretone.operators.transcripts import timed_transcripts
from wiretone.queries import audio as queries
from wiretone.sources.datasets import load_table

RATE = 20


def level_namer():
    """Return a stub model that emits a segment per run of constant nonzero amplitude, with that amplitude as its text."""

    def transcribe(clip):
        assert clip.samples.shape[1] == 1 and clip.duration <= WINDOW_SECONDS
        segments, frame = [], 0
        for amplitude, run in itertools.groupby(clip.samples[:, 0].tolist()):
            start, frame = frame, frame + len(list(run))
            segments += (
                [
                    (
                        start / clip.sample_rate,
                        frame / clip.sample_rate,
                        f"{amplitude:.0f}",
                    )
                ]
                if amplitude
                else []
            )
        if any(text == "13" for *_, text in segments):
            raise TimeoutError("overloaded")
        return segments, "en" if segments else None

    return transcribe


def generate_speech_segments(
    seed: int, longest_seconds: int
) -> tuple[np.ndarray, list[tuple]]:
    """Generate several minutes of synthetic speech and silence, returning the frames and timestamped segments."""
    rng = random.Random(seed)
    frames = []
    segments = []
    for amplitude in range(100, 140):
        frames += [0] * rng.choice([0, 0, 1, rng.randrange(40 * RATE)])
        length = rng.randint(1, rng.choice([RATE, longest_seconds * RATE]))
        segments.append(
            (len(frames) / RATE, (len(frames) + length) / RATE, str(amplitude))
        )
        frames += [amplitude] * length
    return np.array(frames), segments


def transcribe_segments(
    spark, wav_files: list[bytes], load_model, chunk_seconds: int
) -> list[list[tuple]]:
    transcripts = collect_dicts(
        timed_transcripts(uploads(spark, wav_files), load_model, None, chunk_seconds),
        "upload_id",
    )
    return [
        [tuple(segment.values()) for segment in row["segments"]] for row in transcripts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_segments_shorter_than_window_are_not_dropped_duplicated_or_split(seed):
    frames, expected_segments = generate_speech_segments(seed, longest_seconds=28)
    assert transcribe_windows(
        level_namer(), Clip(np.column_stack([frames - 1, frames + 1]), RATE)
    ) == (expected_segments, "en")


def test_model_without_timestamps_processes_each_frame_once():
    segments, _ = transcribe_windows(
        lambda clip: (str(len(clip.samples)), None), Clip(np.ones((65 * RATE, 1)), RATE)
    )
    assert segments == [(0, 30, "600"), (30, 60, "600"), (60, 65, "100")]


def test_chunks_merge_across_tasks_even_within_long_segments(spark):
    clips = [
        generate_speech_segments(seed, longest_seconds=28 if seed < 6 else 100)
        for seed in range(12)
    ]
    actual = transcribe_segments(
        spark, [wave_file(frames / 2**15, RATE) for frames, _ in clips], level_namer, 60
    )
    assert actual[:6] == [expected_segments for _, expected_segments in clips[:6]]
    for segments, (frames, _) in zip(actual, clips):
        reconstructed = np.zeros(len(frames))
        for start, end, amplitude in segments:
            reconstructed[round(start * RATE) : round(end * RATE)] += int(amplitude)
        assert (reconstructed == frames).all()


def test_chunked_transcription_matches_single_pass(spark):
    noise = np.random.default_rng(0).uniform(-0.5, 0.5, (105_000, 2))
    wav_files = [
        wave_file(noise, 1_025),
        wave_file(noise[:630, 0], 7, bits=8),
        wave_file(noise[:60_000], 1_000),
    ]
    single_pass_results = [
        (frame_counter()(clip)[0], clip.duration) for clip in map(decode, wav_files)
    ]
    expected = [
        [(start, min(end, duration), text) for start, end, text in segments]
        for segments, duration in single_pass_results
    ]
    assert transcribe_segments(spark, wav_files, frame_counter, 30) == expected


def test_job_records_clip_errors_and_recovers_from_write_failure(
    spark, tmp_path, monkeypatch
):
    def make_wav(*amplitudes: int) -> bytes:
        return wave_file(np.repeat(amplitudes, RATE) / 2**15, RATE)

    non_audio_upload = {
        "audio_bytes": wave_file(make_sine_wave(440)),
        "content_type": "text/plain",
    }
    clips_df = uploads(
        spark,
        [
            make_wav(5, 0, 6),
            make_wav(0),
            make_wav(*[0] * 700, 7),
            make_wav(8, *[0] * 700, 13),
        ],
    )
    clips_df = clips_df.union(
        uploads(spark, [b""] * 4 + [b"broken", make_wav(), non_audio_upload]).filter(
            "upload_id >= 4"
        )
    )
    transcripts = Transcripts(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(
            transcripts.texts, "append", Mock(side_effect=OSError("power cut"))
        )
        transcripts.add(clips_df, level_namer)
    transcripts.add(clips_df, level_namer)

    expected_segments = [
        (0, 1, 0.0, 1.0, "5", "en"),
        (0, 2, 2.0, 3.0, "6", "en"),
        (2, 1, 700.0, 701.0, "7", "en"),
    ]
    assert sorted(transcripts.segments.read().collect()) == expected_segments
    expected_texts = [(0, 3, "5 6", "en"), (1, 1, "", "unknown"), (2, 701, "7", "en")]
    assert sorted(transcripts.texts.read().collect()) == expected_texts
    assert values(transcripts.errors(), "upload_id", "status", "error") == [
        (3, "analysis_failed", "TimeoutError: overloaded"),
        (4, "unreadable", "ValueError: not a WAVE file"),
        (5, "unreadable", "ValueError: no frames"),
        (6, "not_audio", "declared as text/plain"),
    ]
    transcripts.add(clips_df, frame_counter)
    assert (
        transcripts.errors().count() == 3
        and transcripts.segments.read().count() == len(expected_segments) + 20
    )


def test_stored_uploads_produce_one_segment_per_100ms_bucket_with_positive_frames(
    spark, large_data_dir
):
    expected = []
    for clip in collect_dicts(
        load_table(spark, large_data_dir, "audio_clips").filter(
            "content_type LIKE 'audio/%'"
        )
    ):
        if not read_with_wave_module(clip["audio_bytes"]):
            continue
        with wave.open(io.BytesIO(clip["audio_bytes"])) as reader:
            channels, sample_width, sample_rate = reader.getparams()[:3]
            data = reader.readframes(reader.getnframes())
        aligned_data = data[: len(data) - len(data) % (channels * sample_width)]
        samples = (
            np.frombuffer(aligned_data, np.uint8).astype(int) - 128
            if sample_width == 1
            else np.frombuffer(aligned_data, f"<i{sample_width}")
        )
        frames = samples.reshape(-1, channels).sum(axis=1)
        bucket_counts = Counter(
            10 * frame_index // sample_rate
            for frame_index in np.flatnonzero(frames > 0).tolist()
        )
        for segment_number, (bucket, count) in enumerate(bucket_counts.items(), 1):
            time_range = bucket / 10, min((bucket + 1) / 10, len(frames) / sample_rate)
            expected.append(
                (clip["upload_id"], segment_number, *time_range, str(count), "unknown")
            )
    assert max(row[3] for row in expected) > WINDOW_SECONDS
    assert sorted(
        queries.transcript_segments_job(spark, large_data_dir).collect()
    ) == sorted(expected)
