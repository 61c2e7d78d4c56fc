"""Timestamped transcription of audio clips of any length. Long clips are chunked and distributed across tasks."""

import io
import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    posexplode,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType

from wiretone.functions.sound import Clip, Decoder, decode
from wiretone.functions.speech import WINDOW_SECONDS, SpeechModel, transcribe_windows
from wiretone.plans.inference import InferenceStep, apply_inference_step, format_error
from wiretone.plans.workspace import materialize, staged
from wiretone.schemas import BINARY, DOUBLE, LONG, SEGMENTS, TEXT, UNKNOWN, struct

CHUNK_SECONDS = 20 * WINDOW_SECONDS

_CHUNK_SCHEMA = struct(start=LONG, samples=BINARY, sample_rate=LONG, full_scale=LONG)
_TRANSCRIPT_SCHEMA = struct(segments=SEGMENTS, lang=TEXT)


def timed_transcripts(
    clips: DataFrame,
    load_model: Callable[[], SpeechModel],
    decoder: Decoder | None = None,
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Transcribe `audio_bytes`, returning `duration`, `segments`, `transcription` and `lang` for each `upload_id`.

    `error` is set if the clip cannot be decoded or has no frames, and `analysis_error` if the model failed on any part
    of it. In either case the clip has no segments, and other clips are unaffected.

    The task that decodes a clip transcribes its first `chunk_seconds`, so short clips are never shuffled. Later chunks
    are distributed across tasks with one window of overlap on each side, and each keeps the segments that start in it.
    """
    if chunk_seconds < 1 or chunk_seconds % WINDOW_SECONDS:
        raise ValueError(f"A stretch is a multiple of {WINDOW_SECONDS} seconds")

    def load_initial_step() -> InferenceStep:
        model = load_model()
        return lambda payloads: [
            _open(model, decode(payload, decoder), chunk_seconds)
            for payload in payloads
        ]

    def load_chunk_step() -> InferenceStep:
        model = load_model()
        return lambda chunks: [
            _transcribe_chunk(model, chunk_seconds, **chunk) for chunk in chunks
        ]

    schema = struct(
        _TRANSCRIPT_SCHEMA,
        duration=DOUBLE,
        stretches=ArrayType(_CHUNK_SCHEMA),
        analysis_error=TEXT,
    )
    initial_results = apply_inference_step(
        clips.select("upload_id", "audio_bytes"),
        "audio_bytes",
        load_initial_step,
        schema,
    )
    with staged(initial_results, "clip-openings") as initial_results:
        chunks = initial_results.select(
            "upload_id", posexplode("stretches").alias("number", "stretch")
        )
        # Chunks are small but slow to transcribe, so use the configured parallelism regardless of data size.
        num_partitions = min(
            chunks.count(),
            int(clips.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        repartitioned = (
            chunks.repartition(num_partitions, "upload_id", "number")
            if num_partitions
            else chunks.limit(0)
        )
        chunk_results = apply_inference_step(
            repartitioned, "stretch", load_chunk_step, _TRANSCRIPT_SCHEMA
        )
        sorted_chunks = sort_array(
            collect_list(F.struct("number", *_TRANSCRIPT_SCHEMA.names, "error"))
        ).alias("rest")
        joined = initial_results.join(
            chunk_results.groupBy("upload_id").agg(sorted_chunks), "upload_id", "left"
        )
        return materialize(_merge_chunk_transcripts(joined), "transcripts")


def _open(model: SpeechModel, clip: Clip, chunk_seconds: int) -> tuple:
    if not len(clip.samples):
        raise ValueError("no frames")
    try:
        segments, lang = transcribe_windows(model, clip, until=chunk_seconds)
    except MemoryError:
        raise
    except Exception as error:
        return None, None, clip.duration, [], format_error(error)
    starts = range(chunk_seconds, math.ceil(clip.duration), chunk_seconds)
    return (
        segments,
        lang,
        clip.duration,
        [_extract_chunk(clip, start, start + chunk_seconds) for start in starts],
        None,
    )


def _extract_chunk(clip: Clip, start: int, end: int) -> tuple:
    buffer = io.BytesIO()
    sample_rate = clip.sample_rate
    np.save(
        buffer,
        clip.samples[
            (start - WINDOW_SECONDS)
            * sample_rate : (end + WINDOW_SECONDS)
            * sample_rate
        ],
    )
    return start, buffer.getvalue(), sample_rate, clip.full_scale


def _transcribe_chunk(
    model: SpeechModel,
    length: int,
    start: int,
    samples: bytes,
    sample_rate: int,
    full_scale: int,
) -> tuple:
    clip = Clip(np.load(io.BytesIO(samples)), sample_rate, full_scale)
    segments, lang = transcribe_windows(
        model, clip, start - WINDOW_SECONDS, until=start + length
    )
    return [segment for segment in segments if segment.start_seconds >= start], lang


def _merge_chunk_transcripts(clips: DataFrame) -> DataFrame:
    analysis_error = coalesce("analysis_error", get(array_compact("rest.error"), 0))
    segments = when(
        analysis_error.isNull(),
        concat("segments", coalesce(flatten("rest.segments"), array())),
    )
    lang = coalesce("lang", get(array_compact("rest.lang"), 0), lit(UNKNOWN))
    return clips.select(
        "upload_id",
        "duration",
        segments.alias("segments"),
        array_join(segments["segment_text"], " ").alias("transcription"),
        when(segments.isNotNull(), lang).alias("lang"),
        "error",
        analysis_error.alias("analysis_error"),
    )
