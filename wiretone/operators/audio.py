"""Compute durations, embeddings and transcriptions for DataFrames of audio clips.

Each operator replaces `audio_bytes` with its output columns and an `error` column. A failed clip gets null outputs and
never affects other rows. Integer PCM WAVE is decoded natively; other formats require a caller-supplied `decoder`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, StructType

from wiretone.functions.sound import (
    Clip,
    Decoder,
    decode,
    prepare_for_analysis,
    make_audio_vectorizer,
)
from wiretone.functions.speech import (
    Segment,
    SpeechModel,
    transcribe_windows,
    whole_text,
)
from wiretone.plans.inference import InferenceStep, apply_inference_step, format_error
from wiretone.schemas import DOUBLE, INT, LONG, SEGMENTS, TEXT, UNKNOWN, VECTOR, struct

# Maps a decoded clip and its raw bytes to a tuple of output values.
Analysis = Callable[[Clip, bytes], tuple]


def audio_durations(clips: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Return each clip's `readable` flag, `sample_rate`, `channels`, `frames` and `duration` in seconds."""

    def extract_metadata(clip: Clip, _: bytes) -> tuple:
        frames, channels = clip.samples.shape
        return clip.sample_rate, channels, frames, clip.duration

    output_schema = struct(sample_rate=INT, channels=INT, frames=LONG, duration=DOUBLE)
    return _map_clips(
        clips, decoder, lambda: extract_metadata, output_schema
    ).withColumn("readable", col("error").isNull())


def audio_embeddings(
    clips: DataFrame, decoder: Decoder | None = None, convert: bool = False
) -> DataFrame:
    """Compute an `audio_embedding` from the first 30 seconds of each clip.

    By default, only 16-bit clips at 16,000 Hz are embedded, because their embeddings do not depend on the resampler.
    All other clips are passed to `decoder`, if provided. When `decoder` or `convert` is set, any clip that still has a
    different sample rate is resampled here.
    """

    def load_analyser() -> Analysis:
        vectorizer = make_audio_vectorizer()
        return lambda clip, audio_bytes: (
            vectorizer(_prepare_for_embedding(clip, audio_bytes, decoder, convert)),
        )

    return _map_clips(
        clips, decoder, load_analyser, struct(audio_embedding=ArrayType(DOUBLE))
    )


def embedding_errors(clips: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Return the clips for which `audio_embeddings` would report an `error`, without computing any spectra."""

    def validate_clip(clip: Clip, audio_bytes: bytes) -> tuple:
        _prepare_for_embedding(clip, audio_bytes, decoder, convert=False)
        return ()

    return _map_clips(clips, decoder, lambda: validate_clip, struct()).filter(
        col("error").isNotNull()
    )


def _prepare_for_embedding(
    clip: Clip, audio_bytes: bytes, decoder: Decoder | None, convert: bool
) -> Clip:
    if not (clip.is_standard or convert or decoder):
        raise ValueError("not 16-bit sound at 16,000 Hz")
    if not len(clip.samples):
        raise ValueError("no frames")
    return prepare_for_analysis(clip, audio_bytes, decoder)


def transcribe(
    clips: DataFrame,
    load_model: Callable[[], SpeechModel],
    decoder: Decoder | None = None,
) -> DataFrame:
    """Return each clip's full `transcription`, `lang` ('unknown' if not detected) and timestamped `segments`."""

    def load_analyser() -> Analysis:
        model = load_model()
        return lambda clip, _: _transcribe_clip(model, clip)

    return _map_clips(
        clips,
        decoder,
        load_analyser,
        struct(transcription=TEXT, lang=TEXT, segments=SEGMENTS),
    )


def analyse_clips(
    clips: DataFrame,
    load_model: Callable[[], SpeechModel],
    decoder: Decoder | None = None,
) -> DataFrame:
    """Compute the audio-derived fields stored in the corpus: duration, embedding and transcription.

    `error` is set if the clip cannot be decoded or has no frames. Later failures are reported in `analysis_error`.
    """

    def load_analyser() -> Analysis:
        model = load_model()
        vectorizer = make_audio_vectorizer()

        def analyse(clip: Clip, audio_bytes: bytes) -> tuple:
            if not len(clip.samples):
                raise ValueError("no frames")
            try:
                embedding = vectorizer(
                    prepare_for_analysis(clip, audio_bytes, decoder)
                ).astype("float32")
                return (
                    clip.duration,
                    embedding,
                    *_transcribe_clip(model, clip)[:2],
                    None,
                )
            except MemoryError:
                raise
            except Exception as error:
                return clip.duration, None, None, None, format_error(error)

        return analyse

    output_schema = struct(
        duration=DOUBLE,
        audio_embedding=VECTOR,
        transcription=TEXT,
        lang=TEXT,
        analysis_error=TEXT,
    )
    return _map_clips(clips, decoder, load_analyser, output_schema)


def _transcribe_clip(model: SpeechModel, clip: Clip) -> tuple[str, str, list[Segment]]:
    segments, lang = transcribe_windows(model, clip)
    return whole_text(segments), lang or UNKNOWN, segments


def _map_clips(
    clips: DataFrame,
    decoder: Decoder | None,
    load_analyser: Callable[[], Analysis],
    output_schema: StructType,
) -> DataFrame:
    def load_step() -> InferenceStep:
        analyse = load_analyser()
        return lambda batch: [
            analyse(decode(audio_bytes, decoder), audio_bytes) for audio_bytes in batch
        ]

    return apply_inference_step(clips, "audio_bytes", load_step, output_schema)
