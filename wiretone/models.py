"""Interfaces for the three kinds of user-supplied model, with stub implementations of each.

A model is passed as a zero-argument loader function that runs once per task. The stubs are deterministic and need no
weights, which makes them suitable for dry runs and load tests. They perform no real inference.
"""

import re
import zlib
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wiretone.functions.sound import Clip
from wiretone.functions.speech import Segment, SpeechModel
from wiretone.functions.text import WORD_CHARACTERS
from wiretone.schemas import TEXT_DIM


@dataclass(frozen=True)
class SamplingParams:
    """Sampling parameters for a language model. The defaults keep generated SQL short and nearly deterministic."""

    max_tokens: int = 500
    temperature: float = 0.1
    top_p: float = 0.9
    # Prevents a completion model from generating additional questions.
    stop: tuple[str, ...] = ("\nQuestion:",)


# Maps a batch of texts to one embedding per text.
TextModel = Callable[[list[str]], Sequence[Sequence[float]]]
# Maps a batch of prompts to one completion per prompt.
LanguageModel = Callable[[list[str], SamplingParams], Sequence[str]]


def _tokenize(text: str) -> list[str]:
    return re.findall(r"\w+", text.lower())


def pitch_namer() -> SpeechModel:
    """Return a stub speech model that labels each second of audio with its dominant frequency."""

    def transcribe(clip: Clip) -> tuple[list[Segment], None]:
        segments = []
        for second, start in enumerate(range(0, len(clip.samples), clip.sample_rate)):
            window = clip.samples[start : start + clip.sample_rate].mean(axis=1)
            peak_hz = (
                np.abs(np.fft.rfft(window)).argmax() * clip.sample_rate / len(window)
            )
            segments.append(
                Segment(
                    second,
                    second + 1,
                    f"tone{peak_hz:.0f}" if window.any() else "silence",
                )
            )
        return segments, None

    return transcribe


def frame_counter() -> SpeechModel:
    """Return a stub speech model that counts positive frames per 100 ms window, skipping windows with none."""

    def transcribe(clip: Clip) -> tuple[list[Segment], None]:
        counts = np.bincount(
            np.flatnonzero(clip.samples.mean(axis=1) > 0) * 10 // clip.sample_rate
        ).tolist()
        return [
            Segment(index / 10, (index + 1) / 10, str(count))
            for index, count in enumerate(counts)
            if count
        ], None

    return transcribe


def word_hasher() -> TextModel:
    """Return a stub embedding model that uses feature hashing, so texts sharing words get similar vectors."""

    def encode(text: str) -> np.ndarray:
        counts = Counter(_tokenize(text))
        hashes = np.array(
            [zlib.crc32(word.encode()) for word in counts], dtype=np.int64
        )
        weights = np.where(hashes >> 31, -1, 1) * np.log1p(list(counts.values()))
        vector = np.bincount(hashes % TEXT_DIM, weights, minlength=TEXT_DIM)
        return vector / (np.linalg.norm(vector) or 1)

    return lambda texts: [encode(text) for text in texts]


def word_counter() -> TextModel:
    """Return a stub embedding model that counts words per hash bucket (CRC-32 modulo `TEXT_DIM`)."""

    def encode(texts: list[str]) -> list[np.ndarray]:
        lowercased = pa.array([text.lower() for text in texts], pa.large_string())
        return [
            vectorize(words)
            for words in pc.split_pattern_regex(
                lowercased, f"[^{WORD_CHARACTERS}]+"
            ).to_pylist()
        ]

    def vectorize(words: list[str]) -> np.ndarray:
        hashes = np.array(
            [zlib.crc32(word.encode()) for word in words if word], dtype=np.int64
        )
        return np.bincount(hashes % TEXT_DIM, minlength=TEXT_DIM)

    return encode


def example_picker() -> LanguageModel:
    """Return a stub language model that echoes the reply of the few-shot example sharing the most question words."""

    def generate(prompt: str) -> str:
        *examples, question = prompt.split("\nQuestion: ")[1:]
        question_words = set(_tokenize(question))
        return max(
            examples, key=lambda ex: len(question_words.intersection(_tokenize(ex)))
        ).partition("Reply:\n")[2]

    return lambda prompts, _: [generate(prompt) for prompt in prompts]
