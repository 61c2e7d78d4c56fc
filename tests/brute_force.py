"""Naive reference implementations of the audio computations, written independently of the library."""

import io
import math
import wave

import numpy as np

from tests.builders import collect_dicts


def reference_mel_weights() -> np.ndarray:
    def mel_to_hz(mel: float) -> float:
        return mel * 200 / 3 if mel < 15 else 1_000 * 6.4 ** ((mel - 15) / 27)

    band_edges = [mel_to_hz(n * (15 + 27 * math.log(8, 6.4)) / 129) for n in range(130)]
    fft_freqs = [n * 16_000 / 2_048 for n in range(1_025)]
    return np.array(
        [
            [
                max(0, min((f - low) / (peak - low), (high - f) / (high - peak)))
                * 2
                / (high - low)
                for f in fft_freqs
            ]
            for low, peak, high in zip(band_edges, band_edges[1:], band_edges[2:])
        ]
    )


MEL_WEIGHTS = reference_mel_weights()


def read_with_wave_module(content: bytes) -> tuple[int, int, int, bytes] | None:
    try:
        with wave.open(io.BytesIO(content)) as file:
            channels = file.getnchannels()
            width = file.getsampwidth()
            data = file.readframes(file.getnframes())
            return (
                file.getframerate(),
                channels,
                width,
                data[: len(data) - len(data) % (channels * width)],
            )
    except (wave.Error, EOFError):
        return None


def reference_audio_embedding(content: bytes) -> np.ndarray | None:
    rate, channels, width, data = read_with_wave_module(content) or (0, 0, 0, b"")
    if (rate, width) != (16_000, 2) or not data:
        return None
    mono = (
        (np.frombuffer(data, "<i2") / 32_768)
        .reshape(-1, channels)
        .mean(axis=1)[: 30 * 16_000]
    )
    padded = np.concatenate([np.zeros(1_024), mono, np.zeros(1_024)])
    hann = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(2_048) / 2_048)
    starts = range(0, len(padded) - 2_047, 512)
    powers = [
        MEL_WEIGHTS @ abs(np.fft.fft(padded[start : start + 2_048] * hann)[:1_025]) ** 2
        for start in starts
    ]
    decibels = 10 * np.log10(np.clip(powers, 1e-10, None))
    band_means = np.clip(decibels - decibels.max(), -80, None).mean(axis=0)
    return (band_means - band_means.mean()) / (band_means.std() + 1e-8)


def cosine(left, right) -> float:
    return np.dot(left, right) / np.linalg.norm(left) / np.linalg.norm(right)


def unit_vectors(df, id_column: str, vector_column: str, dim: int) -> dict:
    vectors = {
        row[id_column]: np.array(row[vector_column] or [], dtype=float)
        for row in collect_dicts(df, id_column)
    }
    valid_vectors = {
        key: v
        for key, v in vectors.items()
        if len(v) == dim and np.isfinite(v).all() and v.any()
    }
    return {
        key: vector / np.linalg.norm(vector) for key, vector in valid_vectors.items()
    }
