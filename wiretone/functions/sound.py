"""Decoding one clip and summing up its spectrum. These helpers run inside tasks."""

import struct
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from wiretone.functions.vectors import EPSILON
from wiretone.schemas import AUDIO_DIM

# The analysis behind a sound vector. Vectors are comparable only while these stay the same.
SAMPLE_RATE = 16_000
ANALYSED_SECONDS = 30
FFT_SIZE = 2_048
HOP_LENGTH = 512
MIN_POWER = 1e-10
DYNAMIC_RANGE_DB = 80

# A caller's decoder for other formats and rates, such as `soundfile.read` over the bytes. It returns samples from -1
# to 1, with one row per frame and one column per channel, and the sample rate.
Decoder = Callable[[bytes], tuple[np.ndarray, int]]


@dataclass(frozen=True)
class Clip:
    """Decoded sound: one row of `samples` per frame, in units of which `full_scale` is the loudest."""

    samples: np.ndarray
    sample_rate: int
    full_scale: int = 1

    @property
    def duration(self) -> float:
        """The length in seconds."""
        return len(self.samples) / self.sample_rate

    @property
    def is_standard(self) -> bool:
        """Whether the clip has 16-bit samples at the rate of the analysis."""
        return self.sample_rate == SAMPLE_RATE and self.full_scale == 2**15

    def waveform(self, seconds: int | None = None) -> np.ndarray:
        """The clip, or its first `seconds`, as one channel at 16,000 Hz with values from -1 to 1."""
        mono = (
            self.samples[: seconds and seconds * self.sample_rate].mean(
                axis=1, dtype=float
            )
            / self.full_scale
        )
        if self.sample_rate == SAMPLE_RATE or not len(mono):
            return mono
        # Cutting or padding the spectrum resamples without aliasing.
        length = max(1, round(len(mono) * SAMPLE_RATE / self.sample_rate))
        return np.fft.irfft(np.fft.rfft(mono), length) * (length / len(mono))


def decode(content: bytes | None, decoder: Decoder | None = None) -> Clip:
    """Read an integer PCM WAVE file, and hand anything else to `decoder`. Raises if the clip cannot be read."""
    if content is None:
        raise ValueError("no clip")
    try:
        return _read_wave(content)
    except ValueError:
        if decoder is None:
            raise
    return _run_decoder(content, decoder)


def prepare_for_analysis(clip: Clip, content: bytes, decoder: Decoder | None) -> Clip:
    """A clip as its sound vector is computed: a `decoder` also gets the WAVE files of another rate or width."""
    was_read_natively = clip.full_scale > 1
    return (
        _run_decoder(content, decoder)
        if decoder and was_read_natively and not clip.is_standard
        else clip
    )


def _run_decoder(content: bytes, decoder: Decoder) -> Clip:
    samples, sample_rate = decoder(content)
    samples = np.asarray(samples, dtype=float)
    return Clip(samples[:, None] if samples.ndim == 1 else samples, int(sample_rate))


def _read_wave(content: bytes) -> Clip:
    """Unlike the `wave` module, this counts the frames that are really there, so a cut upload is merely shorter."""
    if content[:4] != b"RIFF" or content[8:12] != b"WAVE":
        raise ValueError("not a WAVE file")
    layout, offset = None, 12
    while offset + 8 <= len(content):
        name, size = struct.unpack_from("<4sI", content, offset)
        body = memoryview(content)[offset + 8 : offset + 8 + size]
        if name == b"fmt " and len(body) >= 16:
            layout = struct.unpack_from("<HHi6xH", body)
        elif name == b"data" and layout:
            return _read_pcm(body, *layout)
        offset += 8 + size + size % 2
    raise ValueError("no format chunk followed by a data chunk")


def _read_pcm(
    body: memoryview, encoding: int, channels: int, sample_rate: int, bits: int
) -> Clip:
    if encoding != 1 or bits not in (8, 16, 24, 32) or channels < 1 or sample_rate < 1:
        raise ValueError("not integer PCM")
    width = bits // 8
    raw = np.frombuffer(body[: len(body) - len(body) % (width * channels)], np.uint8)
    if bits == 8:
        samples = raw.astype(np.int16) - 128
    elif bits == 24:
        samples = np.pad(raw.reshape(-1, 3), ((0, 0), (1, 0))).view("<i4") >> 8
    else:
        samples = raw.view(f"<i{width}")
    return Clip(samples.reshape(-1, channels), sample_rate, 2 ** (bits - 1))


def _mel_filters() -> np.ndarray:
    """Triangles of equal area, spaced evenly on Slaney's scale: linear up to 1 kHz, at mel 15, and then logarithmic."""
    log_step = np.log(6.4) / 27
    mels = np.linspace(
        0, 15 + np.log(SAMPLE_RATE / 2 / 1_000) / log_step, AUDIO_DIM + 2
    )
    corners = np.where(
        mels < 15, mels * 1_000 / 15, 1_000 * np.exp((mels - 15) * log_step)
    )
    frequencies = np.fft.rfftfreq(FFT_SIZE, 1 / SAMPLE_RATE)
    triangles = np.lib.stride_tricks.sliding_window_view(corners, 3)
    return np.array(
        [
            np.interp(frequencies, points, [0, 2 / (points[2] - points[0]), 0])
            for points in triangles
        ]
    )


def make_audio_vectorizer() -> Callable[[Clip], np.ndarray]:
    """A function from a clip to its sound vector: the standardised mean loudness of each mel band."""
    filters = _mel_filters().T
    hann = np.hanning(FFT_SIZE + 1)[:-1]

    def sound_vector(clip: Clip) -> np.ndarray:
        if not len(clip.samples):
            raise ValueError("no frames")
        padded = np.pad(clip.waveform(ANALYSED_SECONDS), FFT_SIZE // 2)
        spectra = np.fft.rfft(
            np.lib.stride_tricks.sliding_window_view(padded, FFT_SIZE)[::HOP_LENGTH]
            * hann
        )
        decibels = 10 * np.log10(
            np.maximum((spectra.real**2 + spectra.imag**2) @ filters, MIN_POWER)
        )
        bands = np.maximum(decibels - decibels.max(), -DYNAMIC_RANGE_DB).mean(axis=0)
        return (bands - bands.mean()) / (bands.std() + EPSILON)

    return sound_vector
