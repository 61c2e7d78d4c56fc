"""Letting a model that hears only half a minute at once transcribe any length. These helpers run inside tasks.

Windows overlap by as much as they have to. A segment that comes near the end of a window may have been cut off, so it
is discarded, and the next window begins at the whole second before it. Nothing is then lost or doubled, and no segment
that fits a window with two seconds to spare is ever split.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from wiretone.functions.sound import Clip

WINDOW_SECONDS = 30
# A segment counts as complete only if at least this much of the window follows it.
GUARD_SECONDS = 1


class Segment(NamedTuple):
    """A passage of speech, with its times in seconds."""

    start_seconds: float
    end_seconds: float
    segment_text: str


# From one channel of sound to its segments, timed from its start, and its language code, which may be None. A model
# without timing may give its text instead, which is then one segment.
SpeechModel = Callable[
    [Clip], tuple[Sequence[tuple[float, float, str]] | str | None, str | None]
]
TranscriptionResult = tuple[list[Segment], str | None]


def transcribe_windows(
    model: SpeechModel, sound: Clip, start: int = 0, until: float = math.inf
) -> TranscriptionResult:
    """The segments that begin before `until`, and the first language that the model names.

    `sound` is a clip from its second `start` on, a multiple of the window. A segment that is too long for any window is
    cut at such multiples, so that listeners who start at different ones agree on it.
    """
    segments, lang, position, settled = [], None, start, -math.inf
    while position < min(until, start + sound.duration):
        end = position + WINDOW_SECONDS
        heard, named = _transcribe_window(model, sound, start, position, end, settled)
        complete = next(
            (
                n
                for n, segment in enumerate(heard)
                if segment.end_seconds > end - GUARD_SECONDS
            ),
            len(heard),
        )
        resume = min(
            [
                end - GUARD_SECONDS,
                *(math.floor(segment.start_seconds) for segment in heard[complete:]),
            ]
        )
        if end >= start + sound.duration:
            complete, resume = len(heard), end
        elif resume <= position:
            resume = end - position % WINDOW_SECONDS
            heard = (
                heard
                if resume == end
                else _transcribe_window(model, sound, start, position, resume, settled)[
                    0
                ]
            )
            complete = len(heard)
        segments += heard[:complete]
        position, lang = resume, lang or named
        settled = max([settled, *(segment.end_seconds for segment in heard[:complete])])
    return [segment for segment in segments if segment.start_seconds < until], (
        str(lang) if lang else None
    )


def whole_text(segments: Sequence[Segment]) -> str:
    """The segments' texts, with a space between them."""
    return " ".join(segment.segment_text for segment in segments)


def _transcribe_window(
    model: SpeechModel, sound: Clip, start: int, position: int, end: int, settled: float
) -> TranscriptionResult:
    """One window's segments in the clip's time, but not those that lie mostly before `settled` and are known."""
    rate = sound.sample_rate
    frames = sound.samples[(position - start) * rate : (end - start) * rate]
    window = Clip(frames.mean(axis=1, keepdims=True), rate, sound.full_scale)
    said, lang = model(window)
    timed = (
        [(0, math.inf, said or "")] if said is None or isinstance(said, str) else said
    )
    last = (position * rate + len(frames)) / rate

    def in_clip(seconds: float) -> float:
        # Rounding takes out what adding the position leaves in the last digits.
        return min(round(position + max(float(seconds), 0.0), 9), last)

    segments = sorted(
        Segment(in_clip(begins), in_clip(ends), str(text).strip())
        for begins, ends, text in timed
    )
    return [
        own
        for own in segments
        if own.segment_text and own.start_seconds + own.end_seconds > 2 * settled
    ], lang
