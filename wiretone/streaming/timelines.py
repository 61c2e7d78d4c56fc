"""Paged state for a connection's time-ordered samples, so a batch accesses only the samples near each update."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql.streaming.stateful_processor import MapState

from wiretone.operators.baselines import HISTORY_SIZE
from wiretone.schemas import BINARY, LONG, TEXT, struct

CONNECTION_KEY = struct(subscriber=TEXT, second_party=TEXT)
HEAD_STATE = struct(last_heard=LONG, page_starts=BINARY, samples=BINARY)
PAGE_KEY = struct(CONNECTION_KEY, start=LONG)
PAGE_STATE = struct(samples=BINARY)

# A page is split at this offset once the remainder holds more than HISTORY_SIZE samples.
PAGE_SAMPLES = 128


class Reading(NamedTuple):
    """A sample and its preceding values. A `weight` of -1 retracts a previously emitted reading."""

    sample_time: int
    sample_value: int
    history: list[int]
    weight: int
    is_first: bool


class Timeline:
    """Paged time series of samples for one connection.

    The head state entry holds the newest page and the start times that index the older pages in the page state.
    In-order samples need only the head entry. A late sample needs at most three more pages, however late it is.
    """

    def __init__(
        self, connection_key: tuple, head_state: MapState, page_state: MapState
    ):
        self._connection = connection_key
        self._heads = head_state
        self._pages = page_state
        self.last_heard, page_starts, newest_page = head_state.getValue(
            connection_key
        ) or (None, _serialize_int64s([-(2**63)]), b"")
        self._starts = np.frombuffer(page_starts, np.int64).tolist()
        self._loaded = {self._starts[-1]: _deserialize_samples(newest_page)}
        self._changed = set()

    def add(self, time: int, value: int) -> Iterator[Reading]:
        """Add `value` to the sample at `time`, and yield retractions and updated readings for all affected samples."""
        page_index = max(bisect_right(self._starts, time) - 1, 0)
        times, values = self._page(page_index)
        offset = bisect_left(times, time)
        history = self._values_before(page_index, offset)
        old_samples = self._samples_from(page_index, offset)
        if is_first := times[offset : offset + 1] != [time]:
            times.insert(offset, time)
            values.insert(offset, 0)
        values[offset] += value
        successors = old_samples[:HISTORY_SIZE] if is_first else old_samples[1:]
        new_samples = [(time, values[offset]), *successors]
        self._note_change(page_index)
        for weight, samples in (
            (-1, successors if is_first else old_samples),
            (1, new_samples),
        ):
            rolling_history = history
            for sample in samples:
                yield Reading(
                    *sample, rolling_history, weight, is_first and sample[0] == time
                )
                rolling_history = [*rolling_history, sample[1]][-HISTORY_SIZE:]

    def forget_before(self, time: int) -> None:
        """Evict pages that are not needed for the history of any sample at or after `time`."""
        while len(self._starts) > 2 and self._starts[2] <= time:
            self._drop_oldest_page()

    def forget(self) -> None:
        """Clear all samples and remove the connection's state entries."""
        while len(self._starts) > 1:
            self._drop_oldest_page()
        self._loaded[self._starts[0]] = [], []
        self._heads.removeKey(self._connection)

    def save(self) -> None:
        """Write the head entry and any modified older pages to the state store."""
        for start in self._changed.intersection(self._starts[:-1]):
            self._pages.updateValue(
                (*self._connection, start), (_serialize_int64s(self._loaded[start]),)
            )
        self._heads.updateValue(
            self._connection,
            (
                self.last_heard,
                _serialize_int64s(self._starts),
                _serialize_int64s(self._page(-1)),
            ),
        )

    def _page(self, page_index: int) -> tuple[list[int], list[int]]:
        if (start := self._starts[page_index]) not in self._loaded:
            self._loaded[start] = _deserialize_samples(
                *self._pages.getValue((*self._connection, start))
            )
        return self._loaded[start]

    def _values_before(self, page_index: int, place: int) -> list[int]:
        prev_page_values = (
            self._page(page_index - 1)[1] if page_index and place < HISTORY_SIZE else []
        )
        return (
            prev_page_values
            + self._page(page_index)[1][max(place - HISTORY_SIZE, 0) : place]
        )[-HISTORY_SIZE:]

    def _samples_from(self, page_index: int, place: int) -> list[tuple[int, int]]:
        times, values = self._page(page_index)
        samples = list(zip(times[place:], values[place:]))
        if len(samples) <= HISTORY_SIZE and page_index + 1 < len(self._starts):
            samples += zip(*self._page(page_index + 1))
        return samples[: HISTORY_SIZE + 1]

    def _note_change(self, page_index: int) -> None:
        start, (times, values) = self._starts[page_index], self._page(page_index)
        self._changed.add(start)
        if len(times) > PAGE_SAMPLES + HISTORY_SIZE:
            self._starts.insert(page_index + 1, split_time := times[PAGE_SAMPLES])
            self._loaded[start] = times[:PAGE_SAMPLES], values[:PAGE_SAMPLES]
            self._loaded[split_time] = times[PAGE_SAMPLES:], values[PAGE_SAMPLES:]
            self._changed.add(split_time)

    def _drop_oldest_page(self) -> None:
        self._pages.removeKey((*self._connection, self._starts.pop(0)))


def _serialize_int64s(values: object) -> bytes:
    return np.array(values, np.int64).tobytes()


def _deserialize_samples(samples: bytes) -> tuple[list[int], list[int]]:
    return tuple(np.frombuffer(samples, np.int64).reshape(2, -1).tolist())
