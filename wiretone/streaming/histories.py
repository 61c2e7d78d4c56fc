"""Per-connection sample history in Spark's state store, so that any sample can be corrected later.

Connections are hashed into buckets so that Python is called once per bucket, but each has its own state entries. A
batch reads and writes only the entries for the connections it contains, regardless of the total state size.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    nullif,
    pmod,
    sort_array,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BooleanType, StructType
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from wiretone.functions.times import MICROS
from wiretone.schemas import CONNECTION, INT, LONG, TIME, struct
from wiretone.streaming import timelines
from wiretone.streaming.runs import StreamRun
from wiretone.streaming.timelines import Reading, Timeline

READINGS = struct(
    sample_time=TIME,
    sample_value=LONG,
    history=ArrayType(LONG),
    weight=INT,
    is_first=BooleanType(),
)
_NO_TIME = -(2**63)


def with_history(
    run: StreamRun,
    df: DataFrame,
    time_col: str,
    value: Column,
    known_at_col: str | None = None,
    initial_samples_df: DataFrame | None = None,
    ttl_seconds: int | None = None,
) -> DataFrame:
    """Add each row's bigint `value` to its connection's sample at `time_col`, and emit the row once per reading.

    A reading is a `sample_time` and `sample_value` with a `history` of the last few preceding values. A new, in-order
    sample produces one reading, with `is_first` set. Any other row updates a sample and the histories of later samples,
    so each of those produces two readings: a retraction (`weight` -1) and its replacement (`weight` 1).

    Rows must arrive ordered by `known_at_col`, which defaults to `time_col` and must not precede it. A new checkpoint
    is seeded from `initial_samples_df`, which holds one history per connection with the same time and value columns.

    By default state never expires and takes 16 bytes per sample. With `ttl_seconds`, a connection idle for longer than
    the TTL is reset, and a row later than the TTL is emitted with an empty history and not stored. Expiry is based on
    `known_at_col`, so a replay produces the same readings as a live run.
    """
    sample_columns = {"own_time": col(time_col), "own_value": value}
    sorted_samples = sort_array(
        collect_list(array(unix_micros(time_col), value))
    ).alias("samples")
    initial_state_df = initial_samples_df and initial_samples_df.groupBy(
        *CONNECTION
    ).agg(sorted_samples)
    input_df = df.withColumns(
        {**sample_columns, "own_known_at": col(known_at_col or time_col)}
    )
    processor = _HistoryProcessor(
        math.inf if ttl_seconds is None else ttl_seconds * MICROS
    )
    return _process_by_connection(
        run, input_df, processor, READINGS, initial_state_df
    ).drop(*sample_columns, "own_known_at")


def with_running_total(
    run: StreamRun, df: DataFrame, time_col: str, value: Column
) -> DataFrame:
    """Add a per-connection `running_total` of the bigint `value` to a stream ordered by `time_col`."""
    sample_columns = {"own_time": col(time_col), "own_value": value}
    return _process_by_connection(
        run,
        df.withColumns(sample_columns),
        _RunningTotalProcessor(),
        struct(running_total=LONG),
    ).drop(*sample_columns)


def _process_by_connection(
    run: StreamRun,
    df: DataFrame,
    processor: StatefulProcessor,
    added_fields: StructType,
    initial_state_df: DataFrame | None = None,
) -> DataFrame:
    """Run `processor` per bucket, passing timestamps as non-null longs to avoid time zone shifts and float coercion."""
    bucket = pmod(xxhash64(*CONNECTION), lit(run.state_buckets()))

    def group_by_bucket(input_df: DataFrame) -> GroupedData:
        micros_columns = {
            name: coalesce(unix_micros(name), lit(_NO_TIME))
            for name in _get_timestamp_columns(input_df.schema)
        }
        return input_df.withColumns({**micros_columns, "state_bucket": bucket}).groupBy(
            "state_bucket"
        )

    output_schema = struct(df.schema, added_fields)
    encoded_schema = struct(
        **{
            field.name: LONG if field.dataType == TIME else field.dataType
            for field in output_schema
        }
    )
    initial_state = initial_state_df and group_by_bucket(initial_state_df)
    timestamp_columns = {
        name: timestamp_micros(nullif(name, lit(_NO_TIME)))
        for name in _get_timestamp_columns(output_schema)
    }
    return (
        group_by_bucket(df)
        .transformWithStateInPandas(
            processor, encoded_schema, "append", "none", initial_state
        )
        .withColumns(timestamp_columns)
    )


def _get_timestamp_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == TIME]


def _group_and_sort_rows(
    bucket_pdf: pd.DataFrame, *columns: str
) -> dict[tuple, list[tuple]]:
    """Group rows by connection into sorted tuples of the `columns` values followed by the row index."""
    rows_by_connection = defaultdict(list)
    connections = zip(*(bucket_pdf[name].tolist() for name in CONNECTION))
    for connection, row in zip(
        connections,
        zip(*(bucket_pdf[name].tolist() for name in columns), range(len(bucket_pdf))),
    ):
        rows_by_connection[connection].append(row)
    return {connection: sorted(rows) for connection, rows in rows_by_connection.items()}


class _HistoryProcessor(StatefulProcessor):
    """Maintains and expires sample histories. Spark's built-in TTL uses the wall clock and never lets a catch-up run end."""

    def __init__(self, ttl: float):
        self.ttl = ttl

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.heads = handle.getMapState(
            "heads", timelines.CONNECTION_KEY, timelines.HEAD_STATE
        )
        self.pages = handle.getMapState(
            "pages", timelines.PAGE_KEY, timelines.PAGE_STATE
        )
        self.last_sweep = handle.getValueState("last_sweep", struct(time=LONG))

    def handleInitialState(
        self, key: tuple, initial_state: pd.DataFrame, timer_values: object
    ) -> None:
        for *connection, samples in zip(
            *(initial_state[name] for name in (*CONNECTION, "samples"))
        ):
            self._apply(
                tuple(connection),
                [
                    (int(sample_time), int(sample_time), int(value), None)
                    for sample_time, value in samples
                ],
            )

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timer_values: object
    ) -> Iterator[pd.DataFrame]:
        if not (chunks := [chunk for chunk in rows if len(chunk)]):
            return
        bucket_pdf = pd.concat(chunks, ignore_index=True)
        readings = []
        for connection, updates in _group_and_sort_rows(
            bucket_pdf, "own_known_at", "own_time", "own_value"
        ).items():
            readings += self._apply(connection, updates)
        if self.ttl < math.inf:
            self._sweep(int(bucket_pdf["own_known_at"].max()))
        readings_pdf = pd.DataFrame(readings, columns=["number", *Reading._fields])
        yield bucket_pdf.drop(columns="state_bucket").iloc[
            readings_pdf.pop("number")
        ].reset_index(drop=True).join(readings_pdf)

    def _apply(self, connection: tuple, updates: list[tuple]) -> list[tuple]:
        timeline = Timeline(connection, self.heads, self.pages)
        readings = []
        for known_at, sample_time, value, row_index in updates:
            if (
                timeline.last_heard is not None
                and known_at - timeline.last_heard > self.ttl
            ):
                timeline.forget()
            timeline.last_heard = known_at
            is_within_ttl = known_at - sample_time <= self.ttl
            row_readings = (
                timeline.add(sample_time, value)
                if is_within_ttl
                else [Reading(sample_time, value, [], 1, is_first=False)]
            )
            readings += [(row_index, *reading) for reading in row_readings]
        timeline.forget_before(timeline.last_heard - self.ttl)
        timeline.save()
        return readings

    def _sweep(self, now: int) -> None:
        """Evict the bucket's idle connections, at most once per TTL period."""
        if self.last_sweep.exists() and now - self.last_sweep.get()[0] <= self.ttl:
            return
        self.last_sweep.update((now,))
        idle_connections = [
            tuple(key)
            for key, (last_seen, *_) in self.heads.iterator()
            if now - last_seen > self.ttl
        ]
        for connection in idle_connections:
            Timeline(connection, self.heads, self.pages).forget()


class _RunningTotalProcessor(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getMapState(
            "totals", timelines.CONNECTION_KEY, struct(total=LONG)
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timer_values: object
    ) -> Iterator[pd.DataFrame]:
        bucket_pdf = pd.concat(rows, ignore_index=True)
        running_totals = [0] * len(bucket_pdf)
        for connection, updates in _group_and_sort_rows(
            bucket_pdf, "own_time", "own_value"
        ).items():
            (total,) = self.totals.getValue(connection) or (0,)
            for _, value, row_index in updates:
                running_totals[row_index] = total = total + value
            self.totals.updateValue(connection, (total,))
        yield bucket_pdf.drop(columns="state_bucket").assign(
            running_total=running_totals
        )
