"""Apply a decoder or model to a column, capturing errors per row so that a bad row does not fail the job."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wiretone.plans.batches import map_small_batches
from wiretone.schemas import TEXT, struct

# Results can be far larger than their inputs, so output batches are capped at about this many rows.
MAX_OUTPUT_BATCH_ROWS = 512

# Takes a list of inputs and returns one output tuple per input.
InferenceStep = Callable[[list], Sequence[tuple]]


def format_error(error: Exception) -> str:
    """Format an exception for a row's error column."""
    return f"{type(error).__name__}: {error}"


def apply_inference_step(
    df: DataFrame,
    input_col: str,
    load_step: Callable[[], InferenceStep],
    output_schema: StructType,
    batch_size: int = 1,
) -> DataFrame:
    """Replace `input_col` with the `output_schema` columns and an `error` column, which is null unless the row failed.

    `load_step` runs once per task, so the model is loaded on the executor and never serialized. A batch that raises is
    retried row by row. Failing to load the step, or running out of memory, fails the task so that Spark retries it.
    A task holds one small batch of inputs in memory at a time, regardless of partition size.
    """
    passthrough = df.drop(input_col).schema
    result_schema = to_arrow_schema(struct(output_schema, error=TEXT))
    slice_size = max(MAX_OUTPUT_BATCH_ROWS // batch_size, 1) * batch_size

    def run_with_retry(step: InferenceStep, inputs: list) -> list[tuple]:
        try:
            return [
                (*result, None) for _, result in zip(inputs, step(inputs), strict=True)
            ]
        except MemoryError:
            raise
        except Exception as error:
            if len(inputs) > 1:
                return [
                    result for item in inputs for result in run_with_retry(step, [item])
                ]
            return [(None,) * len(output_schema) + (format_error(error),)]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        step = None
        slices = (
            batch.slice(offset, slice_size)
            for batch in batches
            for offset in range(0, len(batch), slice_size)
        )
        for batch in slices:
            step = step or load_step()
            results = []
            for start in range(0, batch.num_rows, batch_size):
                results += run_with_retry(
                    step, batch[input_col][start : start + batch_size].to_pylist()
                )
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*results), result_schema)
            ]
            yield pa.record_batch(
                batch.select(passthrough.names).columns + columns,
                names=passthrough.names + result_schema.names,
            )

    return map_small_batches(
        df, process_partition, struct(passthrough, output_schema, error=TEXT)
    )
