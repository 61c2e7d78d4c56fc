"""Replay an archived table through a streaming job, to reprocess historical data or test a deployment."""

import math
import time
from collections.abc import Iterator

from pyspark.sql import SparkSession

from wiretone.plans.sizing import estimated_bytes
from wiretone.plans.workspace import new_scratch_path
from wiretone.sources.datasets import load_table
from wiretone.sources.files import Folder
from wiretone.sources.topics import default_batch_bytes
from wiretone.streaming.runs import Mode, StreamRun

MIN_BATCHES = 3
# Target number of bytes of the stored table per stream file.
FILE_BYTES = 8 * 1024**2


class Replay:
    """Replays a table from a data directory as a file stream at `source`, ordered by the column `order`.

    The table is range-partitioned into files, which the job consumes in several micro-batches of bounded size.
    Iterating yields `runs` stream runs, each with its share of the files; the last one signals the end of the input.
    Use multiple runs to test stopping and resuming. With `text_column`, only that column is written, as lines of text.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        order: str,
        runs: int = 1,
        text_column: str | None = None,
    ):
        self.spark = spark
        self.order = order
        self.runs = runs
        self.text_column = text_column
        self.rows = load_table(spark, data_dir, table)
        # A new scratch directory for the job's checkpoint. Callers can also write the job's output here.
        self.folder = new_scratch_path(spark, f"replay-{table}")
        self.source = f"{self.folder}/delivered"

    def __iter__(self) -> Iterator[StreamRun]:
        folder = Folder(self.spark, self.folder)
        file_sizes = self._write_files()
        target_batch_bytes = (
            sum(file_sizes.values()) // MIN_BATCHES
            + max(file_sizes.values(), default=0)
            + 1
        )
        batch_bytes = min(target_batch_bytes, default_batch_bytes(self.spark))
        now_millis = time.time_ns() // 1_000_000
        Folder(self.spark, self.source).create()
        for run_index in range(self.runs):
            for file_index, name in enumerate(file_sizes):
                if file_index * self.runs // len(file_sizes) == run_index:
                    # The file source processes files in order of modification time.
                    folder.set_modified(name, now_millis - len(file_sizes) + file_index)
                    folder.rename(name, name.replace("waiting/", "delivered/"))
            mode = Mode.FINISH if run_index == self.runs - 1 else Mode.CATCH_UP
            yield StreamRun(
                self.spark, f"{self.folder}/checkpoint", mode, batch_bytes=batch_bytes
            )

    def _write_files(self) -> dict[str, int]:
        num_files_by_size = math.ceil(estimated_bytes(self.rows) / FILE_BYTES)
        num_files = max(
            num_files_by_size,
            self.spark.sparkContext.defaultParallelism,
            4 * MIN_BATCHES,
        )
        partitioned_df = self.rows.repartitionByRange(num_files, self.order).select(
            self.text_column or "*"
        )
        partitioned_df.write.save(
            f"{self.folder}/waiting", "text" if self.text_column else "parquet"
        )
        file_sizes = Folder(self.spark, self.folder).sizes("waiting/part-*")
        return dict(
            sorted(file_sizes.items(), key=lambda entry: int(entry[0].split("-")[1]))
        )
