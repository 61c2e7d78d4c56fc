"""Helpers for running streaming jobs one batch at a time, with restarts and injected failures."""

from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from wiretone.streaming.runs import Mode, StreamRun


def deliver_batches(tmp_path, *batches):
    """Append each batch to the source directory and yield a `StreamRun` to process it."""
    for batch_df in batches:
        batch_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "inbox"))
        mode = Mode.FINISH if batch_df is batches[-1] else Mode.CATCH_UP
        yield StreamRun(batch_df.sparkSession, tmp_path / "checkpoint", mode)


def split(df, column, *boundaries):
    """Split a DataFrame into half-open ranges of `column` at the given boundaries."""
    return [
        df.filter(col(column).between(low, high - 1))
        for low, high in zip((0, *boundaries), (*boundaries, 10**9))
    ]


class FailOnceSink:
    """Sink wrapper that raises once, right after the first write of the type named by `after`."""

    def __init__(self, sink, after="append"):
        self.sink = sink
        self.after = after
        self.has_applied = sink.has_applied
        self.has_failed = False

    def append(self, df, batch=None):
        self._write("append", df, batch)

    def correct(self, df, batch=None):
        self._write("correct", df, batch)

    def _write(self, operation, df, batch):
        getattr(self.sink, operation)(df, batch)
        if operation == self.after and not self.has_failed:
            self.has_failed = True
            raise OSError("power cut")


def rerun_on_failure(run, job):
    """Run a job, restarting from its checkpoint after each failure injected by a `FailOnceSink`."""
    try:
        job(run)
    except StreamingQueryException as error:
        assert "power cut" in str(error)
        rerun_on_failure(StreamRun(run.spark, run.checkpoint, run.mode), job)
