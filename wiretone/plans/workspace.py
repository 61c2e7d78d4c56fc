"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import atexit
import re
import shutil
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wiretone.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all of the session's executors run on this machine."""
    return (
        re.fullmatch(r"local(-cluster)?(\[.*])?", spark.sparkContext.master) is not None
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a single-machine session falls back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="wiretone-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate lineage by writing `rows` to the checkpoint directory. Later plans also get accurate size statistics."""
    return write_and_reload(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize `rows` in a staging directory that is deleted when the context exits."""
    staging_dir = new_scratch_path(rows.sparkSession, purpose)
    staged_df = write_and_reload(rows, staging_dir)
    try:
        yield staged_df
    finally:
        Folder(rows.sparkSession, staging_dir).remove()


class IterationCheckpointer:
    """Checkpoints the state of a loop. Each save deletes the previous checkpoint, so at most two are ever on disk."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._own_folder: Folder | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Write the next checkpoint. The previously returned DataFrame stays readable until this call succeeds."""
        folder = Folder(
            rows.sparkSession, new_scratch_path(rows.sparkSession, self._purpose)
        )
        checkpoint_df = write_and_reload(rows, folder.path)
        if self._own_folder:
            self._own_folder.remove()
        self._own_folder = folder
        return checkpoint_df


def write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet to `path`, which must not exist yet, and read them back."""
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. A lost partition is recomputed from its lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query started inside the context keeps the overrides."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
