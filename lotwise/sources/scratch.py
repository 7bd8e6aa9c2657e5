"""Intermediate tables stored in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lotwise.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one if it is unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lotwise-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder that is deleted when the enclosing :func:`scratch_scope` or the application exits."""
    return _create_temp_folder(spark, label).path


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark), f"lotwise-{label}")
    _scoped_temp_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit, so they do not accumulate in long-running jobs.

    Also works as a decorator. Results used outside the block must not depend on tables materialized inside it.
    """
    temp_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    This truncates lineage like ``checkpoint()``, and also gives downstream reads column pruning, predicate
    pushdown and accurate size statistics.
    """
    return _write(rows, _create_temp_folder(rows.sparkSession, "table"), compression)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    folder = _create_temp_folder(spark, "table")
    with scratch_scope():
        return _write(compute(), folder)


class IterationCheckpointer:
    """Checkpoints the working table of an iterative job, keeping only the latest iteration on disk."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration, then delete the previous checkpoint."""
        previous_folder, self._folder = self._folder, _create_temp_folder(
            rows.sparkSession, "pass"
        )
        checkpointed_df = _write(rows, self._folder)
        if previous_folder:
            previous_folder.remove()
        return checkpointed_df


def _write(
    rows: DataFrame, folder: TemporaryFolder, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(f"{folder.path}/rows", compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder.path}/rows")
