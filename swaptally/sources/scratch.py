"""Intermediate results, materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from swaptally.sources.folders import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_snapshots: ContextVar[list[Snapshot]] = ContextVar("snapshots")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _process_folder()


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new path under the shared directory."""
    return output_dir or ScratchFolder(spark, shared_folder(spark), "output").path


class Snapshot:
    """A DataFrame materialized to Parquet and read back as `rows`.

    This truncates lineage, freezes non-deterministic columns and gives the planner an accurate
    size. As a context manager, it yields the DataFrame and deletes its files on exit.
    """

    def __init__(self, rows: DataFrame, prefix: str, partition_by: Sequence[str] = ()):
        spark = rows.sparkSession
        self._folder = ScratchFolder(spark, shared_folder(spark), prefix)
        _scope_snapshots.get([]).append(self)
        rows.write.partitionBy(list(partition_by)).parquet(self._folder.path)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the snapshot's files. Call only when `rows` will not be read again."""
        self._folder.discard()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize `rows` for reuse until the enclosing `intermediates` block, if any, exits."""
    return Snapshot(rows, prefix).rows


@contextmanager
def intermediates() -> Iterator[list[Snapshot]]:
    """Track the snapshots this thread creates in the block and delete them on exit, even on error.

    DataFrames derived from them must be written or collected within the block.
    """
    snapshots: list[Snapshot] = []
    token = _scope_snapshots.set(snapshots)
    try:
        yield snapshots
    finally:
        _scope_snapshots.reset(token)
        for snapshot in snapshots:
            snapshot.discard()


def store_result(compute: Callable[[], DataFrame], prefix: str) -> Snapshot:
    """Snapshot the result of `compute` and delete any intermediate snapshots it created."""
    with intermediates() as snapshots:
        result = Snapshot(compute(), prefix)
        snapshots.remove(result)
    _scope_snapshots.get([]).append(result)
    return result


@cache
def _process_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="swaptally-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
