"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded chunks of data."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from swaptally.sources.folders import ScratchFolder
from swaptally.sources.scratch import shared_folder

CHUNK_BYTES = 1 << 20
MAX_BUFFERED_BYTES = 128 << 20

# Per-row overhead added to the text size, so that chunks of empty strings are also bounded.
_ROW_BYTES = 256


@cache
def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once, so it does not have to be installed on them."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # Imported from a `--py-files` archive, which Spark already distributes.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = ScratchFolder(spark, shared_folder(spark), "library")
    folder.publish_bytes(f"{folder.name}.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(folder.child(f"{folder.name}.zip"))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks with about `chunk_bytes` in a string or binary `column`."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        byte_offsets = np.cumsum(sizes + _ROW_BYTES) - sizes - _ROW_BYTES
        _, chunk_starts = np.unique(byte_offsets // chunk_bytes, return_index=True)
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow`, buffering output until the input ends or `MAX_BUFFERED_BYTES` is reached.

    The socket to a Python worker can deadlock when it is full in both directions. Because the
    worker outlives the task, memory freed by the task is also released to the operating system.
    """
    ship_library(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        buffered_bytes = 0
        prefetcher = _PrefetchIterator(batches)
        for result in transform(iter(prefetcher)):
            buffer.append(result)
            buffered_bytes += result.nbytes
            if prefetcher.is_read or buffered_bytes >= MAX_BUFFERED_BYTES:
                yield from buffer
                buffer, buffered_bytes = [], 0
        yield from buffer
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], dict],
    schema: str,
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of rows to the columns returned by `transform`."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, column, chunk_bytes):
            yield pa.record_batch(transform(chunk))

    return map_batches(df, process_partition, schema)


def with_computed_columns(
    df: DataFrame,
    column: str,
    compute: Callable[[pa.Array], dict],
    schema: str,
    keep_input: bool = True,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to `column` one chunk at a time.

    Like `withColumns`, this replaces existing columns with the same name.
    """
    new_cols = [field.split()[0] for field in schema.split(",")]
    df = df.drop(*new_cols)
    # Use positional aliases, since `mapInArrow` fails on column names that contain a dot.
    original_names = {f"_{index}": name for index, name in enumerate(df.columns)}
    aliased_df = df.toDF(*original_names)
    input_col = f"_{df.columns.index(column)}"
    passthrough_cols = [
        alias for alias in original_names if keep_input or alias != input_col
    ]

    def add_columns(chunk: pa.RecordBatch) -> dict:
        return {alias: chunk[alias] for alias in passthrough_cols} | compute(
            chunk[input_col]
        )

    fields = (
        [aliased_df.select(passthrough_cols).schema.toNullable().toDDL()]
        if passthrough_cols
        else []
    )
    result_df = map_chunks(
        aliased_df, add_columns, ",".join([*fields, schema]), input_col, chunk_bytes
    )
    return result_df.toDF(
        *(original_names[alias] for alias in passthrough_cols), *new_cols
    )


class _PrefetchIterator:
    """Batch iterator that prefetches one batch to detect the end of the input."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self._batches = batches
        self.is_read = False

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        for batch, next_batch in pairwise(chain(self._batches, [None])):
            self.is_read = next_batch is None
            _release_memory()
            yield batch


def _release_memory() -> None:
    # The system pool is the allocator that NumPy and the tokenizer use.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
