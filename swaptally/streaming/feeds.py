"""File sources for the streaming jobs: a watched folder and a growing table.

Both are read in place, and the checkpoint tracks every processed file. A later run therefore reads
only the newly added files, regardless of the directory layout.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from swaptally.sources.folders import Folder

# At most this many files are reprocessed after an interruption.
MAX_FILES_PER_BATCH = 10_000

SLICES_SETTING = "spark.swaptally.streaming.slices"
DEFAULT_SLICES = 3


def watch_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream existing and newly arriving Parquet files under `path`, recursively."""
    return _stream_reader(spark, schema).parquet(path, recursiveFileLookup=True)


def watch_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream a Parquet table stored as a single file or an optionally partitioned folder."""
    if Folder(spark, path).is_file():
        # Spark streams only directories and globs, so build a glob that matches just this file.
        path = re.sub(r".$", r"[\g<0>]", path)
    return _stream_reader(spark, schema).parquet(path).select(schema.names)


def split_stream_by_hash(
    stream: DataFrame, key_columns: Sequence[str], output_dir: str
) -> dict[str, DataFrame]:
    """Hash-partition a stream on `key_columns` into named feeds, to be checkpointed separately.

    Spark never splits a file across batches. Slicing allows progress to be checkpointed within a
    file, at the cost of one scan per slice. `SLICES_SETTING` sets the slice count; 1 suits a table
    with many files. The count is fixed for an output folder on its first run.
    """
    spark = stream.sparkSession
    configured_slices = spark.conf.get(SLICES_SETTING, str(DEFAULT_SLICES))
    if int(configured_slices) < 1:
        raise ValueError(f"{SLICES_SETTING} must be at least 1")
    num_slices = int(
        Folder(spark, f"{output_dir}/checkpoints").remember("slices", configured_slices)
    )
    slice_id = F.pmod(F.xxhash64(*key_columns), F.lit(num_slices))
    return {
        f"slice-{index}": stream.where(slice_id == index) for index in range(num_slices)
    }


def _stream_reader(spark: SparkSession, schema: StructType) -> DataStreamReader:
    # By default Spark skips new files dated over a week before the latest, which can affect copies.
    options = {"maxFilesPerTrigger": MAX_FILES_PER_BATCH, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options)
