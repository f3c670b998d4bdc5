"""Helpers for reading and splitting the input tables of a text corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the Parquet file or directory `<table>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Check whether `doc_id` hashes to the holdout fold, one of `num_folds` folds.

    The split is deterministic across engines. Returns false for a null `doc_id`.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)
