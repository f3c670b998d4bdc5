"""Top-k selection over a table of counts, used to bound model size."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts_df: DataFrame, keys: Sequence[str], limit: int) -> pa.Table:
    """Return the top `limit` rows by positive `count`, descending, breaking ties by `keys`.

    A plain top-k collects `limit` rows from every partition. To avoid that, first build a log-scale
    histogram of the counts (four buckets per power of two, at most 252) and filter out counts too
    low to qualify.
    """
    bucket = F.floor(F.log2("count") * 4)
    min_bucket, cumulative_rows = 0, 0
    for min_bucket, num_rows in sorted(
        counts_df.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_rows += num_rows
        if cumulative_rows >= limit:
            break
    return (
        counts_df.where(bucket >= min_bucket)
        .orderBy(F.desc("count"), *keys)
        .limit(limit)
        .toArrow()
    )
