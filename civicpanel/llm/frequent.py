"""Select the most frequent entries of a counts table, capped at a size small enough to broadcast."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts_df: DataFrame, limit: int) -> pa.Table:
    """Collect the rows whose ``count`` exceeds the lowest threshold that keeps at most ``limit`` rows.

    ``counts_df`` should be materialised. Ties are kept or dropped together, so the result does not
    depend on partitioning. The threshold comes from a log-scale histogram with eight buckets per
    doubling, which has at most 512 rows.
    """
    bucket = F.floor(F.log2("count") * 8)
    cumulative_rows = 0
    for bucket_id, num_rows in sorted(
        counts_df.groupBy(bucket.alias("step")).agg(F.count("*")).collect(),
        reverse=True,
    ):
        cumulative_rows += num_rows
        if cumulative_rows > limit:
            return counts_df.filter(bucket > bucket_id).toArrow()
    return counts_df.toArrow()
