"""Seeded sampling and splitting based on row values, independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.frames import union_by_name
from civicpanel.functions.draws import uniform_hash
from civicpanel.session import get_shuffle_partitions

COPIES_PER_CHUNK = 100_000


def with_copy_number(
    df: DataFrame, copies_per_chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Add ``copy``, a one-based index among duplicate rows, so that each gets its own random value.

    Duplicates are counted and then exploded back into rows. Heavily duplicated rows are first split
    into chunks and repartitioned across the cluster. The partition count is explicit because Spark
    would otherwise coalesce the few small chunk rows into one partition.
    """
    counts = df.groupBy(df.columns).agg(F.count("*").alias("copies"))
    one = F.lit(1).cast("bigint")
    fits_one_chunk = F.col("copies") <= copies_per_chunk
    skewed = counts.filter(~fits_one_chunk).withColumn(
        "first", F.explode(F.sequence(one, "copies", F.lit(copies_per_chunk)))
    )
    num_partitions = get_shuffle_partitions(df.sparkSession)
    chunks = union_by_name(
        counts.filter(fits_one_chunk).withColumn("first", one),
        skewed.repartition(num_partitions, *df.columns, "first"),
    )
    last_copy = F.least("copies", F.col("first") + (copies_per_chunk - 1))
    return chunks.select(
        *df.columns, F.explode(F.sequence("first", last_copy)).alias("copy")
    )


def uniform_sample(
    df: DataFrame, size: int, seed: int, by: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer.

    Selects the rows with the lowest seeded hash of the ``by`` columns, which must determine all other columns.
    Hashes well above the expected cutoff are filtered out first; otherwise every task would send ``size`` rows
    to a single partition. The probability that too few remain is below 1e-20. Pass ``row_count`` if it is known.
    """
    row_count = df.count() if row_count is None else row_count
    oversample_size = size + 10 * sqrt(size) + 100
    hashed = with_copy_number(df).withColumn("draw", uniform_hash(seed, *by, "copy"))
    return (
        hashed.filter(F.col("draw") * row_count < oversample_size)
        .orderBy("draw", *by)
        .limit(size)
        .select(df.columns)
    )


def random_split(df: DataFrame, train_fraction: float, seed: int) -> DataFrame:
    """Add a ``split`` column that is ``train`` with probability ``train_fraction`` and ``test`` otherwise."""
    split = F.when(
        uniform_hash(seed, *df.columns, "copy") < train_fraction, "train"
    ).otherwise("test")
    return with_copy_number(df).withColumn("split", split).drop("copy")
