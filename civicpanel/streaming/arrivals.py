"""Streaming readers that process input tables and folders in bounded micro-batches."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from civicpanel.domain import Dataset
from civicpanel.session import SHUFFLE_PARTITIONS, overridden, get_shuffle_partitions
from civicpanel.sources.filesystem import list_child_names, is_file, move, size_in_bytes
from civicpanel.sources.stores import (
    FOLDER_SCHEMA,
    STORE_SCHEMA,
    to_store_objects,
    is_table,
    store_path,
)
from civicpanel.sources.tables import fingerprint_files, read_table_version, write_table

BATCHES = 3
# Maximum input per core in one micro-batch, regardless of backlog size.
BATCH_BYTES_PER_CORE = 128 << 20
_MAX_STATE_PARTITIONS = 64


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed all currently available data."""
    writer.trigger(availableNow=True).start().awaitTermination()


def run_aggregation_available_now(
    spark: SparkSession, writer: DataStreamWriter
) -> None:
    """Process all available data for a streaming aggregation whose state is one row per cell or year.

    Spark keeps a state store per shuffle partition and commits each one in every micro-batch. This state
    stays small at any input volume, so the partition count is capped even if the session is tuned for large joins.
    """
    num_partitions = min(
        get_shuffle_partitions(spark),
        spark.sparkContext.defaultParallelism,
        _MAX_STATE_PARTITIONS,
    )
    with overridden(spark, SHUFFLE_PARTITIONS, str(num_partitions)):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    inbox: str,
    batches: int,
    identity: str | None = None,
) -> DataFrame:
    """Stream a Parquet table with the given schema in at least ``batches`` micro-batches.

    A folder is streamed in place, and files added later are picked up. A single file is first split into
    smaller files staged in ``inbox``, because Spark assigns whole files to a micro-batch. If the source file
    is replaced, only rows with a new value in the ``identity`` key column are appended. Without that column,
    new rows cannot be identified, so a replaced file raises ``RuntimeError``.
    """
    if not is_file(spark, path):
        return _rate_limited_reader(spark, schema, path, batches).parquet(path)
    staged_versions = [
        read_table_version(spark, f"{inbox}/{name}")
        for name in list_child_names(spark, inbox)
    ]
    staged_versions, source_version = [
        version for version in staged_versions if version
    ], fingerprint_files(spark, path)
    if source_version not in staged_versions:
        df = spark.read.schema(schema).parquet(path)
        if staged_versions and not identity:
            raise _source_replaced_error(path)
        if staged_versions:
            staged_df = spark.read.schema(schema).parquet(
                *(f"{inbox}/copy-{n}" for n in range(len(staged_versions)))
            )
            df = df.join(staged_df, identity, "left_anti")
        write_table(
            df,
            f"{inbox}/copy-{len(staged_versions)}",
            max_records=ceil(df.count() / batches),
            version=source_version,
        )
    return _rate_limited_reader(spark, schema, inbox, batches).parquet(
        f"{inbox}/copy-*"
    )


def stream_store(
    spark: SparkSession, source_dir: str, dataset: Dataset, inbox: str, batches: int
) -> DataFrame:
    """Stream a file store's objects, reading each path once, whether the store is a table or a folder."""
    path = store_path(spark, source_dir, dataset)
    if is_table(path):
        return stream_table(
            spark, path, STORE_SCHEMA, inbox, batches, identity="file_path"
        )
    reader = _rate_limited_reader(spark, FOLDER_SCHEMA, path, batches).option(
        "recursiveFileLookup", True
    )
    return to_store_objects(reader.format("binaryFile").load(path), path, dataset)


def stream_in_fetch_order(
    spark: SparkSession, path: str, schema: StructType, inbox: str, batches: int
) -> Iterator[DataFrame]:
    """Stage a table's new records and release one partition at a time, oldest first, yielding a stream after each.

    The caller must drain each stream before requesting the next. This ensures that the watermark
    advances in fetch order, which file order alone would not guarantee.
    """
    staging_dir = f"{inbox}/waiting"
    released_dir = f"{inbox}/released"
    num_partitions = max(
        batches, ceil(size_in_bytes(spark, path) / _max_batch_bytes(spark))
    )

    def stage_batch(
        batch_df: DataFrame, batch_id: int, version: str | None = None
    ) -> None:
        write_table(
            _with_fetch_time_partition(batch_df, num_partitions),
            f"{staging_dir}/{batch_id:09d}",
            partition_by="part",
            version=version,
        )

    if not is_file(spark, path):
        source_stream = _file_stream_reader(spark, schema).parquet(path)
        run_available_now(
            source_stream.writeStream.option(
                "checkpointLocation", f"{inbox}/checkpoint"
            ).foreachBatch(stage_batch)
        )
    elif not (staged_version := read_table_version(spark, f"{staging_dir}/{0:09d}")):
        stage_batch(
            spark.read.schema(schema).parquet(path), 0, fingerprint_files(spark, path)
        )
    elif staged_version != fingerprint_files(spark, path):
        raise _source_replaced_error(path)

    # A previous run may have stopped between releasing a partition and processing it.
    if list_child_names(spark, released_dir):
        yield _file_stream_reader(spark, schema).parquet(f"{released_dir}/*")
    for batch_name in list_child_names(spark, staging_dir):
        for partition in list_child_names(spark, f"{staging_dir}/{batch_name}"):
            move(
                spark,
                f"{staging_dir}/{batch_name}/{partition}",
                f"{released_dir}/{batch_name}-{partition.removeprefix('part=')}",
            )
            yield _file_stream_reader(spark, schema).parquet(f"{released_dir}/*")


def _with_fetch_time_partition(df: DataFrame, num_partitions: int) -> DataFrame:
    """Add a ``part`` column that buckets rows by approximate ``fetched_at`` quantile, zero-padded to sort in fetch order."""
    quantiles = F.percentile_approx(
        "fetched_at",
        [i / num_partitions for i in range(1, num_partitions + 1)],
        100 * num_partitions,
    )
    boundaries = sorted(set(df.agg(quantiles.cast("array<string>")).first()[0] or []))
    earlier_boundaries = F.filter(
        F.lit(boundaries).cast("array<timestamp_ntz>"),
        lambda boundary: boundary < F.col("fetched_at"),
    )
    return df.withColumn(
        "part", F.lpad(F.size(earlier_boundaries).cast("string"), 9, "0")
    )


def _source_replaced_error(path: str) -> RuntimeError:
    return RuntimeError(
        f"{path} was replaced after it was streamed; add new rows as further files of a folder"
    )


def _max_batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    # By default Spark skips files that are a week older than the newest it has seen.
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def _rate_limited_reader(
    spark: SparkSession, schema: StructType | str, path: str, batches: int
) -> DataStreamReader:
    batch_bytes = min(
        size_in_bytes(spark, path) // batches + 1, _max_batch_bytes(spark)
    )
    return _file_stream_reader(spark, schema).option("maxBytesPerTrigger", batch_bytes)
