"""Parquet table I/O. Inputs are read with explicit schemas to avoid a schema inference job."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicpanel.domain import REQUESTS, Dataset
from civicpanel.sources.filesystem import (
    delete_allocated_folder,
    allocate_folder,
    read_text,
    write_text,
)

log = logging.getLogger(__name__)

REQUEST_UPDATES = "request_updates"
_FINISHED_MARKER = "_FINISHED"
_scratch_tables: list[str] = []


def table_path(source_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder of them."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, source_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read an input table with the given schema."""
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


def read_raw_table(spark: SparkSession, source_dir: str, dataset: Dataset) -> DataFrame:
    """Read a dataset's raw table, which has one row per fetched version of a record."""
    return read_table(spark, source_dir, dataset.table, dataset.reading)


def read_request_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the incremental batch of raw request records."""
    return read_table(spark, source_dir, REQUEST_UPDATES, REQUESTS.reading)


def clustered(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance rows by the output partition columns. Spark splits skewed partitions and coalesces small ones."""
    return rows.hint("rebalance", *columns)


def write_table(
    rows: DataFrame,
    path: str,
    *,
    partition_by: str | None = None,
    max_records: int = 0,
    version: str | None = None,
) -> DataFrame:
    """Overwrite ``path`` with the rows as Snappy-compressed Parquet and return the written table.

    ``max_records`` limits the rows per file; 0 means no limit. A completion marker containing ``version`` is
    written last. It is stored inside the table, so it is absent during an overwrite or after a partial write.
    """
    writer = rows.write.options(
        partitionOverwriteMode="static", maxRecordsPerFile=max_records
    )
    writer.parquet(
        path, mode="overwrite", partitionBy=partition_by, compression="snappy"
    )
    mark_finished(rows.sparkSession, path, version)
    log.info("Wrote %s", path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def mark_finished(spark: SparkSession, path: str, version: str | None = None) -> None:
    """Write the folder's completion marker, with an optional version."""
    write_text(spark, f"{path}/{_FINISHED_MARKER}", version or "")


def read_table_version(spark: SparkSession, path: str) -> str | None:
    """Return the version in a table's completion marker (possibly empty), or None if there is no marker."""
    return read_text(spark, f"{path}/{_FINISHED_MARKER}")


def is_finished(spark: SparkSession, path: str, version: str | None = None) -> bool:
    """Return whether the table was fully written and, if ``version`` is given, has that version."""
    stored_version = read_table_version(spark, path)
    return stored_version is not None and version in (None, stored_version)


def get_or_create_table(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    version: str | None = None,
) -> DataFrame:
    """Return the stored table, building it first if it is missing, incomplete or not at the requested version."""
    if is_finished(spark, path, version):
        log.info("Reusing %s", path)
        return spark.read.parquet(path)
    return write_table(build(), path, version=version)


def materialise(rows: DataFrame) -> DataFrame:
    """Write the rows to the shared scratch folder so that they are computed once and survive executor loss."""
    path = allocate_folder(rows.sparkSession, "rows")
    _scratch_tables.append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that this process created with :func:`materialise` during the ``with`` block.

    A job's result may still depend on them, so it must be written or collected within the block. Jobs
    running in concurrent threads must share one block.
    """
    initial_count = len(_scratch_tables)
    try:
        yield
    finally:
        while len(_scratch_tables) > initial_count:
            delete_allocated_folder(spark, _scratch_tables.pop())


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Return a short hash of the files' paths, sizes and modification times, without reading their contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = F.coalesce(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.lit(0)
    )
    return files.agg(F.hex(digest)).first()[0]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small local data, such as model results. Using Arrow avoids starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
