"""Read and write landed CSV files, preserving commas, quotes, line breaks and surrounding whitespace."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    rows: DataFrame,
    path: str,
    folders: Sequence[str],
    *,
    keep_others: bool,
    max_records: int = 0,
) -> None:
    """Write the rows as CSV, partitioned by the columns in ``folders``.

    Partitions that receive rows are overwritten, so the write is idempotent. ``keep_others`` preserves
    the other partitions (dynamic overwrite). ``max_records`` limits records per file; 0 means no limit.
    """
    overwrite_mode = "dynamic" if keep_others else "static"
    writer = rows.write.options(
        **_CSV_OPTIONS,
        partitionOverwriteMode=overwrite_mode,
        maxRecordsPerFile=max_records,
    )
    writer.partitionBy(*folders).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by :func:`write_csv`."""
    return spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True).csv(path)
