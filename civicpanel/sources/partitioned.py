"""A plain partitioned Parquet table whose partitions can be overwritten safely in a single write.

Overwriting partitions from a query that reads them loses rows if the job fails mid-commit. To prevent
this, each change saves a write-ahead record and moves the old partitions to the journal, where they are
retained as history. An interrupted change is completed the next time the table is opened. The table
remains readable by ``spark.read.parquet``. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.frames import union_by_name
from civicpanel.functions.dates import year_of
from civicpanel.sources.filesystem import (
    list_child_names,
    exists,
    move,
    read_write_ahead_record,
    write_text,
)
from civicpanel.sources.tables import clustered, is_finished, mark_finished, write_table


@dataclass(frozen=True)
class PartitionSpec:
    """A partitioning scheme that derives the partition ``column`` by applying ``folder`` to the ``basis`` column.

    Every spec yields a bounded number of partitions, so their values can be collected to the driver.
    """

    column: str
    basis: str
    folder: Callable[[Column], Column]

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the partition column to the rows."""
        return rows.withColumn(self.column, self.folder(F.col(self.basis)))


BY_MONTH = PartitionSpec(
    "created_month",
    "created_date",
    lambda day: F.coalesce(F.substring(day, 1, 7), F.lit("undated")),
)
BY_YEAR = PartitionSpec("created_year", "created_date", year_of)


class PartitionedTable:
    """A partitioned table at ``path``, created from ``initial`` if it does not exist yet. Rows are unique on ``keys``."""

    def __init__(
        self,
        path: str,
        keys: Sequence[str],
        partition_spec: PartitionSpec,
        initial: DataFrame,
    ) -> None:
        self.path, self.journal = path, f"{path}/_journal"
        self.spark = initial.sparkSession
        self.columns = initial.columns
        df = partition_spec.assign(initial)
        self._keys = list(keys)
        self._layout = partition_spec
        self._schema = df.schema
        if not is_finished(self.spark, path):
            write_table(
                clustered(df, partition_spec.column),
                path,
                partition_by=partition_spec.column,
            )
        elif (plan := self._last_plan()) and not self.has_applied(plan["change"]):
            self._carry_out(**plan)

    def read(self) -> DataFrame:
        """Read the table, including its partition column."""
        return self._read(self.path)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching the keys in ``keys_df``. A small key set filters the table in the scan stage."""
        return self.read().join(keys_df, self._keys, "left_semi")

    def has_applied(self, change: str) -> bool:
        """Return whether the given change has been committed."""
        return exists(self.spark, f"{self.journal}/{change}.applied")

    def version(self) -> str:
        """Return an identifier for the table's current state."""
        return f"after {self._last_plan().get('change')}"

    def exchange(self, change: str, leaving: DataFrame, entering: DataFrame) -> None:
        """Delete ``leaving`` and insert ``entering``, rewriting only affected partitions. Idempotent per ``change``."""
        if self.has_applied(change):
            return
        tagged_dfs = (
            df.select(*self.columns, F.lit(df is entering).alias("enters"))
            for df in (leaving, entering)
        )
        changes_df = write_table(
            self._layout.assign(union_by_name(*tagged_dfs)),
            f"{self.journal}/{change}/exchanged",
        )
        partition_values = sorted(
            row[0]
            for row in changes_df.select(self._layout.column).distinct().collect()
        )
        write_text(
            self.spark,
            f"{self.journal}/last_change.json",
            json.dumps({"change": change, "folders": partition_values}),
        )
        self._carry_out(change, partition_values)

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(path)

    def _last_plan(self) -> dict:
        return read_write_ahead_record(self.spark, f"{self.journal}/last_change.json")

    def _carry_out(self, change: str, folders: Sequence) -> None:
        partition_col = self._layout.column
        backup_dir = f"{self.journal}/{change}/superseded"
        if not is_finished(self.spark, backup_dir):
            for name in {f"{partition_col}={value}" for value in folders}.intersection(
                list_child_names(self.spark, self.path)
            ):
                move(self.spark, f"{self.path}/{name}", f"{backup_dir}/{name}")
            mark_finished(self.spark, backup_dir)
        changes_df = self.spark.read.parquet(f"{self.journal}/{change}/exchanged")
        unchanged_df = self._read(backup_dir).join(changes_df, self._keys, "left_anti")
        merged_df = clustered(
            union_by_name(unchanged_df, changes_df.filter("enters").drop("enters")),
            partition_col,
        )
        merged_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite", partitionBy=partition_col
        )
        write_text(self.spark, f"{self.journal}/{change}.applied")
