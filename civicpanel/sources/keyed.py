"""A merge-on-read table with one current row per key, where an upsert writes only the changed rows.

Each change is appended as a delta, and reads select the latest row per key. Once the deltas outgrow the
base, both are compacted into a new base, so amortised write amplification is constant. Bases alternate
between two folders, so a failure at any point leaves the last committed state intact. Concurrent
writers are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.frames import union_by_name
from civicpanel.sources.filesystem import (
    list_child_names,
    exists,
    size_in_bytes,
    write_text,
)
from civicpanel.sources.tables import read_table_version, write_table

# Compaction is not worthwhile below this total delta size, however small the base.
_LEAST_FOLDED_BYTES = 4 << 20


class KeyedTable:
    """A keyed table at ``path``, created from ``initial`` if it does not exist yet. Keys must not be null.

    The latest row per key has the greatest values in the ``recency`` columns. Ties go to the most recent write.
    """

    def __init__(
        self,
        path: str,
        keys: Sequence[str],
        initial: DataFrame,
        recency: Sequence[str] = (),
    ) -> None:
        self.path, self.journal = path, f"{path}/_journal"
        self.spark = initial.sparkSession
        self.columns = initial.columns
        self._keys = list(keys)
        self._recency = recency
        self._schema = initial.schema
        self._generation = max(
            int(read_table_version(self.spark, f"{path}/base-{slot}") or 0)
            for slot in (0, 1)
        )
        if not self._generation:
            self._start_base(initial)
        self._deltas = len(list_child_names(self.spark, self._delta_root()))
        if self._deltas and not self.last_change():
            self._deltas -= 1

    def read(self) -> DataFrame:
        """Return the latest row per key. Only keys that appear in a delta are aggregated."""
        if not self._deltas:
            return self._base()
        changed_keys = self._delta_rows().select(self._keys)
        return union_by_name(
            self._base().join(changed_keys, self._keys, "left_anti"),
            self.lookup(changed_keys),
        ).select(self.columns)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest row for each key in ``keys_df``. A small key set filters the table in the scan stage."""
        df = self._base().withColumn("delta", F.lit(0))
        df = union_by_name(df, self._delta_rows()) if self._deltas else df
        latest_row = F.max_by(
            F.struct(*self.columns), F.struct(*self._recency, "delta")
        )
        return (
            df.join(keys_df, self._keys, "left_semi")
            .groupBy(self._keys)
            .agg(latest_row.alias("row"))
            .select("row.*")
        )

    def version(self) -> str:
        """Return an identifier for the table's current state."""
        return f"base {self._generation} with {self._deltas} deltas"

    def last_change(self) -> str | None:
        """Return the ID of the latest change, or None if none has been committed since the current base."""
        return read_table_version(
            self.spark, f"{self._delta_root()}/delta={self._deltas}"
        )

    def has_applied(self, change: str) -> bool:
        """Return whether the given change has been committed."""
        return change == self.last_change() or exists(
            self.spark, f"{self.journal}/{change}.applied"
        )

    def append(self, change: str, rows: DataFrame) -> None:
        """Upsert ``rows`` as a new delta unless ``change`` was already applied. Keys in ``rows`` must be unique."""
        if self.has_applied(change):
            return
        if self._deltas:
            write_text(self.spark, f"{self.journal}/{self.last_change()}.applied")
            delta_bytes = size_in_bytes(self.spark, self._delta_root())
            if delta_bytes >= max(
                size_in_bytes(self.spark, self._base_path()) - delta_bytes,
                _LEAST_FOLDED_BYTES,
            ):
                self._start_base(self.read())
        write_table(
            rows.select(self.columns),
            f"{self._delta_root()}/delta={self._deltas + 1}",
            version=change,
        )
        self._deltas += 1

    def _start_base(self, rows: DataFrame) -> None:
        self._generation, self._deltas = self._generation + 1, 0
        write_table(rows, self._base_path(), version=str(self._generation))

    def _base_path(self) -> str:
        return f"{self.path}/base-{self._generation % 2}"

    def _delta_root(self) -> str:
        return f"{self._base_path()}/_changes/deltas"

    def _base(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(self._base_path())

    def _delta_rows(self) -> DataFrame:
        return (
            self.spark.read.schema(self._schema)
            .parquet(self._delta_root())
            .filter(F.col("delta") <= self._deltas)
        )
