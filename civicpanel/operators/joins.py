"""Skew-tolerant joins of per-key aggregates back onto their source rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from civicpanel.sources.tables import materialise

BROADCAST_BYTES = 64 << 20
HOT_KEYS = 1_000
SALTS = 256
_FIELD_BYTES = 16


def measured_bytes(rows: DataFrame) -> int:
    """Estimate an upper bound on the in-memory size of a DataFrame without array or map columns."""
    return rows.agg(F.sum(_estimate_bytes(F.struct("*"), rows.schema))).first()[0] or 0


def _estimate_bytes(column: Column, kind: DataType) -> Column:
    base_bytes = F.lit(_FIELD_BYTES).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(column[field.name], field.dataType) for field in kind),
            base_bytes,
        )
    return (
        base_bytes + F.zeroifnull(F.octet_length(column))
        if isinstance(kind, StringType | BinaryType)
        else base_bytes
    )


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if ``count`` rows fit within ``BROADCAST_BYTES``. Assumes fixed-width columns."""
    return (
        F.broadcast(df)
        if count * _FIELD_BYTES * (len(df.columns) + 1) <= BROADCAST_BYTES
        else df
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    *,
    frequency: str,
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Inner- or left-join a large ``rows`` table to a ``lookup`` with one or a few rows per key.

    The lookup is materialised and its size estimated first. A small lookup is broadcast to avoid
    shuffling ``rows``. Otherwise the join is salted on the keys with the highest ``frequency``, the
    lookup column holding each key's row count.
    """
    lookup = materialise(lookup)
    if measured_bytes(lookup) <= broadcast_bytes:
        return rows.join(F.broadcast(lookup), list(join_keys), how)
    return _salted_join(rows, lookup, list(join_keys), frequency, how)


def _salted_join(
    rows: DataFrame, lookup: DataFrame, join_keys: list[str], frequency: str, how: str
) -> DataFrame:
    """Run a sort-merge join with hot keys salted, so no unsalted key exceeds ``1 / HOT_KEYS`` of the rows.

    The salt is derived from the input partition ID, so it distributes even identical rows and is
    deterministic across task retries. Null keys never match and are also salted.
    """
    top_keys = (
        lookup.orderBy(F.desc(frequency), *join_keys)
        .limit(HOT_KEYS)
        .select(join_keys)
        .distinct()
    )
    hot_keys = F.broadcast(top_keys.withColumn("hot", F.lit(True)))
    needs_salt = reduce(or_, (F.col(key).isNull() for key in join_keys), F.col("hot"))
    salt = F.when(needs_salt, F.spark_partition_id() % SALTS).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(F.col("hot"), SALTS - 1).otherwise(0))
    )
    salted_rows = (
        rows.join(hot_keys, join_keys, "left").withColumn("salt", salt).drop("hot")
    )
    salted_lookup = (
        lookup.join(hot_keys, join_keys, "left")
        .withColumn("salt", exploded_salts)
        .drop("hot")
    )
    return salted_rows.join(
        salted_lookup.hint("merge"), [*join_keys, "salt"], how
    ).drop("salt")
