"""Sharding by best-fit-decreasing bin packing.

Groups of rows are never split. In descending size order, each is assigned to the shard with the least free
space that can hold it, looked up in a balanced tree. A new shard is opened only if there is none.

Groups of equal size are interchangeable, so packing runs on a size histogram and plans how many groups of
each size go to each shard. Spark ranks the groups within each size and joins them to that plan. Sizes
are rounded up to 12 significant bits (under 0.05% error), which bounds the histogram at 110,000 rows for
any corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.llm.columns import (
    pack_row_struct,
    digest,
    unpack_row_struct,
    sanitise_text,
)
from civicpanel.llm.tree import Treap
from civicpanel.operators.joins import join_lookup
from civicpanel.operators.ranking import with_row_index
from civicpanel.sources.tables import materialise, create_small_dataframe

_SIZE_BITS = 12
_RANKS_PER_BLOCK = 256


class Placement(NamedTuple):
    """A shard assignment for the groups of a given size with rank in ``[first, end)``."""

    size: int
    first: int
    end: int
    shard: int


def assign_shards(
    df: DataFrame,
    size: Column,
    group_key: Column,
    *,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot``, a consecutive zero-based index within the shard.

    Pass either ``capacity`` to minimise the shard count, or ``shards`` to fix it. In the latter case the
    capacity is an even split, exceeded by the few groups that fit nowhere. Rows with the same ``group_key``,
    which should be short, get adjacent slots in one shard, ordered by ``doc_id``. A group larger than the
    capacity gets a dedicated shard.

    Sizes that are null or below 1 count as 1, and null keys form their own group. Size ties are broken by
    group key; duplicate rows get distinct slots. With fewer groups than shards, some shards stay empty.
    Existing ``shard`` and ``slot`` columns are overwritten, and empty input gives empty output.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    row_size = F.greatest(size.cast("long"), F.lit(1))
    keyed = pack_row_struct(
        df,
        group=F.struct(group_key.alias("key")),
        size=row_size,
        doc_id=F.col("doc_id"),
    )
    aggregations = _round_up_size(F.sum("size")).alias("size"), F.count("*").alias(
        "rows"
    )
    groups = materialise(keyed.groupBy("group").agg(*aggregations))
    histogram = sorted(
        map(tuple, groups.groupBy("size").count().collect()), reverse=True
    )
    plan = best_fit_decreasing(
        histogram, capacity or balanced_shard_size(histogram, shards), shards
    )

    sharded = join_lookup(
        keyed, _apply_placements(groups, plan), ["group"], frequency="rows"
    )
    return unpack_row_struct(
        with_row_index(sharded, "slot", ["group.key", "doc_id"], ["shard"]),
        "shard",
        "slot",
    )


def shard_documents(
    documents: DataFrame, *, capacity: int | None = None, shards: int | None = None
) -> DataFrame:
    """Run :func:`assign_shards` by :func:`stored_size`, grouping identical texts. Null texts count as empty."""
    return assign_shards(
        documents,
        stored_size(),
        digest(sanitise_text()),
        capacity=capacity,
        shards=shards,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows as Parquet to a new directory, partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def stored_size() -> Column:
    """Return the text's size in UTF-8 bytes, plus one for a separator."""
    return F.octet_length(sanitise_text()).cast("long") + 1


def best_fit_decreasing(
    histogram: Sequence[tuple[int, int]], capacity: int, max_shards: int | None = None
) -> list[Placement]:
    """Pack a histogram of ``(size, count)`` sorted by descending size, breaking best-fit ties by lowest shard id.

    The best-fit shard for a size stays the best until no more fit, so equal sizes are assigned in bulk.
    Once ``max_shards`` are open, a group that fits nowhere overfills the shard with the most free space.
    """
    open_shards, n_shards, plan = Treap(), 0, []
    for size, count in histogram:
        start_rank = 0
        while start_rank < count:
            if best_fit := open_shards.pop_at_least((size, 0)):
                free_space, shard = best_fit
            elif n_shards == max_shards:
                free_space, shard = open_shards.pop_at_least(open_shards.greatest())
            else:
                free_space = capacity
                shard = n_shards
                n_shards = n_shards + 1
            n_assigned = min(count - start_rank, max(free_space // size, 1))
            plan.append(Placement(size, start_rank, start_rank + n_assigned, shard))
            open_shards.add((free_space - n_assigned * size, shard))
            start_rank += n_assigned
    return plan


def balanced_shard_size(histogram: Sequence[tuple[int, int]], shards: int) -> int:
    """Return the mean shard size, rounded up, after giving each group above that size a dedicated shard."""
    remaining_size = sum(size * count for size, count in histogram)
    remaining_shards = shards
    for size, count in histogram:
        if size * remaining_shards > remaining_size:
            remaining_size = remaining_size - size * count
            remaining_shards = remaining_shards - count
    return -(-remaining_size // remaining_shards)


def _round_up_size(size: Column) -> Column:
    granularity = F.pow(
        F.lit(2), F.greatest(F.length(F.bin(size)) - _SIZE_BITS, F.lit(0))
    ).cast("long")
    return size + F.pmod(-size, granularity)


def _apply_placements(groups: DataFrame, plan: list[Placement]) -> DataFrame:
    """Map each group to its shard. The join key includes a rank block to avoid skew on common sizes."""
    placements = create_small_dataframe(
        groups.sparkSession, plan, "size long, first long, end long, shard int"
    )
    blocks = F.sequence(
        F.expr(f"first div {_RANKS_PER_BLOCK}"),
        F.expr(f"(end - 1) div {_RANKS_PER_BLOCK}"),
    )
    ranked = with_row_index(groups, "rank", ["group.key"], ["size"])
    joined = ranked.withColumn("block", F.expr(f"rank div {_RANKS_PER_BLOCK}")).join(
        placements.withColumn("block", F.explode(blocks)), ["size", "block"]
    )
    return joined.filter(
        F.col("rank").between(F.col("first"), F.col("end") - 1)
    ).select("group", "shard", "rows")
