"""Mix sources according to target weights, with exact token budgets.

Each source is repeated for as many full epochs as its budget allows. To fill the remainder, its documents
are range-sorted by a hash key, a distributed cumulative sum of their sizes is computed, and the source is
cut off where the sum reaches the budget. Only keys and sizes are shuffled. The documents themselves are
joined to a lookup table with one row per source that holds the cutoff.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.llm.columns import (
    pack_row_struct,
    unpack_row_struct,
    sanitise_text,
    word_count,
)
from civicpanel.operators.joins import join_lookup
from civicpanel.operators.ranking import with_row_index, with_exclusive_cumsum
from civicpanel.sources.tables import materialise


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and the sampled amount ``taken``.

    The total budget is ``share`` of the corpus size, split by ``weights``, a table of ``source`` and ``weight``.
    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight.
    ``taken`` includes repeats, and its sum per source is the target rounded to an integer.

    Null is treated as its own source, and sources without a weight are not sampled. A null size counts as 0.
    Rows with the same source, ``doc_id`` and size get the same amount; if the cutoff falls among ``n`` of them,
    the sum is short by less than ``n``. The truncated document may be a very long one. The result depends on
    ``seed`` but not on partitioning. Existing output columns are overwritten; empty input gives empty output.
    """
    keyed = pack_row_struct(
        documents,
        source=_source_key(),
        size=F.coalesce(size, F.lit(0)).cast("long"),
        doc_id=F.col("doc_id"),
    )
    keyed = keyed.withColumn(
        "key", F.struct(F.xxhash64(F.lit(seed), "doc_id").alias("draw"), "size")
    )
    key_totals = materialise(
        keyed.groupBy("source", "key").agg(
            F.count("*").alias("copies"), F.sum("size").alias("amount")
        )
    )
    budgets = _compute_source_budgets(key_totals, weights, share, max_epochs)

    cumulative = with_exclusive_cumsum(
        key_totals, "before", "amount", ["key.draw", "key.size"], ["source"]
    )
    remaining = F.col("rest") - F.col("before")
    cutoffs = (
        join_lookup(cumulative, budgets, ["source"], frequency="rows")
        .filter((remaining >= 0) & (remaining < F.col("amount")))
        .select(
            "source",
            F.col("key").alias("cut"),
            F.expr("(rest - before) div copies").alias("at_cut"),
        )
    )
    planned = join_lookup(
        keyed, budgets.join(cutoffs, "source", "left"), ["source"], frequency="rows"
    )
    partial_epoch = F.when(F.col("key") < F.col("cut"), F.col("size")).when(
        F.col("key") == F.col("cut"), F.col("at_cut")
    )
    sampled_size = F.col("epochs") * F.col("size") + partial_epoch.otherwise(0)
    return unpack_row_struct(
        planned.withColumn("taken", sampled_size),
        "size",
        "source_size",
        "target",
        "taken",
    )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Apply :func:`plan_mix` by word count and return one row per sampled copy, with the input columns.

    Copies keep their ``doc_id``. The text at a source's cutoff is truncated after its last sampled word.
    Documents with no words, including null texts, are never sampled.
    """
    packed = pack_row_struct(documents, doc_id=F.col("doc_id"), source=F.col("source"))
    text = F.col("row")["text"]
    planned = plan_mix(
        packed,
        weights,
        word_count(sanitise_text(text)),
        share=share,
        max_epochs=max_epochs,
        seed=seed,
    )
    remaining_per_epoch = F.when(
        F.col("taken") > 0, F.sequence(F.col("taken"), F.lit(1), -F.col("size"))
    )
    repeated = planned.select(
        "row", "size", F.explode(remaining_per_epoch).alias("left")
    )
    truncated_text = F.when(
        F.col("left") < F.col("size"), _truncate_words(text, F.col("left"))
    ).otherwise(text)
    return repeated.select(
        F.col("row").withField("text", truncated_text).alias("row")
    ).select("row.*")


def assign_cyclic_weights(documents: DataFrame, weight_cycle: list[float]) -> DataFrame:
    """Assign weights from ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    ranked = with_row_index(
        documents.select("source").distinct(), "place", [F.asc_nulls_last("source")]
    )
    return ranked.select(
        "source",
        F.lit(weight_cycle)[(F.col("place") % len(weight_cycle)).cast("int")].alias(
            "weight"
        ),
    )


def _source_key() -> Column:
    """Build a null-safe join key from the ``source`` column."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _compute_source_budgets(
    key_totals: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target`` and split it into full ``epochs`` and a remainder, ``rest``."""
    source_weights = weights.groupBy(_source_key().alias("source")).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    sizes = key_totals.groupBy("source").agg(
        F.sum("amount").alias("source_size"), F.sum("copies").alias("rows")
    )
    sources = materialise(
        sizes.join(source_weights, "source", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    limit = F.col("source_size") * float(max_epochs)
    target = F.least(limit, F.col("weight") * _size_per_weight(sources, limit, share))
    budgeted = sources.withColumns(
        {"target": target, "budget": F.least(F.floor(target + 0.5), F.floor(limit))}
    )
    epochs = F.expr("budget div greatest(source_size, 1)")
    remainder = F.expr("budget % greatest(source_size, 1)")
    return budgeted.select(
        "source",
        "source_size",
        "rows",
        "target",
        epochs.alias("epochs"),
        remainder.alias("rest"),
    )


def _size_per_weight(sources: DataFrame, limit: Column, share: float) -> float:
    """Compute the budget per unit of weight by water-filling, capping each source at its limit."""
    unit_budget, prev_capped_count = 0.0, -1
    while True:
        is_capped = limit <= F.col("weight") * unit_budget
        capped_count, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * share - F.sum(F.when(is_capped, limit).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return unit_budget
        unit_budget = remaining_budget / uncapped_weight
        prev_capped_count = capped_count


def _truncate_words(text: Column, max_words: Column) -> Column:
    return F.array_join(
        F.slice(F.split(text, r"(?<=\S)(?=\s)"), 1, max_words.cast("int")), ""
    )
