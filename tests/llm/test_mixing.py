"""Test that source mixing meets its targets exactly, regardless of partitioning."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from civicpanel.llm import jobs
from civicpanel.llm.mixing import mix_documents, plan_mix
from civicpanel.session import overridden
from civicpanel.sources.tables import create_small_dataframe
from tests.checks import assert_same_rows
from tests.llm import corpus


def expected_targets(source_sizes):
    """Compute per-source targets from cyclic weights 5, 2 and 1, redistributing any excess over three epochs."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    targets = {}
    while weights:
        words_per_weight = Fraction(
            sum(source_sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * source_sizes[source]
        ]
        targets |= {
            source: min(
                words_per_weight * weights.pop(source), 3 * source_sizes[source]
            )
            for source in capped_sources or list(weights)
        }
    return targets


def _make_weights_df(spark, **weights):
    return create_small_dataframe(
        spark, weights.items(), "source string, weight double"
    )


def test_each_source_meets_its_target(spark, corpus_dir):
    rows = [
        (row["doc_id"], len(corpus.words(row["text"])), row["source"])
        for row in corpus.read_rows(corpus_dir)
    ]
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, size, source in rows:
        source_sizes[source] += size
    targets = expected_targets(source_sizes)
    mix_rows = jobs.source_mix(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:4] for row in mix_rows],
        [(*row[:2], source_sizes[row[2]], float(targets[row[2]])) for row in rows],
    )

    source_by_doc = {row[:2]: row[2] for row in rows}
    for row in mix_rows:
        assert 0 <= row.taken <= 3 * row.size
        sampled_sizes[source_by_doc[row[:2]]] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert sum(row.taken % row.size > 0 for row in mix_rows if row.size) <= len(
        source_sizes
    )


def test_skewed_source_cutoff_is_independent_of_partitioning(spark):
    documents_df = spark.range(6_000).select(
        F.col("id").alias("doc_id"), F.expr("if(id % 6 = 0, 'b', 'a')").alias("source")
    )

    def collect_plan(df, seed=0):
        return plan_mix(
            df, _make_weights_df(spark, a=1, b=1), F.col("doc_id") % 7, seed=seed
        ).collect()

    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        repartitioned_plan = collect_plan(documents_df.repartition(5))
    assert_same_rows(repartitioned_plan, collect_plan(documents_df.coalesce(1)))
    assert sum(
        row.taken for row in repartitioned_plan if row.source == "a"
    ) == pytest.approx(repartitioned_plan[0].target, abs=0.5)
    assert set(repartitioned_plan) != set(collect_plan(documents_df, seed=1))


def test_duplicate_rows_split_quota_and_unweighted_sources_are_not_sampled(spark):
    rows = [(1, "a", 10)] * 4 + [(2, "b", 10), (3, "a", None)]
    documents_df = corpus.with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, source string, size long"),
        "taken",
    )
    plan_df = plan_mix(
        documents_df, _make_weights_df(spark, a=1, unused=9), F.col("size")
    )
    assert_same_rows(
        plan_df.select("doc_id", "target", "taken"),
        [(1, 50.0, 12)] * 4 + [(2, 0.0, 0), (3, 50.0, 0)],
    )
    corpus.assert_conflicting_columns_preserved(plan_df)


def test_mix_upsamples_documents_and_truncates_at_word_boundary(spark):
    rows = [(1, "a", " one\ttwo  three\nfour"), (2, "b", "w " * 16), (3, "b", None)]
    documents_df = corpus.with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, source string, text string"),
        "size",
    )
    mixed_df = mix_documents(documents_df, _make_weights_df(spark, a=1, b=1))
    assert mixed_df.columns == documents_df.columns
    expected = [
        (1, rows[0][2]),
        (1, rows[0][2]),
        (1, " one\ttwo"),
        (2, " ".join("w" * 10)),
    ]
    assert_same_rows(mixed_df.select("doc_id", "text"), expected)
    corpus.assert_conflicting_columns_preserved(mixed_df)
