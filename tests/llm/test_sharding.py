"""Test sharding against a naive implementation of best-fit-decreasing bin packing."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicpanel.llm import jobs
from civicpanel.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    balanced_shard_size,
    shard_documents,
    write_shards,
)
from civicpanel.llm.tree import Treap
from civicpanel.session import overridden
from tests.checks import assert_same_rows
from tests.llm import corpus


def _naive_bin_pack(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [items for items in bins if sum(items) + size <= capacity]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def _group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert list(shards) == list(range(len(shards)))
    return list(shards.values())


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 30), max_size=60), st.integers(1, 60))
def test_histogram_packing_matches_naive_bin_packing(sizes, capacity):
    bins = defaultdict(list)
    for size, start, end, shard in best_fit_decreasing(
        sorted(Counter(sizes).items(), reverse=True), capacity
    ):
        bins[shard] += [size] * (end - start)
    assert list(bins.values()) == _naive_bin_pack(sizes, capacity)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 30) | st.integers(1, 3_000), min_size=1, max_size=80),
    st.integers(1, 9),
)
def test_fixed_shard_count_limits_skew_to_about_one_group(sizes, num_shards):
    histogram = sorted(Counter(sizes).items(), reverse=True)
    loads = [0] * num_shards
    for size, start, end, shard in best_fit_decreasing(
        histogram, balanced_shard_size(histogram, num_shards), num_shards
    ):
        loads[shard] += size * (end - start)
    assert (
        sum(loads) == sum(sizes) and max(loads) - min(loads) < max(sizes) + num_shards
    )


def test_treap_stays_balanced_with_sorted_inserts():
    tree = Treap()
    for key in range(0, 40_000, 2):
        tree.add((key,))
    assert [tree.pop_at_least((key,)) for key in (7, 7, 0, 39_999)] == [
        (8,),
        (10,),
        (0,),
        None,
    ]


def test_assigns_every_document_and_colocates_duplicates(spark, corpus_dir):
    texts = [
        (row["doc_id"], (row["text"] or "").encode())
        for row in corpus.read_rows(corpus_dir)
    ]
    rows = jobs.document_shards(spark, corpus_dir).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in rows], expected)
    assert len(_group_by_shard(rows)) <= 8
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {text for _, text in texts}
    )


def test_produces_eight_balanced_shards(spark, sample_dir):
    loads = [
        sum(row.size for row in rows)
        for rows in _group_by_shard(jobs.document_shards(spark, sample_dir).collect())
    ]
    assert len(loads) == 8 and max(loads) < 1.01 * min(loads)


def test_fixed_capacity_matches_naive_bin_packing(spark):
    rng = random.Random(5)
    sizes = [rng.choice([7, 7, 7, rng.randint(1, 400)]) for _ in range(1_500)]
    df = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, size long")
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        shards = _group_by_shard(
            assign_shards(df, F.col("size"), F.col("doc_id"), capacity=1_000).collect()
        )
    assert [
        sorted((row.size for row in shard), reverse=True) for shard in shards
    ] == _naive_bin_pack(sizes, 1_000)


def test_isolates_oversized_group_and_writes_all_rows(spark, output_dir):
    texts = ["copy"] * 300 + [f"{n:04d}" for n in range(300)]
    sharded_df = shard_documents(
        corpus.with_conflicting_columns(
            corpus.make_documents_df(spark, texts), "shard", "slot"
        ),
        shards=4,
    )
    write_shards(sharded_df, output_dir)
    stored_df = spark.read.parquet(output_dir)
    assert [len(rows) for rows in _group_by_shard(stored_df.collect())] == [
        300,
        100,
        100,
        100,
    ]
    assert_same_rows(stored_df.select("doc_id", "text"), enumerate(texts))
    corpus.assert_conflicting_columns_preserved(stored_df)


@pytest.mark.parametrize("options", [{}, {"capacity": 5, "shards": 2}, {"shards": 0}])
def test_requires_exactly_one_of_capacity_or_shards(spark, options):
    with pytest.raises(ValueError, match="either"):
        shard_documents(corpus.make_documents_df(spark, ["a"]), **options)
