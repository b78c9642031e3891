"""Tests for the shared operators, with an emphasis on skewed keys."""

import math
import random
import re
from collections import Counter
from datetime import datetime
from fractions import Fraction
from itertools import product
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civicpanel.functions import dates
from civicpanel.operators import joins, paging
from civicpanel.operators.bundling import pack_text_columns, unpack_text_columns
from civicpanel.operators.charts import request_weighted_sums
from civicpanel.operators.distinct import count_distinct_keys
from civicpanel.operators.paging import paginate, with_row_offset
from civicpanel.operators.quantiles import exact_quantiles
from civicpanel.operators.ranking import with_exclusive_cumsum
from civicpanel.operators.sampling import with_copy_number, random_split, uniform_sample
from civicpanel.operators.series import correlate_all, sparse_series
from civicpanel.plans.inputs import load_cleaned_tables
from civicpanel.plans.series_sql import TYPE_OFFENCE_CORRELATION
from civicpanel.sources import filesystem
from civicpanel.sources.tables import materialise, scratch_space, create_small_dataframe
from tests import brute_force, made_up
from tests.checks import assert_same_rows, sql


@pytest.fixture
def unmerged_tasks(spark):
    """Disable AQE partition coalescing so that partition skew is measurable on small test data."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _largest_share(rows):
    partition_sizes = Counter(
        row.task for row in rows.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def _make_skewed_df(spark):
    """Create 30,000 rows in 32 partitions, where half share one hot key and a tenth have a null key."""
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 10 != 1, F.col("id"))
    return spark.range(30_000, numPartitions=32).select(key.alias("key"))


def test_date_parsing_is_strict(spark):
    rng = random.Random(5)
    texts = (
        made_up.UNPARSEABLE_DATES
        + made_up.EDGE_CASE_DATES
        + ["0001-01-01T00:00:00.000", "12/31/9999"]
    )
    # Fuzz valid dates by replacing, deleting or duplicating one character.
    for text in made_up.EDGE_CASE_DATES * 400:
        pos = rng.randrange(len(text))
        texts.append(
            text[:pos]
            + rng.choice([*"0123456789 -+/:.TZ", "", text[pos] * 2])
            + text[pos + 1 :]
        )
    # Malformed strings of the expected length that a plain cast would accept.
    texts += [
        f"{day}T10:00:00.000"
        for day in ("+2015-3-01", "02015-3-01", " 2015-3-01", "2015-3-1 1")
    ]
    texts += [
        f"2015-03-01T{time}"
        for time in ("1:2:3.45.000", "1:00:00.0000", "1:00:00.123\n", "10:00:00.00Z")
    ]
    texts += ["2015-03-1T10:00:00.0000", "2015-03-01T10:00:00.0+1"]
    # Length-preserving mutations: delete one character and insert another at a random position.
    for text in made_up.EDGE_CASE_DATES * 2_000:
        chars = list(text)
        del chars[rng.randrange(len(text))]
        chars.insert(rng.randrange(len(text)), rng.choice("0011 \t\n-+/:.TZ\u0661"))
        texts.append("".join(chars))
    for year in (1900, 2000, 2015, 2016):
        texts += [
            f"{month:02d}/{day}/{year}" for month in range(14) for day in range(28, 33)
        ]

    parsers = (dates.parse_time, dates.parse_day, dates.day_text)
    df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    parsed_df = df.select("text", *(parse("text").cast("string") for parse in parsers))
    for raw_text, time, day, day_text in parsed_df.collect():
        assert (time and datetime.fromisoformat(time)) == brute_force.read_time(
            raw_text
        ), raw_text
        assert day == day_text == brute_force.parse_day(raw_text), raw_text


def test_calendar_features(spark):
    df = create_small_dataframe(
        spark,
        zip(["2020-01-31", "2020-02-01", "2020-02-02", "2020-02-03", None]),
        "day string",
    )
    expected = [
        ("Fri", 0.0, 2020, 1),
        ("Sat", 1.0, 2020, 2),
        ("Sun", 1.0, 2020, 2),
        ("Mon", 0.0, 2020, 2),
    ]
    assert_same_rows(
        df.select(*dates.calendar_features(F.col("day")).values()),
        [*expected, (None, 0.0, None, None)],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_uses_salted_join_instead_of_broadcast(spark, unmerged_tasks, how):
    df = _make_skewed_df(spark)
    lookup_df = df.groupBy("key").count()
    broadcast_df = joins.join_lookup(df, lookup_df, ["key"], frequency="count", how=how)
    salted_df = joins.join_lookup(
        df, lookup_df, ["key"], frequency="count", how=how, broadcast_bytes=1_000
    )
    assert broadcast_df.rdd.getNumPartitions() == 32
    assert_same_rows(broadcast_df, df.join(lookup_df, "key", how))
    assert_same_rows(salted_df, broadcast_df)
    assert _largest_share(salted_df) < 0.25


def test_salted_join_supports_multiple_lookup_rows_per_key(spark):
    lookup_df = create_small_dataframe(
        spark,
        [(1, "a", 5), (1, "b", 5), (2, "c", 1)],
        "id long, value string, rows long",
    )
    joined_df = joins.join_lookup(
        spark.range(3), lookup_df, ["id"], frequency="rows", broadcast_bytes=0
    )
    assert_same_rows(joined_df, lookup_df)


def test_row_offsets_are_contiguous_and_partitions_are_balanced(spark, unmerged_tasks):
    month = (F.col("key") % 3).cast("int")
    df = (
        _make_skewed_df(spark)
        .fillna(0)
        .withColumns({"pull_year": F.lit(2015), "pull_month": month})
    )
    numbered_df = with_row_offset(df, ["key"])
    month_keys = [
        sorted(row.key for row in df.filter(F.col("pull_month") == month).collect())
        for month in range(3)
    ]
    expected = [
        (key, 2015, month, offset)
        for month, keys in enumerate(month_keys)
        for offset, key in enumerate(keys)
    ]
    assert_same_rows(numbered_df, expected)
    assert _largest_share(numbered_df) < 0.25


def test_exclusive_cumsum_spans_partitions_and_resets_per_group(spark, unmerged_tasks):
    df = spark.range(9_000).selectExpr(
        "nullif(id % 4 div 3, 0) AS group", "id", "id % 5 AS n"
    )
    totals, expected = Counter(), []
    for group, row_id, amount in reversed(df.collect()):
        expected.append((group, row_id, amount, totals[group]))
        totals[group] += amount
    cumsum_df = with_exclusive_cumsum(df, "before", "n", [F.desc("id")], ["group"])
    assert_same_rows(cumsum_df, expected)
    assert _largest_share(cumsum_df) < 0.6


def test_measured_bytes_includes_binary_and_nested_fields(spark):
    df = (
        spark.range(10)
        .select(F.struct(F.lit("x" * 1_000)), F.lit(b"y" * 500))
        .toDF("nested", "binary")
    )
    assert 15_000 <= joins.measured_bytes(df) < 16_000


def test_paginate_shuffles_full_rows_once(spark, capsys, monkeypatch):
    monkeypatch.setattr(paging, "_MOST_SLICES", 4)
    df = spark.range(1_000).withColumns(
        {"pull_year": F.lit(2015), "pull_month": F.lit(1), "wide": F.hex("id")}
    )
    paged_df = paginate(df, ["id"], {201501: 1_000}, page_rows=30)
    paged_df.explain("formatted")
    assert (
        sum(
            "wide" in columns
            for columns in re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
        )
        == 1
    )
    assert_same_rows(
        paged_df.select("id", "page_no"), [(key, key // 30 + 1) for key in range(1_000)]
    )


def test_paginate_keeps_each_page_in_one_partition_for_small_and_large_months(
    spark, unmerged_tasks
):
    month = (
        F.when(F.col("key").between(100, 999), F.col("key") % 3)
        .otherwise(3)
        .cast("int")
    )
    df = (
        _make_skewed_df(spark)
        .fillna(0)
        .withColumns({"pull_year": F.lit(2015), "pull_month": month})
    )
    keys = [
        sorted(row.key for row in df.collect() if row.pull_month == month)
        for month in range(4)
    ]
    paged_df = paginate(
        df,
        ["key"],
        {201500 + month: len(keys[month]) for month in (1, 2, 3)},
        page_rows=50,
    )

    expected = [
        (key, 2015, month, offset // 50 + 1)
        for month in (1, 2, 3)
        for offset, key in enumerate(keys[month])
    ]
    actual = paged_df.withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows([row[:4] for row in actual], expected)
    assert len({row[2:] for row in actual}) == len({row[2:4] for row in actual})
    assert _largest_share(paged_df) < 0.25


@pytest.mark.parametrize("most_spans", [4, 10_000])
def test_page_bounds_are_exact_without_storing_sort_keys_or_shuffling_them_with_rows(
    spark, tmp_path, capsys, monkeypatch, most_spans
):
    monkeypatch.setattr(filesystem, "scratch_root", lambda _: str(tmp_path))
    monkeypatch.setattr(paging, "_MOST_SPANS", most_spans, raising=False)
    df = _make_skewed_df(spark).withColumns(
        {"pull_year": F.lit(2015), "pull_month": F.lit(1), "wide": F.hex("key")}
    )
    paged_df = paginate(df, ["key"], {201501: 30_000}, page_rows=1_300)
    keys = [row.key for row in df.orderBy("key").collect()]
    assert_same_rows(
        paged_df.select("key", "page_no"),
        [(key, offset // 1_300 + 1) for offset, key in enumerate(keys)],
    )

    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        <= 1
    )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 30_000
    paged_df.explain("formatted")
    shuffles = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert ["sort_key" in columns for columns in shuffles if "wide" in columns] == [
        False
    ]


def test_paginate_scales_partition_count_above_session_default(spark, monkeypatch):
    monkeypatch.setattr(paging, "_TASK_ROWS", 1_500)
    df = materialise(
        spark.range(30_000).withColumns(
            {"pull_year": F.lit(2015), "pull_month": F.lit(1)}
        )
    )
    paged_df = paginate(df, ["id"], {201501: 30_000}, page_rows=10)
    actual = paged_df.select("id", "page_no", F.spark_partition_id()).collect()
    assert_same_rows(
        [row[:2] for row in actual], [(key, key // 10 + 1) for key in range(30_000)]
    )
    assert (
        len({row[1:] for row in actual}) == 3_000
        and len({row[2] for row in actual}) == 20
    )


def test_packed_text_columns_round_trip(spark):
    # Synthetic strings, mostly built from the delimiter and escape characters of the packed encoding.
    texts = [
        None,
        "",
        ' ä,"\n',
        *map("".join, product(["", "\x1f", "\x1b", "s", "e", "n"], repeat=3)),
    ]
    records = [
        (n, text, other, text)
        for n, (text, other) in enumerate(product(texts, texts[:9]))
    ]
    packed_df = pack_text_columns(
        create_small_dataframe(spark, records, "n int, a string, b string, c string"),
        ["a", "b", "c"],
    )
    assert len(packed_df.columns) == 2
    assert_same_rows(
        unpack_text_columns(packed_df.repartition(2), ["a", "b", "c"]), records
    )


def test_duplicates_are_numbered_across_partitions(spark, unmerged_tasks):
    counts = Counter(row.key for row in _make_skewed_df(spark).collect())
    numbered_df = with_copy_number(_make_skewed_df(spark), copies_per_chunk=170)
    assert_same_rows(
        numbered_df,
        [(key, i + 1) for key, count in counts.items() for i in range(count)],
    )
    assert _largest_share(numbered_df) < 0.4


def test_sample_and_split_treat_duplicates_independently_and_ignore_partitioning(spark):
    df = _make_skewed_df(spark)
    repartitioned_df = _make_skewed_df(spark).repartition(5)
    sample = uniform_sample(df, 1_000, 43, ["key"]).collect()
    assert len(sample) == 1_000 and 440 < sum(row.key == 7 for row in sample) < 560
    assert_same_rows(uniform_sample(repartitioned_df, 1_000, 43, ["key"]), sample)
    assert Counter(uniform_sample(df, 1_000, 44, ["key"]).collect()) != Counter(sample)

    split_df = random_split(df, 0.7, 43)
    assert split_df.filter("key = 7 and split = 'train'").count() == pytest.approx(
        10_500, abs=300
    )
    assert_same_rows(random_split(repartitioned_df, 0.7, 43), split_df)


def _collect_with_shuffle_loss(rows):
    """Collect the partitions in two jobs, dropping all shuffle output in between to simulate executor loss."""
    sc = rows.sparkSession.sparkContext
    rdd = rows.rdd
    collected = []
    for parity in (0, 1):
        collected += sc.runJob(
            rdd, list, list(range(parity, rdd.getNumPartitions(), 2))
        )
        spark_env = sc._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return collected


def _salted_join(rows):
    return joins.join_lookup(
        rows, rows.groupBy("key").count(), ["key"], frequency="count", broadcast_bytes=0
    )


@pytest.mark.parametrize(
    "operator",
    [
        _salted_join,
        lambda rows: random_split(rows, 0.7, 43),
        lambda rows: paginate(rows, ["key"], {201501: 30_000}, page_rows=100),
    ],
    ids=["salted join", "random split", "pages"],
)
def test_task_retries_do_not_drop_or_duplicate_rows(spark, unmerged_tasks, operator):
    df = _make_skewed_df(spark).withColumns(
        {"pull_year": F.lit(2015), "pull_month": F.lit(1)}
    )
    assert_same_rows(_collect_with_shuffle_loss(operator(df)), operator(df))


def test_prefiltering_does_not_change_uniform_sample(spark):
    unfiltered_sample_df = uniform_sample(
        _make_skewed_df(spark), 50, 43, ["key"], row_count=0
    )
    assert_same_rows(
        uniform_sample(_make_skewed_df(spark), 50, 43, ["key"]), unfiltered_sample_df
    )


def test_request_weighted_sums_do_not_overflow(spark):
    df = create_small_dataframe(
        spark,
        [(2015, 10**11, 10**10)],
        "complaint_year int, complaint_counts long, arrest_counts long",
    )
    assert_same_rows(request_weighted_sums(df, "double"), [(2015, 10**11, 1e22, 1e21)])


def test_distinct_count_is_exact_for_dense_extreme_and_null_keys(spark):
    groups = {
        "dense": [*range(-130, 130)] * 2,
        "extreme": [-(2**63), 2**63 - 1, 63, -1, None],
        "keyless": [None],
    }
    df = create_small_dataframe(
        spark,
        [(name, key) for name, keys in groups.items() for key in keys],
        "name string, key bigint",
    )
    assert_same_rows(
        count_distinct_keys(df, ["name"], "key"),
        [("dense", 520, 260), ("extreme", 5, 4), ("keyless", 1, 0)],
    )


def test_exact_quantiles(spark):
    rng = random.Random(11)
    groups = {
        f"{size} below {upper_bound}": [rng.randrange(upper_bound) for _ in range(size)]
        for size in (1, 2, 10, 999)
        for upper_bound in (1, 50, 10**14)
    }
    frequencies = [
        (name, *entry)
        for name, values in groups.items()
        for entry in Counter(values).items()
    ]
    quantiles = {
        "low": Fraction(1, 100),
        "median": Fraction(1, 2),
        "high": Fraction(9, 10),
        "top": Fraction(1),
    }
    df = create_small_dataframe(
        spark, frequencies, "name string, value bigint, count bigint"
    )
    result_df = exact_quantiles(df, "name", "value", quantiles)
    expected = [
        (
            name,
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in quantiles.values()
            ),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(result_df, expected)


def test_correlate_all_covers_each_pair_once_with_small_blocks(spark, awkward_dir):
    requests_df, arrests_df = load_cleaned_tables(spark, awkward_dir)
    left_df = materialise(
        sparse_series(requests_df.withColumnRenamed("complaint_type", "category"))
    )
    right_df = materialise(
        sparse_series(arrests_df.withColumnRenamed("pd_desc", "category"))
    )
    expected = sql(awkward_dir, TYPE_OFFENCE_CORRELATION).fetchall()
    assert_same_rows(correlate_all(left_df, right_df, series_per_block=1), expected)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = materialise(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_space_deletes_only_its_own_tables(spark):
    existing_df = materialise(spark.range(3))
    with scratch_space(spark):
        (file,) = materialise(spark.range(3, numPartitions=1)).inputFiles()
        assert filesystem.exists(spark, file)
    assert not filesystem.exists(spark, file)
    assert existing_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def make_stub_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert filesystem.scratch_root(make_stub_session("local[2]")).startswith("file:")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        filesystem.scratch_root(make_stub_session("yarn"))


def test_only_folders_allocated_by_current_run_can_be_deleted(spark, tmp_path):
    allocated_dir = filesystem.allocate_folder(spark, "own", parent=str(tmp_path))
    filesystem.write_text(spark, f"{allocated_dir}/note", "text")
    with pytest.raises(ValueError):
        filesystem.delete_allocated_folder(spark, str(tmp_path))
    assert filesystem.read_text(spark, f"{allocated_dir}/note") == "text"
    filesystem.delete_allocated_folder(spark, allocated_dir)
    assert list(tmp_path.iterdir()) == []
