"""Check physical plans for column pruning, predicate pushdown and unnecessary scans or shuffles."""

import re

import pytest

from civicpanel.domain import REQUESTS
from civicpanel.frames import repartition_if_small
from civicpanel.operators.cleaning import clean_files
from civicpanel.plans import (
    charts,
    extraction,
    landing,
    panels,
    quality,
    series,
    service,
    variants,
    volumes,
)
from civicpanel.plans.inputs import cleaned
from civicpanel.session import overridden
from civicpanel.sources.stores import read_store
from civicpanel.streaming.jobs import stream_yearly_profile
from tests import made_up


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def _steps(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def _columns_read(plan):
    """Return the set of columns read by each scan in the plan."""
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_daily_panel_reads_two_columns_per_source_and_shuffles_once(
    spark, sample_dir, plan_of
):
    plan = plan_of(panels.daily_panel(spark, sample_dir))
    assert _columns_read(plan) == [
        {"created_date", "borough"},
        {"arrest_date", "arrest_boro"},
    ]
    assert (
        _steps(plan, "Exchange") == 1 and "partial_sum" in plan and "Join" not in plan
    )


def test_null_date_filter_does_not_reparse_dates(spark, sample_dir, plan_of):
    conditions = re.findall(
        r"Condition : .*", plan_of(panels.daily_panel(spark, sample_dir))
    )
    assert conditions and not any("RLIKE" in condition for condition in conditions)


def test_model_table_uses_broadcast_join_without_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(panels.model_table(spark, sample_dir))
    assert _steps(plan, "BroadcastHashJoin") == 1 and _steps(plan, "Exchange") == 0


def test_month_filter_is_pushed_down(spark, sample_dir, plan_of):
    (pushed_filters,) = re.findall(
        r"PushedFilters: .*",
        plan_of(extraction.month_extract(spark, sample_dir, 2015, 7)),
    )
    assert "StringStartsWith(created_date,2015-07-)" in pushed_filters


def test_landing_page_gaps_reads_only_file_paths(spark, sample_dir, plan_of):
    assert (
        _columns_read(plan_of(landing.landing_page_gaps(spark, sample_dir)))
        == [{"file_path"}] * 2
    )


def test_cleaning_reads_only_required_columns_without_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(cleaned(spark, sample_dir, REQUESTS))
    assert (
        _columns_read(plan) == [set(REQUESTS.required)]
        and _steps(plan, "Exchange") == 0
    )


def test_files_are_repartitioned_only_with_too_few_splits_for_cores(
    spark, tmp_path, plan_of
):
    cores = spark.sparkContext.defaultParallelism
    for page in range(2 * cores):
        made_up.add_part_file(
            tmp_path,
            "request_files",
            [made_up.make_store_object(f"landing/{page}.csv", "unique_key\n1\n")],
        )
    assert (
        _steps(
            plan_of(clean_files(read_store(spark, str(tmp_path), REQUESTS), REQUESTS)),
            "Exchange",
        )
        == 0
    )
    assert (
        repartition_if_small(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == cores
    )


def test_top_categories_applies_partial_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(volumes.top_categories(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "job, scans",
    [
        (extraction.month_counts, 2),
        (landing.profile_request_files, 1),
        (landing.profile_arrest_files, 1),
        (quality.null_profile, 2),
        (quality.yearly_table_profile, 2),
        (quality.date_text_audit, 2),
        (quality.approx_column_cardinality, 1),
        (panels.full_calendar_panel, 2),
        (charts.borough_counts, 2),
        (charts.correlation_matrix, 2),
        (variants.borough_ridge_fits, 2),
        (variants.bootstrap_slope_interval, 2),
        (series.lagged_correlation, 2),
        (volumes.calendar_rollup, 2),
        (service.open_backlog_by_day, 1),
    ],
)
def test_each_source_is_scanned_once_without_cross_joins_or_python_udfs(
    spark, sample_dir, plan_of, job, scans
):
    plan = plan_of(job(spark, sample_dir))
    assert _steps(plan, "Scan parquet") == scans
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_small_streaming_state_uses_capped_partition_count(
    spark, awkward_dir, tmp_path
):
    with overridden(spark, "spark.sql.shuffle.partitions", "5000"):
        stream_yearly_profile(spark, awkward_dir, str(tmp_path), batches=1)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    assert 0 < len(list(tmp_path.rglob("state/0/[0-9]*"))) <= 64
