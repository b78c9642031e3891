"""Tests that each pipeline stage reuses persisted upstream outputs and detects when they are stale."""

import math
from collections import Counter

import pytest

from civicpanel.models.linear import ArrestModel
from civicpanel.plans import charts, cleaning, diagnostics, panels, stages, training
from tests import brute_force, made_up
from tests.checks import assert_same_rows


def _forbid_fitting(monkeypatch):
    monkeypatch.setattr(
        ArrestModel, "fit", lambda *_: pytest.fail("the model was fitted again")
    )


def test_csv_to_charts_pipeline_reuses_tuned_model(
    spark, sample_dir, tmp_path, output_dir, monkeypatch
):
    for store in ("request_files", "arrest_files"):
        source = made_up.add_part_file(
            tmp_path, store, brute_force.table(sample_dir, store)
        )
    requests_df = cleaning.clean_request_files(spark, source, output_dir).filter(
        "created_date is not null"
    )
    cleaning.clean_arrest_files(spark, source, output_dir)
    assert (
        panels.daily_panel(spark, output_dir)
        .groupBy()
        .sum("complaint_counts")
        .first()[0]
        == requests_df.count()
    )
    tuned = training.tune_arrest_model(spark, source, output_dir).first()

    _forbid_fitting(monkeypatch)
    residuals = diagnostics.residuals(
        spark, source, output_dir, model="tuned"
    ).collect()
    assert len(residuals) == tuned.test_rows > 0
    assert math.sqrt(
        sum(row.residual**2 for row in residuals) / len(residuals)
    ) == pytest.approx(tuned.test_rmse)

    chart_df = charts.publish_chart_tables(
        spark, source, output_dir, model="tuned"
    ).filter("chart = 'residual'")
    trend = diagnostics.residual_trend(spark, source, output_dir, model="tuned").first()
    assert_same_rows(
        chart_df.select("series", "value"),
        [("slope", trend.slope), ("intercept", trend.intercept)],
    )
    bin_counts = Counter(
        (row.arrest_counts, math.floor(row.residual)) for row in residuals
    )
    stored_df = spark.read.parquet(f"{output_dir}/charts/residual_bins").drop(
        "cell_count"
    )
    assert_same_rows(
        stored_df, [(*bin_key, count) for bin_key, count in bin_counts.items()]
    )

    scored_df = training.score_with_saved_model(
        spark, source, model_dir=f"{output_dir}/{training.TUNED_MODEL}"
    )
    predictions_by_cell = {row[:2]: row.prediction for row in scored_df.collect()}
    assert all(
        row.prediction == pytest.approx(predictions_by_cell[row[1:3]])
        for row in residuals
    )


def test_residual_jobs_reuse_predictions_from_run_all_stages(
    spark, awkward_dir, output_dir, monkeypatch
):
    summary = stages.run_all_stages(spark, awkward_dir, output_dir).first()
    _forbid_fitting(monkeypatch)
    assert (
        diagnostics.residual_trend(spark, awkward_dir, output_dir).first().point_count
        == summary.test_rows
    )


def test_charts_reuse_predictions_until_cleaned_tables_change(
    spark, tmp_path, output_dir, monkeypatch
):
    tables = made_up.generate_dirty_tables()
    source = made_up.write_source(tmp_path / "a", **tables)
    training.train_arrest_model(spark, source, output_dir)
    with monkeypatch.context() as patch:
        _forbid_fitting(patch)
        charts.publish_chart_tables(spark, source, output_dir)

    updated_source = made_up.write_source(
        tmp_path / "b", **tables | {"arrests": tables["arrests"][::2]}
    )
    cleaning.clean_arrests(spark, updated_source, output_dir)
    expected_df = charts.publish_chart_tables(spark, updated_source)
    assert_same_rows(
        charts.publish_chart_tables(spark, source, output_dir), expected_df, 1e-7
    )
