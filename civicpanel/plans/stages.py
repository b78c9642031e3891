"""Restartable end-to-end pipeline, from landed CSV files to chart tables and model metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.domain import ARRESTS, REQUESTS, Dataset
from civicpanel.operators.profiling import arrest_profile, request_profile
from civicpanel.plans.charts import CHARTS, chart_path, write_charts
from civicpanel.plans.inputs import landed_study
from civicpanel.plans.training import (
    ACCURACY,
    PREDICTIONS,
    get_or_create_cells,
    get_or_create_scores,
    train,
)
from civicpanel.session import run_concurrently
from civicpanel.sources.filesystem import resolve_output_folder
from civicpanel.sources.stores import read_store, store_path
from civicpanel.sources.tables import (
    fingerprint_files,
    is_finished,
    get_or_create_table,
)

__all__ = ["run_all_stages"]

log = logging.getLogger(__name__)


def run_all_stages(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile and clean both file stores, train the model, write the charts and return a run summary.

    Each stage reads the output of earlier stages under ``output_dir``: ``profiles/``, ``raw/``,
    ``features/``, ``results/`` and ``charts/``. Completed tables are marked with a fingerprint of the
    input files, so a restart skips them and rebuilds partially written ones. Everything is rebuilt if
    the input has changed.
    """
    output_root = resolve_output_folder(spark, output_dir)

    def ensure_profile(
        dataset: Dataset, build_profile: Callable[[DataFrame], DataFrame]
    ) -> None:
        files = read_store(spark, source_dir, dataset)
        source_path = store_path(spark, source_dir, dataset)
        get_or_create_table(
            spark,
            f"{output_root}/profiles/{dataset.name}",
            partial(build_profile, files),
            fingerprint_files(spark, source_path),
        )

    profile_actions = partial(ensure_profile, REQUESTS, request_profile), partial(
        ensure_profile, ARRESTS, arrest_profile
    )
    study, *_ = run_concurrently(
        spark, partial(landed_study, spark, source_dir, output_root), *profile_actions
    )
    requests, arrests, version = study
    log.info("The yearly profiles of both stores are in %s/profiles", output_root)

    def needs_rebuild(*paths: str) -> bool:
        return not all(is_finished(spark, path, version) for path in paths)

    cells = get_or_create_cells(study, output_root)
    metrics_path = f"{output_root}/{ACCURACY}"
    if needs_rebuild(f"{output_root}/{PREDICTIONS['standard']}", metrics_path):
        train(study, cells, output_root)
    if needs_rebuild(*(chart_path(output_root, chart) for chart in CHARTS)):
        write_charts(
            study,
            cells,
            get_or_create_scores(study, output_root, cells=cells).cells,
            output_root,
        )

    def build_summary() -> DataFrame:
        dfs_to_count = {
            "request_rows": requests,
            "arrest_rows": arrests,
            "undated_requests": requests.filter(F.col("created_date").isNull()),
        }
        row_counts = (
            df.agg(F.count("*")).scalar().alias(name)
            for name, df in dfs_to_count.items()
        )
        return spark.read.parquet(metrics_path).select(
            *row_counts, "train_rows", "test_rows", "rmse", "r2"
        )

    return get_or_create_table(
        spark, f"{output_root}/results/summary", build_summary, version
    )
