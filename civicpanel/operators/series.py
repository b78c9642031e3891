"""Per-category count series over the study's day-borough cells, and their pairwise correlations."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.domain import BOROUGHS, CELL_KEYS, FIRST_DAY, STUDY_DAYS
from civicpanel.operators.cells import drop_null_dates, is_study_cell

STUDY_CELLS = STUDY_DAYS * len(BOROUGHS)
SERIES_PER_BLOCK = 128


def category_counts(df: DataFrame, *category_cols: str) -> DataFrame:
    """Count cleaned rows per study cell and category. Combinations with no rows are omitted."""
    return drop_null_dates(df.groupBy(*category_cols, *CELL_KEYS).count()).filter(
        is_study_cell()
    )


def sparse_series(df: DataFrame) -> DataFrame:
    """Build a sparse vector per ``category``, with cell indices in ``cells`` and values in ``counts``.

    Both arrays have at most ``STUDY_CELLS`` entries, regardless of the number of records.
    """
    day_index = F.datediff(
        F.col("created_date").cast("date"), F.lit(str(FIRST_DAY)).cast("date")
    )
    cell_index = (
        day_index * len(BOROUGHS)
        + F.array_position(F.lit(list(BOROUGHS)), F.col("borough")).cast("int")
        - 1
    )
    entries = F.collect_list(
        F.struct(cell_index.alias("cells"), F.col("count").alias("counts"))
    )
    series = (
        category_counts(df, "category")
        .groupBy("category")
        .agg(entries.alias("entries"))
    )
    return series.select("category", "entries.cells", "entries.counts")


def correlate_all(
    left: DataFrame, right: DataFrame, series_per_block: int = SERIES_PER_BLOCK
) -> DataFrame:
    """Correlate every ``category`` in ``left`` with every one in ``right``, both from :func:`sparse_series`.

    Joining the two sides on the cell would emit every pair of categories in every cell. This uses
    block matrix multiplication instead: each task multiplies one block of left series by one block of
    right series and emits only the final result for each pair. Returns ``left``, ``right``,
    ``shared_cells`` and ``r``, which is null if either series is constant.
    """
    num_cells = STUDY_CELLS

    # Nested so that it is pickled by value and executors do not need this package installed.
    def correlate_blocks(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        def densify_and_centre(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            cells = block["cells"].combine_chunks()
            counts = block["counts"].combine_chunks()
            dense = np.zeros((block.num_rows, num_cells))
            dense[
                cells.value_parent_indices().to_numpy(), cells.flatten().to_numpy()
            ] = counts.flatten().to_numpy()
            return (dense > 0).astype(np.float32), dense - dense.mean(
                axis=1, keepdims=True
            )

        (x_present, x), (y_present, y) = densify_and_centre(
            left_block
        ), densify_and_centre(right_block)
        scale = np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)).ravel()
        r = np.clip((x @ y.T).ravel() / np.where(scale > 0, scale, 1.0), -1.0, 1.0)
        left_indices, right_indices = np.indices(
            (left_block.num_rows, right_block.num_rows)
        ).reshape(2, -1)
        return pa.table(
            {
                "left": left_block["category"].take(left_indices),
                "right": right_block["category"].take(right_indices),
                "shared_cells": (x_present @ y_present.T).ravel().astype(np.int64),
                "r": pa.array(r, mask=scale == 0),
            }
        )

    num_row_blocks, num_column_blocks = (
        max(ceil(df.count() / series_per_block), 1) for df in (left, right)
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ):
        bucketed = df.withColumn(
            block_col, F.pmod(F.xxhash64("category"), F.lit(num_blocks)).cast("int")
        )
        replicated = bucketed.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))),
        )
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same table.
        columns = ["row_block", "column_block", "category", "cells", "counts"]
        return (
            replicated.select(columns)
            .toDF(*columns)
            .groupBy("row_block", "column_block")
        )

    return (
        group_by_block_pair(
            left, "row_block", num_row_blocks, "column_block", num_column_blocks
        )
        .cogroup(
            group_by_block_pair(
                right, "column_block", num_column_blocks, "row_block", num_row_blocks
            )
        )
        .applyInArrow(
            correlate_blocks, "left string, right string, shared_cells bigint, r double"
        )
    )
