"""DuckDB SQL for the train/test split and category indexing."""

from civicpanel.plans.inputs_sql import WITH_INPUTS

TRAIN_TEST_SPLIT = f"{WITH_INPUTS} SELECT created_date, borough, complaint_counts, split, fold FROM split_panel"

CATEGORY_INDEX = f"""{WITH_INPUTS},
counted AS (
    SELECT column_name, category, count(*) AS row_count
    FROM split_requests UNPIVOT (category FOR column_name IN (borough, complaint_dayofweek))
    WHERE split = 'train' GROUP BY ALL)
SELECT *,
    (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, category) - 1)::INTEGER AS category_index
FROM counted
"""
