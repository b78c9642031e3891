"""DuckDB SQL for the per-borough ridge regressions, fitted on one row per request."""

from civicpanel.plans.inputs_sql import WITH_INPUTS

BOROUGH_RIDGE_FITS = f"""{WITH_INPUTS},
points AS (SELECT borough, split, complaint_counts AS x, arrest_counts AS y FROM split_requests),
fits AS (
    SELECT borough, count(*) AS train_rows,
        if(min(x) < max(x) AND min(y) < max(y), covar_pop(x, y) / var_pop(x) / (1 + 0.1 / stddev_pop(y)), 0) AS slope,
        avg(y) - slope * avg(x) AS intercept
    FROM points WHERE split = 'train' GROUP BY borough)
SELECT borough, train_rows, slope, intercept, count(x) AS test_rows,
    sqrt(avg((y - intercept - slope * x) ** 2)) AS test_rmse
FROM fits LEFT JOIN (FROM points WHERE split = 'test') USING (borough) GROUP BY borough, train_rows, slope, intercept
"""
