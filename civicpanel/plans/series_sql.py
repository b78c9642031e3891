"""DuckDB SQL equivalents of the time series jobs. Series are zero-filled, which is only practical for small data."""

from civicpanel.plans.inputs_sql import WITH_INPUTS, correlation_sql

COMPLAINT_TYPE_CORRELATION = f"""{WITH_INPUTS},
counted AS (
    SELECT created_date, borough, complaint_type, count(*) AS n
    FROM cleaned_requests JOIN study_cells USING (created_date, borough) GROUP BY ALL),
filled AS (
    SELECT borough, complaint_type, coalesce(n, 0) AS x, arrest_counts AS y
    FROM calendar JOIN (SELECT DISTINCT borough, complaint_type FROM counted) USING (borough)
    LEFT JOIN counted USING (created_date, borough, complaint_type))
SELECT borough, complaint_type, sum(x)::BIGINT AS request_count, count(*) FILTER (x > 0) AS active_days,
    {correlation_sql("x", "y")} AS r
FROM filled GROUP BY ALL
"""

TYPE_OFFENCE_CORRELATION = f"""{WITH_INPUTS},
counted AS (
    SELECT dataset, created_date, borough, category, count(*) AS n
    FROM records JOIN study_cells USING (created_date, borough) GROUP BY ALL),
totals AS (
    SELECT dataset, category, sum(n) AS total, nullif(23740 * sum(n * n) - sum(n) * sum(n), 0) AS spread
    FROM counted GROUP BY ALL),
shared AS (
    SELECT x.category AS complaint_type, y.category AS pd_desc, count(*) AS cells, sum(x.n * y.n) AS products
    FROM counted x JOIN counted y USING (created_date, borough)
    WHERE x.dataset = 'requests' AND y.dataset = 'arrests' GROUP BY ALL)
SELECT x.category AS complaint_type, y.category AS pd_desc, coalesce(cells, 0) AS shared_cells,
    (23740 * coalesce(products, 0) - x.total * y.total) / sqrt(x.spread) / sqrt(y.spread) AS r
FROM totals x JOIN totals y ON x.dataset = 'requests' AND y.dataset = 'arrests'
LEFT JOIN shared s ON s.complaint_type = x.category AND s.pd_desc = y.category
"""

LAGGED_CORRELATION = f"""{WITH_INPUTS},
pairs AS (
    SELECT a.borough, lag_days, a.complaint_counts AS x, b.arrest_counts AS y
    FROM (SELECT *, unnest(range(-7, 8))::INTEGER AS lag_days FROM calendar) a
    JOIN calendar b ON a.borough = b.borough AND a.created_date::DATE + lag_days = b.created_date::DATE),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY borough, lag_days ORDER BY x)
            + (count(*) OVER (PARTITION BY borough, lag_days, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY borough, lag_days ORDER BY y)
            + (count(*) OVER (PARTITION BY borough, lag_days, y) - 1) / 2 AS y_rank
    FROM pairs)
SELECT borough, lag_days, count(*) AS pair_count, {correlation_sql("x", "y")} AS pearson_r,
    {correlation_sql("x_rank", "y_rank")} AS spearman_r
FROM ranked GROUP BY ALL
"""

ROLLING_DAILY_MEANS = f"""{WITH_INPUTS},
means AS (
    SELECT *, avg(complaint_counts) OVER one AS request_mean_7, avg(arrest_counts) OVER one AS arrest_mean_7,
        avg(complaint_counts) OVER four AS request_mean_28, avg(arrest_counts) OVER four AS arrest_mean_28
    FROM calendar
    WINDOW one AS (PARTITION BY borough ORDER BY created_date ROWS 6 PRECEDING),
        four AS (PARTITION BY borough ORDER BY created_date ROWS 27 PRECEDING))
SELECT *, complaint_counts / nullif(lag(request_mean_28) OVER (PARTITION BY borough ORDER BY created_date), 0)
    AS request_surge
FROM means
"""
