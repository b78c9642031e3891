"""DuckDB SQL for request closing-time statistics and the daily backlog."""

from civicpanel.plans.inputs_sql import WITH_INPUTS, parse_timestamp_sql

CLOSING_TIME_STATS = f"""
WITH durations AS (
    SELECT coalesce(r.complaint_type, 'Unknown') AS complaint_type,
        (epoch_ms({parse_timestamp_sql("closed_date")}) - epoch_ms({parse_timestamp_sql("created_date")})) / 1000 AS seconds
    FROM service_requests r),
types AS (
    SELECT complaint_type, count(*) AS request_count, count(*) - count(seconds) AS unmeasured_count,
        count(*) FILTER (seconds < 0) AS negative_count, list(seconds ORDER BY seconds) FILTER (seconds >= 0) AS sorted
    FROM durations GROUP BY ALL)
SELECT * EXCLUDE sorted, list_avg(sorted) AS mean_seconds, sorted[(len(sorted) + 1) // 2] AS median_seconds,
    sorted[(9 * len(sorted) + 9) // 10] AS p90_seconds
FROM types
"""

OPEN_BACKLOG_BY_DAY = f"""{WITH_INPUTS},
spans AS (
    SELECT borough, created_date AS opened, strftime(closed_date, '%Y-%m-%d') AS closed
    FROM current_requests WHERE opened <= coalesce(closed, opened)),
steps AS (
    SELECT created_date, borough, 0 AS opened, 0 AS closed FROM study_cells
    UNION ALL SELECT opened, borough, 1, 0 FROM spans
    UNION ALL SELECT closed, borough, 0, 1 FROM spans WHERE closed IS NOT NULL),
daily AS (
    SELECT created_date, borough, sum(opened)::BIGINT AS opened_count, sum(closed)::BIGINT AS closed_count,
        (sum(sum(opened - closed)) OVER (PARTITION BY borough ORDER BY created_date))::BIGINT AS backlog
    FROM steps GROUP BY created_date, borough)
SELECT created_date AS report_date, * EXCLUDE created_date FROM daily JOIN study_cells USING (created_date, borough)
"""
