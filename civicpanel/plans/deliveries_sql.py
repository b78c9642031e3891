"""DuckDB SQL for the incremental update jobs. Queries recompute and compare the table before and after a batch."""

from civicpanel.plans.inputs_sql import WITH_INPUTS

WITH_MERGED = f"""{WITH_INPUTS},
merged AS (
    FROM (SELECT *, false AS delivered FROM cleaned_requests UNION ALL SELECT *, true FROM cleaned_updates)
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY fetched_at DESC, delivered DESC) = 1)
"""

UPSERT_REQUEST_UPDATES = f"""{WITH_MERGED}
SELECT * EXCLUDE delivered,
    CASE WHEN unique_key NOT IN (SELECT unique_key FROM service_requests) THEN 'inserted' WHEN delivered THEN 'updated'
        WHEN unique_key IN (SELECT unique_key FROM request_updates) THEN 'stale' ELSE 'kept' END AS outcome
FROM merged
"""

REFRESH_CHANGED_MONTHS = f"""{WITH_MERGED},
earlier AS (SELECT *, coalesce(created_date[:7], 'undated') AS created_month FROM current_requests),
later AS (SELECT *, coalesce(created_date[:7], 'undated') AS created_month FROM merged)
SELECT created_month, count(e.fetched_at) AS rows_before, count(*) FILTER (e.fetched_at IS NULL) AS rows_added,
    count(*) FILTER (l.fetched_at IS NULL) AS rows_removed,
    count(*) FILTER (e.fetched_at IS NOT NULL AND l.fetched_at IS NOT NULL
        AND (e.created_date, e.closed_date, e.complaint_type, e.borough, e.fetched_at)
        IS DISTINCT FROM (l.created_date, l.closed_date, l.complaint_type, l.borough, l.fetched_at)) AS rows_changed,
    count(l.fetched_at) AS rows_after, rows_added + rows_removed + rows_changed > 0 AS rewritten
FROM earlier e FULL JOIN later l USING (created_month, unique_key) GROUP BY created_month
"""

MERGE_DAILY_COUNT_CHANGES = f"""{WITH_MERGED},
later AS (SELECT *, unique_key IN (SELECT unique_key FROM service_requests) AS known FROM merged)
SELECT created_date, borough, count(e.fetched_at) AS count_before, count(*) FILTER (NOT known) AS inserted,
    count(*) FILTER (known AND e.fetched_at IS NULL) AS moved_in, count(*) FILTER (l.fetched_at IS NULL) AS moved_out,
    count(l.fetched_at) AS count_after
FROM current_requests e FULL JOIN later l USING (created_date, borough, unique_key)
WHERE created_date IS NOT NULL GROUP BY created_date, borough
"""
