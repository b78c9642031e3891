"""DuckDB SQL for the volume reports."""

from civicpanel.plans.inputs_sql import WITH_INPUTS

CALENDAR_ROLLUP = f"""{WITH_INPUTS}
SELECT CASE grouping(borough, event_year, event_month) WHEN 0 THEN 'borough_month' WHEN 1 THEN 'borough_year'
        WHEN 3 THEN 'borough' WHEN 5 THEN 'year' ELSE 'all' END AS level,
    borough, event_year, event_month,
    count(DISTINCT record_key) FILTER (dataset = 'requests') AS complaint_counts,
    count(DISTINCT record_key) FILTER (dataset = 'arrests') AS arrest_counts,
    arrest_counts / nullif(complaint_counts, 0) AS arrests_per_request
FROM records WHERE created_date IS NOT NULL
GROUP BY GROUPING SETS ((borough, event_year, event_month), (borough, event_year), (borough), (event_year), ())
HAVING count(*) > 0
"""

TOP_CATEGORIES = f"""{WITH_INPUTS},
counted AS (
    SELECT dataset, borough, event_year, category, count(*) AS row_count
    FROM records WHERE created_date IS NOT NULL GROUP BY ALL)
SELECT dataset, borough, event_year,
    (row_number() OVER (PARTITION BY dataset, borough, event_year ORDER BY row_count DESC, category))::INTEGER AS place,
    category, row_count, row_count / sum(row_count) OVER (PARTITION BY dataset, borough, event_year) AS share
FROM counted QUALIFY place <= 10
"""

FREQUENT_ZIP_COMPLAINTS = """
SELECT incident_zip, coalesce(r.complaint_type, 'Unknown') AS complaint_type, count(*) AS approx_count
FROM service_requests r WHERE incident_zip IS NOT NULL
GROUP BY ALL HAVING 2000 * count(*) >= (SELECT count(incident_zip) FROM service_requests)
"""
