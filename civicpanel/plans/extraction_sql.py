"""DuckDB SQL that reproduces the results of the extraction jobs."""

from civicpanel.plans.inputs_sql import WITH_INPUTS, parse_timestamp_sql

MONTH_COUNTS = f"""{WITH_INPUTS}
SELECT event_year AS pull_year, event_month AS pull_month,
    count(*) FILTER (dataset = 'requests') AS request_count, count(*) FILTER (dataset = 'arrests') AS arrest_count,
    (request_count + 49999) // 50000 AS request_pages, (arrest_count + 49999) // 50000 AS arrest_pages
FROM study_months LEFT JOIN records USING (event_year, event_month)
GROUP BY event_year, event_month
"""

MONTHLY_VOLUME_CHECK = f"""
SELECT *, median(row_count) OVER (
        PARTITION BY dataset ORDER BY pull_year, pull_month ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) AS usual_rows,
    CASE WHEN row_count < usual_rows / 2 THEN 'hole' WHEN row_count > 2 * usual_rows THEN 'surge' ELSE 'usual' END
        AS verdict
FROM (SELECT pull_year, pull_month, unnest(['requests', 'arrests']) AS dataset,
        unnest([request_count, arrest_count]) AS row_count
      FROM ({MONTH_COUNTS}))
"""

MONTH_EXTRACT = f"""
SELECT unique_key, created_date, closed_date, complaint_type, incident_zip, city, borough
FROM service_requests WHERE strftime({parse_timestamp_sql("created_date")}, '%Y-%m') = '2010-01'
"""

MONTH_PAGE = f"""
SELECT row_number() OVER (ORDER BY unique_key, fetched_at) - 1 AS row_offset,
    unique_key, created_date, closed_date, complaint_type, incident_zip, city, borough
FROM service_requests WHERE strftime({parse_timestamp_sql("created_date")}, '%Y-%m') = '2010-01'
QUALIFY row_offset < 50000
"""

MONTH_PAGE_POSITIONS = f"""{WITH_INPUTS}
SELECT year(created_date::DATE)::INTEGER AS pull_year, month(created_date::DATE)::INTEGER AS pull_month,
    row_number() OVER (PARTITION BY created_date[:7] ORDER BY unique_key, fetched_at) - 1 AS row_offset,
    (row_offset // 50000 + 1)::INTEGER AS page_no, unique_key, fetched_at
FROM cleaned_requests WHERE created_date BETWEEN '2010-01-01' AND '2022-12-31'
"""

LAND_MONTH_PAGES = f"""{WITH_INPUTS},
paged AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, event_year, event_month ORDER BY record_key) - 1 AS row_offset
    FROM records WHERE event_year BETWEEN 2010 AND 2022)
SELECT dataset, event_year AS file_year, event_month AS file_month, (row_offset // 50000 + 1)::INTEGER AS page_no,
    count(*) AS row_count, min(record_key) AS min_key, max(record_key) AS max_key
FROM paged GROUP BY ALL
"""
