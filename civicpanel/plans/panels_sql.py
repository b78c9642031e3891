"""DuckDB SQL equivalents of the daily panel jobs."""

from civicpanel.plans.inputs_sql import (
    FIVE_BOROUGHS,
    WITH_INPUTS,
    normalised,
    parse_timestamp_sql,
)

DAILY_COUNTS = f"""{WITH_INPUTS}
SELECT dataset, created_date, borough, count(*) AS row_count, count(DISTINCT record_key) AS key_count
FROM records GROUP BY ALL
"""

DAILY_PANEL = f"{WITH_INPUTS} FROM panel"

FULL_CALENDAR_PANEL = f"{WITH_INPUTS} FROM calendar"

MODEL_TABLE = f"""{WITH_INPUTS}
SELECT unique_key, created_date, closed_date, complaint_type, borough, complaint_dayofweek,
    coalesce(p.complaint_weekend, 0) AS complaint_weekend, complaint_year, complaint_month, complaint_counts,
    nullif(p.arrest_counts, 0) AS arrest_counts
FROM cleaned_requests LEFT JOIN panel p USING (created_date, borough)
"""

NORMALISE_BOROUGHS = f"""{WITH_INPUTS}
SELECT created_date, {normalised("r.borough")} AS borough,
    count(*) FILTER (dataset = 'requests') AS complaint_counts, count(*) FILTER (dataset = 'arrests') AS arrest_counts
FROM records r WHERE created_date IS NOT NULL GROUP BY ALL
"""

RECOVER_BOROUGHS = f"""
WITH written AS (
    SELECT 'requests' AS dataset, created_date AS day_text, coalesce(borough, 'Unknown') AS name, incident_zip AS area
    FROM service_requests
    UNION ALL SELECT 'arrests', arrest_date, coalesce(arrest_boro, 'Unknown'), arrest_precinct::VARCHAR FROM arrests),
located AS (SELECT *, {normalised("name")} AS own, list_contains({FIVE_BOROUGHS}, own) AS placed FROM written),
homes AS (
    SELECT dataset, area, own AS home FROM located WHERE placed GROUP BY dataset, area, own
    QUALIFY 10 * count(*) >= 9 * sum(count(*)) OVER (PARTITION BY dataset, area))
SELECT strftime({parse_timestamp_sql("day_text")}, '%Y-%m-%d') AS created_date, if(placed OR home IS NULL, own, home) AS borough,
    count(*) FILTER (dataset = 'requests') AS complaint_counts, count(*) FILTER (dataset = 'arrests') AS arrest_counts,
    count(home) FILTER (NOT placed) AS recovered_rows
FROM located LEFT JOIN homes USING (dataset, area) WHERE created_date IS NOT NULL GROUP BY ALL
"""

JOIN_COVERAGE = f"""{WITH_INPUTS}
SELECT year(created_date::DATE)::INTEGER AS event_year, borough,
    count(*) FILTER (complaint_counts > 0 AND arrest_counts > 0) AS matched_cells,
    count(*) FILTER (arrest_counts = 0) AS request_only_cells,
    count(*) FILTER (complaint_counts = 0) AS arrest_only_cells,
    sum(if(arrest_counts > 0, complaint_counts, 0))::BIGINT AS matched_requests,
    sum(if(arrest_counts = 0, complaint_counts, 0))::BIGINT AS unlabelled_requests,
    sum(if(complaint_counts = 0, arrest_counts, 0))::BIGINT AS lost_arrests
FROM cells GROUP BY ALL
"""
