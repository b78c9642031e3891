"""DuckDB SQL equivalents of the jobs that list the file stores."""

from civicpanel.plans.inputs_sql import WITH_INPUTS

_WITH_OBJECTS = f"""{WITH_INPUTS},
objects AS (
    SELECT 'requests' AS dataset, 'city_service_requests' AS stem, split_part(file_path, '_', 4) AS token,
        ['unique_key', 'created_date', 'closed_date', 'complaint_type', 'borough'] AS required, *
    FROM request_files
    UNION ALL
    SELECT 'arrests', 'arrest_data', split_part(file_path, '_', 3),
        ['arrest_key', 'arrest_date', 'arrest_boro', 'pd_desc'], *
    FROM arrest_files)
"""

LANDING_INVENTORY = f"""{_WITH_OBJECTS}
SELECT dataset, if(regexp_full_match(token, '[0-9]{{4}}'), token::INTEGER, NULL) AS file_year,
    contains(file_path, 'landing') AS in_landing, count(*) AS file_count,
    count(*) FILTER (replace(body, chr(10), '') = '') AS blank_files, sum(strlen(body))::BIGINT AS total_bytes,
    max(strlen(body)) AS largest_bytes, max(modified_at) AS last_modified
FROM objects WHERE NOT ends_with(file_path, '/') GROUP BY ALL
"""

LANDING_PAGE_GAPS = f"""{_WITH_OBJECTS},
months AS (SELECT unnest(['requests', 'arrests']) AS dataset, * FROM study_months),
numbered AS (SELECT *, try_cast(regexp_extract(file_path, '_p([0-9]{{1,9}})[.]csv', 1) AS BIGINT) AS page FROM objects),
pages AS (
    SELECT m.dataset, event_year, event_month, coalesce(list(page) FILTER (page > 0), []) AS pages
    FROM months m LEFT JOIN numbered n ON m.dataset = n.dataset
        AND file_path = concat('landing/', stem, '_', event_year, '_', event_month, '_p', page, '.csv')
    GROUP BY ALL)
SELECT dataset, event_year AS file_year, event_month AS file_month, len(pages) AS page_files,
    coalesce(list_max(pages), 0) AS last_page, last_page - page_files AS missing_pages,
    list_min([n FOR n IN range(1, len(pages) + 2) IF NOT list_contains(pages, n)]) AS resume_page
FROM pages
"""

LANDING_HEADER_DRIFT = f"""{_WITH_OBJECTS},
headers AS (
    SELECT dataset, required, split_part(body, chr(10), 1) AS header, count(*) AS file_count,
        min(file_path) AS first_path
    FROM objects WHERE ends_with(file_path, '.csv') GROUP BY ALL)
SELECT dataset, header, file_count, first_path,
    if(header = '', 0, len(string_split(header, ',')))::INTEGER AS column_count,
    array_to_string([name FOR name IN required IF name NOT IN string_split(header, ',')], ',') AS missing_required,
    row_number() OVER (PARTITION BY dataset ORDER BY file_count DESC, header) = 1 AS is_usual
FROM headers
"""
