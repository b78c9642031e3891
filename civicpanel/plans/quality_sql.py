"""DuckDB SQL equivalents of the data quality audits."""

from civicpanel.plans.inputs_sql import (
    FIVE_BOROUGHS,
    WITH_INPUTS,
    borough_name_sql,
    normalised,
    parse_timestamp_sql,
)

NULL_PROFILE = """
WITH columns AS (
    SELECT 'requests' AS dataset, column_name, column_type FROM (DESCRIBE service_requests)
    UNION ALL SELECT 'arrests', column_name, column_type FROM (DESCRIBE arrests)),
fields AS (
    SELECT 'requests' AS dataset, * FROM (SELECT COLUMNS(*)::VARCHAR FROM service_requests)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'arrests', * FROM (SELECT COLUMNS(*)::VARCHAR FROM arrests)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*))))
SELECT dataset, column_name, count(f.column_name) AS row_count, row_count - count(text) AS null_count,
    count(*) FILTER (replace(text, ' ', '') = '') AS blank_count,
    null_count > 0 AND column_type = 'VARCHAR' AND NOT ends_with(column_name, '_date') AS needs_fill
FROM columns LEFT JOIN fields f USING (dataset, column_name)
WHERE column_name <> 'fetched_at' GROUP BY dataset, column_name, column_type
"""

YEARLY_TABLE_PROFILE = f"""
WITH fields AS (
    SELECT 'requests' AS dataset, * FROM (SELECT {parse_timestamp_sql("created_date")} AS moment, *
        FROM (SELECT COLUMNS(* EXCLUDE fetched_at)::VARCHAR FROM service_requests))
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE moment)))
    UNION ALL SELECT 'arrests', * FROM (SELECT {parse_timestamp_sql("arrest_date")} AS moment, *
        FROM (SELECT COLUMNS(* EXCLUDE fetched_at)::VARCHAR FROM arrests))
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE moment)))),
counted AS (
    SELECT dataset, year(moment)::INTEGER AS event_year, column_name, count(*) - count(text) AS missing_count,
        count(*) AS row_count, min(moment) AS earliest, max(moment) AS latest
    FROM fields GROUP BY ALL)
SELECT dataset, event_year, column_name, missing_count, row_count,
    max(if(ends_with(column_name, '_key'), row_count - missing_count, 0)) OVER years AS key_count,
    (count(*) OVER years)::INTEGER AS column_count, earliest, latest
FROM counted WINDOW years AS (PARTITION BY dataset, event_year)
"""

DATE_TEXT_AUDIT = f"""
WITH texts AS (
    SELECT 'created_date' AS column_name, created_date AS text FROM service_requests
    UNION ALL SELECT 'closed_date', closed_date FROM service_requests
    UNION ALL SELECT 'arrest_date', arrest_date FROM arrests),
times AS (SELECT *, {parse_timestamp_sql("text")} AS moment FROM texts)
SELECT column_name,
    CASE WHEN text IS NULL THEN 'missing' WHEN moment IS NULL THEN 'unreadable' WHEN len(text) = 10 THEN 'slashed'
        ELSE 'iso' END AS form,
    count(*) AS row_count, min(moment) AS earliest, max(moment) AS latest,
    count(*) FILTER (year(moment) NOT BETWEEN 2010 AND 2022) AS outside_span
FROM times GROUP BY ALL
"""

BOROUGH_SPELLINGS = f"""
WITH spellings AS (
    SELECT 'requests' AS dataset, borough AS written, count(*) AS row_count, coalesce(borough, 'Unknown') AS cleaned
    FROM service_requests GROUP BY borough
    UNION ALL SELECT 'arrests', arrest_boro, count(*), coalesce({borough_name_sql("arrest_boro")}, 'Unknown')
    FROM arrests GROUP BY arrest_boro),
named AS (SELECT *, {normalised("cleaned")} AS normalised FROM spellings)
SELECT *, (
    SELECT name FROM (
        -- DuckDB's distance counts bytes, so each letter beyond ASCII is stood in for by one.
        SELECT name, levenshtein(regexp_replace(normalised, '[^[:ascii:]]', '?', 'g'), name) AS edits
        FROM unnest({FIVE_BOROUGHS}) boroughs(name))
    WHERE edits <= 2 ORDER BY edits, name LIMIT 1) AS likely_borough
FROM named
"""

REPEATED_KEY_REPORT = f"""{WITH_INPUTS},
readings AS (
    SELECT 'requests' AS dataset, unique_key AS record_key, fetched_at FROM service_requests
    UNION ALL SELECT 'arrests', arrest_key, fetched_at FROM arrests),
versions AS (
    SELECT 'requests' AS dataset, unique_key AS record_key
    FROM (SELECT DISTINCT * EXCLUDE fetched_at FROM service_requests)
    UNION ALL SELECT 'arrests', arrest_key FROM (SELECT DISTINCT * EXCLUDE fetched_at FROM arrests)),
places AS (SELECT DISTINCT dataset, record_key, created_date, borough FROM records)
FROM (SELECT dataset, record_key, count(*) AS row_count, count(DISTINCT fetched_at) AS readings,
        min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
      FROM readings GROUP BY ALL HAVING count(*) > 1)
JOIN (SELECT dataset, record_key, count(*) AS versions FROM versions GROUP BY ALL) USING (dataset, record_key)
JOIN (SELECT dataset, record_key, count(*) AS cell_count FROM places GROUP BY ALL) USING (dataset, record_key)
"""

ARRIVAL_DELAY_PROFILE = f"""{WITH_INPUTS},
firsts AS (
    FROM (SELECT 'requests' AS dataset, unique_key AS record_key, created_date, fetched_at FROM cleaned_requests
          UNION ALL SELECT 'arrests', arrest_key, created_date, fetched_at FROM cleaned_arrests)
    QUALIFY row_number() OVER (PARTITION BY dataset, record_key ORDER BY fetched_at) = 1),
delays AS (
    SELECT dataset, (fetched_at::DATE - created_date::DATE)::INTEGER AS delay_days, count(*) AS key_count
    FROM firsts WHERE created_date IS NOT NULL GROUP BY ALL)
SELECT *, sum(key_count) OVER (PARTITION BY dataset ORDER BY delay_days)
    / sum(key_count) OVER (PARTITION BY dataset) AS arrived_share
FROM delays
"""
