"""DuckDB SQL for the cleaned tables and cells, shared by the other ``*_sql`` modules."""

from string import ascii_lowercase, ascii_uppercase


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that parses a date string to a timestamp, or null unless it round-trips in a supported format."""
    parsed_by_format = {
        fmt: f"try_strptime({column}, '{fmt}')"
        for fmt in ("%Y-%m-%dT%H:%M:%S.%g", "%m/%d/%Y")
    }
    cases = " ".join(
        f"WHEN strftime({ts}, '{fmt}') = {column} AND year({ts}) > 0 THEN {ts}"
        for fmt, ts in parsed_by_format.items()
    )
    return f"(CASE {cases} END)"


def random_draw_sql(seed: int) -> str:
    """Return SQL that hashes the seed and cell keys to a deterministic 16-bit pseudo-random integer."""
    return f"('0x' || md5('{seed}|' || created_date || '|' || borough)[:4])::INTEGER"


def correlation_sql(x: str, y: str) -> str:
    """Return SQL for a Pearson correlation that is null if either input is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def borough_name_sql(code: str) -> str:
    """Return SQL that maps a borough code to its name, leaving other values unchanged."""
    return f"""CASE {code} WHEN 'B' THEN 'BRONX' WHEN 'K' THEN 'BROOKLYN' WHEN 'M' THEN 'MANHATTAN'
        WHEN 'Q' THEN 'QUEENS' WHEN 'S' THEN 'STATEN ISLAND' ELSE {code} END"""


def normalised(borough: str) -> str:
    """Return SQL that trims and ASCII-uppercases a cleaned borough, mapping codes to names and blanks to UNKNOWN."""
    trimmed_upper = f"translate(regexp_replace({borough}, '^ +| +$', '', 'g'), '{ascii_lowercase}', '{ascii_uppercase}')"
    return f"if({trimmed_upper} = '', 'UNKNOWN', {borough_name_sql(trimmed_upper)})"


FIVE_BOROUGHS = "['BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND']"

_CLEANED_REQUEST_COLUMNS = f"""
    unique_key, strftime({parse_timestamp_sql("r.created_date")}, '%Y-%m-%d') AS created_date,
    {parse_timestamp_sql("r.closed_date")} AS closed_date, coalesce(r.complaint_type, 'Unknown') AS complaint_type,
    coalesce(r.borough, 'Unknown') AS borough, fetched_at"""

WITH_INPUTS = f"""
WITH cleaned_requests AS (SELECT {_CLEANED_REQUEST_COLUMNS} FROM service_requests r),
cleaned_updates AS (SELECT {_CLEANED_REQUEST_COLUMNS} FROM request_updates r),
cleaned_arrests AS (
    SELECT arrest_key, strftime({parse_timestamp_sql("arrest_date")}, '%Y-%m-%d') AS created_date,
        coalesce({borough_name_sql("arrest_boro")}, 'Unknown') AS borough, coalesce(a.pd_desc, 'Unknown') AS pd_desc,
        fetched_at
    FROM arrests a),
current_requests AS (
    FROM cleaned_requests QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY fetched_at DESC) = 1),
records AS (
    SELECT *, year(created_date::DATE)::INTEGER AS event_year, month(created_date::DATE)::INTEGER AS event_month
    FROM (SELECT 'requests' AS dataset, unique_key AS record_key, created_date, borough, complaint_type AS category
          FROM cleaned_requests
          UNION ALL SELECT 'arrests', arrest_key, created_date, borough, pd_desc FROM cleaned_arrests)),
cells AS (
    SELECT created_date, borough, coalesce(r.n, 0) AS complaint_counts, coalesce(a.n, 0) AS arrest_counts
    FROM (SELECT created_date, borough, count(*) AS n FROM cleaned_requests GROUP BY ALL) r
    FULL JOIN (SELECT created_date, borough, count(*) AS n FROM cleaned_arrests GROUP BY ALL) a
        USING (created_date, borough)
    WHERE created_date IS NOT NULL),
panel AS (
    SELECT created_date, borough, strftime(created_date::DATE, '%a') AS complaint_dayofweek,
        (isodow(created_date::DATE) > 5)::DOUBLE AS complaint_weekend,
        year(created_date::DATE)::INTEGER AS complaint_year, month(created_date::DATE)::INTEGER AS complaint_month,
        complaint_counts, arrest_counts
    FROM cells WHERE complaint_counts > 0),
split_panel AS (
    SELECT *, if({random_draw_sql(43)} < 45875, 'train', 'test') AS split, if(split = 'train', {random_draw_sql(42)} % 3, NULL) AS fold
    FROM panel),
split_requests AS (SELECT p.* FROM cleaned_requests JOIN split_panel p USING (created_date, borough)),
study_cells AS (
    SELECT strftime(day, '%Y-%m-%d') AS created_date, unnest({FIVE_BOROUGHS}) AS borough
    FROM range(DATE '2010-01-01', DATE '2023-01-01', INTERVAL 1 DAY) days(day)),
study_months AS (
    SELECT DISTINCT year(created_date::DATE)::INTEGER AS event_year, month(created_date::DATE)::INTEGER AS event_month
    FROM study_cells),
calendar AS (
    SELECT created_date, borough, coalesce(c.complaint_counts, 0) AS complaint_counts,
        coalesce(c.arrest_counts, 0) AS arrest_counts
    FROM study_cells LEFT JOIN cells c USING (created_date, borough))
"""
