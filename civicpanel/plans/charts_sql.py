"""DuckDB reference queries for the chart tables, computed from one row per request."""

from civicpanel.plans.inputs_sql import WITH_INPUTS, correlation_sql

BOROUGH_COUNTS = f"""{WITH_INPUTS}
FROM (SELECT borough, count(DISTINCT unique_key) AS complaint_counts FROM cleaned_requests GROUP BY ALL)
JOIN (SELECT borough, count(DISTINCT arrest_key) AS arrest_counts FROM cleaned_arrests GROUP BY ALL) USING (borough)
"""

BOROUGH_COUNTS_UNMATCHED = f"""{WITH_INPUTS}
SELECT borough, dataset, count(*) AS row_count, count(DISTINCT record_key) AS key_count
FROM records GROUP BY borough, dataset QUALIFY count(*) OVER (PARTITION BY borough) = 1
"""

YEARLY_TOTALS = f"""{WITH_INPUTS}
SELECT complaint_year, count(*) AS cell_count, sum(complaint_counts)::BIGINT AS complaint_counts,
    sum(arrest_counts)::BIGINT AS arrest_counts
FROM panel GROUP BY ALL
"""

YEARLY_SUMS_ROW_GRAIN = f"""{WITH_INPUTS}
SELECT complaint_year, count(*) AS row_count, sum(complaint_counts)::BIGINT AS complaint_counts_sum,
    sum(arrest_counts)::BIGINT AS arrest_counts_sum
FROM split_requests WHERE split = 'test' GROUP BY ALL
"""

_CORRELATED_COLUMNS = (
    "complaint_weekend",
    "complaint_year",
    "complaint_month",
    "complaint_counts",
    "arrest_counts",
)

CORRELATION_MATRIX = WITH_INPUTS + " UNION ALL ".join(
    f"""SELECT '{x}' AS row_name, '{y}' AS col_name, if('{x}' = '{y}', 1, {correlation_sql(x, y)}) AS r
    FROM split_requests WHERE split = 'test'"""
    for x in _CORRELATED_COLUMNS
    for y in _CORRELATED_COLUMNS
)
