"""DuckDB SQL queries for the expected output of the streaming jobs once all input has been processed."""

from civicpanel.plans.deliveries_sql import WITH_MERGED
from civicpanel.plans.inputs_sql import WITH_INPUTS, parse_timestamp_sql

STREAM_YEARLY_PROFILE = f"""
SELECT year(moment)::INTEGER AS event_year, count(*) AS row_count, min(moment) AS earliest, max(moment) AS latest,
    count(*) - count(arrest_date) AS null_arrest_date, count(*) - count(arrest_boro) AS null_arrest_boro,
    count(*) - count(pd_desc) AS null_pd_desc
FROM (SELECT *, {parse_timestamp_sql("arrest_date")} AS moment FROM arrests) GROUP BY ALL
"""

STREAM_DAILY_PANEL = f"{WITH_INPUTS} FROM cells"

STREAM_DISTINCT_ARRESTS = (
    f"{WITH_INPUTS} SELECT DISTINCT * EXCLUDE fetched_at FROM cleaned_arrests"
)

STREAM_REQUEST_UPSERTS = f"{WITH_MERGED} SELECT * EXCLUDE delivered FROM merged"
