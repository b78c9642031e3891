"""DuckDB reference queries for the cleaned tables."""

from civicpanel.plans.inputs_sql import WITH_INPUTS

CLEAN_REQUESTS = f"{WITH_INPUTS} SELECT * EXCLUDE fetched_at FROM cleaned_requests"

CLEAN_ARRESTS = f"{WITH_INPUTS} SELECT * EXCLUDE fetched_at FROM cleaned_arrests"

DEDUPE_ARRESTS = f"""{WITH_INPUTS}
SELECT *, count(*) OVER (PARTITION BY arrest_key) - 1 AS dropped_rows
FROM cleaned_arrests QUALIFY row_number() OVER (PARTITION BY arrest_key ORDER BY fetched_at DESC) = 1
"""
