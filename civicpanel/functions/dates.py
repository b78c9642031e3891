"""Date parsing and calendar features.

A string is valid if it exactly matches ``yyyy-MM-ddTHH:mm:ss.SSS`` or ``MM/dd/yyyy`` (midnight) and
represents a real date and time. Anything else parses to null and never fails a job. Timestamps are
wall-clock times, so results do not depend on the session time zone.

A few predicates check the format and a cast validates the digits and the calendar date. This is much
cheaper than trying each datetime format in turn, and nearly every job does it once per row. The
parsing functions take a column name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpanel.domain import FIRST_YEAR, LAST_YEAR

# Fixed separator positions rule out the padding, signs, short fields and time zones that a cast
# accepts. Most timestamps are whole seconds, which short-circuit before the regex.
_IS_ISO_SQL = """
    octet_length({text}) = 23 AND instr({text}, '-') = 5 AND instr({text}, 'T') = 11
    AND ({text} LIKE '%.000' OR {text} RLIKE '^.{{19}}[.][0-9]{{3}}') AND {text} NOT LIKE '0000%'
"""
_IS_US_DATE_SQL = "octet_length({text}) = 10 AND {text} RLIKE '^[0-9]{{2}}/[0-9]{{2}}/(?!0000)[0-9]{{4}}'"
_US_DATE_TO_ISO_SQL = (
    "concat_ws('-', substr({text}, 7, 4), substr({text}, 1, 2), substr({text}, 4, 2))"
)

_PARSE_TIMESTAMP_SQL = f"""
    try_cast(CASE WHEN {_IS_ISO_SQL} THEN {{text}} WHEN {_IS_US_DATE_SQL} THEN {_US_DATE_TO_ISO_SQL} END AS timestamp_ntz)
"""
_DATE_STRING_SQL = f"""
    CASE WHEN {_IS_ISO_SQL} AND try_cast({{text}} AS timestamp_ntz) IS NOT NULL THEN substr({{text}}, 1, 10)
         WHEN {_IS_US_DATE_SQL} AND try_cast({_US_DATE_TO_ISO_SQL} AS date) IS NOT NULL THEN {_US_DATE_TO_ISO_SQL} END
"""


def parse_time(column: str) -> Column:
    """Parse a string column as ``timestamp_ntz``."""
    return F.expr(_PARSE_TIMESTAMP_SQL.format(text=f"`{column}`"))


def parse_day(column: str) -> Column:
    """Parse a string column as ``date``."""
    return parse_time(column).cast("date")


def day_text(column: str) -> Column:
    """Normalise a date string to ``yyyy-MM-dd`` using substrings rather than date formatting."""
    return F.expr(_DATE_STRING_SQL.format(text=f"`{column}`"))


def is_in_month(column: str, year: int, month: int) -> Column:
    """Check whether a string is a valid date in the month. Prefix filters are pushed down to the Parquet scan."""
    text = F.col(column)
    matches_iso = text.startswith(f"{year:04d}-{month:02d}-")
    matches_us = text.startswith(f"{month:02d}/") & text.endswith(f"/{year:04d}")
    return (matches_iso | matches_us) & parse_time(column).isNotNull()


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds between two wall-clock timestamps, treating every day as 86,400 seconds."""
    return ((end - start).cast("decimal(15,3)") * 1000).cast("bigint")


def is_study_year(year: Column) -> Column:
    """Check whether the year is within the study period."""
    return year.between(FIRST_YEAR, LAST_YEAR)


def year_of(day: Column | str) -> Column:
    """Extract the year from a ``yyyy-MM-dd`` date."""
    return F.substring(day, 1, 4).cast("int")


def extract_month(day: Column | str) -> Column:
    """Extract the month (1 to 12) from a ``yyyy-MM-dd`` date."""
    return F.substring(day, 6, 2).cast("int")


def calendar_features(day: Column) -> dict[str, Column]:
    """Derive weekday name, weekend flag, year and month from a ``yyyy-MM-dd`` date. The flag is 0 for null dates."""
    date = day.cast("date")
    return {
        "complaint_dayofweek": F.dayname(date),
        "complaint_weekend": F.when(F.weekday(date) >= 5, 1.0).otherwise(0.0),
        "complaint_year": F.year(date),
        "complaint_month": F.month(date),
    }
