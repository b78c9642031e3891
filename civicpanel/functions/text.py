"""String expressions for parsing keys, filling nulls and normalising borough names."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpanel.domain import BOROUGH_BY_CODE, UNKNOWN


def parse_key(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as ``bigint``. Signed, padded or otherwise malformed values become null."""
    return F.when(text.rlike(r"\A\d{1,18}\z"), text).cast("bigint")


def fill_unknown(text: Column | str) -> Column:
    """Replace nulls with ``UNKNOWN``, preserving empty strings."""
    return F.coalesce(text, F.lit(UNKNOWN))


def decode_borough(code: Column) -> Column:
    """Map a borough code to its name, leaving other values unchanged."""
    name_by_code = F.create_map(
        *(F.lit(text) for entry in BOROUGH_BY_CODE.items() for text in entry)
    )
    return F.coalesce(F.try_element_at(name_by_code, code), code)


def normalise_borough(borough: Column) -> Column:
    """Trim and ASCII-uppercase a borough, mapping codes to names and blank strings to ``"UNKNOWN"``."""
    normalised = F.translate(F.trim(borough), ascii_lowercase, ascii_uppercase)
    return F.when(normalised == "", UNKNOWN.upper()).otherwise(
        decode_borough(normalised)
    )
