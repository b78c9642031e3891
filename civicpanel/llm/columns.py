"""Column expressions for documents and helpers for passing arbitrary columns through an operator."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitise_text(column: Column | str = "text") -> Column:
    """Convert text to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in the text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def digest(text: Column) -> Column:
    """Return a 16-byte hash for grouping documents without shuffling their full text."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it per element."""
    return F.transform(F.array(value), body)[0]


def pack_row_struct(
    df: DataFrame, *, without: str | None = None, **working_cols: Column
) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions, then add ``working_cols``."""
    passthrough_cols = [_named(name) for name in df.columns if name.lower() != without]
    row_struct = (
        F.struct(*passthrough_cols) if passthrough_cols else F.lit(None).cast("int")
    )
    return df.select(
        row_struct.alias("row"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unpack_row_struct(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore columns packed by :func:`pack_row_struct` and append ``result_cols``, replacing same-named columns."""
    names = getattr(df.schema["row"].dataType, "names", [])
    return df.select(
        *(
            F.col("row")[name].alias(name)
            for name in names
            if name.lower() not in result_cols
        ),
        *result_cols,
    )


def _named(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
