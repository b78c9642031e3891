"""Pack multiple string columns into one to reduce shuffle size.

Each string in a shuffled row adds an offset, a length and padding, which compress poorly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEPARATOR, _ESCAPE = "\x1f", "\x1b"
_FOR_SEPARATOR, _FOR_ESCAPE, _FOR_NULL = (_ESCAPE + letter for letter in "sen")


def pack_text_columns(df: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """Replace ``text_cols`` with one delimited column. Values may be null or contain any character."""
    return df.withColumn(
        "_bundle", F.concat_ws(_SEPARATOR, *map(_escape_text, text_cols))
    ).drop(*text_cols)


def unpack_text_columns(df: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """Restore the same ``text_cols`` passed to :func:`pack_text_columns`, appending them after the other columns."""
    split_df = df.withColumn("_bundle", F.split("_bundle", _SEPARATOR))
    return split_df.withColumns(
        {name: _unescape_text(F.get("_bundle", i)) for i, name in enumerate(text_cols)}
    ).drop("_bundle")


def _escape_text(name: str) -> Column:
    escaped = F.replace(name, F.lit(_ESCAPE), F.lit(_FOR_ESCAPE))
    return F.coalesce(
        F.replace(escaped, F.lit(_SEPARATOR), F.lit(_FOR_SEPARATOR)), F.lit(_FOR_NULL)
    )


def _unescape_text(escaped: Column) -> Column:
    unescaped = F.replace(
        F.replace(escaped, F.lit(_FOR_SEPARATOR), F.lit(_SEPARATOR)),
        F.lit(_FOR_ESCAPE),
        F.lit(_ESCAPE),
    )
    return F.when(~escaped.contains(_ESCAPE), escaped).when(
        escaped != _FOR_NULL, unescaped
    )
