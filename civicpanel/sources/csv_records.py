"""Parse CSV records from file store objects, using each file's own header.

Spark's CSV source applies one schema to all files by position, so a file with reordered or missing
columns would silently put values in the wrong columns. Here the position of each requested column is
looked up once per file, and the file is then exploded into records. All headers are handled in one
scan, and a store is only repartitioned if it is too small to use every core.

Blank lines are skipped. Fields that are empty, absent from the header or missing from a short record
are null; extra fields are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.frames import repartition_if_small

# Every repetition below is atomic or possessive, so matching takes linear time and constant stack
# space regardless of field length.
_QUOTED_TEXT = r'(?>[^"]*)(?:""(?>[^"]*))*+'

# A record ends at the first line break outside quotes.
_RECORD_PATTERN = rf"""(?x)(?:
      (?>[^"\r\n]+)                   # plain text
    | (?<![^,\n]) "{_QUOTED_TEXT}"    # quotes that open a field; they may hold line breaks
    | " | \r(?!\n)                    # a stray quote or carriage return
)++"""

# Matches a field and its trailing comma. The capture group excludes the enclosing quotes.
_FIELD_PATTERN = rf"""(?x) "? (
      (?<=") {_QUOTED_TEXT} (?=",)    # quoted
    | (?<!") (?>[^,]*)                # bare
) "? ,"""


def _split_fields(record: Column) -> Column:
    """Split a record into fields and strip their enclosing quotes. Embedded quotes remain escaped."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def _unescape_quotes(field: Column) -> Column:
    return F.replace(field, F.lit('""'), F.lit('"'))


def has_value(field: Column) -> Column:
    """Check whether an element of a record's ``fields`` is non-empty."""
    return field != ""


def _field_value_sql(index_sql: str) -> str:
    """Build SQL for a field's unescaped value, or null. Thousands of these build faster as SQL than as Columns."""
    field_sql = f"get(fields, {index_sql})"
    return f"""if({field_sql} <> '', replace({field_sql}, '""', '"'), null)"""


def header_names() -> Column:
    """Return a file's column names in header order, or an empty array for a blank file."""
    header = F.regexp_substr("body", F.lit(_RECORD_PATTERN))
    # Bind the header to a lambda argument so that its regex runs once instead of once per reference.
    fields = F.transform(F.array(header), _split_fields)[0]
    return F.coalesce(F.transform(fields, _unescape_quotes), F.array())


def split_records(files: DataFrame, *keep: Column | str) -> DataFrame:
    """Explode files into one row per record, with ``record_no`` (0 for the header), ``content`` and ``fields``.

    The ``keep`` columns are evaluated once per file, and may reference the file's ``header`` names.
    """
    per_file = (
        repartition_if_small(files)
        .withColumn("header", header_names())
        .select(*keep, "body")
    )
    records = F.posexplode(
        F.regexp_extract_all("body", F.lit(_RECORD_PATTERN), 0)
    ).alias("record_no", "content")
    return (
        per_file.select("*", records)
        .drop("body")
        .withColumn("fields", _split_fields(F.col("content")))
    )


def field_index(name: Column) -> Column:
    """Return the 0-based index of a column in the file's ``header``, or -1 if it is missing."""
    return (F.array_position("header", name) - 1).cast("int")


def read_records(
    files: DataFrame,
    columns: Iterable[str] | Mapping[str, str],
    keep: Sequence[str] = (),
    *,
    others: bool = False,
) -> DataFrame:
    """Parse files into one row per record, with the declared columns as strings.

    ``columns`` lists header names, or maps them to output names. The result also includes the file's
    ``keep`` columns, ``record_no`` (1-based), ``content``, and ``fits_header``, which is true if the
    record has as many fields as the header. With ``others``, ``other_fields`` holds the ``name`` and
    ``value`` of each remaining column. It is an array rather than a map because header names may repeat.
    """
    column_mapping = (
        dict(columns)
        if isinstance(columns, Mapping)
        else {name: name for name in columns}
    )
    index_columns = [
        F.transform(
            F.lit(list(column_mapping)).cast("array<string>"), field_index
        ).alias("indexes")
    ]
    value_columns = [
        F.expr(_field_value_sql(f"indexes[{i}]")).alias(name)
        for i, name in enumerate(column_mapping.values())
    ]
    if others:
        index_columns.append(_undeclared_columns(list(column_mapping)).alias("others"))
        struct_sql = f"named_struct('name', other.name, 'value', {_field_value_sql('other.index')})"
        value_columns.append(
            F.expr(f"transform(others, other -> {struct_sql})").alias("other_fields")
        )
    fits_header = (F.size("fields") == F.col("width")).alias("fits_header")
    records = split_records(
        files, *keep, *index_columns, F.size("header").alias("width")
    ).filter(F.col("record_no") > 0)
    return records.select(*keep, "record_no", "content", fits_header, *value_columns)


def _undeclared_columns(declared_names: list[str]) -> Column:
    """Return the ``name`` and ``index`` of each ``header`` column that is undeclared or repeats an earlier name."""
    columns = F.transform(
        "header", lambda name, index: F.struct(name.alias("name"), index.alias("index"))
    )
    return F.filter(
        columns,
        lambda column: ~column["name"].isin(declared_names)
        | (field_index(column["name"]) != column["index"]),
    )


def all_header_names(files: DataFrame) -> list[str]:
    """Return the distinct column names across all file headers, ordered by average position."""
    names = files.select(F.posexplode(header_names()).alias("position", "name"))
    ordered_names = (
        names.groupBy("name")
        .agg(F.avg("position").alias("position"))
        .orderBy("position", "name")
    )
    return [row.name for row in ordered_names.collect()]
