"""Readers for the source's paginated JSON responses, including failed and retried requests."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpanel.frames import with_pushdown_barrier, repartition_if_small
from civicpanel.sources.tables import read_table

_RUNS_SCHEMA = "run_id bigint, pull_year int, pull_month int, page_size int, announced_rows bigint, started_at timestamp_ntz"
_RESPONSES_SCHEMA = "response_id bigint, run_id bigint, page_no int, fetched_at timestamp_ntz, http_status int, body string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def read_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the extract runs, with one row per run that pulled a month from the source."""
    return read_table(spark, source_dir, "extract_runs", _RUNS_SCHEMA)


def read_responses(
    spark: SparkSession, source_dir: str, fields: Sequence[str]
) -> DataFrame:
    """Return one row per response. ``records`` holds the given fields as strings, or null if the response is unusable.

    A response is usable if its status is 200 and its body is one complete JSON array of objects.
    ``from_json`` alone would also accept a bare error object or an array with trailing content, so the
    body is parsed as the first element of a wrapper array whose second element holds a random sentinel.
    A body that closes the wrapper early leaves the sentinel outside it and fails validation.
    """
    record_schema = ", ".join(f"{name}: string" for name in fields)
    sentinel = f"seal_{uuid.uuid4().hex}"
    prefix = f'{{"{sentinel}":['
    suffix = f',[{{"{fields[0]}":"{sentinel}"}}]]}}'
    envelope = F.concat(
        F.lit(prefix), F.when(F.col("http_status") == 200, F.col("body")), F.lit(suffix)
    )
    parsed = F.from_json(
        envelope,
        f"{sentinel} array<array<struct<{record_schema}>>>, broken string",
        _STRICT_JSON_OPTIONS,
    )
    raw_responses = repartition_if_small(
        read_table(spark, source_dir, "extract_pages", _RESPONSES_SCHEMA)
    )
    responses = with_pushdown_barrier(raw_responses, "parsed", parsed)
    elements = F.col("parsed")[sentinel]
    records = F.get(elements, 0)
    is_usable = (
        F.col("parsed.broken").isNull()
        & (F.get(F.get(elements, 1), 0)[fields[0]] == sentinel)
        & F.forall(records, lambda record: record.isNotNull())
    )
    return responses.select(
        "response_id",
        "run_id",
        "page_no",
        "fetched_at",
        F.when(is_usable, records).alias("records"),
    )


def get_latest_usable_pages(responses: DataFrame) -> DataFrame:
    """Return the records of the latest usable response for each run and page."""
    page_window = Window.partitionBy("run_id", "page_no").orderBy(
        F.desc("fetched_at"), F.desc("response_id")
    )
    ranked_df = responses.filter(F.col("records").isNotNull()).withColumn(
        "place", F.row_number().over(page_window)
    )
    return ranked_df.filter(F.col("place") == 1).select("run_id", "page_no", "records")
