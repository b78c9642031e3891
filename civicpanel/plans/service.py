"""Service request metrics: time to close, open backlog and episodes of related requests."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpanel.domain import BOROUGHS, CELL_KEYS, FIRST_DAY, LAST_DAY, REQUESTS
from civicpanel.frames import with_pushdown_barrier, union_by_name
from civicpanel.functions.dates import millis_between, parse_day, parse_time
from civicpanel.functions.statistics import to_exact_decimal
from civicpanel.functions.text import fill_unknown
from civicpanel.operators.cells import study_cells
from civicpanel.operators.episodes import sessionise_events
from civicpanel.operators.quantiles import exact_quantiles
from civicpanel.operators.readings import get_latest_readings
from civicpanel.sources.tables import materialise, read_raw_table

__all__ = [
    "closing_time_stats",
    "approx_closing_time_quantiles",
    "open_backlog_by_day",
    "request_episodes",
]


def _read_closing_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each request's borough, type and time to close (``millis``, null unless both dates parse)."""
    duration_ms = millis_between(parse_time("created_date"), parse_time("closed_date"))
    requests = with_pushdown_barrier(
        read_raw_table(spark, source_dir, REQUESTS), "millis", duration_ms
    )
    return requests.select(
        *(fill_unknown(name).alias(name) for name in ("borough", "complaint_type")),
        "millis",
    )


def closing_time_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact mean, median and 90th percentile of time to close per complaint type.

    Null and negative durations are excluded from the statistics and counted separately.
    """
    frequencies = materialise(
        _read_closing_durations(spark, source_dir)
        .groupBy("complaint_type", "millis")
        .count()
    )
    duration_ms = F.col("millis")
    count = F.col("count")
    valid_count = F.when(duration_ms >= 0, count)
    totals = frequencies.groupBy("complaint_type").agg(
        F.sum(count).alias("request_count"),
        F.sum(F.when(duration_ms.isNull(), count).otherwise(0)).alias(
            "unmeasured_count"
        ),
        F.sum(F.when(duration_ms < 0, count).otherwise(0)).alias("negative_count"),
        (
            F.sum(to_exact_decimal(duration_ms) * to_exact_decimal(valid_count)).cast(
                "double"
            )
            / F.sum(valid_count)
            / 1000
        ).alias("mean_seconds"),
    )
    quantile_levels = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    quantiles = exact_quantiles(
        frequencies.filter(duration_ms >= 0),
        "complaint_type",
        "millis",
        quantile_levels,
    )
    return totals.join(quantiles, "complaint_type", "left").withColumns(
        {name: F.col(name) / 1000 for name in quantile_levels}
    )


def approx_closing_time_quantiles(
    spark: SparkSession, source_dir: str, *, accuracy: int = 1_000
) -> DataFrame:
    """Estimate the p50, p90 and p99 time to close per borough and complaint type in a single pass.

    Each estimate is one of the group's n durations, with a rank error of at most ``n / accuracy``.
    """
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        F.col("millis") / 1000,
        [percentile / 100 for percentile in percentiles],
        accuracy,
    )
    grouped = (
        _read_closing_durations(spark, source_dir)
        .filter(F.col("millis") >= 0)
        .groupBy("borough", "complaint_type")
    )
    return grouped.agg(
        F.count("*").alias("duration_count"),
        *(
            estimates[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(percentiles)
        ),
    )


def open_backlog_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count opened, closed and still-open requests per borough for each day of the study period.

    Requests are deduplicated to their latest record, then dropped if they have no valid creation date or
    closed before it. Each contributes one open event and at most one close event. The backlog is the running
    difference, which avoids exploding a request into one row per day it was open.
    """
    boroughs = F.lit(list(BOROUGHS))
    # Fixed-width values let Spark select the latest record with a hash aggregate instead of a sort aggregate.
    fixed_width_cols = {
        "place": F.array_position(boroughs, F.col("borough")).cast("int"),
        "opened": parse_day("created_date"),
        "closed": parse_day("closed_date"),
    }
    records = read_raw_table(spark, source_dir, REQUESTS).withColumns(fixed_width_cols)
    latest_records = records.groupBy(REQUESTS.key).agg(
        *(F.max_by(name, "fetched_at").alias(name) for name in fixed_width_cols)
    )
    valid_records = latest_records.filter(
        "place > 0 and opened <= coalesce(closed, opened)"
    )

    # Clamp earlier events to the day before the study period so the running total includes the initial backlog.
    clamped_day = F.greatest(
        "day", F.lit(str(FIRST_DAY - timedelta(days=1))).cast("date")
    )
    events = valid_records.unpivot("place", ["opened", "closed"], "step", "day").filter(
        F.col("day") <= str(LAST_DAY)
    )
    event_counts = events.groupBy(clamped_day.alias("day"), "place").agg(
        *(
            F.count_if(F.col("step") == event_type).alias(event_type)
            for event_type in ("opened", "closed")
        )
    )
    borough_counts = event_counts.select(
        F.col("day").cast("string"),
        F.element_at(boroughs, F.col("place")),
        "opened",
        "closed",
    )
    daily_counts = (
        union_by_name(
            borough_counts.toDF(*CELL_KEYS, "opened", "closed"), study_cells(spark)
        )
        .groupBy(F.col("created_date").alias("report_date"), "borough")
        .agg(
            *(
                F.coalesce(F.sum(event_type), F.lit(0)).alias(f"{event_type}_count")
                for event_type in ("opened", "closed")
            )
        )
    )
    cumulative_window = Window.partitionBy("borough").orderBy("report_date")
    backlog = F.sum(F.col("opened_count") - F.col("closed_count")).over(
        cumulative_window
    )
    return daily_counts.withColumn("backlog", backlog).filter(
        F.col("report_date") >= str(FIRST_DAY)
    )


def request_episodes(
    spark: SparkSession, source_dir: str, *, gap_hours: int = 24
) -> DataFrame:
    """Sessionise requests into episodes to distinguish repeat reports from separate incidents.

    Requests with the same borough, postal code and type share an episode while each is within ``gap_hours`` of
    the previous one. Requests are deduplicated to their latest record, then dropped if it has no valid date.
    A request without a five-digit postal code forms its own episode. ``episode_key`` is the smallest request key.
    """
    key = REQUESTS.key
    group_cols = ["borough", "incident_zip", "complaint_type"]
    filled_cols = {name: fill_unknown(name) for name in ("borough", "complaint_type")}
    records = read_raw_table(spark, source_dir, REQUESTS).withColumns(
        {**filled_cols, "created": parse_time(REQUESTS.date)}
    )
    requests = get_latest_readings(
        records.select(key, *group_cols, "created", "fetched_at"), key
    ).dropna(subset="created")
    singleton_key = F.when(
        F.col("incident_zip").rlike(r"\A[0-9]{5}\z"), None
    ).otherwise(F.col(key))
    episodes = sessionise_events(
        requests.withColumn("alone", singleton_key),
        [*group_cols, "alone"],
        "created",
        key,
        gap_hours * 3_600_000,
    )
    return episodes.select(key, *group_cols, "first", "last", "events").toDF(
        "episode_key", *group_cols, "first_created", "last_created", "request_count"
    )
