"""Jobs that are stopped at a bad moment, run twice or given more input end with the right tables."""

import itertools
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from civicpanel.plans import deliveries, deliveries_sql, stages
from civicpanel.plans.inputs_sql import WITH_INPUTS
from civicpanel.sources import keyed, partitioned
from civicpanel.streaming import arrivals, jobs, jobs_sql, sinks
from tests import brute_force, made_up
from tests.checks import assert_matches_sql, assert_same_rows, data_file_mtimes, sql

MERGED_COUNTS_SQL = f"""{deliveries_sql.WITH_MERGED}
SELECT created_date, borough, count(*) AS complaint_counts FROM merged WHERE created_date IS NOT NULL GROUP BY ALL
"""


class Stopped(Exception):
    """Stands for the loss of the whole application."""


def inject_failure(monkeypatch, owner, name, call=1, first=lambda *arguments: None):
    """Make the given call of a function run ``first`` in its place and then stop the job."""
    original = getattr(owner, name)
    calls = itertools.count(1)

    def stopping(*arguments, **options):
        if next(calls) != call:
            return original(*arguments, **options)
        first(lambda: original(*arguments, **options), *arguments)
        raise Stopped

    monkeypatch.setattr(owner, name, stopping)


def finish_the_call(original, *_):
    original()


def tear_the_write(original, _, path, *__):
    """What a stop in the middle of a write can leave: some of the files, one of them cut off, and no marker."""
    original()
    Path(path, "_FINISHED").unlink()
    Path(path, "part-99.parquet").write_text("PAR1")


def write_one_folder(_, rows, column):
    """What a stop in the middle of a commit can leave: one of the new folders in place, and incomplete."""
    table = rows.inputFiles()[0].partition("/_journal")[0]
    rows.limit(1).write.partitionBy(column).parquet(table, mode="append")


def _read_stored_table(spark, path):
    if path.endswith("/requests"):
        return deliveries.open_requests_table(
            path, spark.read.parquet(f"{path}/base-1")
        ).read()
    return spark.read.parquet(path).drop("created_month", "created_year")


MERGED_REQUESTS_SQL = jobs_sql.STREAM_REQUEST_UPSERTS


@pytest.mark.parametrize(
    "job, stop, table, content",
    [
        (
            deliveries.upsert_request_updates,
            (keyed, "write_table", 2, tear_the_write),
            "requests",
            MERGED_REQUESTS_SQL,
        ),
        (
            deliveries.refresh_changed_months,
            (partitioned, "move", 3),
            "requests_by_month",
            MERGED_REQUESTS_SQL,
        ),
        (
            deliveries.refresh_changed_months,
            (partitioned, "clustered", 2, write_one_folder),
            "requests_by_month",
            MERGED_REQUESTS_SQL,
        ),
        (
            deliveries.merge_daily_count_changes,
            (keyed, "write_table", 2, tear_the_write),
            "daily_request_counts",
            MERGED_COUNTS_SQL,
        ),
        (
            deliveries.merge_daily_count_changes,
            (partitioned, "clustered", 2),
            "daily_request_counts",
            MERGED_COUNTS_SQL,
        ),
    ],
    ids=[
        "by key",
        "months half set aside",
        "months half written",
        "counts, first commit",
        "counts, second commit",
    ],
)
def test_a_delivery_stopped_while_committing_loses_nothing(
    spark, awkward_dir, output_dir, monkeypatch, job, stop, table, content
):
    inject_failure(monkeypatch, *stop)
    with pytest.raises(Stopped):
        job(spark, awkward_dir, output_dir)

    report = getattr(deliveries_sql, job.__name__.upper())
    assert_matches_sql(job(spark, awkward_dir, output_dir), awkward_dir, report)
    assert_matches_sql(
        _read_stored_table(spark, f"{output_dir}/current/{table}"), awkward_dir, content
    )

    files = data_file_mtimes(output_dir)
    assert_matches_sql(job(spark, awkward_dir, output_dir), awkward_dir, report)
    assert (
        data_file_mtimes(output_dir) == files
        and len(list(Path(output_dir).rglob("delta=*"))) <= 1
    )


def test_counts_catch_up_on_a_stopped_delivery_before_the_next_one(
    spark, awkward_dir, tmp_path, output_dir, monkeypatch
):
    tables = made_up.generate_dirty_tables()
    updates = tables.pop("request_updates")
    first, second = (
        made_up.write_source(tmp_path / str(n), **tables, request_updates=updates[n::2])
        for n in (0, 1)
    )
    inject_failure(monkeypatch, deliveries, "_update_counts")
    with pytest.raises(Stopped):
        deliveries.merge_daily_count_changes(spark, first, output_dir)
    deliveries.merge_daily_count_changes(spark, second, output_dir)

    again = deliveries.merge_daily_count_changes(spark, awkward_dir, output_dir)
    assert again.filter("inserted + moved_in + moved_out > 0").count() == 0
    stored = spark.read.parquet(f"{output_dir}/current/daily_request_counts").drop(
        "created_year"
    )
    assert_matches_sql(stored, awkward_dir, MERGED_COUNTS_SQL)


def test_a_stopped_delivery_does_not_undo_a_later_one(
    spark, tmp_path, output_dir, monkeypatch
):
    def delivery(day, fetched):
        update = made_up.request(1, day, fetched=fetched)
        folder = tmp_path / str(fetched)
        return made_up.write_source(
            folder, service_requests=[made_up.request(1)], request_updates=[update]
        )

    older = delivery("04/01/2015", fetched=1)
    newer = delivery("05/01/2015", fetched=2)
    inject_failure(monkeypatch, deliveries, "_apply_changes")
    with pytest.raises(Stopped):
        deliveries.refresh_changed_months(spark, older, output_dir)
    deliveries.refresh_changed_months(spark, newer, output_dir)

    report = deliveries.refresh_changed_months(spark, older, output_dir)
    assert_same_rows(report, [("2015-05", 1, 0, 0, 0, 1, False)])
    stored = spark.read.parquet(f"{output_dir}/current/requests_by_month")
    assert_same_rows(stored.select("unique_key", "created_month"), [(1, "2015-05")])


def test_only_changed_months_are_rewritten_and_one_can_end_up_empty(
    spark, tmp_path, output_dir
):
    stored = [
        made_up.request(1, "01/05/2015"),
        made_up.request(2, "02/05/2015"),
        made_up.request(3, "03/05/2015"),
    ]
    delivered = [
        stored[0],
        made_up.request(2, "pending", fetched=1),
        made_up.request(3, "04/05/2015", fetched=-1),
    ]
    deliveries.refresh_changed_months(
        spark, made_up.write_source(tmp_path / "a", service_requests=stored), output_dir
    )
    before = data_file_mtimes(output_dir)

    source = made_up.write_source(tmp_path / "b", request_updates=delivered)
    report = deliveries.refresh_changed_months(spark, source, output_dir).filter(
        "rewritten"
    )
    assert_same_rows(
        report, [("2015-02", 1, 0, 1, 0, 0, True), ("undated", 0, 1, 0, 0, 1, True)]
    )
    untouched = {
        Path(path).parent.name
        for path, _ in before.items() & data_file_mtimes(output_dir).items()
    }
    assert untouched == {"created_month=2015-01", "created_month=2015-03"}
    table = spark.read.parquet(f"{output_dir}/current/requests_by_month").select(
        "unique_key", "created_month"
    )
    assert_same_rows(table, [(1, "2015-01"), (2, "undated"), (3, "2015-03")])


def test_a_restarted_run_skips_finished_stages_and_redoes_unfinished_ones(
    spark, awkward_dir, output_dir, monkeypatch
):
    inject_failure(monkeypatch, stages, "write_charts")
    with pytest.raises(Stopped):
        stages.run_all_stages(spark, awkward_dir, output_dir)
    finished = data_file_mtimes(output_dir)
    # A made-up remnant of a write that was cut short.
    Path(output_dir, "charts/yearly").mkdir(parents=True)
    Path(output_dir, "charts/yearly/part-0.parquet").write_text("PAR1")

    summary = stages.run_all_stages(spark, awkward_dir, output_dir).collect()
    assert_same_rows(summary, stages.run_all_stages(spark, awkward_dir))
    assert spark.read.parquet(f"{output_dir}/charts/*").count() > 25
    complete = data_file_mtimes(output_dir)
    assert finished.items() < complete.items()
    assert stages.run_all_stages(spark, awkward_dir, output_dir).collect() == summary
    assert data_file_mtimes(output_dir) == complete


def test_a_run_starts_over_when_its_input_has_changed(spark, tmp_path, output_dir):
    source = made_up.write_source(tmp_path / "source")
    assert_same_rows(
        stages.run_all_stages(spark, source, output_dir), [(0, 0, 0, 0, 0, None, None)]
    )
    made_up.write_source(
        source,
        request_files=[made_up.make_store_object("landing/new.csv", "unique_key\n1\n")],
    )
    assert_same_rows(
        stages.run_all_stages(spark, source, output_dir), [(1, 0, 1, 0, 0, None, None)]
    )


@pytest.mark.parametrize(
    "job, owner, step, first",
    [
        (jobs.stream_yearly_profile, sinks, "write_table", finish_the_call),
        (jobs.stream_distinct_arrests, sinks, "write_table", finish_the_call),
        (jobs.stream_daily_panel, keyed, "write_table", finish_the_call),
        (jobs.stream_daily_panel, keyed, "write_table", tear_the_write),
        (jobs.stream_request_upserts, keyed, "write_table", tear_the_write),
    ],
)
def test_a_stream_stopped_in_a_batch_carries_on_with_later_arrivals(
    spark, awkward_dir, tmp_path, output_dir, monkeypatch, job, owner, step, first
):
    def deliver(part):
        for name in ("service_requests", "request_updates", "arrests"):
            made_up.add_part_file(tmp_path, name, tables[name][part::3])

    tables = made_up.generate_dirty_tables()
    if job is jobs.stream_request_upserts:
        made_up.add_part_file(tmp_path, "service_requests", tables["service_requests"])
    deliver(0)
    deliver(1)
    inject_failure(monkeypatch, owner, step, 2, first)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job(spark, str(tmp_path), output_dir)
    deliver(2)
    assert_matches_sql(
        job(spark, str(tmp_path), output_dir),
        awkward_dir,
        getattr(jobs_sql, job.__name__.upper()),
    )


def test_a_file_that_lands_later_is_cleaned_once(
    spark, awkward_dir, tmp_path, output_dir
):
    files = made_up.generate_dirty_tables()["request_files"]
    jobs.stream_clean_request_files(
        spark, made_up.add_part_file(tmp_path, "request_files", files[:2]), output_dir
    )
    cleaned = jobs.stream_clean_request_files(
        spark, made_up.add_part_file(tmp_path, "request_files", files[2:]), output_dir
    )
    assert_same_rows(cleaned, brute_force.cleaned_request_files(awkward_dir))


def test_an_object_added_to_a_one_file_store_is_cleaned_once(
    spark, awkward_dir, tmp_path, output_dir
):
    files = made_up.generate_dirty_tables()["request_files"]
    for arrived in (files[:2], files, files):
        source = made_up.write_source(tmp_path, request_files=arrived)
        cleaned = jobs.stream_clean_request_files(spark, source, output_dir)
        assert_same_rows(cleaned, brute_force.cleaned_request_files(source))


def test_cleaned_files_that_were_written_but_not_committed_are_not_doubled(
    spark, awkward_dir, output_dir
):
    jobs.stream_clean_request_files(spark, awkward_dir, output_dir)
    table = Path(output_dir, "streams/cleaned_requests/table")
    last = max(path.name for path in table.glob("_checkpoint/commits/[0-9]"))
    files = data_file_mtimes(table)
    # Without these two entries the last batch looks as if it had stopped after writing its files.
    for log in ("_checkpoint/commits", "_spark_metadata"):
        for name in (last, f".{last}.crc"):
            Path(table, log, name).unlink(missing_ok=True)
    cleaned = jobs.stream_clean_request_files(spark, awkward_dir, output_dir)
    assert last > "0" and len(data_file_mtimes(table)) > len(files)
    assert_same_rows(cleaned, brute_force.cleaned_request_files(awkward_dir))


@pytest.mark.parametrize(
    "job", [jobs.stream_distinct_arrests, jobs.stream_sealed_daily_counts]
)
def test_a_replaced_input_file_fails_the_stream(spark, tmp_path, output_dir, job):
    job(
        spark,
        made_up.write_source(tmp_path, arrests=[made_up.arrest(1)]),
        output_dir,
        batches=1,
    )
    with pytest.raises(RuntimeError, match="replaced"):
        job(
            spark,
            made_up.write_source(
                tmp_path, arrests=[made_up.arrest(1), made_up.arrest(2)]
            ),
            output_dir,
        )


def _assert_cells_finalised(published, source_dir):
    """Each cell is published at most once, with all its on-time rows, and every old enough cell is."""
    query = f"""{WITH_INPUTS}
    SELECT created_date, borough, max(created_date::DATE) OVER (ORDER BY fetched_at) - created_date::DATE <= 7
    FROM cleaned_arrests WHERE created_date IS NOT NULL"""
    rows = sql(source_dir, query).fetchall()
    every = Counter(row[:2] for row in rows)
    on_time = Counter(row[:2] for row in rows if row[2])
    counts = {row[:2]: row.arrest_counts for row in published.collect()}
    assert len(counts) == published.count()
    assert all(
        max(on_time[cell], 1) <= count <= every[cell] for cell, count in counts.items()
    )
    due = str(date.fromisoformat(max(every)[0]) - timedelta(days=9))
    assert {cell for cell in on_time if cell[0] < due} <= counts.keys()


def test_sealed_counts_hold_every_row_that_came_in_time(spark, source_dir):
    _assert_cells_finalised(
        jobs.stream_sealed_daily_counts(spark, source_dir), source_dir
    )


def test_sealed_counts_wait_a_week_and_survive_a_stop(
    spark, tmp_path, output_dir, monkeypatch
):
    days = [
        "01/01/1900",
        "03/01/2015",
        "03/08/2015",
        "03/01/2015",
        "03/09/2015",
        "03/01/2015",
        "03/30/2015",
    ]
    source = made_up.write_source(
        tmp_path,
        arrests=[made_up.arrest(1, day, fetched=n) for n, day in enumerate(days)],
    )
    inject_failure(monkeypatch, arrivals, "move", 6, finish_the_call)
    with pytest.raises(Stopped):
        jobs.stream_sealed_daily_counts(spark, source, output_dir, batches=len(days))
    published = jobs.stream_sealed_daily_counts(
        spark, source, output_dir, batches=len(days)
    )
    _assert_cells_finalised(published, source)
    expected = [
        ("1900-01-01", 1),
        ("2015-03-01", 2),
        ("2015-03-08", 1),
        ("2015-03-09", 1),
    ]
    assert_same_rows(published.drop("borough"), expected)


def test_sealed_counts_carry_on_with_files_that_arrive_after_the_first_run(
    spark, tmp_path, output_dir
):
    def run_after(*readings):
        arrests = [made_up.arrest(1, day, fetched=fetched) for day, fetched in readings]
        source = made_up.add_part_file(tmp_path / "my 100% source", "arrests", arrests)
        return jobs.stream_sealed_daily_counts(
            spark, source, output_dir, batches=1
        ).drop("borough")

    assert_same_rows(
        run_after(("02/01/2015", 0), ("03/01/2015", 1)), [("2015-02-01", 1)]
    )
    later = run_after(("03/01/2015", 1), ("02/01/2015", 2), ("04/01/2015", 3))
    assert_same_rows(later, [("2015-02-01", 1), ("2015-03-01", 2)])


@pytest.mark.parametrize("name", jobs.__all__)
def test_a_stream_may_start_before_any_file_has_arrived(spark, tmp_path, name):
    for table in made_up.SCHEMAS:
        (tmp_path / f"{table}.parquet").mkdir()
    assert getattr(jobs, name)(spark, str(tmp_path)).count() == 0


def test_no_arrests_seal_nothing(spark, empty_dir):
    assert jobs.stream_sealed_daily_counts(spark, empty_dir).count() == 0
