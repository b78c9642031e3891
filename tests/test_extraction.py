"""Test landing source tables as CSV pages and ingesting JSON responses."""

import re
from collections import Counter
from functools import partial
from pathlib import Path

import pytest

from civicpanel.domain import ARRESTS, DATASETS, REQUESTS
from civicpanel.plans import cleaning, extraction, landing
from civicpanel.plans.cleaning_sql import CLEAN_ARRESTS, CLEAN_REQUESTS
from civicpanel.plans.extraction_sql import LAND_MONTH_PAGES
from tests import brute_force, made_up
from tests.checks import assert_matches_sql, assert_same_rows, data_file_mtimes, sql


@pytest.fixture(scope="module")
def landed(spark, awkward_dir, tmp_path_factory):
    landed_dir = str(tmp_path_factory.mktemp("landed"))
    return landed_dir, extraction.land_month_pages(
        spark, awkward_dir, landed_dir, page_rows=40
    )


def test_months_are_paginated_by_key(landed, awkward_dir):
    assert_matches_sql(landed[1], awkward_dir, LAND_MONTH_PAGES.replace("50000", "40"))


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_each_page_round_trips_as_one_csv_file(landed, awkward_dir, dataset):
    landed_dir, pages_df = landed
    files = list(Path(landed_dir, dataset.store, "landing").rglob("*.csv"))
    assert (
        len(files)
        == len({file.parent for file in files})
        == pages_df.filter(f"dataset = '{dataset.name}'").count()
    )

    actual = Counter()
    for file in files:
        header, records = brute_force.parse_csv(file.read_bytes().decode())
        assert header == dataset.columns
        assert records == sorted(records, key=lambda fields: int(fields[0]))
        actual.update(map(tuple, records))
    expected = Counter(
        tuple(
            "" if row[name] is None else str(row[name]).replace("nan", "NaN")
            for name in dataset.columns
        )
        for row in brute_force.table(awkward_dir, dataset.table)
        if "2010" <= (brute_force.parse_day(row[dataset.date]) or "") < "2023"
    )
    assert actual == expected


def test_landed_directories_are_readable_as_file_stores(spark, landed, awkward_dir):
    landed_dir, pages_df = landed
    study_period_filter = " WHERE created_date BETWEEN '2010' AND '2023'"
    for job, dataset, query in [
        (cleaning.clean_request_files, REQUESTS, CLEAN_REQUESTS),
        (cleaning.clean_arrest_files, ARRESTS, CLEAN_ARRESTS),
    ]:
        key_range_filter = f"{dataset.key} BETWEEN 0 AND 1000000"
        rows = sql(
            awkward_dir, f"{query}{study_period_filter} AND {key_range_filter}"
        ).fetchall()
        # Empty CSV fields are read as null, so empty strings get the fill value.
        expected = [
            ["Unknown" if value == "" else value for value in row] for row in rows
        ]
        assert_same_rows(job(spark, landed_dir).filter(key_range_filter), expected)
    gaps_df = (
        landing.landing_page_gaps(spark, landed_dir)
        .groupBy()
        .sum("page_files", "missing_pages")
    )
    assert_same_rows(gaps_df, [(pages_df.count(), 0)])


def test_rerun_backfills_only_incomplete_months(spark, tmp_path, output_dir):
    row_counts = {"01/05/2015": 3, "02/05/2015": 4, "03/05/2015": 1}
    rows = [
        made_up.request(key, day)
        for day, count in row_counts.items()
        for key in range(count)
    ]
    partial_source_dir = made_up.write_source(tmp_path / "a", service_requests=rows[:5])
    extraction.land_month_pages(spark, partial_source_dir, output_dir, page_rows=3)
    mtimes_before = data_file_mtimes(output_dir)

    full_source_dir = made_up.write_source(tmp_path / "b", service_requests=rows)
    pages_df = extraction.land_month_pages(
        spark, full_source_dir, output_dir, page_rows=3
    )
    assert_same_rows(
        pages_df.select("file_month", "page_no", "row_count"),
        [(1, 1, 3), (2, 1, 3), (2, 2, 1), (3, 1, 1)],
    )
    assert [
        "file_month=1/" in path
        for path, _ in mtimes_before.items() & data_file_mtimes(output_dir).items()
    ] == [True]


def _land_and_verify_keys(spark, folder, output_dir, keys, **others):
    """Land March requests with the given keys and assert that the store contains exactly those requests."""
    source_dir = made_up.write_source(
        folder, service_requests=[made_up.request(key, **others) for key in keys]
    )
    pages = extraction.land_month_pages(
        spark, source_dir, output_dir, page_rows=3
    ).collect()
    stored_df = cleaning.clean_request_files(spark, output_dir).select(
        "unique_key", "borough"
    )
    assert_same_rows(
        stored_df, [(key, others.get("borough", "QUEENS")) for key in keys]
    )
    return sorted(page[3:] for page in pages)


def test_rerun_applies_source_changes(spark, tmp_path, output_dir):
    land = partial(_land_and_verify_keys, spark, tmp_path, output_dir)
    assert land([1, 2, 3, 4]) == [(1, 3, 1, 3), (2, 1, 4, 4)]
    assert land([1, 2, 4]) == [(1, 3, 1, 4)]
    assert land([11, 12, 13]) == land([11, 12, 13], borough="BRONX") == [(1, 3, 11, 13)]
    assert land([]) == []


def test_shuffle_packs_text_columns_without_duplicating_key(
    spark, tmp_path, output_dir, capsys, monkeypatch
):
    def explain_and_write(df, *args, **kwargs):
        df.explain("formatted")
        original_write_csv(df, *args, **kwargs)

    original_write_csv = extraction.write_csv
    monkeypatch.setattr(extraction, "write_csv", explain_and_write)
    assert _land_and_verify_keys(spark, tmp_path, output_dir, range(7)) == [
        (1, 3, 0, 2),
        (2, 3, 3, 5),
        (3, 1, 6, 6),
    ]
    shuffles = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    fields = [
        set(re.findall(r"(\w+)#", columns))
        for columns in shuffles
        if "unique_key" in columns
    ]
    assert fields == [
        {"pull_year", "pull_month", "slice", "unique_key", "fetched_at", "_bundle"}
    ]


def test_rerun_skips_unchanged_source(spark, landed, awkward_dir):
    mtimes_before = data_file_mtimes(landed[0])
    extraction.land_month_pages(spark, awkward_dir, landed[0], page_rows=40)
    assert data_file_mtimes(landed[0]) == mtimes_before


def test_partial_write_fails_and_rerun_recovers(
    spark, tmp_path, output_dir, monkeypatch
):
    original_write_csv = extraction.write_csv
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="201503"):
        patch.setattr(
            extraction,
            "write_csv",
            lambda df, *args, **kwargs: original_write_csv(
                df.filter("unique_key > 3"), *args, **kwargs
            ),
        )
        _land_and_verify_keys(spark, tmp_path, output_dir, range(7))
    assert _land_and_verify_keys(spark, tmp_path, output_dir, range(7)) == [
        (1, 3, 0, 2),
        (2, 3, 3, 5),
        (3, 1, 6, 6),
    ]


@pytest.mark.parametrize(
    "ending",
    ['],"x":[1', '],"end":1}', ',[{"unique_key":"2"}]', '],"bodies":[[{}]', "]}"],
)
def test_json_with_trailing_data_does_not_replace_valid_response(
    spark, tmp_path, ending
):
    # Synthetic response bodies: a valid one, followed by a deliberately corrupted one.
    bodies = ['[{"unique_key":"7"}]', '[{"unique_key":"1"}]' + ending]
    base_page = {"run_id": 1, "page_no": 1, "http_status": 200}
    pages = [
        {
            **base_page,
            "response_id": n,
            "fetched_at": made_up.fetch_time(n),
            "body": body,
        }
        for n, body in enumerate(bodies)
    ]
    runs = [{"run_id": 1, "pull_year": 2015, "pull_month": 3}]
    source_dir = made_up.write_source(tmp_path, extract_runs=runs, extract_pages=pages)
    assert [
        row.unique_key
        for row in extraction.land_source_responses(spark, source_dir).collect()
    ] == ["7"]
    assert (
        extraction.extract_completeness(spark, source_dir).first().failed_responses == 1
    )


def test_union_of_pages_matches_month_extract(spark, awkward_dir):
    month_rows = extraction.month_extract(spark, awkward_dir, 2016, 2).collect()
    page_size = len(month_rows) // 2 + 1
    pages = [
        extraction.month_page(
            spark, awkward_dir, 2016, 2, page_no, page_rows=page_size
        ).collect()
        for page_no in (1, 2, 3)
    ]
    assert [len(page) for page in pages] == [page_size, len(month_rows) - page_size, 0]
    assert_same_rows([row[1:] for page in pages for row in page], month_rows)


def test_responses_are_deduplicated_per_page(spark, source_dir, output_dir):
    runs = brute_force.table(source_dir, "extract_runs")
    month_by_run = {
        run["run_id"]: (run["pull_year"], run["pull_month"]) for run in runs
    }
    expected = [
        (
            run_id,
            *month_by_run[run_id],
            page_no,
            record_no,
            *(record.get(name) or None for name in extraction.EXTRACTED_COLUMNS),
        )
        for (run_id, page_no), records in brute_force.get_latest_usable_pages(
            source_dir
        ).items()
        if run_id in month_by_run
        for record_no, record in enumerate(records, 1)
    ]
    extraction.land_source_responses(spark, source_dir, output_dir)
    assert_same_rows(
        extraction.land_source_responses(spark, source_dir, output_dir), expected
    )


def test_landed_responses_are_readable_as_file_store(spark, awkward_dir, output_dir):
    records = extraction.land_source_responses(spark, awkward_dir, output_dir).collect()
    cleaned_df = cleaning.clean_request_files(spark, output_dir).select(
        "unique_key", "created_date"
    )
    expected = [
        (brute_force.parse_key(row.unique_key), brute_force.parse_day(row.created_date))
        for row in records
    ]
    assert_same_rows(cleaned_df, expected)
    yearly_counts_df = (
        landing.profile_request_files(spark, output_dir)
        .select("file_year", "row_count")
        .distinct()
    )
    assert_same_rows(
        yearly_counts_df, Counter(row.pull_year for row in records).items()
    )


def test_completeness_of_each_run(spark, source_dir):
    responses = brute_force.table(source_dir, "extract_pages")
    latest_pages = brute_force.get_latest_usable_pages(source_dir)
    expected = []
    for run in brute_force.table(source_dir, "extract_runs"):
        run_id, announced_rows = run["run_id"], run["announced_rows"]
        parsed_responses = [
            brute_force.usable_records(row)
            for row in responses
            if row["run_id"] == run_id
        ]
        pages = [
            records
            for (page_run_id, _), records in latest_pages.items()
            if page_run_id == run_id
        ]
        keys = [record.get("unique_key") for records in pages for record in records]
        distinct_count = len(set(keys) - {None})
        next_page = next(
            page_no
            for page_no in range(1, len(latest_pages) + 2)
            if (run_id, page_no) not in latest_pages
        )
        status = "no_count"
        if announced_rows is not None:
            status = (
                "short"
                if distinct_count < announced_rows
                else "over" if distinct_count > announced_rows else "complete"
            )
        expected.append(
            (
                run_id,
                announced_rows,
                len(parsed_responses),
                parsed_responses.count(None),
                len(keys),
                distinct_count,
                next_page,
                status,
            )
        )
    assert_same_rows(extraction.extract_completeness(spark, source_dir), expected)


@pytest.mark.parametrize(
    "job", [extraction.land_source_responses, extraction.extract_completeness]
)
def test_returns_no_rows_without_runs(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
