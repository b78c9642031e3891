"""Tests for CSV parsing, profiling, validation and cleaning, using Python's csv module as the reference."""

import csv
import io
import random
import re
from pathlib import Path

import pytest

from civicpanel.domain import (
    ARRESTS,
    DATASETS,
    PROFILED_REQUEST_COLUMNS,
    REQUESTS,
    UNUSED_ARREST_COLUMNS,
)
from civicpanel.plans import cleaning, landing
from civicpanel.sources.csv_records import read_records
from civicpanel.sources.tables import create_small_dataframe
from civicpanel.streaming.jobs import stream_clean_request_files
from tests import brute_force, made_up
from tests.checks import assert_same_rows


def _read(spark, bodies, columns):
    files_df = create_small_dataframe(
        spark, enumerate(bodies), "file_no int, body string"
    )
    return read_records(files_df, columns, keep=["file_no"]).select(
        "file_no", "record_no", "fits_header", *columns
    )


def test_random_csv_files_round_trip(spark):
    rng, bodies, expected = random.Random(3), [], []
    for file_no in range(300):
        header = rng.sample("abcde", rng.randint(2, 5))
        records = [
            [
                "".join(rng.choices('x ,"\n\\é\0', k=rng.randint(0, 4)))
                for _ in range(rng.randint(1, 6))
            ]
            for _ in range(rng.randint(0, 6))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_end = rng.choice(["\n", "\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerows(
            [header, *records]
        )
        bodies.append(buffer.getvalue() + line_end * rng.randint(0, 2))
        for record_no, fields in enumerate(records, 1):
            values = dict(zip(header, fields))
            expected_values = [values.get(name) or None for name in "abc"]
            expected.append(
                (file_no, record_no, len(fields) == len(header), *expected_values)
            )
    assert_same_rows(_read(spark, bodies, "abc"), expected)


def test_large_field_is_not_truncated(spark):
    value = 'a "b",\n' * 300_000
    body = 'a,b\n"' + value.replace('"', '""') + '",end\n'
    assert_same_rows(_read(spark, [body], "ab"), [(0, 1, True, value, "end")])


def test_unbalanced_quote_does_not_consume_subsequent_records(spark):
    records_df = _read(
        spark, ['a,b\n5" pipe,1\n7" pipe,2\n"open,3\nlast,4'], "ab"
    ).select("a", "b")
    assert_same_rows(
        records_df, [('5" pipe', "1"), ('7" pipe', "2"), ('"open', "3"), ("last", "4")]
    )


@pytest.mark.parametrize(
    "job", [cleaning.clean_request_files, stream_clean_request_files]
)
def test_clean_request_files(spark, source_dir, output_dir, job):
    job(spark, source_dir, output_dir)
    assert_same_rows(
        job(spark, source_dir, output_dir),
        brute_force.cleaned_request_files(source_dir),
    )


def test_clean_arrest_files(spark, source_dir):
    assert_same_rows(
        cleaning.clean_arrest_files(spark, source_dir),
        brute_force.cleaned_arrest_files(source_dir),
    )


@pytest.mark.parametrize(
    "job",
    [
        cleaning.clean_request_files,
        stream_clean_request_files,
        landing.landing_header_drift,
    ],
)
def test_directory_source_matches_table_source(spark, awkward_dir, tmp_path, job):
    root = tmp_path / "my landing stores"
    for dataset in DATASETS:
        for file in brute_force.table(awkward_dir, dataset.store):
            if not file["file_path"].endswith("/"):
                path = Path(root, dataset.store, file["file_path"])
                path.parent.mkdir(parents=True, exist_ok=True)
                path.write_bytes(file["body"].encode())
    assert_same_rows(job(spark, str(root)), job(spark, awkward_dir))


def _files_by_year(source_dir, dataset):
    files_by_year = {}
    for file in brute_force.table(source_dir, dataset.store):
        tokens = file["file_path"].split("_")[3 if dataset is REQUESTS else 2 :]
        if tokens and tokens[0] in map(str, range(2010, 2023)):
            files_by_year.setdefault(int(tokens[0]), []).append(file)
    return files_by_year


def _arrest_columns(files):
    return {
        name for file in files for name in brute_force.parse_csv(file["body"])[0]
    } - set(UNUSED_ARREST_COLUMNS)


@pytest.mark.parametrize(
    "job, dataset",
    [
        (landing.profile_request_files, REQUESTS),
        (landing.profile_arrest_files, ARRESTS),
    ],
)
def test_yearly_profile(spark, source_dir, job, dataset):
    expected = []
    for year, files in _files_by_year(source_dir, dataset).items():
        records = [
            record
            for file in files
            for record in brute_force.parse_csv_records(file["body"])
        ]
        columns = (
            PROFILED_REQUEST_COLUMNS if dataset is REQUESTS else _arrest_columns(files)
        )
        times = list(
            filter(
                None,
                (brute_force.read_time(record.get(dataset.date)) for record in records),
            )
        )
        key_count = sum(dataset.key in record for record in records)
        year_stats = (
            len(records),
            key_count,
            len(columns),
            min(times, default=None),
            max(times, default=None),
        )
        if records:
            expected += [
                (year, name, sum(name not in record for record in records), *year_stats)
                for name in columns
            ]
    assert_same_rows(job(spark, source_dir), expected)


def test_consolidate_arrests_aligns_values_by_column_name(
    spark, source_dir, output_dir
):
    files_by_year = _files_by_year(source_dir, ARRESTS)
    result_df = landing.consolidate_arrest_years(spark, source_dir, output_dir)
    expected = [
        (year, file["file_path"], *map(record.get, result_df.columns[2:]))
        for year, files in files_by_year.items()
        for file in files
        for record in brute_force.parse_csv_records(file["body"])
    ]
    assert_same_rows(result_df, expected)
    stored_df = spark.read.parquet(f"{output_dir}/raw/arrests_by_year").drop(
        "file_year", "file_path"
    )
    assert {name.rstrip("_") for name in stored_df.columns} == _arrest_columns(
        sum(files_by_year.values(), [])
    )


def _expected_rejection_reason(dataset, path, header, fields):
    record = dict(zip(header, fields))
    timestamp = brute_force.read_time(record.get(dataset.date))
    match = re.search(r"_(\d+)_(\d+)_p\d+\.csv$", path)
    if len(fields) != len(header):
        return "field_count"
    if brute_force.parse_key(record.get(dataset.key)) is None:
        return "bad_key"
    if timestamp is None:
        return "bad_date"
    return (
        "wrong_month"
        if match and (timestamp.year, timestamp.month) != (int(match[1]), int(match[2]))
        else None
    )


def test_every_record_is_accepted_or_quarantined(spark, source_dir, output_dir):
    outcomes = []
    for dataset in DATASETS:
        for file in brute_force.table(source_dir, dataset.store):
            path, (header, records) = file["file_path"], brute_force.parse_csv(
                file["body"]
            )
            if "landing" in path if dataset is REQUESTS else path.endswith(".csv"):
                for record_no, fields in enumerate(records, 1):
                    outcomes.append(
                        (
                            dataset.name,
                            path,
                            record_no,
                            _expected_rejection_reason(dataset, path, header, fields),
                        )
                    )

    invalid_rows = [row for row in outcomes if row[3]]
    assert_same_rows(
        landing.quarantine_landed_records(spark, source_dir, output_dir), invalid_rows
    )
    assert (
        spark.read.parquet(f"{output_dir}/quarantine").filter("content is null").count()
        == 0
    )
    for dataset in DATASETS:
        accepted_df = spark.read.parquet(f"{output_dir}/validated/{dataset.name}")
        valid_rows = [
            row[1:3] for row in outcomes if row[0] == dataset.name and not row[3]
        ]
        assert_same_rows(accepted_df.select("file_path", "record_no"), valid_rows)


def test_accepted_records_preserve_extra_columns(spark, tmp_path, output_dir):
    body = 'descriptor,unique_key,created_date,descriptor,unique_key\n"a ""b""",1,03/01/2015,,9\n'
    source = made_up.write_source(
        tmp_path, request_files=[made_up.make_store_object("landing/page.csv", body)]
    )
    assert landing.quarantine_landed_records(spark, source, output_dir).count() == 0
    (accepted_row,) = spark.read.parquet(f"{output_dir}/validated/requests").collect()
    assert accepted_row.other_fields == [
        ("descriptor", 'a "b"'),
        ("descriptor", None),
        ("unique_key", "9"),
    ]
    assert spark.read.parquet(f"{output_dir}/validated/arrests").count() == 0


def test_consolidate_arrests_handles_wide_schemas(spark, tmp_path, output_dir):
    files = [
        made_up.make_store_object(
            f"arrest_data_2015_1_p{n}.csv", f"arrest_key,extra{n}\n{n},x\n"
        )
        for n in range(2_001)
    ]
    source = made_up.write_source(tmp_path, arrest_files=files)
    assert landing.consolidate_arrest_years(spark, source, output_dir).count() == 2_001
    stored_df = spark.read.parquet(f"{output_dir}/raw/arrests_by_year")
    assert len(stored_df.columns) == 2_004
    assert stored_df.filter("extra2000 = 'x'").select("arrest_key").collect() == [
        ("2000",)
    ]


@pytest.mark.parametrize(
    "job",
    [
        cleaning.clean_request_files,
        cleaning.clean_arrest_files,
        landing.profile_request_files,
        landing.profile_arrest_files,
        landing.quarantine_landed_records,
        landing.consolidate_arrest_years,
        stream_clean_request_files,
    ],
)
def test_empty_stores_return_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
