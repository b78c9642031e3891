"""Test audits, counts and series against pure-Python references on dirty data and against handwritten edge cases."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from civicpanel.plans import (
    charts,
    cleaning,
    extraction,
    landing,
    panels,
    quality,
    series,
    service,
    variants,
    volumes,
)
from civicpanel.streaming import jobs
from tests import made_up
from tests.brute_force import (
    BOROUGH_CODES,
    build_panel,
    group_by,
    filter_split,
    latest,
    parse_day,
    read_time,
    readings,
    count_requests,
)
from tests.checks import assert_same_rows

BOROUGHS = sorted(BOROUGH_CODES.values())
DAYS = [str(date(2010, 1, 1) + timedelta(days=n)) for n in range(4_748)]


@pytest.fixture(scope="module")
def sides(awkward_dir):
    return {
        "requests": readings(awkward_dir, "service_requests"),
        "arrests": readings(awkward_dir, "arrests"),
    }


@pytest.fixture(scope="module")
def dated(sides):
    return {
        dataset: [row for row in rows if row.day] for dataset, rows in sides.items()
    }


@pytest.fixture
def check(spark, awkward_dir):
    def assert_job_output(job, expected):
        expected = list(expected)
        assert expected
        assert_same_rows(job(spark, awkward_dir), expected, 1e-8)

    return assert_job_output


def _group_by_dataset_and_key(sides, key_fn):
    return [
        (dataset, key, group)
        for dataset, rows in sides.items()
        for key, group in group_by(rows, key_fn).items()
    ]


def _pearson(x, y):
    return float(np.corrcoef(x, y)[0, 1]) if np.ptp(x) and np.ptp(y) else None


def _daily_counts(rows, boroughs):
    counts = Counter(row.cell for row in rows)
    return np.array([counts[day, borough] for borough in boroughs for day in DAYS])


def _filter_to_study(rows):
    return [
        row
        for row in rows
        if row.borough in BOROUGHS and DAYS[0] <= row.day <= DAYS[-1]
    ]


def test_page_count_at_page_size_boundary(spark, tmp_path):
    requests = [made_up.request(1, "03/01/2015")] * 49_999 + [
        made_up.request(2, "2015-03-31T23:59:59.999")
    ]
    source = made_up.write_source(
        tmp_path, service_requests=requests, arrests=[made_up.arrest(1)] * 50_001
    )
    months = extraction.month_counts(spark, source).collect()
    assert len(months) == 156 and [row for row in months if any(row[2:])] == [
        (2015, 3, 50_000, 50_001, 1, 2)
    ]


def test_landing_inventory_and_header_drift(spark, tmp_path):
    contents = {
        "landing/": "",
        "landing/arrest_data_2015_1_p1.csv": "pd_desc,arrest_key\né,1\n",
        "landing/arrest_data_2015_1_p22.csv": "\n\n",
        "Landing/arrest_data_20155_1.csv": "arrest_key,arrest_date,arrest_boro,pd_desc",
    }
    _, first_path, blank_path, malformed_path = contents
    source = made_up.write_source(
        tmp_path,
        arrest_files=[made_up.make_store_object(*file) for file in contents.items()],
    )
    expected_inventory = [
        (2015, True, 2, 1, 26, 24, made_up.fetch_time(len(blank_path))),
        (None, False, 1, 0, 42, 42, made_up.fetch_time(len(malformed_path))),
    ]
    assert_same_rows(
        landing.landing_inventory(spark, source).drop("dataset"), expected_inventory
    )
    expected_headers = [
        ("", 1, blank_path, 0, "arrest_key,arrest_date,arrest_boro,pd_desc", True),
        ("pd_desc,arrest_key", 1, first_path, 2, "arrest_date,arrest_boro", False),
        (contents[malformed_path], 1, malformed_path, 4, "", False),
    ]
    assert_same_rows(
        landing.landing_header_drift(spark, source).drop("dataset"), expected_headers
    )


def test_latest_and_distinct_arrests(check, sides):
    key_counts = Counter(row.key for row in sides["arrests"])
    check(
        cleaning.dedupe_arrests,
        [(*row[:5], key_counts[row.key] - 1) for row in latest(sides["arrests"])],
    )
    check(jobs.stream_distinct_arrests, {row[:4] for row in sides["arrests"]})


def test_null_profile(check, sides):
    expected = []
    for dataset, rows in sides.items():
        schema = made_up.SCHEMAS[
            "arrests" if dataset == "arrests" else "service_requests"
        ]
        for column in rows[0].raw.keys() - {"fetched_at"}:
            values = [row.raw[column] for row in rows]
            is_string = schema.field(column).type == "string"
            blank_count = sum(
                isinstance(value, str) and not value.strip(" ") for value in values
            )
            needs_fill = None in values and is_string and not column.endswith("_date")
            expected.append(
                (
                    dataset,
                    column,
                    len(rows),
                    values.count(None),
                    blank_count,
                    needs_fill,
                )
            )
    check(quality.null_profile, expected)


def test_date_text_audit(check, sides):
    def classify_format(text):
        if read_time(text):
            return "slashed" if "/" in text else "iso"
        return "missing" if text is None else "unreadable"

    expected = []
    for dataset, column in [
        ("requests", "created_date"),
        ("requests", "closed_date"),
        ("arrests", "arrest_date"),
    ]:
        for fmt, texts in group_by(
            [row.raw[column] for row in sides[dataset]], classify_format
        ).items():
            times = [time for time in map(read_time, texts) if time]
            out_of_range = sum(not 2010 <= time.year <= 2022 for time in times)
            expected.append(
                (
                    column,
                    fmt,
                    len(texts),
                    min(times, default=None),
                    max(times, default=None),
                    out_of_range,
                )
            )
    check(quality.date_text_audit, expected)


def test_repeated_key_report(check, sides):
    expected = []
    for dataset, key, rows in _group_by_dataset_and_key(sides, lambda row: row.key):
        times = {row.fetched for row in rows}
        versions = {repr(row.raw | {"fetched_at": 0}) for row in rows}
        counts = len(versions), len({row.cell for row in rows})
        expected += [
            (dataset, key, len(rows), len(times), min(times), max(times), *counts)
        ] * (len(rows) > 1)
    check(quality.repeated_key_report, expected)


def test_arrival_delays(check, sides):
    expected = []
    for dataset, rows in sides.items():
        earliest = [
            min(group, key=lambda row: row.fetched)
            for group in group_by(rows, lambda row: row.key).values()
        ]
        delays = [
            (row.fetched.date() - date.fromisoformat(row.day)).days
            for row in earliest
            if row.day
        ]
        expected += [
            (dataset, d, delays.count(d), sum(x <= d for x in delays) / len(delays))
            for d in set(delays)
        ]
    check(quality.arrival_delay_profile, expected)


def test_yearly_profiles(check, sides):
    column_profiles, arrest_profiles = [], []
    for dataset, year, rows in _group_by_dataset_and_key(
        sides, lambda row: row.day and int(row.day[:4])
    ):
        times = [
            read_time(row.raw.get("arrest_date") or row.raw["created_date"])
            for row in rows
            if year
        ]
        time_range = min(times, default=None), max(times, default=None)
        nulls = {
            column: sum(row.raw[column] is None for row in rows)
            for column in rows[0].raw.keys() - {"fetched_at"}
        }
        column_profiles += [
            (dataset, year, *entry, len(rows), len(rows), len(nulls), *time_range)
            for entry in nulls.items()
        ]
        if dataset == "arrests":
            arrest_profiles.append(
                (
                    year,
                    len(rows),
                    *time_range,
                    nulls["arrest_date"],
                    nulls["arrest_boro"],
                    nulls["pd_desc"],
                )
            )
    check(quality.yearly_table_profile, column_profiles)
    check(jobs.stream_yearly_profile, arrest_profiles)


def test_daily_counts(check, sides):
    cells = _group_by_dataset_and_key(sides, lambda row: row.cell)
    check(
        panels.daily_counts,
        [
            (dataset, *cell, len(rows), len({r.key for r in rows}))
            for dataset, cell, rows in cells
        ],
    )


def test_normalised_boroughs(check, dated):
    def normalise_cell_key(row):
        name = row.borough.strip(" ").encode().upper().decode() or "UNKNOWN"
        return row.day, BOROUGH_CODES.get(name, name)

    requests, arrests = (
        Counter(map(normalise_cell_key, rows)) for rows in dated.values()
    )
    check(
        panels.normalise_boroughs,
        [(*key, requests[key], arrests[key]) for key in requests + arrests],
    )


def test_join_coverage(check, dated):
    (requests, arrests), expected = (
        Counter(row.cell for row in rows) for rows in dated.values()
    ), []
    for group, cells in group_by(
        requests + arrests, lambda cell: (int(cell[0][:4]), cell[1])
    ).items():
        matched = [requests[cell] for cell in cells if requests[cell] and arrests[cell]]
        request_only = [requests[cell] for cell in cells if not arrests[cell]]
        arrest_only = [arrests[cell] for cell in cells if not requests[cell]]
        expected.append(
            (
                *group,
                *map(len, (matched, request_only, arrest_only)),
                *map(sum, (matched, request_only, arrest_only)),
            )
        )
    check(panels.join_coverage, expected)


def _repeat_per_request(cells, *getters):
    return [
        np.repeat([getter(cell) for cell in cells], [cell.requests for cell in cells])
        for getter in getters
    ]


def test_borough_fits_and_correlations_are_weighted_by_request_count(check, dated):
    cells = build_panel(*([row.cell for row in rows] for rows in dated.values()))
    expected = []
    count_getters = {
        "complaint_counts": lambda cell: cell.requests,
        "arrest_counts": lambda cell: cell.arrests,
    }
    for borough, train_cells in group_by(
        filter_split(cells, "train"), lambda cell: cell.key[1]
    ).items():
        x, y = _repeat_per_request(train_cells, *count_getters.values())
        slope = (
            np.cov(x, y, ddof=0)[0, 1] / (x.var() * (1 + 0.1 / y.std()))
            if np.ptp(x) and np.ptp(y)
            else 0.0
        )
        intercept = y.mean() - slope * x.mean()
        test_cells = [
            cell for cell in filter_split(cells, "test") if cell.key[1] == borough
        ]
        sse = sum(
            cell.requests * (cell.arrests - intercept - slope * cell.requests) ** 2
            for cell in test_cells
        )
        rmse = float(np.sqrt(sse / count_requests(test_cells))) if test_cells else None
        expected.append(
            (
                borough,
                len(x),
                float(slope),
                float(intercept),
                count_requests(test_cells),
                rmse,
            )
        )
    check(variants.borough_ridge_fits, expected)

    calendar_getters = {
        "complaint_weekend": lambda cell: cell.features["complaint_weekend"],
        "complaint_year": lambda cell: cell.day.year,
        "complaint_month": lambda cell: cell.day.month,
    }
    columns = dict(
        zip(
            count_getters | calendar_getters,
            _repeat_per_request(
                filter_split(cells, "test"),
                *(count_getters | calendar_getters).values(),
            ),
        )
    )
    check(
        charts.correlation_matrix,
        [
            (a, b, _pearson(columns[a], columns[b]))
            for a, b in product(columns, columns)
        ],
    )


def test_category_correlations(check, dated):
    (requests, arrests), expected = map(_filter_to_study, dated.values()), []
    for (borough, category), rows in group_by(
        requests, lambda row: (row.borough, row.category)
    ).items():
        r = _pearson(_daily_counts(rows, [borough]), _daily_counts(arrests, [borough]))
        expected.append(
            (borough, category, len(rows), len({row.day for row in rows}), r)
        )
    check(series.complaint_type_correlation, expected)

    type_series, offence_series = (
        [
            (name, _daily_counts(rows, BOROUGHS))
            for name, rows in group_by(records, lambda row: row.category).items()
        ]
        for records in (requests, arrests)
    )
    pairs = product(type_series, offence_series)
    check(
        series.type_offence_correlation,
        [(a, b, int(sum(x * y > 0)), _pearson(x, y)) for (a, x), (b, y) in pairs],
    )


def test_lagged_correlations_and_rolling_means(check, dated):
    expected_lagged, expected_rolling = [], []
    for borough in BOROUGHS:
        requests, arrests = (
            pd.Series(_daily_counts(rows, [borough])) for rows in dated.values()
        )
        for lag in range(-7, 8):
            x, y = requests.align(arrests.shift(-lag).dropna(), join="inner")
            expected_lagged.append(
                (borough, lag, len(x), _pearson(x, y), _pearson(x.rank(), y.rank()))
            )
        means = [
            counts.rolling(days, min_periods=1).mean().tolist()
            for days in (7, 28)
            for counts in (requests, arrests)
        ]
        surge_ratios = [
            count / baseline if baseline else None
            for count, baseline in zip(requests, [0, *means[2]])
        ]
        expected_rolling += zip(
            DAYS, [borough] * len(DAYS), requests, arrests, *means, surge_ratios
        )
    check(series.lagged_correlation, expected_lagged)
    check(series.rolling_daily_means, expected_rolling)


def test_positive_lag_means_requests_lead_and_constant_series_has_null_correlation(
    spark, tmp_path
):
    tables = {
        "service_requests": [made_up.request(1, "03/01/2015")],
        "arrests": [made_up.arrest(1, "03/04/2015")],
    }
    lags = series.lagged_correlation(
        spark, made_up.write_source(tmp_path, **tables)
    ).collect()
    assert [row[:3] for row in lags if (row.pearson_r or 0) > 0.99] == [
        ("QUEENS", 3, 4_745)
    ]
    assert all(
        row.pearson_r is row.spearman_r is None
        for row in lags
        if row.borough != "QUEENS"
    )


def test_calendar_rollup(check, dated):
    distinct_keys = {}
    for dataset, rows in dated.items():
        for row in rows:
            borough = row.borough
            year = int(row.day[:4])
            month = int(row.day[5:7])
            groups = [
                (borough, year, month),
                (borough, year, None),
                (borough, None, None),
                (None, year, None),
                (None,) * 3,
            ]
            for level, group in zip(
                ["borough_month", "borough_year", "borough", "year", "all"], groups
            ):
                distinct_keys.setdefault(
                    (level, *group), {name: set() for name in dated}
                )[dataset].add(row.key)
    counts = {
        group: [len(keys) for keys in by_dataset.values()]
        for group, by_dataset in distinct_keys.items()
    }
    check(
        volumes.calendar_rollup,
        [(*group, x, y, y / x if x else None) for group, (x, y) in counts.items()],
    )


def test_top_categories_break_ties_by_name(check, dated):
    expected = []
    for dataset, group, rows in _group_by_dataset_and_key(
        dated, lambda row: (row.borough, int(row.day[:4]))
    ):
        top_ten = sorted(
            Counter(row.category for row in rows).items(),
            key=lambda entry: (-entry[1], entry[0]),
        )[:10]
        expected += [
            (dataset, *group, rank, *entry, entry[1] / len(rows))
            for rank, entry in enumerate(top_ten, 1)
        ]
    check(volumes.top_categories, expected)


def test_frequent_zip_complaints_applies_min_support_over_non_null_zips(
    spark, tmp_path
):
    zip_codes = ["01000"] * 3_997 + ["1000"] * 2 + ["1000 "] + [None] * 50
    source = made_up.write_source(
        tmp_path,
        service_requests=[
            made_up.request(1, incident_zip=zip_code) for zip_code in zip_codes
        ],
    )
    expected = [("01000", "Unknown", 3_997), ("1000", "Unknown", 2)]
    assert_same_rows(volumes.frequent_zip_complaints(spark, source), expected)


def test_open_backlog(check, sides):
    expected = []
    for borough in BOROUGHS:
        rows = [
            row
            for row in latest(sides["requests"])
            if row.day and row.borough == borough
        ]
        intervals = [
            (row.day, parse_day(row.raw["closed_date"]) or "9999") for row in rows
        ]
        opened, closed = (
            np.array(
                [interval for interval in intervals if interval[0] <= interval[1]], str
            )
            .reshape(-1, 2)
            .T
        )
        for day in DAYS:
            masks = opened == day, closed == day, (opened <= day) & (closed > day)
            expected.append((day, borough, *(int(mask.sum()) for mask in masks)))
    check(service.open_backlog_by_day, expected)


def test_episodes_sessionise_requests_with_max_gap_of_one_day(spark, tmp_path):
    def make_request(key, created, zip_code="10001", **kwargs):
        return made_up.request(key, created, incident_zip=zip_code, **kwargs)

    requests = [
        make_request(9, "10/17/2015"),
        make_request(3, "10/18/2015"),
        make_request(4, "10/19/2015"),
        make_request(5, "10/19/2015"),
    ]
    requests += [
        make_request(6, "2015-10-20T00:00:00.001"),
        make_request(1, "10/20/2015"),
        make_request(1, "pending", fetched=1),
    ]
    requests += [
        make_request(key, "10/18/2015", zip_code)
        for key, zip_code in [(7, "1000"), (8, "1000"), (2, None), (2, None)]
    ]
    episodes_df = service.request_episodes(
        spark, made_up.write_source(tmp_path, service_requests=requests)
    )
    first, middle, last = (datetime(2015, 10, day) for day in (17, 18, 19))
    after_gap = datetime(2015, 10, 20, microsecond=1_000)
    expected = [(3, "10001", first, last, 4), (6, "10001", after_gap, after_gap, 1)]
    expected += [
        (key, zip_code, middle, middle, 1)
        for key, zip_code in [(7, "1000"), (8, "1000"), (2, None)]
    ]
    assert_same_rows(episodes_df.drop("borough", "complaint_type"), expected)


def test_episodes_match_reference_on_sample_data(spark, sample_dir):
    def get_episode_key(row):
        zip_code = row.raw["incident_zip"] or ""
        return (
            row.borough,
            row.raw["incident_zip"],
            row.category,
            len(zip_code) == 5 and zip_code.encode().isdigit() or row.key,
        )

    expected = []
    for group, rows in group_by(
        [r for r in latest(readings(sample_dir, "service_requests")) if r.day],
        get_episode_key,
    ).items():
        episodes = []
        for time, key in sorted(
            (read_time(row.raw["created_date"]), row.key) for row in rows
        ):
            if not episodes or time - episodes[-1][-1][0] > timedelta(hours=24):
                episodes.append([])
            episodes[-1].append((time, key))
        for times, keys in (zip(*episode) for episode in episodes):
            expected.append((min(keys), *group[:3], times[0], times[-1], len(keys)))
    assert_same_rows(service.request_episodes(spark, sample_dir), expected)
