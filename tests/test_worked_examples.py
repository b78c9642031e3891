"""Small examples with hard-coded expected results that document job behaviour. All records are synthetic."""

from datetime import datetime

from civicpanel.plans import charts, cleaning, deliveries, extraction, panels, quality
from tests.checks import assert_same_rows
from tests.made_up import arrest, request, make_store_object, write_source


def test_only_exact_codes_map_to_borough_names(spark, tmp_path):
    codes = ["B", "K", "M", "Q", "S", "k", "Q ", "", None]
    source = write_source(
        tmp_path, arrests=[arrest(key, code=code) for key, code in enumerate(codes)]
    )
    names = [
        "BRONX",
        "BROOKLYN",
        "MANHATTAN",
        "QUEENS",
        "STATEN ISLAND",
        "k",
        "Q ",
        "",
        "Unknown",
    ]
    assert_same_rows(
        cleaning.clean_arrests(spark, source).select("arrest_key", "borough"),
        enumerate(names),
    )


def test_cleaning_unions_files_with_different_headers_and_missing_values(
    spark, tmp_path
):
    files = [
        make_store_object("landing/", ""),
        make_store_object("landing/blank.csv", "\n"),
        make_store_object(
            "landing/a.csv",
            "unique_key,created_date,closed_date,borough\n1,2020-01-01T10:00:00.000,,BRONX\n",
        ),
        make_store_object(
            "landing/b.csv",
            "borough,closed_date,created_date,unique_key\n,02/01/2020,01/31/2020,2\nQUEENS,junk\n",
        ),
        make_store_object("archive/c.csv", "unique_key\n3\n"),
    ]
    expected = [
        (1, "2020-01-01", None, "Unknown", "BRONX"),
        (2, "2020-01-31", datetime(2020, 2, 1), "Unknown", "Unknown"),
        (None, None, None, "Unknown", "QUEENS"),
    ]
    assert_same_rows(
        cleaning.clean_request_files(
            spark, write_source(tmp_path, request_files=files)
        ),
        expected,
    )


def test_model_table_keeps_requests_without_borough_arrests_or_date(spark, tmp_path):
    requests = [
        request(1, borough=None),
        request(2, borough=None),
        request(3),
        request(4, created="pending"),
    ]
    source = write_source(
        tmp_path, service_requests=requests, arrests=[arrest(1, code=None)]
    )
    model_df = panels.model_table(spark, source).select(
        "unique_key", "borough", "complaint_counts", "arrest_counts"
    )
    expected = [
        (1, "Unknown", 2, 1),
        (2, "Unknown", 2, 1),
        (3, "QUEENS", 1, None),
        (4, "QUEENS", None, None),
    ]
    assert_same_rows(model_df, expected)


def test_yearly_totals_use_cell_grain_and_row_sums_use_request_grain(spark, tmp_path):
    held_out_day = "03/05/2015"
    requests = [request(1, held_out_day)] * 3
    arrests = [arrest(1, held_out_day)] * 2
    source = write_source(tmp_path, service_requests=requests, arrests=arrests)
    assert_same_rows(charts.yearly_totals(spark, source), [(2015, 1, 3, 2)])
    assert_same_rows(charts.yearly_sums_row_grain(spark, source), [(2015, 3, 9, 6)])


def test_unmatched_boroughs_are_reported_and_excluded_from_chart(spark, tmp_path):
    requests = [
        request(1),
        request(1),
        request(2, borough="queens"),
        request(2, borough="queens"),
    ]
    source = write_source(
        tmp_path,
        service_requests=requests,
        arrests=[arrest(1), arrest(2), arrest(3, code="X")],
    )
    assert_same_rows(charts.borough_counts(spark, source), [("QUEENS", 1, 2)])
    unmatched_df = charts.borough_counts_unmatched(spark, source)
    assert_same_rows(
        unmatched_df, [("queens", "requests", 2, 1), ("X", "arrests", 1, 1)]
    )


def test_misspelt_boroughs_fuzzy_match_closest_valid_name(spark, tmp_path):
    requests = [
        request(1, borough=name) for name in (" bronx", "BROOKLIN", "Unspecified")
    ]
    spellings_df = quality.borough_spellings(
        spark, write_source(tmp_path, service_requests=requests)
    )
    expected = [(" bronx", "BRONX"), ("BROOKLIN", "BROOKLYN"), ("Unspecified", None)]
    assert_same_rows(spellings_df.select("written", "likely_borough"), expected)


def test_borough_is_imputed_only_from_unambiguous_zip_or_precinct(spark, tmp_path):
    locations = [("QUEENS", "1")] * 9 + [
        ("BRONX", "1"),
        ("Unspecified", "1"),
        (None, "1"),
    ]
    locations += [
        ("QUEENS", "2"),
        ("BRONX", "2"),
        ("Unspecified", "2"),
        ("QUEENS", None),
        ("Unspecified", None),
    ]
    requests = [
        request(key, borough=borough, incident_zip=code)
        for key, (borough, code) in enumerate(locations)
    ]
    arrests = [
        arrest(1, code="B", arrest_precinct=1),
        arrest(2, code="X", arrest_precinct=1),
    ]
    panel_df = panels.recover_boroughs(
        spark, write_source(tmp_path, service_requests=requests, arrests=arrests)
    )
    assert_same_rows(
        panel_df.drop("created_date"),
        [("QUEENS", 13, 0, 2), ("BRONX", 2, 2, 1), ("UNSPECIFIED", 2, 0, 0)],
    )


def test_monthly_volume_check_flags_gaps_and_spikes(spark, tmp_path):
    counts = {
        (year, month): 4 for year in range(2010, 2023) for month in range(1, 13)
    } | {(2014, 5): 0, (2019, 1): 9}
    arrests = [
        arrest(1, f"{month:02d}/15/{year}")
        for (year, month), count in counts.items()
        for _ in range(count)
    ]
    volume_df = extraction.monthly_volume_check(
        spark, write_source(tmp_path, arrests=arrests)
    )
    expected = [
        (2014, 5, "arrests", 0, 4.0, "hole"),
        (2019, 1, "arrests", 9, 4.0, "surge"),
    ]
    assert_same_rows(volume_df.filter("verdict <> 'usual'"), expected)


def test_upsert_reports_outcomes_per_delivery(spark, tmp_path, output_dir):
    def run_upsert(name, updates):
        base_requests = [request(key) for key in (1, 2, 3)]
        source = write_source(
            tmp_path / name, service_requests=base_requests, request_updates=updates
        )
        return deliveries.upsert_request_updates(spark, source, output_dir).select(
            "unique_key", "borough", "outcome"
        )

    first_df = run_upsert(
        "first", [request(1, borough="BRONX"), request(2, borough="BRONX", fetched=-1)]
    )
    assert_same_rows(
        first_df,
        [(1, "BRONX", "updated"), (2, "QUEENS", "stale"), (3, "QUEENS", "kept")],
    )
    second_df = run_upsert("second", [request(3, borough=None, fetched=1), request(4)])
    expected = [
        (1, "BRONX", "kept"),
        (2, "QUEENS", "kept"),
        (3, "Unknown", "updated"),
        (4, "QUEENS", "inserted"),
    ]
    assert_same_rows(second_df, expected)
