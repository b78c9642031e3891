"""Builders for small input tables. All records, including the malformed ones, are synthetic test data."""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from civicpanel.domain import ARRESTS, REQUESTS

_TIMESTAMP_TYPE = pa.timestamp("us")
_STORE_SCHEMA = pa.schema(
    {"file_path": pa.string(), "modified_at": _TIMESTAMP_TYPE, "body": pa.string()}
)
SCHEMAS = {
    "service_requests": to_arrow_schema(REQUESTS.reading),
    "request_updates": to_arrow_schema(REQUESTS.reading),
    "arrests": to_arrow_schema(ARRESTS.reading),
    "request_files": _STORE_SCHEMA,
    "arrest_files": _STORE_SCHEMA,
    "extract_runs": pa.schema(
        {
            "run_id": pa.int64(),
            "pull_year": pa.int32(),
            "pull_month": pa.int32(),
            "page_size": pa.int32(),
            "announced_rows": pa.int64(),
            "started_at": _TIMESTAMP_TYPE,
        }
    ),
    "extract_pages": pa.schema(
        {
            "response_id": pa.int64(),
            "run_id": pa.int64(),
            "page_no": pa.int32(),
            "fetched_at": _TIMESTAMP_TYPE,
            "http_status": pa.int32(),
            "body": pa.string(),
        }
    ),
}

UNPARSEABLE_DATES = [
    None,
    "",
    " ",
    "pending",
    "2015-02-30T00:00:00.000",
    "2015-02-29T10:00:00.000",
    "2015-03-01T24:00:00.000",
    "2015-03-01T25:00:00.000",
    "2015-03-01T10:00:60.000",
    "2015-03-01T10:00:00",
    "2015-03-01T10:00:00.0000",
    "2015-03-01T10:00:00.000Z",
    "2015-03-01 10:00:00.000",
    "2015-03-01",
    " 03/01/2015",
    "03/01/2015\n",
    "3/1/2015",
    "13/45/2018",
    "01/01/0000",
    "0000-00-00T00:00:00.000",
    "\u0660\u0663/\u0660\u0661/2015",
]
# Includes a leap day, the study period boundaries and a time in a daylight saving gap.
EDGE_CASE_DATES = [
    "02/29/2016",
    "2009-12-31T23:59:59.999",
    "01/01/2010",
    "2010-01-31T23:59:59.999",
    "2022-12-31T23:59:59.999",
    "01/01/2023",
    "2015-10-18T00:30:00.000",
    "01/01/1900",
    "1582-10-10T00:00:00.000",
    "2201-03-04T00:00:00.000",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "Unknown",
    " Noise ",
    "NOISE",
    'say "hi", twice',
    "two\nlines",
    "Caf\u00e9",
    "Cafe\u0301",
]
EDGE_CASE_TEXTS += ["back\\slash", "#hash", "\uff21", "\U0001f600", '"', "a\r\nb", "\t"]
EDGE_CASE_BOROUGHS = [
    None,
    "",
    " ",
    "Unknown",
    "bronx",
    "QUEENS ",
    "Unspecified",
    "k",
    "K",
    "\u017f",
    "it's=a|b",
]


def fetch_time(hours: float) -> datetime:
    """Return a fetch timestamp the given number of hours after the start of 2023."""
    return datetime(2023, 1, 1) + timedelta(hours=hours)


def request(key, created="03/01/2015", borough="QUEENS", fetched=0, **others):
    return {
        "unique_key": key,
        "created_date": created,
        "borough": borough,
        "fetched_at": fetch_time(fetched),
        **others,
    }


def arrest(key, date="03/01/2015", code="Q", fetched=0, **others):
    return {
        "arrest_key": key,
        "arrest_date": date,
        "arrest_boro": code,
        "fetched_at": fetch_time(fetched),
        **others,
    }


def make_store_object(path, body):
    return {"file_path": path, "modified_at": fetch_time(len(path)), "body": body}


def csv_body(header, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        [header, *([row.get(name) for name in header] for row in records)]
    )
    return buffer.getvalue()


def write_source(source_dir, **tables) -> str:
    """Write each input table as a single Parquet file; omitted tables are written empty."""
    Path(source_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            f"{source_dir}/{name}.parquet",
        )
    return str(source_dir)


def add_part_file(source_dir, table_name, rows) -> str:
    """Append a Parquet part file to an input table stored as a directory."""
    table_dir = Path(source_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, SCHEMAS[table_name]),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(source_dir)


def _date(chance: random.Random):
    if chance.random() < 0.25:
        return chance.choice(UNPARSEABLE_DATES + EDGE_CASE_DATES)
    timestamp = datetime(
        chance.choice([2010, 2011, 2015, 2016]),
        chance.choice([1, 2, 10]),
        chance.randint(14, 20),
    )
    timestamp += timedelta(
        milliseconds=chance.choice([0, chance.randrange(86_400_000)])
    )
    return (
        timestamp.strftime("%m/%d/%Y")
        if chance.random() < 0.2
        else timestamp.isoformat(timespec="milliseconds")
    )


def _random_request(chance: random.Random, key: int, fetched: float):
    return request(
        key,
        _date(chance),
        chance.choice(["QUEENS", "BRONX", "BROOKLYN"] * 15 + EDGE_CASE_BOROUGHS),
        fetched,
        closed_date=_date(chance),
        complaint_type=chance.choice(["Noise", "Leak"] * 8 + EDGE_CASE_TEXTS),
        incident_zip=chance.choice([None, "", "00035", "35"]),
        city=chance.choice(EDGE_CASE_TEXTS),
        resolution_description=chance.choice(
            EDGE_CASE_TEXTS * 5 + ['long, "quoted"\n' * 3_000]
        ),
    )


def _random_arrest(chance: random.Random, key: int, fetched: float):
    code = chance.choice(list("QBKM") * 8 + [None, "", "k", "Q ", "X", "QUEENS"])
    latitude = chance.choice([None, 40.5, float("nan")])
    offence = chance.choice(["Theft", "Affray"] * 8 + EDGE_CASE_TEXTS)
    return arrest(
        key,
        _date(chance),
        code,
        fetched,
        pd_desc=offence,
        latitude=latitude,
        age_group=chance.choice(EDGE_CASE_TEXTS),
    )


def _generate_readings(chance: random.Random, make_record, keys: range):
    """Generate records with multiple versions per key, exact duplicates, extreme keys, and a hot key with a third of the rows."""
    rows = [
        make_record(chance, key, hour)
        for key in keys
        for hour in chance.sample(range(3), chance.choice([1, 1, 1, 2, 3]))
    ]
    rows += [make_record(chance, key, 0) for key in (-(2**63), -1, 2**63 - 1)]
    rows += [
        {**row, "fetched_at": fetch_time(100 + index)}
        for index, row in enumerate(rows[:10])
    ]
    rows += [make_record(chance, 0, hour) for hour in range(len(keys) // 3)]
    rows += chance.sample(rows, 20) + [rows[-1]] * (len(keys) // 3)
    chance.shuffle(rows)
    return rows


def _generate_files(chance: random.Random, make_record, dataset):
    def generate_records(count):
        malformed_keys = ["", "12#", "-4", " 5", "007", "9" * 19]
        keys = [
            chance.choice([chance.randrange(10**9)] * 9 + malformed_keys)
            for _ in range(count)
        ]
        return [make_record(chance, key, 0) for key in keys]

    full_header = dataset.columns
    path_prefix = f"landing/{dataset.file_stem}"
    minimal_header = [dataset.date, dataset.key]
    return [
        make_store_object("landing/", ""),
        make_store_object(
            f"{path_prefix}_2015_1_p1.csv", csv_body(full_header, generate_records(150))
        ),
        make_store_object(
            f"{path_prefix}_2015_1_p2.csv",
            csv_body(sorted(full_header), generate_records(150)),
        ),
        make_store_object(
            f"{path_prefix}_2015_1_p5.csv",
            csv_body(["intake_channel", *full_header[:-1]], generate_records(40)),
        ),
        make_store_object(
            f"{path_prefix}_2015_1_p5 (1).csv",
            csv_body(full_header, generate_records(10)).rstrip("\n"),
        ),
        make_store_object(
            f"{path_prefix}_2015_02_p1.csv", csv_body(full_header, generate_records(10))
        ),
        make_store_object(
            f"{path_prefix}_2015_10_p999999999.csv",
            csv_body(minimal_header, [])
            + '\n10/15/2015,1,extra\n\n \n"",2\n10/15/2015',
        ),
        make_store_object(
            f"{path_prefix}_2015_13_p0.csv",
            csv_body(
                [*minimal_header, "Odd.Name", "odd.name", "content"],
                generate_records(3),
            ),
        ),
        make_store_object(
            f"{path_prefix}_2015_3_p1.csv", csv_body(["only_in_a_header"], [])
        ),
        make_store_object(f"{path_prefix}_2016_1_p2.csv", "\n"),
        make_store_object(f"{path_prefix}_2017_1_p1.csv", csv_body(full_header, [])),
        make_store_object(f"{path_prefix}_2018_1_p1.csv", "colour,size\nred,\n"),
        make_store_object(
            f"{path_prefix}_2009_1_p1.csv", csv_body(full_header, generate_records(5))
        ),
        make_store_object(
            f"archive/{dataset.file_stem}_2011_2_p1.csv",
            csv_body(full_header, generate_records(20)),
        ),
        make_store_object(
            f"Landing/{dataset.file_stem}_2011_2_p1.CSV",
            csv_body(full_header, generate_records(5)),
        ),
        make_store_object(
            "raw/cleaned_data/_committed_2012", '{"added":[],"removed":[]}\n'
        ),
    ]


def _generate_responses(chance: random.Random):
    def make_page_body(*keys):
        rows = [
            {
                **_random_request(chance, key, 0),
                "fetched_at": None,
                "location": {"grid": [1]},
            }
            for key in keys
        ]
        objects = [
            {name: value for name, value in row.items() if value is not None}
            for row in rows
        ]
        return json.dumps(objects, ensure_ascii=chance.random() < 0.5)

    invalid_bodies = [
        None,
        "",
        "null",
        '{"error": true}',
        make_page_body("9")[:-1],
        make_page_body("9") + "]",
        "[1]",
        "[null]",
        "[[]]",
        "[],[]",
    ]
    responses = [
        (1, 1, 0, 200, make_page_body("1", "2")),
        (1, 1, 1, 200, make_page_body("1", "2", "2", "", None)),
        (1, 1, 2, 503, make_page_body("8")),
        (1, 2, 0, 200, make_page_body("3")),
        (1, 2, 0, 200, make_page_body("4", "04")),
        (1, 4, 0, 200, " [ ]\n"),
        (2, 2, 0, 200, make_page_body("5")),
        (2, 0, 0, 200, '[{}, {"unique_key": null}]'),
        (2, 2**31 - 1, 0, 200, "[]"),
        (3, 1, 0, None, None),
        (5, 1, 0, 200, make_page_body("6", "7")),
        (99, 1, 0, 200, make_page_body("6")),
        *((1, 3, 0, 200, body) for body in invalid_bodies),
    ]
    return [
        dict(
            zip(
                SCHEMAS["extract_pages"].names,
                (response_id, run_id, page_no, fetch_time(hour), status, body),
            )
        )
        for response_id, (run_id, page_no, hour, status, body) in enumerate(responses)
    ]


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small versions of all input tables, covering every data quality issue the jobs must handle."""
    rng = random.Random(seed)
    runs = [
        (1, 2015, 1, 5),
        (2, 2015, 1, 3),
        (3, 2016, 12, None),
        (4, 2016, 12, 0),
        (5, 2010, 2, 1),
    ]
    return {
        "service_requests": _generate_readings(rng, _random_request, range(1, 600)),
        "request_updates": _generate_readings(rng, _random_request, range(450, 700)),
        "arrests": _generate_readings(rng, _random_arrest, range(1, 500)),
        "request_files": _generate_files(rng, _random_request, REQUESTS),
        "arrest_files": _generate_files(rng, _random_arrest, ARRESTS),
        "extract_runs": [
            dict(
                zip(
                    SCHEMAS["extract_runs"].names,
                    (run_id, year, month, 5, announced_rows, fetch_time(0)),
                )
            )
            for run_id, year, month, announced_rows in runs
        ],
        "extract_pages": _generate_responses(rng),
    }
