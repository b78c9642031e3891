"""Plain Python reference implementations of the jobs, written for clarity and sharing no code with them."""

import csv
import hashlib
import io
import json
import re
from collections import Counter
from datetime import date, datetime
from typing import NamedTuple

import numpy as np

from tests.checks import query_as_dicts

BOROUGH_CODES = {
    "B": "BRONX",
    "K": "BROOKLYN",
    "M": "MANHATTAN",
    "Q": "QUEENS",
    "S": "STATEN ISLAND",
}
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
DATE_FORMATS = {
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}": "%Y-%m-%dT%H:%M:%S.%f",
    r"\d\d/\d\d/\d{4}": "%m/%d/%Y",
}


def table(source_dir, table_name):
    return query_as_dicts(source_dir, f"FROM {table_name}")


def read_time(text):
    for pattern, date_format in DATE_FORMATS.items():
        if re.fullmatch(pattern, text or "", re.ASCII):
            try:
                return datetime.strptime(text, date_format)
            except ValueError:
                return None
    return None


def parse_day(text):
    timestamp = read_time(text)
    return timestamp.date().isoformat() if timestamp else None


def parse_key(text):
    return int(text) if re.fullmatch("[0-9]{1,18}", text or "") else None


def parse_csv(body):
    """Parse CSV text into a header and records, each a list of fields."""
    header, *records = [
        fields for fields in csv.reader(io.StringIO(body, newline="")) if fields
    ] or [[]]
    return header, records


def parse_csv_records(body):
    """Parse CSV text into dictionaries, omitting empty and missing fields."""
    header, records = parse_csv(body)
    return [
        {name: value for name, value in zip(header, fields) if value}
        for fields in records
    ]


def cleaned_request_files(source_dir):
    return [
        (
            parse_key(record.get("unique_key")),
            parse_day(record.get("created_date")),
            read_time(record.get("closed_date")),
            record.get("complaint_type", "Unknown"),
            record.get("borough", "Unknown"),
        )
        for file in table(source_dir, "request_files")
        if "landing" in file["file_path"]
        for record in parse_csv_records(file["body"])
    ]


def cleaned_arrest_files(source_dir):
    return [
        (
            parse_key(record.get("arrest_key")),
            parse_day(record.get("arrest_date")),
            BOROUGH_CODES.get(
                record.get("arrest_boro"), record.get("arrest_boro", "Unknown")
            ),
            record.get("pd_desc", "Unknown"),
        )
        for file in table(source_dir, "arrest_files")
        if file["file_path"].endswith(".csv")
        for record in parse_csv_records(file["body"])
    ]


def usable_records(response):
    """Return a response's records, or None if the request failed or the body is malformed."""
    try:
        records = json.loads(response["body"] or "")
    except json.JSONDecodeError:
        return None
    is_valid_page = isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
    return records if is_valid_page and response["http_status"] == 200 else None


def get_latest_usable_pages(source_dir):
    responses = sorted(
        table(source_dir, "extract_pages"),
        key=lambda row: (row["fetched_at"], row["response_id"]),
    )
    usable_responses = (row for row in responses if usable_records(row) is not None)
    return {
        (row["run_id"], row["page_no"]): usable_records(row) for row in usable_responses
    }


def draw(seed, day, borough):
    return int(hashlib.md5(f"{seed}|{day}|{borough}".encode()).hexdigest()[:4], 16)


class Cell:
    """A (day, borough) panel cell with its counts, train/test split and sparse features."""

    def __init__(self, day, borough, requests, arrests=0):
        self.key = (day, borough)
        self.requests = requests
        self.arrests = arrests
        self.day = date.fromisoformat(day)
        self.fold = (
            draw(42, day, borough) % 3 if draw(43, day, borough) < 0xB333 else None
        )
        self.split = "test" if self.fold is None else "train"
        self.categories = {
            "borough": borough,
            "dayofweek": WEEKDAYS[self.day.weekday()],
            "year": self.day.year,
            "month": self.day.month,
        }
        self.indicators = [f"{name}={value}" for name, value in self.categories.items()]
        self.features = dict.fromkeys(self.indicators, 1.0)
        self.features |= {
            "complaint_counts": float(requests),
            "complaint_weekend": float(self.day.weekday() >= 5),
        }


def build_panel(request_cells, arrest_cells):
    """Build the panel from the (day, borough) keys of individual requests and arrests."""
    arrest_counts = Counter(arrest_cells)
    return [
        Cell(*key, requests, arrest_counts[key])
        for key, requests in Counter(request_cells).items()
        if key[0]
    ]


class LinearProblem:
    """A regularised weighted least-squares problem over the cells' full design matrix."""

    def __init__(self, cells, without=()):
        self.names = sorted(
            {
                name
                for cell in cells
                for name in cell.features
                if name.split("=")[0] not in without
            }
        )
        self.x = np.array(
            [[cell.features.get(name, 0.0) for name in self.names] for cell in cells]
        )
        self.y = np.array([float(cell.arrests) for cell in cells])
        self.w = np.array([cell.requests for cell in cells]) / sum(
            cell.requests for cell in cells
        )
        self.sx = np.sqrt(self.w @ (self.x - self.w @ self.x) ** 2) * (
            np.ptp(self.x, axis=0) > 0
        )
        self.sy = np.sqrt(self.w @ (self.y - self.w @ self.y) ** 2) * (
            np.ptp(self.y) > 0
        )

    def _named(self, coefficients, fit_intercept):
        intercept = self.w @ (self.y - self.x @ coefficients) if fit_intercept else 0.0
        return {
            "intercept": float(intercept),
            **dict(zip(self.names, coefficients.tolist())),
        }

    def ridge(self, reg_param=0.1):
        """Solve ridge regression exactly, as ordinary least squares augmented with one row per coefficient."""
        coefficients = np.zeros(len(self.names))
        has_variance = self.sx > 0
        if self.sy and has_variance.any():
            sqrt_weights = np.sqrt(self.w)
            weighted_x = (
                sqrt_weights[:, None] * (self.x - self.w @ self.x)[:, has_variance]
            )
            penalty_matrix = np.diag(
                np.sqrt(reg_param / self.sy) * self.sx[has_variance]
            )
            targets = np.append(
                sqrt_weights * (self.y - self.w @ self.y), np.zeros(has_variance.sum())
            )
            coefficients[has_variance] = np.linalg.lstsq(
                np.vstack([weighted_x, penalty_matrix]), targets
            )[0]
        return self._named(coefficients, True)

    def elastic_net(self, fit_intercept, reg_param, l1_ratio):
        """Fit an elastic net using the alternating direction method of multipliers (ADMM)."""
        has_variance = self.sx > 0
        scaled_x = (self.x - fit_intercept * (self.w @ self.x))[
            :, has_variance
        ] / self.sx[has_variance]
        xty = (self.w * (self.y - fit_intercept * (self.w @ self.y))) @ scaled_x
        rho = max(reg_param, 0.01)
        inverse = np.linalg.inv(
            (scaled_x.T * self.w) @ scaled_x
            + (reg_param * (1 - l1_ratio) / self.sy + rho) * np.eye(has_variance.sum())
        )
        sparse_coefficients = dual = np.zeros(has_variance.sum())
        for _ in range(5_000):
            prox_input = inverse @ (xty + rho * (sparse_coefficients - dual)) + dual
            sparse_coefficients = np.sign(prox_input) * np.maximum(
                np.abs(prox_input) - reg_param * l1_ratio / rho, 0
            )
            dual = prox_input - sparse_coefficients
        coefficients = np.zeros(len(self.names))
        coefficients[has_variance] = sparse_coefficients / self.sx[has_variance]
        return self._named(coefficients, fit_intercept)

    def objective(self, model, reg_param, l1_ratio):
        coefficients = np.array([model[name] for name in self.names])
        scaled = self.sx * coefficients
        mse = self.w @ (self.y - model["intercept"] - self.x @ coefficients) ** 2
        return mse / 2 + reg_param * (
            l1_ratio * np.abs(scaled).sum()
            + (1 - l1_ratio) / (2 * self.sy) * scaled @ scaled
        )


def predict(model, cell):
    return model["intercept"] + sum(
        model.get(name, 0.0) * value for name, value in cell.features.items()
    )


def predict_per_request(model, cells):
    """Return actual and predicted arrest counts, with one entry per request."""
    repeats = [cell.requests for cell in cells]
    actual = [cell.arrests for cell in cells]
    predicted = [predict(model, cell) for cell in cells]
    return np.repeat(actual, repeats), np.repeat(predicted, repeats)


def rmse_and_r2(model, cells):
    actual, predicted = predict_per_request(model, cells)
    mse = np.mean((actual - predicted) ** 2)
    return float(np.sqrt(mse)), (
        float(1 - mse / actual.var()) if np.ptp(actual) else None
    )


def count_requests(cells):
    return sum(cell.requests for cell in cells)


def filter_split(cells, split):
    return [cell for cell in cells if cell.split == split]


class Reading(NamedTuple):
    """A cleaned request or arrest record, with the original row in ``raw``."""

    key: int
    day: str | None
    borough: str
    category: str
    fetched: datetime
    raw: dict

    @property
    def cell(self):
        return self.day, self.borough


def readings(source_dir, table_name):
    def fill_null(text):
        return "Unknown" if text is None else text

    arrest_columns = "arrest_key", "arrest_date", "arrest_boro", "pd_desc"
    columns = (
        arrest_columns
        if table_name == "arrests"
        else ("unique_key", "created_date", "borough", "complaint_type")
    )
    records = []
    for row in table(source_dir, table_name):
        key, raw_date, borough, category = map(row.get, columns)
        borough = (
            BOROUGH_CODES.get(borough, borough) if table_name == "arrests" else borough
        )
        records.append(
            Reading(
                key,
                parse_day(raw_date),
                fill_null(borough),
                fill_null(category),
                row["fetched_at"],
                row,
            )
        )
    return records


def latest(rows):
    """Return the latest reading for each key. Ties go to the last one in input order."""
    return list(
        {row.key: row for row in sorted(rows, key=lambda row: row.fetched)}.values()
    )


def group_by(rows, key_func):
    groups = {}
    for row in rows:
        groups.setdefault(key_func(row), []).append(row)
    return groups
