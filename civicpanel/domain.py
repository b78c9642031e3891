"""Study period, borough codes and schemas of the two source datasets."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FIRST_YEAR = 2010
LAST_YEAR = 2022
FIRST_DAY = date(FIRST_YEAR, 1, 1)
LAST_DAY = date(LAST_YEAR, 12, 31)
STUDY_DAYS = (LAST_DAY - FIRST_DAY).days + 1
STUDY_MONTHS = 12 * (LAST_YEAR - FIRST_YEAR + 1)

# Maximum number of records per landed CSV page.
PAGE_SIZE = 50_000

# Fill value for missing strings.
UNKNOWN = "Unknown"

# Arrests use a one-letter borough code; requests use the full name.
BOROUGH_BY_CODE = {
    "B": "BRONX",
    "K": "BROOKLYN",
    "M": "MANHATTAN",
    "Q": "QUEENS",
    "S": "STATEN ISLAND",
}
BOROUGHS = tuple(BOROUGH_BY_CODE.values())

# Requests and arrests share no record key, so they are joined by panel cell: (day, borough).
CELL_KEYS = ["created_date", "borough"]


@dataclass(frozen=True)
class Dataset:
    """Storage locations, schema and column roles of a source dataset.

    ``table`` holds the extracted records and ``store`` the landed files, whose names start with
    ``file_stem``. ``area`` is a location column more granular than the borough. ``required`` lists
    the columns needed for cleaning.
    """

    name: str
    table: str
    store: str
    file_stem: str
    record: StructType
    key: str
    date: str
    borough: str
    area: str
    date_columns: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """Column names of the source schema."""
        return self.record.fieldNames()

    @property
    def reading(self) -> StructType:
        """The source schema plus the ``fetched_at`` extraction timestamp."""
        return StructType([*self.record, StructField("fetched_at", TimestampNTZType())])


def _build_schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


REQUESTS = Dataset(
    name="requests",
    table="service_requests",
    store="request_files",
    file_stem="city_service_requests",
    record=_build_schema(
        unique_key=LongType(),
        created_date=StringType(),
        closed_date=StringType(),
        agency=StringType(),
        complaint_type=StringType(),
        incident_zip=StringType(),
        city=StringType(),
        status=StringType(),
        resolution_description=StringType(),
        borough=StringType(),
    ),
    key="unique_key",
    date="created_date",
    borough="borough",
    area="incident_zip",
    date_columns=("created_date", "closed_date"),
    required=("unique_key", "created_date", "closed_date", "complaint_type", "borough"),
)

ARRESTS = Dataset(
    name="arrests",
    table="arrests",
    store="arrest_files",
    file_stem="arrest_data",
    record=_build_schema(
        arrest_key=LongType(),
        arrest_date=StringType(),
        pd_desc=StringType(),
        ky_cd=IntegerType(),
        law_cat_cd=StringType(),
        arrest_boro=StringType(),
        arrest_precinct=IntegerType(),
        age_group=StringType(),
        perp_race=StringType(),
        x_coord_cd=IntegerType(),
        y_coord_cd=IntegerType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
        lon_lat=StringType(),
    ),
    key="arrest_key",
    date="arrest_date",
    borough="arrest_boro",
    area="arrest_precinct",
    date_columns=("arrest_date",),
    required=("arrest_key", "arrest_date", "arrest_boro", "pd_desc"),
)

DATASETS = (REQUESTS, ARRESTS)

# Request columns included in the yearly data profiles.
PROFILED_REQUEST_COLUMNS = (
    "unique_key",
    "created_date",
    "complaint_type",
    "incident_zip",
    "city",
    "borough",
)

# Arrest columns not used in any analysis: offence group code, race and coordinates.
UNUSED_ARREST_COLUMNS = (
    "ky_cd",
    "perp_race",
    "x_coord_cd",
    "y_coord_cd",
    "latitude",
    "longitude",
    "lon_lat",
)
