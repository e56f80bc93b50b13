"""Schemas for the trip files and employee records."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

PERIOD = "period"
"""Partition column for tables partitioned by month: ``YYYY-MM`` or ``undated``."""

# Codes and counts stored as bigint in analysis tables, regardless of their source format.
WHOLE_NUMBER_COLUMNS = (
    "vendorid",
    "passenger_count",
    "ratecodeid",
    "pulocationid",
    "dolocationid",
    "payment_type",
)

# Known payment_type codes. The data also contains other codes.
CARD, CASH = 1, 2
PAYMENT_LABELS = {CARD: "card", CASH: "cash", 3: "no charge", 4: "dispute"}

# Trip distances at or above this threshold are treated as meter errors.
MAX_MILES = 100


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for readers and ``CREATE TABLE``."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def quoted(name: str) -> str:
    """Quote a SQL identifier so it can contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def trip_key_columns(
    pickup_column: str = "pickup_time", dropoff_column: str = "dropoff_time"
) -> list[str]:
    """Return the seven columns of a trip's natural key, in fingerprint order."""
    return [
        "vendorid",
        pickup_column,
        dropoff_column,
        "pulocationid",
        "dolocationid",
        "fare_amount",
        "trip_distance",
    ]


@dataclass(frozen=True)
class TripLayout:
    """Trip file schema for one taxi colour.

    ``columns`` lists the fields in file order, with the types used in the keyed tables. IDs remain
    strings there because the fingerprint must distinguish ``074`` from ``74``.
    """

    color: str
    pickup: str
    dropoff: str
    columns: Columns

    @property
    def analysis_columns(self) -> Columns:
        """The schema with code and count columns typed as ``bigint``."""
        return {**self.columns, **dict.fromkeys(WHOLE_NUMBER_COLUMNS, "bigint")}

    @property
    def identity(self) -> list[str]:
        """The natural key columns, using this colour's timestamp column names."""
        return trip_key_columns(self.pickup, self.dropoff)

    @property
    def file_prefix(self) -> str:
        """The filename prefix for this taxi colour."""
        return f"{self.color}_"


YELLOW = TripLayout(
    color="yellow",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    columns={
        "vendorid": "string",
        "tpep_pickup_datetime": "timestamp_ntz",
        "tpep_dropoff_datetime": "timestamp_ntz",
        "passenger_count": "int",
        "trip_distance": "double",
        "ratecodeid": "string",
        "store_and_fwd_flag": "string",
        "pulocationid": "string",
        "dolocationid": "string",
        "payment_type": "int",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "congestion_surcharge": "double",
    },
)

GREEN = TripLayout(
    color="green",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    columns={
        "vendorid": "string",
        "lpep_pickup_datetime": "timestamp_ntz",
        "lpep_dropoff_datetime": "timestamp_ntz",
        "store_and_fwd_flag": "string",
        "ratecodeid": "string",
        "pulocationid": "string",
        "dolocationid": "string",
        "passenger_count": "int",
        "trip_distance": "double",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "ehail_fee": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "payment_type": "int",
        "trip_type": "int",
        "congestion_surcharge": "double",
    },
)

LAYOUTS = {layout.color: layout for layout in (YELLOW, GREEN)}

ZONE_COLUMNS: Columns = {
    "locationid": "bigint",
    "borough": "string",
    "zone_name": "string",
    "service_zone": "string",
}

# Header names for columns that are not all lowercase in the source files.
SOURCE_SPELLING = {
    "vendorid": "VendorID",
    "ratecodeid": "RatecodeID",
    "pulocationid": "PULocationID",
    "dolocationid": "DOLocationID",
    "locationid": "LocationID",
    "borough": "Borough",
    "zone": "Zone",
    "zone_name": "Zone",
}

EMPLOYEE_COLUMNS: Columns = {
    "serial_number": "bigint",
    "company_name": "string",
    "employee_markme": "string",
    "description": "string",
    "leave_days": "int",
}
EMPLOYEE_KEY = "serial_number"

# Columns overwritten on update. The company name keeps its originally inserted value.
EMPLOYEE_DETAILS = ("employee_markme", "description", "leave_days")
