"""Synthetic trips, files and employees for tests, many of them intentionally malformed."""

from __future__ import annotations

import datetime as dt
import gzip
import math
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tripyard.schemas import GREEN, YELLOW, TripLayout
from tripyard.sources.dataset import TABLES, get_table_path
from tripyard.sources.landing import Landing

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

at = dt.datetime.fromisoformat

_TIMES = [
    "1969-12-31 23:59:59.5",
    "2024-11-30 23:59:59.999999",
    "2025-03-09 01:45:00",
    "2025-03-09 02:30:00",
    "2025-10-31 23:30:00",
    "2025-11-01 00:00:00",
    "2025-11-02 01:30:00",
    "2025-11-02 05:30:00",
    "2025-11-11 12:00:00",
    "2025-11-18 00:00:00",
    "2025-11-18 17:30:00.120",
    "2025-12-01 00:00:00",
    "2041-06-09 21:35:34",
]
_SECONDS = [
    0,
    0,
    0.5,
    59,
    600,
    1800,
    1800.000001,
    3600,
    21_600,
    21_600.5,
    86_400,
    400_000,
    -300,
]
_LOCATIONS = [74, 74, 74, 1, 12, 23, 3, 75, 76, 999, None]
_AMOUNTS = [0.0, 0.5, 1.0, 2.1, 8.0, -8.0, 99.99, 100.0, math.nan, None]
_EXTREMES = [0.0003, 1e-5, 1e7, 1.5e15]
_TEXTS = [
    *(None, "", "NA", "NULL", "-", " padded ", "a,b", 'say "hi"', "back\\slash\\"),
    *("two\nlines", "two\r\nlines", "café", "café", "\U0001f695", 'x"",' * 3000),
]
_FIELDS = {
    "string": ["1", "1", "074", "74", "", '""', "NA", '"12"', "23", "3", "1.0"],
    "int": ["1", "", " +2 ", '"3"', "-2147483648", "007"],
    "double": [
        "8",
        "8.00",
        ".7",
        "5.",
        "-2.50",
        "1e3",
        " 2.1 ",
        '"12"',
        "",
        "0.00001",
        "1.5E15",
    ],
    "timestamp_ntz": [
        "2021-01-05 08:00:00",
        '"2021-03-14 02:30:00"',
        " 2008-12-31 23:59:59 ",
        "",
    ],
}
_FLAGS = ["N", "y ", '"Y,N"', '"a""b"', "\\", '"two\nlines"', "null"]


def write_dataset(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write the rows as Parquet tables. Omitted tables are empty and omitted columns are null."""
    for name, columns in TABLES.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
        )
        table = pa.Table.from_pylist(list(tables.get(name, [])), schema)
        pq.write_table(table, get_table_path(str(data_dir), name))
    return str(data_dir)


def csv_header(layout: TripLayout = YELLOW) -> str:
    return ",".join(layout.columns).replace("vendorid", "VendorID")


def csv_line(layout: TripLayout = YELLOW, **overrides: str) -> str:
    """Build a CSV line from valid default values, overriding the given fields."""
    defaults = {
        layout.pickup: "2021-01-05 08:00:00",
        layout.dropoff: "2021-01-05 08:10:00",
    }
    return ",".join({**defaults, **overrides}.get(name, "1") for name in layout.columns)


def write_landing_file(
    landing: Landing, filename: str, *lines: str, line_end: str = "\n"
) -> None:
    """Write a file to the landing directory, gzip-compressed if its name ends in ``.gz``."""
    content = "".join(line + line_end for line in lines).encode()
    is_gzip = filename.endswith(".gz")
    Path(landing.path(filename)).write_bytes(
        gzip.compress(content) if is_gzip else content
    )


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate small, low-cardinality tables with many ties, duplicates and boundary values."""
    rng = random.Random(7)
    files, lines = _make_landed_files(rng)
    employees, employee_lines, updates = _make_employees(rng)
    tables = {
        "yellow_trips": _make_trips(rng, YELLOW),
        "green_trips": _make_trips(rng, GREEN),
        "taxi_zones": _make_zones(),
        "trip_files": files,
        "trip_lines": lines,
        "load_requests": _make_requests(rng),
        "employees": employees,
        "employee_lines": employee_lines,
        "employee_updates": updates,
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_ids(rng: random.Random, count: int) -> list[int]:
    return sorted(rng.sample(range(-(10**17), 10**17), count))


def _make_trips(rng: random.Random, layout: TripLayout) -> list[dict]:
    months = [
        "2024-11",
        "2025-10",
        "2025-11",
        "2025-11",
        "2025-11",
        "2025-12",
        "2025-13",
    ]
    filenames = [f"{layout.color}_tripdata_{month}.parquet" for month in months] + [
        "z/grün %"
    ]
    trips = [{}]
    for _ in range(300):
        pickup = at(rng.choice(_TIMES)) + dt.timedelta(seconds=rng.choice(_SECONDS))
        dropoff = pickup + dt.timedelta(seconds=rng.choice(_SECONDS))
        trip = {
            c: rng.choice(_AMOUNTS)
            for c, dtype in layout.columns.items()
            if dtype == "double"
        }
        codes = [1, 1, 2, 4, 5, None] + [math.nan] * (layout is GREEN)
        trip |= {
            c: rng.choice(codes)
            for c in ("ratecodeid", "passenger_count", "payment_type")
        }
        trip |= {
            "vendorid": rng.choice([1, 1, 2, None]),
            layout.pickup: rng.choice([pickup] * 9 + [None]),
            layout.dropoff: rng.choice([dropoff] * 9 + [None]),
            "pulocationid": rng.choice(_LOCATIONS),
            "dolocationid": rng.choice(_LOCATIONS),
            "trip_distance": rng.choice(_AMOUNTS * 3 + _EXTREMES),
            "store_and_fwd_flag": rng.choice(["N", "n", "N ", "", "NA", None]),
        }
        trips.append(trip)
    for trip in trips[1:40]:
        trips += [
            trip,
            {**trip, "tip_amount": rng.choice(_AMOUNTS)},
            {**trip, "fare_amount": 0 - (trip["fare_amount"] or 0.0)},
            {**trip, "pulocationid": 1, "dolocationid": 23},
            {**trip, "pulocationid": 12, "dolocationid": 3},
            {**trip, layout.dropoff: None},
            {**trip, layout.pickup: None, layout.dropoff: trip[layout.pickup]},
        ]
    december_times = {
        layout.pickup: at("2025-12-24 08:00"),
        layout.dropoff: at("2025-12-24 08:10"),
    }
    card_payment = {
        "payment_type": 1,
        "trip_distance": 2.1,
        "fare_amount": 8.0,
        "tip_amount": 1.0,
    }
    trips += [
        {**december_times, **card_payment, "pulocationid": unseen_id}
        for unseen_id in (None, 555)
    ]
    trips += [
        {**trips[2], "total_amount": rng.choice(_AMOUNTS)}
        for _ in range(len(trips) // 2)
    ]
    rng.shuffle(trips)
    return [
        {**trip, "row_id": row_id, "filename": rng.choice(filenames)}
        for trip, row_id in zip(trips, _make_ids(rng, len(trips)), strict=True)
    ]


def _make_zones() -> list[dict]:
    zones = [
        (74, "North", "Quillmarsh North"),
        (74, "North", "Quillmarsh North"),
        (75, "North", "Quillmarsh North "),
        (1, None, "Quillmarsh North"),
        (12, "", "N/A"),
        (12, "South", 'Yards, "The Narrows"\nand beyond'),
        (23, "South", None),
        (3, "007", "Østkaj"),
        (None, None, None),
    ]
    return [
        {
            "line_id": 10 * i,
            "locationid": location_id,
            "borough": borough,
            "zone_name": name,
        }
        for i, (location_id, borough, name) in enumerate(zones)
    ]


def _make_landed_files(rng: random.Random) -> tuple[list[dict], list[dict]]:
    def make_valid_line(layout: TripLayout) -> str:
        fields = {
            name: rng.choice(_FIELDS[dtype]) for name, dtype in layout.columns.items()
        }
        return csv_line(layout, **{**fields, "store_and_fwd_flag": rng.choice(_FLAGS)})

    def make_malformed_lines(layout: TripLayout) -> list[str]:
        invalid_fields = [
            *(
                {"store_and_fwd_flag": flag}
                for flag in ('"N', '"N"o', 'N"', "a\nb", "a\rb", '"Y')
            ),
            *(
                {"passenger_count": count}
                for count in ("1.0", "NA", '""', " ", "2147483648")
            ),
            *(
                {"congestion_surcharge": surcharge}
                for surcharge in ("1\r", "1\n", "1\r\n1", "1\x1e")
            ),
            *({"fare_amount": fare} for fare in ("1d", "NaN", "0x1p3", "\t1", "1e")),
            *(
                {layout.pickup: time}
                for time in ("2021-02-30 08:00:00", "2021-01-05 24:00:00")
            ),
            *({layout.dropoff: time} for time in ("2021-01-05", "2021-01-05T08:00:00")),
        ]
        truncated = csv_line(layout)[:30]
        oversized = csv_line(layout) + ",1" * 5000
        return [
            *(csv_line(layout, **field) for field in invalid_fields),
            "",
            csv_header(layout),
            truncated,
            oversized,
        ]

    contents = {}
    for layout in (YELLOW, GREEN):
        valid_lines = [make_valid_line(layout) for _ in range(40)] + [
            "," * (len(layout.columns) - 1)
        ]
        multiline_record = csv_line(layout, store_and_fwd_flag='"two\r\n\r\nlines"')
        for month in ("2020-12", "2021-01", "2021-02", "2021-01 (copy) [1]+%"):
            contents[layout.color, month] = [
                *rng.choices(valid_lines, k=30),
                multiline_record,
            ]
        contents[layout.color, "2021-03"] = [
            *rng.choices(valid_lines, k=20),
            "",
            "2,2021-03-01 00:00:00",
        ]
        contents[layout.color, "2021-06"] = rng.choices(
            valid_lines, k=10
        ) + make_malformed_lines(layout)
        contents[layout.color, "2021-07"] = []
    contents = {
        f"{color}_tripdata_{month}.csv.gz": (
            csv_header(YELLOW if color == "yellow" else GREEN),
            texts,
        )
        for (color, month), texts in contents.items()
    }
    reordered_columns = ["Note", *map(str.upper, reversed(list(YELLOW.columns)))]
    reordered_line = ",".join(
        ["x", *reversed(csv_line(vendorid="2.0", extra="n/a").split(","))]
    )
    contents["yellow_tripdata_2021-05.csv.gz"] = (
        ",".join(reordered_columns),
        [reordered_line] * 3,
    )
    contents["notes.csv.gz"] = (
        '"a,b",big,huge,gaps,none',
        ["007,9223372036854775807,9223372036854775808,1,NA", '" +1",1,1,,""', "short"],
    )

    files = [
        {
            "filename": name,
            "header_text": header,
            "landed_at": at(f"2021-0{rng.randint(1, 4)}-08"),
        }
        for name, (header, _) in contents.items()
    ]
    file_lines = [
        (name, text) for name, (_, lines) in contents.items() for text in lines
    ]
    file_lines.append(
        ("yellow_tripdata_2021-08.csv.gz", "a line of a file that never landed")
    )
    rng.shuffle(file_lines)
    lines = [
        {"line_id": line_id, "filename": name, "line_text": text}
        for line_id, (name, text) in zip(
            _make_ids(rng, len(file_lines)), file_lines, strict=True
        )
    ]
    return files, lines


def _make_requests(rng: random.Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "requested_at": at("2021-09-01"),
            "taxi_color": rng.choice(
                ["yellow", "green", "green", None, "Yellow", "green "]
            ),
            "run_year": rng.choice([2021, 2021, 2021, 2020, None, 2018, 2024, 2025]),
            "run_month": rng.choice([None, 0, 1, 2, 2, 3, 5, 6, 7, 8, 12, 13]),
        }
        for request_id in _make_ids(rng, 150)
    ]


def _make_employees(rng: random.Random) -> tuple[list[dict], list[dict], list[dict]]:
    def make_employee(
        serial_number: int | None, text_choices: Sequence[str | None] = _TEXTS
    ) -> dict:
        return {
            "serial_number": serial_number,
            "company_name": rng.choice(_TEXTS),
            "employee_markme": rng.choice(text_choices),
            "description": rng.choice(text_choices),
            "leave_days": rng.choice([None] * 5 + [0]),
        }

    def make_csv_record(serial_number: int | None) -> str:
        values = make_employee(serial_number).values()
        return ",".join(
            "" if v is None else '"' + str(v).replace('"', '""') + '"' for v in values
        )

    def make_batch() -> list[str]:
        return [make_csv_record(key) for key in rng.sample([*range(40), 2**63 - 1], 20)]

    daily_batches = [
        make_batch(),
        [*make_batch(), "41,A,B,C,1", "041,A,B,C,1"],
        [*make_batch(), make_csv_record(None)],
        [*make_batch(), "42,A,B,C,1.0"],
        make_batch(),
    ]
    daily_lines = [
        (day, text)
        for day, lines in enumerate(daily_batches, start=1)
        for text in lines
    ]
    employee_lines = [
        {"line_id": line_id, "delivered_on": dt.date(2021, 1, day), "line_text": text}
        for line_id, (day, text) in zip(
            _make_ids(rng, len(daily_lines)), daily_lines, strict=True
        )
    ]
    updates = [
        {
            **make_employee(
                rng.choice([7] * 20 + [None, *range(10, 40)]), [None] * 6 + ["", "a"]
            ),
            "update_id": update_id,
            "delivered_on": dt.date(2021, 2, rng.randint(1, 6)),
        }
        for update_id in _make_ids(rng, 400)
    ]
    employees = [make_employee(key, [None, None, "a"]) for key in range(25)]
    return employees, employee_lines, updates + rng.sample(updates, 30)
