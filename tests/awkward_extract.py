"""A synthetic extract that is dense in the edge cases most likely to break a query.

Values are sampled from short lists, so ties, duplicates and boundary values are common. The lists
include nulls, NaN, infinity, negative zero, half cents, fractional seconds, implausible dates and
daylight saving time transitions.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flagfall.trips import DROPOFF, PICKUP, SOURCE_FILE, TRIP_COLUMNS, monthly_file
from tests.builders import (
    APRIL,
    FEBRUARY,
    TRIP_ARROW_SCHEMA,
    INFINITY,
    JANUARY,
    LOOKUP_HEADER,
    MARCH,
    NAN,
    ZONE_ARROW_SCHEMA,
    make_arrow_table,
    trip,
)

UNUSUAL_FILE_NAMES = [f"old_{MARCH}", "50% + é (1).parquet", "_recovered [a=b] 10:30+"]
FILES = [
    monthly_file("2025-11"),
    JANUARY,
    JANUARY,
    FEBRUARY,
    FEBRUARY,
    MARCH,
    *UNUSUAL_FILE_NAMES,
]
OLD_FILES = [monthly_file("2025-10"), monthly_file("2025-11"), "misc.parquet"]
BIG_ID = 2**53 + 1
LOCATIONS = [1, 1, 1, 2, 3, 4, 5, 6, 0, -7, BIG_ID]
TIMESTAMPS = [
    "0002-01-01 00:00",
    "1969-12-31 23:30",
    "2025-12-31 23:30",
    "2026-01-05 07:30",
    "2026-01-12 07:30",
    "2026-01-31 23:30",
    "2026-02-09 15:30",
    "2026-02-28 23:30",
    "2026-03-08 01:45",
    "2026-03-19 12:00",
    "2026-03-26 12:00",
    "2026-11-01 00:45",
]
ZONES = [
    (1, "North", 'Harbor, "Old"', "outer"),
    (2, "East", "Market", "outer"),
    (3, "East", "Market", None),
    (4, "east", " Market ", "inner"),
    (5, None, None, None),
    (6, "Île", "Café \\ 港", "N/A"),
    (9, "West", "Unused", "inner"),
    (BIG_ID, "North", "Café", "outer"),
]
EDITIONS = {
    date(2026, 1, 1): [
        "1,North,Harbor,outer",
        '2,East,"Market, ""New""",outer',
        "3,East,,",
        "+4,a, b ,c",
    ],
    date(2026, 1, 12): [
        '"1","North","Harbor","outer"',
        "  ",
        "",
        '3,East,"",""',
        "3,East",
        " 4,a,b,c",
        "x,y",
    ],
    date(2026, 2, 9): [],
    date(2026, 3, 1): [
        "1,North,Harbor,outer,extra",
        "01,North,harbor,outer",
        ",,,",
        f"{2**63},a,b,c",
        LOOKUP_HEADER,
    ],
    date(2026, 3, 9): [
        "1,North,Harbor,outer",
        "-7,#Far,Away\\,",
        "2.0,a,b,c",
        "   ",
        '3,"",c',
        "1,North,Harbor,outer",
    ],
}


def generate_edge_case_trips(
    rng: random.Random, count: int, files: list[str]
) -> list[dict]:
    rows: list[dict] = []
    while len(rows) < count:
        row = (
            _generate_variant(rng, rng.choice(rows))
            if rows and rng.random() < 0.4
            else _generate_trip(rng)
        )
        rows.append(row | {SOURCE_FILE: rng.choice(files)})
    return rows


def _generate_trip(rng: random.Random) -> dict:
    offset = timedelta(
        minutes=15 * rng.choice([0, 1, 2, 3, 4, 16, 29]),
        seconds=rng.choice([0, 0, 0, 0.25, 59, 60]),
    )
    fare = rng.choice([14.0, 14.0, 8.0, 1.005, 33.3, 0.0, -3.0])
    tip = rng.choice([2.8, 1.01, 0.7, 0.0, -0.0, -1.0, 9.0])
    row = trip(
        datetime.fromisoformat(rng.choice(TIMESTAMPS)) + offset,
        rng.choice(
            [900, 900, 900, 1800, 99, 0.5, 61.75, 21600, 21601, 200_000, 0, -60]
        ),
        vendorid=rng.choice([1, 1, 2, 0]),
        pulocationid=rng.choice(LOCATIONS),
        dolocationid=rng.choice(LOCATIONS),
        trip_distance=rng.choice([2.2, 2.2, 2.21, 20.0, 1.005, 0.0, -0.0, -2.2]),
        fare_amount=fare,
        tip_amount=tip,
        total_amount=round(
            fare + tip + rng.choice([0, 0, 0, 0, 0.005, -0.005, 0.006, 120]), 3
        ),
        payment_type=rng.choice([1, 1, 1, 1, 0, 2, 3, 4, 5, 6]),
        store_and_fwd_flag=rng.choice(["N", "n", "", "Y ", "a||b", "🚕"]),
    )
    if rng.random() < 0.3:
        row[rng.choice(TRIP_COLUMNS)] = None
    # NaN and infinity propagate through sums, so restrict them to a few locations.
    if row["pulocationid"] == 6 and row["dolocationid"] in (4, 5, 6):
        row[
            rng.choice(["total_amount", "trip_distance", "fare_amount", "tip_amount"])
        ] = rng.choice([NAN, INFINITY])
    return row


def _generate_variant(rng: random.Random, row: dict) -> dict:
    """Return a duplicate, restatement, reversal or resubmission of an earlier row."""
    offsets = [timedelta(seconds=seconds) for seconds in (-60, -30, 45, 60, 60.25)]
    shifted_times = {
        column: row[column] and row[column] + rng.choice(offsets)
        for column in (PICKUP, DROPOFF)
    }
    reversal = {"total_amount": row["total_amount"] and -row["total_amount"]}
    return row | rng.choice(
        [
            {},
            {"tip_amount": None},
            {"fare_amount": 13.0},
            {"payment_type": None},
            reversal,
            shifted_times,
        ]
    )


def write_extract(directory: Path, trip_count: int, seed: int = 0) -> str:
    """Write all tables of the extract as Parquet. A ``trip_count`` of 0 leaves the trip tables empty."""
    rng = random.Random(seed)
    trips = generate_edge_case_trips(rng, trip_count, FILES)
    resends = [
        _generate_variant(rng, row)
        | {
            SOURCE_FILE: rng.choice([FEBRUARY, APRIL]),
            "congestion_fee": rng.choice([None, 0.75]),
        }
        for row in trips[::3]
    ]
    archive = [
        row
        | {
            "passenger_count": rng.choice(
                [1.0, 2.5, NAN, INFINITY, 2.0**63, -(2.0**63), -0.0, None]
            )
        }
        for row in generate_edge_case_trips(rng, trip_count // 5, OLD_FILES)
    ]
    schema = TRIP_ARROW_SCHEMA.insert(0, pa.field(SOURCE_FILE, pa.string()))
    legacy_types = {
        "passenger_count": pa.float64(),
        "ratecodeid": pa.float64(),
        "payment_type": pa.int32(),
    }
    added_columns = ("vendorid", "surcharge_amount")
    legacy_fields = [
        f.with_type(legacy_types.get(f.name, f.type))
        for f in schema
        if f.name not in added_columns
    ]
    tables = {
        "trips": pa.Table.from_pylist(trips, schema),
        "trip_resends": pa.Table.from_pylist(
            resends, schema.append(pa.field("congestion_fee", pa.float64()))
        ),
        "trip_archive": pa.Table.from_pylist(
            archive, pa.schema([*reversed(legacy_fields), ("ehail_fee", pa.float64())])
        ),
        "zone_lookup": make_arrow_table(ZONES, ZONE_ARROW_SCHEMA),
        "zone_csv_lines": make_arrow_table(
            [
                (day, n, line)
                for day, lines in EDITIONS.items()
                for n, line in enumerate([LOOKUP_HEADER, *lines], 1)
            ],
            pa.schema(
                {
                    "edition_date": pa.date32(),
                    "line_no": pa.int64(),
                    "line_text": pa.string(),
                }
            ),
        ),
        "ingestion_log": _build_ingestion_log(),
        "quality_log": _build_quality_log(),
    }
    for name, table in tables.items():
        columns = [
            "source_file" if column == SOURCE_FILE else column
            for column in table.column_names
        ]
        pq.write_table(table.rename_columns(columns), directory / f"{name}.parquet")
    return str(directory)


def _build_ingestion_log() -> pa.Table:
    columns = [
        "ingestion_run_id",
        "dataset",
        "source_file",
        "source_year_month",
        "records_read",
    ]
    loads = [
        ("20260201T000000Z", "green_taxi_trips", JANUARY, "2026-01", 10),
        ("20260201T000000Z", "green_taxi_trips", JANUARY, "2026-01", 12),
        ("20260406T040000Z", "green_taxi_trips", JANUARY, "2026-01", 1),
        ("20270101T000000Z", "green_taxi_trips", FILES[0], "2025-11", 0),
        ("20260201T000000Z", "taxi_zone_lookup", FEBRUARY, None, 7),
    ]
    return _build_audit_log(columns, loads, "bronze")


def _build_quality_log() -> pa.Table:
    columns = ["quality_run_id", "dataset", "metric_name", "error_type", "metric_value"]
    metrics = [
        ("a", "green_taxi_trips", "TOTAL_RECORDS", None, 100),
        ("a", "green_taxi_trips", "TOTAL_RECORDS", None, 200),
        ("a", "green_taxi_trips", "ERROR_RECORDS_BY_TYPE", "INVALID_TOTAL_AMOUNT", 90),
        ("b", "green_taxi_trips", "TOTAL_RECORDS", None, 50),
        ("b", "green_taxi_trips", "ERROR_RECORDS_BY_TYPE", None, 5),
        ("c", "green_taxi_trips", "TOTAL_RECORDS", None, 0),
        ("d", "green_taxi_trips", "TOTAL_RECORDS", "NULL_TOTAL_AMOUNT", 9),
        ("e", "other", "TOTAL_RECORDS", None, 9),
    ]
    return _build_audit_log(columns, metrics, "silver")


def _build_audit_log(columns: list[str], rows: list[tuple], layer: str) -> pa.Table:
    audit_metadata = {
        "layer": layer,
        "audited_at_utc": datetime(2026, 2, 1, tzinfo=UTC),
    }
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) | audit_metadata for row in rows]
    )
