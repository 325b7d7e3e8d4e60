"""Synthetic test data with 13 trips, five zones and hand-calculated expected results.

The trip files use mixed-case column names and 32-bit IDs, and contain only the ten columns the jobs require.
"""

from __future__ import annotations

from datetime import date

import pyarrow as pa
from pyarrow import csv

from flagfall.trips import DROPOFF, PICKUP, SOURCE_FILE, monthly_file
from tests.builders import write_landing_trips, write_landing_lookup

MONTHS = ["2024-01", "2024-02", "2024-03"]
TRIP_SCHEMA = pa.schema(
    {"VendorID": pa.int32(), PICKUP: pa.timestamp("us"), DROPOFF: pa.timestamp("us")}
    | dict.fromkeys(["PULocationID", "DOLocationID"], pa.int32())
    | dict.fromkeys(
        ["trip_distance", "fare_amount", "tip_amount", "total_amount"], pa.float64()
    )
    | {"payment_type": pa.int64()}
)
TRIPS_CSV = """\
2024-01,1,2024-01-05 08:00:00,2024-01-05 08:20:00,1,2,3.0,20.0,4.0,25.0,1,clean
2024-01,1,2024-01-05 08:00:00,2024-01-05 08:20:00,1,2,3.0,20.0,4.0,25.0,1,exact copy
2024-02,1,2024-01-05 08:00:00,2024-01-05 08:20:00,1,2,3.0,19.0,5.0,25.0,1,same trip in a later file
2024-01,2,2024-01-05 09:00:00,2024-01-05 09:10:00,2,1,0.0,24.0,0.0,25.0,2,zero distance; ties for its day
2024-01,2,2024-01-06 23:50:00,2024-01-07 00:15:00,3,3,8.0,50.0,5.0,60.0,1,spans midnight; shared zone name
2024-01,1,2024-01-07 10:00:00,2024-01-07 10:30:00,99,99,5.0,10.0,3.0,14.0,1,ids not in the lookup
2024-02,,2024-02-01 07:00:00,2024-02-01 07:05:00,4,1,1.0,8.0,0.0,9.0,,nulls in the key
2024-02,,2024-02-01 07:00:00,2024-02-01 07:05:00,4,1,1.0,8.0,0.0,9.0,,exact copy
2024-02,1,2024-02-02 12:00:00,2024-02-02 12:10:00,4,4,2.0,0.0,2.0,3.0,1,zero fare; sixth-best day
2024-02,1,2024-02-03 12:00:00,2024-02-03 12:10:00,1,2,2.0,10.0,,11.0,1,null tip
2024-03,1,,,,,,5.0,0.0,,1,fails all six null rules
2024-03,1,2024-03-01 10:00:00,2024-03-01 10:00:00,1,2,-1.0,5.0,0.0,0.0,1,fails the other three rules
2024-03,1,2024-03-01 10:00:00,2024-03-01 10:00:00,1,2,-1.0,5.0,0.0,0.0,1,exact copy
"""
ZONES = [
    "1,North,Harbor,outer",
    "2,East,Market,outer",
    "3,East,Market,outer",
    "4,South,Mill,inner",
    "5,West,Fen,inner",
]

EXPECTED_REPORTS = {
    "revenue_by_pickup_zone": [
        ("Market", "East", 2, 85.0, 42.5),
        ("Harbor", "North", 2, 36.0, 18.0),
        (None, None, 1, 14.0, 14.0),
        ("Mill", "South", 2, 12.0, 6.0),
    ],
    "top_expensive_trips": [
        (date(2024, 1, 6), "23:50:00", "Market", "Market", 8.0, 60.0, "Credit card"),
        (date(2024, 1, 5), "08:00:00", "Harbor", "Market", 3.0, 25.0, "Credit card"),
        (date(2024, 1, 7), "10:00:00", None, None, 5.0, 14.0, "Credit card"),
        (date(2024, 2, 3), "12:00:00", "Harbor", "Market", 2.0, 11.0, "Credit card"),
        (date(2024, 2, 1), "07:00:00", "Mill", "Harbor", 1.0, 9.0, "Unknown"),
    ],
    "avg_tip_by_dropoff_borough": [(None, 1, 3.0, 30.0), ("East", 3, 4.5, 15.0)],
}
EXPECTED_CONTROL_TOTALS = {
    "bronze_trips": (13, 206.0),
    "bronze_zones": (5, None),
    "ingestion_audit": (4, 18.0),
    "silver_valid": (7, 147.0),
    "silver_quarantine": (12, 0.0),
    "quality_audit": (13, 38.0),
    "revenue_by_pickup_zone": (4, 147.0),
    "top_expensive_trips": (5, 119.0),
    "avg_tip_by_dropoff_borough": (2, 4.0),
}


def write_example_landing_files(landing_dir: str) -> None:
    table = csv.read_csv(
        pa.py_buffer(TRIPS_CSV.encode()),
        csv.ReadOptions(column_names=["month", *TRIP_SCHEMA.names, "purpose"]),
        convert_options=csv.ConvertOptions(column_types=TRIP_SCHEMA),
    )
    write_landing_trips(
        landing_dir,
        [row | {SOURCE_FILE: monthly_file(row["month"])} for row in table.to_pylist()],
        TRIP_SCHEMA,
    )
    write_landing_lookup(landing_dir, *ZONES)
