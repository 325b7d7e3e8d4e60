import hashlib
import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, struct

from flagfall.functions import amounts, content, parsing, wallclock
from flagfall.sources.workspace import create_small_df
from flagfall.trips import (
    file_month,
    month_in_name,
    parse_file_month,
    monthly_file,
    payment_label,
)
from tests.builders import INFINITY, NAN


def evaluate_column(spark, column, schema, inputs):
    """Evaluate a column expression over the input rows, each given as a scalar or a tuple."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0] for row in create_small_df(spark, rows, schema).select(column).collect()
    ]


def assert_column_results(spark, column, schema, cases):
    assert dict(zip(cases, evaluate_column(spark, column, schema, cases))) == cases


@pytest.mark.parametrize("partitions", [1, 7])
def test_sum_amount_is_exact_to_the_cent_regardless_of_partitioning(spark, partitions):
    rng = random.Random(1)
    cents = [rng.randrange(-500, 10**9) for _ in range(5000)]
    amounts_df = create_small_df(
        spark, [(c / 100,) for c in cents], "amount DOUBLE"
    ).repartition(partitions)
    assert amounts_df.agg(amounts.sum_amount("amount")).first()[0] == sum(cents) / 100


def test_sum_amount_ignores_nulls_and_handles_extreme_and_non_finite_values(spark):
    def sum_values(*values):
        return evaluate_column(
            spark, amounts.sum_amount("amount"), "amount DOUBLE", values
        )[0]

    assert sum_values(None) is None
    assert sum_values(0.001, None, 0.003) == pytest.approx(0.004)
    assert sum_values(1e300, 1.0) == 1e300
    assert sum_values(INFINITY, 1.0) == INFINITY
    assert math.isnan(sum_values(NAN, 1.0))


def test_half_cents_round_away_from_zero(spark):
    cases = {
        (1.005, 1): 1.01,
        (-1.005, 1): -1.01,
        (2.01, 2): 1.01,
        (1.0049, 1): 1.0,
        (0.1, 3): 0.03,
        (1.0, 0): None,
    }
    assert_column_results(
        spark, amounts.round_amount("amount", per="n"), "amount DOUBLE, n BIGINT", cases
    )
    assert_column_results(
        spark,
        amounts.round_ratio("ratio"),
        "ratio DOUBLE",
        {12.624999999999998: 12.63, 12.6249: 12.62},
    )


def test_exceeds_sql_compares_doubles_as_decimals(spark):
    assert 0.1 + 0.2 > 0.3
    cases = {
        (0.1, 0.2, 0.3): False,
        (0.1, 0.2000001, 0.3): True,
        (1e200, 1.0, 1e200): False,
        (NAN, 0.0, INFINITY): True,
        (INFINITY, 0.0, INFINITY): False,
        (None, 0.2, 0.3): None,
    }
    exceeds = expr(amounts.exceeds_sql("{a} + {b}", "{c}", ["a", "b", "c"]))
    assert_column_results(spark, exceeds, "a DOUBLE, b DOUBLE, c DOUBLE", cases)


def test_content_hash_is_sha256_of_documented_serialisation(spark):
    serialised_rows = {
        (1, datetime(2026, 3, 8, 2, 30), 25.0, ""): "1||2026-03-08 02:30:00||25.0||",
        (
            None,
            datetime(2026, 1, 1, 0, 0, 0, 250000),
            1e-4,
            "é ",
        ): "__NULL__||2026-01-01 00:00:00.25||1.0E-4||é ",
        (-2, None, 1.25e7, None): "-2||__NULL__||1.25E7||__NULL__",
        (0, None, -INFINITY, "N"): "0||__NULL__||-Infinity||N",
        (3, None, 2e23, "N"): "3||__NULL__||2.0E23||N",
        (4, None, -2.82879384806159e17, "N"): "4||__NULL__||-2.82879384806159E17||N",
        (5, None, 5e-324, "N"): "5||__NULL__||5.0E-324||N",
        (
            6,
            None,
            1.7976931348623157e308,
            "N",
        ): "6||__NULL__||1.7976931348623157E308||N",
    }
    cases = {
        row: hashlib.sha256(text.encode()).hexdigest()
        for row, text in serialised_rows.items()
    }
    schema = "id BIGINT, `at time` TIMESTAMP_NTZ, `a.b` DOUBLE, flag STRING"
    assert_column_results(
        spark, content.content_hash(spark.createDataFrame([], schema)), schema, cases
    )


def test_wallclock_functions_ignore_session_time_zone_dst_gap(spark):
    dst_gap_timestamp = datetime(2026, 3, 8, 2, 30, 15, 500000)
    parts = struct(
        wallclock.calendar_date("t"),
        wallclock.format_time_of_day("t"),
        wallclock.hour_start("t"),
        wallclock.format_month("t"),
        wallclock.seconds_between("TIMESTAMP_NTZ'2026-03-08 01:00:00'", "t"),
    )
    [result] = evaluate_column(spark, parts, "t TIMESTAMP_NTZ", [dst_gap_timestamp])
    assert tuple(result) == (
        date(2026, 3, 8),
        "02:30:15",
        datetime(2026, 3, 8, 2),
        "2026-03",
        Decimal("5415.5"),
    )


def test_time_buckets_have_fixed_width_before_epoch_and_across_dst(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime(1970, 1, 1),
        datetime(2026, 3, 8, 2, 30),
        datetime.max,
    ]
    cases = {
        ts: (ts.replace(microsecond=0) - datetime(1970, 1, 1)).total_seconds() // 60
        for ts in timestamps
    }
    assert_column_results(
        spark, wallclock.time_bucket("t", 60), "t TIMESTAMP_NTZ", cases
    )


def test_timestamps_round_trip_through_epoch_micros(spark):
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime(2026, 3, 8, 2, 30, 0, 1),
        datetime.max,
    ]
    cases = {
        ts: (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        for ts in timestamps
    }
    assert_column_results(
        spark, expr(wallclock.epoch_micros_sql("t")), "t TIMESTAMP_NTZ", cases
    )
    inverse_cases = {
        microseconds: str(ts).rstrip("0")
        for ts, microseconds in cases.items()
        if ts.microsecond
    }
    assert_column_results(
        spark,
        wallclock.from_epoch_micros("n").cast("string"),
        "n BIGINT",
        inverse_cases,
    )


def test_timestamps_convert_to_utc_ntz(spark):
    cases = {
        datetime(2026, 3, 8, 2, 30, 0, 7, tzinfo=UTC): datetime(2026, 3, 8, 2, 30, 0, 7)
    }
    assert_column_results(spark, wallclock.to_utc_ntz("t"), "t TIMESTAMP", cases)


def test_bigint_parsing_accepts_only_valid_integers(spark):
    string_cases = {
        "7": 7,
        "+07": 7,
        "-7": -7,
        " 7": None,
        "7\n": None,
        "7.0": None,
        "٧": None,
        str(2**63): None,
        "": None,
    }
    assert_column_results(
        spark, parsing.parse_bigint("text"), "text STRING", string_cases
    )
    double_cases = {
        2.0: 2,
        -0.0: 0,
        2.5: None,
        NAN: None,
        INFINITY: None,
        2.0**63: None,
        -(2.0**63): -(2**63),
    }
    assert_column_results(
        spark, parsing.double_to_bigint("value"), "value DOUBLE", double_cases
    )


def test_commas_inside_quotes_do_not_split_fields(spark):
    cases = {'1,"a,b",c': 3, '"a"",""b"': 1, ",,,": 4, "a": 1}
    assert_column_results(spark, parsing.count_csv_fields("line"), "line STRING", cases)


def test_unmapped_payment_codes_default_to_unknown(spark):
    cases = {
        1: "Credit card",
        2: "Cash",
        6: "Voided trip",
        0: "Unknown",
        5: "Unknown",
        None: "Unknown",
    }
    assert_column_results(spark, payment_label(), "payment_type BIGINT", cases)


def test_month_extraction_allows_prefix_but_parsing_requires_exact_file_name(spark):
    exact = monthly_file("2026-01")
    prefixed = f"old_{monthly_file('2026-01')}"
    other = "upload 2026-01.parquet"
    expected_months = {exact: "2026-01", prefixed: "2026-01", other: None}
    assert_column_results(spark, file_month("name"), "name STRING", expected_months)
    assert {name: month_in_name(name) for name in expected_months} == expected_months
    assert [parse_file_month(name) for name in expected_months] == [
        "2026-01",
        None,
        None,
    ]
    with pytest.raises(ValueError, match="YYYY-MM"):
        monthly_file("2026-1")
