"""Strict parsing of CSV lines and integers from loosely typed input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_csv, lit, regexp_count, regexp_replace

# RFC 4180 quoting, with leading and trailing whitespace preserved. Valid for both reads and writes.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def build_string_schema(field_names: Sequence[str]) -> str:
    """Build a DDL schema with every field typed as STRING."""
    return ", ".join(f"{name} STRING" for name in field_names)


def parse_csv_fields(line: str, field_names: Sequence[str]) -> Column:
    """Parse a CSV line into a struct. Missing and empty fields become null, and extra fields are dropped."""
    return from_csv(line, build_string_schema(field_names), CSV_DIALECT)


def count_csv_fields(line: str) -> Column:
    """Count the fields in a CSV line as the number of unquoted commas plus one."""
    return regexp_count(regexp_replace(line, '"[^"]*"', ""), lit(",")) + 1


def parse_bigint(text: str) -> Column:
    """Parse ASCII digits with an optional sign as a bigint. Returns null for any other input."""
    return expr(
        rf"if({text} RLIKE r'\A[+-]?[0-9]+\z', try_cast({text} AS BIGINT), NULL)"
    )


def double_to_bigint(value: str) -> Column:
    """Cast a double to bigint losslessly. Returns null for NaN, infinities, fractional values and overflow."""
    is_lossless = (
        f"{value} = rint({value}) AND {value} >= -pow(2, 63) AND {value} < pow(2, 63)"
    )
    return expr(f"if({is_lossless}, try_cast({value} AS BIGINT), NULL)")
