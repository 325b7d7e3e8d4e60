"""Select and hash a row's business columns, excluding the lineage columns that jobs add."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Serialization format for the record hash. Changing it invalidates every stored hash.
HASH_SEPARATOR = "||"
HASH_NULL = "__NULL__"

FINGERPRINT_COLUMNS = ("_fingerprint_high", "_fingerprint_low")


def quoted(name: str) -> str:
    """Quote and escape a column name as a SQL identifier. Use for names that come from source files."""
    return "`" + name.replace("`", "``") + "`"


def get_business_columns(df: DataFrame) -> list[str]:
    """Return the source column names in order, excluding lineage columns (prefixed with ``_``)."""
    return [name for name in df.columns if not name.startswith("_")]


def content_hash(df: DataFrame) -> Column:
    """Return the hex SHA-256 of the business columns as strings, stable across files, layers and runs."""
    dtypes = dict(df.dtypes)
    string_exprs = (
        (
            _shortest_decimal_sql(quoted(name))
            if dtypes[name] == "double"
            else f"CAST({quoted(name)} AS STRING)"
        )
        for name in get_business_columns(df)
    )
    fields = ", ".join(f"coalesce({expr}, '{HASH_NULL}')" for expr in string_exprs)
    return F.expr(f"sha2(concat_ws('{HASH_SEPARATOR}', {fields}), 256)")


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash as the two `FINGERPRINT_COLUMNS`, for comparing rows with matching column types.

    As in ``groupBy``, nulls are equal, NaNs are equal and -0.0 equals 0.0. ``xxhash64`` skips nulls, so each
    column's null flag is hashed too.
    """
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, columns))
    return [
        F.expr(f"xxhash64({seed}, {hash_inputs})").alias(output_col)
        for seed, output_col in enumerate(FINGERPRINT_COLUMNS)
    ]


def _shortest_decimal_sql(value: str) -> str:
    """Return SQL for the shortest string that round-trips to the same double.

    Before Java 19, casting some very large or very small values produces extra digits, such as
    1.9999999999999998E23 for 2.0E23. The slower search over precisions runs only for those magnitudes.
    """
    magnitude = f"abs({value})"
    is_extreme = f"{magnitude} >= 1e15 AND {magnitude} < double('Infinity') OR {magnitude} < 1e-3 AND {magnitude} > 0"
    candidates = f"transform(sequence(0, 16), _places -> format_string(concat('%#.', _places, 'E'), {value}))"
    shortest = f"get(filter({candidates}, _text -> double(_text) = {value}), 0)"
    normalized = (
        rf"regexp_replace(replace({shortest}, '.E', '.0E'), r'E\+?(-?)0*', 'E$1')"
    )
    return f"coalesce(if({is_extreme}, {normalized}, NULL), CAST({value} AS STRING))"
