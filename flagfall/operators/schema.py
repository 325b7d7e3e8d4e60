"""Conform DataFrames with varying schemas to a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import (
    DataType,
    FractionalType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from flagfall.functions.content import get_business_columns, quoted
from flagfall.functions.parsing import double_to_bigint
from flagfall.functions.wallclock import to_utc_ntz

# Lossless type widenings supported by Spark's Parquet reader.
_WIDER_TYPES = {
    "tinyint": {"smallint", "int", "bigint", "double"},
    "smallint": {"int", "bigint", "double"},
    "int": {"bigint", "double"},
    "float": {"double"},
}


def is_safe_cast(source_type: DataType, target_type: DataType) -> bool:
    """Return whether ``source_type`` equals ``target_type`` or widens to it without loss."""
    return source_type == target_type or target_type.simpleString() in _WIDER_TYPES.get(
        source_type.simpleString(), ()
    )


def find_type_conflicts(
    source_schema: StructType, target_schema: StructType
) -> list[str]:
    """Describe each shared column (matched case-insensitively) that cannot be safely cast to its target type."""
    target_types = {
        field.name.lower(): field.dataType for field in target_schema.toNullable()
    }
    return [
        f"{field.name} is {field.dataType.simpleString()}, not {target_type.simpleString()}"
        for field in source_schema.toNullable()
        if not is_safe_cast(
            field.dataType,
            target_type := target_types.get(field.name.lower(), field.dataType),
        )
    ]


def align_to_stored_schema(df: DataFrame, stored_schema: StructType) -> DataFrame:
    """Align shared columns with the stored table's name casing and types, preserving other columns and column order.

    Raises if a cast is unsafe, because Parquet files with different types for a column can't be read together.
    """
    if conflicts := find_type_conflicts(df.schema, stored_schema):
        raise ValueError(
            f"Unlike in the stored table, {'; '.join(conflicts)}. Load all months again with declared types"
        )
    stored_fields = {field.name.lower(): field for field in stored_schema}
    return df.select(
        *(
            _cast_to_declared_type(field, stored_fields.get(field.name.lower(), field))
            for field in df.schema
        )
    )


def is_fractional_to_integral(source_type: DataType, target_type: DataType) -> bool:
    """Return whether the cast is from a fractional type, which may hold fractions and NaN, to bigint."""
    return isinstance(source_type, FractionalType) and isinstance(target_type, LongType)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to ``schema``, matching names case-insensitively.

    Missing columns are filled with null, and non-integral values in a bigint column become null.
    Undeclared columns are appended unchanged, so no source column is lost.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    declared_cols = [
        _cast_to_declared_type(source_fields.pop(field.name.lower(), None), field)
        for field in schema
    ]
    return df.select(
        *declared_cols, *(quoted(field.name) for field in source_fields.values())
    )


def _cast_to_declared_type(
    source_field: StructField | None, target_field: StructField
) -> Column:
    if source_field is None:
        value = lit(None)
    elif is_fractional_to_integral(source_field.dataType, target_field.dataType):
        value = double_to_bigint(quoted(source_field.name))
    else:
        value = expr(quoted(source_field.name))
    return value.cast(target_field.dataType).alias(target_field.name)


def convert_timestamps_to_ntz(df: DataFrame) -> DataFrame:
    """Convert ``TIMESTAMP`` business columns to ``TIMESTAMP_NTZ`` in UTC."""
    timestamp_cols = [
        name
        for name in get_business_columns(df)
        if df.schema[name].dataType == TimestampType()
    ]
    return (
        df.withColumns({name: to_utc_ntz(quoted(name)) for name in timestamp_cols})
        if timestamp_cols
        else df
    )
