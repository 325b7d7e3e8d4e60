"""File-level checks: row count reconciliation, resend diffs and schema validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, lit, struct
from pyspark.sql.types import StructField, StructType

from flagfall.functions.content import get_business_columns, quoted
from flagfall.functions.parsing import double_to_bigint
from flagfall.functions.wallclock import format_month, month_number_sql, month_start
from flagfall.operators.dedup import resolve_columns, find_duplicate_candidates
from flagfall.operators.joins import filter_by_lookup
from flagfall.operators.schema import is_fractional_to_integral
from flagfall.trips import (
    PICKUP,
    QUALITY_RULES,
    SORT_KEY,
    SOURCE_FILE,
    TRIP_SCHEMA,
    file_month,
    valid_rows,
)


def reconcile_files(raw_df: DataFrame) -> DataFrame:
    """Break down each file's row count into invalid, valid and duplicate rows."""
    rows_per_file = raw_df.groupBy(SOURCE_FILE).agg(
        count("*").alias("records_read"),
        count_if(~QUALITY_RULES.passes()).alias("invalid_records"),
    )
    duplicates_per_file = (
        _attribute_duplicates(valid_rows(raw_df))
        .groupBy(SOURCE_FILE)
        .agg(
            expr(
                f"sum(if(credited_file = {SOURCE_FILE}, 0, copies)) AS repeats_of_other_files"
            ),
            expr(
                f"sum(if(credited_file = {SOURCE_FILE}, copies - 1, 0)) AS repeats_within_file"
            ),
        )
    )
    return (
        rows_per_file.join(duplicates_per_file, SOURCE_FILE, "left")
        .fillna(0)
        .withColumn("source_year_month", file_month())
        .selectExpr(
            f"{SOURCE_FILE} AS source_file",
            "source_year_month",
            "records_read",
            "invalid_records",
            "records_read - invalid_records - repeats_of_other_files - repeats_within_file AS valid_records",
            "repeats_of_other_files",
            "repeats_within_file",
        )
    )


def compute_file_overlap(valid_df: DataFrame) -> DataFrame:
    """Count each file's duplicates of trips attributed to each other file, and their share of its valid rows.

    A file whose shares sum to 1 contains no new trips.
    """
    overlap_df = (
        _attribute_duplicates(valid_df)
        .filter(f"credited_file != {SOURCE_FILE}")
        .groupBy(SOURCE_FILE, "credited_file")
        .agg(count("*").alias("shared_trips"), F.sum("copies").alias("repeating_rows"))
    )
    return (
        overlap_df.join(valid_df.groupBy(SOURCE_FILE).count(), SOURCE_FILE)
        .selectExpr(*overlap_df.columns, "repeating_rows / count AS file_share")
        .withColumnRenamed(SOURCE_FILE, "source_file")
    )


def _attribute_duplicates(valid_df: DataFrame) -> DataFrame:
    """Count each duplicated trip's ``copies`` per file and attribute it to the first file by name, as silver does."""
    return (
        find_duplicate_candidates(valid_df, SORT_KEY)
        .groupBy(*SORT_KEY, SOURCE_FILE)
        .agg(count("*").alias("copies"))
        .withColumn(
            "credited_file", F.min(SOURCE_FILE).over(Window.partitionBy(*SORT_KEY))
        )
    )


def diff_resends(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows that resent files add or remove, or whose number of occurrences changes.

    Only files and columns present on both sides are compared. An updated row appears as a removal
    of the old values and an addition of the new ones.
    """
    compare_columns = [
        SOURCE_FILE,
        *map(quoted, resolve_columns(new_df, get_business_columns(old_df))),
    ]
    combined_df = old_df.selectExpr(*compare_columns, "false AS _is_new").union(
        new_df.selectExpr(*compare_columns, "true")
    )
    files = combined_df.groupBy(SOURCE_FILE).agg(
        expr("bool_or(_is_new) AND bool_or(NOT _is_new) AS resent")
    )
    change_type = "CASE WHEN old_copies = 0 THEN 'ADDED' WHEN new_copies = 0 THEN 'REMOVED' ELSE 'RECOUNTED' END"
    return (
        filter_by_lookup(combined_df, files.filter("resent"), SOURCE_FILE)
        .groupBy(*compare_columns)
        .agg(
            expr("count_if(NOT _is_new) AS old_copies"),
            expr("count_if(_is_new) AS new_copies"),
        )
        .filter("old_copies != new_copies")
        .withColumn("change_type", expr(change_type))
        .withColumnRenamed(SOURCE_FILE, "source_file")
    )


def out_of_month_trips(raw_df: DataFrame) -> DataFrame:
    """Count each file's rows by pickup month. Partitions use the file month, whereas reports use the pickup time."""
    monthly_counts = raw_df.groupBy(
        SOURCE_FILE, month_start(PICKUP).alias("month")
    ).agg(
        count("*").alias("row_count"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )
    return (
        monthly_counts.withColumns(
            {"file_month": file_month(), "pickup_month": format_month("month")}
        )
        .withColumn(
            "months_late",
            expr(
                f"{month_number_sql('file_month')} - {month_number_sql('pickup_month')}"
            ),
        )
        .selectExpr(
            f"{SOURCE_FILE} AS source_file",
            "pickup_month",
            "months_late",
            "CASE sign(months_late) WHEN 1 THEN 'LATE' WHEN -1 THEN 'EARLY' WHEN 0 THEN 'IN_MONTH'"
            " ELSE 'UNKNOWN' END AS timing",
            "row_count",
            f"row_count / sum(row_count) OVER (PARTITION BY {SOURCE_FILE}) AS file_share",
            "first_pickup",
            "last_pickup",
        )
    )


def check_schema(
    raw_df: DataFrame, expected_schema: StructType = TRIP_SCHEMA
) -> DataFrame:
    """Compare the actual and expected schemas in one pass, returning a row per file and column in either schema.

    ``unfit_rows`` counts the values that would become null if loaded with the expected schema.
    """
    actual_fields = {
        name.lower(): raw_df.schema[name] for name in get_business_columns(raw_df)
    }
    expected_fields = {field.name.lower(): field for field in expected_schema}
    findings = [
        _column_check_result(actual_fields.get(name), expected_fields.get(name))
        for name in actual_fields | expected_fields
    ]
    return (
        raw_df.groupBy(col(SOURCE_FILE).alias("source_file"))
        .agg(array(*findings).alias("findings"))
        .selectExpr(
            "source_file",
            "inline(findings) AS (column_name, status, row_count, null_rows, unfit_rows)",
        )
    )


def _column_check_result(
    actual: StructField | None, expected: StructField | None
) -> Column:
    """Build an aggregate struct of a column's name, status, and counts of rows, nulls and uncastable values."""
    row_count = count("*")
    non_null_count = count(quoted(actual.name) if actual else lit(None))
    castable_count = non_null_count
    if actual is None:
        status = "MISSING"
    elif expected is None:
        status = "EXTRA"
    elif actual.dataType == expected.dataType:
        status = "OK"
    else:
        status = "TYPE_DIFFERS"
        if is_fractional_to_integral(actual.dataType, expected.dataType):
            castable_count = count(double_to_bigint(quoted(actual.name)))
    return struct(
        lit((expected or actual).name),
        lit(status),
        row_count,
        row_count - non_null_count,
        non_null_count - castable_count,
    )
