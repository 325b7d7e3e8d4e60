"""Date and time arithmetic on wall-clock (``timestamp_ntz``) values.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which
shifts a meter timestamp of 02:30 during a DST transition. These helpers are time zone independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROSECONDS_PER_SECOND = 1_000_000


def calendar_date(timestamp: str) -> Column:
    """Return the date part of the timestamp."""
    return expr(f"CAST({timestamp} AS DATE)")


def format_time_of_day(timestamp: str) -> Column:
    """Format the time of day as a 24-hour ``HH:mm:ss`` string."""
    return expr(f"left(substring_index(CAST({timestamp} AS STRING), ' ', -1), 8)")


def hour_start(timestamp: str) -> Column:
    """Truncate the timestamp to the hour."""
    return expr(
        f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp}))"
    )


def month_start(timestamp: str) -> Column:
    """Return the first day of the month for a timestamp or date."""
    return expr(f"trunc(CAST({timestamp} AS DATE), 'MONTH')")


def format_month(timestamp: str) -> Column:
    """Format a timestamp or date as ``YYYY-MM``. Group by `month_start` first and format afterwards."""
    return expr(f"substring_index(CAST(CAST({timestamp} AS DATE) AS STRING), '-', 2)")


def month_number_sql(label: str) -> str:
    """Return SQL that converts a ``YYYY-MM`` label to a sequential month number."""
    return f"(12 * try_cast(split_part({label}, '-', 1) AS INT) + try_cast(split_part({label}, '-', 2) AS INT))"


def epoch_micros_sql(timestamp: str) -> str:
    """Return SQL that converts a timestamp to integer epoch microseconds, for exact and cheap durations.

    ``unix_timestamp`` applies no time zone conversion to a wall-clock value, but drops fractional seconds.
    """
    epoch_seconds = f"unix_timestamp({timestamp})"
    fraction = f"({timestamp} - {EPOCH} - CAST({epoch_seconds} AS INTERVAL SECOND))"
    return f"({epoch_seconds} * {MICROSECONDS_PER_SECOND} + CAST({fraction} * {MICROSECONDS_PER_SECOND} AS BIGINT))"


def from_epoch_micros(microseconds: str) -> Column:
    """Convert epoch microseconds to a wall-clock timestamp."""
    return expr(f"{EPOCH} + ({microseconds}) * INTERVAL '0.000001' SECOND")


def seconds_between_sql(start: str, end: str) -> str:
    """Return the SQL expression for `seconds_between`."""
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def seconds_between(start: str, end: str) -> Column:
    """Return the exact wall-clock seconds from start to end, as a decimal with microsecond precision."""
    return expr(seconds_between_sql(start, end))


def minutes_between_sql(start: str, end: str) -> str:
    """Return SQL for the unrounded wall-clock minutes from start to end."""
    return f"(CAST({seconds_between_sql(start, end)} AS DOUBLE) / 60)"


def time_bucket(timestamp: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp, counted from the epoch."""
    # Truncating fractional seconds would round a pre-1970 timestamp up.
    epoch_seconds = f"if({timestamp} >= {EPOCH}, unix_timestamp({timestamp}), floor({seconds_between_sql(EPOCH, timestamp)})::BIGINT)"
    return expr(f"floor({epoch_seconds} / {bucket_seconds})")


def to_utc_ntz(instant: str) -> Column:
    """Convert an instant (``timestamp``) to a ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(f"unix_micros({instant})")
