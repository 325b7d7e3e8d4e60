"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``, avoiding per-element re-evaluation in array lambdas."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count`` - 1, or an empty array if ``count`` isn't positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def consecutive_elements(array: Column, start: Column, count: int) -> list[Column]:
    """Return ``count`` consecutive elements from index ``start``, with nulls past the end of the array.

    Inside a lambda, ``slice`` would copy the whole array on every call.
    """
    return [get(array, start + offset) for offset in range(count)]


def exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    """Sum a column over the preceding rows of an ordered window, returning 0 for the first row."""
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort span structs by ``start``, breaking ties by the position of their ``kind`` in ``kinds``."""

    def add_sort_key(span: Column) -> Column:
        return struct(
            span.start, array_position(lit(list(kinds)), span.kind), span.alias("span")
        )

    return sort_array(transform(spans, add_sort_key))["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
