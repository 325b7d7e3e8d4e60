"""Arithmetic on monetary amounts stored as doubles.

Source files store decimal amounts as doubles. A plain floating-point sum depends on row order, and
the error is enough to change how a half cent rounds. Casting every row to a decimal is about three
times slower and loses NaN. Amounts are therefore split into whole cents, which sum exactly as
doubles, and a remainder, which is zero for any ordinary amount.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import expr

# Above this magnitude, doubles lose cent precision.
_MAX_EXACT_AMOUNT = "1e13"


def _cents_sql(amount: str) -> str:
    return f"if(abs({amount}) < {_MAX_EXACT_AMOUNT}, rint(({amount}) * 100), 0)"


def _remainder_sql(amount: str) -> str:
    return f"(({amount}) - {_cents_sql(amount)} / 100)"


def sum_amount(amount: str, times: str = "1", over: WindowSpec | None = None) -> Column:
    """Return a sum aggregate that is exact for whole cents regardless of row order and partitioning.

    Like ``sum``, it ignores nulls, returns null if there are no values and propagates NaN. Its subtotals
    can be re-aggregated. Each amount is weighted by ``times``. Pass ``over`` to use it as a window function.
    """
    cents, remainder = (
        f"sum({part_fn(amount)} * ({times}))"
        for part_fn in (_cents_sql, _remainder_sql)
    )
    if over is None:
        return expr(f"{cents} / 100 + {remainder}")
    return expr(cents).over(over) / 100 + expr(remainder).over(over)


def is_finite(value: str) -> Column:
    """Check whether a value is finite. Returns false for NaN and +/-Infinity, and null for null input."""
    return expr(f"abs({value}) < double('Infinity')")


def round_amount(amount: str, per: str = "1") -> Column:
    """Round ``amount / per`` half up to whole cents, where ``per`` is an optional count to divide by."""
    cents = f"({_cents_sql(amount)} + round({_remainder_sql(amount)} * 100, 6))"
    return expr(
        f"if(abs({amount}) < {_MAX_EXACT_AMOUNT},"
        f" round(try_divide({cents}, {per})) / 100, round(try_divide({amount}, {per}), 2))"
    )


def round_ratio(ratio: str) -> Column:
    """Round a ratio half up to two decimals, allowing for floating-point error: 12.624999999999998 gives 12.63."""
    return expr(f"round(round({ratio}, 10), 2)")


def exceeds_sql(left: str, right: str, columns: Sequence[str]) -> str:
    """Return SQL for ``left > right``, treating ``columns`` as their printed decimal values.

    Each operand is an expression of sums and small integer multiples, with column names in braces, such as
    ``3 * {fare} - {tip}``. The slower decimal comparison runs only when the operands are nearly equal. Other
    rows, and values of a billion or more, are compared as doubles. NaN is greater than any number.
    """

    def render_operands(cast_template: str) -> list[str]:
        cast_exprs = {name: cast_template.format(name) for name in columns}
        return [f"({operand.format(**cast_exprs)})" for operand in (left, right)]

    double_operands = render_operands("CAST({} AS DOUBLE)")
    decimal_operands = render_operands("try_cast({} AS DECIMAL(27, 18))")
    is_close = f"abs({' - '.join(double_operands)}) < 1e-3"
    return f"coalesce(if({is_close}, {' > '.join(decimal_operands)}, NULL), {' > '.join(double_operands)})"
