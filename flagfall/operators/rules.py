"""Row-level validation using named rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, split, when

ERRORS_COLUMN = "_dq_errors"
ERROR_TYPE = "error_type"


@dataclass(frozen=True)
class ValidationRules:
    """Error codes in reporting order, each mapped to the SQL condition that identifies a violation.

    A condition that evaluates to null is not a violation, so a missing value is reported only by its
    own rule rather than by every rule that compares it.
    """

    violations: Mapping[str, str]

    def __post_init__(self) -> None:
        if not self.violations or not all(
            code.isidentifier() for code in self.violations
        ):
            raise ValueError(
                "A rule set needs rules whose codes are letters, digits and underscores"
            )

    def plus(self, violations: Mapping[str, str]) -> ValidationRules:
        """Return a copy with the given rules appended, overriding the condition of any existing code."""
        return ValidationRules({**self.violations, **violations})

    def without(self, *codes: str) -> ValidationRules:
        """Return a copy without the given error codes."""
        return ValidationRules(
            {
                code: condition
                for code, condition in self.violations.items()
                if code not in codes
            }
        )

    @property
    def codes(self) -> list[str]:
        return list(self.violations)

    def passes(self) -> Column:
        """Return a non-null predicate that is true for valid rows. Null checks are pushed down to the file scan."""
        return expr(
            " AND ".join(
                f"NOT coalesce({condition}, false)"
                for condition in self.violations.values()
            )
        )

    def error_text(self) -> Column:
        """Return the row's error codes as a comma-separated string, empty if the row is valid."""
        codes_sql = ", ".join(
            f"if({condition}, '{code}', NULL)"
            for code, condition in self.violations.items()
        )
        return expr(f"concat_ws(',', {codes_sql})")

    def error_list(self) -> Column:
        """Return the row's error codes as an array. Uses ``split`` because higher-order functions lack codegen."""
        return when(self.passes(), array()).otherwise(split(self.error_text(), ","))

    def error_count(self) -> Column:
        """Return the number of rules the row violates."""
        return expr(
            " + ".join(
                f"if({condition}, 1, 0)" for condition in self.violations.values()
            )
        )

    def counts(self) -> list[Column]:
        """Return one aggregate expression per rule that counts violating rows, aliased to its error code."""
        return [
            expr(f"count_if({condition}) AS `{code}`")
            for code, condition in self.violations.items()
        ]

    def tag(self, df: DataFrame) -> DataFrame:
        """Add the array of error codes to every row without filtering."""
        return df.withColumn(ERRORS_COLUMN, self.error_list())

    def valid(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass every rule."""
        return df.filter(self.passes())

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate at least one rule, tagged with their error codes."""
        return self.tag(df.filter(~self.passes()))

    def raising(self, df: DataFrame, code: str) -> DataFrame:
        """Return the rows that violate the given rule, regardless of other violations."""
        return df.filter(self.violations[code])


def explode_errors(rejected_df: DataFrame) -> DataFrame:
    """Explode tagged rows into one row per error code, stored in ``error_type``."""
    return rejected_df.withColumn(ERROR_TYPE, explode(ERRORS_COLUMN))


def is_first_error() -> Column:
    """Return a predicate matching only each record's first error, so filtering on it undoes `explode_errors`."""
    return expr(f"{ERROR_TYPE} = {ERRORS_COLUMN}[0]")
