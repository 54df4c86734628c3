"""Exact monetary and null-safe arithmetic that behaves the same with and without ANSI mode."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,2)"
INFINITY = float("inf")


def column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def decimal_literal(number: float) -> Column:
    """Return a policy value as an exact decimal literal, rather than its floating-point approximation."""
    return F.lit(Decimal(str(number)))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Return the exact sum of a monetary column, optionally filtered by ``where``, or 0 if there are no values."""
    filtered_amount = amount if where is None else F.when(where, column(amount))
    return F.zeroifnull(F.sum(filtered_amount)).cast(MONEY_TYPE)


def cents(amount: Column | str) -> Column:
    """Convert a monetary amount to integer cents."""
    return (column(amount).cast(MONEY_TYPE) * 100).cast("long")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def percent_change(new: Column | str, old: Column | str) -> Column:
    """Return ``100 * (new / old - 1)``, or null if ``old`` is 0. Subtracts first to preserve decimal precision."""
    return safe_divide(column(new) - column(old), old) * 100


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.when(F.abs(value) < INFINITY, column(value))


def cast_to_double(df: DataFrame, *col_names: str) -> DataFrame:
    """Cast decimal columns to double. Intended for final results that are not aggregated further."""
    return df.withColumns({name: F.col(name).cast("double") for name in col_names})
