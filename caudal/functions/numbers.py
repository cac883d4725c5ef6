"""Arithmetic and formatting helpers for measures that may be null, NaN or infinite."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caudal.functions.columns import ColumnOrName, column

INFINITY = float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < INFINITY, column(value))


def is_non_negative(value: ColumnOrName) -> Column:
    """Return whether the value is finite and non-negative. Supports Parquet predicate pushdown."""
    value = column(value)
    return (value >= 0) & (value < INFINITY)


def is_positive(value: ColumnOrName) -> Column:
    """Return whether the value is finite and positive. Supports Parquet predicate pushdown."""
    value = column(value)
    return (value > 0) & (value < INFINITY)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning null for a null operand, a zero denominator or a non-finite result."""
    return finite_or_null(F.try_divide(numerator, denominator))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `100 * part / total`, or null for a null operand or a zero total."""
    return F.try_divide(column(part) * 100.0, total)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning zero if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def hash_uniform(*values: ColumnOrName) -> Column:
    """Hash `values` to a uniform number in (0, 1] that is deterministic across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 11) + 1) / float(2**53)


def round_even(value: ColumnOrName, decimals: int) -> Column:
    """Round half to even, returning null for non-finite values."""
    return F.bround(finite_or_null(value), decimals)


def format_money(amount: ColumnOrName) -> Column:
    """Format an amount as a string like '-1,234.50', rounding half to even."""
    return F.format_number(finite_or_null(amount), 2)


def format_percent(value: ColumnOrName, decimals: int) -> Column:
    """Format a percentage as a string like '37.5%', rounding half to even."""
    formatted = F.replace(
        F.format_number(finite_or_null(value), decimals), F.lit(","), F.lit("")
    )
    return F.concat(formatted, F.lit("%"))
