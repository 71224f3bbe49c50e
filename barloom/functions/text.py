"""Helpers for formatting prices and returns, and for quoting generated column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_two_decimals(value: Column) -> Column:
    """Format a number with two decimal places.

    Half-even rounding is applied to the exact binary value: 2.675 becomes ``2.67`` and -0.001 becomes ``-0.00``.
    """
    return F.call_function("format_number", value, F.lit("0.00"))


def dollars(value: Column) -> Column:
    """Format a price in dollars, e.g. ``$1204.50``."""
    return F.concat(F.lit("$"), format_two_decimals(value))


def percent(fraction: Column) -> Column:
    """Format a fraction as a percentage, e.g. ``-0.07%``."""
    return F.concat(format_two_decimals(fraction * 100), F.lit("%"))


def quoted(name: str) -> str:
    """Quote a column name that is derived from data and may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"
