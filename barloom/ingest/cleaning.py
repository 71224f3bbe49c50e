"""Data quality checks for bars, at two levels.

A *valid* bar has a symbol, a timestamp and four finite prices, and is eligible for storage.
A *complete* bar also has a finite volume. Only complete bars are used for indicators and models.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import all_finite, finite
from barloom.schemas import PRICE_COLUMNS


def is_valid() -> Column:
    """Return a predicate that is true for valid bars and never null."""
    return F.isnotnull("stock") & F.isnotnull("bar_time") & all_finite(*PRICE_COLUMNS)


def is_complete() -> Column:
    """Return a predicate that is true for complete bars and never null."""
    return is_valid() & all_finite("volume")


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Filter to valid bars and replace non-finite volumes with null."""
    return bars.filter(is_valid()).withColumn("volume", finite("volume"))


def complete_bars(bars: DataFrame) -> DataFrame:
    """Filter to complete bars. Indicator windows are row-based, so they skip the removed bars."""
    return bars.filter(is_complete())
