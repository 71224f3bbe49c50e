"""Cyclical (sine/cosine) encoding of weekday and month, so Sunday is adjacent to Monday and December to January."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.times import utc_date

CALENDAR_FEATURES = ("dayofweek_sin", "dayofweek_cos", "month_sin", "month_cos")


def add_calendar_features(df: DataFrame) -> DataFrame:
    """Add ``CALENDAR_FEATURES`` for the UTC day of ``bar_time``. Monday counts as 0 and January as 1."""
    day = utc_date("bar_time")
    angles = {
        "dayofweek": F.weekday(day) * math.tau / 7,
        "month": F.month(day) * math.tau / 12,
    }
    trig_functions = {"sin": F.sin, "cos": F.cos}
    return df.withColumns(
        {
            f"{unit}_{name}": func(angle)
            for unit, angle in angles.items()
            for name, func in trig_functions.items()
        }
    )
