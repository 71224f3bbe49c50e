"""Column expressions for handling non-finite values and parsing numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A standard deviation below this is floating-point noise, so the column is treated as constant.
CONSTANT_STD_THRESHOLD = 1e-12

# ASCII digits with an optional sign, decimal point and exponent.
# A plain cast would also accept "NaN", "inf", "1d" and hexadecimal floats.
_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinite values (Spark orders NaN above infinity), and null for null."""
    return F.abs(value) < math.inf


def all_finite(*column_names: str) -> Column:
    """Return true where all the given columns are finite. The result is never null."""
    return F.expr(
        " AND ".join(
            f"{name} IS NOT NULL AND abs({name}) < double('inf')"
            for name in column_names
        )
    )


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    column = F.col(value) if isinstance(value, str) else value
    return F.when(is_finite(column), column)


def finite_sql(expression: str) -> str:
    """Return the equivalent of :func:`finite` as a SQL expression string."""
    return f"IF(abs({expression}) < double('inf'), {expression}, NULL)"


def read_number(text: Column) -> Column:
    """Parse ``text`` as a double, ignoring surrounding spaces. Malformed and non-finite values become null."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite(text.try_cast("double")))


def root_mean_square(value: Column | str) -> Column:
    """Aggregate function: return the root mean square of the non-null values."""
    return finite(F.sqrt(F.avg(F.pow(value, 2))))
