"""Numeric helpers with no built-in Spark equivalent."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: str) -> Column:
    """Check that a double is not null, NaN or infinite. Spark orders NaN above infinity."""
    return F.expr(f"({value}) IS NOT NULL AND abs({value}) < double('inf')")


def floor_div(dividend: str, divisor: str | int) -> Column:
    """Divide by a positive integer, rounding towards negative infinity. Exact for every BIGINT."""
    return F.expr(f"({dividend}) DIV ({divisor}) - int(({dividend}) % ({divisor}) < 0)")
