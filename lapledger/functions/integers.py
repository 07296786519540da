"""Integer arithmetic that is exact over the full BIGINT range."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide by a positive integer without casting to double."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def to_whole_seconds(millis_col: str = "record_time") -> Column:
    """Truncate a non-negative race time in milliseconds to whole seconds. Times in the same second are tied."""
    return expr(f"{millis_col} div 1000")
