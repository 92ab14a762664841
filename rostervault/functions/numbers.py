"""Ratios for reports, rounded half up from the exact quotient."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, when

KIB = 1024
MIB = 1024 * KIB


def _divide_to_two_decimals(numerator: Column, denominator: Column) -> Column:
    # Use integer arithmetic to round only once. With doubles, 1.005 would round to 1.0.
    return call_function("div", numerator * 200 + denominator, denominator * 2) / 100


def percent(part_col: str, total_col: str) -> Column:
    """Return 100 * part / total to two decimals, or 0 if the total is 0. May exceed 100."""
    scaled = col(part_col).cast("decimal(20,0)") * 100
    return when(
        col(total_col) > 0, _divide_to_two_decimals(scaled, col(total_col))
    ).otherwise(0.0)


def bytes_to_unit(size_col: str, unit: int) -> Column:
    """Convert a byte count to the given unit, rounded to two decimals."""
    return _divide_to_two_decimals(col(size_col).cast("decimal(20,0)"), lit(unit))


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum a count column over the rows matching ``condition``."""
    return F.sum(when(condition, col(value_col)).otherwise(0))
