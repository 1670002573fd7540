"""Numeric expressions that return null on invalid input instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def whole_number(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse ASCII digits with an optional minus sign; null if the value overflows ``data_type``."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(data_type))


def decimal_number(text: Column) -> Column:
    """Parse an integer, optionally followed by a decimal point and digits, as a double."""
    return F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def first_number(text: Column) -> Column:
    """Extract the first sequence of ASCII digits as a bigint."""
    return F.regexp_extract(text, "[0-9]+", 0).try_cast("bigint")


def clip(number: Column, low: int, high: int) -> Column:
    """Clamp a number to the range ``[low, high]``, preserving nulls."""
    return F.when(number < low, low).when(number > high, high).otherwise(number)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half to even at three decimals."""
    return F.bround(F.try_divide(part * 100, total), 3)
