"""Numeric parsing and casting helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's cast, which also accepts 'NaN', 'Infinity', '1d' and hexadecimal numbers.
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def is_decimal(text: Column) -> Column:
    """Check whether ``text`` is a decimal number, ignoring leading and trailing spaces. Return false for null."""
    return F.coalesce(text.rlike(_DECIMAL_PATTERN), F.lit(False))


def decimal_number(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is not a decimal number."""
    return F.when(is_decimal(text), text.try_cast("double"))


def whole_seconds(seconds: Column) -> Column:
    """Floor fractional epoch seconds to a bigint, returning null on overflow."""
    return F.when(F.abs(seconds) < 2.0**63, F.floor(seconds))


def checked_int(count: Column) -> Column:
    """Cast a count to int, failing the job on overflow even with ANSI mode off, where a plain cast would wrap."""
    overflow_error = F.raise_error(
        F.concat(F.lit("count overflows int: "), count.cast("string"))
    )
    return F.when(count > 2**31 - 1, overflow_error).otherwise(count.try_cast("int"))
