"""Expressions for parsing numbers from untrusted text and for exact arithmetic."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nullif,
    rint,
    to_json,
    when,
)

# Match plain decimal numbers only. Spark's cast also accepts '22f', '0x1p3' and 'inf'.
_NUMBER_PATTERN = r"^\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*$"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null; Spark orders NaN above every threshold."""
    return when(F.abs(value) <= sys.float_info.max, value)


def parse_double(text: Column) -> Column:
    """Parse a decimal string as a double, returning null for invalid input."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse an integer string such as '8' or '8.0' without an intermediate cast to double."""
    decimal_value = text.try_cast("decimal(38,19)")
    return coalesce(
        text.try_cast("bigint"),
        when(decimal_value % 1 == 0, decimal_value.try_cast("bigint")),
    )


def parse_variant_number(value: Column) -> Column:
    """Return the number in a variant, or null if it holds another JSON type, such as "20"."""
    return finite_or_null(to_json(value).try_cast("double"))


def to_cents(amount_column: str) -> Column:
    """Convert a rounded amount to whole cents, which sum exactly as doubles up to 2**53."""
    return rint(col(amount_column) * 100)


def sum_money(amount_column: str) -> Column:
    """Sum amounts in whole cents, so that the total does not depend on row order."""
    return F.sum(to_cents(amount_column)) / 100


def rounded_ratio(total: Column, count: Column) -> Column:
    """Divide an exact total by a count, rounding once, half away from zero, to one decimal."""
    tenths = call_function("div", F.abs(total) * 20 + count, nullif(count * 2, lit(0)))
    return when(total < 0, -tenths).otherwise(tenths) / 10


def rounded_mean(integer_column: str) -> Column:
    """Aggregate an integer column to its exact mean, rounded to one decimal."""
    return rounded_ratio(F.sum(integer_column), F.count(integer_column))
