"""Numeric parsing of untrusted strings, and sums that don't depend on row order.

Spark's casts alone are too lenient here: they accept ``1f``, ``NaN`` and tab-padded strings as numbers.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions import ColumnOrName, as_column
from salesmart.functions.text import empty_to_null

_INTEGER_AND_FRACTION = r"^ *([+-]?\d++)(?:\.\d*+)? *\z"
_WHOLE_NUMBER = r"^ *([+-]?\d++)(?:\.0*+)? *\z"
_DECIMAL_NUMBER = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"

MONEY_TYPE = "decimal(38,4)"

# Up to 1e14 amounts below this threshold can be summed without overflowing the decimal type.
_LARGE_AMOUNT_THRESHOLD = 1e20


def is_number(text: ColumnOrName) -> Column:
    """Check whether the string is a decimal number of any size, with optional sign, exponent and surrounding spaces."""
    return F.regexp_like(text, F.lit(_DECIMAL_NUMBER))


def finite_or_null(number: ColumnOrName) -> Column:
    return F.when(F.abs(number) < float("inf"), as_column(number))


def parse_integer(text: ColumnOrName, type_name: str = "bigint") -> Column:
    """Parse an integer, truncating any fraction, so ``3.7`` becomes 3. Return null on overflow."""
    return _extract_digits(text, _INTEGER_AND_FRACTION).try_cast(type_name)


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer. Unlike :func:`parse_integer`, return null if the fraction is non-zero."""
    return _extract_digits(text, _WHOLE_NUMBER).try_cast("bigint")


def parse_double(text: ColumnOrName) -> Column:
    """Parse a double, returning null for invalid or non-finite values."""
    return F.when(is_number(text), finite_or_null(as_column(text).try_cast("double")))


def parse_decimal(text: ColumnOrName, type_name: str) -> Column:
    """Parse a decimal directly from the string, rounding half away from zero. Return null on overflow."""
    # Parsing as a double first filters out extreme exponents, which decimal rounding would expand digit by digit.
    is_zero = parse_double(text) == 0
    return F.when(is_zero, "0").when(~is_zero, as_column(text)).try_cast(type_name)


def parse_number(text: ColumnOrName, type_name: str) -> Column:
    """Dispatch to the parser for the target type: ``double``, ``decimal(p,s)`` or an integer type."""
    if type_name == "double":
        return parse_double(text)
    if type_name.startswith("decimal"):
        return parse_decimal(text, type_name)
    return parse_integer(text, type_name)


def clip_lower(number: ColumnOrName, lower_bound: float) -> Column:
    """Clip values to a lower bound. Unlike ``greatest``, this preserves nulls."""
    number = as_column(number)
    return F.when(number < lower_bound, lower_bound).otherwise(number)


def number_array(values: Iterable, type_name: str) -> Column:
    """Build an array column from one or more numbers, encoded as a single literal regardless of their count."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{type_name}>")


def total(number: ColumnOrName) -> Column:
    """Sum the column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(number), F.lit(0))


def exact_sum(
    amount: ColumnOrName, rounded_amount: ColumnOrName | None = None
) -> Column:
    """Sum finite amounts, each rounded to four decimal places, into a struct that compares and sorts by the sum.

    The ``amount`` field is the total as a double: ``exact``, the decimal sum of amounts below 1e20 in magnitude, plus
    ``huge``, the floating-point sum of the rest. Pass ``rounded_amount`` when the source is more precise than a double.
    """
    amount = as_column(amount)
    is_large = F.abs(amount) >= _LARGE_AMOUNT_THRESHOLD
    decimal_sum = total(
        F.when(
            ~is_large,
            (
                amount.cast(MONEY_TYPE)
                if rounded_amount is None
                else as_column(rounded_amount)
            ),
        )
    )
    return make_sum_struct(decimal_sum, total(F.when(is_large, amount)))


def make_sum_struct(decimal_sum: Column, large_sum: Column | float = 0.0) -> Column:
    """Build a struct in the format returned by :func:`exact_sum`."""
    decimal_sum = decimal_sum.cast(MONEY_TYPE)
    large_sum = F.lit(large_sum).cast("double")
    return F.struct(
        (decimal_sum.cast("double") + large_sum).alias("amount"),
        decimal_sum.alias("exact"),
        large_sum.alias("huge"),
    )


def _extract_digits(text: ColumnOrName, pattern: str) -> Column:
    """Extract the first group, or null without a match. Casting an empty string throws inside Spark, which is slow."""
    return empty_to_null(F.regexp_extract(text, pattern, 1))
