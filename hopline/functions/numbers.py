"""Numeric parsing, validation and formatting. Unparseable strings become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept 'NaN', '1f', hexadecimal and padded strings, so validate the format first.
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    return F.when(is_finite(number), number)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with an optional sign and exponent as a finite double."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_grouped_decimal(text: Column) -> Column:
    """Parse a decimal number that may use commas as thousands separators."""
    return parse_decimal(F.translate(text, ",", ""))


def display_number(number: Column) -> Column:
    """Format a number with thousands separators and up to four decimal places; null becomes 'N/A'."""
    return F.coalesce(
        F.regexp_replace(F.format_number(number, 4), r"\.?0{1,4}\z", ""), F.lit("N/A")
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def pair_count(n: Column) -> Column:
    """Return the number of unordered pairs among ``n`` items, as a double to avoid overflow."""
    return n.cast("double") * (n - 1) / 2


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp a number to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(number < low, low).when(number > high, high).otherwise(number)
