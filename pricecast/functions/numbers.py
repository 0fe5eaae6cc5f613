"""Column expressions for prices, error metrics and strict number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a decimal literal. Possessive quantifiers keep matching linear on very long fields.
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def mid_price(high_col: str = "high_price", low_col: str = "low_price") -> Column:
    """Return the midpoint of a candle's high and low, or null if either is null."""
    return (F.col(high_col) + F.col(low_col)) / 2


def price_change(end_col: str = "close_price", start_col: str = "open_price") -> Column:
    """Return the difference between two prices, by default close minus open."""
    return F.col(end_col) - F.col(start_col)


def root_mean_square(error: Column) -> Column:
    """Aggregate the non-null errors into their root mean square."""
    return F.sqrt(F.avg(error * error))


def finite_or_null(number: Column) -> Column:
    """Replace non-finite values with null. A decimal such as 1e999 overflows to infinity when cast."""
    return F.when(F.abs(number) < float("inf"), number)


def is_decimal(text: Column) -> Column:
    """Check whether all of `text` is a decimal literal that casts to a finite double."""
    return (
        text.rlike(rf"\A{DECIMAL_PATTERN}\z")
        & finite_or_null(text.try_cast("double")).isNotNull()
    )
