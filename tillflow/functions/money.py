"""Helpers for amounts and quantities. Money is stored as integer pence so that sums are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, regexp_extract, trim, when

from tillflow.functions.columns import ColumnOrName, column

DIGITS_PATTERN = r"\A[0-9]{1,18}\z"
POUNDS_PATTERN = r"\A *£?([0-9]{1,15}(?:\.[0-9]{1,2})?) *\z"

# Sources use 0, negative numbers and repeated nines as sentinels for missing values.
PLAUSIBLE_PENCE_RANGE = (1, 10_000_000)
PLAUSIBLE_QUANTITY_RANGE = (1, 998)


def is_plausible_amount(pence: ColumnOrName) -> Column:
    return column(pence).between(*PLAUSIBLE_PENCE_RANGE)


def is_plausible_quantity(quantity: ColumnOrName) -> Column:
    return column(quantity).between(*PLAUSIBLE_QUANTITY_RANGE)


def parse_digits(text: ColumnOrName) -> Column:
    """Parse 1 to 18 digits as a bigint. Return null for anything else, such as `POA` or a signed number."""
    text = column(text)
    return when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))


def parse_pounds(text: ColumnOrName) -> Column:
    """Parse pounds (optional pound sign, up to two decimal places) into exact pence. Return null if invalid."""
    return (
        regexp_extract(text, POUNDS_PATTERN, 1).try_cast("decimal(17,2)") * 100
    ).cast("bigint")


def null_if_zero(amount: Column) -> Column:
    """Replace a parsed amount of 0 with null."""
    return nullif(amount, lit(0))


def parse_scraped_price(text: ColumnOrName) -> Column:
    """Parse a scraped price into pence. Bare digits are treated as pence; pounds require a leading pound sign."""
    text = trim(text)
    return null_if_zero(
        when(text.startswith("£"), parse_pounds(text)).otherwise(parse_digits(text))
    )


def pounds_to_pence(pounds: ColumnOrName) -> Column:
    """Convert floating-point pounds to pence, rounding to the nearest penny. Return null for non-finite values."""
    return F.round(column(pounds) * 100).try_cast("bigint")


def to_decimal(number: ColumnOrName) -> Column:
    """Cast an integer to decimal to avoid overflow in products and sums."""
    return column(number).cast("decimal(20,0)")


def percent_of(pence: ColumnOrName, percent: int) -> Column:
    """Compute a percentage of an amount with exact arithmetic, truncating toward zero."""
    return (to_decimal(pence) * percent / 100).try_cast("bigint")


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide integral decimals and round to the nearest integer, ties away from zero. `divisor` must be positive."""
    numerator = F.abs(dividend) * 2 + divisor
    denominator = divisor * 2
    magnitude = (numerator - numerator % denominator) / denominator
    return when(dividend < 0, -magnitude).otherwise(magnitude)
