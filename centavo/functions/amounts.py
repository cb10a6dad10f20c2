"""Parsing and arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from centavo.functions.records import WHITESPACE_PATTERN
from centavo.schemas import AMOUNT

_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_DECIMAL_PATTERN = rf"\A{WHITESPACE_PATTERN}{_NUMBER_PATTERN}{WHITESPACE_PATTERN}\z"
_SCIENTIFIC_PATTERN = (
    rf"\A{WHITESPACE_PATTERN}{_NUMBER_PATTERN}[eE][+-]?[0-9]++{WHITESPACE_PATTERN}\z"
)
_MISPLACED_DOT_PATTERN = r",[^.]*+\.|\.(?![0-9]{3}(?![0-9]))"
_DECIMAL_COMMA_PATTERN = r"\A[^,]*+,[^,.]*+\z"
_CURRENCY_SIGN_PATTERN = rf"\A{WHITESPACE_PATTERN}R\$"


def parse_amount(text: Column) -> Column:
    """Parse a decimal, rounding half away from zero to cents; null if invalid or out of range."""
    amount = text.try_cast(AMOUNT)
    # Check the magnitude first: rescaling a decimal like 1e-999999999 would exhaust task resources.
    magnitude = F.abs(text.try_cast("double"))
    scientific = F.when(magnitude < 0.001, F.lit(0).cast(AMOUNT)).when(
        magnitude < 1e17, amount
    )
    return F.when(text.rlike(_DECIMAL_PATTERN), amount).when(
        text.rlike(_SCIENTIFIC_PATTERN), scientific
    )


def parse_amount_leniently(text: Column) -> Column:
    """Like `parse_amount`, but accept an `R$` prefix and one decimal comma with no dot after it."""
    stripped = F.regexp_replace(text, _CURRENCY_SIGN_PATTERN, "")
    has_decimal_comma = stripped.rlike(_DECIMAL_COMMA_PATTERN)
    return parse_amount(
        F.when(has_decimal_comma, normalize_brazilian(stripped)).otherwise(stripped)
    )


def normalize_brazilian(text: Column) -> Column:
    """Remove dots and replace commas with decimal points: `1.200,50` becomes `1200.50`.

    The rule is unconditional, so `1200.50` becomes `120050`. Apply it once, to CSV fields only.
    """
    return F.replace(F.replace(text, F.lit("."), F.lit("")), F.lit(","), F.lit("."))


def has_misplaced_dot(text: Column) -> Column:
    """Check whether a Brazilian-format amount has a dot that cannot be a thousands separator."""
    return text.rlike(_MISPLACED_DOT_PATTERN)


def cents(amount: Column) -> Column:
    """Convert an amount to integer cents."""
    return (amount * 100).cast("long")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def amount_bucket(amount: Column, buckets_per_log_unit: int) -> Column:
    """Return the amount's bucket on a signed log scale. The mapping is non-decreasing.

    Amounts are below 10^16 in magnitude, giving fewer than `75 * buckets_per_log_unit` buckets.
    """
    value = amount.cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * buckets_per_log_unit).cast(
        "int"
    )
