"""Display formatting for dashboard values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from centavo.schemas import TOTAL


def round_to_cents(value: Column) -> Column:
    """Round a double to cents using its exact binary value, with exact ties rounded to even.

    `bround` uses the double's shortest decimal representation, so it would treat 2.675 as a tie.
    """
    fraction = value % 1
    integer_part = F.coalesce(
        (value - fraction).try_cast("long").cast(TOTAL), value.cast(TOTAL)
    )
    return (integer_part + F.format_number(fraction, 2).cast(TOTAL)).cast(TOTAL)


def format_currency(amount: Column) -> Column:
    """Format a decimal amount as currency, e.g. `R$ 1,234.50` or `R$ -0.25`."""
    return F.concat(F.lit("R$ "), F.format_number(amount, 2))


def format_hour(hour: Column) -> Column:
    """Format an hour without zero padding, e.g. `9:00h`."""
    return F.concat(hour.cast("string"), F.lit(":00h"))
