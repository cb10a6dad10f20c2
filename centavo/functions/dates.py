"""Date, month and time-of-day expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from centavo.functions.records import WHITESPACE_PATTERN
from centavo.schemas import TIMESTAMP_NTZ

_DAY_FIRST_DATE_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"
_TIME_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?\z"


def parse_date(text: Column) -> Column:
    """Parse a zero-padded `dd/MM/yyyy` date; null if invalid or before year 1."""
    iso = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(text.rlike(_DAY_FIRST_DATE_PATTERN), iso.try_cast("date"))


def parse_date_leniently(text: Column) -> Column:
    """Like `parse_date`, but also accept `dd.MM.yyyy`, `yyyy-MM-dd` and surrounding whitespace."""
    trimmed = F.regexp_extract(
        text, rf"\A{WHITESPACE_PATTERN}([0-9./-]{{10}}){WHITESPACE_PATTERN}\z", 1
    )
    normalized = F.regexp_replace(trimmed, r"(..)\.(..)\.(....)", "$1/$2/$3")
    return parse_date(F.regexp_replace(normalized, "(....)-(..)-(..)", "$3/$2/$1"))


def format_date(date: Column) -> Column:
    """Format a date as `dd/MM/yyyy`."""
    iso, slash = date.cast("string"), F.lit("/")
    return F.concat(iso.substr(9, 2), slash, iso.substr(6, 2), slash, iso.substr(1, 4))


def month_key(date: Column) -> Column:
    """Return the date's month as `yyyy-MM`."""
    return F.substring_index(date.cast("string"), "-", 2)


def month_index(month: Column) -> Column:
    """Convert a `yyyy-MM` month to an integer index in which consecutive months differ by one."""
    return (
        F.substring_index(month, "-", 1).cast("int") * 12
        + month.substr(-2, 2).cast("int")
        - 1
    )


def hour_of(time: Column) -> Column:
    """Return the integer before the first colon, or null. Not range-checked: `25:00` gives 25."""
    hour = F.substring_index(time, ":", 1)
    # The cast trims whitespace as intended, but would also trim DEL, so reject that explicitly.
    return F.when(~hour.contains("\x7f"), hour.try_cast("int"))


def minute_of_day(time: Column) -> Column:
    """Convert an `H:mm` or `HH:mm[:ss]` time to minutes since midnight; null if invalid."""
    hour = F.substring_index(time, ":", 1).try_cast("int")
    minute = F.substring_index(time, ":", 2).substr(-2, 2).try_cast("int")
    return F.when(time.rlike(_TIME_PATTERN), hour * 60 + minute)


def add_minutes(start: Column, minutes: Column | int) -> Column:
    """Add minutes to a timestamp or a date (at midnight), giving a timestamp without time zone."""
    return start.cast(TIMESTAMP_NTZ) + F.make_dt_interval(mins=F.lit(minutes))
