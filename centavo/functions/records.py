"""Split text lines into fields and join fields into lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero or more spaces or control characters.
WHITESPACE_PATTERN = r"[\x00-\x20]*+"

FEED_SEPARATOR = ";"

_BYTE_ORDER_MARK = "\ufeff"
# Starts with a Unicode noncharacter, which should never appear in real input.
_ESCAPE_PREFIX = "\ufdd0packed:"

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CSV_FIELD_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN})?+[^,]*+)'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces and control characters."""
    return line.rlike(rf"\A{WHITESPACE_PATTERN}\z")


def escape_line(text: Column) -> Column:
    """Escape text so it can be stored as a single line of a file; `unescape_line` reverses this.

    Most text is unchanged. Text that contains a line break, or starts with a byte-order mark or
    the escape prefix, is percent-encoded and marked with the escape prefix.
    """
    needs_escape = text.contains("\n") | text.contains("\r")
    needs_escape |= text.startswith(_BYTE_ORDER_MARK) | text.startswith(_ESCAPE_PREFIX)
    return F.when(
        needs_escape, F.concat(F.lit(_ESCAPE_PREFIX), F.url_encode(text))
    ).otherwise(text)


def unescape_line(line: Column) -> Column:
    """Decode a line escaped by `escape_line`. Other lines are returned unchanged."""
    encoded = F.substr(line, F.lit(len(_ESCAPE_PREFIX) + 1))
    return F.coalesce(
        F.when(line.startswith(_ESCAPE_PREFIX), F.try_url_decode(encoded)), line
    )


def split_feed_line(line: Column) -> Column:
    """Split a feed line on every `;`, treating quotes as literal characters."""
    return F.split(line, FEED_SEPARATOR)


def join_feed_fields(fields: Column) -> Column:
    """Join an array of fields into a feed line. Nulls become empty fields to preserve positions."""
    return F.array_join(fields, FEED_SEPARATOR, "")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into any number of fields, keeping their quotes; see `unquote`.

    Spark's CSV tokenizer keeps the quotes in a field like `"ab"cd` and drops the trailing space in
    `"ab" `. Such malformed lines are common in deliveries, so an explicit regex is used instead.
    """
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )


def unquote(field: Column) -> Column:
    """Remove CSV quoting from a field.

    A quoted field extends to its closing quote or the end of the line. Doubled quotes inside it
    are unescaped, and any text after the closing quote is appended unchanged.
    """
    to_next_quote = F.substring_index(F.substr(field, F.lit(2)), '"', 1)
    content = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return (
        F.when(~field.startswith('"'), field)
        .when(F.octet_length(to_next_quote) + 2 >= F.octet_length(field), to_next_quote)
        .otherwise(F.concat(content, suffix))
    )
