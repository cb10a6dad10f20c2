"""Institution name normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese accented letters and their ASCII equivalents.
_ACCENTED = "áàâãéêíóôõúüç"
_UNACCENTED = "aaaaeeiooouuc"


def fold_name(name: Column) -> Column:
    """Lowercase a name, strip Portuguese accents and combining marks, and normalize whitespace."""
    without_marks = F.regexp_replace(F.lower(name), r"[\u0300-\u036F]", "")
    unaccented = F.translate(without_marks, _ACCENTED, _UNACCENTED)
    return F.trim(F.regexp_replace(unaccented, r"[ \t\r\n\u00A0]+", " "))
