"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import create_dataframe

# Names the operators use for internal columns, plus some that need special quoting.
CONFLICTING_COLUMNS = "key Serial _salt _shelved0 _site spans cut of measured dom best a.b c`d count".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00",
    "İSTANBUL ΣΊΣΥΦΟΣ Straße é 😀 日本語",
    "no break em\x0bvertical\x0cfeed\x1cseparator\x85next",
    " leading and trailing \n",
    "y" * 5000,
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return create_dataframe(spark, StructType.fromDDL(schema), rows)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` pairs."""
    return table(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns with conflict-prone names, each holding its own name as its value."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *extra_names])
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    """Assert that the default columns added by `with_conflicting_columns` are present and unchanged."""
    columns = result.toArrow().to_pydict()
    assert all(set(columns[name]) == {name} for name in CONFLICTING_COLUMNS)


def generate_text(seed: object, n_words: int, vocab_size: int = 100_000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    return " ".join(
        f"w{n}" for n in random.Random(str(seed)).choices(range(vocab_size), k=n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in the text."""
    words = text.split(" ")
    for position in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
