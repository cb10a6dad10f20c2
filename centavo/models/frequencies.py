"""Frequency tables for count-based models, stored as DataFrames and applied with joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.distributed.lookup import Lookup, lookup
from centavo.distributed.materialize import materialize

# Maps a grouping name to its group-by columns. Each distinct combination of values is a cell.
Groupings = Mapping[str, Sequence[str]]


def cell_key(grouping: str, columns: Sequence[str]) -> Column:
    """Hash the grouping name and column values into a cell key, treating null as a value."""
    return F.xxhash64(
        F.lit(grouping), *columns, *(F.col(column).isNull() for column in columns)
    )


def explode_cells(groupings: Groupings) -> Column:
    """Explode each row into one row per grouping, with its name (`division`) and `cell` key."""
    cells = (
        F.struct(F.lit(name).alias("division"), cell_key(name, columns).alias("cell"))
        for name, columns in groupings.items()
    )
    return F.inline(F.array(*cells))


def tally(
    df: DataFrame, groupings: Groupings, measure: Column, *extra_keys: str
) -> DataFrame:
    """Aggregate `measure` for every cell of every grouping in a single pass."""
    exploded = df.select("*", explode_cells(groupings))
    return exploded.groupBy("division", "cell", *extra_keys).agg(measure.alias("tally"))


class FrequencyTable:
    """A lookup table of precomputed frequencies to join to new rows."""

    def __init__(self, frequencies: DataFrame, groupings: Groupings):
        def build_lookup(df: DataFrame) -> Lookup:
            return Lookup.of(df.drop("division"), ["cell"])

        self._divisions = groupings
        full_lookup = build_lookup(frequencies)
        # Even if the full table is too large to broadcast, most individual groupings still fit.
        self._lookups = [
            (
                full_lookup
                if full_lookup.fits_broadcast
                else build_lookup(frequencies.filter(F.col("division") == name))
            )
            for name in groupings
        ]

    def attach(self, df: DataFrame) -> DataFrame:
        """Add a column per grouping with the frequency of the row's cell, or null if unseen.

        Tables too large to broadcast are joined to the distinct inputs only, so `df` itself is
        shuffled at most once.
        """
        if all(table.fits_broadcast for table in self._lookups):
            return self._join_each(df)
        input_columns = sorted(
            {column for columns in self._divisions.values() for column in columns}
        )
        keyed = df.withColumn("inputs", cell_key("inputs", input_columns))
        distinct_inputs = materialize(keyed.select("inputs", *input_columns).distinct())
        return lookup(
            keyed, self._join_each(distinct_inputs).drop(*input_columns), ["inputs"]
        ).drop("inputs")

    def _join_each(self, df: DataFrame) -> DataFrame:
        for (name, columns), table in zip(self._divisions.items(), self._lookups):
            joined = table.join(df.withColumn("cell", cell_key(name, columns)), "left")
            df = joined.withColumnRenamed("tally", name).drop("cell")
        return df
