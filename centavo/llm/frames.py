"""Shared DataFrame helpers for passthrough columns, unique row keys and materialization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.distributed.lookup import Lookup
from centavo.distributed.materialize import materialize
from centavo.distributed.running import add_row_numbers
from centavo.llm.sieve import join_with_bloom_filter


def alias_passthrough_columns(table: DataFrame, *required_cols: str) -> DataFrame:
    """Alias all columns except `required_cols` to avoid name collisions with internal columns."""
    names = [name.lower() for name in table.columns]
    if missing := set(required_cols) - set(names):
        raise ValueError(f"the table lacks the columns {sorted(missing)}")
    required_by_index = {names.index(name): name for name in required_cols}
    return table.toDF(
        *(
            required_by_index.get(index, f"_shelved{index}")
            for index in range(len(names))
        )
    )


def restore_passthrough_columns(
    rows: DataFrame, table: DataFrame, /, **result_cols: Column
) -> DataFrame:
    """Restore the columns of `table` and add `result_cols`, replacing columns of the same name."""
    available_cols = set(rows.columns)
    names = [name.lower() for name in table.columns]
    restored_cols = []
    for index, name in enumerate(table.columns):
        if names[index] not in result_cols:
            temp_name = f"_shelved{index}"
            restored_cols.append(
                F.col(temp_name if temp_name in available_cols else name).alias(name)
            )
        elif names.index(names[index]) == index:
            restored_cols.append(result_cols[names[index]].alias(names[index]))
    new_cols = [
        value.alias(name) for name, value in result_cols.items() if name not in names
    ]
    return rows.select(*restored_cols, *new_cols)


def keyed(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns and add a unique `key` that increases with the integer `doc_id`.

    If all IDs are unique and non-null, they are used as keys. Otherwise the rows are numbered and
    materialized, with null IDs first and ties broken by a hash of the text.
    """
    rows = alias_passthrough_columns(docs, "doc_id", "text")
    id_counts = rows.groupBy("doc_id").count()
    if not id_counts.filter((F.col("count") > 1) | F.col("doc_id").isNull()).count():
        return rows.withColumn("key", F.col("doc_id").cast("long"))
    materialized = materialize(
        rows.withColumn("serial", F.monotonically_increasing_id())
    )
    numbered = add_row_numbers(
        materialized, ["doc_id", F.xxhash64("text"), "serial"], "key"
    )
    return materialize_and_clean_shuffle(numbered.drop("serial"))


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize the result of a large shuffle and trigger cleanup of its shuffle files.

    Spark retains these files until the next driver JVM garbage collection, which can be up to
    30 minutes later.
    """
    materialized = materialize(rows)
    rows.sparkSession._jvm.System.gc()
    return materialized


def attach(
    rows: DataFrame,
    lookup_table: DataFrame,
    how: str = "inner",
    join_keys: Sequence[str] = ("key",),
) -> DataFrame:
    """Join a materialized lookup table to `rows`, assuming the join keys are not skewed."""
    return Lookup.of(lookup_table, join_keys).join(rows, how, ways=F.lit(1))


def filter_kept_rows(
    rows: DataFrame, keep_flags: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return the keyed `rows` marked as `kept` in `keep_flags`, with the columns of `docs`."""
    dropped_keys = materialize_and_clean_shuffle(
        keep_flags.filter(~F.col("kept")).select("key")
    )
    return restore_passthrough_columns(
        join_with_bloom_filter(rows, dropped_keys, "anti"), docs
    )


def sorted_contains(values: Column, target: Column) -> Column:
    """Binary-search an ascending array for `target`. Return false if either input is null."""

    def advance_index(index: Column, bit: Column) -> Column:
        next_index = index + F.pow(2, bit).cast("int")
        return F.when(F.get(values, next_index) <= target, next_index).otherwise(index)

    bits = F.sequence(F.log2(F.size(values)).cast("int"), F.lit(0))
    return (
        F.get(values, F.aggregate(bits, F.lit(0), advance_index)) == target
    ).eqNullSafe(True)


def text_or_empty(name: str = "text") -> Column:
    """Return the named text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))
