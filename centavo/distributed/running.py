"""Running sums, minimums and maximums over groups of any size.

A window function sorts each group in a single task. This module samples the input to find groups
larger than an average partition and range-partitions them by sort key. Each range is aggregated
independently, then combined with the carryover from earlier ranges, which comes from a table with
one row per range. Rows are shuffled once, and the result does not depend on the sample.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from centavo.distributed.lookup import salt, get_shuffle_partitions

# Inputs up to this many rows are too small to benefit from range partitioning.
UNCUT_ROWS = 50_000

_SAMPLES_PER_TASK = 16
_MAX_SAMPLES = 2**14


@dataclass(frozen=True)
class Combiner:
    """An aggregate function and a null-safe function that merges two of its partial results."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


SUM = Combiner(F.sum, lambda left, right: F.coalesce(left + right, left, right))
MIN = Combiner(F.min, F.least)
MAX = Combiner(F.max, F.greatest)


def add_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    combiner: Combiner = SUM,
    inclusive: bool = True,
) -> DataFrame:
    """Add one column per measure with its running aggregate within the group.

    `order_by` is ascending with nulls first; negate a number to sort descending. Tied rows include
    each other. With `inclusive=False` only preceding rows count, and the order must have no ties.
    `df` is read several times, so materialize it if it is expensive to compute.
    """

    def build_window_columns(*keys: Column | str) -> dict[str, Column]:
        frame = _running_frame(Window.partitionBy(*keys).orderBy(*order_by), inclusive)
        return {
            name: combiner.aggregate(value).over(frame)
            for name, value in measures.items()
        }

    keyed = df.withColumn("_key", F.struct(*group_by, *order_by))
    boundaries = _sample_range_boundaries(keyed, group_by)
    if boundaries is None:
        return df.withColumns(build_window_columns(*group_by))

    ranged = _with_range_id(keyed, *boundaries)
    # Rows on a boundary get their result from the carryover table alone, so they can be salted.
    # This distributes a large run of ties across tasks.
    boundary_salt = F.when(
        _is_on_boundary(), salt(get_shuffle_partitions(df.sparkSession))
    )
    partials = ranged.withColumn("_salt", boundary_salt).withColumns(
        build_window_columns("_range", "_salt", *group_by)
    )

    before = F.col("_before")
    at_boundary = F.col("_through") if inclusive else before
    results = {
        name: F.when(_is_on_boundary(), at_boundary[name]).otherwise(
            combiner.merge(before[name], F.col(name))
        )
        for name in measures
    }
    carryover = F.broadcast(
        _compute_range_carryover(ranged, group_by, measures, combiner)
    )
    return (
        partials.withColumn("_group", _group(group_by))
        .join(carryover, ["_range", "_group"], "left")
        .select(*df.columns, *(value.alias(name) for name, value in results.items()))
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1. The order must have no ties."""
    return add_running_aggregates(df, [], order_by, {output_col: F.lit(1)})


def _running_frame(window: WindowSpec, inclusive: bool) -> WindowSpec:
    if inclusive:
        return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _group(group_by: Sequence[str]) -> Column:
    """Combine the grouping columns into a single null-safe join key."""
    return F.struct(F.lit(0), *group_by)


def _is_on_boundary() -> Column:
    return F.col("_range") % 2 == 1


def _sample_range_boundaries(
    keyed: DataFrame, group_by: Sequence[str]
) -> tuple[Column, int] | None:
    """Return a sorted array of `_key`s sampled from skewed groups and its length, or None."""
    spark, n_rows = keyed.sparkSession, keyed.count()
    if n_rows <= UNCUT_ROWS:
        return None
    n_partitions = get_shuffle_partitions(spark)
    sample_size = min(_SAMPLES_PER_TASK * n_partitions, _MAX_SAMPLES, n_rows)
    sampled = (
        keyed.select(*group_by, "_key")
        .sample(sample_size / n_rows, seed=0)
        .limit(2 * sample_size)
        .groupBy(*group_by)
        .agg(F.count("*").alias("_sampled"), F.collect_set("_key").alias("_keys"))
        .filter(F.col("_sampled") > sample_size / n_partitions)
        .agg(F.sort_array(F.flatten(F.collect_list("_keys"))).alias("cuts"))
    )
    boundaries = sampled.toArrow()
    n_boundaries = len(boundaries["cuts"][0])
    return (
        (spark.createDataFrame(boundaries, sampled.schema).scalar(), n_boundaries)
        if n_boundaries
        else None
    )


def _with_range_id(
    keyed: DataFrame, boundaries: Column, n_boundaries: int
) -> DataFrame:
    """Add a `_range` ID that increases with `_key`: odd on a boundary, even otherwise."""
    key, position = F.col("_key"), F.col("_passed")
    # Binary search for the number of boundaries at or below the key, one projection per step.
    df = keyed.withColumn("_passed", F.lit(0))
    for bit in reversed(range(n_boundaries.bit_length())):
        should_advance = F.get(boundaries, position + 2**bit - 1) <= key
        df = df.withColumn(
            "_passed", position + F.when(should_advance, 2**bit).otherwise(0)
        )
    is_boundary = F.get(boundaries, position - 1).eqNullSafe(key)
    return df.withColumn("_range", 2 * position - is_boundary.cast("int"))


def _compute_range_carryover(
    ranged: DataFrame,
    group_by: Sequence[str],
    measures: Mapping[str, Column],
    combiner: Combiner,
) -> DataFrame:
    """Compute each group's running aggregates `_before` and `_through` each of its ranges.

    A group's first range is omitted unless it is a boundary. Only one group can span a boundary,
    so there are at most two rows per boundary, and the sample size limits the number of boundaries.
    """
    range_window = Window.partitionBy("_group").orderBy("_range")

    def build_running_struct(inclusive: bool) -> Column:
        frame = _running_frame(range_window, inclusive)
        return F.struct(
            *(combiner.aggregate(name).over(frame).alias(name) for name in measures)
        )

    return (
        ranged.groupBy(*group_by, "_range")
        .agg(
            *(combiner.aggregate(value).alias(name) for name, value in measures.items())
        )
        .withColumn("_group", _group(group_by))
        .select(
            "_group",
            "_range",
            build_running_struct(False).alias("_before"),
            build_running_struct(True).alias("_through"),
            F.row_number().over(range_window).alias("_place"),
        )
        .filter(_is_on_boundary() | (F.col("_place") > 1))
    )
