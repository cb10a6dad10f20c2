"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from centavo.schemas import TOTAL


def sum_where(condition: Column, measure: str) -> Column:
    """Sum `measure` over the rows matching `condition`, counting other rows as 0."""
    return F.sum(F.when(condition, F.col(measure)).otherwise(0))


def weighted_total(weight: Column) -> Column:
    """Compute the exact sum of `valor`, counting each row `weight` times."""
    return F.sum((F.col("valor") * weight.cast("decimal(19,0)")).cast(TOTAL))
