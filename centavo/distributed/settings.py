"""Spark session settings scoped to a single step of a job."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, bool | int]
) -> Iterator[None]:
    """Temporarily apply `settings`, without overriding any already set on the session."""
    with ExitStack() as stack:
        for key, value in settings.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield
