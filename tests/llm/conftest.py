"""Spark settings that make small corpora exercise the same code paths as large ones."""

import pytest

_MULTI_PARTITION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}


@pytest.fixture
def as_at_scale(spark):
    """Disable automatic broadcast joins and use multiple partitions and Arrow batches."""
    original_conf = {key: spark.conf.get(key) for key in _MULTI_PARTITION_CONF}
    for key, value in _MULTI_PARTITION_CONF.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)
