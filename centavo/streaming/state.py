"""State store configuration. Spark pins it in the checkpoint when a query first starts."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import SparkSession

STATE_STORES_CONF = "spark.centavo.stateStores"

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
# With dynamic allocation, a cluster may have very few cores when a query starts.
_MIN_CORES = 8
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_small_state_conf(spark: SparkSession) -> AbstractContextManager:
    """Use at most one state store per core for subtotals, since each batch commits every store.

    Set `STATE_STORES_CONF` to override the count if the cluster is expected to scale up.
    """
    n_cores = max(spark.sparkContext.defaultParallelism, _MIN_CORES)
    n_stores = spark.conf.get(STATE_STORES_CONF, None) or min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)), n_cores
    )
    return _override_conf(spark, {_SHUFFLE_PARTITIONS_CONF: n_stores})


def use_large_state_conf(spark: SparkSession) -> AbstractContextManager:
    """Use RocksDB for state that grows with input volume, unless a provider is already set."""
    return _override_conf(
        spark,
        {key: spark.conf.get(key, value) for key, value in _ROCKSDB_SETTINGS.items()},
    )


@contextmanager
def _override_conf(
    spark: SparkSession, values: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session config. Queries started in the block keep their own copy."""
    with ExitStack() as cleanup:
        for key, value in values.items():
            if (original_value := spark.conf.get(key, None)) is None:
                cleanup.callback(spark.conf.unset, key)
            else:
                cleanup.callback(spark.conf.set, key, original_value)
            spark.conf.set(key, value)
        yield
