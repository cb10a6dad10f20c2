"""Helpers for running Python functions on executors over size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import centavo
from centavo.sources import folders
from centavo.sources.scratch import get_checkpoint_folder

Columns = Mapping[str, np.ndarray | pa.Array | list]

# A task's intermediate arrays use about 20 times as much memory as its input text.
_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", str(4 * 2**20))

_initialized_contexts: WeakSet = WeakSet()


def with_arrow_column(
    df: DataFrame,
    name: str,
    return_type: str,
    func: Callable[..., pa.Array],
    *inputs: Column | str,
) -> DataFrame:
    """Add a column by applying `func` to `inputs` as an Arrow UDF. Other columns stay in the JVM."""
    _prepare_session(df.sparkSession)

    def apply_func(*columns: pa.Array) -> pa.Array:
        _share_allocator()
        return func(*columns)

    # Mark the UDF nondeterministic so the optimizer does not repeat it in each filter on its result.
    return df.withColumn(
        name, F.arrow_udf(apply_func, return_type).asNondeterministic()(*inputs)
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each Arrow batch and return the resulting rows."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to an iterator over each partition's non-empty Arrow batches."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _share_allocator()
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release this process's unused memory to the OS so it does not count against the executor."""
    pa.system_memory_pool().release_unused()


def _share_allocator() -> None:
    """Share an allocator between Arrow and NumPy so a worker does not retain both memory peaks."""
    pa.set_memory_pool(pa.system_memory_pool())


def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset, and distribute this package to the executors."""
    if spark.conf.get(_BATCH_BYTES_CONF[0], None) is None:
        spark.conf.set(*_BATCH_BYTES_CONF)
    if spark.sparkContext not in _initialized_contexts:
        path = f"{get_checkpoint_folder(spark).rstrip('/')}/{folders.unique_name('centavo')}.zip"
        folders.write_bytes(spark, path, _zip_package())
        folders.remove_on_exit(spark, path)
        spark.sparkContext.addPyFile(path)
        _initialized_contexts.add(spark.sparkContext)


def _zip_package() -> bytes:
    package_dir = Path(centavo.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()
