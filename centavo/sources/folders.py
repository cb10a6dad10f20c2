"""Folder and small-file utilities for any Spark file system: local, HDFS or object stores."""

import itertools
import time
import uuid
from collections.abc import Sequence
from contextlib import closing
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# By default, a file stream ignores new files dated more than a week before the newest one.
_ANY_AGE = "36500d"

# File systems that support atomic rename with overwrite.
_RENAMING_SCHEMES = ("hdfs", "viewfs", "webhdfs", "swebhdfs")

_THIS_RUN = uuid.uuid4().hex[:12]
_file_name_counter = itertools.count()


def create_file_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, regardless of their age."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_ANY_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def get_age(spark: SparkSession, path: str) -> timedelta:
    """Return the time since a file or folder was last modified."""
    fs, hadoop_path = _resolve_path(spark, path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime() / 1000
    return timedelta(seconds=time.time() - modified_at)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    fs, hadoop_path = _resolve_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file. Fails if the file already exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def replace_file_atomically(
    spark: SparkSession, path: str, head: bytes, parts: Sequence[str] = ()
) -> None:
    """Replace a file atomically, so that readers never see a partial write.

    Writes `head`, then appends each file in `parts`, skipping its copy of that header.
    """
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    fs, hadoop_path = _resolve_path(spark, path)
    scheme = fs.getUri().getScheme()
    if scheme == "file":
        # Use the raw file system: a checksum sidecar cannot be replaced in the same atomic step.
        fs = hadoop.fs.FileSystem.getLocal(hadoop_conf).getRawFileSystem()
    temp_path = hadoop.fs.Path(hadoop_path.getParent(), unique_name(".draft"))
    try:
        with closing(fs.create(temp_path, False)) as target:
            target.write(head)
            for part in parts:
                with closing(fs.open(hadoop.fs.Path(part))) as source:
                    source.readNBytes(len(head))
                    source.transferTo(target)
        if scheme == "file":
            if not fs.rename(temp_path, hadoop_path):
                raise OSError(f"cannot update {path}")
        elif scheme in _RENAMING_SCHEMES:
            options = spark.sparkContext._gateway.new_array(hadoop.fs.Options.Rename, 1)
            options[0] = hadoop.fs.Options.Rename.OVERWRITE
            file_context = hadoop.fs.FileContext.getFileContext(
                fs.getUri(), hadoop_conf
            )
            file_context.rename(temp_path, hadoop_path, options)
        else:
            # Object store uploads become visible only once they are complete.
            hadoop.fs.FileUtil.copy(
                fs, temp_path, fs, hadoop_path, False, True, hadoop_conf
            )
    finally:
        fs.delete(temp_path, False)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def unique_name(prefix: str) -> str:
    """Generate a unique file name tagged with the current run's ID."""
    return f"{prefix}-{_THIS_RUN}-{next(_file_name_counter)}"


def is_owned_by_run(path: str) -> bool:
    """Return whether a file or folder was named by `unique_name` in the current run."""
    return _THIS_RUN in path.rpartition("/")[2]


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder. Fails unless it was named by `unique_name` in the current run."""
    fs, hadoop_path = _resolve_owned_path(spark, path)
    fs.delete(hadoop_path, True)


def remove_child(spark: SparkSession, path: str) -> None:
    """Like `remove`, but for a direct child of a folder owned by the current run."""
    fs, _ = _resolve_owned_path(spark, path.rpartition("/")[0])
    fs.delete(_resolve_path(spark, path)[1], True)


def remove_on_exit(spark: SparkSession, path: str) -> None:
    """Like `remove`, but deferred until the application exits."""
    fs, hadoop_path = _resolve_owned_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _resolve_owned_path(spark: SparkSession, path: str):
    if not is_owned_by_run(path):
        raise ValueError(f"{path} was not made by this run")
    return _resolve_path(spark, path)
