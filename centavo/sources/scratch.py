"""Scratch folders shared by all executors, under the session's checkpoint folder."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from centavo.sources import folders

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder that the session names in `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="centavo-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder, deleted when the active `scratch_scope` ends or otherwise on exit."""
    name = folders.unique_name(f"centavo-{purpose}")
    folder = f"{get_checkpoint_folder(spark).rstrip('/')}/{name}"
    folders.make_folder(spark, folder)
    if scope := _scope.get():
        scope.callback(folders.remove, spark, folder)
    else:
        folders.remove_on_exit(spark, folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context when it exits, for long-running jobs."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield
