"""Compact the small files that micro-batches leave in the feed's transaction table."""

import math
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from centavo.schemas import BINARY, LONG, STRING, struct
from centavo.sources.store import VERSIONS_KEPT, Patch, Snapshot, Store
from centavo.streaming.ingest import INGESTED

TARGET_BYTES = 128 * 1024**2
# Limit the passes, since a concurrent load keeps adding small files.
_MAX_PASSES = 3

# Read the table as a file listing. Spark only opens a file if `content` is selected.
_BINARY_FILE_COLUMNS = {
    "path": STRING,
    "modificationTime": TimestampType(),
    "length": LONG,
    "content": BINARY,
}
_FILE_LISTING_TABLE = replace(
    INGESTED, format="binaryFile", schema=struct(**_BINARY_FILE_COLUMNS, mes_ano=STRING)
)


def compact_transactions(
    spark: SparkSession,
    table_dir: str,
    target_bytes: int = TARGET_BYTES,
    versions_kept: int = VERSIONS_KEPT,
) -> Snapshot:
    """Compact each month partition into files of about `target_bytes`, without changing any rows.

    A month is skipped if it has at most one more file than it would need at half the target size.
    Files are replaced in an atomic commit, so readers always see each row exactly once.
    Files not referenced by the latest `versions_kept` commits are deleted if this run wrote them;
    `store.obsolete_paths` lists those from earlier runs. Concurrently loaded batches are preserved.
    A conflict only occurs if the load compacts the same files, in which case the later job fails
    and must be restarted.
    """
    if target_bytes < 1:
        raise ValueError("the target size is at least one byte")
    store = Store(spark, table_dir, versions_kept)
    # Compacted files can be much smaller than their combined inputs, so one pass may not be enough.
    for _ in range(_MAX_PASSES):
        if not (target_counts := _get_target_file_counts(store.snapshot, target_bytes)):
            break
        months = sorted(target_counts)
        df = _repartition_by_target_file(
            store.snapshot.read(INGESTED, months), target_counts
        )
        store.commit(
            {INGESTED: Patch(df, months, retired=months, settled=True)}, rebase=True
        )
    store.prune()
    return store.snapshot


def get_monthly_file_stats(snapshot: Snapshot) -> DataFrame:
    """Return `n_files` and `n_bytes` of each month's active files, using only the file listing."""
    aggregates = F.count("*").alias("n_files"), F.sum("length").alias("n_bytes")
    return snapshot.read(_FILE_LISTING_TABLE).groupBy("mes_ano").agg(*aggregates)


def _get_target_file_counts(snapshot: Snapshot, target_bytes: int) -> dict[str, int]:
    """Return the target file count per fragmented month. Collects at most one row per month."""
    is_fragmented = F.col("n_files") > 1 + 2 * F.col("n_bytes") / target_bytes
    monthly_stats = get_monthly_file_stats(snapshot).filter(is_fragmented).collect()
    return {row.mes_ano: math.ceil(row.n_bytes / target_bytes) for row in monthly_stats}


def _repartition_by_target_file(
    df: DataFrame, target_counts: Mapping[str, int]
) -> DataFrame:
    entries, n_partitions = [], 0
    for month, n_files in target_counts.items():
        entries += [F.lit(month), F.lit([n_partitions, n_files])]
        n_partitions += n_files
    id_range = F.create_map(*entries)[F.col("mes_ano")]
    return df.repartitionById(
        n_partitions, id_range[0] + F.pmod(F.hash("msg_id"), id_range[1])
    )
