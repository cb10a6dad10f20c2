"""Persistent per-batch processor metrics: input rows, valid rows and master group count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.schemas import LONG, struct
from centavo.sources.store import Snapshot, Table

PROGRESS = Table(
    "progress",
    struct(batch_id=LONG, input_rows=LONG, valid_rows=LONG, master_groups=LONG),
    appended=True,
)


def build_progress_row(
    previous_snapshot: Snapshot, new_groups: DataFrame, **metrics: int
) -> DataFrame:
    """Build a batch's `PROGRESS` row from `metrics` and the group count including `new_groups`."""
    counts_df = read_latest_group_count(previous_snapshot).union(
        new_groups.select(F.lit(1))
    )
    total_df = counts_df.agg(
        F.zeroifnull(F.sum("master_groups")).alias("master_groups")
    )
    return total_df.withColumns({name: F.lit(value) for name, value in metrics.items()})


def read_latest_group_count(snapshot: Snapshot) -> DataFrame:
    """Return `master_groups` for the latest batch, reading only the latest segment."""
    latest_df = snapshot.read_segments(PROGRESS, snapshot.segments_of(PROGRESS)[-1:])
    return latest_df.filter(F.col("batch_id") == snapshot.number).select(
        "master_groups"
    )


def summarize_progress(progress_df: DataFrame) -> DataFrame:
    """Aggregate all batches into one row. Groups never expire, so the maximum count is current."""
    return progress_df.agg(
        F.sum("input_rows").alias("input_rows"),
        F.sum("valid_rows").alias("valid_rows"),
        F.max("master_groups").alias("master_groups"),
        F.count("*").alias("n_batches"),
    ).fillna(0)
