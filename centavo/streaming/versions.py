"""SCD Type 2 audit trail of corrections: every transaction version and its validity period.

Both tables are append-only. A version is written to `CLOSED_VERSIONS` once it is superseded.
Versions that are still current at the end of their batch are written to `OPENED_VERSIONS`, and
remain current until they also appear in `CLOSED_VERSIONS`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from centavo.distributed.lookup import Lookup, lookup
from centavo.distributed.materialize import materialize
from centavo.distributed.running import MAX, add_running_aggregates
from centavo.operators.parsing import get_valid_feed_transactions
from centavo.schemas import HISTORY_COLUMNS, LONG, TIMESTAMP_NTZ, STRING, struct
from centavo.sources.store import Snapshot, Table
from centavo.streaming.runner import (
    DEFAULT_INTERVAL,
    Batch,
    Changes,
    start_batch_commits,
)

# Values that senders use for a missing transaction id.
_PLACEHOLDER_IDS = ("", "0")

_KEY_COLUMNS = ["id", "version_no"]
_CONTENT_COLUMNS = {
    name: data_type for name, data_type in HISTORY_COLUMNS.items() if name != "id"
}
_VERSION_COLUMNS = {
    "id": STRING,
    "version_no": LONG,
    "msg_id": LONG,
    **_CONTENT_COLUMNS,
    "valid_from": TIMESTAMP_NTZ,
}

OPENED_VERSIONS = Table("opened_versions", struct(**_VERSION_COLUMNS), appended=True)
CLOSED_VERSIONS = Table(
    "closed_versions", struct(**_VERSION_COLUMNS, valid_to=TIMESTAMP_NTZ), appended=True
)


def start_version_history(
    lines: DataFrame, folder: str, every: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Create a version for each valid line whose id is new or whose content has changed.

    Lines must be in arrival order across batches. Each batch sorts only its own lines and the
    current versions of their ids, and skewed ids are split across tasks.
    """
    return start_batch_commits(lines, folder, _add_versions, every)


def read_versions(snapshot: Snapshot) -> DataFrame:
    """Return all versions, numbered from 1 per id. `valid_to` is null for the current version."""
    closed_df = snapshot.read(CLOSED_VERSIONS)
    current_df = Lookup.of(closed_df.select(*_KEY_COLUMNS), _KEY_COLUMNS).join(
        snapshot.read(OPENED_VERSIONS), "anti", F.lit(1)
    )
    return closed_df.unionByName(current_df, allowMissingColumns=True)


def _add_versions(batch: Batch) -> Changes:
    valid_df = get_valid_feed_transactions(batch.rows).filter(
        ~F.col("id").isin(*_PLACEHOLDER_IDS)
    )
    valid_from = F.col("received_at").alias("valid_from")
    lines = materialize(valid_df.select("id", "msg_id", *_CONTENT_COLUMNS, valid_from))
    existing_df = lookup(
        batch.before.read(OPENED_VERSIONS),
        lines.select("id").distinct(),
        ["id"],
        "semi",
    )
    latest_df = existing_df.groupBy("id").agg(
        F.max_by(F.struct(*_VERSION_COLUMNS), "version_no").alias("latest")
    )
    current_df = materialize(latest_df.select("latest.*"))
    versions_df = materialize(
        _assign_version_numbers(current_df.unionByName(lines, allowMissingColumns=True))
    )

    previous_version_no = F.col("version_no") - 1
    end_times_df = versions_df.filter(previous_version_no > 0).select(
        "id", previous_version_no, "valid_from"
    )
    periods_df = Lookup.of(
        end_times_df.toDF(*_KEY_COLUMNS, "valid_to"), _KEY_COLUMNS
    ).join(versions_df, "left", F.lit(1))
    return {
        CLOSED_VERSIONS: periods_df.dropna(subset="valid_to"),
        OPENED_VERSIONS: periods_df.filter(F.col("is_new") & F.isnull("valid_to")),
    }


def _assign_version_numbers(df: DataFrame) -> DataFrame:
    """Keep stored versions, drop unchanged lines and continue `version_no` for the changed ones."""
    order_by = ["is_new", "valid_from", "msg_id"]
    content = F.struct(*_CONTENT_COLUMNS).alias("content")
    flagged_df = df.withColumn("is_new", F.isnull("version_no"))
    lag_columns = {"previous": F.struct(*order_by, content)}
    with_previous_df = add_running_aggregates(
        flagged_df, ["id"], order_by, lag_columns, MAX, inclusive=False
    )
    changed_df = with_previous_df.filter(
        ~content.eqNullSafe(F.col("previous.content"))
    ).drop("previous")
    increments_df = changed_df.fillna({"version_no": 1}).withColumnRenamed(
        "version_no", "step"
    )
    return add_running_aggregates(
        materialize(increments_df), ["id"], order_by, {"version_no": F.col("step")}
    )
