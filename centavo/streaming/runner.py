"""Run streaming queries with exactly-once batch commits.

Each job stores its checkpoint and tables in one folder. Batch n becomes commit n of that folder,
so a batch that Spark replays after a crash is detected and not applied again.

Every job accepts `every`: a trigger interval such as "5 seconds" to run until stopped, or None to
process all available data and then stop.
"""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from centavo.schemas import TIMESTAMP_NTZ
from centavo.sources import folders
from centavo.sources.scratch import scratch_scope
from centavo.sources.store import Patch, Snapshot, Store, Table
from centavo.streaming.state import use_small_state_conf

DEFAULT_INTERVAL = "5 seconds"

_CHECKPOINT_DIR = "_checkpoint"
_LAST_BATCH_KEY = "last_batch"


@dataclass
class Batch:
    """A micro-batch: its input `rows` and, in `before`, the prior snapshot of the job's tables.

    Metadata that a job adds to `notes` is committed along with its tables.
    """

    number: int
    rows: DataFrame
    before: Snapshot
    cleanup: ExitStack
    notes: dict[str, object] = field(default_factory=dict)

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache `df` until the batch is committed. Lost partitions are recomputed."""
        self.cleanup.callback(df.unpersist)
        return df.persist()

    def clock(self, time_column: str) -> tuple[Column, Column]:
        """Return the maximum `time_column` seen before and after this batch, or null if none.

        Unlike a watermark, this has microsecond precision and never causes rows to be dropped.
        """
        previous_max = F.lit(self.before.notes.get(time_column)).cast(TIMESTAMP_NTZ)
        (current_max,) = self.rows.agg(
            F.greatest(F.max(time_column), previous_max).cast("string")
        ).first()
        self.notes[time_column] = current_max
        return previous_max, F.lit(current_max).cast(TIMESTAMP_NTZ)


Changes = Mapping[Table, DataFrame | Patch]
Step = Callable[[Batch], Changes]


def with_trigger_and_checkpoint(
    writer: DataStreamWriter, folder: str, every: str | None
) -> DataStreamWriter:
    """Configure the writer with a trigger and a checkpoint location under `folder`."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", f"{folder}/{_CHECKPOINT_DIR}").trigger(
        **trigger
    )


def start_batch_commits(
    stream_df: DataFrame,
    folder: str,
    step: Step,
    every: str | None,
    output_mode: str = "append",
    then: Callable[[Snapshot], None] | None = None,
    shared: bool = False,
) -> StreamingQuery:
    """Start a query that commits the table changes `step` returns for each batch.

    `then` is a post-commit callback. It also runs for replayed batches, so it must be idempotent.
    Data materialized by `step` is deleted after the commit.

    Other jobs may commit to the folder only if `shared` is set, which suits a `step` that appends
    without reading. In that case, the last batch id is read from the commit metadata.
    """
    spark = stream_df.sparkSession
    store = Store(spark, folder)

    def get_last_batch_id() -> int:
        return (
            store.refresh().notes.get(_LAST_BATCH_KEY, -1)
            if shared
            else store.snapshot.number
        )

    if get_last_batch_id() >= 0 and not folders.exists(
        spark, f"{folder}/{_CHECKPOINT_DIR}"
    ):
        raise RuntimeError(f"the tables in {folder} have lost their checkpoint")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = get_last_batch_id()
        if batch_id == last_batch_id + 1:
            with scratch_scope(), ExitStack() as cleanup:
                batch = Batch(
                    batch_id,
                    batch_df,
                    store.snapshot,
                    cleanup,
                    {_LAST_BATCH_KEY: batch_id},
                )
                store.commit(step(batch), batch.notes, rebase=shared)
        elif batch_id == last_batch_id:
            # Spark saves a batch's state only when its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the checkpoint and the tables in {folder} do not belong together"
            )
        if then:
            then(store.snapshot)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return with_trigger_and_checkpoint(writer, folder, every).start()


def start_batch_overwrites(
    aggregated_df: DataFrame, folder: str, table: Table, every: str | None
) -> StreamingQuery:
    """Overwrite `table` with the complete result of a streaming aggregation after each batch."""
    with use_small_state_conf(aggregated_df.sparkSession):
        return start_batch_commits(
            aggregated_df, folder, lambda batch: {table: batch.rows}, every, "complete"
        )
