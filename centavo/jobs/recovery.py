"""Reprocess quarantined lines that were rejected only because of their format."""

from pyspark.sql import SparkSession

from centavo.distributed.lookup import Lookup
from centavo.distributed.materialize import materialize
from centavo.jobs.exports import QUARANTINE
from centavo.operators.parsing import is_valid, parse_feed_leniently
from centavo.sources.scratch import scratch_scope
from centavo.sources.store import Store, open_snapshot
from centavo.streaming.ingest import INGESTED, partition_by_month


def recover_lines(spark: SparkSession, quarantine_dir: str, table_dir: str) -> None:
    """Move quarantined lines that are valid under lenient parsing into the transaction table.

    Other lines stay in quarantine unchanged. Lines are loaded before being removed from quarantine,
    and any `msg_id` already in the table is skipped, so the job is idempotent and safe to retry
    after a failure at any point. Only the ids of the affected months are read from the table.
    """
    reparsed = parse_feed_leniently(
        open_snapshot(spark, quarantine_dir).read(QUARANTINE)
    )
    with scratch_scope():
        recovered = materialize(INGESTED.conform(reparsed.filter(is_valid())))
        months = [
            month for (month,) in recovered.select("mes_ano").distinct().collect()
        ]
        if not months:
            return
        store = Store(spark, table_dir)
        existing_ids = store.snapshot.read(INGESTED, months).select("msg_id")
        duplicate_ids = Lookup.of(recovered.select("msg_id"), ["msg_id"]).join(
            existing_ids, "semi"
        )
        store.commit(
            {
                INGESTED: partition_by_month(
                    recovered.join(duplicate_ids, "msg_id", "anti")
                )
            }
        )
    Store(spark, quarantine_dir).commit({QUARANTINE: reparsed.filter(~is_valid())})
