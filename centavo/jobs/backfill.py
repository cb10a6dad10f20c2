"""Rebuild the master table and reports from scratch."""

from pyspark.sql import SparkSession

from centavo.distributed.materialize import materialize
from centavo.jobs.loads import MASTER
from centavo.operators.master import compute_subtotals
from centavo.operators.parsing import get_valid_csv_transactions
from centavo.operators.reports import build_all_reports
from centavo.sources.deliveries import read_deliveries
from centavo.sources.publications import publish
from centavo.sources.store import Snapshot, Store


def backfill(spark: SparkSession, input_dir: str, output_dir: str) -> Snapshot:
    """Rebuild and overwrite the `MASTER` table and the four reports from the CSVs in `input_dir`.

    The files are read once and all five outputs are committed atomically. If the files contain no
    valid records, `output_dir` is left unchanged.
    """
    store = Store(spark, output_dir)
    master = materialize(
        compute_subtotals(get_valid_csv_transactions(read_deliveries(spark, input_dir)))
    )
    if master.isEmpty():
        return store.snapshot
    return publish(store, build_all_reports(master), beside={MASTER: master})
