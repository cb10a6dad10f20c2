"""Load each delivered file exactly once.

Each load commits its output together with the name and checksum of every input file. Files already
committed with the same name and checksum are skipped, so repeated or overlapping loads never
double-count. A file that reuses a name with different records is treated as a new delivery.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo import schemas
from centavo.distributed.lookup import Lookup
from centavo.distributed.materialize import materialize
from centavo.operators.master import merge_masters, compute_subtotals
from centavo.operators.parsing import get_valid_csv_transactions
from centavo.schemas import LONG, STRING, struct
from centavo.sources.store import Patch, Snapshot, Store, Table

LOADED_FILES = Table(
    "loaded_files", struct(delivery=STRING, checksum=STRING), appended=True
)
MASTER = Table("master", schemas.MASTER, section="mes_ano")
# `line_id` is populated only for records that come from the archive.
TRANSACTIONS = Table(
    "transactions",
    struct(delivery=STRING, line_id=LONG, **schemas.TRANSACTION_COLUMNS),
    appended=True,
    partition_by=("mes_ano",),
)


def ingest_deliveries(records: DataFrame, store_dir: str) -> Snapshot:
    """Append valid records from new files to the `TRANSACTIONS` table, partitioned by month."""
    store = Store(records.sparkSession, store_dir)
    new_files = find_new_files(records, store.snapshot)
    if new_files.isEmpty():
        return store.snapshot
    if "line_id" not in records.columns:
        records = records.withColumn("line_id", F.lit(None))
    transactions = TRANSACTIONS.conform(
        get_valid_csv_transactions(filter_records_by_files(records, new_files))
    )
    # Rebalancing coalesces a small month into one file and splits a large one across tasks.
    return store.commit(
        {
            TRANSACTIONS: transactions.hint("rebalance", "mes_ano"),
            LOADED_FILES: new_files,
        }
    )


def seed_master(transactions: DataFrame, store_dir: str) -> Snapshot:
    """Initialize the `MASTER` table from historical transactions, unless it already exists."""
    store = Store(transactions.sparkSession, store_dir)
    if store.snapshot.version:
        return store.snapshot
    return store.commit({MASTER: compute_subtotals(transactions)})


def merge_deliveries(records: DataFrame, store_dir: str) -> Snapshot:
    """Merge subtotals from new files into `MASTER` without reading historical transactions."""
    store = Store(records.sparkSession, store_dir)
    new_files = find_new_files(records, store.snapshot)
    if new_files.isEmpty():
        return store.snapshot
    new_subtotals = materialize(
        compute_subtotals(
            get_valid_csv_transactions(filter_records_by_files(records, new_files))
        )
    )
    months = [
        month for (month,) in new_subtotals.select("mes_ano").distinct().collect()
    ]
    merged = merge_masters(store.snapshot.read(MASTER, months), new_subtotals)
    return store.commit(
        {MASTER: Patch(merged, months, retired=months), LOADED_FILES: new_files}
    )


def find_new_files(records: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the name and checksum of each delivery in `records` not yet in `LOADED_FILES`."""
    checksum = F.sum(F.xxhash64("linha").cast("decimal(28,0)")).cast(STRING)
    incoming_files = records.groupBy("delivery").agg(checksum.alias("checksum"))
    return materialize(
        incoming_files.join(
            snapshot.read(LOADED_FILES), LOADED_FILES.schema.names, "anti"
        )
    )


def filter_records_by_files(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return the records that belong to the given deliveries."""
    return Lookup.of(files.select("delivery"), ["delivery"]).join(records, "semi")
