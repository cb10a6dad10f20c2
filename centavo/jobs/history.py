"""Upsert the feed into the transaction history and store sketches for distinct counts.

The history is merge-on-read, with a `BASE` table and a `CHANGES` log. An upsert only appends
changes, and `read_history` merges the two.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centavo.operators.corrections import get_newer_versions, apply_upserts
from centavo.operators.parsing import get_valid_feed_transactions
from centavo.operators.sketches import id_sketches
from centavo.schemas import BINARY, HISTORY_COLUMNS, LONG, TIMESTAMP_NTZ, STRING, struct
from centavo.sources.store import Patch, Snapshot, Store, Table, open_snapshot

# `outcome` records how a row entered the history. Arrival columns are null for non-feed rows.
_VERSIONED_SCHEMA = struct(
    **HISTORY_COLUMNS, outcome=STRING, received_at=TIMESTAMP_NTZ, msg_id=LONG
)
BASE = Table("history", _VERSIONED_SCHEMA)
CHANGES = Table("history_changes", _VERSIONED_SCHEMA, appended=True)
ID_SKETCHES = Table(
    "id_sketches",
    struct(mes_ano=STRING, instituicao=STRING, n_rows=LONG, sketch=BINARY),
)


def seed_history(history: DataFrame, store_dir: str) -> Snapshot:
    """Initialize the `BASE` table from historical rows, valid or not, unless it already exists."""
    store = Store(history.sparkSession, store_dir)
    if store.snapshot.version:
        return store.snapshot
    lineage_columns = {
        "outcome": F.lit("kept"),
        "received_at": F.lit(None),
        "msg_id": F.lit(None),
    }
    return store.commit({BASE: history.withColumns(lineage_columns)})


def upsert_feed(
    feed_lines: DataFrame, store_dir: str, compact_above: float = 0.25
) -> Snapshot:
    """Upsert new and corrected feed transactions into the history by appending to `CHANGES`.

    Existing changes are compacted first only if their count exceeds `compact_above` times the base
    row count, which amortizes the cost of rewriting the base over many upserts.
    """
    spark = feed_lines.sparkSession
    snapshot = open_snapshot(spark, store_dir)
    n_changes = snapshot.read(CHANGES).count()
    if n_changes and n_changes > compact_above * snapshot.read(BASE).count():
        snapshot = compact_history(spark, store_dir)
    existing_versions = snapshot.read(BASE).union(snapshot.read(CHANGES))
    upserts = get_newer_versions(
        existing_versions, get_valid_feed_transactions(feed_lines)
    )
    return Store(spark, store_dir).commit({CHANGES: upserts})


def compact_history(spark: SparkSession, store_dir: str) -> Snapshot:
    """Compact the changes into a new base table so the history can be read without a join."""
    store = Store(spark, store_dir)
    return store.commit(
        {BASE: read_history(store.snapshot), CHANGES: Patch(retired=None)}
    )


def read_history(snapshot: Snapshot) -> DataFrame:
    """Return the full history, replacing all rows of each changed id with its latest version."""
    return apply_upserts(snapshot.read(BASE), snapshot.read(CHANGES))


def store_id_sketches(transactions: DataFrame, store_dir: str) -> Snapshot:
    """Overwrite the `ID_SKETCHES` table, used to estimate distinct ids at any rollup level."""
    return Store(transactions.sparkSession, store_dir).commit(
        {ID_SKETCHES: id_sketches(transactions)}
    )
