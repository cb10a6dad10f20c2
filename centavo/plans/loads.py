"""Batch table-maintenance jobs, run in a scratch directory with their output read back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centavo import schemas
from centavo.jobs import history, loads
from centavo.jobs.backfill import backfill
from centavo.operators.reports import union_reports
from centavo.plans.common import (
    read_archived_records,
    cast_decimals_to_double,
    csv_folder,
    read_history_transactions,
)
from centavo.plans.common_sql import (
    DELIVERED_CTE,
    LATEST_CTE,
    PAST_CTE,
    RECEIVED_CTE,
    build_master_sql,
    build_reports_union_sql,
)
from centavo.sources import tables
from centavo.sources.publications import read_reports
from centavo.sources.scratch import create_scratch_folder


def backfill_csv_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the master aggregate and the four reports from all delivered CSV files in one run."""
    input_dir = csv_folder(read_archived_records(spark, data_dir))
    snapshot = backfill(spark, input_dir, create_scratch_folder(spark, "reports"))
    return cast_decimals_to_double(union_reports(read_reports(snapshot)))


BACKFILL_CSV_TO_REPORTS_SQL = (
    f"WITH {DELIVERED_CTE} {build_reports_union_sql('delivered')}"
)


def ingest_csv_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into a typed, validated table partitioned by month."""
    records = read_archived_records(spark, data_dir)
    snapshot = loads.ingest_deliveries(records, create_scratch_folder(spark, "job"))
    file_id = F.col("delivery").cast("long").alias("file_id")
    transactions = snapshot.read(loads.TRANSACTIONS)
    return cast_decimals_to_double(
        transactions.select("line_id", file_id, *schemas.TRANSACTION_COLUMNS)
    )


INGEST_CSV_TRANSACTIONS_SQL = f"""
WITH {DELIVERED_CTE}
SELECT line_id, file_id, id, valor::DOUBLE AS valor, data, hora_completa, instituicao, tipo,
       mes_ano, hora_simples
FROM delivered"""


def master_merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the master aggregate from the history, then merge the delivered files in two loads.

    The first load merges half of the files. The second receives all of them and skips those
    already merged.
    """
    job_dir = create_scratch_folder(spark, "job")
    records = read_archived_records(spark, data_dir)
    loads.seed_master(read_history_transactions(spark, data_dir), job_dir)
    median_file_id = records.agg(F.percentile_approx("file_id", 0.5, 100)).first()[0]
    loads.merge_deliveries(records.filter(F.col("file_id") <= median_file_id), job_dir)
    return cast_decimals_to_double(
        loads.merge_deliveries(records, job_dir).read(loads.MASTER)
    )


MASTER_MERGE_DELIVERIES_SQL = f"""
WITH {PAST_CTE}, {DELIVERED_CTE} {build_master_sql("(FROM past UNION ALL BY NAME FROM delivered)")}"""


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the history table and upsert the feed into it, keeping the latest version per id."""
    job_dir = create_scratch_folder(spark, "job")
    history.seed_history(tables.history(spark, data_dir), job_dir)
    snapshot = history.upsert_feed(tables.feed_lines(spark, data_dir), job_dir)
    return cast_decimals_to_double(
        history.read_history(snapshot).select(*schemas.HISTORY.names, "outcome")
    )


UPSERT_TRANSACTIONS_SQL = f"""
WITH {RECEIVED_CTE}, {LATEST_CTE}
SELECT id, valor::DOUBLE AS valor, data, hora_completa, instituicao, tipo, 'kept' AS outcome
FROM transacoes ANTI JOIN latest USING (id)
UNION ALL
SELECT id, valor::DOUBLE, data, hora_completa, instituicao, tipo,
       if(id IN (SELECT id FROM transacoes), 'updated', 'inserted')
FROM latest"""
