"""Stream processor that maintains the cumulative master table and publishes its four reports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

from centavo import schemas
from centavo.distributed.materialize import materialize
from centavo.jobs.loads import MASTER
from centavo.operators import reports
from centavo.operators.master import (
    MASTER_KEYS,
    merge_masters,
    merge_measure_aggs,
    compute_subtotals,
)
from centavo.operators.parsing import is_valid, parse_csv, parse_feed
from centavo.sources import deliveries, feed
from centavo.sources.publications import publish
from centavo.sources.scratch import create_scratch_folder
from centavo.sources.store import Patch, Snapshot, Store, Table
from centavo.streaming.progress import (
    PROGRESS,
    read_latest_group_count,
    build_progress_row,
)
from centavo.streaming.runner import (
    DEFAULT_INTERVAL,
    Batch,
    Changes,
    start_batch_commits,
)

log = logging.getLogger(__name__)

# Monthly aggregates by institution and by type and hour. The reports need no other master data.
ROLL_UPS = Table(
    "roll_ups",
    StructType([*schemas.MASTER, StructField("by_institution", BooleanType())]),
    section="mes_ano",
)


def start_processor(
    parsed_df: DataFrame,
    state_dir: str,
    reports_dir: str | None,
    every: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain `MASTER` and `PROGRESS` in `state_dir` and publish reports to `reports_dir`.

    Each batch rewrites only the months its lines belong to, however late they arrive. The master
    table is the only state, so the cluster can be resized between runs. Nothing is published while
    the master table is empty or if `reports_dir` is None.
    """
    # Null out invalid lines so they form one group and are also counted exactly once.
    content_columns = ("valor", "data", "instituicao", "tipo", "hora_simples")
    lines = parsed_df.select(
        "id", *(F.when(is_valid(), F.col(name)).alias(name) for name in content_columns)
    )
    report_store = Store(parsed_df.sparkSession, reports_dir) if reports_dir else None

    def publish_reports(snapshot: Snapshot) -> None:
        if n_groups := read_latest_group_count(snapshot).first().master_groups:
            publish(report_store, _build_reports(snapshot.read(ROLL_UPS)))
            log.info(
                "published batch %d from %d master groups", snapshot.number, n_groups
            )

    on_commit = publish_reports if report_store else None
    return start_batch_commits(lines, state_dir, _merge_batch, every, then=on_commit)


def _merge_batch(batch: Batch) -> Changes:
    subtotals_df = materialize(compute_subtotals(batch.rows))
    counts_by_month = dict(
        subtotals_df.groupBy("mes_ano").sum("qtd_transacoes").collect()
    )
    months = [month for month in counts_by_month if month]
    existing_df = batch.before.read(MASTER, months)
    updates_df = subtotals_df.dropna(subset="mes_ano")
    progress_df = build_progress_row(
        batch.before,
        new_groups=updates_df.select(*MASTER_KEYS).exceptAll(
            existing_df.select(*MASTER_KEYS)
        ),
        batch_id=batch.number,
        input_rows=sum(counts_by_month.values()),
        valid_rows=sum(counts_by_month[month] for month in months),
    )
    if not months:
        return {PROGRESS: progress_df}
    return {
        MASTER: Patch(merge_masters(existing_df, updates_df), months, retired=months),
        ROLL_UPS: Patch(
            _compute_roll_ups(existing_df.unionByName(updates_df)),
            months,
            retired=months,
        ),
        PROGRESS: progress_df,
    }


def _compute_roll_ups(master_df: DataFrame) -> DataFrame:
    grouping_sets = [["mes_ano", "instituicao"], ["mes_ano", *reports.KPI_KEYS]]
    by_institution = (F.grouping("instituicao") == 0).alias("by_institution")
    return master_df.groupingSets(grouping_sets, *MASTER_KEYS).agg(
        by_institution, *merge_measure_aggs()
    )


def _build_reports(roll_ups_df: DataFrame) -> reports.Reports:
    by_institution = F.col("by_institution")
    ranking_df = reports.institutions(roll_ups_df.filter(by_institution))
    return reports.build_all_reports(roll_ups_df.filter(~by_institution))._replace(
        institutions=ranking_df
    )


def process_text_folder(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    reports_dir: str | None,
    every: str | None = DEFAULT_INTERVAL,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Run the processor on feed text files as they arrive under `input_dir`."""
    lines = feed.stream_text_lines(spark, input_dir, files_per_batch)
    return start_processor(parse_feed(lines), state_dir, reports_dir, every)


def process_csv_folder(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    reports_dir: str | None,
    every: str | None = DEFAULT_INTERVAL,
    files_per_batch: int = deliveries.FILES_PER_BATCH,
) -> StreamingQuery:
    """Run the processor on CSV files as they arrive under `input_dir`."""
    records_df = deliveries.stream_deliveries(spark, input_dir, files_per_batch)
    return start_processor(parse_csv(records_df), state_dir, reports_dir, every)


def process_socket(
    spark: SparkSession,
    reports_dir: str,
    host: str = feed.DEFAULT_HOST,
    port: int = feed.DEFAULT_PORT,
    every: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Run the processor on a TCP socket. Sockets cannot be replayed, so each run uses new state."""
    parsed_df = parse_feed(feed.stream_socket_lines(spark, host, port))
    return start_processor(
        parsed_df, create_scratch_folder(spark, "socket"), reports_dir, every
    )
