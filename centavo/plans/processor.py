"""The streaming processor, run on replayed inputs and stopped after each replay batch."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centavo.jobs.loads import MASTER
from centavo.operators.parsing import parse_csv, parse_feed
from centavo.operators.reports import union_reports
from centavo.plans.common import read_archived_records, cast_decimals_to_double
from centavo.plans.common_sql import (
    DELIVERED_CTE,
    RECEIVED_CTE,
    build_master_sql,
    build_reports_union_sql,
)
from centavo.schemas import DOUBLE, LONG, STRING, struct
from centavo.sources import publications, tables
from centavo.sources.deliveries import stream_deliveries
from centavo.sources.feed import stream_text_lines
from centavo.sources.replay import Replay
from centavo.sources.scratch import create_scratch_folder
from centavo.sources.store import Snapshot, Table, open_snapshot
from centavo.streaming.processor import start_processor
from centavo.streaming.progress import PROGRESS, summarize_progress

_REPORT_FILE_SCHEMA = struct(
    file_name=STRING, row_no=LONG, chave=STRING, total=DOUBLE, qtd=LONG
)


def process_recorded_feed(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> Snapshot:
    """Replay the recorded feed through the processor as text files and return a state snapshot."""
    lines = tables.feed_lines(spark, data_dir)
    replay = Replay(lines, "received_at")
    parsed = parse_feed(stream_text_lines(spark, replay.text(lines, "received_at")))
    state_dir = create_scratch_folder(spark, "state")
    replay.run(lambda: start_processor(parsed, state_dir, reports_dir, every=None))
    return open_snapshot(spark, state_dir)


def _read_published_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    return cast_decimals_to_double(
        union_reports(publications.read_reports(open_snapshot(spark, reports_dir)))
    )


def stream_lines_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire line feed through the processor and return the four published reports."""
    reports_dir = create_scratch_folder(spark, "reports")
    process_recorded_feed(spark, data_dir, reports_dir)
    return _read_published_reports(spark, reports_dir)


STREAM_LINES_TO_REPORTS_SQL = (
    f"WITH {RECEIVED_CTE} {build_reports_union_sql('received')}"
)


def publish_current_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four fixed-name CSV reports for non-Spark dashboards and return their rows."""
    reports_dir = create_scratch_folder(spark, "reports")
    process_recorded_feed(spark, data_dir, reports_dir)

    def read_report_file(report: Table, **column_mapping: str) -> DataFrame:
        df = publications.read_fixed_file(spark, reports_dir, report)
        columns = {target: F.col(source) for target, source in column_mapping.items()}
        return df.withColumns({"file_name": F.lit(f"{report.name}.csv"), **columns}).to(
            _REPORT_FILE_SCHEMA
        )

    report_dfs = [
        read_report_file(publications.KPIS, total="total_processado", qtd="qtd_total"),
        read_report_file(
            publications.MONTHLY, chave="mes_ano", total="total_mes", qtd="qtd_mes"
        ),
        read_report_file(
            publications.INSTITUTIONS, chave="instituicao", total="soma_valor"
        ),
        read_report_file(
            publications.HOURLY,
            chave="hora_simples",
            total="soma_valor",
            qtd="qtd_transacoes",
        ),
    ]
    return reduce(DataFrame.union, report_dfs)


PUBLISH_CURRENT_REPORT_FILES_SQL = f"""
WITH {RECEIVED_CTE}
SELECT if(relatorio = 'kpis', 'dash_kpis_gerais', 'dash_analise_' || relatorio) || '.csv'
           AS file_name,
       row_number() OVER (
           PARTITION BY relatorio
           ORDER BY CASE relatorio WHEN 'inst' THEN -exact WHEN 'hora' THEN chave::INTEGER END,
                    chave
       ) AS row_no,
       chave, total, qtd
FROM ({build_reports_union_sql("received")})
LEFT JOIN (SELECT instituicao AS chave, sum(valor) AS exact FROM received GROUP BY ALL)
USING (chave)"""


def stream_csv_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all CSV files through the processor and return the four published reports."""
    records = read_archived_records(spark, data_dir)
    replay = Replay(records, "file_id")
    parallelism = spark.sparkContext.defaultParallelism
    parsed = parse_csv(
        stream_deliveries(spark, replay.csv(records, "file_id"), parallelism)
    )
    state_dir = create_scratch_folder(spark, "state")
    reports_dir = create_scratch_folder(spark, "reports")
    replay.run(lambda: start_processor(parsed, state_dir, reports_dir, every=None))
    return _read_published_reports(spark, reports_dir)


STREAM_CSV_TO_REPORTS_SQL = (
    f"WITH {DELIVERED_CTE} {build_reports_union_sql('delivered')}"
)


def stream_master_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line feed's running master aggregate after repeated stream restarts."""
    return cast_decimals_to_double(process_recorded_feed(spark, data_dir).read(MASTER))


STREAM_MASTER_RESTART_SQL = f"WITH {RECEIVED_CTE} {build_master_sql('received')}"


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize processor metrics: lines read and accepted, groups in state, and batches."""
    return summarize_progress(process_recorded_feed(spark, data_dir).read(PROGRESS))
