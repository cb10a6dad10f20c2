"""Run jobs from a shell or a scheduler. Paths may be on any file system that Spark supports."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from centavo import plans
from centavo.jobs import backfill, compaction, exports, history, loads, recovery, relay
from centavo.models.anomalies import AnomalyModel
from centavo.operators import dashboard
from centavo.plans.common import read_archived_records, read_history_transactions
from centavo.sources import feed, publications, tables
from centavo.sources.deliveries import (
    FILES_PER_BATCH,
    read_deliveries,
    write_deliveries,
)
from centavo.sources.store import VERSIONS_KEPT, obsolete_paths, open_snapshot
from centavo.streaming import (
    alerts,
    closing,
    confirmation,
    ingest,
    monthly,
    processor,
    windows,
)
from centavo.streaming.progress import PROGRESS, summarize_progress
from centavo.streaming.runner import DEFAULT_INTERVAL
from centavo.streaming.versions import start_version_history

# Streaming jobs whose only input is the stream of received lines.
STREAMING_JOBS = {
    "ingest": ingest.start_ingest,
    "distinct-monthly": monthly.start_distinct_monthly,
    "monthly-quantiles": monthly.start_monthly_quantiles,
    "hourly-windows": windows.start_hourly_windows,
    "feed-health": windows.start_feed_health,
    "daily-close": closing.start_daily_close,
    "sessions": closing.start_sessions,
    "new-maxima": alerts.start_new_maximum_alerts,
    "versions": start_version_history,
}

AddCommand = Callable[..., argparse.ArgumentParser]

_DIR_ARG_HELP = {
    "input_dir": "the folder to read or watch",
    "output_dir": "the folder for the job's output",
    "state_dir": "the folder in which the job remembers what it has done",
    "feed_dir": "the folder of the growing line feed",
    "table_dir": "the folder of the feed's transaction table",
    "quarantine_dir": "the folder of the quarantine table",
    "reports_dir": "the folder in which the four reports are published",
    "data_dir": "the folder of stored Parquet tables",
    "landed_dir": "the folder to watch for Parquet files of delivered lines",
}


def ingest_csv(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Incrementally load CSV files into a typed transaction table partitioned by month."""
    loads.ingest_deliveries(read_deliveries(spark, input_dir), output_dir)


def merge_master(
    spark: SparkSession, data_dir: str, input_dir: str, output_dir: str
) -> None:
    """Merge new CSV files into the master table, seeding it from the history on the first run."""
    loads.seed_master(read_history_transactions(spark, data_dir), output_dir)
    loads.merge_deliveries(read_deliveries(spark, input_dir), output_dir)


def upsert(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Upsert the recorded feed into a copy of the history, keeping each record's latest version."""
    history.seed_history(tables.history(spark, data_dir), output_dir)
    history.upsert_feed(tables.feed_lines(spark, data_dir), output_dir)


def quarantine(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Quarantine recorded feed lines that fail validation, along with the rejection reason."""
    exports.quarantine(tables.feed_lines(spark, data_dir), output_dir)


def compact(spark: SparkSession, table_dir: str, target_bytes: int, keep: int) -> None:
    """Compact small files in the feed's transaction table and print the obsolete paths."""
    compaction.compact_transactions(spark, table_dir, target_bytes, keep)
    show_obsolete(spark, table_dir, keep)


def export_history(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Export the history as text files of feed lines that the processor can replay."""
    exports.export_history(tables.history(spark, data_dir), output_dir)


def export_archive(
    spark: SparkSession, data_dir: str, output_dir: str, key: str | None
) -> None:
    """Export archived deliveries as CSV, combining small deliveries into larger files."""
    write_deliveries(read_archived_records(spark, data_dir), output_dir, key)


def watch(
    spark: SparkSession, job: str, input_dir: str, output_dir: str, every: str | None
) -> StreamingQuery:
    """Run a streaming job on Parquet files of received lines as they arrive in a directory."""
    return STREAMING_JOBS[job](
        feed.stream_received_lines(spark, input_dir), output_dir, every
    )


def watch_thresholds(
    spark: SparkSession,
    data_dir: str,
    input_dir: str,
    output_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Alert on received lines whose amount exceeds the historical 99th percentile."""
    thresholds = alerts.compute_history_thresholds(
        read_history_transactions(spark, data_dir)
    )
    lines = feed.stream_received_lines(spark, input_dir)
    return alerts.start_above_history_alerts(lines, thresholds, output_dir, every)


def watch_anomalies(
    spark: SparkSession,
    data_dir: str,
    input_dir: str,
    output_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Alert on received lines with an anomalous type, hour or amount."""
    model = AnomalyModel(read_history_transactions(spark, data_dir))
    lines = feed.stream_received_lines(spark, input_dir)
    return alerts.start_anomaly_alerts(
        lines, model, model.threshold(), output_dir, every
    )


def confirm(
    spark: SparkSession,
    input_dir: str,
    landed_dir: str,
    output_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Confirm received lines against transactions delivered by file within three days."""
    lines = feed.stream_received_lines(spark, input_dir)
    landed_lines = feed.stream_landed_lines(spark, landed_dir)
    return confirmation.start_confirmation(lines, landed_lines, output_dir, every)


def show_dashboard(spark: SparkSession, reports_dir: str, rows: int) -> None:
    """Print the latest KPI cards, monthly series, institution ranking and hourly report."""
    snapshot = open_snapshot(spark, reports_dir)
    cards = dashboard.build_kpi_cards(
        publications.read_by_header(snapshot, publications.KPIS)
    )
    if cards.isEmpty():
        print("Nothing has been published yet.")
        return
    cards.show(truncate=False, vertical=True)
    reports = publications.read_reports(snapshot)
    dashboard.build_monthly_series(reports.monthly).show(rows, truncate=False)
    dashboard.build_institution_table(reports.institutions).orderBy("posicao").show(
        rows, truncate=60
    )
    reports.hourly.orderBy("hora_simples").show(rows, truncate=False)


def show_progress(spark: SparkSession, state_dir: str, rows: int) -> None:
    """Print the processor's totals and its latest batches."""
    progress = open_snapshot(spark, state_dir).read(PROGRESS)
    summarize_progress(progress).show()
    progress.orderBy("batch_id", ascending=False).show(rows)


def show_obsolete(spark: SparkSession, output_dir: str, keep: int) -> None:
    """Print the paths in a job's output directory that its latest commits no longer reference."""
    for path in obsolete_paths(spark, output_dir, keep):
        print(path)


def run_query(
    spark: SparkSession, query: str, data_dir: str, save: str | None, rows: int
) -> None:
    """Run a named query on the stored tables, then print the first rows or save the full result."""
    result = discover_queries()[query](spark, data_dir)
    if save:
        result.write.parquet(save)
    else:
        result.show(rows, truncate=60)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public `(spark, data_dir)` functions in the query modules, keyed by name."""
    modules = [
        import_module(f"{plans.__name__}.{name}") for name in plans.QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each command's argument names match its handler's parameters."""
    parser = argparse.ArgumentParser(prog="centavo", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *dir_args: str, **choices
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(handler).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for arg, values in choices.items():
            subparser.add_argument(
                arg, choices=values, metavar=arg, help=", ".join(values)
            )
        for dir_arg in dir_args:
            subparser.add_argument(dir_arg, help=_DIR_ARG_HELP[dir_arg])
        return subparser

    _add_batch_commands(add_command)
    _add_stream_commands(add_command)
    _add_read_commands(add_command)
    return parser


def _add_batch_commands(add_command: AddCommand) -> None:
    add_command("backfill", backfill.backfill, "input_dir", "output_dir")
    add_command("convert", exports.convert_deliveries, "input_dir", "output_dir")
    add_command("ingest", ingest_csv, "input_dir", "output_dir")
    add_command("merge-master", merge_master, "data_dir", "input_dir", "output_dir")
    add_command("upsert", upsert, "data_dir", "output_dir")
    add_command("quarantine", quarantine, "data_dir", "output_dir")
    add_command("recover", recovery.recover_lines, "quarantine_dir", "table_dir")
    add_command("relay", relay.relay_deliveries, "input_dir", "feed_dir", "state_dir")
    compact_cmd = add_command("compact", compact, "table_dir")
    compact_cmd.add_argument(
        "--target-bytes",
        type=int,
        default=compaction.TARGET_BYTES,
        help="per file (%(default)s)",
    )
    compact_cmd.add_argument(
        "--keep", type=int, default=VERSIONS_KEPT, help="commits (%(default)s)"
    )
    add_command("export-history", export_history, "data_dir", "output_dir")
    archive_cmd = add_command(
        "export-archive", export_archive, "data_dir", "output_dir"
    )
    archive_cmd.add_argument(
        "--key", choices=["file_id", "line_id"], help="put before each record"
    )


def _add_stream_commands(add_command: AddCommand) -> None:
    dir_args = "input_dir", "state_dir", "reports_dir"
    csv_cmd = add_command("process-csv", processor.process_csv_folder, *dir_args)
    csv_cmd.add_argument(
        "--files-per-batch", type=int, default=FILES_PER_BATCH, help="(%(default)s)"
    )
    lines_cmd = add_command("process-lines", processor.process_text_folder, *dir_args)
    lines_cmd.add_argument("--files-per-batch", type=int, help="(no limit)")
    socket_cmd = add_command("process-socket", processor.process_socket, "reports_dir")
    socket_cmd.add_argument(
        "--host", default=feed.DEFAULT_HOST, help="the sender (%(default)s)"
    )
    socket_cmd.add_argument(
        "--port", default=feed.DEFAULT_PORT, type=int, help="(%(default)s)"
    )

    file_stream_cmds = [
        csv_cmd,
        lines_cmd,
        add_command(
            "watch", watch, "input_dir", "output_dir", job=list(STREAMING_JOBS)
        ),
        add_command(
            "alert-large", watch_thresholds, "data_dir", "input_dir", "output_dir"
        ),
        add_command(
            "alert-unusual", watch_anomalies, "data_dir", "input_dir", "output_dir"
        ),
        add_command("confirm", confirm, "input_dir", "landed_dir", "output_dir"),
    ]
    for cmd in [socket_cmd, *file_stream_cmds]:
        cmd.add_argument(
            "--every",
            default=DEFAULT_INTERVAL,
            help="the time between batches (%(default)s)",
        )
    for cmd in file_stream_cmds:
        cmd.add_argument(
            "--once",
            dest="every",
            action="store_const",
            help="work off what has arrived and stop",
        )


def _add_read_commands(add_command: AddCommand) -> None:
    query_cmd = add_command(
        "query", run_query, "data_dir", query=sorted(discover_queries())
    )
    query_cmd.add_argument(
        "--save", help="a new folder for the whole result, as Parquet"
    )
    dashboard_cmd = add_command("dashboard", show_dashboard, "reports_dir")
    progress_cmd = add_command("progress", show_progress, "state_dir")
    for cmd in (query_cmd, dashboard_cmd, progress_cmd):
        cmd.add_argument(
            "--rows", type=int, default=50, help="rows to print (%(default)s)"
        )
    obsolete_cmd = add_command("obsolete", show_obsolete, "output_dir")
    obsolete_cmd.add_argument(
        "--keep", type=int, default=VERSIONS_KEPT, help="commits (%(default)s)"
    )


def session() -> SparkSession:
    """Get the session. Local mode defaults to ERROR logging and one shuffle partition per core."""
    settings = {
        "spark.ui.enabled": False,
        "spark.python.sql.dataFrameDebugging.enabled": False,
    }
    spark = SparkSession.builder.appName("centavo").config(map=settings).getOrCreate()
    sc = spark.sparkContext
    partitions_key = "spark.sql.shuffle.partitions"
    if sc.master.startswith("local"):
        sc.setLogLevel(spark.conf.get("spark.log.level", None) or "ERROR")
        spark.conf.set(
            partitions_key,
            spark.conf.get(partitions_key, None) or sc.defaultParallelism,
        )
    return spark


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, awaiting termination if it starts a streaming query."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("centavo").setLevel(logging.INFO)
    result = args.pop("run")(session(), **args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
