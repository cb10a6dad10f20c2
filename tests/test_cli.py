"""Tests for CLI commands, chained in the test Spark session as a scheduler would run them."""

import inspect

import pytest

from centavo import cli, schemas
from centavo.jobs.exports import QUARANTINE
from centavo.jobs.history import CHANGES
from centavo.jobs.loads import MASTER, TRANSACTIONS
from centavo.streaming import processor
from tests import builders
from tests.builders import CLEAN_RECORDS, CSV_HEADER, Transaction, timestamp_at

pytestmark = pytest.mark.usefixtures("spark")


def run(*args: object) -> None:
    cli.main([str(arg) for arg in args])


@pytest.fixture
def inputs(tmp_path):
    """Create a directory with a small dataset for each input type."""
    feed_rows = [
        (1, 1, timestamp_at(), "2;99;01/03/2025;09:00;A;PIX"),
        (2, 1, timestamp_at(), "junk"),
    ]
    builders.write_lines(tmp_path / "csv" / "a.csv", CSV_HEADER, *CLEAN_RECORDS)
    builders.write_tables(
        tmp_path / "data", transacoes=[Transaction()], feed_lines=feed_rows
    )
    builders.write_parquet(
        tmp_path / "received" / "a.parquet", schemas.FEED_LINES, feed_rows
    )
    landed_rows = [(1, timestamp_at(), 2, "2,99")]
    builders.write_parquet(
        tmp_path / "landed" / "a.parquet", schemas.LANDED_LINES, landed_rows
    )
    return {folder.name: folder for folder in tmp_path.iterdir()}


def test_all_ingestion_paths_produce_same_dashboard(inputs, tmp_path, capsys):
    def render_dashboard(name: str) -> str:
        run("dashboard", tmp_path / name)
        return capsys.readouterr().out

    assert render_dashboard("batch") == "Nothing has been published yet.\n"
    run("backfill", inputs["csv"], tmp_path / "batch")
    run(
        "process-csv",
        inputs["csv"],
        tmp_path / "csv-state",
        tmp_path / "direct",
        "--once",
    )
    run("convert", inputs["csv"], tmp_path / "lines")
    run(
        "process-lines",
        tmp_path / "lines",
        tmp_path / "state",
        tmp_path / "fed",
        "--once",
    )
    batch_output = render_dashboard("batch")
    assert "R$ 4,000.00" in batch_output and "R$ 2,300.00" in batch_output
    assert batch_output == render_dashboard("direct") == render_dashboard("fed")

    run("progress", tmp_path / "state")
    assert "|6|6|5|1|" in capsys.readouterr().out.replace(" ", "")


def test_history_can_be_exported_and_queried(spark, inputs, tmp_path):
    run("export-history", inputs["data"], tmp_path / "lines")
    run("query", "monthly_report", inputs["data"], "--save", tmp_path / "saved")
    assert builders.read_output_lines(tmp_path / "lines") == [
        "1;10.00;01/03/2025;09:00;A;PIX"
    ]
    assert spark.read.parquet(str(tmp_path / "saved")).collect() == [
        ("2025-03", 10, 1, 10)
    ]


def test_archive_export_preserves_raw_records(tmp_path):
    # Synthetic malformed records.
    records = ['#1, "a" ,\\', '"open', 'é,"a""b"c']
    archive = [
        (line_no, 7, line_no, text)
        for line_no, text in enumerate(["own,header", *records], 1)
    ]
    data_dir = builders.write_tables(tmp_path / "data", csv_lines=archive)
    run("export-archive", data_dir, tmp_path / "csv", "--key", "file_id")
    header = "file_id,id,valor,data,hora_completa,instituicao,tipo"
    expected = [header, *(f"7,{record}" for record in records)]
    assert builders.read_output_lines(tmp_path / "csv") == expected


def test_socket_command_defaults_to_localhost_and_five_second_trigger():
    arguments = vars(cli.build_parser().parse_args(["process-socket", "out"]))
    assert arguments.pop("run") is processor.process_socket
    bound = inspect.signature(processor.process_socket).bind("session", **arguments)
    assert bound.args == ("session", "out", "localhost", 9999, "5 seconds")
