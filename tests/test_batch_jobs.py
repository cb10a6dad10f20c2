"""Tests for the batch jobs using files on disk. The malformed records are synthetic."""

import os
from decimal import Decimal

import pytest

from centavo import schemas
from centavo.jobs import exports, history, loads
from centavo.jobs.backfill import backfill
from centavo.operators.reports import union_reports
from centavo.plans.loads import backfill_csv_to_reports
from centavo.sources import deliveries
from centavo.sources.deliveries import read_deliveries
from centavo.sources.publications import KPIS, REPORT_TABLES, read_reports
from centavo.streaming.processor import process_csv_folder
from tests.builders import (
    CLEAN_RECORDS,
    CSV_HEADER,
    Transaction,
    timestamp_at,
    create_dataframe,
    read_table,
    transactions,
    write_lines,
    read_output_lines,
)
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "in box"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(params=["whole", "shared"])
def either_reader(request, monkeypatch):
    """Run a test with both the whole-file reader and the split reader used for large files."""
    if request.param == "shared":
        monkeypatch.setattr(deliveries, "WHOLE_FILE_BYTES", 0)


@pytest.mark.usefixtures("either_reader")
def test_skips_first_line_even_without_header(spark, inbox):
    write_lines(
        inbox / "windows.csv", "\ufeffcodigo,quantia", '1,"2,5"', "", newline="\r\n"
    )
    write_lines(
        inbox / "deeper" / "headless.csv", "lost,1", '2, 3 ,,,"a,""b""",c,extra'
    )
    write_lines(inbox / "empty.csv")
    records = read_deliveries(spark, str(inbox)).select(*schemas.RECORD.names)
    assert sorted(collect_rows(records)) == [
        ("1", "2,5", "", "", "", ""),
        ("2", " 3 ", "", "", 'a,"b"', "c"),
    ]


def test_conversion_preserves_all_fields_and_normalizes_only_amount(
    spark, inbox, output
):
    write_lines(
        inbox / "a.csv",
        CSV_HEADER,
        '1.0,"1.200,50",a;b,,"1,5",x,y',
        "short",
        "",
        "2,abc",
    )
    exports.convert_deliveries(spark, str(inbox), output)
    assert read_output_lines(output) == ["1.0;1200.50;a;b;;1,5;x;y", "2;abc"]


def test_incremental_conversion_appends_only_new_files(spark, inbox, output):
    def convert() -> list[str]:
        exports.convert_deliveries(spark, str(inbox), output)
        return read_output_lines(output)

    write_lines(inbox / "b.csv", CSV_HEADER, "1,1")
    assert convert() == convert() == ["1;1"]
    write_lines(inbox / "a.csv", CSV_HEADER, "2,2")
    assert convert() == ["1;1", "2;2"]


def test_conversion_recovers_from_crash_after_commit(spark, inbox, output, monkeypatch):
    write_lines(inbox / "a.csv", CSV_HEADER, "1,1")
    with monkeypatch.context() as patch:
        patch.setattr("centavo.jobs.relay._release", lambda *_: None)
        exports.convert_deliveries(spark, str(inbox), output)
    assert read_output_lines(output) == []
    exports.convert_deliveries(spark, str(inbox), output)
    assert read_output_lines(output) == ["1;1"]


@pytest.mark.usefixtures("either_reader")
def test_conversion_preserves_line_order_across_partitions(spark, inbox, output):
    write_lines(inbox / "large.csv", CSV_HEADER, *(f"{n},1" for n in range(20_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    try:
        exports.convert_deliveries(spark, str(inbox), output)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert read_output_lines(output) == [f"{n};1" for n in range(20_000)]


def test_exported_history_has_one_line_per_row(spark, output):
    history_df = create_dataframe(
        spark, schemas.HISTORY, [Transaction(tipo="Débito"), (None,) * 6]
    )
    exports.export_history(history_df, output)
    assert read_output_lines(output) == ["1;10.00;01/03/2025;09:00;A;Débito", ";;;;;"]


def test_backfill_writes_master_and_four_ordered_reports(spark, inbox, output):
    write_lines(inbox / "a.csv", CSV_HEADER, *CLEAN_RECORDS[2:], "junk")
    snapshot = backfill(spark, str(inbox), output)
    assert snapshot.read(loads.MASTER).count() == 4
    assert {
        table.name: read_output_lines(*snapshot.folders_of(table))
        for table in REPORT_TABLES
    } == {
        "dash_kpis_gerais": [
            ",".join(KPIS.schema.names),
            "2700.00,4,675.0,2000.00,0.25,17,Crédito",
        ],
        "dash_analise_mes": [
            "mes_ano,total_mes,qtd_mes,ticket_medio_mes",
            "2024-12,399.75,1,399.75",
            "2025-01,300.00,1,300.0",
            "2025-02,2000.25,2,1000.125",
        ],
        "dash_analise_inst": [
            "instituicao,soma_valor",
            "Banco Beta,2300.00",
            "Banco Gama,400.00",
        ],
        "dash_analise_hora": [
            "hora_simples,qtd_transacoes,soma_valor",
            "0,1,399.75",
            "17,3,2300.25",
        ],
    }


def test_backfill_rerun_overwrites_unless_all_records_are_invalid(spark, inbox, output):
    counts = []
    for records in (CLEAN_RECORDS, CLEAN_RECORDS[:2], ["junk"]):
        write_lines(inbox / "a.csv", CSV_HEADER, *records)
        counts.append(backfill(spark, str(inbox), output).read(KPIS).first().qtd_total)
    assert counts == [6, 2, 2]


def test_file_ingestion_is_idempotent(spark, inbox, output):
    def ingest():
        snapshot = loads.ingest_deliveries(read_deliveries(spark, str(inbox)), output)
        return snapshot.read(loads.TRANSACTIONS)

    write_lines(inbox / "a.csv", CSV_HEADER, *CLEAN_RECORDS[:2], "junk")
    assert [ingest().count(), ingest().count()] == [2, 2]
    write_lines(inbox / "b.csv", CSV_HEADER, CLEAN_RECORDS[0], CLEAN_RECORDS[5])
    df = ingest()
    assert df.count() == 4
    assert collect_rows(df.filter("mes_ano = '2024-12'").select("valor")) == [
        (Decimal("399.75"),)
    ]
    assert all("/mes_ano=" in path for path in df.inputFiles())


def test_overwritten_file_is_loaded_exactly_once(spark, inbox, output):
    def load() -> tuple[int, int]:
        records = read_deliveries(spark, str(inbox))
        transactions_df = loads.ingest_deliveries(records, f"{output}/table").read(
            loads.TRANSACTIONS
        )
        master_df = loads.merge_deliveries(records, f"{output}/master").read(
            loads.MASTER
        )
        return (
            transactions_df.count(),
            master_df.groupBy().sum("qtd_transacoes").first()[0],
        )

    write_lines(inbox / "a.csv", CSV_HEADER, CLEAN_RECORDS[0])
    assert load() == (1, 1)
    write_lines(inbox / "a.csv", CSV_HEADER, *CLEAN_RECORDS[1:3])
    assert load() == load() == (3, 3)


def test_merge_updates_null_key_groups_and_is_idempotent(spark, inbox, output):
    loads.seed_master(transactions(spark, [Transaction(hora_completa=None)]), output)
    write_lines(
        inbox / "a.csv", CSV_HEADER, "2,5,09/03/2025,xx,A,PIX", "3,1,09/03/2025,8,B,TED"
    )
    for _ in range(2):
        snapshot = loads.merge_deliveries(read_deliveries(spark, str(inbox)), output)
    expected = [
        ("2025-03", "A", "PIX", None, 15, 2, 10, 5),
        ("2025-03", "B", "TED", 8, 1, 1, 1, 1),
    ]
    assert_same_rows(collect_rows(snapshot.read(loads.MASTER)), expected)


def test_single_row_upsert_does_not_rewrite_base(spark, output):
    history_df = create_dataframe(
        spark, schemas.HISTORY, [Transaction(str(n)) for n in range(20)]
    )
    seeded = history.seed_history(history_df, output)
    feed = create_dataframe(
        spark, schemas.FEED_LINES, [(1, 1, timestamp_at(), "7;99;01/03/2025")]
    )
    merged = history.upsert_feed(feed, output)
    assert merged.folders_of(history.BASE) == seeded.folders_of(history.BASE)
    assert collect_rows(merged.read(history.CHANGES).select("id", "outcome")) == [
        ("7", "updated")
    ]

    compacted = history.compact_history(spark, output)
    assert compacted.folders_of(history.CHANGES) == []
    assert_same_rows(
        collect_rows(compacted.read(history.BASE)),
        collect_rows(history.read_history(merged)),
    )


@pytest.mark.parametrize("compact_above", [0, 100], ids=["compacted", "layered"])
def test_replayed_or_stale_feed_does_not_overwrite_latest_version(
    spark, output, compact_above
):
    def upsert(*lines: tuple[int, str]) -> list[tuple]:
        feed = create_dataframe(
            spark,
            schemas.FEED_LINES,
            [(n, 1, timestamp_at(hours=n), text) for n, text in lines],
        )
        history_df = history.read_history(
            history.upsert_feed(feed, output, compact_above)
        )
        return sorted(collect_rows(history_df.select("id", "valor", "outcome")))

    seed_rows = [Transaction("7"), Transaction("7", valor=None), Transaction("007")]
    history.seed_history(create_dataframe(spark, schemas.HISTORY, seed_rows), output)
    lines = (
        (2, "7;1;01/03/2025"),
        (3, "7;2;01/03/2025"),
        (4, "7;bad;"),
        (5, "8;3;01/03/2025"),
    )
    expected = [("007", 10, "kept"), ("7", 2, "updated"), ("8", 3, "inserted")]
    assert (
        upsert(*lines) == upsert(*lines) == upsert((1, "7;99;01/03/2025")) == expected
    )
    assert upsert((6, "8;4;01/03/2025"))[-1] == ("8", 4, "updated")
