"""Tests for relay, compaction, recovery, versioning and stable report paths on synthetic input."""

import gzip
from pathlib import Path

import pytest

from centavo import schemas
from centavo.cli import main
from centavo.jobs import compaction, recovery, relay
from centavo.operators.parsing import get_valid_feed_transactions
from centavo.plans.common_sql import RECEIVED_CTE
from centavo.plans.upkeep import compact_transaction_table
from centavo.sources import feed, folders, text_files
from centavo.streaming import ingest, processor, versions
from tests.builders import (
    CSV_HEADER,
    timestamp_at,
    write_lines,
    write_parquet,
    read_output_lines,
)
from tests.comparison import assert_matches_sql, collect_rows

MARCH = "1;10.00;01/03/2025;08:00;A;PIX"
APRIL = "2;5.00;01/04/2025;10:00;B;TED"


def received(*values: str, first: int = 0) -> list[tuple]:
    return [
        (msg_id, 1, timestamp_at(minutes=msg_id), value)
        for msg_id, value in enumerate(values, first)
    ]


def run_micro_batch(spark, tmp_path: Path, start_job, rows: list[tuple]) -> str:
    """Run a streaming job on one new micro-batch and return the job's folder."""
    write_parquet(
        tmp_path / "inbox" / f"{rows[0][0]}.parquet", schemas.FEED_LINES, rows
    )
    lines_df = feed.stream_received_lines(spark, str(tmp_path / "inbox"))
    start_job(lines_df, str(tmp_path / "job"), every=None).awaitTermination()
    return str(tmp_path / "job")


def read_ingested_ids(spark, folder: str) -> list[int]:
    return sorted(row.msg_id for row in ingest.read_ingested(spark, folder).collect())


def list_data_files(folder: str, month: str) -> list[Path]:
    return sorted(Path(folder).glob(f"transactions/*/mes_ano={month}/part-*"))


def power_cut(*_):
    raise OSError("power cut")


def test_relay_does_not_launch_one_task_per_delivery_folder(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    dirs = [str(tmp_path / name) for name in ("in", "feed", "state")]
    n_folders = 40 + 2 * sc.defaultParallelism
    for i in range(n_folders):
        write_lines(tmp_path / f"in/{i:04d}/a.csv", CSV_HEADER, f"{i},1")
    sc.setLocalProperty("spark.jobGroup.id", "relay")
    try:
        relay.relay_deliveries(spark, *dirs)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("relay"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < n_folders / 2
    assert read_output_lines(dirs[1]) == [f"{i};1" for i in range(n_folders)]


def test_read_listed_lines_matches_read_numbered_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "WHOLE_FILE_BYTES", 50)
    # The malformed encodings are synthetic test data.
    contents = {
        "ends.csv": b"a\r\nb\rc\n\n\r\r\n",
        "open.CSV": "﻿ação\n﻿\u0085 x".encode(),
        "blank.txt": b"\n",
        "empty.csv": b"",
        "latin": b"a\xe7\xe3o\n\xff\x85",
        "packed.csv.gz": gzip.compress(b"a\nb\n"),
        "large [1] {ç}+%20*.csv": b"a,b\n" * 20,
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)

    def collect_binary_lines(lines_df) -> list[tuple]:
        return sorted(
            collect_rows(lines_df.withColumn("linha", lines_df.linha.cast("binary")))
        )

    files_df = text_files.list_files(spark, str(tmp_path))
    actual = collect_binary_lines(
        text_files.read_listed_lines(files_df, files_df.drop("content"))
    )
    assert (
        actual
        == collect_binary_lines(text_files.read_numbered_lines(spark, str(tmp_path)))
        and len(actual) == 33
    )


def test_compaction_rewrites_only_fragmented_partitions_and_ingest_resumes(
    spark, tmp_path, monkeypatch
):
    run_micro_batch(spark, tmp_path, ingest.start_ingest, received(MARCH, APRIL))
    folder = run_micro_batch(
        spark, tmp_path, ingest.start_ingest, received(MARCH, first=2)
    )
    march_files = list_data_files(folder, "2025-03")
    april_files = list_data_files(folder, "2025-04")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(folders, "move", power_cut)
        compaction.compact_transactions(spark, folder)
    assert read_ingested_ids(spark, folder) == [0, 1, 2]

    pre_compaction_df = ingest.read_ingested(spark, folder)
    compacted_df = compaction.compact_transactions(spark, folder, versions_kept=2)
    assert pre_compaction_df.count() == 3
    assert collect_rows(
        compaction.get_monthly_file_stats(compacted_df).select("n_files")
    ) == [(1,), (1,)]
    main(["compact", folder, "--keep", "1"])
    assert len(march_files) == 2 and not any(path.exists() for path in march_files)
    assert list_data_files(folder, "2025-04") == april_files
    run_micro_batch(spark, tmp_path, ingest.start_ingest, received(APRIL, first=3))
    assert read_ingested_ids(spark, folder) == [0, 1, 2, 3]


def test_compaction_preserves_all_valid_records(spark, awkward_dir):
    monthly_stats_df = compact_transaction_table(spark, awkward_dir)
    expected_sql = f"""WITH {RECEIVED_CTE}
        SELECT mes_ano, count(*) AS n_rows, sum(valor)::DOUBLE AS soma_valor,
               min(msg_id) AS first_msg_id, max(msg_id) AS last_msg_id, 1::BIGINT AS files_after
        FROM received GROUP BY mes_ano"""
    assert_matches_sql(
        monthly_stats_df.drop("files_before", "bytes_after"), expected_sql, awkward_dir
    )
    assert not monthly_stats_df.filter("files_before > 1").isEmpty()


def test_report_is_replaced_at_same_path_without_affecting_open_readers(
    spark, tmp_path
):
    def publish(name: str, line: str) -> None:
        write_lines(tmp_path / "in" / name, line)
        dirs = (str(tmp_path / folder) for folder in ("in", "state", "reports"))
        processor.process_text_folder(spark, *dirs, every=None).awaitTermination()

    ranking_path = tmp_path / "reports" / "dash_analise_inst.csv"
    publish("0.txt", APRIL)
    with ranking_path.open() as old_handle:
        publish("1.txt", MARCH)
        assert old_handle.read() == "instituicao,soma_valor\nB,5.00\n"
    assert ranking_path.read_text() == "instituicao,soma_valor\nA,10.00\nB,5.00\n"


def test_atomic_replace_concatenates_parts_and_preserves_target_on_failure(
    spark, tmp_path
):
    target = tmp_path / "out" / "report.csv"
    parts = [str(tmp_path / name) for name in "abc"]
    write_lines(tmp_path / "a", "head", "1")
    write_lines(tmp_path / "b", "head", "2")
    folders.replace_file_atomically(spark, str(target), b"head\n", parts[:2])
    with pytest.raises(Exception, match="FileNotFoundException"):
        folders.replace_file_atomically(spark, str(target), b"head\n", parts[1:])
    assert target.read_text() == "head\n1\n2\n" and list(target.parent.iterdir()) == [
        target
    ]
