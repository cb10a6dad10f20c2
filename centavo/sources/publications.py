"""Publish and read the four reports as a consistent snapshot of CSV files with headers."""

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from centavo import schemas
from centavo.operators.reports import Reports
from centavo.sources import folders
from centavo.sources.store import Snapshot, Store, Table

POINTER_FILE = "current.json"

# Standard CSV that round-trips every name: null is an empty field and the empty string is `""`.
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads `""` as null unless `nullValue` is overridden, so set it to a random sentinel that
# cannot appear in a report.
_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "nullValue": uuid.uuid4().hex,
    "mode": "FAILFAST",
}


def _make_report_table(name: str, schema: StructType) -> Table:
    return Table(
        name,
        schema,
        format="csv",
        write_options=_WRITE_OPTIONS,
        read_options=_READ_OPTIONS,
    )


KPIS = _make_report_table("dash_kpis_gerais", schemas.KPI_REPORT)
MONTHLY = _make_report_table("dash_analise_mes", schemas.MONTHLY_REPORT)
INSTITUTIONS = _make_report_table("dash_analise_inst", schemas.INSTITUTION_REPORT)
HOURLY = _make_report_table("dash_analise_hora", schemas.HOURLY_REPORT)
REPORT_TABLES = (KPIS, MONTHLY, INSTITUTIONS, HOURLY)


def publish(
    store: Store, reports: Reports, beside: Mapping[Table, DataFrame] | None = None
) -> Snapshot:
    """Replace all four reports in one commit. Part files sorted by name preserve row order.

    For non-Spark readers, each report is then merged into a single file at its `fixed_path`.
    Each file is replaced atomically, but the four are updated one by one. Readers that need a
    consistent snapshot should use `POINTER_FILE`, which maps each report's name to its folder.
    """
    snapshot = store.commit({**dict(zip(REPORT_TABLES, reports)), **(beside or {})})
    spark, root = snapshot.spark, snapshot.root
    report_dirs = {
        report.name: f"{report.name}/{snapshot.version}" for report in REPORT_TABLES
    }
    for report in REPORT_TABLES:
        folder, header = (
            f"{root}/{report_dirs[report.name]}",
            ",".join(report.schema.names) + "\n",
        )
        file_names = folders.list_names(spark, folder)
        part_files = [
            f"{folder}/{name}" for name in file_names if name.startswith("part-")
        ]
        folders.replace_file_atomically(
            spark, fixed_path(root, report), header.encode(), part_files
        )
    folders.replace_file_atomically(
        spark, f"{root}/{POINTER_FILE}", json.dumps(report_dirs).encode()
    )
    return snapshot


def fixed_path(reports_dir: str, report: Table) -> str:
    """Return the stable path of the single CSV file holding a report's current version."""
    return f"{reports_dir}/{report.name}.csv"


def read_fixed_file(spark: SparkSession, reports_dir: str, report: Table) -> DataFrame:
    """Read a report from its `fixed_path` with a 1-based `row_no`; empty if the file is missing."""
    path = fixed_path(reports_dir, report)
    df = report.empty(spark)
    if folders.exists(spark, path):
        df = spark.read.schema(report.schema).options(**_READ_OPTIONS).csv(path)
    # A multiline CSV file is read as a single partition, so the generated IDs are consecutive.
    return df.withColumn("row_no", F.monotonically_increasing_id() + 1)


def _is_published(snapshot: Snapshot, report: Table) -> bool:
    return any(
        folders.exists(snapshot.spark, folder) for folder in snapshot.folders_of(report)
    )


def read_report(snapshot: Snapshot, report: Table) -> DataFrame:
    """Read one report from a committed snapshot; empty if the report is missing."""
    if not _is_published(snapshot, report):
        return report.empty(snapshot.spark)
    return snapshot.read(report)


def read_reports(snapshot: Snapshot) -> Reports:
    """Read all four reports from the same snapshot."""
    return Reports(*(read_report(snapshot, report) for report in REPORT_TABLES))


def read_by_header(snapshot: Snapshot, report: Table) -> DataFrame:
    """Read a report as string columns named by its header, for callers that allow missing columns."""
    if not _is_published(snapshot, report):
        return report.empty(snapshot.spark)
    return snapshot.spark.read.options(**_READ_OPTIONS).csv(snapshot.folders_of(report))
