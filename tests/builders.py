"""Helpers for building small test inputs: tables, DataFrames and folders of files."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from centavo import schemas
from centavo.operators.parsing import get_valid_history_transactions

TABLE_SCHEMAS = {
    "transacoes": schemas.HISTORY,
    "csv_files": schemas.CSV_FILES,
    "csv_lines": schemas.CSV_LINES,
    "feed_lines": schemas.FEED_LINES,
}

CSV_HEADER = "id,valor,data,hora,instituicao,tipo"

# Synthetic transactions. The last is a late-arriving record from an earlier month.
CLEAN_RECORDS = [
    '1,"1.200,50",05/01/2025,09:15,Banco Alfa,PIX',
    '2,"99,50",20/01/2025,09:40,Banco Alfa,PIX',
    '3,"300,00",31/01/2025,17:30,Banco Beta,Crédito',
    '4,"2.000,00",01/02/2025,17:05,Banco Beta,TED',
    '5,"0,25",14/02/2025,17:59,Banco Gama,PIX',
    '6,"399,75",31/12/2024,00:00,Banco Gama,Crédito',
]


class Transaction(NamedTuple):
    """A transaction history row, with defaults for fields that a test does not set."""

    id: str | None = "1"
    valor: Decimal | int | None = 10
    data: date | None = date(2025, 3, 1)
    hora_completa: str | None = "09:00"
    instituicao: str | None = "A"
    tipo: str | None = "PIX"


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2025-03-01 00:00."""
    return datetime(2025, 3, 1) + timedelta(**offset)


def _to_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from `rows` with the given schema."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def texts(spark: SparkSession, column: str, values: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with a single string column."""
    return create_dataframe(
        spark, schemas.struct(**{column: schemas.STRING}), zip(values)
    )


def transactions(spark: SparkSession, rows: Iterable[Transaction]) -> DataFrame:
    """Create a DataFrame of the valid transactions in `rows`, with month and hour columns."""
    return get_valid_history_transactions(
        create_dataframe(spark, schemas.HISTORY, rows)
    )


def write_parquet(path: Path, schema: StructType, rows: Iterable[tuple]) -> None:
    """Write the rows as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_tables(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write all four source tables and return the folder path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", schema, rows.get(name, ()))
    return str(folder)


def write_lines(path: Path, *lines: str, newline: str = "\n") -> None:
    """Write a UTF-8 text file atomically, so a streaming reader never sees a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    temp_path.write_bytes("".join(line + newline for line in lines).encode())
    temp_path.rename(path)


def read_table(folder: str, name: str) -> list[tuple]:
    """Read all rows of a source table as tuples."""
    table = pq.read_table(f"{folder}/{name}.parquet", columns=TABLE_SCHEMAS[name].names)
    return [tuple(row.values()) for row in table.to_pylist()]


def read_valid_history(folder: str) -> list[Transaction]:
    """Read the history rows that have a non-null amount and date."""
    rows = (Transaction(*row) for row in read_table(folder, "transacoes"))
    return [row for row in rows if row.valor is not None and row.data is not None]


def read_output_lines(folder: Path | str) -> list[str]:
    """Read lines from part files under `folder` in path order, skipping top-level `_*` folders."""
    part_files = sorted(Path(folder).rglob("part-*"))
    part_files = [
        path for path in part_files if not str(path.relative_to(folder)).startswith("_")
    ]
    return [
        line
        for path in part_files
        for line in path.read_bytes().decode().split("\n")[:-1]
    ]
