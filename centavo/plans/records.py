"""Record-level parsing, validation and conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centavo.jobs import exports
from centavo.operators import parsing
from centavo.plans.common import (
    read_archived_records,
    cast_decimals_to_double,
    csv_folder,
)
from centavo.plans.common_sql import DELIVERED_CTE, HAS_MISPLACED_DOT, RECEIVED_CTE
from centavo.schemas import RECORD
from centavo.sources import tables
from centavo.sources.deliveries import read_deliveries
from centavo.sources.scratch import create_scratch_folder

# Longer files are split into buckets for staging so that no single task processes the whole file.
_LINES_PER_BUCKET = 1_000_000


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered CSV files as six positional string columns, without validation."""
    input_dir = csv_folder(read_archived_records(spark, data_dir), key="file_id")
    records = read_deliveries(spark, input_dir, key="file_id")
    return records.select("file_id", *RECORD.names).withColumnRenamed(
        "valor_str", "valor"
    )


CSV_SCAN_SQL = rf"""
WITH {DELIVERED_CTE}
SELECT file_id, id, valor_str AS valor, data_str, hora_completa, instituicao, tipo
FROM record_fields WHERE line_no <> 1 AND regexp_matches(linha, '[^\x00-\x20]')"""


def csv_to_line_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the delivered CSV files to text files of feed lines, and return each line written."""
    bucket = F.floor(F.col("line_no") / _LINES_PER_BUCKET)
    partitioned_records = read_archived_records(spark, data_dir).repartition(
        "file_id", bucket
    )
    sorted_records = partitioned_records.sortWithinPartitions(
        "file_id", "line_no", "line_id"
    )
    input_dir = csv_folder(sorted_records, key="line_id")
    output_dir = f"{create_scratch_folder(spark, 'feed')}/lines"
    return exports.convert_keyed(spark, input_dir, output_dir, key="line_id")


CSV_TO_LINE_FEED_SQL = f"""
WITH {DELIVERED_CTE}
SELECT line_id, array_to_string([id, valor_limpo] || f[3:], ';') AS value
FROM record_fields WHERE line_no <> 1 AND len(f) > 1"""


def normalize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered amount in raw and parsed form, flagging likely misparsed values."""
    amounts = parsing.flag_misread_amounts(read_archived_records(spark, data_dir))
    return cast_decimals_to_double(
        amounts.select("line_id", "valor_bruto", "valor_limpo", "valor", "suspect")
    )


NORMALIZE_AMOUNTS_SQL = f"""
WITH {DELIVERED_CTE}
SELECT line_id, valor_str AS valor_bruto, valor_limpo, valor::DOUBLE AS valor,
       valor IS NOT NULL AND {HAS_MISPLACED_DOT} AS suspect
FROM records WHERE line_no <> 1"""


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as text files of feed lines, so that the processor can replay it."""
    output_dir = f"{create_scratch_folder(spark, 'feed')}/lines"
    return exports.export_history(tables.history(spark, data_dir), output_dir)


ENCODE_RECORDS_SQL = """
SELECT concat(id, ';', valor, ';', strftime(data, '%d/%m/%Y'), ';',
              hora_completa, ';', instituicao, ';', tipo) AS value
FROM transacoes"""


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every feed line, valid or not, into its raw fields and derived columns."""
    parsed = parsing.parse_feed(tables.feed_lines(spark, data_dir))
    derived_columns = ["valor", "data", "mes_ano", "hora_simples"]
    return cast_decimals_to_double(
        parsed.select("msg_id", *RECORD.names, *derived_columns)
    )


PARSE_RECORDS_SQL = f"""
WITH {RECEIVED_CTE}
SELECT msg_id, id, valor_str, data_str, hora_completa, instituicao, tipo,
       valor::DOUBLE AS valor, data, mes_ano, hora_simples
FROM feed"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the feed lines that fail validation, each with its rejection reason."""
    snapshot = exports.quarantine(
        tables.feed_lines(spark, data_dir), create_scratch_folder(spark, "job")
    )
    return snapshot.read(exports.QUARANTINE)


REJECTED_LINES_SQL = f"""
WITH {RECEIVED_CTE}
SELECT msg_id, received_at, value,
       CASE WHEN len(f) < 3 THEN 'too_few_fields'
            WHEN valor IS NULL THEN 'bad_amount' ELSE 'bad_date' END AS reason
FROM feed WHERE valor IS NULL OR data IS NULL"""
