"""Ingestion audits for missing, duplicate, late-arriving and conflicting records."""

from pyspark.sql import DataFrame, SparkSession

from centavo.operators import feed_audits, file_audits, id_audits
from centavo.operators.parsing import get_valid_csv_transactions
from centavo.plans.common import (
    read_archived_records,
    cast_decimals_to_double,
    read_history_transactions,
    read_feed_transactions,
)
from centavo.plans.common_sql import (
    DELIVERED_CTE,
    HAS_MISPLACED_DOT,
    PAST_CTE,
    RECEIVED_CTE,
)
from centavo.sources import tables


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total, valid and rejected record counts and the amount loaded per delivered file."""
    files = tables.csv_files(spark, data_dir)
    lines = tables.csv_lines(spark, data_dir)
    return cast_decimals_to_double(file_audits.audit_deliveries(files, lines))


CSV_DELIVERY_AUDIT_SQL = f"""
WITH {DELIVERED_CTE},
checked AS (SELECT *, valor IS NOT NULL AND data IS NOT NULL AS is_valid FROM records)
SELECT file_id, file_name, count(*) FILTER (line_no <> 1) AS n_records,
       count(*) FILTER (line_no <> 1 AND is_valid) AS n_valid,
       count(*) FILTER (line_no <> 1 AND valor IS NULL) AS n_bad_amount,
       count(*) FILTER (line_no <> 1 AND valor IS NOT NULL AND data IS NULL) AS n_bad_date,
       coalesce(sum(valor) FILTER (line_no <> 1 AND is_valid), 0)::DOUBLE AS soma_valor,
       count(*) FILTER (line_no = 1 AND is_valid) > 0 AS header_missing
FROM csv_files FULL JOIN checked USING (file_id) GROUP BY file_id, file_name"""


def misread_amounts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much amounts delivered with a decimal point overstate each month's total."""
    return cast_decimals_to_double(
        file_audits.compute_misread_totals(read_archived_records(spark, data_dir))
    )


MISREAD_AMOUNTS_BY_MONTH_SQL = f"""
WITH {DELIVERED_CTE},
checked AS (
    SELECT mes_ano, valor, {HAS_MISPLACED_DOT} AS suspect,
           try_cast(replace(valor_str, ',', '') AS DECIMAL(18, 2)) AS as_written,
           coalesce(if(suspect, as_written, NULL), valor) AS reread
    FROM delivered
)
SELECT mes_ano, count(*) AS n_records, count(*) FILTER (suspect) AS n_suspect,
       sum(valor)::DOUBLE AS total_reported, sum(reread)::DOUBLE AS total_reread,
       (sum(valor) - sum(reread))::DOUBLE AS overstated
FROM checked GROUP BY mes_ano"""


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier delivery and would be double-counted in the reports."""
    files = tables.csv_files(spark, data_dir)
    lines = tables.csv_lines(spark, data_dir)
    return file_audits.redelivered_files(files, lines)


REDELIVERED_FILES_SQL = """
WITH bodies AS (
    SELECT file_id, list(linha ORDER BY line_no, line_id) AS body
    FROM csv_lines WHERE line_no <> 1 GROUP BY file_id
)
SELECT file_id, file_name, landed_at,
       first(file_id) OVER (PARTITION BY body ORDER BY landed_at, file_id) AS original_file_id,
       len(body) AS n_records
FROM csv_files JOIN bodies USING (file_id) QUALIFY file_id <> original_file_id"""


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that the reports count more than once, as exact duplicates or conflicting versions."""
    return cast_decimals_to_double(
        id_audits.duplicate_ids(read_history_transactions(spark, data_dir))
    )


DUPLICATE_IDS_SQL = f"""
WITH {PAST_CTE},
versions AS (
    SELECT id, count(*) AS n_versions, sum(valor) AS once
    FROM (SELECT DISTINCT * FROM past) GROUP BY id
)
SELECT id, count(*) AS n_rows, n_versions, min(valor)::DOUBLE AS min_valor,
       max(valor)::DOUBLE AS max_valor, min(data) AS first_data, max(data) AS last_data,
       (sum(valor) - once)::DOUBLE AS repeated_valor
FROM past JOIN versions USING (id) WHERE id <> '' GROUP BY id, n_versions, once HAVING count(*) > 1
"""


def id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the transaction id sequence, which indicate records lost in transit."""
    return id_audits.id_gaps(tables.history(spark, data_dir))


ID_GAPS_SQL = """
WITH numbers AS (
    SELECT DISTINCT id::BIGINT AS n FROM transacoes WHERE regexp_full_match(id, '[0-9]{1,18}')
)
SELECT n + 1 AS first_missing, lead(n) OVER (ORDER BY n) - 1 AS last_missing,
       last_missing - n AS n_missing
FROM numbers QUALIFY n_missing > 0"""


def reconcile_files_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the delivered CSV files with the feed by transaction id."""
    csv_transactions = get_valid_csv_transactions(
        read_archived_records(spark, data_dir)
    )
    return id_audits.reconcile(
        csv_transactions, read_feed_transactions(spark, data_dir)
    )


RECONCILE_FILES_WITH_FEED_SQL = f"""
WITH {DELIVERED_CTE}, {RECEIVED_CTE},
c AS (
    SELECT id, count(*) AS n, list_sort(list(DISTINCT (valor, data))) AS s
    FROM delivered GROUP BY id
),
r AS (
    SELECT id, count(*) AS n, list_sort(list(DISTINCT (valor, data))) AS s
    FROM received GROUP BY id
)
SELECT id, coalesce(c.n, 0) AS n_csv, coalesce(r.n, 0) AS n_feed,
       CASE WHEN r.n IS NULL THEN 'csv_only' WHEN c.n IS NULL THEN 'feed_only'
            WHEN c.s = r.s THEN 'match' ELSE 'differ' END AS status
FROM c FULL JOIN r USING (id) WHERE id <> ''"""


def connection_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, replayed and repeated feed lines per connection."""
    return feed_audits.audit_connection_replays(tables.feed_lines(spark, data_dir))


CONNECTION_REPLAY_AUDIT_SQL = """
WITH copies AS (
    SELECT *, row_number() OVER arrival AS copy_no, first(conn_id) OVER arrival AS first_conn
    FROM feed_lines WINDOW arrival AS (PARTITION BY value ORDER BY received_at, msg_id)
)
SELECT conn_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS n_lines,
       count(*) FILTER (copy_no = 1) AS n_new,
       count(*) FILTER (first_conn <> conn_id) AS n_replayed,
       count(*) FILTER (copy_no > 1 AND first_conn = conn_id) AS n_repeated
FROM copies GROUP BY conn_id"""


def late_arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per transaction month and the amount received after month end."""
    return cast_decimals_to_double(
        feed_audits.audit_late_arrivals(read_feed_transactions(spark, data_dir))
    )


LATE_ARRIVALS_BY_MONTH_SQL = f"""
WITH {RECEIVED_CTE}
SELECT mes_ano, count(*) FILTER (delay < 0) AS n_early, count(*) FILTER (delay = 0) AS n_same_day,
       count(*) FILTER (delay BETWEEN 1 AND 7) AS n_within_week,
       count(*) FILTER (delay > 7) AS n_later, max(delay)::INTEGER AS max_delay_days,
       sum(valor)::DOUBLE AS total_mes,
       coalesce(sum(valor) FILTER (strftime(received_at, '%Y-%m') > mes_ano), 0)::DOUBLE
           AS total_after_month
FROM (SELECT *, received_at::DATE - data AS delay FROM received) GROUP BY mes_ano"""
