"""Maintenance jobs for the feed and its transaction table, run against scratch folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centavo.distributed.lookup import Lookup
from centavo.distributed.materialize import materialize
from centavo.distributed.running import add_row_numbers
from centavo.jobs import compaction, exports, recovery, relay
from centavo.operators.parsing import is_valid, parse_feed_leniently
from centavo.plans.common import cast_decimals_to_double
from centavo.plans.common_sql import AMOUNT_EXPR, DATE_EXPR, DELIVERED_CTE, RECEIVED_CTE
from centavo.sources import feed, tables
from centavo.sources.replay import Replay
from centavo.sources.scratch import create_scratch_folder
from centavo.sources.store import open_snapshot
from centavo.streaming import ingest

# A replayed delivery's folder name encodes its arrival order, file ID and file name hash.
_FILE_ID_PATTERN = r"/delivery=\d+_(-?\d+)_\w+/[^/]*$"
_FILE_NAME_PATTERN = r"_([0-9a-f]+)/[^/]*$"
# Placeholder header for archived files with no line 1. Starts with a Unicode noncharacter.
_NO_HEADER_SENTINEL = "\ufdd0no header"


def relay_deliveries_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay delivered files over several runs, skipping duplicates, and return the resulting feed."""
    listing = tables.csv_files(spark, data_dir)
    delivery_name = F.format_string(
        "%019d_%d_%s", "turn", "file_id", F.sha2("file_name", 256)
    )
    numbered_files = add_row_numbers(listing, ["landed_at", "file_id"], "turn")
    files = materialize(
        numbered_files.select("file_id", "turn", delivery_name.alias("delivery"))
    )
    replay = Replay(files, "turn")
    inbox_dir = replay.files(
        _get_file_lines(files, tables.csv_lines(spark, data_dir)), "turn", "place"
    )
    feed_dir = create_scratch_folder(spark, "feed")
    state_dir = create_scratch_folder(spark, "state")
    for _ in replay.releases():
        relay.relay_deliveries(
            spark, inbox_dir, feed_dir, state_dir, name=_FILE_NAME_PATTERN
        )
    file_id = (
        F.regexp_extract("path", _FILE_ID_PATTERN, 1).cast("long").alias("file_id")
    )
    return relay.read_relayed(spark, feed_dir, state_dir).select(
        file_id, "record_no", "value"
    )


RELAY_DELIVERIES_TO_FEED_SQL = f"""
WITH {DELIVERED_CTE}, contents AS (
    SELECT file_id, list(linha ORDER BY line_no, line_id) AS lines FROM csv_lines GROUP BY file_id
), originals AS (
    SELECT file_id FROM csv_files JOIN contents USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY file_name, lines ORDER BY landed_at, file_id) = 1
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no, line_id) AS record_no,
       array_to_string([id, valor_limpo] || f[3:], ';') AS value
FROM record_fields SEMI JOIN originals USING (file_id)
WHERE line_no <> 1 AND len(f) > 1"""


def _get_file_lines(files: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Return file lines with sort key `place`. Each file gets exactly one header, with a null key."""
    lines = csv_lines.withColumn("place", F.struct("line_no", "line_id"))
    header_lines = F.sort_array(F.collect_list(F.struct("line_id", "linha")))["linha"]
    is_header = F.col("line_no") == 1
    header = F.array_join(header_lines, "\n").alias("linha")
    headers = files.join(
        lines.filter(is_header).groupBy("file_id").agg(header), "file_id", "left"
    )
    body = Lookup.of(files, ["file_id"]).join(lines.filter(~is_header))
    return body.unionByName(
        headers.fillna({"linha": _NO_HEADER_SENTINEL}), allowMissingColumns=True
    )


def compact_transaction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the table before and after its last load, and return monthly totals and file stats."""
    lines = tables.feed_lines(spark, data_dir)
    table_dir = create_scratch_folder(spark, "job")
    replay = Replay(lines, "received_at")
    stream = feed.stream_received_lines(spark, replay.parquet(lines, "received_at"))
    for remaining_loads in replay.releases():
        ingest.start_ingest(stream, table_dir, every=None).awaitTermination()
        if remaining_loads == 1:
            compaction.compact_transactions(spark, table_dir, versions_kept=1)

    stats_before = materialize(
        compaction.get_monthly_file_stats(open_snapshot(spark, table_dir))
    )
    snapshot = compaction.compact_transactions(spark, table_dir, versions_kept=1)
    stats_after = compaction.get_monthly_file_stats(snapshot).toDF(
        "mes_ano", "files_after", "bytes_after"
    )
    return cast_decimals_to_double(
        snapshot.read(ingest.INGESTED)
        .groupBy("mes_ano")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("valor").alias("soma_valor"),
            F.min("msg_id").alias("first_msg_id"),
            F.max("msg_id").alias("last_msg_id"),
        )
        .join(
            stats_before.select("mes_ano", F.col("n_files").alias("files_before")),
            "mes_ano",
        )
        .join(stats_after, "mes_ano")
    )


def recover_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse rejected lines leniently and flag which ones were recovered into the table."""
    quarantine_dir = create_scratch_folder(spark, "quarantine")
    table_dir = create_scratch_folder(spark, "job")
    exports.quarantine(tables.feed_lines(spark, data_dir), quarantine_dir)
    recovery.recover_lines(spark, quarantine_dir, table_dir)
    unrecovered = parse_feed_leniently(
        open_snapshot(spark, quarantine_dir).read(exports.QUARANTINE)
    )
    recovered = ingest.read_ingested(spark, table_dir)
    columns = ["msg_id", "id", "valor", "data", is_valid().alias("recovered")]
    return cast_decimals_to_double(
        recovered.select(*columns).union(unrecovered.select(*columns))
    )


RECOVER_REJECTED_LINES_SQL = rf"""
WITH {RECEIVED_CTE}, bare AS (
    SELECT msg_id, id, regexp_replace(valor_str, '^[\x00-\x20]*R\$', '') AS amount,
           regexp_replace(data_str, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS day
    FROM feed WHERE valor IS NULL OR data IS NULL
), rewritten AS (
    SELECT msg_id, id,
           if(len(string_split(amount, ',')) = 2 AND amount NOT LIKE '%,%.%',
              replace(replace(amount, '.', ''), ',', '.'), amount) AS valor_limpo,
           CASE WHEN day LIKE '__.__.____' THEN replace(day, '.', '/')
                WHEN day LIKE '____-__-__' THEN day[9:10] || '/' || day[6:7] || '/' || day[1:4]
                ELSE day END AS data_str
    FROM bare
)
SELECT msg_id, id, {AMOUNT_EXPR}::DOUBLE AS valor, {DATE_EXPR} AS data,
       valor IS NOT NULL AND data IS NOT NULL AS recovered
FROM rewritten"""
