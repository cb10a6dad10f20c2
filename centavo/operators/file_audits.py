"""Audits of delivered files: record counts, misparsed amounts and duplicate deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.distributed.lookup import drop_unique, lookup
from centavo.distributed.materialize import materialize
from centavo.distributed.running import add_running_aggregates
from centavo.functions.aggregates import sum_where
from centavo.functions.amounts import parse_amount
from centavo.operators.parsing import (
    flag_misread_amounts,
    split_csv_lines,
    is_valid,
    parse_csv,
)


def audit_deliveries(csv_files: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Count valid and rejected records per file, and flag files whose line 1 is a transaction."""
    is_record = F.col("line_no") != 1
    has_amount = F.col("valor").isNotNull()
    counts = (
        parse_csv(split_csv_lines(csv_lines))
        .groupBy("file_id")
        .agg(
            F.count_if(is_record).alias("n_records"),
            F.count_if(is_record & is_valid()).alias("n_valid"),
            F.count_if(is_record & ~has_amount).alias("n_bad_amount"),
            F.count_if(is_record & has_amount & F.col("data").isNull()).alias(
                "n_bad_date"
            ),
            sum_where(is_record & is_valid(), "valor").alias("soma_valor"),
            F.bool_or(~is_record & is_valid()).alias("header_missing"),
        )
    )
    file_names = csv_files.select("file_id", "file_name")
    return file_names.join(counts, "file_id", "full").fillna(0).fillna(False)


def compute_misread_totals(file_records: DataFrame) -> DataFrame:
    """Compute how much amounts written with a decimal point overstate each month's file total.

    Parsing strips every dot, so `1200.50` is reported as 100 times its value. Each suspect amount
    is reparsed with the dot as the decimal separator and commas as thousands separators.
    """
    reparsed_amount = parse_amount(F.replace("valor_bruto", F.lit(","), F.lit("")))
    reported_total = F.sum("valor")
    reparsed_total = F.sum(
        F.coalesce(F.when(F.col("suspect"), reparsed_amount), "valor")
    )
    return (
        flag_misread_amounts(file_records)
        .filter(is_valid())
        .groupBy("mes_ano")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if("suspect").alias("n_suspect"),
            reported_total.alias("total_reported"),
            reparsed_total.alias("total_reread"),
            (reported_total - reparsed_total).alias("overstated"),
        )
    )


def redelivered_files(csv_files: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Return files in `csv_files` whose non-header lines match an earlier file's, in order.

    Files are compared by digests summed from per-line hashes, so a large file is hashed in
    parallel across tasks and no pairwise file comparison is needed.
    """
    data_lines = csv_lines.filter(F.col("line_no") != 1)
    candidate_lines = lookup(
        data_lines, _find_duplicate_candidates(data_lines), ["file_id"], "semi"
    )
    file_digests = materialize(
        _compute_ordered_digests(candidate_lines).join(csv_files, "file_id")
    )
    originals = file_digests.groupBy("digest").agg(
        F.min(F.struct("landed_at", "file_id"))["file_id"].alias("original_file_id")
    )
    return (
        lookup(file_digests, originals, ["digest"])
        .filter(F.col("file_id") != F.col("original_file_id"))
        .select("file_id", "file_name", "landed_at", "original_file_id", "n_records")
    )


def _find_duplicate_candidates(data_lines: DataFrame) -> DataFrame:
    """Find files that share a cheap, order-independent checksum, without shuffling their lines."""
    checksums = data_lines.groupBy("file_id").agg(
        _sum_as_decimal(F.xxhash64("linha")).alias("checksum")
    )
    return drop_unique(materialize(checksums), ["checksum"]).select("file_id")


def _compute_ordered_digests(data_lines: DataFrame) -> DataFrame:
    """Return per-file `n_records` and a `digest` summing the SHA-256 of each line and position."""
    hashed = data_lines.select(
        "file_id", "line_no", "line_id", F.sha2("linha", 256).alias("line_hash")
    )
    # Line numbers may have gaps, so assign consecutive positions.
    numbered = add_running_aggregates(
        materialize(hashed), ["file_id"], ["line_no", "line_id"], {"position": F.lit(1)}
    ).withColumn("hash", F.sha2(F.concat_ws(":", "position", "line_hash"), 256))
    hash_chunks = (
        F.conv(F.col("hash").substr(start, 16), 16, 10) for start in (1, 17, 33, 49)
    )
    return numbered.groupBy("file_id").agg(
        F.count("*").alias("n_records"),
        F.concat_ws(":", *map(_sum_as_decimal, hash_chunks)).alias("digest"),
    )


def _sum_as_decimal(bits: Column) -> Column:
    return F.sum(bits.cast("decimal(28,0)"))
