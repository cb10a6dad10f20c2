"""Variants of the streaming monthly report: deduplicated totals and approximate quantiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from centavo.operators import reports
from centavo.operators.parsing import get_valid_feed_transactions
from centavo.schemas import DOUBLE, LONG, MONTHLY_REPORT, STRING, struct
from centavo.sources.store import Table
from centavo.streaming.runner import (
    DEFAULT_INTERVAL,
    Batch,
    start_batch_commits,
    start_batch_overwrites,
)
from centavo.streaming.state import use_large_state_conf

DISTINCT_MONTHLY = Table("distinct_monthly", MONTHLY_REPORT)
MONTHLY_QUANTILES = Table(
    "monthly_quantiles", struct(mes_ano=STRING, qtd_mes=LONG, p50=DOUBLE, p95=DOUBLE)
)

# The relative rank error of an estimate is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def start_distinct_monthly(
    lines: DataFrame, folder: str, every: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Maintain the `DISTINCT_MONTHLY` report, deduplicating lines by their exact text.

    A duplicate can arrive arbitrarily late, so every distinct line stays in on-disk state
    indefinitely. An aggregation is used instead of `dropDuplicates`, which would shuffle all
    copies of a line to one task. A line is new if it was first and last seen in the same batch.
    """
    new_lines = (
        get_valid_feed_transactions(lines)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("value", "mes_ano", "valor")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )

    def update_report(batch: Batch) -> dict[Table, DataFrame]:
        existing_df = batch.before.read(DISTINCT_MONTHLY).select(
            "mes_ano", "total_mes", "qtd_mes"
        )
        combined_df = existing_df.union(batch.rows.select("mes_ano", "valor", F.lit(1)))
        monthly_df = reports.monthly(
            combined_df.toDF("mes_ano", "soma_valor", "qtd_transacoes")
        )
        return {DISTINCT_MONTHLY: monthly_df}

    with use_large_state_conf(lines.sparkSession):
        return start_batch_commits(new_lines, folder, update_report, every, "update")


def start_monthly_quantiles(
    lines: DataFrame, folder: str, every: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Maintain `MONTHLY_QUANTILES`: the count and approximate median and p95 for each month.

    The state is one small sketch per month, whose error bound holds regardless of batching.
    """
    quantiles = F.percentile_approx(
        F.col("valor").cast("double"), [0.5, 0.95], _QUANTILE_ACCURACY
    )
    monthly_df = (
        get_valid_feed_transactions(lines)
        .groupBy("mes_ano")
        .agg(
            F.count("*").alias("qtd_mes"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p95"),
        )
    )
    return start_batch_overwrites(monthly_df, folder, MONTHLY_QUANTILES, every)
