"""Audits of the recorded feed for replayed and late-arriving lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.functions.aggregates import sum_where
from centavo.functions.dates import month_key


def audit_connection_replays(lines: DataFrame) -> DataFrame:
    """Count each connection's new lines, replays of other connections and repeats of its own.

    Each distinct line is attributed to the first connection that delivered it. A connection's
    remaining lines are replays, which avoids a join back to the individual lines.
    """
    first_seen_counts = (
        lines.groupBy("value", "conn_id")
        .agg(
            F.min(F.struct("received_at", "msg_id")).alias("first"),
            F.count("*").alias("copies"),
        )
        .groupBy("value")
        .agg(F.min(F.struct("first", "conn_id", "copies")).alias("owner"))
        .groupBy("owner.conn_id")
        .agg(F.count("*").alias("n_new"), F.sum("owner.copies").alias("n_own"))
    )
    connection_stats = lines.groupBy("conn_id").agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.count("*").alias("n_lines"),
    )
    return (
        connection_stats.join(first_seen_counts, "conn_id", "left")
        .fillna(0, ["n_new", "n_own"])
        .select(
            *connection_stats.columns,
            "n_new",
            (F.col("n_lines") - F.col("n_own")).alias("n_replayed"),
            (F.col("n_own") - F.col("n_new")).alias("n_repeated"),
        )
    )


def audit_late_arrivals(transactions: DataFrame) -> DataFrame:
    """Summarize each month's arrival delays in days and the amount received after month end."""
    delay = F.col("delay")
    month = F.trunc("data", "month")
    arrival_date = F.col("received_at").cast("date")
    return (
        transactions.withColumn("delay", F.datediff(arrival_date, "data"))
        .groupBy(month.alias("mes_ano"))
        .agg(
            F.count_if(delay < 0).alias("n_early"),
            F.count_if(delay == 0).alias("n_same_day"),
            F.count_if(delay.between(1, 7)).alias("n_within_week"),
            F.count_if(delay > 7).alias("n_later"),
            F.max(delay).alias("max_delay_days"),
            F.sum("valor").alias("total_mes"),
            sum_where(arrival_date > F.last_day("data"), "valor").alias(
                "total_after_month"
            ),
        )
        .withColumn("mes_ano", month_key(F.col("mes_ano")))
    )
