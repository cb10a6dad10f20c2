"""Streaming alerts on incoming transactions, each appended exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from centavo.distributed.lookup import Lookup
from centavo.distributed.materialize import materialize
from centavo.distributed.quantiles import exact_percentiles
from centavo.distributed.running import MAX, add_running_aggregates
from centavo.models.anomalies import AnomalyModel
from centavo.operators.parsing import get_valid_feed_transactions
from centavo.schemas import (
    AMOUNT,
    DOUBLE,
    HISTORY_COLUMNS,
    LONG,
    TIMESTAMP_NTZ,
    STRING,
    struct,
)
from centavo.sources.store import Table
from centavo.streaming.runner import DEFAULT_INTERVAL, Batch, start_batch_commits

MAXIMA = Table("maxima", struct(instituicao=STRING, maximum=AMOUNT))
NEW_MAXIMA = Table(
    "new_maxima",
    struct(
        msg_id=LONG,
        received_at=TIMESTAMP_NTZ,
        id=STRING,
        instituicao=STRING,
        valor=AMOUNT,
        previous_max=AMOUNT,
    ),
    appended=True,
)
ABOVE_HISTORY = Table(
    "above_history",
    struct(
        msg_id=LONG,
        id=STRING,
        instituicao=STRING,
        tipo=STRING,
        valor=AMOUNT,
        threshold=AMOUNT,
    ),
    appended=True,
)
ANOMALIES = Table(
    "anomalies",
    struct(
        msg_id=LONG,
        received_at=TIMESTAMP_NTZ,
        **HISTORY_COLUMNS,
        score=DOUBLE,
        main_reason=STRING,
    ),
    appended=True,
)


def start_new_maximum_alerts(
    lines: DataFrame, folder: str, every: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append to `NEW_MAXIMA` each line whose amount exceeds its institution's previous maximum.

    Lines must be in arrival order across batches. Within a batch, only lines above the stored
    maximum are sorted, and these quickly become rare.
    """

    def process_batch(batch: Batch) -> dict[Table, DataFrame]:
        amount = F.col("valor")
        previous_maxima = batch.before.read(MAXIMA)
        transactions = get_valid_feed_transactions(batch.rows).dropna(
            subset="instituicao"
        )
        candidates = materialize(
            Lookup.of(previous_maxima, ["instituicao"])
            .join(
                transactions.select(
                    "msg_id", "received_at", "id", "instituicao", amount
                ),
                "left",
            )
            .filter(F.isnull("maximum") | (amount > F.col("maximum")))
        )
        with_running_max = add_running_aggregates(
            candidates,
            group_by=["instituicao"],
            order_by=["received_at", "msg_id"],
            measures={"in_batch": amount},
            combiner=MAX,
            inclusive=False,
        )
        alerts = with_running_max.filter(
            F.isnull("in_batch") | (amount > F.col("in_batch"))
        )
        combined_amounts = previous_maxima.union(
            candidates.select("instituicao", amount)
        )
        return {
            NEW_MAXIMA: alerts.withColumn(
                "previous_max", F.coalesce("in_batch", "maximum")
            ),
            MAXIMA: combined_amounts.groupBy("instituicao").agg(
                F.max("maximum").alias("maximum")
            ),
        }

    return start_batch_commits(lines, folder, process_batch, every)


def compute_history_thresholds(transactions: DataFrame, percent: int = 99) -> Lookup:
    """Compute the exact percentile of historical amounts per institution and type as `threshold`."""
    keys = ["instituicao", "tipo"]
    percentiles = exact_percentiles(transactions, keys, [percent])
    thresholds = percentiles.select(*keys, F.col(f"p{percent}").alias("threshold"))
    return Lookup.of(materialize(thresholds), keys)


def start_above_history_alerts(
    lines: DataFrame,
    thresholds: Lookup,
    folder: str,
    every: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append to `ABOVE_HISTORY` each line above its threshold from `compute_history_thresholds`.

    The thresholds are static, and lines with no matching threshold produce no alert.
    """

    def process_batch(batch: Batch) -> dict[Table, DataFrame]:
        transactions = get_valid_feed_transactions(batch.rows).select(
            "msg_id", "id", *thresholds.keys, "valor"
        )
        return {
            ABOVE_HISTORY: thresholds.join(transactions).filter(
                F.col("valor") > F.col("threshold")
            )
        }

    return start_batch_commits(lines, folder, process_batch, every)


def start_anomaly_alerts(
    lines: DataFrame,
    model: AnomalyModel,
    threshold: float,
    folder: str,
    every: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append to `ANOMALIES` each line that `model` scores above `threshold`."""

    def process_batch(batch: Batch) -> dict[Table, DataFrame]:
        transactions = get_valid_feed_transactions(batch.rows).select(
            "msg_id", "received_at", *HISTORY_COLUMNS, "hora_simples"
        )
        return {ANOMALIES: model.score(transactions).filter(F.col("score") > threshold)}

    return start_batch_commits(lines, folder, process_batch, every)
