"""Per-institution anomaly scores for transactions, measured as surprisal in bits.

A value with relative frequency p in an institution's transactions has a surprisal of -log2(p).
Type, hour and amount (conditional on type) are scored separately and summed. Each institution's
frequencies are smoothed toward the global frequencies, which also serve as the fallback for unseen
institutions, so every transaction gets a finite score.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.distributed.materialize import materialize
from centavo.functions.amounts import amount_bucket
from centavo.models.frequencies import FrequencyTable, tally

# Row count at which an institution's frequencies and the global prior have equal weight.
_SMOOTHING = 20
# A globally unseen value is treated as one of this many equally likely values.
_UNSEEN_VALUES = 32
_BUCKETS_PER_LOG_UNIT = 2

_GLOBAL_GROUPINGS = {
    "rows": [],
    "type": ["tipo"],
    "hour": ["hora_simples"],
    "amount": ["tipo", "band"],
}
_GROUPINGS = {
    **{f"all_{name}": columns for name, columns in _GLOBAL_GROUPINGS.items()},
    **{
        f"own_{name}": ["instituicao", *columns]
        for name, columns in _GLOBAL_GROUPINGS.items()
    },
}
# Maps each scored feature to the grouping used as the denominator of its relative frequency.
_PARENT_GROUPING = {"type": "rows", "hour": "rows", "amount": "type"}


class AnomalyModel:
    """Per-institution distributions of type, hour and amount, fitted on historical transactions."""

    def __init__(self, transactions: DataFrame):
        group_cols = ["instituicao", "tipo", "hora_simples", "band"]
        self._cells = materialize(
            _with_amount_bucket(transactions).groupBy(*group_cols).count()
        )
        counts_df = tally(self._cells, _GROUPINGS, F.sum("count"))
        self._frequencies = FrequencyTable(materialize(counts_df), _GROUPINGS)

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add `type_bits`, `hour_bits`, `amount_bits`, their sum `score`, and the `main_reason`."""
        return self._score_banded(_with_amount_bucket(transactions)).drop("band")

    def threshold(self, anomaly_rate: float = 0.001) -> float:
        """Return the score exceeded by at most a fraction `anomaly_rate` of the training rows.

        Return infinity if there is no training data. Scores are rounded up to a tenth of a bit,
        which leaves only a few hundred distinct values to count.
        """
        quantile_tenths = F.percentile(
            F.ceil(F.col("score") * 10), 1 - anomaly_rate, F.col("count")
        )
        (score,) = (
            self._score_banded(self._cells).agg(F.ceil(quantile_tenths) / 10).first()
        )
        return float("inf") if score is None else score

    def _score_banded(self, df: DataFrame) -> DataFrame:
        bits = {feature: F.col(f"{feature}_bits") for feature in _PARENT_GROUPING}
        reasons = (
            F.struct(bits[name].alias("bits"), F.lit(name).alias("aspect"))
            for name in bits
        )
        return (
            self._frequencies.attach(df)
            .withColumns({f"{feature}_bits": _surprisal(feature) for feature in bits})
            .select(
                *df.columns,
                *bits.values(),
                sum(bits.values()).alias("score"),
                F.greatest(*reasons)["aspect"].alias("main_reason"),
            )
        )


def _with_amount_bucket(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn(
        "band", amount_bucket(F.col("valor"), _BUCKETS_PER_LOG_UNIT)
    )


def _surprisal(feature: str) -> Column:
    def get_count(scope: str, grouping: str) -> Column:
        return F.zeroifnull(f"{scope}_{grouping}")

    parent = _PARENT_GROUPING[feature]
    prior = (get_count("all", feature) + 1) / (
        get_count("all", parent) + _UNSEEN_VALUES
    )
    return -F.log2(
        (get_count("own", feature) + prior * _SMOOTHING)
        / (get_count("own", parent) + _SMOOTHING)
    )
