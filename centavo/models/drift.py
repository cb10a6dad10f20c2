"""Distribution drift between an institution's historical and recent transactions.

Drift indicates that thresholds and models fitted on the historical data are stale.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.functions.amounts import amount_bucket

_FEATURE_COLUMNS = {"type": "tipo", "hour": "hora_simples", "amount": "band"}


def compute_drift(
    past_df: DataFrame, recent_df: DataFrame, min_rows: int = 30
) -> DataFrame:
    """Measure distribution drift per institution and feature (`aspect`): type, hour or amount.

    `chi_square` is Pearson's statistic, expected to be near its `degrees` of freedom without drift.
    `shift` is Cramer's V: 0 for identical distributions, 1 for disjoint ones. Null is treated as
    its own category.

    Every non-null institution is included. `thin_evidence` flags those with fewer than `min_rows`
    rows in either period. The statistics are null only if one period has no rows for it.
    """
    columns = [
        "instituicao",
        "tipo",
        "hora_simples",
        amount_bucket(F.col("valor"), 1).alias("band"),
    ]
    combined_df = past_df.select(*columns, F.lit(True).alias("is_past")).union(
        recent_df.select(*columns, F.lit(False))
    )
    n_past = F.col("n_past")
    n_recent = F.col("n_recent")
    count_exprs = [F.sum(n_past).alias("n_past"), F.sum(n_recent).alias("n_recent")]
    feature = F.coalesce(
        *(
            F.when(F.grouping(column) == 0, name)
            for name, column in _FEATURE_COLUMNS.items()
        )
    )
    group_cols = ["instituicao", *_FEATURE_COLUMNS.values()]
    contingency_df = (
        combined_df.dropna(subset="instituicao")
        .groupBy(*group_cols)
        .agg(
            F.count_if("is_past").alias("n_past"),
            F.count_if(~F.col("is_past")).alias("n_recent"),
        )
        .groupingSets(
            [["instituicao", column] for column in _FEATURE_COLUMNS.values()],
            *group_cols,
        )
        .agg(feature.alias("aspect"), *count_exprs)
    )

    # The expanded chi-square formula uses only sums over cells, so totals need not be joined back.
    has_both_periods = F.least(n_past, n_recent) > 0
    raw_phi_squared = F.col("past") / n_past + F.col("recent") / n_recent - 1
    phi_squared = F.when(has_both_periods, F.greatest(raw_phi_squared, F.lit(0.0)))
    return (
        contingency_df.groupBy("instituicao", "aspect")
        .agg(
            *count_exprs,
            (F.count("*") - 1).alias("degrees"),
            F.sum(n_past**2 / (n_past + n_recent)).alias("past"),
            F.sum(n_recent**2 / (n_past + n_recent)).alias("recent"),
        )
        .withColumns(
            {
                "chi_square": phi_squared * (n_past + n_recent),
                "shift": F.sqrt(phi_squared),
            }
        )
        .withColumn("thin_evidence", F.least(n_past, n_recent) < min_rows)
        .drop("past", "recent")
    )
