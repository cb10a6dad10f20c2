"""Time-series metrics per institution.

Window functions here run over monthly, daily or per-minute subtotals, so partition size is bounded
by the time range and unaffected by data skew across institutions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.distributed.lookup import lookup
from centavo.distributed.materialize import materialize
from centavo.distributed.running import add_running_aggregates
from centavo.functions.amounts import safe_divide
from centavo.functions.dates import minute_of_day, month_index, add_minutes
from centavo.operators.master import compute_subtotals

_MINUTES_PER_DAY = 24 * 60


def _drop_null_institutions(transactions: DataFrame) -> DataFrame:
    return transactions.dropna(subset="instituicao")


def _lag_months(column: str, months: int) -> Column:
    """Return the institution's value exactly `months` calendar months earlier, or null if absent."""
    month_window = Window.partitionBy("instituicao").orderBy("month_no")
    return F.max(column).over(month_window.rangeBetween(-months, -months))


def _compute_monthly_totals(transactions: DataFrame) -> DataFrame:
    return compute_subtotals(
        _drop_null_institutions(transactions), ["instituicao", "mes_ano"]
    ).select(
        "instituicao",
        "mes_ano",
        "soma_valor",
        month_index(F.col("mes_ano")).alias("month_no"),
    )


def monthly_growth(transactions: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date totals with month-over-month and year-over-year growth."""
    total = F.col("soma_valor")
    ytd_window = Window.partitionBy(
        "instituicao", F.floor(F.col("month_no") / 12)
    ).orderBy("month_no")

    def compute_growth(months: int) -> Column:
        prior_total = _lag_months("soma_valor", months)
        return safe_divide(total - prior_total, F.abs(prior_total))

    return (
        _compute_monthly_totals(transactions)
        .withColumns(
            {"growth_month": compute_growth(1), "growth_year": compute_growth(12)}
        )
        .withColumn("year_to_date", F.sum(total).over(ytd_window))
        .withColumnRenamed("soma_valor", "total_mes")
        .drop("month_no")
    )


def compute_monthly_rank(transactions: DataFrame) -> DataFrame:
    """Rank institutions per month, with market share and rank change. Equal totals share a rank."""
    totals = materialize(_compute_monthly_totals(transactions))
    market_totals = totals.groupBy("mes_ano").agg(
        F.count("*").alias("competitors"), F.sum("soma_valor").alias("market")
    )
    running_counts = add_running_aggregates(
        totals, ["mes_ano"], ["soma_valor"], {"not_greater": F.lit(1)}
    )
    ranked = lookup(running_counts, market_totals, ["mes_ano"]).withColumn(
        "posicao", F.col("competitors") - F.col("not_greater") + 1
    )
    return ranked.select(
        "mes_ano",
        "instituicao",
        "soma_valor",
        "posicao",
        safe_divide(F.col("soma_valor"), F.col("market")).alias("share"),
        (_lag_months("posicao", 1) - F.col("posicao")).alias("places_gained"),
    )


def compute_moving_totals(transactions: DataFrame) -> DataFrame:
    """Compute daily totals and rolling totals over the seven calendar days ending on each day."""
    rolling_window = (
        Window.partitionBy("instituicao")
        .orderBy(F.unix_date("data"))
        .rangeBetween(-6, 0)
    )
    return (
        compute_subtotals(
            _drop_null_institutions(transactions), ["instituicao", "data"]
        )
        .select(
            "instituicao",
            "data",
            F.col("soma_valor").alias("total_dia"),
            F.col("qtd_transacoes").alias("qtd_dia"),
            F.sum("soma_valor").over(rolling_window).alias("total_7d"),
            F.sum("qtd_transacoes").over(rolling_window).alias("qtd_7d"),
        )
        .withColumn("ticket_7d", safe_divide(F.col("total_7d"), F.col("qtd_7d")))
    )


def compute_running_totals(transactions: DataFrame) -> DataFrame:
    """Return each transaction with its institution's running total and count.

    Rows are ordered by date, then id with nulls last. Rows tied on both get the same values.
    """
    has_id = F.col("id").isNotNull()
    return add_running_aggregates(
        _drop_null_institutions(transactions).select(
            "instituicao", "data", "id", "valor"
        ),
        group_by=["instituicao"],
        order_by=["data", ~has_id, "id"],
        measures={"running_total": F.col("valor"), "running_qtd": has_id.cast("int")},
    )


def find_peak_windows(transactions: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Find each institution's sliding window with the most rows, taking the earliest on a tie.

    Windows start at a minute that has a row and may cross midnight. Each day is a separate
    partition, padded with the first minutes of the next day.
    """
    if not 1 <= window_minutes <= _MINUTES_PER_DAY:
        raise ValueError("a span lasts from one minute to one day")
    minute = F.col("minute")
    day_offset = F.col("borrowed")
    per_minute = (
        _drop_null_institutions(transactions)
        .groupBy(
            "instituicao", "data", minute_of_day(F.col("hora_completa")).alias("minute")
        )
        .agg(F.count("*").alias("n_rows"), F.sum("valor").alias("soma_valor"))
    )
    day_offsets = F.when(minute < window_minutes - 1, F.lit([0, 1])).when(
        minute.isNotNull(), F.lit([0])
    )
    padded = per_minute.withColumn("borrowed", F.explode(day_offsets)).withColumns(
        {
            "data": F.date_sub("data", day_offset),
            "minute": minute + day_offset * _MINUTES_PER_DAY,
        }
    )
    day_window = Window.partitionBy("instituicao", "data").orderBy(minute)
    sliding_window = day_window.rangeBetween(0, window_minutes - 1)
    window_totals = padded.withColumns(
        {
            "n_rows": F.sum("n_rows").over(sliding_window),
            "soma_valor": F.sum("soma_valor").over(sliding_window),
        }
    ).filter(day_offset == 0)
    sort_key = F.struct(
        -F.col("n_rows"),
        add_minutes(F.col("data"), minute).alias("span_start"),
        "n_rows",
        "soma_valor",
    )
    return (
        window_totals.groupBy("instituicao")
        .agg(F.min(sort_key).alias("best"))
        .select("instituicao", "best.span_start", "best.n_rows", "best.soma_valor")
    )


def find_volume_spikes(
    transactions: DataFrame, lookback_weeks: int = 8, factor: int = 3, min_rows: int = 5
) -> DataFrame:
    """Find days when an institution's row count exceeds `factor` times its baseline.

    The baseline is the mean count for the same weekday over the previous `lookback_weeks`, with
    missing days counted as 0. Days with fewer than `min_rows` rows, or within the first
    `lookback_weeks` of the whole history, are never flagged.
    """
    n_rows = F.col("n_rows")
    lookback_count = F.col("earlier")
    first_day = transactions.agg(F.min("data")).scalar()
    weekday_window = (
        Window.partitionBy("instituicao", F.weekday("data"))
        .orderBy(F.unix_date("data"))
        .rangeBetween(-7 * lookback_weeks, -7)
    )
    return (
        _drop_null_institutions(transactions)
        .groupBy("instituicao", "data")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("earlier", F.coalesce(F.sum(n_rows).over(weekday_window), F.lit(0)))
        .filter(
            (n_rows >= min_rows) & (n_rows * lookback_weeks > lookback_count * factor)
        )
        .filter(F.datediff("data", first_day) >= 7 * lookback_weeks)
        .select(
            "instituicao",
            "data",
            n_rows,
            (lookback_count / lookback_weeks).alias("baseline"),
        )
    )
