"""Daily volume forecasts using a linear trend and weekly seasonality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DAYS_PER_WEEK = 7
_MIN_HISTORY_DAYS = 2 * _DAYS_PER_WEEK
_EPSILON = 1e-9


def _get_day_range(transactions: DataFrame) -> tuple[int, int]:
    """Return the first date as days since the epoch and the inclusive range length in days."""
    day = F.unix_date("data")
    first_day, last_day = transactions.agg(F.min(day), F.max(day)).first()
    return (0, 0) if first_day is None else (first_day, last_day - first_day + 1)


def forecast_volume(transactions: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Forecast each institution's daily row count for the `horizon_days` after the history.

    Fits a least-squares model with one slope and an intercept per weekday to all calendar days in
    the history, counting days without rows as 0. Returns no rows for a history under two weeks.

    All institutions share one calendar, so the fit has a closed form: a weekday's intercept is its
    mean, and the slope is a sum over rows divided by a term that depends only on the calendar.
    This needs only eight sums per institution and avoids generating rows for empty days.
    """
    return _extrapolate(transactions, *_get_day_range(transactions), horizon_days)


def _extrapolate(
    transactions: DataFrame, first_day: int, n_days: int, horizon_days: int
) -> DataFrame:
    if n_days < _MIN_HISTORY_DAYS:
        transactions, n_days = transactions.limit(0), _MIN_HISTORY_DAYS
    weekday_counts = [
        len(range(weekday, n_days, _DAYS_PER_WEEK)) for weekday in range(_DAYS_PER_WEEK)
    ]
    sum_of_squares = sum(count * (count**2 - 1) / 12 for count in weekday_counts)

    def get_weekday_count(day: Column) -> Column:
        return F.lit(weekday_counts)[day % _DAYS_PER_WEEK]

    def get_centered_week(day: Column) -> Column:
        return F.floor(day / _DAYS_PER_WEEK) - (get_weekday_count(day) - 1) / 2

    day = F.col("day")
    fitted = (
        transactions.dropna(subset="instituicao")
        .withColumn("day", F.unix_date("data") - first_day)
        .groupBy("instituicao")
        .agg(
            F.array(
                *(
                    F.count_if(day % _DAYS_PER_WEEK == weekday)
                    for weekday in range(_DAYS_PER_WEEK)
                )
            ).alias("rows"),
            (F.sum(get_centered_week(day)) / sum_of_squares).alias("weekly_slope"),
        )
    )
    weekday_mean = F.col("rows")[day % _DAYS_PER_WEEK] / get_weekday_count(day)
    forecast = weekday_mean + F.col("weekly_slope") * get_centered_week(day)
    forecast_days = F.sequence(F.lit(n_days), F.lit(n_days + horizon_days - 1))
    return fitted.withColumn("day", F.explode(forecast_days)).select(
        "instituicao",
        F.date_from_unix_date(day + first_day).alias("data"),
        F.when(F.abs(forecast) < _EPSILON, 0.0).otherwise(forecast).alias("forecast"),
    )


def backtest(transactions: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Evaluate the forecast using the last `horizon_days` of the history as a holdout.

    Per institution, `mean_error` is the forecast's mean absolute error on the holdout, and
    `naive_error` is that of a baseline repeating the last training week. Both predict 0 for an
    institution first seen in the holdout. Returns no rows with under two weeks of training data.
    """
    first_day, n_days = _get_day_range(transactions)
    holdout_start = first_day + n_days - horizon_days
    day = F.unix_date("data")
    keys = ["instituicao", "data"]
    can_forecast = F.lit(n_days - horizon_days >= _MIN_HISTORY_DAYS)
    transactions = transactions.dropna(subset="instituicao").filter(can_forecast)
    daily_counts = (
        transactions.filter(day >= holdout_start - _DAYS_PER_WEEK)
        .groupBy(*keys)
        .count()
    )
    naive_days = F.sequence(
        day + _DAYS_PER_WEEK, day + _DAYS_PER_WEEK + horizon_days, F.lit(_DAYS_PER_WEEK)
    )
    naive_forecast = (
        daily_counts.filter(day < holdout_start)
        .withColumn("day", F.explode(naive_days))
        .select("instituicao", F.date_from_unix_date("day"), "count")
        .toDF(*keys, "naive")
    )
    actual = F.col("count")
    train_df = transactions.filter(day < holdout_start)
    return (
        _extrapolate(train_df, first_day, n_days - horizon_days, horizon_days)
        .join(daily_counts.filter(day >= holdout_start), keys, "full")
        .join(naive_forecast, keys, "left")
        .fillna(0, ["forecast", "count", "naive"])
        .groupBy("instituicao")
        .agg(
            F.sum(actual).alias("n_actual"),
            F.sum("forecast").alias("n_forecast"),
            (F.sum(F.abs(F.col("forecast") - actual)) / horizon_days).alias(
                "mean_error"
            ),
            (F.sum(F.abs(F.col("naive") - actual)) / horizon_days).alias("naive_error"),
        )
    )
