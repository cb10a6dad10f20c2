"""Models fitted to historical transactions."""

from pyspark.sql import DataFrame, SparkSession

from centavo.models import (
    anomalies,
    clipping,
    drift,
    forecast,
    profiles,
    tiers,
    type_prediction,
)
from centavo.plans.common import (
    cast_decimals_to_double,
    read_history_transactions,
    read_feed_transactions,
)
from centavo.schemas import HISTORY


def clipped_average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each institution's average ticket after iteratively removing outliers."""
    return clipping.clipped_averages(read_history_transactions(spark, data_dir))


def amount_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket amounts into five data-driven tiers and return each tier's range, count and total."""
    return cast_decimals_to_double(
        tiers.compute_amount_tiers(read_history_transactions(spark, data_dir))
    )


def hourly_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group institutions into four clusters by hourly profile, e.g. office hours or overnight."""
    return profiles.cluster_profiles(
        profiles.build_hourly_profiles(read_history_transactions(spark, data_dir))
    )


def forecast_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each institution's daily transaction count for the next two weeks."""
    return forecast.forecast_volume(read_history_transactions(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast error over the last two weeks with a weekly seasonal naive baseline."""
    return forecast.backtest(read_history_transactions(spark, data_dir))


def predict_missing_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the type for rows missing one and for the holdout set (the latest three months)."""
    predictions = type_prediction.predict_missing_types(
        read_history_transactions(spark, data_dir)
    )
    return cast_decimals_to_double(predictions.select(*HISTORY.names, "tipo_previsto"))


def type_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact-match prediction accuracy per type on the three-month holdout set."""
    predictions = type_prediction.predict_missing_types(
        read_history_transactions(spark, data_dir)
    )
    return type_prediction.accuracy(predictions)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each valid feed line based on its institution's history."""
    model = anomalies.AnomalyModel(read_history_transactions(spark, data_dir))
    feed_transactions = read_feed_transactions(spark, data_dir).select(
        "msg_id", "received_at", "id", "instituicao", "tipo", "hora_simples", "valor"
    )
    return cast_decimals_to_double(model.score(feed_transactions))


def institution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each institution's types, hours and amounts between history and feed."""
    return drift.compute_drift(
        read_history_transactions(spark, data_dir),
        read_feed_transactions(spark, data_dir),
    )
