"""Transactions that replace, reverse or resubmit earlier ones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.distributed.components import connected_components
from centavo.distributed.lookup import Lookup, lookup
from centavo.distributed.materialize import materialize
from centavo.functions.aggregates import sum_where
from centavo.functions.dates import month_key
from centavo.operators.parsing import is_valid
from centavo.schemas import HISTORY

# Values that source systems send when a transaction has no id.
_PLACEHOLDER_IDS = ["", "0"]
_ARRIVAL_COLUMNS = ("received_at", "msg_id")
_CONTENT_COLUMNS = tuple(name for name in HISTORY.names if name != "id")


def get_latest_versions(incoming: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` and the arrival columns of the latest record for each non-empty id."""
    return (
        incoming.filter(F.col("id") != "")
        .groupBy("id")
        .agg(F.max(F.struct(*_ARRIVAL_COLUMNS, *columns)).alias("latest"))
        .select("id", "latest.*")
    )


def get_newer_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each id's latest incoming version if it is newer than all existing rows for that id.

    Existing rows from the feed keep their arrival columns, so replaying the same feed or an older
    one returns no rows. Only the id and arrival columns of `existing` are read.
    """
    latest = materialize(get_latest_versions(incoming, *_CONTENT_COLUMNS))
    matched = Lookup.of(latest.select("id"), ["id"]).join(
        existing.select("id", *_ARRIVAL_COLUMNS), "semi"
    )
    existing_arrivals = matched.groupBy("id").agg(
        F.max(F.struct(*_ARRIVAL_COLUMNS)).alias("held")
    )
    is_new = F.isnull("held")
    return (
        latest.join(existing_arrivals, "id", "left")
        .filter(is_new | (F.struct(*_ARRIVAL_COLUMNS) > F.col("held")))
        .withColumn("outcome", F.when(is_new, "inserted").otherwise("updated"))
    )


def apply_upserts(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert each id's latest change from `get_newer_versions`, replacing its existing rows.

    `target` is shuffled only if there are too many updated ids to broadcast.
    """
    updated_ids = changes.filter(F.col("outcome") == "updated").select("id")
    latest = get_latest_versions(changes, *_CONTENT_COLUMNS, "outcome")
    return Lookup.of(updated_ids, ["id"]).join(target, "anti").unionByName(latest)


def compute_restated_months(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the months whose total or count changes when feed corrections replace past rows.

    A correction is the latest version of an id present in `history`, even if only on an invalid row.
    """
    latest = materialize(
        get_latest_versions(incoming, "valor", "data").drop(*_ARRIVAL_COLUMNS)
    )
    existing = history.select("id", "valor", "data")
    replaced = materialize(
        Lookup.of(latest.select("id"), ["id"]).join(existing, "semi")
    )
    corrections = latest.join(replaced.select("id").distinct(), "id")

    def tag_valid_rows(df: DataFrame, role: str) -> DataFrame:
        return df.filter(is_valid()).withColumn("role", F.lit(role))

    def sum_amounts(role: str) -> Column:
        return sum_where(F.col("role") == role, "valor")

    def count_ids(role: str) -> Column:
        return F.count_if((F.col("role") == role) & F.col("id").isNotNull())

    amount_delta = sum_amounts("correction") - sum_amounts("replaced")
    return (
        tag_valid_rows(existing, "past")
        .unionByName(tag_valid_rows(replaced, "replaced"))
        .unionByName(tag_valid_rows(corrections, "correction"))
        .groupBy(F.trunc("data", "month").alias("mes_ano"))
        .agg(
            sum_amounts("past").alias("total_before"),
            (sum_amounts("past") + amount_delta).alias("total_after"),
            amount_delta.alias("total_change"),
            count_ids("past").alias("qtd_before"),
            (count_ids("past") + count_ids("correction") - count_ids("replaced")).alias(
                "qtd_after"
            ),
        )
        .filter(
            (F.col("total_change") != 0) | (F.col("qtd_before") != F.col("qtd_after"))
        )
        .withColumn("mes_ano", month_key(F.col("mes_ano")))
    )


def compute_combined_monthly_totals(
    file_records: DataFrame, feed_records: DataFrame
) -> DataFrame:
    """Compute monthly totals across files and feed, deduplicated by id.

    The latest feed version takes precedence, as corrections arrive through the feed; otherwise the
    latest file version is used. Rows with a placeholder id cannot be matched, so all are counted.
    """

    def normalize_source(
        df: DataFrame, from_feed: bool, time_column: str, sequence_column: str
    ) -> DataFrame:
        selected = df.select(
            "id", F.lit(from_feed), time_column, sequence_column, "valor", "data"
        )
        return selected.toDF("id", "from_feed", "moment", "line", "valor", "data")

    has_placeholder_id = F.col("id").isin(_PLACEHOLDER_IDS)
    return (
        normalize_source(feed_records, True, "received_at", "msg_id")
        .union(normalize_source(file_records, False, "landed_at", "line_id"))
        .groupBy("id", F.when(has_placeholder_id, F.struct("from_feed", "line")))
        .agg(
            F.max(F.struct("from_feed", "moment", "line", "valor", "data")).alias(
                "best"
            )
        )
        .select("id", "best.*")
        .groupBy(month_key(F.col("data")).alias("mes_ano"))
        .agg(
            F.sum("valor").alias("total_mes"),
            F.count("*").alias("qtd_mes"),
            F.count_if(~F.col("from_feed") & ~has_placeholder_id).alias("n_files_only"),
            F.count_if(has_placeholder_id).alias("n_unidentified"),
        )
    )


def match_reversals(transactions: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Match each negative amount to the latest transaction it could reverse, or nulls if none.

    The original has the same institution and type, the opposite amount, and a date no later than
    the reversal's and at most `lookback_days` before it. Ties go to the smallest id, nulls last.

    Both sides are aggregated to one row per key and day before matching. This avoids a pairwise
    join and bounds each window by the number of days, however common an amount is.
    """
    df = transactions.select("id", "valor", "data", "instituicao", "tipo")
    amount = F.col("valor")
    keys = ["size", "instituicao", "tipo"]
    with_abs_amount = df.withColumn("size", F.abs(amount))
    reversals = materialize(with_abs_amount.filter(amount < 0))

    lookback_window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("data"))
        .rangeBetween(-lookback_days, 0)
    )
    daily_candidate = F.struct(
        F.col("data").alias("original_data"),
        F.min(F.when(amount > 0, F.col("id"))).alias("original_id"),
    )
    matches = (
        lookup(with_abs_amount, reversals.select(*keys).distinct(), keys, "semi")
        .groupBy(*keys, "data")
        .agg(
            F.when(F.max(amount) > 0, daily_candidate).alias("best"),
            F.min(amount).alias("lowest"),
        )
        .withColumn("original", F.max("best").over(lookback_window))
        .filter(F.col("lowest") < 0)
        .select(*keys, "data", "original.*")
    )
    joined = lookup(reversals, matches, [*keys, "data"], "left")
    return joined.select(*df.columns, "original_id", "original_data")


def resubmission_clusters(history: DataFrame) -> DataFrame:
    """Cluster ids linked, directly or transitively, by rows that differ only in their id.

    Rows with a null, an empty id or the placeholder id `0` are ignored. Each id is linked only to
    the smallest id with the same content, so the edge count grows linearly, not quadratically.
    """
    complete_rows = (
        history.select(*HISTORY.names)
        .dropna()
        .filter(~F.col("id").isin(_PLACEHOLDER_IDS))
    )
    duplicate_groups = (
        complete_rows.groupBy(*_CONTENT_COLUMNS)
        .agg(F.min("id").alias("one"), F.max("id").alias("last"))
        .filter(F.col("one") != F.col("last"))
        .drop("last")
    )
    edges = (
        lookup(complete_rows, duplicate_groups, _CONTENT_COLUMNS)
        .select("one", F.col("id").alias("other"))
        .distinct()
    )
    members = materialize(connected_components(edges))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("n_ids")
    )
    return lookup(members, clusters, ["component"]).select(
        F.col("node").alias("id"), "cluster_id", "n_ids"
    )
