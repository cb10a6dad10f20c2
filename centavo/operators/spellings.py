"""Resolve spelling variants of institution names to a canonical name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.distributed.components import connected_components
from centavo.distributed.lookup import lookup, get_shuffle_partitions
from centavo.distributed.materialize import materialize
from centavo.distributed.running import add_row_numbers
from centavo.functions.names import fold_name


def _canonical_name() -> Column:
    """Select the name with the most rows, breaking ties by the lexicographically smallest."""
    return F.min(F.struct(-F.col("n_rows"), "instituicao"))["instituicao"]


def _aggregate_by_name(transactions: DataFrame) -> DataFrame:
    return (
        transactions.dropna(subset="instituicao")
        .groupBy("instituicao")
        .agg(F.count("*").alias("n_rows"), F.sum("valor").alias("soma_valor"))
    )


def rank_by_normalized_name(transactions: DataFrame) -> DataFrame:
    """Rank institutions by total, merging names that differ only in case, spacing or accents."""
    totals = (
        _aggregate_by_name(transactions)
        .groupBy(fold_name(F.col("instituicao")).alias("folded_name"))
        .agg(
            _canonical_name().alias("instituicao"),
            F.count("*").alias("n_spellings"),
            F.sum("soma_valor").alias("soma_valor"),
        )
    )
    return add_row_numbers(
        materialize(totals), [-F.col("soma_valor"), "folded_name"], "posicao"
    )


def build_one_edit_edges(normalized_names: DataFrame) -> DataFrame:
    """Build edges (`one`, `other`) connecting all distinct `form` values at edit distance 1.

    Two strings are one edit apart if and only if they share the prefix and suffix around a gap of
    at most one character. Each string gets a 128-bit hash per gap as a blocking key (`hole`) and
    is linked to the smallest `form_id` in that block. A block holds at most one string per Unicode
    character.
    """
    name, gap_index = F.col("form"), F.col("cut")
    position = F.shiftright(gap_index, 1)
    prefix = F.left(name, position)
    suffix = F.substr(name, position + 1 + gap_index.bitwiseAND(1))
    return (
        normalized_names.repartition(
            get_shuffle_partitions(normalized_names.sparkSession), "form"
        )
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.length(name) * 2)))
        .select(
            "form_id",
            F.unhex(F.md5(F.concat_ws(":", position, prefix, suffix))).alias("hole"),
        )
        .select(
            F.min("form_id").over(Window.partitionBy("hole")).alias("one"),
            F.col("form_id").alias("other"),
        )
    )


def cluster_names(history: DataFrame) -> DataFrame:
    """Map each non-empty name to the most frequent spelling in its cluster.

    Clusters are connected components of names at edit distance 1. Comparison ignores case and
    leading or trailing spaces.
    """
    normalized_name = F.trim(F.lower("instituicao"))
    names = materialize(
        history.filter(F.col("instituicao") != "")
        .groupBy("instituicao")
        .agg(F.count("*").alias("n_rows"))
        .withColumns({"form": normalized_name, "form_id": F.md5(normalized_name)})
    )
    components = connected_components(
        build_one_edit_edges(names.select("form", "form_id").distinct())
    )
    members = materialize(
        lookup(
            names, components.withColumnRenamed("node", "form_id"), ["form_id"], "left"
        ).select(
            "instituicao",
            "n_rows",
            F.coalesce("component", "form_id").alias("component"),
        )
    )
    clusters = members.groupBy("component").agg(
        _canonical_name().alias("canonical_name"), F.count("*").alias("cluster_size")
    )
    return lookup(members, clusters, ["component"]).drop("component")


def rank_by_clustered_name(transactions: DataFrame, clusters: DataFrame) -> DataFrame:
    """Rank institutions by total, using the canonical names from `cluster_names`."""
    totals = (
        _aggregate_by_name(transactions)
        .join(clusters.select("instituicao", "canonical_name"), "instituicao", "left")
        .groupBy(F.coalesce("canonical_name", "instituicao").alias("instituicao"))
        .agg(F.count("*").alias("n_spellings"), F.sum("soma_valor").alias("soma_valor"))
    )
    return add_row_numbers(
        materialize(totals), [-F.col("soma_valor"), "instituicao"], "posicao"
    )
