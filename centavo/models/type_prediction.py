"""Transaction type prediction from amount, time and institution.

The model is naive Bayes over two feature groups: amount and origin (hour and institution). Each
is smoothed hierarchically from coarse to fine, with a finer cell weighted against the coarser
estimate by its row count. A common fee is therefore matched on its exact amount, while an unseen
amount or institution backs off to its amount band or hour.

The model is a table of counts by cell and type, covering every type and amount. Only the most
frequent type in each of an input's cells is scored, so cost does not grow with the number of types.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.distributed.lookup import Lookup, lookup
from centavo.distributed.materialize import materialize
from centavo.functions.aggregates import sum_where
from centavo.functions.amounts import amount_bucket, safe_divide
from centavo.models.frequencies import Groupings, cell_key, explode_cells, tally

# Row count at which a cell has the same weight as the coarser estimate.
_SMOOTHING = 20
_FEATURE_COLUMNS = ["size", "hora_simples", "instituicao"]
_AMOUNT_GROUPINGS = {
    "by_band": ["band"],
    "by_narrow_band": ["narrow_band"],
    "by_amount": ["size"],
}
_ORIGIN_GROUPINGS = {"by_hour": ["hora_simples"], "by_institution": ["instituicao"]}
# "jointly" is not used in scoring; it only adds a candidate type that no single feature ranks first.
_FEATURE_GROUPINGS = {
    "overall": [],
    **_AMOUNT_GROUPINGS,
    **_ORIGIN_GROUPINGS,
    "jointly": ["band", *_FEATURE_COLUMNS[1:]],
}


def _is_labelled() -> Column:
    return F.coalesce(F.col("tipo") != "", F.lit(False))


def _with_bands(df: DataFrame) -> DataFrame:
    abs_amount = F.col("size")
    return df.withColumns(
        {
            "band": amount_bucket(abs_amount, 1),
            "narrow_band": amount_bucket(abs_amount, 3),
        }
    )


class TypeModel:
    """A classifier trained on transactions whose type is neither null nor empty."""

    def __init__(self, transactions: DataFrame):
        labelled = _with_bands(
            transactions.filter(_is_labelled()).withColumn("size", F.abs("valor"))
        )
        counts = materialize(
            tally(labelled, _FEATURE_GROUPINGS, F.count("*"), "tipo").drop("division")
        )
        cell_stats = counts.groupBy("cell").agg(
            F.sum("tally").alias("n_rows"), _argmax_type("tally", "leader")
        )
        self._counts = Lookup.of(counts, ["cell", "tipo"])
        self._cells = Lookup.of(materialize(cell_stats), ["cell"])

    def predict(self, transactions: DataFrame) -> DataFrame:
        """Add the predicted type, `tipo_previsto`, which is null only without training data."""
        df = transactions.withColumn("size", F.abs("valor"))
        df = df.withColumn("input", cell_key("input", _FEATURE_COLUMNS))
        distinct_inputs = materialize(df.select("input", *_FEATURE_COLUMNS).distinct())
        input_stats = materialize(
            self._cells.join(
                _with_bands(distinct_inputs).select(
                    "input", explode_cells(_FEATURE_GROUPINGS)
                )
            )
            .groupBy("input")
            .agg(
                F.collect_set("leader").alias("leaders"),
                F.collect_list(F.struct("division", "cell", "n_rows")).alias("cells"),
            )
        )
        candidates = input_stats.withColumn("tipo", F.explode("leaders"))
        predictions = (
            self._counts.join(
                candidates.select("input", "tipo", F.inline("cells")), "left"
            )
            .groupBy("input", "tipo")
            .agg(_likelihood_score().alias("score"))
            .groupBy("input")
            .agg(_argmax_type("score", "tipo_previsto"))
        )
        predicted = lookup(df, predictions, ["input"], "left")
        return predicted.select(*transactions.columns, "tipo_previsto")


def _argmax_type(measure: str, alias: str) -> Column:
    """Aggregate to the type with the highest `measure`, breaking ties by the smallest type."""
    return F.min(F.struct(-F.col(measure), "tipo"))["tipo"].alias(alias)


def _likelihood_score() -> Column:
    """Aggregate an input's cells into the unnormalized posterior probability of a type."""

    def get_count(grouping: str, measure: str) -> Column:
        return F.zeroifnull(sum_where(F.col("division") == grouping, measure))

    def estimate_probability(groupings: Groupings) -> Column:
        estimate = prior
        for name in groupings:
            type_count = get_count(name, "tally")
            cell_count = get_count(name, "n_rows")
            estimate = (type_count + estimate * _SMOOTHING) / (cell_count + _SMOOTHING)
        return estimate

    prior = get_count("overall", "tally") / get_count("overall", "n_rows")
    return (
        estimate_probability(_AMOUNT_GROUPINGS)
        * estimate_probability(_ORIGIN_GROUPINGS)
        / prior
    )


def predict_missing_types(transactions: DataFrame, test_months: int = 3) -> DataFrame:
    """Predict types for all unlabelled rows and all rows in the latest `test_months` with data.

    The model is trained on earlier months only, so labelled rows in the result are a holdout set.
    """
    months = transactions.select(F.trunc("data", "month").alias("month")).distinct()
    latest_months = (
        months.orderBy(F.desc("month")).select(F.unix_date("month")).take(test_months)
    )
    is_test = F.col("data") >= F.date_from_unix_date(
        F.lit(latest_months[-1][0] if latest_months else 0)
    )
    model = TypeModel(transactions.filter(~is_test))
    return model.predict(transactions.filter(is_test | ~_is_labelled()))


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy on labelled rows by month and actual type."""
    n_correct = F.count_if(F.col("tipo") == F.col("tipo_previsto"))
    return (
        predictions.filter(_is_labelled())
        .groupBy("mes_ano", "tipo")
        .agg(
            F.count("*").alias("n_rows"),
            n_correct.alias("n_correct"),
            safe_divide(n_correct, F.count("*")).alias("accuracy"),
        )
    )
