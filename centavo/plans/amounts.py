"""Exact and approximate distribution statistics for historical amounts and ids."""

from pyspark.sql import DataFrame, SparkSession

from centavo.jobs.history import ID_SKETCHES, store_id_sketches
from centavo.operators import distribution, sketches
from centavo.plans.common import cast_decimals_to_double, read_history_transactions
from centavo.plans.common_sql import PAST_CTE
from centavo.sources.scratch import create_scratch_folder


def largest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest transactions per institution."""
    return cast_decimals_to_double(
        distribution.largest_transactions(read_history_transactions(spark, data_dir))
    )


LARGEST_TRANSACTIONS_SQL = f"""
WITH {PAST_CTE}
SELECT instituicao,
       row_number() OVER (
           PARTITION BY instituicao ORDER BY past.valor DESC, data, id, hora_completa, tipo
       )::INTEGER AS posicao,
       id, valor::DOUBLE AS valor, data, hora_completa, tipo
FROM past WHERE instituicao IS NOT NULL QUALIFY posicao <= 10"""


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, quartiles and tail percentiles of each institution's amounts."""
    return cast_decimals_to_double(
        distribution.compute_institution_percentiles(
            read_history_transactions(spark, data_dir)
        )
    )


AMOUNT_PERCENTILES_SQL = f"""
WITH {PAST_CTE},
sorted AS (
    SELECT instituicao, count(*) AS n_rows, list(valor::DOUBLE ORDER BY valor) AS amounts
    FROM past WHERE instituicao IS NOT NULL GROUP BY instituicao
)
SELECT instituicao, n_rows,
       amounts[(25 * n_rows + 99) // 100] AS p25, amounts[(50 * n_rows + 99) // 100] AS p50,
       amounts[(75 * n_rows + 99) // 100] AS p75, amounts[(90 * n_rows + 99) // 100] AS p90,
       amounts[(99 * n_rows + 99) // 100] AS p99
FROM sorted"""


def amount_decile_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure concentration as each transaction decile's share of the total amount."""
    return cast_decimals_to_double(
        distribution.compute_decile_shares(read_history_transactions(spark, data_dir))
    )


AMOUNT_DECILE_SHARES_SQL = f"""
WITH {PAST_CTE},
placed AS (SELECT valor, row_number() OVER (ORDER BY valor) AS i, count(*) OVER () AS n FROM past)
SELECT ((10 * i + n - 1) // n)::INTEGER AS decile, count(*) AS n_rows,
       min(valor)::DOUBLE AS min_valor, max(valor)::DOUBLE AS max_valor,
       sum(valor)::DOUBLE AS soma_valor,
       soma_valor / nullif((SELECT sum(valor) FROM past), 0)::DOUBLE AS share
FROM placed GROUP BY decile"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose amount is an extreme outlier for their institution and type."""
    return cast_decimals_to_double(
        distribution.find_outliers(read_history_transactions(spark, data_dir))
    )


AMOUNT_OUTLIERS_SQL = f"""
WITH {PAST_CTE},
quartiles AS (
    SELECT instituicao, tipo,
           list(valor ORDER BY valor)[(count(*) + 3) // 4]::DECIMAL(28, 2) AS q1,
           list(valor ORDER BY valor)[(3 * count(*) + 3) // 4]::DECIMAL(28, 2) AS q3
    FROM past GROUP BY instituicao, tipo
)
SELECT id, data, instituicao, tipo, valor::DOUBLE AS valor,
       (q1 - 3 * (q3 - q1))::DOUBLE AS low_fence, (q3 + 3 * (q3 - q1))::DOUBLE AS high_fence
FROM past JOIN quartiles USING (instituicao, tipo)
WHERE past.valor NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)"""


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct id counts per month and institution, rolled up from stored sketches."""
    snapshot = store_id_sketches(
        read_history_transactions(spark, data_dir), create_scratch_folder(spark, "job")
    )
    return sketches.estimate_distinct_ids(snapshot.read(ID_SKETCHES))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail amounts per type and month, and per type over all time."""
    return sketches.estimate_amount_quantiles(
        read_history_transactions(spark, data_dir)
    )


def frequent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent amounts, such as list prices, with estimated counts."""
    return sketches.frequent_amounts(read_history_transactions(spark, data_dir))
