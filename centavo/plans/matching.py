"""Record and name matching: corrections, reversals, resubmissions and misspellings."""

from pyspark.sql import DataFrame, SparkSession

from centavo.operators import corrections, spellings
from centavo.operators.parsing import get_valid_csv_transactions
from centavo.plans.common import (
    cast_decimals_to_double,
    read_landed_lines,
    read_history_transactions,
    read_feed_transactions,
)
from centavo.plans.common_sql import DELIVERED_CTE, LATEST_CTE, PAST_CTE, RECEIVED_CTE
from centavo.sources import tables
from centavo.sources.deliveries import parse_archived_deliveries


def restate_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how corrections from the feed change the historical monthly report."""
    history = tables.history(spark, data_dir)
    feed_transactions = read_feed_transactions(spark, data_dir)
    return cast_decimals_to_double(
        corrections.compute_restated_months(history, feed_transactions)
    )


RESTATE_MONTHLY_REPORT_SQL = f"""
WITH {PAST_CTE}, {RECEIVED_CTE}, {LATEST_CTE},
restated AS (
    SELECT id, valor, mes_ano FROM past ANTI JOIN latest USING (id)
    UNION ALL
    SELECT id, valor, mes_ano FROM latest SEMI JOIN transacoes USING (id)
),
b AS (SELECT mes_ano, sum(valor) AS total, count(id) AS qtd FROM past GROUP BY mes_ano),
a AS (SELECT mes_ano, sum(valor) AS total, count(id) AS qtd FROM restated GROUP BY mes_ano)
SELECT mes_ano, coalesce(b.total, 0)::DOUBLE AS total_before,
       coalesce(a.total, 0)::DOUBLE AS total_after,
       (coalesce(a.total, 0) - coalesce(b.total, 0))::DOUBLE AS total_change,
       coalesce(b.qtd, 0) AS qtd_before, coalesce(a.qtd, 0) AS qtd_after
FROM b FULL JOIN a USING (mes_ano) WHERE total_change <> 0 OR qtd_before <> qtd_after"""


def combined_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one monthly report from the files and feed, which overlap and are each incomplete."""
    csv_transactions = get_valid_csv_transactions(
        parse_archived_deliveries(read_landed_lines(spark, data_dir))
    )
    return cast_decimals_to_double(
        corrections.compute_combined_monthly_totals(
            csv_transactions, read_feed_transactions(spark, data_dir)
        )
    )


COMBINED_MONTHLY_REPORT_SQL = f"""
WITH {DELIVERED_CTE}, {RECEIVED_CTE}, {LATEST_CTE},
landed AS (FROM delivered JOIN csv_files USING (file_id)),
counted AS (
    SELECT mes_ano, valor, 'feed' AS origin FROM latest WHERE id <> '0'
    UNION ALL
    SELECT mes_ano, valor, 'files' FROM landed ANTI JOIN latest USING (id) WHERE id NOT IN ('', '0')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, line_id DESC) = 1
    UNION ALL
    SELECT mes_ano, valor, 'none' FROM received WHERE id IN ('', '0')
    UNION ALL
    SELECT mes_ano, valor, 'none' FROM landed WHERE id IN ('', '0')
)
SELECT mes_ano, sum(valor)::DOUBLE AS total_mes, count(*) AS qtd_mes,
       count(*) FILTER (origin = 'files') AS n_files_only,
       count(*) FILTER (origin = 'none') AS n_unidentified
FROM counted GROUP BY mes_ano"""


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each negative amount to the latest transaction it could reverse, if any."""
    return cast_decimals_to_double(
        corrections.match_reversals(read_history_transactions(spark, data_dir))
    )


REVERSAL_MATCHING_SQL = f"""
WITH {PAST_CTE},
reversals AS (SELECT *, row_number() OVER () AS row_no FROM past WHERE valor < 0)
SELECT r.id, r.valor::DOUBLE AS valor, r.data, r.instituicao, r.tipo,
       o.id AS original_id, o.data AS original_data
FROM reversals r
LEFT JOIN past o ON o.instituicao = r.instituicao AND o.tipo = r.tipo AND o.valor = -r.valor
    AND r.data - o.data BETWEEN 0 AND 30
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY o.data DESC, o.id NULLS LAST) = 1"""


def resubmission_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids that are likely duplicate submissions of the same transaction."""
    return corrections.resubmission_clusters(tables.history(spark, data_dir))


RESUBMISSION_CLUSTERS_SQL = """
WITH RECURSIVE
usable AS (SELECT * FROM transacoes WHERE id NOT IN ('', '0')),
links AS (
    SELECT DISTINCT a.id, b.id AS other
    FROM usable a JOIN usable b USING (valor, data, hora_completa, instituicao, tipo)
    WHERE a.id <> b.id
),
reached AS (
    SELECT id, other FROM links
    UNION
    SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
)
SELECT id, min(other) AS cluster_id, count(*) AS n_ids FROM reached GROUP BY id"""


def institution_ranking_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank institutions after normalizing case, whitespace and accents in their names."""
    return cast_decimals_to_double(
        spellings.rank_by_normalized_name(read_history_transactions(spark, data_dir))
    )


INSTITUTION_RANKING_FOLDED_SQL = rf"""
WITH {PAST_CTE},
names AS (
    SELECT instituicao, count(*) AS n_rows, sum(valor) AS total,
           regexp_replace(lower(instituicao), '[\x{{300}}-\x{{36F}}]', '', 'g')
               .translate('áàâãéêíóôõúüç', 'aaaaeeiooouuc')
               .regexp_replace('[ \t\r\n\xA0]+', ' ', 'g')
               .trim(' ') AS folded_name
    FROM past WHERE instituicao IS NOT NULL GROUP BY instituicao
)
SELECT folded_name, first(names.instituicao ORDER BY n_rows DESC, names.instituicao) AS instituicao,
       count(*) AS n_spellings, sum(total)::DOUBLE AS soma_valor,
       row_number() OVER (ORDER BY sum(total) DESC, folded_name) AS posicao
FROM names GROUP BY folded_name"""


def institution_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every institution name to its canonical spelling by clustering likely typos."""
    return spellings.cluster_names(tables.history(spark, data_dir))


def institution_ranking_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank institutions, grouping misspelled names under their canonical spelling."""
    clusters = spellings.cluster_names(tables.history(spark, data_dir))
    return cast_decimals_to_double(
        spellings.rank_by_clustered_name(
            read_history_transactions(spark, data_dir), clusters
        )
    )
