"""Shared CTEs that parse and validate the input of the DuckDB reference queries.

They read views named after the stored tables and define `past`, `feed`, `received`, `latest`,
`records` and `delivered`. Only tests run them.
"""

_WHITESPACE_PATTERN = r"[\x00-\x20]*"

_HOUR_EXPR = rf"""try_cast(
    regexp_extract(hora_completa, '^{_WHITESPACE_PATTERN}([+-]?[0-9]+){_WHITESPACE_PATTERN}(:|$)', 1) AS INTEGER)"""

AMOUNT_EXPR = rf"""try_cast(
    regexp_extract(
        valor_limpo, '^{_WHITESPACE_PATTERN}([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){_WHITESPACE_PATTERN}$', 1
    ) AS DECIMAL(18, 2))"""

DATE_EXPR = """CASE
    WHEN regexp_full_match(data_str, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND data_str NOT LIKE '%/0000'
    THEN try_strptime(data_str, '%d/%m/%Y')::DATE END"""

_TYPED_COLUMNS = f"""{AMOUNT_EXPR} AS valor, {DATE_EXPR} AS data,
    strftime(data, '%Y-%m') AS mes_ano, {_HOUR_EXPR} AS hora_simples"""

IS_CLOCK_TIME = (
    "regexp_full_match(hora_completa, '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')"
)

HAS_MISPLACED_DOT = r"""(
    valor_str LIKE '%,%.%' OR regexp_matches(valor_str, '\.([0-9]{0,2}([^0-9]|$)|[0-9]{4})'))"""

PAST_CTE = f"""
past AS (
    SELECT *, strftime(data, '%Y-%m') AS mes_ano, {_HOUR_EXPR} AS hora_simples
    FROM transacoes WHERE valor IS NOT NULL AND data IS NOT NULL
)"""

RECEIVED_CTE = f"""
feed_fields AS (
    SELECT *, f[1] AS id, f[2] AS valor_str, f[2] AS valor_limpo, f[3] AS data_str,
           f[4] AS hora_completa, f[5] AS instituicao, f[6] AS tipo
    FROM (SELECT *, string_split(value, ';') AS f FROM feed_lines)
),
feed AS (SELECT *, {_TYPED_COLUMNS} FROM feed_fields),
received AS (SELECT * FROM feed WHERE valor IS NOT NULL AND data IS NOT NULL)"""

LATEST_CTE = """
latest AS (
    SELECT * FROM received WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, msg_id DESC) = 1
)"""

_CSV_FIELDS_EXPR = """list_transform(
    regexp_extract_all(',' || linha, ',(("([^"]|"")*)?[^,]*)', 1),
    lambda field: CASE WHEN field LIKE '"%' THEN
        replace(regexp_extract(field, '^"(([^"]|"")*)', 1), '""', '"')
            || regexp_replace(field, '^"([^"]|"")*"?', '')
        ELSE field END)"""

DELIVERED_CTE = f"""
record_fields AS (
    SELECT *, f[1] AS id, coalesce(f[2], '') AS valor_str,
           replace(replace(valor_str, '.', ''), ',', '.') AS valor_limpo,
           coalesce(f[3], '') AS data_str, coalesce(f[4], '') AS hora_completa,
           coalesce(f[5], '') AS instituicao, coalesce(f[6], '') AS tipo
    FROM (SELECT *, {_CSV_FIELDS_EXPR} AS f FROM csv_lines)
),
records AS (SELECT *, {_TYPED_COLUMNS} FROM record_fields),
delivered AS (FROM records WHERE line_no <> 1 AND valor IS NOT NULL AND data IS NOT NULL)"""

MEASURES = """sum(valor)::DOUBLE AS soma_valor, count(id) AS qtd_transacoes,
    max(valor)::DOUBLE AS max_valor, min(valor)::DOUBLE AS min_valor"""


def build_master_sql(relation: str) -> str:
    """Build the master aggregate query over a relation of valid transactions."""
    return f"SELECT mes_ano, instituicao, tipo, hora_simples, {MEASURES} FROM {relation} GROUP BY ALL"


def build_monthly_sql(relation: str) -> str:
    """Build the monthly report query over a relation of valid transactions."""
    return f"""
    SELECT mes_ano, sum(valor)::DOUBLE AS total_mes, count(id) AS qtd_mes,
           total_mes / nullif(qtd_mes, 0) AS ticket_medio_mes
    FROM {relation} GROUP BY mes_ano"""


def build_kpis_sql(relation: str) -> str:
    """Build the KPI query over a relation of valid transactions."""

    def build_mode_sql(key: str) -> str:
        return f"""(SELECT {key} FROM {relation} WHERE {key} IS NOT NULL
                    GROUP BY {key} ORDER BY count(id) DESC, {key} LIMIT 1)"""

    return f"""
    SELECT *, {build_mode_sql("hora_simples")} AS hora_pico, {build_mode_sql("tipo")} AS tipo_mais_comum
    FROM (
        SELECT sum(valor)::DOUBLE AS total_processado, count(id) AS qtd_total,
               coalesce(sum(valor)::DOUBLE / nullif(count(id), 0), 0) AS media_geral,
               max(valor)::DOUBLE AS maior_transacao, min(valor)::DOUBLE AS menor_transacao
        FROM {relation} HAVING count(*) > 0
    )"""


def build_reports_union_sql(relation: str) -> str:
    """Build a query that unions the four reports over a relation of valid transactions."""
    return f"""
    SELECT 'kpis' AS relatorio, NULL::VARCHAR AS chave, total_processado AS total, qtd_total AS qtd,
           media_geral AS media, maior_transacao AS maior, menor_transacao AS menor,
           hora_pico, tipo_mais_comum
    FROM ({build_kpis_sql(relation)})
    UNION ALL BY NAME
    SELECT 'mes' AS relatorio, mes_ano AS chave, total_mes AS total, qtd_mes AS qtd,
           ticket_medio_mes AS media
    FROM ({build_monthly_sql(relation)})
    UNION ALL BY NAME
    SELECT 'inst' AS relatorio, instituicao AS chave, sum(valor)::DOUBLE AS total
    FROM {relation} WHERE instituicao IS NOT NULL GROUP BY instituicao
    UNION ALL BY NAME
    SELECT 'hora' AS relatorio, hora_simples::VARCHAR AS chave, sum(valor)::DOUBLE AS total,
           count(id) AS qtd
    FROM {relation} WHERE hora_simples IS NOT NULL GROUP BY hora_simples"""
