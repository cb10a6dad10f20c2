"""Input and output schemas for transaction data.

Column names are Portuguese, like the data: `valor` (amount), `data` (date), `hora_completa`
(raw time string), `hora_simples` (hour), `instituicao` (institution), `tipo` (type), `mes_ano`
(month as yyyy-MM), `soma` (sum) and `qtd` (count).
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BINARY = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Monetary values are always decimals, so that totals do not depend on how rows are partitioned.
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


HISTORY_COLUMNS = {
    "id": STRING,
    "valor": AMOUNT,
    "data": DATE,
    "hora_completa": STRING,
    "instituicao": STRING,
    "tipo": STRING,
}
TRANSACTION_COLUMNS = {**HISTORY_COLUMNS, "mes_ano": STRING, "hora_simples": INT}

# Input tables.
HISTORY = struct(**HISTORY_COLUMNS)
CSV_FILES = struct(file_id=LONG, file_name=STRING, landed_at=TIMESTAMP_NTZ)
CSV_LINES = struct(line_id=LONG, file_id=LONG, line_no=INT, linha=STRING)
FEED_LINES = struct(msg_id=LONG, conn_id=LONG, received_at=TIMESTAMP_NTZ, value=STRING)
LANDED_LINES = struct(file_id=LONG, landed_at=TIMESTAMP_NTZ, line_no=INT, linha=STRING)

# The six positional string columns of a CSV record or a feed line.
RECORD = struct(
    id=STRING,
    valor_str=STRING,
    data_str=STRING,
    hora_completa=STRING,
    instituicao=STRING,
    tipo=STRING,
)

MASTER = struct(
    mes_ano=STRING,
    instituicao=STRING,
    tipo=STRING,
    hora_simples=INT,
    soma_valor=TOTAL,
    qtd_transacoes=LONG,
    max_valor=AMOUNT,
    min_valor=AMOUNT,
)

# The four published reports.
KPI_REPORT = struct(
    total_processado=TOTAL,
    qtd_total=LONG,
    media_geral=DOUBLE,
    maior_transacao=AMOUNT,
    menor_transacao=AMOUNT,
    hora_pico=INT,
    tipo_mais_comum=STRING,
)
MONTHLY_REPORT = struct(
    mes_ano=STRING, total_mes=TOTAL, qtd_mes=LONG, ticket_medio_mes=DOUBLE
)
INSTITUTION_REPORT = struct(instituicao=STRING, soma_valor=TOTAL)
HOURLY_REPORT = struct(hora_simples=INT, qtd_transacoes=LONG, soma_valor=TOTAL)
