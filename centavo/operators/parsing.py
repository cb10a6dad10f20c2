"""Parse text lines into typed transactions and serialize them back, in batch or streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.functions import records
from centavo.functions.amounts import (
    has_misplaced_dot,
    normalize_brazilian,
    parse_amount,
    parse_amount_leniently,
)
from centavo.functions.dates import (
    format_date,
    hour_of,
    month_key,
    parse_date,
    parse_date_leniently,
)
from centavo.schemas import RECORD

_AMOUNT_POSITION = RECORD.names.index("valor_str")


def _with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns through a single-row generator to block predicate pushdown.

    With a plain projection, Spark would duplicate the parsing expression in every downstream
    filter on the column. It cannot push a filter below the generator that produces that column.
    """
    passthrough_cols = (name for name in rows.columns if name not in columns)
    fields = (column.alias(name) for name, column in columns.items())
    return rows.select(*passthrough_cols, F.inline(F.array(F.struct(*fields))))


def split_feed_lines(lines: DataFrame) -> DataFrame:
    """Split `value` into six untrimmed string columns.

    Missing fields are null and extra fields are ignored.
    """
    split_df = lines.withColumn("_fields", records.split_feed_line(F.col("value")))
    field_cols = {
        name: F.get("_fields", position) for position, name in enumerate(RECORD.names)
    }
    return split_df.withColumns(field_cols).drop("_fields")


def split_csv_lines(lines: DataFrame) -> DataFrame:
    """Split `linha` into six untrimmed string columns.

    Missing fields are empty strings and extra fields are ignored.
    """
    split_df = lines.withColumn("_fields", records.split_csv_line(F.col("linha")))
    field_cols = {
        name: F.coalesce(records.unquote(F.get("_fields", position)), F.lit(""))
        for position, name in enumerate(RECORD.names)
    }
    return split_df.withColumns(field_cols).drop("_fields")


def with_calendar_keys(rows: DataFrame) -> DataFrame:
    """Add the month (`mes_ano`) and hour (`hora_simples`) columns."""
    return rows.withColumns(
        {
            "mes_ano": month_key(F.col("data")),
            "hora_simples": hour_of(F.col("hora_completa")),
        }
    )


def _with_typed_columns(rows: DataFrame, amount: Column) -> DataFrame:
    string_cols = {
        name: F.col(name) for name in ("id", "hora_completa", "instituicao", "tipo")
    }
    parsed_cols = {"valor": parse_amount(amount), "data": parse_date(F.col("data_str"))}
    return with_calendar_keys(
        _with_pushdown_barrier(rows, **string_cols, **parsed_cols)
    )


def parse_feed(lines: DataFrame) -> DataFrame:
    """Parse feed lines into fields, amount, date, month and hour. Unparseable values are null."""
    return _with_typed_columns(split_feed_lines(lines), F.col("valor_str"))


def parse_feed_leniently(lines: DataFrame) -> DataFrame:
    """Like `parse_feed`, but accept other common amount and date formats. Never infers digits."""
    amount = parse_amount_leniently(F.col("valor_str"))
    date = parse_date_leniently(F.col("data_str"))
    return with_calendar_keys(
        _with_pushdown_barrier(split_feed_lines(lines), valor=amount, data=date)
    )


def parse_csv(csv_records: DataFrame) -> DataFrame:
    """Parse `split_csv_lines` output like `parse_feed`, normalizing amounts into `valor_limpo` first."""
    normalized = csv_records.withColumn(
        "valor_limpo", normalize_brazilian(F.col("valor_str"))
    )
    return _with_typed_columns(normalized, F.col("valor_limpo"))


def is_valid() -> Column:
    """Check that the amount and date are non-null. No other fields are validated."""
    return F.col("valor").isNotNull() & F.col("data").isNotNull()


def get_valid_history_transactions(history: DataFrame) -> DataFrame:
    """Return the valid rows of a typed table, with month and hour columns added."""
    return with_calendar_keys(history.filter(is_valid()))


def get_valid_feed_transactions(lines: DataFrame) -> DataFrame:
    """Parse feed lines and return the valid transactions."""
    return parse_feed(lines).filter(is_valid())


def get_valid_csv_transactions(csv_records: DataFrame) -> DataFrame:
    """Parse CSV records and return the valid transactions."""
    return parse_csv(csv_records).filter(is_valid())


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid feed lines, each with the first rejection `reason` that applies."""
    reason = (
        F.when(F.col("data_str").isNull(), "too_few_fields")
        .when(F.col("valor").isNull(), "bad_amount")
        .otherwise("bad_date")
    )
    return (
        parse_feed(lines)
        .filter(~is_valid())
        .select(*lines.columns, reason.alias("reason"))
    )


def flag_misread_amounts(csv_records: DataFrame) -> DataFrame:
    """Return CSV records with raw, normalized and parsed amounts, flagging likely misparses."""
    raw_amount = F.col("valor_str")
    is_suspect = F.col("valor").isNotNull() & has_misplaced_dot(raw_amount)
    return parse_csv(csv_records).withColumns(
        {"valor_bruto": raw_amount, "suspect": is_suspect}
    )


def encode_csv_as_feed(lines: DataFrame) -> DataFrame:
    """Serialize each CSV record as a feed line in `value`, with its amount normalized.

    All fields pass through without validation. Records too short to have an amount are dropped.
    """

    def normalize_field(field: Column, position: Column) -> Column:
        text = records.unquote(field)
        return F.when(
            position == _AMOUNT_POSITION, normalize_brazilian(text)
        ).otherwise(text)

    return (
        _with_pushdown_barrier(lines, _fields=records.split_csv_line(F.col("linha")))
        .filter(F.size("_fields") > _AMOUNT_POSITION)
        .withColumn(
            "value", records.join_feed_fields(F.transform("_fields", normalize_field))
        )
        .drop("_fields")
    )


def encode_history_as_feed(history: DataFrame) -> DataFrame:
    """Serialize every typed row, valid or not, as a feed line in `value`."""
    fields = F.array(
        "id",
        F.col("valor").cast("string"),
        format_date(F.col("data")),
        "hora_completa",
        "instituicao",
        "tipo",
    )
    return history.select(records.join_feed_fields(fields).alias("value"))
