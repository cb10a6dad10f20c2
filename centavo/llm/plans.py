"""Queries that run each operator on a full table, with reference SQL for testing where possible."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centavo.llm import language_id, pieces, quality, tables
from centavo.llm.exact_dedup import find_exact_duplicates
from centavo.llm.frames import text_or_empty
from centavo.llm.html_extraction import extract_main_text
from centavo.llm.jaccard_join import similarity_classes
from centavo.llm.line_dedup import remove_boilerplate_lines
from centavo.llm.packing import pack_documents
from centavo.llm.substring_dedup import remove_repeats

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
PIECE_MODEL = "piece_bpe_32k.model"

_WORDS_SQL = r"""
split AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
)"""


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines repeated in more than 2% of a source's documents."""
    docs = tables.documents(spark, data_dir).select("doc_id", "source", "text")
    return remove_boilerplate_lines(docs, host="source")


WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place,
           trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), sites AS (
    SELECT source, count(*) AS total FROM documents GROUP BY source
), judged AS (
    SELECT lines.*, count(DISTINCT doc_id) OVER (PARTITION BY lines.source, content) AS pages,
           content <> '' AND pages >= 2 AND pages / total > 0.02 AS removed
    FROM lines JOIN sites ON lines.source IS NOT DISTINCT FROM sites.source
)
SELECT doc_id, d.source,
       CASE WHEN d.text IS NOT NULL
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '')
       END AS text,
       count(line) AS n_lines, count(*) FILTER (removed) AS n_removed_lines
FROM documents d LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, d.source, d.text
"""


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return per-document word counts and a hash of the remaining text."""
    deduplicated = remove_repeats(
        tables.documents(spark, data_dir).select("doc_id", "text")
    )
    digest = F.sha2(_single_spaced(text_or_empty()), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


WITHOUT_REPEATS_SQL = f"""
WITH {_WORDS_SQL}, windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = 20 AS is_whole
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *,
           is_whole AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS seen
    FROM windows
), covered AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document to keep."""
    return find_exact_duplicates(tables.documents(spark, data_dir))


EXACT_COPIES_SQL = """
WITH normalised AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY text)
"""


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and links (five-word shingles, Jaccard >= 0.8)."""
    return similarity_classes(tables.documents(spark, data_dir))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and flag whether its text round-trips."""
    model_file = tables.tokenizer_file(PIECE_MODEL)
    digest = F.sha2(text_or_empty(), 256)
    docs = tables.documents(spark, data_dir).select(
        "doc_id", text_or_empty().alias("text"), digest.alias("text_sha256")
    )
    return pieces.decode(pieces.encode(docs, model_file), model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        (digest == F.col("text_sha256")).alias("round_trip"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 2,048 tokens."""
    return packing_layout(tables.documents(spark, data_dir)).drop("ids")


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack `docs` with the standard tokenizer and add a checksum of each chunk's ids."""
    packed = pack_documents(
        docs, tables.tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = tables.documents(spark, data_dir).select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "lang", "text"
    )
    model = language_id.train(docs.filter(~F.col("held_out")))
    return language_id.identify(docs.drop("lang"), model).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = tables.pages(spark, data_dir).select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document metrics, failed rules and results for the oldest and newest policies."""
    ledger = quality.build_ledger(
        tables.documents(spark, data_dir).select("doc_id", "text")
    )
    return quality.apply_policy(ledger).select(
        "doc_id",
        *quality.METRIC_COLUMNS[:5],
        (~quality.passes_policy(quality.MINIMAL)).alias("base_failed"),
        "kept",
        "failed_rules",
        "policy_version",
        *quality.METRIC_COLUMNS[5:],
    )


def _single_spaced(text: Column) -> Column:
    """Collapse and trim whitespace. The pattern skips the common case of a single space."""
    return F.trim(
        F.regexp_replace(text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")
    )
