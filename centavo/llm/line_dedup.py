"""Remove boilerplate lines that repeat across many pages of the same site."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.distributed.lookup import lookup
from centavo.distributed.materialize import materialize
from centavo.llm.frames import (
    alias_passthrough_columns,
    sorted_contains,
    restore_passthrough_columns,
)

_WHITESPACE_CHARS = " \t\x0b\x0c\r"


def remove_boilerplate_lines(
    pages: DataFrame, host: str = "host", max_ratio: float = 0.02, min_pages: int = 2
) -> DataFrame:
    """Remove lines that appear on more than `max_ratio` of their host's pages.

    A line must also appear on at least `min_pages` pages, so small sites do not lose all their
    content. Lines are split on line feeds, trimmed of whitespace and compared by a 64-bit hash.

    Returns every row with cleaned `text`, plus `n_lines` and `n_removed_lines`, overwriting
    existing columns with those names. Blank lines and null texts are preserved. Null and empty
    texts have no lines but count as pages, as do duplicate rows. Null hosts form a single site.

    Only hashes are aggregated. Regardless of its page count, a host has fewer boilerplate lines
    than its average number of lines per page divided by `max_ratio`.
    """
    df = alias_passthrough_columns(pages, host.lower(), "text")
    df = df.withColumn("_site", F.xxhash64(F.col(host).isNull(), host))
    boilerplate_df = (
        _boilerplate(df, max_ratio, min_pages)
        .groupBy("_site")
        .agg(F.sort_array(F.collect_list("line")).alias("_boilerplate"))
    )
    text = F.col("text")
    lines = F.col("_lines")
    retained_lines = F.col("_kept")

    def null_if_boilerplate(line: Column, line_hash: Column) -> Column:
        return F.when(~sorted_contains(F.col("_boilerplate"), line_hash), line)

    masked_lines = F.zip_with(
        lines, F.transform(lines, _line_hash), null_if_boilerplate
    )
    cleaned_df = (
        lookup(df, boilerplate_df, ["_site"], "left")
        .withColumn("_lines", _lines(text))
        .withColumn("_kept", F.array_compact(masked_lines))
    )
    return restore_passthrough_columns(
        cleaned_df,
        pages,
        text=F.when(text.isNotNull(), F.array_join(retained_lines, "\n")),
        n_lines=F.size(lines).cast("long"),
        n_removed_lines=(F.size(lines) - F.size(retained_lines)).cast("long"),
    )


def _boilerplate(df: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """Return the `line` hashes frequent enough to count as boilerplate on each `_site`."""
    distinct_hashes = F.array_distinct(F.transform(_lines(F.col("text")), _line_hash))
    frequent_lines_df = materialize(
        df.select("_site", F.explode_outer(distinct_hashes).alias("line"))
        .filter(F.col("line").isNotNull())
        .groupBy("_site", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    page_counts_df = df.groupBy("_site").agg(F.count("*").alias("site_pages"))
    ratio = F.col("pages") / F.col("site_pages")
    return lookup(frequent_lines_df, page_counts_df, ["_site"]).filter(
        ratio > max_ratio
    )


def _lines(text: Column) -> Column:
    return F.when(text != "", F.split(text, "\n")).otherwise(
        F.array().cast("array<string>")
    )


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    trimmed = F.btrim(line, F.lit(_WHITESPACE_CHARS))
    return F.when(trimmed != "", F.xxhash64(trimmed))
