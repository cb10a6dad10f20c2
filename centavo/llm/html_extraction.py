"""Extract the main text of web pages using a style tree per site.

Pages from the same host are merged into one tree, where each node tracks how its presentation and
content vary across pages. Template nodes vary in neither, so they have low entropy-based importance
and their subtrees are pruned from every page. The tree is represented only as rows aggregated by
node, so there is no limit on the number of pages per site.

Variation alone cannot detect rotating ads or user comments, and gives no signal on a two-page site.
Text must therefore also be eligible based on its markup: see `centavo.llm.dom`.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.distributed.lookup import lookup
from centavo.distributed.materialize import materialize
from centavo.llm import dom, frames, tasks

# A node's content weight is this factor raised to its number of distinct styles.
_ATTENUATION = 0.9

_HOST_PATTERN = r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
_PARSED_SCHEMA = (
    "nodes array<struct<path: array<long>, style: long>>,"
    " blocks array<struct<leaf: long, text: string, eligible: boolean>>"
)
_NODE_TYPE = pa.struct({"path": pa.list_(pa.int64()), "style": pa.int64()})
_BLOCK_TYPE = pa.struct(
    {"leaf": pa.int64(), "text": pa.string(), "eligible": pa.bool_()}
)


def extract_main_text(
    pages: DataFrame, min_importance: float = 0.3, min_pages: int = 3
) -> DataFrame:
    """Replace each row's `html` column with a `text` column containing its main content.

    A subtree is pruned if it appears on at least `min_pages` pages with the same `url` host and
    neither it nor its leaves reach `min_importance`. If pruning would leave a page empty, such as
    when a site only repeats one article, extraction falls back to markup alone. Character
    references are decoded, whitespace is collapsed, and blocks are joined with a single space.

    Null or empty `html` yields an empty string. Pages without a host are treated as one site.
    Duplicate rows count as separate pages. No other columns are read; an existing `text` column
    is overwritten.
    """
    parsed_pages = materialize(
        parse_pages(frames.alias_passthrough_columns(pages, "url", "html")).drop("html")
    )
    is_boilerplate = (F.col("pages") >= min_pages) & (
        F.col("peak_importance") < min_importance
    )
    boilerplate_nodes = (
        build_style_tree(parsed_pages, min_pages).filter(is_boilerplate).select("node")
    )

    # Pages with the same nodes have the same leaves pruned, so use the layout hash as the join key.
    paths = F.col("nodes.path")
    pages_with_layout = parsed_pages.withColumn("layout", F.xxhash64(paths))
    node_ancestors = materialize(
        pages_with_layout.select("layout", F.explode(paths).alias("path"))
        .distinct()
        .select(
            "layout", _last_node("path").alias("below"), F.explode("path").alias("node")
        )
    )
    pruned_by_layout = (
        lookup(node_ancestors, boilerplate_nodes, ["node"], "semi")
        .groupBy("layout")
        .agg(F.sort_array(F.collect_set("below")).alias("removed"))
    )

    def is_retained(block: Column) -> Column:
        return ~frames.sorted_contains(F.col("removed"), block["leaf"])

    eligible_blocks = F.filter("blocks", lambda block: block["eligible"])
    main_blocks = F.when(
        F.exists(eligible_blocks, is_retained), F.filter(eligible_blocks, is_retained)
    ).otherwise(eligible_blocks)
    annotated_pages = lookup(
        pages_with_layout, pruned_by_layout, ["layout"], "left"
    ).withColumn("html", F.lit(None))
    return frames.restore_passthrough_columns(
        annotated_pages, pages, text=F.array_join(main_blocks["text"], " ")
    ).drop("html")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page and add the `nodes` and `blocks` columns described in `centavo.llm.dom`."""
    host = F.lower(F.regexp_extract(frames.text_or_empty("url"), _HOST_PATTERN, 1))
    parsed_pages = tasks.with_arrow_column(
        pages, "dom", _PARSED_SCHEMA, _parse, host, frames.text_or_empty("html")
    )
    return parsed_pages.select("*", "dom.*").drop("dom")


def build_style_tree(parsed_pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """Return `node`, page count (`pages`), `importance` and `peak_importance` for each site node.

    Importance ranges from 0 to 1 and combines two entropies, both using the node's page count as
    the log base. Style entropy is high when the node's layout differs on every page. Block entropy
    is high when a block appears on all pages, so its length-weighted complement is the content
    score. Internal nodes derive their content score from their leaves. Peak importance is the
    maximum over the node and its leaves, ignoring leaves on fewer than `min_pages` pages as
    insufficient evidence.
    """
    page_count = F.col("pages")
    frequency = F.col("uses")
    char_count = F.col("chars")
    weighted_log_sum = F.sum(frequency * F.log(frequency))
    style_stats = (
        parsed_pages.select(F.inline("nodes"))
        .groupBy("path", "style")
        .agg(F.count("*").alias("uses"))
        .groupBy("path")
        .agg(
            F.sum(frequency).alias("pages"),
            F.count("*").alias("styles"),
            weighted_log_sum.alias("spread"),
        )
        .withColumn("node", _last_node("path"))
        .withColumn("presentation", _normalized_entropy(F.col("spread") / page_count))
    )
    content_stats = (
        parsed_pages.select(
            F.inline(F.array_distinct(F.transform("blocks", _block_feature)))
        )
        .groupBy("node", "feature", "chars")
        .agg(F.count("*").alias("uses"))
        .groupBy("node")
        .agg(
            F.sum(frequency * char_count).alias("chars"),
            F.sum(frequency * char_count * F.log(frequency)).alias("shared"),
        )
    )
    nodes = materialize(
        style_stats.join(content_stats.hint("merge"), "node", "left").withColumn(
            "of_leaf",
            _weighted_importance(
                _normalized_entropy(
                    F.col("shared") / char_count, unknown=F.when(char_count > 0, 1.0)
                )
            ),
        )
    )
    subtree_stats = (
        nodes.filter(char_count.isNotNull())
        .withColumn("node", F.explode("path"))
        .groupBy("node")
        .agg(
            (F.sum(F.col("of_leaf") * char_count) / F.sum(char_count)).alias("content"),
            F.max(F.when(page_count >= min_pages, F.col("of_leaf"))).alias("best_leaf"),
        )
    )
    importance = F.coalesce("of_leaf", _weighted_importance(F.col("content")))
    return nodes.join(subtree_stats.hint("merge"), "node").select(
        "node",
        "pages",
        importance.alias("importance"),
        F.greatest(importance, "best_leaf").alias("peak_importance"),
    )


def _parse(hosts: pa.Array, pages: pa.Array) -> pa.Array:
    parsed_pages = map(dom.parse, hosts.to_pylist(), pages.to_pylist())
    return pa.array(
        parsed_pages,
        pa.struct({"nodes": pa.list_(_NODE_TYPE), "blocks": pa.list_(_BLOCK_TYPE)}),
    )


def _last_node(path_col: str) -> Column:
    return F.element_at(path_col, -1)


def _block_feature(block: Column) -> Column:
    return F.struct(
        block["leaf"].alias("node"),
        F.xxhash64(block["text"]).alias("feature"),
        F.octet_length(block["text"]).alias("chars"),
    )


def _normalized_entropy(
    mean_log_frequency: Column, unknown: Column | float = 1.0
) -> Column:
    """Return entropy from 0 (every feature is on all the node's pages) to 1 (each is on one)."""
    page_count = F.col("pages")
    return F.when(page_count > 1, 1 - mean_log_frequency / F.log(page_count)).otherwise(
        unknown
    )


def _weighted_importance(content_score: Column) -> Column:
    weight = F.pow(_ATTENUATION, "styles")
    return (1 - weight) * F.col("presentation") + weight * content_score
