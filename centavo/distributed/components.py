"""Connected components by iterative graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.distributed.lookup import Lookup
from centavo.distributed.materialize import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return the `component` of each `node` in the edge list (`one`, `other`), ignoring self-loops.

    The component ID is an arbitrary member node. Each pass merges every node into the first-ranked
    node among itself and its neighbours, then rebuilds the edges between the merged nodes.
    Fully contracted components drop out of the graph, and none is ever collected in one place.
    """
    links = materialize(
        links.select("one", "other").filter(F.col("one") != F.col("other"))
    )
    mappings: list[Lookup] = []
    while not mappings or not links.isEmpty():
        mappings.append(
            Lookup.of(materialize(_first_neighbours(links, len(mappings))), ["node"])
        )
        links = materialize(_contract_edges(links, mappings[-1]))

    members = mappings[0].table.toDF("member", "component")
    for mapping in mappings[1:]:
        members = _relabel_nodes(members, mapping, "component")
    return members.withColumnRenamed("member", "node")


def _first_neighbours(links: DataFrame, passes: int) -> DataFrame:
    """Map each `node` to its merge `target`, the first-ranked of itself and its neighbours."""
    min_endpoint = F.least(
        _node_priority("one", passes), _node_priority("other", passes)
    )
    return (
        links.select(
            F.explode(F.array("one", "other")).alias("node"),
            min_endpoint.alias("first"),
        )
        .groupBy("node")
        .agg(F.min("first")["node"].alias("target"))
    )


def _node_priority(node_col: str, passes: int) -> Column:
    """Return the sort key that ranks a node after the given number of passes.

    The first pass uses natural order, which immediately contracts a component whose nodes are all
    adjacent to its smallest node. Later passes use hash order, so a chain shrinks geometrically
    regardless of its IDs. Each hash order is used for two passes, enough to contract a hub of any
    degree.
    """
    hash_cols = [F.xxhash64(F.lit((passes + 1) // 2), node_col)] if passes else []
    return F.struct(*hash_cols, F.col(node_col).alias("node"))


def _contract_edges(links: DataFrame, mapping: Lookup) -> DataFrame:
    """Relabel both endpoints of each edge, then drop self-loops and duplicate edges."""
    src, dst = F.col("one"), F.col("other")
    return (
        _relabel_nodes(_relabel_nodes(links, mapping, "one"), mapping, "other")
        .filter(src != dst)
        .select(F.least(src, dst).alias("one"), F.greatest(src, dst).alias("other"))
        .distinct()
    )


def _relabel_nodes(rows: DataFrame, mapping: Lookup, node_col: str) -> DataFrame:
    """Replace each node in `node_col` with its merge target, if it has one."""
    joined = mapping.join(rows.withColumnRenamed(node_col, "node"), "left")
    relabelled = joined.withColumn(node_col, F.coalesce("target", "node")).select(
        *rows.columns
    )
    return relabelled if mapping.fits_broadcast else materialize(relabelled)
