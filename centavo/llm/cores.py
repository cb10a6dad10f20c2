"""Find the core of a large near-duplicate group, whose edges need no all-pairs comparison.

Both functions take materialized `members` (`key`, `group`, `text` and its duplicate count `copies`)
and `crowded`, which has the `size` of each oversized group. They return each `key` in a core, the
`hub` it connects to, and an edge count, `links`.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.distributed.lookup import Lookup, lookup
from centavo.distributed.materialize import materialize
from centavo.llm import arrays, tasks
from centavo.llm.minhash import SimilarityConfig

_ROUNDING_TOLERANCE = 1e-9


def clique(
    members: DataFrame, crowded: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return texts within half the maximum distance of their group's consensus, with edge counts.

    Jaccard distance obeys the triangle inequality, so every pair meets the similarity threshold.
    """
    candidates = materialize(Lookup.of(crowded, ["group"]).join(members))
    cutoff = (1 + similarity.threshold) / 2 + _ROUNDING_TOLERANCE
    core = _compute_consensus_similarity(candidates, candidates, similarity).filter(
        F.col("closeness") >= cutoff
    )
    totals = core.groupBy("group").agg(
        F.min("key").alias("hub"), F.sum("copies").alias("total")
    )
    edge_count = (F.col("total") - F.col("copies")).alias("links")
    return lookup(core, totals, ["group"]).select("key", "hub", edge_count)


def star(
    members: DataFrame, crowded: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return texts that match their group's most representative text, each with one edge to it.

    This covers twice the radius of `clique` and is sufficient to find the connected components.
    """
    candidates = materialize(Lookup.of(crowded, ["group"]).join(members))
    hub_key = F.max(F.struct("closeness", "key"))["key"].alias("hub")
    hubs = (
        _compute_consensus_similarity(candidates, candidates, similarity)
        .groupBy("group")
        .agg(hub_key)
    )
    candidates = materialize(lookup(candidates, hubs, ["group"]))
    hub_rows = candidates.filter(F.col("key") == F.col("hub")).withColumn(
        "size", F.lit(1)
    )
    core = _compute_consensus_similarity(candidates, hub_rows, similarity).filter(
        F.col("closeness") >= similarity.threshold
    )
    return core.select("key", "hub", F.lit(1).alias("links"))


def _compute_consensus_similarity(
    candidates: DataFrame, references: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute each text's similarity to the shingles in over half of its group's `size` references.

    This consensus set has fewer than twice as many shingles as the average reference text.
    """
    schema = "group long, size long, shingle long, holders long"
    reference_texts = references.select("group", "size", "text")
    consensus = (
        tasks.map_batches(
            reference_texts, partial(_count_group_shingles, similarity), schema
        )
        .groupBy("group", "size", "shingle")
        .agg(F.sum("holders").alias("holders"))
        .filter(2 * F.col("holders") > F.col("size"))
        .groupBy("group")
        .agg(F.collect_list("shingle").alias("consensus"))
    )
    joined = lookup(candidates, consensus, ["group"])
    jaccard = partial(_jaccard, similarity)
    scored = tasks.with_arrow_column(
        joined, "closeness", "double", jaccard, "text", "consensus"
    )
    return materialize(scored.drop("text", "signature", "consensus"))


def _count_group_shingles(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> tasks.Columns:
    shingle_sets = similarity.shingle_sets(batch["text"])
    rows = np.repeat(
        np.arange(len(shingle_sets)), [len(hashes) for hashes in shingle_sets]
    )
    shingles = np.concatenate(shingle_sets).view(np.int64)
    groups = batch["group"].to_numpy()[rows]
    order = np.lexsort((shingles, groups))
    starts = arrays.find_group_starts(groups[order], shingles[order])
    return {
        "group": groups[order[starts]],
        "size": batch["size"].take(rows[order[starts]]),
        "shingle": shingles[order[starts]],
        "holders": np.diff(starts, append=len(order)),
    }


def _jaccard(
    similarity: SimilarityConfig, texts: pa.Array, others: pa.ListArray
) -> pa.Array:
    similarities = []
    for shingles, other in zip(similarity.shingle_sets(texts), others):
        n_shared = len(
            np.intersect1d(shingles.view(np.int64), other.values, assume_unique=True)
        )
        similarities.append(n_shared / (len(shingles) + len(other) - n_shared))
    return pa.array(similarities)
