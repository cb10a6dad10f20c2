"""Find candidate documents that provably have no near-duplicate, without pairwise comparison.

A widely shared passage puts some documents in the same MinHash bucket even if they are otherwise
unrelated. A document's similarity to another is at most the fraction of its shingles that they
share, so a document with too many unique shingles can be pruned from the candidates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.llm import tasks
from centavo.llm.minhash import SimilarityConfig

_SHINGLE_FREQUENCY_SCHEMA = "shingle long, holders long, key long, size long"


def find_isolated_docs(
    candidates_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `key` of each `text` that shares too few shingles with all others combined."""
    return (
        tasks.map_batches(
            candidates_df.select("key", "text"),
            partial(_count_docs_per_shingle, similarity),
            _SHINGLE_FREQUENCY_SCHEMA,
        )
        .groupBy("shingle")
        .agg(
            F.sum("holders").alias("holders"),
            *(F.max(c).alias(c) for c in ("key", "size"))
        )
        .filter(F.col("holders") == 1)
        .groupBy("key", "size")
        .agg((F.col("size") - F.count("*")).alias("shared"))
        .filter(F.col("shared") / F.col("size") < similarity.threshold)
        .select("key")
    )


def _count_docs_per_shingle(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> tasks.Columns:
    """Count a batch's documents per shingle, keeping one such document's key and shingle count."""
    shingle_sets = similarity.shingle_sets(batch["text"])
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    all_shingles = np.concatenate(shingle_sets)
    shingles, first_indices, doc_counts = np.unique(
        all_shingles, return_index=True, return_counts=True
    )
    row_indices = np.searchsorted(sizes.cumsum(), first_indices, "right")
    return {
        "shingle": shingles.view(np.int64),
        "holders": doc_counts,
        "key": batch["key"].take(row_indices),
        "size": sizes[row_indices],
    }
