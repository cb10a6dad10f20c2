"""Tests for the Bloom filter join against a regular join."""

import pytest
from pyspark.sql import functions as F

from centavo.llm import sieve
from tests.comparison import assert_same_rows, collect_rows


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "semi", "left", "anti"])
@pytest.mark.parametrize("most_words", [20, 1], ids=["leaky", "swamped"])
def test_join_result_is_independent_of_bloom_filter_saturation(
    spark, monkeypatch, how, most_words
):
    monkeypatch.setattr(sieve, "_MOST_WORDS", most_words)
    left_df = spark.range(-1000, 1000).select(
        F.col("id").alias("key"), F.hex("id").alias("text")
    )
    right_df = (
        spark.range(-900, 1200, 7).toDF("key").withColumn("note", F.col("key") * 2)
    )
    assert_same_rows(
        collect_rows(sieve.join_with_bloom_filter(left_df, right_df, how)),
        collect_rows(left_df.join(right_df, "key", how)),
    )
