"""Readers for the corpus tables, each stored as a Parquet file or directory under `data_dir`."""

import os

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plain-text documents: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages: `page_id`, `url` and `html`."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read chat turns: `conv_id`, `turn`, `role` and `text`."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
