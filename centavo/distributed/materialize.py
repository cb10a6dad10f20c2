"""Materialize intermediate results so they are computed once and survive executor loss."""

from pyspark.sql import DataFrame

from centavo.sources.scratch import create_scratch_folder


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared scratch directory as Parquet and read it back.

    This truncates the lineage, gives the optimizer real size statistics and enables column pruning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
