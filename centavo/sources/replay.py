"""Replay stored inputs as files, so that jobs with a file source can reprocess them."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from centavo.distributed.lookup import get_shuffle_partitions
from centavo.functions.records import escape_line
from centavo.sources import folders
from centavo.sources.deliveries import write_deliveries
from centavo.sources.scratch import create_scratch_folder

NUM_SLICES = 3

# Small row groups let many tasks read a slice in parallel, even if only a few tasks wrote it.
_ROW_GROUP_BYTES = 2 * 1024**2


class Replay:
    """Range-partitions stored rows into slices and releases them to inbox folders in order."""

    def __init__(self, rows: DataFrame, order_by: str, num_slices: int = NUM_SLICES):
        """Compute range boundaries that split `rows` into slices of similar size."""
        self._spark = rows.sparkSession
        self._root = create_scratch_folder(self._spark, "replay")
        self._sources: list[tuple[str, str]] = []
        quantiles = [i / num_slices for i in range(1, num_slices)]
        bounds = rows.agg(
            F.percentile_approx(order_by, quantiles, 100).cast("array<string>")
        ).first()[0]
        self._cuts = [
            F.lit(bound).cast(rows.schema[order_by].dataType) for bound in bounds or []
        ]

    def text(self, lines: DataFrame, order_by: str) -> str:
        """Stage the `value` of feed lines as text files, and return the inbox path."""
        staging_dir, inbox_dir = self._new_source()
        sliced = self._sliced(lines, order_by).select(
            "slice", escape_line(F.col("value"))
        )
        sliced.write.partitionBy("slice").text(staging_dir)
        return inbox_dir

    def parquet(self, rows: DataFrame, order_by: str) -> str:
        """Stage full rows as Parquet files, and return the inbox path."""
        staging_dir, inbox_dir = self._new_source()
        writer = self._sliced(rows, order_by).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.partitionBy("slice").parquet(staging_dir)
        return inbox_dir

    def csv(self, records: DataFrame, order_by: str) -> str:
        """Stage delivered records as CSV files, and return the inbox path."""
        staging_dir, inbox_dir = self._new_source()
        write_deliveries(
            self._sliced(records, order_by), staging_dir, partition_by=("slice",)
        )
        return inbox_dir

    def files(self, lines: DataFrame, order_by: str, *line_order: str) -> str:
        """Stage `linha` as one text file per `delivery` partition, and return the inbox path."""
        staging_dir, inbox_dir = self._new_source()
        partition_cols = ["slice", "delivery"]
        num_partitions = get_shuffle_partitions(self._spark)
        repartitioned = self._sliced(lines, order_by).repartition(
            num_partitions, *partition_cols
        )
        ordered = repartitioned.sortWithinPartitions(*partition_cols, *line_order)
        ordered.select(*partition_cols, escape_line(F.col("linha"))).write.partitionBy(
            *partition_cols
        ).text(staging_dir)
        return inbox_dir

    def run(self, start_query: Callable[[], StreamingQuery]) -> None:
        """Release each slice and call `start_query`. The query must drain its inbox and stop.

        The query is stopped between slices, so it never reads a partial slice and has to resume
        from its checkpoint every time.
        """
        for _ in self.releases():
            start_query().awaitTermination()

    def releases(self) -> Iterator[int]:
        """Release one slice per iteration, and yield the number of slices remaining."""
        for slice_index in range(len(self._cuts) + 1):
            for staging_dir, inbox_dir in self._sources:
                slice_dir = f"{staging_dir}/slice={slice_index}"
                if folders.exists(self._spark, slice_dir):
                    folders.move(
                        self._spark, slice_dir, f"{inbox_dir}/slice-{slice_index}"
                    )
            yield len(self._cuts) - slice_index

    def _sliced(self, rows: DataFrame, order_by: str) -> DataFrame:
        bounds_exceeded = (
            (F.col(order_by) > bound).cast("int") for bound in self._cuts
        )
        return rows.withColumn("slice", sum(bounds_exceeded, F.lit(0)))

    def _new_source(self) -> tuple[str, str]:
        source_dir = f"{self._root}/source-{len(self._sources)}"
        staging_dir = f"{source_dir}/waiting"
        inbox_dir = f"{source_dir}/inbox"
        folders.make_folder(self._spark, inbox_dir)
        self._sources.append((staging_dir, inbox_dir))
        return staging_dir, inbox_dir
