"""Relay CSV deliveries to an append-only feed that a processor may be reading concurrently.

Each run writes to a hidden staging directory in the feed, commits its ledger, and then publishes
the directory by renaming it. A run that fails before the commit has no effect; one that fails after
it is completed by the next run. Published files are immutable:

    <feed>/run-0000000003/after=0000000002000000/part-*
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centavo.distributed.lookup import Lookup, lookup
from centavo.distributed.materialize import materialize
from centavo.distributed.running import add_row_numbers
from centavo.functions.records import escape_line
from centavo.operators.parsing import encode_csv_as_feed
from centavo.schemas import LONG, STRING, struct
from centavo.sources import folders, text_files
from centavo.sources.scratch import scratch_scope
from centavo.sources.store import Snapshot, Store, Table, open_snapshot

BASENAME_PATTERN = r"([^/]*)$"
LINES_PER_FILE = 1_000_000

SEEN_FILES = Table(
    "seen_files", struct(**text_files.FILE_COLUMNS, identity=STRING), appended=True
)
FILE_LINEAGE = Table(
    "origins", struct(run=LONG, position=LONG, path=STRING), appended=True
)


def relay_deliveries(
    spark: SparkSession,
    input_dir: str,
    feed_dir: str,
    state_dir: str,
    name: str = BASENAME_PATTERN,
) -> None:
    """Append records from new CSV files to the feed, preserving their order within each file.

    Files are deduplicated across runs by name and content, including the header. Among duplicates
    within a run, the first by path is relayed. `name` is a regex whose first group extracts the
    name from a path. Files must appear atomically and are not reread unless their path, size or
    modification time changes. A run with no new files is a no-op.
    """
    ledger = Store(spark, state_dir)
    _release(ledger.snapshot, feed_dir)
    seen_files = ledger.snapshot.read(SEEN_FILES)
    with scratch_scope():
        listing = text_files.list_files(spark, input_dir)
        input_files = listing.select(*text_files.FILE_COLUMNS)
        new_files = materialize(
            input_files.join(seen_files, input_files.columns, "anti")
        )
        if new_files.isEmpty():
            return
        lines = text_files.read_listed_lines(listing, new_files)
        fingerprints = materialize(
            lines.groupBy(*text_files.FILE_COLUMNS).agg(_file_fingerprint(name))
        )
        unique_files = fingerprints.groupBy("identity").agg(F.min("path").alias("path"))
        unseen_paths = unique_files.join(
            seen_files.select("identity"), "identity", "anti"
        ).select("path")
        data_lines = lookup(
            lines.filter(F.col("line_no") > 1), unseen_paths, ["path"], "semi"
        )
        feed_lines = materialize(
            encode_csv_as_feed(data_lines).select("path", "line_no", "value")
        )
        records = materialize(
            add_row_numbers(feed_lines, ["path", "line_no"], "position")
        )

        staging_name = folders.unique_name("_staged")
        _write_in_order(records, f"{feed_dir}/{staging_name}")
        lineage = records.withColumn("run", F.lit(ledger.snapshot.number + 1))
        _release(
            ledger.commit(
                {SEEN_FILES: fingerprints, FILE_LINEAGE: lineage},
                {"staged": staging_name},
            ),
            feed_dir,
        )


def read_relayed(spark: SparkSession, feed_dir: str, state_dir: str) -> DataFrame:
    """Return each feed `value` with its source file `path` and its `record_no` in that file."""
    ledger = open_snapshot(spark, state_dir)
    lineage = ledger.read(FILE_LINEAGE)
    if not ledger.version:
        return lineage.to(struct(path=STRING, record_no=LONG, value=STRING))
    path_pattern = r"/run-(\d+)/after=(\d+)/[^/]*$"
    run, file_offset = (
        F.regexp_extract("path", path_pattern, group).cast(LONG) for group in (1, 2)
    )
    lines = text_files.read_numbered_lines(spark, feed_dir).select(
        run.alias("run"), (file_offset + F.col("line_no")).alias("position"), "linha"
    )
    start_positions = lineage.groupBy("run", "path").agg(
        F.min("position").alias("start")
    )
    record_no = F.col("position") - F.col("start") + 1
    return (
        lookup(lineage, start_positions, ["run", "path"])
        .join(lines.hint("merge"), ["run", "position"])
        .select("path", record_no.alias("record_no"), F.col("linha").alias("value"))
    )


def _file_fingerprint(name: str) -> Column:
    """Hash a file's name and lines. Line hashes are summed so a file can be split across tasks."""
    hashes = F.xxhash64("line_no", "linha"), F.xxhash64("linha", "line_no")
    sums = (F.sum(line_hash.cast("decimal(28,0)")) for line_hash in hashes)
    return F.sha2(
        F.concat_ws(",", *sums, F.regexp_extract("path", name, 1)), 256
    ).alias("identity")


def _write_in_order(records: DataFrame, output_dir: str) -> None:
    """Write files of up to `LINES_PER_FILE` lines, sorted by `position` when read in path order."""
    row_index = F.col("position") - 1
    file_offset = F.format_string("%016d", row_index - row_index % LINES_PER_FILE)
    partitioned = records.withColumn("after", file_offset).repartition("after")
    sorted_records = partitioned.sortWithinPartitions("after", "position")
    sorted_records.select("after", escape_line(F.col("value"))).write.partitionBy(
        "after"
    ).text(output_dir)


def _release(ledger: Snapshot, feed_dir: str) -> None:
    """Publish the staging directory of the ledger's latest commit, if not already published."""
    staging_dir = f"{feed_dir}/{ledger.notes.get('staged')}"
    if ledger.version and folders.exists(ledger.spark, staging_dir):
        folders.move(ledger.spark, staging_dir, f"{feed_dir}/run-{ledger.number:010d}")
