"""Tests for the stream processor across stops, crashes and triggers, using synthetic input."""

import logging
import os

import pytest

from centavo.jobs.loads import MASTER
from centavo.plans.common_sql import RECEIVED_CTE, build_master_sql
from centavo.plans.processor import stream_progress
from centavo.sources import feed
from centavo.sources.publications import KPIS
from centavo.streaming import processor
from tests.builders import write_lines
from tests.comparison import collect_rows, run_sql

LINE = "1;10.00;01/03/2025;08:00;A;PIX"


@pytest.fixture
def dirs(tmp_path):
    """Return the input, state and reports folder paths."""
    return [str(tmp_path / name) for name in ("input", "state", "reports")]


def test_stream_progress_counts_all_lines_and_groups(spark, awkward_dir):
    relations = "feed", "received", f"({build_master_sql('received')})"
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {relation})" for relation in relations
    )
    _, [expected] = run_sql(
        f"WITH {RECEIVED_CTE} SELECT {count_subqueries}", awkward_dir
    )
    [(*totals, n_batches)] = collect_rows(stream_progress(spark, awkward_dir))
    assert tuple(totals) == expected and n_batches > 2


def test_socket_source_returns_streaming_dataframe_of_lines(spark):
    lines_df = feed.stream_socket_lines(spark)
    assert lines_df.isStreaming and lines_df.dtypes == [("value", "string")]
