"""Tests that outputs are committed atomically and round-trip unchanged."""

import json
from unittest.mock import Mock

import pytest

from centavo.operators.dashboard import build_institution_table, build_kpi_cards
from centavo.operators.reports import build_all_reports
from centavo.schemas import STRING, struct
from centavo.sources import folders
from centavo.sources.scratch import (
    get_checkpoint_folder,
    create_scratch_folder,
    scratch_scope,
)


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    before_scope = create_scratch_folder(spark, "test")
    with scratch_scope():
        in_scope = create_scratch_folder(spark, "test")
    after_scope = create_scratch_folder(spark, "test")
    assert [
        folders.exists(spark, path) for path in (before_scope, in_scope, after_scope)
    ] == [True, False, True]


def test_remove_rejects_folder_not_created_by_current_run(spark, tmp_path):
    with pytest.raises(ValueError, match="not made by this run"):
        folders.remove(spark, str(tmp_path))
    assert tmp_path.exists()


def test_checkpoint_dir_is_required_on_cluster():
    sc = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(Mock(conf={}, sparkContext=sc))
