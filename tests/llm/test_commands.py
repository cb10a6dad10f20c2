"""Tests for the corpus CLI commands, run in the test Spark session."""

import inspect

import pytest

from centavo.llm.__main__ import build_parser, main
from tests.comparison import collect_rows
from tests.llm.corpora import documents, generate_text


def test_judge_applies_selected_policy_to_stored_metrics(spark, tmp_path):
    docs_path, metrics_path, decisions_path = (
        str(tmp_path / name) for name in ("docs", "ledger", "verdicts")
    )
    documents(spark, [(1, generate_text(1, 30).upper()), (2, "short")]).write.parquet(
        docs_path
    )
    main(["measure", docs_path, metrics_path])
    main(["judge", metrics_path, decisions_path, "--policy", "1"])
    decisions = spark.read.parquet(decisions_path).select("doc_id", "kept")
    assert sorted(collect_rows(decisions)) == [(1, True), (2, False)]


@pytest.mark.parametrize(
    "command",
    [
        "extract in out",
        "format-chats in out",
        "dedup-exact in out",
        "ablate in out --policy 2",
        "dedup-near in out --threshold 0.9",
        "link-near in out --threshold 0.9",
        "dedup-lines in out --host source --max-ratio 0.1 --min-pages 2",
        "dedup-passages in out --min-words 50",
        "identify in out labelled",
        "encode in out model",
        "decode in out model",
        "pack in out tokenizer 1 --window 4096",
    ],
)
def test_cli_arguments_match_operator_signature(command):
    arguments = vars(build_parser().parse_args(command.split()))
    operator, *paths = map(arguments.pop, ("operator", "input", "output"))
    assert paths == ["in", "out"]
    inspect.signature(operator).bind("table", **arguments)
