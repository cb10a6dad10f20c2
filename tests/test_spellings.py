"""Tests for fuzzy name clustering against a brute-force pairwise comparison."""

import os
from collections import Counter, defaultdict

import pytest

from centavo.plans import matching
from tests.builders import Transaction, read_table, read_valid_history, write_tables
from tests.comparison import assert_same_rows, collect_rows


def within_one_edit(left: str, right: str) -> bool:
    prefix_len = len(os.path.commonprefix([left, right]))
    left = left[prefix_len:]
    right = right[prefix_len:]
    return left[1:] in (right, right[1:]) or left == right[1:]


def brute_force_clusters(name_counts: Counter) -> list[tuple]:
    normalized = {name: name.lower().strip(" ") for name in name_counts}
    unvisited, result = set(name_counts), []
    while unvisited:
        cluster = [unvisited.pop()]
        for name in cluster:
            neighbors = {
                other
                for other in unvisited
                if within_one_edit(normalized[name], normalized[other])
            }
            cluster += neighbors
            unvisited -= neighbors
        canonical = min(cluster, key=lambda name: (-name_counts[name], name))
        result += [
            (name, name_counts[name], canonical, len(cluster)) for name in cluster
        ]
    return result


@pytest.fixture(scope="module")
def data_dir(awkward_dir, tmp_path_factory):
    edit_chain = ["casa", "cosa", "coisa", "coisas", "oisas"]
    transposed = ["trocado", "torcado"]
    long_names = ["y" * 2500 + suffix for suffix in ("ab", "ac", "cd")]
    names = [
        *edit_chain,
        *transposed,
        *long_names,
        "Caixa 😀",
        "Caixa 🙂",
        "ΟΔΟΣ",
        "οδος",
        "İş",
    ]
    rows = read_table(awkward_dir, "transacoes") + [
        Transaction(instituicao=name) for name in names
    ]
    return write_tables(tmp_path_factory.mktemp("names"), transacoes=rows)


@pytest.fixture(scope="module")
def clusters(data_dir):
    names = (
        Transaction(*row).instituicao for row in read_table(data_dir, "transacoes")
    )
    return brute_force_clusters(Counter(filter(None, names)))


def test_names_within_one_edit_are_clustered_transitively(spark, data_dir, clusters):
    assert_same_rows(
        collect_rows(matching.institution_name_clusters(spark, data_dir)), clusters
    )


def test_clustered_ranking_groups_by_canonical_name(spark, data_dir, clusters):
    canonical_names = {name: canonical for name, _, canonical, _ in clusters} | {"": ""}
    totals, spellings = Counter(), defaultdict(set)
    for row in filter(
        lambda row: row.instituicao is not None, read_valid_history(data_dir)
    ):
        totals[canonical_names[row.instituicao]] += row.valor
        spellings[canonical_names[row.instituicao]].add(row.instituicao)
    ranked = enumerate(sorted(totals, key=lambda name: (-totals[name], name)), 1)
    expected = [
        (name, len(spellings[name]), float(totals[name]), rank) for rank, name in ranked
    ]
    assert_same_rows(
        collect_rows(matching.institution_ranking_clustered(spark, data_dir)), expected
    )
