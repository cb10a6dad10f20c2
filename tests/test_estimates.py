"""Tests that approximate aggregates stay within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from centavo.plans import amounts, streams
from centavo.plans.common_sql import RECEIVED_CTE
from tests.builders import read_valid_history
from tests.comparison import collect_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_year_month(row) -> str:
    return row.data.isoformat()[:7]


def assert_quantiles_within_tolerance(
    estimates: dict[float, float], values: list, tolerance: float
) -> None:
    sorted_values = sorted(map(float, values))
    n = len(values)
    for quantile, estimate in estimates.items():
        min_rank = max(math.floor((quantile - tolerance) * n), 1)
        max_rank = min(math.ceil((quantile + tolerance) * n) + 1, n)
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_distinct_ids_at_each_rollup_level(spark, data_dir):
    ids = defaultdict(list)
    for row in filter(lambda row: row.id, read_valid_history(data_dir)):
        ids["inst_mes", get_year_month(row), row.instituicao].append(row.id)
        ids["mes", get_year_month(row), None].append(row.id)
        ids["geral", None, None].append(row.id)

    estimates = collect_rows(amounts.approx_distinct_ids(spark, data_dir))
    assert Counter(row[:3] for row in estimates) == Counter(ids.keys())
    for *key, n_rows, estimate in estimates:
        n_distinct = len(set(ids[tuple(key)]))
        assert n_rows == len(ids[tuple(key)])
        assert abs(estimate - n_distinct) <= max(2, n_distinct * 0.05)


def test_approx_amount_quantiles_per_month_and_overall(spark, data_dir):
    groups = defaultdict(list)
    for row in filter(lambda row: row.tipo is not None, read_valid_history(data_dir)):
        groups[row.tipo, get_year_month(row)].append(row.valor)
        groups[row.tipo, None].append(row.valor)

    estimates = collect_rows(amounts.approx_amount_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in estimates) == Counter(groups.keys())
    for txn_type, month, n_rows, p50, p90, p99 in estimates:
        assert n_rows == len(groups[txn_type, month])
        assert_quantiles_within_tolerance(
            {0.5: p50, 0.9: p90, 0.99: p99}, groups[txn_type, month], 0.002
        )


def test_frequent_amounts_include_heavy_hitters_and_exclude_rare_values(
    spark, data_dir
):
    counts = Counter(int(row.valor * 100) for row in read_valid_history(data_dir))
    n = counts.total()
    estimates = collect_rows(amounts.frequent_amounts(spark, data_dir))
    assert {row[0] for row in estimates} >= {
        cents for cents in counts if counts[cents] >= n * 0.002
    }
    for cents, estimate, n_total in estimates:
        assert n_total == n
        assert counts[cents] >= n * 0.001 >= abs(estimate - counts[cents])


def test_streaming_median_across_batches_and_restarts(spark, data_dir):
    sql = f"WITH {RECEIVED_CTE} SELECT mes_ano, list(valor) FROM received GROUP BY mes_ano"
    amounts_by_month = dict(run_sql(sql, data_dir)[1])
    estimates = collect_rows(streams.stream_approx_median_ticket(spark, data_dir))
    assert sorted(row[0] for row in estimates) == sorted(amounts_by_month)
    for month, n_lines, p50, p95 in estimates:
        assert n_lines == len(amounts_by_month[month])
        assert_quantiles_within_tolerance(
            {0.5: p50, 0.95: p95}, amounts_by_month[month], 0.01
        )
