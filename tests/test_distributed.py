"""Tests for the skew-resistant primitives against regular windows, joins or plain Python."""

import random
from collections import defaultdict
from decimal import Decimal
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from centavo.distributed import components
from centavo.distributed.lookup import Lookup, find_skewed_keys, drop_unique, lookup
from centavo.distributed.materialize import materialize
from centavo.distributed.quantiles import exact_percentiles
from centavo.distributed.running import (
    MAX,
    MIN,
    SUM,
    add_running_aggregates,
    add_row_numbers,
)
from centavo.schemas import STRING, struct
from tests.builders import Transaction, create_dataframe, transactions
from tests.comparison import assert_same_rows, collect_rows

N_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Build a DataFrame with two thirds of its rows on one hot key, half of them identical except for id."""
    return spark.range(N_ROWS, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 < 2, 'hot', nullif(string(id % 50), '5')) AS grp",
        "if(id % 3 = 0, 7, nullif(pmod(hash(id), 500), 3)) AS place",
        "if(id % 3 = 0, 1, nullif(pmod(hash(id, 1), 40), 0)) AS amount",
    )


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing so that partition skew can be measured."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def assert_balanced(df) -> None:
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    assert max(map(partition_ids.count, set(partition_ids))) < N_ROWS / 3


@pytest.mark.usefixtures("always_cut", "fixed_partitions")
@pytest.mark.parametrize("combiner", [SUM, MIN, MAX], ids=["sum", "min", "max"])
def test_running_aggregates_match_window_without_partition_skew(skewed, combiner):
    window_agg = combiner.aggregate("amount").over(
        Window.partitionBy("grp").orderBy("place")
    )
    result = add_running_aggregates(
        skewed, ["grp"], ["place"], {"so_far": F.col("amount")}, combiner
    )
    assert_same_rows(
        collect_rows(result), collect_rows(skewed.withColumn("so_far", window_agg))
    )
    assert_balanced(result)


@pytest.mark.usefixtures("always_cut")
def test_running_aggregates_can_exclude_current_row(skewed):
    window = (
        Window.partitionBy("grp")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result = add_running_aggregates(
        skewed, ["grp"], ["id"], {"before": F.col("amount")}, inclusive=False
    )
    expected = skewed.withColumn("before", F.sum("amount").over(window))
    assert_same_rows(collect_rows(result), collect_rows(expected))


@pytest.mark.usefixtures("always_cut")
def test_row_numbers_are_consecutive_across_range_partitions(skewed):
    numbered = add_row_numbers(skewed.select("id"), [-F.col("id")], "number")
    assert dict(collect_rows(numbered)) == {n: N_ROWS - n for n in range(N_ROWS)}


@pytest.mark.usefixtures("no_broadcast", "fixed_partitions")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_join_without_partition_skew(spark, skewed, how):
    entries = [("hot", "a"), ("8", "b"), ("8", "c"), (None, "d"), ("unused", "e")]
    lookup_df = create_dataframe(spark, struct(grp=STRING, label=STRING), entries)
    result = Lookup.of(lookup_df, ["grp"]).join(skewed, how)
    assert_same_rows(
        collect_rows(result), collect_rows(skewed.join(lookup_df, "grp", how))
    )
    assert_balanced(result)


@pytest.mark.usefixtures("no_broadcast", "always_cut")
def test_task_retries_do_not_change_results(skewed):
    def fail_first_attempt(batches):
        yield from batches
        context = TaskContext.get()
        if context.partitionId() == 3 and context.attemptNumber() == 0:
            raise OSError("executor lost")

    def run_job(df):
        running_df = add_running_aggregates(
            df, ["grp"], ["place"], {"so_far": F.col("amount")}
        )
        return collect_rows(
            materialize(lookup(running_df, df.groupBy("grp").count(), ["grp"], "left"))
        )

    assert_same_rows(
        run_job(skewed.mapInArrow(fail_first_attempt, skewed.schema)), run_job(skewed)
    )


def test_broadcast_check_uses_uncompressed_size(spark):
    compressible = materialize(
        spark.range(200).withColumn("text", F.repeat(F.lit("x"), 100_000))
    )
    assert not Lookup.of(compressible, ["id"]).fits_broadcast
    assert Lookup.of(compressible.select("id"), ["id"]).fits_broadcast


def test_only_skewed_keys_are_salted(spark, request):
    conf_key = "spark.sql.shuffle.partitions"
    request.addfinalizer(partial(spark.conf.set, conf_key, spark.conf.get(conf_key)))
    spark.conf.set(conf_key, 4000)
    uniform = spark.range(400_000)
    assert find_skewed_keys(uniform, ["id"]) == {}
    skewed = uniform.selectExpr("if(id < 100000, 0, if(id < 100400, 1, id)) AS id")
    assert sorted(find_skewed_keys(skewed, ["id"]).values()) == [8, 2048]


def test_drop_unique_keeps_all_duplicates(spark):
    df = create_dataframe(spark, struct(key=STRING), zip(["a", "a", "b", None, None]))
    assert_same_rows(
        collect_rows(drop_unique(df, ["key"])), zip(["a", "a", None, None])
    )


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(1)
    amounts = [
        Decimal(int(rng.gauss(0, 1) * 10 ** rng.randrange(17))) / 100
        for _ in range(997)
    ]
    amounts += [Decimal(100)] * 500
    df = transactions(spark, [Transaction(valor=amount) for amount in amounts])
    percentiles = [1, 25, 50, 99, 100]
    expected = [sorted(amounts)[-(-p * len(amounts) // 100) - 1] for p in percentiles]
    assert collect_rows(exact_percentiles(df, ["tipo"], percentiles)) == [
        ("PIX", 1497, *expected)
    ]


def collect_components(spark, edges: list[tuple[str, str]]) -> set[frozenset[str]]:
    nodes_by_component = defaultdict(set)
    result = components.connected_components(
        create_dataframe(spark, struct(one=STRING, other=STRING), edges)
    )
    for node, component in collect_rows(result):
        nodes_by_component[component].add(node)
    return set(map(frozenset, nodes_by_component.values()))


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = [f"c{n:04}" for n in range(600)]
    spokes = [f"s{n}" for n in range(300)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", spoke) for spoke in spokes),
        ("alone", "alone"),
    ]
    assert collect_components(spark, edges) == {
        frozenset(chain),
        frozenset(["hub", *spokes]),
    }


@pytest.mark.parametrize(("hub", "most_passes"), [("a", 1), ("z", 3)])
def test_hub_degree_does_not_increase_iteration_count(
    spark, monkeypatch, hub, most_passes
):
    neighbours_spy = Mock(wraps=components._first_neighbours)
    monkeypatch.setattr(components, "_first_neighbours", neighbours_spy)
    assert len(collect_components(spark, [(hub, f"s{n}") for n in range(20_000)])) == 1
    assert neighbours_spy.call_count <= most_passes


@pytest.mark.usefixtures("no_broadcast")
def test_connected_components_without_broadcast(spark):
    edges = [*zip("abcde", "bcdea"), ("x", "y"), ("y", "x")]
    assert collect_components(spark, edges) == {frozenset("abcde"), frozenset("xy")}
