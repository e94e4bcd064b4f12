"""Tests comparing operators with naive implementations and checking partition balance under key skew."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quaymart.definitions import load_sql_definition
from quaymart.operators import components, sizes
from quaymart.operators.grouping import DistinctCount, summarize
from quaymart.operators.joins import anti_join, look_up, look_up_wide_rows
from quaymart.operators.ordered import OrderedGroups
from quaymart.operators.pagerank import pagerank
from quaymart.operators.rows import get_first_per_key, create_literal_df
from quaymart.plans.network import port_network_rank
from quaymart.storage.scratch import materialize
from tests.comparing import collect_sorted_rows, run_sql

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return skewed rows: a third have key 7, about a tenth have a null key, and some keys have no lookup match."""
    return spark.range(NUM_ROWS).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 7 > 0 THEN id % 1100 END AS key"
    )


@pytest.fixture
def labels(spark):
    return spark.range(1000).selectExpr("id AS key", "id * 2 AS label")


def largest_share(df) -> float:
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize(
    "limit", ["10MB", "5k", "-1"], ids=["small table", "small rows", "both large"]
)
def test_every_look_up_strategy_matches_plain_join(
    skewed, labels, as_if_large, configure, how, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    df = materialize(skewed.limit(100)) if limit == "5k" else skewed
    assert collect_sorted_rows(
        look_up(df, {"key": labels}, how)
    ) == collect_sorted_rows(df.join(labels, "key", how))


def test_wide_rows_are_shuffled_once_for_multiple_large_lookups(
    skewed, labels, as_if_large, capsys
):
    df = materialize(skewed.selectExpr("*", "id % 7 AS other", "'wide' AS payload"))
    lookups = {"key": labels, "other": labels.toDF("other", "other_label")}
    result_df = look_up_wide_rows(df, "id", lookups)
    result_df.explain("formatted")
    assert len(re.findall(r"Exchange\nInput.*payload", capsys.readouterr().out)) == 1
    expected_df = df.join(lookups["key"], "key", "left").join(
        lookups["other"], "other", "left"
    )
    assert collect_sorted_rows(result_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


@pytest.mark.parametrize("group", [[], ["key"]])
def test_summarize_matches_single_aggregation(skewed, group):
    df = skewed.selectExpr("*", "nullif(id % 5, 0) AS kind")
    result_df = summarize(
        df,
        group,
        kinds=DistinctCount("kind"),
        total=F.sum("kind"),
        ids=DistinctCount("id"),
    )
    expected_df = df.groupBy(*group).agg(
        F.count_distinct("kind"), F.sum("kind"), F.count_distinct("id")
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_look_up_spreads_hot_keys_across_partitions(
    skewed, labels, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    assert largest_share(skewed.join(labels, "key", "left")) > 1 / 3
    assert largest_share(look_up(skewed, {"key": labels})) < 2 / 16


@pytest.mark.parametrize("limit", ["10MB", "1k", "-1"])
def test_anti_join_keeps_only_unmatched_keys(
    spark, labels, as_if_large, configure, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    df = spark.range(998, 1002).toDF("key")
    assert collect_sorted_rows(anti_join(df, labels, "key")) == [(1000,), (1001,)]


def test_input_is_underpartitioned_only_with_fewer_files_than_cores(
    spark, tmp_path, skewed, monkeypatch
):
    monkeypatch.setattr(sizes, "MIN_TASK_BYTES", 1024)
    num_cores = spark.sparkContext.defaultParallelism
    for num_files in (1, num_cores):
        skewed.repartition(num_files).write.mode("overwrite").parquet(
            str(tmp_path / str(num_files))
        )
        assert sizes.is_underpartitioned(
            spark.read.parquet(str(tmp_path / str(num_files)))
        ) == (num_files < num_cores)


def test_get_first_per_key_preserves_nulls_in_first_row(spark):
    df = create_literal_df(
        spark,
        [("a", 2, "later"), ("a", 1, None), ("b", 3, "only")],
        "key string, at int, x string",
    )
    assert collect_sorted_rows(get_first_per_key(df, ["key"], "at")) == [
        ("a", 1, None),
        ("b", 3, "only"),
    ]


def test_ordered_groups_match_window_functions(skewed, as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    df = skewed.dropna().withColumn("value", F.expr("nullif(hash(id) % 5, 0)"))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "id",
        F.zeroifnull(F.sum("value").over(preceding_window)),
        F.max("value").over(preceding_window),
        F.last("value").over(preceding_window),
    )
    groups = OrderedGroups.of(df, ["key"], ["id"])
    result = (
        groups.with_sum_before("sum", "value")
        .with_max_before("max", "value")
        .with_previous("previous", "value")
    )
    assert collect_sorted_rows(
        result.rows, "id", "sum", "max", "previous.value"
    ) == collect_sorted_rows(expected_df)
    # The filter keeps the optimizer from pruning the window.
    assert largest_share(result.rows.filter("sum < 1e9")) < 2 / 16


@pytest.mark.parametrize("node", [int, str])
def test_connected_components_of_chains_stars_and_isolated_nodes(
    spark, as_if_large, configure, monkeypatch, node
):
    monkeypatch.setattr(components, "EDGES_PER_MERGE", 400)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    names = list(map(node, random.Random(3).sample(range(900), 900)))
    chain = names[:500]
    star = names[500:890]
    pair = names[890:892]
    isolated = names[892:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], spoke) for spoke in star),
        pair,
        pair,
        pair[::-1],
    ]
    sql_type = {int: "bigint", str: "string"}[node]
    nodes_df = create_literal_df(spark, [(name,) for name in names], f"name {sql_type}")
    components_df = components.with_connected_components(
        nodes_df, "name", create_literal_df(spark, edges, f"a {sql_type}, b {sql_type}")
    )
    rows = collect_sorted_rows(
        components_df.groupBy("component").agg(
            F.sort_array(F.collect_list("name")).alias("names")
        ),
        "names",
    )
    assert [group for (group,) in rows] == sorted(
        map(sorted, [chain, star, pair, *([name] for name in isolated)])
    )


def exact_pagerank(edges, damping):
    """Compute the PageRank fixed point by solving its linear system directly."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
            ),
        )
    )


def test_pagerank_converges_to_fixed_point(spark):
    edges = [
        ("a", "b", 3),
        ("a", "c", 1),
        ("b", "a", 2),
        ("c", "dead end", 5),
        ("unvisited", "a", 1),
        ("b", "b", 1),
    ]
    scores = dict(
        collect_sorted_rows(
            pagerank(
                create_literal_df(
                    spark, edges, "source string, target string, weight bigint"
                )
            )
        )
    )
    assert scores == pytest.approx(exact_pagerank(edges, 0.85), abs=1e-10)


def test_pagerank_on_hub_graph_without_broadcast(spark, as_if_large):
    rng = random.Random(5)
    edges = [
        (source, target, rng.randint(1, 9))
        for source in range(150)
        for target in {0, *rng.sample(range(160), 80)}
    ]
    edges_df = materialize(
        create_literal_df(spark, edges, "source int, target int, weight int")
    )
    assert dict(collect_sorted_rows(pagerank(edges_df))) == pytest.approx(
        exact_pagerank(edges, 0.85), abs=1e-10
    )


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_port_network_rank(spark, request, tables):
    location = request.getfixturevalue(tables)
    legs = [
        row[:3]
        for row in run_sql(load_sql_definition("port_to_port_legs"), location)[1]
    ]
    ranks = collect_sorted_rows(port_network_rank(spark, location))
    assert {port: score for port, *_, score in ranks} == pytest.approx(
        exact_pagerank(legs, 0.85) if legs else {}
    )
    for port, legs_in, legs_out, _ in ranks:
        assert legs_in == sum(count for _, target, count in legs if target == port)
        assert legs_out == sum(count for source, _, count in legs if source == port)
