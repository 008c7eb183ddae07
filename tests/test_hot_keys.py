"""Test that skew-resistant operators return the same rows as the standard operations they replace."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedmill.operators.graphs import Links, connected_components
from feedmill.operators.numbering import with_line_position
from feedmill.operators.skew import (
    salted_lookup,
    deduplicate_within_batch,
    with_group_values,
)
from feedmill.reports import network, sql
from feedmill.sources.parquet import load_signals, load_table
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 3,000 rows, a third of which have key 0."""
    key = F.when(F.col("id") < 1000, 0).otherwise(F.col("id") % 97 + 1)
    return spark.range(3000, numPartitions=4).select(key.alias("key"), "id")


def test_group_values_match_window_aggregates(skewed):
    window = Window.partitionBy("key")
    actual_df = with_group_values(
        skewed,
        "key",
        ["id"],
        sums={"total": F.col("id")},
        minimums={"least": F.col("id")},
    )
    expected_df = skewed.withColumns(
        {"total": F.sum("id").over(window), "least": F.min("id").over(window)}
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (5, "c"), (500, "d")], "key long, value string"
    )
    assert_same_rows(
        salted_lookup(skewed, lookup_df, "key", ["id"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_deduplicate_within_batch_keeps_one_row_per_key_per_task(skewed):
    keys_df = skewed.withColumn("key", F.nullif("key", F.lit(1)))
    deduplicated_df = deduplicate_within_batch(keys_df, ["key"])
    assert_same_rows(
        deduplicated_df.select("key").distinct(), keys_df.select("key").distinct()
    )
    assert deduplicated_df.filter("key = 0").count() == 2


def test_line_positions_match_window_row_number(spark, odd_dir):
    lines_df = load_table(spark, odd_dir, "export_lines").select("file_name", "line_no")
    expected_position = (
        F.row_number().over(Window.partitionBy("file_name").orderBy("line_no")) - 1
    )
    assert_same_rows(
        with_line_position(lines_df, block_size=7000),
        lines_df.withColumn("position", expected_position.cast("long")),
    )


def test_connected_components_of_chains_stars_and_cycles(spark):
    chain = [f"c{i}" for i in range(300)]
    random.Random(0).shuffle(chain)
    star = [f"s{i}" for i in range(200)]
    cycle = ["r0", "r1", "r2"]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        *zip(cycle, cycle[1:] + cycle),
        ("x", "x"),
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges * 2, "a string, b string")
    )
    components = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .collect()
    )
    assert sorted(component.nodes for component in components) == [
        sorted(chain),
        cycle,
        sorted(star),
    ]


def test_only_high_degree_nodes_are_salted(skewed):
    links = Links.between(skewed, links_per_salt=100)
    for edges_df in links.by_sender.values():
        assert to_sorted_rows(
            edges_df.filter("key_fan > 1 OR id_fan > 1")
            .select("key", "key_fan")
            .distinct()
        ) == [(0, 10)]


def test_graph_reports_match_sql_with_low_salting_threshold(spark, odd_dir):
    signals_df = load_signals(spark, odd_dir)
    assert_same_rows(
        network.link_identities(signals_df), run_sql(sql.ORG_IDENTITIES, odd_dir)
    )
    assert_same_rows(
        network.compute_pagerank(signals_df, links_per_salt=2),
        run_sql(sql.ORG_PAGERANK, odd_dir),
    )
    hops_df = network.compute_exposure_hops(signals_df, "insolvency", links_per_salt=2)
    assert_same_rows(hops_df, run_sql(sql.EXPOSURE_HOPS, odd_dir))
