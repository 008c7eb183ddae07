"""Graph reports on organisations linked by shared names and shared stories.

Organisation pairs are never enumerated. Values are propagated over a bipartite graph of
organisations and stories or names, so cost is linear in mentions rather than quadratic in story size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.columns import empty_as_null
from feedmill.operators.graphs import LINKS_PER_SALT, Links, connected_components
from feedmill.operators.mapping import filter_non_empty, project
from feedmill.operators.skew import with_group_values
from feedmill.sinks.files import store
from feedmill.sources.parquet import load_signals

DAMPING = 0.85
PAGERANK_ITERATIONS = 20
ITERATIONS_PER_JOB = 5


def link_identities(signals: DataFrame) -> DataFrame:
    """Group ids into connected components by shared name, using the minimum id as the canonical id."""
    pairs = filter_non_empty(signals, "orgs_bvid").select(
        "orgs_bvid", empty_as_null("orgs").alias("name")
    )
    pairs = storage.materialize(pairs.distinct(), "ids_and_names")
    named_pairs = pairs.dropna(subset="name")

    # Link each name's ids to their minimum id (the anchor). The name is counted once, on that anchor.
    anchored = with_group_values(
        named_pairs, "name", ["orgs_bvid"], minimums={"a": F.col("orgs_bvid")}
    )
    components = connected_components(
        anchored.select("a", F.col("orgs_bvid").alias("b"))
    )
    anchors = named_pairs.groupBy("name").agg(F.min("orgs_bvid").alias("orgs_bvid"))
    ids = (
        anchors.unionByName(pairs.select("orgs_bvid"), allowMissingColumns=True)
        .groupBy("orgs_bvid")
        .agg(F.count("name").alias("anchored_names"))
        .join(components.withColumnRenamed("node", "orgs_bvid"), "orgs_bvid", "left")
        .withColumn("component", F.coalesce("component", "orgs_bvid"))
    )
    resolved_ids = with_group_values(
        storage.materialize(ids, "identities"),
        "component",
        ["orgs_bvid"],
        sums={"n_ids": F.lit(1), "n_names": F.col("anchored_names")},
        minimums={"canonical_bvid": F.col("orgs_bvid")},
    )
    return resolved_ids.select("orgs_bvid", "canonical_bvid", "n_ids", "n_names")


def _story_links(signals: DataFrame, links_per_salt: int) -> Links:
    mentions = project(signals, {"orgs_bvid": "org", "similarity_cluster_id": "story"})
    return Links.between(filter_non_empty(mentions, "org", "story"), links_per_salt)


def compute_exposure_hops(
    signals: DataFrame, signal: str, links_per_salt: int = LINKS_PER_SALT
) -> DataFrame:
    """Compute the shared-story hop count from each organisation to the nearest one with ``signal``.

    Runs a breadth-first search and writes out each frontier. A frontier's neighbours can only be in
    the previous, current or next frontier, so older ones are never read during the search. Only
    frontiers are shuffled; the bucketed links are not.
    """
    spark = signals.sparkSession
    links = _story_links(signals, links_per_salt)
    orgs = filter_non_empty(signals, "orgs_bvid").withColumnRenamed("orgs_bvid", "org")
    seeds = orgs.filter(F.col("signal") == signal).select(
        "org", F.col("org").alias("nearest_bvid")
    )
    fanouts = links.nodes("org").count().drop("count")

    folder = storage.work_folder(spark, "rings")
    frontier = store(
        seeds.distinct().join(fanouts, "org", "left").fillna({"org_fan": 1}),
        f"{folder}/hops=0",
    )
    visited, hops = frontier, 0
    nearest = F.min("nearest_bvid").alias("nearest_bvid")
    while not frontier.isEmpty():
        hops += 1
        stories = storage.materialize(
            links.send(frontier, "org", "story").agg(nearest), "stories"
        )
        discovered = (
            links.send(stories, "story", "org")
            .agg(nearest)
            .join(visited, "org", "left_anti")
        )
        next_frontier = store(discovered, f"{folder}/hops={hops}")
        frontier, visited = next_frontier, frontier.unionByName(next_frontier)

    distances = spark.read.schema("org string, hops int, nearest_bvid string").parquet(
        folder
    )
    org_distances = orgs.select("org").distinct().join(distances, "org", "left")
    return org_distances.select(F.col("org").alias("orgs_bvid"), "hops", "nearest_bvid")


def compute_pagerank(
    signals: DataFrame,
    iterations: int = PAGERANK_ITERATIONS,
    links_per_salt: int = LINKS_PER_SALT,
) -> DataFrame:
    """Compute PageRank by propagating scores from organisations to their stories and on to all members."""
    links = _story_links(signals, links_per_salt)
    n_clusters = F.count("*").alias("n_clusters")
    scores = storage.materialize(links.nodes("org").agg(n_clusters), "degrees")
    uniform_score = 1 / max(scores.count(), 1)
    scores = scores.withColumn("score", F.lit(uniform_score))
    score = ((1 - DAMPING) * uniform_score + DAMPING * F.sum("share")).alias("score")
    for iteration in range(1, iterations + 1):
        contributions = scores.select(
            "org", "org_fan", (F.col("score") / F.col("n_clusters")).alias("share")
        )
        stories = links.send(contributions, "org", "story").agg(
            F.avg("share").alias("share")
        )
        scores = links.send(stories, "story", "org").agg(n_clusters, score)
        if iteration % ITERATIONS_PER_JOB == 0:
            scores = storage.materialize(scores, "scores")
    return scores.select(F.col("org").alias("orgs_bvid"), "n_clusters", "score")


def resolve_org_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve organisations that changed id or name to a canonical id, so each is counted once."""
    return link_identities(load_signals(spark, data_dir))


def signal_exposure_hops(
    spark: SparkSession, data_dir: str, signal: str = "insolvency"
) -> DataFrame:
    """Report the shared-story hop count from each organisation to the nearest one with ``signal``."""
    return compute_exposure_hops(load_signals(spark, data_dir), signal)


def rank_orgs_by_shared_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score organisations by PageRank centrality in the shared-story graph."""
    return compute_pagerank(load_signals(spark, data_dir))
