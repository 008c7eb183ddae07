"""Operators for skewed graphs, in which a single node may have a large share of the edges."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.operators.skew import salted_lookup
from feedmill.session import expected_cores, run_concurrently
from feedmill.sources.catalog import materialize_bucketed

LINKS_PER_SALT = 200_000
LINKS_PER_BUCKET = 4_000_000
MAX_HUBS = 10_000
# Spark's default maximum number of buckets per table.
MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class Links:
    """The links (edges) of a bipartite graph, materialized for message passing.

    Links are stored once per side, bucketed by that side's node and salt, so each round shuffles
    only the messages. The links of a hub (a high-degree node) are spread over ``<side>_fan`` salts,
    and its message is replicated to each salt. All other nodes have a fan-out of 1 and need no
    replication.
    """

    by_sender: Mapping[str, DataFrame]

    @classmethod
    def between(cls, pairs: DataFrame, links_per_salt: int = LINKS_PER_SALT) -> "Links":
        """Deduplicate and materialize ``pairs``, which must have two non-null columns, one per side."""
        spark = pairs.sparkSession
        scratch = storage.ScratchSpace()
        sides = pairs.columns
        links = links_with_fanout = scratch.store(pairs.distinct(), "pairs")
        n_links = links.count()
        # This lower bound allows at most MAX_HUBS hubs per side, so they are safe to broadcast.
        per_salt = max(links_per_salt, n_links // MAX_HUBS + 1)
        for side in sides:
            fanout_col = f"{side}_fan"
            fanouts = links.groupBy(side).agg(
                F.ceil(F.count("*") / per_salt).alias(fanout_col)
            )
            hubs = F.broadcast(fanouts.filter(F.col(fanout_col) > 1))
            links_with_fanout = links_with_fanout.join(hubs, side, "left").fillna(
                {fanout_col: 1}
            )
        n_buckets = min(
            max(expected_cores(spark), math.ceil(n_links / LINKS_PER_BUCKET)),
            MAX_BUCKETS,
        )

        def materialize_side(sender: str, receiver: str) -> DataFrame:
            salted_df = links_with_fanout.withColumn(
                "salt", F.pmod(F.xxhash64(receiver), F.col(f"{sender}_fan"))
            )
            return materialize_bucketed(salted_df, "links", [sender, "salt"], n_buckets)

        tables = run_concurrently(
            spark,
            [
                partial(materialize_side, *sides),
                partial(materialize_side, *reversed(sides)),
            ],
        )
        scratch.free_all()
        return cls(dict(zip(sides, tables)))

    def nodes(self, side: str) -> GroupedData:
        """Group the links by the node and fan-out columns of ``side``."""
        return self.by_sender[side].groupBy(side, f"{side}_fan")

    def send(self, messages: DataFrame, sender: str, receiver: str) -> GroupedData:
        """Join ``messages``, which include the sender and its fan-out, to the links and group by receiver."""
        fanout_col = f"{sender}_fan"
        replicated_df = messages.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.col(fanout_col) - 1))
        ).drop(fanout_col)
        return (
            self.by_sender[sender]
            .drop(fanout_col)
            .join(replicated_df, [sender, "salt"])
            .groupBy(receiver, f"{receiver}_fan")
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in columns ``a`` and ``b`` with a ``component``, identified by one of its members.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is mapped to the lowest-hash
    node among itself and its neighbours until no edges remain. Each iteration shrinks the graph by a
    constant factor regardless of its diameter. The first iteration orders by node ID instead, which
    collapses any star centred on its smallest member in one step. Nodes with only a self-loop are omitted.
    """
    contractions = []
    edges = _materialize_edges(edges)
    labels = edges.select(F.col("a").alias("node"), F.col("b").alias("target"))
    while not edges.isEmpty():
        labels = storage.materialize(
            _min_neighbours(edges, seed=len(contractions)), "moves"
        )
        contractions.append(labels)
        for endpoint, other in (("a", "b"), ("b", "a")):
            targets = labels.withColumnRenamed("node", endpoint)
            edges = salted_lookup(edges, targets, endpoint, [other]).select(
                F.col("target").alias(endpoint), other
            )
        edges = _materialize_edges(edges)

    labels = labels.withColumnRenamed("target", "component")
    for contraction in reversed(contractions[:-1]):
        joined_df = salted_lookup(
            contraction,
            labels.withColumnRenamed("node", "target"),
            "target",
            ["node"],
            "left",
        )
        component = F.coalesce("component", "target").alias("component")
        labels = storage.materialize(joined_df.select("node", component), "components")
    return labels


def _materialize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    canonical_edges = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return storage.materialize(canonical_edges.distinct(), "edges")


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a ``target``: the minimum of itself and its neighbours by hash, or by ID if ``seed`` is 0."""
    a, b = (
        F.struct(
            (F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)).alias("hash"),
            F.col(endpoint).alias("id"),
        )
        for endpoint in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("lower")
    )
    return candidates.groupBy("node").agg(F.min("lower")["id"].alias("target"))
