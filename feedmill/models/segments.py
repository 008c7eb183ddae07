"""Clustering of organisations into segments with similar signal distributions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.operators.mapping import filter_non_empty
from feedmill.schema import COUNTED_COLUMNS
from feedmill.session import empty_dataframe
from feedmill.sources.parquet import load_signals

NUM_SEGMENTS = 8
MIN_ROWS = 5
# The top signals by weight get one k-means feature each; the rest are hashed into as many extra features.
MAX_TOP_SIGNALS = 256

_SCHEMA = "orgs_bvid string, n_rows bigint, segment int, distance double"


def compute_signal_shares(signals: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Return each observed signal's ``share`` of ``n_rows`` per organisation with at least ``min_rows`` rows."""
    return (
        filter_non_empty(signals, *COUNTED_COLUMNS)
        .groupBy(*COUNTED_COLUMNS)
        .agg(F.count("*").alias("n"))
        .groupBy("orgs_bvid")
        .agg(
            F.sum("n").alias("n_rows"),
            F.collect_list(F.struct("signal", "n")).alias("signals"),
        )
        .filter(F.col("n_rows") >= min_rows)
        .select("orgs_bvid", "n_rows", F.inline("signals"))
        .select(
            "orgs_bvid",
            "n_rows",
            "signal",
            (F.col("n") / F.col("n_rows")).alias("share"),
        )
    )


def _build_features(shares: DataFrame, top_signals: list[str]) -> DataFrame:
    """Build a dense vector of signal shares per organisation, with ``2 * len(top_signals)`` dimensions."""
    rank = F.array_position(F.lit(top_signals), F.col("signal"))
    index = F.when(rank > 0, rank - 1).otherwise(
        len(top_signals) + F.pmod(F.xxhash64("signal"), len(top_signals))
    )
    entries = shares.groupBy("orgs_bvid", index.alias("axis")).agg(
        F.sum("share").alias("share")
    )
    mixes = entries.groupBy("orgs_bvid").agg(
        F.map_from_entries(F.collect_list(F.struct("axis", "share"))).alias("mix")
    )
    indices = F.sequence(F.lit(0).cast("long"), F.lit(2 * len(top_signals) - 1))
    dense = F.transform(
        indices, lambda i: F.coalesce(F.try_element_at("mix", i), F.lit(0.0))
    )
    return storage.materialize(mixes, "org_mixes").select(
        "orgs_bvid", array_to_vector(dense).alias("features")
    )


def segment_orgs(
    signals: DataFrame,
    n_segments: int = NUM_SEGMENTS,
    min_rows: int = MIN_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Cluster organisations with k-means and return each one's segment and distance to its centroid.

    Centroids and distances are computed exactly from the sparse shares, so any number of signals is supported.
    """
    shares = storage.materialize(
        compute_signal_shares(signals, min_rows), "signal_shares"
    )
    share = F.col("share")
    weights = shares.groupBy("signal").agg(
        F.round(F.sum(share * share), 6).alias("weight")
    )
    if not (
        top_signals := [
            row.signal
            for row in weights.orderBy(F.desc("weight"), "signal").take(MAX_TOP_SIGNALS)
        ]
    ):
        return empty_dataframe(signals.sparkSession, _SCHEMA)
    features = _build_features(shares, top_signals)
    model = KMeans(
        k=n_segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
    ).fit(features)
    members = storage.materialize(
        shares.join(model.transform(features).drop("features"), "orgs_bvid"), "members"
    )

    # Each organisation's shares sum to 1, so a segment's shares sum to its member count.
    share_sums = members.groupBy("segment", "signal").agg(F.sum(share).alias("total"))
    total = F.col("total")
    centroid = F.col("total") / F.col("size")
    size = F.round(F.sum(total))
    centroid_stats = share_sums.groupBy("segment").agg(
        size.alias("size"),
        (F.sum(total * total) / (size * size)).alias("squared"),
        F.count("*").alias("n_signals"),
    )
    absent_signals_term = F.when(
        F.count("*") < F.first("n_signals"),
        F.first("squared") - F.sum(centroid * centroid),
    )
    squared_distance = F.sum((share - centroid) * (share - centroid)) + F.greatest(
        absent_signals_term, F.lit(0.0)
    )
    return (
        members.join(share_sums, ["segment", "signal"])
        .join(F.broadcast(centroid_stats), "segment")
        .groupBy("orgs_bvid", "n_rows", "segment")
        .agg(F.sqrt(squared_distance).alias("distance"))
    )


def segment_orgs_by_signal_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the organisations in ``curated_signals`` into eight segments by signal distribution."""
    return segment_orgs(load_signals(spark, data_dir))
