"""Detect near-duplicate embeddings with Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

Unit vectors with high cosine similarity are close in Euclidean distance, so quantized Gaussian
projections tend to hash them to the same bucket. Multiple hash tables keep the miss rate low, and
cosine similarity is computed exactly within each bucket. A pair is counted only in the first table
where it collides, so tasks return link counts and spanning forests without materializing all pairs.

Exact duplicates are collapsed into one weighted vector. Vectors within half the threshold angle of
a centre form a dense cluster (the ``crowd`` column). The triangle inequality guarantees that they
all link, so their links are counted without pairwise comparison.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import named
from feedmill.llm import tiles
from feedmill.llm.arrays import hash_rows
from feedmill.operators.graphs import connected_components
from feedmill.operators.skew import salted_lookup, with_group_values
from feedmill.storage import ScratchSpace, materialize

COSINE_THRESHOLD = 0.93
MISS_RATE = 0.001

# Bucket width, as a multiple of the Euclidean distance at the similarity threshold.
BUCKET_WIDTH_FACTOR = 4
MIN_PROJECTIONS = 4
# Target for the expected number of unrelated vectors that share a vector's bucket.
BUCKET_ROWS = 256
# Each hash table shuffles every vector once, so this bounds disk usage.
TABLES_PER_PASS = 3
# Maximum total vector elements sampled to detect dense clusters. Clustering saves work and never drops a link.
CLUSTER_SAMPLE_VALUES = 1 << 20
CLUSTER_SAMPLE_ROWS = 2048
CLUSTER_MIN_SAMPLES = 8

_LINK_SCHEMA = "class long, root long, n_links long"

ClusterCentres = list[tuple[int, np.ndarray]]


def collision_probability(ratio: float) -> float:
    """Return the probability that two points collide in one projection; ``ratio`` is bucket width / distance."""
    return (
        math.erf(ratio / math.sqrt(2))
        - math.sqrt(2 / math.pi) * (1 - math.exp(-ratio * ratio / 2)) / ratio
    )


@dataclass(frozen=True)
class StableHashing:
    """P-stable LSH with ``n_tables`` tables, each keyed by ``n_projections`` projections quantized by ``width``."""

    width: float
    n_projections: int
    n_tables: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, n_vectors: int, threshold: float, miss_rate: float, seed: int = 0
    ) -> "StableHashing":
        """Choose enough projections to keep buckets small and enough tables to meet ``miss_rate`` at any scale."""
        width = BUCKET_WIDTH_FACTOR * math.sqrt(2 - 2 * threshold)
        p_unrelated = collision_probability(width / math.sqrt(2))
        n_projections = max(
            MIN_PROJECTIONS,
            math.ceil(math.log(BUCKET_ROWS / max(n_vectors, 1), p_unrelated)),
        )
        n_tables = math.ceil(
            math.log(
                miss_rate,
                1 - collision_probability(BUCKET_WIDTH_FACTOR) ** n_projections,
            )
        )
        return cls(width, n_projections, n_tables, seed)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each hash table.

        Both matrices are rounded to 20 fractional bits, so products are exact and deterministic across tasks.
        """
        rng = np.random.default_rng(self.seed)
        n_hashes = self.n_projections * self.n_tables
        offsets = rng.random(n_hashes)
        directions = rng.standard_normal((unit_vectors.shape[1], n_hashes))
        projected = np.rint(unit_vectors * 2**20) @ np.rint(directions * 2**20) / 2**40
        quantized = (
            np.floor(projected / self.width + offsets).astype(np.int64).view(np.uint64)
        )
        return hash_rows(np.split(quantized, self.n_projections, axis=1)).view(np.int64)


def _unit_vectors(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each distinct vector dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(indices), dim)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield indices, matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _crowd_centres(sample: pa.Table, threshold: float) -> ClusterCentres:
    """Return the group and normalized centroid of each dense cluster in ``sample``, densest first."""
    centres = []
    for indices, unit_vectors in _unit_vectors(sample["vector"].combine_chunks()):
        groups = sample["group"].to_numpy()[indices]
        adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
            groups[:, None] == groups
        )
        while (
            members := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() >= CLUSTER_MIN_SAMPLES:
            centroid = unit_vectors[members].mean(axis=0)
            centres.append((groups[members][0], centroid / np.linalg.norm(centroid)))
            adjacency[members] = adjacency[:, members] = False
    return centres


def _assign_buckets_and_clusters(
    distinct_df: DataFrame,
    hashing: StableHashing,
    centres: ClusterCentres,
    threshold: float,
) -> DataFrame:
    """Add each vector's LSH ``buckets`` and its cluster id (``crowd``), which is null if unclustered."""
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    def assign_batch(groups: pa.Array, vectors: pa.Array) -> pa.Array:
        buckets = np.empty((len(vectors), hashing.n_tables), np.int64)
        cluster_ids = np.full(len(vectors), -1, np.int32)
        for indices, unit_vectors in _unit_vectors(vectors):
            buckets[indices] = hashing.buckets(unit_vectors)
            for cluster_id, (group, centre) in reversed(list(enumerate(centres))):
                if len(centre) == unit_vectors.shape[1]:
                    cluster_ids[
                        indices[
                            (groups.to_numpy()[indices] == group)
                            & (unit_vectors @ centre >= half_angle_cosine)
                        ]
                    ] = cluster_id
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * hashing.n_tables
        fields = [
            pa.ListArray.from_arrays(offsets, buckets.ravel()),
            pa.array(cluster_ids, mask=cluster_ids < 0),
        ]
        return pa.StructArray.from_arrays(fields, ["buckets", "crowd"])

    assignments = F.arrow_udf(assign_batch, "struct<buckets: array<long>, crowd: int>")(
        "group", "vector"
    )
    return distinct_df.withColumn("place", assignments).select(
        *distinct_df.columns, "place.*"
    )


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components of each pair in place, using union-find with full path compression."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a, b = np.sort([roots[a[is_disjoint]], roots[b[is_disjoint]]], axis=0)
        np.minimum.at(roots, b, a)
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _link_rows(
    rows: pa.RecordBatch,
    unit_vectors: np.ndarray,
    hashing: StableHashing,
    threshold: float,
) -> pa.RecordBatch:
    class_ids, copy_counts, table_ids = (
        rows[name].to_numpy() for name in ("class", "copies", "table")
    )
    cluster_ids = rows["crowd"].fill_null(-1).to_numpy()
    buckets = hashing.buckets(unit_vectors)
    n_links = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for a, b in tiles.find_close_pairs(
        rows,
        lambda left, right: unit_vectors[left] @ unit_vectors[right].T >= threshold,
    ):
        is_new = (cluster_ids[a] < 0) | (cluster_ids[a] != cluster_ids[b])
        for earlier_table, keys in enumerate(buckets.T[: table_ids[a].max()]):
            a, b = a[is_new], b[is_new]
            is_new = (table_ids[a] <= earlier_table) | (keys[a] != keys[b])
        a, b = a[is_new], b[is_new]
        np.add.at(n_links, np.append(a, b), copy_counts[np.append(b, a)])
        _union_components(roots, a, b)
    return pa.record_batch(
        {"class": class_ids, "root": class_ids[roots], "n_links": n_links}
    ).filter(n_links > 0)


def _link_tiles(
    batches: Iterator[pa.RecordBatch], hashing: StableHashing, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in tiles.rebatch_by_tile(batches):
        for indices, unit_vectors in _unit_vectors(batch["vector"]):
            yield _link_rows(batch.take(indices), unit_vectors, hashing, threshold)


def _find_lsh_links(
    hashed_df: DataFrame,
    hashing: StableHashing,
    threshold: float,
    part_rows: int,
    scratch: ScratchSpace,
) -> Iterator[DataFrame]:
    """Yield LSH links, excluding intra-cluster pairs, for ``TABLES_PER_PASS`` hash tables at a time."""
    bucketed_df = hashed_df.select(
        "*", F.posexplode("buckets").alias("table", "bucket")
    )
    blocking_key = F.xxhash64("group", "table", "bucket").alias("block")
    bucketed_df = bucketed_df.select(
        "class", "copies", "crowd", "vector", "table", blocking_key
    )
    oversized_df = scratch.store(
        tiles.find_oversized_blocks(bucketed_df, part_rows), "large_buckets"
    )
    link_batches = partial(_link_tiles, hashing=hashing, threshold=threshold)
    for table_ids in itertools.batched(range(hashing.n_tables), TABLES_PER_PASS):
        tiled_df = tiles.replicate_to_tiles(
            bucketed_df.filter(F.col("table").isin(*table_ids)), oversized_df, "class"
        )
        yield scratch.store(tiled_df.mapInArrow(link_batches, _LINK_SCHEMA), "links")


def _find_cluster_links(hashed_df: DataFrame) -> DataFrame:
    """Link each cluster member to the rest of its cluster. The sample size bounds the number of clusters."""
    members_df = hashed_df.filter(F.col("crowd").isNotNull())
    clusters_df = members_df.groupBy("crowd").agg(
        F.min("class").alias("root"), F.sum("copies").alias("n_rows")
    )
    n_links = (F.col("n_rows") - F.col("copies")).alias("n_links")
    return members_df.join(F.broadcast(clusters_df), "crowd").select(
        "class", "root", n_links
    )


def _fingerprint() -> Column:
    return F.struct(
        *[
            F.xxhash64(F.lit(field), "group", "vector").alias(field)
            for field in ("high", "low")
        ]
    )


def _assign_components(
    hashed_df: DataFrame, links_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``fingerprint``, ``n_links`` and ``component_id`` for vectors with an exact duplicate or a link."""
    components_df = connected_components(
        links_df.select(F.col("class").alias("a"), F.col("root").alias("b"))
    )
    linked_df = (
        hashed_df.join(
            links_df.groupBy("class").agg(F.sum("n_links").alias("to_others")),
            "class",
            "left",
        )
        .filter("copies > 1 OR to_others > 0")
        .join(components_df.withColumnRenamed("node", "class"), "class", "left")
        .select(
            "fingerprint",
            "first_id",
            F.coalesce("component", "class").alias("component"),
            (F.col("copies") - 1 + F.coalesce("to_others", F.lit(0))).alias("n_links"),
        )
    )
    linked_df = scratch.store(linked_df, "linked_vectors")
    linked_df = with_group_values(
        linked_df,
        "component",
        ["fingerprint"],
        minimums={"component_id": F.col("first_id")},
    )
    return linked_df.select("fingerprint", "n_links", "component_id")


def link_near_duplicates(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    miss_rate: float = MISS_RATE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    part_rows: int = tiles.PART_ROWS,
) -> DataFrame:
    """Link near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Rows with the same label are linked if their double-precision cosine similarity is at least
    ``threshold``. Pairs below the threshold are never linked. Pairs exactly at it are missed with
    probability ``miss_rate``, and more similar pairs far less often. The component id is the smallest
    id in the connected component, and rows with that id are marked as kept.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a null
    or non-finite element. Vectors may have any dimension, but different dimensions never link. Exact
    duplicates link to each other. The component id is null only if all ids in the component are null.
    Other columns are ignored, and empty input gives empty output. If ``label_column`` is None, all
    rows are compared.
    """
    if not 0 < threshold < 1 or not 0 < miss_rate < 1:
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    scratch = ScratchSpace()
    vector = named(vector_column)
    label = F.lit(0) if label_column is None else named(label_column)
    is_valid = F.forall(
        vector, lambda x: F.abs(x.cast("double")) < math.inf
    ) & F.exists(vector, lambda x: x != 0)
    group_key = F.when(label.isNotNull() & is_valid, F.xxhash64(label, F.size(vector)))
    input_df = vectors.select(named(id_column).cast("long"), group_key, vector).toDF(
        "vec_id", "group", "vector"
    )

    distinct_df = input_df.dropna(subset="group").groupBy("group", "vector")
    distinct_df = distinct_df.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct_df = distinct_df.withColumns(
        {"fingerprint": _fingerprint(), "class": F.monotonically_increasing_id()}
    )
    distinct_df = scratch.store(distinct_df, "distinct_vectors")
    counts_df = distinct_df.groupBy("group", F.size("vector").alias("size")).count()
    n_distinct, max_group_size, max_dim = (
        value or 1
        for value in counts_df.agg(
            F.sum("count"), F.max("count"), F.max("size")
        ).first()
    )
    n_sampled = min(CLUSTER_SAMPLE_ROWS, CLUSTER_SAMPLE_VALUES // max_dim)
    sample_df = distinct_df.filter(
        F.pmod("fingerprint.low", F.lit(n_distinct)) < n_sampled
    ).select("group", "vector")

    hashing = StableHashing.sized_for(max_group_size, threshold, miss_rate)
    centres = _crowd_centres(sample_df.limit(n_sampled).toArrow(), threshold)
    hashed_df = scratch.store(
        _assign_buckets_and_clusters(distinct_df, hashing, centres, threshold),
        "hashed_vectors",
    )
    scratch.free(distinct_df)
    link_dfs = [
        _find_cluster_links(hashed_df),
        *_find_lsh_links(hashed_df, hashing, threshold, part_rows, scratch),
    ]
    linked_df = _assign_components(
        hashed_df, reduce(DataFrame.unionByName, link_dfs), scratch
    )

    fingerprints_df = input_df.select(
        "vec_id",
        F.when(F.col("group").isNotNull(), _fingerprint()).alias("fingerprint"),
    )
    component_id = F.coalesce("component_id", "vec_id")
    result_df = salted_lookup(
        fingerprints_df, linked_df, "fingerprint", ["vec_id"], "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
    result_df = materialize(result_df, "near_duplicates")
    scratch.free_all()
    return result_df
