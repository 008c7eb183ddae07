"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmill.llm import embedding_dedup
from feedmill.llm.embedding_dedup import (
    MISS_RATE,
    COSINE_THRESHOLD,
    StableHashing,
    link_near_duplicates,
)
from tests.llm.corpora import CONFLICTING_COLUMNS, collect_sorted, sort_rows

COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def rotate_vectors(rng, vectors: np.ndarray, cosines) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to the unit-length ``vectors``."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def random_unit_vectors(rng, n_vectors: int, n_dims: int = 24) -> np.ndarray:
    vectors = rng.standard_normal((n_vectors, n_dims))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def collect_components(spark, rows, **kwargs):
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "vector", "kept", "class"], F.lit("mine"))
    )
    return collect_sorted(link_near_duplicates(vectors_df, **kwargs), *COLUMNS)


def compute_expected_components(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= COSINE_THRESHOLD) & (
        labels[:, None] == labels
    )
    component_ids = np.arange(len(vectors))
    while (
        (
            updated_ids := np.where(adjacency, component_ids, len(component_ids)).min(
                axis=1
            )
        )
        != component_ids
    ).any():
        component_ids = updated_ids
    return sort_rows(
        (
            i,
            int(adjacency[i].sum()) - 1,
            int(component_ids[i]),
            bool(component_ids[i] == i),
        )
        for i in range(len(vectors))
    )


@pytest.mark.parametrize("part_rows", [20, 512])
def test_links_and_components_match_brute_force(
    spark, small_batches, monkeypatch, part_rows
):
    rng = np.random.default_rng(5)
    base_vectors = random_unit_vectors(rng, 150)
    chain = [base_vectors[:1]]
    for _ in range(25):
        chain.append(rotate_vectors(rng, chain[-1], 0.94))
    dense_cluster = rotate_vectors(
        rng, base_vectors[[1] * 200], rng.uniform(0.955, 0.9999, 200)
    )
    near_threshold = rotate_vectors(
        rng, base_vectors[50:], rng.uniform(0.92, 0.94, 100)
    )
    vectors = np.concatenate(
        [
            base_vectors,
            *chain,
            dense_cluster,
            near_threshold,
            dense_cluster[[0] * 30],
            7 * base_vectors[:20],
        ]
    )
    vectors, labels = rng.permutation(vectors), (rng.random(len(vectors)) < 0.1).astype(
        int
    )
    rows = [
        (i, vector, label)
        for i, (vector, label) in enumerate(zip(vectors.tolist(), labels.tolist()))
    ]

    cluster_centres = []
    original_fn = embedding_dedup._crowd_centres
    monkeypatch.setattr(
        embedding_dedup,
        "_crowd_centres",
        lambda *args: cluster_centres.extend(original_fn(*args)) or cluster_centres,
    )
    assert collect_components(
        spark, rows, miss_rate=1e-5, part_rows=part_rows
    ) == compute_expected_components(vectors, labels)
    assert cluster_centres


@pytest.mark.parametrize("n_vectors", [100, 10**5, 10**7])
def test_lsh_tables_meet_recall_target_with_bounded_bucket_size(n_vectors):
    rng = np.random.default_rng(1)
    lsh = StableHashing.sized_for(n_vectors, COSINE_THRESHOLD, MISS_RATE)
    unit_vectors = random_unit_vectors(rng, 10_000, 64)
    buckets = lsh.buckets(unit_vectors)
    assert (
        buckets == lsh.buckets(rotate_vectors(rng, unit_vectors, COSINE_THRESHOLD))
    ).any(axis=1).mean() > 1 - 3 * MISS_RATE
    assert (
        buckets[1:] == buckets[:-1]
    ).mean() * n_vectors < 2 * embedding_dedup.BUCKET_ROWS
    assert (lsh.buckets(unit_vectors[7:8]) == buckets[7]).all()


def test_invalid_or_mismatched_vectors_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)] + [
        (12, [1.0, 0.0], None),
        (13, [1.0, 0.0], None),
    ]
    rows += [
        (14, [1.0, 0.0, 0.0], 1),
        (15, [1.0, 0.0], 2),
        (16, [1.0], 1),
        (None, [-1.0, 0.0], 1),
    ]
    expected_unlinked = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (20, [1e300, 0.0], 1),
        (21, [1e-300, 1e-302], 1),
        (21, [1e-300, 1e-302], 1),
        (None, [1.0, 0.0], 1),
    ]
    rows += [(30, [1.0] * 20_000, 1), (31, [1.0] * 19_999 + [5.0], 1)]
    expected_linked = [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert collect_components(spark, rows) == sort_rows(
        [*expected_unlinked, *expected_linked, (30, 1, 30, True), (31, 1, 30, False)]
    )


def test_handles_empty_input_and_no_label_column(spark):
    assert collect_components(spark, []) == []
    rows = [(1, [1.0, 0.0], None), (2, [1.0, 0.1], 5)]
    assert collect_components(spark, rows, label_column=None) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]
