"""Exact top-k inner product search over a bit-sliced index.

Each block of vectors is stored as bitmaps: one per component and bit position, with one bit per row.
Query scores are computed directly on the bitmaps, 64 rows per machine word. The top rows are then
selected by scanning from the most significant slice down, with ties at the cutoff broken by id.
Query blocks are joined with index blocks, so neither side is broadcast.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.columns import named
from feedmill.llm.arrays import lengths_to_run_ids, concat_ranges

QUANTISATION_SCALE = 256
BLOCK_ROWS = 8192
BLOCK_QUERIES = 1024
QUERIES_PER_BATCH = 8
DIGIT_BITS = 4
_INDEX_SCHEMA = (
    "block long, ids array<long>, minimums array<double>, n_slices int, slices binary"
)
_MATCH_SCHEMA = "query_id long, vec_id long, score long, excess long"


def quantise(
    vectors: DataFrame,
    scale: int = QUANTISATION_SCALE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantised to ``floor(scale * x)`` and stored as doubles to avoid overflow.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored.
    """

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.rint(scaled) - (F.rint(scaled) > scaled).cast("double")

    selected_df = vectors.select(
        named(id_column).cast("long"), named(vector_column)
    ).toDF("vec_id", "vector")
    valid_df = selected_df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: F.abs(x) < math.inf)
    )
    return valid_df.groupBy("vec_id").agg(
        F.min(F.transform("vector", quantise_component)).alias("vector")
    )


def _to_integers(values: np.ndarray) -> np.ndarray:
    """Cast integer-valued doubles to int64 or, if too large, to Python ints, which support the same operations."""
    return (
        values.astype(np.int64)
        if np.abs(values).max() < 2**61
        else np.frompyfunc(int, 1, 1)(values)
    )


def _to_padded_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Return an integer matrix of the vectors, zero-padded or truncated to ``width`` (default: the longest)."""
    lengths = vectors.value_lengths().to_numpy()
    width = width or max(1, lengths.max())
    matrix = np.zeros((len(vectors), max(width, lengths.max())))
    matrix[
        lengths_to_run_ids(lengths), concat_ranges(np.zeros_like(lengths), lengths)
    ] = vectors.flatten().to_numpy()
    return _to_integers(matrix[:, :width])


def _pack_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padded = np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=-1, bitorder="little")).view(
        "<u8"
    )


def _bit_slice_block(rows: pa.Table) -> pa.Table:
    """Bit-slice a block after subtracting each component's minimum, which shifts a query's scores equally."""
    rows = rows.sort_by("vec_id")
    components = _to_padded_matrix(rows["vector"].combine_chunks()).T
    minimums = components.min(axis=1)
    shifted = components - minimums[:, None]
    n_slices = max(1, int(shifted.max()).bit_length())
    slices = np.stack(
        [_pack_bitmaps((shifted >> bit & 1).astype(bool)) for bit in range(n_slices)]
    )
    block = {
        "block": rows["block"][:1],
        "ids": [rows["vec_id"].to_numpy()],
        "minimums": [minimums.astype(float)],
    }
    return pa.table(
        {
            **block,
            "n_slices": pa.array([n_slices], pa.int32()),
            "slices": [slices.tobytes()],
        }
    )


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Materialize a bit-sliced index of quantised ``vectors``, one row per block of about ``block_rows`` vectors."""
    n_blocks = max(1, math.ceil(vectors.count() / block_rows))
    blocks = vectors.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), n_blocks)
    ).groupBy("block")
    return storage.materialize(
        blocks.applyInArrow(_bit_slice_block, _INDEX_SCHEMA), "bit_slices"
    )


def add_slices(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add two bit-sliced numbers with a ripple-carry adder. The first axis starts at the least significant bit."""
    a, b = (a, b) if len(a) >= len(b) else (b, a)
    total = np.empty((len(a) + 1, *a.shape[1:]), np.uint64)
    carry = np.zeros(a.shape[1:], np.uint64)
    for position, bits in enumerate(a):
        half_sum = bits ^ b[position] if position < len(b) else bits
        np.bitwise_xor(half_sum, carry, out=total[position])
        carry &= half_sum
        if position < len(b):
            carry |= bits & b[position]
    total[-1] = carry
    return total


def _digit_multiples(slices: np.ndarray) -> np.ndarray:
    """Build a lookup table of each component, and its complement for negative weights, times every digit value."""
    table = np.zeros(
        (
            len(slices) + DIGIT_BITS,
            slices.shape[1],
            2,
            1 << DIGIT_BITS,
            slices.shape[2],
        ),
        np.uint64,
    )
    with_complements = np.stack([slices, ~slices], axis=2)
    for factor in range(1, 1 << DIGIT_BITS):
        table[:, :, :, factor] = add_slices(
            table[:, :, :, factor - 1], with_complements
        )[:-1]
    return table


def _weighted_sums(multiples: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the bit-sliced scores of all rows for each query, up to a constant offset per query."""
    components = np.arange(weights.shape[1])[:, None]
    sign_bits = (weights.T < 0) * 1
    magnitudes = np.abs(weights.T)
    scores = None
    for shift in reversed(
        range(0, max(1, int(magnitudes.max()).bit_length()), DIGIT_BITS)
    ):
        terms = multiples[
            :,
            components,
            sign_bits,
            (magnitudes >> shift & (1 << DIGIT_BITS) - 1).astype(np.int64),
        ]
        while (n_terms := terms.shape[1]) > 1:
            if n_terms % 2:
                terms = np.concatenate([terms, np.zeros_like(terms[:, :1])], axis=1)
            terms = add_slices(*np.split(terms, 2, axis=1))
        sums = terms[:, 0]
        scores = (
            sums
            if scores is None
            else add_slices(np.concatenate([sums[:DIGIT_BITS] * 0, scores]), sums)
        )
    return scores


def _top_k_rows(
    scores: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and row indices of each query's top ``k`` ``candidates`` by score, breaking ties by row order."""
    selected, tied = np.zeros_like(candidates), candidates
    for bits in scores[::-1]:
        tentative = selected | tied & bits
        exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
        selected, tied = np.where(exceeds_k, selected, tentative), tied & np.where(
            exceeds_k, bits, ~bits
        )
    selected, tied = (
        np.unpackbits(bitmap.view(np.uint8), axis=1, bitorder="little")
        for bitmap in (selected, tied)
    )
    n_remaining = k - selected.sum(axis=1, keepdims=True, dtype=np.int64)
    return np.nonzero(
        selected | tied & (np.cumsum(tied, axis=1, dtype=np.int32) <= n_remaining)
    )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for task in (row for batch in batches for row in batch.to_struct_array()):
        ids = task["ids"].values.to_numpy()
        minimums = _to_integers(task["minimums"].values.to_numpy())
        slices = np.frombuffer(task["slices"].as_py(), "<u8").reshape(
            task["n_slices"].as_py(), len(minimums), -1
        )
        query_ids, vectors = task["queries"].values.flatten()
        query_ids = query_ids.to_numpy()
        weights = _to_padded_matrix(vectors, len(minimums))
        multiples, matches = _digit_multiples(slices), []
        for start in range(0, len(weights), QUERIES_PER_BATCH):
            query_batch = slice(start, start + QUERIES_PER_BATCH)
            candidates = _pack_bitmaps(query_ids[query_batch, None] != ids)
            query_idx, row_idx = _top_k_rows(
                _weighted_sums(multiples, weights[query_batch]), candidates, k
            )
            matches.append((start + query_idx, row_idx))

        query_idx, row_idx = map(np.concatenate, zip(*matches))
        bits = (
            slices[:, :, row_idx >> 6] >> (row_idx & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(np.int64)
        bound = (
            ((1 << len(slices)) + int(np.abs(minimums).max()))
            * (int(np.abs(weights).max()) + 1)
            * len(minimums)
        )
        powers = np.array(
            [1 << bit for bit in range(len(slices))],
            np.int64 if bound < 2**63 else object,
        )
        scores = (
            (np.tensordot(powers, bits, 1).T + minimums) * weights[query_idx]
        ).sum(axis=1)
        clipped = np.clip(scores, -(2**63), 2**63 - 1)
        score_columns = {
            "score": clipped.astype(np.int64),
            "excess": np.sign(scores - clipped).astype(np.int64),
        }
        yield pa.record_batch(
            {"query_id": query_ids[query_idx], "vec_id": ids[row_idx], **score_columns}
        )


def search(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """Return the top ``k`` matches by inner product for each quantised query: ``query_id, rank, vec_id, score``.

    A query never matches the row with its own id. Ties are broken by ascending id, and all rows are
    returned if there are fewer than ``k``. Shorter vectors are zero-padded. Vectors may have any
    dimension and magnitude; the search fails only if a returned score overflows a long. The result
    is empty if either the queries or the index are empty.
    """

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

    n_query_blocks = max(1, math.ceil(queries.count() / block_queries))
    n_index_blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    query_blocks = queries.groupBy(
        F.pmod(F.xxhash64("vec_id"), n_query_blocks).alias("part")
    )
    query_blocks = query_blocks.agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("queries")
    )
    block_pairs = index.withColumn("part", explode_range(n_query_blocks)).hint("merge")
    block_pairs = block_pairs.join(
        query_blocks.withColumn("block", explode_range(n_index_blocks)),
        ["block", "part"],
    )
    matches = block_pairs.mapInArrow(partial(_search_blocks, k=k), _MATCH_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(
            F.desc("excess"), F.desc("score"), "vec_id"
        )
    )
    error_message = F.concat(
        F.lit("a score does not fit a long, for the query "), "query_id"
    )
    score = (
        F.when(F.col("excess") == 0, F.col("score"))
        .otherwise(F.raise_error(error_message))
        .alias("score")
    )
    return (
        matches.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", score)
    )
