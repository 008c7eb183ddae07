"""Test top-k search against brute force and verify that packing is lossless. All inputs are synthetic."""

import math
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedmill.llm import packing, queries, top_k
from tests.llm.corpora import (
    collect_sorted,
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_words,
    text_of,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, vector string"


def collect_nearest_neighbours(spark, rows, k, block_rows=1000, block_queries=1000):
    vectors = top_k.quantise(
        spark.createDataFrame([(*row, "mine") for row in rows], VECTOR_SCHEMA)
    )
    index = top_k.build_index(vectors, block_rows)
    neighbours_df = top_k.search(
        index, vectors.filter("vec_id % 5 = 0"), k, block_queries
    )
    return sorted(map(tuple, neighbours_df.collect()))


def test_top_k_matches_brute_force_with_ties_negatives_and_invalid_vectors(spark):
    rng = np.random.default_rng(0)
    valid = {
        n: (rng.integers(-2, 3, 5) * rng.choice([0.01, 0.3, 40])).tolist()
        for n in range(-10, 200)
    }
    valid |= {n: [0.5] * 5 for n in range(200, 290)} | {
        300: [0.0] * 5,
        305: [0.7],
        310: [],
        315: [0.1] * 9,
    }
    invalid = [None, [None, 1.0], [math.nan], [math.inf, 0.0]]
    rows = [
        *valid.items(),
        (0, valid[0]),
        (None, [9.0]),
        *((400 + 5 * n, vector) for n, vector in enumerate(invalid)),
    ]

    quantised = {
        n: [math.floor(256 * x) for x in vector] for n, vector in valid.items()
    }
    expected = []
    for query_id in sorted(n for n in valid if n % 5 == 0):
        candidate_ids = (n for n in quantised if n != query_id)
        scores = sorted(
            (-sum(a * b for a, b in zip(quantised[query_id], quantised[n])), n)
            for n in candidate_ids
        )
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scores[:5], 1)
        ]
    assert (
        collect_nearest_neighbours(spark, rows, 5, block_rows=100, block_queries=25)
        == expected
    )


def test_top_k_accepts_large_values_unless_a_returned_score_overflows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [0.5, 0.0]),
        (2, [1e7, 0.0]),
        (50, [0.0, 9e6]),
        (3, [-1e30, 0.25]),
    ]
    assert collect_nearest_neighbours(spark, rows, 2) == [
        (0, 1, 2, 655_360_000_000),
        (0, 2, 1, 32_768),
        (50, 1, 3, 147_456_000_000),
        (50, 2, 0, 0),
    ]
    assert collect_nearest_neighbours(
        spark, [(0, [1e30, 1e30, 1.0]), (1, [3.0, -3.0, 2.0]), (2, [-1.0])], 1
    ) == [(0, 1, 1, 131_072)]
    with pytest.raises(Exception, match="does not fit a long"):
        collect_nearest_neighbours(spark, [(0, [1.0]), (1, [1e30])], 1)


def test_top_k_handles_fewer_than_k_rows_and_empty_input(spark):
    assert collect_nearest_neighbours(spark, [(0, [1.0]), (1, [-1.0])], 5) == [
        (0, 1, 1, -65536)
    ]
    assert (
        collect_nearest_neighbours(spark, [(0, [1.0])], 5)
        == collect_nearest_neighbours(spark, [], 5)
        == []
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_preserve_all_document_tokens(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    edge_case_text = (
        "It's ΟΔΟΣ e\u0301 \u0301x\xa0y\x1cz 12.5 a<|endoftext|>b <|ENDOFTEXT|> İ '\n's"
    )
    rows = [
        *((n, text_of(generate_words(n, n))) for n in range(120)),
        (120, edge_case_text),
        (121, "a " * 255),
        *make_edge_case_rows(),
    ]
    rows = [(doc_id, text and text[:9000]) for doc_id, text in rows]
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected += [
            (doc_id, start // 256, start, ids[start : start + 256].tobytes())
            for start in range(0, len(ids), 256)
        ]

    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(make_documents_df(spark, rows), path, 1, 256),
        256,
        group_pieces=24,
    )
    assert collect_sorted(packed_df, "doc_id", "piece", "start", "ids") == sort_rows(
        expected
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        assert (
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
            == row.ids
        )
    assert max(map(len, sequences.values())) <= 4 * 256
    assert len(sequences) < 1.15 * sum(map(len, sequences.values())) / (4 * 256)


def test_underfilled_bins_are_merged_across_groups(spark):
    pieces_df = spark.createDataFrame(
        [(1, "mine", 7)] * 200, "length int, row string, offset int"
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=200, group_pieces=200).union(
        packing.pack_pieces(pieces_df.limit(0))
    )
    assert collect_sorted(packed_df, "offset") == sort_rows((n,) for n in range(200))
    half_capacity_df = packing.pack_pieces(
        spark.createDataFrame([(5,)] * 300, "length int"), capacity=10, group_pieces=16
    )
    assert half_capacity_df.select("sequence_id").distinct().count() == 150
    # The few short pieces in each group must be packed with long ones, regardless of the number of underfilled bins.
    lengths_df = spark.range(3000).selectExpr(
        "CASE WHEN id < 300 THEN 600 + id WHEN id < 600 THEN 700 - id ELSE 920 END"
    )
    paired_df = packing.pack_pieces(
        lengths_df.toDF("length"), capacity=1000, group_pieces=1000
    )
    assert paired_df.select("sequence_id").distinct().count() <= 2700 + 15
    with pytest.raises(ValueError, match="no length"):
        packing.pack_pieces(
            spark.createDataFrame([(None,), (11,)], "length int"), capacity=10
        )


def test_packing_plan_covers_all_pieces_including_long_documents(spark):
    rows = [
        *((n, text_of(generate_words(n, 90 * n))) for n in range(40)),
        *make_edge_case_rows(),
    ]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = enumerate(np.split(ids, range(4096, len(ids), 4096)))
        expected += [
            (doc_id, n, 4096 * n, len(piece), zlib.crc32(piece)) for n, piece in pieces
        ]
    plan_df = queries.packing_plan(make_documents_df(spark, rows))
    assert collect_sorted(
        plan_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
