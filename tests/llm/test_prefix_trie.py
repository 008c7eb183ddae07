"""Test the prefix trie against a dict-based reference implementation. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedmill.llm.prefix_trie import build_prefix_trie, with_end_digests
from tests.llm.corpora import CONFLICTING_COLUMNS, collect_sorted, sort_rows

COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
]


def compute_expected_trie(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]

    def build_node_row(prefix, ids):
        subtree = [path for path in ids_by_prefix if path[: len(prefix)] == prefix]
        saved_tokens = sum(
            (len(ids_by_prefix[path]) - 1) * len(path[-1][1].encode())
            for path in subtree
            if path
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        counts = (
            len(ids),
            parents.count(prefix),
            len(set(subtree) - set(parents)),
            saved_tokens,
        )
        return (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            *counts,
            sha256(terminal_ids),
        )

    return sort_rows(
        build_node_row(prefix, ids) for prefix, ids in ids_by_prefix.items()
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumns(
        dict.fromkeys(
            [*CONFLICTING_COLUMNS, "node", "content", "shard", "depth"], F.lit("mine")
        )
    )


@pytest.mark.parametrize("shard_conversations", [1, 7, 2048])
def test_trie_matches_reference_regardless_of_shard_size(spark, shard_conversations):
    rng = random.Random(2)
    turn_pool = [
        ("user", "hi"),
        ("user", "hi"),
        ("bot", "hi"),
        ("use", "rhi"),
        ("user", "héllo 😀"),
        ("", ""),
    ]
    conversations = {
        rng.randrange(-50, 2000): rng.choices(turn_pool, k=rng.randrange(6))
        for _ in range(200)
    }
    conversations |= {conv_id: turn_pool[:3] for conv_id in range(5, 1000, 9)}
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    trie = build_prefix_trie(
        make_turns_df(spark, rng.sample(rows, len(rows))), ids_df, shard_conversations
    )
    assert collect_sorted(with_end_digests(trie), *COLUMNS) == compute_expected_trie(
        conversations
    )
    terminal_id_lists = [row.conv_ids for row in trie.ends.collect()]
    assert (
        sorted(sum(terminal_id_lists, [])) == sorted(conversations)
        and max(map(len, terminal_id_lists)) <= shard_conversations
    )


def test_handles_nulls_duplicates_and_long_texts(spark, small_batches):
    long_text = "é" * 300_000
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (2, -5, "", ""),
        (2, 7, "user", long_text),
        (2, 7, "user", long_text),
    ]
    rows += [(None, 0, "user", "lost"), *[(3, n, None, "again") for n in range(20)]]
    conversations = {
        1: [("", ""), ("user", long_text)],
        2: [("", ""), *[("user", long_text)] * 2],
        3: [("", "again")] * 20,
    }
    assert collect_sorted(
        with_end_digests(build_prefix_trie(make_turns_df(spark, rows))), *COLUMNS
    ) == compute_expected_trie(conversations)


def test_breaks_turn_ties_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 4, "user", "b"),
        (2, 4, "user", "a"),
    ]
    assert collect_sorted(
        build_prefix_trie(make_turns_df(spark, rows)).nodes, "depth", "n_convs"
    ) == [(0, 2), (1, 2), (2, 2)]


def test_handles_long_conversations_and_empty_input(spark):
    turns_df = spark.range(60_000).selectExpr(
        "id % 2 AS conv_id", "id DIV 2 AS turn", "'user' AS role", "'ok' AS text"
    )
    root_df = build_prefix_trie(turns_df, shard_conversations=1).nodes.filter(
        "depth = 0"
    )
    assert collect_sorted(
        root_df, "n_convs", "n_children", "n_leaves", "saved_tokens"
    ) == [(2, 1, 1, 60_000)]
    assert with_end_digests(build_prefix_trie(make_turns_df(spark, []))).isEmpty()
