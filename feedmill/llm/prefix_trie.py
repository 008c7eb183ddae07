"""Build a trie of conversation prefixes using vertical bitmaps.

Conversations are sharded by id, so a common prefix does not cause skew. Each shard builds an inverted
index from (position, turn) to a bitset of conversations. In a depth-first traversal, intersecting a
node's bitset with these postings gives its children, popcounts give their member counts, and the
remaining conversations end at the node.

Nodes are keyed by a hash of their path, which is used to aggregate partial results across shards.
For subtree totals, each node is *owned* by the shard with its lowest conversation id. That shard also
holds all the node's ancestors, so it alone adds the node's contribution to them, avoiding a pass per level.
"""

import hashlib
import itertools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from feedmill.functions.columns import text_digest
from feedmill.llm.arrays import lengths_to_offsets, run_starts
from feedmill.llm.documents import arrow_schema
from feedmill.llm.tiles import rebatch_by_key
from feedmill.storage import ScratchSpace, materialize

SHARD_CONVERSATIONS = 2048
DIGESTS_PER_BATCH = 10_000

_ROOT = bytes(16)
_NODE_PART_SCHEMA = (
    "shard long, place int, parent_place int, node binary, depth long, n_bytes long, first_member long,"
    " n_members long, n_ending long, ending array<long>"
)
_CONTRIBUTION_SCHEMA = (
    "node binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_ends long,"
    " n_children long, n_leaves long, saved_tokens long"
)


@dataclass(frozen=True)
class PrefixTrie:
    """The ``nodes`` of a trie, and the conversations that end at them.

    ``ends`` holds ascending ``conv_ids`` per ``node``, split into bounded-size rows with ``shard`` as the sort key.
    """

    nodes: DataFrame
    ends: DataFrame


@dataclass(slots=True)
class _Posting:
    """Bitset of the conversations with a given turn at a given position. ``bits`` is offset by ``first``."""

    turn: bytes
    n_bytes: int
    first: int
    bits: int = 0


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest_set_bit(bits)
        bits &= bits - 1


def _build_postings(batch: pa.RecordBatch) -> tuple[list[int], list[list[_Posting]]]:
    """Return a shard's conversation ids and the postings for each conversation's turns."""
    ids, paths, postings = [], [], {}
    for conv_id, turn, n_bytes in zip(
        *(batch[name].to_pylist() for name in ("conv_id", "content", "n_bytes"))
    ):
        if not ids or conv_id != ids[-1]:
            ids.append(conv_id)
            paths.append([])
        if turn is not None:
            member, path = len(ids) - 1, paths[-1]
            posting = postings.setdefault(
                (len(path), turn), _Posting(turn, n_bytes, member)
            )
            posting.bits |= 1 << member - posting.first
            path.append(posting)
    return ids, paths


def _traverse_shard(ids: list[int], paths: list[list[_Posting]]) -> Iterator[tuple]:
    """Yield a shard's partial aggregates for each node on its conversations' paths, in depth-first order."""
    members_by_length = defaultdict(int)
    for member, path in enumerate(paths):
        members_by_length[len(path)] |= 1 << member

    stack = [(_ROOT, -1, 0, 0, (1 << len(ids)) - 1)]
    node_index = 0
    while stack:
        node, parent, depth, n_bytes, members = stack.pop()
        ending = members & members_by_length[depth]
        ending_ids = [ids[member] for member in _iter_set_bits(ending)]
        yield ids[0], node_index, parent, node, depth, n_bytes, ids[
            _lowest_set_bit(members)
        ], members.bit_count(), len(ending_ids), ending_ids
        remaining = members ^ ending
        while remaining:
            posting = paths[_lowest_set_bit(remaining)][depth]
            child_members = members & posting.bits << posting.first
            stack.append(
                (
                    xxh3_128_digest(node + posting.turn),
                    node_index,
                    depth + 1,
                    posting.n_bytes,
                    child_members,
                )
            )
            remaining ^= child_members
        node_index += 1


def _node_parts(turns: DataFrame, shard_conversations: int) -> DataFrame:
    schema = arrow_schema(_NODE_PART_SCHEMA)

    def traverse_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, ["conv_id"]):
            starts = np.flatnonzero(run_starts(batch["conv_id"].to_numpy()))[
                ::shard_conversations
            ]
            for start, end in itertools.pairwise([*starts, len(batch)]):
                yield pa.record_batch(
                    list(
                        zip(
                            *_traverse_shard(
                                *_build_postings(batch.slice(start, end - start))
                            )
                        )
                    ),
                    schema=schema,
                )

    sorted_turns = turns.repartitionByRange("conv_id").sortWithinPartitions(
        "conv_id", "turn", "content"
    )
    return sorted_turns.drop("turn").mapInArrow(traverse_shards, _NODE_PART_SCHEMA)


def _ancestor_contributions(partials: pa.Table) -> pa.Table:
    """Compute the contributions of a shard's owned nodes to their ancestors, given each node's global totals."""
    partials = partials.sort_by("place")
    parents, conv_ids, n_convs, n_ends, n_bytes, first_members = (
        partials[name].to_numpy()
        for name in (
            "parent_place",
            "conv_id",
            "n_convs",
            "n_ends",
            "n_bytes",
            "first_member",
        )
    )
    # A subtree is contiguous in depth-first order, so its sum is a difference of prefix sums.
    subtree_ends = list(range(1, len(partials) + 1))
    for node_index, parent in zip(
        range(len(partials) - 1, 0, -1), parents[:0:-1].tolist()
    ):
        subtree_ends[parent] = max(subtree_ends[parent], subtree_ends[node_index])
    is_owned = first_members == conv_ids

    def sum_subtrees(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values * is_owned)
        return prefix_sums[subtree_ends] - prefix_sums[:-1]

    return pa.table(
        {
            "node": partials["node"],
            "conv_id": conv_ids,
            "depth": partials["depth"],
            "parent_conv_id": pa.array(conv_ids[parents], mask=parents < 0),
            "n_convs": n_convs,
            "n_ends": n_ends,
            "n_children": np.bincount(
                parents[1:][is_owned[1:]], minlength=len(partials)
            ),
            "n_leaves": sum_subtrees(n_ends == n_convs),
            "saved_tokens": sum_subtrees((n_convs - 1) * n_bytes),
        }
    )


def _hash_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Replace role and text with a 128-bit ``content`` hash, which is null for id-only rows from ``conversations``."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    content_hash = F.substring(
        text_digest(F.concat_ws(":", F.length(role), role, text)), 1, 16
    )
    conv_id = F.col("conv_id").cast("long")
    hashed_turns = turns.select(
        conv_id,
        "turn",
        content_hash.alias("content"),
        F.octet_length(text).alias("n_bytes"),
    )
    if conversations is not None:
        hashed_turns = hashed_turns.unionByName(
            conversations.select(conv_id).distinct(), allowMissingColumns=True
        )
    return hashed_turns.dropna(subset="conv_id")


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_conversations: int = SHARD_CONVERSATIONS,
) -> PrefixTrie:
    """Build a prefix trie from ``turns``, with columns ``conv_id``, ``turn`` (the sort key), ``role`` and ``text``.

    Each distinct prefix of ``depth`` turns is a ``node``. ``n_convs`` counts the conversations with that
    prefix, of which ``n_ends`` end there. ``conv_id`` is their lowest id, so the prefix can be recovered
    from that conversation, and ``parent_conv_id`` is the parent's ``conv_id``. Within the node's subtree,
    ``n_leaves`` counts the leaf nodes, and ``saved_tokens`` counts the UTF-8 bytes of text saved by
    processing each prefix only once.

    A null role or text is treated as empty, and texts of any length are shuffled as hashes. A null
    ``turn`` sorts first; ties, including duplicate rows, are all kept and ordered by content hash. Rows
    with a null id and extra columns are ignored. ``conversations`` may supply additional ids, which end
    at the root if they have no turns. With no conversations, the trie has no nodes. Each task holds at
    least one full conversation in memory, at a few hundred bytes per turn.
    """
    scratch = ScratchSpace()
    hashed_turns = scratch.store(_hash_turns(turns, conversations), "hashed_turns")
    partials = materialize(_node_parts(hashed_turns, shard_conversations), "trie_parts")
    scratch.free_all()

    # Most nodes appear in only one shard, so their partial aggregates are already final.
    partial_columns = {
        "conv_id": F.col("first_member"),
        "n_convs": F.col("n_members"),
        "n_ends": F.col("n_ending"),
    }
    aggregations = [
        (F.min if name == "conv_id" else F.sum)(column).alias(name)
        for name, column in partial_columns.items()
    ]
    cross_shard_totals = (
        partials.groupBy("node")
        .agg(*aggregations, F.count("*").alias("n_shards"))
        .filter("n_shards > 1")
    )
    with_totals = partials.drop("ending").join(cross_shard_totals, "node", "left")
    with_totals = with_totals.withColumns(
        {name: F.coalesce(name, column) for name, column in partial_columns.items()}
    )
    contributions = (
        with_totals.drop("n_members", "n_ending", "n_shards")
        .groupBy("shard")
        .applyInArrow(_ancestor_contributions, _CONTRIBUTION_SCHEMA)
    )
    nodes = contributions.groupBy("node").agg(
        *[
            F.min(name).alias(name)
            for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_ends")
        ],
        *[
            F.sum(name).alias(name)
            for name in ("n_children", "n_leaves", "saved_tokens")
        ],
    )
    return PrefixTrie(
        nodes,
        partials.filter("n_ending > 0").select(
            "node", "shard", F.col("ending").alias("conv_ids")
        ),
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the hash of the ascending, comma-joined ids that end at each node.

    SHA-256 is sequential, so a node's id lists are streamed through a single task, one list at a time.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, str]]:
        id_lists = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for node, rows in itertools.groupby(id_lists, key=lambda row: row[0]):
            hasher = hashlib.sha256(next(rows)[1])
            for _, ids in rows:
                hasher.update(b"," + ids)
            yield node, hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in itertools.batched(iter_digests(batches), DIGESTS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), ["node", "ends_sha256"])

    serialized_ids = F.array_join(F.col("conv_ids").cast("array<string>"), ",").cast(
        "binary"
    )
    sorted_ends = (
        trie.ends.repartition("node")
        .sortWithinPartitions("node", "shard")
        .select("node", serialized_ids.alias("ids"))
    )
    digests = sorted_ends.mapInArrow(hash_partition, "node binary, ends_sha256 string")
    return trie.nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )
