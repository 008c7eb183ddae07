"""Exact Jaccard self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, 2021).

1. Texts with identical sets of shingles (*tokens*) are deduplicated and joined as a single set.
2. Tokens are ordered globally, rarest first. Similar sets share tokens in their *prefixes* under
   that order, so sets are grouped by a frequent prefix token. For each group, the matrix stores
   the union of its members' prefixes.
3. A set's overlap with a union is an upper bound on its overlap with any member. Each set probes the
   matrix with its prefix to find candidate groups, before any text or full set is shuffled.
4. Candidate groups and their *visitors* (candidate sets from other groups) are split into blocks of
   bounded size, each stored with the union of all its tokens. Sets that also pass the block-level
   bound are verified exactly by matrix multiplication.

Similar pairs (*links*) are never emitted: a comparison returns each set's link count and a spanning star.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from feedmill.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    lengths_to_run_ids,
    compress_columns,
    concat_ranges,
    decompress_columns,
)
from feedmill.llm.documents import (
    ROW_KEY_COLUMNS,
    ROW_KEY_SCHEMA,
    NULL_ID_SENTINEL,
    Columns,
    split_batch,
    select_keyed_texts,
    map_text_chunks,
    join_document_attributes,
)
from feedmill.llm.messages import shuffle_by_recipient, map_recipient_groups
from feedmill.llm.words import Words
from feedmill.operators.graphs import connected_components
from feedmill.operators.skew import salted_lookup, with_group_values
from feedmill.storage import ScratchSpace, materialize, unique_name

SKETCH_SLOTS = 1 << 22
SKETCH_SLICES = 16
PREFIX_MATCHES = 3
TOKENS_PER_FURTHER_MATCH = 30
BLOCK_SETS = 2048
BLOCKS_PER_TILE = 4
COLUMNS_PER_BATCH = 2048
_PROFILE_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, size long, needed long, fingerprint binary, prefix array<long>"
)
_MEMBER_SCHEMA = "places array<struct<group: long, block: long>>, set long, copies long, tokens binary"
_BLOCK_SCHEMA = "group long, block long, least long, most long, union binary, members binary, columns binary"
_PAYLOAD_COLUMNS = ["union", "members", "columns"]
_LINK_SCHEMA = "set long, root long, n_links long"


@dataclass(frozen=True)
class JaccardSimilarity:
    """Links sets of ``shingle_words``-word shingles whose Jaccard similarity is at least ``threshold``."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def token_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct tokens in ascending order.

        A token is a 56-bit shingle hash with a length rank in the high bits. Long shingles sort
        first and tend to be rare, so the order starts with tokens that few texts share.
        """
        words = Words.of(texts)
        n_shingles = np.where(
            words.counts > 0, np.maximum(words.counts - self.shingle_words + 1, 1), 0
        )
        starts = concat_ranges(words.offsets[:-1], n_shingles)
        text_ends = np.repeat(words.offsets[1:], n_shingles)
        word_hashes = np.append(words.hashes(), np.uint64(0))
        byte_offsets = lengths_to_offsets(words.ends - words.starts)
        shingle_hashes = hash_rows(
            word_hashes[np.where(starts + i < text_ends, starts + i, -1)]
            for i in range(self.shingle_words)
        )
        lengths = (
            byte_offsets[np.minimum(starts + self.shingle_words, text_ends)]
            - byte_offsets[starts]
        )
        tokens = np.maximum(127 - lengths, 0) << 56 | (
            shingle_hashes >> np.uint64(8)
        ).view(np.int64)
        parts = map(np.sort, np.split(tokens, lengths_to_offsets(n_shingles)[1:-1]))
        return [part[np.diff(part, prepend=-1) != 0] for part in parts]

    def overlap_needed(self, size: int | np.ndarray) -> int | np.ndarray:
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def sizes_fit(self, a: tuple[str, str], b: tuple[str, str]) -> Column:
        """Check whether two size ranges, each given as (min, max) column names, can meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (F.col(a[1]) * denominator >= F.col(b[0]) * numerator) & (
            F.col(b[1]) * denominator >= F.col(a[0]) * numerator
        )

    def count_tokens(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH_SLOTS, np.int64)
        for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
            np.add.at(
                counts, np.concatenate(self.token_sets(chunk["text"])) % SKETCH_SLOTS, 1
            )
        slices = [compress_columns(part) for part in np.split(counts, SKETCH_SLICES)]
        yield pa.record_batch({"slice": range(SKETCH_SLICES), "counts": slices})

    def profiles(self, chunk: pa.RecordBatch, log_counts: np.ndarray) -> Columns:
        """Compute each set's prefix and the prefix overlap ``needed`` with any similar set.

        A prefix is n tokens longer than the number of tokens a similar set may lack, so it contains the
        first n shared tokens. n grows with set size, and a similar set is at least as large as the overlap.
        """
        sets = self.token_sets(chunk["text"])
        sizes = np.fromiter(map(len, sets), np.int64)
        min_overlaps = self.overlap_needed(sizes)
        prefix_lengths = (
            sizes - min_overlaps + PREFIX_MATCHES + sizes // TOKENS_PER_FURTHER_MATCH
        )
        orders = (
            np.argsort(log_counts[tokens % SKETCH_SLOTS], kind="stable")
            for tokens in sets
        )
        return {
            **{name: chunk[name] for name in ROW_KEY_COLUMNS},
            "size": sizes,
            "needed": np.minimum(
                min_overlaps, PREFIX_MATCHES + min_overlaps // TOKENS_PER_FURTHER_MATCH
            ),
            "fingerprint": [
                xxh3_128_digest(tokens) if len(tokens) else None for tokens in sets
            ],
            "prefix": [
                tokens[order[:length]]
                for tokens, order, length in zip(sets, orders, prefix_lengths)
            ],
        }

    def members(self, chunk: pa.RecordBatch) -> Columns:
        tokens = [part.tobytes() for part in self.token_sets(chunk["text"])]
        return {
            **{name: chunk[name] for name in ("places", "set", "copies")},
            "tokens": tokens,
        }

    def compare(self, tile: dict, rows: Iterator[dict]) -> Iterator[Columns]:
        """Compare a tile's first block (the host) with the rest, and with itself in the host's first tile."""
        host = Block.of(next(rows))
        for candidate in chain([] if tile["turn"] else [host], map(Block.of, rows)):
            if (links := self._links(candidate, host, candidate is host)).size:
                yield dict(zip(("set", "root", "n_links"), links))

    def _links(self, a: "Block", b: "Block", is_self_join: bool) -> np.ndarray:
        """Return the id, minimum reachable set id and link count of each set linked across two blocks."""
        if is_self_join:
            shared_a = shared_b = np.flatnonzero(np.bincount(a.columns) > 1)
        else:
            _, shared_a, shared_b = np.intersect1d(
                a.union, b.union, assume_unique=True, return_indices=True
            )
        (rows_a, *entries_a), (rows_b, *entries_b) = (
            block.qualifying(shared, self.overlap_needed(block.sizes))
            for block, shared in ((a, shared_a), (b, shared_b))
        )
        if not len(rows_a) or not len(rows_b):
            return np.zeros((3, 0), np.int64)

        overlap = np.zeros((len(rows_a), len(rows_b)), np.int64)
        for start in range(0, len(shared_a), COLUMNS_PER_BATCH):
            width = min(COLUMNS_PER_BATCH, len(shared_a) - start)
            left = _to_dense_matrix(*entries_a, len(rows_a), start, width)
            right = _to_dense_matrix(*entries_b, len(rows_b), start, width)
            overlap += (left @ right.T).astype(np.int32)
        numerator, denominator = self.threshold.as_integer_ratio()
        adjacency = (numerator + denominator) * overlap >= numerator * a.sizes[
            rows_a, None
        ] + numerator * b.sizes[rows_b]
        if is_self_join:
            np.fill_diagonal(adjacency, True)

        sets_a, sets_b = a.sets[rows_a], b.sets[rows_b]
        roots_a, roots_b = _propagate_min_labels(adjacency, sets_a, sets_b)
        n_links_a = adjacency @ b.copies[rows_b]
        n_links_b = a.copies[rows_a] @ adjacency
        if is_self_join:
            links = np.stack([sets_a, roots_a, n_links_a - a.copies[rows_a]])
        else:
            links = np.hstack(
                [[sets_a, roots_a, n_links_a], [sets_b, roots_b, n_links_b]]
            )
        return links[:, links[2] > 0]


@dataclass(frozen=True)
class Block:
    """A batch of a group's sets. ``columns`` holds their concatenated tokens as indices into ``union``."""

    union: np.ndarray
    sets: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, row: dict) -> "Block":
        return cls(
            np.frombuffer(row["union"], np.int64),
            *decompress_columns(row["members"]),
            *decompress_columns(row["columns"]),
        )

    def qualifying(
        self, shared_columns: np.ndarray, needed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the members with at least ``needed`` tokens in ``shared_columns``, and those tokens' coordinates."""
        column_map = np.full(len(self.union), -1)
        column_map[shared_columns] = np.arange(len(shared_columns))
        rows = lengths_to_run_ids(self.sizes)
        columns = column_map[self.columns]
        qualifies = np.bincount(rows[columns >= 0], minlength=len(needed)) >= needed
        entry_mask = qualifies[rows] & (columns >= 0)
        return (
            np.flatnonzero(qualifies),
            (np.cumsum(qualifies) - 1)[rows[entry_mask]],
            columns[entry_mask],
        )


def _to_dense_matrix(
    rows: np.ndarray, columns: np.ndarray, height: int, start_column: int, width: int
) -> np.ndarray:
    matrix = np.zeros((height, width), np.float32)
    in_range = (columns >= start_column) & (columns < start_column + width)
    matrix[rows[in_range], columns[in_range] - start_column] = 1
    return matrix


def _propagate_min_labels(
    adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate the minimum label through a bipartite graph until convergence."""
    while True:
        rows = np.minimum(
            rows, np.where(adjacency, columns, NULL_ID_SENTINEL).min(axis=1)
        )
        updated_columns = np.minimum(
            columns, np.where(adjacency, rows[:, None], NULL_ID_SENTINEL).min(axis=0)
        )
        if np.array_equal(updated_columns, columns):
            return rows, columns
        columns = updated_columns


def _sum_sketch_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        total += sum(decompress_columns(part.as_py())[0] for part in batch["counts"])
    yield pa.record_batch(
        {"slice": batch["slice"][:1], "counts": [compress_columns(total)]}
    )


def _estimate_token_log_counts(
    texts: DataFrame, similarity: JaccardSimilarity
) -> np.ndarray:
    """Build a count sketch over all texts and return the log2 of each slot's count above the noise floor.

    Frequent tokens sort last in the global order. The order affects only performance, never the result.
    """
    schema = "slice long, counts binary"
    slices = (
        texts.select("text")
        .mapInArrow(similarity.count_tokens, schema)
        .groupBy("slice")
    )
    counts = np.zeros((SKETCH_SLICES, SKETCH_SLOTS // SKETCH_SLICES), np.float32)
    for slice_index, part in slices.applyInArrow(_sum_sketch_slice, schema).collect():
        counts[slice_index] = decompress_columns(bytes(part))[0]
    median_count = np.median(counts[0])
    noise_floor = median_count + 2 * np.sqrt(median_count) + 1
    return np.concatenate(
        [
            np.log2(1 + np.maximum(part - noise_floor, 0)).astype(np.uint8)
            for part in counts
        ]
    )


def _serialize_block(members: pa.Table) -> pa.Table:
    tokens = np.frombuffer(b"".join(members["tokens"].to_pylist()), np.int64)
    sizes = pc.binary_length(members["tokens"]).to_numpy().astype(np.int64) // 8
    union, columns = np.unique(tokens, return_inverse=True)
    header = {name: members[name][:1] for name in ("group", "block")} | {
        "least": [sizes.min()],
        "most": [sizes.max()],
    }
    member_metadata = compress_columns(
        members["set"].to_numpy(), members["copies"].to_numpy(), sizes
    )
    return pa.table(
        {
            **header,
            "union": [union.tobytes()],
            "members": [member_metadata],
            "columns": [compress_columns(columns)],
        }
    )


def _group_by_pivot(sets: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the sets with enough shared prefix tokens, each with its most frequent one as ``pivot``.

    The pivot's ``token`` is the group key, and its ``count`` orders the groups by approximate size.
    """
    prefix_tokens = sets.select("set", F.explode("prefix").alias("token"))
    # Materialize the counts so that adaptive query execution can split skewed tokens in the join.
    counts = scratch.store(
        prefix_tokens.groupBy("token").count().filter(F.col("count") > 1),
        "shared_tokens",
    )
    pivot = F.max(F.struct("count", "token"))
    shared_tokens = F.collect_list("token")
    members = (
        prefix_tokens.join(counts, "token")
        .groupBy("set")
        .agg(pivot.alias("pivot"), shared_tokens.alias("shared"))
    )
    members = members.join(sets.drop("fingerprint", "prefix"), "set")
    return members.filter(F.size("shared") >= F.col("needed"))


def _find_candidate_groups(
    members: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Pair each ``set`` with every ``group`` whose union contains enough of its prefix tokens.

    A set probes only its own group and, as a visitor, groups later in pivot order. Sets from different
    groups are therefore compared once, and large groups are not replicated to smaller ones.
    """
    prefix_tokens = members.select(
        "set", "size", "needed", "pivot", F.explode("shared").alias("token")
    )
    matrix = prefix_tokens.groupBy("token", F.col("pivot").alias("host")).agg(
        F.min("needed").alias("host_needs"),
        F.min("size").alias("least"),
        F.max("size").alias("most"),
        F.count("*").alias("n_sets"),
    )
    matches = salted_lookup(prefix_tokens, matrix, "token", ["set"]).filter(
        "pivot < host OR pivot = host AND n_sets > 1"
    )
    matches = matches.filter(similarity.sizes_fit(("size", "size"), ("least", "most")))
    grouped = matches.groupBy(
        "set",
        "size",
        F.col("host.token").alias("group"),
        F.expr("pivot < host AS is_visitor"),
    )
    has_min_overlap = F.count("*") >= F.greatest(F.min("needed"), F.min("host_needs"))
    return grouped.agg(has_min_overlap.alias("enough")).filter("enough").drop("enough")


def _build_blocks(
    members: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    block_sets: int,
) -> DataFrame:
    """Split candidate groups into blocks of about ``block_sets`` sets, or fewer if sets exceed 256 tokens.

    A group's visitors get separate blocks with negative ids. Each text is read once for all its blocks.
    """
    hosts = members.select(
        "set",
        "size",
        F.col("pivot.token").alias("group"),
        F.lit(False).alias("is_visitor"),
    )
    memberships = hosts.unionByName(candidates.filter("is_visitor"))
    memberships = memberships.select(
        "set", "size", F.struct("group", "is_visitor").alias("side")
    )
    n_blocks = F.ceil(F.sum(F.greatest(F.col("size") / 256, F.lit(1))) / block_sets)
    block_counts = memberships.groupBy("side").agg(n_blocks.alias("n_blocks"))
    block_counts = block_counts.join(
        candidates.select("group").distinct(), F.col("side.group") == F.col("group")
    )

    block_id = F.pmod(F.xxhash64("set"), "n_blocks")
    block_key = F.struct(
        "group",
        F.when(F.col("side.is_visitor"), -1 - block_id)
        .otherwise(block_id)
        .alias("block"),
    )
    assignments = (
        salted_lookup(memberships, block_counts, "side", ["set"])
        .groupBy("set")
        .agg(F.collect_list(block_key).alias("places"))
    )
    assignments = assignments.join(
        members.select(*ROW_KEY_COLUMNS, "set", "copies"), "set"
    )
    tokens = map_text_chunks(
        texts.join(assignments.hint("merge"), ROW_KEY_COLUMNS).dropDuplicates(
            ROW_KEY_COLUMNS
        ),
        similarity.members,
        _MEMBER_SCHEMA,
    )
    tokens = tokens.select(F.inline("places"), "set", "copies", "tokens")
    blocks = tokens.groupBy("group", "block").applyInArrow(
        _serialize_block, _BLOCK_SCHEMA
    )
    return blocks.withColumn("number", F.monotonically_increasing_id())


def _meetings(blocks: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Build comparison tiles: a host block followed by a few size-compatible visitor or earlier blocks.

    Each host block is replicated to as many tiles as it needs, which spreads a large group across tasks.
    """
    a, b = (
        blocks.select("group", F.struct("block", "number", "least", "most").alias(side))
        for side in "ab"
    )
    pairs = a.join(b, "group").filter("a.block >= 0 AND b.block <= a.block")
    pairs = pairs.filter(
        similarity.sizes_fit(("a.least", "a.most"), ("b.least", "b.most"))
    )
    pair_index = (
        F.row_number().over(Window.partitionBy("a.number").orderBy(F.desc("b.block")))
        - 1
    )
    tile_key = F.struct(
        F.col("a.number").alias("host"),
        F.floor(pair_index / BLOCKS_PER_TILE).alias("turn"),
    )
    pairs = pairs.select(tile_key.alias("to"), F.col("b.number").alias("sender"))
    hosts = (
        pairs.select("to")
        .distinct()
        .select("to", F.lit(-1).alias("sender"), F.col("to.host").alias("number"))
    )
    candidates = pairs.filter("sender <> to.host").withColumn("number", F.col("sender"))
    return shuffle_by_recipient(
        hosts.unionByName(candidates)
        .join(blocks.select("number", *_PAYLOAD_COLUMNS), "number")
        .drop("number")
    )


def _compute_component_stats(
    texts: DataFrame, similarity: JaccardSimilarity, block_sets: int
) -> DataFrame:
    """Return each row key's ``size``, ``n_links`` and ``keeper``, the minimum key in its connected component."""
    scratch = ScratchSpace()
    log_counts = _estimate_token_log_counts(texts, similarity)
    profiles = scratch.store(
        map_text_chunks(
            texts, lambda chunk: similarity.profiles(chunk, log_counts), _PROFILE_SCHEMA
        ),
        "profiles",
    )
    representative = F.min(
        F.struct(*ROW_KEY_COLUMNS, "size", "needed", "prefix")
    ).alias("first")
    sets = (
        profiles.filter("size > 0")
        .groupBy("fingerprint")
        .agg(representative, F.count("*").alias("copies"))
    )
    sets = sets.select(
        F.monotonically_increasing_id().alias("set"), "fingerprint", "copies", "first.*"
    )
    sets = scratch.store(sets, "sets")

    members = scratch.store(_group_by_pivot(sets, scratch), "members")
    candidates = scratch.store(_find_candidate_groups(members, similarity), "openings")
    blocks = scratch.store(
        _build_blocks(members, candidates, texts, similarity, block_sets), "blocks"
    )
    links = scratch.store(
        map_recipient_groups(
            _meetings(blocks, similarity), similarity.compare, _LINK_SCHEMA
        ),
        "links",
    )
    components = connected_components(
        links.select(F.col("set").alias("a"), F.col("root").alias("b"))
    )

    linked_sets = (
        sets.join(
            links.groupBy("set").agg(F.sum("n_links").alias("to_others")), "set", "left"
        )
        .filter("copies > 1 OR to_others > 0")
        .join(components.withColumnRenamed("node", "set"), "set", "left")
        .select(
            "fingerprint",
            F.struct(*ROW_KEY_COLUMNS).alias("first"),
            F.coalesce("component", "set").alias("component"),
            (F.col("copies") - 1 + F.coalesce("to_others", F.lit(0))).alias("n_links"),
        )
    )
    linked_sets = scratch.store(linked_sets, "linked_sets")
    canonical_keys = with_group_values(
        linked_sets, "component", ["fingerprint"], minimums={"keeper": F.col("first")}
    )
    rows = profiles.select(*ROW_KEY_COLUMNS, "size", "fingerprint").distinct()
    stats = salted_lookup(
        rows,
        canonical_keys.select("fingerprint", "keeper", "n_links"),
        "fingerprint",
        ROW_KEY_COLUMNS,
        "left",
    )
    canonical_key = F.coalesce("keeper", F.struct(*ROW_KEY_COLUMNS))
    n_links = F.coalesce("n_links", F.lit(0))
    stats = materialize(
        stats.select(
            *ROW_KEY_COLUMNS,
            "size",
            canonical_key.alias("keeper"),
            n_links.alias("n_links"),
        ),
        "classes",
    )
    scratch.free_all()
    return stats


def link_similar_documents(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_sets: int = BLOCK_SETS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``n_links`` (the number of other rows that meet the threshold) and ``component_id``.

    The component id is the smallest id in the row's connected component. Words are split on ASCII
    whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle. A null or
    blank text has no shingles and no links. All rows are preserved, duplicate rows link to each other,
    and a component id is null only if all ids in the component are null. Texts are never truncated,
    empty input gives empty output, and existing columns with the output names are overwritten.
    """

    def build_output_columns(row_stats: Column) -> dict[str, Column]:
        component_id = F.nullif(row_stats["keeper"]["doc"], F.lit(NULL_ID_SENTINEL))
        return {
            "n_shingles": row_stats["size"],
            "component_id": component_id,
            "n_links": row_stats["n_links"],
        }

    stats = _compute_component_stats(
        select_keyed_texts(docs, id_column, text_column), similarity, block_sets
    )
    return join_document_attributes(
        docs, stats, build_output_columns, id_column, text_column
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``link_similar_documents`` component."""
    flag_column = unique_name("is_keeper")
    stats = _compute_component_stats(
        select_keyed_texts(docs, id_column, text_column), similarity, BLOCK_SETS
    )
    duplicates = stats.filter(F.col("keeper") != F.struct(*ROW_KEY_COLUMNS))
    flagged = join_document_attributes(
        docs,
        duplicates,
        lambda duplicate: {flag_column: duplicate.isNull()},
        id_column,
        text_column,
        distinct=True,
    )
    return flagged.filter(flag_column).drop(flag_column)
