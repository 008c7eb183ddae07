"""Group spelling variants at edit distance 1, using Gram matrices of letter counts.

A single edit changes at most two letter counts, each by one, so the count vectors of neighbouring
words have a squared distance of at most 2. A block contains words of lengths n and n + 1. Its Gram
matrix gives all pairwise distances at once, and the few candidate pairs are then verified exactly.

Blocking on length alone would produce vocabulary-sized blocks. Letters are therefore split into five
classes, of which an edit affects at most two, and the words in a block must match on all letters
outside a given pair of classes. Every pair of neighbours shares a block, so none is missed.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import ascii_lower, named
from feedmill.llm import tiles
from feedmill.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from feedmill.llm.words import concat_text_bytes
from feedmill.operators.skew import salted_lookup
from feedmill.storage import ScratchSpace, materialize

WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
DOMINANCE_RATIO = 2

# Code points equal modulo this value share a count. Collisions can only reduce the distance between neighbours.
COUNT_COLUMNS = 32
LETTER_CLASSES = 5
LETTERS_PER_BATCH = 1 << 19

# One entry per blocking key: the two letter classes that may differ, and the word length minus the block length.
_BLOCKING_SCHEMES = [
    (*free_classes, 0)
    for free_classes in itertools.combinations(range(LETTER_CLASSES), 2)
] + [(0, 1, 1), (2, 3, 1), (3, 4, 1)]
_PAIR_SCHEMA = "word string, n long, other string, other_n long"


def extract_words(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of Latin letters, with A-Z lower-cased.

    Null and empty texts produce no rows. Texts are never truncated, and rows are not deduplicated.
    """
    tokens = F.regexp_extract_all(ascii_lower(text_column), F.lit(WORD_PATTERN), 0)
    return docs.select(
        named(id_column).alias("doc_id"), F.explode(tokens).alias("word")
    )


def count_words(
    tokens: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the count ``n`` of each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences."""
    counts = (
        tokens.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts.filter(F.col("n") >= min_count)


class _EncodedWords:
    """Words stored as a flat array of code points with offsets."""

    def __init__(self, words: pa.Array) -> None:
        self.points = np.frombuffer(
            concat_text_bytes(words)[0].decode().encode("utf-32-le"), np.uint32
        )
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.offsets = lengths_to_offsets(self.lengths)

    def letter_counts(self) -> np.ndarray:
        flat_indices = (
            lengths_to_run_ids(self.lengths) * COUNT_COLUMNS
            + self.points % COUNT_COLUMNS
        )
        return (
            np.bincount(flat_indices, minlength=len(self.lengths) * COUNT_COLUMNS)
            .reshape(-1, COUNT_COLUMNS)
            .astype(float)
        )

    def blocks(self) -> np.ndarray:
        """Hash each word's block length and the letters that must match, once per entry of ``_BLOCKING_SCHEMES``."""
        class_sums = np.zeros((LETTER_CLASSES, len(self.lengths)), np.uint64)
        np.add.at(
            class_sums,
            (self.points % LETTER_CLASSES, lengths_to_run_ids(self.lengths)),
            hash_rows([self.points]),
        )
        totals = class_sums.sum(axis=0)
        lengths = self.lengths.astype(np.uint64)
        keys = [
            hash_rows(
                [totals - class_sums[a] - class_sums[b], lengths - length_delta, a, b]
            )
            for a, b, length_delta in _BLOCKING_SCHEMES
        ]
        return np.stack(keys, axis=1).view(np.int64)

    def one_edit_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Check whether the common prefix and suffix of two distinct words leave at most one letter of the longer."""
        min_lengths, max_lengths = np.sort([self.lengths[a], self.lengths[b]], axis=0)
        char_offsets = concat_ranges(np.zeros_like(min_lengths), min_lengths)
        pair_ids = lengths_to_run_ids(min_lengths)

        def common_affix_lengths(starts: np.ndarray, direction: int) -> np.ndarray:
            left, right = (
                self.points[starts[word_ids][pair_ids] + direction * char_offsets]
                for word_ids in (a, b)
            )
            return np.minimum.reduceat(
                np.where(left == right, min_lengths[pair_ids], char_offsets),
                lengths_to_offsets(min_lengths)[:-1],
            )

        matched_lengths = common_affix_lengths(self.offsets, 1) + common_affix_lengths(
            self.offsets[1:] - 1, -1
        )
        return np.minimum(matched_lengths, min_lengths) >= max_lengths - 1


def _iter_candidate_pairs(
    batch: pa.RecordBatch, encoded_words: _EncodedWords
) -> Iterator[np.ndarray]:
    """Yield pairs with a squared distance of at most 2, batched for efficient verification."""
    counts = encoded_words.letter_counts()
    half_sq_norms = (counts * counts).sum(axis=1) / 2

    def are_close(left_rows: np.ndarray, right_rows: slice) -> np.ndarray:
        return (
            counts[left_rows] @ counts[right_rows].T - half_sq_norms[right_rows]
            >= half_sq_norms[left_rows, None] - 1
        )

    buffer, n_letters = [], 0
    for pairs in tiles.find_close_pairs(batch, are_close):
        buffer.append(pairs)
        n_letters += encoded_words.lengths[pairs[0]].sum()
        if n_letters > LETTERS_PER_BATCH:
            yield np.concatenate(buffer, axis=1)
            buffer, n_letters = [], 0
    if buffer:
        yield np.concatenate(buffer, axis=1)


def _find_neighbours_in_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in tiles.rebatch_by_tile(batches):
        encoded_words = _EncodedWords(batch["word"])
        for pairs in _iter_candidate_pairs(batch, encoded_words):
            neighbours = pairs[:, encoded_words.one_edit_apart(*pairs)]
            columns = [
                batch[name].take(indices.ravel())
                for indices in (neighbours, neighbours[::-1])
                for name in ("word", "n")
            ]
            yield pa.record_batch(columns, ["word", "n", "other", "other_n"])


def _with_blocking_keys(counts: DataFrame) -> DataFrame:
    def compute_blocking_keys(words: pa.Array) -> pa.Array:
        offsets = np.arange(len(words) + 1, dtype=np.int32) * len(_BLOCKING_SCHEMES)
        return pa.ListArray.from_arrays(offsets, _EncodedWords(words).blocks().ravel())

    total = F.coalesce(F.sum(F.col("n").cast("long")), F.lit(0)).alias("n")
    words = counts.filter(F.col("word") != "").groupBy("word").agg(total)
    return words.withColumn(
        "blocks", F.arrow_udf(compute_blocking_keys, "array<long>")("word")
    )


def _find_edit_neighbours(
    words: DataFrame, scratch: ScratchSpace, part_rows: int
) -> DataFrame:
    """Return every (``word``, ``other``) pair at edit distance 1, with both counts."""
    blocked_words = words.select(
        "word",
        "n",
        F.explode("blocks").alias("block"),
        F.lit(None).cast("int").alias("crowd"),
    )
    oversized_blocks = scratch.store(
        tiles.find_oversized_blocks(blocked_words, part_rows), "large_blocks"
    )
    return (
        tiles.replicate_to_tiles(blocked_words, oversized_blocks, "word")
        .mapInArrow(_find_neighbours_in_tiles, _PAIR_SCHEMA)
        .distinct()
    )


def _resolve_roots(forms: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Resolve each word's ``form`` chain to its root by pointer jumping, doubling the hops per iteration."""
    roots = forms.select("word", F.col("form").alias("root")).dropna()
    while True:
        next_hops = salted_lookup(
            roots, roots.toDF("root", "further"), "root", ["word"], "left"
        )
        next_hops = scratch.store(next_hops, "roots")
        roots = next_hops.select("word", F.coalesce("further", "root").alias("root"))
        if next_hops.filter(F.col("further").isNotNull()).isEmpty():
            return roots


def group_variants(
    counts: DataFrame,
    dominance: float = DOMINANCE_RATIO,
    part_rows: int = tiles.PART_ROWS,
) -> DataFrame:
    """Return ``form``, ``root``, ``n_near`` and ``form_n`` for each ``word`` with count ``n``.

    Neighbours differ by one inserted, deleted or substituted code point. A word's ``form`` is its
    most frequent neighbour (ties are broken by code point order) if that neighbour is at least
    ``dominance`` times as frequent, and null otherwise. ``root`` is the end of the ``form`` chain
    and identifies the variant group.

    Words may be of any script and length. Null and empty words are dropped, counts of duplicate words
    are summed, null counts are treated as 0, and other columns are ignored. Empty input gives no rows.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must exceed 1, or two words could be each other's form"
        )
    scratch = ScratchSpace()
    words = scratch.store(_with_blocking_keys(counts), "vocabulary")
    top_neighbour = F.min(
        F.struct((-F.col("other_n")).alias("rank"), "other", "other_n")
    )
    dominant = F.when(
        (top_neighbour["other_n"] >= dominance * F.col("n"))
        & (top_neighbour["other_n"] > F.col("n")),
        top_neighbour,
    )
    forms = _find_edit_neighbours(words, scratch, part_rows).groupBy("word", "n")
    forms = forms.agg(
        F.count("*").alias("n_near"),
        dominant["other"].alias("form"),
        dominant["other_n"].alias("form_n"),
    )
    forms = scratch.store(forms.drop("n"), "forms")
    grouped = words.join(forms, "word", "left").join(
        _resolve_roots(forms, scratch), "word", "left"
    )
    root = F.coalesce("root", "word").alias("root")
    n_near = F.coalesce("n_near", F.lit(0)).alias("n_near")
    variants = materialize(
        grouped.select("word", "form", root, "n", n_near, "form_n"), "variants"
    )
    scratch.free_all()
    return variants
