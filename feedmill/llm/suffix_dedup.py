"""Deduplicate passages across documents using a sparse suffix array.

Only suffixes that start at a *minimiser* are indexed: the seed (word n-gram) with the smallest
hash in a window. Identical windows select the same seed, so no repeat is missed. Suffixes are
range-partitioned and sorted, adjacent suffixes are compared, and each match is extended left and
right using the flanks (context words) stored with the suffix.

A hot seed shared by many documents is split across batches and tasks. Its windows are then reduced
to one row per batch, and only those rows are compared in a second pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import named
from feedmill.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_starts,
)
from feedmill.llm.documents import (
    ROW_KEY_COLUMNS,
    ROW_KEY_SCHEMA,
    NULL_ID_SENTINEL,
    Columns,
    arrow_schema,
    unpack_struct,
    select_keyed_texts,
    map_text_chunks,
    apply_text_udf,
    join_document_attributes,
)
from feedmill.llm.words import Words, concat_text_bytes
from feedmill.storage import ScratchSpace

MIN_WORDS = 50
_ANCHOR_SCHEMA = f"seed long, {ROW_KEY_SCHEMA}, position int"
_SUFFIX_SCHEMA = f"{_ANCHOR_SCHEMA}, left binary, right binary"
_MATCH_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, end int, is_copy boolean, window long, repeats boolean"
_PASSAGE_SCHEMA = "doc_id long, start long, n_words long, n_copied long, passage string"
_CLEANED_SCHEMA = "n_words long, n_repeated long, n_removed long, removed array<struct<start: int, end: int>>, text string"


@dataclass(frozen=True)
class SeedSampling:
    """Minimiser sampling: a window of ``min_words`` has a seed of about half its length plus ``flank`` context words."""

    min_words: int
    within_documents: bool = False

    def holder(self, position_column: str) -> Column:
        """Return the key that must differ for two occurrences to be a repeat: document, or document and position."""
        return (
            F.struct("doc", position_column) if self.within_documents else F.col("doc")
        )

    @property
    def flank(self) -> int:
        return (self.min_words - 1) // 2

    @property
    def seed_words(self) -> int:
        return self.min_words - self.flank

    def _seeds(
        self, hashes: np.ndarray, starts: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        padded = np.pad(hashes, (0, self.min_words))
        return hash_rows(sliding_window_view(padded, self.seed_words)[starts].T)

    def anchors(self, chunk: pa.RecordBatch) -> Columns:
        """Return the leftmost minimiser of every window that lies entirely within a text."""
        words = Words.of(chunk["text"], lower=False)
        seeds = self._seeds(words.hashes())
        rolling_min = seeds >> np.uint64(32) << np.uint64(32) | np.arange(
            len(seeds), dtype=np.uint64
        )
        window_size = 1
        while step := min(window_size, self.flank + 1 - window_size):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            window_size = window_size + step
        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - self.min_words + 1, 0)
        )
        seed_starts = (rolling_min[window_starts] & np.uint64(0xFFFFFFFF)).astype(
            np.int64
        )
        seed_starts = seed_starts[run_starts(seed_starts)]
        rows = words.text_of(seed_starts)
        keys = {name: chunk[name].take(rows) for name in ROW_KEY_COLUMNS}
        return {
            "seed": seeds[seed_starts].view(np.int64),
            **keys,
            "position": seed_starts - words.offsets[rows],
        }

    def suffixes(self, chunk: pa.RecordBatch) -> Columns:
        """Build suffix rows. Flanks are 32-bit word hashes ordered outward from the seed, zero-padded beyond the text."""
        words = Words.of(chunk["text"], lower=False)
        hashes = words.hashes()
        rows = lengths_to_run_ids(chunk["positions"].value_lengths().to_numpy())
        positions = chunk["positions"].flatten().to_numpy()
        text_starts = words.offsets[rows, None]
        text_ends = words.offsets[rows + 1, None]
        flank_offsets = np.arange(self.flank)
        seed_starts = text_starts + positions[:, None]
        hashes32 = np.maximum(hashes >> np.uint64(32), 1)

        def encode_flank(indices: np.ndarray) -> pa.Array:
            symbols = np.where(
                (indices >= text_starts) & (indices < text_ends),
                hashes32.take(indices, mode="clip"),
                0,
            ).astype(">u4")
            return pa.Array.from_buffers(
                pa.binary(4 * self.flank),
                len(indices),
                [None, pa.py_buffer(symbols.tobytes())],
            )

        return {
            "seed": self._seeds(hashes, seed_starts[:, 0]).view(np.int64),
            **{name: chunk[name].take(rows) for name in ROW_KEY_COLUMNS},
            "position": positions,
            "left": encode_flank(seed_starts - 1 - flank_offsets),
            "right": encode_flank(seed_starts + self.seed_words + flank_offsets),
        }

    def matches(
        self, batches: Iterator[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        """Yield the repeated spans around sorted suffixes, plus the windows that may also occur in other batches.

        When sorted by a flank, suffixes that share its first n words are adjacent. Two windows are
        equal if their suffixes match on the words left of the seed and on the remaining words to its right.
        """
        for batch in filter(len, batches):
            seed, doc, position = (
                batch[name].to_numpy() for name in ("seed", "doc", "position")
            )
            left, right = (
                np.frombuffer(concat_text_bytes(batch[side])[0], ">u4")
                .astype(np.uint32)
                .reshape(len(batch), self.flank)
                for side in ("left", "right")
            )
            occurrence_key = (
                np.unique(doc, return_inverse=True)[1] << 32 | position
                if self.within_documents
                else doc
            )
            left_order = np.lexsort([*left.T[::-1], seed])
            left_lcp = _common_prefix_lengths(seed[left_order], left[left_order])
            right_lcp = _common_prefix_lengths(seed, right)
            left_lengths = np.count_nonzero(left, axis=1)
            right_lengths = np.count_nonzero(right, axis=1)
            is_boundary_seed = (seed == seed[0]) | (seed == seed[-1])
            repeated, copied = np.zeros((2, len(batch), self.flank + 1), bool)

            def build_span_batch(
                rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, **overrides
            ) -> pa.RecordBatch:
                columns = {name: batch[name].take(rows) for name in ROW_KEY_COLUMNS} | {
                    "start": starts,
                    "end": ends,
                }
                defaults = {
                    name: pa.nulls(len(rows))
                    for name in ("is_copy", "window", "repeats")
                }
                return pa.RecordBatch.from_pydict(
                    columns | defaults | overrides, schema
                )

            for n_left in range(self.flank + 1):
                n_right = self.flank - n_left
                left_group_ids = np.empty(len(batch), np.int64)
                left_group_ids[left_order] = np.cumsum(left_lcp < n_left)
                _, window_ids = np.unique(
                    left_group_ids << 32 | np.cumsum(right_lcp < n_right),
                    return_inverse=True,
                )
                min_key = np.full(len(batch), occurrence_key.max())
                max_key = np.full(len(batch), occurrence_key.min())
                np.minimum.at(min_key, window_ids, occurrence_key)
                np.maximum.at(max_key, window_ids, occurrence_key)
                in_bounds = (left_lengths >= n_left) & (right_lengths >= n_right)
                repeated[:, n_left] = in_bounds & (min_key != max_key)[window_ids]
                copied[:, n_left] = in_bounds & (occurrence_key != min_key[window_ids])

                rows = np.flatnonzero(in_bounds & is_boundary_seed & ~copied[:, n_left])
                digests = hash_rows(
                    [
                        seed[rows].view(np.uint64),
                        *left[rows, :n_left].T,
                        *right[rows, :n_right].T,
                    ]
                )
                starts, digests = (
                    position[rows] - n_left,
                    digests.view(np.int64) ^ n_left,
                )
                yield build_span_batch(
                    rows,
                    starts,
                    starts + self.min_words,
                    window=digests,
                    repeats=repeated[rows, n_left],
                )

            for is_copy, window_mask in ((False, repeated & ~copied), (True, copied)):
                rows = np.flatnonzero(window_mask.any(axis=1))
                starts = (
                    position[rows] - self.flank + window_mask[rows, ::-1].argmax(axis=1)
                )
                ends = (
                    position[rows] - window_mask[rows].argmax(axis=1) + self.min_words
                )
                yield build_span_batch(
                    rows, starts, ends, is_copy=np.full(len(rows), is_copy)
                )


def _common_prefix_lengths(seeds: np.ndarray, flanks: np.ndarray) -> np.ndarray:
    """Return each sorted flank's longest common prefix (LCP) with the previous one in words, or -1 if the seeds differ."""
    lcp = np.logical_and.accumulate(flanks == np.roll(flanks, 1, axis=0), axis=1).sum(
        axis=1
    )
    return np.where(run_starts(seeds), -1, lcp)


def find_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    within_documents: bool = False,
) -> DataFrame:
    """Return the row key and the word ``spans`` that also occur under another id.

    ``is_copy`` marks spans that also occur under a smaller id. Words are split on ASCII whitespace
    and are case-sensitive. Spans may overlap; together they cover exactly the repeated sequences of
    at least ``min_words`` words. ``min_words`` must be 3 or more. With ``within_documents``, repeats
    within the same id count too, and occurrences after the first are marked as copies.
    """
    sampling = SeedSampling(min_words, within_documents)
    scratch = ScratchSpace()
    texts = select_keyed_texts(docs, id_column, text_column)
    anchors = scratch.store(
        map_text_chunks(texts, sampling.anchors, _ANCHOR_SCHEMA), "anchors"
    )
    occurrence_key = sampling.holder("position")
    shared_seeds = (
        anchors.groupBy("seed")
        .agg((F.min(occurrence_key) < F.max(occurrence_key)).alias("is_shared"))
        .filter("is_shared")
    )
    # Materialize so that adaptive query execution can split the anchors of a hot seed in the join.
    shared_seeds = scratch.store(shared_seeds, "shared_seeds")
    positions = anchors.join(shared_seeds, "seed", "left_semi").groupBy(
        *ROW_KEY_COLUMNS
    )
    positions = scratch.store(
        positions.agg(F.collect_set("position").alias("positions")), "shared_anchors"
    )
    scratch.free(anchors, shared_seeds)
    suffixes = map_text_chunks(
        texts.join(positions.hint("merge"), ROW_KEY_COLUMNS).dropDuplicates(
            ROW_KEY_COLUMNS
        ),
        sampling.suffixes,
        _SUFFIX_SCHEMA,
    )
    suffixes = scratch.store(suffixes, "suffixes")

    sort_columns = ["seed", "right", "doc", "position"]
    suffix_array = suffixes.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    find_matches = partial(sampling.matches, schema=arrow_schema(_MATCH_SCHEMA))
    matches = scratch.store(
        suffix_array.mapInArrow(find_matches, _MATCH_SCHEMA), "matches"
    )
    boundary_windows = matches.filter(F.col("window").isNotNull())
    occurrence_key = sampling.holder("start")
    is_shared = (
        F.bool_or("repeats") | (F.min(occurrence_key) < F.max(occurrence_key))
    ).alias("is_shared")
    window_stats = boundary_windows.groupBy("window").agg(
        F.min(occurrence_key).alias("first"), is_shared
    )
    boundary_spans = boundary_windows.join(
        window_stats.filter("is_shared"), "window"
    ).withColumn("is_copy", occurrence_key > F.col("first"))
    spans = matches.filter(F.col("window").isNull()).unionByName(
        boundary_spans.drop("first", "is_shared")
    )
    spans = spans.groupBy(*ROW_KEY_COLUMNS).agg(
        F.collect_list(F.struct("start", "end", "is_copy")).alias("spans")
    )
    spans = scratch.store(spans, "repeated_spans")
    scratch.free(positions, suffixes, matches)
    return spans


def _span_coverage_masks(
    chunk: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the words covered by any of their text's ``spans``, and by an ``is_copy`` span."""
    rows = lengths_to_run_ids(chunk["spans"].value_lengths().fill_null(0).to_numpy())
    starts, ends, is_copy = (
        field.to_numpy(zero_copy_only=False)
        for field in chunk["spans"].flatten().flatten()
    )
    repeated, copied = np.zeros((2, len(words.codes)), bool)
    for mask, span_filter in ((repeated, slice(None)), (copied, is_copy)):
        mask[
            concat_ranges(
                (words.offsets[rows] + starts)[span_filter],
                (ends - starts)[span_filter],
            )
        ] = True
    return repeated, copied


def _extract_passages(chunk: pa.RecordBatch) -> Columns:
    words = Words.of(chunk["text"], lower=False)
    repeated, copied = _span_coverage_masks(chunk, words)
    word_indices = np.flatnonzero(repeated)
    is_span_start = run_starts(
        words.text_of(word_indices), word_indices - np.arange(len(word_indices))
    )
    first_words = word_indices[is_span_start]
    last_words = word_indices[np.roll(is_span_start, -1)]
    rows = words.text_of(first_words)
    copied_prefix_sums = lengths_to_offsets(copied)
    passages = [
        words.data[start:end]
        for start, end in zip(words.starts[first_words], words.ends[last_words])
    ]
    return {
        "doc_id": chunk["doc"].take(rows),
        "start": first_words - words.offsets[rows],
        "n_words": last_words - first_words + 1,
        "n_copied": copied_prefix_sums[last_words + 1]
        - copied_prefix_sums[first_words],
        "passage": pa.array(passages, pa.binary()).view(pa.string()),
    }


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per maximal passage covered by sequences of ``min_words`` words that occur more than once.

    The other occurrence may be in any document, including the same one. Each row has ``doc_id``, the
    word offset ``start``, ``n_words``, the verbatim ``passage``, and ``n_copied``: the number of its words
    in sequences that also occur under a smaller id or earlier in the same document. Null, empty and short
    texts produce no rows, long texts are searched in full, duplicate rows count once, and other columns
    are ignored.
    """
    spans = find_repeated_spans(
        docs, min_words, id_column, text_column, within_documents=True
    )
    texts = (
        select_keyed_texts(docs, id_column, text_column)
        .join(spans.hint("merge"), ROW_KEY_COLUMNS)
        .dropDuplicates(ROW_KEY_COLUMNS)
    )
    return map_text_chunks(texts, _extract_passages, _PASSAGE_SCHEMA).withColumn(
        "doc_id", F.nullif("doc_id", F.lit(NULL_ID_SENTINEL))
    )


def _remove_duplicate_spans(chunk: pa.RecordBatch) -> Columns:
    words = Words.of(chunk["text"], lower=False)
    repeated, removed = _span_coverage_masks(chunk, words)
    word_indices = np.flatnonzero(removed)
    rows = words.text_of(word_indices)
    is_span_start = run_starts(rows, word_indices - np.arange(len(word_indices)))
    texts = chunk["text"].cast(pa.binary()).to_pylist()
    spans = [[] for _ in range(len(chunk))]
    for row, first, last in zip(
        rows[is_span_start],
        word_indices[is_span_start],
        word_indices[np.roll(is_span_start, -1)],
    ):
        spans[row].append((first, last))
    for row in np.unique(rows):
        removed_bounds = [
            offset
            for first, last in spans[row]
            for offset in (words.starts[first], words.ends[last])
        ]
        retained_bounds = [
            words.text_offsets[row],
            *removed_bounds,
            words.text_offsets[row + 1],
        ]
        texts[row] = b"".join(
            words.data[start:end]
            for start, end in zip(retained_bounds[::2], retained_bounds[1::2])
        )
    return {
        "n_words": words.counts,
        "n_repeated": np.bincount(
            words.text_of(np.flatnonzero(repeated)), minlength=len(chunk)
        ),
        "n_removed": np.bincount(rows, minlength=len(chunk)),
        "removed": [
            [(first - offset, last + 1 - offset) for first, last in row_spans]
            for offset, row_spans in zip(words.offsets, spans)
        ],
        "text": pa.array(texts, pa.binary()).view(pa.string()),
    }


def drop_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur under a smaller id.

    Adds ``n_words``, ``n_repeated`` (words in passages shared with any other id), ``n_removed`` and
    the ``removed`` word ranges. Whitespace around a removed passage is preserved. No rows are dropped,
    and null, empty and short texts are unchanged. Repeats within one id are kept, and null ids sort
    last. Texts of any length are searched in full, empty input gives empty output, and input columns
    with the same name as an output column are overwritten.
    """

    def build_cleaned_columns(attributes: Column) -> dict[str, Column]:
        result = unpack_struct(
            apply_text_udf(
                _remove_duplicate_spans,
                _CLEANED_SCHEMA,
                named(text_column),
                spans=attributes["spans"],
            ),
            _CLEANED_SCHEMA,
        )
        return {text_column: result.pop("text"), **result}

    return join_document_attributes(
        docs,
        find_repeated_spans(docs, min_words, id_column, text_column),
        build_cleaned_columns,
        id_column,
        text_column,
    )
