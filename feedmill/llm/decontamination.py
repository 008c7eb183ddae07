"""Benchmark decontamination using word-level Wu-Manber multi-pattern search.

Each word n-gram of a benchmark item is a pattern. A shift table, indexed by the last block of
words in the current window, skips positions where no pattern can end. When the shift is zero,
that block's hash bucket gives the candidate patterns, which are verified word by word. The
search only scans the corpus and does not shuffle it.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.columns import named
from feedmill.llm.arrays import (
    hash_rows,
    lists_by_row,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from feedmill.llm.documents import (
    ROW_KEY_COLUMNS,
    Columns,
    unpack_struct,
    select_keyed_texts,
    apply_text_udf,
    join_document_attributes,
)
from feedmill.llm.words import ASCII_NON_ALPHANUMERIC, Words

WINDOW_WORDS = 10
SHARD_BYTES = 16 << 20
BLOCK_WORDS = 2
LANE_WORDS = 128
_MATCH_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


class WuManber:
    """Matcher for distinct, equal-length ``patterns``, given as rows of a matrix of unsigned symbols."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(BLOCK_WORDS, self.length)
        self.bits = min(max(patterns.size.bit_length() + 1, 12), 26)
        self.shifts = np.full(
            1 << self.bits, min(self.length - self.block + 1, 255), np.uint8
        )
        for end in range(self.block, self.length + 1):
            self.shifts[self._slots(patterns[:, :end])] = min(self.length - end, 255)
        keys = self._bucket_keys(patterns)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def _slots(self, rows: np.ndarray) -> np.ndarray:
        return hash_rows(rows[:, -self.block :].T) >> np.uint64(64 - self.bits)

    def _bucket_keys(self, rows: np.ndarray) -> np.ndarray:
        """Key each row by the bucket of its last block, then by a prefix hash to narrow down large buckets."""
        return self._slots(rows) << np.uint64(32) | hash_rows(
            rows[:, : -self.block].T
        ) >> np.uint64(32)

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's start and pattern index. The scan is vectorized, with one cursor per lane."""
        if len(symbols) < self.length:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        windows = sliding_window_view(symbols, self.length)
        cursors = np.arange(0, len(windows), LANE_WORDS)
        lane_ends = np.minimum(cursors + LANE_WORDS, len(windows))
        candidate_starts = []
        while len(cursors):
            shifts = self.shifts[self._slots(windows[cursors, -self.block :])]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )

        starts = np.concatenate(candidate_starts)
        keys = self._bucket_keys(windows[starts])
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
        starts = np.repeat(starts, bucket_sizes)
        pattern_ids = self.order[concat_ranges(bucket_starts, bucket_sizes)]
        is_match = (windows[starts] == self.patterns[pattern_ids]).all(axis=1)
        return starts[is_match], pattern_ids[is_match]


class BenchmarkIndex:
    """N-gram index of benchmark items, with one matcher per length so short items do not slow down the rest."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        words = Words.of(
            pa.array([text for _, text in items], pa.string()), ASCII_NON_ALPHANUMERIC
        )
        self.vocabulary = words.vocabulary
        symbols = words.codes.astype(np.uint32) + 1
        lengths = np.minimum(words.counts, window)
        self.searches = []
        for length in np.unique(lengths[lengths > 0]):
            n_windows = np.where(lengths == length, words.counts - length + 1, 0)
            windows = sliding_window_view(symbols, length)[
                concat_ranges(words.offsets[:-1], n_windows)
            ]
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            postings = lengths_to_run_ids(n_windows)[np.argsort(pattern_ids)]
            self.searches.append(
                (
                    WuManber(patterns),
                    postings,
                    lengths_to_offsets(np.bincount(pattern_ids)),
                )
            )

    def scan(self, chunk: pa.RecordBatch) -> Columns:
        words = Words.of(chunk["text"], ASCII_NON_ALPHANUMERIC)
        vocab_indices = (
            pc.index_in(words.vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        )
        symbols = (vocab_indices + 1).astype(np.uint32)[words.codes]
        is_hit = np.zeros(len(symbols), bool)
        row_item_pairs = [np.zeros(0, np.int64)]
        for matcher, postings, offsets in self.searches:
            starts, pattern_ids = matcher.search(symbols)
            rows = words.text_of(starts)
            in_bounds = starts + matcher.length <= words.offsets[rows + 1]
            is_hit[starts[in_bounds, None] + np.arange(matcher.length)] = True
            rows, pattern_ids = np.divmod(
                np.unique((rows << 32 | pattern_ids)[in_bounds]), 1 << 32
            )
            sizes = offsets[pattern_ids + 1] - offsets[pattern_ids]
            row_item_pairs.append(
                np.repeat(rows, sizes) << 32
                | postings[concat_ranges(offsets[pattern_ids], sizes)]
            )

        item_rows, item_indices = np.divmod(
            np.unique(np.concatenate(row_item_pairs)), 1 << 32
        )
        positions = np.flatnonzero(is_hit)
        hit_rows = words.text_of(positions)
        return {
            "n_words": words.counts,
            "hit_words": lists_by_row(
                hit_rows, positions - words.offsets[hit_rows], len(chunk)
            ),
            "item_ids": lists_by_row(
                item_rows, self.item_ids.take(item_indices), len(chunk)
            ),
        }


def _build_index_shards(
    items: DataFrame, window: int, shard_bytes: int
) -> Iterator[BenchmarkIndex]:
    """Yield one or more indexes, each covering at most ``shard_bytes`` of text or a single oversized item."""
    shard, current_bytes = [], 0
    for item_id, text in items.toLocalIterator():
        item_bytes = len(f"{item_id}{text}".encode())
        if shard and current_bytes + item_bytes > shard_bytes:
            yield BenchmarkIndex(shard, window)
            shard, current_bytes = [], 0
        shard.append((item_id, text))
        current_bytes += item_bytes
    yield BenchmarkIndex(shard, window)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (sorted positions of matched words) and the sorted matching ``item_ids``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits
    and non-ASCII characters, with A-Z lowercased. A pattern is ``window`` consecutive words of an item,
    or the whole item if it is shorter. A word matches if it falls within an occurrence of a pattern.

    The benchmark is sent to tasks in shards of ``shard_bytes``; each extra shard costs another corpus
    scan. Texts and items are never truncated. Empty input returns no rows, and an empty benchmark
    produces no matches.

    Rows are evaluated independently, so null or duplicate ids have no effect. Null and empty texts
    have no words. Duplicate items are listed once. Items with a null id count toward ``hit_words``
    but are omitted from ``item_ids``. Input columns named like the output columns are overwritten.
    """
    indexes = _build_index_shards(
        benchmark.select(F.col("item_id").cast("string"), "text"), window, shard_bytes
    )
    index, previous_hits = next(indexes), []
    for next_index in indexes:
        texts = select_keyed_texts(docs, id_column, text_column)
        hits = texts.withColumns(
            unpack_struct(
                apply_text_udf(index.scan, _MATCH_SCHEMA, texts.text), _MATCH_SCHEMA
            )
        )
        previous_hits.append(
            storage.materialize(
                hits.drop("text").filter(F.size("hit_words") > 0), "hits"
            )
        )
        index = next_index

    last_hits = apply_text_udf(index.scan, _MATCH_SCHEMA, named(text_column))

    def build_result_columns(*shards: Column) -> dict[str, Column]:
        def merge(name: str) -> Column:
            values = F.flatten(
                F.array_compact(
                    F.array(*[shard[name] for shard in (last_hits, *shards)])
                )
            )
            return F.sort_array(F.array_distinct(F.array_compact(values)))

        return {
            "n_words": last_hits["n_words"],
            "hit_words": merge("hit_words"),
            "item_ids": merge("item_ids"),
        }

    if not previous_hits:
        return docs.withColumns(build_result_columns())
    aggregations = [
        F.flatten(F.collect_set(name)).alias(name) for name in ("hit_words", "item_ids")
    ]
    hits_by_doc = (
        reduce(DataFrame.unionByName, previous_hits)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(*aggregations)
    )
    return join_document_attributes(
        docs, hits_by_doc, build_result_columns, id_column, text_column
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows in which ``find_benchmark_passages`` finds a match, leaving the other rows unchanged."""
    rows = docs.select(F.struct("*"), named(id_column), named(text_column)).toDF(
        "row", "doc_id", "text"
    )
    return (
        find_benchmark_passages(rows, benchmark, window)
        .filter(F.size("hit_words") == 0)
        .select("row.*")
    )
