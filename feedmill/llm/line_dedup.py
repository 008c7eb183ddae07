"""Deduplicate lines that occur in many documents, using a range-partitioned sort of their hashes.

Occurrences are sorted by hash, document and position, then streamed: the first document in a run of
equal hashes keeps the line. Runs can span partitions, so a line that occurs in a third of all documents
is spread across many tasks. Only the first few documents of a split run are left unresolved, and a
small second pass handles those. The result is a compressed bitmap per document rather than its text.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from feedmill import storage
from feedmill.functions.columns import named
from feedmill.llm.arrays import run_starts
from feedmill.llm.documents import (
    ROW_KEY_COLUMNS,
    ROW_KEY_SCHEMA,
    Columns,
    unpack_struct,
    select_keyed_texts,
    map_text_chunks,
    apply_text_udf,
    join_document_attributes,
)
from feedmill.llm.words import byte_strings

MIN_CHARS = 40
MIN_DOCS = 5
_HASH_COLUMNS = ["high", "low"]
_OCCURRENCE_SCHEMA = f"high long, low long, {ROW_KEY_SCHEMA}, position int, n_lines int, positions array<int>"
_CLEANED_SCHEMA = "n_lines long, n_dropped long, text string"


def _extract_line_occurrences(chunk: pa.RecordBatch, min_chars: int) -> Columns:
    """Return one row per text and distinct normalized line of at least ``min_chars`` characters."""
    row_indices, hashes, positions, n_lines = [], [], [], []
    for row_index, text in enumerate(byte_strings(chunk["text"])):
        lines = text.lower().split(b"\n")
        positions_by_hash = {}
        for position, key in enumerate(map(bytes.strip, lines)):
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                positions_by_hash.setdefault(xxh3_128_digest(key), []).append(position)
        row_indices += [row_index] * len(positions_by_hash)
        n_lines += [len(lines)] * len(positions_by_hash)
        hashes += positions_by_hash
        positions += positions_by_hash.values()
    high, low = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2).T
    return {
        "high": high,
        "low": low,
        **{name: chunk[name].to_numpy()[row_indices] for name in ROW_KEY_COLUMNS},
        "position": [line_positions[0] for line_positions in positions],
        "n_lines": n_lines,
        "positions": positions,
    }


def _find_repeated_occurrences(
    batches: Iterator[pa.RecordBatch], min_docs: int
) -> Iterator[pa.RecordBatch]:
    """Yield the occurrences to drop from a sorted partition, plus unresolved ones flagged ``in_doubt``.

    The first and last runs may continue in an adjacent partition, so their first ``min_docs`` documents
    are deferred. Later occurrences are dropped regardless of what adjacent partitions contain.
    """
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        high, low, doc_ids = (rows[name].to_numpy() for name in (*_HASH_COLUMNS, "doc"))
        is_new_run = run_starts(high, low)
        is_new_doc = run_starts(high, low, doc_ids)
        run_ids = np.cumsum(is_new_run) - 1
        doc_indices = np.cumsum(is_new_doc)
        rank = doc_indices - doc_indices[is_new_run][run_ids]
        is_frequent = np.bincount(run_ids[is_new_doc])[run_ids] >= min_docs
        is_unresolved = ((run_ids == 0) | (run_ids == run_ids[-1])) & (rank < min_docs)
        pending = rows.filter(is_unresolved)
        duplicates = rows.filter(is_frequent & (rank > 0) & ~is_unresolved)
        yield duplicates.append_column("in_doubt", pa.repeat(False, len(duplicates)))
    if pending is not None:
        yield pending.append_column("in_doubt", pa.repeat(True, len(pending)))


def _encode_keep_bitmaps(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
    bitmaps = []
    for line_count, positions in zip(
        n_lines.to_numpy(), dropped.to_numpy(zero_copy_only=False)
    ):
        keep_mask = np.ones(line_count, bool)
        keep_mask[positions] = False
        bitmaps.append(zlib.compress(np.packbits(keep_mask), wbits=-zlib.MAX_WBITS))
    return pa.array(bitmaps, pa.binary())


def build_keep_bitmaps(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the row key and ``keep`` bitmap of every document that has lines to drop.

    A bitmap has one bit per line, most significant bit first, and is compressed with raw DEFLATE.
    Texts are split on LF. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased.
    If a key has at least ``min_chars`` code points and occurs under at least ``min_docs`` ids, its
    lines are dropped from all but the largest of those ids. Keys are compared by 128-bit hash.
    """
    scratch = storage.ScratchSpace()
    texts = select_keyed_texts(docs, id_column, text_column)
    occurrences = map_text_chunks(
        texts,
        partial(_extract_line_occurrences, min_chars=min_chars),
        _OCCURRENCE_SCHEMA,
    )
    sort_keys = [*_HASH_COLUMNS, F.desc("doc"), "position"]
    ordered = (
        scratch.store(occurrences, "lines")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    flagged = ordered.mapInArrow(
        partial(_find_repeated_occurrences, min_docs=min_docs),
        f"{_OCCURRENCE_SCHEMA}, in_doubt boolean",
    )
    flagged = scratch.store(flagged, "line_runs")

    hash_window = Window.partitionBy(*_HASH_COLUMNS)
    boundary_duplicates = (
        flagged.filter("in_doubt")
        .withColumn("rank", F.dense_rank().over(hash_window.orderBy(F.desc("doc"))))
        .withColumn("n_docs", F.max("rank").over(hash_window))
        .filter((F.col("rank") > 1) & (F.col("n_docs") >= min_docs))
        .drop("rank", "n_docs")
    )
    duplicates = flagged.filter("NOT in_doubt").unionByName(boundary_duplicates)
    dropped = duplicates.groupBy(*ROW_KEY_COLUMNS, "n_lines").agg(
        F.flatten(F.collect_set("positions")).alias("dropped")
    )
    bitmaps = dropped.select(
        *ROW_KEY_COLUMNS,
        F.arrow_udf(_encode_keep_bitmaps, "binary")("n_lines", "dropped").alias("keep"),
    )
    bitmaps = storage.materialize(bitmaps, "keep_bitmaps")
    scratch.free_all()
    return bitmaps


def _apply_bitmaps(chunk: pa.RecordBatch) -> Columns:
    texts = chunk["text"].cast(pa.binary()).to_pylist()
    n_lines = [text.count(b"\n") + 1 if text else 1 for text in texts]
    n_dropped = np.zeros(len(texts), np.int64)
    for row_index, bitmap in enumerate(chunk["keep"].to_pylist()):
        if bitmap is not None:
            packed_bits = np.frombuffer(
                zlib.decompress(bitmap, -zlib.MAX_WBITS), np.uint8
            )
            keep_mask = np.unpackbits(packed_bits, count=n_lines[row_index])
            n_dropped[row_index] = n_lines[row_index] - np.count_nonzero(keep_mask)
            texts[row_index] = texts[row_index] and b"\n".join(
                compress(texts[row_index].split(b"\n"), keep_mask)
            )
    return {
        "n_lines": n_lines,
        "n_dropped": n_dropped,
        "text": pa.array(texts, pa.binary()).view(pa.string()),
    }


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the duplicate lines found by ``build_keep_bitmaps`` and add ``n_lines`` and ``n_dropped``.

    All rows are preserved. A null or empty text counts as one empty line and is unchanged; a text with
    all lines dropped becomes empty. Rows that share an id count as one document, and a null id is treated
    as the largest. Texts and lines are never truncated, empty input gives empty output, and existing
    columns with the output names are overwritten.
    """

    def build_output_columns(attributes: Column) -> dict[str, Column]:
        result = unpack_struct(
            apply_text_udf(
                _apply_bitmaps,
                _CLEANED_SCHEMA,
                named(text_column),
                keep=attributes["keep"],
            ),
            _CLEANED_SCHEMA,
        )
        return {text_column: result.pop("text"), **result}

    bitmaps = build_keep_bitmaps(docs, min_chars, min_docs, id_column, text_column)
    return join_document_attributes(
        docs, bitmaps, build_output_columns, id_column, text_column
    )
