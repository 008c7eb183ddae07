"""Pack tokenized documents into fixed-capacity sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full bins are final. Underfilled bins move up a tree of groups, where each becomes
one item in the next pass. Only lengths need to be shuffled: token ids are not used until assembly.
"""

import math
from collections import defaultdict
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.columns import named, quoted
from feedmill.llm.arrays import lengths_to_offsets, lengths_to_run_ids, concat_ranges
from feedmill.llm.documents import Columns, map_text_chunks
from feedmill.llm.encoding import TokenEncoder
from feedmill.session import observe_metrics

SEQUENCE_CAPACITY = 4096
PIECES_PER_GROUP = 40_000
FULL_BIN_THRESHOLD = 0.99
# Unmergeable bins may never fit in one group, so also stop once a pass saves less than this fraction of bins.
MIN_SAVING_RATIO = 1e-4
CHUNK_BYTES = 4 << 20
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split the result only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (packed little-endian
    uint32). A null or empty text produces one piece containing only the EOS token. Every row is
    processed, including those with null or duplicate ids, and texts are never truncated. Other
    columns are ignored, and empty input produces no pieces.
    """
    # Python workers reuse a broadcast value across tasks, which also preserves the encoder's cache.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def tokenize_chunk(chunk: pa.RecordBatch) -> Columns:
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = TokenEncoder(
                tokenizer_broadcast.value["definition"]
            )
        token_ids, offsets = tokenizer_broadcast.value["encoder"].encode(chunk["text"])
        token_ids = np.insert(token_ids, offsets[1:], eos_token_id)
        token_counts = np.diff(offsets) + 1
        n_pieces = -(-token_counts // capacity)
        row_indices = lengths_to_run_ids(n_pieces)
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(
            token_counts[row_indices] - piece_indices * capacity, capacity
        )
        buffers = [
            None,
            pa.py_buffer(4 * lengths_to_offsets(lengths)),
            pa.py_buffer(token_ids),
        ]
        return {
            "doc_id": chunk["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(row_indices), buffers),
        }

    texts = docs.select(named(id_column), named(text_column)).toDF("doc_id", "text")
    return map_text_chunks(texts, tokenize_chunk, _PIECE_SCHEMA, CHUNK_BYTES)


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing items largest first into the fullest bin that fits them."""
    bins = np.empty_like(sizes)
    offsets = np.empty_like(sizes)
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    n_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_index = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_index = n_bins
            n_bins = n_bins + 1
        bins[item], offsets[item] = bin_index, capacity - free_space
        bins_by_free_space[free_space - size].append(bin_index)
        free_space_mask |= 1 << free_space - size
    return bins, offsets


def _pack_group(rows: pa.Table, capacity: int) -> pa.Table:
    """Merge the bins in ``rows`` into new ones, each taking its smallest item id. Underfilled bins stay open."""
    item_ids, item_indices = np.unique(
        rows["sequence_id"].to_numpy(), return_inverse=True
    )
    sizes = np.bincount(item_indices, rows["length"].to_numpy()).astype(np.int64)
    bins, offsets = best_fit_decreasing(sizes, capacity)
    sequence_ids = item_ids[np.unique(bins, return_index=True)[1]]
    bin_sizes = np.bincount(bins, sizes)
    bin_indices = bins[item_indices]
    is_open = bin_sizes < FULL_BIN_THRESHOLD * capacity
    updated_columns = {
        "sequence_id": sequence_ids[bin_indices],
        "offset": rows["offset"].to_numpy() + offsets[item_indices],
        "is_open": is_open[bin_indices],
    }
    return pa.table(
        {name: updated_columns.get(name, rows[name]) for name in rows.column_names}
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each row based on its ``length``, which must be 1 to ``capacity``.

    Pieces within a sequence are contiguous from offset 0. Duplicate rows are packed individually, and
    empty input produces no sequences. Existing columns with the output names are overwritten. All
    columns are shuffled with their row, so omit ``ids`` unless the sequences will be assembled.
    """
    payload = pieces.drop("sequence_id", "offset")
    rows = payload.select(F.struct("*").alias("row"), F.col("length").cast("long"))
    rows = storage.materialize(
        rows.withColumn("sequence_id", F.monotonically_increasing_id()), "pieces"
    )
    n_rows, n_valid = rows.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_rows:
        raise ValueError(
            f"{n_rows - n_valid} pieces have no length from 1 to {capacity}"
        )

    rows = rows.withColumns({"offset": F.lit(0).cast("long"), "is_open": F.lit(True)})
    finalized = []
    n_items = n_rows
    is_bin_start = F.col("offset") == 0
    is_open = F.col("is_open")
    while True:
        n_groups = max(1, math.ceil(n_rows / group_pieces))
        rows = rows.withColumn(
            "group", F.pmod(F.xxhash64("sequence_id", F.lit(len(finalized))), n_groups)
        )
        packed = rows.groupBy("group").applyInArrow(
            lambda table: _pack_group(table, capacity), rows.schema
        )
        packed, metrics = observe_metrics(
            packed,
            bins=F.count_if(is_bin_start),
            open_bins=F.count_if(is_bin_start & is_open),
            rows=F.count_if(is_open),
        )
        packed = storage.materialize(packed, "bins")
        if n_groups == 1 or (
            finalized and n_items - metrics.get["bins"] <= MIN_SAVING_RATIO * n_items
        ):
            finalized.append(packed)
            break
        finalized.append(packed.filter(~is_open))
        rows = packed.filter(is_open)
        n_rows = metrics.get["rows"]
        n_items = metrics.get["open_bins"]
    payload_columns = [f"row.{quoted(name)}" for name in payload.columns]
    return reduce(DataFrame.unionByName, finalized).select(
        *payload_columns, "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``doc_ids`` and concatenated ``ids``. The input must include ``ids``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return packed_pieces.groupBy("sequence_id").agg(
        sorted_pieces["doc_id"].alias("doc_ids"), token_ids.alias("ids")
    )
