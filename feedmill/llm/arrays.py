"""NumPy helpers for tasks: ragged rows, hashing, and a compact form for columns of integers."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` of every pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """True for the first row, and for every row that differs from the one before in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys``, which are not negative, and each key's place among them.

    Where a position fits beside its key in one word, a plain sort does the work of a slower argsort.
    """
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        return np.unique(keys, return_inverse=True)
    tagged = np.sort(keys << bits | np.arange(len(keys)))
    ordered = tagged >> bits
    places = np.empty(len(keys), np.int64)
    is_first = run_starts(ordered)
    places[tagged & (1 << bits) - 1] = np.cumsum(is_first) - 1
    return ordered[is_first], places


def split_keys(keys: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """``divmod``, by NumPy's vectorised division."""
    high = keys // base
    return high, keys - high * base


def lists_by_row(
    rows: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """One list per row, from ``values`` whose ``rows`` ascend."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), values
    )


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each row of unsigned integer columns, which depends on their order."""
    state = np.ones(1, np.uint64)
    for column in columns:
        state = (state ^ column) * HASH_MULTIPLIER
        state ^= state >> np.uint64(29)
    return state * HASH_MULTIPLIER


def compress_columns(*columns: np.ndarray) -> bytes:
    """Compress equally long columns of integers from 0.

    Each byte place of each column is coded apart, so small numbers cost few bits.
    """
    widths = [int(column.max(initial=1)).bit_length() + 7 >> 3 for column in columns]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        size=sum(widths) * len(columns[0])
    )
    parts = [bytes([len(widths), *widths])]
    for column, width in zip(columns, widths):
        for place in range(width):
            parts.append(
                stream.compress(
                    (column >> 8 * place if place else column).astype(np.uint8)
                )
            )
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def decompress_columns(packed: bytes) -> list[np.ndarray]:
    """The columns that ``pack`` was given, as 64-bit integers."""
    widths = list(packed[1 : 1 + packed[0]])
    data = np.frombuffer(zstandard.decompress(packed[1 + len(widths) :]), np.uint8)
    planes = iter(data.reshape(sum(widths), len(data) // sum(widths)))
    columns = []
    for width in widths:
        column = np.zeros(
            (len(data) // sum(widths), 1 << (width - 1).bit_length()), np.uint8
        )
        for place in range(width):
            column[:, place] = next(planes)
        columns.append(column.view(f"<u{column.shape[1]}")[:, 0].astype(np.int64))
    return columns
