"""Vectorized word tokenization for batches of texts, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from feedmill.llm.arrays import lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_ASCII_LOWER = bytes(range(256)).lower()


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Null is treated as empty text."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(binary):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def byte_strings(texts: pa.Array) -> np.ndarray:
    """Convert each text to ``bytes``. Null is treated as empty text."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order, dictionary-encoded as ``codes`` into ``vocabulary``.

    The words of text ``i`` span ``offsets[i]`` up to ``offsets[i + 1]``. ``starts`` and ``ends``
    are byte positions in ``data``, where the texts begin at ``text_offsets``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: bytes
    text_offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
    ) -> "Words":
        """Split texts on runs of the ASCII ``separators``. ``lower`` lower-cases A-Z only."""
        data, text_offsets = concat_text_bytes(texts)
        is_word_byte = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(is_word_byte[boundaries[:-1]])
        starts = boundaries[word_runs]
        ends = boundaries[word_runs + 1]

        word_bytes = data.translate(_ASCII_LOWER if lower else None, separators)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(ends - starts)),
            pa.py_buffer(word_bytes),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        offsets = np.searchsorted(starts, text_offsets)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets,
            starts,
            ends,
            data,
            text_offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word at ``positions``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across tasks."""
        return np.fromiter(
            map(xxh3_64_intdigest, byte_strings(self.vocabulary)), np.uint64
        )

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes()[self.codes]
