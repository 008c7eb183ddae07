"""Executor-side decompression for all text file codecs that Spark and Hadoop write.

Arrow reads the stream formats directly. Hadoop uses its own block framing for Snappy and LZ4: the
block's uncompressed length, followed by length-prefixed compressed chunks until the block is complete.
"""

import io
import itertools
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Header and end marker for an LZ4 frame with independent blocks of up to 4 MB and no checksums.
_LZ4_FRAME_START = bytes.fromhex("04224d18607073")
_LZ4_FRAME_END = bytes(4)
_LENGTH_BYTES = 4


def _decompress_snappy(chunk: bytes) -> bytes:
    """Decompress a raw Snappy chunk, which starts with its uncompressed length as a varint."""
    continuation_bytes = [*itertools.takewhile(lambda byte: byte >= 0x80, chunk[:4])]
    length = sum(
        (byte & 0x7F) << 7 * i
        for i, byte in enumerate(chunk[: len(continuation_bytes) + 1])
    )
    return pa.decompress(chunk, length, "snappy", asbytes=True)


def _decompress_lz4(chunk: bytes) -> bytes:
    """Decompress a raw LZ4 chunk. Its uncompressed length is unknown, so Arrow needs it wrapped in a frame."""
    frame = (
        _LZ4_FRAME_START
        + len(chunk).to_bytes(_LENGTH_BYTES, "little")
        + chunk
        + _LZ4_FRAME_END
    )
    return pa.CompressedInputStream(pa.BufferReader(frame), "lz4").read()


# Codecs by file suffix. Arrow's gzip codec also reads the zlib streams that Hadoop calls deflate.
_STREAM_CODECS = {"gz": "gzip", "deflate": "gzip", "bz2": "bz2", "zst": "zstd"}
_BLOCK_CODECS = {"snappy": _decompress_snappy, "lz4": _decompress_lz4}
SUFFIXES = (*_STREAM_CODECS, *_BLOCK_CODECS)


def _decompress_blocks(
    file: pa.NativeFile, decompress: Callable[[bytes], bytes]
) -> Iterator[bytes]:
    file_size = file.size()

    def read_exact(n_bytes: int) -> bytes:
        if n_bytes > file_size - file.tell():
            raise OSError("the file ends within a compressed block")
        return file.read(n_bytes)

    while file.tell() < file_size:
        remaining_bytes = int.from_bytes(read_exact(_LENGTH_BYTES))
        while remaining_bytes:
            decompressed = decompress(
                read_exact(int.from_bytes(read_exact(_LENGTH_BYTES)))
            )
            if not 0 < len(decompressed) <= remaining_bytes:
                raise OSError(
                    "a compressed block does not have the length that it states"
                )
            remaining_bytes -= len(decompressed)
            yield decompressed


class _ChunkStream(io.RawIOBase):
    """A readable stream over an iterator of non-empty byte ``chunks``."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._pieces, self._rest = chunks, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or memoryview(next(self._pieces, b""))
        n_bytes = min(len(buffer), len(chunk))
        buffer[:n_bytes], self._rest = chunk[:n_bytes], chunk[n_bytes:]
        return n_bytes


def open_decompressed(
    file: pa.NativeFile, file_name: str
) -> pa.NativeFile | io.BufferedReader:
    """Return a decompressed stream for ``file``, inferring the codec from the suffix of ``file_name``.

    Compressed streams are not seekable and buffer one chunk at a time. Reading a corrupt or truncated
    file raises ``OSError``; an empty file gives an empty stream.
    """
    _, dot, suffix = file_name.rpartition(".")
    if not dot or suffix not in SUFFIXES or not file.size():
        return file
    if suffix in _STREAM_CODECS:
        return pa.CompressedInputStream(file, _STREAM_CODECS[suffix])
    return io.BufferedReader(
        _ChunkStream(_decompress_blocks(file, _BLOCK_CODECS[suffix]))
    )
