"""File access for executor tasks, which cannot call the JVM and use Arrow's file systems instead.

These support mounted disks, HDFS and common object stores, using the executors' own credentials.
"""

import re
import sys
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Serialize this module with task closures so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Names of the markers, checksums and temporary output written by Hadoop, Spark and this library.
_WRITER_METADATA_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*|\..+\.crc|.*\._COPYING_|_(landing|pending)_[0-9a-f]{12}"
)


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location returned by ``storage.qualify_path`` to a file system and a path within it."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{quote(path, '/:@')}"
    )


def list_entries(filesystem: fs.FileSystem, folder: str) -> list[fs.FileInfo]:
    """List ``folder`` non-recursively, including hidden entries but excluding writer metadata."""
    entries = filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    return [
        entry
        for entry in entries
        if not _WRITER_METADATA_PATTERN.fullmatch(entry.base_name)
    ]


def exists(filesystem: fs.FileSystem, path: str) -> bool:
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def move_idempotent(filesystem: fs.FileSystem, source: str, target: str) -> None:
    """Move a file, unless another task attempt has already moved it."""
    filesystem.create_dir(target.rpartition("/")[0])
    try:
        filesystem.move(source, target)
    except OSError:
        if exists(filesystem, source) or not exists(filesystem, target):
            raise


def write_atomic(
    filesystem: fs.FileSystem, path: str, content: bytes | pa.Buffer
) -> None:
    """Write a file atomically by writing to a temporary path and renaming it."""
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/_pending_{uuid.uuid4().hex[:12]}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    filesystem.move(temp_path, path)
