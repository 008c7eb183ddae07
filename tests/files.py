"""File system helpers for tests."""

import os
from pathlib import Path

import pytest


def write_files(root: Path, files: dict[str, str | list[str]]) -> str:
    """Write ``files`` under ``root`` and return its path. Strings are written verbatim and lists as lines."""
    for name, content in files.items():
        text = (
            content
            if isinstance(content, str)
            else "".join(f"{line}\n" for line in content)
        )
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def read_visible_files(root: Path | str) -> dict[str, bytes]:
    """Return the contents of every file under ``root`` that Spark would read, keyed by relative path."""
    paths = [path.relative_to(root) for path in Path(root).rglob("*") if path.is_file()]
    return {
        str(path): (root / path).read_bytes()
        for path in paths
        if not any(name.startswith(("_", ".")) for name in path.parts)
    }


def delete_last_commit(checkpoint: Path | str) -> None:
    """Delete the latest checkpoint commit to simulate a failure after the last batch was written."""
    commits_dir = Path(checkpoint) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in [
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ]:
        path.unlink(missing_ok=True)


def corrupt_file(path: Path) -> None:
    """Corrupt a file while preserving its size and mtime, so that a test can detect if it is read again."""
    original_stat = path.stat()
    path.write_text("x" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
