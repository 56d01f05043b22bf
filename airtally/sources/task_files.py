"""File access from inside Spark tasks, through Arrow's file systems (local, HDFS, S3, GCS and Azure)."""

import hashlib
import posixpath
import re
import shutil
import sys
from collections.abc import Iterator
from functools import partial

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 1 << 20
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path for an absolute path or URI as Spark prints it (not percent-encoded)."""
    scheme, authority, path = re.fullmatch(
        r"(?s)(?:([a-z][a-z0-9]*):(?://([^/]*))?)?(.*)", uri
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    root = f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{authority or ''}/"
    if root not in _filesystem_cache:
        _filesystem_cache[root] = fs.FileSystem.from_uri(root)
    filesystem, base_path = _filesystem_cache[root]
    return filesystem, base_path.rstrip("/") + path


def read_line_blocks(uri: str, block_bytes: int) -> Iterator[bytes]:
    """Yield a file's content in blocks of about `block_bytes`. All but the last end with a complete line terminator."""
    filesystem, path = resolve_uri(uri)
    with filesystem.open_input_stream(path) as stream:
        buffer = bytearray()
        while chunk := stream.read(min(block_bytes, _CHUNK_BYTES)):
            buffer += chunk
            if len(buffer) >= block_bytes and (
                end := max(buffer.rfind(b"\n"), buffer.rfind(b"\r", 0, -1)) + 1
            ):
                yield bytes(buffer[:end])
                del buffer[:end]
        if buffer:
            yield bytes(buffer)


def read_range(uri: str, start: int, stop: int) -> bytes:
    """Read bytes `[start, stop)` of a file's content. A compressed file must be decompressed from the beginning."""
    filesystem, path = resolve_uri(uri)
    if not is_compressed(uri):
        with filesystem.open_input_file(path) as file:
            return file.read_at(stop - start, start)
    with filesystem.open_input_stream(path) as stream:
        while start and (skipped := stream.read(min(start, _CHUNK_BYTES))):
            start -= len(skipped)
            stop -= len(skipped)
        return stream.read(stop)


def copy_file(source: str, target: str) -> None:
    """Copy a file within one file system."""
    (filesystem, src_path), (_, dst_path) = resolve_uri(source), resolve_uri(target)
    filesystem.create_dir(posixpath.dirname(dst_path))
    with filesystem.open_input_stream(
        src_path, None
    ) as src, filesystem.open_output_stream(dst_path, None) as dst:
        shutil.copyfileobj(src, dst, _CHUNK_BYTES)


def is_compressed(uri: str) -> bool:
    return uri.endswith((".gz", ".bz2", ".lz4", ".zst"))


def digest(uri: str, head_bytes: int) -> tuple[str, str | None]:
    """Return a file's MD5, computed in chunks, and its first line up to `head_bytes` (None if the file is empty)."""
    filesystem, path = resolve_uri(uri)
    with filesystem.open_input_stream(path, compression=None) as stream:
        head = stream.read(head_bytes)
        hasher = hashlib.md5(head, usedforsecurity=False)
        for chunk in iter(partial(stream.read, _CHUNK_BYTES), b""):
            hasher.update(chunk)
    return hasher.hexdigest(), (
        head.splitlines()[0].decode(errors="replace") if head else None
    )
