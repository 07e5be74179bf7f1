"""File-system access from executors for the few steps that move or write single files.

Spark URIs such as ``file:/x``, ``hdfs://nn/x`` or ``s3://bucket/x`` are resolved with
``pyarrow.fs``, so the same code lands snapshot files and cleans up relayed files on local disks,
HDFS or object stores (where pyarrow has the matching file-system support).
"""

from __future__ import annotations

from urllib.parse import urlparse


def resolve(uri: str):
    """(file system, path inside it) for a Spark-style URI or a plain local path."""
    import pyarrow.fs as pafs

    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return pafs.LocalFileSystem(), parsed.path if parsed.scheme else uri
    if parsed.scheme == "s3a":
        uri = "s3" + uri[3:]
    return pafs.FileSystem.from_uri(uri)


def exists(fs, path: str) -> bool:
    import pyarrow.fs as pafs

    return fs.get_file_info(path).type != pafs.FileType.NotFound
