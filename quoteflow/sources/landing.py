"""Landing folders as (path, modified_at, size_bytes, content) rows, the bytes decoded as UTF-8.

Spark's own file source passes over names that start with an underscore or a dot, so the folders are listed here, by a
data source of its own.  As a stream it keeps a numbered list of the files that it found each time beside the query's
checkpoint; a stream offset is the number of such a list.  A restart thus continues with the files that no
list has, whatever their names and times.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime, timezone
from fnmatch import fnmatchcase

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from quoteflow.functions.payload import utf8_text
from quoteflow.operators.landing import SNAPSHOT_SUFFIX, SKIPPED_NAME
from quoteflow.sources.files import resolve

FILE_SCHEMA = "path string, modified_at timestamp, size_bytes bigint, content binary"
#: Files and bytes that one task reads at most, unless a single file is larger.
TASK_FILES, TASK_BYTES = 500, 32 << 20

#: Path, modification time as seconds since 1970, and size.
Found = tuple[str, float, int]


def is_snapshot_name(name: str) -> bool:
    """The plain-Python form of :func:`quoteflow.operators.landing.is_candidate`."""
    return name.endswith(SNAPSHOT_SUFFIX) and name != SKIPPED_NAME


def list_files(path: str, candidates_only: bool) -> list[Found]:
    """All files below a folder, or below the folders that a pattern with ``*`` names, by path."""
    parts = path.rstrip("/").split("/")
    fixed = next((i for i, part in enumerate(parts) if "*" in part), len(parts))
    root, pattern = "/".join(parts[:fixed]), parts[fixed:]
    fs, inside = resolve(root)
    out = []
    for info in fs.get_file_info(pafs.FileSelector(inside, recursive=True, allow_not_found=True)):
        below = info.path[len(inside.rstrip("/")) + 1 :]
        names = below.split("/")
        if info.type != pafs.FileType.File or len(names) < len(pattern) or candidates_only and not is_snapshot_name(names[-1]):
            continue
        if all(fnmatchcase(name, wanted) for name, wanted in zip(names, pattern)):
            out.append((f"{root}/{below}", info.mtime.timestamp(), info.size))
    return sorted(out)


def dealt(files: list[Found]) -> list[InputPartition]:
    """The files in lists for one task each."""
    out, size = [[]], 0
    for file in files:
        if out[-1] and (len(out[-1]) == TASK_FILES or size + file[2] > TASK_BYTES):
            out.append([])
            size = 0
        out[-1].append(file)
        size += file[2]
    return [InputPartition(part) for part in out]


def contents(partition: InputPartition) -> Iterator[tuple]:
    """A row for each file; one that is gone by now has no content."""
    for path, modified, size in partition.value:
        fs, inside = resolve(path)
        try:
            with fs.open_input_stream(inside) as file:
                content = file.read()
        except FileNotFoundError:
            content = None
        yield path, datetime.fromtimestamp(modified, timezone.utc), size, content


class LandingReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path, self.candidates_only = options["path"], options["candidates"] == "true"

    def partitions(self) -> list[InputPartition]:
        return dealt(list_files(self.path, self.candidates_only))

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return contents(partition)


class LandingStreamReader(DataSourceStreamReader):
    """Offsets are ``{"list": n}``: everything up to the n-th list of found files has been read."""

    def __init__(self, options: dict[str, str]):
        self.path, self.candidates_only = options["path"], options["candidates"] == "true"
        self.most = int(options["most"])
        self.fs, self.lists = resolve(options["lists"])
        self.known: dict[str, int] | None = None

    def initialOffset(self) -> dict:
        return {"list": 0}

    def latestOffset(self) -> dict:
        if self.known is None:
            self.fs.create_dir(self.lists, recursive=True)
            names = [info.base_name for info in self.fs.get_file_info(pafs.FileSelector(self.lists))]
            numbers = sorted(int(name) for name in names if name.isdigit())
            self.last = max(numbers, default=0)
            self.known = {path: n for n in numbers for path, *_ in self.listed(n)}
        new = [file for file in list_files(self.path, self.candidates_only) if file[0] not in self.known]
        # The oldest first, if there is a limit.
        new = sorted(new, key=lambda file: (file[1], file[0]))[: self.most or None]
        if new:
            self.last += 1
            started = f"{self.lists}/{self.last}.new"
            with self.fs.open_output_stream(started) as out:
                out.write(json.dumps(new).encode())
            self.fs.move(started, f"{self.lists}/{self.last}")
            self.known |= {path: self.last for path, *_ in new}
        return {"list": self.last}

    def listed(self, n: int) -> list[Found]:
        with self.fs.open_input_stream(f"{self.lists}/{n}") as file:
            return json.loads(file.read())

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return dealt([file for n in range(start["list"] + 1, end["list"] + 1) for file in self.listed(n)])

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return contents(partition)


class LandingFiles(DataSource):
    """Files below ``path`` with their contents."""

    @classmethod
    def name(cls) -> str:
        return "landing_files"

    def schema(self) -> str:
        return FILE_SCHEMA

    def reader(self, schema) -> LandingReader:
        return LandingReader(dict(self.options))

    def streamReader(self, schema) -> LandingStreamReader:
        return LandingStreamReader(dict(self.options))


def _decoded(files: DataFrame) -> DataFrame:
    return files.withColumn("content", utf8_text(F.col("content")))


def read_landing(spark: SparkSession, path: str, candidates_only: bool = False) -> DataFrame:
    """All files below ``path``, a folder or a pattern of folders, read once as a batch."""
    spark.dataSource.register(LandingFiles)
    reader = spark.read.format("landing_files").option("candidates", str(candidates_only).lower())
    return _decoded(reader.option("path", path).load())


def stream_landing(
    spark: SparkSession,
    path: str,
    lists: str,
    *,
    max_files_per_trigger: int | None = None,
    candidates_only: bool = True,
) -> DataFrame:
    """New files below ``path`` as a stream; each is read once across restarts that keep the query's checkpoint and the
    folder ``lists``.  With ``candidates_only``, files whose names can't be snapshots are never opened."""
    spark.dataSource.register(LandingFiles)
    reader = spark.readStream.format("landing_files").option("candidates", str(candidates_only).lower())
    reader = reader.option("lists", lists).option("most", str(max_files_per_trigger or 0))
    return _decoded(reader.option("path", path).load())
