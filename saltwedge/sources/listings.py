"""List folders on the executors, either once or repeatedly as a streaming source.

A folder that cannot be listed produces its own entry, with a ``read_problem`` and a path ending in '/'.
Mounted folders are listed incrementally, so a task never holds the full listing in memory. Other file systems
return the full listing at once.
"""

import json
import os
import time
import zlib
from collections.abc import Iterable, Iterator, Sequence
from fnmatch import fnmatchcase
from itertools import batched, product
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from saltwedge.storage.filesystem import task_filesystem

BATCH_ENTRIES = 10_000

_ENTRY_TYPES = (
    pa.string(),
    pa.string(),
    pa.bool_(),
    pa.int64(),
    pa.int64(),
    pa.string(),
)


class FileEntry(NamedTuple):
    """Metadata for a file or folder."""

    dataset: str
    raw_file: str
    is_folder: bool
    file_length: int | None = None
    modified_ns: int | None = None
    read_problem: str | None = None


def entry_schema() -> StructType:
    """Return the Spark schema for ``FileEntry`` rows."""
    return from_arrow_schema(as_batch([]).schema)


def as_batch(entries: Sequence[FileEntry]) -> pa.RecordBatch:
    """Convert entries to a single Arrow record batch."""
    return pa.RecordBatch.from_struct_array(
        pa.array(entries, pa.struct(zip(FileEntry._fields, _ENTRY_TYPES)))
    )


def to_record_batches(entries: Iterable[FileEntry]) -> Iterator[pa.RecordBatch]:
    """Lazily convert entries to Arrow record batches of up to ``BATCH_ENTRIES`` rows."""
    return map(as_batch, batched(entries, BATCH_ENTRIES))


def list_folder(
    dataset: str, folder: str, pattern: str, connections: dict
) -> Iterator[FileEntry]:
    """Yield a folder's subfolders and the files that match the pattern. A path to a file lists only that file.

    A name that is not valid UTF-8 cannot be opened later, so it is returned escaped and with a ``read_problem``.
    """
    filesystem, path = task_filesystem(folder, connections)
    prefix = folder.rstrip("/") + "/"
    try:
        path_info = filesystem.get_file_info(path)
        if path_info.is_file:
            entries = [_to_file_entry(dataset, folder, path_info)]
        elif isinstance(filesystem, fs.LocalFileSystem):
            entries = _list_mounted_entries(dataset, prefix, path, filesystem)
        else:
            child_infos = filesystem.get_file_info(fs.FileSelector(path))
            entries = (
                _to_file_entry(dataset, prefix + info.base_name, info)
                for info in child_infos
            )
        for entry in entries:
            name = entry.raw_file.rpartition("/")[2]
            if entry.is_folder or not name or fnmatchcase(name, pattern):
                yield entry
    except OSError as error:
        yield FileEntry(
            dataset, prefix, False, read_problem=f"folder cannot be listed: {error}"
        )


def _to_file_entry(dataset: str, raw_file: str, info: fs.FileInfo) -> FileEntry:
    return FileEntry(
        dataset, raw_file, info.type == fs.FileType.Directory, info.size, info.mtime_ns
    )


def _list_mounted_entries(
    dataset: str, prefix: str, path: str, filesystem: fs.FileSystem
) -> Iterator[FileEntry]:
    with os.scandir(path.encode()) as children:
        for child in children:
            name = child.name.decode(errors="backslashreplace")
            if name.encode() != child.name:
                raw_file = prefix + name + ("/" if child.is_dir() else "")
                yield FileEntry(
                    dataset, raw_file, False, read_problem="name is not UTF-8"
                )
            elif (
                info := filesystem.get_file_info(child.path.decode())
            ).type != fs.FileType.NotFound:
                yield _to_file_entry(dataset, prefix + name, info)


class FolderListingDataSource(DataSource):
    """Streaming source that emits a full listing of the folders, built on the executors, in every micro-batch.

    Spark's file source tracks all seen paths on the driver, skips some names, and never detects modified or
    deleted files. This source is stateless. Jobs compare each listing with a ledger that they commit together
    with their results, so a replayed batch just sees a more recent snapshot of the folders.

    Options are ``folders`` (a JSON mapping of dataset to path), ``recursive`` and ``shares`` (the number of
    partitions per folder tree).
    """

    @classmethod
    def name(cls) -> str:
        return "folder_listings"

    def schema(self) -> StructType:
        return entry_schema()

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        options = self.options
        return _FolderListingStreamReader(
            json.loads(options["folders"]),
            options["recursive"] == "true",
            int(options["shares"]),
        )


class _FolderListingStreamReader(DataSourceStreamReader):
    """Uses poll timestamps as offsets. Each partition walks one hash bucket of a folder's top-level entries."""

    def __init__(self, folders: dict[str, str], recursive: bool, shares: int):
        self.folders = folders
        self.recursive = recursive
        self.shares = shares

    def initialOffset(self) -> dict:
        return {"polled_ns": 0}

    def latestOffset(self) -> dict:
        return {"polled_ns": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition(partition_key)
            for partition_key in product(self.folders, range(self.shares))
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        (dataset, bucket), connections = partition.value, {}

        def walk(entries: Iterable[FileEntry]) -> Iterator[FileEntry]:
            for entry in entries:
                if not entry.is_folder:
                    yield entry
                elif self.recursive:
                    yield from walk(
                        list_folder(dataset, entry.raw_file, "*", connections)
                    )

        top_level = list_folder(dataset, self.folders[dataset], "*", connections)
        return to_record_batches(
            walk(
                entry
                for entry in top_level
                if zlib.crc32(entry.raw_file.encode()) % self.shares == bucket
            )
        )
