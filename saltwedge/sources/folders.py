"""Read folders into DataFrames with one row per file: its path, modification time and content.

Spark's built-in file sources skip names starting with '_' or '.', treat folders like ``rev=2`` as partitions,
drop empty files and fail on very large ones. All of these occur in laboratory data, so this module implements
its own listing and reading on the executors.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saltwedge.operators.frames import union_tables
from saltwedge.skew.ordering import with_exclusive_prefix_sum
from saltwedge.skew.partitions import fan_out
from saltwedge.sources.listings import (
    FileEntry,
    FolderListingDataSource,
    as_batch,
    to_record_batches,
    entry_schema,
    list_folder,
)
from saltwedge.storage.filesystem import exists, qualify_path, task_filesystem
from saltwedge.storage.scratch import materialise, materialise_with_counts

# Spark cannot store a 2 GiB value, so files above this limit are not read whole. The setting below can lower it.
MAX_FILE_BYTES = 2_000_000_000
MAX_FILE_BYTES_SETTING = "spark.sql.sources.binaryFile.maxLength"
FILE_TOO_LARGE_ERROR = "file too large"
# Any other read error may be transient, so it fails the task and lets Spark retry.
NON_RETRYABLE_ERRORS = (FileNotFoundError, PermissionError)

_TASK_BYTES = 64 << 20
# Opening a file takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 256 << 10


def scan_datasets(
    spark: SparkSession,
    folders: Mapping[str, str],
    pattern: str = "*",
    recursive: bool = False,
) -> DataFrame:
    """Scan instrument folders or single files, given as a dataset-to-path mapping, into an ``export_files`` table.

    Returns one row per file whose name matches the pattern; see ``with_contents``. A folder that is missing or
    cannot be listed also produces a row, with a ``read_problem`` and a path ending in '/'.
    """
    roots = as_batch(
        [
            FileEntry(dataset, qualify_path(spark, path), True)
            for dataset, path in folders.items()
        ]
    )
    return with_contents(
        _to_listing(
            _list_files(spark.createDataFrame(pa.table(roots)), pattern, recursive)
        )
    )


def scan_folder(
    spark: SparkSession, path: str, pattern: str = "*", recursive: bool = False
) -> DataFrame:
    """Run ``scan_datasets`` on one folder or file and drop ``dataset``. Raises ``ValueError`` for a missing path."""
    if not exists(spark, path):
        raise ValueError(f"no such file or folder: {path}")
    return scan_datasets(spark, {"": path}, pattern, recursive).drop("dataset")


def scan_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Recursively scan a folder for ``.xlsx`` files and return them as a ``workbooks`` table."""
    return scan_folder(spark, root, "*.xlsx", recursive=True).withColumnRenamed(
        "raw_file", "file_path"
    )


def watch_datasets(
    spark: SparkSession,
    folders: Mapping[str, str],
    recursive: bool = False,
    quiet_seconds: float = 0,
) -> DataFrame:
    """Return a stream in which each micro-batch lists all files in the folders, regardless of name, size or age.

    The stream holds metadata only; jobs call ``with_contents`` on the files they have not yet processed. Files
    must be moved into the folder atomically. For instruments that write in place, ``quiet_seconds`` excludes a
    file until it has been unmodified for that long.
    """
    spark.dataSource.register(FolderListingDataSource)
    reader = spark.readStream.format(FolderListingDataSource.name()).options(
        folders=json.dumps(
            {dataset: qualify_path(spark, path) for dataset, path in folders.items()}
        ),
        recursive=recursive,
        shares=spark.sparkContext.defaultParallelism if recursive else 1,
    )
    age_seconds = F.expr(
        "abs(unix_micros(current_timestamp()) - modified_ns DIV 1000) / 1e6"
    )
    return _to_listing(
        reader.load().filter(age_seconds.isNull() | (age_seconds >= quiet_seconds))
    )


def watch_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Stream recursive listings of all files under a folder, keyed by ``file_path``. See ``watch_datasets``."""
    return (
        watch_datasets(spark, {"": root}, recursive=True)
        .drop("dataset")
        .withColumnRenamed("raw_file", "file_path")
    )


def is_listing(files: DataFrame) -> bool:
    """Return whether a table of files holds only metadata, with no ``file_bytes`` column."""
    return "file_bytes" not in files.columns


def with_contents(listing: DataFrame, path_column: str = "raw_file") -> DataFrame:
    """Add a ``file_bytes`` column that is read lazily, and only for the rows needed downstream.

    Sets ``read_problem`` if a file is missing, access is denied or it is too large for a single value. The export
    and workbook readers handle oversized files by reading them in parts.
    """
    limit = max_file_bytes(listing.sparkSession)
    size_error = F.format_string(
        f"{FILE_TOO_LARGE_ERROR}: %d bytes, and the limit is {limit}", "file_length"
    )
    error = F.coalesce("read_problem", F.when(F.col("file_length") > limit, size_error))
    result = F.arrow_udf(_read_files, "content binary, problem string")(
        F.when(error.isNull(), F.col(path_column))
    )
    balanced = repartition_by_bytes(
        listing, F.when(error.isNull(), F.col("file_length")), [path_column]
    )
    return balanced.withColumns(
        {
            "file_bytes": result["content"],
            "read_problem": F.coalesce(error, result["problem"]),
        }
    )


def max_file_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a file that can be read whole."""
    return min(int(spark.conf.get(MAX_FILE_BYTES_SETTING)), MAX_FILE_BYTES)


def may_have_extension(path_column: str, extension: str) -> Column:
    """Return whether a path has the extension, or is an unlistable folder that could contain such files."""
    return F.col(path_column).endswith(extension) | F.col(path_column).endswith("/")


def repartition_by_bytes(
    df: DataFrame, size: Column, order: Sequence[str]
) -> DataFrame:
    """Repartition by cumulative ``size`` in bytes, so that each task reads up to 64 MB plus at most one more row."""
    bucketed = with_exclusive_prefix_sum(
        df, "_before", F.coalesce(size, F.lit(0)) + _FILE_OPEN_COST_BYTES, order
    )
    bucketed = materialise(
        bucketed.withColumn("_task", F.expr(f"int(_before DIV {_TASK_BYTES})"))
    )
    return bucketed.repartitionById(
        (bucketed.agg(F.max("_task")).first()[0] or 0) + 1, "_task"
    ).drop("_before", "_task")


def _to_listing(entries: DataFrame) -> DataFrame:
    modified_at = (
        "CAST(timestamp_micros(modified_ns DIV 1000) AS timestamp_ntz) AS modified_at"
    )
    return entries.selectExpr(
        "raw_file", "dataset", modified_at, "file_length", "read_problem"
    )


def _list_files(folders: DataFrame, pattern: str, recursive: bool) -> DataFrame:
    """List files breadth-first, processing all folders at each level in parallel."""
    files_by_level = []
    while True:
        entries = fan_out(folders, "raw_file").mapInArrow(
            partial(_list_folders, pattern=pattern), entry_schema()
        )
        entries, counts = materialise_with_counts(entries, folders=F.col("is_folder"))
        files_by_level.append(entries.filter("NOT is_folder"))
        if not (recursive and counts["folders"]):
            return union_tables(files_by_level)
        folders = entries.filter("is_folder")


def _list_folders(
    batches: Iterator[pa.RecordBatch], pattern: str
) -> Iterator[pa.RecordBatch]:
    connections = {}
    for folder in (row for batch in batches for row in batch.to_pylist()):
        yield from to_record_batches(
            list_folder(folder["dataset"], folder["raw_file"], pattern, connections)
        )


def _read_files(paths: pa.Array) -> pa.Array:
    connections = {}

    def read_file(raw_file: str) -> tuple[bytes | None, str | None]:
        filesystem, path = task_filesystem(raw_file, connections)
        try:
            with filesystem.open_input_file(path) as file:
                return file.read(), None
        except NON_RETRYABLE_ERRORS as error:
            return None, f"{type(error).__name__}: {error}"

    contents = [read_file(path) if path else (None, None) for path in paths.to_pylist()]
    return pa.array(
        contents, pa.struct({"content": pa.binary(), "problem": pa.string()})
    )
