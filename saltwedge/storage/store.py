"""A Parquet table store with atomic multi-table commits.

Plain Parquet has no transactions, so every write goes to a new folder, and a numbered commit file, written
last, lists the folders that make up each table. If a job fails before committing, the previous commit remains
current. Nothing is ever overwritten or deleted.

Tables with a timestamp in their key are partitioned by year and bucket; other tables can opt in to partitioning
(see ``BucketLayout``). Updates rewrite only the affected partitions (copy-on-write), so reads remain plain scans.
Unpartitioned keyed tables write only the changed rows, which supersede older rows with the same key (merge-on-read).
"""

import copy
import json
import logging
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from saltwedge.operators.frames import union_tables
from saltwedge.operators.wide_tables import WideTable
from saltwedge.skew.groups import first_per_key
from saltwedge.skew.joins import JoinBatch, upsert_rows
from saltwedge.storage import filesystem
from saltwedge.storage.layout import BucketLayout, choose_bucket_count

log = logging.getLogger(__name__)

# Tiered compaction: this many incremental writes are merged into one folder, and likewise at each higher tier.
# A stream that runs for years therefore keeps only a few dozen folders and rewrites each row only a few times.
MERGE_FACTOR = 8


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the store after this one had opened it."""


@dataclass(frozen=True)
class _TableMetadata:
    schema: dict
    keys: list[str]
    folders: list[str]
    additions: int = 0
    layout: BucketLayout | None = None
    # Maps each written partition to its folders. Any rows of other partitions are in ``folders``.
    partitions: dict[str, list[str]] = field(default_factory=dict)
    # Upper bound on the row count of a partitioned table.
    most_rows: int = 0

    @classmethod
    def from_json(cls, entry: dict) -> Self:
        return cls(
            **entry | {"layout": entry["layout"] and BucketLayout(**entry["layout"])}
        )


def _resolve_layout(
    schema: StructType,
    keys: Sequence[str],
    bucket_by: Sequence[str],
    sort_by: Sequence[str],
) -> BucketLayout | None:
    """Resolve the layout. By default, only tables with a timestamp key are bucketed, by first key and timestamp."""
    time_column = next(
        (
            name
            for name in bucket_by or keys
            if schema[name].dataType.typeName() == "timestamp_ntz"
        ),
        None,
    )
    if not (bucket_by or time_column):
        return None
    return BucketLayout(
        list(bucket_by or dict.fromkeys([keys[0], time_column])),
        time_column,
        list(sort_by or keys or bucket_by),
    )


def _count_folders_to_compact(write_no: int) -> int:
    """Return how many trailing folders the n-th incremental write compacts: ``MERGE_FACTOR - 1`` per full tier."""
    return (
        0
        if write_no % MERGE_FACTOR
        else MERGE_FACTOR - 1 + _count_folders_to_compact(write_no // MERGE_FACTOR)
    )


class Store:
    """A snapshot of the tables at a location when it was opened, plus the writes made through this instance."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = filesystem.qualify_path(spark, location)
        self.version = self._latest_version()
        commit_json = (
            filesystem.read_text(spark, self._commit_path(self.version))
            if self.version
            else "{}"
        )
        self._tables = {
            name: _TableMetadata.from_json(table)
            for name, table in json.loads(commit_json).items()
        }
        self._in_transaction = False

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def table_names(self) -> list[str]:
        """All table names in ascending order."""
        return sorted(self._tables)

    def read(self, name: str, for_keys_of: DataFrame | None = None) -> DataFrame:
        """Read a table. Later commits do not affect the returned DataFrame.

        With ``for_keys_of``, the scan is pruned to the partitions that the given batch's rows map to.
        """
        if name not in self:
            raise KeyError(
                f"no table {name!r} in {self.location}; it has {self.table_names}"
            )
        table = self._tables[name]
        if not table.layout:
            return self._unpartitioned(table)
        requested_paths = (
            None if for_keys_of is None else table.layout.partitions_of(for_keys_of)
        )
        return union_tables(self._partitions(table, requested_paths))

    def look_up(self, name: str, column: str, value: str) -> DataFrame:
        """Return rows where ``column`` equals ``value``, scanning one bucket of a table bucketed by ``column``."""
        probe_df = self.spark.range(0, 1, numPartitions=1).select(
            F.lit(value).alias(column)
        )
        return self.read(name, for_keys_of=probe_df).filter(F.col(column) == value)

    def schema(self, name: str) -> StructType:
        """Return a table's schema from its metadata, without listing any files."""
        return StructType.fromJson(self._tables[name].schema)

    def snapshot(self) -> Self:
        """Return a snapshot of the current tables for reading. Later writes through this instance do not affect it."""
        store_copy = copy.copy(self)
        store_copy._tables, store_copy._in_transaction = dict(self._tables), False
        return store_copy

    @contextmanager
    def transaction(self) -> Iterator["Store"]:
        """Commit all writes in the block atomically, or roll them back if it raises."""
        previous_tables = dict(self._tables)
        self._in_transaction = True
        try:
            yield self
            if self._tables != previous_tables:
                self._commit()
        except BaseException:
            self._tables = previous_tables
            raise
        finally:
            self._in_transaction = False

    def replace(
        self,
        name: str,
        rows: DataFrame | WideTable,
        keys: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        expected_rows: int | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written data. Rows must be unique on ``keys``, if given.

        The bucket count is based on ``expected_rows``, defaulting to the table's previous size. If it turns out
        to be too low, the table is rewritten with more buckets.
        """
        table = _TableMetadata(
            rows.schema.jsonValue(),
            list(keys),
            [],
            layout=_resolve_layout(rows.schema, keys, bucket_by, sort_by),
        )
        if table.layout:
            if expected_rows is None:
                expected_rows = self._tables[name].most_rows if name in self else 0
            self._tables[name] = self._laid_out(
                name, table, rows, choose_bucket_count(self.spark, expected_rows)
            )
            self._add_buckets_if_due(name)
        else:
            groups = rows.groups if isinstance(rows, WideTable) else [rows]
            self._tables[name] = replace(
                table, folders=[self._write(name, group) for group in groups]
            )
        return self.read(name)

    def append(
        self,
        name: str,
        rows: DataFrame,
        bucket_by: Sequence[str] = (),
        expected_rows: int = 0,
    ) -> None:
        """Append rows to an unkeyed table, creating it with ``replace`` if it does not exist."""
        if name in self:
            self.put(name, rows, keys=())
        else:
            self.replace(name, rows, bucket_by=bucket_by, expected_rows=expected_rows)

    def put(self, name: str, rows: DataFrame | JoinBatch, keys: Sequence[str]) -> None:
        """Upsert complete rows, which must be unique on ``keys``. Creates the table if it does not exist."""
        updates_df = rows.rows if isinstance(rows, JoinBatch) else rows
        if name not in self:
            self.replace(
                name,
                updates_df,
                keys,
                expected_rows=rows.count if isinstance(rows, JoinBatch) else None,
            )
            return
        table = self._tables[name]
        if table.keys != list(keys):
            raise ValueError(
                f"table {name!r} has the key {table.keys}, not {list(keys)}"
            )
        if table.layout:
            self._put_in_partitions(name, JoinBatch.of(rows, keys))
        else:
            retained_count = len(table.folders) - _count_folders_to_compact(
                table.additions + 1
            )
            merged_df = self._newest(
                table,
                table.folders[retained_count:],
                updates_df.to(self.schema(name).toNullable()),
            )
            folders = [*table.folders[:retained_count], self._write(name, merged_df)]
            self._tables[name] = replace(
                table, folders=folders, additions=table.additions + 1
            )

    def clone(self, name: str, path: str, keys: Sequence[str]) -> None:
        """Create a keyed table as a shallow (zero-copy) clone of existing Parquet data.

        The source is read in place and never modified. It must remain unchanged until ``compact`` has run.
        """
        self._require_transaction()
        path = filesystem.qualify_path(self.spark, path)
        source_df = self.spark.read.parquet(filesystem.escape_glob(path))
        table = _TableMetadata(source_df.schema.jsonValue(), list(keys), [path])
        if layout := _resolve_layout(source_df.schema, keys, (), ()):
            row_count = source_df.count()
            table = replace(
                table,
                layout=replace(
                    layout, buckets=choose_bucket_count(self.spark, row_count)
                ),
                most_rows=row_count,
            )
        self._tables[name] = table

    def extend(self, name: str, columns: Sequence[StructField]) -> None:
        """Evolve a table's schema with new columns or struct fields, which are null in existing rows."""
        self._require_transaction()
        columns_by_name = {
            column.name: column for column in (*self.schema(name), *columns)
        }
        self._tables[name] = replace(
            self._tables[name],
            schema=StructType(list(columns_by_name.values())).jsonValue(),
        )

    def compact(self, name: str) -> str:
        """Rewrite a table as one folder of plain Parquet, which any tool can read, and return its path."""
        table = self._tables[name]
        layout_args = (
            (table.layout.bucket_by, table.layout.sort_by) if table.layout else ()
        )
        compacted_df = self.replace(name, self.read(name), table.keys, *layout_args)
        table = self._tables[name]
        folders = table.folders or [
            dirs[0].removesuffix(f"/{path}") for path, dirs in table.partitions.items()
        ]
        return self._absolute(
            folders[0] if folders else self._write(name, compacted_df)
        )

    def _put_in_partitions(self, name: str, batch: JoinBatch) -> None:
        """Rewrite the batch's partitions. For unkeyed tables, append a folder to each until compaction is due."""
        table = self._tables[name]
        if not (row_counts := table.layout.partitions_of(batch.rows)):
            return
        rewrite_paths = {
            path
            for path in row_counts
            if table.keys or len(table.partitions.get(path, ())) >= MERGE_FACTOR
        }
        existing_dfs = self._partitions(table, rewrite_paths)
        partitioned_df, *cloned_dfs = (
            map(batch.remove_from, existing_dfs) if table.keys else existing_dfs
        )
        unpartitioned_df = union_tables(
            [batch.rows.to(self.schema(name).toNullable()), *cloned_dfs]
        )
        written, _ = self._write_partitions(
            name, table.layout, unpartitioned_df, partitioned_df
        )
        retained = {
            path: folders
            for path, folders in table.partitions.items()
            if path not in rewrite_paths
        }
        partitions = retained | {
            path: [*retained.get(path, ()), *folders]
            for path, folders in written.items()
        }
        self._tables[name] = replace(
            table,
            partitions=partitions,
            most_rows=table.most_rows + sum(row_counts.values()),
        )
        self._add_buckets_if_due(name)

    def _add_buckets_if_due(self, name: str) -> None:
        """Rebucket a table that needs more buckets. The count at least doubles each time, so rewrites are rare."""
        table = self._tables[name]
        if choose_bucket_count(self.spark, table.most_rows) > table.layout.buckets:
            df = self.read(name)
            table = replace(table, most_rows=df.count())
            buckets = choose_bucket_count(self.spark, table.most_rows)
            self._tables[name] = (
                self._laid_out(name, table, df, buckets)
                if buckets > table.layout.buckets
                else table
            )

    def _laid_out(
        self, name: str, table: _TableMetadata, rows: DataFrame, buckets: int
    ) -> _TableMetadata:
        layout = replace(table.layout, buckets=buckets)
        partitions, row_count = self._write_partitions(name, layout, rows)
        return replace(
            table, folders=[], layout=layout, partitions=partitions, most_rows=row_count
        )

    def _partitions(
        self, table: _TableMetadata, requested_paths: Collection[str] | None
    ) -> list[DataFrame]:
        """Read the requested partitions (all if ``None``): partitioned rows, then any still in a clone's source."""
        stored_paths = (
            table.partitions.keys()
            if requested_paths is None
            else table.partitions.keys() & requested_paths
        )
        partitioned_df = self._scan(
            table,
            *(
                folder
                for path in sorted(stored_paths)
                for folder in table.partitions[path]
            ),
        )
        if not table.folders:
            return [partitioned_df]
        partition = table.layout.partition()
        clone_filter = (
            ~partition.isin(*stored_paths)
            if requested_paths is None
            else partition.isin(set(requested_paths) - stored_paths)
        )
        return [partitioned_df, self._unpartitioned(table).filter(clone_filter)]

    def _unpartitioned(self, table: _TableMetadata) -> DataFrame:
        if not table.keys or len(table.folders) <= 1:
            return self._scan(table, *table.folders)
        return upsert_rows(
            self._scan(table, table.folders[0]),
            self._newest(table, table.folders[1:]),
            table.keys,
        )

    def _newest(
        self, table: _TableMetadata, folders: list[str], *pending_dfs: DataFrame
    ) -> DataFrame:
        """Union ``folders`` with the newer ``pending_dfs``. For keyed tables, keep only the latest row per key."""
        dfs = [
            *pending_dfs,
            *(self._scan(table, folder) for folder in reversed(folders)),
        ]
        if len(dfs) == 1 or not table.keys:
            return union_tables(dfs)
        versioned_df = union_tables(
            df.withColumn("_age", F.lit(age)) for age, df in enumerate(dfs)
        )
        return first_per_key(versioned_df, table.keys, ["_age"]).drop("_age")

    def _scan(self, table: _TableMetadata, *folders: str) -> DataFrame:
        paths = [filesystem.escape_glob(self._absolute(folder)) for folder in folders]
        schema = StructType.fromJson(table.schema)
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write_partitions(
        self,
        name: str,
        layout: BucketLayout,
        unpartitioned_df: DataFrame,
        *partitioned_dfs: DataFrame,
    ) -> tuple[dict[str, list[str]], int]:
        """Write partitions and return their folders and the total row count.

        ``partitioned_dfs`` are read from existing partitions and need no shuffle. ``unpartitioned_df`` is rebalanced
        by the partition columns, since otherwise every task would write a small file to each partition.
        """
        partition_columns = layout.levels()
        observation = Observation()
        unpartitioned_df, *partitioned_dfs = (
            df.withColumns(partition_columns)
            for df in (unpartitioned_df, *partitioned_dfs)
        )
        rebalanced_df = (
            unpartitioned_df.hint("rebalance", *partition_columns)
            if layout.time or layout.buckets > 1
            else unpartitioned_df
        )
        output_df = union_tables([rebalanced_df, *partitioned_dfs]).observe(
            observation, F.count("*").alias("rows")
        )
        folder, paths = self._write(
            name,
            output_df.sortWithinPartitions(*partition_columns, *layout.sort_by),
            *partition_columns,
        ), [""]
        for column in partition_columns:
            children = {
                path: filesystem.list_child_names(
                    self.spark, self._absolute(folder) + path
                )
                for path in paths
            }
            paths = [
                f"{path}/{child}"
                for path in paths
                for child in children[path]
                if child.startswith(column)
            ]
        return {path[1:]: [folder + path] for path in paths}, observation.get["rows"]

    def _write(self, name: str, rows: DataFrame, *partition_by: str) -> str:
        self._require_transaction()
        folder = f"{name}/v{self.version + 1}-{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(self._absolute(folder))
        return folder

    def _absolute(self, folder: str) -> str:
        return folder if ":/" in folder else f"{self.location}/{folder}"

    def _require_transaction(self) -> None:
        if not self._in_transaction:
            raise RuntimeError("write inside 'with store.transaction():'")

    def _commit(self) -> None:
        commit_json = json.dumps(
            {name: asdict(table) for name, table in self._tables.items()}
        )
        try:
            filesystem.publish_text(
                self.spark, self._commit_path(self.version + 1), commit_json
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.location} changed meanwhile; run the job again"
            ) from error
        self.version += 1
        log.info(
            "Published version %d of %s: %s",
            self.version,
            self.location,
            ", ".join(self.table_names),
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.location}/_commits/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest commit version by exponential search, which relies on versions being contiguous."""
        version, step = 0, 1
        while step:
            if filesystem.exists(self.spark, self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version
