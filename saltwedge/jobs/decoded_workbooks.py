"""Decode each survey workbook once and cache its rows in the store, keyed by content digest.

Unzipping and parsing XML is by far the most expensive part of a load. The cache holds the raw sheet cells,
so it stays valid when a workbook is renamed or copied, and when the aliases change.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwedge.operators.harmonise import ROLES
from saltwedge.skew.joins import JoinBatch, null_safe_join
from saltwedge.sources.folders import FILE_TOO_LARGE_ERROR, may_have_extension
from saltwedge.sources.parsers import select_file_contents
from saltwedge.sources.workbooks import parse_workbooks
from saltwedge.storage.scratch import materialise, materialise_as_parquet
from saltwedge.storage.store import Store

DECODED_TABLE = "decoded_workbooks"
# A file version is identified by its path and content digest.
VERSION_KEY = ["file_path", "digest"]

_GRID_COLUMNS = ["sheet_no", "sheet_name", "row_no", "cells"]


@dataclass(frozen=True)
class SurveyWorkbooks:
    """The ``rows`` of a set of workbook versions, plus the newly ``decoded`` rows to cache (one copy per digest)."""

    rows: DataFrame
    decoded: DataFrame

    @property
    def sheets(self) -> DataFrame:
        """The station and master sheets as a grid, with each workbook's ``digest``."""
        return _select_sheet_rows(self.rows)

    @property
    def unreadable(self) -> DataFrame:
        """The workbooks that could not be opened and the folders that could not be listed, with their ``problem``."""
        return self.rows.filter("problem IS NOT NULL").select("file_path", "problem")

    def remember(self, store: Store) -> None:
        """Append the newly decoded rows to the cache, within the store's open transaction."""
        expected_rows = 0 if DECODED_TABLE in store else self.rows.count()
        store.append(
            DECODED_TABLE,
            self.decoded,
            bucket_by=["digest"],
            expected_rows=expected_rows,
        )


def with_digest(files: DataFrame) -> DataFrame:
    """Filter ``files`` to workbooks and add a SHA-256 ``digest`` column, which is null for unreadable files."""
    metadata_columns = files.drop("file_bytes", "read_problem").columns
    workbooks = select_file_contents(
        files.filter(may_have_extension("file_path", ".xlsx")), *metadata_columns
    )
    # If a workbook is too large to read at once, hash its path, length and modification time instead.
    fingerprint = F.when(
        F.col("read_problem").startswith(FILE_TOO_LARGE_ERROR),
        F.to_json(F.struct(*metadata_columns)).cast("binary"),
    )
    return workbooks.withColumn(
        "digest", F.sha2(F.coalesce("file_bytes", fingerprint), 256)
    )


def open_surveys(files: DataFrame, store: Store) -> SurveyWorkbooks:
    """Load all workbooks in ``files``, decoding only those whose digest is not already cached."""
    workbooks = with_digest(files)
    if DECODED_TABLE in store:
        return open_versions(
            materialise(workbooks.select(*VERSION_KEY, "read_problem")),
            workbooks,
            store,
        )
    rows = _decode_workbooks(workbooks)
    return SurveyWorkbooks(
        rows,
        null_safe_join(
            rows, _deduplicate_by_digest(rows), VERSION_KEY, "left_semi"
        ).drop("file_path"),
    )


def open_versions(
    versions: DataFrame, workbooks: DataFrame, store: Store
) -> SurveyWorkbooks:
    """Load the given workbook versions, decoding cache misses from ``workbooks``.

    ``versions`` must include a ``read_problem`` column. ``workbooks`` is the output of ``with_digest``.
    """
    cache_misses = _deduplicate_by_digest(versions)
    cached_rows = None
    if DECODED_TABLE in store:
        cached_rows = _read_cached_rows(versions, store)
        cache_misses = null_safe_join(
            cache_misses,
            cached_rows.select("digest").distinct(),
            ["digest"],
            "left_anti",
        )
    decoded = _decode_versions(cache_misses, workbooks)

    # Newly decoded rows already have a file path, so avoid shuffling them. Only other versions (e.g. copies) need a join.
    decoded_versions = null_safe_join(
        versions, _distinct_versions(decoded), VERSION_KEY, "left_semi"
    ).dropDuplicates(VERSION_KEY)
    remaining = JoinBatch.of(versions.exceptAll(decoded_versions), ["digest"])
    reused_rows = remaining.narrow(decoded).drop("file_path")
    lookup = (
        reused_rows if cached_rows is None else reused_rows.unionByName(cached_rows)
    ).withColumn("is_found", F.lit(True))
    problem = F.coalesce(
        "problem",
        F.when(
            F.isnull("is_found"), F.nvl("read_problem", F.lit("changed while read"))
        ),
    )
    joined = null_safe_join(remaining.rows, lookup, ["digest"], "left").withColumn(
        "problem", problem
    )
    return SurveyWorkbooks(
        decoded.union(joined.select(*decoded.columns)), decoded.drop("file_path")
    )


def read_cached_sheets(versions: DataFrame, store: Store) -> DataFrame:
    """Return the ``SurveyWorkbooks.sheets`` grid for cached versions, without reading the source files."""
    return _select_sheet_rows(
        null_safe_join(
            _read_cached_rows(versions, store),
            versions.select(*VERSION_KEY),
            ["digest"],
        )
    )


def _read_cached_rows(versions: DataFrame, store: Store) -> DataFrame:
    digests = JoinBatch.of(versions.select("digest"), ["digest"])
    return digests.narrow(store.read(DECODED_TABLE, for_keys_of=digests.rows))


def _decode_versions(versions: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Decode the requested versions and return only their rows.

    The rows are shuffled only if other versions, such as an older one at the same path, must be filtered out.
    """
    # Filter by path first to avoid rereading the other files.
    requested = JoinBatch.of(versions, ["file_path"])
    decoded = _decode_workbooks(requested.narrow(workbooks))
    if null_safe_join(
        _distinct_versions(decoded), requested.rows, VERSION_KEY, "left_anti"
    ).isEmpty():
        return decoded
    return materialise_as_parquet(
        null_safe_join(decoded, requested.rows, VERSION_KEY, "left_semi")
    )


def _decode_workbooks(workbooks: DataFrame) -> DataFrame:
    return materialise_as_parquet(
        parse_workbooks(workbooks, _is_loaded_sheet, "digest")
    )


def _is_loaded_sheet(name: str) -> bool:
    return any(role in name.lower() for role in ROLES)


def _deduplicate_by_digest(versions: DataFrame) -> DataFrame:
    return (
        versions.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("file_path").alias("file_path"))
    )


def _distinct_versions(rows: DataFrame) -> DataFrame:
    return rows.select(*VERSION_KEY).distinct()


def _select_sheet_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("row_no IS NOT NULL").select(*VERSION_KEY, *_GRID_COLUMNS)
