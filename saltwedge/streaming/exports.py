"""Incremental processing of ``export_files`` streams or their folder listings. Files must be complete on arrival."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saltwedge import schemas
from saltwedge.jobs.publishing import side_by_side
from saltwedge.operators.calibration import sample_results
from saltwedge.operators.frames import conform_to_schema
from saltwedge.operators.reconcile import (
    MASTER_COLUMNS,
    filter_usable_results,
    parse_master_numbers,
)
from saltwedge.skew.groups import first_per_key
from saltwedge.skew.joins import null_safe_join, prepare_lookup_table
from saltwedge.sources.analyser import filter_analyser_files, typed_injections
from saltwedge.sources.exports import parse_exports
from saltwedge.sources.folders import is_listing, with_contents
from saltwedge.sources.tables import create_small_dataframe
from saltwedge.storage.scratch import materialise_with_counts
from saltwedge.storage.store import Store
from saltwedge.streaming.sink import BatchHandler, start_stream

SAMPLE_RESULTS = "sample_results"
FILLED_MASTER = "filled_master"

_SOURCE_TYPE = (
    "struct<modified_at timestamp_ntz, raw_file string, curve_id string, conc double>"
)
_FILE_LOG_SCHEMA = {
    "raw_file": "string",
    "dataset": "string",
    "modified_at": "timestamp_ntz",
    "file_length": "bigint",
    "problem": "string",
}


def stream_export_results(
    files: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Append each analyser export's results to ``sample_results`` exactly once.

    ``sample_results_files`` logs every ingested export, with its ``problem`` if it was rejected. In a watched
    folder, a rejected file is retried when its modification time or size changes, e.g. when an empty file is written to.
    """

    def append_results(results: DataFrame, store: Store) -> None:
        store.append(SAMPLE_RESULTS, results.drop("modified_at"))

    return _start_export_stream(
        files, location, SAMPLE_RESULTS, append_results, interval
    )


def stream_master_backfill(
    files: DataFrame, master: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Backfill missing values in a copy of the master sheet from incoming exports; see ``filled_master``.

    The earliest result per sample is used, ordered by ``modified_at``, file and curve. A late-arriving older file
    therefore overwrites a value backfilled from a newer one, but the sheet's original values are never overwritten.
    ``filled_master_files`` logs every ingested export, with its ``problem`` if it was rejected.
    """
    with Store(master.sparkSession, location).transaction() as store:
        if FILLED_MASTER not in store:
            null_sources = {
                f"{name}_source": F.lit(None).cast(_SOURCE_TYPE)
                for name in MASTER_COLUMNS.values()
            }
            store.replace(
                FILLED_MASTER,
                parse_master_numbers(master).withColumns(null_sources),
                ["entry_no"],
            )
    return _start_export_stream(
        files, location, FILLED_MASTER, _backfill_master, interval
    )


def filled_master(store: Store) -> DataFrame:
    """Read the master sheet maintained by ``stream_master_backfill``, with the source file of each backfilled value."""
    master = store.read(FILLED_MASTER)
    for name in MASTER_COLUMNS.values():
        source = F.col(f"{name}_source")
        master = master.withColumns(
            {name: F.coalesce(name, source.conc), f"{name}_file": source.raw_file}
        ).drop(source)
    return master


def _start_export_stream(
    files: DataFrame,
    location: str,
    name: str,
    write_results: BatchHandler,
    interval: str | None,
) -> StreamingQuery:
    """Pass the results of new exports to ``write_results`` and log the files in ``<name>_files`` in the same commit."""
    log_table = f"{name}_files"

    def ingest_batch(batch: DataFrame, store: Store) -> None:
        file_log = (
            store.read(log_table)
            if log_table in store
            else create_small_dataframe(
                store.spark, [], schemas.to_ddl(_FILE_LOG_SCHEMA)
            )
        )
        if is_listing(batch):
            pending_files, counts = materialise_with_counts(
                _get_pending_files(batch, file_log)
            )
            if log_table in store and not counts["rows"]:
                return
            parsed = parse_exports(
                with_contents(pending_files), "dataset", "modified_at"
            )
        else:
            pending_files, parsed = _parse_new_files(batch, file_log)
        injections, rejected = typed_injections(parsed, "dataset", "modified_at")
        side_by_side(
            store.spark,
            lambda: write_results(
                sample_results(injections, "dataset", "modified_at"), store
            ),
            lambda: store.put(
                log_table,
                conform_to_schema(
                    pending_files.join(rejected, "raw_file", "left"), _FILE_LOG_SCHEMA
                ),
                ["raw_file"],
            ),
        )

    return start_stream(
        filter_analyser_files(files), location, name, ingest_batch, interval
    )


def _get_pending_files(listing: DataFrame, file_log: DataFrame) -> DataFrame:
    """Return new files and rejected files that have since changed. Retrying is safe: rejected files wrote no results."""
    file_version = F.struct("modified_at", "file_length")
    logged_files = file_log.select("raw_file", "problem", file_version.alias("noted"))
    is_pending = F.isnull("noted") | F.isnotnull("problem") & ~file_version.eqNullSafe(
        F.col("noted")
    )
    pending_files = (
        listing.join(logged_files, "raw_file", "left")
        .filter(is_pending)
        .select(*listing.columns)
    )
    return first_per_key(pending_files, ["raw_file"], ["dataset"])


def _parse_new_files(
    files: DataFrame, file_log: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return a deduplicated listing of the batch's files not yet in the log, and their ``parse_exports`` output."""
    # Files are identified by path only; the delivery ID just distinguishes duplicates within the batch.
    files_with_ids = files.withColumn("delivery", F.monotonically_increasing_id())
    parsed = parse_exports(files_with_ids, "dataset", "modified_at", "delivery")
    batch_files = parsed.filter("rows_before = 0").select(
        "raw_file", "dataset", "modified_at", "delivery"
    )
    unprocessed_files = batch_files.join(file_log, "raw_file", "left_anti")
    new_files = prepare_lookup_table(
        first_per_key(unprocessed_files, ["raw_file"], ["modified_at", "delivery"])
    )
    return new_files, parsed.join(
        new_files.select("raw_file", "delivery"), ["raw_file", "delivery"], "left_semi"
    )


def _backfill_master(results: DataFrame, store: Store) -> None:
    columns = list(MASTER_COLUMNS.values())
    source_expr = "struct(modified_at, raw_file, curve_id, conc)"
    candidates = (
        filter_usable_results(results, "modified_at", "curve_id")
        .groupBy("sample_id")
        .agg(
            *(
                F.expr(
                    f"min(IF(analyte = '{name.upper()}', {source_expr}, NULL)) AS {name}_offer"
                )
                for name in columns
            )
        )
    )
    earliest_sources = {
        f"{name}_source": f"IF({name} IS NULL, least({name}_source, {name}_offer), NULL)"
        for name in columns
    }
    updates = (
        null_safe_join(store.read(FILLED_MASTER), candidates, ["sample_id"])
        .filter(
            " OR ".join(
                f"NOT {column} <=> {expr}" for column, expr in earliest_sources.items()
            )
        )
        .withColumns(
            {column: F.expr(expr) for column, expr in earliest_sources.items()}
        )
    )
    store.put(FILLED_MASTER, updates, ["entry_no"])
