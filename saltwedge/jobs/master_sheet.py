"""Reconcile the manually maintained TN and DOC master sheet with new analyser results."""

from pyspark.sql import DataFrame, SparkSession

from saltwedge.jobs.publishing import side_by_side, write_tables
from saltwedge.operators import reconcile
from saltwedge.operators.calibration import unpivot_analytes, sample_results
from saltwedge.sources.analyser import read_analyser_exports
from saltwedge.sources.folders import scan_folder, scan_workbooks
from saltwedge.sources.master_sheet import read_master_folder, read_master_sheets
from saltwedge.storage.scratch import materialise, materialise_with_counts
from saltwedge.storage.store import Store


def reconcile_master(results: DataFrame, master: DataFrame, location: str) -> Store:
    """Publish ``paired_results``, ``filled_master`` and the ``value_counts`` before and after backfilling.

    ``results`` is the output of ``sample_results``. The source master sheet is not modified.
    """
    usable_results = materialise(reconcile.filter_usable_results(results))

    def write_backfill_tables() -> None:
        pairs = store.replace("paired_results", reconcile.pair_analytes(usable_results))
        store.replace("filled_master", reconcile.backfill_master(master, pairs))

    def write_value_counts() -> None:
        store.replace("value_counts", reconcile.backfill_counts(master, usable_results))

    with Store(master.sparkSession, location).transaction() as store:
        side_by_side(store.spark, write_backfill_tables, write_value_counts)
    return store


def reconcile_workbook(
    spark: SparkSession, lab_location: str, workbook_path: str, location: str
) -> Store:
    """Run ``reconcile_master`` on a master workbook and the TNDOC table written by ``build_lab_master``.

    Raises ``ValueError`` if the workbook has no usable sheet.
    """
    master, rejected = read_master_folder(spark, workbook_path)
    if rejection := rejected.first():
        raise ValueError(f"{rejection.file_path}: {rejection.problem}")
    return reconcile_master(
        unpivot_analytes(Store(spark, lab_location).read("TNDOC")), master, location
    )


def reconcile_files(exports: DataFrame, workbooks: DataFrame, location: str) -> Store:
    """Backfill the master sheets in ``workbooks`` from the analyser ``exports``. The source files are not modified.

    Publishes ``paired_results``, ``filled_master``, each workbook's ``value_counts`` before and after backfilling,
    and ``rejected_exports`` and ``rejected_workbooks`` with their rejection reasons.
    """
    spark = exports.sparkSession
    (injections, rejected_exports), (master, rejected_workbooks) = side_by_side(
        spark,
        lambda: read_analyser_exports(exports),
        lambda: read_master_sheets(workbooks),
    )
    usable_results = materialise(
        reconcile.filter_usable_results(sample_results(injections))
    )
    master, master_counts = materialise_with_counts(master)
    with Store(spark, location).transaction() as store:
        pairs = store.replace("paired_results", reconcile.pair_analytes(usable_results))
        filled_master = store.replace(
            "filled_master",
            reconcile.backfill_master(master, pairs),
            bucket_by=["file_path"],
            sort_by=["file_path", "entry_no"],
            expected_rows=master_counts["rows"],
        )
        value_counts = reconcile.workbook_counts(master, filled_master)
        reports = {
            "value_counts": value_counts,
            "rejected_exports": rejected_exports,
            "rejected_workbooks": rejected_workbooks,
        }
        write_tables(store, reports)
    return store


def reconcile_folders(
    spark: SparkSession, exports_path: str, workbooks_path: str, location: str
) -> Store:
    """Run ``reconcile_files`` on a folder of exports and either one master workbook or a folder tree of them."""
    return reconcile_files(
        scan_folder(spark, exports_path),
        scan_workbooks(spark, workbooks_path),
        location,
    )


def read_filled_sheet(store: Store, file_path: str) -> DataFrame:
    """Read one workbook's sheet as backfilled by ``reconcile_files``, in row order. Only its bucket is scanned."""
    return store.look_up("filled_master", "file_path", file_path).orderBy(
        "entry_no", "tn", "doc"
    )
