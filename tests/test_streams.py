"""Streaming jobs produce the same tables regardless of batching, input order, redelivery or restarts."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from saltwedge import schemas
from saltwedge.jobs.sync import read_ledger
from saltwedge.jobs.warehouse import MEASUREMENTS, STATIONS, clone_warehouse
from saltwedge.sources.folders import watch_datasets
from saltwedge.sources.tables import read_table, stream_table
from saltwedge.storage import filesystem
from saltwedge.storage.store import Store
from saltwedge.streaming import calibration, exports, measurements, workbooks
from tests.support import plain
from tests.support.tables import (
    make_arrow_table,
    assert_same_rows,
    run_reference_sql,
    read_stored_rows,
    write_files,
)


@pytest.fixture
def run_bumpily(spark, odd_dir, tmp_path, monkeypatch):
    """Return a runner that streams a table in three batches, injecting failures just before or after commits."""
    publish_text = filesystem.publish_text

    def fail_before_commit(*args):
        raise OSError("power cut")

    def fail_after_commit(*args):
        publish_text(*args)
        fail_before_commit()

    def run_with_failures(table_name, start_query, repeat_first_part=False):
        rows = read_stored_rows(odd_dir, table_name)
        input_dir = tmp_path / f"{table_name}.parquet"
        batches = [
            rows[0::3],
            rows[1::3],
            rows[2::3] + (rows[0::3] if repeat_first_part else []),
        ]
        input_dir.mkdir()

        def process_available_files():
            stream_df = stream_table(
                spark, str(tmp_path), table_name, files_per_batch=1
            )
            start_query(stream_df, str(tmp_path / "out")).awaitTermination()

        for batch_index, (batch, failing_commit) in enumerate(
            zip(batches, [fail_before_commit, fail_after_commit, fail_after_commit])
        ):
            pq.write_table(
                make_arrow_table(table_name, batch),
                input_dir / f"part-{batch_index}.parquet",
            )
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                patch.setattr(filesystem, "publish_text", failing_commit)
                process_available_files()
            if batch_index:
                process_available_files()
        return Store(spark, str(tmp_path / "out"))

    return run_with_failures


def test_monthly_means(run_bumpily, odd_dir):
    store = run_bumpily("measurements", measurements.stream_monthly_means)
    assert_same_rows(
        store.read(measurements.MONTHLY_STATISTICS),
        run_reference_sql("stream_monthly_means", odd_dir),
    )


def test_duplicate_alerts(run_bumpily, odd_dir):
    store = run_bumpily(
        "measurement_loads",
        measurements.stream_duplicate_alerts,
        repeat_first_part=True,
    )
    assert_same_rows(
        store.read(measurements.DUPLICATE_ALERTS),
        run_reference_sql("stream_duplicate_alerts", odd_dir),
    )


def test_calibration_monitor(run_bumpily, odd_dir):
    store = run_bumpily("injections", calibration.stream_calibration_monitor)
    assert_same_rows(
        store.read(calibration.CURVE_STATUS),
        run_reference_sql("stream_calibration_monitor", odd_dir),
    )


def test_warehouse_sync(spark, run_bumpily, odd_dir):
    def start_query(files_df, location):
        return workbooks.stream_warehouse_sync(
            files_df, read_table(spark, odd_dir, "header_aliases"), location
        )

    store = run_bumpily("workbooks", start_query, repeat_first_part=True)
    assert_same_rows(read_ledger(store).drop("problem"), plain.ledger(odd_dir))
    assert (
        read_ledger(store)
        .filter("(status = 'unreadable') = (problem IS NULL)")
        .isEmpty()
    )
    grid = plain.reference_survey_grid(read_stored_rows(odd_dir, "workbooks"))
    expected = list(plain.reference_deduplicated_measurements(odd_dir, grid).values())
    assert_same_rows(store.read(MEASUREMENTS).select(*schemas.MEASUREMENTS), expected)
    stations_df = store.read(STATIONS).selectExpr(
        *schemas.STATIONS, "'inserted' AS outcome"
    )
    assert_same_rows(
        stations_df,
        run_reference_sql("upsert_stations", odd_dir, cruise_sheets=grid, stations=[]),
    )


def test_export_results(run_bumpily, odd_dir):
    store = run_bumpily(
        "export_files", exports.stream_export_results, repeat_first_part=True
    )
    files = read_stored_rows(odd_dir, "export_files")
    assert_same_rows(
        store.read(exports.SAMPLE_RESULTS), plain.reference_sample_results(files)
    )
    processed_files = (
        store.read("sample_results_files").select("raw_file", "problem").collect()
    )
    assert len(processed_files) == sum(
        file["dataset"] in ("TNDOC", "DIC") for file in files
    )
    assert dict(processed_files)["DIC/empty.txt"] == "empty file"


def test_master_backfill(spark, run_bumpily, odd_dir, tmp_path):
    def start_query(files_df, location):
        return exports.stream_master_backfill(
            files_df, read_table(spark, odd_dir, "sample_master"), location
        )

    start_query(
        stream_table(spark, str(tmp_path), "export_files"), str(tmp_path / "out")
    ).awaitTermination()
    master_df = exports.filled_master(
        run_bumpily("export_files", start_query, repeat_first_part=True)
    )
    assert_same_rows(
        master_df.drop("station_id", "sample_date", "notes"),
        plain.reference_backfilled_master(odd_dir),
    )


def test_streams_new_files_from_watched_folders(spark, sample_dir, tmp_path):
    files = [
        file
        for file in read_stored_rows(sample_dir, "export_files")
        if file["dataset"] in ("TNDOC", "DIC")
    ]
    dataset_dirs = {dataset: str(tmp_path / dataset) for dataset in ("TNDOC", "DIC")}
    for new_files in (files[0::2], files[1::2]):
        write_files(
            tmp_path, {file["raw_file"]: file["file_bytes"] for file in new_files}
        )
        for file in new_files:
            os.utime(tmp_path / file["raw_file"], (0, file["modified_at"].timestamp()))
        exports.stream_export_results(
            watch_datasets(spark, dataset_dirs), str(tmp_path / "out")
        ).awaitTermination()
    expected = plain.reference_sample_results(
        [file | {"raw_file": f"file:{tmp_path / file['raw_file']}"} for file in files]
    )
    assert_same_rows(
        Store(spark, str(tmp_path / "out")).read(exports.SAMPLE_RESULTS), expected
    )
