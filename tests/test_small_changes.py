"""Incremental updates and selective reads on large tables require little I/O and shuffle."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from saltwedge import schemas
from saltwedge.jobs import exploration, master_sheet, reports, sync, warehouse
from saltwedge.jobs.upsert import upsert
from saltwedge.jobs.warehouse import MEASUREMENTS
from saltwedge.operators import changes, frames
from saltwedge.schemas import MEASUREMENT_KEY
from saltwedge.skew import bloom, joins
from saltwedge.sources.aliases import default_aliases
from saltwedge.sources.tables import read_injections, read_table
from saltwedge.storage import store as store_module
from saltwedge.storage.layout import BUCKET_ROWS_SETTING
from saltwedge.storage.store import Store
from tests.support.files import workbook_bytes
from tests.support.plans import executed_plans, work_done
from tests.support.tables import (
    assert_same_rows,
    make_df,
    list_paths,
    settings,
    run_reference_sql,
)


def make_measurements_df(spark, count):
    """Generate measurements spanning two years, with a third of the rows at station PIER."""
    df = spark.range(0, count, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, 'PIER', string(id % 200)) AS station_id",
        f"TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(0, 0, 0, id * (63000000 DIV {count})) AS sampled_at",
        "'S' AS layer",
        "7D AS ph",
        "sha2(string(id), 256) AS notes",
    )
    return frames.conform_to_schema(df, schemas.MEASUREMENTS)


def with_load_columns(df, load_id=1):
    return df.withColumns(
        {"load_id": F.lit(load_id), "row_no": F.xxhash64(*MEASUREMENT_KEY)}
    )


def folders(df):
    return {file.rpartition("/")[0] for file in df.inputFiles()}


def count_writes_and_buckets(table_dir):
    """Return the number of writes and distinct buckets in a table directory."""
    return len(list(table_dir.iterdir())), len(
        {path.name for path in table_dir.rglob("partition_bucket=*")}
    )


@pytest.fixture
def small_buckets(spark):
    with settings(spark, {BUCKET_ROWS_SETTING: "400"}):
        yield


@pytest.mark.parametrize("is_cloned", [False, True])
def test_updating_one_row_of_skewed_station_rewrites_one_bucket(
    spark, tmp_path, small_buckets, is_cloned
):
    make_measurements_df(spark, 3000).write.parquet(
        str(tmp_path / "measurements.parquet")
    )
    store = warehouse.clone_warehouse(
        spark, str(tmp_path), str(tmp_path / "store"), MEASUREMENTS
    )
    if not is_cloned:
        with store.transaction():
            store.compact(MEASUREMENTS)
        assert len(folders(store.read(MEASUREMENTS))) == 2 * 8

    paths_before = set(list_paths(tmp_path / "store" / MEASUREMENTS))
    correction = {
        "load_id": 1,
        "row_no": 1,
        "station_id": "PIER",
        "sampled_at": datetime(2020, 1, 1),
        "ph": 8.0,
    }
    result = warehouse.upsert_measurements(
        make_df(spark, "measurement_loads", [correction]), store
    ).upserts[MEASUREMENTS]
    new_files = [
        path
        for path in set(list_paths(tmp_path / "store" / MEASUREMENTS)) - paths_before
        if path.suffix == ".parquet"
    ]
    assert len({path.parent for path in new_files}) == 1
    assert (
        100
        < sum(pq.read_metadata(path).num_rows for path in new_files)
        < 1.5 * 3000 / 16
    )
    assert (result.updated, dict(result.table.groupBy("ph").count().collect())) == (
        1,
        {7: 2999, 8: 1},
    )


def test_newer_load_with_unchanged_values_writes_nothing(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    df = make_measurements_df(spark, 50)
    warehouse.upsert_measurements(with_load_columns(df), store)
    paths_before = list_paths(tmp_path)
    with work_done(spark) as metrics:
        result = warehouse.upsert_measurements(
            with_load_columns(df, load_id=2), store
        ).upserts[MEASUREMENTS]
    assert (result.unchanged, metrics["rows_written"], list_paths(tmp_path)) == (
        50,
        0,
        paths_before,
    )


def test_initial_bulk_load_is_bucketed_in_one_write(spark, tmp_path, small_buckets):
    warehouse.upsert_measurements(
        with_load_columns(make_measurements_df(spark, 1500)),
        Store(spark, str(tmp_path)),
    )
    assert [
        count_writes_and_buckets(tmp_path / name)
        for name in (MEASUREMENTS, warehouse.MEASUREMENT_LINEAGE)
    ] == [(1, 4)] * 2


@pytest.mark.parametrize("is_synced", [False, True])
def test_initial_workbook_load_is_bucketed_in_one_write(
    spark, tmp_path, small_buckets, is_synced
):
    def make_workbook(station):
        rows = ([f"{station}-{i}", "2020-06-01", "9:00"] for i in range(40))
        return workbook_bytes({"Master": [["Station", "Date", "Time (local)"], *rows]})

    workbooks_df = make_df(
        spark,
        "workbooks",
        ({"file_path": f"{i}.xlsx", "file_bytes": make_workbook(i)} for i in range(30)),
    )
    store = Store(spark, str(tmp_path))
    table_names = [MEASUREMENTS, "decoded_workbooks"]
    if is_synced:
        with store.transaction():
            sync.sync_workbooks(workbooks_df, store, default_aliases(spark))
        table_names.append("measurement_offers")
    else:
        warehouse.load_workbooks(workbooks_df, default_aliases(spark), store)
    for name in table_names:
        write_count, bucket_count = count_writes_and_buckets(tmp_path / name)
        assert write_count == 1 < bucket_count, name
    assert store.read(MEASUREMENTS).count() == 1200


def test_growing_table_is_rebucketed_without_data_loss(spark, tmp_path, small_buckets):
    df = make_measurements_df(spark, 1500).select(*MEASUREMENT_KEY, "ph")
    bucket_counts = []
    for predicate in (
        "station_id LIKE '2%'",
        "station_id LIKE '2%'",
        "station_id = 'PIER'",
        "true",
    ):
        with Store(spark, str(tmp_path)).transaction() as store:
            store.put(MEASUREMENTS, df.filter(predicate), MEASUREMENT_KEY)
        bucket_counts.append(len(folders(store.read(MEASUREMENTS))) // 2)
    assert bucket_counts == [1, 1, 2, 4]
    assert_same_rows(Store(spark, str(tmp_path)).read(MEASUREMENTS), df)


def test_append_compacts_bucket_only_when_merge_factor_is_exceeded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGE_FACTOR", 2)
    folder_counts = []
    for i in range(4):
        with Store(spark, str(tmp_path)).transaction() as store:
            store.append(
                "log",
                spark.sql(f"SELECT 'a' AS name, {i // 2} AS value"),
                bucket_by=["name"],
            )
        folder_counts.append(len(folders(store.read("log"))))
    assert folder_counts == [1, 2, 1, 2]
    assert sorted(row.value for row in store.look_up("log", "name", "a").collect()) == [
        0,
        0,
        1,
        1,
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    table_df = spark.range(200_000).selectExpr(
        "id", "IF(id % 7 = 0, NULL, string(id % 5)) AS `odd.name`"
    )
    batch_df = table_df.filter("id % 10 = 0").withColumn("id", F.col("id").cast("int"))
    candidates_df, unmatched_df = bloom.split_by_bloom_filter(
        table_df, batch_df, table_df.columns, 20_000
    )
    assert candidates_df.filter("id % 10 = 0").count() == 20_000
    assert 200_000 - unmatched_df.count() == candidates_df.count() < 20_500


def test_large_batch_shuffle_size_does_not_grow_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    shuffle_bytes = []
    for row_count in (5_000, 100_000):
        loads_df = with_load_columns(
            make_measurements_df(spark, row_count).limit(1000)
        ).withColumn("ph", F.lit(8.0))
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), work_done(
            spark
        ) as metrics:
            changed_rows = changes.detect_changes(
                loads_df, make_measurements_df(spark, row_count)
            ).collect()
        assert [(row.outcome, row.changed_columns) for row in changed_rows] == [
            ("changed", ["ph"])
        ] * 1000
        shuffle_bytes.append(metrics["bytes_shuffled"])
    assert 0 < shuffle_bytes[1] < 1.2 * shuffle_bytes[0]


def test_large_batch_rewrites_partitions_without_shuffling_them(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    df = make_measurements_df(spark, 50_000).select(*MEASUREMENT_KEY, "ph")
    with Store(spark, str(tmp_path)).transaction() as store:
        store.replace(MEASUREMENTS, df, MEASUREMENT_KEY)
        batch_df = df.filter("station_id = '1'").withColumn("ph", F.lit(8.0))
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), work_done(
            spark
        ) as metrics:
            result = upsert(store, MEASUREMENTS, batch_df, MEASUREMENT_KEY)
    assert (result.updated, metrics["rows_written"]) == (167, 50_000) and metrics[
        "rows_shuffled"
    ] < 2000


def test_batches_over_byte_limit_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    df = spark.range(10).selectExpr(
        "id", "repeat('x', 101) AS text", "array_repeat(id, 100) AS numbers"
    )
    assert [joins.JoinBatch.of(df, [name]).is_small for name in df.columns] == [
        True,
        False,
        False,
    ]


def test_unmapped_column_trend_uses_nested_schema_pruning(spark, tmp_path, monkeypatch):
    def load_workbook(header, *rows):
        workbook = workbook_bytes(
            {"Master": [["Station", "Date", "Time (local)", *header], *rows]}
        )
        workbooks_df = make_df(
            spark, "workbooks", [{"file_path": "a.xlsx", "file_bytes": workbook}]
        )
        warehouse.load_workbooks(workbooks_df, default_aliases(spark), store)
        return store.read(MEASUREMENTS)

    monkeypatch.setattr(frames, "MAX_TYPED_EXTRAS", 2)
    store = Store(spark, str(tmp_path / "store"))
    years = range(2010, 2016)
    load_workbook(
        ["Wind Speed (m/s)", "Sky"],
        *(["A", f"{year}-06-01", "9:00", str(year - 2010), "clear"] for year in years),
    )
    stored_df = load_workbook(
        ["Gusts", "Tide"], ["A", "2010-06-01", "9:00", "12", "0.4"]
    )
    assert frames.numeric_extra_columns(stored_df.schema) == ["wind_speed_m_s", "gusts"]
    value_columns = (
        frames.variable_values(stored_df, name)
        for name in ("wind_speed_m_s", "Gusts", "Tide")
    )
    assert stored_df.orderBy("sampled_at").select(*value_columns).take(2) == [
        (0, 12, 0.4),
        (1, None, None),
    ]

    with executed_plans(spark) as plans:
        output_store = exploration.write_trends(
            stored_df, str(tmp_path / "out"), "Wind Speed (m/s)"
        )
    assert output_store.read("trends").select("trend", "slope").collect() == [
        ("increasing", 1)
    ]
    assert (
        plans.count("FileScan.*extra_numbers:struct<wind_speed_m_s:double>")
        == plans.count("FileScan")
        > 0
    )
    assert not plans.count("FileScan.*extra_columns")


def test_report_lookup_reads_one_bucket(spark, sample_dir, tmp_path, small_buckets):
    store = reports.write_run_reports(read_injections(spark, sample_dir), str(tmp_path))
    expected = sorted(
        run_reference_sql("run_reports", sample_dir),
        key=lambda row: (row["raw_file"], row["first_row_no"]),
    )
    assert_same_rows(store.read("reports"), expected)
    run_name = expected[0]["run_name"]
    report_df = reports.read_report(store, run_name)
    assert [row.label for row in report_df.collect()] == [
        row["label"] for row in expected if row["run_name"] == run_name
    ]
    assert len(folders(report_df)) == 1 < len(folders(store.read("reports")))
    assert reports.read_report(store, "no such run").isEmpty()
    assert count_writes_and_buckets(tmp_path / "reports")[0] == 1


def test_filled_sheet_lookup_reads_one_bucket(spark, tmp_path, small_buckets):
    workbook = workbook_bytes(
        {"TN_DOC": [["Sample ID", "TN", "DOC"], *([str(i), "1"] for i in range(100))]}
    )
    workbooks_df = make_df(
        spark,
        "workbooks",
        ({"file_path": f"{i}.xlsx", "file_bytes": workbook} for i in range(12)),
    )
    store = master_sheet.reconcile_files(
        make_df(spark, "export_files", []), workbooks_df, str(tmp_path)
    )
    sheet_df = master_sheet.read_filled_sheet(store, "7.xlsx")
    assert [row.sample_id for row in sheet_df.collect()] == list(map(str, range(100)))
    assert (
        len(folders(sheet_df))
        == 1
        < len({Path(folder).name for folder in folders(store.read("filled_master"))})
    )
    assert count_writes_and_buckets(tmp_path / "filled_master")[0] == 1
