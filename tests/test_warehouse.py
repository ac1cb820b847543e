"""Tests for warehouse loads and upserts: results, reports, idempotency and failure handling."""

from datetime import datetime

import pytest

from saltwedge.cli import main
from saltwedge.jobs import warehouse
from saltwedge.jobs.upsert import upsert
from saltwedge.jobs.warehouse import MEASUREMENTS, STATIONS
from saltwedge.operators import harmonise
from saltwedge.operators.changes import (
    DuplicateKeyError,
    deduplicate_within_loads,
    resolve_duplicates,
)
from saltwedge.operators.wide_tables import pivot_map
from saltwedge.plans import warehouse as queries
from saltwedge.sources.aliases import default_aliases
from saltwedge.sources.tables import read_table, create_small_dataframe, stream_table
from saltwedge.storage.store import Store
from saltwedge.streaming.measurements import stream_measurement_upserts
from tests.support import plain
from tests.support.files import workbook_bytes
from tests.support.plans import executed_plans
from tests.support.tables import (
    assert_same_rows,
    make_df,
    list_paths,
    run_reference_sql,
    read_stored_rows,
    write_files,
    write_tables,
)

HEADER = ["Station", "Date", "Time (local)", " DOC (ppm) ", "Wind Speed (m/s)"]


def make_survey_workbook(*samples, header=HEADER):
    return workbook_bytes(
        {
            "Master Data": [header, *samples],
            "Stations": [["Station ID", "Lat"], ["A ", "30"]],
        }
    )


def test_initial_load(spark, data_dir):
    expected = plain.reference_deduplicated_measurements(
        data_dir, plain.reference_survey_grid(read_stored_rows(data_dir, "workbooks"))
    )
    assert_same_rows(queries.load_warehouse(spark, data_dir), list(expected.values()))


def test_refresh_upserts_stations_and_is_idempotent(spark, odd_dir, tmp_path):
    input_dfs = [
        read_table(spark, odd_dir, name) for name in ("workbooks", "header_aliases")
    ]
    source_paths = list_paths(odd_dir)
    first_load = warehouse.load_workbooks(
        *input_dfs, warehouse.clone_warehouse(spark, odd_dir, str(tmp_path))
    )
    grid = plain.reference_survey_grid(read_stored_rows(odd_dir, "workbooks"))
    expected = run_reference_sql("upsert_stations", odd_dir, cruise_sheets=grid)
    assert_same_rows(first_load.upserts[STATIONS].table_with_outcomes(), expected)

    paths_before = list_paths(tmp_path)
    second_load = warehouse.load_workbooks(*input_dfs, Store(spark, str(tmp_path)))
    assert [
        (result.inserted, result.updated) for result in second_load.upserts.values()
    ] == [(0, 0), (0, 0)]
    assert (list_paths(tmp_path), list_paths(odd_dir)) == (paths_before, source_paths)


def test_loads_folder_recursively_and_applies_corrections(spark, tmp_path):
    samples = [
        ["A", "2020-01-02", "9:30", "1", "7"],
        ["A ", "1/2/2020", "09:30:15", "2"],
        ["B", "2020-01-03", "9:30", "3"],
    ]
    input_dir = write_files(
        tmp_path / "in",
        {"2020/deep/a.xlsx": make_survey_workbook(*samples), "broken.xlsx": b"PK"},
    )
    location = str(tmp_path / "out")
    with pytest.raises(DuplicateKeyError, match="2 rows"):
        warehouse.load_folder(spark, input_dir, location, on_duplicate="error")
    assert Store(spark, location).table_names == []

    warehouse.load_folder(spark, input_dir, location)
    store = Store(spark, location)
    stored_df = pivot_map(store.read(MEASUREMENTS), harmonise.EXTRA_COLUMNS).select(
        "station_id", "npoc_ppm", "wind_speed_m_s"
    )
    assert sorted(stored_df.collect()) == [("A", 1, "7"), ("B", 3, None)]
    assert store.read(STATIONS).select("station_id", "latitude").collect() == [
        ("A", 30)
    ]
    assert sorted(store.read("load_summary").collect()) == [
        (MEASUREMENTS, 2, 0, 0),
        (STATIONS, 1, 0, 0),
    ]
    assert store.read("unmapped_headers").collect() == [
        ("master", "wind speed (m/s)", "a.xlsx::Master Data", 1)
    ]
    assert sorted(
        store.read("duplicate_rows").select("row_no", "is_first").collect()
    ) == [(2, True), (3, False)]
    assert store.read("unreadable_workbooks").first().file_path.endswith("broken.xlsx")

    paths_before = list_paths(location)
    warehouse.load_folder(spark, input_dir, location)
    assert list_paths(location) == paths_before

    ph_only_workbook = make_survey_workbook(
        ["A", "2020-01-02", "9:30", "8.1"], header=[*HEADER[:3], "pH"]
    )
    load_result = warehouse.load_folder(
        spark, write_files(tmp_path / "later", {"a.xlsx": ph_only_workbook}), location
    )
    corrected_row = (
        Store(spark, location).read(MEASUREMENTS).filter("station_id = 'A'").first()
    )
    assert (
        load_result.upserts[MEASUREMENTS].updated,
        corrected_row.ph,
        corrected_row.npoc_ppm,
    ) == (1, 8.1, 1)
    assert corrected_row.extra_columns == {"wind_speed_m_s": "7"}


def test_loads_workbooks_from_hidden_and_partition_style_paths(spark, tmp_path):
    file_paths = ["a.xlsx", "_c.xlsx", "_archive/b.xlsx", "rev=2/.d.xlsx"]
    input_dir = write_files(
        tmp_path / "in",
        {
            path: make_survey_workbook([path, "2020-01-02", "9:30", "1"])
            for path in file_paths
        },
    )
    loaded_df = (
        warehouse.load_folder(spark, input_dir, str(tmp_path / "out"))
        .upserts[MEASUREMENTS]
        .table
    )
    assert sorted(row.station_id for row in loaded_df.collect()) == sorted(file_paths)


def test_initial_load_with_only_corrupt_workbooks_writes_reports(spark, tmp_path):
    warehouse.load_folder(
        spark,
        write_files(tmp_path / "in", {"broken.xlsx": b"PK"}),
        str(tmp_path / "out"),
    )
    store = Store(spark, str(tmp_path / "out"))
    assert [
        store.read(name).count()
        for name in (MEASUREMENTS, "unreadable_workbooks", "load_summary")
    ] == [0, 1, 2]


def make_load_rows(load_id, ph, *years):
    timestamps = (year and datetime(year, 6, 1) for year in years)
    return [
        {
            "load_id": load_id,
            "row_no": row_no,
            "station_id": "A",
            "sampled_at": sampled_at,
            "ph": ph,
        }
        for row_no, sampled_at in enumerate(timestamps)
    ]


def test_load_reads_and_rewrites_only_affected_year_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    warehouse.upsert_measurements(
        make_df(
            spark, "measurement_loads", make_load_rows(1, 7, 2019, 2020, 2021, None)
        ),
        store,
    )
    files_before = set(store.read(MEASUREMENTS).inputFiles())
    with executed_plans(spark) as plans:
        warehouse.upsert_measurements(
            make_df(spark, "measurement_loads", make_load_rows(2, 8, 2020)), store
        )
    assert plans.count("year=2020") and not plans.count("year=(2019|2021|none)")

    stored_df = Store(spark, str(tmp_path)).read(MEASUREMENTS)
    assert all(
        "year=2020" in file for file in files_before ^ set(stored_df.inputFiles())
    )
    with executed_plans(spark) as plans:
        assert dict(stored_df.selectExpr("year(sampled_at)", "ph").collect()) == {
            2019: 7,
            2020: 8,
            2021: 7,
            None: 7,
        }
    assert not plans.count("Exchange")


def test_older_load_never_overwrites_newer_load_in_batch_or_streaming(spark, tmp_path):
    location = str(tmp_path / "out")

    def upsert_batch(*rows):
        load_result = warehouse.upsert_measurements(
            make_df(spark, "measurement_loads", rows), Store(spark, location)
        )
        return load_result.upserts[MEASUREMENTS]

    upsert_batch(*make_load_rows(1, 9, 2019))
    assert (
        upsert_batch(*make_load_rows(9, 9, 2019, 2020)).unchanged,
        Store(spark, location).version,
    ) == (1, 2)
    input_dir = write_tables(
        tmp_path, measurement_loads=make_load_rows(3, 3, 2019, 2020, 2021)
    )
    stream_measurement_upserts(
        stream_table(spark, input_dir, "measurement_loads"), location
    ).awaitTermination()
    stored_df = upsert_batch(*make_load_rows(2, 2, 2021)).table
    assert dict(stored_df.selectExpr("year(sampled_at)", "ph").collect()) == {
        2019: 9,
        2020: 9,
        2021: 3,
    }


def test_map_and_trends_commands_support_unmapped_columns(spark, tmp_path, capsys):
    samples = [
        ["A", f"{year}-06-01", "9:00", "1", str(year - 2010)]
        for year in range(2010, 2016)
    ]
    main(
        [
            "load",
            write_files(tmp_path / "in", {"a.xlsx": make_survey_workbook(*samples)}),
            f"{tmp_path}/warehouse",
        ]
    )
    main(["map", f"{tmp_path}/warehouse", "Wind Speed (m/s)", f"{tmp_path}/out"])
    main(["trends", f"{tmp_path}/warehouse", "wind_speed_m_s", f"{tmp_path}/out"])
    store = Store(spark, f"{tmp_path}/out")
    assert store.read("station_map").first()["Wind Speed (m/s)_mean"] == 2.5
    assert store.read("trends").select("trend", "slope").collect() == [
        ("increasing", 1)
    ]
    with pytest.raises(SystemExit):
        main(["map", f"{tmp_path}/warehouse", "gusts", f"{tmp_path}/out"])
    assert "unknown variable 'gusts'" in capsys.readouterr().err


def test_new_aliased_column_is_stored_with_declared_type(spark, tmp_path):
    defaults_df = default_aliases(spark)
    new_alias = ("master", "wind speed (m/s)", "wind", "double")
    aliases_df = defaults_df.union(
        create_small_dataframe(spark, [new_alias], defaults_df.schema.toDDL())
    )
    input_dir = write_files(
        tmp_path / "in",
        {"a.xlsx": make_survey_workbook(["A", "2020-01-02", "9:30", "1", "7.5"])},
    )
    loaded_df = (
        warehouse.load_folder(spark, input_dir, str(tmp_path / "out"), aliases_df)
        .upserts[MEASUREMENTS]
        .table
    )
    assert loaded_df.select("wind", "extra_columns").collect() == [(7.5, {})]


def test_profiles_unmapped_columns(spark, sample_dir, tmp_path):
    header = [*HEADER, " WIND speed (M/S)", "???", "Temp (°C)"]
    samples = [
        ["A", f"{2010 + i}-06-01", "9:00", "1", "", str(2 * i)] for i in range(5)
    ]
    samples += [
        [station, "TBD", "", "1", str(speed), "99", "1"]
        for station, speed in zip("BCDEFG", (3, 5, 6, 7, 8, 30))
    ]
    samples += [
        ["H", "", "", "1", "calm", "9", "", " 2e1 "],
        ["I", "", "", "1", "-999999"],
    ]
    workbook = {
        "file_path": "a.xlsx",
        "file_bytes": make_survey_workbook(*samples, header=header),
    }
    input_dir = write_tables(
        tmp_path,
        workbooks=[workbook],
        header_aliases=read_stored_rows(sample_dir, "header_aliases"),
    )
    profiles = {
        (row[0], row[1]): row[2:]
        for row in queries.explore_unmapped_columns(spark, input_dir).collect()
    }
    assert profiles.pop(("temp_c", "H")) == (
        1,
        20,
        20,
        20,
        20,
        None,
        True,
        0,
        0,
        1,
        "no trend",
        None,
    )
    expected = (5, 4, 4, 0, 8, 10**0.5, True, 5, 10, 0.027486336, "increasing", 2)
    assert profiles.pop(("wind_speed_m_s", "A")) == pytest.approx(expected)
    assert {station: row[6] for (_, station), row in profiles.items()} == dict(
        zip("BCDEFG", (1, 1, 0, 0, 1, 1))
    )


def test_failed_load_leaves_both_tables_unchanged(spark, tmp_path, monkeypatch):
    input_dir = write_files(
        tmp_path / "in",
        {"a.xlsx": make_survey_workbook(["A", "2020-01-02", "9:30", "1"])},
    )
    location = str(tmp_path / "out")

    def fail_on_measurements(store, name, *args, **kwargs):
        if name == MEASUREMENTS:
            raise OSError("disk full")
        return upsert(store, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "upsert", fail_on_measurements)
        warehouse.load_folder(spark, input_dir, location)
    assert Store(spark, location).table_names == []
    assert [
        result.inserted
        for result in warehouse.load_folder(spark, input_dir, location).upserts.values()
    ] == [1, 1]


def test_station_table_is_created_if_absent(spark, odd_dir, tmp_path):
    input_dfs = [
        read_table(spark, odd_dir, name) for name in ("cruise_sheets", "header_aliases")
    ]
    result = warehouse.upsert_stations(*input_dfs, Store(spark, str(tmp_path))).upserts[
        STATIONS
    ]
    expected = run_reference_sql("upsert_stations", odd_dir, stations=[])
    assert_same_rows(
        result.table_with_outcomes().drop(harmonise.EXTRA_COLUMNS), expected
    )
    paths_before = list_paths(tmp_path)
    assert warehouse.upsert_stations(*input_dfs, Store(spark, str(tmp_path))).upserts[
        STATIONS
    ].unchanged == len(expected)
    assert list_paths(tmp_path) == paths_before


def test_upsert_overwrites_with_missing_values_and_never_deletes(spark, tmp_path):
    target_df = spark.createDataFrame(
        [(1, 1.0, "a"), (2, 2.0, "b"), (3, 3.0, "c"), (5, 5.0, "e")], ["k", "v", "own"]
    )
    source_df = spark.createDataFrame(
        [(1, 1.0, 0), (2, 7.0, 0), (3, -999999.0, 0), (4, 4.0, 0)], ["k", "v", "new"]
    )
    with Store(spark, str(tmp_path)).transaction() as store:
        store.replace("table", target_df, ["k"])
        result = upsert(store, "table", source_df, ["k"])
    assert sorted(result.table_with_outcomes().collect()) == [
        (1, 1, "a", "unchanged"),
        (2, 7, "b", "updated"),
        (3, None, "c", "updated"),
        (4, 4, None, "inserted"),
        (5, 5, "e", "untouched"),
    ]


def test_duplicate_policies(spark):
    df = spark.createDataFrame(
        [(None, 2), (None, 1), ("a", 3)], "key string, place int"
    )
    assert {
        row.place for row in resolve_duplicates(df, ["key"], ["place"]).collect()
    } == {1, 3}
    assert (
        resolve_duplicates(df.filter("place > 1"), ["key"], ["place"], "error").count()
        == 2
    )
    with pytest.raises(DuplicateKeyError):
        resolve_duplicates(df, ["key"], ["place"], "error")
    with pytest.raises(ValueError, match="on_duplicate"):
        resolve_duplicates(df, ["key"], ["place"], "last")


def test_duplicate_policies_within_load_ignore_redelivered_rows(spark):
    rows = [
        {"load_id": load_id, "row_no": row_no, "station_id": "A"}
        for load_id, row_no in [(1, 1), (1, 1), (2, 1), (2, 2)]
    ]
    loads_df = make_df(spark, "measurement_loads", rows)
    assert sorted(
        deduplicate_within_loads(loads_df).select("load_id", "row_no").collect()
    ) == [(1, 1), (2, 1)]
    assert deduplicate_within_loads(loads_df.filter("row_no = 1"), "error").count() == 2
    with pytest.raises(DuplicateKeyError):
        deduplicate_within_loads(loads_df, "error")


def test_missing_values_are_filled_with_sentinel_when_enabled(spark):
    grid = [["Station", "pH", "Temp (°C)"], ["A", "BDL", "20"]]
    sheet_key = {"file_path": "a.xlsx", "sheet_name": "Master"}
    sheets_df = make_df(
        spark,
        "cruise_sheets",
        (
            sheet_key | {"row_no": row_no, "cells": cells}
            for row_no, cells in enumerate(grid)
        ),
    )
    row = harmonise.master_rows(
        sheets_df,
        harmonise.header_cells(sheets_df, default_aliases(spark)),
        sentinel=True,
    ).first()
    assert (row.ph, row.temp_c, row.sample_year, row.notes, row.layer) == (
        -999999,
        -999999,
        -999999,
        "-999999",
        "S",
    )
    assert row.extra_columns == {"temp_c": "20"}
