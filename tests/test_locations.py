"""Tests for matching lab results to water samples, backfilling station coordinates and suggesting header aliases."""

from collections import Counter, defaultdict
from statistics import fmean

import pytest

from saltwedge.cli import main
from saltwedge.jobs import locations
from saltwedge.jobs.warehouse import STATIONS, clone_warehouse
from saltwedge.operators.harmonise import ROLES
from saltwedge.operators.lab_sheets import NUTRIENTS
from saltwedge.plans import files, warehouse
from saltwedge.schemas import MEASUREMENT_KEY
from saltwedge.storage.store import Store
from tests.support import plain
from tests.support.files import export_bytes, workbook_bytes
from tests.support.tables import (
    assert_same_rows,
    list_paths,
    collect_rows,
    run_reference_sql,
    read_stored_rows,
    write_files,
    write_tables,
)
from tests.support.worked_run import WORKED_EXPORT


def position(row):
    latitude = row.get("latitude")
    longitude = row.get("longitude")
    is_valid = (
        None not in (latitude, longitude)
        and abs(latitude) < 90
        and abs(longitude) <= 180
    )
    return {"latitude": latitude, "longitude": longitude} if is_valid else {}


def reference_lab_results(spark, data_dir):
    exports = read_stored_rows(data_dir, "export_files")
    sheets = []
    for file in exports:
        _, _, header, rows = plain.parse_export(file)
        sheets += [
            file | {"row_no": i, "cells": cells}
            for i, cells in enumerate([header, *rows] if header else [])
        ]
    for row in plain.reference_sample_results(exports):
        if row["analyte"] in ("NPOC", "TN", "IC"):
            yield row, row["sample_name"], f"conc_{row['analyte'].lower()}", row["conc"]
    for row in run_reference_sql("clean_nutrients", lab_sheets=sheets):
        yield from (
            (row, row["sample_id"], name, row[name]) for name in NUTRIENTS.values()
        )
    for row in collect_rows(files.particulate_cn_records(spark, data_dir)):
        yield from (
            (row, row["sample_label"], name, row[name])
            for name in ("carbon", "nitrogen")
        )
    for row in run_reference_sql("particulate_p_calibration", lab_sheets=sheets):
        yield row, row["sample_label"], "pp", row["conc"]


def test_locate_lab_results_matches_reference(spark, data_dir):
    groups = defaultdict(list)
    samples = defaultdict(list)
    expected = []
    for row, sample_id, quantity, value in reference_lab_results(spark, data_dir):
        if None not in (sample_id, value):
            groups[row["raw_file"], sample_id, quantity].append(row | {"value": value})
    for row in read_stored_rows(data_dir, "measurements"):
        samples[row["unique_id"]].append({name: row[name] for name in MEASUREMENT_KEY})
    stations = {
        row["station_id"]: position(row)
        for row in read_stored_rows(data_dir, "stations")
    }
    for (raw_file, sample_id, quantity), rows in groups.items():
        matches = [] if sample_id == "-999999" else samples[sample_id]
        location = (
            matches[0] | stations.get(matches[0]["station_id"], {})
            if len(matches) == 1
            else {}
        )
        expected.append(
            {
                "raw_file": raw_file,
                "sample_id": sample_id,
                "quantity": quantity,
                "results": len(rows),
            }
            | {
                "mean_value": fmean(row["value"] for row in rows),
                "unit": rows[0].get(f"{quantity}_unit"),
            }
            | {
                "flagged": any(
                    row["r_squared"] < 0.999
                    for row in rows
                    if row.get("r_squared") is not None
                )
            }
            | {
                "matches": len(matches),
                **dict.fromkeys([*MEASUREMENT_KEY, "latitude", "longitude"]),
                **location,
            }
        )
    assert len({row["quantity"] for row in expected}) > 3
    assert_same_rows(files.locate_lab_results(spark, data_dir), expected)


def test_locate_command_reports_unreadable_inputs(spark, tmp_path):
    sample = {"station_id": "A", "layer": "S", "unique_id": "101"}
    station = {"station_id": "A", "latitude": 30.0}
    tables_dir = write_tables(
        tmp_path, measurements=[sample], stations=[station | {"longitude": -88.0}]
    )
    clone_warehouse(spark, tables_dir, f"{tmp_path}/warehouse")
    contents = {
        "DIC/_a.csv": export_bytes(WORKED_EXPORT, "csv"),
        "NUT/b.csv": b"",
        "PP/c.csv": b"x,y\n1,2",
    }
    paths_before = list_paths(tmp_path / "warehouse")
    main(
        [
            "locate",
            write_files(tmp_path / "in", contents),
            f"{tmp_path}/warehouse",
            f"{tmp_path}/out",
        ]
    )
    store = Store(spark, f"{tmp_path}/out")
    (result,) = store.read(locations.LAB_RESULTS).collect()
    assert result[1:] == (
        "101",
        "conc_npoc",
        1,
        pytest.approx(4.4),
        None,
        True,
        1,
        "A",
        None,
        "S",
        30,
        -88,
    )
    rejected = {
        path.split("/in/")[1]: reason.split(":")[0]
        for path, reason in store.read("rejected_files").collect()
    }
    listing_errors = dict.fromkeys(["TNDOC/", "PCN/"], "folder cannot be listed")
    assert rejected == {
        "NUT/b.csv": "empty file",
        "PP/c.csv": "missing columns",
        **listing_errors,
    }
    assert list_paths(tmp_path / "warehouse") == paths_before


def test_place_stations_matches_reference(spark, sample_dir):
    visits = defaultdict(list)
    for row in sorted(
        collect_rows(files.station_log_records(spark, sample_dir)),
        key=lambda row: list(row.values())[:2],
    ):
        if row["station_code"] is not None and position(row):
            visits[row["station_code"].strip()].append(
                position(row) | {"log_file": row["raw_file"]}
            )
    stored = {
        row["station_id"]: position(row)
        for row in read_stored_rows(sample_dir, "stations")
    }
    expected = []
    for station_id in stored.keys() | visits.keys():
        fallback_outcome = "filled" if visits[station_id] else "unplaced"
        outcome = (
            "added"
            if station_id not in stored
            else "kept" if stored[station_id] else fallback_outcome
        )
        row = {
            "station_id": station_id,
            "outcome": outcome,
            "visits": len(visits[station_id]),
        }
        null_defaults = dict.fromkeys(["latitude", "longitude", "log_file"])
        expected.append(
            row
            | null_defaults
            | (stored.get(station_id) or next(iter(visits[station_id]), {}))
        )
    assert_same_rows(warehouse.place_stations_from_logs(spark, sample_dir), expected)


def test_place_stations_preserves_other_values_and_is_idempotent(spark, tmp_path):
    existing = [("MA-1", 30.0, -88.0), ("MA-2", 95.0, -88.0), ("MA-3", None, -88.0)]
    other_columns = {"ave_depth_model_m": -999999.0, "source_file": "old.xlsx"}
    stations = [
        dict(zip(("station_id", "latitude", "longitude"), row)) | other_columns
        for row in existing
    ]
    warehouse_dir = f"{tmp_path}/warehouse"
    clone_warehouse(
        spark, write_tables(tmp_path, stations=stations), warehouse_dir, STATIONS
    )
    visits = [
        ("1", "31", "-87"),
        ("2", "91", "-87"),
        ("2 ", "32", "-86"),
        ("2", "33", "-85"),
        ("4", "34", "180"),
    ]
    log = [
        ["Cruise 4"],
        ["Line", "Letter", "Number", "Lat", "Lon"],
        *(["M", "A", *visit] for visit in visits),
    ]
    folder = write_files(
        tmp_path / "logs", {"b.csv": export_bytes(log, "csv"), "a.xls": b"x"}
    )
    placements, unreadable = locations.place_stations_from_folder(
        spark, folder, warehouse_dir
    )
    outcomes = [("kept", 1), ("filled", 2), ("unplaced", 0), ("added", 1)]
    assert (
        placements.orderBy("station_id").select("outcome", "visits").collect()
        == outcomes
    )
    assert unreadable.first().problem.startswith("binary .xls")
    assert sorted(
        Store(spark, warehouse_dir)
        .read(STATIONS)
        .drop("station_type", "node_schism")
        .collect()
    ) == [
        ("MA-1", 30, -88, -999999, "old.xlsx"),
        ("MA-2", 32, -86, -999999, "old.xlsx"),
        ("MA-3", None, -88, -999999, "old.xlsx"),
        ("MA-4", 34, 180, None, "b.csv"),
    ]
    paths_before = list_paths(warehouse_dir)
    main(["place-stations", folder, warehouse_dir])
    assert list_paths(warehouse_dir) == paths_before


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for source_char in source:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[i + 1] + 1,
                    prev_costs[i] + (source_char != target_char),
                )
            )
    return costs[-1]


def test_suggest_header_aliases_matches_reference(spark, data_dir):
    sheets = defaultdict(list)
    aliases = defaultdict(dict)
    cell_counts = Counter()
    expected = []
    for row in sorted(
        read_stored_rows(data_dir, "cruise_sheets"), key=lambda row: row["row_no"]
    ):
        sheets[row["file_path"], row["sheet_name"]].append(row["cells"])
    for row in read_stored_rows(data_dir, "header_aliases"):
        aliases[row["sheet_role"]][row["header_text"]] = row["target_name"]
    for (_, name), (raw_headers, *rows) in sheets.items():
        for i, header in enumerate(
            (raw_header or "").strip().lower() for raw_header in raw_headers
        ):
            for role in (
                role
                for role in ROLES
                if role in name.lower() and header not in ("", *aliases[role])
            ):
                cell_counts[role, header] += sum(
                    any(cells[i : i + 1]) for cells in rows
                )
    for (role, header), cell_count in cell_counts.items():
        scored = sorted(
            (edit_distance(header, text) / max(len(header), len(text)), text)
            for text in aliases[role]
        )
        best = {
            aliases[role][text]: (distance, aliases[role][text], text)
            for distance, text in reversed(scored)
        }
        for rank, (distance, column, text) in enumerate(sorted(best.values())[:5], 1):
            suggestion = {
                "place": rank,
                "column_name": column,
                "alias_text": text,
                "similarity": 1 - distance,
            }
            expected.append(
                {
                    "sheet_role": role,
                    "header": header,
                    "cell_count": cell_count,
                    **suggestion,
                }
            )
    assert expected
    assert_same_rows(warehouse.suggest_header_aliases(spark, data_dir), expected)


def test_suggests_alias_for_misspelt_header(spark, tmp_path):
    workbook = workbook_bytes({"Master": [["Station", " DOC(ppm)"], ["A", "1"], ["B"]]})
    main(
        [
            "suggest-aliases",
            write_files(tmp_path / "in", {"a.xlsx": workbook}),
            f"{tmp_path}/out",
        ]
    )
    top_suggestions = (
        Store(spark, f"{tmp_path}/out")
        .read("suggested_aliases")
        .filter("place = 1")
        .collect()
    )
    assert top_suggestions == [
        ("master", "doc(ppm)", 1, "npoc_ppm", "doc (ppm)", 1 - 1 / 9, 1)
    ]
