"""Tests for parsing sheets with one row per record and for file-based master sheet reconciliation."""

from collections import defaultdict
from itertools import product

from saltwedge.cli import main
from saltwedge.jobs.master_sheet import read_filled_sheet
from saltwedge.plans import files, master
from saltwedge.sources.analyser import ANALYSER_HEADERS
from saltwedge.sources.master_sheet import SHEET_HEADERS
from saltwedge.storage.store import Store
from tests.support import plain
from tests.support.files import export_bytes, workbook_bytes
from tests.support.tables import (
    assert_same_rows,
    list_paths,
    read_stored_rows,
    write_files,
    write_tables,
)
from tests.support.worked_run import WORKED_RUN

PARTICULATES = [
    ["Sample", "Run", "Weight", "Weight", "", "Carbon", "weight", "raw_file"],
    ["", "", "mg", "mg", "", "%", "MG"],
    ["007", "1", "2.5", "3", "stray", "BDL", "4", "x"],
    ["sparse"],
    ["007", "2", "-999999"],
]
FIELD_LOG = [
    ["Cruise 4"],
    ["Line", "Letter", "Number", "Notes", "Lat", "Lat", ""],
    ["MB", "A", "1", "seldom", "30.1", "x", "a"],
    ["MB", "", "2", "", "north", "y", "b"],
    ["a note", "in the margin"],
    ["MB", "C", "3", "", "95", "z", "c"],
    ["MB", "C", "3", "", "95", "z", "c"],
]


def reference_master_entries(data_dir):
    entries = []
    for sheet, rows in plain.iter_sheets(
        read_stored_rows(data_dir, "master_workbooks")
    ):
        (_, header), *data_rows = list(rows.items()) or [(0, {})]
        columns = {
            header_text: col_no for col_no, header_text in reversed(header.items())
        }
        if (
            sheet["sheet_name"] == "TN_DOC"
            and {"Sample ID", "TN", "DOC"} <= columns.keys()
        ):
            for row_no, row in data_rows:
                cells = {
                    name: row.get(columns.get(header_text))
                    for header_text, name in SHEET_HEADERS.items()
                }
                numeric_values = {
                    name: plain.number(cells[name]) for name in ("tn", "doc")
                }
                entries.append(
                    {
                        "file_path": sheet["file_path"],
                        "row_no": row_no,
                        **cells,
                        **numeric_values,
                    }
                )
    return entries


def test_read_master_sheet_matches_reference(spark, data_dir):
    expected = reference_master_entries(data_dir)
    assert expected
    assert_same_rows(master.read_master_sheet(spark, data_dir), expected)


def test_reconcile_backfills_master_workbooks(spark, data_dir, monkeypatch):
    monkeypatch.setattr("saltwedge.skew.joins.TILE_ROWS", 20)
    results = defaultdict(list)
    for row in plain.reference_sample_results(
        read_stored_rows(data_dir, "export_files")
    ):
        if row["dataset"] == "TNDOC" and row["conc"] is not None:
            results[row["sample_name"], row["analyte"]].append(row["conc"])
    expected = []
    for entry in reference_master_entries(data_dir):
        for pair in product(
            *(
                results[entry["sample_id"], analyte] or [None]
                for analyte in ("TN", "NPOC")
            )
        ):
            filled = {
                name: conc
                for name, conc in zip(("tn", "doc"), pair)
                if entry[name] is None and conc is not None
            }
            expected.append(
                entry
                | filled
                | {f"{name}_filled": name in filled for name in ("tn", "doc")}
            )
    assert any(row["doc_filled"] for row in expected)
    assert_same_rows(master.reconcile_master_workbooks(spark, data_dir), expected)


def test_reconcile_files_reports_rejected_inputs(spark, tmp_path):
    run = [
        list(ANALYSER_HEADERS),
        *([row.get(name) for name in ANALYSER_HEADERS.values()] for row in WORKED_RUN),
    ]
    sheet = [
        ["Site", "Sample ID", "TN", "DOC"],
        ["B", "102", "", "2"],
        ["A", "101", "0.3", "BDL"],
    ]
    contents = {
        "runs/a.csv": export_bytes(run, "csv"),
        "runs/b.txt": b"",
        "books/_old/rev=2/a.xlsx": workbook_bytes({"TN_DOC": sheet}),
        "books/b.xlsx": workbook_bytes({"TN DOC": sheet}),
        "books/c.xlsx": workbook_bytes({"TN_DOC": [row[:3] for row in sheet]}),
    }
    root = write_files(tmp_path / "in", contents)
    paths_before = list_paths(root)
    main(["reconcile-files", f"{root}/runs", f"{root}/books", f"{tmp_path}/out"])

    store = Store(spark, f"{tmp_path}/out")
    filled = read_filled_sheet(store, f"file:{root}/books/_old/rev=2/a.xlsx")
    assert filled.selectExpr("round(doc, 9)", "extra_columns.Site").collect() == [
        (2, "B"),
        (4.4, "A"),
    ]
    assert sorted(row[1:] for row in store.read("value_counts").collect()) == [
        ("DOC", 1, 2, 1),
        ("TN", 1, 1, 0),
    ]
    problems = [
        row.problem
        for name in ("exports", "workbooks")
        for row in store.read(f"rejected_{name}").collect()
    ]
    assert sorted(problems) == [
        "empty file",
        "missing columns: DOC",
        "no sheet named TN_DOC",
    ]
    assert list_paths(root) == paths_before


def test_parses_typed_records(spark, tmp_path):
    exports = [
        {
            "raw_file": "a.xlsx",
            "dataset": "PCN",
            "file_bytes": export_bytes(PARTICULATES, "workbook"),
        },
        {
            "raw_file": "b.csv",
            "dataset": "STATIONS",
            "file_bytes": export_bytes(FIELD_LOG, "csv"),
        },
        {
            "raw_file": "c.csv",
            "dataset": "STATIONS",
            "file_bytes": export_bytes(FIELD_LOG[:4], "csv"),
        },
    ]
    data_dir = write_tables(tmp_path, export_files=exports)
    assert sorted(files.particulate_cn_records(spark, data_dir).collect()) == [
        ("a.xlsx", 1, "1", "007", 2.5, "mg", None, "%", None, None, None),
        ("a.xlsx", 2, "2", "007", None, "mg", None, "%", None, None, None),
    ]
    assert sorted(files.station_log_records(spark, data_dir).collect()) == [
        ("b.csv", 1, "MBA-1", None, None, None, 30.1, None, None),
        ("b.csv", 2, None, None, None, None, None, None, None),
        ("b.csv", 3, "MBC-3", None, None, None, 95, None, None),
        ("b.csv", 4, "MBC-3", None, None, None, 95, None, None),
    ]


def test_headers_map_to_unique_column_names(spark, tmp_path):
    def load_first_record(dataset, sheet):
        folder = write_files(
            tmp_path / dataset, {"a.csv": export_bytes(sheet, "csv"), "old.xls": b"x"}
        )
        main(["records", folder, f"{folder}-out", "--dataset", dataset])
        store = Store(spark, f"{folder}-out")
        assert store.read("rejected_files").first().problem.startswith("binary .xls")
        return (
            store.read("records")
            .filter("record_no = 1")
            .drop("raw_file", "record_no")
            .first()
            .asDict()
        )

    assert load_first_record("PCN", PARTICULATES) == {
        "Sample": "007",
        "Run": "1",
        "Weight mg": "2.5",
        "Weight mg (2)": "3",
        "column 5": "stray",
        "Carbon %": "BDL",
        "weight MG (3)": "4",
        "raw_file (2)": "x",
    }
    visit = {"station_code": "MBA-1", "Line": "MB", "Letter": "A", "Number": "1"}
    assert load_first_record("STATIONS", FIELD_LOG) == visit | {
        "Lat": "30.1",
        "Lat (2)": "x",
        "column 7": "a",
    }
