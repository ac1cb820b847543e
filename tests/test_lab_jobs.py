"""Tests for jobs that read from input folders, run through the CLI where a command exists."""

import csv
from pathlib import Path

import pytest
from pyspark import TaskContext

from saltwedge.cli import main
from saltwedge.jobs import lab, reports
from saltwedge.operators.calibration import sample_results
from saltwedge.sources.analyser import read_analyser_folders
from saltwedge.sources.folders import MAX_FILE_BYTES_SETTING
from saltwedge.sources.tables import read_injections
from saltwedge.storage.store import Store
from tests.support.files import export_bytes, workbook_bytes
from tests.support.tables import (
    assert_same_rows,
    settings,
    run_reference_sql,
    write_files,
)
from tests.support.worked_run import WORKED_EXPORT as RUN

NUTRIENT_SHEET = [
    [
        "Cup",
        "",
        "NeedleNumber",
        "ResultID",
        "Position",
        "SampleType",
        "SampleIdentity",
        " PO4",
        "Unnamed: 8",
        "Urea",
    ],
    ["101", "", "1", "5001", "A1", "U", "0", "2.5", "x", "0.4"],
]


@pytest.fixture
def root(tmp_path):
    files = {
        "TNDOC/TNDOC0412.txt": export_bytes(RUN, "utf16_le"),
        "TNDOC/copy.csv": export_bytes(RUN, "csv"),
        "TNDOC/empty.txt": b"",
        "NUT/a.xlsx": export_bytes(NUTRIENT_SHEET, "workbook"),
        "NUT/b.csv": export_bytes([row[2:] for row in NUTRIENT_SHEET], "csv"),
        "PCN/a.csv": export_bytes(
            [["Run", "Weight", "Carbon"], ["", "mg", "%"], ["1", "2.5", "40"]], "csv"
        ),
        "PCN/b.csv": export_bytes([["Run", "C/N"], ["7", "8.1", "stray"]], "csv"),
        "PP/a.csv": export_bytes(
            [["Volume (mL)", "Sample"], ["250", "0.5", "stray"]], "csv"
        ),
        "PP/b.csv": export_bytes([["Tube", "Absorbance"], ["1", "0.5"]], "csv"),
    }
    return write_files(tmp_path / "in", files)


def test_ingest_reports_every_file_and_rerun_overwrites(spark, root, tmp_path, capsys):
    for _ in range(2):
        main(["ingest", root, str(tmp_path / "out")])
    store = Store(spark, str(tmp_path / "out"))
    report = store.read(lab.FILE_REPORT).collect()
    assert {
        row.raw_file.split("/in/")[1]: (row.records, row.problem) for row in report
    } == {
        "TNDOC/TNDOC0412.txt": (1, None),
        "TNDOC/copy.csv": (1, None),
        "TNDOC/empty.txt": (0, "empty file"),
        "DIC": (0, "folder not found"),
        "NUT/a.xlsx": (1, None),
        "NUT/b.csv": (0, "no sample column left of NeedleNumber"),
        "PCN/a.csv": (1, None),
        "PCN/b.csv": (1, None),
        "PP/a.csv": (1, None),
        "PP/b.csv": (0, "missing columns: Sample"),
        "STATIONS": (0, "folder not found"),
    }
    assert "empty file" in capsys.readouterr().out
    assert [row.conc_npoc for row in store.read("TNDOC").collect()] == pytest.approx(
        [4.4, 4.4]
    )
    assert store.read("NUT").select("sample_id", "po4", "extra_columns").collect() == [
        ("101", 2.5, {"Urea": "0.4"})
    ]
    extra_columns = {"Volume (mL)": "250", "column 3": "stray"}
    assert store.read("PP").select("is_standard", "extra_columns").collect() == [
        (True, extra_columns)
    ]
    assert_same_rows(
        store.read("PCN").drop("raw_file", "record_no"),
        [
            {
                "Run": "1",
                "Weight mg": "2.5",
                "Carbon %": "40",
                "C/N": None,
                "column 3": None,
            },
            {
                "Run": "7",
                "Weight mg": None,
                "Carbon %": None,
                "C/N": "8.1",
                "column 3": "stray",
            },
        ],
    )


def test_files_are_reported_regardless_of_name_or_size(spark, tmp_path):
    run = export_bytes(RUN, "csv")
    files = {
        "a.csv": run,
        "_0412.csv": run,
        ".b.csv": run,
        "dil=10/c.csv": run,
        "empty.csv": b"",
        "huge.csv": run * 9,
    }
    with settings(spark, {MAX_FILE_BYTES_SETTING: str(len(run))}):
        store = lab.build_lab_master(
            spark, {"DIC": write_files(tmp_path / "_in", files)}, str(tmp_path / "out")
        )
    report = store.read(lab.FILE_REPORT).collect()
    assert {
        row.raw_file.split("/_in/")[1]: row.problem or row.records for row in report
    } == {
        "a.csv": 1,
        "_0412.csv": 1,
        ".b.csv": 1,
        "empty.csv": "empty file",
        "huge.csv": 1,
    }


def test_rows_between_ditto_marks_are_preserved(spark, tmp_path):
    rows = [["" if cell is None else str(cell) for cell in row] for row in RUN]
    rows[3][RUN[0].index("Notes")] = rows[12][RUN[0].index("Notes")] = '"'
    folder = write_files(
        tmp_path / "in", {"ditto.csv": "\n".join(map(",".join, rows)).encode()}
    )
    injections, _ = read_analyser_folders(spark, folder)
    assert injections.count() == 15
    assert [
        row.row_no
        for row in injections.filter("notes = '\"'").orderBy("row_no").collect()
    ] == [3, 12]
    (result,) = sample_results(injections).collect()
    assert (result.conc, result.curve_status) == (pytest.approx(4.4), "flagged")


def test_ingest_with_custom_parser(spark, root, tmp_path):
    size_parser = lab.python_parser(
        lambda path, content: [(1 / len(content),)], "share double"
    )
    store = lab.ingest_lab_folders(
        spark, {"sizes": (f"{root}/TNDOC", size_parser)}, str(tmp_path / "out")
    )
    assert store.read("sizes").count() == 2
    assert (
        store.read(lab.FILE_REPORT)
        .filter("NOT loaded")
        .first()
        .problem.startswith("ZeroDivisionError")
    )


def test_task_retries_do_not_drop_or_duplicate_rows(spark, root, tmp_path):
    def fail_on_first_attempt(path, content):
        yield (TaskContext.get().attemptNumber(),)
        if TaskContext.get().attemptNumber() == 0:
            raise MemoryError

    routes = {
        "attempts": (
            f"{root}/TNDOC",
            lab.python_parser(fail_on_first_attempt, "attempt int"),
        )
    }
    store = lab.ingest_lab_folders(spark, routes, str(tmp_path / "out"))
    assert [row.attempt for row in store.read("attempts").collect()] == [1, 1, 1]


def test_lab_master_handles_missing_or_empty_folder(spark, tmp_path):
    folders = {"DIC": str(tmp_path / "DIC")}
    store = lab.build_lab_master(spark, folders, str(tmp_path / "out"))
    assert store.read(lab.FILE_REPORT).first().problem == "folder not found"
    (tmp_path / "DIC").mkdir()
    store = lab.build_lab_master(spark, folders, str(tmp_path / "out"))
    assert store.read("DIC").isEmpty() and store.read(lab.FILE_REPORT).isEmpty()


def test_master_sheet_backfill_end_to_end(spark, root, tmp_path):
    sheet = [
        ["Site", "Sample ID", "TN", "DOC"],
        ["A", "101", "0.3", "BDL"],
        ["B", "102", "", "2"],
    ]
    write_files(
        tmp_path, {"master.xlsx": workbook_bytes({"Read me": [["x"]], "TN_DOC": sheet})}
    )
    main(["ingest", root, f"{tmp_path}/lab", "--datasets", "TNDOC"])
    main(["reconcile", f"{tmp_path}/lab", f"{tmp_path}/master.xlsx", f"{tmp_path}/out"])
    main(["export", f"{tmp_path}/out", "filled_master", f"{tmp_path}/csv"])
    rows = [
        row
        for part in (tmp_path / "csv").glob("*.csv")
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    filled = sorted(
        (row["sample_id"], row["tn"], round(float(row["doc"]), 9), row["extra_columns"])
        for row in rows
    )
    assert filled == [
        *[("101", "0.3", 4.4, '{"Site":"A"}')] * 2,
        ("102", "", 2, '{"Site":"B"}'),
    ]

    with pytest.raises(SystemExit):
        main(["reconcile", f"{tmp_path}/lab", f"{root}/NUT/a.xlsx", f"{tmp_path}/out"])


def test_run_reports_accepts_folder_or_single_file(spark, root, tmp_path):
    for path, rejected_count in (
        (f"{root}/TNDOC", 1),
        (f"{root}/TNDOC/TNDOC0412.txt", 0),
    ):
        main(["run-reports", path, str(tmp_path / "out")])
        store = Store(spark, str(tmp_path / "out"))
        assert [
            row.label for row in reports.read_report(store, "NPOC 0412").collect()
        ] == ["101", "101", "Rinse"]
        assert store.read("rejected_files").count() == rejected_count

    reports.export_reports(store.read("reports"), str(tmp_path / "csv"))
    (csv_path,) = Path(tmp_path, "csv", "run_name=NPOC 0412").glob("*.csv")
    assert [row[2] for row in csv.reader(csv_path.read_text().splitlines())] == [
        "conc_mg_l",
        "4.2",
        "4.8",
        "0.1",
    ]


def test_legacy_reports_with_stricter_r_squared_threshold(spark, root, tmp_path):
    options = ["--legacy", "--min-r-squared", "0.99999", "--csv", f"{tmp_path}/csv"]
    main(["run-reports", f"{root}/TNDOC", f"{tmp_path}/out", *options])
    assert Store(spark, f"{tmp_path}/out").read("run_overview").first().needs_adjustment
    assert Path(tmp_path, "csv", "run_name=DOC0412").is_dir()


def test_reports_list_runs_needing_manual_adjustment(spark, odd_dir, tmp_path):
    store = reports.write_run_reports(read_injections(spark, odd_dir), str(tmp_path))
    expected = [
        run
        for run in run_reference_sql("level_calibration", odd_dir)
        if run["needs_adjustment"]
    ]
    assert_same_rows(store.read("manual_adjustment"), expected)


def test_watch_and_figures_commands(spark, root, tmp_path):
    main(["figures", f"{root}/TNDOC"])
    assert len(list(Path(root, "TNDOC", "QA_figs").glob("TNDOC0412_NPOC_*.svg"))) == 2
    main(["watch", root, str(tmp_path / "out"), "--datasets", "TNDOC"])
    assert Store(spark, str(tmp_path / "out")).read("sample_results_files").count() == 3


def test_load_map_and_trends_end_to_end(spark, tmp_path, capsys):
    samples = [
        ["A", f"{year}-06-01", "9:00", str(year - 2000)] for year in range(2010, 2016)
    ]
    sheets = {
        "Master": [["Station", "Date", "Time (local)", "pH"], *samples],
        "Stations": [
            ["Station ID", "Lat", "Lon"],
            ["A", "30", "-88"],
            ["B", "31", "-87"],
        ],
    }
    main(
        [
            "load",
            write_files(tmp_path / "in", {"a.xlsx": workbook_bytes(sheets)}),
            f"{tmp_path}/warehouse",
        ]
    )
    main(
        [
            "map",
            f"{tmp_path}/warehouse",
            "ph",
            f"{tmp_path}/out",
            "--aggregate",
            "count",
        ]
    )
    main(["trends", f"{tmp_path}/warehouse", "ph", f"{tmp_path}/out", "--pooled"])
    store = Store(spark, f"{tmp_path}/out")
    assert dict(
        store.read("station_map").select("station_id", "ph_count").collect()
    ) == {"A": 6, "B": None}
    assert store.read("trends").select("trend", "slope").collect() == [
        ("increasing", 1)
    ]
    assert dict(store.read("month_matrix").select("year", "m06").collect())[2015] == 15
    assert len(list(Path(tmp_path, "out", "figures").iterdir())) == 2

    capsys.readouterr()
    main(["compact", f"{tmp_path}/warehouse", "measurements"])
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 6
    with pytest.raises(SystemExit):
        main(["trends", f"{tmp_path}/warehouse", "NPOC", f"{tmp_path}/out"])
    assert "npoc_ppm" in capsys.readouterr().err
