"""Tests comparing the instrument export and workbook readers with single-machine reference implementations."""

import csv
from collections import Counter
from itertools import product

import pytest

from saltwedge.functions.delimited import has_two_values, split_fields
from saltwedge.operators.grids import explode_cells
from saltwedge.plans import files, streams
from saltwedge.sources.aliases import default_aliases
from saltwedge.sources.analyser import ANALYSER_HEADERS, read_analyser_exports
from saltwedge.sources.exports import exports_to_grid, parse_exports
from saltwedge.sources.folders import scan_folder, scan_workbooks
from saltwedge.sources.parsers import apply_parser, split_rejected_files
from saltwedge.sources.workbooks import read_workbooks, classify_sheets
from tests.support import plain
from tests.support.files import (
    EXTENSIONS,
    LAYOUTS,
    export_bytes,
    workbook_from_xml,
    workbook_bytes,
)
from tests.support.tables import (
    assert_same_rows,
    make_df,
    collect_rows,
    run_reference_sql,
    read_stored_rows,
    write_files,
)


def make_export_files_df(spark, contents):
    return make_df(
        spark,
        "export_files",
        ({"raw_file": name, "file_bytes": data} for name, data in contents.items()),
    )


def test_detects_export_layouts_and_dimensions(spark, data_dir):
    expected = []
    for file in read_stored_rows(data_dir, "export_files"):
        layout, _, header, rows = plain.parse_export(file)
        expected.append(
            {
                "raw_file": file["raw_file"],
                "dataset": file["dataset"],
                "layout": layout,
                "header_cells": None if header is None else sum(map(bool, header)),
                "data_rows": None if rows is None else len(rows),
            }
        )
    assert {row["layout"] for row in expected} == {
        "tsv",
        "utf16_tsv",
        "csv",
        "workbook",
        "unreadable",
    }
    assert_same_rows(files.detect_export_formats(spark, data_dir), expected)


@pytest.mark.parametrize("chunk_rows", [7, 2000])
def test_parsed_injections_match_reference(spark, data_dir, monkeypatch, chunk_rows):
    monkeypatch.setattr("saltwedge.sources.exports.CHUNK_ROWS", chunk_rows)
    expected = run_reference_sql(
        "typed_injections",
        injections=plain.reference_injections(
            read_stored_rows(data_dir, "export_files")
        ),
    )
    for row in expected:
        del row["date_time"]
    assert_same_rows(files.read_analyser_exports(spark, data_dir), expected)


def test_parses_preamble_settings(spark, data_dir):
    expected = []
    for file in read_stored_rows(data_dir, "export_files"):
        lines = plain.parse_export(file)[1]
        for index, line in enumerate(lines):
            sections = [
                prev_line[1:-1]
                for prev_line in lines[:index]
                if prev_line[0] + prev_line[-1] == "[]"
            ]
            if "\t" in line:
                setting, value = line.split("\t", 1)
                expected.append(
                    {
                        "raw_file": file["raw_file"],
                        "line_no": index + 1,
                        "section": sections[-1] if sections else None,
                    }
                    | {"setting": setting, "setting_value": value or None}
                )
    assert_same_rows(files.apply_custom_parser(spark, data_dir), expected)


def test_lab_master_matches_reference(spark, data_dir):
    expected = plain.reference_sample_results(
        read_stored_rows(data_dir, "export_files")
    )
    for row in expected:
        analyte, conc = row.pop("analyte"), row.pop("conc")
        row |= {
            f"conc_{name.lower()}": conc if analyte == name else None
            for name in ("NPOC", "TN", "IC")
        }
    assert_same_rows(files.build_lab_master(spark, data_dir), expected)


def test_streaming_results_match_reference(spark, data_dir):
    expected = plain.reference_sample_results(
        read_stored_rows(data_dir, "export_files")
    )
    assert_same_rows(streams.stream_export_results(spark, data_dir), expected)


def test_streaming_master_backfill_matches_reference(spark, data_dir):
    assert_same_rows(
        streams.stream_master_backfill(spark, data_dir),
        plain.reference_backfilled_master(data_dir),
    )


def test_ingest_report_includes_every_file(spark, data_dir):
    exports = read_stored_rows(data_dir, "export_files")
    sheets = []
    for file in exports:
        _, _, header, rows = plain.parse_export(file)
        if header is not None:
            sheets += [
                file | {"row_no": row_no, "cells": cells}
                for row_no, cells in enumerate([header, *rows])
            ]
    queries = (
        "clean_nutrients",
        "clean_particulate_cn",
        "clean_particulate_p",
        "clean_station_logs",
    )
    cleaned = {
        (row["raw_file"], row["row_no"])
        for name in queries
        for row in run_reference_sql(name, lab_sheets=sheets)
    }
    counts = Counter(
        [name for name, _ in cleaned]
        + [row["raw_file"] for row in plain.reference_sample_results(exports)]
    )

    report = collect_rows(files.ingest_lab_folders(spark, data_dir))
    assert all(
        row.pop("loaded") == (row["records"] > 0) == (row.pop("problem") is None)
        for row in report
    )
    assert_same_rows(
        report,
        [
            {
                "raw_file": f["raw_file"],
                "dataset": f["dataset"],
                "records": counts[f["raw_file"]],
            }
            for f in exports
        ],
    )


def test_folder_run_overview_matches_reference(spark, data_dir):
    text_files = [
        file
        for file in read_stored_rows(data_dir, "export_files")
        if file["raw_file"].endswith(".txt")
    ]
    expected = run_reference_sql(
        "run_overview", injections=plain.reference_injections(text_files)
    )
    assert_same_rows(files.run_report_folder(spark, data_dir), expected)


def test_reads_workbook_cells(spark, data_dir):
    expected = [
        sheet | {"row_no": row_no, "col_no": col_no, "cell": cell}
        for sheet, rows in plain.iter_sheets(read_stored_rows(data_dir, "workbooks"))
        for row_no, row in rows.items()
        for col_no, cell in row.items()
    ]
    assert_same_rows(files.read_workbook_cells(spark, data_dir), expected)


def test_classifies_sheets_by_role(spark, data_dir):
    expected = [
        sheet
        | {
            f"is_{role}": role in sheet["sheet_name"].lower()
            for role in ("station", "master")
        }
        | {
            "source_file": sheet["file_path"].split("/")[-1],
            "data_rows": max(len(rows) - 1, 0),
        }
        for sheet, rows in plain.iter_sheets(read_stored_rows(data_dir, "workbooks"))
    ]
    assert_same_rows(files.workbook_sheet_roles(spark, data_dir), expected)


def test_every_layout_round_trips_edge_case_cells(spark):
    long_cell = "x" * 100_000 + ',"' * 9_000
    rows = [
        ["a", "b,c", "d\te"],
        [" 007 ", '"', 'say "hi", twice'],
        ["濁り😀", "two\nlines", long_cell],
    ]
    contents = {
        f"{layout}.{EXTENSIONS.get(layout, 'txt')}": export_bytes(rows, layout)
        for layout in LAYOUTS
    }
    grid = exports_to_grid(parse_exports(make_export_files_df(spark, contents)))
    assert [row.cells for row in sorted(grid.collect())] == rows * len(LAYOUTS)


def reference_csv_fields(record):
    """Split a record with the csv module, but treat an unclosed quote as literal text."""
    *fields, last = next(csv.reader([record + "\n"]))
    if not last.endswith("\n"):
        return [*fields, last]
    unclosed_field, separator, rest = ('"' + last[:-1].replace('"', '""')).partition(
        ","
    )
    return [
        *fields,
        unclosed_field,
        *(reference_csv_fields("x," + rest)[1:] if separator else []),
    ]


def test_split_fields_matches_csv_module_for_all_short_records(spark):
    records = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a",', repeat=length)
    ]
    df = spark.createDataFrame(records, "string")
    result_df = df.select(
        "value", split_fields(df.value, ","), has_two_values(df.value, ",")
    )
    for record, fields, is_data in result_df.collect():
        assert fields == reference_csv_fields(record), record
        assert is_data == (sum(map(bool, fields)) >= 2), record


def test_rejected_exports_include_reason(spark):
    header = list(ANALYSER_HEADERS)
    contents = {
        "good.csv": export_bytes([header, ["Unknown", "TN"]], "csv"),
        "no rows.csv": export_bytes([header], "csv"),
        "no area.csv": export_bytes(
            [[name for name in header if name != "Area"], ["Unknown", "TN"]], "csv"
        ),
        "empty.txt": b"",
    }
    injections, rejected = read_analyser_exports(make_export_files_df(spark, contents))
    assert [(row.raw_file, row.analyte) for row in injections.collect()] == [
        ("good.csv", "TN")
    ]
    assert dict(rejected.collect()) == {
        "no area.csv": "missing columns: Area",
        "empty.txt": "empty file",
    }


def test_parser_failures_are_isolated_per_file(spark):
    def parse_tokens(path, content):
        for token in content.decode().split():
            yield (token if token == "text" else 10 // int(token),)

    contents = {
        "good": b"1 2",
        "fails late": b"5 0",
        "wrong type": b"text",
        "nothing": b"",
    }
    rows, rejected = split_rejected_files(
        apply_parser(make_export_files_df(spark, contents), parse_tokens, "share int")
    )
    assert sorted((row.raw_file, row.share) for row in rows.collect()) == [
        ("good", 5),
        ("good", 10),
    ]
    problems = dict(rejected.collect())
    assert problems.keys() == {"fails late", "wrong type"}
    assert "ZeroDivisionError" in problems["fails late"]


def test_parses_cell_types_and_number_formats(spark):
    cells = {
        '<c t="s"><v>0</v></c>': "rich text\r",
        "<c><v>1.50</v></c>": "1.50",
        "<c><f>A1*2</f><v>3</v></c>": "3",
        '<c t="str" s="1"><f>A1</f><v>12</v></c>': "12",
        '<c t="e"><v>#DIV/0!</v></c>': "#DIV/0!",
        '<c t="b"><v>1</v></c>': "TRUE",
        '<c s="1"><v>42069.9999999</v></c>': "2015-03-06",
        '<c s="1"><v>1e30</v></c>': "1e30",
        '<c s="2"><v>0.369270833333333</v></c>': "08:51:45",
        '<c s="3"><v>42069.5</v></c>': "2015/03/06 12:00:00",
        '<c s="3"><v>42069</v></c>': "2015-03-06",
        '<c s="4"><v>2</v></c>': "2",
    }
    formats = '<numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>'
    formats += '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/>'
    styles = "".join(
        f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 21, 164, 165)
    )
    parts = {
        "sheet_data": {
            "Sheet": f'<row r="3">{"".join(cells)}<c r="AB3"><v>9</v></c><c r="AA3"/></row>'
        },
        "strings": "<si><r><t>rich </t></r><r><t>text_x000D_</t></r><rPh><t>reading aid</t></rPh></si>",
        "styles": f"<numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs>",
    }
    workbooks = {
        "a.xlsx": workbook_from_xml(**parts),
        "b.xlsx": workbook_from_xml(**parts, properties='<workbookPr date1904="1"/>'),
    }
    df = make_df(
        spark,
        "workbooks",
        ({"file_path": name, "file_bytes": data} for name, data in workbooks.items()),
    )
    actual = explode_cells(read_workbooks(df).rows).filter("row_no = 3").collect()
    cells_by_file = {
        name: {row.col_no: row.cell for row in actual if row.file_path == name}
        for name in workbooks
    }
    assert cells_by_file["a.xlsx"] == dict(enumerate(cells.values(), 1)) | {28: "9"}
    assert cells_by_file["b.xlsx"][7] == "2019-03-07"


@pytest.mark.parametrize(
    "choice, names",
    [
        (None, {"One", "Two"}),
        (1, {"One"}),
        ("Two", {"Two"}),
        (lambda name: "w" in name, {"Two"}),
    ],
)
def test_scans_workbooks_recursively_and_selects_sheets(spark, tmp_path, choice, names):
    workbook = workbook_bytes({"One": [["a"]], "Two": [["b"]]})
    root = write_files(
        tmp_path,
        {
            "a/b/c/deep.xlsx": workbook,
            "a/deep.xlsx.bak": workbook,
            "broken.xlsx": workbook[:40],
        },
    )
    grid, unreadable = read_workbooks(scan_workbooks(spark, root), choice)
    assert sorted(row.sheet_name for row in grid.collect()) == sorted(names)
    assert [row.file_path.split("/")[-1] for row in unreadable.collect()] == [
        "broken.xlsx"
    ]
    assert {
        row.sheet_name
        for row in classify_sheets(scan_workbooks(spark, root), choice).collect()
    } == names


def test_folder_scan_includes_empty_files_and_special_character_names(spark, tmp_path):
    contents = {"a b+c%20.txt": b"1", "empty #1.txt": b"", "[x].txt": b"2"}
    folder = write_files(
        tmp_path / "runs [2020]",
        contents | {"other.csv": b"3", "QA_figs/figure.txt": b"4"},
    )
    actual = scan_folder(spark, folder, "*.txt").collect()
    assert sorted(
        (row.raw_file.split("/")[-1], row.file_bytes) for row in actual
    ) == sorted(contents.items())


def test_filename_filter_prunes_files_before_reading(spark, tmp_path):
    scan = scan_folder(
        spark,
        write_files(
            tmp_path, {"wanted.txt": b"1", "gone.txt": b"2", "other.xlsx": b"3"}
        ),
    )
    for name in ("gone.txt", "other.xlsx"):
        (tmp_path / name).unlink()
    # Reading a folder as a file would fail the job.
    (tmp_path / "other.xlsx").mkdir()
    deleted, existing = sorted(scan.filter("raw_file LIKE '%.txt'").collect())
    assert (existing.file_bytes, existing.read_problem, deleted.file_bytes) == (
        b"1",
        None,
        None,
    )
    assert deleted.read_problem.startswith("FileNotFoundError")


def test_default_aliases_match_lab_header_aliases(spark, sample_dir):
    assert_same_rows(
        default_aliases(spark), read_stored_rows(sample_dir, "header_aliases")
    )
