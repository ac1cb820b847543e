"""Reference implementations of the file readers and loads, using Python loops, ``csv`` and ``minidom``."""

import csv
import io
import math
import re
import zipfile
from collections import Counter
from datetime import datetime, timedelta
from xml.dom import minidom

from saltwedge import schemas
from saltwedge.sources.analyser import ANALYSER_HEADERS, REQUIRED_HEADERS
from tests.support.tables import run_reference_sql, read_stored_rows


def is_present(value):
    if isinstance(value, float) and not math.isfinite(value):
        return False
    return value not in (None, "", "-999999", -999999)


def number(text):
    if text and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(), re.ASCII
    ):
        return float(text) if is_present(float(text)) else None
    return None


def parse_workbook_sheets(content):
    """Return each sheet's name and cells keyed by row and column number, or None if the ZIP archive is invalid."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def find_elements(part, tag):
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def extract_text(element, tag):
        return "".join(
            node.data
            for descendant in element.getElementsByTagName(tag)
            for node in descendant.childNodes
        )

    shared_strings = [
        extract_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    styles = [
        style
        for group in find_elements("styles.xml", "cellXfs")
        for style in group.childNodes
    ]
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheets = []
    for sheet in find_elements("workbook.xml", "sheet"):
        rows = {}
        for cell in find_elements(targets[sheet.getAttribute("r:id")], "c"):
            value = extract_text(cell, "v") or extract_text(cell, "t")
            format_id = (
                styles[int(cell.getAttribute("s"))].getAttribute("numFmtId")
                if cell.hasAttribute("s")
                else "0"
            )
            if cell.getAttribute("t") == "s":
                value = shared_strings[int(value)]
            elif format_id in ("14", "21"):
                timestamp = datetime(1899, 12, 30) + timedelta(
                    seconds=round(float(value) * 86400)
                )
                value = timestamp.strftime(
                    "%Y-%m-%d" if format_id == "14" else "%H:%M:%S"
                )
            col_letters, row_no = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            col_no = sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(col_letters))
            )
            if value:
                rows.setdefault(int(row_no), {})[col_no] = value
        sheets.append((sheet.getAttribute("name"), rows))
    return sheets


def as_cells(row):
    return [row.get(col_no) for col_no in range(1, max(row) + 1)]


def iter_sheets(workbooks):
    for file in workbooks:
        if file["file_path"].endswith(".xlsx"):
            for sheet_no, (name, rows) in enumerate(
                parse_workbook_sheets(file["file_bytes"]) or [], 1
            ):
                yield {
                    "file_path": file["file_path"],
                    "sheet_no": sheet_no,
                    "sheet_name": name,
                }, rows


def parse_export(file):
    """Parse an export file into its layout, preamble lines, header and data rows."""
    name = file["raw_file"]
    content = file["file_bytes"]
    unreadable = "unreadable", [], None, None
    if not content or name.endswith(".xls"):
        return unreadable
    if name.endswith(".xlsx"):
        if (sheets := parse_workbook_sheets(content)) is None:
            return unreadable
        layout, preamble, rows = (
            "workbook",
            [],
            [as_cells(row) for row in sheets[0][1].values()],
        )
    else:
        is_utf16 = content[:2] in (b"\xff\xfe", b"\xfe\xff")
        try:
            text = content.decode("utf-16" if is_utf16 else "utf-8-sig")
        except UnicodeError:
            return unreadable
        lines = [
            line
            for line in (line.removesuffix("\r") for line in text.split("\n"))
            if line
        ]
        if is_utf16 and len(lines) < 9:
            return unreadable
        layout, skip_rows = (
            ("utf16_tsv", 8)
            if is_utf16
            else ("tsv", 11) if "\t" in "".join(lines[11:12]) else ("csv", 0)
        )
        preamble = lines[:skip_rows]
        rows = [
            next(csv.reader([line], delimiter="\t" if skip_rows else ","))
            for line in lines[skip_rows:]
        ]
    return (
        layout,
        preamble,
        rows[0] if rows else [],
        [row for row in rows[1:] if sum(map(bool, row)) >= 2],
    )


def reference_injections(files):
    """Parse analyser exports into rows matching the ``injections`` table schema."""
    injections = []
    for file in files:
        _, _, header, rows = parse_export(file)
        if file["dataset"] not in ("TNDOC", "DIC") or not set(REQUIRED_HEADERS) <= set(
            header or []
        ):
            continue
        for row_no, cells in enumerate(rows, 1):
            cells_by_header = dict(reversed(list(zip(header, cells))))
            injection = {"raw_file": file["raw_file"], "row_no": row_no}
            for header_text, column in ANALYSER_HEADERS.items():
                value = cells_by_header.get(header_text) or None
                if schemas.INJECTIONS[column] != "string":
                    value = number(value)
                if schemas.INJECTIONS[column] == "int" and value is not None:
                    value = int(value) if value.is_integer() else None
                injection[column] = value
            injections.append(injection)
    return injections


def reference_sample_results(files):
    dataset_by_file = {file["raw_file"]: file["dataset"] for file in files}
    results = run_reference_sql(
        "carbon_nitrogen_results", injections=reference_injections(files)
    )
    return [{"dataset": dataset_by_file[row["raw_file"]], **row} for row in results]


def reference_survey_grid(workbooks):
    """Return ``cruise_sheets`` rows, prefixing sheet names with their index so that they sort in workbook order."""
    return [
        sheet
        | {
            "sheet_name": f"{sheet['sheet_no']:04d} {sheet['sheet_name']}",
            "row_no": row_no,
            "cells": as_cells(row),
        }
        for sheet, rows in iter_sheets(workbooks)
        for row_no, row in rows.items()
    ]


def measurement_key(row):
    return row["station_id"], row["sampled_at"], row["layer"]


def reference_deduplicated_measurements(data_dir, grid):
    """Deduplicate harmonised rows, returning a mapping from each measurement key to its first row."""
    rows = run_reference_sql("harmonise_master_sheets", data_dir, cruise_sheets=grid)
    rows_by_key = {}
    for row in sorted(
        rows, key=lambda row: (row["file_path"], row["sheet_name"], row["row_no"])
    ):
        rows_by_key.setdefault(
            measurement_key(row), {name: row[name] for name in schemas.MEASUREMENTS}
        )
    return rows_by_key


def ledger(data_dir):
    """Return the expected status and row counts for each workbook in a full load."""
    files = read_stored_rows(data_dir, "workbooks")
    grid = reference_survey_grid(files)
    measurement_rows = run_reference_sql(
        "harmonise_master_sheets", data_dir, cruise_sheets=grid
    )
    station_rows = [
        row
        for row in run_reference_sql("aliased_rows", data_dir, cruise_sheets=grid)
        if row["sheet_role"] == "station"
    ]

    def count_rows_by_file(rows, key_fn):
        rows = sorted(rows, key=lambda row: row["file_path"], reverse=True)
        return Counter(row["file_path"] for row in rows), Counter(
            {key_fn(row): row["file_path"] for row in rows}.values()
        )

    def station_key(row):
        return (row["bare"] or {}).get("station_id") or "-999999"

    def build_entry(path, is_readable):
        status = (
            "ignored"
            if not path.endswith(".xlsx")
            else "loaded" if is_readable else "unreadable"
        )
        return {"file_path": path, "status": status} | {
            name: counts[path] for name, counts in zip(count_columns, row_counts)
        }

    count_columns = (
        "measurement_rows",
        "measurements_stored",
        "station_rows",
        "stations_stored",
    )
    row_counts = *count_rows_by_file(
        measurement_rows, measurement_key
    ), *count_rows_by_file(station_rows, station_key)
    return [
        build_entry(
            file["file_path"], parse_workbook_sheets(file["file_bytes"]) is not None
        )
        for file in files
    ]


def reference_backfilled_master(data_dir):
    files = read_stored_rows(data_dir, "export_files")
    modified_at_by_file = {file["raw_file"]: file["modified_at"] for file in files}
    results = reference_sample_results(files)
    results.sort(
        key=lambda row: (
            modified_at_by_file[row["raw_file"]],
            row["raw_file"],
            row["curve_id"],
        )
    )
    earliest_results = {
        (row["sample_name"], row["analyte"]): row
        for row in reversed(results)
        if row["conc"] is not None
    }
    backfilled_rows = []
    for entry in read_stored_rows(data_dir, "sample_master"):
        row = {"entry_no": entry["entry_no"], "sample_id": entry["sample_id"]}
        for column, analyte in (("tn", "TN"), ("doc", "NPOC")):
            existing_conc = number(entry[column])
            result = (
                earliest_results.get((entry["sample_id"], analyte), {})
                if existing_conc is None
                else {"conc": existing_conc}
            )
            row |= {
                column: result.get("conc"),
                f"{column}_file": result.get("raw_file"),
            }
        backfilled_rows.append(row)
    return backfilled_rows
