"""No file, row or header is lost for its name, its length, a stray quote or the number of columns."""

import os
import random
import time
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from saltwedge.functions.delimited import split_records
from saltwedge.jobs import lab
from saltwedge.operators import lab_sheets
from saltwedge.sources import listings
from saltwedge.sources.byte_ranges import DelimitedFile
from saltwedge.sources.exports import export_formats, exports_to_grid, parse_exports
from saltwedge.sources.folders import (
    MAX_FILE_BYTES_SETTING,
    scan_folder,
    scan_workbooks,
    watch_datasets,
)
from saltwedge.sources.tables import create_small_dataframe
from saltwedge.sources.workbooks import read_workbooks
from saltwedge.storage.store import Store
from saltwedge.streaming import exports
from tests.support.files import EXTENSIONS, LAYOUTS, export_bytes, workbook_bytes
from tests.support.tables import assert_same_rows, make_df, settings, write_files
from tests.support.worked_run import WORKED_EXPORT


def test_a_watched_folder_loses_no_file_and_doubles_none(spark, tmp_path):
    def catch_up(files):
        folders = {
            "DIC": write_files(tmp_path / "in", files),
            "TNDOC": str(tmp_path / "in" / "absent"),
        }
        exports.stream_export_results(
            watch_datasets(spark, folders), str(tmp_path / "out")
        ).awaitTermination()
        return Store(spark, str(tmp_path / "out"))

    run = export_bytes(WORKED_EXPORT, "tsv")
    assert (
        catch_up({"a.txt": run, "_0412.txt": run, "empty.txt": b""}).version
        == catch_up({}).version
        == 1
    )
    store = catch_up({".late.txt": run})
    seen = {
        row.raw_file.split("/in/")[1]: row.problem
        for row in store.read("sample_results_files").collect()
    }
    assert seen.pop("absent/").startswith("folder cannot be listed")
    assert seen == {
        "a.txt": None,
        "_0412.txt": None,
        ".late.txt": None,
        "empty.txt": "empty file",
    }
    results = sorted(
        row.raw_file.split("/in/")[1]
        for row in store.read(exports.SAMPLE_RESULTS).collect()
    )
    assert results == [".late.txt", "_0412.txt", "a.txt"]


def run_folder_watch(spark, tmp_path, files, **options):
    """Add files to a watched folder. Gives the store's version, each file's problem and the files with results."""
    watched = watch_datasets(
        spark, {"DIC": write_files(tmp_path / "in", files)}, **options
    )
    exports.stream_export_results(watched, str(tmp_path / "out")).awaitTermination()
    store = Store(spark, str(tmp_path / "out"))
    name = F.substring_index("raw_file", "/", -1)
    results = sorted(
        file for (file,) in store.read(exports.SAMPLE_RESULTS).select(name).collect()
    )
    return (
        store.version,
        sorted(store.read("sample_results_files").select(name, "problem").collect()),
        results,
    )


def test_a_rejected_file_is_taken_in_once_it_is_mended(spark, tmp_path):
    run = export_bytes(WORKED_EXPORT, "tsv")
    problems = [
        ("good.txt", None),
        ("slow.txt", "empty file"),
        ("void.txt", "empty file"),
    ]
    assert run_folder_watch(
        spark, tmp_path, {"good.txt": run, "slow.txt": b"", "void.txt": b""}
    ) == (1, problems, ["good.txt"])
    problems[1] = ("slow.txt", None)
    for _ in range(2):
        assert run_folder_watch(
            spark, tmp_path, {"good.txt": run, "slow.txt": run}
        ) == (2, problems, ["good.txt", "slow.txt"])


def test_a_file_that_is_still_being_written_waits(spark, tmp_path):
    run = export_bytes(WORKED_EXPORT, "tsv")
    assert run_folder_watch(
        spark, tmp_path, {"run.txt": run[: len(run) // 2]}, quiet_seconds=600
    ) == (1, [], [])
    (tmp_path / "in" / "run.txt").write_bytes(run)
    os.utime(tmp_path / "in" / "run.txt", (time.time() - 601,) * 2)
    assert run_folder_watch(spark, tmp_path, {}, quiet_seconds=600) == (
        2,
        [("run.txt", None)],
        ["run.txt"],
    )


def test_a_folder_that_cannot_be_listed_is_reported(spark, tmp_path, monkeypatch):
    def unreachable(path, connections, resolve=listings.task_filesystem):
        return resolve(path.replace("/locked", "/out of reach"), connections)

    run = export_bytes(WORKED_EXPORT, "csv")
    book = workbook_bytes({"Sheet": [["x"]]})
    root = write_files(
        tmp_path / "in", {"open/a.csv": run, "locked/b.xlsx": book, "c.xlsx": book}
    )
    unreachable.__module__ = listings.__name__
    monkeypatch.setattr(listings, "task_filesystem", unreachable)
    store = lab.build_lab_master(
        spark, {"DIC": f"{root}/open", "TNDOC": f"{root}/locked"}, str(tmp_path / "out")
    )
    report = {
        row.dataset: row.problem or row.records
        for row in store.read(lab.FILE_REPORT).collect()
    }
    assert (
        report["DIC"] == 1
        and report["TNDOC"].startswith("folder cannot be listed")
        and "TNDOC" not in store
    )
    grid, unreadable = read_workbooks(scan_workbooks(spark, root))
    assert (grid.count(), [row.file_path for row in unreadable.collect()]) == (
        1,
        [f"file:{root}/locked/"],
    )


def test_long_files_give_the_same_rows_from_several_tasks(spark, tmp_path):
    dice = random.Random(3)
    # In UTF-16, both bytes of U+0A0A look like a line end.
    cells = [
        "",
        "7.5",
        "濁り😀",
        "\u0a0a",
        "a,b\tc",
        'say "hi"',
        "two\nlines",
        "\nthree\n\nlines",
        "\ufeffmark",
    ]
    rows = [
        ["a", "b", "c", "d"],
        *(dice.choices(cells, k=dice.choice([1, 3, 4, 4, 5])) for _ in range(300)),
    ]
    files = {
        f"{layout}.{EXTENSIONS.get(layout, 'txt')}": export_bytes(rows, layout)
        for layout in LAYOUTS
    }
    files |= {
        "late rows.csv": export_bytes(
            [rows[0], *[["sparse"]] * 400, *rows[1:9]], "csv", "\n"
        ).rstrip(),
        "no rows.csv": export_bytes([rows[0], *[["sparse"]] * 400], "csv"),
        "bad end.csv": files["csv.csv"] + b"\xff",
        "cut off.txt": files["utf16_le.txt"][:-1],
        "old.xls": bytes(2000),
        "short.csv": b"a,b\n1,2",
    }
    folder = write_files(tmp_path, files)
    whole = scan_folder(spark, folder)
    formats = export_formats(whole).collect()
    grid = exports_to_grid(parse_exports(whole))
    with settings(spark, {MAX_FILE_BYTES_SETTING: "501"}):
        long = scan_folder(spark, folder)
        opened = parse_exports(long)
        assert sorted(export_formats(long).collect()) == sorted(formats)
    assert_same_rows(exports_to_grid(opened), grid)
    assert opened.filter(F.col("raw_file").endswith("utf16_be.txt")).count() > 20


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16"])
def test_pieces_never_part_the_lines_of_one_record(spark, encoding):
    dice, cases = random.Random(4), []
    for _ in range(300):
        text = (
            "x\n" * 13
            + "".join(dice.choices(['"', '"', ",", ",", "\n", "\n", "a"], k=60))
            + "\n"
        )
        content = text.encode(encoding)
        file = DelimitedFile(pa.BufferReader(content), ",")
        pieces = [
            file.piece(*ends).decode(encoding)
            for ends in pairwise(range(0, len(content) + 7, 7))
        ]
        cases.append((text, pieces))
    assert sum(len(piece) > 1 for _, pieces in cases for piece in pieces) > 5 * len(
        cases
    )
    apart = F.flatten(
        F.transform("pieces", lambda piece: split_records(piece, ",", F.lit(4)))
    )
    differing = create_small_dataframe(
        spark, cases, "text string, pieces array<string>"
    )
    assert not differing.filter(
        split_records(F.col("text"), ",", F.lit(4)) != apart
    ).take(1)


def test_stray_quotes_in_short_rows_lose_nothing_silently(spark, tmp_path, caplog):
    def sheet(third, ninth):
        notes = {3: third, 9: ninth}
        lines = (f"{number},0.5,{notes.get(number, 'ok')}" for number in range(1, 11))
        return "\n".join(["Sample,Absorbance,Notes,Volume (mL)", *lines]).encode()

    contents = {
        "ditto.csv": sheet('"', '"'),
        "doubtful.csv": sheet('"see below', 'depth 5"'),
    }
    rows = (
        {"raw_file": name, "dataset": "PP", "file_bytes": data}
        for name, data in contents.items()
    )
    store = lab.ingest_files(
        make_df(spark, "export_files", rows),
        {"PP": lab.STANDARD_PARSERS["PP"]},
        str(tmp_path),
    )
    report = store.read(lab.FILE_REPORT).select("raw_file", "records", "joined_rows")
    assert sorted(report.collect()) == [("ditto.csv", 10, 0), ("doubtful.csv", 4, 1)]
    assert "doubtful.csv" in caplog.text and "ditto.csv" not in caplog.text


def test_fifteen_hundred_headers_give_as_many_columns(spark, tmp_path):
    def export(number):
        own = [f"Probe {number}.{place}" for place in range(100 if number < 15 else 0)]
        rows = [
            ["Run", "Sample", *own],
            ["1", str(number), *(title[6:] for title in own)],
        ]
        return {"raw_file": f"{number}.csv", "file_bytes": export_bytes(rows, "csv")}

    files = make_df(spark, "export_files", map(export, range(20)))
    records = lab.write_records(
        files, lab_sheets.particulate_cn_records, str(tmp_path)
    ).read("records")
    assert len(records.columns) == 2 + 2 + 1500
    rows = [
        {name: cell for name, cell in row.asDict().items() if cell is not None}
        for row in records.collect()
    ]
    assert sorted(map(len, rows)) == [4] * 5 + [104] * 15
    assert all(
        cell == name[6:]
        for row in rows
        for name, cell in row.items()
        if name.startswith("Probe")
    )
    assert (
        max(len(pq.read_schema(path)) for path in tmp_path.glob("records/*/*.parquet"))
        < 400
    )
    merged = spark.read.options(mergeSchema=True, recursiveFileLookup=True).parquet(
        str(tmp_path / "records")
    )
    assert set(merged.columns) == set(records.columns)
