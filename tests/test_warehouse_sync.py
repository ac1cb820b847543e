"""Workbooks are decoded once, and a warehouse that follows their changes equals one that is loaded afresh."""

from collections import Counter
from datetime import datetime

import pytest

from saltwedge.cli import main
from saltwedge.jobs import sync, warehouse
from saltwedge.jobs.warehouse import MEASUREMENTS, STATIONS
from saltwedge.plans import streams
from saltwedge.schemas import EXTRA_NUMBERS
from saltwedge.sources import workbooks
from saltwedge.sources.aliases import default_aliases
from saltwedge.sources.tables import create_small_dataframe
from saltwedge.storage.store import Store
from tests.support import plain
from tests.support.files import workbook_bytes
from tests.support.plans import work_done
from tests.support.tables import (
    assert_same_rows,
    make_df,
    list_paths,
    settings,
    write_files,
)


def make_survey_workbook(latitude, *samples):
    rows = (
        [station, f"{year}-06-01", "9:30", *values]
        for station, year, *values in samples
    )
    header = ["Station", "Date", "Time (local)", "pH", "Wind"][: 1 + len(samples[0])]
    return workbook_bytes(
        {
            "Master": [header, *rows],
            "Stations": [["Station ID", "Lat"], ["A", latitude]],
        }
    )


def run_sync_batch(spark, location, *files):
    """The store after one batch of files, each given as its path, its bytes and the year in which it was saved."""
    rows = [
        {"file_path": path, "file_bytes": data, "modified_at": datetime(year, 1, 1)}
        for path, data, year in files
    ]
    with Store(spark, str(location)).transaction() as store:
        sync.sync_workbooks(
            make_df(spark, "workbooks", rows), store, default_aliases(spark)
        )
    return store


@pytest.fixture
def decoded(tmp_path, monkeypatch):
    """A function that returns the bytes of the workbooks that tasks have decoded since it was last called."""
    journal = tmp_path / "decoded.txt"
    read_sheets = workbooks.read_sheets
    known = []
    journal.touch()

    def noting(content, wanted):
        with journal.open("a") as file:
            print(content.hex(), file=file)
        return read_sheets(content, wanted)

    def newly_decoded():
        new = journal.read_text().split("\n")[len(known) : -1]
        known.extend(new)
        return Counter(map(bytes.fromhex, new))

    noting.__module__ = workbooks.__name__
    monkeypatch.setattr(workbooks, "read_sheets", noting)
    return newly_decoded


def test_a_rerun_decodes_only_the_changed_workbook(spark, tmp_path, decoded):
    books = {
        f"{name}.xlsx": make_survey_workbook(
            "30", (name, 2020, "7", "3"), ("A", 2020, "6", "1")
        )
        for name in "abc"
    }
    root = write_files(
        tmp_path / "in", books | {"broken.xlsx": b"PK", "copy.xlsx": books["a.xlsx"]}
    )
    warehouse.load_folder(spark, root, str(tmp_path / "kept"))
    assert decoded().keys() == {*books.values(), b"PK"}

    changed = make_survey_workbook("31", ("b", 2020, "8", "4"), ("new", 2021, "9", "5"))
    write_files(root, {"b.xlsx": changed, "deep/another copy.xlsx": books["c.xlsx"]})
    rerun = warehouse.load_folder(spark, root, str(tmp_path / "kept"))
    assert decoded() == {changed: 1}
    fresh = warehouse.load_folder(spark, root, str(tmp_path / "fresh"))
    for name in (MEASUREMENTS, STATIONS):
        assert_same_rows(rerun.upserts[name].table, fresh.upserts[name].table)
    for name in ("unreadable_workbooks", "unmapped_headers", "duplicate_rows"):
        assert_same_rows(rerun.reports[name], fresh.reports[name])


def test_ledger_of_the_sample_workbooks(spark, sample_dir):
    assert_same_rows(
        streams.stream_warehouse_sync(spark, sample_dir).drop("problem"),
        plain.ledger(sample_dir),
    )


def test_following_a_folder_tree(spark, tmp_path, decoded):
    def step(files):
        main(["sync", write_files(tmp_path / "in", files), location])
        store = Store(spark, location)
        rows = store.read(MEASUREMENTS).collect()
        table = {
            row.station_id: (row.ph, row.source_file, row.extra_columns.get("wind"))
            for row in rows
        }
        assert len(rows) == len(table)
        ledger = {
            row[0].split("/in/")[1]: row[1:-1]
            for row in sync.read_ledger(store).collect()
        }
        return table, store.read(STATIONS).first().latitude, ledger

    location = str(tmp_path / "out")
    second = make_survey_workbook(
        "32", ("A", 2020, "2"), ("B", 2021, "2"), ("B", 2021, "9")
    )
    step({"rev=2/_b.xlsx": second, ".empty.xlsx": b"", "notes.txt": b"?"})
    assert decoded() == {second: 1, b"": 1}

    # A workbook that comes later but sorts first takes the keys that it shares.
    first = make_survey_workbook(
        "31", ("A", 2020, "1", "5"), ("C", 2020, "1", "5"), ("D", 2020, "1", "5")
    )
    untouched = [
        file
        for file in Store(spark, location).read(MEASUREMENTS).inputFiles()
        if "year=2021" in file
    ]
    table, latitude, ledger = step({"a.xlsx": first})
    assert (table["A"], table["B"], latitude, decoded()) == (
        (1, "a.xlsx", "5"),
        (2, "_b.xlsx", None),
        31,
        {first: 1},
    )
    assert untouched[0] in Store(spark, location).read(MEASUREMENTS).inputFiles()
    assert ledger == {
        "a.xlsx": ("loaded", 3, 3, 1, 1),
        "rev=2/_b.xlsx": ("loaded", 3, 1, 1, 0),
        ".empty.xlsx": ("unreadable", 0, 0, 0, 0),
        "notes.txt": ("ignored", 0, 0, 0, 0),
    }

    tables = [path for path in list_paths(location) if "_progress" not in path.parts]
    assert step({}) == (table, latitude, ledger) and not decoded()
    assert [
        path for path in list_paths(location) if "_progress" not in path.parts
    ] == tables

    # Saved again without two of its keys, it hands one back and leaves the other as it was.
    resaved = make_survey_workbook("33", ("C", 2020, "3"))
    (tmp_path / "in" / "notes.txt").unlink()
    table, latitude, ledger = step({"a.xlsx": resaved})
    expected = {
        "A": (2, "_b.xlsx", None),
        "B": (2, "_b.xlsx", None),
        "C": (3, "a.xlsx", None),
        "D": (1, "a.xlsx", "5"),
    }
    assert (table, latitude, decoded()) == (expected, 33, {resaved: 1})
    assert (ledger["a.xlsx"], ledger["rev=2/_b.xlsx"]) == (
        ("loaded", 1, 1, 1, 1),
        ("loaded", 3, 2, 1, 0),
    )
    assert "notes.txt" not in ledger
    fresh = (
        warehouse.load_folder(spark, str(tmp_path / "in"), str(tmp_path / "fresh"))
        .upserts[MEASUREMENTS]
        .table
    )
    assert_same_rows(
        Store(spark, location)
        .read(MEASUREMENTS)
        .filter("station_id != 'D'")
        .drop(EXTRA_NUMBERS),
        fresh,
    )


def test_new_keys_are_not_shuffled_to_choose_their_workbook(spark, tmp_path):
    book = make_survey_workbook("30", *((f"S{at}", 2020, "7") for at in range(1000)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), work_done(
        spark
    ) as work:
        store = run_sync_batch(spark, tmp_path, ("a.xlsx", book, 2020))
    assert store.read(MEASUREMENTS).count() == 1000
    # Whole rows go to their header, key and partition. Their keys alone go to the tally and twice to the offers.
    assert work["rows_shuffled"] < 6.5 * 1000


def test_a_batch_with_copies_repeats_older_versions_and_null_keys(spark, tmp_path):
    book = make_survey_workbook(
        "30", ("A", 2020, "1"), ("A", 2020, "2"), ("A", "undated", "3"), ("", 2020, "4")
    )
    other = make_survey_workbook("31", ("A", "undated", "5"), ("B", 2020, "6"))
    files = [
        ("a.xlsx", book, 2020),
        ("copy.xlsx", book, 2020),
        ("empty.xlsx", b"", 2020),
        ("null.xlsx", None, 2020),
    ]
    files += [
        ("b.xlsx", other, 2021),
        ("b.xlsx", other, 2021),
        ("b.xlsx", make_survey_workbook("32", ("C", 2020, "7")), 2020),
    ]
    store = run_sync_batch(spark, tmp_path, *files)
    assert sorted(row.ph for row in store.read(MEASUREMENTS).collect()) == [1, 3, 4, 6]
    assert {row[0]: row[1:-1] for row in sync.read_ledger(store).collect()} == {
        "a.xlsx": ("loaded", 4, 3, 1, 1),
        "b.xlsx": ("loaded", 4, 1, 2, 0),
        "copy.xlsx": ("loaded", 4, 0, 1, 0),
        "empty.xlsx": ("unreadable", 0, 0, 0, 0),
        "null.xlsx": ("unreadable", 0, 0, 0, 0),
    }


def test_files_below_a_folder_that_cannot_be_listed_are_not_withdrawn(spark):
    def paths(*names):
        return create_small_dataframe(
            spark, [(f"file:/in/{name}",) for name in names], "file_path string"
        )

    missing = sync._find_deleted_paths(
        paths("a.xlsx", "old/"), paths("a.xlsx", "old/deep/b.xlsx", "older/c.xlsx")
    )
    assert missing.collect() == [("file:/in/older/c.xlsx",)]
