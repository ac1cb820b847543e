import os

from saltwedge.sources.folders import scan_folder
from saltwedge.sources.listings import BATCH_ENTRIES, to_record_batches, list_folder
from tests.support.tables import collect_rows


def test_large_folder_is_listed_lazily_in_batches(tmp_path):
    names = [f"{number}.txt" for number in range(BATCH_ENTRIES + 5)]
    for name in names:
        (tmp_path / name).touch()
    batches = to_record_batches(list_folder("DIC", f"file:{tmp_path}", "*.txt", {}))
    first_batch_names = {
        path.rpartition("/")[2] for path in next(batches)["raw_file"].to_pylist()
    }
    for name in set(names) - first_batch_names:
        (tmp_path / name).write_bytes(b"late")
    assert len(first_batch_names) == BATCH_ENTRIES
    assert [batch["file_length"].to_pylist() for batch in batches] == [[4] * 5]


def test_scan_reports_non_utf8_names_and_reads_other_files(spark, tmp_path):
    for name in (b"good \xc2\xb5.txt", b"latin \xb5.txt", b"latin \xb5.bak"):
        (tmp_path / os.fsdecode(name)).write_bytes(b"content")
    (tmp_path / os.fsdecode(b"\xe9t\xe9")).mkdir()
    (tmp_path / "dangling.txt").symlink_to(tmp_path / "nowhere")
    files = collect_rows(scan_folder(spark, str(tmp_path), "*.txt", recursive=True))
    actual = {
        row["raw_file"].partition(f"{tmp_path}/")[2]: (
            row["file_bytes"],
            row["read_problem"],
        )
        for row in files
    }
    assert actual == {
        "good µ.txt": (b"content", None),
        r"latin \xb5.txt": (None, "name is not UTF-8"),
        r"\xe9t\xe9/": (None, "name is not UTF-8"),
    }
