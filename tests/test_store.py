"""Commits are atomic, snapshots stay readable, and files are never deleted."""

from unittest.mock import Mock

import pytest

from saltwedge.storage import store as store_module
from saltwedge.storage.scratch import CHECKPOINT_SETTING, scratch_folder, scratch_root
from saltwedge.storage.store import ConcurrentWriteError, Store
from tests.support.tables import list_paths


def put(spark, location, values_by_key):
    with Store(spark, str(location)).transaction() as store:
        store.put(
            "table",
            spark.createDataFrame(
                values_by_key.items(), "key string, value int"
            ).coalesce(1),
            ["key"],
        )


def folder_count(df):
    return len({path.rsplit("/", 1)[0] for path in df.inputFiles()})


def test_appends_use_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_FACTOR", 3)
    folder_counts = []
    for i in range(11):
        with Store(spark, str(tmp_path)).transaction() as store:
            store.append("log", spark.range(1).selectExpr(f"{i // 2} AS value"))
        folder_counts.append(folder_count(store.read("log")))
    assert folder_counts == [1, 2, 3, 2, 3, 4, 3, 4, 5, 2, 3]
    assert sorted(row.value for row in store.read("log").collect()) == [
        i // 2 for i in range(11)
    ]


def test_merges_and_compaction_keep_latest_row_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_FACTOR", 2)
    location = tmp_path / "odd [name] 100%"
    expected = {}
    for batch_index, keys in enumerate(
        ["abc", "a", [None, "d"], "ab", "", [None], "e"]
    ):
        put(spark, location, dict.fromkeys(keys, batch_index))
        expected |= dict.fromkeys(keys, batch_index)
        table_df = Store(spark, str(location)).read("table")
        assert (dict(table_df.collect()), table_df.count()) == (expected, len(expected))
        assert folder_count(table_df) <= 3

    paths_before = list_paths(location)
    with Store(spark, str(location)).transaction() as store:
        store.compact("table")
    assert (dict(store.read("table").collect()), store.version) == (expected, 8)
    assert set(paths_before) < set(list_paths(location))


def test_readers_have_snapshot_isolation(spark, tmp_path):
    put(spark, tmp_path, {"a": 1})
    snapshot_df = Store(spark, str(tmp_path)).read("table")
    with Store(spark, str(tmp_path)).transaction() as store:
        store.replace("table", spark.range(3))
        assert Store(spark, str(tmp_path)).read("table").collect() == [("a", 1)]
    assert (
        snapshot_df.collect(),
        Store(spark, str(tmp_path)).read("table").count(),
    ) == ([("a", 1)], 3)


def test_second_concurrent_writer_fails(spark, tmp_path):
    stale_store = Store(spark, str(tmp_path))
    put(spark, tmp_path, {"a": 1})
    with pytest.raises(ConcurrentWriteError), stale_store.transaction():
        stale_store.replace("other", spark.range(1))
    assert (stale_store.table_names, Store(spark, str(tmp_path)).table_names) == (
        [],
        ["table"],
    )


def test_invalid_operations_raise_errors(spark, tmp_path):
    put(spark, tmp_path, {"a": 1})
    store = Store(spark, str(tmp_path))
    with pytest.raises(KeyError, match="no table"):
        store.read("absent")
    with pytest.raises(RuntimeError, match="transaction"):
        store.replace("table", spark.range(1))
    with pytest.raises(ValueError, match="has the key"), store.transaction():
        store.put("table", store.read("table"), ["value"])


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "job").startswith(
        spark.conf.get(CHECKPOINT_SETTING) + "/job-"
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_root(cluster_session)


def test_cloned_table_is_rewritten_as_one_file_per_year(spark, tmp_path):
    timestamp_expr = "make_timestamp_ntz(2020 + int(id % 2), 1, 1, 0, 0, 0) AS at"
    df = spark.range(0, 40, numPartitions=4).selectExpr("id", timestamp_expr)
    df.selectExpr("*", "'old' AS value").write.parquet(str(tmp_path / "given"))
    with Store(spark, str(tmp_path / "store")).transaction() as store:
        store.clone("readings", str(tmp_path / "given"), ["id", "at"])
        store.put(
            "readings",
            df.filter("id < 2").selectExpr("*", "'new' AS value"),
            ["id", "at"],
        )
    assert dict(store.read("readings").groupBy("value").count().collect()) == {
        "old": 38,
        "new": 2,
    }
    assert len(list(tmp_path.glob("store/readings/*/*/*/*.parquet"))) == 2
