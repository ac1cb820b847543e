"""Skew-handling utilities return exact results, and query plans use scalable operators."""

import re
import statistics
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from saltwedge.operators import calibration
from saltwedge.plans import analyser, files, runs, stations, streams
from saltwedge.skew import joins
from saltwedge.skew.components import connected_components
from saltwedge.skew.groups import first_per_key, split_by_size
from saltwedge.skew.medians import aggregate_with_medians
from saltwedge.skew.ordering import with_exclusive_prefix_sum
from saltwedge.skew.windows import apply_group_windows
from saltwedge.sources.tables import stream_table
from saltwedge.streaming.measurements import stream_duplicate_alerts
from tests.support.plans import executed_plans
from tests.support.tables import assert_same_rows, make_df, settings
from tests.support.worked_run import WORKED_RUN


def get_final_plan(df, capsys):
    df.collect()
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        df.explain("formatted")
    return capsys.readouterr().out


def operators(plan):
    return re.findall(r"(\w+)[^\n(]* \(\d+\)", plan.split("== Initial Plan ==")[0])


def test_groups_are_split_at_size_threshold(spark, tiny_tasks):
    df = spark.createDataFrame(["five"] * 5 + ["six"] * 6 + [None] * 7, "string")
    regular_df, oversized_df = split_by_size(df, ["value"])
    assert (regular_df.count(), oversized_df.count()) == (5, 13)
    assert split_by_size(regular_df, ["value"]).oversized is None


def test_group_with_too_many_slices_is_sliced_recursively(spark, tiny_tasks):
    df = spark.range(3000).selectExpr(
        "'sparse' AS key", "id * 7 AS row_no", "id + 1 AS expected"
    )
    result_df = apply_group_windows(
        df,
        ["key"],
        lambda part_df, windows: windows.running_count(part_df, "place", F.lit(True)),
    )
    assert result_df.where("place = expected").count() == result_df.count() == 3000


def test_sliced_windows_match_native_windows(spark, tiny_tasks):
    rng = Random(5)
    row_numbers = [*rng.sample(range(-150, 150), 200), -(2**63), 2**63 - 1]
    rows = [
        (
            rng.choice(["hot", "hot", None, str(row_no)]),
            row_no,
            rng.choice([None] * 9 + [row_no]),
        )
        for row_no in row_numbers
    ]
    df = spark.createDataFrame(rows, "key string, row_no bigint, value bigint")

    def add_window_columns(part_df, windows):
        part_df = windows.after(
            windows.before(part_df, earlier=F.col("value")), later=F.col("value")
        )
        return windows.total(
            windows.running_count(part_df, "seen", F.isnotnull("value")),
            size=F.count("*"),
        )

    key_window = Window.partitionBy("key").orderBy("row_no")
    expected_df = df.withColumns(
        {
            "earlier": F.max("value").over(
                key_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "later": F.min("value").over(
                key_window.rowsBetween(1, Window.unboundedFollowing)
            ),
            "seen": F.count("value").over(key_window),
            "size": F.count("*").over(Window.partitionBy("key")),
        }
    )
    assert_same_rows(apply_group_windows(df, ["key"], add_window_columns), expected_df)


def test_prefix_sum_is_correct_across_range_partitions(spark):
    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, NULL, id % 7) AS key", "xxhash64(id) AS place", "id AS value"
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual_df = with_exclusive_prefix_sum(
            df, "before", F.col("value"), ["place"], by=["key"]
        )
        assert_same_rows(
            actual_df,
            df.withColumn(
                "before", F.coalesce(F.sum("value").over(preceding_window), F.lit(0))
            ),
        )


def test_medians_of_large_groups_are_exact(spark, either_route):
    rng = Random(6)
    groups = {
        "odd": [rng.gauss(0, 1) for _ in range(60_001)],
        "even and narrow": [1000 + rng.random() / 1e6 for _ in range(30_000)],
        "two heaps": [1.0, 5.0] * 10_000,
        "heap beside the middle": [0.0] * 10_000
        + [1 + rng.random() for _ in range(10_000)],
        "heap in the middle": [
            rng.choice([0.0, rng.gauss(0, 1)]) for _ in range(20_000)
        ],
        "huge": [1.7e308] * 10,
        None: [3.0, 1.0],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("no values", None)] * 9
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "key string, value double")
    expected = {
        key: statistics.median(value / 2 for value in values) * 2
        for key, values in groups.items()
    }
    assert dict(
        aggregate_with_medians(df, ["key"], {"median": "value"}).collect()
    ) == expected | {"no values": None}


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_tiled_join_matches_native_join_and_balances_partitions(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    left_keys = ["hot"] * 40 + ["left", None] * 9 + ["lopsided", "cold"]
    right_keys = ["hot"] * 30 + ["right", None, "lopsided"] * 9 + ["cold"]
    left_df = spark.createDataFrame(enumerate(left_keys), "a int, key string")
    right_df = spark.createDataFrame(enumerate(right_keys), "b int, key string")
    joined_df = joins.join_many_to_many(left_df, right_df, "key", how)
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))
    assert (
        max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 40 * 30 / 3
    )


def test_connected_components_of_path_and_star_graphs(spark, either_route):
    edges = [(node, node + 1) for node in range(2000) if node % 1000 != 999]
    edges += [(5000, leaf) for leaf in range(5001, 5500)]
    components_df = connected_components(
        spark.createDataFrame(edges, "node int, other int")
    )
    summary_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert sorted(summary_df.collect()) == [
        (0, 999, 1000),
        (1000, 1999, 1000),
        (5000, 5499, 500),
    ]


def test_skew_join_optimization_applies_between_two_aggregations(spark, capsys):
    df = spark.range(0, 300_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = joins.null_safe_join(
        df, df.groupBy("key").agg(F.max("value").alias("top")), ["key"]
    )
    result_df = (
        joined_df.groupBy("key")
        .agg(F.expr("count_if(value < top) AS below"))
        .where("below > 0")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(result_df, capsys)


def test_lookups_are_broadcast_only_when_small(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for row_count, expect_broadcast in ((10, True), (11, False)):
            joined_df = joins.null_safe_join(
                spark.range(100),
                joins.prepare_lookup_table(spark.range(row_count)),
                ["id"],
            )
            assert (
                "BroadcastExchange" in get_final_plan(joined_df, capsys)
            ) == expect_broadcast


def test_first_per_key_applies_partial_limit_before_shuffle(spark, capsys):
    plan = get_final_plan(
        first_per_key(
            spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id"]
        ),
        capsys,
    )
    assert re.search(r"row_number\(\), 1, Partial", plan)


def capture_plans(spark, query, data_dir):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), executed_plans(spark) as plans:
        query(spark, data_dir).collect()
    return plans


def test_sample_results_use_single_pruned_scan(spark, sample_dir):
    plans = capture_plans(spark, analyser.carbon_nitrogen_results, sample_dir)
    assert (
        plans.count("FileScan.*area")
        == plans.count(r"FileScan.*area.*EqualTo\(excluded,0\)")
        == 1
    )
    assert not plans.count(
        "Join|Python|Pandas|Arrow|FileScan.*(notes|date_time|result_text)"
    )


def test_drift_shuffles_only_standards_and_check_candidates(spark):
    valid_df = calibration.filter_valid_injections(
        make_df(spark, "injections", WORKED_RUN)
    )
    candidates_df = calibration.filter_standards_and_check_candidates(valid_df)
    assert sorted(row.row_no for row in candidates_df.collect()) == [2, 3, 4, 5, 7, 12]


@pytest.mark.parametrize("query", [files.ingest_lab_folders, files.build_lab_master])
def test_file_bytes_are_scanned_once_for_text_files_and_once_for_workbooks(
    spark, sample_dir, query
):
    assert capture_plans(spark, query, sample_dir).count("FileScan.*file_bytes") == 2


def test_streams_exclude_file_bytes_from_windows_and_use_rocksdb_state_store(
    spark, sample_dir, tmp_path
):
    plans = capture_plans(spark, streams.stream_export_results, sample_dir)
    assert plans.count("Window") and not any(
        "Window" in plan and "file_bytes" in plan for plan in plans
    )
    query = stream_duplicate_alerts(
        stream_table(spark, sample_dir, "measurement_loads"), str(tmp_path)
    )
    query.awaitTermination()
    assert all(
        "rocksdbGetCount" in state.customMetrics
        for state in query.lastProgress.stateOperators
    )


@pytest.mark.parametrize(
    "query",
    [
        runs.run_reports,
        runs.legacy_run_reports,
        files.run_report_folder,
        analyser.render_run_figures,
    ],
)
def test_job_computes_last_restart_window_once(spark, sample_dir, query):
    assert (
        capture_plans(spark, query, sample_dir).count("Window.* AS last_restart") == 1
    )


def test_skewed_station_position_uses_broadcast_join(spark, sample_dir, tiny_tasks):
    assert capture_plans(spark, stations.sample_position_offsets, sample_dir).count(
        "BroadcastHashJoin.*Inner"
    )


@pytest.mark.parametrize(
    "query", [runs.replicate_blocks, runs.level_calibration, analyser.bracketing_checks]
)
def test_non_skewed_runs_are_shuffled_once(spark, sample_dir, capsys, query):
    assert (
        operators(get_final_plan(query(spark, sample_dir), capsys)).count("Exchange")
        == 1
    )


def test_single_variable_scan_is_pruned_to_three_columns(spark, sample_dir, capsys):
    plan = get_final_plan(stations.monthly_anomalies(spark, sample_dir), capsys)
    read_schemas = set(re.findall("ReadSchema: (.*)", plan))
    assert read_schemas == {
        "struct<station_id:string,sampled_at:timestamp_ntz,npoc_ppm:double>"
    }
