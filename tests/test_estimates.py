"""Tests for the error bounds of approximate aggregations and for model accuracy on held-out data."""

import math
from collections import defaultdict
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from saltwedge.operators import predict, water_types
from saltwedge.plans import analyser, stations
from saltwedge.schemas import VARIABLES
from saltwedge.sources.tables import read_table
from tests.support.plain import is_present, measurement_key
from tests.support.tables import (
    assert_same_rows,
    make_df,
    collect_rows,
    read_stored_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write a skewed dataset where one station has enough distinct values and IDs to force sketch compression."""
    rng = Random(2)
    rows = [
        {"station_id": "PIER" if i % 3 else f"S{i}", "layer": "S", "unique_id": str(i)}
        | {"sampled_at": datetime(year, rng.randint(1, 12), 1) + timedelta(seconds=i)}
        | {
            "npoc_ppm": rng.lognormvariate(0, 1) + year / 10,
            "cruise_id": f"C{rng.randrange(3000)}",
        }
        for i, year in enumerate(
            rng.choices([2010, 2011, 2015, 2020], [20, 10, 1, 5], k=30_000)
        )
    ]
    return write_tables(tmp_path_factory.mktemp("busy"), measurements=rows)


@pytest.fixture(params=["sample_dir", "odd_dir", "busy_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def present_values(data_dir):
    rows = read_stored_rows(data_dir, "measurements")
    return [
        (row, variable)
        for row in rows
        for variable in VARIABLES
        if is_present(row[variable])
    ]


def test_quantile_rank_error_is_within_one_percent(spark, any_dir):
    groups = defaultdict(list)
    for row, variable in present_values(any_dir):
        groups[row["station_id"], variable].append(row[variable])
    for estimate in collect_rows(stations.approx_station_quantiles(spark, any_dir)):
        values = sorted(groups.pop((estimate["station_id"], estimate["variable"])))
        assert estimate["value_count"] == (n := len(values))
        for percentile in (10, 50, 90):
            min_rank = max((percentile - 1) * n // 100, 1)
            max_rank = min(math.ceil((percentile + 1) * n / 100) + 1, n)
            assert (
                values[min_rank - 1]
                <= estimate[f"p{percentile}"]
                <= values[max_rank - 1]
            )
    assert not groups


def test_distinct_counts_are_within_five_percent(spark, any_dir):
    groups = defaultdict(list)
    for row, variable in present_values(any_dir):
        for period in (str(row["sampled_at"].year), "all") if row["sampled_at"] else ():
            groups[variable, period].append(row)
    for estimate in collect_rows(stations.approx_sampling_coverage(spark, any_dir)):
        rows = groups.pop((estimate["variable"], estimate["period"]))
        assert estimate["value_count"] == len(rows)
        for name, column in (
            ("station", "station_id"),
            ("cruise", "cruise_id"),
            ("sample", "unique_id"),
        ):
            exact_count = len({row[column] for row in rows if is_present(row[column])})
            assert estimate[f"{name}_count"] == pytest.approx(
                exact_count, rel=0.05, abs=2
            )
    assert not groups


def test_raw_slope_rank_error_is_within_two_percent(spark, any_dir):
    seasons = defaultdict(list)
    slopes = defaultdict(list)
    for row, variable in present_values(any_dir):
        if variable == "npoc_ppm" and (sampled_at := row["sampled_at"]):
            seasons[row["station_id"], sampled_at.month].append(
                (sampled_at.year, row["npoc_ppm"])
            )
    for (station, _), season in seasons.items():
        year_diffs, value_diffs = (
            np.subtract.outer(column, column) for column in np.array(season).T
        )
        if year_diffs.any():
            slopes[station].append(
                value_diffs[year_diffs > 0] / year_diffs[year_diffs > 0]
            )
    for estimate in collect_rows(stations.approx_raw_seasonal_slope(spark, any_dir)):
        exact_slopes = np.concatenate(slopes.pop(estimate["station_id"]))
        assert estimate["pair_count"] == len(exact_slopes)
        assert (
            max(
                (exact_slopes < estimate["slope"] - 1e-9).mean(),
                (exact_slopes > estimate["slope"] + 1e-9).mean(),
            )
            <= 0.52
        )
    assert not slopes


def test_npoc_model_held_out_rmse_is_comparable_to_linear_baseline(spark, data_dir):
    predictions_df = stations.predict_missing_npoc(spark, data_dir)
    predictions_by_key = {
        measurement_key(row): row for row in collect_rows(predictions_df)
    }
    splits = defaultdict(list)
    for row in read_stored_rows(data_dir, "measurements"):
        if (
            row["sampled_at"]
            and is_present(row["salinity_psu"])
            and is_present(row["temp_c"])
        ):
            prediction = predictions_by_key.pop(measurement_key(row))
            measured = row["npoc_ppm"] if is_present(row["npoc_ppm"]) else None
            assert prediction["npoc_ppm"] == measured and math.isfinite(
                prediction["predicted"]
            )
            assert prediction["split"] == (
                "fill"
                if measured is None
                else "train" if row["sampled_at"].day % 5 else "test"
            )
            splits[prediction["split"]].append(
                [
                    1,
                    row["salinity_psu"],
                    row["temp_c"],
                    measured,
                    prediction["predicted"],
                ]
            )
    assert not predictions_by_key

    train = np.array(splits["train"])
    test = np.array(splits["test"])
    baseline_predictions = test[:, :3] @ np.linalg.lstsq(train[:, :3], train[:, 3])[0]
    model_rmse, baseline_rmse = (
        np.sqrt(np.mean((estimate - test[:, 3]) ** 2))
        for estimate in (test[:, 4], baseline_predictions)
    )
    assert model_rmse <= 1.05 * baseline_rmse
    assert predict.prediction_error(predictions_df).first() == (
        len(test),
        pytest.approx(model_rmse),
    )


def test_npoc_model_ignores_held_out_values(spark, odd_dir):
    measurements_df = read_table(spark, odd_dir, "measurements")
    altered_df = measurements_df.withColumn(
        "npoc_ppm", F.expr("IF(day(sampled_at) % 5 = 0, 1e6, npoc_ppm)")
    )
    before_df, after_df = (
        predict.predict_missing_values(df) for df in (measurements_df, altered_df)
    )
    assert_same_rows(
        after_df.drop("npoc_ppm", "split"), before_df.drop("npoc_ppm", "split")
    )


@pytest.mark.parametrize(
    "measured, expected", [([None, None], None), ([2.0, None], 2.0), ([2.0, 4.0], 3.0)]
)
def test_npoc_model_handles_minimal_training_data(spark, measured, expected):
    base_row = {
        "station_id": "A",
        "sampled_at": datetime(2020, 1, 1),
        "salinity_psu": 30.1,
        "temp_c": 20.1,
    }
    df = make_df(
        spark, "measurements", (base_row | {"npoc_ppm": value} for value in measured)
    )
    assert [row.predicted for row in predict.predict_missing_values(df).collect()] == [
        expected
    ] * 2


def reference_auc(scores, labels):
    positive, negative = (
        np.array(scores)[np.array(labels) == label] for label in (1, 0)
    )
    return (np.sign(np.subtract.outer(positive, negative)).mean() + 1) / 2


def test_exclusion_model_held_out_auc_is_comparable_to_replicate_baseline(
    spark, data_dir
):
    scored_df = analyser.predict_excluded_injections(spark, data_dir)
    predictions_by_key = {
        (row["raw_file"], row["row_no"]): row for row in collect_rows(scored_df)
    }
    replicate_groups = defaultdict(list)
    for row in read_stored_rows(data_dir, "injections"):
        if row["excluded"] in (0, 1) and is_present(row["area"]):
            replicate_groups[*(row[name] for name in predict.REPLICATE_KEY)].append(row)
    held_out = []
    for replicates in replicate_groups.values():
        median = np.median([row["area"] for row in replicates])
        for row in replicates:
            prediction = predictions_by_key.pop((row["raw_file"], row["row_no"]))
            assert (prediction["split"], prediction["excluded"]) == (
                "train" if row["row_no"] % 5 else "test",
                row["excluded"],
            )
            assert 0 <= prediction["score"] <= 1
            if prediction["split"] == "test":
                held_out.append(
                    (
                        prediction["score"],
                        abs(row["area"] - median) / (abs(median) + 1),
                        row["excluded"],
                    )
                )
    assert not predictions_by_key

    scores, baseline_scores, labels = zip(*held_out)
    assert (
        reference_auc(scores, labels) >= reference_auc(baseline_scores, labels) - 0.03
    )
    assert predict.area_under_roc(scored_df).first() == (
        len(labels),
        pytest.approx(reference_auc(scores, labels), abs=1e-12),
    )


def test_exclusion_model_ignores_held_out_labels_and_scores_new_rows(spark, odd_dir):
    injections_df = read_table(spark, odd_dir, "injections")
    flipped_df = injections_df.withColumn(
        "excluded", F.expr("IF(row_no % 5 = 0, 1 - excluded, excluded)")
    )
    scores = collect_rows(predict.score_injections(injections_df).drop("excluded"))
    assert {row["split"] for row in scores} == {"train", "test", "new"}
    assert_same_rows(predict.score_injections(flipped_df).drop("excluded"), scores)


def test_outliers_score_highest_despite_mislabelled_training_data(spark):
    rows = [
        {
            "raw_file": f"run {run}",
            "row_no": row_no,
            "area": area,
            "excluded": int(area == 10),
        }
        for run in range(50)
        for row_no, area in enumerate([9, 10, 50], 1)
    ]
    scores = dict(
        predict.score_injections(make_df(spark, "injections", rows))
        .select("row_no", "score")
        .collect()
    )
    assert scores[2] < scores[1] < scores[3]


def assert_good_clusters(rows):
    rows = sorted(rows, key=lambda row: (row["salinity_psu"], row["station_id"]))
    means = np.array(
        [[row[name] for name in water_types.WATER_TYPE_VARIABLES] for row in rows]
    )
    points = (means - means.mean(0)) / np.where(
        np.ptp(means, 0) > 0, means.std(0), np.inf
    )
    clusters = np.array([row["cluster"] for row in rows])
    assert set(clusters) <= {0, 1, 2, 3} and len(set(clusters)) >= min(
        4, len(np.unique(means, axis=0))
    )

    centres = {
        cluster: points[clusters == cluster].mean(0) for cluster in set(clusters)
    }
    assigned_sq_dist = ((points - [centres[cluster] for cluster in clusters]) ** 2).sum(
        1
    )
    nearest_sq_dist = np.min(
        [((points - centre) ** 2).sum(1) for centre in centres.values()], 0
    )
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-12).mean() >= 0.98
    salinity_quartiles = [
        quartile for quartile in np.array_split(points, 4) if len(quartile)
    ]
    assert (
        assigned_sq_dist.sum()
        <= sum(
            ((quartile - quartile.mean(0)) ** 2).sum()
            for quartile in salinity_quartiles
        )
        + 1e-12
    )


def test_clusters_stations_by_water_type(spark, data_dir, either_route):
    values_by_station = defaultdict(lambda: defaultdict(list))
    for row, variable in present_values(data_dir):
        if variable in water_types.WATER_TYPE_VARIABLES:
            values_by_station[row["station_id"]][variable].append(row[variable])
    means = [
        {
            "station_id": station,
            **{
                variable: np.mean(values)
                for variable, values in values_by_variable.items()
            },
        }
        for station, values_by_variable in values_by_station.items()
        if len(values_by_variable) == 3
    ]
    clustered_df = stations.cluster_stations(spark, data_dir)
    assert_same_rows(clustered_df.drop("cluster"), means)
    assert_good_clusters(collect_rows(clustered_df))
    assert sum(
        centre.stations
        for centre in water_types.cluster_centres(clustered_df).collect()
    ) == len(means)


@pytest.mark.parametrize(
    "carbon",
    [[1], [1, 1, 1, 1, 1], [1, 2, 3], [1] * 20 + [2, 3, 4], [1, 9, 1, 9, 1, 9, 5, 6]],
)
def test_clustering_handles_few_or_identical_stations(spark, carbon):
    rows = [
        {
            "station_id": f"S{i:02d}",
            "salinity_psu": 30.1,
            "npoc_ppm": value,
            "tn_ppm": 0.1,
        }
        for i, value in enumerate(carbon)
    ]
    assert_good_clusters(
        collect_rows(water_types.cluster_stations(make_df(spark, "measurements", rows)))
    )
