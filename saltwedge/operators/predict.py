"""Lightweight regression models trained on historical lab data.

Spark reduces the training rows to a fixed-size summary in one pass, the coefficients are solved from that
summary, and the model is applied as a column expression. A fifth of the labelled rows is held out as a test set.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.values import present
from saltwedge.operators.frames import decode_missing, require_variable
from saltwedge.schemas import MEASUREMENT_KEY
from saltwedge.skew.joins import null_safe_join
from saltwedge.skew.medians import aggregate_with_medians
from saltwedge.skew.ordering import with_exclusive_prefix_sum
from saltwedge.storage.scratch import materialise

FIELD_READINGS = ("salinity_psu", "temp_c")
REPLICATE_KEY = ["raw_file", "analyte", "sample_name", "sample_id", "spl_no"]

# Prior means for the intercept, log deviation and over-range weights.
_PRIOR_WEIGHTS = np.array([0.0, 1.0, 0.0])
# Ensure the score increases with deviation, even if sparse or noisy labels suggest otherwise.
_MIN_DEVIATION_WEIGHT = 0.1
# Typical relative deviation between replicates. Smaller deviations are mostly noise.
_ORDINARY_DEVIATION = 0.01


def predict_missing_values(
    measurements: DataFrame,
    target_col: str = "npoc_ppm",
    features: Sequence[str] = FIELD_READINGS,
) -> DataFrame:
    """Predict a lab variable from field readings by least squares, for rows with a timestamp and all features.

    ``split`` is 'fill' where the target is missing, 'test' on days of the month divisible by five, and
    otherwise 'train'. Estimates are written to ``predicted`` and do not overwrite the target column.
    """
    columns = [*features, target_col]
    for column in columns:
        require_variable(measurements, column)
    split_sql = f"IF({target_col} IS NULL, 'fill', IF(day(sampled_at) % 5 = 0, 'test', 'train')) AS split"
    rows = (
        decode_missing(measurements, columns)
        .dropna(subset=["sampled_at", *features])
        .selectExpr("*", split_sql)
    )

    means, covariances = (
        rows.filter("split = 'train'")
        .agg(
            F.array(*map(F.avg, columns)),
            F.array(*(F.covar_pop(a, b) for a in features for b in columns)),
        )
        .first()
    )
    predicted = F.lit(None).cast("double")
    if means[-1] is not None:
        normal_equations = np.reshape(covariances, (len(features), -1))
        weights = np.linalg.lstsq(
            normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-12
        )[0]
        predicted = _linear_predictor(features, weights) + float(
            means[-1] - weights @ means[:-1]
        )
    return rows.select(
        *MEASUREMENT_KEY, "split", target_col, predicted.alias("predicted")
    )


def prediction_error(predictions: DataFrame, target_col: str = "npoc_ppm") -> DataFrame:
    """Return one row with the test set size and ``rmse`` for the output of ``predict_missing_values``."""
    test_set = predictions.filter("split = 'test'")
    return test_set.selectExpr(
        "count(*) AS test_rows", f"sqrt(avg(pow(predicted - {target_col}, 2))) AS rmse"
    )


def _linear_predictor(features: Sequence[str], weights: np.ndarray) -> Column:
    return sum(
        F.col(feature) * weight for feature, weight in zip(features, weights.tolist())
    )


def score_injections(injections: DataFrame, bin_width: float = 0.01) -> DataFrame:
    """Estimate the probability that an operator excludes each injection, by logistic regression on past decisions.

    The features are the peak area's deviation from the median of its replicates, and whether the analyser
    reported it as over range. ``split`` is 'new' for unreviewed injections, 'test' for row numbers
    divisible by five, and otherwise 'train'.

    All training rows are used. For fitting, their log deviation is rounded to a multiple of ``bin_width``,
    which reduces them to a small histogram in one pass. Scoring uses the unrounded values.
    """
    is_reviewed = F.expr("(excluded IN (0, 1)) <=> true")
    rows = injections.withColumns(
        {"area": present("area"), "reviewed": is_reviewed}
    ).filter("area IS NOT NULL")
    medians = aggregate_with_medians(
        rows, [*REPLICATE_KEY, "reviewed"], {"typical_area": "area"}
    )
    features = {
        "log_deviation": f"ln(abs(area - typical_area) / (abs(typical_area) + 1) + {_ORDINARY_DEVIATION}D)",
        "over_range": "double(result_text <=> 'Over range')",
    }
    rows = materialise(
        null_safe_join(rows, medians, [*REPLICATE_KEY, "reviewed"]).selectExpr(
            "raw_file",
            "row_no",
            "IF(NOT reviewed, 'new', IF(row_no % 5 = 0, 'test', 'train')) AS split",
            "excluded",
            *(f"{sql} AS {name}" for name, sql in features.items()),
        )
    )

    # Binned logarithms of doubles have bounded cardinality, so the histogram is safe to collect at any scale.
    bins = (F.rint(F.col(name) / bin_width) * bin_width for name in features)
    histogram = (
        rows.filter("split = 'train'")
        .groupBy(*bins)
        .agg(F.count("*"), F.sum("excluded"))
        .collect()
    )
    histogram = np.reshape(sorted(histogram), (-1, len(features) + 2))
    weights = _fit_logistic(histogram, _PRIOR_WEIGHTS, free=[0, 1, 2])
    if weights[1] < _MIN_DEVIATION_WEIGHT:
        weights = _fit_logistic(
            histogram, np.array([0, _MIN_DEVIATION_WEIGHT, 0]), free=[0, 2]
        )
    log_odds = _linear_predictor(list(features), weights[1:]) + float(weights[0])
    return rows.withColumn("score", 1 / (1 + F.exp(-log_odds))).drop(*features)


def _fit_logistic(
    histogram: np.ndarray, weights: np.ndarray, free: list[int]
) -> np.ndarray:
    """Fit a logistic regression with a Gaussian prior by Newton's method, updating only the ``free`` weights.

    Each ``histogram`` row holds the feature values, the row count and the number of positives.
    """
    design = np.column_stack([np.ones(len(histogram)), histogram[:, :-2]])
    counts = histogram[:, -2]
    positives = histogram[:, -1]

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        offset = weights - _PRIOR_WEIGHTS
        return (
            counts @ np.logaddexp(0, log_odds)
            - positives @ log_odds
            + offset @ offset / 2
        )

    while True:
        probability = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = (
            design.T @ (counts * probability - positives) + weights - _PRIOR_WEIGHTS
        )
        hessian = (
            design.T * counts * probability * (1 - probability)
        ) @ design + np.eye(len(weights))
        step = np.zeros(len(weights))
        step[free] = np.linalg.solve(hessian[np.ix_(free, free)], gradient[free])
        while loss(weights - step) >= loss(weights):
            if np.abs(step).max() < 1e-9:
                return weights
            step /= 2
        weights = weights - step


def area_under_roc(scores: DataFrame) -> DataFrame:
    """Return one row with the test set size and exact ``auc`` for the output of ``score_injections``."""
    label_counts = (
        scores.filter("split = 'test'")
        .groupBy("score")
        .agg(
            F.expr("count_if(excluded = 1) AS positives"),
            F.expr("count_if(excluded = 0) AS negatives"),
        )
    )
    return with_exclusive_prefix_sum(
        label_counts, "beaten", F.col("negatives"), ["score"]
    ).selectExpr(
        "coalesce(sum(positives + negatives), 0) AS test_rows",
        "try_divide(sum(positives * (beaten + negatives / 2)), double(sum(positives)) * sum(negatives)) AS auc",
    )
