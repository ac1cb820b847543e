"""Refit poor calibrations as a lab operator would, removing the worst outlier standard until the curve passes."""

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import groupby, takewhile
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwedge.operators.calibration import CURVE_KEY, select_standards
from saltwedge.operators.frames import union_tables
from saltwedge.operators.lines import (
    MIN_R_SQUARED,
    fit_lines,
    is_poor_fit,
    line_moments,
    predict_y,
)
from saltwedge.skew.groups import max_group_rows, split_by_size
from saltwedge.skew.joins import null_safe_join, prepare_lookup_table
from saltwedge.skew.partitions import fan_out
from saltwedge.skew.windows import alias_columns
from saltwedge.storage.scratch import materialise, materialise_with_counts

# Minimum number of distinct concentrations a curve must retain.
MIN_LEVELS = 3
# Round residuals to this many decimals so that floating-point error does not break ties.
_DECIMALS = 6

_RESULT_SCHEMA = """raw_file string, curve_id string, removed_rows array<bigint>, standards_left bigint,
    slope double, intercept double, r_squared double, finished boolean"""


def refit_flagged_curves(
    injections: DataFrame, min_r_squared: float = MIN_R_SQUARED
) -> DataFrame:
    """Refit each flagged curve; return the removed standards in order, the final fit and a ``recovered`` flag.

    Each step removes the standard with the largest residual, breaking ties by earliest row. Removal stops
    if it would leave fewer than ``MIN_LEVELS`` distinct concentrations or only one distinct area.
    """
    points = select_standards(injections)
    flagged = fit_lines(points, CURVE_KEY, "conc", "area").where(
        is_poor_fit("r_squared", min_r_squared)
    )
    regular, oversized = split_by_size(
        materialise(null_safe_join(points, flagged, CURVE_KEY, "left_semi")), CURVE_KEY
    )
    results = _refit_curves(_collect_curve_points(regular), min_r_squared)
    if oversized is not None:
        results = results.unionByName(_refit_distributed(oversized, min_r_squared))
    return results.drop("finished").withColumn(
        "recovered", ~is_poor_fit("r_squared", min_r_squared)
    )


def _collect_curve_points(points: DataFrame) -> DataFrame:
    grouped = fan_out(points, *CURVE_KEY).groupBy(*CURVE_KEY)
    curve_points = grouped.agg(
        F.expr("collect_list(struct(row_no, conc, area)) AS points")
    )
    return curve_points.select(
        *CURVE_KEY, "points.row_no", "points.conc", "points.area"
    )


def _refit_curves(curve_points: DataFrame, min_r_squared: float) -> DataFrame:
    return curve_points.mapInPandas(
        partial(_refit_batches, min_r_squared=min_r_squared), _RESULT_SCHEMA
    )


def _refit_distributed(points: DataFrame, min_r_squared: float) -> DataFrame:
    """Refit curves whose standards exceed the per-task row limit.

    In each pass, a task receives a curve's outlier candidates and summary statistics for the ``rest``. It removes
    candidates while it can prove that no other standard has a larger residual; the next pass resumes from there.
    """
    passes = []
    while True:
        result = _refit_curves(
            _split_outlier_candidates(points), min_r_squared
        ).withColumn("pass", F.lit(len(passes)))
        result, counts = materialise_with_counts(result, unfinished=~F.col("finished"))
        passes.append(result)
        if not counts["unfinished"]:
            break
        removed_rows = result.select(
            "raw_file", F.explode("removed_rows").alias("row_no")
        )
        points = null_safe_join(
            points, result.where("NOT finished"), CURVE_KEY, "left_semi"
        )
        points = materialise(
            points.join(removed_rows, ["raw_file", "row_no"], "left_anti")
        )

    last_pass_columns = [
        "standards_left",
        "slope",
        "intercept",
        "r_squared",
        "finished",
    ]
    removed_rows_expr = "flatten(sort_array(collect_list(struct(pass, removed_rows))).removed_rows) AS removed_rows"
    return (
        union_tables(passes)
        .groupBy(*CURVE_KEY)
        .agg(
            F.expr(removed_rows_expr),
            *(F.max_by(name, "pass").alias(name) for name in last_pass_columns),
        )
    )


def _split_outlier_candidates(points: DataFrame) -> DataFrame:
    """Collect each curve's largest-residual standards, up to about the per-task row limit, and summarise the rest.

    If ties for the largest residual exceed the limit, the candidates are the earliest standard and its duplicates
    within that many rows. Later duplicates are summarised, with their concentration and area in ``rest.twins``.
    """
    limit = max_group_rows(points.sparkSession)
    fits = fit_lines(points, CURVE_KEY, "conc", "area").drop("r_squared")
    residual = F.round(F.abs(F.col("area") - predict_y("conc")), _DECIMALS)
    scored = null_safe_join(points, prepare_lookup_table(fits), CURVE_KEY).withColumn(
        "residual", residual
    )

    # Residual cutoffs for the top half, top quarter and so on. A curve within the row limit needs no cutoff.
    quantiles = F.percentile_approx(
        "residual", [1 - 0.5**halvings for halvings in range(1, 48)]
    )
    halvings = F.ceil(F.log2(F.count("*") / limit)).cast("int")
    cutoffs = scored.groupBy(*CURVE_KEY).agg(
        F.get(quantiles, halvings - 1).alias("cutoff"),
        F.expr("min(struct(-residual, row_no, conc, area)) AS worst"),
    )
    scored = null_safe_join(scored, prepare_lookup_table(cutoffs), CURVE_KEY)
    matches_worst = F.expr("conc = worst.conc AND area = worst.area")
    is_candidate = F.expr("cutoff IS NULL OR residual > cutoff") | (
        matches_worst & F.expr(f"row_no - worst.row_no < {limit}")
    )

    summary = F.struct(
        F.count("*").alias("count"),
        F.count_distinct("conc").alias("levels"),
        F.max(F.when(matches_worst, 0).otherwise(F.col("residual"))).alias("residual"),
        F.max(F.when(matches_worst, F.array("conc", "area"))).alias("twins"),
        *(F.max(name).alias(name) for name in ("slope", "intercept")),
        *alias_columns(line_moments("conc", "area")),
    )
    summaries = (
        scored.where(~is_candidate).groupBy(*CURVE_KEY).agg(summary.alias("rest"))
    )
    return _collect_curve_points(scored.where(is_candidate)).join(
        summaries, CURVE_KEY, "left"
    )


class _LineFit(NamedTuple):
    count: int
    slope: float
    intercept: float
    r_squared: float


class _RegressionSums:
    """Running sums for linear regression. Arithmetic is exact, so removing an outlier leaves no rounding error."""

    def __init__(self):
        self.count = self.x = self.y = self.xx = self.xy = self.yy = 0

    def add(
        self, count: int, x: float, y: float, moments: Sequence[float] = (0, 0, 0)
    ) -> None:
        """Add ``count`` points with means ``x`` and ``y`` and ``moments`` (x variance, covariance, y variance)."""
        x, y, xx, xy, yy = map(Fraction, (x, y, *moments))
        self.count += count
        self.x += count * x
        self.y += count * y
        self.xx += count * (x * x + xx)
        self.xy += count * (x * y + xy)
        self.yy += count * (y * y + yy)

    def fit(self) -> _LineFit:
        x_mean = self.x / self.count
        y_mean = self.y / self.count
        sxx = self.xx - self.x * x_mean
        sxy = self.xy - self.x * y_mean
        syy = self.yy - self.y * y_mean
        slope = sxy / sxx
        return _LineFit(
            self.count,
            float(slope),
            float(y_mean - slope * x_mean),
            min(float(slope * sxy / syy), 1.0),
        )


class _RemainingStandards:
    """A curve's remaining standards, sorted by area per level so the largest residual is at a level's endpoint."""

    def __init__(self, row_nos: np.ndarray, concs: np.ndarray, areas: np.ndarray):
        self.rows = defaultdict(deque)
        for conc, area, row_no in sorted(
            zip(concs.tolist(), areas.tolist(), row_nos.tolist())
        ):
            self.rows[conc, area].append(row_no)
        self._levels = {
            conc: deque(area for _, area in points)
            for conc, points in groupby(self.rows, itemgetter(0))
        }
        self._concs = np.array(list(self._levels))
        self._ends = np.array(
            [(level[0], level[-1]) for level in self._levels.values()]
        )

    def worst(self, fit: _LineFit) -> tuple[float, tuple[float, float]]:
        """Return the largest residual and the (concentration, area) of the earliest standard that has it."""

        def residual(conc, area):
            return np.abs(area - fit.slope * conc - fit.intercept).round(_DECIMALS)

        endpoint_residuals = residual(self._concs[:, None], self._ends)
        max_residual = np.nanmax(endpoint_residuals)
        ties = []
        for level, end in np.argwhere(endpoint_residuals == max_residual):
            conc = self._concs[level]
            ordered_areas = reversed(self._levels[conc]) if end else self._levels[conc]
            ties += takewhile(
                lambda point: residual(*point) == max_residual,
                ((conc, area) for area in ordered_areas),
            )
        return max_residual, min(ties, key=lambda point: self.rows[point][0])

    def remove(self, conc: float, area: float) -> int:
        """Remove the earliest standard with this concentration and area, and return its row number."""
        row_no = self.rows[conc, area].popleft()
        if not self.rows[conc, area]:
            del self.rows[conc, area]
            level = self._levels[conc]
            del level[-1 if level[-1] == area else level.index(area)]
            self._ends[self._concs.searchsorted(conc)] = (
                (level[0], level[-1]) if level else np.nan
            )
        return row_no


def _refit_batches(
    batches: Iterator[pd.DataFrame], min_r_squared: float
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame(
            (curve["raw_file"], curve["curve_id"], *_refit_curve(curve, min_r_squared))
            for curve in batch.to_dict("records")
        )


def _refit_curve(curve: dict, min_r_squared: float) -> tuple:
    """Remove one curve's outliers; return their row numbers, the final fit and whether refitting is finished."""
    remaining = _RemainingStandards(curve["row_no"], curve["conc"], curve["area"])
    sums = _RegressionSums()
    summary = curve.get("rest")
    conc_counts = Counter(curve["conc"].tolist())
    area_counts = Counter(curve["area"].tolist())
    for point, row_nos in remaining.rows.items():
        sums.add(len(row_nos), *point)
    if summary:
        moments = [summary[name] for name in ("x_variance", "covariance", "y_variance")]
        sums.add(int(summary["count"]), summary["x_mean"], summary["y_mean"], moments)
        conc_counts.update(
            [
                summary["x_min"],
                summary["x_max"],
                *(["between"] if summary["levels"] > 2 else []),
            ]
        )
        area_counts.update([summary["y_min"], summary["y_max"]])

    removed_rows = []
    while (fit := sums.fit()).r_squared < min_r_squared:
        # Summarised duplicates ("twins") cannot be the next outlier while an earlier duplicate is still a candidate.
        if not remaining.rows or (
            summary
            and summary["twins"] is not None
            and tuple(summary["twins"]) not in remaining.rows
        ):
            return removed_rows, *fit, False
        max_residual, (conc, area) = remaining.worst(fit)
        if (
            summary
            and removed_rows
            and max_residual <= _residual_upper_bound(summary, fit)
        ):
            return removed_rows, *fit, False
        if (
            _decrement_count(conc_counts, conc) < MIN_LEVELS
            or _decrement_count(area_counts, area) < 2
        ):
            break
        removed_rows.append(remaining.remove(conc, area))
        sums.add(-1, conc, area)
    return removed_rows, *fit, True


def _decrement_count(counts: Counter, value: float) -> int:
    """Decrement the count of ``value`` and return the number of distinct values remaining."""
    counts[value] -= 1
    if not counts[value]:
        del counts[value]
    return len(counts)


def _residual_upper_bound(summary: dict, fit: _LineFit) -> float:
    """Bound the summarised residuals: none can grow by more than the line's largest shift at ``x_min`` or ``x_max``."""
    slope_delta = fit.slope - summary["slope"]
    intercept_delta = fit.intercept - summary["intercept"]
    max_shift = max(
        abs(slope_delta * summary[endpoint] + intercept_delta)
        for endpoint in ("x_min", "x_max")
    )
    return summary["residual"] + max_shift + 10**-_DECIMALS
