"""Least-squares linear regression using aggregates that Spark can merge across partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.values import ColumnOrName, as_column
from saltwedge.skew.windows import alias_columns

# Minimum R-squared for a calibration to be considered reliable.
MIN_R_SQUARED = 0.999

_MOMENTS = {
    "x_min": "min({x})",
    "x_max": "max({x})",
    "x_mean": "avg({x})",
    "x_variance": "var_pop({x})",
    "y_min": "min({y})",
    "y_max": "max({y})",
    "y_mean": "avg({y})",
    "y_variance": "var_pop({y})",
    "covariance": "covar_pop({x}, {y})",
}


def line_moments(x: str, y: str, where: str = "true") -> dict[str, Column]:
    """Return the aggregates for ``with_line_fit``, over rows that match ``where`` and have non-null ``x`` and ``y``.

    All three arguments are SQL expressions.
    """
    is_valid = f"({where}) AND {x} IS NOT NULL AND {y} IS NOT NULL"
    masked_inputs = {
        "x": f"IF({is_valid}, {x}, NULL)",
        "y": f"IF({is_valid}, {y}, NULL)",
    }
    return {name: F.expr(sql.format(**masked_inputs)) for name, sql in _MOMENTS.items()}


def pooled_sums(count_col: str) -> dict[str, Column]:
    """Return the first-stage aggregates for merging partial ``line_moments``, weighted by ``count_col``."""
    sums = {f"_{axis}_sum": F.expr(f"sum({count_col} * {axis}_mean)") for axis in "xy"}
    bounds = {
        f"{axis}_{agg}": F.expr(f"{agg}({axis}_{agg})")
        for axis in "xy"
        for agg in ("min", "max")
    }
    return {"_points": F.sum(count_col), **sums, **bounds}


def pooled_spreads(count_col: str) -> dict[str, Column]:
    """Return the second-stage aggregates, which merge partial variances and covariances.

    Input rows must include the ``pooled_sums`` columns. Use ``pooled_means`` to complete the merge.
    """
    dx, dy = (f"({axis}_mean - try_divide(_{axis}_sum, _points))" for axis in "xy")
    between_group = {
        "x_variance": f"{dx} * {dx}",
        "y_variance": f"{dy} * {dy}",
        "covariance": f"{dx} * {dy}",
    }
    return {
        name: F.expr(f"sum(try_divide({count_col}, _points) * ({name} + {term}))")
        for name, term in between_group.items()
    }


def pooled_means() -> dict[str, Column]:
    """Return the overall means, computed from the ``pooled_sums`` columns."""
    return {
        f"{axis}_mean": F.expr(f"try_divide(_{axis}_sum, _points)") for axis in "xy"
    }


def with_line_fit(
    moments: DataFrame, *, min_spread: float = 0.0, allow_flat: bool = False
) -> DataFrame:
    """Replace the ``line_moments`` columns with ``slope``, ``intercept`` and ``r_squared``.

    They are null unless the ranges of x and y both exceed ``min_spread``. ``allow_flat`` skips the check on y.
    """
    x_varies = f"x_max - x_min > {min_spread}D"
    y_varies = f"y_max - y_min > {min_spread}D"
    can_fit = x_varies if allow_flat else f"{x_varies} AND {y_varies}"
    # Floating-point error can make a zero covariance slightly non-zero. Treat it as zero so callers don't divide by it.
    is_flat = "covariance * covariance <= 1e-28 * x_variance * y_variance"
    slope = f"IF({can_fit}, IF({is_flat}, 0, try_divide(covariance, x_variance)), NULL)"
    return (
        moments.selectExpr("*", f"{slope} AS slope")
        .selectExpr(
            "*",
            "y_mean - slope * x_mean AS intercept",
            "IF(slope * covariance > y_variance, 1, try_divide(slope * covariance, y_variance)) AS r_squared",
        )
        .drop(*_MOMENTS)
    )


def fit_lines(
    points: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    *aggregates: Column,
    min_spread: float = 0.0,
) -> DataFrame:
    """Return one row per key with the linear regression of ``y`` on ``x`` and any additional ``aggregates``."""
    moments = points.groupBy(*keys).agg(*aggregates, *alias_columns(line_moments(x, y)))
    return with_line_fit(moments, min_spread=min_spread)


def predict_y(x: ColumnOrName) -> Column:
    """Evaluate the row's fitted line at ``x``."""
    return F.col("slope") * as_column(x) + F.col("intercept")


def solve_for_x(y: ColumnOrName) -> Column:
    """Solve the row's fitted line for x given ``y``. Return null if the slope is zero."""
    return F.try_divide(as_column(y) - F.col("intercept"), "slope")


def is_poor_fit(
    r_squared: ColumnOrName, threshold: float = MIN_R_SQUARED, inclusive: bool = False
) -> Column:
    """Return whether R-squared is below ``threshold``, or at or below it if ``inclusive`` is true."""
    r_squared = as_column(r_squared)
    return r_squared <= threshold if inclusive else r_squared < threshold
