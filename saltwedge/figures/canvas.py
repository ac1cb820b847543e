"""Render and save figures from DataFrames of panels and points.

Points are binned rather than sampled: they share a mark only if their pixel bin, shade, label and name all match.
For unnamed points, the number of marks is therefore bounded by the canvas size, regardless of row count.
"""

import posixpath
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwedge.figures.svg import PLOT_HEIGHT, PLOT_WIDTH, render_svg
from saltwedge.functions.values import ColumnOrName
from saltwedge.operators.frames import conform_to_schema
from saltwedge.skew.joins import null_safe_join
from saltwedge.skew.partitions import fan_out
from saltwedge.storage.filesystem import task_filesystem
from saltwedge.storage.scratch import materialise

# Supported panel columns. The axes span all of the panel's points as well as any explicit limits.
_PANEL_SCHEMA = {
    "figure_path": "string",
    "panel": "int",
    **dict.fromkeys(("title", "note", "x_label", "y_label"), "string"),
    **dict.fromkeys(
        ("slope", "intercept", "x_min", "x_max", "y_min", "y_max"), "double"
    ),
    "alert": "boolean",
    "legend": "array<struct<label string, shade double>>",
}
# `shade` ranges from 0 to 1, and null gives a hollow mark. `label` is drawn as text; `name` is the tooltip.
_POINT_SCHEMA = {
    "panel": "int",
    "x": "double",
    "y": "double",
    "shade": "double",
    "label": "string",
    "name": "string",
}
_BIN_SIZE_PIXELS = 2
_SHADE_STEPS = 32


def figure_file_name(display_name: ColumnOrName, *key_cols: ColumnOrName) -> Column:
    """Build a sanitised ``.svg`` file name, with a hash of ``key_cols`` to avoid display name collisions."""
    safe_name = F.regexp_replace(display_name, "[^A-Za-z0-9-]+", "_").substr(1, 120)
    return F.concat(
        safe_name,
        F.lit("_"),
        F.sha2(F.to_json(F.array(*key_cols)), 256).substr(1, 12),
        F.lit(".svg"),
    )


def save_figures(
    panels: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Write one figure per key to its ``figure_path``. Return the keys, paths, and ``marks`` and ``points`` counts.

    ``panels`` has one row per key and ``panel``; ``points`` holds their ``x`` and ``y`` values. The remaining
    columns of ``_PANEL_SCHEMA`` and ``_POINT_SCHEMA`` are optional. Paths must include a URI scheme. Writes are
    idempotent: a retried task writes the same bytes to the same file.
    """
    key_types = {name: dtype for name, dtype in panels.dtypes if name in keys}
    panel_key = [*keys, "panel"]
    points = materialise(
        conform_to_schema(points, key_types | _POINT_SCHEMA).dropna(subset=["x", "y"])
    )
    extents = points.groupBy(*panel_key).agg(
        *(
            F.expr(f"{bound}({axis}) AS {bound}_{axis}")
            for axis in "xy"
            for bound in ("min", "max")
        )
    )
    panels_with_limits = null_safe_join(
        conform_to_schema(panels, key_types | _PANEL_SCHEMA), extents, panel_key, "left"
    )
    panels_with_limits = materialise(
        panels_with_limits.withColumns(_axis_limits("x") | _axis_limits("y"))
    )

    def to_pixel_bin(fraction_expr: str, axis_pixels: int) -> str:
        return f"int(rint({fraction_expr} * {axis_pixels // _BIN_SIZE_PIXELS})) * {_BIN_SIZE_PIXELS}"

    marks = (
        null_safe_join(points, panels_with_limits, panel_key)
        .groupBy(
            *panel_key,
            F.expr(to_pixel_bin("(x - x_min) / (x_max - x_min)", PLOT_WIDTH)).alias(
                "left"
            ),
            F.expr(to_pixel_bin("(y_max - y) / (y_max - y_min)", PLOT_HEIGHT)).alias(
                "top"
            ),
            F.expr(f"rint(shade * {_SHADE_STEPS}) / {_SHADE_STEPS} AS shade"),
            "label",
            "name",
        )
        .count()
        .groupBy(*panel_key)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("label", "shade", "left", "top", "name", "count")
                )
            ).alias("marks")
        )
    )
    panel_struct = F.struct(
        *(name for name in _PANEL_SCHEMA if name != "figure_path"), "marks"
    )
    figures = (
        fan_out(null_safe_join(panels_with_limits, marks, panel_key, "left"), *keys)
        .groupBy(*keys, "figure_path")
        .agg(
            F.expr("coalesce(sum(array_size(marks)), 0) AS marks"),
            F.expr(
                "coalesce(sum(aggregate(marks, 0L, (total, mark) -> total + mark.count)), 0) AS points"
            ),
            F.sort_array(F.collect_list(panel_struct)).alias("panels"),
        )
    )
    return materialise(figures.mapInArrow(_save_batches, figures.drop("panels").schema))


def _axis_limits(axis: str) -> dict[str, Column]:
    """Return axis limits padded beyond the data extent, so the range is never zero."""
    margin = f"greatest((max_{axis} - min_{axis}) * 0.03, abs(max_{axis}) * 1e-6, 1e-6)"
    return {
        f"{axis}_min": F.expr(
            f"IF({axis}_min < min_{axis}, {axis}_min, min_{axis} - {margin})"
        ),
        f"{axis}_max": F.expr(
            f"IF({axis}_max > max_{axis}, {axis}_max, max_{axis} + {margin})"
        ),
    }


def _save_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filesystem_cache = {}
    for batch in batches:
        for path, panels in zip(batch["figure_path"].to_pylist(), batch["panels"]):
            filesystem, output_path = task_filesystem(path, filesystem_cache)
            filesystem.create_dir(posixpath.dirname(output_path))
            with filesystem.open_output_stream(output_path) as file:
                file.write(render_svg(panels.as_py()).encode())
        yield batch.drop_columns("panels")
