"""Render scatter plot panels as SVG. Mark positions are precomputed in ``saltwedge.figures.canvas``."""

import math
import re
from collections.abc import Iterator
from xml.sax.saxutils import escape

PLOT_WIDTH, PLOT_HEIGHT = 520, 260

_LEFT, _RIGHT, _TOP, _BOTTOM = 76, 110, 56, 52
_INK, _MUTED, _GRID, _LINE, _ALERT = (
    "#1a1a1a",
    "#595959",
    "#e3e3e3",
    "#1f5fbf",
    "#c62828",
)
# RGB endpoints of the colour scale, for shades 0 and 1.
_LIGHT, _DARK = (134, 182, 239), (13, 41, 92)
_MAX_TICK_INTERVALS = 8


def render_svg(panels: list[dict]) -> str:
    """Return an SVG document with the panels stacked vertically."""
    width = _LEFT + PLOT_WIDTH + _RIGHT
    height = _TOP + PLOT_HEIGHT + _BOTTOM
    body = "".join(
        f'<g transform="translate({_LEFT} {index * height + _TOP})">{_render_panel(panel)}</g>'
        for index, panel in enumerate(panels)
    )
    return (
        f'<svg xmlns="http://www.w3.org/2000/svg" width="{width}" height="{height * len(panels)}" '
        f'font-family="sans-serif" font-size="11"><rect width="100%" height="100%" fill="white"/>{body}</svg>\n'
    )


def _render_panel(panel: dict) -> str:
    elements = [
        _text(0, -32, panel["title"], 'font-size="14" font-weight="bold"', _INK),
        _text(0, -14, panel["note"]),
        _text(
            PLOT_WIDTH / 2, PLOT_HEIGHT + 36, panel["x_label"], 'text-anchor="middle"'
        ),
        _text(
            -PLOT_HEIGHT / 2,
            -60,
            panel["y_label"],
            'text-anchor="middle" transform="rotate(-90)"',
        ),
        f'<rect width="{PLOT_WIDTH}" height="{PLOT_HEIGHT}" fill="none" stroke="{_GRID}"/>',
    ]
    if panel["marks"]:
        elements += [*_render_axes(panel), _line(panel), *map(_mark, panel["marks"])]
        for index, entry in enumerate(panel["legend"] or []):
            elements.append(
                _mark({"left": PLOT_WIDTH + 16, "top": 6 + 13 * index, **entry})
            )
    return "".join(elements)


def _render_axes(panel: dict) -> Iterator[str]:
    for label, fraction in _ticks(panel["x_min"], panel["x_max"]):
        left = round(fraction * PLOT_WIDTH)
        yield f'<path d="M{left} 0V{PLOT_HEIGHT}" stroke="{_GRID}"/>'
        yield _text(left, PLOT_HEIGHT + 16, label, 'text-anchor="middle"')
    for label, fraction in _ticks(panel["y_min"], panel["y_max"]):
        top = round((1 - fraction) * PLOT_HEIGHT)
        yield f'<path d="M0 {top}H{PLOT_WIDTH}" stroke="{_GRID}"/>'
        yield _text(-8, top + 4, label, 'text-anchor="end"')


def _ticks(axis_min: float, axis_max: float) -> Iterator[tuple[str, float]]:
    """Yield each tick's label and fractional axis position, in steps of 1, 2 or 5 times a power of ten."""
    min_step = (axis_max - axis_min) / _MAX_TICK_INTERVALS
    magnitude = 10.0 ** math.floor(math.log10(min_step))
    step = next(
        (magnitude * factor for factor in (1, 2, 5) if magnitude * factor >= min_step),
        magnitude * 10,
    )
    for index in range(math.ceil(axis_min / step), math.floor(axis_max / step) + 1):
        yield f"{index * step:.8g}", (index * step - axis_min) / (axis_max - axis_min)


def _line(panel: dict) -> str:
    if panel["slope"] is None:
        return ""
    y_values = (
        panel["slope"] * panel[bound] + panel["intercept"]
        for bound in ("x_min", "x_max")
    )
    y1, y2 = (
        PLOT_HEIGHT * (panel["y_max"] - y) / (panel["y_max"] - panel["y_min"])
        for y in y_values
    )
    colour = _ALERT if panel["alert"] else _LINE
    line = f'<line y1="{y1:.1f}" x2="{PLOT_WIDTH}" y2="{y2:.1f}" stroke="{colour}" stroke-width="2"/>'
    return f'<svg width="{PLOT_WIDTH}" height="{PLOT_HEIGHT}">{line}</svg>'


def _mark(mark: dict) -> str:
    style = f'fill="none" stroke="{_INK}"'
    if mark["shade"] is not None:
        colour = bytes(
            round(light + mark["shade"] * (dark - light))
            for light, dark in zip(_LIGHT, _DARK)
        )
        style = f'fill="#{colour.hex()}" stroke="white"'
    tooltip_text = mark.get("name") or (
        f"{mark['count']} points" if mark.get("count", 1) > 1 else ""
    )
    tooltip = f"<title>{_escape_text(tooltip_text)}</title>" if tooltip_text else ""
    circle = f'<circle cx="{mark["left"]}" cy="{mark["top"]}" r="4" {style}>{tooltip}</circle>'
    return circle + _text(mark["left"] + 8, mark["top"] + 4, mark["label"], colour=_INK)


def _text(
    left: float, top: float, text: str | None, style: str = "", colour: str = _MUTED
) -> str:
    if not text:
        return ""
    return f'<text x="{left:g}" y="{top:g}" fill="{colour}" {style}>{_escape_text(text)}</text>'


def _escape_text(text: str) -> str:
    return escape(re.sub(r"[\x00-\x1f\ufffe\uffff]", " ", text))
