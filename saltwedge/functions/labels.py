"""Naming conventions for samples, checks, runs, stations and columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from saltwedge.functions.values import (
    SENTINEL_TEXT,
    ColumnOrName,
    as_column,
    contains,
    null_if_empty,
    strip,
)

SURFACE_LAYER = "S"


def base_name(path: ColumnOrName) -> Column:
    """Return the part of the path after the last '/'."""
    return F.substring_index(path, "/", -1)


def file_stem(path: ColumnOrName) -> Column:
    """Return the base name without its last extension."""
    return F.regexp_replace(base_name(path), r"\.[^.]*\z", "")


def is_rinse(sample_name: ColumnOrName, sample_id: ColumnOrName) -> Column:
    """Return whether the sample name or ID identifies a rinse vial."""
    return contains(sample_name, "Rinse") | contains(sample_id, "Rinse")


def sample_label(sample_name: ColumnOrName, sample_id: ColumnOrName) -> Column:
    """Return ``name-id``, or just the name if there is no ID. The result is never null."""
    return F.concat_ws(
        "-", F.coalesce(sample_name, F.lit("")), null_if_empty(sample_id)
    )


def is_check_label(label: ColumnOrName) -> Column:
    """Return whether a label identifies a quality control (QC) check."""
    return contains(label, "QC") & ~contains(label, "Rinse")


def is_numeric_label(label: ColumnOrName) -> Column:
    """Return whether a label consists of hyphen-separated numbers, as legacy reports require for samples."""
    number_pattern = r"[0-9]++(?:\.[0-9]++)?+"
    return strip(label).rlike(rf"\A{number_pattern}(?:-{number_pattern})*+\z")


def run_name(analyte: ColumnOrName, path: ColumnOrName) -> Column:
    """Build a report name from the analyte and the digits before the file name's first dot (usually the run date)."""
    digits = F.regexp_replace(F.substring_index(base_name(path), ".", 1), "[^0-9]", "")
    return F.concat(analyte, F.lit(" "), digits)


def legacy_run_name(analyte: ColumnOrName, path: ColumnOrName) -> Column:
    """An older report's name: ``TNDOC0412.txt`` gives ``TN0412`` for TN and ``DOC0412`` for NPOC."""
    analyte = as_column(analyte)
    stem = file_stem(path)
    return (
        F.when(analyte == "TN", F.overlay(stem, F.lit(""), 3, 3))
        .when(analyte == "NPOC", F.substr(stem, F.lit(3)))
        .otherwise(stem)
    )


def station_code(
    line: ColumnOrName, letter: ColumnOrName, number: ColumnOrName
) -> Column:
    """Build a field log station code such as ``MBA-3``. The result is null if any component is null."""
    return F.concat(line, letter, F.lit("-"), number)


def station_key(station_id: ColumnOrName) -> Column:
    """Normalise a station ID for storage: strip whitespace and use the sentinel value if it is null or empty."""
    return F.coalesce(null_if_empty(strip(station_id)), F.lit(SENTINEL_TEXT))


def layer_key(layer: ColumnOrName) -> Column:
    """Normalise a layer for storage, defaulting to the surface layer if it is null or empty."""
    return F.coalesce(null_if_empty(layer), F.lit(SURFACE_LAYER))


def normalise_header(header: ColumnOrName) -> Column:
    """Strip and lowercase a header for alias lookup."""
    return F.lower(strip(header))


def sanitise_header(normalised_header: ColumnOrName) -> Column:
    """A folded header as a column name: ``wind speed (m/s)`` gives ``wind_speed_m_s``."""
    return F.btrim(F.regexp_replace(normalised_header, "[^a-z0-9]+", "_"), F.lit("_"))
