"""Schemas and keys of the laboratory's tables. Each schema maps column names to Spark SQL types."""

from collections.abc import Mapping

VARIABLES = (
    "temp_c",
    "do_mg_l",
    "do_percent",
    "conductivity_spc_us_cm",
    "salinity_psu",
    "ph",
    "dic_ppm",
    "npoc_ppm",
    "tn_ppm",
    "no3_no2_um",
    "no3_um",
    "no2_um",
    "nh4_um",
    "po4_um",
    "dsi_um",
    "pp_um",
    "tdp_um",
    "nitrogen_ug_l",
    "carbon_ug_l",
    "chla_ug_l",
    "tss_mg_l",
)

STATION_KEY = ["station_id"]
MEASUREMENT_KEY = ["station_id", "sampled_at", "layer"]

# Map column holding a loaded table's cells whose header has no alias, keyed by sanitised header.
EXTRA_COLUMNS = "extra_columns"
# Struct column that duplicates the numeric cells of that map as typed fields, so each can be read independently.
EXTRA_NUMBERS = "extra_numbers"

STATIONS = {
    "station_id": "string",
    "latitude": "double",
    "longitude": "double",
    "station_type": "string",
    "node_schism": "string",
    "ave_depth_model_m": "double",
    "source_file": "string",
}

MEASUREMENTS = {
    "station_id": "string",
    "sampled_at": "timestamp_ntz",
    "layer": "string",
    "unique_id": "string",
    "cruise_id": "string",
    "sample_year": "int",
    "sample_date": "string",
    "time_local": "string",
    "time_utc": "string",
    "station_type": "string",
    "node_schism": "string",
    "ctd_number": "string",
    "latitude": "double",
    "longitude": "double",
    "latitude_intended": "double",
    "longitude_intended": "double",
    "measurement_depth_m": "double",
    "secchi_depth_m": "double",
    "sonar_depth_m": "double",
    "ave_depth_model_m": "double",
    **dict.fromkeys(VARIABLES, "double"),
    "notes": "string",
    "source_file": "string",
}

MEASUREMENT_LOADS = {
    "load_id": "bigint",
    "row_no": "bigint",
    "received_at": "timestamp_ntz",
    **{
        name: dtype
        for name, dtype in MEASUREMENTS.items()
        if name not in ("node_schism", "ctd_number")
    },
    "turbidity_ntu": "double",
}

INJECTIONS = {
    "raw_file": "string",
    "row_no": "bigint",
    "sample_type": "string",
    "analyte": "string",
    "sample_name": "string",
    "sample_id": "string",
    "origin": "string",
    "cal_curve": "string",
    "manual_dilution": "double",
    "notes": "string",
    "date_time": "string",
    "spl_no": "int",
    "inj_no": "int",
    "analysis": "string",
    "area": "double",
    "conc": "double",
    "result_text": "string",
    "excluded": "int",
    "inj_vol": "double",
}

SAMPLE_MASTER = {
    "entry_no": "bigint",
    "sample_id": "string",
    "tn": "string",
    "doc": "string",
    "station_id": "string",
    "sample_date": "string",
    "notes": "string",
}

EXPORT_FILES = {
    "raw_file": "string",
    "dataset": "string",
    "modified_at": "timestamp_ntz",
    "file_bytes": "binary",
}

WORKBOOKS = {
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "file_bytes": "binary",
}
LAB_SHEETS = {
    "raw_file": "string",
    "row_no": "bigint",
    "dataset": "string",
    "cells": "array<string>",
}
CRUISE_SHEETS = {
    "file_path": "string",
    "sheet_name": "string",
    "row_no": "bigint",
    "cells": "array<string>",
}
HEADER_ALIASES = dict.fromkeys(
    ("sheet_role", "header_text", "target_name", "target_type"), "string"
)

TABLES = {
    "cruise_sheets": CRUISE_SHEETS,
    "export_files": EXPORT_FILES,
    "header_aliases": HEADER_ALIASES,
    "injections": INJECTIONS,
    "lab_sheets": LAB_SHEETS,
    "master_workbooks": WORKBOOKS,
    "measurement_loads": MEASUREMENT_LOADS,
    "measurements": MEASUREMENTS,
    "sample_master": SAMPLE_MASTER,
    "stations": STATIONS,
    "workbooks": WORKBOOKS,
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
