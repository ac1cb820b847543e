"""Known header aliases in survey workbooks."""

from pyspark.sql import DataFrame, SparkSession

from saltwedge import schemas
from saltwedge.sources.tables import create_small_dataframe

# Sheet role -> warehouse column -> accepted headers (trimmed and lowercased).
# The µ is the micro sign, U+00B5.
KNOWN_HEADERS = {
    "station": {
        "station_id": ["station id", "off shore sites"],
        "latitude": ["latitude", "lat"],
        "longitude": ["longitude", "lon"],
        "station_type": ["station type"],
        "node_schism": ["node (schism)"],
        "ave_depth_model_m": ["ave depth (model , m)", "ave depth (model , meter)"],
    },
    "master": {
        "station_id": ["station", "station id"],
        "layer": ["layer"],
        "unique_id": ["unique id"],
        "cruise_id": ["cruise id"],
        "sample_year": ["year"],
        "sample_date": ["date"],
        "time_local": ["time (local)"],
        "time_utc": ["time (utc)"],
        "station_type": ["station type"],
        "node_schism": ["node (schism)"],
        "ctd_number": ["ctd #", "ctd"],
        "latitude": ["latitude"],
        "longitude": ["longitude"],
        "latitude_intended": ["latitude (intended)"],
        "longitude_intended": ["longitude (intended)"],
        "measurement_depth_m": ["measurement depth (m)"],
        "secchi_depth_m": ["secchi depth (m)"],
        "sonar_depth_m": ["sonar depth (m)"],
        "ave_depth_model_m": ["ave depth (model , m)"],
        "temp_c": ["temp (c)", "temperature (c)"],
        "do_mg_l": ["do (mg/l)", "dissolved oxygen (mg/l)"],
        "do_percent": ["do (%)"],
        "conductivity_spc_us_cm": ["conductivity (spc)"],
        "salinity_psu": ["salinity (psu)"],
        "ph": ["ph"],
        "dic_ppm": ["dic (ppm)"],
        "npoc_ppm": ["doc (ppm)", "npoc (ppm)"],
        "tn_ppm": ["tn (ppm)"],
        "no3_no2_um": ["no3 no2 (µm)", "no3+no2 (µm)"],
        "no3_um": ["no3 (µm)"],
        "no2_um": ["no2 (µm)"],
        "nh4_um": ["nh4 (µm)"],
        "po4_um": ["po4 (µm)"],
        "dsi_um": ["d si (µm)", "dsi (µm)"],
        "pp_um": ["pp (µm)"],
        "tdp_um": ["tdp (µm)"],
        "nitrogen_ug_l": ["nitrogen concentration (ug/l)"],
        "carbon_ug_l": ["carbon concentration (ug/l)"],
        "chla_ug_l": ["chla (ug/l)", "chlorophyll a"],
        "tss_mg_l": ["tss concentration (mg/l)"],
        "notes": ["notes"],
    },
}


def default_aliases(spark: SparkSession) -> DataFrame:
    """Return ``KNOWN_HEADERS`` as a ``header_aliases`` table, for callers that do not provide their own."""
    column_types = {**schemas.STATIONS, **schemas.MEASUREMENTS}
    rows = [
        (role, header, column, column_types[column])
        for role, columns in KNOWN_HEADERS.items()
        for column, headers in columns.items()
        for header in headers
    ]
    return create_small_dataframe(spark, rows, schemas.to_ddl(schemas.HEADER_ALIASES))
