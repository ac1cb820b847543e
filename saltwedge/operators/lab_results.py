"""Convert results from all instruments to a common schema and match them to water samples."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.geo import is_valid_position
from saltwedge.functions.values import SENTINEL_TEXT
from saltwedge.operators.lines import MIN_R_SQUARED, is_poor_fit
from saltwedge.schemas import MEASUREMENT_KEY, STATION_KEY
from saltwedge.skew.joins import null_safe_join, prefilter_by_batch


def unpivot_results(
    records: DataFrame, sample_id_col: str, value_cols: Iterable[str]
) -> DataFrame:
    """Unpivot ``value_cols`` into ``quantity`` and ``value``, dropping rows with a null sample ID or value.

    ``unit`` is read from ``<quantity>_unit``. ``unit`` and ``r_squared`` are null if their source column is absent.
    """

    def column_or_null(name: str, dtype: str) -> str:
        return name if name in records.columns else f"{dtype}(NULL)"

    entries = (
        f"'{name}', {name}, {column_or_null(f'{name}_unit', 'string')}"
        for name in value_cols
    )
    structs = ", ".join(
        f"CAST(({entry}) AS struct<quantity string, value double, unit string>)"
        for entry in entries
    )
    r_squared = f"{column_or_null('r_squared', 'double')} AS r_squared"
    unpivoted = records.selectExpr(
        "raw_file",
        f"{sample_id_col} AS sample_id",
        r_squared,
        f"inline(array({structs}))",
    )
    return unpivoted.filter("sample_id IS NOT NULL AND value IS NOT NULL")


def mean_results(results: DataFrame, min_r_squared: float = MIN_R_SQUARED) -> DataFrame:
    """Count and average results per file, sample and quantity, flagging groups with any poor calibration."""
    # Each file has one unit per quantity, so grouping by unit does not create extra groups.
    means = results.groupBy("raw_file", "sample_id", "quantity", "unit").agg(
        F.count("*").alias("results"),
        F.avg("value").alias("mean_value"),
        F.bool_or(is_poor_fit("r_squared", min_r_squared))
        .eqNullSafe(True)
        .alias("flagged"),
    )
    return means.select(
        "raw_file", "sample_id", "quantity", "results", "mean_value", "unit", "flagged"
    )


def match_samples_to_measurements(
    results: DataFrame, measurements: DataFrame, stations: DataFrame
) -> DataFrame:
    """Add ``matches``, the number of measurements whose ``unique_id`` equals the row's ``sample_id``.

    Rows with exactly one match also get its station, time and layer, plus the station's position if valid.
    """
    candidates = measurements.selectExpr("unique_id AS sample_id", *MEASUREMENT_KEY)
    results, candidates = prefilter_by_batch(
        results, candidates.filter(F.col("sample_id") != SENTINEL_TEXT), ["sample_id"]
    )
    samples = candidates.groupBy("sample_id").agg(
        F.count("*").alias("matches"),
        *(
            F.when(F.count("*") == 1, F.min(name)).alias(name)
            for name in MEASUREMENT_KEY
        ),
    )
    positions = stations.filter(is_valid_position()).select(
        *STATION_KEY, "latitude", "longitude"
    )
    enriched_samples = null_safe_join(
        samples, positions.filter("station_id IS NOT NULL"), STATION_KEY, "left"
    )
    return null_safe_join(results, enriched_samples, ["sample_id"], "left").fillna(
        {"matches": 0}
    )
