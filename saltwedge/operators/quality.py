"""Cross-run quality checks: calibration drift, samples to rerun, mislabelled checks and duplicate files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltwedge.functions.labels import is_rinse
from saltwedge.functions.times import hours_between
from saltwedge.functions.values import parse_number, strip
from saltwedge.operators.calibration import CURVE_KEY, FLAGGED, NO_CURVE, OK, fit_curves
from saltwedge.operators.frames import decode_missing
from saltwedge.operators.lines import MIN_R_SQUARED, is_poor_fit
from saltwedge.operators.runs import RUN_ANALYTE_KEY, level_calibration
from saltwedge.skew.joins import null_safe_join
from saltwedge.skew.medians import aggregate_with_medians
from saltwedge.skew.windows import Windows, apply_group_windows
from saltwedge.storage.scratch import materialise


def _fit_curves_with_start_time(injections: DataFrame) -> DataFrame:
    return materialise(
        fit_curves(injections, F.min("measured_at").alias("started_at")).drop("analyte")
    )


def calibration_history(injections: DataFrame) -> DataFrame:
    """Summarise sensitivity and failures per calibration file and year, with the year-over-year slope change."""
    curves = _fit_curves_with_start_time(injections).filter("started_at IS NOT NULL")
    yearly_stats = aggregate_with_medians(
        curves.withColumn("year", F.year("started_at")),
        ["curve_id", "year"],
        {"median_slope": "slope"},
        F.count("*").alias("runs"),
        F.count("slope").alias("fitted"),
        F.count_if(F.col("curve_status") == FLAGGED).alias("flagged"),
        F.min("r_squared").alias("worst_r_squared"),
    )
    previous_year_window = (
        Window.partitionBy("curve_id").orderBy("year").rangeBetween(-1, -1)
    )
    slope_change = F.col("median_slope") - F.max("median_slope").over(
        previous_year_window
    )
    metric_columns = ["runs", "fitted", "flagged", "median_slope", "worst_r_squared"]
    return yearly_stats.select(
        "curve_id", "year", *metric_columns, slope_change.alias("slope_change")
    )


def borrow_earlier_curve(injections: DataFrame) -> DataFrame:
    """For each unfitted curve, find the latest earlier run that fitted the same calibration file.

    This is an as-of join. Curves are first deduplicated to one row per calibration file and start time. Each
    row then takes its fallback (donor) curve from the nearest earlier row that has a fit.
    """
    as_of_key = ["curve_id", "started_at"]
    curves = _fit_curves_with_start_time(injections)
    candidate = F.expr(
        "IF(r_squared IS NULL, NULL, struct(raw_file, r_squared, started_at))"
    )
    candidates = (
        curves.filter("started_at IS NOT NULL")
        .groupBy(*as_of_key)
        .agg(F.min(candidate).alias("offered"))
    )
    fallbacks = apply_group_windows(
        candidates,
        ["curve_id"],
        lambda rows, windows: windows.before(rows, donor=F.col("offered")),
        order=["started_at"],
    )
    return null_safe_join(
        curves.filter("r_squared IS NULL"), fallbacks, as_of_key, "left"
    ).select(
        *CURVE_KEY,
        "started_at",
        F.col("donor.raw_file").alias("donor_file"),
        F.col("donor.r_squared").alias("donor_r_squared"),
        hours_between("donor.started_at", "started_at").alias("age_hours"),
    )


def compare_calibration_methods(
    injections: DataFrame, min_r_squared: float = MIN_R_SQUARED
) -> DataFrame:
    """Compare R-squared of the injection and level-mean fits per run and analyte, and report which is flagged."""
    injection_fits = (
        fit_curves(injections)
        .filter("analyte IS NOT NULL AND r_squared IS NOT NULL")
        .groupBy(*RUN_ANALYTE_KEY)
        .agg(F.min("r_squared").alias("injection_r_squared"))
    )
    level_fits = level_calibration(injections).filter("r_squared IS NOT NULL")
    level_fits = level_fits.selectExpr(*RUN_ANALYTE_KEY, "r_squared AS level_r_squared")
    injection_flagged = is_poor_fit("injection_r_squared", min_r_squared)
    level_flagged = is_poor_fit("level_r_squared", min_r_squared, inclusive=True)
    verdict = (
        F.when(injection_flagged.isNull() | level_flagged.isNull(), "one fit only")
        .when(injection_flagged & level_flagged, "both flag")
        .when(injection_flagged, "injection fit flags")
        .when(level_flagged, "level fit flags")
        .otherwise("both pass")
    )
    return injection_fits.join(level_fits, RUN_ANALYTE_KEY, "full").withColumn(
        "verdict", verdict
    )


def rerun_worklist(results: DataFrame) -> DataFrame:
    """List the samples and analytes in ``sample_results`` that have no result with a passing calibration."""
    sample_key = ["sample_name", "analyte"]
    results = materialise(results.filter("analyte IS NOT NULL").drop("high_check_pct"))
    status = F.col("curve_status")
    valid_samples = (
        results.filter((status == OK) & F.isnotnull("conc"))
        .select(*sample_key)
        .distinct()
    )
    # Hot keys such as blanks have a valid result, so the anti join drops them before file names are collected.
    return (
        null_safe_join(results, valid_samples, sample_key, "left_anti")
        .groupBy(*sample_key)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(status == FLAGGED).alias("flagged"),
            F.count_if(status == NO_CURVE).alias("no_curve"),
            F.max("r_squared").alias("best_r_squared"),
            F.sort_array(F.collect_set("raw_file")).alias("raw_files"),
        )
    )


def audit_check_labels(injections: DataFrame) -> DataFrame:
    """Find labels that violate the convention of name 'QC' with ID 'Check', 'Spike' or a concentration."""
    name = F.col("sample_name")
    sample_id = F.col("sample_id")
    is_valid_id = (
        sample_id.isin("Check", "Spike").eqNullSafe(True)
        | parse_number(sample_id).isNotNull()
    )
    problem = (
        F.when(name == "QC", F.when(~is_valid_id, "odd id"))
        .when(name.isNull() | (strip(name) == ""), "no name")
        .when(name.isin("Q", "L", "H"), "short name")
        .when(name.rlike("(?i)qc"), "odd name")
    )
    return (
        injections.filter(
            (F.col("sample_type") == "Unknown") & ~is_rinse(name, sample_id)
        )
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
        .groupBy("raw_file", "sample_name", "sample_id", "problem")
        .agg(F.count("*").alias("row_count"), F.min("row_no").alias("first_row_no"))
    )


def find_copied_runs(injections: DataFrame) -> DataFrame:
    """Find files that contain the same rows in the same order as another file.

    To avoid pairwise comparison, files are grouped by row count and a 128-bit fingerprint of their row
    contents and positions.
    """
    content_types = {
        name: dtype
        for name, dtype in injections.dtypes
        if name not in ("raw_file", "row_no")
    }
    rows = decode_missing(
        injections, [name for name, dtype in content_types.items() if dtype != "string"]
    )
    # Spark's hashes skip nulls. Without null flags, a value shifted to an adjacent column could hash the same.
    hash_inputs = [*content_types, *map(F.isnull, content_types)]
    hash_salts = {"first_half": 1, "second_half": 2}

    def salted_hash(half: str, *columns: Column | str) -> Column:
        return F.xxhash64(F.lit(hash_salts[half]), *columns)

    def fingerprint_files(row_hashes: DataFrame, windows: Windows) -> DataFrame:
        numbered = windows.running_count(row_hashes, "place", F.lit(True))
        hash_aggregates = (
            F.bit_xor(salted_hash(half, "place", *hash_salts)).alias(half)
            for half in hash_salts
        )
        return numbered.groupBy("raw_file").agg(
            F.count("*").alias("row_count"), *hash_aggregates
        )

    hashes = rows.select(
        "raw_file",
        "row_no",
        *(salted_hash(half, *hash_inputs).alias(half) for half in hash_salts),
    )
    fingerprints = materialise(
        apply_group_windows(hashes, ["raw_file"], fingerprint_files)
    )
    content_key = ["row_count", *hash_salts]
    groups = fingerprints.groupBy(*content_key).agg(
        F.min("raw_file").alias("group_file"), F.count("*").alias("copies")
    )
    duplicates = null_safe_join(fingerprints, groups.filter("copies > 1"), content_key)
    return duplicates.select("raw_file", "group_file", "copies", "row_count")
