"""Queries for nutrient, particulate and field-log sheets, over ``lab_sheets``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltwedge.jobs.publishing import publish
from saltwedge.operators import lab_sheets
from saltwedge.operators.frames import CleaningResult
from saltwedge.sources.tables import read_table
from saltwedge.storage.scratch import scratch_folder


def _read_lab_sheets(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return read_table(spark, data_dir, "lab_sheets").filter(F.col("dataset") == dataset)


def _publish_cleaned(cleaned: CleaningResult) -> DataFrame:
    output_dir = scratch_folder(cleaned.rows.sparkSession, "cleaned-sheets")
    return publish(
        output_dir, cleaned=cleaned.rows, rejected_files=cleaned.rejected
    ).read("cleaned")


def clean_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nutrient sheets as one table of samples, and return their concentrations."""
    return _publish_cleaned(
        lab_sheets.clean_nutrients(_read_lab_sheets(spark, data_dir, "NUT"))
    ).drop("extra_columns")


def nutrient_run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linearity and drift of each nutrient run."""
    return lab_sheets.nutrient_run_quality(_read_lab_sheets(spark, data_dir, "NUT"))


def clean_particulate_cn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the particulate carbon and nitrogen cells, with units included in their headers."""
    return _publish_cleaned(
        lab_sheets.clean_particulate_cn(_read_lab_sheets(spark, data_dir, "PCN"))
    )


def clean_particulate_p(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the phosphorus sheets as one table, and return their readings with the standards flagged."""
    return _publish_cleaned(
        lab_sheets.clean_particulate_p(_read_lab_sheets(spark, data_dir, "PP"))
    ).drop("extra_columns")


def particulate_p_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert absorbances to phosphorus concentrations using each sheet's own standards."""
    readings, _ = lab_sheets.clean_particulate_p(
        _read_lab_sheets(spark, data_dir, "PP")
    )
    return lab_sheets.particulate_p_calibration(readings)


def clean_station_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the field log cells, with titles and notes removed and station codes added."""
    return _publish_cleaned(
        lab_sheets.clean_station_logs(_read_lab_sheets(spark, data_dir, "STATIONS"))
    )
