"""Backfill the manually maintained master sheet and the warehouse from analyser results, keeping existing numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.values import MISSING_TEXTS, parse_number, quoted
from saltwedge.operators.calibration import OK
from saltwedge.operators.frames import (
    aggregate_variables,
    decode_missing,
    per_variable_columns,
    union_tables,
)
from saltwedge.schemas import MEASUREMENT_KEY
from saltwedge.skew.joins import join_many_to_many, null_safe_join

# Target column for each analyte in the master sheet and in the warehouse.
MASTER_COLUMNS = {"TN": "tn", "NPOC": "doc"}
WAREHOUSE_COLUMNS = {"NPOC": "npoc_ppm", "TN": "tn_ppm", "IC": "dic_ppm"}


def filter_usable_results(results: DataFrame, *extra_columns: str) -> DataFrame:
    """Return non-null ``sample_results`` for the master sheet, flagged or not, with analyte 'TN' or 'DOC'."""
    usable_results = results.filter(
        F.col("analyte").isin(*MASTER_COLUMNS) & F.isnotnull("conc")
    )
    analyte_mapping = {
        analyte: column.upper() for analyte, column in MASTER_COLUMNS.items()
    }
    renamed = usable_results.replace(
        analyte_mapping, subset="analyte"
    ).withColumnRenamed("sample_name", "sample_id")
    return renamed.select("sample_id", "analyte", "conc", "raw_file", *extra_columns)


def parse_master_numbers(master: DataFrame) -> DataFrame:
    """Parse the master sheet's ``tn`` and ``doc`` as numbers. Non-numeric text, such as 'BDL', becomes null."""
    string_columns = [
        name
        for name, dtype in master.dtypes
        if name in MASTER_COLUMNS.values() and dtype == "string"
    ]
    numeric_columns = [
        name for name in MASTER_COLUMNS.values() if name not in string_columns
    ]
    return decode_missing(master, numeric_columns).withColumns(
        {name: parse_number(name) for name in string_columns}
    )


def _unpivot_master(master: DataFrame) -> DataFrame:
    columns = [
        F.col(column).alias(column.upper()) for column in MASTER_COLUMNS.values()
    ]
    return parse_master_numbers(master).unpivot(
        ["entry_no", "sample_id"], columns, "analyte", "master_value"
    )


def pair_analytes(usable_results: DataFrame) -> DataFrame:
    """Pair every DOC result with every TN result of the same sample. The input is scanned multiple times."""

    def select_analyte(column: str) -> DataFrame:
        analyte_results = usable_results.filter(F.col("analyte") == column.upper())
        return analyte_results.selectExpr(
            "sample_id", f"conc AS {column}", f"raw_file AS {column}_file"
        )

    pairs = join_many_to_many(
        select_analyte("doc"), select_analyte("tn"), "sample_id", "full"
    )
    return pairs.select("sample_id", "doc", "tn", "doc_file", "tn_file")


def backfill_master(master: DataFrame, pairs: DataFrame) -> DataFrame:
    """Fill missing master sheet values from ``pair_analytes``, returning one row per entry and matching pair."""
    columns = list(MASTER_COLUMNS.values())
    prefixed_pairs = pairs.withColumnsRenamed(
        {name: f"_{name}" for name in pairs.columns if name != "sample_id"}
    )
    passthrough_columns = [
        name
        for name in master.columns
        if name not in ("entry_no", "sample_id", *columns)
    ]
    return join_many_to_many(
        parse_master_numbers(master), prefixed_pairs, "sample_id", "left"
    ).selectExpr(
        "entry_no",
        "sample_id",
        *(f"coalesce({name}, _{name}) AS {name}" for name in columns),
        *(
            f"{name} IS NULL AND _{name} IS NOT NULL AS {name}_filled"
            for name in columns
        ),
        *map(quoted, passthrough_columns),
    )


def backfill_counts(master: DataFrame, usable_results: DataFrame) -> DataFrame:
    """Count non-null values per analyte in the master sheet, ``pair_analytes`` and ``backfill_master``.

    The cardinality of both joins is a product of per-sample counts, so neither join has to be run.
    """
    results = usable_results.selectExpr(
        "sample_id", "analyte = 'TN' AS tn_result", "analyte = 'DOC' AS doc_result"
    )
    entries = parse_master_numbers(master).select("sample_id", "entry_no", "tn", "doc")
    sample_counts = (
        results.unionByName(entries, allowMissingColumns=True)
        .groupBy("sample_id")
        .agg(
            F.expr("count(entry_no) AS entries"),
            *per_variable_columns(
                ["tn", "doc"], numbers="count({})", results="count_if({}_result)"
            ),
        )
        .withColumn(
            "pairs", F.expr("greatest(tn_results, 1) * greatest(doc_results, 1)")
        )
    )
    totals = aggregate_variables(
        sample_counts,
        [],
        ["tn", "doc"],
        master_values="coalesce(sum({}_numbers), 0)",
        result_values="coalesce(sum(IF({}_results > 0, pairs, 0)), 0)",
        merged_values="coalesce(sum(IF({}_results > 0, entries, {}_numbers) * pairs), 0)",
        entries_filled="coalesce(sum(IF({}_results > 0, entries - {}_numbers, 0)), 0)",
    )
    return totals.selectExpr(
        "upper(variable) AS analyte",
        "master_values",
        "result_values",
        "merged_values",
        "merged_values - master_values AS gained",
        "entries_filled",
    )


def workbook_counts(master: DataFrame, backfilled: DataFrame) -> DataFrame:
    """Count non-null master sheet values per ``file_path`` and analyte, before and after ``backfill_master``."""
    stages = {"master": parse_master_numbers(master), "merged": backfilled}
    rows = union_tables(
        df.selectExpr("file_path", "tn", "doc", f"'{stage}' AS stage")
        for stage, df in stages.items()
    )
    count_exprs = {
        f"{stage}_values": f"count_if(stage = '{stage}' AND {{}} IS NOT NULL)"
        for stage in stages
    }
    return aggregate_variables(
        rows, ["file_path"], ["tn", "doc"], **count_exprs
    ).selectExpr(
        "file_path",
        "upper(variable) AS analyte",
        *count_exprs,
        "merged_values - master_values AS gained",
    )


def find_master_discrepancies(
    master: DataFrame, usable_results: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Find master sheet values that differ from the mean analyser result by more than a relative ``tolerance``."""
    join_key = ["sample_id", "analyte"]
    means = usable_results.groupBy(*join_key).agg(
        F.avg("conc").alias("result_value"), F.count("*").alias("results")
    )
    return (
        null_safe_join(_unpivot_master(master), means, join_key)
        .withColumn("difference", F.expr("master_value - result_value"))
        .filter(F.abs("difference") - F.abs("result_value") * tolerance > 1e-9)
        .select(
            "entry_no",
            "analyte",
            "sample_id",
            "master_value",
            "result_value",
            "results",
            "difference",
        )
    )


def find_unmatched_samples(master: DataFrame, usable_results: DataFrame) -> DataFrame:
    """Find results with no master entry ('not in master') and missing master values that have 'no result'."""
    return (
        usable_results.unionByName(
            _unpivot_master(master.filter("sample_id IS NOT NULL")),
            allowMissingColumns=True,
        )
        .groupBy("sample_id", "analyte")
        .agg(
            F.expr("count(conc) AS results"),
            F.expr("count(entry_no) AS entries"),
            F.expr("count(entry_no) - count(master_value) AS gaps"),
        )
        .filter("entries = 0 OR (results = 0 AND gaps > 0)")
        .selectExpr(
            "sample_id",
            "analyte",
            "IF(entries = 0, 'not in master', 'no result') AS problem",
            "IF(entries = 0, results, gaps) AS occurrences",
        )
    )


def backfill_measurements(measurements: DataFrame, results: DataFrame) -> DataFrame:
    """Fill nulls from well-calibrated ``sample_results``; return only the updated rows, with their fill counts."""
    columns = list(WAREHOUSE_COLUMNS.values())
    valid_results = results.filter(
        (F.col("curve_status") == OK) & ~F.col("sample_name").isin(MISSING_TEXTS)
    )
    sample_means = valid_results.groupBy(F.col("sample_name").alias("unique_id")).agg(
        *(
            F.expr(f"avg(IF(analyte = '{code}', conc, NULL)) AS _{name}")
            for code, name in WAREHOUSE_COLUMNS.items()
        )
    )
    incomplete_rows = decode_missing(measurements, columns).filter(
        " OR ".join(f"{name} IS NULL" for name in columns)
    )
    fill_count_expr = " + ".join(
        f"int({name} IS NULL AND _{name} IS NOT NULL)" for name in columns
    )
    return (
        null_safe_join(
            incomplete_rows.filter("unique_id IS NOT NULL"), sample_means, ["unique_id"]
        )
        .selectExpr(
            *MEASUREMENT_KEY,
            "unique_id",
            *(f"coalesce({name}, _{name}) AS {name}" for name in columns),
            f"{fill_count_expr} AS filled",
        )
        .filter("filled > 0")
    )
