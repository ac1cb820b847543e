"""Intermediate results. They go to the shared ``spark.checkpoint.dir`` and so survive lost executors."""

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from saltwedge.storage.filesystem import escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Small row groups let the output of a single task be read in parallel.
_ROW_GROUP_BYTES = 16 << 20


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory. Falls back to a temporary directory only in local mode."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="saltwedge-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage, for results that are reused or feed a loop."""
    scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialise_as_parquet(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like ``materialise``, but write Parquet so that reads of wide tables can prune columns and partitions."""
    output_dir = scratch_folder(rows.sparkSession, "table")
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
        *partition_by
    ).parquet(output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(output_dir))


def materialise_with_counts(
    rows: DataFrame, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialise a DataFrame, counting total ``rows`` and matches for each named condition in the same pass.

    Retried tasks can be counted twice, so the counts are upper bounds. Use them for size checks and
    zero/non-zero checks, not for reporting.
    """
    count_exprs = {
        name: F.count_if(condition) for name, condition in conditions.items()
    }
    return materialise_with_metrics(rows, rows=F.count("*"), **count_exprs)


def materialise_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialise_with_counts``, but observe arbitrary aggregates."""
    observation = Observation()
    materialised_df = materialise(
        rows.observe(
            observation, *(column.alias(name) for name, column in aggregates.items())
        )
    )
    return materialised_df, observation.get
