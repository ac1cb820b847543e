"""Readers for the laboratory's Parquet tables, each a file or directory at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from saltwedge import schemas
from saltwedge.functions.times import parse_instrument_time
from saltwedge.storage.filesystem import escape_glob


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet data."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(schemas.to_ddl(schemas.TABLES[name])).parquet(
        escape_glob(table_path(data_dir, name))
    )


def read_injections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``injections`` table and add the parsed ``measured_at`` timestamp that the operators expect."""
    return read_table(spark, data_dir, "injections").withColumn(
        "measured_at", parse_instrument_time("date_time")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream that processes each existing or newly added file once.

    Any backlog is processed in full, in micro-batches of at most ``files_per_batch`` files.
    """
    reader = spark.readStream.schema(schemas.to_ddl(schemas.TABLES[name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source rejects a path to a single file, but accepts a glob that matches only that file.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows. Using Arrow gives Spark size statistics and avoids Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, to_arrow_type(spark_schema))),
        spark_schema,
    )
