"""Partitioning helpers for CPU-bound stages, which Spark under-parallelises because it only considers data size."""

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per core if it has fewer than half that many partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() * 2 < cores else df


def fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key with an explicit partition count, so that AQE does not coalesce the partitions.

    Uses ``spark.sql.shuffle.partitions`` if set, otherwise the default parallelism.
    """
    spark = df.sparkSession
    num_partitions = (
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    return df.repartition(int(num_partitions), *keys)
