"""Build a Spark session with defaults tuned for this library. Any other session works too."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Laboratory rows compress well and are expensive to process, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Each sort and aggregation in a task first zeroes a memory page, which defaults to 64 MB on a large heap.
    "spark.buffer.pageSize": "2m",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods above this size; generated code for 40-column rows reaches it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.maxFields": "36",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column costs more than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("saltwedge").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
