"""Stream new and modified survey workbooks into the warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from saltwedge.jobs.sync import LEDGER, sync_workbooks
from saltwedge.sources.aliases import default_aliases
from saltwedge.sources.folders import watch_workbooks
from saltwedge.streaming.sink import start_stream


def stream_warehouse_sync(
    files: DataFrame, aliases: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Sync ``stations`` and ``measurements`` to match a full load of all files received so far; see ``jobs.sync``."""
    return start_stream(
        files, location, LEDGER, partial(sync_workbooks, aliases=aliases), interval
    )


def sync_folder(
    spark: SparkSession,
    root: str,
    location: str,
    aliases: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``stream_warehouse_sync`` on all files found recursively under ``root``."""
    aliases = default_aliases(spark) if aliases is None else aliases
    return stream_warehouse_sync(
        watch_workbooks(spark, root), aliases, location, interval
    )
