"""Write a stream to a store with one commit per micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from saltwedge.storage.store import Store

BatchHandler = Callable[[DataFrame, Store], object]

# Without a watermark, state is never evicted, so store it on disk instead of on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream: DataFrame,
    location: str,
    name: str,
    apply_batch: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch`` in a transaction for each micro-batch of new or updated rows.

    With an ``interval`` such as '1 minute', the query runs until stopped; otherwise it processes the available
    data and terminates. The checkpoint is stored alongside the tables, so a restarted query resumes from it.
    The state store is RocksDB unless the session configures another provider.
    """
    for setting, value in _STATE_SETTINGS.items():
        stream.sparkSession.conf.set(
            setting, stream.sparkSession.conf.get(setting, value)
        )

    def commit_batch(batch: DataFrame, _: int) -> None:
        with Store(batch.sparkSession, location).transaction() as store:
            apply_batch(batch, store)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{location}/_progress/{name}")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    updates: DataFrame,
    location: str,
    name: str,
    keys: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into a keyed table. Replaying a micro-batch is idempotent."""
    return start_stream(
        updates,
        location,
        name,
        lambda batch, store: store.put(name, batch, keys),
        interval,
    )
