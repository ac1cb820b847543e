"""Write a job's tables concurrently, so that a small write does not leave the cluster idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from saltwedge.storage.store import Store


def side_by_side(spark: SparkSession, *actions: Callable) -> list:
    """Run actions concurrently and return their results in order. Wait for all before raising the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def write_tables(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite the given tables within the store's open transaction."""
    side_by_side(
        store.spark, *(partial(store.replace, name, df) for name, df in tables.items())
    )


def publish(location: str, **tables: DataFrame) -> Store:
    """Overwrite the given tables at ``location`` in a single commit."""
    spark = next(iter(tables.values())).sparkSession
    with Store(spark, location).transaction() as store:
        write_tables(store, tables)
    return store
