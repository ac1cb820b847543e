"""Insert new keys and update changed rows of a stored table. Nothing is ever deleted."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwedge.jobs.publishing import side_by_side
from saltwedge.operators.changes import INSERTED, UNCHANGED, UNTOUCHED, compare_rows
from saltwedge.operators.frames import decode_values
from saltwedge.skew.joins import JoinBatch, broadcast_if_small, null_safe_join
from saltwedge.storage.scratch import materialise
from saltwedge.storage.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UpsertResult:
    """The result of an upsert into the table ``name``. ``outcomes`` has one row per incoming key."""

    after: Store
    name: str
    outcomes: DataFrame
    created: bool
    inserted: int = 0
    updated: int = 0
    unchanged: int = 0

    @property
    def wrote(self) -> bool:
        """Whether the table was created or any row was inserted or updated."""
        return self.created or self.inserted + self.updated > 0

    @property
    def table(self) -> DataFrame:
        """The table snapshot after the upsert, with missing values as null."""
        return decode_values(
            self.after.read(self.name), self.outcomes.drop("outcome").columns
        )

    def table_with_outcomes(self) -> DataFrame:
        """Return the table with each row's ``outcome``, which is 'untouched' if no incoming row matched its key."""
        keys = self.outcomes.drop("outcome").columns
        outcomes = broadcast_if_small(
            self.outcomes, self.inserted + self.updated + self.unchanged
        )
        return null_safe_join(self.table, outcomes, keys, "left").fillna(
            {"outcome": UNTOUCHED}
        )


def upsert(
    store: Store,
    name: str,
    incoming: DataFrame | JoinBatch,
    keys: Sequence[str],
    columns: Iterable[str] | None = None,
    derived: Mapping[str, Column] | None = None,
    merge_maps: bool = True,
    alongside: Sequence[Callable] = (),
    expected_rows: int = 0,
) -> UpsertResult:
    """Merge rows with unique keys into a table, within the store's open transaction; see ``compare_rows``.

    If the table does not exist, it is created from the incoming rows, with buckets sized from the ``JoinBatch`` count
    or else from ``expected_rows``. Otherwise only partitions containing an incoming key are read, and only those with
    a new or changed row are written. ``derived`` columns are excluded from the comparison and recomputed for every
    written row. The ``alongside`` callbacks run concurrently with the write, and are skipped if nothing is written.
    """
    created, derived = name not in store, dict(derived or {})
    if created:
        rows, count = (
            (incoming.rows, incoming.count)
            if isinstance(incoming, JoinBatch)
            else (incoming, expected_rows)
        )
        create_table = partial(
            store.replace,
            name,
            decode_values(rows, keys).withColumns(derived),
            keys,
            expected_rows=count,
        )
        written, *_ = side_by_side(store.spark, create_table, *alongside)
        compared = written.withColumn("outcome", F.lit(INSERTED))
        counts = {INSERTED: written.count()}
    else:
        batch = JoinBatch.of(incoming, keys)
        existing = store.read(name, for_keys_of=batch.rows).drop(*derived)
        compared = materialise(
            compare_rows(batch, existing, keys, columns, merge_maps).drop(
                "changed_columns"
            )
        )
        counts = dict(compared.groupBy("outcome").count().collect())
        if counts.keys() - {UNCHANGED}:
            changed = compared.filter(F.col("outcome") != UNCHANGED).withColumns(
                derived
            )
            store.extend(name, [changed.schema[column] for column in derived])
            side_by_side(
                store.spark,
                partial(store.put, name, replace(batch, rows=changed), keys),
                *alongside
            )
    result = UpsertResult(
        store.snapshot(), name, compared.select(*keys, "outcome"), created, **counts
    )
    log.info(
        "%s: %d inserted, %d updated, %d unchanged",
        name,
        result.inserted,
        result.updated,
        result.unchanged,
    )
    return result
