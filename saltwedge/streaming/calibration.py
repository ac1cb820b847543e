"""Monitor a stream of injections for poor calibrations and drift while the analysers are still running."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saltwedge.operators import calibration
from saltwedge.operators.calibration import CURVE_KEY
from saltwedge.skew.windows import alias_columns
from saltwedge.storage.scratch import materialise
from saltwedge.storage.store import Store
from saltwedge.streaming.sink import start_stream

CURVE_STATUS = "curve_status"
CURVE_TALLIES = "curve_tallies"

_AGGREGATION_KEY = [*CURVE_KEY, "check_number"]
_STATUS_COLUMNS = [
    "standards",
    "checks",
    "top_standard",
    "r_squared",
    "curve_status",
    "high_check_pct",
    "last_row_no",
]


def stream_calibration_monitor(
    injections: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each curve's fit and high checks in ``curve_status``, regardless of row arrival order.

    A late-arriving standard can change the top standard, and therefore which earlier rows are high checks.
    To handle this, the state holds one fixed-size aggregate for the whole curve, under a null ``check_number``,
    and one for each numeric label that could identify its high check.
    """
    candidates = F.array_union(
        F.array(F.lit(None)), F.coalesce(calibration.numeric_check_labels(), F.array())
    )
    aggregates_df = (
        calibration.filter_valid_injections(injections)
        .withColumn("check_number", F.explode(candidates))
        .groupBy(*_AGGREGATION_KEY)
        .agg(
            *alias_columns(calibration.curve_aggregates()),
            *alias_columns(calibration.labelled_check_aggregates()),
            *alias_columns(
                calibration.check_range_aggregates(
                    "numbered", F.isnotnull("check_number")
                )
            ),
            F.max("row_no").alias("last_row_no"),
        )
    )
    return start_stream(aggregates_df, location, CURVE_STATUS, _update_status, interval)


def _update_status(updated: DataFrame, store: Store) -> None:
    updated = materialise(updated)
    range_columns = [name for name in updated.columns if name.startswith("numbered_")]
    store.put(
        CURVE_TALLIES,
        updated.filter("check_number IS NOT NULL").select(
            *_AGGREGATION_KEY, *range_columns
        ),
        _AGGREGATION_KEY,
    )
    # Every row contributes to its curve-level aggregate, so this covers all curves affected by the batch.
    curves_df = calibration.with_curve_status(
        updated.filter("check_number IS NULL").drop(*range_columns)
    )
    status_df = calibration.with_high_checks(curves_df, store.read(CURVE_TALLIES))
    store.put(CURVE_STATUS, status_df.select(*CURVE_KEY, *_STATUS_COLUMNS), CURVE_KEY)
