"""Streaming aggregations and upserts for measurements and their incremental loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saltwedge.jobs.warehouse import MEASUREMENTS, apply_loads
from saltwedge.operators.changes import LOAD_ROW_KEY, normalise_keys
from saltwedge.operators.series import select_dated_values
from saltwedge.schemas import MEASUREMENT_KEY
from saltwedge.streaming.sink import start_upsert_stream, start_stream

MONTHLY_STATISTICS = "monthly_statistics"
DUPLICATE_ALERTS = "duplicate_alerts"


def stream_monthly_means(
    measurements: DataFrame,
    location: str,
    variable: str = "npoc_ppm",
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain per-station ``monthly_statistics`` for one variable. The state holds one row per station and month."""
    group_keys = ["station_id", "year", "month"]
    statistics = (
        select_dated_values(measurements, [variable])
        .filter(F.isnotnull(variable))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("value_count"),
            F.avg(variable).alias("mean_value"),
            F.min(variable).alias("min_value"),
            F.max(variable).alias("max_value"),
            F.max("sampled_at").alias("last_sampled_at"),
        )
    )
    return start_upsert_stream(
        statistics, location, MONTHLY_STATISTICS, group_keys, interval
    )


def stream_duplicate_alerts(
    loads: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``duplicate_alerts``, which lists the measurement keys received in more than one row.

    Streaming queries do not support distinct counts, and collected sets would grow without bound for a hot key.
    Instead, each row is unpivoted into three records (one each for its row, load and source file), which are
    deduplicated without a watermark and then counted.
    """
    unpivot_expr = """stack(3,
        'row', load_id, row_no, NULL,
        'load', load_id, NULL, NULL,
        'file', NULL, NULL, source_file
    ) AS (kind, load_id, row_no, source_file)"""
    alerts = (
        normalise_keys(loads)
        .selectExpr(*MEASUREMENT_KEY, "received_at", unpivot_expr)
        .dropDuplicates([*MEASUREMENT_KEY, "kind", *LOAD_ROW_KEY, "source_file"])
        .groupBy(*MEASUREMENT_KEY)
        .agg(
            *(
                F.expr(f"count_if(kind = '{kind}') AS {kind}_count")
                for kind in ("row", "load", "file")
            ),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter("row_count > 1")
    )
    return start_upsert_stream(
        alerts, location, DUPLICATE_ALERTS, MEASUREMENT_KEY, interval
    )


def stream_measurement_upserts(
    loads: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert loads into ``measurements``, handling late, out-of-order and duplicate deliveries.

    A stored row is overwritten only by a newer load or by an earlier row of the same load; see ``apply_loads``.
    """
    return start_stream(loads, location, MEASUREMENTS, apply_loads, interval)
