"""Tests that each query returns the same results as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from saltwedge.plans.reference_sql import has_reference_sql
from tests.support.queries import QUERIES
from tests.support.tables import (
    SMALL_GROUP_LIMIT_SETTINGS,
    collect_rows,
    settings,
    write_tables,
)

QUERIES_WITH_SQL = [name for name in QUERIES if has_reference_sql(name)]
SKEW_AWARE_QUERIES = [
    "analyte_segments",
    "borrow_earlier_curve",
    "bracketing_checks",
    "calibration_history",
    "carbon_nitrogen_results",
    "clean_particulate_cn",
    "extreme_stations",
    "find_copied_runs",
    "high_check_drift",
    "high_check_points",
    "legacy_run_reports",
    "level_calibration",
    "match_unknown_stations",
    "qc_check_series",
    "replicate_blocks",
    "sample_position_offsets",
    "seasonal_series",
    "station_map_table",
    "station_summary",
    "trend_overview",
    "trim_runs",
    "upsert_counts",
]


def run_queries_concurrently(request, spark, data_dir):
    """Run the queries for a class's selected tests concurrently, since planning time dominates on small tables."""
    names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    }
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(
                lambda query: collect_rows(query(spark, data_dir)), QUERIES[name]
            )
            for name in names
        }


@pytest.fixture(scope="class")
def on_sample_tables(request, spark, sample_dir):
    return run_queries_concurrently(request, spark, sample_dir)


@pytest.fixture(scope="class")
def on_odd_tables(request, spark, odd_dir):
    return run_queries_concurrently(request, spark, odd_dir)


@pytest.fixture(scope="class")
def in_split_groups(request, spark, odd_dir):
    with settings(spark, SMALL_GROUP_LIMIT_SETTINGS):
        return run_queries_concurrently(request, spark, odd_dir)


@pytest.fixture(scope="class")
def on_empty_tables(request, spark, tmp_path_factory):
    return run_queries_concurrently(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", QUERIES)
class TestEmptyTables:
    def test_query_runs(self, on_empty_tables, name):
        fixed_row_counts = {"backfill_counts": 2, "map_extent": 21}
        assert len(on_empty_tables[name].result()) == fixed_row_counts.get(name, 0)
