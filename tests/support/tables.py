"""Build, read and compare small test tables."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from saltwedge import schemas
from saltwedge.plans.reference_sql import reference_sql
from saltwedge.skew.groups import MAX_GROUP_ROWS_SETTING

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
# Distances and map coordinates use an absolute tolerance of 1e-6 m; all other floats use 1e-9.
METRE_COLUMNS = {"x", "y", "distance_m", "median_offset_m", "max_offset_m"}
# Treat most groups as oversized so that small tables exercise the hot-key code paths.
SMALL_GROUP_LIMIT_SETTINGS = {MAX_GROUP_ROWS_SETTING: "5"}


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dict rows using the named table's schema. Missing columns are null."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in schemas.TABLES[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.to_ddl(schemas.TABLES[table_name])
    )


def write_tables(data_dir, **tables):
    """Write every table to ``data_dir`` as Parquet. Tables not provided are written empty."""
    for name in schemas.TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def write_files(directory, files):
    for name, content in files.items():
        path = Path(directory) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(directory)


def list_paths(directory):
    return sorted(Path(directory).rglob("*"))


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def run_reference_sql(query_name, data_dir=None, **tables):
    """Run a query's reference SQL in DuckDB against ``data_dir``, with ``tables`` overriding the stored tables."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            if data_dir and name not in tables:
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
                )
            else:
                connection.register(name, make_arrow_table(name, tables.get(name, [])))
        result = connection.execute(reference_sql(query_name))
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, ignoring order. Each is a DataFrame or a list of dicts."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(name, actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"
    assert len(actual) == len(expected)


def _sort_key(row):
    values = [row[name] for name in sorted(row)]
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in values
    ]
    return non_float_key, [
        round(value + math.pi * 1e-7, 5) for value in values if isinstance(value, float)
    ]


def _values_match(column, actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual,
            expected,
            rel_tol=1e-12,
            abs_tol=1e-6 if column in METRE_COLUMNS else 1e-9,
        )
    return actual == expected


@contextmanager
def settings(spark, changed):
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
