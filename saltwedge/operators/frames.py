"""DataFrame utilities for missing values, unions and variable selection."""

import difflib
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from saltwedge.functions.values import SENTINEL, SENTINEL_TEXT, parse_number, quoted
from saltwedge.schemas import EXTRA_COLUMNS, EXTRA_NUMBERS
from saltwedge.skew.partitions import fan_out

# Maximum number of unmapped columns stored as typed fields. The rest are parsed from the map on every read.
MAX_TYPED_EXTRAS = 200

_DECODE_NUMBER_SQL = f"CASE WHEN {{0}} = {SENTINEL} THEN NULL WHEN abs(double({{0}})) < double('inf') THEN {{0}} END"
_DECODE_TEXT_SQL = f"IF({{0}} IN ('', '{SENTINEL_TEXT}'), NULL, {{0}})"


class CleaningResult(NamedTuple):
    """Output of a reader or cleaner: its ``rows``, and the ``rejected`` files with their ``problem``."""

    rows: DataFrame
    rejected: DataFrame


def decode_missing(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN, infinities, empty strings and the numeric or string sentinel with null in ``columns``."""
    dtypes = {field.name: field.dataType for field in rows.schema}
    decode_exprs = {}
    for name in columns:
        if isinstance(dtypes[name], NumericType):
            decode_exprs[name] = _DECODE_NUMBER_SQL.format(quoted(name))
        elif isinstance(dtypes[name], StringType):
            decode_exprs[name] = _DECODE_TEXT_SQL.format(quoted(name))
    return rows.selectExpr(
        *(
            f"{decode_exprs.get(name, quoted(name))} AS {quoted(name)}"
            for name in dtypes
        )
    )


def decode_values(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``decode_missing`` to all non-key columns."""
    return decode_missing(rows, (name for name in rows.columns if name not in keys))


def encode_missing(rows: DataFrame) -> DataFrame:
    """Fill nulls in numeric and string columns with the sentinel, for tools that expect it."""
    return rows.fillna(SENTINEL).fillna(SENTINEL_TEXT)


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def conform_to_schema(rows: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the columns in ``column_types`` (name to type), filling missing columns with null."""
    existing_cols = {name: quoted(name) for name in rows.columns}
    casts = (
        f"CAST({existing_cols.get(name, 'NULL')} AS {dtype}) AS {quoted(name)}"
        for name, dtype in column_types.items()
    )
    return rows.selectExpr(*casts)


def require_variable(rows: DataFrame, variable: str) -> None:
    """Raise ``ValueError``, suggesting similar names, if ``variable`` is not a numeric column."""
    numeric_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    if variable not in numeric_cols:
        suggestions = (
            difflib.get_close_matches(variable.lower(), numeric_cols, n=5, cutoff=0.4)
            or numeric_cols
        )
        raise ValueError(
            f"unknown variable {variable!r}; try one of {', '.join(suggestions)}"
        )


def variable_values(rows: DataFrame, variable: str) -> Column:
    """Resolve ``variable`` to a numeric column, falling back to the numeric values of an unmapped column.

    Accepts the original or the sanitised header. If the column has a typed field, the scan reads only that field.
    Raises ``ValueError`` if ``variable`` matches neither a numeric column nor an unmapped header.
    """
    if variable not in rows.columns and EXTRA_COLUMNS in rows.columns:
        key = re.sub("[^a-z0-9]+", "_", variable.lower()).strip("_")
        if key in numeric_extra_columns(rows.schema):
            return F.col(EXTRA_NUMBERS)[key]
        if not rows.filter(F.map_contains_key(EXTRA_COLUMNS, key)).isEmpty():
            return parse_number(F.col(EXTRA_COLUMNS)[key])
    require_variable(rows, variable)
    return F.col(quoted(variable))


def numeric_extra_columns(schema: StructType) -> list[str]:
    """Return the names of the unmapped columns that have a field in the ``extra_numbers`` struct."""
    return schema[EXTRA_NUMBERS].dataType.names if EXTRA_NUMBERS in schema.names else []


def extra_numbers(rows: DataFrame, existing_fields: Sequence[str]) -> Column | None:
    """Build the ``extra_numbers`` struct from ``existing_fields`` plus any new map keys that have a numeric value.

    A field is added when its key first has a numeric value, so null is correct for all previously written rows.
    Returns ``None`` if there are no fields.
    """
    numeric_entries = rows.select(F.explode(EXTRA_COLUMNS)).filter(
        parse_number("value").isNotNull()
    )
    new_key_counts = (
        numeric_entries.filter(~F.col("key").isin("", *existing_fields))
        .groupBy("key")
        .count()
        .orderBy(F.desc("count"), "key")
    )
    keys = [
        *existing_fields,
        *(
            key
            for key, _ in new_key_counts.take(
                max(MAX_TYPED_EXTRAS - len(existing_fields), 0)
            )
        ),
    ]
    return (
        F.struct(*(parse_number(F.col(EXTRA_COLUMNS)[key]).alias(key) for key in keys))
        if keys
        else None
    )


def unpivot_variables(
    wide_df: DataFrame, keys: Sequence[str], variables: Sequence[str], **fields: str
) -> DataFrame:
    """Unpivot to one row per input row and ``variable``. Each field is a SQL template with ``{}`` for the variable.

    Aggregating in wide format and then unpivoting processes far fewer rows than unpivoting first.
    """

    def build_struct_sql(variable: str) -> str:
        field_args = ", ".join(
            f"'{name}', {sql.replace('{}', variable)}" for name, sql in fields.items()
        )
        return f"named_struct('variable', '{variable}', {field_args})"

    return wide_df.selectExpr(
        *keys, f"inline(array({', '.join(map(build_struct_sql, variables))}))"
    )


def aggregate_variables(
    rows: DataFrame,
    keys: Sequence[str],
    variables: Sequence[str],
    *,
    gather_by: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Aggregate to one row per key and ``variable``. Each aggregate is a SQL template with ``{}`` for the variable.

    ``gather_by`` optionally repartitions the result by a subset of the keys. This happens before the unpivot, so
    the keys are shuffled once per group rather than once per variable.
    """
    wide_df = rows.groupBy(*keys).agg(*per_variable_columns(variables, **aggregates))
    if gather_by:
        wide_df = fan_out(wide_df, *gather_by)
    return unpivot_variables(
        wide_df, keys, variables, **{name: "{}_" + name for name in aggregates}
    )


def per_variable_columns(variables: Sequence[str], **templates: str) -> list[Column]:
    """Build ``<variable>_<name>`` columns from SQL templates with ``{}`` for the variable."""
    return [
        F.expr(f"{sql.replace('{}', variable)} AS {variable}_{name}")
        for variable in variables
        for name, sql in templates.items()
    ]
