"""Map survey sheets, whose headers vary in spelling, order and presence, to the warehouse schema.

``sheets`` is a grid with ``file_path`` and ``sheet_name``. ``aliases`` maps a ``sheet_role`` and a normalised
``header_text`` to a ``target_name`` and ``target_type``.
"""

import math
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwedge import schemas
from saltwedge.functions.labels import (
    base_name,
    normalise_header,
    layer_key,
    sanitise_header,
    station_key,
)
from saltwedge.functions.times import combine_date_time
from saltwedge.functions.values import (
    null_if_empty,
    parse_decimal,
    parse_numbers,
    strip,
    to_exact_int,
)
from saltwedge.operators.frames import decode_missing, encode_missing, union_tables
from saltwedge.operators.grids import (
    select_data_rows,
    extract_sheet_headers,
    sheet_keys,
)
from saltwedge.schemas import EXTRA_COLUMNS
from saltwedge.skew.groups import first_per_key, top_k_per_key
from saltwedge.skew.joins import null_safe_join, prepare_lookup_table
from saltwedge.storage.scratch import materialise

STATION, MASTER = "station", "master"
ROLES = (STATION, MASTER)

ALWAYS_SUPPLIED = ("source_file", EXTRA_COLUMNS)
_DERIVED_COLUMNS = ("sampled_at", "source_file")


def has_role(role: str) -> Column:
    """Return whether ``sheet_name`` contains ``role``, ignoring case. A name can match both roles."""
    return F.col("sheet_name").rlike(f"(?i){role}")


def header_cells(sheets: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one row per sheet, role and header cell, with its resolved ``column_name``.

    Blank cells are retained with a null ``header_text`` so that sheets with an all-blank header are not dropped.
    """
    keys = sheet_keys(sheets)
    roles = F.array(*(F.when(has_role(role), role) for role in ROLES))
    cells = (
        extract_sheet_headers(sheets.filter(has_role(STATION) | has_role(MASTER)))
        .withColumn("sheet_role", F.explode(F.array_compact(roles)))
        .selectExpr(
            *keys,
            "sheet_role",
            "header_row",
            "posexplode_outer(header) AS (place, header)",
        )
        .withColumn("header_text", null_if_empty(normalise_header("header")))
    )
    return cells.join(aliases, ["sheet_role", "header_text"], "left").select(
        *keys,
        "sheet_role",
        "header_row",
        F.expr("place + 1 AS col_no"),
        "header",
        "header_text",
        F.coalesce("target_name", sanitise_header("header_text")).alias("column_name"),
        F.isnotnull("target_name").alias("aliased"),
        "target_type",
    )


def harmonise_headers(headers: DataFrame) -> DataFrame:
    """Return the non-blank ``header_cells``, with ``collides`` flagging duplicate column names within a sheet."""
    partition_cols = ["file_path", "sheet_name", "sheet_role", "column_name"]
    return (
        headers.filter("header_text IS NOT NULL")
        .withColumn(
            "collides",
            F.expr(f"count(*) OVER (PARTITION BY {', '.join(partition_cols)}) > 1"),
        )
        .select(
            *partition_cols[:3],
            "col_no",
            "header",
            "column_name",
            "aliased",
            "collides",
        )
    )


def audit_headers(headers: DataFrame) -> DataFrame:
    """Return the ``header_cells`` that have no alias, with the ``file::sheet`` locations where each occurs."""
    location = F.concat_ws("::", base_name("file_path"), "sheet_name").alias("location")
    unmapped = (
        headers.filter("header_text IS NOT NULL AND NOT aliased")
        .select("sheet_role", F.col("header_text").alias("header"), location)
        .distinct()
    )
    counts = unmapped.groupBy("sheet_role", "header").agg(
        F.count("*").alias("locations")
    )
    return null_safe_join(unmapped, counts, ["sheet_role", "header"])


def suggest_aliases(
    sheets: DataFrame, aliases: DataFrame, max_suggestions: int = 5
) -> DataFrame:
    """Suggest target columns for each unmapped header, with a 1-based rank in ``place``.

    Each column is scored by its most similar alias for the same role: 1 - edit distance / length of the longer
    string. ``cell_count`` is the number of non-empty cells under the header that a load would leave unmapped.
    """
    header_keys = ["sheet_role", "header"]
    unmapped = header_cells(sheets, aliases).filter(
        "header_text IS NOT NULL AND NOT aliased"
    )
    unmapped = materialise(unmapped.withColumn("header", F.col("header_text")))
    titles = F.collect_list(F.struct(*header_keys, "col_no")).alias("titles")
    rows = select_data_rows(
        sheets,
        unmapped.groupBy(*sheet_keys(sheets), "header_row").agg(titles),
        min_cells=1,
    )
    cells = rows.selectExpr("cells", "inline(titles)").selectExpr(
        *header_keys, "get(cells, col_no - 1) AS cell"
    )
    counts = union_tables([cells, unmapped.select(*header_keys)]).groupBy(*header_keys)
    counts = counts.agg(F.expr("count_if(cell != '') AS cell_count"))

    similarity = "1 - levenshtein(header, header_text) / greatest(length(header), length(header_text)) AS similarity"
    candidates = null_safe_join(
        counts, prepare_lookup_table(aliases), ["sheet_role"]
    ).selectExpr(
        *header_keys,
        "target_name AS column_name",
        "header_text AS alias_text",
        similarity,
        "cell_count",
    )
    best_matches = first_per_key(
        candidates, [*header_keys, "column_name"], [F.desc("similarity"), "alias_text"]
    )
    ranked = top_k_per_key(
        best_matches,
        header_keys,
        [F.desc("similarity"), "column_name"],
        max_suggestions,
    )
    return ranked.select(
        *header_keys, "place", "column_name", "alias_text", "similarity", "cell_count"
    )


def supplied_columns(headers: DataFrame) -> dict[str, dict[str, str]]:
    """Return the aliased columns in these sheets and their types, keyed by role.

    A load updates only these columns and those in ``ALWAYS_SUPPLIED``.
    """
    # Safe to collect: the result size is bounded by the alias table, regardless of the number of sheets.
    rows = sorted(
        headers.filter("aliased")
        .select("sheet_role", "column_name", "target_type")
        .distinct()
        .collect()
    )
    return {
        role: {name: dtype for sheet_role, name, dtype in rows if sheet_role == role}
        for role in ROLES
    }


def master_rows(
    sheets: DataFrame,
    headers: DataFrame,
    columns: Mapping[str, str] | None = None,
    *,
    sentinel: bool = False,
) -> DataFrame:
    """Parse all master sheets into typed measurements with normalised keys, without deduplicating.

    ``columns`` gives the names and types of aliased columns to add to the base schema. If ``sentinel`` is
    true, missing numeric and string values are encoded as -999999 instead of null.
    """
    schema = _extend_schema(schemas.MEASUREMENTS, columns)
    rows = _parse_typed_rows(sheets, headers, MASTER, schema).withColumns(
        {
            "sampled_at": combine_date_time("sample_date", "time_local"),
            "layer": layer_key("layer"),
        }
    )
    rows = rows.select(*sheet_keys(sheets), "row_no", *schema, EXTRA_COLUMNS)
    return encode_missing(rows) if sentinel else rows


def station_rows(
    sheets: DataFrame, headers: DataFrame, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse all station sheets into typed station records with normalised IDs. See ``master_rows``."""
    schema = _extend_schema(schemas.STATIONS, columns)
    return _parse_typed_rows(sheets, headers, STATION, schema).select(
        *sheet_keys(sheets), "row_no", *schema, EXTRA_COLUMNS
    )


def _extend_schema(
    base_schema: Mapping[str, str], columns: Mapping[str, str] | None
) -> dict[str, str]:
    new_columns = {
        name: dtype
        for name, dtype in (columns or {}).items()
        if name not in base_schema
    }
    for name, dtype in new_columns.items():
        if not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", name) or dtype not in (
            "string",
            "int",
            "double",
        ):
            raise ValueError(
                f"an alias needs a plain column name and the type string, int or double: {name} {dtype}"
            )
    return {**base_schema, **new_columns}


def _collect_sheet_titles(
    sheets: DataFrame, headers: DataFrame, role: str
) -> DataFrame:
    titles_sql = (
        "sort_array(collect_list(struct(col_no, column_name, aliased))) AS titles"
    )
    role_headers = headers.filter(F.col("sheet_role") == role)
    return role_headers.groupBy(*sheet_keys(sheets), "header_row").agg(
        F.expr(titles_sql)
    )


def _parse_typed_rows(
    sheets: DataFrame, headers: DataFrame, role: str, schema: Mapping[str, str]
) -> DataFrame:
    """Parse one role's sheets into ``schema``. String and numeric columns are each converted as a single array."""
    input_cols = [name for name in schema if name not in _DERIVED_COLUMNS]
    string_cols = [name for name in input_cols if schema[name] == "string"]
    numeric_cols = [name for name in input_cols if schema[name] != "string"]
    layouts = _resolve_source_columns(
        _collect_sheet_titles(sheets, headers, role), string_cols, numeric_cols
    )
    rows = (
        select_data_rows(sheets.filter(has_role(role)), layouts, min_cells=1)
        .withColumns(
            {
                "texts": _coalesce_cells("text_sources"),
                "numbers": parse_numbers(_coalesce_cells("number_sources")),
                EXTRA_COLUMNS: F.map_from_arrays(
                    "extra_names", _coalesce_cells("extra_sources")
                ),
                "source_file": base_name("file_path"),
            }
        )
        .selectExpr(
            "*",
            *(f"texts[{index}] AS {name}" for index, name in enumerate(string_cols)),
            *(f"numbers[{index}] AS {name}" for index, name in enumerate(numeric_cols)),
        )
        .withColumns(
            {name: to_exact_int(name) for name in numeric_cols if schema[name] == "int"}
        )
        .withColumn("station_id", station_key("station_id"))
    )
    return decode_missing(
        rows, (name for name in string_cols if name not in schemas.MEASUREMENT_KEY)
    )


def _resolve_source_columns(
    sheet_titles: DataFrame, string_cols: list[str], numeric_cols: list[str]
) -> DataFrame:
    """Replace each sheet's ``titles`` with the source column numbers of each string, numeric and extra column."""

    def array_sql(names: list[str]) -> str:
        return "array(" + ", ".join(f"'{name}'" for name in names) + ")"

    def sources_sql(names_sql: str, titles_col: str) -> str:
        return f"transform({names_sql}, name -> filter({titles_col}, title -> title.column_name = name).col_no)"

    is_known = f"title.aliased AND array_contains({array_sql(string_cols + numeric_cols)}, title.column_name)"
    extra_names = "array_distinct(further.column_name)"
    return (
        sheet_titles.selectExpr(
            "*",
            f"filter(titles, title -> {is_known}) AS known",
            f"filter(titles, title -> title.column_name IS NOT NULL AND NOT ({is_known})) AS further",
        )
        .selectExpr(
            "*",
            f"{sources_sql(array_sql(string_cols), 'known')} AS text_sources",
            f"{sources_sql(array_sql(numeric_cols), 'known')} AS number_sources",
            f"{sources_sql(extra_names, 'further')} AS extra_sources",
            f"{extra_names} AS extra_names",
        )
        .drop("titles", "known", "further")
    )


def _coalesce_cells(sources_col: str) -> Column:
    """Return the leftmost non-empty source cell for each target column, as several headers can map to one."""
    cells_sql = "transform(col_nos, col_no -> get(cells, col_no - 1))"
    return F.expr(
        f"transform({sources_col}, col_nos -> get(filter({cells_sql}, cell -> cell != ''), 0))"
    )


def find_invalid_numeric_cells(sheets: DataFrame, headers: DataFrame) -> DataFrame:
    """Report invalid values in the numeric columns of master sheets, which a load would silently treat as missing."""
    layouts = _collect_sheet_titles(
        sheets, headers.filter("target_type IN ('double', 'int')"), MASTER
    )
    value = parse_decimal("cell")
    return (
        select_data_rows(sheets.filter(has_role(MASTER)), layouts, min_cells=1)
        .selectExpr("file_path", "cells", "inline(titles)")
        .selectExpr("file_path", "column_name", "get(cells, col_no - 1) AS cell")
        .filter(F.expr("cell != ''") & ~(F.abs(value) < math.inf).eqNullSafe(True))
        .groupBy("column_name", strip("cell").alias("cell_text"))
        .agg(
            F.count("*").alias("cell_count"),
            F.count_distinct("file_path").alias("file_count"),
            F.min("file_path").alias("first_file"),
        )
        .filter("cell_text != ''")
    )
