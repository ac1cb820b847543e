"""Parse instrument exports of any layout into a header and rows of strings.

Text files are detected, decoded and split with built-in Spark functions; only workbooks are parsed in Python.
The layout is inferred from each file's name and content, so a folder may contain mixed formats. Large text files
in a folder are read in parallel as byte-range splits.
"""

import logging
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from saltwedge.functions.cells import non_empty_count, is_data_row
from saltwedge.functions.delimited import (
    first_line_width,
    has_two_values,
    split_fields,
    split_records,
)
from saltwedge.operators.frames import union_tables
from saltwedge.skew.joins import null_safe_join, prepare_lookup_table
from saltwedge.skew.ordering import with_exclusive_prefix_sum
from saltwedge.skew.partitions import spread
from saltwedge.sources.byte_ranges import with_split_bytes
from saltwedge.sources.folders import repartition_by_bytes, max_file_bytes
from saltwedge.sources.parsers import apply_parser, select_file_contents
from saltwedge.sources.xlsx import read_sheets
from saltwedge.storage.scratch import materialise, materialise_as_parquet

log = logging.getLogger(__name__)

TSV = "tsv"
UTF16_TSV = "utf16_tsv"
CSV = "csv"
WORKBOOK = "workbook"
UNREADABLE = "unreadable"

# Number of non-empty lines the analyser writes before the header, by layout.
PREAMBLE_LINES = {TSV: 11, UTF16_TSV: 8}
# Parsed files are stored in chunks of this many rows.
CHUNK_ROWS = 2000
# Text files larger than this are read in splits of this size.
SPLIT_BYTES = 32 << 20

_INVALID_ENCODING_ERROR = "not valid UTF-8 or UTF-16 text"
# Well-formed UTF-16 with a byte-order mark, little-endian or big-endian, matched one character per byte.
_VALID_UTF16 = (
    r"(?s)\A(?:\xFF\xFE(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+"
    r"|\xFE\xFF(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+)\z"
)


def export_formats(files: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with each file's ``layout``, ``problem``, ``header_cells`` and ``data_rows``.

    ``joined_rows`` counts the rows of a text file that contain a quoted line break. If the quotes are
    unintentional, separate rows have been merged into one.
    """
    columns = files.drop("file_bytes", "read_problem").columns
    count_columns = [
        non_empty_count("header").alias("header_cells"),
        "data_rows",
        "joined_rows",
    ]
    return (
        _parse_files(files, columns)
        .filter("first_row = 0")
        .select(*columns, "layout", "problem", *count_columns)
    )


def parse_exports(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Eagerly read and decode each file once, and materialise the result as a scratch table.

    Each output row holds a chunk of a file's data rows, its row offset ``rows_before``, and the file's ``header``,
    ``layout``, ``problem`` and ``joined_rows``. The task that reads a file therefore does little more than find
    line endings, and splitting lines into cells runs in parallel. ``passthrough_columns`` names additional columns
    of ``files`` to retain. If it includes ``dataset``, the table is partitioned by that column.
    """
    last_index_expr = "greatest(array_size(records), array_size(sheet_rows), 1) - 1"
    observation = Observation()
    chunks = (
        _parse_files(files, ["raw_file", *passthrough_columns])
        .withColumn(
            "rows_before",
            F.expr(f"explode(sequence(0, {last_index_expr}, {CHUNK_ROWS}))"),
        )
        .withColumns(
            {
                name: F.slice(name, F.col("rows_before") + 1, CHUNK_ROWS)
                for name in ("records", "sheet_rows")
            }
        )
        .withColumn("rows_before", F.expr("first_row + rows_before"))
        .drop("first_row", "data_rows")
        .observe(observation, F.max("joined_rows").alias("joined"))
    )
    parsed_exports = materialise_as_parquet(
        chunks, *(name for name in passthrough_columns if name == "dataset")
    )
    if observation.get["joined"]:
        examples = (
            parsed_exports.filter("joined_rows > 0 AND rows_before = 0")
            .select("raw_file")
            .take(10)
        )
        log.warning(
            "Quotes join several lines into one row in files such as %s",
            [name for (name,) in examples],
        )
    return parsed_exports


def explode_export_rows(
    parsed_exports: DataFrame, **per_file_columns: Column
) -> DataFrame:
    """Explode ``parse_exports`` output into rows of ``cells``. ``row_no`` is 0 for the header and 1-based for data.

    ``per_file_columns`` adds columns derived from a file's ``header``, ``layout`` and ``problem``. They are
    evaluated before the explode rather than for every row. A file with a ``problem`` produces only row 0.
    """
    zip_expr = "arrays_zip(coalesce(records, array()), coalesce(sheet_rows, array()))"
    rows_expr = f"CAST({zip_expr} AS array<struct<record string, cells array<string>>>)"
    data_cells = F.coalesce(
        "row.cells", _apply_with_separator(split_fields, F.col("row.record"))
    )
    return (
        parsed_exports.withColumns(per_file_columns)
        .selectExpr(
            "*",
            f"posexplode(array_prepend(IF(problem IS NULL, {rows_expr}, array()), NULL)) AS (place, row)",
        )
        .filter("place > 0 OR rows_before = 0")
        .withColumn("row_no", F.expr("bigint(rows_before + place)"))
        .withColumn(
            "cells", F.when(F.col("place") == 0, F.col("header")).otherwise(data_cells)
        )
        .drop("records", "sheet_rows", "rows_before", "joined_rows", "place", "row")
    )


def exports_to_grid(parsed_exports: DataFrame) -> DataFrame:
    """Convert ``parse_exports`` output to a grid with the header as row 1, retaining each file's ``problem``."""
    return explode_export_rows(parsed_exports).selectExpr(
        "raw_file", "row_no + 1 AS row_no", "cells", "problem"
    )


def _parse_files(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each file into its ``layout``, ``header``, ``problem``, row counts and data rows, retaining ``columns``.

    Data rows follow the header and have at least two non-empty cells. They are stored in ``records`` for text
    files, not yet split into fields, and in ``sheet_rows`` for workbooks. A large file produces multiple splits,
    each with its zero-based row offset in ``first_row``.
    """
    is_workbook = F.col("raw_file").endswith(".xlsx")
    split_results = []
    if "file_length" in files.columns:
        split_bytes = min(SPLIT_BYTES, max_file_bytes(files.sparkSession))
        needs_splitting = (
            (F.col("file_length") > split_bytes) & ~is_workbook
        ).eqNullSafe(True)
        large_files = files.filter(needs_splitting)
        files = files.filter(~needs_splitting)
        split_results = (
            []
            if large_files.isEmpty()
            else [_parse_files_in_splits(large_files, columns, split_bytes)]
        )
    unsplit = spread(select_file_contents(files, *columns))
    unsplit = union_tables(
        [
            _parse_text_files(unsplit.filter(~is_workbook)),
            _parse_workbook_files(unsplit.filter(is_workbook)),
        ]
    )
    stats_exprs = [
        "0L AS first_row",
        "bigint(coalesce(array_size(records), array_size(sheet_rows))) AS data_rows",
    ]
    return union_tables(
        [unsplit.drop("width").selectExpr("*", *stats_exprs), *split_results]
    )


def _parse_files_in_splits(
    files: DataFrame, columns: Sequence[str], split_bytes: int
) -> DataFrame:
    """Parse large text files in byte-range splits. See ``_parse_files`` for the output.

    The layout is inferred from each file's first lines, and row offsets are computed from per-split row counts.
    """
    file_heads = files.select(*dict.fromkeys([*columns, "file_length"]))
    file_heads = with_split_bytes(
        file_heads, F.lit(0), F.lit(1), separators=F.lit(",\t")
    )
    file_heads = materialise(
        _parse_text_files(file_heads).drop("records", "joined_rows")
    )
    start, layout = F.col("start"), F.col("layout")
    offsets = F.expr(
        f"explode(sequence(0L, IF(problem IS NULL, file_length - 1, 0L), {split_bytes}L))"
    )
    ranges = repartition_by_bytes(
        file_heads.withColumn("start", offsets),
        F.lit(split_bytes),
        ["raw_file", "start"],
    )
    splits = with_split_bytes(
        spread(ranges),
        start,
        start + split_bytes,
        F.when(layout == CSV, ",").otherwise("\t"),
    )
    table_text = F.when(start == 0, _strip_preamble()).otherwise(F.col("text"))
    splits = splits.withColumn("text", _decode_file_bytes()).withColumn(
        "text", table_text
    )
    error = F.coalesce(
        "problem", "read_problem", F.when(F.isnull("text"), _INVALID_ENCODING_ERROR)
    )
    splits = materialise_as_parquet(
        _with_records(splits.withColumn("problem", error), has_header=start == 0)
    )

    split_counts = materialise(
        splits.withColumn("data_rows", F.array_size("records")).drop(
            "header", "records"
        )
    )
    totals = split_counts.groupBy(*columns).agg(
        F.min("problem").alias("problem"),
        *(F.sum(name).alias(name) for name in ("data_rows", "joined_rows")),
    )
    row_offsets = with_exclusive_prefix_sum(
        split_counts, "first_row", F.expr("nvl(data_rows, 0)"), ["start"], columns
    )
    stats = prepare_lookup_table(
        null_safe_join(
            row_offsets.select(*columns, "start", "first_row"), totals, columns
        )
    )
    is_readable = F.isnull("problem")
    contents = {
        name: F.when(is_readable, F.col(name))
        for name in ("header", "records", "data_rows", "joined_rows")
    }
    return (
        null_safe_join(
            splits.drop("problem", "joined_rows"), stats, [*columns, "start"]
        )
        .filter(
            "IF(problem IS NULL AND data_rows > 0, array_size(records) > 0, start = 0)"
        )
        .withColumns(
            contents | {"layout": F.when(is_readable, layout).otherwise(UNREADABLE)}
        )
        .select(*columns, "layout", "problem", "first_row", *contents)
    )


def _is_utf16() -> Column:
    return F.expr("substring(file_bytes, 1, 2) IN (X'FFFE', X'FEFF')")


def _decode_file_bytes() -> Column:
    """Decode ``file_bytes`` to text with LF-terminated lines, or return null if the bytes are malformed."""
    content = F.col("file_bytes")
    # Spark's decode fails the whole job on malformed input, so validate the encoding first.
    decoded = (
        F.when(
            _is_utf16(),
            F.when(
                F.decode(content, "ISO-8859-1").rlike(_VALID_UTF16),
                F.decode(content, "UTF-16"),
            ),
        )
        .when(~F.is_valid_utf8(content.cast("string")), None)
        .when(
            F.expr("substring(file_bytes, 1, 3) = X'EFBBBF'"),
            F.expr("string(substring(file_bytes, 4))"),
        )
        .otherwise(content.cast("string"))
    )
    return F.replace(F.concat(decoded, F.lit("\n")), F.lit("\r\n"), F.lit("\n"))


def decode_text(files: DataFrame) -> DataFrame:
    """Add ``layout``, ``problem`` and ``text`` columns to non-workbook files from ``select_file_contents``.

    Line endings are normalised to LF.
    """
    content = F.col("file_bytes")
    text = F.col("text")
    is_utf16 = _is_utf16()
    error = (
        F.when(F.isnotnull("read_problem"), F.col("read_problem"))
        .when(F.length(content) == 0, "empty file")
        .when(
            F.col("raw_file").endswith(".xls"), "binary .xls workbook; save it as .xlsx"
        )
        .when(text.isNull(), _INVALID_ENCODING_ERROR)
        .when(
            is_utf16 & ~text.rlike(_preamble_pattern(UTF16_TSV) + r"[^\n]"),
            "no header after the preamble",
        )
    )
    layout = (
        F.when(F.isnotnull("problem"), UNREADABLE)
        .when(is_utf16, UTF16_TSV)
        .when(text.rlike(_preamble_pattern(TSV) + r"[^\n\t]*+\t"), TSV)
        .otherwise(CSV)
    )
    return (
        files.withColumn("text", _decode_file_bytes())
        .withColumn("problem", error)
        .withColumn("layout", layout)
    )


def _preamble_pattern(layout: str) -> str:
    return rf"\A\n*+(?:[^\n]++\n++){{{PREAMBLE_LINES[layout]}}}"


def _strip_preamble() -> Column:
    layout = F.col("layout")
    return (
        F.when(layout == TSV, F.regexp_replace("text", _preamble_pattern(TSV), ""))
        .when(
            layout == UTF16_TSV,
            F.regexp_replace("text", _preamble_pattern(UTF16_TSV), ""),
        )
        .when(layout == CSV, F.col("text"))
    )


def _apply_with_separator(
    func: Callable[..., Column], text: Column, *args: Column
) -> Column:
    return F.when(F.col("layout") == CSV, func(text, ",", *args)).otherwise(
        func(text, "\t", *args)
    )


def _parse_text_files(files: DataFrame) -> DataFrame:
    decoded = decode_text(files).withColumns(
        {"text": _strip_preamble(), "header": F.lit(None)}
    )
    return _with_records(
        decoded.withColumn(
            "width", _apply_with_separator(first_line_width, F.col("text"))
        ),
        F.lit(True),
    )


def _with_records(df: DataFrame, has_header: Column) -> DataFrame:
    """Replace the ``text`` of a file or split with its data ``records``, extracting the ``header`` if present."""
    record_count = F.array_size("records")
    header = F.when(record_count == 0, F.array()).otherwise(
        _apply_with_separator(split_fields, F.get("records", 0))
    )
    body = F.slice("records", has_header.cast("int") + 1, record_count)
    columns = {
        "header": F.when(has_header, header).otherwise(F.col("header")),
        "records": F.filter(
            body, lambda record: _apply_with_separator(has_two_values, record)
        ),
        "joined_rows": F.array_size(
            F.filter("records", lambda record: record.contains("\n"))
        ).cast("bigint"),
    }
    parsed = df.withColumn(
        "records", _apply_with_separator(split_records, F.col("text"), F.col("width"))
    )
    return parsed.withColumns(columns).drop("file_bytes", "read_problem", "text")


def _parse_workbook_files(files: DataFrame) -> DataFrame:
    parsed = apply_parser(
        files,
        _parse_first_sheet,
        "header array<string>, sheet_rows array<array<string>>",
        seeks=True,
    )
    layout = F.when(F.isnull("problem"), WORKBOOK).otherwise(UNREADABLE)
    return parsed.withColumns(
        {
            "layout": layout,
            "sheet_rows": F.filter("sheet_rows", lambda row: is_data_row(row)),
        }
    )


def _parse_first_sheet(path: str, content: bytes) -> Iterator[tuple]:
    rows = [
        cells
        for _, _, sheet in read_sheets(content, lambda sheet_no, _: sheet_no == 1)
        for _, cells in sheet
    ]
    yield rows[0] if rows else [], rows[1:]
