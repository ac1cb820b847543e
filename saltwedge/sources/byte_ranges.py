"""Read large delimited text files in parallel as byte-range splits.

A split is defined by two byte offsets, each advanced to the next record boundary. A boundary depends only on the
surrounding bytes, so tasks reading adjacent splits agree on it without coordination. Spark's text source splits
files similarly, but cannot distinguish UTF-16 from UTF-8 and splits on line breaks inside quoted fields.
"""

import re
from bisect import bisect

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwedge.sources.folders import NON_RETRYABLE_ERRORS, MAX_FILE_BYTES
from saltwedge.storage.filesystem import task_filesystem

# Quoted fields up to this length are never split. It exceeds the maximum length of a spreadsheet cell.
_SCAN_MARGIN = 1 << 17
# Minimum number of non-empty lines in the first split, so that it includes any preamble and the header.
_HEAD_LINES = 13
_UTF16_UNITS = {b"\xff\xfe": "<u2", b"\xfe\xff": ">u2"}


def with_split_bytes(
    files: DataFrame, start: Column, end: Column, separators: Column
) -> DataFrame:
    """Read the records of ``raw_file`` that start in a byte range into ``file_bytes``, or set ``read_problem``.

    Each split can be decoded independently. ``separators`` holds the file's candidate field delimiters.
    """
    result = F.arrow_udf(_read_splits, "content binary, problem string")(
        "raw_file", start, end, separators
    )
    return files.withColumns(
        {"file_bytes": result["content"], "read_problem": result["problem"]}
    )


class DelimitedFile:
    """Reads record-aligned splits from an open UTF-8 or UTF-16 file. Positions are measured in code units."""

    def __init__(self, file: pa.NativeFile, separators: str):
        self._file = file
        self._edges = separators.encode() + b"\n"
        self._mark = file.read_at(2, 0)
        self._unit = np.dtype(_UTF16_UNITS.get(self._mark, "u1"))
        self._length = file.size() // self._unit.itemsize
        head_match = re.match(
            rb"(?:(?:\r?\n)*+[^\n]++\n){%d}" % _HEAD_LINES,
            self._outline(0, _SCAN_MARGIN),
        )
        self._opening_end = head_match.end() if head_match else _SCAN_MARGIN

    def piece(self, start: int, end: int) -> bytes:
        """Return the records that start in the byte range. Raises ``OverflowError`` if a record is too large."""
        split_start = self._record_start(start)
        split_end = self._record_start(end)
        if split_end - split_start > MAX_FILE_BYTES:
            raise OverflowError(f"a line of about {split_end - split_start} bytes")
        prefix = (
            b"" if start == 0 else self._mark if self._mark in _UTF16_UNITS else b"\n"
        )
        return prefix + self._file.read_at(split_end - split_start, split_start)

    def _record_start(self, offset: int) -> int:
        if offset == 0:
            return 0
        min_pos = max(-(-offset // self._unit.itemsize), self._opening_end)
        for pos in range(min_pos - 1, self._length, _SCAN_MARGIN):
            buffer_start = max(pos - 2 * _SCAN_MARGIN, 0)
            text = self._outline(buffer_start, pos + 3 * _SCAN_MARGIN) + b"\n"
            # Quotes inside a quoted field are escaped by doubling, so only an odd-length run opens or closes a field.
            quote_spans = [
                run.span() for run in re.finditer(b'"+', text) if len(run[0]) % 2
            ]
            for line_end in re.compile(b"\n").finditer(
                text, pos - buffer_start, pos - buffer_start + _SCAN_MARGIN
            ):
                if not self._may_be_quoted(text, quote_spans, line_end.start()):
                    return min(
                        (buffer_start + line_end.end()) * self._unit.itemsize,
                        self._file.size(),
                    )
        return self._file.size()

    def _may_be_quoted(
        self, text: bytes, quote_spans: list[tuple[int, int]], pos: int
    ) -> bool:
        next_index = bisect(quote_spans, (pos, pos))
        if not 0 < next_index < len(quote_spans):
            return False
        opening = quote_spans[next_index - 1][0]
        closing = quote_spans[next_index][1] - 1

        def starts_field(quote_pos: int) -> bool:
            return text[quote_pos - 1] in self._edges

        def ends_field(quote_pos: int) -> bool:
            return text[quote_pos + 1] in self._edges or text.startswith(
                b"\r\n", quote_pos + 1
            )

        are_ditto_marks = ends_field(opening) and starts_field(closing)
        return (
            closing - opening <= _SCAN_MARGIN
            and starts_field(opening)
            and ends_field(closing)
            and not are_ditto_marks
        )

    def _outline(self, start: int, end: int) -> bytes:
        """Read a range of code units as one byte each, preserving ASCII characters."""
        width = self._unit.itemsize
        units = np.frombuffer(
            self._file.read_at((min(end, self._length) - start) * width, start * width),
            self._unit,
        )
        return np.minimum(units, 255).astype(np.uint8).tobytes()


def _read_splits(
    paths: pa.Array, starts: pa.Array, ends: pa.Array, separators: pa.Array
) -> pa.Array:
    connections = {}

    def read_split(
        raw_file: str, start: int, end: int, separators: str
    ) -> tuple[bytes | None, str | None]:
        filesystem, path = task_filesystem(raw_file, connections)
        try:
            with filesystem.open_input_file(path) as file:
                return DelimitedFile(file, separators).piece(start, end), None
        except (*NON_RETRYABLE_ERRORS, OverflowError) as error:
            return None, f"{type(error).__name__}: {error}"

    splits = map(
        read_split,
        *(column.to_pylist() for column in (paths, starts, ends, separators)),
    )
    return pa.array(splits, pa.struct({"content": pa.binary(), "problem": pa.string()}))
