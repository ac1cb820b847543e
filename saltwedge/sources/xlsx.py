"""Read the cells of an ``.xlsx`` file (ECMA-376) as text. Spark has no reader for it, so this runs inside tasks."""

import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

SheetPredicate = Callable[[int, str], bool]

# Built-in date, time and datetime number format IDs, mapped to representative format codes.
_BUILT_IN_FORMATS = {
    **dict.fromkeys((14, 15, 16, 17), "d"),
    **dict.fromkeys((18, 19, 20, 21, 45, 46, 47), "h"),
    22: "d h",
}
_MAX_COLUMNS = 16384


def read_sheets(
    content: bytes | BinaryIO, wanted: SheetPredicate
) -> Iterator[tuple[int, str, list[tuple[int, list]]]]:
    """Yield the 1-based index, name and rows of each sheet for which ``wanted(sheet_no, name)`` is true.

    Each row is a tuple of its row number and cell strings, with ``None`` for empty cells. Empty rows are skipped.
    """
    with zipfile.ZipFile(
        io.BytesIO(content) if isinstance(content, bytes) else content
    ) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        relationships = ElementTree.fromstring(
            archive.read("xl/_rels/workbook.xml.rels")
        )
        part_paths = {
            rel.get("Id"): posixpath.normpath(posixpath.join("/xl", rel.get("Target")))
            for rel in relationships
        }
        cell_reader = _CellReader(archive, workbook)
        for sheet_no, sheet in enumerate(workbook.iterfind("{*}sheets/{*}sheet"), 1):
            if wanted(sheet_no, sheet.get("name")):
                rel_id = next(
                    value
                    for name, value in sheet.attrib.items()
                    if name.endswith("}id")
                )
                with archive.open(part_paths[rel_id].lstrip("/")) as part:
                    yield sheet_no, sheet.get("name"), list(cell_reader.rows(part))


class _CellReader:
    """Converts cells to text using the workbook's shared strings and number formats."""

    def __init__(self, archive: zipfile.ZipFile, workbook: Element):
        def read_optional_part(part: str) -> Element:
            return (
                ElementTree.fromstring(archive.read(part))
                if part in archive.namelist()
                else Element("none")
            )

        self.namespace = workbook.tag.removesuffix("workbook")
        self.strings = [
            self._rich_text(item) for item in read_optional_part("xl/sharedStrings.xml")
        ]
        self.time_styles = _parse_datetime_styles(read_optional_part("xl/styles.xml"))
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )
        self.day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

    def rows(self, part: io.IOBase) -> Iterator[tuple[int, list]]:
        row_no, row_tag = 0, self.namespace + "row"
        for _, row in ElementTree.iterparse(part):
            if row.tag != row_tag:
                continue
            row_no = int(row.get("r") or row_no + 1)
            values = []
            for cell in row.findall(self.namespace + "c"):
                col_no = _column_number(cell.get("r", "")) or len(values) + 1
                values.extend([None] * (col_no - len(values)))
                values[col_no - 1] = self._text(cell) or None
            row.clear()
            if any(values):
                yield row_no, values

    def _text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(self.namespace + "v")
        if cell_type == "inlineStr":
            return "".join(map(self._rich_text, cell.findall(self.namespace + "is")))
        if not raw_value:
            return None
        if cell_type == "s":
            return self.strings[int(raw_value)]
        if cell_type == "b":
            return "TRUE" if raw_value == "1" else "FALSE"
        if cell_type == "n" and (style := self.time_styles.get(cell.get("s", "0"))):
            return self._time_text(raw_value, *style)
        return raw_value

    def _rich_text(self, item: Element) -> str:
        runs = [item, *item.findall(self.namespace + "r")]
        text = "".join(run.findtext(self.namespace + "t", "") for run in runs)
        # XML cannot contain control characters, so they are stored as escapes such as _x000D_.
        return re.sub(
            "_x(00[01][0-9A-F]|005F)_", lambda match: chr(int(match[1], 16)), text
        )

    def _time_text(self, raw_value: str, has_date: bool, has_time: bool) -> str:
        """Format dates as yyyy-MM-dd, times as HH:mm:ss, and datetimes as the analyser's yyyy/MM/dd HH:mm:ss."""
        try:
            days = float(raw_value)
            timestamp = self.day_zero + (
                timedelta(seconds=round(days * 86400))
                if has_time
                else timedelta(days // 1)
            )
        except (OverflowError, ValueError):
            return raw_value
        if not has_date:
            return timestamp.time().isoformat()
        return (
            timestamp.isoformat(" ").replace("-", "/")
            if has_time and days % 1
            else timestamp.date().isoformat()
        )


def _parse_datetime_styles(styles: Element) -> dict[str, tuple[bool, bool]]:
    """Map the index of each date or time cell style to ``(has_date, has_time)``."""
    custom_formats = {
        int(fmt.get("numFmtId")): fmt.get("formatCode")
        for fmt in styles.iterfind("{*}numFmts/{*}numFmt")
    }
    formats = _BUILT_IN_FORMATS | custom_formats
    datetime_styles = {}
    for style_index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf")):
        format_code = formats.get(int(style.get("numFmtId", 0)), "")
        letters = set(re.sub(r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", format_code).lower())
        if letters & set("ydhs"):
            datetime_styles[str(style_index)] = bool(letters & set("yd")), bool(
                letters & set("hs")
            )
    return datetime_styles


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 <= number <= _MAX_COLUMNS:
        raise ValueError(f"no such cell: {address}")
    return number
