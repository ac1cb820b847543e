"""Serialise rows of text to instrument export and spreadsheet file formats."""

import csv
import io
import zipfile
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
LAYOUTS = ("tsv", "utf16_le", "utf16_be", "csv", "csv_with_mark", "workbook")
EXTENSIONS = {"csv": "csv", "csv_with_mark": "csv", "workbook": "xlsx"}

PREAMBLE = [
    "Note\t",
    "[Export]",
    "System\tUnit 1",
    "",
    "Comment\ta\tb ",
    " ",
    "[]",
    "Tray\t68",
    "Tray\t68",
    "bare",
]


def export_bytes(rows, layout, newline="\r\n"):
    if layout == "workbook":
        return workbook_bytes({"First": rows, "Second": [["not", "read"]]})
    buffer = io.StringIO()
    if not layout.startswith("csv"):
        preamble_lines = (
            [*PREAMBLE, "[Setup]\t]", "[Readings]"]
            if layout == "tsv"
            else PREAMBLE[:-1]
        )
        buffer.write(newline.join(["", *preamble_lines, "", ""]))
    csv.writer(
        buffer,
        delimiter="," if layout.startswith("csv") else "\t",
        lineterminator=newline,
    ).writerows(rows)
    if layout.startswith("utf16"):
        return ("\N{BYTE ORDER MARK}" + buffer.getvalue()).encode(
            f"utf-16-{layout[-2:]}"
        )
    return buffer.getvalue().encode(
        "utf-8-sig" if layout == "csv_with_mark" else "utf-8"
    )


def workbook_bytes(sheets):
    """Build an XLSX workbook of text cells, alternating between shared and inline strings."""
    shared_strings = []

    def render_cell(row_no, col_index, text):
        address = f"{chr(64 + col_index // 26) if col_index >= 26 else ''}{chr(65 + col_index % 26)}{row_no}"
        text_xml = f'<t xml:space="preserve">{escape(text)}</t>'
        if (row_no + col_index) % 2:
            return f'<c r="{address}" t="inlineStr"><is>{text_xml}</is></c>'
        shared_strings.append(f"<si>{text_xml}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_no, cells):
        return f'<row r="{row_no}">{"".join(render_cell(row_no, i, text) for i, text in enumerate(cells) if text)}</row>'

    sheet_data = {
        name: "".join(render_row(*numbered_row) for numbered_row in enumerate(rows, 1))
        for name, rows in sheets.items()
    }
    return workbook_from_xml(sheet_data, strings="".join(shared_strings))


def workbook_from_xml(sheet_data, strings="", styles="", properties=""):
    """Build an XLSX workbook from XML fragments. Worksheet part names deliberately do not follow sheet order."""
    parts = {name: f"worksheets/part{99 - i}.xml" for i, name in enumerate(sheet_data)}
    sheets = "".join(
        f"<sheet name={quoteattr(name)} r:id={quoteattr(part)}/>"
        for name, part in parts.items()
    )
    relationships = "".join(
        f'<Relationship Id="{part}" Target="{part}"/>' for part in parts.values()
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{properties}'
            f"<sheets>{sheets}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        archive.writestr(
            "xl/sharedStrings.xml", f'<sst xmlns="{SPREADSHEET_NS}">{strings}</sst>'
        )
        archive.writestr(
            "xl/styles.xml",
            f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles}</styleSheet>',
        )
        for name, rows_xml in sheet_data.items():
            sheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/{parts[name]}", sheet_xml)
    return buffer.getvalue()
