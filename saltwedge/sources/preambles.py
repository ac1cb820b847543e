"""Parse instrument settings from the preamble above an export's header. Also serves as an example file parser."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwedge.operators.frames import CleaningResult
from saltwedge.sources.exports import PREAMBLE_LINES, TSV, UTF16_TSV, decode_text
from saltwedge.sources.parsers import (
    apply_parser,
    select_file_contents,
    split_rejected_files,
)

SETTINGS_SCHEMA = "line_no int, section string, setting string, setting_value string"


def parse_preamble_settings(files_df: DataFrame) -> CleaningResult:
    """Return the settings from all files with a preamble, along with the files that failed to parse."""
    decoded_df = decode_text(
        select_file_contents(files_df, "raw_file").filter(
            ~F.col("raw_file").endswith(".xlsx")
        )
    )
    tsv_df = decoded_df.filter(F.col("layout").isin(*PREAMBLE_LINES)).select(
        "raw_file", "file_bytes"
    )
    return split_rejected_files(apply_parser(tsv_df, parse_preamble, SETTINGS_SCHEMA))


def parse_preamble(path: str, content: bytes) -> Iterator[tuple]:
    """Yield the line number, ``[section]``, name and value of each ``name<tab>value`` line of a preamble."""
    layout, encoding = (
        (UTF16_TSV, "utf-16")
        if content[:2] in (b"\xff\xfe", b"\xfe\xff")
        else (TSV, "utf-8-sig")
    )
    lines = re.finditer(r"[^\n]+", content.decode(encoding).replace("\r\n", "\n"))
    section = None
    for line_no, match in zip(range(1, PREAMBLE_LINES[layout] + 1), lines):
        line = match[0]
        setting, tab, value = line.partition("\t")
        if tab:
            yield line_no, section, setting, value or None
        if line.startswith("[") and line.endswith("]"):
            section = line[1:-1]
