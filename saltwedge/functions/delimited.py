"""Parse delimited text with an unknown number of fields. Spark's ``from_csv`` needs the schema up front.

A field that starts with a double quote extends to its closing quote, and embedded quotes are escaped by doubling.
All regex quantifiers are possessive, so matching takes linear time and long fields cannot overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'


def first_line_width(text: Column, separator: str) -> Column:
    """Count the fields in the first non-empty line."""
    return F.array_size(split_fields(F.regexp_extract(text, r"[^\n]+", 0), separator))


def split_records(text: Column, separator: str, width: Column) -> Column:
    """Split text into one record per non-empty line, allowing properly quoted fields to span lines.

    A multiline field never extends into a line with ``width`` fields, which is treated as a separate record.
    Two quotes that each make up a whole field are treated as ditto marks, not as multiline quoting.
    """
    field_char = rf"[^{separator}\n]"
    single_line_quoted = rf'"(?:[^"\n]++|"")*+"(?!{field_char})'
    field = f"(?:{single_line_quoted})?+{field_char}*+"
    quoted_content = rf'(?:[^"\n]++|""|\n(?!(?:{field}{separator}){{%1$d}}+))*+'
    multiline_quoted = f'"(?:(?={field_char}){quoted_content}|{quoted_content}(?<={field_char}))"(?!{field_char})'
    quoted_field = f"(?<!{field_char})(?:{single_line_quoted}|{multiline_quoted})"
    records = F.regexp_extract_all(
        text, F.format_string(rf'(?:[^"\n]++|{quoted_field}|")++', width - 1), 0
    )
    return F.when(text.contains('"'), records).otherwise(
        F.array_remove(F.split(text, "\n"), "")
    )


def split_fields(record: Column, separator: str) -> Column:
    """Split a record into fields and unquote them. An unclosed quote is treated as literal text."""
    pattern = F.lit(f'{separator}(?:"({_QUOTED_CONTENT_PATTERN})")?([^{separator}]*+)')
    quoted_parts, unquoted_parts = (
        F.regexp_extract_all(F.concat(F.lit(separator), record), pattern, group)
        for group in (1, 2)
    )
    fields = F.zip_with(
        quoted_parts,
        unquoted_parts,
        lambda text, rest: F.concat(F.replace(text, F.lit('""'), F.lit('"')), rest),
    )
    return F.when(record.contains('"'), fields).otherwise(F.split(record, separator))


def has_two_values(record: Column, separator: str) -> Column:
    """Return whether a record has at least two non-empty fields. Matching stops at the second one."""
    empty_fields = f'(?:(?:"")?{separator})*+'
    field = f'(?:"{_QUOTED_CONTENT_PATTERN}")?+[^{separator}]*+'
    return record.rlike(
        rf'\A{empty_fields}{field}{separator}{empty_fields}(?!(?:"")?\z)'
    )
