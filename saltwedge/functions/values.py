"""Column helpers for missing values, whitespace and numeric parsing in laboratory data."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The laboratory writes -999999 for "not measured", in both numeric and text columns.
SENTINEL = -999999
SENTINEL_TEXT = str(SENTINEL)
MISSING_NUMBERS = [math.nan, math.inf, -math.inf, float(SENTINEL)]
MISSING_TEXTS = ["", SENTINEL_TEXT]

# Every Unicode whitespace character; the last one is the ideographic space, U+3000.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PADDED_DECIMAL = rf"\A[{_WHITE_SPACE}]*+{_DECIMAL}[{_WHITE_SPACE}]*+\z"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that it can contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def present(number: ColumnOrName) -> Column:
    """Replace NaN, infinite and sentinel values with null."""
    number = as_column(number)
    return F.when(~number.isin(MISSING_NUMBERS), number)


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes plain spaces only."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return F.when(text != "", text)


def contains(text: ColumnOrName, substring: str) -> Column:
    """Check whether ``text`` contains ``substring``, returning false for null input."""
    return as_column(text).contains(substring).eqNullSafe(True)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double; null if invalid. A plain cast would also accept '12F', '1d' and 'NaN'."""
    text = as_column(text)
    trimmed = F.when(text.rlike(rf"\A{_DECIMAL}\z"), text).when(
        text.rlike(_PADDED_DECIMAL), strip(text)
    )
    return trimmed.cast("double")


def parse_number(text: ColumnOrName) -> Column:
    """Parse a measurement as a double, returning null for non-numeric, non-finite and sentinel values."""
    return present(parse_decimal(text))


def parse_numbers(texts: ColumnOrName) -> Column:
    """Apply ``parse_number`` to each array element. This keeps the query plan small for wide numeric rows."""
    return F.transform(F.transform(texts, parse_decimal), present)


def to_exact_int(number: ColumnOrName) -> Column:
    """Cast a number to int, returning null if it has a fractional part or would overflow."""
    number = as_column(number)
    return F.when(number == F.rint(number), number.try_cast("int"))
