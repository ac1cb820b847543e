"""Wall-clock timestamp expressions. None use the session time zone, so daylight saving cannot shift the results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from saltwedge.functions.values import ColumnOrName, as_column, strip

_YEAR = r"((?!0000)\d{4})"
_HOUR_AND_MINUTE = r"(?:[01]?\d|2[0-3]):[0-5]\d"
_YEAR_FIRST_PATTERN = rf"\A{_YEAR}/\d\d?/\d\d? {_HOUR_AND_MINUTE}:[0-5]\d\z"
# The hour group stays empty for 12, so that 12:30 becomes 0:30 before the 12-hour PM offset is added.
_MONTH_FIRST_PATTERN = (
    rf"\A(\d\d?)/(\d\d?)/{_YEAR} (?:12|(0?[1-9]|1[01]))(:[0-5]\d:[0-5]\d) [AP]M\z"
)


def parse_instrument_time(text: ColumnOrName) -> Column:
    """Parse an analyser timestamp (``yyyy/M/d H:mm:ss`` or ``M/d/yyyy h:mm:ss AM``), returning null if invalid."""
    text = as_column(text)
    year_first_ts = F.replace(text, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz")
    reordered = F.regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2 $4$5")
    am_ts = F.replace(reordered, F.lit(" :"), F.lit(" 0:")).try_cast("timestamp_ntz")
    pm_offset = F.expr("INTERVAL 12 HOURS") * text.endswith("PM").cast("int")
    return F.when(text.rlike(_YEAR_FIRST_PATTERN), year_first_ts).when(
        text.rlike(_MONTH_FIRST_PATTERN), am_ts + pm_offset
    )


def combine_date_time(date: ColumnOrName, time: ColumnOrName) -> Column:
    """Combine a date (``yyyy-MM-dd`` or ``M/d/yyyy``) with the leading ``H:mm`` of ``time``; null if invalid."""
    date, time = strip(date), strip(time)
    month_first_pattern = rf"\A(\d\d?)/(\d\d?)/{_YEAR}\z"
    time_pattern = rf"\A{_HOUR_AND_MINUTE}"
    is_parseable = date.rlike(
        rf"\A{_YEAR}-\d\d-\d\d\z|{month_first_pattern}"
    ) & time.rlike(time_pattern)
    iso = F.concat_ws(
        " ",
        F.regexp_replace(date, month_first_pattern, "$3-$1-$2"),
        F.regexp_extract(time, time_pattern, 0),
    )
    return F.when(is_parseable, iso.try_cast("timestamp_ntz"))


def whole_seconds(time: ColumnOrName) -> Column:
    """Truncate a timestamp to whole seconds."""
    fraction = F.extract(F.lit("SECOND"), time) % 1
    return as_column(time) - F.expr("INTERVAL 1 SECOND") * fraction


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``, at one-second precision."""
    return (as_column(end) - as_column(start)).cast("bigint") / 3600


def calendar_parts(time: ColumnOrName) -> dict[str, Column]:
    """Return ``year``, ``month`` and ``day_of_year`` expressions for ``withColumns``."""
    return {
        "year": F.year(time),
        "month": F.month(time),
        "day_of_year": F.dayofyear(time),
    }
