"""Date and month helpers based on local (wall-clock) time.

A race's month is determined by the local time at its venue, so zone offsets are dropped rather
than converted, and string parsing never depends on the session time zone.
"""

import re
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampType

from scoreboard.errors import InvalidArgument
from scoreboard.functions.text import is_missing, is_string_column

_MONTH_PATTERN = r"(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,6})?)?"
_ZONE_PATTERN = r"Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
# Group 1 is the local date or date-time. Group 2 is the zone offset, which may only follow a time.
_TIMESTAMP_PATTERN = rf"^ *+({_MONTH_PATTERN}-[0-9]{{2}}(?:[T ]{_TIME_PATTERN}|(?= *+\z)))({_ZONE_PATTERN})? *+\z"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date or date-time as `timestamp_ntz`, dropping any offset; null if invalid."""
    return F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_date(text: Column, date_format: str) -> Column:
    """Parse a date in an exact format (e.g. `DD/MM/YYYY`) as midnight; null if invalid."""
    tokens = re.split("(YYYY|MM|DD)", date_format)
    fields = tokens[1::2]
    if sorted(fields) != ["DD", "MM", "YYYY"]:
        raise InvalidArgument(
            f"a date format has DD, MM and YYYY once each, not {date_format!r}"
        )
    date_regex = "".join(
        f"([0-9]{{{len(t)}}})" if t in fields else re.escape(t) for t in tokens
    )
    pattern = rf"^ *+{date_regex} *+\z"
    iso_replacement = "-".join(
        f"${fields.index(field) + 1}" for field in ("YYYY", "MM", "DD")
    )
    iso_text = F.regexp_replace(text, pattern, iso_replacement)
    return F.when(text.rlike(pattern), parse_timestamp(iso_text))


def extract_zone_offset(text: Column) -> Column:
    """Extract the trailing `Z` or offset from an ISO date-time; null if there is none."""
    return F.nullif(F.regexp_extract(text, _TIMESTAMP_PATTERN, 2), F.lit(""))


def as_timestamp_ntz(
    df: DataFrame,
    col_name: str,
    zone: str | None = None,
    date_format: str | None = None,
) -> Column:
    """Convert a string, date or timestamp column to `timestamp_ntz`.

    Spark's `TimestampType` stores instants without their original time zone, so they are converted
    to local time in `zone` (default: the session time zone). Spark reads nanosecond timestamps as
    longs. Strings are parsed as ISO, falling back to `parse_date` if `date_format` is given.
    """
    column = F.col(col_name)
    dtype = df.schema[col_name].dataType
    if is_string_column(df, col_name):
        parsed_iso = parse_timestamp(column)
        return (
            F.coalesce(parsed_iso, parse_date(column, date_format))
            if date_format
            else parsed_iso
        )
    if isinstance(dtype, LongType):
        return _from_epoch_micros(
            F.expr(f"(`{col_name}` - pmod(`{col_name}`, 1000)) DIV 1000")
        )
    if zone and isinstance(dtype, TimestampType):
        return F.convert_timezone(
            F.lit("UTC"), F.lit(zone), _from_epoch_micros(F.unix_micros(column))
        )
    return column.cast("timestamp_ntz")


def require_zone(zone: str) -> str:
    """Return the time zone name, or raise `InvalidArgument` if it is unknown."""
    try:
        return ZoneInfo(zone).key
    except (ZoneInfoNotFoundError, ValueError) as error:
        raise InvalidArgument(
            f"{zone!r} is not a time zone such as America/Chicago"
        ) from error


def _from_epoch_micros(microseconds: Column) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + microseconds * F.expr("INTERVAL '0.000001' SECOND")


def is_unparseable_date(
    df: DataFrame, col_name: str, date_format: str | None = None
) -> Column:
    """Return whether a value is a non-missing string that cannot be parsed as a date."""
    if not is_string_column(df, col_name):
        return F.lit(False)
    return (
        ~is_missing(F.col(col_name))
        & as_timestamp_ntz(df, col_name, date_format=date_format).isNull()
    )


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a `timestamp_ntz` value."""
    elapsed_seconds = (timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast(
        "bigint"
    )
    return F.floor(elapsed_seconds / bucket_seconds)


def month_start(timestamp: Column) -> Column:
    """Truncate a date or `timestamp_ntz` value to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def is_month_start(date: Column) -> Column:
    """Return whether a date is the first day of its month; false for null."""
    return F.dayofmonth(date).eqNullSafe(1)


def month_number(date: Column | str) -> Column:
    """Return an absolute month index, so that differences are in calendar months."""
    return F.year(date) * 12 + F.month(date) - 1


def format_month(date: Column) -> Column:
    """Format a date as `YYYY-MM`."""
    return F.substring(date.cast("string"), 1, 7)


def parse_month(label: Column) -> Column:
    """Parse a `YYYY-MM` string as the first day of that month; null if invalid."""
    return F.when(label.rlike(rf"^{_MONTH_PATTERN}\z"), label.try_cast("date"))


def validate_month(label: str) -> str:
    """Return the label, or raise `InvalidArgument` if it is not a valid `YYYY-MM` month."""
    if not re.fullmatch(_MONTH_PATTERN, label):
        raise InvalidArgument(f"a month is written YYYY-MM, not {label!r}")
    return label


def month_literal(label: str) -> Column:
    """Validate a `YYYY-MM` month and return its first day as a date literal."""
    return F.lit(f"{validate_month(label)}-01").cast("date")
