"""Strict date parsing, and date arithmetic that is independent of the session time zone."""

import re
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions import ColumnOrName, as_column

# Regex matching the digits of each date pattern field.
_DATE_FIELD_REGEXES = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
    "HH": r"\d\d",
    "mm": r"\d\d",
    "ss": r"\d\d",
}


def _matches_date_format(text: ColumnOrName, pattern: str) -> Column:
    """Pre-validate by regex: Spark's parser accepts ``001`` as a day and throws slow exceptions on other bad input."""
    tokens = ("".join(chars) for _, chars in groupby(pattern))
    regex = "".join(
        _DATE_FIELD_REGEXES.get(token, ".+" if token.isalpha() else re.escape(token))
        for token in tokens
    )
    return F.regexp_like(text, F.lit(rf"^{regex}\z"))


def parse_date(text: ColumnOrName, patterns: Sequence[str]) -> Column:
    """Parse a date using the first pattern that matches the whole string and yields a valid date."""
    return F.coalesce(
        *(
            F.when(_matches_date_format(text, pattern), F.try_to_date(text, pattern))
            for pattern in patterns
        )
    )


def find_matching_pattern(text: ColumnOrName, patterns: Sequence[str]) -> Column:
    """Return the pattern that :func:`parse_date` uses for the string."""
    return F.coalesce(
        *(
            F.when(F.isnotnull(parse_date(text, [pattern])), pattern)
            for pattern in patterns
        )
    )


def parse_local_time(text: ColumnOrName) -> Column:
    """Parse a ``timestamp_ntz`` from a string in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return F.when(
        _matches_date_format(text, "yyyy-MM-dd HH:mm:ss"),
        as_column(text).try_cast("timestamp_ntz"),
    )


def date_parts(date: ColumnOrName) -> dict[str, Column]:
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}


def month_start(date: ColumnOrName) -> Column:
    return F.trunc(date, "month")


def month_number(date: ColumnOrName) -> Column:
    """Return the number of months since January of year 0, so that differences count calendar months."""
    return F.year(date) * 12 + F.month(date) - 1


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would shift hours that fall in a DST gap."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def minute_interval(minutes: int) -> Column:
    return F.expr(f"INTERVAL {minutes} MINUTES")


def minute_of_day(timestamp: ColumnOrName) -> Column:
    return F.hour(timestamp) * 60 + F.minute(timestamp)


def is_aligned_to_interval(timestamp: ColumnOrName, interval_minutes: int) -> Column:
    """Check whether the time since midnight is an exact multiple of the interval, to the microsecond."""
    return (minute_of_day(timestamp) % interval_minutes == 0) & (
        F.extract(F.lit("SECOND"), timestamp) == 0
    )
