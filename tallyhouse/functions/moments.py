"""Date and timestamp helpers. Stored timestamps are timezone-naive UTC, regardless of the session time zone."""

import re
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, lit, month, to_date, trunc, year

from tallyhouse.errors import ParameterError


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would shift the value by the system time zone."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def day_literal(value: date | None) -> Column:
    """Return a date literal. Plain ``lit`` fails before year 1000 and shifts dates in the 1582 Gregorian cutover."""
    return lit(value and value.isoformat()).cast("date")


def strict_date(text: str) -> date:
    """Parse a date parameter. Only YYYY-MM-DD is accepted, so each batch has one canonical identifier."""
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return date.fromisoformat(text)
    except ValueError as error:
        raise ParameterError(f"'{text}' is not a day of the calendar.") from error
    raise ParameterError(f"'{text}' is not written as YYYY-MM-DD.")


def date_key(date_col: Column | str) -> Column:
    """Return the date as a yyyymmdd integer key."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def month_start(date_col: Column | str) -> Column:
    return trunc(to_date(date_col), "month")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(to_date(date_col), "week")
