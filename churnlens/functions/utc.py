"""Days and instants in UTC, whatever time zone the session is set to."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp."""
    micros = F.unix_micros(ts)
    whole_days = micros - F.pmod(micros, F.lit(DAY_MICROS))
    return F.date_from_unix_date(F.call_function("div", whole_days, F.lit(DAY_MICROS)).cast("int"))


def week(ts: str | Column) -> Column:
    """The Monday that starts the UTC week of a timestamp."""
    return F.trunc(day(ts), "week")


def month(ts: str | Column) -> Column:
    """The first day of the UTC month of a timestamp."""
    return F.trunc(day(ts), "month")


def instant(text: str) -> Column:
    """The timestamp that ``text`` (``YYYY-MM-DD hh:mm:ss``) names in UTC."""
    return F.lit(f"{text}Z").cast("timestamp")


def days(first: str, last: str, step: int = 1) -> list[date]:
    """Every ``step``-th day from ``first`` to ``last``, both included."""
    start, end = date.fromisoformat(first), date.fromisoformat(last)
    return [start + timedelta(i) for i in range(0, (end - start).days + 1, step)]
