"""Reporting periods: inclusive date ranges over showing dates."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal for a wall-clock time.

    Built from text, so neither the Python process's zone nor the session's
    can move it (a Python datetime literal would pass through both).
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar days. A start after the end is empty."""

    start: dt.date
    end: dt.date

    @classmethod
    def of(cls, start: dt.date | str, end: dt.date | str) -> "Period":
        return cls(_as_date(start), _as_date(end))

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        first = dt.date(year, month, 1)
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        return cls(first, nxt - dt.timedelta(days=1))

    @property
    def is_empty(self) -> bool:
        return self.start > self.end

    @property
    def days(self) -> int:
        return 0 if self.is_empty else (self.end - self.start).days + 1

    def start_ts(self) -> Column:
        """First instant of the period as a wall-clock timestamp."""
        return wall_clock(dt.datetime.combine(self.start, dt.time()))

    def end_ts_exclusive(self) -> Column:
        """First instant after the period."""
        return wall_clock(dt.datetime.combine(self.end + dt.timedelta(days=1), dt.time()))

    def contains_instant(self, ts: Column) -> Column:
        """True when a wall-clock timestamp falls on a day of the period.

        Written as a half-open timestamp range rather than ``to_date(ts)``
        so the bounds reach the Parquet reader as pushed filters.
        """
        if self.is_empty:
            return F.lit(False)
        return (ts >= self.start_ts()) & (ts < self.end_ts_exclusive())

    def contains_date(self, d: Column) -> Column:
        if self.is_empty:
            return F.lit(False)
        return d.between(F.lit(self.start), F.lit(self.end))

    def label(self) -> str:
        return f"{self.start.isoformat()}_{self.end.isoformat()}"
