"""Reporting periods: month bounds, empty ranges and labels."""

from __future__ import annotations

import datetime as dt

from marquee.period import Period


def test_month_bounds_including_leap_february_and_december():
    assert Period.month(2024, 2) == Period(dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    assert Period.month(2025, 2).days == 28
    assert Period.month(2024, 12) == Period(dt.date(2024, 12, 1), dt.date(2024, 12, 31))


def test_reversed_range_is_empty():
    backwards = Period.of("2024-12-31", "2024-11-01")
    assert backwards.is_empty and backwards.days == 0
    assert not Period.of("2024-11-01", "2024-11-01").is_empty


def test_label_and_parsing():
    p = Period.of(dt.datetime(2024, 11, 1, 23, 59), "2024-11-30")
    assert p.start == dt.date(2024, 11, 1)
    assert p.label() == "2024-11-01_2024-11-30"
