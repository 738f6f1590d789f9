"""Column functions agree with plain-Python statements of the same rules on generated inputs.

Each property evaluates a whole batch of generated values in one Spark job.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions.codes import code_number, fiscal_period, report_screen_code, tariff_letter
from marquee.functions.money import base_price, total_tax, unit_tax

SETTINGS = settings(max_examples=5, deadline=None)


def _letter(description: str | None) -> str | None:
    if description is None:
        return None
    return {"MAY": "R", "GEN": "R", "MEN": "S", "JUB": "Q"}.get(description[:3].upper())


def _r3(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)


def _number(code: str | None) -> int | None:
    if code is None:
        return None
    t = code.strip(" ")
    body = t[1:] if t[:1] in "+-" else t
    if not body or not body.isascii() or not body.isdigit():
        return None
    value = int(t)
    return value if -(2**63) <= value < 2**63 else None


descriptions = st.one_of(
    st.none(),
    st.sampled_from(["General", "GENERAL 3D", " Jubilados", "menores", "Mayor", "Me", "", "jub.", "Gen"]),
    st.text(alphabet="abcgjmnruyAEGJMNRUY 3", max_size=8),
)


@SETTINGS
@given(st.lists(descriptions, min_size=1, max_size=40))
def test_tariff_letter(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r[0] for r in df.select(tariff_letter(F.col("d"))).collect()]
    assert got == [_letter(v) for v in values]


@SETTINGS
@given(st.lists(st.dates(dt.date(2020, 1, 1), dt.date(2030, 12, 31)), min_size=1, max_size=40))
def test_fiscal_period(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(fiscal_period(F.col("d"))).collect()]
    assert got == [1 if d.day <= 7 else 2 if d.day <= 15 else 3 if d.day <= 22 else 4 for d in days]


prices = st.decimals(min_value=Decimal("0.01"), max_value=Decimal("999999.99"), places=2)


@SETTINGS
@given(st.lists(st.tuples(prices, st.integers(0, 100000)), min_size=1, max_size=40))
def test_tax_rounding(spark, rows):
    df = spark.createDataFrame(rows, "p decimal(18,2), q bigint")
    b = base_price(F.col("p"))
    got = df.select(b, unit_tax(b), total_tax(b, F.col("q"))).collect()
    for (p, q), (gb, gu, gt) in zip(rows, got):
        eb = _r3(p / Decimal("1.10"))
        assert (gb, gu, gt) == (eb, _r3(eb * Decimal("0.1")), _r3(eb * Decimal("0.1") * q))


codes = st.one_of(
    st.none(),
    st.sampled_from(["64240248", "0064240248", " 12 ", "AE240120", "-5", "+7", "0", "", "1 2", "99999999999999999999"]),
    st.text(alphabet="0123456789 +-A", max_size=6),
)


@SETTINGS
@given(st.lists(codes, min_size=1, max_size=40))
def test_code_number(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(code_number(F.col("c"))).collect()]
    assert got == [_number(v) for v in values]


def test_report_screen_code_removes_every_underscore(spark):
    df = spark.createDataFrame([("046725_",), ("046_725",), ("_0_",), (None,)], "c string")
    assert [r[0] for r in df.select(report_screen_code(F.col("c"))).collect()] == ["046725", "046725", "0", None]
