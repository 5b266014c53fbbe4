"""Text conversions: lenient money, lenient counts, strict codes."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakecheck.functions import parse

MONEY_CASES = [
    ("1.234,56", Decimal("1234.56")),
    ("  1.234.567,89 ", Decimal("1234567.89")),
    ("-12,5", Decimal("-12.50")),
    ("12.5", Decimal("125.00")),
    ("1e3", Decimal("1000.00")),
    ("1,005", Decimal("1.01")),
    ("-1,005", Decimal("-1.01")),
    ("9.999.999.999.999.999,99", Decimal("9999999999999999.99")),
    ("10.000.000.000.000.000,00", None),
    ("-", None),
    ("n/d", None),
    ("R$ 1,00", None),
    ("(1.234,00)", None),
    ("1,2,3", None),
    ("1 234,00", None),
    ("1 234,00", None),
    (" 1,00", None),
    ("1_000", None),
    ("", None),
    ("   ", None),
    (None, None),
]

COUNT_CASES = [
    ("007", 7),
    (" 12 ", 12),
    ("\t5\t", 5),
    ("+3", 3),
    ("-2147483648", -2147483648),
    ("2147483647", 2147483647),
    ("2147483648", None),
    ("", None),
    ("N/D", None),
    ("-", None),
    ("12.0", None),
    ("1.234", None),
    ("1e2", None),
    ("0x10", None),
    ("LEITOS_SUS", None),
    (None, None),
]


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("t"))).collect()]


def test_lenient_money(spark):
    got = _apply(spark, [t for t, _ in MONEY_CASES], parse.lenient_money)
    assert got == [v for _, v in MONEY_CASES]


def test_money_rejected_only_for_present_text(spark):
    got = _apply(spark, ["n/d", "12.5", None, ""], parse.money_rejected)
    assert got == [True, False, False, True]


def test_lenient_int(spark):
    got = _apply(spark, [t for t, _ in COUNT_CASES], parse.lenient_int)
    assert got == [v for _, v in COUNT_CASES]


def test_decimal_comma_int_rounds_then_truncates(spark):
    got = _apply(spark, ["49", "49,90", "49,999", None], parse.decimal_comma_int)
    assert got == [49, 49, 50, None]


def test_decimal_comma(spark):
    got = _apply(spark, ["1500,50", "0,00", "1500,505", None], parse.decimal_comma)
    assert got == [Decimal("1500.50"), Decimal("0.00"), Decimal("1500.51"), None]


def test_strict_int_keeps_leading_zero_value(spark):
    assert _apply(spark, ["05", "00", None], parse.strict_int) == [5, 0, None]


@pytest.mark.parametrize("bad", ["Ano", "1,5", "x"])
def test_strict_int_fails_on_text(spark, bad):
    with pytest.raises(PySparkException):
        _apply(spark, ["1", bad], parse.strict_int)


def _brazilian(amount: Decimal, dots: bool, pad: bool) -> str:
    sign = "-" if amount < 0 else ""
    whole, frac = f"{abs(amount):.2f}".split(".")
    if dots:
        groups = []
        while len(whole) > 3:
            groups.insert(0, whole[-3:])
            whole = whole[:-3]
        groups.insert(0, whole)
        whole = ".".join(groups)
    text = f"{sign}{whole},{frac}"
    return f"  {text} " if pad else text


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.decimals(min_value=Decimal("-9999999999999999.99"), max_value=Decimal("9999999999999999.99"), places=2),
            st.booleans(),
            st.booleans(),
        ),
        min_size=1,
        max_size=60,
    )
)
def test_formatting_then_parsing_money_is_identity(spark, cases):
    texts = [_brazilian(a, dots, pad) for a, dots, pad in cases]
    got = _apply(spark, texts, parse.lenient_money)
    assert got == [a for a, _, _ in cases]
