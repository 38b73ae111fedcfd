"""Report number parsing agrees with Python's Decimal on generated text."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterbook.functions import is_number_text, number_or_zero

SIX = Decimal("0.000001")
JUNK = ["n/a", "NaN", "inf", "-inf", "1,200", "-", "", "   ", "12d", "1e", "e3", "..", "1.2.3", "$5", "５"]


def as_text(d: Decimal, style: int, pad: str) -> str:
    if style == 0:
        body = format(d, "f")
    elif style == 1:
        body = format(d, "e")
    else:
        body = format(d, "E")
    return pad + body + pad


numbers = st.decimals(min_value=Decimal("-1e12"), max_value=Decimal("1e12"), allow_nan=False, allow_infinity=False, places=8)
cases = st.lists(
    st.one_of(
        st.tuples(numbers, st.integers(0, 2), st.sampled_from(["", " ", "  ", "\t"])).map(lambda t: (as_text(*t), t[0])),
        st.sampled_from(JUNK).map(lambda j: (j, None)),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cases)
def test_number_or_zero_matches_decimal(spark, items):
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(items)], "i int, t string")
    got = {r["i"]: (r["v"], r["ok"]) for r in df.select("i", number_or_zero("t").alias("v"), is_number_text("t").alias("ok")).collect()}
    for i, (text, value) in enumerate(items):
        if value is None:
            assert got[i] == (Decimal(0).quantize(SIX), False), text
        else:
            expected = Decimal(text.strip()).quantize(SIX, rounding=ROUND_HALF_UP)
            assert got[i] == (expected, True), text
