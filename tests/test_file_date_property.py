"""File-name report dates agree with a plain-Python reading of the same rule on generated names."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterbook.functions import file_date

RULE = re.compile(r"_(\d{4}-\d{2}-\d{2})\.csv$")

names = st.tuples(
    st.sampled_from(["us0", "ap1", "gov", "AP1", "us0_gov", "weekly"]),
    st.integers(2020, 2030),
    st.integers(0, 13),
    st.integers(0, 32),
    st.sampled_from([".csv", " (1).csv", ".CSV", ".csv.bak", ""]),
    st.booleans(),
).map(lambda t: f"{t[0]}_Complete_Report_{t[1]}-{t[2]:02d}-{t[3]:02d}{t[4]}" if t[5] else f"{t[0]}_Complete_Report_{t[1]}-{t[2]}-{t[3]}{t[4]}")


def python_date(name):
    m = RULE.search(name)
    if not m:
        return None
    try:
        return dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(names, min_size=1, max_size=60))
def test_file_date_matches_python(spark, items):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(items)], "i int, n string")
    got = {r["i"]: r["d"] for r in df.select("i", file_date("n").alias("d")).collect()}
    for i, name in enumerate(items):
        assert got[i] == python_date(name), name
