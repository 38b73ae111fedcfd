"""Subject dates agree with Python's strptime on generated 'd Mon yyyy' text, valid or not."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterbook.functions import subject_date

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

dates = st.tuples(st.integers(1, 31), st.sampled_from(MONTHS), st.integers(1990, 2035), st.booleans(), st.sampled_from(["", "Fwd: "]))


def python_date(day, month, year):
    try:
        return dt.datetime.strptime(f"{day} {month} {year}", "%d %b %Y").date()
    except ValueError:
        return None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(dates, min_size=1, max_size=60))
def test_subject_date_matches_strptime(spark, items):
    subjects = [f"{prefix}Cloud Weekly Report on {(f'{day:02d}' if pad else str(day))} {month} {year}" for day, month, year, pad, prefix in items]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(subjects)], "i int, s string")
    got = {r["i"]: r["d"] for r in df.select("i", subject_date("s").alias("d")).collect()}
    for i, (day, month, year, _pad, _prefix) in enumerate(items):
        assert got[i] == python_date(day, month, year), subjects[i]
