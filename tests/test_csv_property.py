"""The quote-aware CSV splitter agrees with Python's csv module on generated content."""

from __future__ import annotations

import csv
import datetime as dt
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterbook.operators import mail

HEADER = ["Customer Name", "Customer State", "Customer Type", "Licensed Users", "Users with at least 1 device",
          "Storage_Used_In_GB", "S3_Usage_In_GB"]
COLUMNS = ["customer_name", "customer_state", "customer_type", "licensed_users", "users_with_device", "storage_used_gb", "s3_usage_gb"]

field = st.text(alphabet=st.sampled_from(list('ab ,"\n\r;é1.')), max_size=8)
row = st.lists(field, min_size=7, max_size=7).filter(lambda r: any(r))
report = st.tuples(st.permutations(range(7)), st.lists(row, min_size=1, max_size=6), st.sampled_from(["\n", "\r\n"]))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(report, min_size=1, max_size=8))
def test_splitter_matches_python_csv(spark, reports):
    contents, expected = [], []
    for i, (order, rows, newline) in enumerate(reports):
        buf = io.StringIO()
        w = csv.writer(buf, lineterminator=newline)
        w.writerow([HEADER[j] for j in order])
        for r in rows:
            w.writerow([r[j] for j in order])
        name = f"f{i}.csv"
        contents.append(("us0", dt.date(2025, 7, 1), name, bytearray(buf.getvalue().encode())))
        expected += [(name, *r) for r in rows]
    landed = spark.createDataFrame(contents, "deployment string, anchor date, file_name string, content binary")
    got = [(r["file_name"], *[r[c] for c in COLUMNS]) for r in mail.parse_reports(landed).collect()]
    assert sorted(got) == sorted(expected)
