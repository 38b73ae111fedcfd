"""Mailed report parsing and monthly usage checked against a plain-Python computation."""

from __future__ import annotations

import csv
import datetime as dt
import io
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import pytest

from meterbook import jobs

LIVE = {"Expiring soon", "Active", "Created"}
FIELDS = {
    "customer_name": "Customer Name", "customer_state": "Customer State", "customer_type": "Customer Type",
    "licensed_users": "Licensed Users", "users_with_device": "Users with at least 1 device",
    "storage_used_gb": "Storage_Used_In_GB", "s3_usage_gb": "S3_Usage_In_GB",
}


def number(text):
    if text is None:
        return Decimal(0)
    t = text.strip()
    if t.lower() in {"nan", "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity"}:
        return Decimal(0)
    try:
        return Decimal(t).quantize(Decimal("0.000001"))
    except InvalidOperation:
        return Decimal(0)


def parsed_by_python(landed):
    out = []
    for r in landed:
        if r["content"] is None:
            continue
        rows = list(csv.reader(io.StringIO(bytes(r["content"]).decode("utf-8"), newline="")))
        header, body = rows[0], rows[1:]
        for rec in body:
            row = {"deployment": r["deployment"], "anchor": r["anchor"], "file_name": r["file_name"]}
            for col, name in FIELDS.items():
                if name in header:
                    i = header.index(name)
                    row[col] = rec[i] if i < len(rec) else ""
                else:
                    row[col] = None
            out.append(row)
    return out


@pytest.fixture(scope="module")
def landed(spark, sf001):
    return jobs.land_usage_reports(spark, sf001).collect()


def test_parsed_rows_match_python_csv(spark, sf001, landed):
    expected = sorted(tuple((k, str(v)) for k, v in sorted(r.items())) for r in parsed_by_python(landed))
    got = sorted(tuple((k, str(v)) for k, v in sorted(r.asDict().items())) for r in jobs.parse_landed_reports(spark, sf001).collect())
    assert got == expected and len(got) > 0


def test_monthly_usage_matches_python_totals(spark, sf001, landed):
    totals = defaultdict(lambda: {"reports": set(), "eval_count": 0, "paid_count": 0, "licensed_users": Decimal(0),
                                  "active_users": Decimal(0), "storage_used_gb": Decimal(0), "s3_usage_gb": Decimal(0)})
    for r in landed:
        if r["content"] is not None:
            scope = "gov" if r["deployment"] == "gov" else "public"
            period = (r["anchor"].replace(day=1) - dt.timedelta(days=1)).replace(day=1)
            totals[(period, scope)]["reports"].add((r["deployment"], r["anchor"]))
    for row in parsed_by_python(landed):
        scope = "gov" if row["deployment"] == "gov" else "public"
        period = (row["anchor"] - dt.timedelta(days=1)).replace(day=1)
        t = totals[(period, scope)]
        if row["customer_state"] in LIVE and row["customer_type"] == "Eval":
            t["eval_count"] += 1
        if row["customer_state"] in LIVE and row["customer_type"] == "Paid":
            t["paid_count"] += 1
            t["licensed_users"] += number(row["licensed_users"])
            t["active_users"] += number(row["users_with_device"])
            t["storage_used_gb"] += number(row["storage_used_gb"])
            t["s3_usage_gb"] += number(row["s3_usage_gb"])
    got = {(r["period"], r["scope"]): r for r in jobs.monthly_usage_from_mail(spark, sf001).collect()}
    assert set(got) == set(totals)
    for key, t in totals.items():
        g = got[key]
        assert g["reports"] == len(t["reports"])
        for m in ("eval_count", "paid_count", "licensed_users", "active_users", "storage_used_gb", "s3_usage_gb"):
            assert g[m] == t[m], (key, m)
