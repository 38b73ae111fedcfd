"""Streams on small made-up deliveries: restart from the checkpoint, late lines, restatements, replacements."""

from __future__ import annotations

import base64
import datetime as dt
from decimal import Decimal

from meterbook.streaming import billing_stream, mailbox_stream
from tables import table


# Billing lines and mails below are made up for the tests.
def _line(i, cost, usage_date, loaded, service="Amazon DynamoDB", record_type="Usage"):
    return {"line_item_id": f"li-{i}", "usage_date": usage_date, "linked_account": "a1", "region": "us-east-1",
            "service": service, "usage_type": "t", "operation": "op", "record_type": record_type,
            "usage_quantity": Decimal(1), "net_amortized_cost": Decimal(cost), "bill_loaded_at": loaded}


def test_billing_stream_survives_restart_and_applies_late_and_restated_lines(spark, tmp_path):
    src, cur, monthly, ck = (str(tmp_path / n) for n in ("src", "current", "monthly", "ck"))
    march, april = dt.date(2025, 3, 5), dt.date(2025, 4, 5)
    first = [_line(1, "10", march, dt.datetime(2025, 3, 7)), _line(2, "5", march, dt.datetime(2025, 3, 7)),
             _line(3, "7", march, dt.datetime(2025, 3, 7), record_type="Credit")]
    table(spark, "billing_line_item", first).coalesce(1).write.parquet(f"{src}/d1")
    billing_stream.start(spark, f"{src}/d*", cur, monthly, ck).awaitTermination()
    # Later: line 1 is restated into April, line 4 arrives weeks late for March, line 2 is delivered again.
    second = [_line(1, "12", april, dt.datetime(2025, 5, 2)), _line(4, "3", march, dt.datetime(2025, 5, 20)),
              _line(2, "5", march, dt.datetime(2025, 3, 7))]
    table(spark, "billing_line_item", second).coalesce(1).write.parquet(f"{src}/d2")
    billing_stream.start(spark, f"{src}/d*", cur, monthly, ck).awaitTermination()
    got = {(r["period"], r["service"]): (r["cost"], r["lines"]) for r in billing_stream.read_monthly(spark, monthly).collect()}
    assert got == {(dt.date(2025, 3, 1), "Amazon DynamoDB"): (Decimal(8), 2), (dt.date(2025, 4, 1), "Amazon DynamoDB"): (Decimal(12), 1)}
    lines = {r["line_item_id"]: r["period"] for r in billing_stream.read_current(spark, cur).collect()}
    assert lines == {"li-1": dt.date(2025, 4, 1), "li-2": dt.date(2025, 3, 1), "li-3": dt.date(2025, 3, 1), "li-4": dt.date(2025, 3, 1)}


def _mail(mid, subject, received, text):
    ms = str(int(received.replace(tzinfo=dt.timezone.utc).timestamp() * 1000))
    data = base64.urlsafe_b64encode(text.encode()).decode()
    part = {"part_id": "1", "filename": "r.csv", "mime_type": "text/csv", "body": {"size": 1, "data": data, "attachment_id": None}}
    return {"id": mid, "thread_id": mid, "internal_date": ms, "label_ids": [], "snippet": "",
            "payload": {"headers": [{"name": "Subject", "value": subject}], "parts": [part]}}


def test_mailbox_stream_replaces_a_landing_with_a_nearer_later_mail(spark, tmp_path):
    # Made-up report mails for the 1 June 2025 anchor.
    src, state, ck = (str(tmp_path / n) for n in ("src", "landed", "ck"))
    blobs = table(spark, "attachment_blob", [])
    table(spark, "mail_message", [_mail("m1", "Cloud Weekly Report on 26 May 2025", dt.datetime(2025, 5, 26, 9), "a\n1\n")]).coalesce(1).write.parquet(f"{src}/s1")
    mailbox_stream.start(spark, f"{src}/s*", blobs, state, ck).awaitTermination()
    first = mailbox_stream.read_landed(spark, state).collect()
    assert [(r["message_id"], r["report_date"]) for r in first] == [("m1", dt.date(2025, 5, 26))]
    table(spark, "mail_message", [
        _mail("m2", "Cloud Weekly Report on 2 Jun 2025", dt.datetime(2025, 6, 2, 9), "a\n2\n"),
        _mail("m3", "Cloud Weekly Report on 7 Jun 2025", dt.datetime(2025, 6, 7, 9), "a\n3\n"),
    ]).coalesce(1).write.parquet(f"{src}/s2")
    mailbox_stream.start(spark, f"{src}/s*", blobs, state, ck).awaitTermination()
    landed = mailbox_stream.read_landed(spark, state).collect()
    assert [(r["message_id"], r["file_name"], r["content"]) for r in landed] == [
        ("m2", "us0_Complete_Report_2025-06-02.csv", b"a\n2\n")]


def test_billing_stream_clears_a_month_whose_only_line_moved(spark, tmp_path):
    src, cur, monthly, ck = (str(tmp_path / n) for n in ("src", "current", "monthly", "ck"))
    table(spark, "billing_line_item", [_line(1, "10", dt.date(2025, 3, 5), dt.datetime(2025, 3, 7))]).coalesce(1).write.parquet(f"{src}/d1")
    billing_stream.start(spark, f"{src}/d*", cur, monthly, ck).awaitTermination()
    table(spark, "billing_line_item", [_line(1, "11", dt.date(2025, 4, 5), dt.datetime(2025, 5, 7))]).coalesce(1).write.parquet(f"{src}/d2")
    billing_stream.start(spark, f"{src}/d*", cur, monthly, ck).awaitTermination()
    got = [(r["period"], r["cost"], r["lines"]) for r in billing_stream.read_monthly(spark, monthly).collect()]
    assert got == [(dt.date(2025, 4, 1), Decimal(11), 1)]
