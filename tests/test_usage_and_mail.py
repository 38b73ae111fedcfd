"""Usage-report parsing and totals, and the mail pipeline, on small hand-built inputs."""

from __future__ import annotations

import base64
import csv
import datetime as dt
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterbook.operators import mail, usage
from tables import table

LIVE_PAID = {"customer_state": "Active", "customer_type": "Paid"}


def test_dirty_numbers_become_zero_and_rows_still_count(spark):
    values = ["10", "n/a", "1,200", "NaN", "1e3", "", None, " 7 ", "inf", "-"]
    rows = [dict(LIVE_PAID, file_name="us0_Complete_Report_2025-03-03.csv", customer_id=str(i), licensed_users=v) for i, v in enumerate(values)]
    df = table(spark, "usage_report_row", rows)
    s = usage.report_summary(df).collect()[0]
    assert s["paid_count"] == len(values)
    assert s["licensed_users"] == Decimal("1017")
    assert s["file_date"] == dt.date(2025, 3, 3)
    v = {r["measure"]: r for r in usage.validation(df).collect()}["licensed_users"]
    assert (v["rows"], v["numeric"], v["blank"], v["junk"], v["live_paid_junk"]) == (10, 3, 2, 5, 5)


def test_file_names_give_dates_and_scopes(spark):
    names = ["us0_Complete_Report_2025-03-03.csv", "us0_Complete_Report_2025-03-03 (1).csv", "AP1_Complete_Report_2025-02-30.csv",
             "us0_gov_Complete_Report_2025-05-05.csv", "weekly.csv"]
    df = table(spark, "usage_report_row", [{"file_name": n, "customer_id": "1"} for n in names])
    got = {r["file_name"]: (r["public"], r["gov"], r["report_date"]) for r in usage.ingest(df).collect()}
    assert got[names[0]] == (True, False, dt.date(2025, 3, 3))
    assert got[names[1]][2] is None
    assert got[names[2]] == (True, False, None)
    assert got[names[3]] == (True, True, dt.date(2025, 5, 5))
    assert got[names[4]] == (False, False, None)


def test_period_files_pick_nearest_date_and_all_copies_of_it(spark):
    def chosen(names):
        df = table(spark, "usage_report_row", [{"file_name": n, "customer_id": "1"} for n in names])
        return sorted(r["file_name"] for r in usage.period_usage_files(df).filter(F.col("period") == dt.date(2025, 6, 1)).collect())

    # 06-30 is one day from 1 July, 07-03 two, 06-23 eight (too far); both copies of 06-30 count.
    assert chosen(["us0_Complete_Report_2025-06-30.csv", "US0_Complete_Report_2025-06-30.csv",
                   "us0_Complete_Report_2025-07-03.csv", "us0_Complete_Report_2025-06-23.csv"]) == [
        "US0_Complete_Report_2025-06-30.csv", "us0_Complete_Report_2025-06-30.csv"]
    # Equally near dates: the later one wins.
    assert chosen(["us0_Complete_Report_2025-06-30.csv", "us0_Complete_Report_2025-07-02.csv"]) == ["us0_Complete_Report_2025-07-02.csv"]
    assert chosen(["us0_Complete_Report_2025-06-23.csv"]) == []


def _message(mid, subject, received, parts):
    ms = str(int(received.replace(tzinfo=dt.timezone.utc).timestamp() * 1000))
    return {"id": mid, "thread_id": mid, "internal_date": ms, "label_ids": [], "snippet": subject,
            "payload": {"headers": [{"name": "Subject", "value": subject}], "parts": parts}}


def _part(i, filename, data=None, attachment_id=None):
    return {"part_id": str(i), "filename": filename, "mime_type": "text/csv", "body": {"size": 1, "data": data, "attachment_id": attachment_id}}


def _b64(text: str) -> str:
    return base64.urlsafe_b64encode(text.encode()).decode().rstrip("=")


def test_nearest_report_prefers_newer_receipt_on_ties_and_drops_far_dates(spark):
    # Made-up report mails around the 1 March 2025 anchor.
    msgs = table(spark, "mail_message", [
        _message("a", "Cloud Weekly Report on 27 Feb 2025", dt.datetime(2025, 2, 27, 8), []),
        _message("b", "Cloud Weekly Report on 3 Mar 2025", dt.datetime(2025, 3, 3, 8), []),
        _message("c", "Cloud Weekly Report on 9 Mar 2025", dt.datetime(2025, 3, 7, 8), []),
        _message("d", "GovCloud copy: AP1_Cloud Weekly Report on 2 Mar 2025", dt.datetime(2025, 3, 2, 8), []),
    ])
    got = {(r["deployment"], r["anchor"]): r for r in mail.nearest_report(msgs).collect()}
    us0 = got[("us0", dt.date(2025, 3, 1))]
    assert (us0["message_id"], us0["day_distance"], us0["period"]) == ("b", 2, dt.date(2025, 2, 1))
    assert got[("ap1", dt.date(2025, 3, 1))]["message_id"] == "d"


def test_landing_keeps_the_last_named_part_and_looks_up_stored_blobs(spark):
    msgs = table(spark, "mail_message", [
        _message("m1", "GovCloud Weekly Report on 30 Jun 2025", dt.datetime(2025, 6, 30, 9), [
            _part(0, "", _b64("hello")), _part(1, "first.csv", _b64("a,b\n1,2\n")), _part(2, "second.csv", None, "att-9")]),
    ])
    blobs = table(spark, "attachment_blob", [{"message_id": "m1", "attachment_id": "att-9", "data": _b64("x,y\n3,4\n")}] * 2)
    atts = sorted((r["part_index"], r["content"]) for r in mail.mail_attachments(msgs, blobs).collect())
    assert atts == [(1, b"a,b\n1,2\n"), (2, b"x,y\n3,4\n")]
    landed = mail.land_reports(msgs, blobs).collect()
    assert len(landed) == 1
    assert landed[0]["content"] == b"x,y\n3,4\n"
    assert landed[0]["file_name"] == "gov_Complete_Report_2025-06-30.csv"
    assert landed[0]["period"] == dt.date(2025, 6, 1)


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_csv_records_match_python_csv_reader_with_reordered_headers(spark, newline):
    header = ["S3_Usage_In_GB", "Customer Name", "Customer Type", "Customer State", "Licensed Users"]
    # Made-up customers with quoted commas, line breaks and doubled quotes.
    records = [["1.5", 'Acme, "Inc"', "Paid", "Active", "10"], ["", "Two\nLines Ltd", "Eval", "Created", ""], ["7", "Plain", "Paid", "Expired", "n/a"]]
    buf = io.StringIO()
    csv.writer(buf, lineterminator=newline).writerows([header, *records])
    text = buf.getvalue()
    landed = spark.createDataFrame([("us0", dt.date(2025, 7, 1), "us0_x.csv", bytearray(text.encode()))], "deployment string, anchor date, file_name string, content binary")
    got = [(r["customer_name"], r["customer_type"], r["customer_state"], r["licensed_users"], r["s3_usage_gb"], r["storage_used_gb"])
           for r in mail.parse_reports(landed).collect()]
    expected = [(rec[1], rec[2], rec[3], rec[4], rec[0], None) for rec in csv.reader(io.StringIO(text))][1:]
    assert sorted(got) == sorted(expected)


def test_report_folder_reader_maps_columns_by_each_files_header(spark, tmp_path):
    # Two made-up report files with the same customers and the measure columns in different orders.
    rows = [["Acme, Inc", "Active", "Paid", "10", "2", "1.5", "0.5"], ["Beta", "Created", "Eval", "n/a", "", "3", "1"]]
    headers = ["Customer Name", "Customer State", "Customer Type", "Licensed Users", "Users with at least 1 device",
               "Storage_Used_In_GB", "S3_Usage_In_GB"]
    order_b = [0, 1, 2, 6, 5, 4, 3]
    for name, order in (("us0_Complete_Report_2025-03-03.csv", list(range(7))), ("ap1_Complete_Report_2025-03-03.csv", order_b)):
        buf = io.StringIO()
        w = csv.writer(buf)
        w.writerow([headers[i] for i in order])
        for r in rows:
            w.writerow([r[i] for i in order])
        (tmp_path / name).write_text(buf.getvalue())
    from meterbook.sources.report_files import read_usage_reports

    got = read_usage_reports(spark, str(tmp_path))
    summary = {r["file_name"]: r for r in usage.report_summary(got.withColumn("customer_id", F.lit("x"))).collect()}
    a, b = summary["us0_Complete_Report_2025-03-03.csv"], summary["ap1_Complete_Report_2025-03-03.csv"]
    for m in ("eval_count", "paid_count", "licensed_users", "active_users", "storage_used_gb", "s3_usage_gb"):
        assert a[m] == b[m]
    assert (a["paid_count"], a["licensed_users"], a["s3_usage_gb"]) == (1, Decimal("10"), Decimal("0.5"))


def test_month_bounds_and_period_window(spark):
    from meterbook.functions import in_period, month_bounds

    r = spark.range(1).select(month_bounds(F.lit(dt.date(2025, 7, 15))).alias("b")).select("b.*").collect()[0]
    assert (r["this_month"], r["last_month"], r["last_month_end"]) == (dt.date(2025, 7, 1), dt.date(2025, 6, 1), dt.date(2025, 6, 30))
    assert (r["window_start"], r["window_end"]) == (dt.date(2025, 6, 24), dt.date(2025, 7, 8))
    days = spark.createDataFrame([(dt.date(2025, 5, 31),), (dt.date(2025, 6, 1),), (dt.date(2025, 6, 30),), (dt.date(2025, 7, 1),)], "d date")
    kept = [x["d"] for x in days.filter(in_period("d", F.lit(dt.date(2025, 6, 1)), F.lit(dt.date(2025, 7, 1)))).collect()]
    assert kept == [dt.date(2025, 6, 1), dt.date(2025, 6, 30)]


def test_subject_header_and_dates_on_odd_mail(spark):
    # Made-up messages: doubled and lower-case Subject headers, junk and two-digit dates, junk epoch text, no parts.
    def msg(mid, headers, internal="1740787200000", parts=None):
        return {"id": mid, "thread_id": mid, "internal_date": internal, "label_ids": [], "snippet": "",
                "payload": {"headers": [{"name": n, "value": v} for n, v in headers], "parts": parts}}

    msgs = table(spark, "mail_message", [
        msg("a", [("subject", "Cloud Weekly Report on 3 Mar 2025"), ("Subject", "Fwd: Cloud Weekly Report on 03 Mar 2025"),
                  ("Subject", "Cloud Weekly Report on 10 Mar 2025")]),
        msg("b", [("Subject", "Cloud Weekly Report on 31 Feb 2025")]),
        msg("c", [("Subject", "Cloud Weekly Report on 3 Mar 2025")], internal="not-a-time"),
        msg("d", [("From", "x")]),
        msg("e", [("Subject", "GovCloud Weekly Report on 2 Mar 2025")], parts=[]),
    ])
    got = {r["message_id"]: r for r in mail.report_candidates(msgs).collect()}
    assert got["a"]["subject"] == "Fwd: Cloud Weekly Report on 03 Mar 2025"
    assert got["a"]["subject_date"] == dt.date(2025, 3, 3)
    assert got["b"]["subject_date"] is None
    assert "c" not in got and "d" not in got
    assert got["e"]["deployment"] == "gov" and got["e"]["anchor"] == dt.date(2025, 3, 1)
    assert mail.mail_attachments(msgs, table(spark, "attachment_blob", [])).count() == 0
    nearest = {r["deployment"]: r["message_id"] for r in mail.nearest_report(msgs).collect()}
    assert nearest == {"us0": "a", "gov": "e"}
    assert mail.land_reports(msgs, table(spark, "attachment_blob", [])).count() == 0


def test_relanding_after_a_nearer_mail_arrives_keeps_one_report_per_month(spark, tmp_path):
    from meterbook import jobs

    data = str(tmp_path / "data")
    blobs = table(spark, "attachment_blob", [])
    first = [_message("m1", "Cloud Weekly Report on 26 May 2025", dt.datetime(2025, 5, 26, 9), [_part(1, "r.csv", _b64("a\n1\n"))])]
    later = first + [_message("m2", "Cloud Weekly Report on 2 Jun 2025", dt.datetime(2025, 6, 2, 9), [_part(1, "r.csv", _b64("a\n2\n"))])]
    for mails in (first, later):
        table(spark, "mail_message", mails).write.mode("overwrite").parquet(f"{data}/mail_message.parquet")
        blobs.write.mode("overwrite").parquet(f"{data}/attachment_blob.parquet")
        landed = [(r["deployment"], r["anchor"], r["message_id"], r["report_date"]) for r in jobs.land_usage_reports(spark, data).collect()]
    assert landed == [("us0", dt.date(2025, 6, 1), "m2", dt.date(2025, 6, 2))]


def test_reports_the_mailbox_no_longer_selects_do_not_count_as_landed(spark, tmp_path):
    from meterbook import jobs

    data = str(tmp_path / "data")
    table(spark, "attachment_blob", []).write.parquet(f"{data}/attachment_blob.parquet")
    # Made-up mails: the second is nearer to the month start and has no attachment.
    m1 = _message("m1", "Cloud Weekly Report on 26 May 2025", dt.datetime(2025, 5, 26, 9), [_part(1, "r.csv", _b64("a\n1\n"))])
    m2 = _message("m2", "Cloud Weekly Report on 2 Jun 2025", dt.datetime(2025, 6, 2, 9), [])
    landed = []
    for mails in ([m1], [m1, m2], [m1], []):
        table(spark, "mail_message", mails).write.mode("overwrite").parquet(f"{data}/mail_message.parquet")
        landed.append([r["message_id"] for r in jobs.land_usage_reports(spark, data).collect()])
    assert landed == [["m1"], [], ["m1"], []]
