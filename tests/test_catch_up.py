"""Closing missed months, the true-up of published figures, and reading billing by month, on hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from meterbook import jobs
from meterbook.config import GOV_ACCOUNT, GOV_REGION, REPORTED_ACCOUNTS
from meterbook.operators import billing
from meterbook.plans import ledgers
from meterbook.plans.true_up import published_billing_true_up
from meterbook.sources.tables import Tables
from tables import table

S3 = "Amazon Simple Storage Service"


def line(key: str, day: dt.date, cost, loaded: int, account: str = REPORTED_ACCOUNTS[0], **more) -> dict:
    return {
        "line_item_id": key, "usage_date": day, "linked_account": account, "record_type": "Usage", "service": S3,
        "usage_quantity": Decimal(1), "net_amortized_cost": None if cost is None else Decimal(cost), "bill_loaded_at": dt.datetime(2025, 7, loaded), **more,
    }


def cell(report: str, month: int, metric: str, value, entity: str | None = None, day: int = 1) -> dict:
    value = None if value is None else Decimal(value)
    return {"report": report, "period": dt.date(2025, month, 1), "entity": entity, "metric": metric, "value": value, "updated_at": dt.datetime(2025, 7, day)}


def test_month_lines_follow_lines_that_move_between_months(spark):
    may, june, july = dt.date(2025, 5, 9), dt.date(2025, 6, 9), dt.date(2025, 7, 1)
    rows = [
        line("stays", june, 1, 1), line("stays", june, 2, 2), line("stays", june, 2, 2),
        line("moves in", may, 3, 1), line("moves in", june, 4, 2),
        line("moves out", june, 5, 1), line("moves out", july, 6, 2),
        line("moves away and back", june, 7, 1), line("moves away and back", may, 8, 2), line("moves away and back", june, 9, 3),
        line("elsewhere", may, 10, 1),
    ]
    items = table(spark, "billing_line_item", rows)

    def costs(df):
        return sorted((r["line_item_id"], int(r["net_amortized_cost"])) for r in df.collect())

    june_lines = billing.month_lines(items, [dt.date(2025, 6, 1)])
    assert costs(june_lines) == [("moves away and back", 9), ("moves in", 4), ("stays", 2)]
    both = billing.month_lines(items, [dt.date(2025, 7, 1), dt.date(2025, 5, 1)])
    assert costs(both) == [("elsewhere", 10), ("moves out", 6)]
    assert billing.month_lines(items, []).count() == 0


def test_month_lines_equal_all_current_lines_of_the_month(spark, sf001):
    items = Tables(spark, sf001).billing_line_item
    months = [dt.date(2024, 12, 1), dt.date(2025, 1, 1), dt.date(2025, 6, 1)]
    every = billing.current_lines(items).filter(F.col("period").isin(months)).drop("tags")
    found = billing.month_lines(items, months).drop("tags")
    assert found.count() == every.count() > 0
    assert found.exceptAll(every.select(*found.columns)).count() == 0


def test_true_up_shows_what_restated_months_are_worth_now(spark):
    account = REPORTED_ACCOUNTS[0]
    items = table(spark, "billing_line_item", [
        line("a", dt.date(2025, 4, 2), 10, 1), line("a", dt.date(2025, 4, 2), 14, 2), line("b", dt.date(2025, 4, 3), None, 1),
        line("c", dt.date(2025, 4, 4), 5, 1, GOV_ACCOUNT, region=GOV_REGION),
    ])
    past = [
        cell("account_cost_matrix", 4, "total_cost", 9, account), cell("account_cost_matrix", 4, "total_cost", 10, account, day=2),
        cell("account_cost_matrix", 4, "s3_cost", None, account), cell("account_cost_matrix", 4, "budget", 99, account),
        cell("account_cost_matrix", 4, "total_cost", 1, "another"), cell("account_cost_matrix", 3, "total_cost", 6, account),
        cell("gov_cost_matrix", 4, "rds_cost", 1), cell("gov_ledger", 4, "total_cost", 5), cell("gov_ledger", 4, "rds_cost", 5),
    ]
    found = {
        (r["report"], r["period"].month, r["metric"]): (r["published_value"], r["current_value"], r["adjustment"])
        for r in published_billing_true_up(items, table(spark, "report_history", past)).collect()
    }
    assert found == {
        ("account_cost_matrix", 4, "total_cost"): (10, 14, 4), ("account_cost_matrix", 4, "s3_cost"): (None, 14, 14),
        ("account_cost_matrix", 3, "total_cost"): (6, 0, -6), ("gov_cost_matrix", 4, "rds_cost"): (1, 0, -1), ("gov_ledger", 4, "total_cost"): (5, 5, 0),
    }


def test_missed_months_are_closed_in_order_and_only_once(spark, tmp_path):
    data, published, account = str(tmp_path / "data"), str(tmp_path / "published"), REPORTED_ACCOUNTS[0]
    past = [
        cell("account_cost_matrix", 2, "budget", 50, account), cell("account_cost_matrix", 2, "total_cost", 1, account),
        cell("account_cost_matrix", 4, "budget", 60, account, day=2), cell("account_cost_matrix", 4, "budget", 55, account),
        cell("gov_ledger", 5, "allocated_support_cost", None), cell("gov_ledger", 4, "allocated_support_cost", 3),
        cell("gov_cost_matrix", 6, "total_cost", None),
    ]
    lines = [line("a", dt.date(2025, 3, 5), 10, 1), line("b", dt.date(2025, 5, 5), 20, 1), line("c", dt.date(2025, 6, 5), 30, 1)]
    report = {"file_name": "us0_Complete_Report_2025-06-30.csv", "customer_state": "Active", "customer_type": "Paid", "licensed_users": "7"}
    table(spark, "billing_line_item", lines).write.parquet(f"{data}/billing_line_item.parquet")
    table(spark, "report_history", past).write.parquet(f"{data}/report_history.parquet")
    table(spark, "usage_report_row", [report]).write.parquet(f"{data}/usage_report_row.parquet")
    closed = {(r["report"], r["period"].month, r["entity"], r["metric"]): r["value"] for r in jobs.catch_up_close(spark, data, published=published).collect()}
    assert {key[:2] for key in closed} == {("account_cost_matrix", m) for m in (3, 5, 6)} | {("gov_ledger", 6), ("public_ledger", 6)}
    assert [closed["account_cost_matrix", m, account, "total_cost"] for m in (3, 5, 6)] == [10, 20, 30]
    assert [closed["account_cost_matrix", m, account, "budget"] for m in (3, 5, 6)] == [50, 60, 60]
    assert closed["account_cost_matrix", 6, REPORTED_ACCOUNTS[1], "total_cost"] == 0 and closed["account_cost_matrix", 6, REPORTED_ACCOUNTS[1], "budget"] is None
    assert closed["gov_ledger", 6, None, "allocated_support_cost"] == 3 and closed["public_ledger", 6, None, "licensed_users"] == 7
    wide = spark.read.parquet(f"{published}_account_cost_matrix/through=2025-06-01")
    assert wide.columns == ["entity", "metric", "2025-02", "2025-03", "2025-04", "2025-05", "2025-06"]
    assert jobs.catch_up_close(spark, data, published=published).count() == 0
    july = jobs.catch_up_close(spark, data, end=dt.date(2025, 7, 1), published=published)
    assert {(r["report"], r["period"].month) for r in july.collect()} == {(r, 7) for r in ("public_ledger", "gov_ledger", "gov_cost_matrix", "account_cost_matrix")}


def test_closed_months_equal_the_reports_own_figures(spark, sf001):
    t = Tables(spark, sf001)
    closed = jobs.catch_up_close(spark, sf001)
    month = max(r["period"] for r in closed.filter("report = 'public_ledger' and period < '2025-06-01'").select("period").distinct().collect())
    row = ledgers.public_ledger(t.usage_report_row, t.billing_line_item, t.report_history, month).first().asDict()
    cells = {r["metric"]: r["value"] for r in closed.filter((F.col("report") == "public_ledger") & (F.col("period") == month)).collect()}
    assert cells == {k: v for k, v in row.items() if k not in ("period", "label")}
