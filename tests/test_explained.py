"""Unit costs, user bridges and readiness on hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from meterbook.config import PUBLIC_ACCOUNTS
from meterbook.plans.explained import close_readiness, licensed_user_bridge, workload_unit_cost
from tables import table

MAY, JUNE = dt.date(2025, 5, 1), dt.date(2025, 6, 1)


def line(day: dt.date, cost: int) -> dict:
    return {"line_item_id": f"{day}", "usage_date": day, "linked_account": PUBLIC_ACCOUNTS[0], "record_type": "Usage", "service": "Amazon DynamoDB",
            "usage_quantity": Decimal(1), "net_amortized_cost": Decimal(cost), "bill_loaded_at": dt.datetime(2025, 7, 1)}


def test_a_months_cost_is_shared_by_storage(spark):
    card = spark.createDataFrame([(JUNE, "exchange", 10, 5, 3.0), (JUNE, "gmail", 0, 5, 1.0)], "period date, workload string, active_objects long, licensed_users long, storage_gib double")
    cells = [(MAY, "exchange", "storage_gib", 0), (MAY, "exchange", "licensed_users", 4), (JUNE, "exchange", "licensed_users", 99), (MAY, None, "storage_gib", 7)]
    past = [{"report": "workload_scorecard", "period": p, "entity": e, "metric": m, "value": Decimal(v), "updated_at": dt.datetime(2025, 6, 1)} for p, e, m, v in cells]
    found = workload_unit_cost(card, table(spark, "report_history", past), table(spark, "billing_line_item", [line(JUNE, 80), line(MAY, 9)]))
    assert {(r["period"], r["workload"]): tuple(r)[2:] for r in found.collect()} == {
        (JUNE, "exchange"): (10, 5, 60.0, 6.0, 12.0), (JUNE, "gmail"): (0, 5, 20.0, None, 4.0), (MAY, "exchange"): (None, 4, None, None, None)}


def test_bridge_adds_up_from_opening_to_closing_users(spark):
    # Made-up customers of two neighbouring months, and of a month without one before it.
    may, june, march = (f"us0_Complete_Report_{d}.csv" for d in ("2025-06-02", "2025-06-30", "2025-03-31"))
    states = [
        (may, "grows", "Paid", "5"), (june, "grows", "Paid", "6"), (june, "grows", "Paid", "2"), (may, "shrinks", "Paid", "9"), (june, "shrinks", "Paid", "4"),
        (may, "leaves", "Paid", "7"), (june, "leaves", "Eval", "7"), (may, "converts", "Eval", "1"), (june, "converts", "Paid", "11"), (june, "new", "Paid", "13"), (march, "old", "Paid", "1"),
    ]
    rows = [{"file_name": f, "customer_id": c, "customer_type": t, "customer_state": "Active", "licensed_users": n} for f, c, t, n in states]
    found = [tuple(r) for r in licensed_user_bridge(table(spark, "usage_report_row", rows)).collect()]
    assert found == [("us0", JUNE, 21, 13, 11, 3, 5, 7, 36)]


def test_a_month_is_ready_when_nothing_is_missing(spark):
    landed = spark.createDataFrame(
        [(d, p, c) for d, p, c in [("us0", JUNE, b"x"), ("ap1", JUNE, b"x"), ("gov", JUNE, b"x"), ("us0", MAY, b"x"), ("ap1", MAY, None)]], "deployment string, period date, content binary")
    lines = [line(JUNE + dt.timedelta(k), 1) for k in range(30)] + [line(dt.date(2025, 4, 30), 1)]
    past = [{"report": r, "period": MAY, "metric": "total_cost", "updated_at": dt.datetime(2025, 6, 1)} for r in ("gov_ledger", "gov_ledger", "workload_scorecard")]
    found = {tuple(r)[0].month: tuple(r)[1:] for r in close_readiness(landed, table(spark, "billing_line_item", lines), table(spark, "report_history", past)).collect()}
    assert found == {4: ("missing", "missing", "missing", 29, 0, False), 5: ("landed", "no content", "missing", 31, 1, False), 6: ("landed", "landed", "landed", 0, 0, True)}
    assert close_readiness(landed, table(spark, "billing_line_item", []), table(spark, "report_history", past)).count() == 0
