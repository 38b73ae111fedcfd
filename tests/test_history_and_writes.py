"""Report history, carry-forward and period writes that a rerun replaces."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterbook import jobs
from meterbook.config import REPORTED_ACCOUNTS
from meterbook.operators import history
from meterbook.sources.sinks import read_partitioned, write_partitions
from meterbook.sources.tables import SHARDED_TABLES, Tables
from tables import table

M = [dt.date(2025, m, 1) for m in (1, 2, 3, 4)]


def test_latest_correction_wins_even_when_null(spark):
    h = table(spark, "report_history", [
        {"report": "r", "period": M[0], "metric": "x", "value": Decimal(1), "updated_at": dt.datetime(2025, 2, 1)},
        {"report": "r", "period": M[0], "metric": "x", "value": None, "updated_at": dt.datetime(2025, 2, 2)},
    ])
    assert [r["value"] for r in history.current_cells(h).collect()] == [None]


def test_carry_forward_fills_gaps_and_marks_carried(spark):
    h = table(spark, "report_history", [
        {"report": "r", "period": M[0], "metric": "x", "value": Decimal(5), "updated_at": dt.datetime(2025, 2, 1)},
        {"report": "r", "period": M[2], "metric": "x", "value": None, "updated_at": dt.datetime(2025, 4, 1)},
    ])
    got = [(r["period"], r["value"], r["carried"]) for r in history.carry_forward(h, M[3]).orderBy("period").collect()]
    assert got == [(M[0], Decimal(5), False), (M[1], Decimal(5), True), (M[2], Decimal(5), True), (M[3], Decimal(5), True)]


def test_rerun_of_a_period_replaces_only_that_period(spark, tmp_path):
    path = str(tmp_path / "ledger")
    schema = "v int, period date"
    write_partitions(spark.createDataFrame([(1, M[0]), (2, M[1])], schema), path, ["period"])
    write_partitions(spark.createDataFrame([(3, M[1])], schema), path, ["period"])
    write_partitions(spark.createDataFrame([(3, M[1])], schema), path, ["period"])
    got = sorted((r["period"], r["v"]) for r in read_partitioned(spark, path, schema).collect())
    assert got == [(M[0], 1), (M[1], 3)]


def test_ledger_jobs_are_rerunnable(spark, sf0001):
    first = jobs.public_ledger(spark, sf0001).collect()
    again = jobs.public_ledger(spark, sf0001).collect()
    assert first == again and len(first) == 1
    card = jobs.monthly_workload_scorecard(spark, sf0001).collect()
    assert len(card) == 10 and {r["workload"] for r in card} >= {"exchange", "endpoint", "shared_drives"}
    assert jobs.monthly_workload_scorecard(spark, sf0001).count() == 10


def test_close_writes_four_report_regions_for_the_period(spark, sf0001):
    cells = jobs.monthly_cogs_close(spark, sf0001)
    reports = {r["report"] for r in cells.select("report").distinct().collect()}
    assert reports == {"public_ledger", "gov_ledger", "gov_cost_matrix", "account_cost_matrix"}
    assert cells.filter(F.col("period") != dt.date(2025, 6, 1)).count() == 0


def test_matrix_publishes_one_column_per_month_oldest_first(spark):
    from meterbook.plans.ledgers import matrix_wide

    long = spark.createDataFrame(
        [("a", "total_cost", M[1], Decimal(2)), ("a", "total_cost", M[0], Decimal(1)), ("a", "budget", M[1], None)],
        "linked_account string, metric string, period date, value decimal(38,6)",
    )
    wide = matrix_wide(long, ["linked_account", "metric"], [M[1], M[0]])
    assert wide.columns == ["linked_account", "metric", "2025-01", "2025-02"]
    got = {r["metric"]: (r["2025-01"], r["2025-02"]) for r in wide.collect()}
    assert got == {"total_cost": (Decimal(1), Decimal(2)), "budget": (None, None)}


def test_money_and_period_labels(spark):
    from meterbook.functions import money_label, period_label

    r = spark.createDataFrame([(Decimal("1234.5"), M[1])], "c decimal(38,6), d date").select(
        money_label("c").alias("m"), period_label("d", "month").alias("a"), period_label("d", "day").alias("b"),
        period_label("d", "name").alias("n")).collect()[0]
    assert (r["m"], r["a"], r["b"], r["n"]) == ("$1234.50", "02/2025", "02/01/2025", "February-2025")


def test_close_billing_cells_equal_the_standalone_reports(spark, sf001):
    period = dt.date(2025, 6, 1)
    cells = {(r["report"], r["entity"], r["metric"]): r["value"] for r in jobs.monthly_cogs_close(spark, sf001).collect()}
    public = jobs.public_ledger(spark, sf001).collect()[0]
    for m in ("standard_storage_usage", "archive_storage_usage", "total_cost", "s3_cost", "dynamodb_cost", "ec2_cost",
              "allocated_support_cost", "allocated_ops_cost"):
        assert cells[("public_ledger", None, m)] == public[m], m
    gov = jobs.gov_ledger(spark, sf001).collect()[0]
    for m in ("total_cost", "s3_cost", "dynamodb_cost", "ec2_cost", "allocated_support_cost"):
        assert cells[("gov_ledger", None, m)] == gov[m], m
    for r in jobs.account_cost_matrix(spark, sf001).filter(F.col("period") == period).collect():
        assert cells[("account_cost_matrix", r["linked_account"], r["metric"])] == r["value"]


def test_overlay_keeps_template_cells_and_lets_computed_cells_win(spark):
    template = spark.createDataFrame([("a", "x", Decimal(1)), ("a", "unit_cost", Decimal(9)), (None, "y", None)], "entity string, metric string, value decimal(28,6)")
    computed = spark.createDataFrame([("a", "x", Decimal(5)), ("b", "x", None)], "entity string, metric string, value decimal(28,6)")
    got = {(r["entity"], r["metric"]): r["value"] for r in history.overlay(template, computed, ["entity", "metric"]).collect()}
    assert got == {("a", "x"): Decimal(5), ("a", "unit_cost"): Decimal(9), (None, "y"): None, ("b", "x"): None}


def test_a_missing_shard_source_fails_the_read(spark, sf0001, tmp_path):
    import pytest as _pytest

    from meterbook.sources.tables import read_sharded

    with _pytest.raises(ValueError):
        read_sharded(spark, "device", {"us0": sf0001})
    with _pytest.raises(Exception):
        read_sharded(spark, "device", {"us0": sf0001, "ap1": str(tmp_path / "missing")}).count()
    both = read_sharded(spark, "device", {"us0": sf0001, "ap1": sf0001})
    assert {r["shard"] for r in both.select("shard").distinct().collect()} == {"us0", "ap1"}


def test_matrix_rerun_replaces_only_its_month(spark, tmp_path):
    data = str(tmp_path / "data")

    def total_costs(period, may, june, april=7):
        lines = [
            {"line_item_id": str(k), "usage_date": day, "linked_account": account, "record_type": "Usage", "service": "Amazon Simple Storage Service",
             "usage_quantity": Decimal(1), "net_amortized_cost": Decimal(cost), "bill_loaded_at": dt.datetime(2025, 7, 2)}
            for k, (day, cost) in enumerate([(dt.date(2025, 5, 9), may), (dt.date(2025, 6, 9), june)])
        ]
        past = [{"report": "account_cost_matrix", "period": m, "entity": account, "metric": "total_cost", "value": Decimal(7), "updated_at": dt.datetime(2025, 6, 1)}
                for m in (dt.date(2025, 4, 1), dt.date(2025, 5, 1))]
        past.append({**past[0], "value": Decimal(april), "updated_at": dt.datetime(2025, 7, 1)})
        table(spark, "billing_line_item", lines).write.mode("overwrite").parquet(f"{data}/billing_line_item.parquet")
        table(spark, "report_history", past).write.mode("overwrite").parquet(f"{data}/report_history.parquet")
        rows = jobs.account_cost_matrix(spark, data, period).filter(F.col("metric") == "total_cost").filter(F.col("linked_account") == account)
        return {r["period"].month: int(r["value"]) for r in rows.collect()}

    account = REPORTED_ACCOUNTS[0]
    assert total_costs(dt.date(2025, 5, 1), 10, 20) == {4: 7, 5: 10}
    # The history's own May counts in the result; the published May column stays.
    assert total_costs(dt.date(2025, 6, 1), 11, 20) == {4: 7, 5: 7, 6: 20}
    assert total_costs(dt.date(2025, 6, 1), 12, 30, april=8) == {4: 8, 5: 7, 6: 30}
    wide = spark.read.parquet(f"{jobs.output_dir(spark, data, 'account_cost_matrix')}_wide/through=2025-06-01")
    assert wide.columns == ["linked_account", "metric", "2025-04", "2025-05", "2025-06"]
    total = wide.filter(F.col("metric") == "total_cost").filter(F.col("linked_account") == account).first()
    assert [int(total[m]) for m in ("2025-04", "2025-05", "2025-06")] == [7, 10, 30]


@pytest.mark.parametrize("name", SHARDED_TABLES)
def test_a_table_without_a_shard_fails_the_scorecard(spark, sf0001, tmp_path, name):
    for other in SHARDED_TABLES:
        df = Tables(spark, sf0001).__getattr__(other)
        (df.filter("shard != 'ap1'") if other == name else df.limit(500).unionByName(df.filter("shard = 'ap1'").limit(1)).unionByName(df.filter("shard = 'us0'").limit(1))).write.parquet(f"{tmp_path}/{other}.parquet")
    with pytest.raises(ValueError, match=f"{name} of ap1"):
        jobs.monthly_workload_scorecard(spark, str(tmp_path))
