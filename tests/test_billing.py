"""Billing scopes, restatements and the current-table upsert on small hand-built lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from meterbook.config import GOV_COST, BillingScope, CostBreakdown
from meterbook.operators import billing
from meterbook.sources import billing_table
from tables import table

D = dt.date(2025, 3, 10)


# Billing lines below are made up for the tests.
def line(i, service, cost, record_type="Usage", account="731046285519", region="us-east-1", loaded=dt.datetime(2025, 3, 12), **kw):
    return {"line_item_id": f"li-{i}", "usage_date": kw.pop("usage_date", D), "linked_account": account, "region": region,
            "service": service, "usage_type": kw.pop("usage_type", "x"), "operation": kw.pop("operation", "op"),
            "record_type": record_type, "usage_quantity": Decimal(kw.pop("qty", "1")),
            "net_amortized_cost": None if cost is None else Decimal(cost), "bill_loaded_at": loaded, **kw}


def test_support_charge_is_in_gov_total_but_not_public_total(spark):
    rows = [line(1, "Amazon Simple Storage Service", "10"), line(2, "Amazon Relational Database Service", "5"),
            line(3, "AWS Support (Enterprise)", "2")]
    items = table(spark, "billing_line_item", rows)
    public = billing.public_cost(items).collect()[0]
    assert public["total_cost"] == Decimal("15") and public["s3_cost"] == Decimal("10")
    gov_items = table(spark, "billing_line_item", [dict(r, region="us-gov-west-1") for r in rows])
    gov = billing.gov_cost(gov_items).collect()[0]
    assert gov["total_cost"] == Decimal("17") and gov["rds_cost"] == Decimal("5")


def test_month_without_lines_in_scope_gets_zeros_and_null_costs_add_zero(spark):
    rows = [line(1, "Amazon DynamoDB", None), line(2, "Amazon DynamoDB", "4", account="999", usage_date=dt.date(2025, 4, 2))]
    out = {r["period"]: r for r in billing.gov_cost(table(spark, "billing_line_item", [dict(r, region="us-gov-west-1") for r in rows])).collect()}
    assert out[dt.date(2025, 3, 1)]["dynamodb_cost"] == 0
    assert out[dt.date(2025, 4, 1)]["total_cost"] == 0


def test_restated_line_counts_only_its_latest_version(spark):
    rows = [line(1, "Amazon DynamoDB", "4"), line(1, "Amazon DynamoDB", "6", loaded=dt.datetime(2025, 4, 20)),
            line(1, "Amazon DynamoDB", "6", loaded=dt.datetime(2025, 4, 20))]
    items = table(spark, "billing_line_item", [dict(r, region="us-gov-west-1") for r in rows])
    assert billing.gov_cost(items).collect()[0]["dynamodb_cost"] == Decimal("6")
    audit = billing.restatement_audit(items).collect()[0]
    assert (audit["lines"], audit["restated"], audit["redelivered"], audit["cost_delta"], audit["late"]) == (1, 1, 1, Decimal("2"), 1)


def test_null_region_passes_an_exclusion_but_not_an_inclusion(spark):
    items = table(spark, "billing_line_item", [line(1, "Amazon DynamoDB", "3", region=None)])
    excl = CostBreakdown(BillingScope("x", accounts=("731046285519",), exclude_regions=("us-gov-west-1",)), (("d", "Amazon DynamoDB"),))
    assert billing.cost_breakdown(items, excl).collect()[0]["d"] == Decimal("3")
    assert billing.cost_breakdown(items, GOV_COST).collect()[0]["dynamodb_cost"] == 0


def test_archive_groups_sum_and_last_group(spark):
    base = dict(account="731046285527", operation="GlacierInstantRetrievalStorage", usage_type="TimedStorage-GIR-ByteHrs")
    rows = [line(1, "Amazon Simple Storage Service", "1", qty="7", tags={"app:service": "a"}, **base),
            line(2, "Amazon Simple Storage Service", "1", qty="3", tags={"app:service": "b"}, **base),
            line(3, "Amazon Simple Storage Service", "1", qty="5", **base)]
    items = table(spark, "billing_line_item", rows)
    groups = {r["tag_value"]: r["usage_quantity"] for r in billing.archive_storage_usage(items).collect()}
    assert groups == {"a": Decimal("7"), "b": Decimal("3"), None: Decimal("5")}
    last = billing.last_group(billing.archive_storage_usage(items)).collect()[0]
    assert (last["tag_value"], last["usage_quantity"], last["groups"], last["total_usage"]) == ("b", Decimal("3"), 3, Decimal("15"))


def test_upsert_is_order_free_idempotent_and_moves_restated_months(spark, tmp_path):
    first = [line(1, "Amazon DynamoDB", "4"), line(2, "Amazon DynamoDB", "1")]
    # A restatement moves line 1 to April with a later load.
    second = [line(1, "Amazon DynamoDB", "9", usage_date=dt.date(2025, 4, 1), loaded=dt.datetime(2025, 5, 1))]
    a, b = table(spark, "billing_line_item", first), table(spark, "billing_line_item", second)
    results = []
    for order in ([a, b], [b, a, a], [b, b, a, b]):
        path = str(tmp_path / f"t{len(results)}")
        for delivery in order:
            billing_table.upsert(spark, delivery, path)
        results.append(sorted((r["line_item_id"], r["period"], r["net_amortized_cost"]) for r in billing_table.read_current(spark, path).collect()))
    expected = [("li-1", dt.date(2025, 4, 1), Decimal("9")), ("li-2", dt.date(2025, 3, 1), Decimal("1"))]
    assert all(r == expected for r in results)


def test_current_lines_prune_columns_and_keep_partial_dedup_before_shuffle(spark, sf001):
    from meterbook.sources.tables import read_table

    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        df = billing.public_cost(read_table(spark, sf001, "billing_line_item"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "WindowGroupLimit" in plan
    assert "net_amortized_cost" in read_schema
    for unused in ("tags", "usage_type_group", "usage_quantity", "operation"):
        assert unused not in read_schema
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_upsert_empties_a_month_whose_only_line_moved(spark, tmp_path):
    path = str(tmp_path / "t")
    billing_table.upsert(spark, table(spark, "billing_line_item", [line(1, "Amazon DynamoDB", "4")]), path)
    moved = [line(1, "Amazon DynamoDB", "9", usage_date=dt.date(2025, 4, 1), loaded=dt.datetime(2025, 5, 1))]
    billing_table.upsert(spark, table(spark, "billing_line_item", moved), path)
    got = [(r["line_item_id"], r["period"]) for r in billing_table.read_current(spark, path).collect()]
    assert got == [("li-1", dt.date(2025, 4, 1))]
    # Only the month left empty holds a placeholder.
    assert [r["period"] for r in spark.read.parquet(path).filter("line_item_id is null").collect()] == [D.replace(day=1)]


def test_state_backed_folder_upsert_equals_the_simple_upsert(spark, tmp_path):
    src = tmp_path / "exports"
    first = [line(1, "Amazon DynamoDB", "4"), line(2, "Amazon DynamoDB", "1")]
    second = [line(1, "Amazon DynamoDB", "9", usage_date=dt.date(2025, 4, 1), loaded=dt.datetime(2025, 5, 1)), line(3, "Amazon DynamoDB", "2")]
    # The newer delivery lands first; the older one arrives later and twice.
    table(spark, "billing_line_item", second).coalesce(1).write.parquet(str(src / "d1"))
    table(spark, "billing_line_item", first).coalesce(1).write.parquet(str(src / "d2"))
    table(spark, "billing_line_item", first).coalesce(1).write.parquet(str(src / "d3"))
    state_backed = str(tmp_path / "a")
    billing_table.upsert_files(spark, str(src / "d*"), state_backed, str(tmp_path / "m"), str(tmp_path / "ck"))
    simple = str(tmp_path / "b")
    for d in ("d1", "d2", "d3"):
        billing_table.upsert(spark, spark.read.parquet(str(src / d)), simple)
    def rows(p):
        return sorted(tuple(r) for r in billing_table.read_current(spark, p).drop("tags").collect())

    assert rows(state_backed) == rows(simple)
    assert len(rows(simple)) == 3
