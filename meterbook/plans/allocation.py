"""Sharing a month's storage cost among tenants by their backed-up storage.

The tenant footprint (objects and bytes per tenant and workload) is the basis:
each tenant's share of the month's S3 cost of the public deployment is its
share of all backed-up bytes.  The two totals are scalar subqueries, so no
join or single-partition window is needed to divide by them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.config import DEFAULT_PERIOD
from meterbook.functions.columns import SUM_TYPE, gib, lit_date
from meterbook.operators import billing
from meterbook.operators.workloads import tenant_workload_bytes


def tenant_storage_cost_share(
    devices: DataFrame, resources: DataFrame, stats: DataFrame, items: DataFrame, period: dt.date = DEFAULT_PERIOD
) -> DataFrame:
    """Per tenant: backed-up GiB, its share of all tenants' bytes, and that share of the month's S3 cost."""
    per_tenant = tenant_workload_bytes(devices, resources, stats).groupBy("shard", "customerid").agg(F.sum("bytes").alias("bytes"))
    total_bytes = per_tenant.agg(F.sum("bytes")).scalar()
    costs = billing.public_cost(items, billing.month_lines(items, [period]))
    s3_cost = costs.agg(F.coalesce(F.sum("s3_cost"), F.lit(0))).scalar()
    share = F.when(total_bytes > 0, F.col("bytes").cast("double") / total_bytes.cast("double")).otherwise(F.lit(0.0))
    allocated = F.when(
        total_bytes > 0,
        (s3_cost.cast("decimal(38,6)") * F.col("bytes").cast("decimal(38,0)") / total_bytes.cast("decimal(38,0)")),
    ).otherwise(F.lit(0))
    return per_tenant.select(
        lit_date(period).alias("period"),
        "shard",
        "customerid",
        gib(F.col("bytes")).alias("storage_gib"),
        share.alias("share"),
        allocated.cast(SUM_TYPE).alias("allocated_s3_cost"),
    )
