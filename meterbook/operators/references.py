"""References between the sharded tables, and the rows whose reference leads nowhere or to another tenant.

Joined metrics drop such rows without a trace, so their number says how much a
figure may miss.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.config import SHARDS

#: Every reference: table, column, and what it names.  A conversation's statistics name a team, all others a group.
REFERENCES: tuple[tuple[str, str, str], ...] = (
    ("tenant_license", "customerid", "tenant"),
    ("app_user", "customerid", "tenant"),
    ("app_consumption", "customerid", "tenant"),
    ("app_consumption", "user_id", "user"),
    ("device", "customerid", "tenant"),
    ("device", "user_id", "user"),
    ("cloud_resource", "customerid", "tenant"),
    ("resource_stat", "customerid", "tenant"),
    ("resource_stat", "teamid", "team"),
    ("resource_stat", "groupid", "group"),
)


def _uses(rows: DataFrame, table: str) -> DataFrame:
    """A table's references with the tenant of their row: equal ones are counted within each task before they are shuffled."""
    found = []
    for name, column, target in REFERENCES:
        if name == table:
            in_scope = {"team": F.col("kind") == "conversation", "group": F.coalesce(F.col("kind") != "conversation", F.lit(True))}.get(target, F.lit(True))
            found.append(F.struct(
                F.lit(f"{table}.{column}").alias("reference"), F.lit(target).alias("target"), F.col(column).alias("id"),
                F.col("customerid").alias("owner"), in_scope.alias("in_scope"),
            ))
    return rows.select("shard", F.inline(F.array(*found))).filter("in_scope").groupBy("reference", "target", "shard", "id", "owner").agg(F.count(F.lit(1)).alias("n"))


def shard_reference_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference and shard: rows, and those with a blank, missing or another tenant's reference.

    ``tables`` holds the seven sharded tables by name.  A reference is looked up in its own
    shard only.  ``other_tenant`` needs a tenant on both sides.  Every reference has a row for
    each shard, with zeros when there is nothing to count.

    All references are resolved in one join: what they name is a single list of tenants,
    users, teams and groups.
    """
    uses = reduce(DataFrame.unionByName, [_uses(tables[t], t) for t in dict.fromkeys(t for t, _, _ in REFERENCES)])
    resources = tables["cloud_resource"].filter(F.col("kind").isin("team", "group"))
    named = [
        tables["tenant"].select(F.lit("tenant").alias("target"), "shard", "id", F.col("id").alias("named_owner")),
        tables["app_user"].select(F.lit("user").alias("target"), "shard", "id", F.col("customerid").alias("named_owner")),
        resources.select(F.col("kind").alias("target"), "shard", "id", F.col("customerid").alias("named_owner")),
    ]
    key = ["target", "shard", "id"]
    targets = reduce(DataFrame.unionByName, named).groupBy(*key).agg(F.max("named_owner").alias("named_owner"), F.lit(True).alias("exists"))
    n = F.col("n")
    counts = uses.join(targets, key, "left").select(
        "reference", "shard", n.alias("rows"),
        F.when(F.col("id").isNull(), n).otherwise(0).alias("blank"),
        F.when(F.col("id").isNotNull() & F.col("exists").isNull(), n).otherwise(0).alias("missing"),
        F.when(F.col("owner") != F.col("named_owner"), n).otherwise(0).alias("other_tenant"),
    )
    measures = ["rows", "blank", "missing", "other_tenant"]
    zeros = [F.lit(0).cast("bigint").alias(m) for m in measures]
    grid = F.array(*[F.struct(F.lit(f"{t}.{c}").alias("reference"), F.lit(s).alias("shard")) for t, c, _ in REFERENCES for s in SHARDS])
    every = uses.sparkSession.range(1).select(F.inline(grid)).select("*", *zeros)
    return counts.filter(F.col("shard").isin(list(SHARDS))).unionByName(every).groupBy("reference", "shard").agg(*[F.sum(m).alias(m) for m in measures])
