"""Licence tests and the licence-side joins every tenant metric starts from.

Licence validity compares the raw epoch with ``as_of`` so the predicate reaches
the Parquet scan.  Joins always match on ``shard`` too: ids are per shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.config import DEFAULT_AS_OF, SUITES, Suite


# The predicates below are plain comparisons on raw columns, so a filter on them
# reaches the Parquet scan.  They are null when an input is null, which a filter,
# count_if or bool_or treats as false; wrap in coalesce where a non-null value is output.


def suite_valid(suite: Suite, as_of: int = DEFAULT_AS_OF) -> Column:
    """The suite's expiry is strictly after ``as_of``; a null expiry never is."""
    return F.col(suite.expiry) > F.lit(as_of)


def is_commercial(c: str = "type") -> Column:
    """``type`` equals 'Commercial' exactly; case and white space matter."""
    return F.col(c) == F.lit("Commercial")


def endpoint_valid(as_of: int = DEFAULT_AS_OF) -> Column:
    """Endpoint licence: non-zero device seats (negatives pass) and timelimit after ``as_of``."""
    return (F.col("total_device_users") != 0) & (F.col("timelimit") > F.lit(as_of))


def with_existing_tenant(licences: DataFrame, tenants: DataFrame) -> DataFrame:
    """Licence rows whose tenant exists in the same shard (a semi-join: no fan-out)."""
    keys = tenants.select("shard", F.col("id").alias("customerid"))
    return licences.join(keys, ["shard", "customerid"], "left_semi")


def licensed_tenants(tenants: DataFrame, licences: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Every valid licence row of an existing tenant, once per suite.

    One pass over the licence table: each row is fanned out to its suites with
    ``inline`` and the invalid suites filtered, instead of one scan per suite.
    """
    per_suite = F.array(
        *[
            F.struct(
                F.lit(s.name).alias("suite"),
                suite_valid(s, as_of).alias("valid"),
                F.col(s.seats).cast("bigint").alias("seats"),
            )
            for s in SUITES
        ]
    )
    return (
        with_existing_tenant(licences, tenants)
        .select("shard", "customerid", F.col("id").alias("licence_id"), "type", F.inline(per_suite))
        .filter("valid")
        .select(
            "suite",
            "shard",
            "customerid",
            "licence_id",
            "type",
            "seats",
            F.coalesce(is_commercial(), F.lit(False)).alias("commercial"),
        )
    )


def entitled_customers(licences: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Distinct (suite, shard, customerid) holding an unexpired licence of any type."""
    per_suite = F.array(*[F.struct(F.lit(s.name).alias("suite"), suite_valid(s, as_of).alias("valid")) for s in SUITES])
    return (
        licences.filter(F.col("customerid").isNotNull())
        .select("shard", "customerid", F.inline(per_suite))
        .filter("valid")
        .select("suite", "shard", "customerid")
        .distinct()
    )


def entitlement_flags(licences: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """One row per (shard, customerid) with a boolean per suite: any unexpired licence."""
    return (
        licences.filter(F.col("customerid").isNotNull())
        .groupBy("shard", "customerid")
        .agg(*[F.bool_or(suite_valid(s, as_of)).alias(s.name) for s in SUITES])
    )


def commercial_licence_rows(tenants: DataFrame, licences: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per (shard, customerid): how many commercial licence rows are valid for each suite.

    A joined metric counts a row once per such licence row, so these counts
    are the fan-out factors of the inner joins, computed without the join.
    """
    return (
        with_existing_tenant(licences.filter(is_commercial()), tenants)
        .groupBy("shard", "customerid")
        .agg(*[F.count_if(suite_valid(s, as_of)).alias(s.name) for s in SUITES])
    )


def endpoint_licence_rows(licences: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per (shard, customerid): number of live endpoint licence rows (no tenant test)."""
    return (
        licences.filter(endpoint_valid(as_of) & F.col("customerid").isNotNull())
        .groupBy("shard", "customerid")
        .agg(F.count(F.lit(1)).alias("endpoint_rows"))
    )


def multi_licence_tenants(tenants: DataFrame, licences: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Tenants with two or more valid licence rows for a suite, which multiply joined metrics."""
    return (
        licensed_tenants(tenants, licences, as_of)
        .groupBy("suite", "shard", "customerid")
        .agg(
            F.count(F.lit(1)).alias("licence_rows"),
            F.count_if("commercial").alias("commercial_rows"),
            F.coalesce(F.sum("seats"), F.lit(0)).cast("bigint").alias("seats"),
        )
        .filter(F.col("licence_rows") >= 2)
    )
