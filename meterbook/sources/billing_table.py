"""The current billing table: one row per line id, maintained by upserting deliveries.

Billing exports arrive late, out of order and sometimes twice.  An upsert
merges a delivery into the table kept under ``path``, partitioned by usage
month: for the months a delivery touches (its lines' months and the months of
the versions it may replace) the stored rows and the delivery are merged,
the latest load of each line wins, and only those month partitions are
rewritten.  "Latest load wins" is order-free and idempotent, so applying
deliveries in any order, twice, or again after a stop gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.operators.billing import BILLING_COLUMNS, current_lines
from meterbook.sources.sinks import path_exists, rewrite_partitions
from meterbook.sources.tables import BILLING_SCHEMA

CURRENT_SCHEMA = BILLING_SCHEMA + ", period date"
CURRENT_COLUMNS = (*BILLING_COLUMNS, "period")


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current billing table, with its declared schema (month placeholders left out)."""
    return spark.read.schema(CURRENT_SCHEMA).parquet(path).filter(F.col("line_item_id").isNotNull()).select(*CURRENT_COLUMNS)


def with_month_placeholders(spark: SparkSession, rows: DataFrame, periods: list) -> DataFrame:
    """Add a placeholder row (null line id) for each rewritten month that has no row left.

    Its partition is then replaced even though a restatement moved its last
    line to another month; readers skip the placeholders.
    """
    marks = spark.createDataFrame([(p,) for p in periods], "period date").join(rows.select("period").distinct(), "period", "left_anti")
    blanks = marks.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields if f.name != "period"], "period")
    return rows.unionByName(blanks.select(*rows.columns))


def touched_periods(spark: SparkSession, delivery: DataFrame, path: str) -> list:
    """Usage months a delivery can change: its own lines' months and those of stored versions of its lines.

    The result is a list of months (bounded by the calendar), used to prune
    the read and the rewrite to those partitions.
    """
    months = delivery.select(F.trunc("usage_date", "month").alias("period"))
    if path_exists(spark, path):
        stored = read_current(spark, path).select("line_item_id", "period")
        replaced = stored.join(delivery.select("line_item_id").distinct(), "line_item_id", "left_semi").select("period")
        months = months.unionByName(replaced)
    return [r["period"] for r in months.distinct().collect()]


def upsert(spark: SparkSession, delivery: DataFrame, path: str) -> list:
    """Merge one delivery into the current table at ``path``; returns the months rewritten."""
    delivery = delivery.select(*BILLING_COLUMNS)
    periods = touched_periods(spark, delivery, path)
    if not periods:
        return []
    incoming = delivery
    if path_exists(spark, path):
        stored = read_current(spark, path).filter(F.col("period").isin(periods)).select(*BILLING_COLUMNS)
        incoming = stored.unionByName(delivery)
    merged = current_lines(incoming).filter(F.col("period").isin(periods)).select(*CURRENT_COLUMNS)
    rewrite_partitions(spark, merged, path, ["period"], lambda rows: with_month_placeholders(spark, rows, periods))
    return periods


def upsert_files(spark: SparkSession, source: str, path: str, monthly_path: str, checkpoint: str) -> None:
    """Apply every delivery file under ``source`` not yet applied, keeping per-line state.

    Runs the billing stream once over what is available: each file is applied
    once (tracked in ``checkpoint``), a line's latest version and its months are
    kept in the stream's state store, and only the touched months of the current
    table (and of the monthly cost at ``monthly_path``) are rewritten.  Unlike
    :func:`upsert`, earlier versions are found in the state, not by scanning the
    table's line ids, so the cost of a delivery does not grow with the table.
    """
    from meterbook.streaming import billing_stream

    billing_stream.start(spark, source, path, monthly_path, checkpoint).awaitTermination()
