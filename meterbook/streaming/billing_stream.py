"""Monthly cost per account and service, kept current while billing lines stream in.

The stream keeps, in Structured Streaming's state store, one entry per billing
line: its latest version (the row with the latest load time) and every usage
month any of its versions fell in.  Each micro-batch emits the lines it
changed (update mode); ``foreachBatch`` then rewrites exactly the months those
lines live or lived in:

* the current table's rows of those months, minus the changed lines, plus the
  changed lines' latest versions, replace those month partitions;
* the monthly cost of those months is recomputed from the current table.

A late line updates its own month; a restatement replaces the earlier
version's contribution, even when it moves the line to another month, because
that month is rewritten without it.  Per-batch work is proportional to the
touched months, not to the whole table.  Replaying a batch after a failure
gives the same partitions, and a restart resumes from the checkpoint with the
state intact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.columns import SUM_TYPE, month_start, sum_or_zero
from meterbook.operators.billing import BILLING_COLUMNS
from meterbook.sources import billing_table
from meterbook.sources.sinks import path_exists, read_partitioned, rewrite_partitions
from meterbook.sources.tables import BILLING_SCHEMA

MONTHLY_SCHEMA = "linked_account string, service string, cost decimal(38,6), lines bigint, period date"


def monthly_cost(current: DataFrame, exclude_record_types: Sequence[str] = ("Credit", "Refund")) -> DataFrame:
    """Cost and line count per (period, account, service) of current lines."""
    return (
        current.filter(~F.coalesce(F.col("record_type").isin(list(exclude_record_types)), F.lit(False)))
        .groupBy("period", "linked_account", "service")
        .agg(sum_or_zero(F.coalesce(F.col("net_amortized_cost"), F.lit(0))).cast(SUM_TYPE).alias("cost"), F.count(F.lit(1)).alias("lines"))
    )


def line_versions(lines: DataFrame) -> DataFrame:
    """Per line id: its latest version and every usage month its versions fell in (stateful when streaming)."""
    with_period = lines.withColumn("period", month_start("usage_date"))
    return with_period.groupBy("line_item_id").agg(
        F.max_by(F.struct(*BILLING_COLUMNS, "period"), "bill_loaded_at").alias("current"),
        F.collect_set("period").alias("periods"),
    )


def apply_changes(spark: SparkSession, changed: DataFrame, current_path: str, monthly_path: str) -> None:
    """Rewrite the months touched by changed lines in the current table and the monthly cost."""
    changed = changed.persist()
    try:
        periods = [r["p"] for r in changed.select(F.explode("periods").alias("p")).distinct().collect()]
        if not periods:
            return
        latest = changed.select("current.*").filter(F.col("period").isin(periods))
        merged = latest
        if path_exists(spark, current_path):
            kept = (
                billing_table.read_current(spark, current_path)
                .filter(F.col("period").isin(periods))
                .join(changed.select("line_item_id"), "line_item_id", "left_anti")
            )
            merged = kept.unionByName(latest)
        # A placeholder row replaces a month that is left without lines, or without cost rows.
        fill = lambda rows: billing_table.with_month_placeholders(spark, rows, periods)
        rewrite_partitions(spark, merged.select(*billing_table.CURRENT_COLUMNS), current_path, ["period"], fill)
        current = billing_table.read_current(spark, current_path).filter(F.col("period").isin(periods))
        rewrite_partitions(spark, monthly_cost(current), monthly_path, ["period"], fill)
    finally:
        changed.unpersist()


def start(
    spark: SparkSession,
    source_dir: str,
    current_path: str,
    monthly_path: str,
    checkpoint: str,
    files_per_batch: int = 1000,
):
    """Start the stream over billing export files arriving in ``source_dir``; runs what is available."""
    lines = spark.readStream.schema(BILLING_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    return (
        line_versions(lines)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, _batch_id: apply_changes(df.sparkSession, df, current_path, monthly_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_monthly(spark: SparkSession, monthly_path: str) -> DataFrame:
    return (
        read_partitioned(spark, monthly_path, MONTHLY_SCHEMA)
        .filter(F.col("lines").isNotNull())
        .select("period", "linked_account", "service", "cost", "lines")
    )


def read_current(spark: SparkSession, current_path: str) -> DataFrame:
    return billing_table.read_current(spark, current_path)
