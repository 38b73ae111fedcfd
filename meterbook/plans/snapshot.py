"""Dated snapshots of the sharded tables, from which a past month can still be computed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.config import SHARDS
from meterbook.functions.columns import lit_date
from meterbook.sources.tables import read_table

#: The sharded tables, each with the column of its customer and the one that tells when a row last changed.
SNAPSHOT_TABLES: dict[str, tuple[str, str]] = {
    "tenant": ("id", "created_at"),
    "tenant_license": ("customerid", "updated_at"),
    "app_user": ("customerid", "created_at"),
    "app_consumption": ("customerid", "updated_at"),
    "device": ("customerid", "last_backup_at"),
    "cloud_resource": ("customerid", "updated_at"),
    "resource_stat": ("customerid", "collected_at"),
}


def snapshot_shards(spark: SparkSession, sources: Mapping[str, str], path: str, date: dt.date) -> DataFrame:
    """Copy every sharded table from its shards' own sources to ``path`` and return the manifest.

    ``sources`` maps each shard to the folder of its tables, which have no shard column.  All
    fourteen are opened before anything is written, so a missing table or source fails the
    run with nothing published.  A table's copy of one shard and date is a folder of its own:
    running a date again replaces that date only, with an empty table too.

    The manifest has a row for each table and shard: its rows, customers and latest change.
    """
    missing = [shard for shard in SHARDS if shard not in sources]
    if missing:
        raise ValueError(f"no source for shard(s) {missing}")
    tables = {(name, shard): read_table(spark, sources[shard], name) for name in SNAPSHOT_TABLES for shard in SHARDS}
    counts = []
    for (name, shard), df in tables.items():
        folder = f"{path}/{name}/snapshot_date={date}/shard={shard}"
        df.write.mode("overwrite").parquet(folder)
        customer, changed = SNAPSHOT_TABLES[name]
        copy = spark.read.schema(df.schema).parquet(folder)
        counts.append(copy.agg(
            F.lit(name).alias("source_table"), F.lit(shard).alias("shard"), F.count(F.lit(1)).alias("rows"),
            F.count_distinct(customer).alias("customers"), F.max(changed).cast("timestamp").alias("latest_change"),
        ))
    return reduce(DataFrame.unionByName, counts).select(lit_date(date).alias("snapshot_date"), "source_table", "shard", "rows", "customers", "latest_change")


def snapshot_table(spark: SparkSession, path: str, name: str, date: dt.date) -> DataFrame:
    """A table as it was on a snapshot's date, with its ``shard`` column."""
    copies = spark.read.option("basePath", f"{path}/{name}").parquet(f"{path}/{name}/snapshot_date={date}")
    return copies.drop("snapshot_date")
