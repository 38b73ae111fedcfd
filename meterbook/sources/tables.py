"""Typed reads of the input tables.

Tables are Parquet datasets named after the table (``<root>/<name>.parquet``).
The sharded tables may live in one dataset with a ``shard`` column, or in one
dataset per shard; :func:`read_sharded` accepts either.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.config import SHARDS

SHARDED_TABLES = ("tenant", "tenant_license", "app_user", "app_consumption", "device", "cloud_resource", "resource_stat")

BILLING_SCHEMA = (
    "line_item_id string, usage_date date, linked_account string, region string, service string, "
    "usage_type string, usage_type_group string, operation string, record_type string, "
    "tags map<string,string>, usage_quantity decimal(28,6), net_amortized_cost decimal(28,6), "
    "bill_loaded_at timestamp"
)

MAIL_SCHEMA = (
    "id string, thread_id string, internal_date string, label_ids array<string>, snippet string, "
    "payload struct<headers: array<struct<name: string, value: string>>, "
    "parts: array<struct<part_id: string, filename: string, mime_type: string, "
    "body: struct<size: bigint, data: string, attachment_id: string>>>>"
)

REPORT_HISTORY_SCHEMA = (
    "report string, period date, entity string, metric string, value decimal(28,6), updated_at timestamp"
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(root, name))


def read_sharded(spark: SparkSession, name: str, sources: Mapping[str, str], shard_column_present: bool = True) -> DataFrame:
    """One logical table from every shard's source, with a ``shard`` column.

    ``sources`` maps each shard to the folder holding its copy.  A source that
    holds several shards is filtered to its own; the filter reaches the Parquet
    scan.  A missing shard source makes the read fail rather than report a
    silently smaller total.
    """
    missing = [s for s in SHARDS if s not in sources]
    if missing:
        raise ValueError(f"no source for shard(s) {missing} of table {name}")
    if shard_column_present:
        # One scan for all shards that share a folder.
        folders: dict[str, list[str]] = {}
        for shard, root in sources.items():
            folders.setdefault(root, []).append(shard)
        parts = [read_table(spark, root, name).filter(F.col("shard").isin(shards)) for root, shards in folders.items()]
    else:
        parts = [read_table(spark, root, name).withColumn("shard", F.lit(shard)) for shard, root in sources.items()]
    return reduce(DataFrame.unionByName, parts)


def require_shards(tables: Mapping[str, DataFrame]) -> None:
    """Fail unless every table has rows of every shard: one without any was not delivered, and its figures would be too low.

    Looking for a first row reads the shard column of a few row groups; only an absent
    shard makes it go through a table, by the column's statistics where these tell.
    """
    missing = [f"{name} of {shard}" for name, df in tables.items() for shard in SHARDS if df.filter(F.col("shard") == shard).select("shard").isEmpty()]
    if missing:
        raise ValueError(f"no rows in {', '.join(missing)}")


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str, shard_sources: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.shard_sources = dict(shard_sources) if shard_sources else None
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            if self.shard_sources is not None and name in SHARDED_TABLES:
                self._cache[name] = read_sharded(self.spark, name, self.shard_sources)
            else:
                self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def read_billing_exports(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Billing export files read with the fixed billing schema (no inference)."""
    reader = spark.read.schema(BILLING_SCHEMA)
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    return reader.format(fmt).load(path)


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """An exported mailbox with the fixed message schema."""
    return spark.read.schema(MAIL_SCHEMA).format(fmt).load(path)


def read_sharded_jdbc(
    spark: SparkSession,
    table: str,
    urls: Mapping[str, str],
    partition_column: str = "id",
    bounds: Mapping[str, tuple[int, int]] | None = None,
    partitions: int = 64,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """One logical table read over JDBC from every shard's database, with a ``shard`` column.

    Each shard is read in ``partitions`` parallel range queries on
    ``partition_column`` (bounds per shard, e.g. the id range), so no single
    connection streams a whole table; filters and column selection are pushed
    into the generated SQL.  A missing shard URL fails the read.
    """
    missing = [s for s in SHARDS if s not in urls]
    if missing:
        raise ValueError(f"no JDBC source for shard(s) {missing} of table {table}")
    parts = []
    for shard, url in urls.items():
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
        for k, v in (properties or {}).items():
            reader = reader.option(k, v)
        if bounds and shard in bounds:
            low, high = bounds[shard]
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(low))
                .option("upperBound", str(high))
                .option("numPartitions", str(partitions))
            )
        parts.append(reader.load().withColumn("shard", F.lit(shard)))
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out
