"""Even shards by sampled splitters: documents are ordered by a hash of their text and cut by size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.llm.workspace import Workspace

RECORD_OVERHEAD = 16
LAW = "bytes"


def _constant(values: list, kind: str) -> Column:
    """A long list as one constant array."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def search_sorted(sorted_values: list[int], value: Column) -> Column:
    """How many of ``sorted_values`` are at most ``value``, by binary search."""
    if not sorted_values:
        return F.lit(0)
    values = _constant(sorted_values, "bigint")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(sorted_values).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(values, at + step - 1) <= value, at + step).otherwise(at))


def shard_documents(docs: DataFrame, shards: int = 40, carry: list[str] | None = None, range_bytes: int = 256 << 20) -> DataFrame:
    """Put every document into one of ``shards`` shards whose sizes differ by about one document.

    A document's size is the UTF-8 bytes of its text plus 16; a null text has
    no bytes and a null ``text_crc32``.  The order is that of a hash of the text,
    so equal texts lie side by side and share a shard unless a shard ends
    between them.  Rows may repeat; each keeps a place of its own.

    Keys are sampled in proportion to size, and their quantiles split the rows
    into ranges of about ``range_bytes`` (at most 10,000 of them).  The rows of a
    text that alone overfills its range are dealt over several ranges by id.
    Exact sums over the ranges, a small table, turn a row's place within its
    range into its place in the whole order, which decides shard and slot.

    Returns ``doc_id``, the columns ``carry``, ``size``, ``text_crc32``, ``law``,
    ``shard``, ``slot`` (from 0 without gaps) and a null ``grown_shard``.
    """
    work, carry = Workspace(docs.sparkSession, "shards"), carry or []

    def keyed(*more: Column) -> DataFrame:
        size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), size.alias("size"), F.xxhash64("text").alias("key"), *more)

    light = work.save(keyed(), "keys")
    total = light.agg(F.sum("size")).first()[0] or 1
    ranges = min(10_000, max(4 * shards, math.ceil(total / range_bytes)))

    # A row is drawn as often as its size says, with the remainder decided by a hash.
    chance = F.pmod(F.xxhash64("doc_id", "key", F.lit("draw")), F.lit(1 << 20)) / float(1 << 20)
    draws = F.floor(F.col("size") * (50.0 * ranges / total) + chance).cast("int")
    drawn = light.withColumn("draws", draws).where("draws > 0").select("key", F.explode(F.sequence(F.lit(1), "draws")))
    quantiles = _constant([k / ranges for k in range(1, ranges)], "double")
    splitters = sorted(set(drawn.agg(F.percentile_approx("key", quantiles, 100 * ranges)).first()[0] or []))

    ranged = F.struct(search_sorted(splitters, F.col("key")).alias("range"))
    # A text that fills whole ranges is itself a splitter, and starts its range.
    starts = F.array_contains(_constant(splitters, "bigint"), F.col("key")) if splitters else F.lit(False)
    hot = light.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > 2 * total / ranges).where(starts)
    parts = F.ceil(F.col("bytes") * ranges / F.lit(total)).cast("int")
    hot = work.save(hot.select("key", parts.alias("parts")), "hot")  # at most ranges / 2 rows

    def placed(rows: DataFrame) -> DataFrame:
        part = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"), F.lit(-1))
        return rows.join(F.broadcast(hot), "key", "left").select(*rows.columns, ranged["range"].alias("range"), part.alias("part"))

    bins = placed(light).groupBy("range", "part").agg(F.sum("size").alias("bytes"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    bins = work.save(bins.select("range", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start")), "ranges")

    def dealt(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("range", "part").orderBy("key", "doc_id")
        end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) + F.col("start")
        middle = 2 * end - F.col("size")  # doubled, to stay whole
        rows = placed(rows).join(F.broadcast(bins), ["range", "part"]).withColumn("shard", F.floor(middle * shards / F.lit(2 * total)).cast("int"))
        nth = F.row_number().over(Window.partitionBy("range", "part", "shard").orderBy("key", "doc_id"))
        return rows.withColumn("nth", nth)

    counts = dealt(light).groupBy("range", "part", "shard").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    first = work.save(counts.select("range", "part", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")), "slots")
    work.drop("keys")

    whole = dealt(keyed(F.crc32("text").alias("text_crc32"), *(F.col(c) for c in carry)))
    return whole.join(F.broadcast(first), ["range", "part", "shard"]).select(
        "doc_id", *carry, "size", "text_crc32", F.lit(LAW).alias("law"), "shard",
        (F.col("first") + F.col("nth") - 1).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
