"""Per-shard figures and their merged total.

Each shard's figure is computed in one global pass of conditional sums, so a
shard with no rows still gets a row of zeros, and the merged ``all`` row is the
sum of the shard rows by construction (never a NULL that spreads through ``+``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.config import ALL, SHARDS
from meterbook.functions.columns import gib


def _cell(key_value: str | None, shard: str, measure: str) -> str:
    return f"{key_value or ''}__{shard}__{measure}"


def shard_figures(
    df: DataFrame,
    measures: Sequence[tuple[str, Column, str]],
    key: str | None = None,
    key_values: Sequence[str] | None = None,
    shards: Sequence[str] = SHARDS,
    with_all: bool = True,
) -> DataFrame:
    """Sum per-row measures per (key value, shard), plus the ``all`` shard.

    ``measures`` holds ``(name, per-row value, kind)``; kind ``count`` and
    ``sum`` give BIGINT, ``bytes`` sums bytes and reports GiB (divided once).
    Every (key value, shard) pair appears, zeros when it has no rows.
    """
    keys = list(key_values) if key is not None else [None]
    aggs = []
    for kv in keys:
        for shard in shards:
            cond = F.col("shard") == F.lit(shard)
            if key is not None:
                cond = cond & (F.col(key) == F.lit(kv))
            for name, value, _kind in measures:
                aggs.append(F.sum(F.when(cond, value)).alias(_cell(kv, shard, name)))
    wide = df.agg(*aggs)
    rows = []
    out_shards = list(shards) + ([ALL] if with_all else [])
    for kv in keys:
        for shard in out_shards:
            fields = []
            if key is not None:
                fields.append(F.lit(kv).alias(key))
            fields.append(F.lit(shard).alias("shard"))
            for name, _value, kind in measures:
                if shard == ALL:
                    total = None
                    for s in shards:
                        term = F.coalesce(F.col(_cell(kv, s, name)), F.lit(0).cast("bigint"))
                        total = term if total is None else total + term
                else:
                    total = F.coalesce(F.col(_cell(kv, shard, name)), F.lit(0).cast("bigint"))
                fields.append((gib(total) if kind == "bytes" else total.cast("bigint")).alias(name))
            rows.append(F.struct(*fields))
    return wide.select(F.inline(F.array(*rows)))
