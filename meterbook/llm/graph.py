"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace, name: str = "components") -> DataFrame:
    """Give every linked id the smallest id that it can reach.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    self-links do not matter.  Returns ``id`` and ``component`` for each id of
    a link between two different ids; ids without links are not listed.

    Each round sends a node's larger neighbours to its smallest neighbour, then
    the smaller ones, so long chains halve and the table never gains links.  A
    minimum is pre-aggregated before the shuffle and joined back, so a node with
    very many neighbours is never gathered in one task.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links, last, turn = work.save(links, f"{name}-0"), f"{name}-0", 0
    while not _all_stars(links):
        turn += 1
        links = work.save(_small_star(_large_star(links)), f"{name}-{turn}")
        work.drop(last)
        last = f"{name}-{turn}"
    roots = links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)


def _all_stars(links: DataFrame) -> bool:
    """Whether every node is either a root or the child of exactly one root."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("u").alias("id"), F.lit(1).alias("child"), F.lit(0).alias("root")),
        F.struct(F.col("v").alias("id"), F.lit(0).alias("child"), F.lit(1).alias("root")),
    )).alias("end")).select("end.*")
    return ends.groupBy("id").agg(F.sum("child").alias("child"), F.max("root").alias("root")).where("child + root > 1").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.withColumnRenamed("m", "v")).distinct()
