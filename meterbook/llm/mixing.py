"""Mixing sources to target weights: fixed-length token blocks, drawn through per-source permutations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from meterbook.llm.sharding import search_sorted
from meterbook.llm.workspace import Workspace

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)


def target_sizes(sizes: list[int], weights: list[float], share: float = 1.5, most: float = 2.0) -> list[float]:
    """Split ``share`` times all sizes by weight; no source gets over ``most`` times its size.

    What a full source cannot take is shared again by weight among the others.
    """
    left, open_, targets = share * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        each = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if each * weights[k] > most * sizes[k]}
        for k in full or open_:
            targets[k] = most * sizes[k] if full else each * weights[k]
        if not full:
            break
        left -= sum(targets[k] for k in full)
        open_ -= full
    return targets


def permuted(index: np.ndarray, length: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Send each index below ``length`` to another, one to one, by a keyed Feistel network.

    The network permutes the next even power of two; indexes that land outside
    go round again until they are inside.  An index below 0 or not below
    ``length`` has no image and stays as it is.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(length, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2)).astype(np.uint64)
    mask, out = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64)
    todo = (index >= 0) & (index < length)
    while todo.any():
        left, right, m = out[todo] >> half[todo], out[todo] & mask[todo], mask[todo]
        for turn in range(4):
            mixed = (right + key[todo].astype(np.uint64) + np.uint64(turn * 0x9E3779B9)) * np.uint64(0xD6E8FEB86659FD93)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[todo] = (left << half[todo]) | right
        todo[todo] = out[todo] >= length[todo].astype(np.uint64)
    return out.astype(np.int64)


@F.pandas_udf(LongType())
def _permuted(index: pd.Series, length: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series(permuted(index.to_numpy(), length.to_numpy(), key.to_numpy()))


@F.pandas_udf(StringType())
def _excerpt(text: pd.Series, spans: pd.Series) -> pd.Series:
    """The words of each span (first word, number of words), with the white space between them."""
    import re

    def cut(t: str, parts) -> str:
        words = [m.span() for m in re.finditer(WORD, t)] if len(parts) else []
        return "\n".join(t[words[p["first"]][0] : words[p["first"] + p["n"] - 1][1]] for p in parts)

    return pd.Series([cut(t, p) for t, p in zip(text, spans, strict=True)])


class Mixture:
    """A mix of all documents, its sources weighted ``WEIGHTS`` in turn by code point, a null source last.

    Each source's documents form one stream of words in hashed order, cut into
    blocks of ``block_words``.  The mix has a fixed number of slots per source,
    which take its words exactly as often as the target says: a slot is sent
    through the source's permutation to a block, so every block is used once
    before any is used again.  Each slot draws its output shard, which makes the
    source counts of a shard multinomial.  Everything follows from hashes, so
    reruns agree.

    ``documents``: ``doc_id``, ``source_no``, ``start`` (place in the stream), ``size`` ...
    ``pieces``: which words of which document fill which slot and output shard.

    Null and wordless texts have size 0 and are never taken.  The driver holds
    one row per source.
    """

    def __init__(self, docs: DataFrame, block_words: int = 512, shard_words: int = 1 << 24, run_words: int = 1 << 24):
        spark = docs.sparkSession
        self.work, self.docs, b = Workspace(spark, "mix"), docs, block_words
        words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
        rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), words.alias("size"), F.xxhash64("text").alias("text_key"))
        rows = self.work.save(rows, "sizes")

        found = sorted(((r.source, r.size) for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()), key=lambda r: (r[0] is None, r[0] or ""))
        sizes = [size for _, size in found]
        targets = target_sizes(sizes, [WEIGHTS[k % len(WEIGHTS)] for k in range(len(found))])
        table = [(k, s, size, float(t), max(1, -(-size // run_words))) for k, ((s, size), t) in enumerate(zip(found, targets, strict=True))]
        self.sources = spark.createDataFrame(table, "source_no int, source string, source_size long, target double, runs long")

        # The place of a document in its source: runs of bounded length, then the rows of each run.
        run = F.pmod(F.xxhash64("doc_id", F.lit("run")), F.col("runs"))
        rows = rows.join(F.broadcast(self.sources), rows["source"].eqNullSafe(self.sources["source"])).drop("source").withColumn("run", run)
        runs = rows.groupBy("source_no", "run").agg(F.sum("size").alias("words"))
        before = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
        runs = runs.select("source_no", "run", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("run_start"))
        order = Window.partitionBy("source_no", "run").orderBy(F.xxhash64("doc_id", F.lit("order")), "doc_id", "text_key", "size")
        end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
        placed = rows.join(runs, ["source_no", "run"]).withColumn("start", F.col("run_start") + end - F.col("size"))
        self.documents = self.work.save(placed.select("doc_id", "text_key", "source_no", "size", "start", "source_size", "target"), "documents")
        self.work.drop("sizes")

        self.pieces = self._pieces(b, [(size, round(t)) for size, t in zip(sizes, targets, strict=True)], shard_words)

    def _pieces(self, b: int, wanted: list[tuple[int, int]], shard_words: int) -> DataFrame:
        spark = self.docs.sparkSession
        # Slots of a source: all its blocks once per full pass, then those that the rest needs.
        blocks = [-(-size // b) for size, _ in wanted]
        slots = [take // size * n + -(-(take % size) // b) if size else 0 for (size, take), n in zip(wanted, blocks, strict=True)]
        ends = [int(x) for x in np.cumsum(slots)]
        by_source = spark.createDataFrame(
            [(k, e - s, n, size, take) for k, (e, s, n, (size, take)) in enumerate(zip(ends, slots, blocks, wanted, strict=True))],
            "source_no int, first_slot long, blocks long, words long, take long",
        )
        shards = max(1, -(-sum(t for _, t in wanted) // shard_words))
        slot = spark.range(ends[-1] if ends else 0).withColumn("source_no", search_sorted(ends, F.col("id")))
        slot = slot.join(F.broadcast(by_source), "source_no").withColumn("slot", F.col("id") - F.col("first_slot"))
        slot = slot.withColumn("pass", F.floor(F.col("slot") / F.col("blocks"))).withColumn("nth", F.col("slot") % F.col("blocks"))
        # The last block may be short.  It keeps its place, so the words taken before a slot are known.
        full = F.floor(F.col("words") / b)
        key = F.xxhash64("source_no", "pass")
        block = F.when(F.col("nth") < full, _permuted(F.least(F.col("nth"), full - 1), full, key)).otherwise(F.col("nth"))
        taken = F.col("take") - F.col("pass") * F.col("words") - F.col("nth") * b
        shard = F.pmod(F.xxhash64("source_no", "slot", F.lit("shard")), F.lit(shards)).cast("int")
        slot = slot.select("source_no", "slot", "pass", shard.alias("shard"), block.alias("block"), F.least(taken, F.lit(b)).alias("taken"))

        # A document lies in the blocks from its first word to its last.
        at = F.explode(F.sequence(F.floor(F.col("start") / b), F.floor((F.col("start") + F.col("size") - 1) / b)))
        parts = self.documents.where("size > 0").select("doc_id", "text_key", "source_no", "start", "size", at.alias("block"))
        first = F.greatest(F.col("start"), F.col("block") * b)
        last = F.least(F.col("start") + F.col("size"), F.col("block") * b + F.col("taken"))
        both = parts.join(slot, ["source_no", "block"]).withColumn("first", first - F.col("start")).withColumn("n", last - first)
        return both.where("n > 0").select("shard", "source_no", "slot", "pass", "block", "doc_id", "text_key", "start", "size", "first", "n")

    def taken(self) -> DataFrame:
        """Every document with its source's size and target, and the words that the mix takes, repeats counted."""
        key = ["source_no", "start", "size"]
        sums = self.pieces.groupBy(*key).agg(F.sum("n").alias("taken"))
        return self.documents.join(sums, key, "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))

    def texts(self) -> DataFrame:
        """The mix as documents with the columns of the input: one row for each pass that takes words of a document.

        A text that is taken whole is unchanged; otherwise it is cut to the taken words, and ``n_chars`` follows.
        """
        spans = F.sort_array(F.collect_list(F.struct(F.col("first").cast("int").alias("first"), F.col("n").cast("int").alias("n"))))
        rows = self.pieces.groupBy("doc_id", "text_key", "source_no", "start", "size", "pass").agg(spans.alias("spans"), F.sum("n").alias("words"))
        rows = rows.join(F.broadcast(self.sources.select("source_no", F.col("source").alias("from_source"))), "source_no")
        # The input's own columns travel in one, so that their names cannot clash with those used here.
        whole_row = self.docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("id"), F.col("source").cast("string").alias("id_source"), F.xxhash64("text").alias("id_text"))
        whole_row = whole_row.dropDuplicates(["id", "id_source", "id_text"])
        same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("id_text") == F.col("text_key")) & F.col("id_source").eqNullSafe(F.col("from_source"))
        whole, text = F.col("words") == F.col("size"), F.col("document.text")
        spans = F.when(whole, F.array().cast("array<struct<first:int,n:int>>")).otherwise(F.col("spans"))
        mixed = whole_row.join(rows, same).select("document", F.when(whole, text).otherwise(_excerpt(text, spans)).alias("text"))
        made = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
        return mixed.select(*(made.get(c, F.col("document")[c]).alias(c) for c in self.docs.columns))
