"""Near-duplicate documents: MinHash signatures joined by a multi-index Hamming search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from meterbook.llm.graph import connected_components
from meterbook.llm.workspace import Workspace

#: A signature has CHUNKS chunks of CHUNK symbols; a symbol is 16 bits of one minimum hash.
CHUNKS, CHUNK = 10, 6
SYMBOLS = CHUNKS * CHUNK
#: Pairs with at most 19 differing symbols are always found, as one chunk then has at most one
#: error.  Two sets of similarity 0.8 differ in 12 symbols on average and in over 27 almost never.
MOST_ERRORS = 27
#: Under a key, sets are first compared with its smallest and largest id and so many drawn ones.
RANDOM_HUBS = 3
#: Up to so many ids (some 100 MB) go to all tasks to select texts; with more, texts are shuffled to their ids.
BROADCAST_IDS = 2_000_000
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``width`` words.

    A-Z are lower-cased and words end at ASCII white space.  With fewer words
    than ``width`` the whole sequence is one shingle; without words there is none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    width = min(width, len(words))
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        out = (out ^ (out >> np.uint64(31))) * _PRIME + hashed[k : k + len(out)]
    out = (out ^ (out >> np.uint64(29))) * _PRIME
    return np.unique(out ^ (out >> np.uint64(32)))


def signature(shingles: np.ndarray) -> bytes:
    """The low bits of the smallest hash of a set under each of the hash functions."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        least = np.minimum(least, (shingles[None, at : at + 2048] * _FACTORS[:, None]).min(1))
    return ((least * _PRIME) >> np.uint64(48)).astype("<u2").tobytes()


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One set at a time: together they would take more memory than the texts.
            sizes, digests, signatures = [], [], []
            for text in batch.column("text"):
                held = shingle_set(text.as_py(), width)
                sizes.append(len(held))
                digests.append(xxhash.xxh3_128_digest(held.tobytes()))
                signatures.append(signature(held) if len(held) else None)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary()),
            ], names=["doc_id", "n_shingles", "set_key", "signature"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_shingles long, set_key binary, signature binary")


def _sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([shingle_set(t.as_py(), width).tobytes() for t in batch.column("text")], pa.binary())], names=["id", "shingles"])

    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    few = ids.count() <= BROADCAST_IDS
    rows = rows.join(F.broadcast(ids) if few else ids, "id", "left_semi")
    return rows.mapInArrow(run, "id long, shingles binary")


@F.pandas_udf(IntegerType())
def _errors(a: pd.Series, b: pd.Series) -> pd.Series:
    """In how many symbols two signatures differ."""
    x, y = (np.frombuffer(b"".join(s), "<u2").reshape(-1, SYMBOLS) for s in (a, b))
    return pd.Series((x != y).sum(1).astype(np.int32))


def _held(sets: pa.Array) -> Iterator[np.ndarray]:
    """The shingles of each set, read in place: a batch of long texts is not copied."""
    return (np.frombuffer(x.as_buffer(), np.uint64) for x in sets)


@F.arrow_udf(LongType())
def _shared(a: pa.Array, b: pa.Array) -> pa.Array:
    """How many shingles two sets share."""
    return pa.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(_held(a), _held(b), strict=True)], pa.int64())


@F.arrow_udf(ArrayType(LongType()))
def _difference(a: pa.Array, b: pa.Array) -> pa.Array:
    """The shingles that only one of two sets holds."""
    return pa.array([np.setxor1d(x, y, assume_unique=True).view(np.int64) for x, y in zip(_held(a), _held(b), strict=True)], pa.list_(pa.int64()))


def _pairs_apart(members: DataFrame, full: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Pairs of sets (a, b) of different groups that can be similar although at most one is similar to their hub.

    ``members`` has ``hub``, ``id`` and ``group``; ``full`` the ``shingles`` of every hub and id.

    Let D(x) be the shingles in which x differs from the hub, c = (100 - percent) / (100 + percent)
    and slack(x) = |D(x)| - c |x|.  Two sets are similar exactly if D(a) and D(b) share at least
    (slack(a) + slack(b)) / 2 shingles, which is above 0 as soon as one of them is not similar to the hub.
    So with D sorted from rare to common, the first shingle that both hold stands early in both.  Sets that only
    have the hub's text in common differ from it by rare shingles first, and never meet.
    """
    c = (100 - percent) / (100 + percent)
    sets = members.join(full, "id").join(full.withColumnsRenamed({"id": "hub", "shingles": "of_hub"}), "hub")
    sets = sets.select("hub", "id", "group", (c * F.length("shingles") / 8).alias("own"), (c * F.length("of_hub") / 8).alias("least"), _difference("shingles", "of_hub").alias("differs"))
    sets = work.save(sets, "differences")
    rows = sets.select("hub", "id", F.explode("differs").alias("shingle"))
    common = rows.groupBy("hub", "shingle").count().where("count > 1")
    rows = rows.join(common, ["hub", "shingle"])
    own = Window.partitionBy("hub", "id")
    rows = rows.select("*", F.row_number().over(own.orderBy("count", "shingle")).alias("k"), F.count("*").over(own).alias("n"))
    sizes = sets.select("hub", "id", "group", "least", F.size("differs").alias("size"), (F.size("differs") - F.col("own")).alias("slack"))
    # What stands from a shingle to the end of D, itself included, bounds what both can share from there on.
    rows = rows.join(sizes, ["hub", "id"]).select("hub", "shingle", "id", "group", "least", "slack", (F.col("n") - F.col("k") + 1 + 1e-6).alias("left"))
    far = rows.where("slack > least - 1e-6 and left >= (slack - least) / 2")
    near = rows.where("left >= (slack + greatest(slack, least)) / 2")
    far, near = (side.select("hub", "shingle", *(F.col(x).alias(f"{x}_{name}") for x in ("id", "group", "slack", "left"))) for side, name in ((far, "a"), (near, "b")))
    met = far.join(near, ["hub", "shingle"]).where("group_a != group_b and (slack_a > slack_b or slack_a = slack_b and id_a > id_b) and least(left_a, left_b) >= (slack_a + slack_b) / 2")
    return met.select(F.greatest("id_a", "id_b").alias("a"), F.least("id_a", "id_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more, directly or by a chain.

    Returns for every row ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id of its group) and ``kept`` (whether that is its own).  Null,
    empty and wordless texts have no shingles and link with nothing; a row
    without an id is kept and has no component.  Rows that share an id count as
    one document for the grouping.

    Equal sets are merged first.  Each distinct set then has one key for every
    chunk of its signature with one symbol left out, so two signatures that
    differ by one symbol in some chunk share a key.  Under each key all sets are
    compared with a few hubs only; links found there join most of them.  Those
    that stay in different groups are compared further if they differ from their
    hub in the same shingles.  A link counts once the full sets confirm it.  So a
    large group needs about as many comparisons as it has members, whether they
    are copies or just too different to be linked.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    sketches = work.save(_sketches(docs, width), "sketches")
    some = sketches.where("n_shingles > 0 and doc_id is not null")
    sets = work.save(some.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature")), "sets")

    def key(chunk: int, error: int):
        at = 2 * CHUNK * chunk + 1
        return F.xxhash64(F.lit(chunk * CHUNK + error), F.substring("signature", at, 2 * error), F.substring("signature", at + 2 * error + 2, 2 * (CHUNK - 1 - error)))

    keys = sets.select("id", F.explode(F.array(*(key(c, e) for c in range(CHUNKS) for e in range(CHUNK)))).alias("key"))
    # Most keys belong to one set only; hubs are drawn for the others.
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    together = work.save(keys.join(shared, "key"), "together")
    drawn = [F.min(F.struct(F.xxhash64("id", F.lit(k)), "id"))["id"] for k in range(RANDOM_HUBS)]
    hubs = together.groupBy("key").agg(F.array_distinct(F.array(F.min("first"), F.max("last"), *drawn)).alias("hubs"))
    full = work.save(_sets(docs, together.select("id").distinct(), width), "full")

    def links(pairs: DataFrame, name: str) -> DataFrame:
        """Those of the pairs (a, b) that are similar enough."""
        enough = percent / 100
        a = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("signature").alias("s_a"))
        b = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("signature").alias("s_b"))
        close = pairs.join(a, "a").join(b, "b").where(F.least("n_a", "n_b") >= enough * F.greatest("n_a", "n_b") - 1e-9)
        close = work.save(close.where(_errors("s_a", "s_b") <= MOST_ERRORS).select("a", "b").distinct(), f"{name}-close")
        both = close.join(full.withColumnsRenamed({"id": "a", "shingles": "x"}), "a").join(full.withColumnsRenamed({"id": "b", "shingles": "y"}), "b")
        union = (F.length("x") + F.length("y")) / 8 - F.col("shared")
        found = both.withColumn("shared", _shared("x", "y")).where(100 * F.col("shared") >= percent * union)
        found = work.save(found.select("a", "b"), name)
        work.drop(f"{name}-close")
        return found

    spokes = together.join(hubs, "key").select("id", F.explode("hubs").alias("hub")).where("id != hub")
    near_hubs = links(spokes.select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct(), "links")
    groups = work.save(connected_components(near_hubs, work), "groups")

    # Sets that share a key but not the group of its first set may be similar to others there.
    label = groups.select(F.col("id").alias("first"), F.col("component").alias("first_group"))
    grouped = together.select("key", "id", "first").join(groups, "id", "left").join(label, "first", "left").select(
        "key", "id", F.col("first").alias("hub"), F.coalesce("component", "id").alias("group"), F.coalesce("first_group", "first").alias("hub_group"))
    grouped = work.save(grouped, "grouped")
    strays = grouped.where("group != hub_group").select("key").distinct()
    members = work.save(grouped.where("id != hub").join(strays, "key", "left_semi").select("hub", "id", "group").distinct(), "members")
    rest = links(_pairs_apart(members, full, percent, work), "more-links")
    if not rest.isEmpty():
        known = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
        groups = work.save(connected_components(known.unionByName(rest), work, "all-components"), "all-groups")
    work.drop("together", "grouped", "members", "full", "differences")

    by_set = sets.join(groups, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    out = sketches.join(by_set, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component")), F.col("doc_id")))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
