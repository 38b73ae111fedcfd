"""Passages repeated across documents: sparse suffixes, sorted, compared with a neighbour and extended."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.workspace import Workspace

#: A suffix is kept where its first GRAM words hash lowest among SPREAD neighbouring positions.
GRAM, SPREAD = 8, 16
#: Up to this many documents are picked from the texts by a broadcast instead of a shuffle of all texts.
BROADCAST_DOCUMENTS = 2_000_000
#: Rows that a comparison holds before it passes them on.
BATCH_ROWS = 1 << 17
_COMPARED = "doc_id long, first_word long, n_words long, other_id long, other_first_word long, window long, open boolean"
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash for each word, A-Z lower-cased, of a whole text."""
    words = (text or b"").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` words."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(len(hashes), _ODD))])
    back = np.concatenate([[np.uint64(1)], np.cumprod(np.full(len(hashes), _INVERSE))])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers[:-1])])
    runs = (sums[length:] - sums[:-length]) * back[: len(sums) - length]
    return (runs ^ (runs >> np.uint64(32))) * _ODD


def sparse_suffixes(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Content-selected positions of a text, and a hash of the ``length`` words that follow each."""
    grams, prefixes = _runs(hashes, GRAM), _runs(hashes, length)
    if len(grams) < SPREAD or not len(prefixes):
        return np.zeros(0, np.int64), prefixes[:0]
    views = np.lib.stride_tricks.sliding_window_view(grams, SPREAD)
    at = np.unique(views.argmin(1) + np.arange(len(views)))
    at = at[at < len(prefixes)]
    return at, prefixes[at]


def common_runs(a: np.ndarray, b: np.ndarray, shift: int, least: int) -> list[tuple[int, int]]:
    """First word in ``a`` and length of each maximal run equal to the words of ``b`` ``shift`` places earlier."""
    start, end = max(0, shift), min(len(a), len(b) + shift)
    same = np.concatenate([[False], a[start:end] == b[start - shift : end - shift], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
    return [(int(x) + start, int(y - x)) for x, y in edges if y - x >= least]


def windows_around(hashes: np.ndarray, places: list[int], passages: list[tuple[int, int]], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and openness of the ``length``-word windows that hold a suffix's prefix.

    ``places`` are the first words of the suffixes.  A window is open if it lies in none of ``passages``.
    """
    runs = _runs(hashes, length)
    starts = np.unique(np.subtract.outer(np.array(places, np.int64), np.arange(SPREAD)))
    starts = starts[(starts >= 0) & (starts < len(runs))]
    still_open = np.ones(len(runs), bool)
    for first, n in passages:
        still_open[first : first + n - length + 1] = False
    return starts, runs[starts].view(np.int64), still_open[starts]


def _compare(pairs: DataFrame, texts: DataFrame, least: int) -> DataFrame:
    """The passages that pairs of documents share, and the windows around the suffixes ``places`` of the first.

    Rows of passages have no ``window``; rows of windows have no other document.
    """
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c.split(" ")[0], pa.bool_() if c.endswith("boolean") else pa.int64()) for c in _COMPARED.split(", ")])
        for batch in batches:
            parts, n_rows = [], 0
            for doc, other, shifts, places, a, b in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "other_id", "shifts", "places", "text", "other_text")), strict=True):
                x, y = word_hashes(a), word_hashes(b)
                rows = [(at, n, at - s) for s in shifts for at, n in common_runs(x, y, s, least)]
                if rows:
                    first, n, there = zip(*rows, strict=True)
                    parts.append(pa.table([[doc] * len(rows), first, n, [other] * len(rows), there, pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), pa.bool_())], schema=schema))
                if places:
                    starts, windows, still_open = windows_around(x, places, [row[:2] for row in rows], least)
                    none = pa.nulls(len(starts), pa.int64())
                    parts.append(pa.table([np.full(len(starts), doc), starts, none, none, none, windows, still_open], schema=schema))
                n_rows += len(parts[-1]) if parts else 0
                if n_rows > BATCH_ROWS:
                    yield from pa.concat_tables(parts).combine_chunks().to_batches()
                    parts, n_rows = [], 0
            if parts:
                yield from pa.concat_tables(parts).combine_chunks().to_batches()

    both = pairs.join(texts, "doc_id").join(texts.select(F.col("doc_id").alias("other_id"), F.col("text").alias("other_text")), "other_id")
    return both.select("doc_id", "other_id", "shifts", "places", "text", "other_text").mapInArrow(extend, _COMPARED)


def _neighbours(places: DataFrame, key: str, seeking: DataFrame) -> DataFrame:
    """Pair each row of ``seeking`` with the first document that has its ``key`` in ``places``, that one with the last."""
    place = F.struct("doc_id", "at")
    ends = places.groupBy(key).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first.doc_id < last.doc_id")
    other = F.when(F.col("doc_id") == F.col("first.doc_id"), F.col("last")).otherwise(F.col("first"))
    met = seeking.join(ends, key).select("doc_id", "at", other.alias("other"))
    return met.groupBy("doc_id", F.col("other.doc_id").alias("other_id")).agg(  # bounded by the text's length
        F.collect_set(F.col("at") - F.col("other.at")).alias("shifts"), F.collect_set("at").alias("places"))


def repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Find passages of ``least_words`` words or more that another document repeats.

    Returns ``doc_id``, ``first_word``, ``n_words``, ``other_id`` and
    ``other_first_word``, one row per passage and the document it was compared
    with.  Documents without such a passage have no row; nor have null texts and
    rows without an id.  Rows that share an id never count as repeating each other.

    Any passage of that length holds a selected suffix near its start, whose
    prefix lies within the passage.  Suffixes with equal prefixes are neighbours
    in sorted order; each is compared with the first document among them (that
    one with the last), and the match is extended to both sides over the texts.
    That document may share the prefix but not ``least_words`` words.  So windows of
    ``least_words`` words around these suffixes that no match covers are grouped and
    compared in the same way: every repeated window lies in a passage returned.
    The number of comparisons grows with the documents, not with their pairs.
    """
    if least_words < GRAM + SPREAD:
        raise ValueError(f"least_words must be at least {GRAM + SPREAD}")
    work, prefix = Workspace(docs.sparkSession, "passages"), least_words - SPREAD + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).where("doc_id is not null and text is not null")

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sparse_suffixes(word_hashes(t.as_py()), prefix) for t in batch.column("text")]
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(at) for at, _ in found])
            at, keys = (np.concatenate([f[k] for f in found]) if found else np.zeros(0) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(at.astype(np.int32)), pa.array(keys.astype(np.uint64).view(np.int64))], names=["doc_id", "at", "prefix"])

    suffixes = work.save(texts.mapInArrow(select, "doc_id long, at int, prefix long"), "suffixes")
    met = work.save(_neighbours(suffixes, "prefix", suffixes), "neighbours")
    work.drop("suffixes")
    compared = work.save(_compare(met, texts, least_words), "compared")

    windows = compared.where("window is not null").select("doc_id", F.col("first_word").alias("at"), "window", "open")
    left = work.save(_neighbours(windows, "window", windows.where("open")).withColumn("places", F.array().cast("array<long>")), "left")
    ids = left.select("doc_id").unionByName(left.select(F.col("other_id").alias("doc_id"))).distinct()
    few = F.broadcast(ids) if ids.count() <= BROADCAST_DOCUMENTS else ids
    found = compared.where("window is null").unionByName(_compare(left, texts.join(few, "doc_id", "left_semi"), least_words))
    return found.select("doc_id", "first_word", "n_words", "other_id", "other_first_word").distinct()
