"""Language identification: each document as a mixture of languages.

A language is a distribution over hashed character trigrams.  For a document,
expectation-maximisation estimates which share of its trigrams each language
explains; a penalty per language then decides which of them it really holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 15
_WORD_CHARACTER = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """Whether a text holds a letter; signs such as superscript and Roman numbers are none."""
    return any(found[0].isalpha() for found in _WORD_CHARACTER.finditer(text))


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of letters and word ends in a whole text: bucket numbers and their counts."""
    code = np.frombuffer(f" {text} ".lower().encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    code = np.where((code < 128) & ((code < 97) | (code > 122)), 0, code)
    a, b, c = code[:-2], code[1:-1], code[2:]
    hashed = ((a * np.uint64(0x9E3779B1) ^ b * np.uint64(0x85EBCA77) ^ c * np.uint64(0xC2B2AE3D)) * np.uint64(0x27D4EB2F) >> np.uint64(17)) % np.uint64(BUCKETS)
    counts = np.bincount(hashed[b > 0].astype(np.int64), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found].astype(float)


@dataclass
class LanguageModel:
    """Trigram probabilities: one row per language of ``languages``."""

    languages: list[str]
    probabilities: np.ndarray

    def _shares(self, p: np.ndarray, n: np.ndarray, steps: int) -> tuple[np.ndarray, float]:
        """Mixture shares of the languages in ``p``, and the log-likelihood they reach."""
        shares = np.full(len(p), 1 / len(p))
        for _ in range(steps if len(p) > 1 else 0):
            joint = shares[:, None] * p
            new = (joint / joint.sum(0)) @ n / n.sum()
            done = np.abs(new - shares).max() < 1e-3
            shares = new
            if done:
                break
        return shares, float(np.log(shares @ p) @ n)

    def mixture(self, text: str | None, penalty: float = 6.0, steps: int = 25) -> list[tuple[str, float]]:
        """Languages of a text with their shares, largest first; none for a text without letters.

        Every language in the answer must raise the log-likelihood by
        ``penalty`` times the logarithm of the number of trigrams (neighbouring
        trigrams overlap, hence more than the usual half).
        """
        if not self.languages or not text or not has_letter(text):
            return []
        found, n = trigram_counts(text)
        if not len(found):
            return []
        p = self.probabilities[:, found]
        shares, _ = self._shares(p, n, steps)
        order = np.argsort(-shares, kind="stable")
        best, chosen = -np.inf, []
        for k in range(1, 1 + max(1, int((shares > 0.02).sum()))):
            part, likelihood = self._shares(p[order[:k]], n, steps)
            value = likelihood - penalty * k * np.log1p(n.sum())
            if value <= best:
                break
            best, chosen = value, [(self.languages[j], float(s)) for j, s in zip(order[:k], part, strict=True)]
        return sorted(chosen, key=lambda x: -x[1])


def fit_languages(docs: DataFrame, rows_per_language: int = 4_000) -> LanguageModel:
    """Learn trigram distributions from documents with a ``lang``.

    Per language at most ``rows_per_language`` documents are used, chosen by a
    hash of their id.  Rows whose text, lang or id is null are ignored.  Trigrams
    are counted on the executors; the driver gets one count per language and bucket.
    """
    ids = docs.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = ids.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= rows_per_language).select("doc_id", "lang").distinct()
    # The limit per language bounds the broadcast side.
    texts = docs.select("doc_id", "lang", "text").join(F.broadcast(ids), ["doc_id", "lang"]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                found, n = trigram_counts(text.as_py() or "")
                sums.setdefault(lang, np.zeros(BUCKETS))[found] += n
        for lang, n in sums.items():
            found = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int32()), pa.array(n[found])], names=["lang", "bucket", "n"])

    table = texts.mapInArrow(count, "lang string, bucket int, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    counts = np.full((len(languages), BUCKETS), 0.5)
    rows = np.array([languages.index(x) for x in table.column("lang").to_pylist()], dtype=int)
    np.add.at(counts, (rows, table.column("bucket").to_numpy()), table.column("n").to_numpy())
    return LanguageModel(languages, counts / counts.sum(1, keepdims=True))


def language_column(text: Column, model: LanguageModel) -> Column:
    """A text's main language, that language's share, and all its languages, as a struct.

    Only the text goes to a Python worker; the rest of its row stays in the JVM.
    """
    shared = SparkSession.active().sparkContext.broadcast((model.languages, model.probabilities))

    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = LanguageModel(*shared.value)
        for batch in texts:
            found = [known.mixture(text.as_py()) or [(UNKNOWN, 0.0)] for text in batch]
            yield pa.StructArray.from_arrays([
                pa.array([f[0][0] for f in found], pa.string()),
                pa.array([min(1.0, f[0][1]) for f in found], pa.float64()),
                pa.array([[x for x, _ in f] for f in found], pa.list_(pa.string())),
            ], ["lang_pred", "score", "languages"])

    # Spark would evaluate a deterministic function again for each filter on its result.
    return F.arrow_udf(find, "lang_pred string, score double, languages array<string>").asNondeterministic()(text)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every document, its main language, that language's share, and all its languages.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no
    letter, or where the model has learned no language.  Only the text decides.
    Repeated rows stay; very long texts are read whole.
    """
    return docs.select(*keep, language_column(F.col("text"), model).alias("_found")).select(*keep, "_found.*")
