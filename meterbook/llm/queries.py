"""Corpus jobs: each takes a session and a folder of ``<table>.parquet`` datasets and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meterbook.llm import licences
from meterbook.llm import repeated_passages as passages
from meterbook.llm.decontamination import benchmark_passages
from meterbook.llm.embeddings import similar_embeddings
from meterbook.llm.language import fit_languages, identify_languages
from meterbook.llm.mixing import Mixture
from meterbook.llm.near_duplicates import near_duplicates
from meterbook.llm.quality import fit_quality, score_quality
from meterbook.llm.sharding import shard_documents
from meterbook.llm.token_alignment import alignment_weights, read_tokenizers
from meterbook.llm.warc import payload_digest, read_archives, write_archives
from meterbook.llm.workspace import Workspace


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(parts: int, which: int):
    """Whether a document's fold, a checksum of its id, is the one kept from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == which, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labels of three folds in four.

    A score of 0.7 or more predicts good quality.
    """
    docs = _table(spark, folder, "documents")
    model = fit_quality(docs, _table(spark, folder, "labels").where(~_held_out(4, 2)))
    scored = score_quality(docs, model, ["doc_id"])
    return scored.select("doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The languages of every document, learned from the languages given in two folds of three."""
    docs = _table(spark, folder, "documents")
    found = identify_languages(docs, fit_languages(docs.where(~_held_out(3, 1))), ["doc_id"])
    return found.select("doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score", "languages")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal size."""
    return shard_documents(_table(spark, folder, "documents"), 40)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources to their target weights takes."""
    return Mixture(_table(spark, folder, "documents")).taken()


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: four fifths of all two-word shingles in common."""
    return near_duplicates(_table(spark, folder, "documents"), width=2)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and report each page's record and payload."""
    path = Workspace(spark, "archives").path("warc")
    write_archives(_table(spark, folder, "pages"), path)
    records = read_archives(spark, path)
    digest = F.udf(lambda b: None if b is None else payload_digest(b), StringType(), useArrow=True)
    page = lambda c: F.split_part(c, F.lit(":"), F.lit(3)).try_cast("long")
    response = F.col("record_type") == "response"
    return records.select(
        page(F.col("record_id")).alias("page_id"),
        F.when(response, F.length("payload")).otherwise(F.col("http_length")).cast("long").alias("payload_bytes"),
        F.when(response, digest("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page(F.col("refers_to")).alias("refers_to"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return similar_embeddings(_table(spark, folder, "embeddings"), 0.9)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item found."""
    return benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that occur in several documents."""
    return passages.repeated_passages(_table(spark, folder, "documents"), 50)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents, by family."""
    docs = _table(spark, folder, "documents")
    return licences.licence_notices(docs, licences.fit_licences(docs))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers align in every document, and how common its links are."""
    return alignment_weights(_table(spark, folder, "documents"), read_tokenizers())
