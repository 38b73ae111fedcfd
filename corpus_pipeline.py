"""The corpus pipeline: from raw documents to even shards of a clean, balanced mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm.decontamination import benchmark_passages
from meterbook.llm.language import UNKNOWN, fit_languages, language_column
from meterbook.llm.mixing import Mixture
from meterbook.llm.near_duplicates import near_duplicates
from meterbook.llm.sharding import shard_documents
from meterbook.llm.workspace import Workspace


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language and set ``lang`` to it; null texts and those without letters go.

    If no document names a language, there is nothing to learn and all stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    found = docs.withColumn("lang", language_column(F.col("text"), model)["lang_pred"])
    return found.where(F.col("lang") != UNKNOWN)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles, similarity 0.8."""
    kept = near_duplicates(docs, width=5).where("kept").select("doc_id").distinct()
    known = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return known.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold benchmark items."""
    leaks = benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def balanced(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights: texts are repeated, cut or left out as the mix takes them."""
    return Mixture(docs).texts()


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in 40 shards of near equal size; ``document`` holds the columns of each."""
    return shard_documents(docs.select("doc_id", "text", F.struct("*").alias("document")), 40, carry=["document"])


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("mixing", balanced),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each writes its result, which the next one reads."""
    work = Workspace(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
