"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from meterbook.sources.sinks import work_root


class Workspace:
    """A fresh folder below ``spark.checkpoint.dir`` for the tables of one run.

    A saved table is computed once, cuts the lineage and outlives executors.
    Tables that nothing reads any more are removed with :meth:`drop`; those
    that a returned DataFrame still reads stay in the folder.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = f"{work_root(spark)}/meterbook-corpus/{purpose}-{uuid.uuid4().hex}"
        self._made: dict[str, str] = {}

    def path(self, name: str) -> str:
        """A new path for the table ``name``, remembered as made by this run."""
        self._made[name] = f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"
        return self._made[name]

    def save(self, df: DataFrame, name: str, **options: int | str) -> DataFrame:
        """Write ``df`` as Parquet with the writer's ``options`` and return it read back."""
        path = self.path(name)
        df.write.options(**options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this workspace wrote."""
        for name in names:
            where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._made.pop(name))
            where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)
