"""Writes: period partitions that a rerun replaces, and the shared work folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint directory.

    On a cluster a session without ``spark.checkpoint.dir`` (or a SparkContext
    checkpoint dir) is refused, since a machine-local folder is not shared;
    only a local-mode session without one gets a fresh folder for the run.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running writing jobs")
        # A single-machine session without a shared folder: use a fresh folder of this run.
        import tempfile

        root = tempfile.mkdtemp(prefix="meterbook-run-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        # DataFrame.checkpoint() uses the SparkContext's folder; point it at the same place.
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Write ``df`` so each partition it holds replaces the stored one and others stay.

    Dynamic partition overwrite makes a rerun of a period replace only that
    period, so repeating a run changes nothing.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Read back a partitioned table with its declared schema (no type inference)."""
    return spark.read.schema(schema).format(fmt).load(path)


def file_system(spark: SparkSession, path: str):
    """A path and its file system, which may be local or remote."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = file_system(spark, path)
    return fs.exists(p)


def rewrite_partitions(
    spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str], finish: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Replace partitions of a table with rows computed from that same table.

    ``df`` may read the partitions it replaces, so it is first written once to
    a staging folder next to the table (computed a single time, lineage cut),
    and the table partitions are then overwritten from the staged copy.  The
    staging folder is created by this call and removed by it.  ``finish`` may add rows
    that depend on the staged ones, which are then not computed again.
    """
    import uuid

    staging = f"{path.rstrip('/')}_staging/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    try:
        # No repartition by the partition columns: one large month would then
        # be written by a single task.  Each task writes its own files.
        staged = spark.read.schema(df.schema).parquet(staging)
        write_partitions(finish(staged) if finish else staged, path, partition_by)
    finally:
        p, fs = file_system(spark, staging)
        fs.delete(p, True)


class staged:
    """Context manager: write ``df`` once to a fresh folder beside ``near_path`` and read it back.

    Several parts of one plan can then read the same materialised rows
    instead of each recomputing them from the source; the folder is created
    here and removed on exit.
    """

    def __init__(self, spark: SparkSession, df: DataFrame, near_path: str):
        import uuid

        self.spark, self.df = spark, df
        self.path = f"{near_path.rstrip('/')}_staging/{uuid.uuid4().hex}"

    def __enter__(self) -> DataFrame:
        self.df.write.mode("errorifexists").parquet(self.path)
        return self.spark.read.schema(self.df.schema).parquet(self.path)

    def __exit__(self, *exc) -> None:
        p, fs = file_system(self.spark, self.path)
        fs.delete(p, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the checkpoint folder.

    The rows are cached while the checkpoint is written, so the input is read
    once; later readers use the checkpoint files, which survive executor loss.
    """
    work_root(df.sparkSession)
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
