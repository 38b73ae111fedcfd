"""Keep, per deployment and month start, the landed report nearest the month start
while the mailbox streams in.

The landed table is the state: one row per (deployment, anchor) holding the
chosen message, its ranking (day distance, receipt time, id) and its report.
Each micro-batch ranks its own report mails, compares them with the stored
choice of the same (deployment, anchor), and rewrites only the partitions
whose choice changed, so a replaced choice overwrites its landed report.
Choosing the best of (stored, new) is idempotent, so a replayed batch or a
restart from the checkpoint lands nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbook.config import MAIL_RULES, MailRules
from meterbook.functions.columns import report_file_name, utc_date
from meterbook.operators import mail
from meterbook.sources.sinks import path_exists, read_partitioned, rewrite_partitions
from meterbook.sources.tables import MAIL_SCHEMA

STATE_SCHEMA = (
    "message_id string, subject_date date, day_distance int, received_at timestamp, period date, "
    "report_date date, file_name string, content binary, has_part boolean, deployment string, anchor date"
)
KEY = ["deployment", "anchor"]


def batch_choices(messages: DataFrame, blobs: DataFrame, rules: MailRules = MAIL_RULES) -> DataFrame:
    """The best report mail of this batch per (deployment, anchor), with its landed report."""
    ranked = mail.ranked_candidates(mail.report_candidates(messages, rules), rules)
    best = Window.partitionBy(*KEY).orderBy(*mail.choice_order())
    chosen = ranked.withColumn("_rank", F.row_number().over(best)).filter(F.col("_rank") == 1).drop("_rank")
    parts = mail.attachment_parts(messages.join(chosen.select(F.col("message_id").alias("id")), "id", "left_semi"))
    resolved = mail.resolve_attachments(mail.last_named_part(parts), blobs).select("message_id", "content", F.lit(True).alias("has_part"))
    report_date = utc_date("received_at")
    return chosen.join(resolved, "message_id", "left").select(
        "message_id",
        "subject_date",
        "day_distance",
        "received_at",
        F.add_months("anchor", -1).alias("period"),
        report_date.alias("report_date"),
        report_file_name(F.col("deployment"), report_date).alias("file_name"),
        "content",
        F.coalesce("has_part", F.lit(False)).alias("has_part"),
        "deployment",
        "anchor",
    )


def apply_batch(spark: SparkSession, messages: DataFrame, blobs: DataFrame, state_path: str, rules: MailRules = MAIL_RULES) -> None:
    """Merge one batch's choices into the landed table, rewriting only changed (deployment, anchor)."""
    new = batch_choices(messages, blobs, rules).withColumn("_new", F.lit(True))
    if path_exists(spark, state_path):
        stored = read_partitioned(spark, state_path, STATE_SCHEMA).join(new.select(*KEY), KEY, "left_semi")
        both = stored.withColumn("_new", F.lit(False)).unionByName(new)
    else:
        both = new
    best = Window.partitionBy(*KEY).orderBy(*mail.choice_order())
    winners = both.withColumn("_rank", F.row_number().over(best)).filter((F.col("_rank") == 1) & F.col("_new"))
    rewrite_partitions(spark, winners.drop("_rank", "_new"), state_path, KEY)


def start(spark: SparkSession, source_dir: str, blobs: DataFrame, state_path: str, checkpoint: str, files_per_batch: int = 1000, rules: MailRules = MAIL_RULES):
    """Start the stream over exported mailbox files arriving in ``source_dir``."""
    messages = spark.readStream.schema(MAIL_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    return (
        messages.writeStream.foreachBatch(lambda df, _batch_id: apply_batch(df.sparkSession, df, blobs, state_path, rules))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_landed(spark: SparkSession, state_path: str) -> DataFrame:
    """The landed reports: one row per (deployment, anchor) whose chosen message has a named part."""
    return (
        read_partitioned(spark, state_path, STATE_SCHEMA)
        .filter("has_part")
        .select("deployment", "anchor", "period", "message_id", "report_date", "file_name", "content")
    )

