"""Spark session settings the reports rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every report assumes: UTC dates, ANSI arithmetic, runtime re-planning
# with skew-join splitting, and dynamic partition overwrite for period writes.
REQUIRED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "meterbook", conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the report settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**REQUIRED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_report_conf(spark)
    return spark


def apply_report_conf(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
