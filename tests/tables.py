"""Small hand-built tables for edge-case tests: give only the columns a test cares about.

Every row built with these helpers is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from meterbook import schemas
from meterbook.sources.tables import BILLING_SCHEMA, MAIL_SCHEMA, REPORT_HISTORY_SCHEMA

SCHEMAS = {
    "tenant": schemas.TENANT,
    "tenant_license": schemas.TENANT_LICENSE,
    "app_user": schemas.APP_USER,
    "app_consumption": schemas.APP_CONSUMPTION,
    "device": schemas.DEVICE,
    "cloud_resource": schemas.CLOUD_RESOURCE,
    "resource_stat": schemas.RESOURCE_STAT,
    "usage_report_row": schemas.USAGE_REPORT_ROW,
    "billing_line_item": BILLING_SCHEMA,
    "mail_message": MAIL_SCHEMA,
    "attachment_blob": schemas.ATTACHMENT_BLOB,
    "report_history": REPORT_HISTORY_SCHEMA,
}

T = 1751328000  # the default as_of, 2025-07-01 00:00 UTC
LOADED = dt.datetime(2025, 6, 5, 12, 0)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A table with the full schema; columns a row leaves out are null."""
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string(SCHEMAS[name])
    fields = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], schema)
