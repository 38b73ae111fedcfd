"""Folders of usage-report CSV files, whose columns come in differing order."""

from __future__ import annotations

import csv
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.config import REPORT_HEADERS
from meterbook.operators.usage import ingest
from meterbook.sources.sinks import file_system, read_partitioned, write_partitions

#: The column that each header of a report file lands in.
HEADERS: dict[str, str] = {"customer_id": "customer_id", **{header: name for name, header in REPORT_HEADERS}, "region": "region"}

USAGE_SCHEMA = (
    "report_date date, customer_id string, customer_name string, region string, state string, kind string, licensed_users decimal(28,6), "
    "active_users decimal(28,6), storage_used_gb decimal(28,6), s3_usage_gb decimal(28,6), file_name string"
)


def file_headers(spark: SparkSession, folder: str) -> dict[str, tuple[str, ...]]:
    """The header of each CSV file in a folder: one line a file is read here, whatever the files' size."""
    jvm = spark.sparkContext._jvm
    path, fs = file_system(spark, folder)
    found = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(status.getPath()), "UTF-8"))
            try:
                header = lines.readLine()
            finally:
                lines.close()
            if header:
                found[status.getPath().toString()] = tuple(next(csv.reader([header.lstrip("﻿")])))
    return found


def read_usage_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Usage-report CSV files as rows of text, with the name of their file; an empty field is null.

    Spark's CSV reader maps columns by position for all files of a read, so files are
    grouped by header, and each group is read with its own one.  A record may hold line
    breaks, so a file is read by one task, record by record and never whole.  A column that
    a file lacks is null; other columns are ignored.  Repeated records stay.  Line breaks
    within a field stay as they are, unless the file's own lines end with ``\\r\\n``: then
    they are read as ``\\n``.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in file_headers(spark, folder).items():
        # Brackets and the like in a file's name are no patterns.
        groups.setdefault(header, []).append(re.sub(r"([\[\]{}*?\\])", r"\\\1", path))
    reader = spark.read.options(header=True, multiLine=True, quote='"', escape='"', enforceSchema=True)
    parts = []
    for header, paths in sorted(groups.items()):
        places = {HEADERS[h]: f"c{k}" for k, h in enumerate(header) if h in HEADERS}
        rows = reader.schema(", ".join(f"c{k} string" for k in range(len(header)))).csv(paths)
        fields = [F.nullif(F.col(places[c]), F.lit("")) if c in places else F.lit(None).cast("string") for c in HEADERS.values()]
        # The name comes as a part of an address, where a plus sign stands for itself.
        name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
        parts.append(rows.select(name.alias("file_name"), *[f.alias(c) for f, c in zip(fields, HEADERS.values())]))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in ("file_name", *HEADERS.values())))
    return reduce(DataFrame.unionByName, parts)


def load_usage_reports(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Load a folder of report files into the usage table at ``path`` and return the loaded rows.

    The table has a partition for each file, so loading a file again replaces its rows.
    """
    rows = read_usage_reports(spark, folder)
    typed = ingest(rows, ["customer_name", "region"]).select(*[c.split(" ")[0] for c in USAGE_SCHEMA.split(", ")])
    write_partitions(typed, path, ["file_name"])
    names = [file.rsplit("/", 1)[-1] for file in file_headers(spark, folder)]
    order = ["file_name", *typed.columns[:-1]]
    return read_partitioned(spark, path, USAGE_SCHEMA).filter(F.col("file_name").isin(names)).select(*order)
