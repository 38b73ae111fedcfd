"""Scalar column functions: number parsing, dates, names and labels."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterbook.config import GIB, MAIL_RULES

MEASURE_TYPE = "decimal(28,6)"
SUM_TYPE = "decimal(38,6)"


def lit_date(value: dt.date | str) -> Column:
    """A DATE literal from a ``date`` or an ISO string."""
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


# An ASCII decimal number in plain or scientific notation, with surrounding white space.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _parsed(c: Column) -> Column:
    # The pattern keeps out what a decimal cast would also accept but is not a
    # plain number here (non-ASCII digits); the cast rounds half up to 6 places
    # and yields null when the value does not fit.
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast(MEASURE_TYPE))


def number_or_zero(c: Column | str) -> Column:
    """Report text as a decimal; blanks, junk, ``NaN``, ``inf`` and ``1,200`` become 0.

    Surrounding white space is ignored and plain or scientific notation is
    accepted.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(_parsed(c), F.lit(0).cast(MEASURE_TYPE))


def is_number_text(c: Column | str) -> Column:
    """True when the text parses as a number under ``number_or_zero``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(_parsed(c).isNotNull(), F.lit(False))


def gib(byte_sum: Column) -> Column:
    """A byte total in GiB, divided once."""
    return byte_sum.cast("double") / F.lit(float(GIB))


def total_bytes(c: Column | str) -> Column:
    """Sum of a byte column where nulls add 0; 0 over no rows."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0).cast("bigint"))


def sum_or_zero(c: Column, dtype: str = SUM_TYPE) -> Column:
    """Sum that is 0, not null, over no rows or all-null input."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c.cast("date"), "month")


def file_date(name: Column | str) -> Column:
    """The ``YYYY-MM-DD`` after an ``_`` that ends a name before a final ``.csv``; else null."""
    name = F.col(name) if isinstance(name, str) else name
    text = F.regexp_extract(name, r"_(\d{4}-\d{2}-\d{2})\.csv$", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def report_scope(name: Column | str, markers: Sequence[str]) -> Column:
    """True when the lower-cased file name contains any of the markers."""
    name = F.col(name) if isinstance(name, str) else name
    lowered = F.lower(name)
    out = F.lit(False)
    for m in markers:
        out = out | lowered.contains(m.lower())
    return out


def header_value(headers: Column | str, name: str) -> Column:
    """Value of the first header named exactly ``name``; '' when there is none."""
    headers = F.col(headers) if isinstance(headers, str) else headers
    hit = F.filter(headers, lambda h: h["name"] == F.lit(name))
    return F.coalesce(F.get(hit, 0)["value"], F.lit(""))


def subject_date(subject: Column | str) -> Column:
    """The date after the last ``' on '`` of a subject, such as ``3 Mar 2025``; else null."""
    subject = F.col(subject) if isinstance(subject, str) else subject
    tail = F.substring_index(subject, " on ", -1)
    return F.when(subject.contains(" on "), F.try_to_date(tail, "d MMM yyyy"))


def classify_deployment(subject: Column | str, rules=MAIL_RULES) -> Column:
    """Deployment of a report mail from ordered subject markers, else the default."""
    subject = F.col(subject) if isinstance(subject, str) else subject
    out = None
    for marker, deployment in rules.markers:
        cond = subject.contains(marker)
        out = F.when(cond, F.lit(deployment)) if out is None else out.when(cond, F.lit(deployment))
    return out.otherwise(F.lit(rules.default_deployment))


def decode_urlsafe_base64(c: Column | str) -> Column:
    """Bytes of URL-safe base64 text; null when it does not decode."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_binary(F.translate(c, "-_", "+/"), F.lit("base64"))


def epoch_millis_to_time(c: Column | str) -> Column:
    """A timestamp from epoch-millisecond text; null when the text is not a number."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_millis(c.try_cast("bigint"))


def period_label(d: Column | str, style: str = "month") -> Column:
    """Labels a period: ``month`` = MM/yyyy, ``day`` = MM/dd/yyyy, ``name`` = MMMM-yyyy."""
    d = F.col(d) if isinstance(d, str) else d
    pattern = {"month": "MM/yyyy", "day": "MM/dd/yyyy", "name": "MMMM-yyyy"}[style]
    return F.date_format(d, pattern)


def report_file_name(deployment: Column | str, report_date: Column | str) -> Column:
    """``<deployment>_Complete_Report_<YYYY-MM-DD>.csv``."""
    deployment = F.col(deployment) if isinstance(deployment, str) else deployment
    report_date = F.col(report_date) if isinstance(report_date, str) else report_date
    return F.concat(deployment, F.lit("_Complete_Report_"), F.date_format(report_date, "yyyy-MM-dd"), F.lit(".csv"))


def money_label(c: Column | str) -> Column:
    """Dollars to two places (exact decimal, half up), for display only."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit("$"), F.round(c.cast("decimal(38,6)"), 2).cast("decimal(38,2)").cast("string"))


def epoch_seconds_to_time(c: Column | str) -> Column:
    """A timestamp from epoch seconds."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_seconds(c)


def time_to_epoch_seconds(c: Column | str) -> Column:
    """Epoch seconds of a timestamp (comparable with raw expiry columns)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.unix_seconds(c)


def month_bounds(as_of: Column | str, window_days: int = 7) -> Column:
    """The run's month boundaries from a date: this month's first day, last month's first and
    last day, and the window of ``window_days`` either side of this month's first day.

    Returns a struct (this_month, last_month, last_month_end, window_start, window_end).
    """
    as_of = F.col(as_of) if isinstance(as_of, str) else as_of
    this_month = F.trunc(as_of.cast("date"), "month")
    last_month = F.add_months(this_month, -1)
    return F.struct(
        this_month.alias("this_month"),
        last_month.alias("last_month"),
        F.last_day(last_month).alias("last_month_end"),
        F.date_sub(this_month, window_days).alias("window_start"),
        F.date_add(this_month, window_days).alias("window_end"),
    )


def in_period(c: Column | str, start: Column, end: Column) -> Column:
    """``start <= c < end``: a half-open billing window such as [first of last month, first of this month)."""
    c = F.col(c) if isinstance(c, str) else c
    return (c >= start) & (c < end)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_midnight(d: Column | str) -> Column:
    """The instant 00:00 UTC of a date, whatever the session time zone."""
    d = F.col(d) if isinstance(d, str) else d
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * F.lit(86400))
