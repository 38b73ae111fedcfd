"""Column expressions shared by the operators.

Each helper returns a native Spark ``Column``, so it stays inside whole-stage
code generation and never leaves the JVM.
"""

from meterbook.functions.columns import (
    classify_deployment,
    decode_urlsafe_base64,
    epoch_millis_to_time,
    epoch_seconds_to_time,
    file_date,
    gib,
    header_value,
    in_period,
    is_number_text,
    lit_date,
    money_label,
    month_bounds,
    month_start,
    number_or_zero,
    period_label,
    report_file_name,
    report_scope,
    subject_date,
    sum_or_zero,
    time_to_epoch_seconds,
    total_bytes,
    utc_date,
    utc_midnight,
)

__all__ = [
    "classify_deployment",
    "decode_urlsafe_base64",
    "epoch_millis_to_time",
    "epoch_seconds_to_time",
    "file_date",
    "gib",
    "header_value",
    "in_period",
    "is_number_text",
    "lit_date",
    "money_label",
    "month_bounds",
    "month_start",
    "number_or_zero",
    "period_label",
    "report_file_name",
    "report_scope",
    "subject_date",
    "sum_or_zero",
    "time_to_epoch_seconds",
    "total_bytes",
    "utc_date",
    "utc_midnight",
]
