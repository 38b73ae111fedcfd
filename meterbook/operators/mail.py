"""Weekly report mails: candidates near a month start, the nearest one, its
attachments, the landed report and its CSV rows.

The mailbox is an exported table of messages; attachments stored apart from
their message are a second table.  Everything stays columnar: headers and
parts are arrays read with higher-order functions, and landed CSV text is
split into records with built-in string functions (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.config import MAIL_RULES, REPORT_HEADERS, MailRules
from meterbook.functions.columns import (
    classify_deployment,
    decode_urlsafe_base64,
    epoch_millis_to_time,
    header_value,
    report_file_name,
    subject_date,
    utc_date,
    utc_midnight,
)

_DAY = 86400


def _anchors_near(received: Column, days: int) -> Column:
    """Month starts A with ``received`` in [A - days, A + days): at most two candidates."""
    this_month = F.trunc(utc_date(received), "month")
    candidates = F.array(this_month, F.add_months(this_month, 1))

    def near(a: Column) -> Column:
        start = F.unix_seconds(utc_midnight(a))
        return (F.unix_seconds(received) >= start - days * _DAY) & (F.unix_seconds(received) < start + days * _DAY)

    return F.filter(candidates, near)


def report_candidates(messages: DataFrame, rules: MailRules = MAIL_RULES) -> DataFrame:
    """Report mails received within a week of a month start, with deployment and subject date."""
    subject = header_value(F.col("payload.headers"), "Subject")
    has_phrase = F.lit(False)
    for phrase in rules.phrases:
        has_phrase = has_phrase | subject.contains(phrase)
    base = messages.select(
        F.col("id").alias("message_id"),
        subject.alias("subject"),
        epoch_millis_to_time("internal_date").alias("received_at"),
    ).filter(has_phrase & F.col("received_at").isNotNull())
    return base.select(
        "message_id",
        F.explode(_anchors_near(F.col("received_at"), rules.window_days)).alias("anchor"),
        "subject",
        "received_at",
        classify_deployment("subject", rules).alias("deployment"),
        subject_date("subject").alias("subject_date"),
    )


def ranked_candidates(candidates: DataFrame, rules: MailRules = MAIL_RULES) -> DataFrame:
    """Candidates with a parsable subject date at most ``max_distance_days`` from the anchor."""
    return (
        candidates.filter(F.col("subject_date").isNotNull())
        .withColumn("day_distance", F.abs(F.datediff("subject_date", "anchor")).cast("int"))
        .filter(F.col("day_distance") <= rules.max_distance_days)
    )


def choice_order() -> list[Column]:
    """Nearest subject date first, then the later receipt, then the smaller message id."""
    return [F.col("day_distance").asc(), F.col("received_at").desc(), F.col("message_id").asc()]


def nearest_report(messages: DataFrame, rules: MailRules = MAIL_RULES) -> DataFrame:
    """Per deployment and month start, the report mail whose subject date is nearest."""
    ranked = ranked_candidates(report_candidates(messages, rules), rules)
    best = Window.partitionBy("deployment", "anchor").orderBy(*choice_order())
    return (
        ranked.withColumn("_rank", F.row_number().over(best))
        .filter(F.col("_rank") == 1)
        .select(
            "deployment",
            "anchor",
            "message_id",
            "subject_date",
            "day_distance",
            "received_at",
            F.add_months("anchor", -1).alias("period"),
        )
    )


def attachment_parts(messages: DataFrame) -> DataFrame:
    """Every top-level part with a non-empty file name: (message_id, part_index, filename, attachment_id, data)."""
    parts = messages.select(F.col("id").alias("message_id"), F.posexplode("payload.parts").alias("part_index", "part"))
    return parts.filter(F.col("part.filename").isNotNull() & (F.col("part.filename") != F.lit(""))).select(
        "message_id",
        F.col("part_index").cast("int"),
        F.col("part.filename").alias("filename"),
        F.col("part.body.attachment_id").alias("attachment_id"),
        F.col("part.body.data").alias("data"),
    )


def resolve_attachments(parts: DataFrame, blobs: DataFrame) -> DataFrame:
    """Decode each part's inline data, or else its separately stored blob; null when neither decodes."""
    stored = blobs.select("message_id", "attachment_id", F.col("data").alias("stored")).dropDuplicates(
        ["message_id", "attachment_id"]
    )
    return parts.join(stored, ["message_id", "attachment_id"], "left").select(
        "message_id",
        "part_index",
        "filename",
        "attachment_id",
        decode_urlsafe_base64(F.coalesce(F.col("data"), F.col("stored"))).alias("content"),
    )


def mail_attachments(messages: DataFrame, blobs: DataFrame) -> DataFrame:
    return resolve_attachments(attachment_parts(messages), blobs)


def last_named_part(parts: DataFrame) -> DataFrame:
    """Each message's named part with the highest position: a later part overwrites an earlier one."""
    latest = Window.partitionBy("message_id").orderBy(F.col("part_index").desc())
    return parts.withColumn("_rank", F.row_number().over(latest)).filter(F.col("_rank") == 1).drop("_rank")


def land_reports(messages: DataFrame, blobs: DataFrame, rules: MailRules = MAIL_RULES) -> DataFrame:
    """One report per deployment and month start: the chosen mail's last named part, named by receipt date.

    The messages are chosen by their headers first.  There is at most one for each deployment
    and month start, so their ids are a short list, which then filters the scans of the
    mailbox and of the stored attachments: no other attachment's data is read or shuffled.
    """
    ids = [r["message_id"] for r in nearest_report(messages, rules).select("message_id").distinct().collect()]
    # Each choice stays the nearest one among the chosen messages alone.
    messages, blobs = messages.filter(F.col("id").isin(ids)), blobs.filter(F.col("message_id").isin(ids))
    chosen = nearest_report(messages, rules)
    resolved = resolve_attachments(last_named_part(attachment_parts(messages)), blobs)
    report_date = utc_date("received_at")
    return chosen.join(resolved, "message_id").select(
        "deployment",
        "anchor",
        "period",
        "message_id",
        report_date.alias("report_date"),
        report_file_name(F.col("deployment"), report_date).alias("file_name"),
        "content",
    )


_RECORD = "\u001e"
_FIELD = "\u001f"


def csv_records(text: Column) -> Column:
    """Split CSV text into records of fields, honouring double-quote quoting.

    Splitting on '"' alternates outside and inside quoted runs.  Outside runs
    turn line ends into record marks and commas into field marks; inside runs
    stay literal; an empty outside run between two inside runs is an escaped
    quote.  Linear in the text length and entirely built-in.
    """
    runs = F.split(text, '"', -1)
    n = F.size(runs)

    def mark(run: Column, i: Column) -> Column:
        outside = F.replace(F.replace(F.replace(run, F.lit("\r\n"), F.lit(_RECORD)), F.lit("\n"), F.lit(_RECORD)), F.lit(","), F.lit(_FIELD))
        return (
            F.when(i % 2 == 1, run)
            .when((run == F.lit("")) & (i > 0) & (i < n - 1), F.lit('"'))
            .otherwise(outside)
        )

    marked = F.array_join(F.transform(runs, mark), "")
    return F.transform(F.split(marked, _RECORD, -1), lambda r: F.split(r, _FIELD, -1))


def parse_reports(landed: DataFrame) -> DataFrame:
    """Rows of landed report CSVs, fields mapped by header name (missing header gives null).

    The first record is the header; an empty last line is ignored; repeated
    records stay.
    """
    records = landed.filter(F.col("content").isNotNull()).select(
        "deployment", "anchor", "file_name", csv_records(F.decode("content", "UTF-8")).alias("records")
    )
    exploded = records.select(
        "deployment",
        "anchor",
        "file_name",
        F.get(F.col("records"), 0).alias("header"),
        F.size("records").alias("n"),
        F.posexplode("records").alias("pos", "fields"),
    ).filter(
        (F.col("pos") > 0)
        & ~((F.col("pos") == F.col("n") - 1) & (F.size("fields") == 1) & (F.get(F.col("fields"), 0) == F.lit("")))
    )
    cols = []
    for name, header in REPORT_HEADERS:
        idx = F.array_position(F.col("header"), F.lit(header))
        cols.append(F.when(idx > 0, F.coalesce(F.try_element_at(F.col("fields"), idx.cast("int")), F.lit(""))).alias(name))
    return exploded.select("deployment", "anchor", "file_name", *cols)
