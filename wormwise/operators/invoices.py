"""Carrier invoices: typing, whole-file rejects, matching and upload audits.

Uploads are processed in ``uploaded_at`` order (``file_id`` breaks ties). A
file is stored whole or not at all. After a file is stored, the still-unlinked
lines of its invoice number (the number on its first record) are linked to
stored shipments with exactly the same tracking number; links are never
removed. Because the shipments side is fixed for a run, the whole upload
history collapses to one rule per line: a matchable line is linked by the
first upload, at or after its own, whose step covers its invoice number.
That rule is evaluated on one row per (file, invoice number), never per line
pair, so it stays small at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wormwise.functions.columns import invoice_date, lenient_decimal
from wormwise.sources.invoice_csv import records
from wormwise.storage import materialize

MONEY_FIELDS = (
    "published_charge", "incentive_credit", "original_billed_total", "fuel_surcharge",
    "residential_surcharge", "large_package_surcharge", "das_extended", "additional_handling",
    "adjustment_amount", "final_billed_total",
)
TEXT_FIELDS_HEAD = ("service", "zone", "receiver_zip")
TEXT_FIELDS_TAIL = ("receiver_name", "receiver_company", "receiver_city", "receiver_state")

# Shipper accounts: invoice-number marker and tracking-number prefix per account,
# checked in this order (the next-day account first).
ACCOUNT_RULES = (("nda", "9R2K58", "1Z9R2K58"), ("ground", "4W7E31", "1Z4W7E31"))

LINE_COLUMNS = (
    "file_id", "line_no", "tracking_number", "invoice_number", "invoice_date", "ups_account_type",
    "pickup_date", "service", "zone", "receiver_zip", "customer_weight", "billed_weight",
    "entered_dimensions", "audited_dimensions", *MONEY_FIELDS, "receiver_name", "receiver_company",
    "receiver_city", "receiver_state",
)


def account_from_invoice(invoice_number):
    """Account from an invoice number: marker substring, case-insensitive."""
    up = F.upper(invoice_number)
    expr = F.lit(None).cast("string")
    for account, marker, _ in reversed(ACCOUNT_RULES):
        expr = F.when(up.contains(marker), F.lit(account)).otherwise(expr)
    return expr


def file_verdicts(recs: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per file: record counts, first-record values and reject reason.

    Partial aggregation per file runs map-side, so a very large file does not
    land in one task.
    """
    files = lines.groupBy("file_id").agg(
        F.first("file_name").alias("file_name"), F.min("uploaded_at").alias("uploaded_at")
    )
    per_file = recs.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("tracking_number").isNull()).alias("bad_records"),
        F.min_by(F.struct("invoice_number", "invoice_date", "invoice_total"), F.col("line_no")).alias("first"),
    )
    out = files.join(per_file, "file_id", "left").select(
        "file_id", "file_name", "uploaded_at",
        F.coalesce("records", F.lit(0)).cast("int").alias("records"),
        F.coalesce("bad_records", F.lit(0)).cast("int").alias("bad_records"),
        F.col("first.invoice_number").alias("first_invoice_number"),
        F.col("first.invoice_date").alias("first_invoice_date"),
        F.col("first.invoice_total").alias("first_invoice_total"),
    )
    reason = (
        F.when(F.col("bad_records") > 0, F.lit("empty_tracking_number"))
        .when(F.col("records") == 0, F.lit("no_records"))
    )
    return out.withColumn("reason", reason)


def file_rejects(lines: DataFrame) -> DataFrame:
    """Files refused whole: no records, or a record with an empty tracking number."""
    verdicts = file_verdicts(records(lines), lines)
    return verdicts.filter(F.col("reason").isNotNull()).select(
        "file_id", "file_name", "reason", "bad_records"
    )


def type_lines(recs: DataFrame, accepted: DataFrame) -> DataFrame:
    """Typed invoice lines of accepted files (``accepted``: file_id, first_invoice_number)."""
    typed = recs.join(accepted.select("file_id", "first_invoice_number"), "file_id")
    cols = [
        F.col("file_id"), F.col("line_no").cast("int").alias("line_no"),
        F.col("tracking_number"), F.col("invoice_number"),
        invoice_date(F.col("invoice_date")).alias("invoice_date"),
        account_from_invoice(F.col("first_invoice_number")).alias("ups_account_type"),
        invoice_date(F.col("pickup_date")).alias("pickup_date"),
        *[F.col(c) for c in TEXT_FIELDS_HEAD],
        lenient_decimal(F.col("customer_weight"), 8, 2).alias("customer_weight"),
        lenient_decimal(F.col("billed_weight"), 8, 2).alias("billed_weight"),
        F.col("entered_dimensions"), F.col("audited_dimensions"),
        *[lenient_decimal(F.col(c), 10, 2).alias(c) for c in MONEY_FIELDS],
        *[F.col(c) for c in TEXT_FIELDS_TAIL],
    ]
    return typed.select(*cols)


def invoice_lines(lines: DataFrame, shipments: DataFrame | None = None) -> DataFrame:
    """Typed lines of every accepted file, one row per (file_id, line_no).

    With ``shipments`` only the lines of their tracking numbers are typed, and
    nothing is copied: the rest of the text is read just to judge its files.
    """
    recs = records(lines)
    if shipments is None:
        recs = materialize(recs)
    accepted = file_verdicts(recs, lines).filter(F.col("reason").isNull())
    if shipments is not None:
        recs = recs.join(shipments.select("tracking_number"), "tracking_number", "left_semi")
    return type_lines(recs, accepted)


def stored_line_count(lines: DataFrame) -> DataFrame:
    """One row: the number of lines in accepted files, without typing them."""
    accepted = file_verdicts(records(lines), lines).filter(F.col("reason").isNull())
    return accepted.agg(F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("n"))


def _in_upload_order(files: DataFrame) -> DataFrame:
    """Accepted files with ``upload``, which sorts them by time and then id, and its ``day``."""
    return files.withColumn("upload", F.struct("uploaded_at", "file_id")).withColumn("day", F.to_date("uploaded_at"))


def _by_day(days: DataFrame) -> DataFrame:
    """One row with the list of a small table that has one row per day."""
    return days.agg(F.collect_list(F.struct(*days.columns)).alias("days"))


def _next_full_step(files: DataFrame) -> DataFrame:
    """Per upload the first one from it on that covers all invoices.

    Two levels keep every window within one day: the rest of the upload's own
    day, then the first such upload of each later day.
    """
    full = F.when(F.col("first_invoice_number").isNull(), F.col("upload"))
    rest = Window.partitionBy("day").orderBy("upload").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    days = _by_day(files.groupBy("day").agg(F.min(full).alias("first")).filter(F.col("first").isNotNull()))
    later = F.array_min(F.transform(F.filter("days", lambda d: d["day"] > F.col("day")), lambda d: d["first"]))
    own = files.select("upload", "day", F.min(full).over(rest).alias("own"))
    return own.crossJoin(days).select("upload", F.coalesce("own", later).alias("next_full"))


def link_plan(lines: DataFrame, shipments: DataFrame):
    """Decide, for every accepted line, whether and by which upload it is linked.

    Returns (typed lines with ``matchable``, ``upload`` and ``link``, accepted
    files). ``link`` is the upload whose step links the line, NULL if none
    does. A step whose invoice number is NULL covers every invoice.
    """
    recs = materialize(records(lines))
    verdicts = file_verdicts(recs, lines)
    accepted = materialize(_in_upload_order(verdicts.filter(F.col("reason").isNull())))
    typed = type_lines(recs, accepted)
    known = shipments.select(F.col("tracking_number").alias("_tn")).distinct()
    typed = (
        typed.join(known, typed["tracking_number"] == known["_tn"], "left")
        .withColumn("matchable", F.col("_tn").isNotNull())
        .drop("_tn")
        .join(accepted.select("file_id", "upload"), "file_id")
    )
    # One row per (upload, invoice number) pair, and one row per upload step.
    pairs = typed.select("upload", "invoice_number").distinct()
    steps = accepted.select(F.col("first_invoice_number").alias("invoice_number"), "upload", F.lit(2).alias("kind"))
    seq = pairs.select("invoice_number", "upload", F.lit(1).alias("kind")).unionByName(steps).filter(F.col("invoice_number").isNotNull())
    following = (
        Window.partitionBy("invoice_number").orderBy("upload", "kind")
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    seq = seq.withColumn("next_step", F.min(F.when(F.col("kind") == 2, F.col("upload"))).over(following)).filter(F.col("kind") == 1)
    typed = typed.join(seq.drop("kind"), ["upload", "invoice_number"], "left").join(_next_full_step(accepted), "upload")
    link = F.when(F.col("matchable"), F.least("next_step", "next_full"))
    return materialize(typed.withColumn("link", link).drop("next_step", "next_full")), accepted


def ingest_result(lines: DataFrame, shipments: DataFrame, plan=None) -> DataFrame:
    """Stored invoice lines after every upload: one row per line with ``matched``."""
    typed, _ = plan or link_plan(lines, shipments)
    return typed.select(
        "file_id", "line_no", "tracking_number", "invoice_number", "final_billed_total",
        F.col("link").isNotNull().alias("matched"),
    )


def unmatched_lines(lines: DataFrame, shipments: DataFrame, invoice_number: str | None = None) -> DataFrame:
    """Lines of one invoice, or of all, with no link after every upload, with their total count on each row."""
    typed, _ = link_plan(lines, shipments)
    if invoice_number is not None:
        typed = typed.filter(F.col("invoice_number") == invoice_number)
    rows = typed.filter(F.col("link").isNull()).select(
        "file_id", "line_no", "tracking_number", "invoice_number", "pickup_date", "final_billed_total"
    )
    total = rows.agg(F.count(F.lit(1)).alias("unmatched_total"))
    return rows.crossJoin(total).orderBy(
        F.col("pickup_date").asc_nulls_last(), F.col("tracking_number").asc_nulls_last(), "file_id", "line_no"
    )


def unmatched_by_invoice(lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per invoice number its files, lines, and number and cost of the lines without a shipment."""
    typed, _ = link_plan(lines, shipments)
    unlinked = F.col("link").isNull()
    return typed.groupBy("invoice_number").agg(
        F.count_distinct("file_id").alias("files"), F.count(F.lit(1)).alias("lines"), F.count_if(unlinked).alias("unmatched_lines"),
        F.coalesce(F.sum(F.when(unlinked, F.col("final_billed_total"))), F.lit(0)).cast("decimal(20,2)").alias("unmatched_billed"),
    )


def match_lines(lines: DataFrame, shipments: DataFrame, invoice_number: str | None = None) -> DataFrame:
    """Link unlinked lines of one invoice (or all, when None) to stored shipments."""
    typed = invoice_lines(lines)
    known = shipments.select(F.col("tracking_number").alias("_tn")).distinct()
    in_scope = F.lit(True) if invoice_number is None else (F.col("invoice_number") == F.lit(invoice_number))
    out = typed.join(known, typed["tracking_number"] == known["_tn"], "left")
    matched = F.coalesce(F.col("_tn").isNotNull() & in_scope, F.lit(False))
    return out.select(
        "file_id", "line_no", "tracking_number", "invoice_number",
        matched.alias("matched"), matched.alias("newly_matched"),
    )


def upload_audit(lines: DataFrame, shipments: DataFrame, plan=None) -> DataFrame:
    """One audit row per accepted file, in upload order (``plan``: a ``link_plan`` result)."""
    typed, accepted = plan or link_plan(lines, shipments)
    linked_by = typed.filter(F.col("link").isNotNull()).groupBy(F.col("link").alias("upload")).agg(
        F.count(F.lit(1)).alias("matched_count")
    )
    # Lines of the step's invoice stored up to this upload and not linked by it:
    # per invoice, a running count over uploads of lines never linked.
    never = typed.filter(F.col("link").isNull()).groupBy("invoice_number", "upload").agg(
        F.count(F.lit(1)).alias("n")
    )
    seq = never.select("invoice_number", "upload", F.lit(1).alias("kind"), "n").unionByName(
        accepted.select(F.col("first_invoice_number").alias("invoice_number"), "upload", F.lit(2).alias("kind"), F.lit(0).cast("long").alias("n"))
    ).filter(F.col("invoice_number").isNotNull())
    running = Window.partitionBy("invoice_number").orderBy("upload", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    keyed = seq.withColumn("of_invoice", F.sum("n").over(running)).filter(F.col("kind") == 2).select("upload", "of_invoice")
    # A step with no invoice number covers every invoice: all unlinked lines of
    # earlier days, and those of its own day up to it.
    by_upload = accepted.select("upload", "day").join(never.groupBy("upload").agg(F.sum("n").alias("n")), "upload", "left").fillna(0, ["n"])
    so_far = Window.partitionBy("day").orderBy("upload").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = _by_day(by_upload.groupBy("day").agg(F.sum("n").alias("n")))
    earlier = F.aggregate(F.filter("days", lambda d: d["day"] < F.col("day")), F.lit(0).cast("long"), lambda total, d: total + d["n"])
    everywhere = by_upload.withColumn("today", F.sum("n").over(so_far)).crossJoin(days).select("upload", (F.col("today") + earlier).alias("of_all"))
    out = accepted.join(linked_by, "upload", "left").join(keyed, "upload", "left").join(everywhere, "upload")
    unmatched = F.when(F.col("first_invoice_number").isNull(), F.col("of_all")).otherwise(F.coalesce("of_invoice", F.lit(0)))
    return out.select(
        "file_id",
        F.col("first_invoice_number").alias("invoice_number"),
        account_from_invoice(F.col("first_invoice_number")).alias("ups_account_type"),
        invoice_date(F.col("first_invoice_date")).alias("invoice_date"),
        lenient_decimal(F.col("first_invoice_total"), 12, 2).alias("invoice_total"),
        F.col("records").cast("int").alias("line_item_count"),
        F.coalesce("matched_count", F.lit(0)).cast("int").alias("matched_count"),
        unmatched.cast("int").alias("unmatched_count"),
        F.lit(True).alias("reconciled"),
    )
