"""Billing reconciliation: shipments against carrier invoice lines.

``reconcile`` is the weekly close: live shipments that are linked to a stored
order, each beside every invoice line billed for its tracking number. The
measures show weight and dimension disputes, over-billing against the label
cost, the margin left from what the customer paid for shipping, and late
deliveries that can be claimed from the carrier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wormwise.functions.columns import count_when, in_midnight_range, sum_or_zero

RECON_COLUMNS = (
    "tracking_number", "order_id", "shopify_order_number", "ship_date", "carrier_code", "label_cost",
    "split_shipping_paid", "weight_entered", "file_id", "line_no", "invoice_number", "customer_weight",
    "billed_weight", "final_billed_total", "weight_delta_entry_vs_ups", "weight_delta_billed_vs_entered",
    "weight_delta_billed_vs_submitted", "has_dimension_discrepancy", "cost_delta", "shipping_margin",
    "is_late", "claim_eligible",
)


def reconcile(shipments: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Live linked shipments x orders (inner) x invoice lines (left, by tracking number).

    A shipment with two billed lines gives two rows. Both joins are equi-joins
    on keys that are unique on the dimension side (order id) or spread across
    many values (tracking number), so they shuffle evenly; AQE splits any
    skewed partition.
    """
    live = shipments.filter(~F.col("is_voided") & F.col("order_id").isNotNull()).select(
        "tracking_number", "order_id", "ship_date", "carrier_code", "label_cost", "split_shipping_paid",
        "weight_entered", "actual_delivery_date", "promised_delivery_date",
    )
    orders = orders.select(F.col("shopify_order_id").alias("order_id"), "shopify_order_number")
    lines = lines.select(
        "tracking_number", "file_id", "line_no", "invoice_number", "customer_weight", "billed_weight",
        "final_billed_total", "entered_dimensions", "audited_dimensions",
    )
    joined = live.join(orders, "order_id").join(lines, "tracking_number", "left")
    audited, entered = F.col("audited_dimensions"), F.col("entered_dimensions")
    discrepancy = F.coalesce(
        audited.isNotNull() & (audited != F.lit("")) & entered.isNotNull() & (audited != entered), F.lit(False)
    )
    is_late = F.coalesce(F.col("actual_delivery_date") > F.col("promised_delivery_date"), F.lit(False))
    return joined.select(
        "tracking_number", "order_id", "shopify_order_number", "ship_date", "carrier_code", "label_cost",
        "split_shipping_paid", "weight_entered", "file_id", "line_no", "invoice_number", "customer_weight",
        "billed_weight", "final_billed_total",
        (F.col("customer_weight") - F.col("weight_entered")).alias("weight_delta_entry_vs_ups"),
        (F.col("billed_weight") - F.col("weight_entered")).alias("weight_delta_billed_vs_entered"),
        (F.col("billed_weight") - F.col("customer_weight")).alias("weight_delta_billed_vs_submitted"),
        discrepancy.alias("has_dimension_discrepancy"),
        (F.col("final_billed_total") - F.col("label_cost")).alias("cost_delta"),
        (F.col("split_shipping_paid") - F.coalesce("final_billed_total", "label_cost")).alias("shipping_margin"),
        is_late.alias("is_late"),
        (is_late & F.coalesce(F.col("carrier_code") == F.lit("ups"), F.lit(False))).alias("claim_eligible"),
    )


def filter_reconciliation(
    recon: DataFrame, start_date: str | None = None, end_date: str | None = None,
    invoice_number: str | None = None,
) -> DataFrame:
    """Optional ship-date range (midnight bounds) and exact invoice number; newest first."""
    out = recon.filter(in_midnight_range(F.col("ship_date"), start_date, end_date))
    if invoice_number is not None:
        out = out.filter(F.col("invoice_number") == F.lit(invoice_number))
    return out.orderBy(
        F.col("ship_date").desc_nulls_first(), F.col("tracking_number").asc_nulls_last(),
        F.col("file_id").asc_nulls_first(), F.col("line_no").asc_nulls_first(),
    )


def summarize(recon: DataFrame) -> DataFrame:
    """One row of totals; NULL amounts count as 0, empty input gives zeros."""
    money = "decimal(20,2)"
    invoiced = F.col("invoice_number").isNotNull() & (F.col("invoice_number") != F.lit(""))
    return recon.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("tracking_number").alias("shipments"),
        sum_or_zero(F.col("label_cost"), money).alias("total_label_cost"),
        sum_or_zero(F.col("final_billed_total"), money).alias("total_billed"),
        sum_or_zero(F.col("cost_delta"), money).alias("total_cost_delta"),
        sum_or_zero(F.col("shipping_margin"), money).alias("total_margin"),
        count_when(F.col("is_late")).alias("late"),
        count_when(F.col("claim_eligible")).alias("claim_eligible"),
        count_when(F.col("has_dimension_discrepancy")).alias("dimension_discrepancies"),
        count_when(invoiced).alias("invoiced"),
    ).withColumn("not_invoiced", F.col("rows") - F.col("invoiced"))


def report_detail(recon_filtered: DataFrame) -> DataFrame:
    """Columns exported for the weekly close, newest ship date first."""
    return recon_filtered.select(
        "tracking_number", "order_id", "invoice_number", "ship_date", "label_cost", "final_billed_total",
        "cost_delta", "shipping_margin", "is_late", "claim_eligible",
    )
