"""Runners for profit per order and per week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wormwise.operators import invoices as inv
from wormwise.operators import profit as ops
from wormwise.operators import sales as sales_ops
from wormwise.plans import planning, sales
from wormwise.sources import store
from wormwise.sources.tables import read_table
from wormwise.streaming.shipment_events import shipments_after_events


def order_profitability(spark: SparkSession, root: str) -> DataFrame:
    shipments = read_table(spark, root, "shipment_records")
    lines = inv.invoice_lines(read_table(spark, root, "invoice_csv_lines"), shipments)
    return ops.order_profitability(read_table(spark, root, "order_records"), shipments, lines)


def weekly_profit(spark: SparkSession, root: str) -> DataFrame:
    orders = sales.current_store_orders(spark, root, (*store.ENRICH_FIELDS, "location_id"))
    enriched = sales_ops.enrich_orders(orders, sales.catalog_lookups(spark, root), carry=("location_id", "created_at"))
    shipments = shipments_after_events(spark, root)
    lines = inv.invoice_lines(read_table(spark, root, "invoice_csv_lines"), shipments)
    return ops.weekly_profit(enriched, shipments, lines, planning.payroll_week_save(spark, root))
