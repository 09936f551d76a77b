"""Runners for store orders, catalog and the sales dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wormwise.operators import sales as ops
from wormwise.sources import store
from wormwise.sources.tables import read_table
from wormwise.storage import materialize

SALES_RANGE = ("2026-01-01", "2026-03-31")
# Twelve months of store demand before the planning time, from a Monday.
DEMAND_FROM = "2025-06-30 00:00:00"
PLANNING_AS_OF = "2026-07-01 12:00:00"


def current_store_orders(spark: SparkSession, root: str, fields=store.ORDER_FIELDS) -> DataFrame:
    return store.current_orders(read_table(spark, root, "store_orders"), fields)


def store_orders_in_range(spark: SparkSession, root: str, start=SALES_RANGE[0], end=SALES_RANGE[1]):
    orders = current_store_orders(spark, root, store.SUMMARY_FIELDS)
    return store.order_summary(store.orders_in_range(orders, start, end))


def catalog_lookups(spark: SparkSession, root: str) -> DataFrame:
    return store.catalog_lookups(read_table(spark, root, "catalog_variants"))


def product_classification(spark: SparkSession, root: str) -> DataFrame:
    return ops.classify_products(store.product_tags(read_table(spark, root, "catalog_variants")))


def _orders_and_lines(spark, root, start, end, fields=store.SALES_FIELDS):
    orders = store.orders_in_range(current_store_orders(spark, root, fields), start, end)
    return orders, ops.sales_lines(orders, product_classification(spark, root))


def sales_lines(spark: SparkSession, root: str, start=SALES_RANGE[0], end=SALES_RANGE[1]):
    return _orders_and_lines(spark, root, start, end, store.LINE_FIELDS)[1]


def sales_totals(spark: SparkSession, root: str, start=SALES_RANGE[0], end=SALES_RANGE[1]):
    return ops.sales_totals(store.orders_in_range(current_store_orders(spark, root, store.SALES_FIELDS), start, end))


def sales_by_channel(spark: SparkSession, root: str, start=SALES_RANGE[0], end=SALES_RANGE[1]):
    return ops.sales_by_channel(sales_lines(spark, root, start, end))


def sales_by_tier(spark: SparkSession, root: str, start=SALES_RANGE[0], end=SALES_RANGE[1]):
    return ops.sales_by_tier(sales_lines(spark, root, start, end))


def sales_by_product_type(spark: SparkSession, root: str, start=SALES_RANGE[0], end=SALES_RANGE[1]):
    return ops.sales_by_product_type(sales_lines(spark, root, start, end))


def cups_sold(spark: SparkSession, root: str, start=SALES_RANGE[0], end=SALES_RANGE[1]):
    return ops.cups_sold(sales_lines(spark, root, start, end))


def supply_breakdown(spark: SparkSession, root: str, start=SALES_RANGE[0], end=SALES_RANGE[1]):
    return ops.supply_breakdown(sales_lines(spark, root, start, end))


def sales_daily(spark: SparkSession, root: str, start=SALES_RANGE[0], end=SALES_RANGE[1]):
    orders, lines = _orders_and_lines(spark, root, start, end)
    return ops.sales_daily(orders, lines)


def sales_analytics(spark: SparkSession, root: str, start=SALES_RANGE[0], end=SALES_RANGE[1]):
    """All breakdowns from one classification pass: orders and lines are
    checkpointed once and every breakdown aggregates the stored copies."""
    orders, lines = _orders_and_lines(spark, root, start, end)
    orders = materialize(orders.select("id", "created_at_text", "total_price", "shipping_lines"))
    return ops.sales_dashboard(orders, materialize(lines))


def enrich_orders(spark: SparkSession, root: str) -> DataFrame:
    return ops.enrich_orders(current_store_orders(spark, root, store.ENRICH_FIELDS), catalog_lookups(spark, root))


def product_margins(spark: SparkSession, root: str) -> DataFrame:
    return ops.product_margins(current_store_orders(spark, root, store.LINE_FIELDS), catalog_lookups(spark, root))


def weekly_store_demand(spark: SparkSession, root: str, start_ts=DEMAND_FROM, end_ts=PLANNING_AS_OF):
    orders = store.created_between(current_store_orders(spark, root, store.DEMAND_FIELDS), start_ts, end_ts)
    return ops.weekly_store_demand(orders, store.product_tags(read_table(spark, root, "catalog_variants")))


def store_demand_backfill(spark: SparkSession, root: str, stored: DataFrame | None = None):
    """Rebuild the store weekly table: recomputed weeks overwrite, others survive."""
    return ops.merge_store_weeks(stored, weekly_store_demand(spark, root))
