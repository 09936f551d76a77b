"""Store order fetches and catalog fetches, resolved to current documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wormwise.functions.columns import clean_tags

ORDER_FIELDS = (
    "name", "created_at", "email", "total_price", "tags", "location_id", "customer", "shipping_address",
    "shipping_lines", "line_items",
)
# Document fields each family of jobs reads from the current store orders.
SUMMARY_FIELDS = ("name", "total_price", "line_items", "location_id", "customer")
SALES_FIELDS = ("total_price", "shipping_lines", "line_items")
LINE_FIELDS = ("line_items",)
DEMAND_FIELDS = ("tags", "location_id", "line_items")
ENRICH_FIELDS = ("name", "email", "total_price", "customer", "shipping_address", "shipping_lines", "line_items")


def current_orders(fetches: DataFrame, fields=ORDER_FIELDS) -> DataFrame:
    """Per store order id, the status-200 fetch with the greatest fetched_at.

    Ids with no successful fetch are absent. ``created_at_text`` keeps the
    store's local text; ``created_at`` is the instant. A group-by with
    ``max_by`` aggregates partially on the map side, so refetch-heavy ids do
    not concentrate in one task. Only ``fields`` are carried (``created_at``
    always), so the scan reads just the columns the caller uses.
    """
    fields = list(dict.fromkeys(["created_at", *fields]))
    ok = fetches.filter(F.col("http_status") == 200)
    latest = ok.groupBy("id").agg(
        F.max_by(F.struct(*fields, "fetched_at"), F.col("fetched_at")).alias("d")
    )
    return latest.select(
        "id",
        *[F.col(f"d.{c}").alias(c) for c in fields if c != "created_at"],
        F.col("d.created_at").alias("created_at_text"),
        F.col("d.created_at").try_cast("timestamp").alias("created_at"),
        F.col("d.fetched_at").alias("fetched_at"),
    )


def created_between(orders: DataFrame, start_ts: str | None, end_ts: str | None) -> DataFrame:
    """Orders whose created_at instant lies in [start_ts, end_ts] (UTC texts)."""
    cond = F.lit(True)
    if start_ts is not None:
        cond = cond & (F.col("created_at") >= F.to_timestamp(F.lit(start_ts)))
    if end_ts is not None:
        cond = cond & (F.col("created_at") <= F.to_timestamp(F.lit(end_ts)))
    return orders.filter(cond)


def orders_in_range(orders: DataFrame, start: str, end: str) -> DataFrame:
    """Orders created from ``start`` 00:00:00 to ``end`` 23:59:59 UTC."""
    return created_between(orders, f"{start} 00:00:00", f"{end} 23:59:59")


def order_summary(orders: DataFrame) -> DataFrame:
    return orders.select(
        "id", "name", "created_at_text", "created_at",
        F.col("total_price").try_cast("decimal(10,2)").alias("total_price"),
        F.size("line_items").cast("int").alias("line_count"),
        "location_id", F.col("customer.id").alias("customer_id"),
    )


def catalog_lookups(variants: DataFrame) -> DataFrame:
    """Per variant: product, cleaned product tags, inventory item and unit cost.

    A variant's row is its latest fetch; a product's tags come from the latest
    fetch over all of that product's variant rows.
    """
    variants = variants.dropDuplicates(["variant_id", "fetched_at"])
    latest = variants.groupBy("variant_id").agg(
        F.max_by(F.struct("product_id", "inventory_item_id", "sku", "unit_cost"), F.col("fetched_at")).alias("v")
    )
    product_tags = variants.groupBy("product_id").agg(
        F.max_by(F.col("product_tags"), F.col("fetched_at")).alias("product_tags")
    )
    out = latest.select(
        "variant_id", F.col("v.product_id").alias("product_id"), F.col("v.inventory_item_id").alias("inventory_item_id"),
        F.col("v.sku").alias("sku"),
        F.when(F.col("v.inventory_item_id").isNotNull(), F.col("v.unit_cost").try_cast("decimal(10,2)"))
        .alias("unit_cost"),
    ).join(product_tags, "product_id", "left")
    return out.select(
        "variant_id", "product_id", "inventory_item_id", "sku", clean_tags(F.col("product_tags")).alias("tags"),
        "unit_cost",
    )


def product_tags(variants: DataFrame) -> DataFrame:
    """Per product: its cleaned tags from the latest fetch of any of its variants."""
    variants = variants.dropDuplicates(["variant_id", "fetched_at"])
    return variants.groupBy("product_id").agg(
        F.max_by(F.col("product_tags"), F.col("fetched_at")).alias("product_tags")
    ).select("product_id", clean_tags(F.col("product_tags")).alias("tags"))
