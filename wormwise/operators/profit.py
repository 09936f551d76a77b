"""Profit after the shipping that the carrier really billed.

A shipment costs what its invoice lines add up to; until it is billed, its
label cost stands in. Carriers send the same lines again in later files, so
equal charges for one tracking number count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wormwise.functions.columns import monday, sum_or_zero

MONEY = "decimal(20,2)"
CHARGE = ["tracking_number", "invoice_number", "adjustment_amount", "final_billed_total"]


def shipping_by_order(shipments: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order with live shipments: their number, how many are billed, and what they cost."""
    billed = lines.select(*CHARGE).distinct().groupBy("tracking_number").agg(F.sum("final_billed_total").alias("billed"))
    live = shipments.filter(~F.col("is_voided") & F.col("order_id").isNotNull()).select("tracking_number", "order_id", "label_cost")
    return live.join(billed, "tracking_number", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipments"), F.count("billed").alias("billed_shipments"),
        sum_or_zero(F.coalesce("billed", "label_cost"), MONEY).alias("shipping_cost"))


def order_profitability(orders: DataFrame, shipments: DataFrame, lines: DataFrame) -> DataFrame:
    """Per stored order: revenue and shipping paid, less cost of goods and shipping cost; NULL if one of them is unknown."""
    costs = shipping_by_order(shipments, lines).withColumnRenamed("order_id", "shopify_order_id")
    cost = F.coalesce("shipping_cost", F.lit(0).cast(MONEY))
    profit = F.col("item_revenue") + F.col("shipping_paid_by_customer") - F.col("total_cogs") - cost
    return orders.join(costs, "shopify_order_id", "left").select(
        "shopify_order_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("shipments", "billed_shipments")],
        cost.alias("shipping_cost"), profit.cast(MONEY).alias("profit"))


def weekly_profit(orders: DataFrame, shipments: DataFrame, lines: DataFrame, payroll: DataFrame) -> DataFrame:
    """Per site and Monday week: sales and shipping paid, less cost of goods, shipping cost and payroll.

    ``orders`` are enriched store orders with ``location_id`` and
    ``created_at``. A shipment is booked with its order, whenever it left.
    Weeks with payroll alone have a row as well.
    """
    costs = shipping_by_order(shipments, lines).select(F.col("order_id").alias("id"), "shipping_cost")
    sold = orders.filter(F.col("created_at").isNotNull()).join(costs, "id", "left").select(
        F.col("location_id").alias("site_id"), monday(F.col("created_at")).alias("week_start"), F.lit(1).alias("orders"),
        F.col("item_revenue").alias("revenue"), "shipping_paid", F.col("total_cogs").alias("cogs"), "shipping_cost")
    paid = payroll.filter(F.col("week_start").isNotNull()).select(
        "site_id", monday(F.col("week_start")).alias("week_start"), F.col("pay").alias("payroll"))
    amounts = ("revenue", "shipping_paid", "cogs", "shipping_cost", "payroll")
    weeks = sold.unionByName(paid, allowMissingColumns=True).groupBy("site_id", "week_start").agg(
        F.count("orders").alias("orders"), *[sum_or_zero(F.col(c), MONEY).alias(c) for c in amounts])
    profit = F.expr("revenue + shipping_paid - cogs - shipping_cost - payroll")
    return weeks.withColumn("profit", profit.cast(MONEY))
