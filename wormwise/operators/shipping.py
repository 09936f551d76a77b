"""Shipping dashboards, listings, stats and stored-shipment rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wormwise.functions.columns import count_when, in_midnight_range, sum_or_zero
from wormwise.operators.invoices import ACCOUNT_RULES

MONEY_SUM = "decimal(20,2)"


def live_in_range(shipments: DataFrame, start_date: str | None, end_date: str | None) -> DataFrame:
    """Live (not voided) shipments with ship_date in the midnight-bounded range."""
    return shipments.filter(~F.col("is_voided") & in_midnight_range(F.col("ship_date"), start_date, end_date))


def shipping_summary(shipments: DataFrame, start_date=None, end_date=None) -> DataFrame:
    rows = live_in_range(shipments, start_date, end_date)
    status = F.col("delivery_status")
    return rows.agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.count_distinct("order_id").alias("total_orders"),
        sum_or_zero(F.col("label_cost"), MONEY_SUM).alias("total_label_cost"),
        sum_or_zero(F.col("split_revenue"), MONEY_SUM).alias("total_revenue"),
        sum_or_zero(F.col("split_cogs"), MONEY_SUM).alias("total_cogs"),
        sum_or_zero(F.col("split_shipping_paid"), MONEY_SUM).alias("total_shipping_paid"),
        count_when(status == "delivered").alias("delivered"),
        count_when(status == "in_transit").alias("in_transit"),
        count_when(status == "pending").alias("pending"),
        count_when(status == "exception").alias("exceptions"),
        count_when(F.col("is_late")).alias("late_deliveries"),
        F.coalesce(F.avg(F.col("label_cost").cast("double")), F.lit(0.0)).alias("avg_label_cost"),
    )


def shipping_daily(shipments: DataFrame, start_date=None, end_date=None) -> DataFrame:
    rows = live_in_range(shipments, start_date, end_date)
    return (
        rows.groupBy(F.to_date("ship_date").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            sum_or_zero(F.col("label_cost"), MONEY_SUM).alias("label_cost"),
            sum_or_zero(F.col("split_revenue"), MONEY_SUM).alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
        )
        .orderBy("date")
    )


def shipping_by_service(shipments: DataFrame, start_date=None, end_date=None) -> DataFrame:
    rows = live_in_range(shipments, start_date, end_date)
    return (
        rows.groupBy("service_code")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            sum_or_zero(F.col("label_cost"), MONEY_SUM).alias("total_cost"),
            F.coalesce(F.avg(F.col("label_cost").cast("double")), F.lit(0.0)).alias("avg_cost"),
        )
        .orderBy(F.col("shipments").desc(), F.col("service_code").asc_nulls_last())
    )


def shipping_by_state(shipments: DataFrame, start_date=None, end_date=None) -> DataFrame:
    rows = live_in_range(shipments, start_date, end_date).filter(F.col("ship_to_state").isNotNull())
    return (
        rows.groupBy("ship_to_state")
        .agg(F.count(F.lit(1)).alias("shipments"), sum_or_zero(F.col("label_cost"), MONEY_SUM).alias("total_cost"))
        .orderBy(F.col("shipments").desc(), F.col("ship_to_state").asc())
    )


def platform_stats(orders: DataFrame, shipments: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Headline counts as one row: three one-row tables side by side; ``invoice_lines`` has the number of lines as ``n``."""
    live = shipments.filter(~F.col("is_voided"))
    pending = (F.col("carrier_code") == "ups") & ~F.col("delivery_status").isin("delivered", "returned")
    a = orders.agg(F.count(F.lit(1)).alias("orders"))
    b = live.agg(F.count(F.lit(1)).alias("shipments"), count_when(pending).alias("pending_tracking"))
    c = invoice_lines.select(F.col("n").alias("invoice_lines"))
    return a.crossJoin(b).crossJoin(c).select("orders", "shipments", "invoice_lines", "pending_tracking")


def list_shipments(
    shipments: DataFrame, orders: DataFrame, start_date=None, end_date=None, carrier=None,
    account=None, status=None, limit: int = 100, offset: int = 0,
) -> DataFrame:
    """A page of live shipments, newest first, with the unpaged total on each row.

    The total is counted on the filtered shipments alone (the order join
    cannot change the count: order ids are unique), then attached to the page.
    """
    rows = live_in_range(shipments, start_date, end_date)
    if carrier is not None:
        rows = rows.filter(F.col("carrier_code") == F.lit(carrier))
    if account is not None:
        rows = rows.filter(F.col("ups_account_type") == F.lit(account))
    if status is not None:
        rows = rows.filter(F.col("delivery_status") == F.lit(status))
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    page = (
        rows.select("tracking_number", "ship_date", "carrier_code", "delivery_status", "label_cost", "order_id")
        .orderBy(F.col("ship_date").desc_nulls_first(), F.col("tracking_number").asc())
        .offset(offset).limit(limit)
    )
    orders = orders.select(
        F.col("shopify_order_id").alias("order_id"), "shopify_order_number", "customer_name",
        F.col("order_date"),
    )
    out = page.join(orders, "order_id", "left").crossJoin(total)
    return out.select(
        "tracking_number", "ship_date", "carrier_code", "delivery_status", "label_cost", "order_id",
        "shopify_order_number", "customer_name", "order_date", "total",
    ).orderBy(F.col("ship_date").desc_nulls_first(), F.col("tracking_number").asc())


def list_orders(orders: DataFrame, start_date=None, end_date=None, limit: int = 100, offset: int = 0) -> DataFrame:
    rows = orders.filter(in_midnight_range(F.col("order_date"), start_date, end_date))
    return (
        rows.select(
            "shopify_order_id", "shopify_order_number", "order_date", "customer_name", "item_revenue",
            "order_total", "package_count",
        )
        .orderBy(F.col("order_date").desc_nulls_first(), F.col("shopify_order_id").asc())
        .offset(offset).limit(limit)
    )


def account_for_tracking(tracking_number) -> F.Column:
    """Shipper account from the tracking-number prefix, case-insensitive."""
    up = F.upper(tracking_number)
    expr = F.lit(None).cast("string")
    for account, _, prefix in reversed(ACCOUNT_RULES):
        expr = F.when(up.startswith(prefix), F.lit(account)).otherwise(expr)
    return expr


def classify_accounts(shipments: DataFrame) -> DataFrame:
    tn = F.col("tracking_number")
    return shipments.select(
        tn, account_for_tracking(tn).alias("account"),
        F.coalesce(F.upper(tn).startswith("1Z"), F.lit(False)).alias("trackable"),
    )


def bulk_lookup(keys: DataFrame, shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Bulk point lookups: each key's shipment (exact number) and whether its order exists."""
    keys = keys.select("tracking_number").filter(F.col("tracking_number").isNotNull()).distinct()
    ship = shipments.select(
        "tracking_number", "order_id", "is_voided", "delivery_status", F.lit(True).alias("_found")
    )
    ords = orders.select(F.col("shopify_order_id").alias("order_id"), F.lit(True).alias("_order"))
    out = keys.join(ship, "tracking_number", "left").join(ords, "order_id", "left")
    return out.select(
        "tracking_number", F.coalesce("_found", F.lit(False)).alias("found"), "order_id", "is_voided",
        "delivery_status", F.coalesce("_order", F.lit(False)).alias("order_found"),
    )


def poll_candidates(shipments: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Live 'ups' shipments not delivered or returned, shipped after as_of - days."""
    horizon = F.to_timestamp(F.lit(as_of)) - F.expr(f"INTERVAL {days} DAYS")
    rows = shipments.filter(
        ~F.col("is_voided")
        & (F.col("carrier_code") == "ups")
        & ~F.col("delivery_status").isin("delivered", "returned")
        & (F.col("ship_date") > horizon)
    )
    return rows.select("tracking_number", "ship_date", "promised_delivery_date", "delivery_status").orderBy(
        "ship_date", "tracking_number"
    )


# Order amounts that its packages share.
SHARED_AMOUNTS = ("item_revenue", "total_cogs", "shipping_paid_by_customer")


def allocate_packages(orders: DataFrame, shipments: DataFrame, whole: bool = False):
    """Split each order's amounts equally over its live linked shipments.

    Returns (shipment allocations, orders with package_count); with ``whole``,
    allocations keep all other columns of the shipments. Counting is a
    group-by on order id (partial aggregation map-side, so a huge order does
    not gather its rows in one task); the counts then join back on order id.
    """
    live = F.coalesce(~F.col("is_voided"), F.lit(False)) & F.col("order_id").isNotNull()
    counts = shipments.filter(live).groupBy("order_id").agg(F.count(F.lit(1)).cast("int").alias("n"))
    amounts = orders.select(F.col("shopify_order_id").alias("order_id"), *SHARED_AMOUNTS)
    allocated = ("tracking_number", "order_id", "package_count", "split_revenue", "split_cogs", "split_shipping_paid", "is_multi_package")
    others = [c for c in shipments.columns if c not in allocated] if whole else []
    base = shipments.select("tracking_number", "order_id", live.alias("_live"), *others)
    # Unlinked shipments share no order; joining them by NULL would gather them in one task.
    linked = base.filter(F.col("order_id").isNotNull()).join(counts, "order_id", "left").join(amounts, "order_id", "left")
    joined = linked.unionByName(base.filter(F.col("order_id").isNull()), allowMissingColumns=True)
    n = F.greatest(F.coalesce(F.col("n"), F.lit(0)), F.lit(1))

    def share(c):
        return F.when(F.col("_live"), F.round(F.col(c) / n, 2).cast("decimal(10,2)"))

    alloc = joined.select(
        "tracking_number", "order_id",
        F.when(F.col("order_id").isNotNull(), n).cast("int").alias("package_count"),
        share("item_revenue").alias("split_revenue"),
        share("total_cogs").alias("split_cogs"),
        share("shipping_paid_by_customer").alias("split_shipping_paid"),
        (F.col("_live") & (n > 1)).alias("is_multi_package"), *others,
    )
    new_orders = orders.join(counts.withColumnRenamed("order_id", "shopify_order_id"), "shopify_order_id", "left") \
        .withColumn("package_count", F.greatest(F.coalesce(F.col("n"), F.lit(0)), F.lit(1)).cast("int")).drop("n")
    return alloc, new_orders


def validate_tables(orders: DataFrame, shipments: DataFrame, staff: DataFrame):
    """Constraint check of the stored tables: (violations, valid rows per table).

    Uniqueness uses a count per key (a group-by, so a repeated key is counted
    map-side first) joined back, and the order foreign key is a left anti join.
    """
    def dup_rows(df, key):
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        return df.filter(F.col(key).isNotNull()).join(counts.select(key), key, "left_semi")

    o_null = orders.filter(F.col("shopify_order_id").isNull()).select(
        F.lit("order_records").alias("table_name"), F.lit(None).cast("string").alias("row_key"), F.lit("not_null").alias("rule"))
    o_dup = dup_rows(orders, "shopify_order_id").select(
        F.lit("order_records").alias("table_name"), F.col("shopify_order_id").cast("string").alias("row_key"), F.lit("unique").alias("rule"))
    s_null = shipments.filter(F.col("tracking_number").isNull()).select(
        F.lit("shipment_records").alias("table_name"), F.lit(None).cast("string").alias("row_key"), F.lit("not_null").alias("rule"))
    s_dup = dup_rows(shipments, "tracking_number").select(
        F.lit("shipment_records").alias("table_name"), F.col("tracking_number").alias("row_key"), F.lit("unique").alias("rule"))
    known = orders.select(F.col("shopify_order_id").alias("order_id")).filter(F.col("order_id").isNotNull()).distinct()
    s_fk = shipments.filter(F.col("order_id").isNotNull()).join(known, "order_id", "left_anti").select(
        F.lit("shipment_records").alias("table_name"), F.col("tracking_number").alias("row_key"), F.lit("order_fk").alias("rule"))
    pay = staff.filter(~F.coalesce(F.col("pay_type").isin("hourly", "fixed"), F.lit(False))).select(
        F.lit("staff").alias("table_name"), F.col("id").cast("string").alias("row_key"), F.lit("pay_type").alias("rule"))
    name = staff.filter(F.col("name").isNull()).select(
        F.lit("staff").alias("table_name"), F.col("id").cast("string").alias("row_key"), F.lit("not_null").alias("rule"))
    violations = o_null.unionByName(o_dup).unionByName(s_null).unionByName(s_dup).unionByName(s_fk) \
        .unionByName(pay).unionByName(name)
    return violations


def valid_rows(df: DataFrame, violations: DataFrame, table: str, key: str) -> DataFrame:
    """Rows of one table with no violation (rows with a NULL key are never valid)."""
    bad = violations.filter(F.col("table_name") == table).select(F.col("row_key").alias("_k")).distinct()
    keyed = df.filter(F.col(key).isNotNull())
    return keyed.join(bad, keyed[key].cast("string") == bad["_k"], "left_anti")


def active_staff(staff: DataFrame) -> DataFrame:
    return staff.filter(F.coalesce(F.col("active"), F.lit(False))).select(
        "id", "site_id", "name", "pay_type", "hourly_rate", "weekly_fixed", "active", "created_at"
    ).orderBy("id")




# Reference SQL (DuckDB, tables as views, session time zone UTC) for the
# standard dashboard window 2025-10-01 .. 2025-12-31, used to test the jobs.
_LIVE_IN_WINDOW = """
    NOT is_voided
    AND ship_date >= TIMESTAMPTZ '2025-10-01 00:00:00+00'
    AND ship_date <= TIMESTAMPTZ '2025-12-31 00:00:00+00'"""

SHIPPING_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS total_shipments,
       count(DISTINCT order_id)::BIGINT AS total_orders,
       coalesce(sum(label_cost), 0)::DECIMAL(20,2) AS total_label_cost,
       coalesce(sum(split_revenue), 0)::DECIMAL(20,2) AS total_revenue,
       coalesce(sum(split_cogs), 0)::DECIMAL(20,2) AS total_cogs,
       coalesce(sum(split_shipping_paid), 0)::DECIMAL(20,2) AS total_shipping_paid,
       count(*) FILTER (WHERE delivery_status = 'delivered')::BIGINT AS delivered,
       count(*) FILTER (WHERE delivery_status = 'in_transit')::BIGINT AS in_transit,
       count(*) FILTER (WHERE delivery_status = 'pending')::BIGINT AS pending,
       count(*) FILTER (WHERE delivery_status = 'exception')::BIGINT AS exceptions,
       count(*) FILTER (WHERE is_late)::BIGINT AS late_deliveries,
       coalesce(avg(label_cost::DOUBLE), 0)::DOUBLE AS avg_label_cost
FROM shipment_records
WHERE {_LIVE_IN_WINDOW}
"""

SHIPPING_DAILY_SQL = f"""
SELECT CAST(ship_date AS DATE) AS date,
       count(*)::BIGINT AS shipments,
       coalesce(sum(label_cost), 0)::DECIMAL(20,2) AS label_cost,
       coalesce(sum(split_revenue), 0)::DECIMAL(20,2) AS revenue,
       count(DISTINCT order_id)::BIGINT AS orders
FROM shipment_records
WHERE {_LIVE_IN_WINDOW}
GROUP BY 1
ORDER BY 1
"""

SHIPPING_BY_SERVICE_SQL = f"""
SELECT service_code,
       count(*)::BIGINT AS shipments,
       coalesce(sum(label_cost), 0)::DECIMAL(20,2) AS total_cost,
       coalesce(avg(label_cost::DOUBLE), 0)::DOUBLE AS avg_cost
FROM shipment_records
WHERE {_LIVE_IN_WINDOW}
GROUP BY service_code
ORDER BY shipments DESC, service_code ASC NULLS LAST
"""

SHIPPING_BY_STATE_SQL = f"""
SELECT ship_to_state,
       count(*)::BIGINT AS shipments,
       coalesce(sum(label_cost), 0)::DECIMAL(20,2) AS total_cost
FROM shipment_records
WHERE {_LIVE_IN_WINDOW} AND ship_to_state IS NOT NULL
GROUP BY ship_to_state
ORDER BY shipments DESC, ship_to_state
"""

CLASSIFY_ACCOUNTS_SQL = """
SELECT tracking_number,
       CASE WHEN upper(tracking_number) LIKE '1Z9R2K58%' THEN 'nda'
            WHEN upper(tracking_number) LIKE '1Z4W7E31%' THEN 'ground' END AS account,
       coalesce(upper(tracking_number) LIKE '1Z%', false) AS trackable
FROM shipment_records
"""

ACTIVE_STAFF_SQL = """
SELECT id, site_id, name, pay_type, hourly_rate, weekly_fixed, active, created_at
FROM staff WHERE coalesce(active, false) ORDER BY id
"""

POLL_CANDIDATES_SQL = """
SELECT tracking_number, ship_date, promised_delivery_date, delivery_status
FROM shipment_records
WHERE NOT is_voided AND carrier_code = 'ups'
  AND delivery_status NOT IN ('delivered', 'returned')
  AND ship_date > TIMESTAMPTZ '2026-01-05 18:00:00+00' - INTERVAL 30 DAY
ORDER BY ship_date, tracking_number
"""

ORDER_LISTING_SQL = """
SELECT shopify_order_id, shopify_order_number, order_date, customer_name, item_revenue, order_total, package_count
FROM order_records
WHERE order_date >= TIMESTAMPTZ '2025-09-01 00:00:00+00' AND order_date <= TIMESTAMPTZ '2025-09-30 00:00:00+00'
ORDER BY order_date DESC NULLS FIRST, shopify_order_id
LIMIT 100
"""

BULK_LOOKUP_SQL = """
WITH k AS (SELECT DISTINCT tracking_number FROM tracking_responses WHERE tracking_number IS NOT NULL)
SELECT k.tracking_number,
       s.tracking_number IS NOT NULL AS found,
       s.order_id, s.is_voided, s.delivery_status,
       o.shopify_order_id IS NOT NULL AS order_found
FROM k
LEFT JOIN shipment_records s ON s.tracking_number = k.tracking_number
LEFT JOIN order_records o ON o.shopify_order_id = s.order_id
"""
