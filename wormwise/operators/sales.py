"""Sales analytics over store orders: classification, lines and breakdowns.

Three cup definitions coexist on purpose: channel, product-type and cups-sold
breakdowns count cups of typed cup products; the daily view counts any line
with a cup count; weekly store demand counts units by substring tag rules with
no multiplier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wormwise.functions.columns import join_same, array_sum, leading_int, monday, sum_or_zero, trim_ws

# Exact-tag rules, in priority order.
CHANNEL_TAGS = ("wholesale", "chewy", "amazon-main", "amazon-second", "ebay", "tradeshow")
DEFAULT_CHANNEL = "retail"
PRODUCT_TYPE_TAGS = ("hornworm-cup", "silkworm-cup", "waxworm-cup", "superworm-cup", "mealworm-cup", "bsfl-cup")
SUPPLY_TYPE_TAGS = (
    "supply-food-cup", "supply-stamped-cup", "supply-diet", "supply-eggs", "supply-egg-cup",
    "supply-heatpack", "supply-merch",
)
DEFAULT_SUPPLY = "supply-other"
CUP_COUNT_PREFIX = "cup-count-"
MONEY_SUM = "decimal(20,2)"


def _first_present(tags: Column, candidates, default) -> Column:
    expr = F.lit(default)
    for tag in reversed(candidates):
        expr = F.when(F.array_contains(tags, tag), F.lit(tag)).otherwise(expr)
    return expr


def classify_tags(tags: Column) -> dict[str, Column]:
    """Channel, tier, product type, cup count, supply type and supply flag from tags."""
    first_cc = F.get(F.filter(tags, lambda t: t.startswith(CUP_COUNT_PREFIX)), 0)
    cup_count = F.coalesce(leading_int(F.substr(first_cc, F.lit(len(CUP_COUNT_PREFIX) + 1))), F.lit(0))
    return {
        "channel": _first_present(tags, CHANNEL_TAGS, DEFAULT_CHANNEL),
        "tier": F.when(F.array_contains(tags, "tier-wholesale"), F.lit("tier-wholesale")).otherwise(
            F.lit("tier-retail")),
        "product_type": _first_present(tags, PRODUCT_TYPE_TAGS, None).cast("string"),
        "cup_count": cup_count.cast("int"),
        "supply_type": _first_present(tags, SUPPLY_TYPE_TAGS, DEFAULT_SUPPLY),
        "is_supply": F.array_contains(tags, "supply"),
    }


def classify_products(product_tags: DataFrame) -> DataFrame:
    """One row per product with its classification (input: product_id, tags)."""
    tags = F.coalesce(F.col("tags"), F.array().cast("array<string>"))
    cls = classify_tags(tags)
    return product_tags.select("product_id", tags.alias("tags"), *[v.alias(k) for k, v in cls.items()])


def sales_lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    """One classified row per order line (position from 0).

    Products are a small dimension joined on product_id; AQE broadcasts it
    when its measured size allows, which also keeps a best-selling product
    from skewing a shuffle.
    """
    lines = orders.select("id", F.posexplode("line_items").alias("position", "li"))
    lines = lines.select(
        "id", F.col("position").cast("int").alias("position"), F.col("li.product_id").alias("product_id"),
        F.col("li.quantity").alias("quantity"), F.col("li.price").alias("price"),
    )
    prods = products.select("product_id", "channel", "tier", "product_type", "cup_count", "supply_type", "is_supply")
    out = lines.join(prods, "product_id", "left")
    qty = F.when(F.coalesce(F.col("quantity"), F.lit(0)) == 0, F.lit(1)).otherwise(F.col("quantity"))
    price = F.coalesce(F.col("price").try_cast("decimal(10,2)"), F.lit(0).cast("decimal(10,2)"))
    cup_count = F.coalesce(F.col("cup_count"), F.lit(0))
    return out.select(
        "id", "position", "product_id",
        F.coalesce("channel", F.lit(DEFAULT_CHANNEL)).alias("channel"),
        F.coalesce("tier", F.lit("tier-retail")).alias("tier"),
        "product_type",
        cup_count.cast("int").alias("cup_count"),
        F.coalesce("supply_type", F.lit(DEFAULT_SUPPLY)).alias("supply_type"),
        F.coalesce("is_supply", F.lit(False)).alias("is_supply"),
        qty.cast("int").alias("qty"),
        (price * qty).cast("decimal(12,2)").alias("line_revenue"),
        (qty * cup_count).cast("int").alias("cups"),
    )


def _typed_cups() -> Column:
    return F.when(F.col("product_type").isNotNull() & (F.col("cup_count") > 0), F.col("cups")).otherwise(0)


def sales_totals(orders: DataFrame) -> DataFrame:
    """Order count, order totals and shipping paid, summed before any explode."""
    shipping = array_sum(F.col("shipping_lines"), lambda s: s["price"].try_cast("decimal(10,2)"), MONEY_SUM)
    return orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        sum_or_zero(F.col("total_price").try_cast("decimal(10,2)"), MONEY_SUM).alias("total_revenue"),
        sum_or_zero(shipping, MONEY_SUM).alias("total_shipping_paid"),
    )


def sales_by_channel(lines: DataFrame) -> DataFrame:
    return lines.groupBy("channel").agg(
        F.count_distinct("id").alias("orders"),
        sum_or_zero(F.col("line_revenue"), MONEY_SUM).alias("revenue"),
        F.sum("qty").cast("long").alias("items"),
        F.sum(_typed_cups()).cast("long").alias("cups"),
    )


def sales_by_tier(lines: DataFrame) -> DataFrame:
    """Always both tiers: orders by tier tag, revenue and cups by wholesale channel."""
    spark = lines.sparkSession
    spine = spark.createDataFrame([("tier-retail",), ("tier-wholesale",)], "tier string")
    orders = lines.groupBy("tier").agg(F.count_distinct("id").alias("orders"))
    money_tier = F.when(F.col("channel") == "wholesale", F.lit("tier-wholesale")).otherwise(F.lit("tier-retail"))
    money = lines.groupBy(money_tier.alias("tier")).agg(
        F.sum("line_revenue").alias("revenue"), F.sum(_typed_cups()).alias("cups")
    )
    out = spine.join(orders, "tier", "left").join(money, "tier", "left")
    return out.select(
        "tier", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("revenue").cast(MONEY_SUM), F.lit(0).cast(MONEY_SUM)).alias("revenue"),
        F.coalesce("cups", F.lit(0)).cast("long").alias("cups"),
    ).orderBy("tier")


def _typed(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("product_type").isNotNull() & (F.col("cup_count") > 0))


def sales_by_product_type(lines: DataFrame) -> DataFrame:
    return _typed(lines).groupBy("product_type").agg(
        F.sum("cups").cast("long").alias("cups"),
        sum_or_zero(F.col("line_revenue"), MONEY_SUM).alias("revenue"),
        F.count_distinct("id").alias("orders"),
    )


def cups_sold(lines: DataFrame) -> DataFrame:
    typed = _typed(lines)
    pt = F.col("product_type")

    def bucket(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("cups")).otherwise(0)), F.lit(0)).cast("long")

    return typed.agg(
        bucket(pt == "hornworm-cup").alias("hornworm"),
        bucket(pt == "silkworm-cup").alias("silkworm"),
        bucket(pt == "waxworm-cup").alias("waxworm"),
        bucket(~pt.isin("hornworm-cup", "silkworm-cup", "waxworm-cup")).alias("other"),
        bucket(F.lit(True)).alias("total"),
    )


def supply_breakdown(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("is_supply")).groupBy("supply_type").agg(
        sum_or_zero(F.col("line_revenue"), MONEY_SUM).alias("revenue"),
        F.sum("qty").cast("long").alias("items"),
        F.sum(F.when(F.col("cup_count") > 0, F.col("cups")).otherwise(0)).cast("long").alias("cups"),
    )


def sales_daily(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per store-local day: order totals are summed per order first, then lines
    are reduced per order, so no order total is repeated per line."""
    pt = F.col("product_type")
    counted = F.col("cup_count") > 0
    per_order = lines.groupBy("id").agg(
        F.sum(F.when(counted, F.col("cups")).otherwise(0)).alias("cups"),
        F.sum(F.when(counted & (pt == "hornworm-cup"), F.col("cups")).otherwise(0)).alias("hornworm_cups"),
        F.sum(F.when(counted & (pt == "silkworm-cup"), F.col("cups")).otherwise(0)).alias("silkworm_cups"),
    )
    days = orders.select(
        "id", F.try_to_date(F.substring("created_at_text", 1, 10)).alias("day"),
        F.col("total_price").try_cast("decimal(10,2)").alias("total_price"),
    ).join(per_order, "id", "left")
    return days.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"),
        sum_or_zero(F.col("total_price"), MONEY_SUM).alias("revenue"),
        F.coalesce(F.sum("cups"), F.lit(0)).cast("long").alias("cups"),
        F.coalesce(F.sum("hornworm_cups"), F.lit(0)).cast("long").alias("hornworm_cups"),
        F.coalesce(F.sum("silkworm_cups"), F.lit(0)).cast("long").alias("silkworm_cups"),
    ).orderBy("day")


def sales_dashboard(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every sales breakdown in one long table: section, key and measures."""
    def shape(df, section, key, orders_col="orders", revenue="revenue", items=None, cups="cups"):
        return df.select(
            F.lit(section).alias("section"), F.col(key).cast("string").alias("key"),
            (F.col(orders_col) if orders_col else F.lit(None)).cast("long").alias("orders"),
            (F.col(revenue) if revenue else F.lit(None)).cast(MONEY_SUM).alias("revenue"),
            (F.col(items) if items else F.lit(None)).cast("long").alias("items"),
            (F.col(cups) if cups else F.lit(None)).cast("long").alias("cups"),
        )

    totals = sales_totals(orders).select(
        F.lit("totals").alias("section"), F.lit("all").alias("key"), F.col("total_orders").alias("orders"),
        F.col("total_revenue").alias("revenue"), F.lit(None).cast("long").alias("items"),
        F.lit(None).cast("long").alias("cups"),
    )
    cups = cups_sold(lines)
    cup_rows = cups.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("key"), F.col(c).alias("cups")) for c in ("hornworm", "silkworm", "waxworm", "other", "total")
    ])).alias("r")).select("r.*")
    parts = [
        totals,
        shape(sales_by_channel(lines), "channel", "channel", items="items"),
        shape(sales_by_tier(lines), "tier", "tier"),
        shape(sales_by_product_type(lines), "product_type", "product_type"),
        shape(cup_rows, "cups_sold", "key", orders_col=None, revenue=None),
        shape(supply_breakdown(lines), "supply", "supply_type", orders_col=None, items="items"),
        shape(sales_daily(orders, lines), "daily", "day"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_amounts(orders: DataFrame, keys=("id",), carry=()) -> DataFrame:
    """Per order, from its own arrays: revenue, shipping paid and method, customer name and email, total."""
    revenue = array_sum(
        F.col("line_items"),
        lambda li: li["price"].try_cast("decimal(10,2)") * F.coalesce(li["quantity"], F.lit(0)),
        "decimal(12,2)",
    )
    shipping = array_sum(F.col("shipping_lines"), lambda s: s["price"].try_cast("decimal(10,2)"), "decimal(10,2)")
    name = trim_ws(F.concat_ws(" ", F.coalesce("customer.first_name", F.lit("")),
                               F.coalesce("customer.last_name", F.lit(""))))
    return orders.select(
        *keys, *[c for c in carry if c not in keys], F.col("name").alias("order_number"), revenue.alias("item_revenue"),
        shipping.alias("shipping_paid"),
        F.get(F.col("shipping_lines"), 0)["title"].alias("shipping_method"),
        F.when(name != "", name).otherwise(F.col("shipping_address.name")).alias("customer_name"),
        F.when(F.coalesce(F.col("customer.email"), F.lit("")) != "", F.col("customer.email"))
        .otherwise(F.col("email")).alias("customer_email"),
        F.col("total_price").try_cast("decimal(10,2)").alias("order_total"),
    )


def enrich_orders(orders: DataFrame, catalog: DataFrame, keys=("id",), carry=()) -> DataFrame:
    """Per order: revenue, COGS, shipping paid and method, customer name and email.

    COGS needs each line's unit cost, so lines are exploded, joined to the
    catalog on variant id and summed back per order.
    """
    dec = "decimal(12,2)"
    costs = catalog.select("variant_id", "unit_cost").filter(F.col("unit_cost").isNotNull())
    keys = list(keys)
    lines = orders.select(*keys, F.explode("line_items").alias("li")).select(
        *keys, F.col("li.variant_id").alias("variant_id"), F.coalesce(F.col("li.quantity"), F.lit(0)).alias("q")
    ).filter(F.col("variant_id").isNotNull())
    cogs = lines.join(costs, "variant_id").groupBy(*keys).agg(
        F.sum((F.col("unit_cost") * F.col("q")).cast(dec)).cast(dec).alias("cogs")
    )
    out = order_amounts(orders, keys, carry).join(cogs, keys, "left")
    return out.select(
        *keys, *[c for c in carry if c not in keys], "order_number", "item_revenue",
        F.when(F.coalesce(F.col("cogs"), F.lit(0)) != 0, F.col("cogs")).cast(dec).alias("total_cogs"),
        "shipping_paid", "shipping_method", "customer_name", "customer_email", "order_total",
    )


def product_margins(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per variant on any order line: orders, units, revenue, cost of goods and margin at today's unit cost.

    Lines without a variant share one row. Cost and margin are NULL where the
    catalog knows no cost. Lines are summed per variant and order first, so a
    best-seller is spread over its orders, and only sums meet the catalog.
    """
    qty = F.coalesce(F.col("line.quantity"), F.lit(0))
    price = F.coalesce(F.col("line.price").try_cast("decimal(10,2)"), F.lit(0).cast("decimal(10,2)"))
    lines = orders.select("id", F.explode("line_items").alias("line")).select(
        "id", F.col("line.variant_id").alias("variant_id"), qty.alias("units"), (price * qty).alias("revenue"))
    per_order = lines.groupBy("variant_id", "id").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    sold = per_order.groupBy("variant_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").cast("long").alias("units"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    cogs = (F.col("unit_cost") * F.col("units")).cast(MONEY_SUM)
    return sold.join(catalog.select("variant_id", "sku", "unit_cost"), "variant_id", "left").select(
        "variant_id", "sku", "orders", "units", "revenue", cogs.alias("cogs"), (F.col("revenue") - cogs).cast(MONEY_SUM).alias("margin"))


def weekly_store_demand(orders: DataFrame, product_tags: DataFrame) -> DataFrame:
    """Per (site, Monday week): orders, line revenue, hornworm and silkworm units.

    A line counts as cups when 'cup' is a substring of one of its texts (the
    product's tags, the order's tags, the line title); species likewise,
    hornworm first. No cup multiplier.
    """
    order_tags = F.transform(F.split(F.lower(F.coalesce(F.col("tags"), F.lit(""))), ","), lambda x: trim_ws(x))
    lines = orders.select(
        F.col("location_id").alias("site_id"), monday(F.col("created_at")).alias("week_start"),
        order_tags.alias("order_tags"), F.posexplode_outer("line_items").alias("place", "li"),
    ).select(
        "site_id", "week_start", "order_tags", F.col("li.product_id").alias("product_id"),
        F.lower(F.col("li.title")).alias("title"),
        F.coalesce(F.col("li.quantity"), F.lit(0)).alias("qty"),
        F.coalesce(F.col("li.price").try_cast("decimal(10,2)"), F.lit(0).cast("decimal(10,2)")).alias("price"),
        (F.coalesce("place", F.lit(0)) == 0).alias("is_first"),
    )
    lines = lines.join(product_tags.select("product_id", F.col("tags").alias("ptags")), "product_id", "left")
    texts = F.concat(F.coalesce(F.col("ptags"), F.array().cast("array<string>")), F.col("order_tags"))

    def mentions(word):
        return F.exists(texts, lambda t: t.contains(word)) | F.coalesce(F.col("title").contains(word), F.lit(False))

    is_cup = mentions("cup")
    horn = is_cup & mentions("hornworm")
    silk = is_cup & ~mentions("hornworm") & mentions("silkworm")
    # An order counts with its first line, or with the empty one that stands for no lines.
    out = lines.groupBy("site_id", "week_start").agg(
        F.count_if("is_first").alias("orders"),
        F.sum((F.col("price") * F.col("qty")).cast("decimal(12,2)")).alias("revenue"),
        F.sum(F.when(horn, F.col("qty")).otherwise(0)).alias("hornworm_cups"),
        F.sum(F.when(silk, F.col("qty")).otherwise(0)).alias("silkworm_cups"),
    )
    return out.select(
        "site_id", "week_start", F.col("orders").cast("int").alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(12,2)").alias("revenue"),
        F.col("hornworm_cups").cast("int").alias("hornworm_cups"), F.col("silkworm_cups").cast("int").alias("silkworm_cups"),
    )


def merge_store_weeks(stored: DataFrame | None, weeks: DataFrame) -> DataFrame:
    """Overwrite the (site, week) rows present in ``weeks``; other stored weeks survive."""
    if stored is None:
        return weeks
    kept = join_same(stored, weeks.select("site_id", "week_start"), ["site_id", "week_start"], "left_anti")
    return kept.unionByName(weeks)
