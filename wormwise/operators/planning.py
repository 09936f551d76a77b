"""Demand and production planning per site.

Posted vendor forecasts, marketplace months and pours become keyed tables
(the last post by (seq, position) wins per key). Those tables and the store
weekly demand feed the planners: trailing means, the blended demand summary,
this week's forecast and snapshot, the four-Wednesday pour plan and the
accuracy score of past snapshots.

Rounding follows R(x) = floor(x + 0.5) on doubles at every intermediate step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wormwise.functions.columns import join_same, js_round, leading_int, lenient_decimal, monday
from wormwise.sources.form_posts import dated_entries

# Vendor SKU -> physical cups per unit; zero-mapped SKUs are not planned.
VENDOR_CUPS_PER_SKU = {
    "HW25COUNT": 1, "HW50COUNT": 2, "HW75COUNT": 3, "HW100COUNT": 4,
    "SILKWORMS25CTCUP": 0, "SILKWORMS50CTCUP": 0, "SILKWORMS75CTCUP": 0, "SILKWORMS100CTCUP": 0,
}
SHRINKAGE = 76          # cups lost per pour
BUFFER = 0.10           # safety buffer on demand
WEEKS_PER_MONTH = 4.33
STORE_WEEKS = 12        # store weeks in the trailing mean
MARKET_MONTHS = 6       # marketplace months in the summary's trailing mean


def _int_text(c: Column) -> Column:
    return F.coalesce(c.try_cast("int"), c.try_cast("double").cast("int"))


def _last_by_key(rows: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Per key, the row with the greatest (seq, position); partial aggregation."""
    order = F.struct("seq", "position")
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("_l"))
    return latest.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in cols])


def _vendor_entries(posts: DataFrame) -> DataFrame:
    """Every posted forecast of a planned SKU."""
    rows = dated_entries(posts, "vendor-forecast").select(
        "seq", "received_at", "site_id", "position", F.col("entry.sku").alias("sku"),
        F.try_to_date(F.col("entry.month")).alias("forecast_month"),
        _int_text(F.col("entry.units")).alias("sku_units"),
        F.coalesce(F.nullif(F.col("entry.source"), F.lit("")), F.lit("api")).alias("source"),
    )
    cups = F.create_map(*[x for k, v in VENDOR_CUPS_PER_SKU.items() for x in (F.lit(k), F.lit(v))])
    rows = rows.withColumn("cups_per_sku", F.coalesce(F.try_element_at(cups, F.col("sku")), F.lit(0)))
    return rows.filter(F.col("cups_per_sku") != 0)


def vendor_forecasts(posts: DataFrame) -> DataFrame:
    rows = _vendor_entries(posts)
    keys = ["site_id", "forecast_month", "sku"]
    last = _last_by_key(rows, keys, ["sku_units", "source"])
    first = rows.groupBy(*keys).agg(F.min_by("cups_per_sku", F.struct("seq", "position")).alias("cups_per_sku"))
    out = join_same(last, first, keys, "inner")
    return out.select(
        *keys, F.col("sku_units").cast("int").alias("sku_units"), F.col("cups_per_sku").cast("int").alias("cups_per_sku"),
        (F.col("sku_units") * F.col("cups_per_sku")).cast("int").alias("physical_cups"), "source",
    )


def _marketplace_entries(posts: DataFrame) -> DataFrame:
    return dated_entries(posts, "marketplace-months").select(
        "seq", "received_at", "site_id", "position", F.try_to_date(F.col("entry.month")).alias("sales_month"),
        F.coalesce(_int_text(F.col("entry.units")), F.lit(0)).alias("units_sold"),
        lenient_decimal(F.col("entry.revenue"), 12, 2).alias("revenue"),
        F.coalesce(_int_text(F.col("entry.active_days")), F.lit(0)).alias("active_days"),
    )


def marketplace_months(posts: DataFrame) -> DataFrame:
    out = _last_by_key(_marketplace_entries(posts), ["site_id", "sales_month"], ["units_sold", "revenue", "active_days"])
    return out.select(
        "site_id", "sales_month", F.col("units_sold").cast("int").alias("units_sold"),
        F.col("revenue").cast("decimal(12,2)").alias("revenue"), F.col("active_days").cast("int").alias("active_days"),
    )


def pour_log(posts: DataFrame) -> DataFrame:
    rows = dated_entries(posts, "pour-sync").select(
        "seq", "site_id", "position", F.try_to_date(F.col("entry.date")).alias("pour_date"),
        F.coalesce(leading_int(F.col("entry.cups_24ct")), F.lit(0)).alias("cups_24ct"),
        F.coalesce(leading_int(F.col("entry.cups_12ct")), F.lit(0)).alias("cups_12ct"),
    )
    out = _last_by_key(rows, ["site_id", "pour_date"], ["cups_24ct", "cups_12ct"])
    return out.select(
        "site_id", "pour_date", F.col("cups_24ct").cast("int").alias("cups_24ct"),
        F.col("cups_12ct").cast("int").alias("cups_12ct"), F.lit(SHRINKAGE).cast("int").alias("shrinkage"),
        F.greatest(F.col("cups_24ct") + F.col("cups_12ct") - SHRINKAGE, F.lit(0)).cast("int").alias("sellable_cups"),
    )


def _as_of(as_of: str) -> Column:
    return F.to_timestamp(F.lit(as_of))


def trailing_positive_mean(series: DataFrame, keys: list[str], period: str, value: str, n: int | None) -> DataFrame:
    """Mean of ``value`` over the latest ``n`` periods with value > 0 (all when None)."""
    rows = series.filter(F.col(value) > 0)
    if n is not None:
        w = Window.partitionBy(*keys).orderBy(F.col(period).desc())
        rows = rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    return rows.groupBy(*keys).agg(F.avg(F.col(value).cast("double")).alias("mean"))


def site_means(posts: DataFrame, store_weeks: DataFrame) -> DataFrame:
    months = marketplace_months(posts)
    sites = posts.select("site_id").union(store_weeks.select("site_id")).distinct()
    store = trailing_positive_mean(store_weeks, ["site_id"], "week_start", "hornworm_cups", STORE_WEEKS)
    m6 = trailing_positive_mean(months, ["site_id"], "sales_month", "units_sold", MARKET_MONTHS)
    mall = trailing_positive_mean(months, ["site_id"], "sales_month", "units_sold", None)
    out = sites
    for means, name in ((store, "store_mean_12"), (m6, "market_mean_6"), (mall, "market_mean_all")):
        out = join_same(out, means.withColumnRenamed("mean", name), ["site_id"], "left")
    return out.select(
        "site_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("store_mean_12", "market_mean_6", "market_mean_all")]
    )


def vendor_monthly(forecasts: DataFrame) -> DataFrame:
    return forecasts.groupBy("site_id", "forecast_month").agg(
        F.sum("physical_cups").cast("long").alias("total_cups"), F.sum("sku_units").cast("long").alias("total_skus")
    ).orderBy("site_id", "forecast_month")


def _vendor_cups_in_month(forecasts: DataFrame, month_col: Column) -> DataFrame:
    return forecasts.filter(F.col("forecast_month") == month_col).groupBy("site_id").agg(
        F.sum("physical_cups").alias("vendor_cups")
    )


def recent_pours(pours: DataFrame, as_of: str, days: int = 28) -> DataFrame:
    cutoff = _as_of(as_of) - F.expr(f"INTERVAL {days} DAYS")
    recent = pours.filter(F.col("pour_date").cast("timestamp") >= cutoff)
    agg = recent.groupBy("site_id").agg(
        F.sum("sellable_cups").alias("total_sellable"), F.count(F.lit(1)).alias("pour_count"),
        F.max("pour_date").alias("last_pour"),
    )
    sites = pours.select("site_id").distinct()
    return join_same(sites, agg, ["site_id"], "left").select(
        "site_id", F.coalesce("total_sellable", F.lit(0)).cast("long").alias("total_sellable"),
        F.coalesce("pour_count", F.lit(0)).cast("long").alias("pour_count"), "last_pour",
    )


def weekly_pours(pours: DataFrame, as_of: str, n: int = 12) -> DataFrame:
    cutoff = _as_of(as_of) - F.expr(f"INTERVAL {7 * n} DAYS")
    return pours.filter(F.col("pour_date").cast("timestamp") >= cutoff).groupBy(
        "site_id", monday(F.col("pour_date")).alias("week_start")
    ).agg(
        F.sum("sellable_cups").cast("long").alias("sellable_cups"),
        F.sum(F.col("cups_24ct") + F.col("cups_12ct")).cast("long").alias("total_poured"),
    )


def latest_pours(pours: DataFrame, n: int = 52) -> DataFrame:
    w = Window.partitionBy("site_id").orderBy(F.col("pour_date").desc())
    return pours.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn").orderBy(
        "site_id", F.col("pour_date").desc()
    )


def demand_history(store_weeks: DataFrame, months: DataFrame, pours: DataFrame, as_of: str) -> DataFrame:
    cutoff = _as_of(as_of) - F.expr("INTERVAL 12 MONTHS")
    weeks = store_weeks.filter(F.col("week_start").cast("timestamp") >= cutoff).select(
        "site_id", F.lit("store_week").alias("series"), F.col("week_start").alias("period"),
        F.col("hornworm_cups").cast("long").alias("units"), F.col("revenue").cast("decimal(12,2)").alias("revenue"),
    )
    mk = months.select(
        "site_id", F.lit("marketplace_month").alias("series"), F.col("sales_month").alias("period"),
        F.col("units_sold").cast("long").alias("units"), F.col("revenue").cast("decimal(12,2)").alias("revenue"),
    )
    pr = pours.select(
        "site_id", F.lit("pour").alias("series"), F.col("pour_date").alias("period"),
        F.col("sellable_cups").cast("long").alias("units"), F.lit(None).cast("decimal(12,2)").alias("revenue"),
    )
    return weeks.unionByName(mk).unionByName(pr).orderBy("site_id", "series", "period")


def _target(d: Column) -> Column:
    return js_round(d * F.lit(1 + BUFFER)) + SHRINKAGE


def demand_summary(forecasts: DataFrame, means: DataFrame, pours: DataFrame, as_of: str) -> DataFrame:
    month = F.trunc(F.to_date(_as_of(as_of)), "month")
    vendor = _vendor_cups_in_month(forecasts, month)
    recent = recent_pours(pours, as_of).select("site_id", "total_sellable")
    base = join_same(join_same(means, vendor, ["site_id"], "left"), recent, ["site_id"], "left")
    chewy = F.coalesce(F.col("vendor_cups"), F.lit(0)).cast("long")
    amazon = js_round(F.col("market_mean_6"))
    shop_w = js_round(F.col("store_mean_12"))
    shop_m = js_round(shop_w * F.lit(WEEKS_PER_MONTH))
    total = chewy + amazon + shop_m
    weekly = js_round(total / F.lit(WEEKS_PER_MONTH))
    poured = F.coalesce(F.col("total_sellable"), F.lit(0)).cast("long")
    inv = F.when(weekly > 0, js_round(poured / weekly * 10) / 10.0).otherwise(F.lit(0.0))
    return base.select(
        "site_id", chewy.cast("int").alias("chewy_monthly"), amazon.cast("int").alias("amazon_monthly"),
        shop_w.cast("int").alias("shopify_weekly"), shop_m.cast("int").alias("shopify_monthly"),
        total.cast("int").alias("total_monthly"), weekly.cast("int").alias("weekly_demand"),
        _target(weekly).cast("int").alias("pour_recommendation"), poured.alias("recent_poured"),
        inv.cast("double").alias("weeks_of_inventory"),
    )


def _week_demand() -> dict[str, Column]:
    """One week's demand per channel, its total and the pour, from a site's ``vendor_cups`` of the month and its means."""
    chewy = js_round(F.coalesce(F.col("vendor_cups"), F.lit(0)) / F.lit(WEEKS_PER_MONTH))
    amazon = js_round(F.col("market_mean_all") / F.lit(WEEKS_PER_MONTH))
    shop = js_round(F.col("store_mean_12"))
    total = chewy + amazon + shop
    return {"chewy_demand": chewy, "amazon_demand": amazon, "shopify_demand": shop, "forecasted_demand": total, "pour_recommended": _target(total)}


def weekly_forecast(forecasts: DataFrame, means: DataFrame, as_of: str) -> DataFrame:
    """This week's demand; the vendor month is the month of as_of, not of its Monday."""
    day = F.to_date(_as_of(as_of))
    vendor = _vendor_cups_in_month(forecasts, F.trunc(day, "month"))
    base = join_same(means, vendor, ["site_id"], "left")
    return base.select("site_id", F.trunc(day, "week").alias("week_start"), *[c.cast("int").alias(name) for name, c in _week_demand().items()])


def snapshot_rows(forecast: DataFrame) -> DataFrame:
    return forecast.select(
        "site_id", "week_start", "forecasted_demand", "chewy_demand", "amazon_demand", "shopify_demand",
        "pour_recommended",
    )


def save_snapshot(stored: DataFrame | None, snapshot: DataFrame) -> DataFrame:
    """Store this week's rows; a later run of the same week replaces them."""
    if stored is None:
        return snapshot
    kept = join_same(stored, snapshot.select("site_id", "week_start"), ["site_id", "week_start"], "left_anti")
    return kept.unionByName(snapshot)


def pour_plan(forecasts: DataFrame, means: DataFrame, as_of: str, n: int = 4) -> DataFrame:
    """Channel demand, buffer and target for the next ``n`` Wednesdays after as_of."""
    day = F.to_date(_as_of(as_of))
    first_wed = F.next_day(day, "Wed")
    weds = means.select("site_id", "market_mean_all", "store_mean_12", F.explode(
        F.sequence(first_wed, F.date_add(first_wed, 7 * (n - 1)), F.expr("INTERVAL 7 DAYS"))
    ).alias("wednesday"))
    # Vendor months: the first n months at or after as_of's month that have rows.
    month_totals = forecasts.filter(F.col("forecast_month") >= F.trunc(day, "month")).groupBy(
        "site_id", "forecast_month").agg(F.sum("physical_cups").alias("vendor_cups"))
    w = Window.partitionBy("site_id").orderBy("forecast_month")
    month_totals = month_totals.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")
    plan = join_same(
        weds.withColumn("forecast_month", F.trunc("wednesday", "month")), month_totals, ["site_id", "forecast_month"], "left")
    chewy = F.when(F.col("vendor_cups").isNotNull(), js_round(F.col("vendor_cups") / F.lit(WEEKS_PER_MONTH))).otherwise(0)
    amazon = js_round(F.col("market_mean_all") / F.lit(WEEKS_PER_MONTH))
    shop = js_round(F.col("store_mean_12"))
    total = chewy + amazon + shop
    return plan.select(
        "site_id", "wednesday", chewy.cast("int").alias("chewy_demand"), amazon.cast("int").alias("amazon_demand"),
        shop.cast("int").alias("shopify_demand"), total.cast("int").alias("total_demand"),
        _target(total).cast("int").alias("pour_target"), js_round(total * F.lit(BUFFER)).cast("int").alias("safety_buffer"),
        F.lit(SHRINKAGE).cast("int").alias("shrinkage"),
    ).orderBy("site_id", "wednesday")


def forecast_accuracy(snapshots: DataFrame, store_weeks: DataFrame, pours: DataFrame, as_of: str, n: int = 12):
    """Latest n snapshots per site beside that week's actual store cups and pours."""
    cutoff = _as_of(as_of) - F.expr(f"INTERVAL {7 * n} DAYS")
    w = Window.partitionBy("site_id").orderBy(F.col("week_start").desc())
    snaps = snapshots.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")
    store = store_weeks.filter(F.col("week_start").cast("timestamp") >= cutoff).select(
        "site_id", "week_start", F.col("hornworm_cups").alias("actual_store_cups"))
    poured = weekly_pours(pours, as_of, n).select(
        "site_id", "week_start", F.col("total_poured").alias("actual_poured"),
        F.col("sellable_cups").alias("actual_sellable"))
    return _beside_actuals(snaps, store, poured).select(
        "site_id", "week_start", "forecasted_demand", "actual_store_cups", "actual_poured", "actual_sellable", "overall_pct",
        "store_variance", "pour_variance")


def _beside_actuals(forecasts: DataFrame, store: DataFrame, poured: DataFrame) -> DataFrame:
    """Weekly forecasts with that week's store cups and pours, 0 where there are none, and the variances."""
    out = join_same(join_same(forecasts, store, ["site_id", "week_start"], "left"), poured, ["site_id", "week_start"], "left")
    actual_store = F.coalesce(F.col("actual_store_cups"), F.lit(0))
    actual_poured = F.coalesce(F.col("actual_poured"), F.lit(0)).cast("long")
    estimate = actual_store + F.col("chewy_demand") + F.col("amazon_demand")
    fd = F.col("forecasted_demand")
    pct = F.when(fd > 0, js_round((estimate - fd) / fd.cast("double") * 100)).otherwise(0)
    return out.select(
        *[c for c in forecasts.columns if c != "forecasted_demand"], fd.cast("int").alias("forecasted_demand"),
        actual_store.cast("int").alias("actual_store_cups"), actual_poured.alias("actual_poured"),
        F.coalesce(F.col("actual_sellable"), F.lit(0)).cast("long").alias("actual_sellable"),
        pct.cast("int").alias("overall_pct"),
        (actual_store - F.col("shopify_demand")).cast("int").alias("store_variance"),
        (actual_poured - F.col("pour_recommended")).cast("long").alias("pour_variance"),
    )


def _weeks(first: Column, last: Column) -> Column:
    """The Mondays from ``first`` to ``last``, none if they lie the other way round."""
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 7 DAYS")))


def _known_by_week(entries: DataFrame, keys: list[str], value: str, first: Column, last: Column) -> DataFrame:
    """What a table of posted ``entries`` held at the start of each Monday ``week_start``: the last entry received before, per key.

    An entry holds from the first Monday after it came in until one with a
    greater (seq, position) is known. Entries are reduced to one per key and
    Monday first, so the window over a key is no longer than the weeks.
    """
    order = F.struct("seq", "position")
    seen = entries.withColumn("since", F.next_day(F.to_date("received_at"), "Mon")).groupBy(*keys, "since").agg(
        F.max(order).alias("at"), F.max_by(value, order).alias(value))
    later = Window.partitionBy(*keys).orderBy(F.col("at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    seen = seen.withColumn("until", F.min("since").over(later))
    weeks = _weeks(F.greatest("since", first), F.least(F.date_sub("until", 7), last))
    return seen.select(*keys, value, F.explode(weeks).alias("week_start"))


def forecast_backtest(posts: DataFrame, store_weeks: DataFrame, first_week: str, last_week: str) -> DataFrame:
    """The forecast that each site would have had every Monday, from what was known then, beside what happened.

    Posts count from the first Monday after they came in, store weeks from the
    Monday after them, so later data never changes an earlier forecast.
    """
    first, last = F.to_date(F.lit(first_week)), F.to_date(F.lit(last_week))
    key = ["site_id", "week_start"]
    vendor = _vendor_entries(posts).withColumn("cups", F.col("sku_units") * F.col("cups_per_sku"))
    vendor = _known_by_week(vendor, ["site_id", "forecast_month", "sku"], "cups", first, last)
    vendor = vendor.filter(F.col("forecast_month") == F.trunc("week_start", "month")).groupBy(*key).agg(F.sum("cups").alias("vendor_cups"))
    market = _known_by_week(_marketplace_entries(posts), ["site_id", "sales_month"], "units_sold", first, last)
    market = trailing_positive_mean(market, key, "sales_month", "units_sold", None).withColumnRenamed("mean", "market_mean_all")
    # A week with sales is among the latest twelve until the twelfth one after it is known.
    replaced = F.lead("week_start", STORE_WEEKS).over(Window.partitionBy("site_id").orderBy("week_start"))
    recent = store_weeks.filter("hornworm_cups > 0").select("site_id", "hornworm_cups", F.col("week_start").alias("sold"), replaced.alias("until"))
    recent = recent.select("site_id", "hornworm_cups", F.explode(
        _weeks(F.greatest(F.date_add("sold", 7), first), F.least("until", last))).alias("week_start"))
    store = recent.groupBy(*key).agg(F.avg(F.col("hornworm_cups").cast("double")).alias("store_mean_12"))
    base = posts.select("site_id").union(store_weeks.select("site_id")).distinct().select("site_id", F.explode(_weeks(first, last)).alias("week_start"))
    for known in (vendor, market, store):
        base = join_same(base, known, key, "left")
    forecasts = base.fillna(0.0, ["market_mean_all", "store_mean_12"]).select(*key, *[c.cast("int").alias(name) for name, c in _week_demand().items()])
    poured = pour_log(posts).groupBy("site_id", monday(F.col("pour_date")).alias("week_start")).agg(
        F.sum(F.col("cups_24ct") + F.col("cups_12ct")).alias("actual_poured"), F.sum("sellable_cups").alias("actual_sellable"))
    sold = store_weeks.select(*key, F.col("hornworm_cups").alias("actual_store_cups"))
    return _beside_actuals(forecasts, sold, poured).select(
        *key, "chewy_demand", "amazon_demand", "shopify_demand", "forecasted_demand", "pour_recommended", "actual_store_cups", "actual_poured",
        "overall_pct", "store_variance", "pour_variance")
