"""Breeding production: egg collections, pre-pupae mortality and yield.

The yield projection spreads each harvest day's surviving females over later
laying days with a fixed emergence x laying kernel (45 lags from 5 to 21
days). The kernel is a literal array exploded per harvest day, never a join,
and the per-day sum is bounded by the kernel's span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wormwise.functions.columns import in_midnight_range, js_round, sum_or_zero, tenths_ratio

PRE_EMERGENCE_MORTALITY = 0.15
FEMALE_RATIO = 0.5
EGGS_PER_FEMALE = 500
COLLECTION_EFFICIENCY = 0.85
# Days after harvest on which females emerge, with the share emerging that day.
EMERGENCE = ((4, 0.33), (5, 0.34), (6, 0.33))
# Share of a female's eggs laid on nights 1..15 after emergence, in percent.
LAYING_PERCENT = (0, 0, 2, 4, 7, 10, 13, 15, 14, 12, 9, 6, 4, 3, 1)
LOOKBACK_DAYS = 25  # longest emergence offset plus laying nights, with margin


def _day(c: Column) -> Column:
    return F.to_date(c)


def eggs_daily(eggs: DataFrame, start: str, end: str) -> DataFrame:
    rows = eggs.filter(in_midnight_range(F.col("collection_date"), start, end))
    return rows.groupBy("site_id", _day(F.col("collection_date")).alias("date")).agg(
        F.sum("weight_grams").cast("decimal(20,2)").alias("total_weight"),
        F.sum("egg_count").cast("long").alias("total_eggs"),
    ).orderBy("site_id", "date")


def eggs_summary(eggs: DataFrame, start: str, end: str) -> DataFrame:
    rows = eggs.filter(in_midnight_range(F.col("collection_date"), start, end))
    return rows.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("total_collections"),
        sum_or_zero(F.col("weight_grams"), "decimal(20,2)").alias("total_weight"),
        F.coalesce(F.sum("egg_count"), F.lit(0)).cast("long").alias("total_eggs"),
        F.coalesce(F.avg(F.col("weight_grams").cast("double")), F.lit(0.0)).alias("avg_weight"),
        F.coalesce(F.avg(F.col("egg_count").cast("double")), F.lit(0.0)).alias("avg_eggs"),
    )


def _mortality(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("count").cast("long").alias("collected"),
        F.sum(F.coalesce("dead_count", F.lit(0))).cast("long").alias("dead"),
    )


def _rate(dead: Column, collected: Column) -> Column:
    return F.coalesce(tenths_ratio(dead, collected, 5), F.lit(0).cast("decimal(5,1)"))


def mortality_daily(harvests: DataFrame, start: str, end: str) -> DataFrame:
    rows = harvests.filter(in_midnight_range(F.col("date"), start, end)).withColumn("day", _day(F.col("date")))
    out = _mortality(rows, ["site_id", "day"])
    return out.select(
        "site_id", F.col("day").alias("date"), "collected", "dead", (F.col("collected") - F.col("dead")).alias("alive"),
        _rate(F.col("dead"), F.col("collected")).alias("mortality_rate"),
    ).orderBy("site_id", "date")


def mortality_by_shelf(harvests: DataFrame, start: str, end: str) -> DataFrame:
    rows = harvests.filter(in_midnight_range(F.col("date"), start, end))
    out = _mortality(rows, ["site_id", "shelf_number"])
    return out.select(
        "site_id", "shelf_number", "collected", "dead", _rate(F.col("dead"), F.col("collected")).alias("mortality_rate"),
        "entries",
    ).orderBy("site_id", "shelf_number")


def mortality_summary(harvests: DataFrame, start: str, end: str) -> DataFrame:
    rows = harvests.filter(in_midnight_range(F.col("date"), start, end))
    out = _mortality(rows, ["site_id"])
    sites = harvests.select("site_id").distinct()
    out = sites.join(out, "site_id", "left")
    entries, collected, dead = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("entries", "collected", "dead"))
    return out.select(
        "site_id", entries.alias("entries"), collected.alias("collected"), dead.alias("dead"),
        _rate(dead, collected).alias("mortality_rate"),
    )


def _kernel() -> Column:
    """The 45 (offset, night, share, weight) lags as one literal array."""
    terms = []
    for offset, share in EMERGENCE:
        for night, pct in enumerate(LAYING_PERCENT, start=1):
            terms.append(F.struct(
                F.lit(offset).alias("offset"), F.lit(offset + night).alias("lag"),
                F.lit(share).alias("share"), F.lit(pct / 100).alias("weight"),
            ))
    return F.array(*terms)


def project_yield(harvests: DataFrame, start: str, end: str) -> DataFrame:
    """Predicted eggs per site and day from start to end (0 when nothing lands).

    Harvests are summed per site and day first (the model is not linear in
    shelves because of the one-female floor), then each day is expanded by
    the kernel and the contributions are summed per landing day in
    (harvest day, offset) order so the floating sum is reproducible.
    """
    lo = F.to_timestamp(F.lit(start)) - F.expr(f"INTERVAL {LOOKBACK_DAYS} DAYS")
    hi = F.to_timestamp(F.lit(end))
    daily = harvests.filter((F.col("date") >= lo) & (F.col("date") <= hi)).groupBy(
        "site_id", _day(F.col("date")).alias("hday")
    ).agg((F.sum("count") - F.sum(F.coalesce("dead_count", F.lit(0)))).alias("alive"))
    daily = daily.filter(F.col("alive") > 0)
    females = F.col("alive").cast("double") * F.lit(1 - PRE_EMERGENCE_MORTALITY) * F.lit(FEMALE_RATIO)
    terms = daily.select("site_id", "hday", females.alias("females"), F.explode(_kernel()).alias("k"))
    emerging = F.col("females") * F.col("k.share")
    terms = terms.filter(emerging >= 1).select(
        "site_id", "hday", F.col("k.offset").alias("offset"), F.col("k.lag").alias("lag"),
        (emerging * F.lit(EGGS_PER_FEMALE) * F.lit(COLLECTION_EFFICIENCY) * F.col("k.weight")).alias("eggs"),
    ).withColumn("date", F.date_add("hday", F.col("lag")))
    terms = terms.filter((F.col("date") >= F.to_date(F.lit(start))) & (F.col("date") <= F.to_date(F.lit(end))))
    per_day = terms.groupBy("site_id", "date").agg(
        F.array_sort(F.collect_list(F.struct("hday", "offset", "lag", "eggs"))).alias("t")
    ).select("site_id", "date", F.aggregate("t", F.lit(0.0), lambda acc, x: acc + x["eggs"]).alias("eggs"))
    sites = harvests.select("site_id").distinct()
    days = sites.select("site_id", F.explode(_day_range(start, end)).alias("date"))
    return days.join(per_day, ["site_id", "date"], "left").select(
        "site_id", "date", F.coalesce(js_round(F.col("eggs")), F.lit(0)).cast("long").alias("predicted")
    )


def _day_range(start: str, end: str) -> Column:
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    return F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))


def yield_timeline(harvests: DataFrame, eggs: DataFrame, start: str, end: str) -> DataFrame:
    predicted = project_yield(harvests, start, end)
    sites = harvests.select("site_id").union(eggs.select("site_id")).distinct()
    days = sites.select("site_id", F.explode(_day_range(start, end)).alias("date"))
    actual = eggs.filter(in_midnight_range(F.col("collection_date"), start, end)).groupBy(
        "site_id", _day(F.col("collection_date")).alias("date")
    ).agg(F.sum("egg_count").alias("actual"), F.sum("weight_grams").alias("actual_weight"))
    out = days.join(predicted, ["site_id", "date"], "left").join(actual, ["site_id", "date"], "left")
    act = F.coalesce(F.col("actual"), F.lit(0)).cast("long")
    return out.select(
        "site_id", "date", F.coalesce("predicted", F.lit(0)).cast("long").alias("predicted"), act.alias("actual"),
        F.coalesce(F.col("actual_weight").cast("decimal(20,2)"), F.lit(0).cast("decimal(20,2)")).alias("actual_weight"),
        (act != 0).alias("is_real"),
    )


def spread_collections(timeline: DataFrame) -> DataFrame:
    """Share each collection with the run of empty days before it.

    The anchor of a day is the next collection day at or after it (a running
    minimum over the site's days in reverse); a run is all days sharing an
    anchor. Windows are partitioned by site over one row per calendar day.
    """
    is_coll = F.col("is_real") & (F.col("actual") > 0)
    ahead = Window.partitionBy("site_id").orderBy("date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    t = timeline.withColumn("_anchor", F.min(F.when(is_coll, F.col("date"))).over(ahead))
    run = Window.partitionBy("site_id", "_anchor")
    t = t.withColumn("_len", F.count(F.lit(1)).over(run)).withColumn(
        "_amount", F.max(F.when(F.col("date") == F.col("_anchor"), F.col("actual"))).over(run)
    )
    in_run = F.col("_anchor").isNotNull()
    share = js_round(F.col("_amount").cast("double") / F.col("_len"))
    interpolated = in_run & (F.col("date") < F.col("_anchor"))
    return t.select(
        "site_id", "date", "predicted",
        F.when(in_run, share).otherwise(F.col("actual")).cast("long").alias("actual"),
        "actual_weight",
        F.when(interpolated, F.lit(False)).otherwise(F.col("is_real")).alias("is_real"),
        interpolated.alias("is_interpolated"),
    )


def yield_accuracy(spread: DataFrame) -> DataFrame:
    out = spread.groupBy("site_id").agg(
        F.sum("predicted").cast("long").alias("total_predicted"), F.sum("actual").cast("long").alias("total_actual")
    ).withColumn("variance", F.col("total_actual") - F.col("total_predicted"))
    return out.select(
        "site_id", "total_predicted", "total_actual", "variance",
        tenths_ratio(F.col("total_actual"), F.col("total_predicted")).alias("accuracy"),
        tenths_ratio(F.col("variance"), F.col("total_predicted")).alias("variance_pct"),
    )


# Reference SQL (DuckDB, tables as views, session time zone UTC) for the
# standard window 2026-03-01 .. 2026-05-31, used to test the jobs. Rates use
# integer arithmetic so halves round exactly.
_IN_WINDOW = """{col} >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND {col} <= TIMESTAMPTZ '2026-05-31 00:00:00+00'"""

EGGS_DAILY_SQL = f"""
SELECT site_id, CAST(collection_date AS DATE) AS date,
       sum(weight_grams)::DECIMAL(20,2) AS total_weight,
       sum(egg_count)::BIGINT AS total_eggs
FROM egg_collections
WHERE {_IN_WINDOW.format(col="collection_date")}
GROUP BY 1, 2
ORDER BY 1, 2
"""

MORTALITY_DAILY_SQL = f"""
WITH d AS (
  SELECT site_id, CAST(date AS DATE) AS date,
         sum(count)::BIGINT AS collected,
         sum(coalesce(dead_count, 0))::BIGINT AS dead
  FROM harvest_entries
  WHERE {_IN_WINDOW.format(col="date")}
  GROUP BY 1, 2
)
SELECT site_id, date, collected, dead, (collected - dead)::BIGINT AS alive,
       CASE WHEN collected > 0
            THEN (((2000 * dead + collected) // (2 * collected))::DECIMAL(18,0) / 10)::DECIMAL(5,1)
            ELSE 0::DECIMAL(5,1) END AS mortality_rate
FROM d
ORDER BY 1, 2
"""

EGGS_SUMMARY_SQL = f"""
SELECT site_id,
       count(*)::BIGINT AS total_collections,
       coalesce(sum(weight_grams), 0)::DECIMAL(20,2) AS total_weight,
       coalesce(sum(egg_count), 0)::BIGINT AS total_eggs,
       coalesce(avg(weight_grams::DOUBLE), 0)::DOUBLE AS avg_weight,
       coalesce(avg(egg_count::DOUBLE), 0)::DOUBLE AS avg_eggs
FROM egg_collections
WHERE {_IN_WINDOW.format(col="collection_date")}
GROUP BY site_id
"""

MORTALITY_BY_SHELF_SQL = f"""
WITH d AS (
  SELECT site_id, shelf_number,
         sum(count)::BIGINT AS collected,
         sum(coalesce(dead_count, 0))::BIGINT AS dead,
         count(*)::BIGINT AS entries
  FROM harvest_entries
  WHERE {_IN_WINDOW.format(col="date")}
  GROUP BY 1, 2
)
SELECT site_id, shelf_number, collected, dead,
       CASE WHEN collected > 0
            THEN (((2000 * dead + collected) // (2 * collected))::DECIMAL(18,0) / 10)::DECIMAL(5,1)
            ELSE 0::DECIMAL(5,1) END AS mortality_rate,
       entries
FROM d
ORDER BY 1, 2
"""

MORTALITY_SUMMARY_SQL = f"""
WITH s AS (SELECT DISTINCT site_id FROM harvest_entries),
d AS (
  SELECT site_id, count(*)::BIGINT AS entries, sum(count)::BIGINT AS collected,
         sum(coalesce(dead_count, 0))::BIGINT AS dead
  FROM harvest_entries
  WHERE {_IN_WINDOW.format(col="date")}
  GROUP BY 1
)
SELECT s.site_id,
       coalesce(d.entries, 0)::BIGINT AS entries,
       coalesce(d.collected, 0)::BIGINT AS collected,
       coalesce(d.dead, 0)::BIGINT AS dead,
       CASE WHEN coalesce(d.collected, 0) > 0
            THEN (((2000 * d.dead + d.collected) // (2 * d.collected))::DECIMAL(18,0) / 10)::DECIMAL(5,1)
            ELSE 0::DECIMAL(5,1) END AS mortality_rate
FROM s LEFT JOIN d USING (site_id)
"""
