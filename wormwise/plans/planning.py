"""Runners for demand planning, payroll and production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wormwise.operators import payroll as pay
from wormwise.operators import planning as plan
from wormwise.operators import production as prod
from wormwise.plans import sales
from wormwise.sources.form_posts import rejected_posts
from wormwise.sources.tables import read_table

AS_OF = "2026-07-01 12:00:00"
BACKTEST_WEEKS = ("2025-07-07", "2026-06-22")
PAYROLL_WEEK = "2026-06-29"
PRODUCTION_RANGE = ("2026-03-01", "2026-05-31")


def _posts(spark, root):
    return read_table(spark, root, "form_posts")


def vendor_forecast_ingest(spark: SparkSession, root: str) -> DataFrame:
    return plan.vendor_forecasts(_posts(spark, root))


def vendor_forecast_rejects(spark: SparkSession, root: str) -> DataFrame:
    return rejected_posts(_posts(spark, root), "vendor-forecast")


def marketplace_month_ingest(spark: SparkSession, root: str) -> DataFrame:
    return plan.marketplace_months(_posts(spark, root))


def pour_log_sync(spark: SparkSession, root: str) -> DataFrame:
    return plan.pour_log(_posts(spark, root))


def trailing_positive_mean(spark: SparkSession, root: str) -> DataFrame:
    return plan.site_means(_posts(spark, root), sales.store_demand_backfill(spark, root))


def vendor_forecast_monthly(spark: SparkSession, root: str) -> DataFrame:
    return plan.vendor_monthly(vendor_forecast_ingest(spark, root))


def vendor_forecast_detail(spark: SparkSession, root: str) -> DataFrame:
    return vendor_forecast_ingest(spark, root).orderBy("site_id", "forecast_month", "sku")


def recent_pours(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return plan.recent_pours(pour_log_sync(spark, root), as_of)


def weekly_pours(spark: SparkSession, root: str, as_of=AS_OF, n=12) -> DataFrame:
    return plan.weekly_pours(pour_log_sync(spark, root), as_of, n)


def latest_pours(spark: SparkSession, root: str, n=52) -> DataFrame:
    return plan.latest_pours(pour_log_sync(spark, root), n)


def demand_history(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return plan.demand_history(sales.store_demand_backfill(spark, root), marketplace_month_ingest(spark, root),
                               pour_log_sync(spark, root), as_of)


def demand_summary(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return plan.demand_summary(vendor_forecast_ingest(spark, root), trailing_positive_mean(spark, root),
                               pour_log_sync(spark, root), as_of)


def weekly_forecast(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return plan.weekly_forecast(vendor_forecast_ingest(spark, root), trailing_positive_mean(spark, root), as_of)


def weekly_forecast_snapshot(spark: SparkSession, root: str, as_of=AS_OF, stored: DataFrame | None = None):
    return plan.save_snapshot(stored, plan.snapshot_rows(weekly_forecast(spark, root, as_of)))


def pour_planner(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return plan.pour_plan(vendor_forecast_ingest(spark, root), trailing_positive_mean(spark, root), as_of)


def forecast_accuracy(spark: SparkSession, root: str, as_of=AS_OF, snapshots: DataFrame | None = None):
    snaps = snapshots if snapshots is not None else weekly_forecast_snapshot(spark, root, as_of)
    return plan.forecast_accuracy(snaps, sales.store_demand_backfill(spark, root), pour_log_sync(spark, root), as_of)


def forecast_backtest(spark: SparkSession, root: str, first_week=BACKTEST_WEEKS[0], last_week=BACKTEST_WEEKS[1]) -> DataFrame:
    return plan.forecast_backtest(_posts(spark, root), sales.store_demand_backfill(spark, root), first_week, last_week)


def payroll_week_save(spark: SparkSession, root: str) -> DataFrame:
    saved, _ = pay.save_week(_posts(spark, root), read_table(spark, root, "staff"))
    return saved


def payroll_rejects(spark: SparkSession, root: str) -> DataFrame:
    _, rejects = pay.save_week(_posts(spark, root), read_table(spark, root, "staff"))
    return rejects


def payroll_sheet(spark: SparkSession, root: str, week=PAYROLL_WEEK) -> DataFrame:
    return pay.payroll_sheet(read_table(spark, root, "staff"), payroll_week_save(spark, root), week)


def payroll_weekly_totals(spark: SparkSession, root: str, n=8) -> DataFrame:
    return pay.weekly_totals(payroll_week_save(spark, root), n)


def payroll_current_total(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return pay.current_total(read_table(spark, root, "staff"), payroll_week_save(spark, root), as_of)


def _harvests(spark, root):
    return read_table(spark, root, "harvest_entries")


def _eggs(spark, root):
    return read_table(spark, root, "egg_collections")


def eggs_daily(spark: SparkSession, root: str, start=PRODUCTION_RANGE[0], end=PRODUCTION_RANGE[1]):
    return prod.eggs_daily(_eggs(spark, root), start, end)


def eggs_summary(spark: SparkSession, root: str, start=PRODUCTION_RANGE[0], end=PRODUCTION_RANGE[1]):
    return prod.eggs_summary(_eggs(spark, root), start, end)


def mortality_daily(spark: SparkSession, root: str, start=PRODUCTION_RANGE[0], end=PRODUCTION_RANGE[1]):
    return prod.mortality_daily(_harvests(spark, root), start, end)


def mortality_by_shelf(spark: SparkSession, root: str, start=PRODUCTION_RANGE[0], end=PRODUCTION_RANGE[1]):
    return prod.mortality_by_shelf(_harvests(spark, root), start, end)


def mortality_summary(spark: SparkSession, root: str, start=PRODUCTION_RANGE[0], end=PRODUCTION_RANGE[1]):
    return prod.mortality_summary(_harvests(spark, root), start, end)


def yield_projection(spark: SparkSession, root: str, start=PRODUCTION_RANGE[0], end=PRODUCTION_RANGE[1]):
    return prod.project_yield(_harvests(spark, root), start, end)


def yield_timeline(spark: SparkSession, root: str, start=PRODUCTION_RANGE[0], end=PRODUCTION_RANGE[1]):
    return prod.yield_timeline(_harvests(spark, root), _eggs(spark, root), start, end)


def collection_spreading(spark: SparkSession, root: str, start=PRODUCTION_RANGE[0], end=PRODUCTION_RANGE[1]):
    return prod.spread_collections(yield_timeline(spark, root, start, end))


def yield_accuracy(spark: SparkSession, root: str, start=PRODUCTION_RANGE[0], end=PRODUCTION_RANGE[1]):
    return prod.yield_accuracy(collection_spreading(spark, root, start, end))
