"""Multi-step jobs: the weekly reconciliation close and the planning cycle.

Both write their products as files into a new run folder (inside a given
folder, or inside the session's shared checkpoint folder) and return the main
result read back from what was written. Nothing existing is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wormwise.functions.columns import join_same
from wormwise.operators import planning as plan
from wormwise.operators import reconciliation as rec
from wormwise.operators import sales as sales_ops
from wormwise.plans import planning as planning_plans
from wormwise.plans import sales as sales_plans
from wormwise.plans import shipping as shipping_plans
from wormwise.storage import VersionedTable, new_work_dir
from wormwise.streaming.deliveries import DeliveryTracking

WEEKLY_CLOSE = ("2025-12-01", "2025-12-08")
AS_OF = planning_plans.AS_OF


def export_report(df: DataFrame, path: str, fmt: str = "json") -> None:
    """Write a report as JSON (or Parquet) files into a new folder."""
    df.write.mode("errorifexists").format(fmt).save(path)


def weekly_reconciliation_report(spark: SparkSession, root: str, start_date=WEEKLY_CLOSE[0],
                                 end_date=WEEKLY_CLOSE[1], out_dir: str | None = None) -> DataFrame:
    """Reconciliation rows of a ship-date range and their summary, exported as JSON.

    The filtered rows are written once as Parquet and both exports read that
    copy, so the join runs a single time.
    """
    out = f"{out_dir.rstrip('/')}/run-{uuid.uuid4().hex[:12]}" if out_dir else new_work_dir(spark, "weekly-close")
    rows = shipping_plans.reconciled_between(spark, root, start_date, end_date)
    rows.write.parquet(f"{out}/rows")
    stored = spark.read.parquet(f"{out}/rows")
    ordered = rec.report_detail(stored).orderBy(
        F.col("ship_date").desc_nulls_first(), "tracking_number", "invoice_number")
    export_report(ordered, f"{out}/detail")
    export_report(rec.summarize(stored), f"{out}/summary")
    return ordered


def demand_planning_run(spark: SparkSession, root: str, as_of=AS_OF, out_dir: str | None = None,
                        snapshot_dir: str | None = None) -> DataFrame:
    """The weekly cycle: load posted inputs, rebuild store weeks, plan, snapshot, score.

    Inputs become stored tables first, the planners read those tables, and the
    result is one row per site and planned Wednesday with this week's
    forecast, recommended pour and accuracy so far beside it, and that of the
    latest earlier forecast. Forecasts are kept in ``snapshot_dir``: give the
    same folder each week, and each run scores those of the runs before it.
    """
    out = f"{out_dir.rstrip('/')}/run-{uuid.uuid4().hex[:12]}" if out_dir else new_work_dir(spark, "planning")
    posts = spark.read.parquet(f"{root.rstrip('/')}/form_posts.parquet")
    tables = {
        "vendor_forecast": plan.vendor_forecasts(posts),
        "marketplace_months": plan.marketplace_months(posts),
        "pour_log": plan.pour_log(posts),
        "store_weeks": sales_ops.merge_store_weeks(None, sales_plans.weekly_store_demand(spark, root)),
    }
    for name, df in tables.items():
        df.write.parquet(f"{out}/{name}")
    t = {name: spark.read.parquet(f"{out}/{name}") for name in tables}
    means = plan.site_means(posts, t["store_weeks"])
    means.write.parquet(f"{out}/means")
    means = spark.read.parquet(f"{out}/means")
    stored = VersionedTable(spark, f"{snapshot_dir or out}/forecast_snapshots")
    snapshots = stored.commit(plan.save_snapshot(stored.latest(), plan.snapshot_rows(plan.weekly_forecast(t["vendor_forecast"], means, as_of))))
    plan.forecast_accuracy(snapshots, t["store_weeks"], t["pour_log"], as_of).write.parquet(f"{out}/forecast_accuracy")
    accuracy = spark.read.parquet(f"{out}/forecast_accuracy")
    week = F.trunc(F.to_date(F.lit(as_of)), "week")
    snapshot = snapshots.filter(F.col("week_start") == week)
    earlier = accuracy.filter(F.col("week_start") < week).groupBy("site_id").agg(
        F.max("week_start").alias("previous_week"), F.max_by("overall_pct", "week_start").alias("previous_pct"))
    pours = plan.pour_plan(t["vendor_forecast"], means, as_of)
    summary = plan.demand_summary(t["vendor_forecast"], means, t["pour_log"], as_of)
    result = join_same(pours, snapshot.select("site_id", "week_start", "forecasted_demand", "pour_recommended"), ["site_id"], "inner")
    result = join_same(result, summary.select("site_id", "weekly_demand", "weeks_of_inventory"), ["site_id"], "left")
    result = join_same(result, accuracy.select("site_id", "week_start", "overall_pct"), ["site_id", "week_start"], "left")
    result = join_same(result, earlier, ["site_id"], "left")
    result.write.parquet(f"{out}/pour_plan")
    return spark.read.parquet(f"{out}/pour_plan").orderBy("site_id", "wednesday")


def current_reconciliation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Bring orders, shipments and deliveries up to date from all feeds, then reconcile every shipment with its invoice lines.

    The rows are written once; they and their one-row summary are exported as
    JSON beside them.
    """
    out = f"{out_dir.rstrip('/')}/run-{uuid.uuid4().hex[:12]}" if out_dir else new_work_dir(spark, "current-close")
    job = DeliveryTracking(spark, root, f"{out}/feeds")
    dates = job.run().select("tracking_number", "promised_delivery_date", "actual_delivery_date")
    orders, shipments = job.current_tables("shopify_order_number")
    shipments = shipments.drop("promised_delivery_date", "actual_delivery_date").join(dates, "tracking_number", "left")
    rec.reconcile(shipments, orders, shipping_plans.invoice_lines(spark, root)).write.parquet(f"{out}/rows")
    stored = spark.read.parquet(f"{out}/rows")
    detail = stored.select(
        "tracking_number", "order_id", "ship_date", "carrier_code", "file_id", "line_no", "invoice_number", "label_cost", "split_shipping_paid",
        "final_billed_total", "cost_delta", "shipping_margin", "is_late", "claim_eligible")
    export_report(detail, f"{out}/detail")
    export_report(rec.summarize(stored), f"{out}/summary")
    return detail
