"""Whole-table checks on the landed test tables (TEST_DATA_DIR)."""

import os

import duckdb
import pytest

import wormwise.operators.production as production
import wormwise.operators.shipping as shipping
from wormwise.plans import planning as planning_plans
from wormwise.plans import shipping as shipping_plans

SCALE = "sf0.01"

ORACLES = [
    ("shipping_summary", shipping_plans.shipping_summary, shipping.SHIPPING_SUMMARY_SQL, ["total_shipments"]),
    ("shipping_by_state", shipping_plans.shipping_by_state, shipping.SHIPPING_BY_STATE_SQL, ["ship_to_state"]),
    ("shipping_daily", shipping_plans.shipping_daily, shipping.SHIPPING_DAILY_SQL, ["date"]),
    ("shipping_by_service", shipping_plans.shipping_by_service, shipping.SHIPPING_BY_SERVICE_SQL, ["service_code"]),
    ("classify_accounts", shipping_plans.classify_accounts, shipping.CLASSIFY_ACCOUNTS_SQL, ["tracking_number"]),
    ("active_staff", shipping_plans.active_staff, shipping.ACTIVE_STAFF_SQL, ["id"]),
    ("poll_candidates", shipping_plans.poll_candidates, shipping.POLL_CANDIDATES_SQL, ["tracking_number"]),
    ("mortality_daily", planning_plans.mortality_daily, production.MORTALITY_DAILY_SQL, ["site_id", "date"]),
    ("eggs_daily", planning_plans.eggs_daily, production.EGGS_DAILY_SQL, ["site_id", "date"]),
    ("eggs_summary", planning_plans.eggs_summary, production.EGGS_SUMMARY_SQL, ["site_id"]),
    ("mortality_by_shelf", planning_plans.mortality_by_shelf, production.MORTALITY_BY_SHELF_SQL,
     ["site_id", "shelf_number"]),
    ("mortality_summary", planning_plans.mortality_summary, production.MORTALITY_SUMMARY_SQL, ["site_id"]),
    ("order_listing", shipping_plans.order_listing, shipping.ORDER_LISTING_SQL, ["shopify_order_id"]),
    ("bulk_lookup", shipping_plans.bulk_lookup, shipping.BULK_LOOKUP_SQL, ["tracking_number"]),
]


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


@pytest.mark.parametrize("name,runner,sql,keys", ORACLES, ids=[o[0] for o in ORACLES])
def test_against_oracle(spark, data_dir, name, runner, sql, keys):
    root = os.path.join(data_dir, SCALE)
    ours = runner(spark, root).toPandas().sort_values(keys).reset_index(drop=True)
    theirs = _duck(root).execute(sql).df().sort_values(keys).reset_index(drop=True)
    assert list(ours.columns) == list(theirs.columns)
    assert len(ours) == len(theirs)
    for c in ours.columns:
        a, b = [_norm(x) for x in ours[c].tolist()], [_norm(y) for y in theirs[c].tolist()]
        assert a == b, c


def _norm(x):
    """Compare numbers by value (to 1e-6) and everything else by text."""
    if x is None or (isinstance(x, float) and x != x) or str(x) in ("<NA>", "NaT", "None"):
        return None
    if isinstance(x, (bool, str)):
        return x
    try:
        return round(float(x), 6)
    except (TypeError, ValueError):
        text = str(x).replace("+00:00", "")
        return text[:10] if text.endswith(" 00:00:00") else text[:19]


def test_tracking_stream_equals_batch_after_restart(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from wormwise.operators import tracking
    from wormwise.streaming.tracking_refresh import TrackingRefresh

    root = os.path.join(data_dir, "sf0.001")
    shipments = spark.read.parquet(f"{root}/shipment_records.parquet")
    responses = spark.read.parquet(f"{root}/tracking_responses.parquet")
    landing = str(tmp_path / "landing")
    # Land the responses as three files, so the stream sees three batches.
    for i, part in enumerate(responses.randomSplit([1.0, 1.0, 1.0], seed=7)):
        part.coalesce(1).write.parquet(f"{landing}/part{i}")
    for i in range(3):
        src = next(p for p in os.listdir(f"{landing}/part{i}") if p.endswith(".parquet"))
        os.replace(f"{landing}/part{i}/{src}", f"{landing}/tracking_responses-{i}.parquet")
    work = str(tmp_path / "work")
    job = TrackingRefresh(spark, landing, shipments, work, files_per_batch=1)
    streamed = job.run()
    batch = tracking.fold_polls(shipments, tracking.parse_responses(responses))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    again = TrackingRefresh(spark, landing, shipments, work, files_per_batch=1).run()
    assert again.exceptAll(batch).count() == 0
    assert streamed.filter(F.col("polls_applied") > 0).count() > 0
    polls = spark.read.parquet(job.summaries).groupBy("batch").agg(F.sum("polls_applied").alias("n"), F.sum("shipments_touched").alias("touched")).collect()
    assert len(polls) == 3 and sum(r.n for r in polls) == batch.agg(F.sum("polls_applied")).first()[0] and all(r.touched for r in polls)


def test_invoice_stream_skips_replayed_files(spark, data_dir, tmp_path):
    from wormwise.operators import invoices
    from wormwise.streaming.invoice_ingest import InvoiceIngest

    root = os.path.join(data_dir, "sf0.001")
    lines = spark.read.parquet(f"{root}/invoice_csv_lines.parquet")
    shipments = spark.read.parquet(f"{root}/shipment_records.parquet")
    landing = str(tmp_path / "landing")
    lines.coalesce(1).write.parquet(f"{landing}/a")
    src = next(p for p in os.listdir(f"{landing}/a") if p.endswith(".parquet"))
    os.replace(f"{landing}/a/{src}", f"{landing}/invoice_csv_lines-0.parquet")
    job = InvoiceIngest(spark, landing, shipments, str(tmp_path / "work"))
    first = job.run()
    # The same files landed again under a new name: nothing new is stored.
    lines.coalesce(1).write.parquet(f"{landing}/b")
    src = next(p for p in os.listdir(f"{landing}/b") if p.endswith(".parquet"))
    os.replace(f"{landing}/b/{src}", f"{landing}/invoice_csv_lines-1.parquet")
    second = job.run()
    assert first.count() == second.count() == invoices.ingest_result(lines, shipments).count()


def test_odd_tables_run(spark, data_dir):
    """Every registered-style runner handles the odd tables (nulls, repeats)."""
    from wormwise.plans import ingest, sales

    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    for fn in (shipping_plans.reconciliation, shipping_plans.invoice_upload_audit, sales.sales_analytics,
               planning_plans.demand_summary, planning_plans.yield_accuracy, ingest.admit_shipments,
               ingest.tracking_parse, sales.enrich_orders):
        fn(spark, odd).count()
