"""Runners for reconciliation, shipping dashboards, listings and invoices.

Each takes (spark, root) with ``root`` the folder of Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wormwise.functions.columns import in_midnight_range
from wormwise.operators import invoices as inv
from wormwise.operators import reconciliation as rec
from wormwise.operators import shipping as shp
from wormwise.sources.tables import read_table

# Default report windows of the standard weekly run.
DASHBOARD_RANGE = ("2025-10-01", "2025-12-31")
RECON_RANGE = ("2025-11-01", "2025-11-30")
POLL_AS_OF = "2026-01-05 18:00:00"


def _t(spark, root, name):
    return read_table(spark, root, name)


def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    return inv.invoice_lines(_t(spark, root, "invoice_csv_lines"))


def invoice_file_rejects(spark: SparkSession, root: str) -> DataFrame:
    return inv.file_rejects(_t(spark, root, "invoice_csv_lines"))


def invoice_matching(spark: SparkSession, root: str, invoice_number: str | None = None) -> DataFrame:
    return inv.match_lines(_t(spark, root, "invoice_csv_lines"), _t(spark, root, "shipment_records"), invoice_number)


def unmatched_invoice_lines(spark: SparkSession, root: str, invoice_number: str | None = None) -> DataFrame:
    return inv.unmatched_lines(_t(spark, root, "invoice_csv_lines"), _t(spark, root, "shipment_records"), invoice_number)


def unmatched_by_invoice(spark: SparkSession, root: str) -> DataFrame:
    return inv.unmatched_by_invoice(_t(spark, root, "invoice_csv_lines"), _t(spark, root, "shipment_records"))


def invoice_upload_audit(spark: SparkSession, root: str) -> DataFrame:
    return inv.upload_audit(_t(spark, root, "invoice_csv_lines"), _t(spark, root, "shipment_records"))


def invoice_ingest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Stored invoice lines after every upload (batch form of the invoice stream)."""
    return inv.ingest_result(_t(spark, root, "invoice_csv_lines"), _t(spark, root, "shipment_records"))


def reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return rec.reconcile(
        _t(spark, root, "shipment_records"), _t(spark, root, "order_records"), invoice_lines(spark, root)
    )


def reconciled_between(spark: SparkSession, root: str, start_date: str | None, end_date: str | None, invoice_number: str | None = None) -> DataFrame:
    """Reconciliation rows of a ship-date range; only the invoice lines of its shipments are typed."""
    shipments = _t(spark, root, "shipment_records").filter(in_midnight_range(F.col("ship_date"), start_date, end_date))
    lines = inv.invoice_lines(_t(spark, root, "invoice_csv_lines"), shipments)
    return rec.filter_reconciliation(rec.reconcile(shipments, _t(spark, root, "order_records"), lines), start_date, end_date, invoice_number)


def reconciliation_filter(spark: SparkSession, root: str, start_date=RECON_RANGE[0], end_date=RECON_RANGE[1],
                          invoice_number=None) -> DataFrame:
    return reconciled_between(spark, root, start_date, end_date, invoice_number)


def reconciliation_summary(spark: SparkSession, root: str, start_date=RECON_RANGE[0], end_date=RECON_RANGE[1],
                           invoice_number=None) -> DataFrame:
    return rec.summarize(reconciled_between(spark, root, start_date, end_date, invoice_number))


def platform_stats(spark: SparkSession, root: str) -> DataFrame:
    return shp.platform_stats(_t(spark, root, "order_records"), _t(spark, root, "shipment_records"),
                              inv.stored_line_count(_t(spark, root, "invoice_csv_lines")))


def shipping_summary(spark: SparkSession, root: str, start_date=DASHBOARD_RANGE[0], end_date=DASHBOARD_RANGE[1]):
    return shp.shipping_summary(_t(spark, root, "shipment_records"), start_date, end_date)


def shipping_daily(spark: SparkSession, root: str, start_date=DASHBOARD_RANGE[0], end_date=DASHBOARD_RANGE[1]):
    return shp.shipping_daily(_t(spark, root, "shipment_records"), start_date, end_date)


def shipping_by_service(spark: SparkSession, root: str, start_date=DASHBOARD_RANGE[0], end_date=DASHBOARD_RANGE[1]):
    return shp.shipping_by_service(_t(spark, root, "shipment_records"), start_date, end_date)


def shipping_by_state(spark: SparkSession, root: str, start_date=DASHBOARD_RANGE[0], end_date=DASHBOARD_RANGE[1]):
    return shp.shipping_by_state(_t(spark, root, "shipment_records"), start_date, end_date)


def shipment_listing(spark: SparkSession, root: str, start_date="2025-12-01", end_date="2025-12-31",
                     carrier="ups", account=None, status=None, limit=100, offset=0):
    return shp.list_shipments(_t(spark, root, "shipment_records"), _t(spark, root, "order_records"),
                              start_date, end_date, carrier, account, status, limit, offset)


def order_listing(spark: SparkSession, root: str, start_date="2025-09-01", end_date="2025-09-30",
                  limit=100, offset=0):
    return shp.list_orders(_t(spark, root, "order_records"), start_date, end_date, limit, offset)


def classify_accounts(spark: SparkSession, root: str) -> DataFrame:
    return shp.classify_accounts(_t(spark, root, "shipment_records"))


def bulk_lookup(spark: SparkSession, root: str) -> DataFrame:
    return shp.bulk_lookup(_t(spark, root, "tracking_responses"), _t(spark, root, "shipment_records"),
                           _t(spark, root, "order_records"))


def poll_candidates(spark: SparkSession, root: str, as_of=POLL_AS_OF) -> DataFrame:
    return shp.poll_candidates(_t(spark, root, "shipment_records"), as_of)


def package_allocation(spark: SparkSession, root: str) -> DataFrame:
    alloc, _ = shp.allocate_packages(_t(spark, root, "order_records"), _t(spark, root, "shipment_records"))
    return alloc


def stored_table_validation(spark: SparkSession, root: str) -> DataFrame:
    return shp.validate_tables(_t(spark, root, "order_records"), _t(spark, root, "shipment_records"),
                               _t(spark, root, "staff"))


def active_staff(spark: SparkSession, root: str) -> DataFrame:
    return shp.active_staff(_t(spark, root, "staff"))
