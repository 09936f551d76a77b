"""Runners for label-platform ingest and carrier tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wormwise.operators import ingest as ops
from wormwise.operators import sales as sales_ops
from wormwise.operators import shipping as shp
from wormwise.operators import tracking as trk
from wormwise.sources import platform as P
from wormwise.sources import store
from wormwise.sources.tables import read_table

POLL_AS_OF = "2026-01-05 18:00:00"


def _events(spark, root):
    return read_table(spark, root, "webhook_payloads")


def _docs(spark, root):
    return read_table(spark, root, "platform_documents")


def route_events(spark: SparkSession, root: str) -> DataFrame:
    return P.route_events(_events(spark, root)).drop("body")


def v1_shipment_rows(spark: SparkSession, root: str) -> DataFrame:
    return P.v1_shipment_rows(_events(spark, root))


def v2_label_rows(spark: SparkSession, root: str) -> DataFrame:
    return P.v2_label_rows(_events(spark, root))


def match_labels(spark: SparkSession, root: str) -> DataFrame:
    return ops.match_labels(_events(spark, root), _docs(spark, root))


def label_only_shipments(spark: SparkSession, root: str) -> DataFrame:
    return ops.label_only_shipments(_events(spark, root), _docs(spark, root))


def unify_shipment_events(spark: SparkSession, root: str) -> DataFrame:
    return ops.unify_events(_events(spark, root), _docs(spark, root)).drop("order_number")


def resolve_order_ids(spark: SparkSession, root: str) -> DataFrame:
    unified = ops.unify_events(_events(spark, root), _docs(spark, root))
    return ops.resolve_order_ids(unified, _docs(spark, root)).select(
        "seq", "position", "source", "store_order_id", "rule_used")


def flag_dropship(spark: SparkSession, root: str) -> DataFrame:
    return ops.flag_dropship(_events(spark, root), _docs(spark, root))


def normalize_shipments(spark: SparkSession, root: str) -> DataFrame:
    return ops.normalize_shipments(P.v1_shipment_rows(_events(spark, root)))


def void_shipments(spark: SparkSession, root: str) -> DataFrame:
    return ops.void_shipments(read_table(spark, root, "shipment_records"), ops.void_events(_events(spark, root)))


def unmatched_voids(spark: SparkSession, root: str) -> DataFrame:
    return ops.unmatched_voids(read_table(spark, root, "shipment_records"), ops.void_events(_events(spark, root)))


def upsert_shipments(spark: SparkSession, root: str) -> DataFrame:
    changes = ops.shipment_changes(_events(spark, root), _docs(spark, root))
    merged = ops.upsert_shipments(read_table(spark, root, "shipment_records"), changes)
    return merged.select("tracking_number", "order_id", "carrier_code", "service_code", "label_cost", "ship_date",
                         "weight_entered", "ups_account_type", "delivery_status", "is_voided")


def _per_fetch_enriched(spark, root):
    fetches = read_table(spark, root, "store_orders").filter(F.col("http_status") == 200).dropDuplicates(
        ["id", "fetched_at"])
    fetches = fetches.withColumn("created_at", F.col("created_at").try_cast("timestamp"))
    catalog = store.catalog_lookups(read_table(spark, root, "catalog_variants"))
    return sales_ops.enrich_orders(fetches, catalog, keys=("id", "fetched_at"), carry=("created_at",))


def upsert_orders(spark: SparkSession, root: str) -> DataFrame:
    return ops.upsert_orders(read_table(spark, root, "order_records"), _per_fetch_enriched(spark, root))


def _created_orders(spark, root, resolved):
    catalog = store.catalog_lookups(read_table(spark, root, "catalog_variants"))
    current = store.current_orders(read_table(spark, root, "store_orders"), store.ENRICH_FIELDS)
    enriched = sales_ops.enrich_orders(current, catalog)
    return ops.create_missing_orders(resolved, read_table(spark, root, "order_records"),
                                     read_table(spark, root, "store_orders"), enriched)


def create_missing_orders(spark: SparkSession, root: str) -> DataFrame:
    resolved = ops.events_with_orders(_events(spark, root), _docs(spark, root))
    return _created_orders(spark, root, resolved)


def admit_shipments(spark: SparkSession, root: str) -> DataFrame:
    events, docs = _events(spark, root), _docs(spark, root)
    resolved = ops.events_with_orders(events, docs)
    created = _created_orders(spark, root, resolved).select("shopify_order_id")
    known = read_table(spark, root, "order_records").select("shopify_order_id").unionByName(created)
    v2_voids = P.v2_label_rows(events).filter(F.col("is_void") & (F.coalesce(F.col("tracking_number"), F.lit("")) != ""))
    return ops.admit_events(resolved, v2_voids.select("seq", "position", "tracking_number"),
                            read_table(spark, root, "shipment_records"), known)


def tracking_parse(spark: SparkSession, root: str) -> DataFrame:
    return trk.parse_responses(read_table(spark, root, "tracking_responses")).drop("received_at")


def _poll(spark, root, as_of):
    shipments = read_table(spark, root, "shipment_records")
    candidates = shp.poll_candidates(shipments, as_of)
    parsed = trk.parse_responses(read_table(spark, root, "tracking_responses"))
    return shipments, candidates, trk.evaluate(candidates, parsed, as_of)


def evaluate_tracking(spark: SparkSession, root: str, as_of=POLL_AS_OF) -> DataFrame:
    return _poll(spark, root, as_of)[2]


def apply_tracking(spark: SparkSession, root: str, as_of=POLL_AS_OF) -> DataFrame:
    shipments, _, updates = _poll(spark, root, as_of)
    return trk.apply_updates(shipments, updates)


def poll_summary(spark: SparkSession, root: str, as_of=POLL_AS_OF) -> DataFrame:
    shipments, candidates, updates = _poll(spark, root, as_of)
    return trk.poll_summary(candidates, trk.apply_updates(shipments, updates))


def tracking_refresh_batch(spark: SparkSession, root: str) -> DataFrame:
    """All responses folded into the stored shipments in one batch."""
    parsed = trk.parse_responses(read_table(spark, root, "tracking_responses"))
    return trk.fold_polls(read_table(spark, root, "shipment_records"), parsed)
