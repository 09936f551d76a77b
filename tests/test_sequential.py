"""Order-dependent jobs checked against a plain one-event-at-a-time replay.

The Spark jobs derive these results with windows and group-bys; here the
same inputs are walked in order in Python.
"""

import datetime as dt
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from wormwise.operators import ingest, invoices, tracking
from wormwise.sources import platform as P
from wormwise.sources.invoice_csv import records

SCALE = "sf0.001"


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, SCALE)


def test_invoice_links_and_audits_match_replay(spark, root):
    check_invoice_links(spark.read.parquet(f"{root}/invoice_csv_lines.parquet"), spark.read.parquet(f"{root}/shipment_records.parquet"))


def test_uploads_for_all_invoices_match_replay(spark):
    """Made-up uploads of several days; those whose first line has no invoice number cover the lines of all."""
    files = [("b", 1, 9, ["A 1", "A 2", "B 1", " 2"]), ("a", 1, 9, ["B 1", "A 9", "B 2"]), ("c", 1, 12, [" 3", "A 1", "C 9"]), ("d", 3, 1, ["C 1", "A 2", " 9"]),
             ("e", 3, 2, ["A 9", "C 9", "C 2"]), ("f", 7, 5, [" 9", "C 9"]), ("g", 7, 6, ["A 1", " 1"]), ("h", 9, 0, ["B 3", "C 3"])]
    rows = []
    for name, day, hour, content in files:
        text = ["Invoice Number,Tracking Number,Final Billed Total"] + [f"{line[:-1].strip()},1Z{line[-1]},2.50" for line in content]
        rows += [(name, f"{name}.csv", datetime(2026, 1, day, hour, tzinfo=timezone.utc), i, line) for i, line in enumerate(text)]
    lines = spark.createDataFrame(rows, "file_id string, file_name string, uploaded_at timestamp, line_no int, line string")
    ships = spark.createDataFrame([("1Z1",), ("1Z2",), ("1Z3",)], "tracking_number string")
    check_invoice_links(lines, ships)
    of_one = {r.file_id + str(r.line_no) for r in invoices.unmatched_lines(lines, ships, "C").collect()}
    assert of_one == {"c3", "e2", "f2", "h2"}
    found = {r.invoice_number: (r.files, r.lines, r.unmatched_lines, float(r.unmatched_billed)) for r in invoices.unmatched_by_invoice(lines, ships).collect()}
    assert found["C"] == (5, 6, 4, 10.0) and sum(r[1] for r in found.values()) == sum(len(f[3]) for f in files)


def check_invoice_links(lines, ships):
    known = {r[0] for r in ships.select("tracking_number").collect()}
    recs = records(lines)
    verdicts = invoices.file_verdicts(recs, lines).filter(F.col("reason").isNull()).collect()
    typed = invoices.invoice_lines(lines).select("file_id", "line_no", "tracking_number", "invoice_number").collect()
    by_file = {}
    for r in typed:
        by_file.setdefault(r.file_id, []).append(r)
    stored, linked, audits = [], set(), {}
    for f in sorted(verdicts, key=lambda v: (v.uploaded_at, v.file_id)):
        stored.extend(by_file.get(f.file_id, []))
        inv = f.first_invoice_number
        newly = 0
        for r in stored:
            key = (r.file_id, r.line_no)
            in_scope = inv is None or r.invoice_number == inv
            if in_scope and key not in linked and r.tracking_number in known:
                linked.add(key)
                newly += 1
        still = sum(1 for r in stored if (inv is None or r.invoice_number == inv) and (r.file_id, r.line_no) not in linked)
        audits[f.file_id] = (newly, still)
    got = {r.file_id: (r.matched_count, r.unmatched_count) for r in invoices.upload_audit(lines, ships).collect()}
    assert got == audits
    matched = {(r.file_id, r.line_no): r.matched for r in invoices.ingest_result(lines, ships).collect()}
    assert matched == {(r.file_id, r.line_no): (r.file_id, r.line_no) in linked for r in typed}


def test_tracking_fold_matches_replay(spark, root):
    ships = spark.read.parquet(f"{root}/shipment_records.parquet")
    parsed = tracking.parse_responses(spark.read.parquet(f"{root}/tracking_responses.parquet"))
    state = {r.tracking_number: r.asDict() | {"polls_applied": 0} for r in ships.collect()}
    for p in sorted(parsed.collect(), key=lambda p: p.seq):
        s = state.get(p.tracking_number)
        if s is None or p.fetch_status in ("error", "not_found"):
            continue
        candidate = (not s["is_voided"] and s["carrier_code"] == "ups"
                     and s["delivery_status"] not in ("delivered", "returned")
                     and s["ship_date"] is not None and s["ship_date"] > p.received_at - dt.timedelta(days=30))
        if not candidate:
            continue
        promise = s["promised_delivery_date"]
        s["delivery_status"] = p.delivery_status
        if p.actual_delivery is not None:
            s["actual_delivery_date"] = p.actual_delivery
        s["is_late"] = None if p.actual_delivery is None or promise is None else p.actual_delivery > promise
        if p.scheduled_delivery is not None:
            s["promised_delivery_date"] = p.scheduled_delivery
        s["polls_applied"] += 1
    got = {r.tracking_number: r for r in tracking.fold_polls(ships, parsed).collect()}
    assert any(s["polls_applied"] for s in state.values())
    for tn, s in state.items():
        g = got[tn]
        assert (g.delivery_status, g.promised_delivery_date, g.actual_delivery_date, g.is_late, g.polls_applied) == (
            s["delivery_status"], s["promised_delivery_date"], s["actual_delivery_date"], s["is_late"],
            s["polls_applied"]), tn


def test_admission_matches_replay(spark, root):
    events = spark.read.parquet(f"{root}/webhook_payloads.parquet")
    docs = spark.read.parquet(f"{root}/platform_documents.parquet")
    ships = spark.read.parquet(f"{root}/shipment_records.parquet")
    orders = spark.read.parquet(f"{root}/order_records.parquet")
    resolved = ingest.events_with_orders(events, docs)
    v2_voids = P.v2_label_rows(events).filter(F.col("is_void") & (F.coalesce(F.col("tracking_number"), F.lit("")) != ""))
    v2_voids = v2_voids.select("seq", "position", "tracking_number")
    known_ids = {r[0] for r in orders.select("shopify_order_id").collect()}
    got = {(r.seq, r.position, r.source): r.admitted
           for r in ingest.admit_events(resolved, v2_voids, ships, orders.select("shopify_order_id")).collect()}
    walk = []
    for r in resolved.filter(F.coalesce(F.col("tracking_number"), F.lit("")) != "").collect():
        walk.append((r.seq, r.position, 1 if r.voided else 0, r))
    for r in v2_voids.collect():
        walk.append((r.seq, r.position, 1, r))
    state = {r.tracking_number: {"exists": True, "linked": r.order_id is not None, "voided": r.is_voided}
             for r in ships.collect()}
    expected = {}
    for seq, pos, is_void, r in sorted(walk, key=lambda w: (w[0], w[1], w[2])):
        s = state.setdefault(r.tracking_number, {"exists": False, "linked": False, "voided": False})
        if is_void:
            if s["exists"]:
                s["voided"] = True
            continue
        admitted = not (s["exists"] and not s["voided"] and s["linked"])
        expected[(seq, pos, r.source)] = admitted
        if admitted and not r.is_dropship:
            s["exists"] = True
            if r.store_order_id is not None and r.store_order_id in known_ids:
                s["linked"] = True
    assert got == expected


def test_order_merge_matches_replay(spark, root):
    from wormwise.plans import ingest as ingest_plans

    stored = {r.shopify_order_id: r.asDict() for r in spark.read.parquet(f"{root}/order_records.parquet").collect()}
    changes = sorted(ingest_plans._per_fetch_enriched(spark, root).collect(), key=lambda r: r.fetched_at)
    coalesced = {"shopify_order_number": "order_number", "customer_name": "customer_name",
                 "customer_email": "customer_email", "item_revenue": "item_revenue", "total_cogs": "total_cogs",
                 "shipping_paid_by_customer": "shipping_paid", "shipping_method_selected": "shipping_method",
                 "order_total": "order_total"}
    state = {k: dict(v) for k, v in stored.items()}
    for c in changes:
        row = state.get(c.id)
        if row is None:
            row = state[c.id] = {"shopify_order_id": c.id, "shipstation_order_number": None, "order_date": c.created_at,
                                 "is_chewy_order": False, "package_count": 1, **{k: None for k in coalesced}}
        for dst, src in coalesced.items():
            if getattr(c, src) is not None:
                row[dst] = getattr(c, src)
    got = {r.shopify_order_id: r.asDict() for r in ingest_plans.upsert_orders(spark, root).collect()}
    assert got.keys() == state.keys()
    for k, want in state.items():
        g = got[k]
        for col in ("shopify_order_number", "customer_name", "customer_email", "item_revenue", "total_cogs",
                    "shipping_paid_by_customer", "order_total", "order_date", "is_chewy_order", "package_count"):
            assert g[col] == want[col], (k, col)


def test_shipment_merge_matches_replay(spark, root):
    from wormwise.plans import ingest as ingest_plans

    events = spark.read.parquet(f"{root}/webhook_payloads.parquet")
    docs = spark.read.parquet(f"{root}/platform_documents.parquet")
    stored = {r.tracking_number: r.asDict() for r in spark.read.parquet(f"{root}/shipment_records.parquet").collect()}
    changes = sorted(ingest.shipment_changes(events, docs).collect(), key=lambda r: (r.seq, r.position))
    state = {k: dict(v) for k, v in stored.items()}
    for c in changes:
        row = state.get(c.tracking_number)
        if row is None:
            tn = c.tracking_number.upper()
            account = "nda" if tn.startswith("1Z9R2K58") else "ground" if tn.startswith("1Z4W7E31") else None
            row = state[c.tracking_number] = {"tracking_number": c.tracking_number, "order_id": None,
                                              "carrier_code": None, "service_code": None, "label_cost": None,
                                              "ship_date": c.ship_date, "weight_entered": c.weight_entered,
                                              "ups_account_type": account, "delivery_status": "pending",
                                              "is_voided": False}
        for col in ("order_id", "carrier_code", "service_code", "label_cost"):
            if getattr(c, col) is not None:
                row[col] = getattr(c, col)
    got = {r.tracking_number: r.asDict() for r in ingest_plans.upsert_shipments(spark, root).collect()}
    assert got.keys() == state.keys()
    for k, want in state.items():
        assert got[k] == {c: want[c] for c in got[k]}, k
