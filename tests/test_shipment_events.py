"""Label events on made-up tables with worked results, in one batch and in several."""

import json
import os
from datetime import datetime, timezone

import pytest

from wormwise.operators import ingest
from wormwise.storage import drop_copies

at = lambda day, hour=0: datetime(2026, 1, day, hour, tzinfo=timezone.utc)
V1, V2 = "SHIP_NOTIFY", "LABEL_CREATED_V2"


def shipped(number, order, **more):
    return {"shipmentId": 70, "trackingNumber": number, "orderId": order, "carrierCode": "ups", "serviceCode": "ground", "shipmentCost": 8.5,
            "shipDate": "2026-01-02", "orderNumber": "77", **more}


PAGES = {
    1: [shipped("1ZNEW", 11), shipped("", 11), shipped("1ZLOST", 13)],  # order 13 can't be fetched
    2: [shipped("1ZNEW", 11, shipmentId=71, shipmentCost=9)],  # comes again: skipped, as it is linked
    3: [shipped("1ZNEW", 11, voided=True), shipped("1ZLATE", 12, voided=True)],  # the second void is too early
    4: [shipped("1ZLATE", 12, shipmentId=72), shipped("1ZTWIN", 12, shipmentId=73)],
    5: [shipped("1ZOLD", None, shipmentCost=3)],
}


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    """Small tables with the stored tables' own columns."""
    root = str(tmp_path_factory.mktemp("events"))
    like = lambda name, rows: spark.createDataFrame(
        [tuple(r.get(f.name) for f in schema(name)) for r in rows], schema(name)).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    schema = lambda name: spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet")).schema
    line = lambda variant, n, price: {"name": "Cup", "title": "Cup", "sku": "C", "quantity": n, "price": price, "variant_id": variant, "product_id": 5}
    like("shipment_records", [{"tracking_number": "1ZOLD", "delivery_status": "in_transit", "is_voided": False, "is_multi_package": False,
                               "shipstation_shipment_id": "9", "created_at": at(1), "updated_at": at(1)}])
    like("order_records", [])
    like("catalog_variants", [{"variant_id": 1, "product_id": 5, "inventory_item_id": 3, "product_title": "P", "variant_title": "V", "price": "4", "unit_cost": "1.25", "fetched_at": at(1)}])
    like("store_orders", [{"id": i, "http_status": 200, "fetched_at": at(1), "name": f"#{i}", "created_at": "2026-01-01T00:00:00-06:00", "total_price": "20.00",
                           "line_items": [line(1, 3, "4.00"), line(None, 1, "8.00")]} for i in (100001, 100002)])
    order = lambda i: json.dumps({"orderNumber": f"{i}", "externalOrderId": f"{100000 + i - 10}-x"})
    like("platform_documents", [{"seq": i, "received_at": at(1), "request_key": f"orders/{i}", "http_status": 500 if i == 13 else 200,
                                 "body": None if i == 13 else order(i)} for i in (11, 12, 13)])
    bodies = [{"seq": i, "received_at": at(2, i), "resource_type": V1, "resource_url": "u", "http_status": 200, "body": json.dumps({"shipments": page})}
              for i, page in PAGES.items()]
    bodies += [{"seq": 6, "received_at": at(2, 6), "resource_type": V2, "resource_url": "", "http_status": 200, "body": "{}"},
               {"seq": 7, "received_at": at(2, 7), "resource_type": V2, "resource_url": "u", "http_status": 502},
               {"seq": 8, "received_at": at(2, 8), "resource_type": V1, "resource_url": "u", "http_status": 200, "body": "<html>"},
               {"seq": 9, "received_at": at(2, 9), "resource_type": "OTHER", "resource_url": "u", "http_status": 200, "body": "<html>"}]
    like("webhook_payloads", bodies)
    return root


def check(job):
    ships = {r.tracking_number: r for r in job.current_shipments().collect()}
    assert sorted(ships) == ["1ZLATE", "1ZNEW", "1ZOLD", "1ZTWIN"]
    new, late, old = ships["1ZNEW"], ships["1ZLATE"], ships["1ZOLD"]
    assert (new.shipstation_shipment_id, float(new.label_cost), new.order_id, new.is_voided, new.delivery_status) == ("70", 8.5, 100001, True, "pending")
    assert [new.created_at.hour, new.updated_at.hour, old.created_at.day, old.updated_at.hour] == [1, 3, 1, 5]
    assert (old.shipstation_shipment_id, float(old.label_cost), old.order_id, old.delivery_status) == ("9", 3, None, "in_transit")
    assert not late.is_voided and late.package_count == 2 and late.is_multi_package and float(late.split_revenue) == 10
    orders = {r.shopify_order_id: r for r in job.current_orders().collect()}
    assert {i: r.package_count for i, r in orders.items()} == {100001: 1, 100002: 2}
    assert [(r.quantity, float(r.price), r.cogs and float(r.cogs)) for r in orders[100002].items_json] == [(3, 4, 1.25), (1, 8, None)]
    assert orders[100001].created_at.hour == 1 and orders[100001].shipstation_order_number == "77"


def test_copies_go_without_a_second_shuffle(spark, capsys):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 1), ("b", None), ("b", None)], "number string, seq long")
    kept = drop_copies(rows, "number", "seq")
    assert sorted(map(str, kept.collect())) == sorted(map(str, rows.distinct().collect()))
    kept.groupBy("number").count().explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_voids_take_effect_once(spark):
    stored = spark.createDataFrame([("a", False), ("b", True), ("c", False)], "tracking_number string, is_voided boolean")
    voids = spark.createDataFrame([(1, 0, "a"), (2, 0, "a"), (3, 0, "b"), (4, 0, "x")], "seq long, position int, tracking_number string")
    assert sorted(map(tuple, ingest.void_shipments(stored, voids).collect())) == [("a", True, True), ("b", True, False), ("c", False, False)]
