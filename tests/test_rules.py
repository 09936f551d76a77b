"""Worked examples of the business rules, on small rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wormwise.operators import ingest, planning, production, reconciliation, sales, shipping, tracking


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_weight_and_dimension_normalization(spark):
    rows = [(1, 0, "T1", 24.0, "ounces", 0.0, None), (2, 0, "T2", 3.0, "pounds", 10.0, True),
            (3, 0, "T3", 0.0, "ounces", None, None), (4, 0, "T4", 500.0, "grams", 1.0, False),
            (5, 0, "", 1.0, "pounds", 1.0, None)]
    df = spark.createDataFrame(rows, "seq long, position int, tracking_number string, weight_value double, "
                                     "weight_units string, dim_length double, ship_to_residential boolean")
    for c in ("dim_width", "dim_height", "shipment_cost"):
        df = df.withColumn(c, F.lit(None).cast("double"))
    for c in ("ship_to_name", "ship_to_city", "ship_to_state", "ship_to_postal_code"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    out = {r.tracking_number: r for r in ingest.normalize_shipments(df).collect()}
    assert set(out) == {"T1", "T2", "T3", "T4"}
    assert out["T1"].weight_entered == Decimal("1.50") and out["T1"].dimensions_length is None
    assert out["T2"].weight_entered == Decimal("3.00") and out["T2"].is_residential is True
    assert out["T3"].weight_entered is None
    assert out["T4"].weight_entered == Decimal("500.00")
    assert out["T1"].label_cost == Decimal("0.00") and out["T1"].is_residential is False


def test_dropship_marker(spark):
    df = spark.createDataFrame([("ch-100",), ("BATCH7",), ("1001",), (None,)], "n string")
    assert [r[0] for r in df.select(ingest.is_dropship(F.col("n"))).collect()] == [True, True, False, False]


def test_order_id_resolution_rules(spark):
    # Made-up platform documents for the test.
    docs = spark.createDataFrame([
        (1, ts("2026-01-01 00:00:00"), "orders/11", 200,
         '{"orderNumber":"1","externalOrderId":"1234567-89","orderKey":"9"}'),
        (2, ts("2026-01-01 00:00:00"), "orders/12", 200,
         '{"orderNumber":"2","externalOrderId":"abc","advancedOptions":{"customField1":"7654321"},"orderKey":"2222222-1"}'),
        (3, ts("2026-01-01 00:00:00"), "orders/13", 200, '{"orderKey":"12345"}'),
    ], "seq long, received_at timestamp, request_key string, http_status int, body string")
    ev = spark.createDataFrame([(1, 0, "v1", 11, None), (2, 0, "v1", 12, None), (3, 0, "v2_matched", 13, "555-1"),
                                (4, 0, "v1", 13, None)],
                               "seq long, position int, source string, platform_order_id long, order_hint string")
    got = {r.seq: (r.store_order_id, r.rule_used) for r in ingest.resolve_order_ids(ev, docs).collect()}
    assert got == {1: (1234567, 1), 2: (2222222, 3), 3: (555, 2), 4: (None, None)}


def test_enrichment_revenue_and_cogs(spark):
    li = "array<struct<name:string,title:string,sku:string,quantity:int,price:string,variant_id:long,product_id:long>>"
    orders = spark.createDataFrame(
        [(1, "#1", "30.00", None, [("a", "a", "a", 2, "10.00", 100, 1), ("b", "b", "b", 1, "5.00", 200, 2)],
          [("Ground", "4.50"), ("Extra", None)], ("  Ann", None), None)],
        f"id long, name string, total_price string, email string, line_items {li}, "
        "shipping_lines array<struct<title:string,price:string>>, customer struct<first_name:string,email:string>, "
        "shipping_address struct<name:string>")
    orders = orders.withColumn("customer", F.struct(
        F.col("customer.first_name").alias("first_name"), F.lit(None).cast("string").alias("last_name"),
        F.col("customer.email").alias("email")))
    catalog = spark.createDataFrame([(100, Decimal("3.00")), (200, None)], "variant_id long, unit_cost decimal(10,2)")
    r = sales.enrich_orders(orders, catalog).collect()[0]
    assert r.item_revenue == Decimal("25.00") and r.total_cogs == Decimal("6.00")
    assert r.shipping_paid == Decimal("4.50") and r.shipping_method == "Ground"
    assert r.customer_name == "Ann"


def test_package_shares_round_separately(spark):
    orders = spark.createDataFrame([(1, Decimal("10.00"), None, Decimal("9.00"))],
                                   "shopify_order_id long, item_revenue decimal(10,2), total_cogs decimal(10,2), "
                                   "shipping_paid_by_customer decimal(10,2)")
    ships = spark.createDataFrame([("A", 1, False), ("B", 1, False), ("C", 1, False), ("D", 1, True), ("E", None, False)],
                                  "tracking_number string, order_id long, is_voided boolean")
    alloc, new_orders = shipping.allocate_packages(orders, ships)
    got = {r.tracking_number: r for r in alloc.collect()}
    assert got["A"].split_revenue == Decimal("3.33") and got["A"].package_count == 3 and got["A"].is_multi_package
    assert got["A"].split_cogs is None and got["A"].split_shipping_paid == Decimal("3.00")
    assert got["D"].split_revenue is None and got["D"].is_multi_package is False
    assert got["E"].package_count is None
    assert new_orders.collect()[0].package_count == 3


def test_reconciliation_measures_and_summary(spark):
    ships = spark.createDataFrame([
        ("T1", 1, False, ts("2026-02-01 10:00:00"), "ups", Decimal("10.00"), Decimal("12.00"), Decimal("2.00"),
         ts("2026-02-11 12:00:00"), ts("2026-02-10 00:00:00")),
        ("T2", 1, False, ts("2026-02-01 10:00:00"), "UPS", Decimal("10.00"), Decimal("12.00"), None, None, None),
        ("T3", None, False, ts("2026-02-01 10:00:00"), "ups", Decimal("1.00"), None, None, None, None),
    ], "tracking_number string, order_id long, is_voided boolean, ship_date timestamp, carrier_code string, "
       "label_cost decimal(10,2), split_shipping_paid decimal(10,2), weight_entered decimal(8,2), "
       "actual_delivery_date timestamp, promised_delivery_date timestamp")
    orders = spark.createDataFrame([(1, "#1")], "shopify_order_id long, shopify_order_number string")
    lines = spark.createDataFrame([
        ("T1", "f", 1, "INV", Decimal("2.50"), Decimal("3.00"), Decimal("13.50"), None, "10x8x6"),
        ("T1", "f", 2, "", None, None, None, "10 x 8 x 6", "10x8x6"),
    ], "tracking_number string, file_id string, line_no int, invoice_number string, customer_weight decimal(8,2), "
       "billed_weight decimal(8,2), final_billed_total decimal(10,2), entered_dimensions string, "
       "audited_dimensions string")
    recon = reconciliation.reconcile(ships, orders, lines)
    rows = {(r.tracking_number, r.line_no): r for r in recon.collect()}
    assert set(rows) == {("T1", 1), ("T1", 2), ("T2", None)}
    a = rows[("T1", 1)]
    assert a.cost_delta == Decimal("3.50") and a.shipping_margin == Decimal("-1.50")
    assert a.has_dimension_discrepancy is False and a.is_late and a.claim_eligible
    assert rows[("T1", 2)].has_dimension_discrepancy is True
    b = rows[("T2", None)]
    assert b.cost_delta is None and b.shipping_margin == Decimal("2.00") and b.claim_eligible is False
    s = reconciliation.summarize(recon).collect()[0]
    assert (s.rows, s.shipments, s.total_label_cost, s.invoiced, s.not_invoiced) == (3, 2, Decimal("30.00"), 1, 2)
    empty = reconciliation.summarize(recon.limit(0)).collect()[0]
    assert empty.rows == 0 and empty.total_margin == Decimal("0.00")


def _tracking(spark, rows):
    df = spark.createDataFrame(rows, "seq long, received_at timestamp, tracking_number string, http_status int, body string")
    return {r.seq: r for r in tracking.parse_responses(df).collect()}


def test_tracking_parse_shapes(spark):
    t = ts("2026-02-11 00:00:00")
    # Made-up carrier responses for the test.
    got = _tracking(spark, [
        (1, t, "1Z1", 200, '{"trackResponse":{"shipment":[{"package":[{"deliveryIndicator":"Y","activity":[{"status":{"type":"X"}}]}]}]}}'),
        (2, t, "1Z2", 200, "{}"),
        (3, t, "1Z3", 404, '{"response":{"errors":[{"code":"151044"}]}}'),
        (4, t, "1Z4", 500, '{"response":{"errors":[{"code":"1"}]}}'),
        (5, t, "1Z5", 200, '{"TrackResponse":{"Shipment":{"ScheduledDeliveryDate":"20260210","Package":{"Activity":{"Date":"20260210","Time":"143000","Status":{"Type":"D"}},"DeliveryDate":{"Date":"20260210"}}}}}'),
        (6, t, "1Z6", 200, '{"trackResponse":{"shipment":[{"scheduledDeliveryDate":"20260212","package":{"deliveryDate":[{"date":"20260211"}],"activity":[{"status":{"type":""}}]}}]}}'),
        (7, t, "1Z7", 200, '{"trackResponse":{"shipm'),
    ])
    assert (got[1].fetch_status, got[1].delivery_status) == ("ok", "exception")
    assert (got[2].fetch_status, got[2].delivery_status) == ("unknown", "pending")
    assert got[3].fetch_status == "not_found" and got[4].fetch_status == "error"
    assert got[5].delivery_status == "delivered" and got[5].actual_delivery == ts("2026-02-10 14:30:00")
    assert got[5].scheduled_delivery == ts("2026-02-10 00:00:00")
    assert got[6].delivery_status == "in_transit" and got[6].actual_delivery == ts("2026-02-11 00:00:00")
    assert got[7].fetch_status == "unknown"


def test_stored_and_view_lateness_can_disagree(spark):
    cands = spark.createDataFrame([("1Z1", ts("2026-02-10 00:00:00"))], "tracking_number string, promised_delivery_date timestamp")
    parsed = spark.createDataFrame([(1, ts("2026-02-11 18:10:00"), "1Z1", "ok", "delivered", ts("2026-02-12 00:00:00"),
                                     ts("2026-02-11 00:00:00"))],
                                   "seq long, received_at timestamp, tracking_number string, fetch_status string, "
                                   "delivery_status string, scheduled_delivery timestamp, actual_delivery timestamp")
    r = tracking.evaluate(cands, parsed, "2026-02-11 18:00:00").collect()[0]
    assert r.is_late is True and r.new_promise == ts("2026-02-12 00:00:00")
    # The view compares against the new promise: not late.
    assert not (r.actual_delivery > r.new_promise)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "id long, position int, product_id long, channel string, tier string, "
                                       "product_type string, cup_count int, supply_type string, is_supply boolean, "
                                       "qty int, line_revenue decimal(12,2), cups int")


def test_tier_orders_follow_tags_revenue_follows_channel(spark):
    lines = _lines(spark, [(1, 0, 9, "retail", "tier-wholesale", None, 0, "supply-other", False, 1, Decimal("20.00"), 0)])
    got = {r.tier: (r.orders, r.revenue) for r in sales.sales_by_tier(lines).collect()}
    assert got == {"tier-wholesale": (1, Decimal("0.00")), "tier-retail": (0, Decimal("20.00"))}


def test_three_cup_definitions(spark):
    li = "array<struct<name:string,title:string,sku:string,quantity:int,price:string,variant_id:long,product_id:long>>"
    orders = spark.createDataFrame([(1, "2026-01-05T10:00:00-06:00", ts("2026-01-05 16:00:00"), "9.00", "", 100,
                                     [("x", "Plain Cup", "s", 2, "1.00", 1, 1), ("y", "Neutral", "s", 2, "1.00", 2, 2)])],
                                   f"id long, created_at_text string, created_at timestamp, total_price string, "
                                   f"tags string, location_id long, line_items {li}")
    tags = spark.createDataFrame([(1, ["hornworm-cup", "cup-count-3"]), (2, ["cup-count-3"])],
                                 "product_id long, tags array<string>")
    products = sales.classify_products(tags)
    lines = sales.sales_lines(orders, products)
    assert sales.sales_by_channel(lines).collect()[0].cups == 6
    assert sales.sales_daily(orders, lines).collect()[0].cups == 12
    weekly = sales.weekly_store_demand(orders, tags).collect()[0]
    assert weekly.hornworm_cups == 2 and weekly.silkworm_cups == 0


def test_cup_count_bad_first_tag_hides_later(spark):
    tags = spark.createDataFrame([(1, ["cup-count-x", "cup-count-4"]), (2, [])], "product_id long, tags array<string>")
    got = {r.product_id: (r.cup_count, r.channel, r.supply_type) for r in sales.classify_products(tags).collect()}
    assert got == {1: (0, "retail", "supply-other"), 2: (0, "retail", "supply-other")}


def test_mortality_rate_example(spark):
    h = spark.createDataFrame([(1, ts("2026-03-02 00:00:00"), 1, 100, 5), (1, ts("2026-03-02 08:00:00"), 2, 50, None),
                               (2, ts("2025-01-01 00:00:00"), 1, 10, 1)],
                              "site_id long, date timestamp, shelf_number int, count int, dead_count int")
    r = production.mortality_daily(h, "2026-03-01", "2026-05-31").collect()[0]
    assert (r.collected, r.dead, r.alive, r.mortality_rate) == (150, 5, 145, Decimal("3.3"))
    summary = {r.site_id: r for r in production.mortality_summary(h, "2026-03-01", "2026-05-31").collect()}
    assert summary[2].entries == 0 and summary[2].mortality_rate == Decimal("0.0")


def test_yield_kernel_impulse(spark):
    h = spark.createDataFrame([(1, ts("2026-03-01 00:00:00"), 1, 100, 0)],
                              "site_id long, date timestamp, shelf_number int, count int, dead_count int")
    got = [r.predicted for r in production.project_yield(h, "2026-03-01", "2026-03-31").orderBy("date").collect()]
    assert got[7:22] == [119, 361, 782, 1264, 1806, 2289, 2531, 2469, 2108, 1626, 1143, 782, 482, 240, 60]
    assert sum(got) == 18062


def test_collection_spreading_example(spark):
    vals = [0, 0, 100, 50, 0, 25, 0]
    rows = [(1, dt.date(2026, 3, 1 + i), 0, v, Decimal("0.00"), v != 0) for i, v in enumerate(vals)]
    t = spark.createDataFrame(rows, "site_id long, date date, predicted long, actual long, actual_weight decimal(20,2), "
                                    "is_real boolean")
    out = production.spread_collections(t).orderBy("date").collect()
    assert [r.actual for r in out] == [33, 33, 33, 50, 13, 13, 0]
    assert [r.is_interpolated for r in out] == [True, True, False, False, True, False, False]


def test_pour_sellable(spark):
    posts = spark.createDataFrame([
        (1, 7, ts("2026-01-01 00:00:00"), "pour-sync",
         '{"pours":[{"date":"2026-01-05","cups_24ct":"800","cups_12ct":1},{"date":"2026-01-06","cups_24ct":50,"cups_12ct":"x"}]}'),
        (2, 7, ts("2026-01-02 00:00:00"), "pour-sync", '{"pours":[{"date":"2026-01-07","cups_24ct":"1,020","cups_12ct":" 880"}]}'),
    ], "seq long, site_id long, received_at timestamp, endpoint string, body string")
    got = {str(r.pour_date): (r.cups_24ct, r.cups_12ct, r.sellable_cups) for r in planning.pour_log(posts).collect()}
    assert got == {"2026-01-05": (800, 1, 725), "2026-01-06": (50, 0, 0), "2026-01-07": (1, 880, 805)}


def test_accuracy_rounds_half_up(spark):
    snaps = spark.createDataFrame([(1, dt.date(2026, 6, 29), 200, 195, 0, 0, 300)],
                                  "site_id long, week_start date, forecasted_demand int, chewy_demand int, "
                                  "amazon_demand int, shopify_demand int, pour_recommended int")
    weeks = spark.createDataFrame([], "site_id long, week_start date, hornworm_cups int")
    pours = spark.createDataFrame([], "site_id long, pour_date date, cups_24ct int, cups_12ct int, sellable_cups int")
    r = planning.forecast_accuracy(snaps, weeks, pours, "2026-07-01 12:00:00").collect()[0]
    assert r.overall_pct == -2


def test_void_before_creation_is_lost_and_redelivery_skipped(spark):
    ev = spark.createDataFrame([
        (1, 0, "v1", "T1", True, False, 5),
        (2, 0, "v1", "T1", False, False, 5),
        (3, 0, "v1", "T2", False, False, 5),
        (4, 0, "v1", "T2", True, False, 5),
        (5, 0, "v1", "T2", False, False, 5),
        (6, 0, "v1", "T3", False, False, None),
        (7, 0, "v1", "T3", False, False, 5),
        (8, 0, "v1", "T3", False, False, 5),
    ], "seq long, position int, source string, tracking_number string, voided boolean, is_dropship boolean, "
       "store_order_id long")
    empty_voids = spark.createDataFrame([], "seq long, position int, tracking_number string")
    stored = spark.createDataFrame([], "tracking_number string, order_id long, is_voided boolean")
    known = spark.createDataFrame([(5,)], "shopify_order_id long")
    got = {r.seq: r.admitted for r in ingest.admit_events(ev, empty_voids, stored, known).collect()}
    assert got == {2: True, 3: True, 5: True, 6: True, 7: True, 8: False}
