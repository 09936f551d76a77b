"""Delivery states from both feeds, against a plain replay of one event or response at a time."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal as D

from pyspark.sql import functions as F

from wormwise.operators import tracking
from wormwise.streaming import deliveries


def promise(ship, response):
    if response.scheduled_delivery:
        ship.update(promised=response.scheduled_delivery, first=response.scheduled_delivery, status=response.delivery_status, late=None,
                    actual=response.actual_delivery or ship["actual"])


def poll(ship, r):
    due = (not ship["void"] and ship["carrier"] == "ups" and ship["status"] not in ("delivered", "returned")
           and ship["sent"] and ship["sent"] > r.received_at - timedelta(days=30))
    if not due or r.fetch_status in ("error", "not_found"):
        return
    actual, promised = r.actual_delivery, ship["promised"]
    ship.update(status=r.delivery_status, late=actual > promised if actual and promised else None, actual=actual or ship["actual"],
                promised=r.scheduled_delivery or promised, first=ship["first"] or r.scheduled_delivery, polls=ship["polls"] + 1)


def replay(stored, effective, responses, sent):
    """(status, first promise, promise, actual date, late, polls) per tracking number."""
    ships = {s.tracking_number: {"status": s.delivery_status, "promised": s.promised_delivery_date, "first": s.promised_delivery_date, "sent": s.ship_date,
                                 "actual": s.actual_delivery_date, "late": s.is_late, "void": s.is_voided, "carrier": s.carrier_code, "polls": 0} for s in stored}
    old, first = set(ships), {}
    for kind, row in sorted([(0, e) for e in effective] + [(1, r) for r in responses], key=lambda x: (x[1].received_at, x[0], x[1].seq)):
        number = row.tracking_number
        if kind == 0:
            if number not in ships:
                ships[number] = {"status": "pending", "promised": None, "first": None, "sent": sent[number], "actual": None, "late": None,
                                 "void": False, "carrier": None, "polls": 0}
                if number in first:
                    promise(ships[number], first[number])
            ships[number]["void"] |= row.is_void
            ships[number]["carrier"] = row.carrier_code or ships[number]["carrier"]
        elif number not in old and number.upper().startswith("1Z") and number not in first:
            first[number] = row
            if number in ships:
                promise(ships[number], row)
        elif number in ships:
            poll(ships[number], row)
    return {n: tuple(s[c] for c in ("status", "first", "promised", "actual", "late", "polls")) for n, s in ships.items()}


def test_feeds_in_turns_equal_a_replay(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    read = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    events, responses = read("webhook_payloads"), read("tracking_responses")
    half = events.approxQuantile("seq", [0.5], 0.01)[0]
    job = deliveries.DeliveryTracking(spark, root, str(tmp_path))
    job._respond(responses.filter("seq % 2 = 0"), 0)
    job._batch(events.filter(F.col("seq") <= half), 0)
    job._respond(responses.filter("seq % 2 = 1"), 1)
    job._batch(events.filter(F.col("seq") > half), 1)
    job._respond(responses.filter("seq % 2 = 1"), 1)  # runs again after a stop
    got = {r.tracking_number: tuple(r)[1:] for r in job.current_deliveries().collect()}
    sent = {r.tracking_number: r.ship_date for r in job.current_shipments().collect()}
    effective = job._kept(job.effective, deliveries.EFFECTIVE, None).collect()
    want = replay(read("shipment_records").collect(), effective, tracking.parse_responses(responses).collect(), sent)
    assert got == want and set(got) == set(sent)
    assert any(first and polls for _, first, _, _, _, polls in got.values())


def test_states_by_rule(spark):
    at = lambda day: datetime(2026, 1, day, tzinfo=timezone.utc)
    columns = "tracking_number string, ship_date timestamp, carrier_code string, is_voided boolean, delivery_status string, promised_delivery_date timestamp, actual_delivery_date timestamp, is_late boolean"
    new = lambda n: (n, at(2), "ups", False, "pending", None, None, None)
    old = ("1Zold", at(2), "usps", False, "in_transit", at(4), None, None)
    event = lambda n, day, carrier="ups", void=False: (n, at(day), day, 0, carrier, void)
    response = lambda seq, n, day, status, scheduled=None, actual=None: (seq, at(day), n, "ok", status, scheduled, actual)
    got = tracking.delivery_state(
        spark.createDataFrame([old], columns), spark.createDataFrame([old, *map(new, ("1znew", "1Zvoid", "other", "1Znone"))], columns),
        spark.createDataFrame([event("1Zold", 5), event("1znew", 4), event("1Zvoid", 3), event("1Zvoid", 6, None, True), event("other", 4), event("1Znone", 3)], deliveries.EFFECTIVE),
        spark.createDataFrame([
            response(1, "1Zold", 4, "delivered", at(9), at(9)),  # another carrier's until the 5th
            response(2, "1Zold", 6, "delivered", at(8), at(5)),
            response(3, "1znew", 3, "in_transit", at(5)),  # before its shipment: waits for it
            response(4, "1znew", 7, "delivered", at(7), at(6)),
            response(5, "1Zvoid", 5, "in_transit"), response(6, "1Zvoid", 7, "delivered", at(7), at(7)),
            response(7, "other", 3, "delivered", at(3), at(3)), response(8, "other", 5, "in_transit", at(6)),
        ], deliveries.RESPONSES))
    rows = {r.tracking_number: (r.delivery_status, r.first_promise and r.first_promise.day, r.promised_delivery_date and r.promised_delivery_date.day, r.is_late, r.polls_applied)
            for r in got.collect()}
    assert rows == {"1Zold": ("delivered", 4, 8, True, 1), "1znew": ("delivered", 5, 7, True, 1), "1Zvoid": ("pending", None, None, None, 0),
                    "other": ("in_transit", 6, 6, None, 1), "1Znone": ("pending", None, None, None, 0)}


def test_delivery_reliability(spark):
    at = lambda day, hour=0: datetime(2026, 1, day, hour, tzinfo=timezone.utc)
    ships = spark.createDataFrame([(n, "air", None, at(1, 20), n == "e") for n in "abcde"], "tracking_number string, service_code string, ship_to_state string, ship_date timestamp, is_voided boolean")
    states = spark.createDataFrame([("a", "delivered", at(3), at(3, 18)), ("b", "delivered", at(3, 23), at(4, 1)), ("c", "delivered", None, at(2)), ("d", "in_transit", at(3), None),
                                    ("e", "delivered", at(3), at(9))], "tracking_number string, delivery_status string, first_promise timestamp, actual_delivery_date timestamp")
    assert [tuple(r) for r in tracking.delivery_reliability(ships, states).collect()] == [("air", None, 4, 3, 2, 1, D("50.0"), 2.0)]
