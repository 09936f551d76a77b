"""Carrier tracking: parsing responses, polling and applying updates.

Responses come in camel or Pascal case, with inner packages, delivery dates
and activities as arrays or single objects; the parser tests each shape on a
VARIANT value. Applying polls is a fold per tracking number (each poll sees
the promise left by the previous one and stops at a terminal status), which
is expressed as running windows over that number's polls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wormwise.functions import variant as V
from wormwise.functions.columns import tenths_ratio

NOT_FOUND_CODE = "151044"
TERMINAL = ("delivered", "returned")
POLL_HORIZON_DAYS = 30
CARRIER = "ups"
# First-activity status type -> delivery status; anything else is in transit.
ACTIVITY_STATUS = {"D": "delivered", "I": "in_transit", "P": "in_transit", "M": "pending", "X": "exception",
                   "RS": "returned"}


def _ups_date(text: Column) -> Column:
    """yyyyMMdd (first 8 digits) as midnight UTC; shorter text gives NULL."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    return F.when((F.length(text) >= 8) & (F.length(digits) >= 8),
                  F.try_to_timestamp(F.substring(digits, 1, 8), F.lit("yyyyMMdd")))


def _ups_datetime(date_text: Column, time_text: Column) -> Column:
    digits = F.regexp_replace(date_text, "[^0-9]", "")
    tdigits = F.regexp_replace(time_text, "[^0-9]", "")
    with_time = F.try_to_timestamp(F.concat(F.substring(digits, 1, 8), F.substring(tdigits, 1, 6)),
                                   F.lit("yyyyMMddHHmmss"))
    day = F.try_to_timestamp(F.substring(digits, 1, 8), F.lit("yyyyMMdd"))
    return F.when(F.length(digits) >= 8, F.when(F.coalesce(F.length(time_text) >= 6, F.lit(False)), with_time)
                  .otherwise(day))


def _string_at(v: str, path: str) -> str:
    """Text at a path only when it is a JSON string (an object reads as nothing)."""
    x = V.get(v, path)
    return f"CASE WHEN {V.is_string(x)} THEN {V.text(x)} END"


def _first_truthy_col(a: str, b: str) -> Column:
    return V.expr(V.first_truthy(a, b))


def _when_truthy(v: str) -> Column:
    return V.expr(f"CASE WHEN {V.truthy(v)} THEN {v} END")


def parse_responses(responses: DataFrame) -> DataFrame:
    """One parsed row per response: fetch status, delivery status, scheduled and actual times.

    Each step is its own projection over named columns, so every
    sub-document is extracted once per row and reused by the later rules.
    """
    c, e = F.col, V.expr
    keep = ["seq", "received_at", "tracking_number", "http_status"]
    df = responses.select(*keep, e(V.parse("body")).alias("v"))
    codes = f"transform({V.elements(V.get('v', '$.response.errors'))}, x -> {V.text('x', '$.code')})"
    df = df.select(
        *keep, e(V.get("v", "$.trackResponse.shipment")).alias("camel"),
        e(V.get("v", "$.TrackResponse.Shipment")).alias("pascal"),
        e(f"(http_status = 404) OR coalesce(array_contains({codes}, '{NOT_FOUND_CODE}'), false)").alias("nf"),
    )
    df = df.select(*keep, "nf", "pascal", e(V.get("camel", "$[0]")).alias("cam0"))
    df = df.select(*keep, "nf", _first_truthy_col("cam0", "pascal").alias("shp"))
    df = df.select(
        *keep, "nf", c("shp").isNotNull().alias("has_shp"),
        e(V.get("shp", "$.scheduledDeliveryDate")).alias("sc"), e(V.get("shp", "$.ScheduledDeliveryDate")).alias("sp"),
        e(V.get("shp", "$.package")).alias("pkg_camel"), e(V.get("shp", "$.Package")).alias("pkg_pascal"),
    )
    pkg = (f"CASE WHEN {V.is_array('pkg_camel')} THEN {V.get('pkg_camel', '$[0]')}"
           f" WHEN {V.is_array('pkg_pascal')} THEN {V.get('pkg_pascal', '$[0]')}"
           f" WHEN {V.truthy('pkg_camel')} THEN pkg_camel ELSE pkg_pascal END")
    scheduled = F.when(e(V.truthy("sc")), _ups_date(e(V.text("sc")))).otherwise(_ups_date(e(V.text("sp"))))
    df = df.select(*keep, "nf", "has_shp", scheduled.alias("scheduled"), e(pkg).alias("pkg0"))
    df = df.select(*keep, "nf", "has_shp", "scheduled", _when_truthy("pkg0").alias("pkg"))
    df = df.select(
        *keep, "nf", "has_shp", "scheduled", c("pkg").isNotNull().alias("has_pkg"),
        e(V.get("pkg", "$.deliveryDate")).alias("dd_camel"), e(V.get("pkg", "$.DeliveryDate")).alias("dd_pascal"),
        e(f"({V.text('pkg', '$.deliveryIndicator')} = 'Y') OR ({V.text('pkg', '$.DeliveryIndicator')} = 'Y')")
        .alias("ind"),
        e(V.get("pkg", "$.activity")).alias("act_camel"), e(V.get("pkg", "$.Activity")).alias("act_pascal"),
    )
    actual = F.when(e(V.truthy("dd_camel")), _ups_date(e(_string_at(V.first_or_self("dd_camel"), "$.date")))).when(
        e(V.truthy("dd_pascal")), _ups_date(e(_string_at("dd_pascal", "$"))))
    df = df.select(*keep, "nf", "has_shp", "scheduled", "has_pkg", "ind", actual.alias("actual0"),
                   _first_truthy_col("act_camel", "act_pascal").alias("acts"))
    df = df.select(*keep, "nf", "has_shp", "scheduled", "has_pkg", "ind", "actual0",
                   e(V.first_or_self("acts")).alias("act0"))
    df = df.select(*keep, "nf", "has_shp", "scheduled", "has_pkg", "ind", "actual0", _when_truthy("act0").alias("act"))
    df = df.select(
        *keep, "nf", "has_shp", "scheduled", "has_pkg", "ind", "actual0", c("act").isNotNull().alias("has_act"),
        e(V.text(V.first_truthy(V.get("act", "$.status.type"), V.get("act", "$.Status.Type")))).alias("stype"),
        e(V.text(V.first_truthy(V.get("act", "$.date"), V.get("act", "$.Date")))).alias("adate"),
        e(V.text(V.first_truthy(V.get("act", "$.time"), V.get("act", "$.Time")))).alias("atime"),
    )
    mapping = F.create_map(*[x for k, val in ACTIVITY_STATUS.items() for x in (F.lit(k), F.lit(val))])
    mapped = F.coalesce(F.try_element_at(mapping, c("stype")), F.lit("in_transit"))
    status = F.when(c("has_act"), mapped).when(F.coalesce(c("ind"), F.lit(False)), F.lit("delivered")).otherwise(
        F.lit("pending"))
    df = df.select(*keep, "nf", "has_shp", "scheduled", "has_pkg", "actual0", "adate", "atime", status.alias("st"))
    actual_final = F.when((c("st") == "delivered") & c("actual0").isNull(), _ups_datetime(c("adate"), c("atime"))) \
        .otherwise(c("actual0"))
    failed = c("http_status") != 200
    fetch = (F.when(failed & c("nf"), F.lit("not_found")).when(failed, F.lit("error"))
             .when(~c("has_shp"), F.lit("unknown")).otherwise(F.lit("ok")))
    ok = ~failed & c("has_shp")
    return df.select(
        "seq", "received_at", "tracking_number", fetch.alias("fetch_status"),
        F.when(ok & c("has_pkg"), c("st")).otherwise(F.lit("pending")).alias("delivery_status"),
        F.when(ok, c("scheduled")).alias("scheduled_delivery"),
        F.when(ok & c("has_pkg"), actual_final).alias("actual_delivery"),
    )


def evaluate(candidates: DataFrame, parsed: DataFrame, as_of: str, window_hours: int = 1) -> DataFrame:
    """Updates for one poll: the latest usable response per candidate in the poll window."""
    t0 = F.to_timestamp(F.lit(as_of))
    in_window = parsed.filter((F.col("received_at") >= t0) & (F.col("received_at") <= t0 + F.expr(
        f"INTERVAL {window_hours} HOURS")))
    latest = in_window.groupBy("tracking_number").agg(F.max_by(F.struct("*"), "seq").alias("r")).select("r.*")
    usable = latest.filter(~F.col("fetch_status").isin("error", "not_found"))
    out = candidates.select("tracking_number", "promised_delivery_date").join(usable, "tracking_number")
    return out.select(
        "tracking_number", "delivery_status", "actual_delivery",
        F.coalesce("scheduled_delivery", "promised_delivery_date").alias("new_promise"),
        (F.col("actual_delivery") > F.col("promised_delivery_date")).alias("is_late"),
    )


def with_updates(shipments: DataFrame, updates: DataFrame) -> DataFrame:
    """Whole rows of ``shipments`` after one poll; ``updated`` marks those that it changed."""
    u = updates.select(
        "tracking_number", F.col("delivery_status").alias("_st"), F.col("actual_delivery").alias("_act"),
        F.col("new_promise").alias("_pr"), F.col("is_late").alias("_late"), F.lit(True).alias("_u"))
    out = shipments.join(u, "tracking_number", "left")
    upd = F.coalesce(F.col("_u"), F.lit(False))
    return out.withColumns({
        "delivery_status": F.coalesce("_st", "delivery_status"), "actual_delivery_date": F.coalesce("_act", "actual_delivery_date"),
        "promised_delivery_date": F.coalesce("_pr", "promised_delivery_date"),
        "is_late": F.when(upd, F.col("_late")).otherwise(F.col("is_late")), "updated": upd,
    }).drop("_st", "_act", "_pr", "_late", "_u")


def apply_updates(shipments: DataFrame, updates: DataFrame) -> DataFrame:
    """The delivery columns of ``shipments`` after one poll."""
    return with_updates(shipments, updates).select(
        "tracking_number", "delivery_status", "actual_delivery_date", "promised_delivery_date", "is_late", "updated")


def poll_summary(candidates: DataFrame, applied: DataFrame) -> DataFrame:
    polled = candidates.agg(F.count(F.lit(1)).alias("polled"))
    upd = applied.agg(
        F.count_if("updated").alias("updated"),
        F.count_if(F.col("updated") & (F.col("delivery_status") == "delivered")).alias("delivered"),
    )
    return polled.crossJoin(upd).select("polled", "updated", "delivered", F.lit(0).cast("long").alias("errors"))


def initial_state(shipments: DataFrame) -> DataFrame:
    """Stored shipments as tracking state before any poll is applied."""
    return shipments.select(
        "tracking_number", "delivery_status", "promised_delivery_date", "actual_delivery_date", "is_late",
        F.lit(0).alias("polls_applied"),
    )


def fold_polls(shipments: DataFrame, parsed: DataFrame) -> DataFrame:
    """Apply every response to its shipment in seq order, as a sequence of polls.

    A response applies when the shipment, as it stands just before, is a poll
    candidate at the response's time. Only the status changes between polls,
    and it stops changing at a terminal status, so the applied responses are
    the usable ones up to and including the first terminal one. Windows are
    partitioned by tracking number over that number's polls only.
    """
    base = shipments.select(
        "tracking_number", "is_voided", "carrier_code", "ship_date", "delivery_status", "promised_delivery_date",
        "actual_delivery_date", "is_late",
    )
    static_ok = base.filter(~F.col("is_voided") & (F.col("carrier_code") == CARRIER)
                            & ~F.col("delivery_status").isin(*TERMINAL)).select(
        "tracking_number", "ship_date", F.col("promised_delivery_date").alias("_p0"))
    r = _in_time(_usable(parsed).join(static_ok, "tracking_number"))
    return _apply_polls(base, r).drop("first_promise")


def _usable(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("fetch_status").isin("error", "not_found"))


def _in_time(polls: DataFrame) -> DataFrame:
    return polls.filter(F.col("ship_date") > F.col("received_at") - F.expr(f"INTERVAL {POLL_HORIZON_DAYS} DAYS"))


def _apply_polls(base: DataFrame, r: DataFrame) -> DataFrame:
    """State of the shipments ``base`` after polls ``r`` that are due but for an earlier terminal status; ``_p0`` is the promise before them."""
    by_seq = Window.partitionBy("tracking_number").orderBy("seq")
    before = by_seq.rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_terminal_before", F.coalesce(
        F.bool_or(F.col("delivery_status").isin(*TERMINAL)).over(before), F.lit(False)))
    r = r.filter(~F.col("_terminal_before"))
    promise_before = F.coalesce(F.last("scheduled_delivery", ignorenulls=True).over(before), F.col("_p0"))
    r = r.withColumn("_promise_before", promise_before)
    r = r.withColumn("_late", F.col("actual_delivery") > F.col("_promise_before"))
    folded = r.groupBy("tracking_number").agg(
        F.max_by(F.struct("delivery_status", "_late"), "seq").alias("_last"),
        F.max_by("actual_delivery", F.when(F.col("actual_delivery").isNotNull(), F.col("seq"))).alias("_act"),
        F.max_by("scheduled_delivery", F.when(F.col("scheduled_delivery").isNotNull(), F.col("seq"))).alias("_sch"),
        F.min_by("scheduled_delivery", F.when(F.col("scheduled_delivery").isNotNull(), F.col("seq"))).alias("_first_sch"),
        F.count(F.lit(1)).alias("_n"),
    )
    out = base.join(folded, "tracking_number", "left")
    applied = F.col("_n").isNotNull()
    return out.select(
        "tracking_number",
        F.when(applied, F.col("_last.delivery_status")).otherwise(F.col("delivery_status")).alias("delivery_status"),
        F.coalesce("_sch", "promised_delivery_date").alias("promised_delivery_date"),
        F.coalesce("_act", "actual_delivery_date").alias("actual_delivery_date"),
        F.when(applied, F.col("_last._late")).otherwise(F.col("is_late")).alias("is_late"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("polls_applied"),
        F.coalesce("promised_delivery_date", "_first_sch").alias("first_promise"),
    )


def delivery_state(stored: DataFrame, shipments: DataFrame, effective: DataFrame, parsed: DataFrame) -> DataFrame:
    """Delivery state of ``shipments`` from the feed of label events and that of carrier responses.

    ``stored`` are the shipments before all events, ``effective`` the events
    that changed one: tracking_number, received_at, seq, position,
    carrier_code, is_void. A response meets its shipment as the events received
    up to then left it. The first response for a new shipment of the carrier's
    own numbers sets its first promise, once the shipment exists; all others
    are polls. The window over a tracking number holds its events and responses.
    """
    own = F.upper(F.substring("tracking_number", 1, 2)) == "1Z"
    known = stored.select("tracking_number", F.col("carrier_code").alias("_carrier0"), F.col("is_voided").alias("_void0"), F.lit(True).alias("_stored"))
    base = shipments.select("tracking_number", "ship_date", "delivery_status", "promised_delivery_date", "actual_delivery_date", "is_late").join(
        known, "tracking_number", "left")
    firsts = parsed.filter(own).groupBy("tracking_number").agg(
        F.min_by(F.struct("seq", "scheduled_delivery", "delivery_status", "actual_delivery"), "seq").alias("_first"))
    base = base.join(firsts, "tracking_number", "left").withColumn("_seed", F.when(F.col("_stored").isNull(), F.col("_first")))
    promised = F.col("_seed.scheduled_delivery").isNotNull()
    base = base.select(
        "tracking_number", "ship_date", "_carrier0", "_void0", "_stored", F.col("_seed.seq").alias("_seed_seq"),
        F.when(promised, F.col("_seed.delivery_status")).otherwise(F.col("delivery_status")).alias("delivery_status"),
        F.coalesce("_seed.scheduled_delivery", "promised_delivery_date").alias("promised_delivery_date"),
        F.when(promised, F.col("_seed.actual_delivery")).otherwise(F.col("actual_delivery_date")).alias("actual_delivery_date"),
        F.when(~promised, F.col("is_late")).alias("is_late"))
    polls = _usable(parsed).select("tracking_number", "received_at", F.struct("seq", "delivery_status", "scheduled_delivery", "actual_delivery").alias("poll"))
    feed = polls.unionByName(effective.select("tracking_number", "received_at", F.struct("seq", "position").alias("event"), "carrier_code", "is_void"),
                             allowMissingColumns=True)
    so_far = Window.partitionBy("tracking_number").orderBy("received_at", F.col("poll").isNotNull(), "event", "poll.seq").rowsBetween(Window.unboundedPreceding, 0)
    feed = feed.select("tracking_number", "received_at", "poll", F.last("carrier_code", ignorenulls=True).over(so_far).alias("carrier_code"),
                       F.max("is_void").over(so_far).alias("is_void"), F.count("event").over(so_far).alias("events"))
    before = base.filter(~F.col("delivery_status").isin(*TERMINAL)).select(
        "tracking_number", "ship_date", "_carrier0", "_void0", "_stored", "_seed_seq", F.col("promised_delivery_date").alias("_p0"))
    due = feed.filter(F.col("poll").isNotNull()).join(before, "tracking_number").filter(
        (F.col("_stored") | (F.col("events") > 0)) & (F.coalesce("carrier_code", "_carrier0") == CARRIER)
        & ~F.coalesce("_void0", F.lit(False)) & ~F.coalesce("is_void", F.lit(False)) & ~F.col("poll.seq").eqNullSafe(F.col("_seed_seq")))
    return _apply_polls(base, _in_time(due).select("tracking_number", "received_at", "_p0", "poll.*"))


def delivery_reliability(shipments: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per service and destination state: how often live shipments missed the first promised day, and their mean days of travel."""
    live = shipments.filter(~F.col("is_voided")).select("tracking_number", "service_code", "ship_to_state", "ship_date")
    rows = live.join(deliveries, "tracking_number", "left")
    delivered = F.coalesce(F.col("delivery_status") == "delivered", F.lit(False))
    missed = F.datediff("actual_delivery_date", "first_promise")  # NULL unless both are known
    out = rows.groupBy("service_code", "ship_to_state").agg(
        F.count(F.lit(1)).alias("shipments"), F.count_if(delivered).alias("delivered"),
        F.count_if(delivered & missed.isNotNull()).alias("judged"), F.count_if(delivered & (missed > 0)).alias("late"),
        F.avg(F.when(delivered, F.datediff("actual_delivery_date", "ship_date"))).alias("avg_days"))
    return out.select("service_code", "ship_to_state", "shipments", "delivered", "judged", "late", tenths_ratio(F.col("late"), F.col("judged"), 5).alias("late_pct"), "avg_days")
