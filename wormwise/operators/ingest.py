"""Label-platform events to stored orders and shipments.

The event handler's per-event HTTP lookups become joins against the landed
documents, and its one-event-at-a-time state becomes running windows per
tracking number ordered by (seq, position). Everything is keyed by tracking
number, order id or platform order id, so the shuffles spread across keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wormwise.functions import variant as V
from wormwise.functions.columns import leading_int
from wormwise.operators.shipping import account_for_tracking
from wormwise.sources import platform as P
from wormwise.storage import materialize

DROPSHIP_MARKER = "CH"       # vendor drop-ship order numbers contain this, any case
MIN_ORDER_ID_DIGITS = 6      # store order ids taken from text are at least this long


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def match_labels(events: DataFrame, docs: DataFrame, keep_label: bool = False) -> DataFrame:
    """Non-void labels with a tracking number, matched to the first V1 search result."""
    labels = P.v2_label_rows(events, keep_label=True).filter(_nonempty(F.col("tracking_number")) & ~F.col("is_void"))
    cols = [
        "seq", "position", "tracking_number", "matched", F.col("v1.shipmentId").alias("v1_shipment_id"),
        F.col("v1.orderId").try_cast("long").alias("v1_order_id"), "order_hint",
    ]
    return _searched(labels, docs).select(*cols, *(["lbl", "v1"] if keep_label else []))


def _searched(labels: DataFrame, docs: DataFrame) -> DataFrame:
    """``labels`` with the first V1 search result for their tracking number, ``v1``, and whether there is one, ``matched``."""
    search = P.v1_search_documents(docs)
    search = search.select(F.col("search_tracking_number").alias("tracking_number"), F.col("matched").alias("_hit"), F.when(F.col("matched"), F.col("v1")).alias("v1"))
    return labels.join(search, "tracking_number", "left").withColumn("matched", F.coalesce("_hit", F.lit(False))).drop("_hit")


def label_only_shipments(events: DataFrame, docs: DataFrame, matched: DataFrame | None = None, carry=()) -> DataFrame:
    """Shipment rows built from labels with no V1 match, gaps filled from the V2 document.

    ``matched`` may pass in ``match_labels(..., keep_label=True)`` already
    computed; ``carry`` names further columns of it to keep.
    """
    if matched is None:
        matched = match_labels(events, docs, keep_label=True)
    unmatched = matched.filter(~F.col("matched"))
    v2 = P.v2_shipment_documents(docs)
    lbl = "lbl"
    cost = V.first_truthy(V.get(lbl, "$.shipment_cost.amount"), V.get(lbl, "$.charge.amount"))
    base = unmatched.select(
        "seq", "position", "tracking_number", *carry,
        V.expr(V.text(V.first_truthy(V.get(lbl, "$.label_id"), V.get(lbl, "$.shipment_id")))).alias("shipment_id"),
        V.expr(V.text(V.first_truthy(V.get(lbl, "$.ship_date"), V.get(lbl, "$.created_at")))).alias("ship_date"),
        V.expr(f"coalesce({V.as_double(cost)}, 0D)").alias("cost"),
        V.expr(V.first_truthy(V.get(lbl, "$.weight"), V.get(lbl, "$.package_weight"))).alias("w"),
        V.expr(V.first_truthy(V.get(lbl, "$.dimensions"), V.get(lbl, "$.package_dimensions"))).alias("d"),
        V.expr(V.get(lbl, "$.ship_to")).alias("t"),
        V.expr(V.text(lbl, "$.shipment_id")).alias("v2_key"),
    )
    out = base.join(v2, base["v2_key"] == v2["v2_shipment_id"], "left")

    def fill(obj, field, doc_path):
        replacement = V.get("v2doc", doc_path)
        return V.expr(f"CASE WHEN NOT {V.truthy(V.get(obj, '$.' + field))} AND {V.truthy(replacement)}"
                      f" THEN {replacement} ELSE {obj} END")

    out = out.select(
        "seq", "position", "tracking_number", *carry, "shipment_id", "ship_date", "cost", "v2doc",
        fill("w", "value", "$.weight").alias("w"), fill("d", "length", "$.dimensions").alias("d"),
        fill("t", "name", "$.ship_to").alias("t"),
    )
    return out.select(
        "seq", "position", "tracking_number", *carry, "shipment_id", "ship_date", "cost",
        V.expr(V.as_long(V.first_truthy(V.get("v2doc", "$.order_id"), V.get("v2doc", "$.orderId")))).alias("order_id"),
        V.expr(V.text(V.first_truthy(V.get("v2doc", "$.order_number"), V.get("v2doc", "$.orderNumber"))))
        .alias("order_number"),
        V.expr(V.as_double("w", "$.value")).alias("weight_value"), V.expr(V.text("w", "$.units")).alias("weight_units"),
        V.expr(V.as_double("d", "$.length")).alias("dim_length"), V.expr(V.text("t", "$.name")).alias("ship_to_name"),
    )


def v1_events(events: DataFrame) -> DataFrame:
    """V1 shipment rows in the unified event shape (source v1)."""
    return P.v1_shipment_rows(events).select(
        "seq", "position", F.lit("v1").alias("source"), "tracking_number",
        F.col("order_id").alias("platform_order_id"), F.lit(None).cast("string").alias("order_hint"),
        "voided", "order_number",
    )


def unify_events(events: DataFrame, docs: DataFrame) -> DataFrame:
    """V1 shipments, matched labels and label-only shipments as one event feed.

    Besides the listed columns, carries ``order_number`` (the event's own
    order number text) for the drop-ship rule.
    """
    v1 = v1_events(events)
    labels = materialize(match_labels(events, docs, keep_label=True))
    matched = labels.filter(F.col("matched")).select(
        "seq", "position", F.lit("v2_matched").alias("source"), F.col("v1.trackingNumber").alias("tracking_number"),
        F.col("v1_order_id").alias("platform_order_id"), "order_hint", F.lit(False).alias("voided"),
        F.col("v1.orderNumber").alias("order_number"),
    )
    label_only = label_only_shipments(events, docs, labels).select(
        "seq", "position", F.lit("v2_label_only").alias("source"), "tracking_number",
        F.col("order_id").alias("platform_order_id"), F.lit(None).cast("string").alias("order_hint"),
        F.lit(False).alias("voided"), "order_number",
    )
    return v1.unionByName(matched).unionByName(label_only)


def _id_prefix(c: Column) -> Column:
    """Text before the first '-' as a store order id when it is 6+ digits."""
    prefix = F.substring_index(c, "-", 1)
    return F.when(prefix.rlike(f"^[0-9]{{{MIN_ORDER_ID_DIGITS},}}$"), prefix.try_cast("long"))


def resolve_order_ids(unified: DataFrame, docs: DataFrame) -> DataFrame:
    """Store order id per event: external id / custom field, then the label hint, then the order key."""
    orders = P.order_documents(docs)
    out = unified.join(orders, "platform_order_id", "left")
    first = F.when(_nonempty(F.col("external_order_id")), F.col("external_order_id")).otherwise(F.col("custom_field1"))
    r1 = _id_prefix(first)
    hint = leading_int(F.col("order_hint"), "long")
    r2 = F.when(hint != 0, hint)
    r3 = _id_prefix(F.col("order_key"))
    return out.select(
        "*",
        F.coalesce(r1, r2, r3).alias("store_order_id"),
        F.when(r1.isNotNull(), 1).when(r2.isNotNull(), 2).when(r3.isNotNull(), 3).cast("int").alias("rule_used"),
    )


def is_dropship(number: Column) -> Column:
    return F.coalesce(F.upper(number).contains(DROPSHIP_MARKER), F.lit(False))


def with_order_number(rows: DataFrame, docs: DataFrame, id_col: str) -> DataFrame:
    """Order number: the row's own when non-empty, else the platform order's."""
    orders = P.order_documents(docs).select(F.col("platform_order_id").alias("_pid"), "platform_order_number")
    out = rows.join(orders, rows[id_col] == orders["_pid"], "left").drop("_pid")
    number = F.when(_nonempty(F.col("order_number")), F.col("order_number")).otherwise(F.col("platform_order_number"))
    return out.withColumn("resolved_order_number", number).withColumn("is_dropship", is_dropship(number))


def flag_dropship(events: DataFrame, docs: DataFrame) -> DataFrame:
    rows = with_order_number(P.v1_shipment_rows(events), docs, "order_id")
    return rows.select("seq", "position", F.col("resolved_order_number").alias("order_number"), "is_dropship")


def normalize_shipments(v1_rows: DataFrame) -> DataFrame:
    return _normalized(v1_rows.filter(_nonempty(F.col("tracking_number"))))


def _normalized(rows: DataFrame, carry=()) -> DataFrame:
    wv = F.col("weight_value")
    pounds = F.when(wv > 0, F.when(F.col("weight_units") == "ounces", wv / 16).otherwise(wv))

    def dim(c):
        return F.when(F.col(c) != 0, F.round(F.col(c).cast("decimal(20,4)"), 2)).cast("decimal(6,2)")

    return rows.select(
        "seq", "position", "tracking_number",
        F.round(pounds.cast("decimal(20,6)"), 2).cast("decimal(8,2)").alias("weight_entered"),
        dim("dim_length").alias("dimensions_length"), dim("dim_width").alias("dimensions_width"),
        dim("dim_height").alias("dimensions_height"),
        F.round(F.coalesce(F.col("shipment_cost"), F.lit(0.0)).cast("decimal(20,6)"), 2).cast("decimal(10,2)")
        .alias("label_cost"),
        F.coalesce(F.col("ship_to_residential"), F.lit(False)).alias("is_residential"),
        "ship_to_name", "ship_to_city", "ship_to_state", F.col("ship_to_postal_code").alias("ship_to_zip"), *carry,
    )


def void_events(events: DataFrame) -> DataFrame:
    """Void events: voided V1 rows and voided V2 labels with a tracking number."""
    v1 = P.v1_shipment_rows(events).filter(F.col("voided") & _nonempty(F.col("tracking_number"))).select(
        "seq", "position", "tracking_number")
    v2 = P.v2_label_rows(events).filter(F.col("is_void") & _nonempty(F.col("tracking_number"))).select(
        "seq", "position", "tracking_number")
    return v1.unionByName(v2)


def void_shipments(shipments: DataFrame, voids: DataFrame) -> DataFrame:
    hit = voids.select("tracking_number").distinct().withColumn("_hit", F.lit(True))
    out = shipments.join(hit, "tracking_number", "left")
    now = F.coalesce(F.col("_hit"), F.lit(False)) & ~F.col("is_voided")
    return out.select("tracking_number", (F.col("is_voided") | now).alias("is_voided"), now.alias("voided_now"))


def unmatched_voids(shipments: DataFrame, voids: DataFrame) -> DataFrame:
    lost = voids.join(shipments.select("tracking_number"), "tracking_number", "left_anti")
    return lost.groupBy("tracking_number").agg(
        F.count(F.lit(1)).alias("void_events"), F.min("seq").alias("first_seq")
    )


COALESCED = ("order_id", "carrier_code", "service_code", "label_cost")
FROZEN = ("ship_date", "weight_entered", "dimensions_length", "dimensions_width", "dimensions_height",
          "is_residential", "ship_to_name", "ship_to_city", "ship_to_state", "ship_to_zip")
# What a new shipment takes from its first event under another name.
FIRST = {"shipstation_shipment_id": "shipment_id", "shipstation_label_id": "label_id", "created_at": "received_at"}
# What changes carry over from V1 rows as it is.
CHANGE_COLUMNS = ("carrier_code", "service_code", "ship_date", "shipment_id", "received_at")


def merge_shipments(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge ordered changes into stored shipments by tracking number, whole rows.

    Coalesced columns take the last non-NULL value over stored-then-changes;
    everything else keeps its value at insert. One group-by collapses the
    changes per key, so a redelivered number costs one partial aggregate, and
    the stored row travels through the join as one struct. Changes may have a
    column ``is_void``: those where it is true only void their shipment.
    """
    if "is_void" not in changes.columns:
        changes = changes.withColumn("is_void", F.lit(False))
    order = F.when(~F.col("is_void"), F.struct("seq", "position"))
    agg = changes.groupBy("tracking_number").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(f"_c_{c}") for c in COALESCED],
        F.min_by(F.struct(*FROZEN, *FIRST.values()), order).alias("_first"), F.max("received_at").alias("_last"),
        F.bool_or("is_void").alias("_void"),
    )
    old = stored.select("tracking_number", F.struct("*").alias("_row"))
    is_new = F.col("_row").isNull()
    by_rule = {
        "tracking_number": F.col("tracking_number"),
        "ups_account_type": F.when(is_new, account_for_tracking(F.col("tracking_number"))).otherwise(F.col("_row.ups_account_type")),
        "delivery_status": F.when(is_new, F.lit("pending")).otherwise(F.col("_row.delivery_status")),
        "is_voided": F.coalesce(F.col("_row.is_voided"), F.lit(False)) | F.coalesce(F.col("_void"), F.lit(False)),
        "is_multi_package": F.coalesce(F.col("_row.is_multi_package"), F.lit(False)),
        **{c: F.coalesce(F.col(f"_c_{c}"), F.col(f"_row.{c}")) for c in COALESCED},
        **{c: F.when(is_new, F.col(f"_first.{FIRST.get(c, c)}")).otherwise(F.col(f"_row.{c}")) for c in (*FROZEN, *FIRST)},
        "updated_at": F.greatest(F.col("_last"), F.col("_row.updated_at")),
    }
    merged = old.join(agg, "tracking_number", "full_outer")
    return merged.select(*[by_rule.get(f.name, F.col(f"_row.{f.name}")).cast(f.dataType).alias(f.name) for f in stored.schema.fields])


def upsert_shipments(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The columns of stored shipments that events can set, after merging ordered changes."""
    return merge_shipments(stored, changes).select("tracking_number", *COALESCED, *FROZEN, "ups_account_type", "delivery_status", "is_voided")


def shipment_changes(events: DataFrame, docs: DataFrame) -> DataFrame:
    """Normalized V1 rows with their resolved store order id, carrier and service."""
    rows = P.v1_shipment_rows(events, ("received_at",)).filter(_nonempty(F.col("tracking_number")) & F.col("seq").isNotNull())
    rows = resolve_order_ids(rows.withColumnRenamed("order_id", "platform_order_id").withColumn("order_hint", F.lit(None).cast("string")), docs)
    return _normalized(rows, (*CHANGE_COLUMNS, F.col("store_order_id").alias("order_id"))).withColumns(
        {"ship_date": F.col("ship_date").cast("timestamp"), "label_id": F.lit(None).cast("string")})


def event_rows(events: DataFrame, docs: DataFrame) -> DataFrame:
    """All that ``events`` tell of shipments, each body read once: one row per V1 shipment and V2 label.

    Rows have the columns of ``shipment_changes``, with the shipment that
    matches a label in its place, and those of ``events_with_orders``.
    ``order_failed`` marks rows whose platform order could not be fetched,
    ``voided`` those that void their shipment; voided labels tell nothing else.
    """
    received = ("received_at",)
    events = events.filter(F.col("seq").isNotNull())
    v1 = P.v1_shipment_rows(events, received).withColumn("source", F.lit("v1"))
    labels = P.v2_label_rows(events, True, received).filter(_nonempty(F.col("tracking_number")))
    labels = materialize(_searched(labels, docs))
    live = labels.filter(~F.col("is_void"))
    matched = live.filter("matched").select(
        "seq", "position", *received, "order_hint", F.lit("v2_matched").alias("source"), *P.v1_columns(F.col("v1"))).withColumn("voided", F.lit(False))
    alone = label_only_shipments(events, docs, live, (*received, "carrier_code", "service_code", "label_id"))
    alone = alone.withColumn("ship_date", F.try_to_date(F.substring("ship_date", 1, 10))).withColumnRenamed("cost", "shipment_cost").withColumns(
        {"source": F.lit("v2_label_only"), "voided": F.lit(False)})
    voids = labels.filter("is_void").select("seq", "position", *received, "tracking_number", F.lit("v2_void").alias("source"), F.lit(True).alias("voided"))
    rows = v1
    for more in (matched, alone, voids):
        rows = rows.unionByName(more, allowMissingColumns=True)
    rows = with_dropship(resolve_order_ids(rows.withColumnRenamed("order_id", "platform_order_id"), docs))
    rows = rows.join(P.failed_orders(docs), "platform_order_id", "left").withColumn("order_failed", F.coalesce("order_failed", F.lit(False)))
    return _normalized(rows, (*CHANGE_COLUMNS, "label_id", "source", "voided", "store_order_id", "resolved_order_number", "is_dropship", "order_failed")).withColumn(
        "ship_date", F.col("ship_date").cast("timestamp"))


# Order columns that take the last known value, and what enriched store orders call them.
ORDER_COALESCED = {
    "shopify_order_number": "order_number", "customer_name": "customer_name", "customer_email": "customer_email",
    "item_revenue": "item_revenue", "total_cogs": "total_cogs", "shipping_paid_by_customer": "shipping_paid",
    "shipping_method_selected": "shipping_method", "order_total": "order_total",
}
# Reported columns of a merged order.
ORDER_REPORT = (
    "shopify_order_id", "shopify_order_number", "shipstation_order_number", "order_date", "customer_name", "customer_email", "item_revenue",
    "total_cogs", "shipping_paid_by_customer", "shipping_method_selected", "order_total", "is_chewy_order", "package_count",
)


def merge_orders(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge per-fetch enriched orders (ordered by fetched_at) into stored orders, whole rows.

    ``touched`` marks the rows that a fetch names. The stored table is read
    once; columns that fetches don't know keep their value.
    """
    order = F.col("fetched_at")
    agg = changes.groupBy(F.col("id").alias("shopify_order_id")).agg(
        *[F.max_by(F.col(src), F.when(F.col(src).isNotNull(), order)).alias(f"_c_{dst}") for dst, src in ORDER_COALESCED.items()],
        F.min_by(F.col("created_at"), order).alias("_first_created"), F.lit(True).alias("_touched"),
    )
    merged = stored.withColumn("_stored", F.lit(True)).join(agg, "shopify_order_id", "full_outer")
    at_insert = {"order_date": F.col("_first_created"), "is_chewy_order": F.lit(False), "package_count": F.lit(1)}
    by_rule = {
        **{c: F.coalesce(F.col(f"_c_{c}"), F.col(c)) for c in ORDER_COALESCED},
        **{c: F.when(F.col("_stored").isNull(), first).otherwise(F.col(c)) for c, first in at_insert.items()},
    }
    return merged.select(*[by_rule.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in stored.schema.fields],
                         F.coalesce("_touched", F.lit(False)).alias("touched"))


def upsert_orders(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The columns of stored orders that fetches and events set, after merging ordered fetches."""
    return merge_orders(stored, changes).select(*ORDER_REPORT)


def events_with_orders(events: DataFrame, docs: DataFrame) -> DataFrame:
    """Unified events with resolved store order id, order number and drop-ship flag.

    Checkpointed: admission, order creation and merges all read it.
    """
    return materialize(with_dropship(resolve_order_ids(unify_events(events, docs), docs)))


def with_dropship(resolved: DataFrame) -> DataFrame:
    """Events with the number of their order, their own or else the platform's, and whether it is a drop-ship order."""
    number = F.when(_nonempty(F.col("order_number")), F.col("order_number")).otherwise(F.col("platform_order_number"))
    return resolved.withColumn("resolved_order_number", number).withColumn("is_dropship", is_dropship(number))


def create_missing_orders(events_resolved: DataFrame, orders: DataFrame, fetches: DataFrame,
                          enriched: DataFrame) -> DataFrame:
    """Orders to create for resolved ids not yet stored: enriched, or a stub."""
    cands = events_resolved.filter(F.col("store_order_id").isNotNull()).join(
        orders.select(F.col("shopify_order_id").alias("store_order_id")), "store_order_id", "left_anti")
    first = cands.groupBy("store_order_id").agg(
        F.min_by(F.struct("resolved_order_number", "is_dropship"), F.struct("seq", "position")).alias("f"))
    status = fetches.groupBy(F.col("id").alias("store_order_id")).agg(
        F.count_if(F.col("http_status") == 200).alias("ok"),
        F.count_if(F.col("http_status") != 404).alias("not_404"),
    )
    out = first.join(status, "store_order_id", "left").join(
        enriched.withColumnRenamed("id", "store_order_id"), "store_order_id", "left")
    kind = F.when(F.coalesce(F.col("ok"), F.lit(0)) > 0, F.lit("enriched")).when(
        F.coalesce(F.col("not_404"), F.lit(0)) > 0, F.lit("stub"))
    out = out.withColumn("kind", kind).filter(F.col("kind").isNotNull())
    enriched_kind = F.col("kind") == "enriched"
    return out.select(
        F.col("store_order_id").alias("shopify_order_id"), "kind",
        F.col("f.resolved_order_number").alias("shipstation_order_number"),
        F.col("f.is_dropship").alias("is_chewy_order"),
        F.when(enriched_kind, F.col("item_revenue")).cast("decimal(12,2)").alias("item_revenue"),
        F.when(enriched_kind, F.col("order_total")).cast("decimal(10,2)").alias("order_total"),
    )


def admit_events(events_resolved: DataFrame, voids: DataFrame, shipments: DataFrame, known_orders: DataFrame):
    """Which events are processed, walking voids and events per tracking number.

    State (exists, linked, voided) only ever turns true, and a skipped event
    can only occur once exists and linked already hold, so each flag at an
    event equals "initially true, or some earlier event could set it". That
    makes the walk a pair of running ``bool_or`` windows per tracking number.
    """
    ev = events_resolved.filter(_nonempty(F.col("tracking_number")) & ~F.col("voided"))
    ev = ev.join(known_orders.select(F.col("shopify_order_id").alias("store_order_id"), F.lit(True).alias("_known")),
                 "store_order_id", "left")
    sets_exists = ~F.col("is_dropship")
    sets_linked = sets_exists & F.coalesce(F.col("_known"), F.lit(False))
    creations = ev.select(
        "seq", "position", "source", "tracking_number", F.lit(False).alias("is_void"),
        sets_exists.alias("sets_exists"), sets_linked.alias("sets_linked"),
    )
    v1_voids = events_resolved.filter(F.col("voided") & _nonempty(F.col("tracking_number"))).select(
        "seq", "position", "tracking_number")
    all_voids = v1_voids.unionByName(voids).distinct().select(
        "seq", "position", F.lit("void").alias("source"), "tracking_number", F.lit(True).alias("is_void"),
        F.lit(False).alias("sets_exists"), F.lit(False).alias("sets_linked"),
    )
    walk = admission(creations.unionByName(all_voids), shipments)
    return walk.filter(~F.col("is_void")).select("seq", "position", "source", "tracking_number", "admitted")


def admission(walk: DataFrame, shipments: DataFrame) -> DataFrame:
    """Marks the rows of ``walk`` that are due (``admitted``) and the voids that find their shipment (``void_hits``).

    Rows tell whether they are a void (``is_void``) and what they set for
    their tracking number: ``sets_exists`` and ``sets_linked``. One shuffle by
    tracking number serves the join and all windows.
    """
    init = shipments.select(
        "tracking_number", F.lit(True).alias("_ex0"), F.col("order_id").isNotNull().alias("_ln0"),
        F.col("is_voided").alias("_vd0"),
    )
    walk = walk.join(init, "tracking_number", "left")
    before = Window.partitionBy("tracking_number").orderBy("seq", "position", "is_void").rowsBetween(
        Window.unboundedPreceding, -1)

    def so_far(first: str, sets: str) -> Column:
        return F.coalesce(F.col(first), F.lit(False)) | F.coalesce(F.bool_or(sets).over(before), F.lit(False))

    walk = walk.withColumns({"_ex": so_far("_ex0", "sets_exists"), "_ln": so_far("_ln0", "sets_linked")})
    walk = walk.withColumn("void_hits", F.col("is_void") & F.col("_ex"))
    walk = walk.withColumn("_vd", so_far("_vd0", "void_hits"))
    admitted = ~F.col("is_void") & ~(F.col("_ex") & F.col("_ln") & ~F.col("_vd"))
    return walk.withColumn("admitted", admitted).drop("_ex0", "_ln0", "_vd0", "_ex", "_ln", "_vd")


def rejected_events(events: DataFrame, resolved: DataFrame, admitted: DataFrame) -> DataFrame:
    """What could not be processed, with the reason: whole events (no position) and single shipments in them.

    ``resolved`` tells the shipments whose platform order could not be had
    (``order_failed``), ``admitted`` which events are due at all.
    """
    kind = F.col("resource_type")
    asked = events.filter(kind.isin(P.V1_EVENT, P.V2_EVENT))
    reason = (F.when(~_nonempty(F.col("resource_url")) | F.col("resource_url").isNull(), "no_url")
              .when((F.col("http_status") != 200) | F.col("body").isNull(), "fetch_failed")
              .when(V.expr(V.parse("body")).isNull(), "bad_body"))
    none = F.lit(None)
    whole = asked.select("seq", none.cast("int").alias("position"), kind, none.cast("string").alias("tracking_number"), reason.alias("reason"))
    v1, v2 = P.v1_shipment_rows(events).filter(~F.col("voided")), P.v2_label_rows(events)
    unnamed = [rows.filter(F.col("tracking_number").isNull() | (F.col("tracking_number") == "")).select(
        "seq", "position", F.lit(name).alias("resource_type"), "tracking_number", F.lit("no_tracking_number").alias("reason"))
        for rows, name in ((v1, P.V1_EVENT), (v2, P.V2_EVENT))]
    due = admitted.filter("admitted").select("seq", "position")
    failed = resolved.filter("order_failed").join(due, ["seq", "position"], "left_semi").select(
        "seq", "position", F.when(F.col("source") == "v1", P.V1_EVENT).otherwise(P.V2_EVENT).alias("resource_type"), "tracking_number",
        F.lit("order_failed").alias("reason"))
    return whole.filter("reason is not null").unionByName(unnamed[0]).unionByName(unnamed[1]).unionByName(failed)
