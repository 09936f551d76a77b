"""Label-platform events and the documents fetched for them.

``webhook_payloads`` holds each event with the body fetched from its resource
URL; ``platform_documents`` holds order, V1 shipment-search and V2 shipment
lookups keyed by request. Lookups use the latest successful fetch per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wormwise.functions import variant as V

V1_EVENT = "SHIP_NOTIFY"
V2_EVENT = "LABEL_CREATED_V2"

_V1_SHIPMENT = (
    "struct<shipmentId:string,orderId:string,orderNumber:string,trackingNumber:string,carrierCode:string,"
    "serviceCode:string,shipDate:string,voided:string,shipmentCost:string,"
    "weight:struct<value:string,units:string>,dimensions:struct<length:string,width:string,height:string>,"
    "shipTo:struct<name:string,city:string,state:string,postalCode:string,residential:string>>"
)
V1_PAGE_SCHEMA = f"shipments array<{_V1_SHIPMENT}>"


def route_events(events: DataFrame) -> DataFrame:
    """Events that carry a usable resource, tagged v1 or v2 (type is case-sensitive)."""
    version = F.when(F.col("resource_type") == V1_EVENT, F.lit("v1")).when(
        F.col("resource_type") == V2_EVENT, F.lit("v2"))
    kept = events.filter(version.isNotNull() & F.col("resource_url").isNotNull() & (F.col("resource_url") != ""))
    return kept.select(
        "seq", "received_at", version.alias("version"),
        ((F.col("http_status") == 200) & F.col("body").isNotNull()).alias("has_body"), "body",
    )


def v1_columns(s) -> list:
    def num(c):
        return c.try_cast("double")

    return [
        s["shipmentId"].alias("shipment_id"), s["orderId"].try_cast("long").alias("order_id"),
        s["orderNumber"].alias("order_number"), s["trackingNumber"].alias("tracking_number"),
        s["carrierCode"].alias("carrier_code"), s["serviceCode"].alias("service_code"),
        F.try_to_date(F.substring(s["shipDate"], 1, 10)).alias("ship_date"),
        F.coalesce(s["voided"].try_cast("boolean"), F.lit(False)).alias("voided"),
        num(s["shipmentCost"]).alias("shipment_cost"),
        num(s["weight"]["value"]).alias("weight_value"), s["weight"]["units"].alias("weight_units"),
        num(s["dimensions"]["length"]).alias("dim_length"), num(s["dimensions"]["width"]).alias("dim_width"),
        num(s["dimensions"]["height"]).alias("dim_height"),
        s["shipTo"]["name"].alias("ship_to_name"), s["shipTo"]["city"].alias("ship_to_city"),
        s["shipTo"]["state"].alias("ship_to_state"), s["shipTo"]["postalCode"].alias("ship_to_postal_code"),
        s["shipTo"]["residential"].try_cast("boolean").alias("ship_to_residential"),
    ]


def v1_shipment_rows(events: DataFrame, carry=()) -> DataFrame:
    """One row per shipment of each fetched SHIP_NOTIFY page (seq, position); ``carry`` may name ``received_at``."""
    routed = route_events(events).filter((F.col("version") == "v1") & F.col("has_body"))
    pages = routed.select("seq", *carry, F.from_json("body", V1_PAGE_SCHEMA).alias("p"))
    rows = pages.select("seq", *carry, F.posexplode(F.col("p.shipments")).alias("position", "s"))
    return rows.select("seq", F.col("position").cast("int").alias("position"), *v1_columns(F.col("s")), *carry)


def _label_list(v: str) -> str:
    labels, data = V.get(v, "$.labels"), V.get(v, "$.data")
    single = f"{V.truthy(V.get(v, '$.label_id'))} OR {V.truthy(V.get(v, '$.tracking_number'))}"
    return (f"CASE WHEN {V.is_array(v)} THEN {V.elements(v)}"
            f" WHEN {V.truthy(labels)} THEN {V.as_list(labels)}"
            f" WHEN {V.truthy(data)} THEN {V.as_list(data)}"
            f" WHEN {single} THEN array({v}) END")


def label_fields(lbl: str = "lbl") -> dict:
    """Label columns as SQL text over the label column ``lbl``."""
    cost = V.first_truthy(V.get(lbl, "$.shipment_cost.amount"), V.get(lbl, "$.charge.amount"))
    ext = V.text(lbl, "$.external_shipment_id")
    fields = {name: V.text(lbl, f"$.{name}") for name in (
        "label_id", "shipment_id", "external_shipment_id", "tracking_number", "carrier_code", "service_code",
        "ship_date", "created_at")}
    fields["cost"] = f"coalesce({V.as_double(cost)}, 0D)"
    fields["is_void"] = f"({V.json_true(V.get(lbl, '$.voided'))} OR {V.json_true(V.get(lbl, '$.is_voided'))})"
    fields["order_hint"] = f"substring_index({ext}, '-', 1)"
    return fields


def v2_label_rows(events: DataFrame, keep_label: bool = False, carry=()) -> DataFrame:
    """One row per label of each fetched LABEL_CREATED_V2 body, whatever its shape; ``carry`` may name ``received_at``."""
    routed = route_events(events).filter((F.col("version") == "v2") & F.col("has_body"))
    docs = routed.select("seq", *carry, V.expr(V.parse("body")).alias("v")).filter(F.col("v").isNotNull())
    rows = docs.select("seq", *carry, F.posexplode(V.expr(_label_list("v"))).alias("position", "lbl"))
    fields = label_fields("lbl")
    cols = ["seq", F.col("position").cast("int").alias("position"), *[V.expr(c).alias(k) for k, c in fields.items()], *carry]
    if keep_label:
        cols.append("lbl")
    return rows.select(*cols)


def latest_documents(docs: DataFrame, prefix: str) -> DataFrame:
    """Latest successful document per request key starting with ``prefix``.

    Returns ``key`` (the text after the prefix) and the parsed body ``doc``.
    """
    ok = docs.filter((F.col("http_status") == 200) & F.col("request_key").startswith(prefix))
    latest = ok.groupBy("request_key").agg(F.max_by("body", "seq").alias("body"))
    return latest.select(
        F.substr(F.col("request_key"), F.lit(len(prefix) + 1)).alias("key"), V.expr(V.parse("body")).alias("doc")
    )


def order_documents(docs: DataFrame) -> DataFrame:
    """Platform orders: order number, order key, external id, custom field."""
    d = latest_documents(docs, "orders/")
    return d.select(
        F.col("key").try_cast("long").alias("platform_order_id"),
        V.expr(V.text("doc", "$.orderNumber")).alias("platform_order_number"),
        V.expr(V.text("doc", "$.orderKey")).alias("order_key"),
        V.expr(V.text("doc", "$.externalOrderId")).alias("external_order_id"),
        V.expr(V.text("doc", "$.advancedOptions.customField1")).alias("custom_field1"),
    ).filter(F.col("platform_order_id").isNotNull())


def v1_search_documents(docs: DataFrame) -> DataFrame:
    """V1 shipment searches by tracking number, with their first result."""
    d = latest_documents(docs, "shipments?trackingNumber=")
    first = F.from_json(F.to_json(F.col("doc")), V1_PAGE_SCHEMA)
    return d.select(
        F.col("key").alias("search_tracking_number"),
        F.coalesce(F.size(V.expr(V.elements(V.get("doc", "$.shipments")))) > 0, F.lit(False)).alias("matched"),
        F.get(first["shipments"], 0).alias("v1"),
    )


def v2_shipment_documents(docs: DataFrame) -> DataFrame:
    d = latest_documents(docs, "v2/shipments/")
    return d.select(F.col("key").alias("v2_shipment_id"), F.col("doc").alias("v2doc"))


def failed_orders(docs: DataFrame) -> DataFrame:
    """Platform orders that were asked for, but never with success: ``platform_order_id`` and ``order_failed``, which is true."""
    prefix = "orders/"
    asked = docs.filter(F.col("request_key").startswith(prefix)).groupBy(F.substr("request_key", F.lit(len(prefix) + 1)).try_cast("long").alias("platform_order_id"))
    return asked.agg((F.count_if(F.col("http_status") == 200) == 0).alias("order_failed")).filter("order_failed and platform_order_id is not null")
