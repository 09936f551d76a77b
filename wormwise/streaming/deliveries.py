"""Delivery state of every shipment, kept current from two streams.

Label events create and void shipments, carrier responses promise and report
their delivery. Both feeds are kept by the same hash of the tracking number,
and a batch of either works out only the parts that it touches, from all that
is known for them. The result therefore depends neither on how the feeds are
cut into batches nor on which one runs first, and a batch that is run again
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wormwise.operators import tracking as trk
from wormwise.sources.tables import use_utc
from wormwise.storage import KeyedTable, drop_copies, new_work_dir, read_if_exists
from wormwise.streaming.common import landed_table, table_stream
from wormwise.streaming.shipment_events import ShipmentEventIngest, effective_events

EFFECTIVE = "tracking_number string, received_at timestamp, seq long, position int, carrier_code string, is_void boolean"
RESPONSES = ("seq long, received_at timestamp, tracking_number string, fetch_status string, delivery_status string, "
             "scheduled_delivery timestamp, actual_delivery timestamp")
DELIVERIES = ("tracking_number string, delivery_status string, first_promise timestamp, promised_delivery_date timestamp, "
              "actual_delivery_date timestamp, is_late boolean, polls_applied int")


class DeliveryTracking(ShipmentEventIngest):
    """``run()`` takes in what has landed in both feeds and returns the delivery states."""

    def __init__(self, spark: SparkSession, root: str, work_dir: str, files_per_batch: int | None = None):
        super().__init__(spark, root, work_dir, files_per_batch)
        table = lambda name: KeyedTable(spark, f"{work_dir}/{name}", "tracking_number")
        self.effective, self.responses, self.deliveries = table("effective_events"), table("responses"), table("deliveries")

    def _kept(self, table: KeyedTable, columns: str, parts: list[int] | None) -> DataFrame:
        schema = self.spark.createDataFrame([], columns).schema
        if read_if_exists(self.spark, table.base) is None:
            return self.spark.createDataFrame([], schema)
        return table.read(schema, parts)

    def _states(self, parts: list[int] | None) -> DataFrame:
        stored = self._stored("shipment_records")
        if read_if_exists(self.spark, self.shipments.base) is None:  # no event yet
            before = shipments = stored
        else:
            before, shipments = self.before.read(stored.schema, parts), self.shipments.read(stored.schema, parts)
        responses = drop_copies(self._kept(self.responses, RESPONSES, parts), "tracking_number", "seq")
        states = trk.delivery_state(before, shipments, self._kept(self.effective, EFFECTIVE, parts), responses)
        return states.select(*[name.split()[0] for name in DELIVERIES.split(", ")])

    def _store(self, before: DataFrame, rows: DataFrame) -> None:
        super()._store(before, rows)
        self.effective.replace(effective_events(rows, before).select(
            "tracking_number", "received_at", "seq", "position", F.when(~F.col("is_void"), F.col("carrier_code")).alias("carrier_code"), "is_void"))

    def _batch(self, batch: DataFrame, batch_id: int) -> list[int] | None:
        touched = super()._batch(batch, batch_id)
        self.deliveries.replace(self._states(touched))
        return touched

    def _respond(self, batch: DataFrame, batch_id: int) -> None:
        self.responses.add(trk.parse_responses(batch.dropDuplicates(["seq"])), batch_id)
        if read_if_exists(self.spark, self.deliveries.base) is not None:
            self.deliveries.replace(self._states(self.responses.parts_of(batch)))

    def run(self) -> DataFrame:
        use_utc(self.spark)
        schema = landed_table(self.spark, self.root, "tracking_responses").schema
        stream = table_stream(self.spark, self.root, "tracking_responses", schema, self.files_per_batch)
        stream.writeStream.foreachBatch(self._respond).option("checkpointLocation", f"{self.work}/responses_checkpoint").trigger(
            availableNow=True).start().awaitTermination()
        super().run()
        return self.current_deliveries()

    def current_deliveries(self) -> DataFrame:
        if read_if_exists(self.spark, self.deliveries.base) is None:
            return self._states(None)
        return self._kept(self.deliveries, DELIVERIES, None)


def shipment_delivery_state(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed label events and carrier responses of ``root``; returns each shipment's delivery state."""
    return DeliveryTracking(spark, root, new_work_dir(spark, "deliveries")).run()


def delivery_reliability(spark: SparkSession, root: str) -> DataFrame:
    job = DeliveryTracking(spark, root, new_work_dir(spark, "deliveries"))
    deliveries = job.run()
    return trk.delivery_reliability(job.stored_shipments(), deliveries)
