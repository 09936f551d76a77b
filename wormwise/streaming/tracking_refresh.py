"""Carrier tracking responses streamed into the stored shipments.

Responses and shipments are kept by the same hash of the tracking number. A
micro-batch parses its own responses once, then works out only the parts that
it touched again: from their stored rows and every response seen for them so
far, in seq order. All other parts are neither read nor written. The result
equals one batch over all responses, for any split into micro-batches and
after any restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wormwise.operators import tracking as trk
from wormwise.sources.tables import read_table, use_utc
from wormwise.storage import KeyedTable, new_work_dir, read_if_exists
from wormwise.streaming.common import landed_table, table_stream


class TrackingRefresh:
    """``run()`` processes what has landed and returns the current shipments."""

    def __init__(self, spark: SparkSession, landing: str, shipments: DataFrame, work_dir: str,
                 files_per_batch: int | None = None):
        self.spark, self.landing, self.shipments, self.work = spark, landing, shipments, work_dir
        self.files_per_batch = files_per_batch
        table = lambda name: KeyedTable(spark, f"{work_dir}/{name}", "tracking_number")
        self.before, self.responses, self.state = table("shipments_before"), table("responses"), table("shipments")
        self.summaries = f"{work_dir}/poll_summaries"

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            self.before.replace(self.shipments)
            self.state.replace(trk.initial_state(self.shipments))
        parsed = trk.parse_responses(batch.dropDuplicates(["seq"]))
        self.responses.add(parsed, batch_id)
        touched = self.responses.parts_of(batch)
        before = self.before.read(self.shipments.schema, touched)
        after = lambda upto: trk.fold_polls(before, self.responses.read(parsed.schema, touched, upto).dropDuplicates(["seq"]))
        self.state.replace(after(batch_id))
        self._summarize(batch.select("tracking_number").distinct(), touched, after(batch_id - 1), batch_id)

    def _summarize(self, numbers: DataFrame, touched: list[int], earlier: DataFrame, batch_id: int) -> None:
        """One row on the poll that a batch stands for; ``earlier`` is the state of its parts before it."""
        earlier = earlier.select("tracking_number", F.col("polls_applied").alias("before"))
        now = self.state.read(trk.initial_state(self.shipments).schema, touched).join(numbers, "tracking_number", "left_semi").join(earlier, "tracking_number")
        now.agg(
            F.count(F.lit(1)).alias("shipments_touched"),
            F.coalesce(F.sum(F.col("polls_applied") - F.col("before")), F.lit(0)).cast("long").alias("polls_applied"),
            F.count_if(F.col("delivery_status") == "delivered").alias("delivered"),
        ).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{self.summaries}/batch={batch_id}")

    def run(self) -> DataFrame:
        use_utc(self.spark)
        schema = landed_table(self.spark, self.landing, "tracking_responses").schema
        stream = table_stream(self.spark, self.landing, "tracking_responses", schema, self.files_per_batch)
        query = (
            stream.writeStream.foreachBatch(self._batch)
            .option("checkpointLocation", f"{self.work}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.current()

    def current(self) -> DataFrame:
        state = trk.initial_state(self.shipments)
        if read_if_exists(self.spark, self.state.base) is None:  # no response yet
            return state
        return self.state.read(state.schema)


def tracking_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed tracking responses of ``root`` into its stored shipments."""
    job = TrackingRefresh(spark, root, read_table(spark, root, "shipment_records"),
                          new_work_dir(spark, "tracking-refresh"))
    return job.run()
