"""Uploaded carrier invoice files streamed into the stored invoice lines.

A file may land whole or in parts. Each batch keeps its raw lines, judges
every file again by all lines that have arrived, and writes a new version of
the stored lines, the upload audits and the quarantine of refused files.
Lines that land twice count once, so replaying a file changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wormwise.operators import invoices as inv
from wormwise.sources.invoice_csv import records
from wormwise.sources.tables import read_table, use_utc
from wormwise.storage import materialize
from wormwise.streaming.common import (
    landed_table, latest_version, new_work_dir, read_version, table_stream, write_version,
)


class InvoiceIngest:
    def __init__(self, spark: SparkSession, landing: str, shipments: DataFrame, work_dir: str,
                 files_per_batch: int | None = None):
        self.spark, self.landing, self.shipments, self.work = spark, landing, shipments, work_dir
        self.files_per_batch = files_per_batch
        self.landed = f"{work_dir}/landed_lines"
        self.quarantine = f"{work_dir}/quarantine"
        self.audits = f"{work_dir}/upload_audits"
        self.lines = f"{work_dir}/invoice_lines"

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        """Judge every file by all of its lines so far: a file may land in parts, its header last."""
        batch.write.mode("overwrite").parquet(f"{self.landed}/batch={batch_id}")
        seen = self.spark.read.parquet(self.landed).filter(F.col("batch") <= batch_id).drop("batch")
        seen = materialize(seen.dropDuplicates(["file_id", "line_no"]))
        verdicts = materialize(inv.file_verdicts(records(seen), seen))
        rejects = verdicts.filter(F.col("reason").isNotNull()).select("file_id", "file_name", "reason", "bad_records")
        write_version(rejects, self.quarantine, batch_id)
        stored = seen.join(verdicts.filter(F.col("reason").isNull()), "file_id", "left_semi")
        plan = inv.link_plan(stored, self.shipments)
        write_version(inv.upload_audit(stored, self.shipments, plan), self.audits, batch_id)
        write_version(inv.ingest_result(stored, self.shipments, plan), self.lines, batch_id)

    def run(self) -> DataFrame:
        use_utc(self.spark)
        schema = landed_table(self.spark, self.landing, "invoice_csv_lines").schema
        stream = table_stream(self.spark, self.landing, "invoice_csv_lines", schema, self.files_per_batch)
        query = (
            stream.writeStream.foreachBatch(self._batch)
            .option("checkpointLocation", f"{self.work}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.current()

    def current(self) -> DataFrame:
        """Stored lines with their links, as of the last processed batch."""
        return read_version(self.spark, self.lines, latest_version(self.spark, self.lines))


def invoice_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed invoice files of ``root`` into stored invoice lines."""
    job = InvoiceIngest(spark, root, read_table(spark, root, "shipment_records"), new_work_dir(spark, "invoice-ingest"))
    return job.run()


def invoice_upload_audit_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed invoice files of ``root``; returns the audit of each accepted file."""
    job = InvoiceIngest(spark, root, read_table(spark, root, "shipment_records"), new_work_dir(spark, "invoice-audit"))
    job.run()
    return read_version(spark, job.audits, latest_version(spark, job.audits))
