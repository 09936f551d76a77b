"""Shared plumbing for the stream pipelines: work folders and table versions.

State lives in tables under a work folder inside the cluster's shared
checkpoint folder (``spark.checkpoint.dir``). Each micro-batch writes a new
version directory named by its batch id and reads only earlier versions, so
a batch replayed after a failure rewrites the same result and no path is
overwritten while it is being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wormwise.storage import (
    checkpoint_root, latest_version, new_work_dir, read_version, version_path, write_version,
)


def table_stream(spark: SparkSession, folder: str, table: str, schema: StructType, files_per_batch: int | None = None):
    """Stream one table landed in ``folder`` as single files or as folders of part files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{table}*.parquet")


def landed_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Batch read of all that ``table_stream`` streams."""
    return spark.read.parquet(f"{folder}/{table}*.parquet")


__all__ = [
    "checkpoint_root", "landed_table", "latest_version", "new_work_dir", "read_version", "table_stream",
    "version_path", "write_version",
]
