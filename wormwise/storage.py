"""Where intermediate results are kept: the session's shared checkpoint folder.

A result that several branches of one plan read (parsed CSV records, the
linked invoice lines) is checkpointed once, so the parse runs once and the
lineage is cut. Checkpoints are reliable copies in ``spark.checkpoint.dir``;
a lost executor does not lose them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate results.

    ``spark.checkpoint.dir`` names it. A session that sets none uses a folder
    in its warehouse, which every executor can reach as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir") + "/_checkpoints").rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/wormwise/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` (eagerly) so later branches read the stored copy."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def version_path(base: str, version: int) -> str:
    return f"{base}/version={version}"


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, None if there is none; one that can't be read is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_version(spark: SparkSession, base: str) -> int | None:
    """Highest committed version under ``base`` (from the file listing only)."""
    table = read_if_exists(spark, base)
    files = table.inputFiles() if table else []
    versions = [int(m.group(1)) for f in files if (m := re.search(r"/version=(\d+)/", f))]
    return max(versions) if versions else None


def read_version(spark: SparkSession, base: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(base, version))


def write_version(df: DataFrame, base: str, version: int) -> None:
    """Write one version; a replayed stream batch rewrites its own version folder."""
    df.write.mode("overwrite").parquet(version_path(base, version))


def drop_copies(rows: DataFrame, by: str, *key: str) -> DataFrame:
    """Keeps one of the rows that are equal in ``by`` and ``key``, with one shuffle by ``by`` that later steps by the same column can use."""
    key = F.struct(*key)
    rows = rows.withColumn("_last", F.lag(key).over(Window.partitionBy(by).orderBy(key)))
    return rows.filter(~F.col("_last").eqNullSafe(key)).drop("_last")


class VersionedTable:
    """A stored table kept as numbered versions under one folder.

    ``commit`` writes the next version and returns it read back; readers of
    an older version are never disturbed, and a folder path names the table
    across runs.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")

    def latest(self) -> DataFrame | None:
        v = latest_version(self.spark, self.base)
        return None if v is None else read_version(self.spark, self.base, v)

    def commit(self, df: DataFrame) -> DataFrame:
        v = latest_version(self.spark, self.base)
        nxt = 0 if v is None else v + 1
        df.write.mode("errorifexists").parquet(version_path(self.base, nxt))
        return read_version(self.spark, self.base, nxt)


class KeyedTable:
    """A stored table split by a hash of its key: changes rewrite the parts that their keys lie in and leave all others alone.

    Writing uses Spark's own partition overwrite, so a replayed batch puts the
    same rows in the same parts. Rows added with ``add`` are kept by batch.
    """

    def __init__(self, spark: SparkSession, base: str, key: str, parts: int = 64):
        self.spark, self.base, self.key, self.parts = spark, base.rstrip("/"), key, parts

    def parts_of(self, rows: DataFrame) -> list[int]:
        """The parts that the keys of ``rows`` lie in."""
        return sorted(r[0] for r in rows.select(self._part()).distinct().collect())

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int").alias("part")

    def _write(self, rows: DataFrame, *by: str) -> None:
        # Rebalancing splits large parts into several files and gives small ones one each.
        rows = rows.select("*", self._part()).hint("rebalance", "part")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part", *by).parquet(self.base)

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole content of the parts that they lie in."""
        self._write(rows)

    def add(self, rows: DataFrame, batch: int) -> None:
        """Keep the rows of one batch beside those of the others."""
        self._write(rows.withColumn("batch", F.lit(batch).cast("long")), "batch")

    def read(self, schema: StructType, parts: list[int] | None = None, upto: int | None = None, since: int = 0) -> DataFrame:
        """The rows of some parts or of all, of batches from ``since`` to ``upto``; ``schema`` names the stored columns."""
        fields = [f for f in schema.fields if f.name not in ("part", "batch")]
        kept = StructType([*fields, StructField("part", IntegerType()), *([] if upto is None else [StructField("batch", LongType())])])
        rows = self.spark.read.schema(kept).parquet(self.base)
        if parts is not None:
            rows = rows.where(F.col("part").isin(parts))
        return (rows if upto is None else rows.where(F.col("batch").between(since, upto))).select(*[f.name for f in fields])
