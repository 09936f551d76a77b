"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wormwise.storage import new_work_dir

#: White space that separates words: space and the ASCII controls 9 to 13.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"

#: Up to so many small rows are broadcast; larger sides are joined by a salted shuffle.
BROADCAST_ROWS = 20_000
SALTS = 32


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder as Parquet and read back, which takes much less room than a checkpoint."""
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def fold(key: Column, folds: int) -> Column:
    """A row's fold: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def in_fold(key: Column, folds: int, number: int) -> Column:
    """Whether the key falls in fold ``number``; a null key falls in none."""
    return F.coalesce(fold(key, folds) == number, F.lit(False))


def words(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    return F.array_remove(F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES)), SPACE_RUN), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, lookup_rows: int) -> DataFrame:
    """Left-join ``rows`` to a lookup with one row per non-null ``key``.

    ``lookup_rows`` is the counted size of the lookup. A small one is
    broadcast. A larger one is repeated once per salt, so rows that share a
    frequent key spread over many tasks.
    """
    if lookup_rows <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), key, "left")
    salted = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    spread = rows.withColumn("_salt", F.pmod(F.xxhash64(*[c for c in rows.columns if c != key]), F.lit(SALTS)).cast("int"))
    return spread.join(salted, [key, "_salt"], "left").drop("_salt")
