"""Removes lines that many documents share, with an index of line hashes in levelled sorted runs.

Documents are handled in batches, the largest ids first. Each batch's lines
are anti-joined with the runs written so far: a line found in none of them is
new, and the batch adds its new lines as a run of its own. When a level holds
several runs, they are merged into one run of the next level. So every line
has one entry, which names the document that keeps it. Runs are bucketed by
hash; merging and joining them moves no data.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wormwise.llm.common import SPACES, join_lookup
from wormwise.storage import materialize, new_work_dir

#: Batches that a table is cut into, and runs of one level that are merged into one.
BATCHES, FANOUT = 8, 4
#: Two independent 64-bit hashes stand for a line.
KEY = ["hash", "check"]


def line_keys(text: Column) -> Column:
    """What makes lines equal: each line without white space at its ends and with A-Z in lower case."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.transform(F.split(text, "\n"), lambda line: F.translate(F.btrim(line, F.lit(SPACES)), letters, letters.lower()))


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("hash"), F.xxhash64(F.lit(1), key).alias("check")]


class Runs:
    """The sorted runs of a table's lines, as bucketed tables that live as long as the ``with`` block."""

    def __init__(self, docs: DataFrame):
        self.spark, self.folder = docs.sparkSession, new_work_dir(docs.sparkSession, "lines")
        self.buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.prefix, self.tables = f"line_runs_{uuid.uuid4().hex}", []
        self.levels: list[list[DataFrame]] = [[]]

    def __enter__(self) -> Runs:
        return self

    def __exit__(self, *_) -> None:
        for name in self.tables:
            self.spark.sql(f"drop table {name}")

    def store(self, rows: DataFrame, *partitions: str) -> DataFrame:
        """Write rows sorted by hash in buckets and read them back."""
        name = f"{self.prefix}_{len(self.tables)}"
        writer = rows.write.option("path", f"{self.folder}/{len(self.tables)}").bucketBy(self.buckets, *KEY).sortBy(*KEY)
        (writer.partitionBy(*partitions) if partitions else writer).saveAsTable(name)
        self.tables.append(name)
        return self.spark.table(name)

    def all(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, batch: DataFrame) -> None:
        """Anti-join a batch, one row per line, with every run and add what is left as a new run."""
        for number, level in enumerate(self.levels):
            if len(level) >= FANOUT:
                merged = self.store(reduce(DataFrame.union, level).repartition(self.buckets, *KEY))
                self.levels[number] = []
                self.levels[number + 1:number + 2] = [[*(self.levels[number + 1] if number + 1 < len(self.levels) else []), merged]]
        new = reduce(lambda left, run: left.join(run.hint("merge"), KEY, "left_anti"), self.all(), batch)
        self.levels[0].append(self.store(new))


def shared_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int, min_docs: int, batches: int = BATCHES) -> DataFrame:
    """Lines of ``min_chars`` or more in at least ``min_docs`` rows: their hashes and ``keeper``, the largest id that has them."""
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    cuts = rows.agg(F.percentile_approx("doc", [i / batches for i in range(1, batches)], 1000).alias("cuts")).first()["cuts"] or []
    batch = sum(((F.col("doc") <= F.lit(cut)).cast("int") for cut in set(cuts)), F.lit(0))
    long_lines = F.filter(F.array_distinct(line_keys(F.col("text"))), lambda key: F.char_length(key) >= min_chars)
    lines = rows.select(batch.alias("batch"), "doc", F.explode(long_lines).alias("key")).select("batch", "doc", *_hashes(F.col("key")))
    counted = lines.groupBy("batch", *KEY).agg(F.count("*").alias("docs"), F.max("doc").alias("keeper"))
    with Runs(docs) as runs:
        stored = runs.store(counted.repartition(runs.buckets, *KEY), "batch")
        for number in range(len(set(cuts)) + 1):
            runs.add(stored.where(F.col("batch") == number).select(*KEY, "keeper"))
        frequent = stored.groupBy(*KEY).agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).select(*KEY)
        return materialize(reduce(DataFrame.union, [run.join(frequent, KEY) for run in runs.all()]))


def drop_shared(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5, batches: int = BATCHES) -> DataFrame:
    """The same rows without lines that at least ``min_docs`` of them share, but for the largest id that has the line.

    Lines are equal if they differ only in white space at their ends and in
    the case of A-Z; shorter ones than ``min_chars`` always stay. Adds
    ``n_lines``, the lines before, and ``n_dropped``. A null or empty text is
    one empty line. Ids are numbers. Rows with a null id keep all lines and
    don't count. Of repeated rows each counts, and all rows with the largest
    id keep the line. Other columns pass through, but for two of these names.
    """
    shared = shared_lines(docs, id_col, text_col, min_chars, min_docs, batches)
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Rows are told apart by id and text, so those with one id may differ.
    rows = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text).alias("print"), F.posexplode(line_keys(text)).alias("at", "key"))
    lines = rows.where(F.char_length("key") >= min_chars).select("doc", "print", "at", F.struct(*_hashes(F.col("key"))).alias("line"))
    lookup = shared.select(F.struct(*KEY).alias("line"), "keeper")
    dropped = join_lookup(lines, lookup, "line", shared.count()).where(F.col("doc") < F.col("keeper"))
    dropped = dropped.groupBy("doc", "print").agg(F.collect_set("at").alias("gone"))
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own"), F.col(id_col).alias("doc"), F.xxhash64(text).alias("print"))
    joined = own.join(dropped, ["doc", "print"], "left").select("own", F.coalesce("gone", F.array().cast("array<int>")).alias("gone"))
    parts = joined.withColumn("parts", F.split(F.coalesce(F.col("own")[text_col], F.lit("")), "\n"))
    places = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), F.col("gone"))
    kept = F.array_join(F.transform(places, lambda at: F.col("parts")[at]), "\n")
    columns = [kept.alias(c) if c == text_col else F.col("own")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return parts.select(*columns, F.size("parts").cast("long").alias("n_lines"), F.size("gone").cast("long").alias("n_dropped"))
