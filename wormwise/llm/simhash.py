"""SimHash fingerprints of texts and the groups of texts whose fingerprints nearly agree."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wormwise.llm.graph import components
from wormwise.storage import materialize

#: Words per shingle and the seed of the shingle hash.
SHINGLE = 3
SEED = 42


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text as a signed integer; 0 for a text without words.

    Letters A-Z count as lower case. A bit is 1 if over half of the shingle
    hashes have it, repeats included.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(text)


#: Fingerprints are linked at so many differing bits or fewer.
MAX_BITS = 2
#: With two differing bits, at least one of three bit bands is equal.
BANDS = ((0, 22), (22, 21), (43, 21))
#: Reference fingerprints whose distances are tabulated: hashes of 0, 1, 2, ...
PIVOTS = tuple(int(np.uint64(xxhash.xxh64_intdigest(str(i))).view(np.int64)) for i in range(16))
#: Fingerprints compared pair by pair within a band; fuller bands link through shared neighbours.
FULL_BAND = 128
#: A fingerprint with more than one in so many rows is frequent; there can't be more of them than this number.
FREQUENT = 10_000


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _band_links(members: DataFrame) -> DataFrame:
    """Pairs in one band, discarded by their pivot distances and then verified bit by bit.

    Two fingerprints can't be closer than the difference of their distances
    to any third one, so the largest difference over the pivots decides.
    """
    table = members.withColumn("far", F.struct(*[_distance(F.col("print"), F.lit(p)).alias(f"p{i}") for i, p in enumerate(PIVOTS)]))
    x, y = table.alias("x"), table.alias("y")
    apart = F.greatest(*[F.abs(F.col(f"x.far.p{i}") - F.col(f"y.far.p{i}")) for i in range(len(PIVOTS))])
    near = (F.col("x.print") < F.col("y.print")) & (apart <= MAX_BITS) & (_distance(F.col("x.print"), F.col("y.print")) <= MAX_BITS)
    return x.join(y, (F.col("x.band") == F.col("y.band")) & near).select(F.col("x.print").alias("a"), F.col("y.print").alias("b"))


def _neighbour_links(prints: DataFrame) -> DataFrame:
    """Links among ``prints`` without pairs: two are within two bits exactly if both are within one bit of a third value."""
    flips = F.array(F.lit(0).cast("long"), *[F.lit(int(np.uint64(1 << i).view(np.int64))) for i in range(64)])
    near = prints.select("print", F.explode(F.transform(flips, lambda f: F.col("print").bitwiseXOR(f))).alias("centre"))
    hubs = near.groupBy("centre").agg(F.min("print").alias("a"), F.max("print").alias("last")).where("a < last")
    return near.join(hubs, "centre").where("print > a").select("a", F.col("print").alias("b"))


def links(prints: DataFrame) -> DataFrame:
    """Links that join all fingerprints within ``MAX_BITS`` bits into their groups.

    ``prints`` holds distinct non-null fingerprints in column ``print``. Each
    is listed under its three bands. Members of an ordinary band are compared
    in pairs; members of a full band are linked through shared neighbours,
    whose number grows with the members and not with their square.
    """
    band = lambda i, at, width: F.struct(F.lit(i).alias("i"), F.shiftrightunsigned("print", at).bitwiseAND((1 << width) - 1).alias("bits"))
    listed = materialize(prints.select("print", F.explode(F.array(*[band(i, *b) for i, b in enumerate(BANDS)])).alias("band")))
    sizes = materialize(listed.groupBy("band").count().where("count > 1"))
    ordinary = listed.join(sizes.where(F.col("count") <= FULL_BAND).select("band"), "band", "left_semi")
    full = listed.join(sizes.where(F.col("count") > FULL_BAND).select("band"), "band", "left_semi").select("print").distinct()
    return _band_links(ordinary).union(_neighbour_links(full))


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``fingerprint`` (long) and ``component_id``.

    The component is the smallest id reachable over links of at most
    ``MAX_BITS`` differing bits. Null and blank texts share fingerprint 0 and
    are linked like any other. Null ids never name a component unless all its
    ids are null. Other columns are not read; an empty table gives no rows.
    """
    return _grouped(docs.select(F.col(id_col).alias("id"), F.lit(0).alias("key"), fingerprints(F.col(text_col)).alias("print"))).select(
        F.col("id").alias(id_col), F.col("print").alias("fingerprint"), F.col("first.id").alias("component_id"))


def _grouped(rows: DataFrame) -> DataFrame:
    """Adds ``first``, the smallest id and key of each row's group, to rows of id, key and print."""
    rows = materialize(rows)
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")
    prints = materialize(rows.groupBy("print").agg(F.min(order).alias("first"), F.count("*").alias("n")))
    roots = components(links(prints.select("print")))
    linked = prints.join(roots, prints["print"] == roots["node"])
    firsts = linked.groupBy("root").agg(F.min("first").alias("first"))
    moved = roots.join(firsts, "root").select(F.col("node").alias("print"), F.col("first").alias("moved"))
    named = materialize(prints.join(moved, "print", "left").select("print", F.coalesce("moved", "first").alias("first"), "n"))
    # The rows of frequent fingerprints stay where they are; the others spread evenly over the tasks of a shuffle.
    often = F.col("n") * FREQUENT > rows.count()
    frequent, rare = F.broadcast(named.where(often).drop("n")), named.where(~often).drop("n")
    return rows.join(frequent, "print").unionByName(rows.join(frequent.select("print"), "print", "left_anti").join(rare, "print"))


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest id, with its columns unchanged.

    Rows equal in id and text count as one document. Rows without an id come
    last in their group and are told apart by their text.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    rows = _grouped(docs.select(F.col(id_col).alias("id"), key.alias("key"), fingerprints(F.col(text_col)).alias("print")))
    first = rows.select(F.col("first.key").alias("key")).distinct()
    whole = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return whole.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
