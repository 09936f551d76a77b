"""Mix sources to target weights with hash thresholds, without sorting rows.

Every row has a fixed 64-bit hash. A source takes whole copies of all its rows
while its target allows, then the rows whose hash lies below a threshold. The
threshold comes from a histogram of tokens by source and leading hash digit:
the running sum finds the digit where the budget ends, and only the rows of
that one bucket are summed again by their next digit. A larger budget moves
the threshold up, so a smaller mix is always part of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wormwise.llm.common import SPACE_RUN, SPACES, join_lookup
from wormwise.storage import materialize

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: A source gives at most so many times its own size.
MAX_REPEATS = 3
#: Hash bits per refinement; four refinements cover all 64.
DIGIT_BITS = 16


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 when null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, SPACE_RUN))).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Targets per source from one row per source with ``source`` and ``source_size``.

    The targets add up to all tokens. A source that would exceed
    ``max_repeats`` times its size stays there, and its excess is shared out
    among the others by weight until none is above.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights))
    rows = sizes.withColumn("weight", weight).withColumn("most", F.lit(float(max_repeats)) * F.col("source_size"))
    rows = materialize(rows)
    total, share = rows.agg(F.sum("source_size"), F.sum("weight")).first()
    level, capped = (total or 0) / (share or 1), 0
    while True:
        above = F.col("most") <= F.col("weight") * level
        n, held, open_share = rows.agg(F.count(F.when(above, 1)), F.sum(F.when(above, F.col("most")).otherwise(0)),
                                       F.sum(F.when(above, 0).otherwise(F.col("weight")))).first()
        if n == capped or not open_share:
            break
        capped, level = n, (total - held) / open_share
    target = F.least(F.col("most"), F.col("weight") * level)
    return rows.select("source", "source_size", target.alias("target"))


def _digit(level: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - DIGIT_BITS * (level + 1)).bitwiseAND((1 << DIGIT_BITS) - 1)


def _thresholds(rows: DataFrame, targets: DataFrame, n_sources: int) -> DataFrame:
    """Per source the whole copies and the hash digits below which one more copy is taken."""
    size, target = F.col("source_size"), F.col("target")
    copies = F.when(size > 0, F.floor(target / size)).otherwise(0).cast("int")
    cut = targets.select("source", "source_size", "target", copies.alias("copies"),
                         (target - copies * size).alias("rest"), F.array().cast("array<bigint>").alias("digits"))
    for level in range(64 // DIGIT_BITS):
        part = rows if level == 0 else join_lookup(rows, cut.select("source", "digits"), "source", n_sources).where(
            F.col("digits") == F.array(*[_digit(i) for i in range(level)]))
        sums = part.groupBy("source", _digit(level).alias("digit")).agg(F.sum("size").alias("tokens"))
        upto = F.sum("tokens").over(Window.partitionBy("source").orderBy("digit"))
        ends = sums.withColumn("upto", upto).join(cut.select("source", "rest"), "source")
        # The last bucket that begins within the budget holds the threshold.
        ends = ends.where(F.col("upto") - F.col("tokens") <= F.col("rest")).groupBy("source").agg(
            F.max(F.struct("digit", (F.col("upto") - F.col("tokens")).alias("before"), "tokens")).alias("end"))
        cut = materialize(cut.join(ends, "source", "left").select(
            "source", "source_size", "target", "copies",
            (F.col("rest") - F.coalesce("end.before", F.lit(0))).alias("rest"),
            F.concat("digits", F.array(F.coalesce("end.digit", F.lit(0).cast("bigint")))).alias("digits"),
            F.coalesce("end.tokens", F.lit(0)).alias("last")))
    # One hash is left: it is taken when that brings the sum closer to the target.
    return cut.withColumn("last_taken", 2 * F.col("rest") >= F.col("last"))


def _with_copies(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights, max_repeats: int) -> DataFrame:
    """Whole rows in ``row`` with their ``source_size``, ``target`` and ``copies``."""
    key = F.xxhash64(F.col(id_col), F.when(F.col(id_col).isNull(), F.col(text_col)))
    source = F.col(source_col).cast("string")
    named = F.when(source.isNull(), "n").otherwise(F.concat(F.lit("s"), source))  # joins need non-null keys
    rows = materialize(docs.select(named.alias("source"), word_count(F.col(text_col)).alias("size"), key.alias("hash")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.when(F.col("source") != "n", F.expr("substring(source, 2)"))
    targets = source_targets(sizes.select(order.alias("source"), "source_size"), weights, max_repeats)
    targets = targets.withColumn("source", F.when(F.col("source").isNull(), "n").otherwise(F.concat(F.lit("s"), "source")))
    n_sources = targets.count()
    cut = _thresholds(rows, targets, n_sources)
    digits = F.array(*[_digit(i) for i in range(64 // DIGIT_BITS)])
    below = (digits < F.col("digits")) | ((digits == F.col("digits")) & F.col("last_taken"))
    whole = docs.select(F.struct("*").alias("row"), named.alias("source"), key.alias("hash"))
    # Only rows without words can lie below the threshold of a source that is taken in full.
    copies = F.least(F.col("copies") + below.cast("int"), F.lit(max_repeats))
    return join_lookup(whole, cut, "source", n_sources).select("row", "source_size", "target", copies.alias("copies"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each row: id, size, source_size, target and ``copies``.

    Null texts have size 0, null sources form one source of their own. Rows
    with equal ids share a hash and are taken together; rows without an id are
    told apart by their text. An empty table gives an empty result.
    """
    rows = _with_copies(docs.select(id_col, text_col, source_col), id_col, text_col, source_col, weights, max_repeats)
    return rows.select(F.col("row")[id_col].alias(id_col), word_count(F.col("row")[text_col]).alias("size"), "source_size", "target", "copies")


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The rows that the mix takes, each as often as it takes them, with their columns unchanged."""
    rows = _with_copies(docs, id_col, text_col, source_col, weights, max_repeats)
    return rows.select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")
