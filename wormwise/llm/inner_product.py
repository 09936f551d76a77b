"""Exact top-k inner products: long vectors first, with bounds that spare most of the work.

Vectors are sorted by descending length and packed into blocks. Rotated to
the principal axes of all vectors, the first few coordinates carry most of an
inner product, and the Cauchy-Schwarz inequality bounds the rest. Pairs whose
bound stays below a query's k-th best score so far are skipped, and so are
whole blocks of vectors too short to reach it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wormwise.storage import materialize

#: Vectors per block, and queries per block.
BLOCK, QUERIES = 4_096, 512
#: Coordinates after rotation that are multiplied before the bound is taken.
HEAD = 16
#: Vectors compared at once.
STEP = 256

def quantized(vector: Column, scale: int = 1024) -> Column:
    """Integers ``floor(scale * x)`` of all components; null if the vector or a component is null or not finite."""
    x = lambda v: v.cast("double")
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(x(v)) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda v: F.floor(scale * x(v)).cast("long")))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Rows of integers; shorter vectors end in zeros."""
    ends = vectors.offsets.to_numpy()
    lengths = np.diff(ends)
    out = np.zeros((len(lengths), size), np.int64)
    out[np.repeat(np.arange(len(lengths)), lengths), np.arange(lengths.sum()) - np.repeat(ends[:-1] - ends[0], lengths)] = vectors.flatten().to_numpy()
    return out


def _blocks(rows: DataFrame, size: int, most: int) -> DataFrame:
    """Rows of id, vector, ``order`` and ``least`` packed into blocks of at most ``most``, by descending order."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), most):
                own = batch.slice(at, most)
                order = own["order"].to_numpy()
                yield pa.RecordBatch.from_pydict({
                    "high": order[:1], "low": order[-1:], "ids": [own["id"].to_numpy().tobytes()],
                    "vectors": [_matrix(own["vector"], size).tobytes()], "least": [own["least"].to_numpy().tobytes()]})

    ordered = rows.select("id", "vector", "order", "least").repartitionByRange(F.desc("order"), "id").sortWithinPartitions(F.desc("order"), "id")
    packed = ordered.mapInArrow(pack, "high double, low double, ids binary, vectors binary, least binary")
    return materialize(packed.withColumn("block", F.monotonically_increasing_id()))


def _axes(rows: DataFrame, size: int) -> np.ndarray:
    """Principal axes of all vectors as columns, the strongest first: the right singular vectors of their matrix."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            own = _matrix(batch["vector"], size).astype(float)
            total += own.T @ own
        yield pa.RecordBatch.from_pydict({"cell": np.arange(size * size), "sum": total.ravel()})

    sums = rows.select("vector").mapInArrow(add, "cell long, sum double").groupBy("cell").agg(F.sum("sum").alias("sum")).toArrow()
    gram = np.zeros(size * size)
    gram[sums["cell"].to_numpy()] = sums["sum"].to_numpy()
    return np.linalg.eigh(gram.reshape(size, size))[1][:, ::-1]


def _best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` best entries, ties to smaller ids."""
    order = np.lexsort((ids, -scores, rows))
    ranked = rows[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def search_block(query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best vectors of a block for each query as query places, ids and scores; those under ``least`` may be missing."""
    turned, rotated = queries @ axes, vectors @ axes
    rest = lambda x: np.sqrt((x[:, HEAD:] ** 2).sum(1))
    far, far_rows = rest(turned), rest(rotated)
    lengths, longest = np.sqrt((queries.astype(float) ** 2).sum(1)), np.sqrt((vectors.astype(float) ** 2).sum(1))
    least = least.copy()
    place, found, scores = np.empty(0, int), np.empty(0, np.int64), np.empty(0, np.int64)
    for at in range(0, len(ids), STEP):
        own = slice(at, at + STEP)
        slack = 1e-9 * lengths * longest[at] + 1e-6  # rounding of the rotated sums
        open_ = np.flatnonzero(lengths * longest[at] + slack >= least)  # the rest is shorter still
        if not len(open_):
            break
        bound = turned[open_, :HEAD] @ rotated[own, :HEAD].T + np.outer(far[open_], far_rows[own]) + slack[open_, None]
        q, x = np.nonzero(bound >= least[open_, None])
        q, x = open_[q], x + at
        other = query_ids[q] != ids[x]
        q, x = q[other], x[other]
        place, found = np.append(place, q), np.append(found, ids[x])
        scores = np.append(scores, np.einsum("ij,ij->i", queries[q], vectors[x]))
        kept = _best(place, found, scores, k)
        place, found, scores = place[kept], found[kept], scores[kept]
        full = np.bincount(place, minlength=len(queries)) >= k
        worst = np.full(len(queries), np.inf)
        np.minimum.at(worst, place, scores)
        least = np.where(full, np.maximum(least, worst), least)
    return place, found, scores


def _search(queries: DataFrame, blocks: DataFrame, axes: np.ndarray, k: int) -> DataFrame:
    """Each query's best vectors of each block, for query blocks that name a block in ``against``."""
    size = len(axes)
    read = lambda x, kind=np.int64: np.frombuffer(x.as_py(), kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_ids, q_vectors, least, ids, vectors in zip(*batch.columns):
                own = read(q_ids)
                place, found, scores = search_block(own, read(q_vectors).reshape(-1, size), read(least, float), read(ids),
                                                    read(vectors).reshape(-1, size), axes, k)
                yield pa.RecordBatch.from_pydict({"query_id": own[place], "vec_id": found, "score": scores})

    asked = queries.select("against", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), F.col("least").alias("q_least"))
    pairs = asked.join(blocks, F.col("against") == F.col("block")).select("q_ids", "q_vectors", "q_least", "ids", "vectors")
    return pairs.mapInArrow(run, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vector_col`` holds arrays of integers with lengths under 2**31; shorter
    arrays count as ending in zeros. Rows with a null id or vector take no
    part, and no vector is matched with its own id. Of several rows with one
    id the greatest vector counts. Fewer candidates than ``k`` are all
    returned; an empty table gives no rows.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
    rows = rows.where("id is not null and vector is not null").groupBy("id").agg(F.max("vector").alias("vector"), F.max("asks").alias("asks"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    rows = materialize(rows.withColumn("order", F.sqrt(squares)).withColumn("least", F.lit(float("-inf"))))
    size = max(rows.agg(F.max(F.size("vector"))).first()[0] or 1, 1)
    axes = _axes(rows, size)
    blocks = _blocks(rows, size, BLOCK)
    longest = blocks.orderBy(F.desc("high"), "block").select("block").first()
    if not longest:
        return _top(rows.select(F.col("id").alias("query_id"), F.col("id").alias("vec_id"), F.col("id").alias("score")), k)

    # The block with the longest vectors gives every query a first k-th best score.
    queries = rows.where("asks")
    start = materialize(_search(_blocks(queries, size, QUERIES).withColumn("against", F.lit(longest[0])), blocks, axes, k))
    worst = start.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("n"), F.min("score").cast("double").alias("worst"))
    least = F.when(F.col("n") >= k, F.col("worst")).otherwise(float("-inf"))
    # A vector shorter than the score to reach by the query's own length can't reach it.
    needs = F.when(F.col("order") > 0, least / F.col("order") * (1 - 1e-9)).otherwise(float("-inf"))
    queries = _blocks(queries.drop("least").join(worst, "id", "left").select("id", "vector", needs.alias("order"), least.alias("least")), size, QUERIES)
    heads = blocks.where(F.col("block") != longest[0]).select(F.col("block").alias("against"), F.col("high").alias("longest"))
    found = _search(queries.join(heads, F.col("longest") >= F.col("low")), blocks, axes, k)
    return _top(start.union(found), k)


def _top(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
