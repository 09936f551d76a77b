"""Hard negatives from an inverted multi-index: near misses of another label for each anchor and positive.

Vectors are cut in two halves, each with a codebook of its own; a pair of
codewords is a cell. For an anchor, the score of a half is at most its product
with the codeword plus its length times the radius around the codeword, so the
sum of two bounds covers every vector of a cell. A heap visits the cells by
falling bound. It stops when no cell that is left can change the result.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wormwise.storage import materialize

#: Codewords of each half, and the most vectors that they are learned from.
CODEWORDS, SAMPLE = 16, 20_000
#: Vectors in one part of the index, and anchors that search it together.
PART, ANCHORS = 16_384, 2_048
#: Vectors gathered from the cells before they are compared.
STEP = 1_024
#: A negative scores between these shares of the positive, in hundredths.
LEAST, MOST = 50, 95


class Rows(NamedTuple):
    """Columns of packed rows."""

    row: np.ndarray
    id: np.ndarray
    label: np.ndarray
    vector: np.ndarray


def _products(vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; floats carry them as long as they are exact."""
    most = np.abs(vectors).max(initial=0) * np.abs(other).max(initial=0) * max(len(other), 1)
    return (vectors @ other).astype(np.int64) if most < 2 ** 53 else vectors.astype(np.int64) @ other.astype(np.int64)


def codebooks(sample: np.ndarray, codewords: int, rounds: int = 8) -> list[np.ndarray]:
    """k-means centres of the two halves of the sampled vectors."""
    out = []
    for half in np.array_split(sample.astype(float), 2, 1):
        centres = np.unique(half, axis=0)
        centres = centres[np.random.default_rng(0).permutation(len(centres))[:codewords]]
        for _ in range(rounds):
            own = nearest(half, centres)
            used = np.unique(own)
            centres = np.array([half[own == c].mean(0) for c in used]).reshape(len(used), half.shape[1])
        out.append(centres)
    return out


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, 1)


class Index:
    """One part of the multi-index: rows sorted by cell, the limits of the cells and the radii of the codewords."""

    def __init__(self, rows: Rows, books: list[np.ndarray]):
        halves = np.array_split(rows.vector.astype(float), 2, 1)
        codes = [nearest(half, book) for half, book in zip(halves, books)]
        self.books, self.radii = books, [np.full(len(book), -np.inf) for book in books]  # no bound at all for an unused codeword
        for half, book, code, radius in zip(halves, books, codes, self.radii):
            np.maximum.at(radius, code, np.sqrt(((half - book[code]) ** 2).sum(1)))
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.rows = Rows(*(column[order] for column in rows))
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Places of the rows by falling bound, some cells at a time, each time with a bound on all later ones."""
        bounds = []
        for half, book, radius in zip(np.array_split(anchor.astype(float), 2), self.books, self.radii):
            length = np.sqrt((half ** 2).sum())
            used = np.flatnonzero(radius >= 0)
            bound = book[used] @ half + length * radius[used]
            order = np.argsort(-bound)
            bounds.append((used[order], bound[order].tolist()))
        (left, first), (right, second) = bounds
        slack = 1e-9 * (abs(first[0]) + abs(second[0])) + 1e-6 if first and second else 0  # rounding of the bounds
        heap = [(-first[0] - second[0], 0, 0)] if first and second else []
        seen = [0] * len(first)  # cells of each row that have been offered
        found, size = [], 0
        while heap:
            _, i, j = heapq.heappop(heap)
            # A cell is offered once the cells before it in its row and column are done.
            seen[i] = j + 1
            if j + 1 < len(second) and (i == 0 or seen[i - 1] > j + 1):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if i + 1 < len(first) and seen[i + 1] == j:
                heapq.heappush(heap, (-first[i + 1] - second[j], i + 1, j))
            cell = left[i] * len(self.books[1]) + right[j]
            start, end = self.starts[cell], self.starts[cell + 1]
            if end > start:
                found.append(np.arange(start, end))
                size += end - start
            if found and (size >= STEP or not heap):
                yield (slack - heap[0][0] if heap else -np.inf), np.concatenate(found)
                found, size = [], 0


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to smaller ids."""
    if len(scores) > 4 * k:
        close = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return close[np.lexsort((ids[close], -scores[close]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def positives(index: Index, row: int, label: int, anchor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the anchor's ``k`` best rows of the same label."""
    rows, places, scores = index.rows, np.empty(0, int), np.empty(0, np.int64)
    for bound, new in index.visit(anchor):
        new = new[(rows.label[new] == label) & (rows.row[new] != row)]
        places, scores = np.append(places, new), np.append(scores, _products(rows.vector[new], anchor))
        kept = _first(rows.id[places], scores, k)
        places, scores = places[kept], scores[kept]
        if len(places) == k and bound < scores[-1]:
            break
    return places, scores


def negatives(index: Index, label: int, anchor: np.ndarray, wanted: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each positive score in ``wanted`` the ``k`` best rows of another label in its window: number of the positive, places and scores."""
    low, high = -(-LEAST * wanted // 100), MOST * wanted // 100
    rows = index.rows
    best = [(np.empty(0, int), np.empty(0, np.int64))] * len(wanted)
    open_ = low <= high
    for bound, new in index.visit(anchor):
        new = new[rows.label[new] != label]
        found = _products(rows.vector[new], anchor)
        for w in np.flatnonzero(open_):
            own = (found >= low[w]) & (found <= high[w])
            places, scores = np.append(best[w][0], new[own]), np.append(best[w][1], found[own])
            kept = _first(rows.id[places], scores, k)
            best[w] = places[kept], scores[kept]
            # The window is certain once later cells lie below it or below its last place.
            open_[w] = bound >= (scores[kept[-1]] if len(kept) == k else low[w])
        if not open_.any():
            break
    number = np.repeat(np.arange(len(wanted)), [len(places) for places, _ in best])
    return number, *(np.concatenate([b[i] for b in best]) for i in (0, 1))


def _packed(rows: DataFrame, count: int, most: int, size: int) -> DataFrame:
    """Rows dealt evenly into groups of about ``most``, each packed into one row."""
    def pack(group: pa.Table) -> pa.Table:
        lengths = np.array([len(v) for v in group["vector"]], int)
        vectors = np.zeros((len(group), size))
        vectors[np.arange(size) < lengths[:, None]] = group["vector"].combine_chunks().flatten().to_numpy()
        out = {c: [group[c].to_numpy().astype(np.int64).tobytes()] for c in ("row", "id", "label")}
        scores = group["scores"].to_pylist()
        ends = np.cumsum([0] + [len(s) for s in scores])
        return pa.table({**out, "vector": [vectors.tobytes()], "ends": [ends.tobytes()], "scores": [np.array(sum(scores, []), np.int64).tobytes()]})

    dealt = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(-(-count // most) or 1)))
    return dealt.groupBy("part").applyInArrow(pack, "row binary, id binary, label binary, vector binary, ends binary, scores binary")


def _search(anchors: DataFrame, parts: DataFrame, books: list[np.ndarray], size: int, find: Callable) -> DataFrame:
    """What ``find`` returns for each anchor and part: anchor row, number, place in the part and score."""
    def unpack(r: dict) -> Rows:
        return Rows(*(np.frombuffer(r[c], np.int64) for c in ("row", "id", "label")), np.frombuffer(r["vector"]).reshape(-1, size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                index, own = Index(unpack(pair["part"]), books), unpack(pair["anchors"])
                ends, scores = (np.frombuffer(pair["anchors"][c], np.int64) for c in ("ends", "scores"))
                out = []
                for i in range(len(own.row)):
                    number, places, found = find(index, own.row[i], own.label[i], own.vector[i], scores[ends[i]:ends[i + 1]])
                    out.append((np.full(len(places), own.row[i]), number, index.rows.id[places], found))
                yield pa.RecordBatch.from_pydict(dict(zip(("anchor", "number", "id", "score"), map(np.concatenate, zip(*out)))))

    packed = lambda df, name: df.select(F.struct(*df.columns).alias(name))
    # Whole blocks meet: each pair of rows stands for millions of products.
    pairs = packed(parts, "part").crossJoin(packed(anchors, "anchors"))
    return pairs.mapInArrow(run, "anchor long, number long, id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor", "number").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding", n_positives: int = 5,
         n_negatives: int = 3) -> DataFrame:
    """For each anchor's best positives the best rows of other labels that score 50 to 95 % of the positive.

    Vectors are arrays of whole numbers, scores their inner products; ties go
    to smaller ids. Positives are the anchor's best rows of its own label.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``. Rows with a null id, label or
    vector take no part; shorter vectors count as ending in zeros. Repeated
    rows are rows of their own, as anchors, positives and negatives. A
    positive without negatives in its window gives no row, nor does an empty
    table.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"),
                          is_anchor.alias("asks")).where("id is not null and label is not null and vector is not null")
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()).withColumn("scores", F.array().cast("array<long>")))
    count, size, asking = rows.agg(F.count("*"), F.max(F.size("vector")), F.count_if("asks")).first()
    size = max(size or 0, 2)
    sample = np.zeros((min(count, SAMPLE), size))
    for i, r in enumerate(rows.select("vector").orderBy(F.xxhash64("row")).limit(SAMPLE).toLocalIterator()):
        sample[i, :len(r["vector"])] = r["vector"]
    books = codebooks(sample, CODEWORDS)
    parts = materialize(_packed(rows, count, PART, size))
    anchors = rows.where("asks")

    def same(index, row, label, vector, _):
        places, scores = positives(index, row, label, vector, n_positives)
        return np.zeros(len(places), int), places, scores

    def others(index, row, label, vector, wanted):
        return negatives(index, label, vector, wanted, n_negatives)

    near = _best(_search(_packed(anchors, asking, ANCHORS, size), parts, books, size, same), n_positives)
    near = materialize(near.select("anchor", F.col("rank").alias("number"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    wanted = near.groupBy("anchor").agg(F.transform(F.sort_array(F.collect_list(F.struct("number", "positive_score"))), lambda p: p["positive_score"]).alias("scores"))
    asked = anchors.drop("scores").join(wanted, F.col("row") == F.col("anchor")).select("row", "id", "label", "vector", "scores")
    far = _best(_search(_packed(asked, asking, ANCHORS, size), parts, books, size, others).withColumn("number", F.col("number") + 1), n_negatives)
    named = near.join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
    return far.join(named, ["anchor", "number"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                                                        F.col("score").alias("negative_score"))
