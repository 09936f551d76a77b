"""Language-model scores from Brown classes: class transitions times word emissions.

Exchange clustering puts the most frequent words into classes so that the
class of a word tells as much as possible about the next one. Every other word
of the training texts then joins the class that fits its neighbours best. A
text's score is the log-probability of its words and its end. A word that
training never had has no class: it is as likely as under word counts alone,
and the word after it follows the last known one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType, StructType

from wormwise.llm.common import stored
from wormwise.storage import materialize

#: Words that the exchange starts the classes from, and the number of classes.
CLUSTERED_WORDS = 2_048
CLASSES = 64
#: Frequent words that every task knows by number; the classes of all others are joined in a shuffle.
NUMBERED_WORDS = 120_000
SWEEPS = 6
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 300_000
#: The end of a text; no word contains a line break.
END = b"\n"
#: Weight of the overall class frequencies in each class's transitions.
PRIOR = 20.0


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


class ClassModel(NamedTuple):
    words: dict[bytes, int]  # frequent words
    counts: np.ndarray  # of each frequent word
    classes: np.ndarray  # of each frequent word
    transitions: np.ndarray  # log10 p(class | class before), the last column for words that training never had
    emissions: np.ndarray  # log10 p(word | its class and frequent)
    frequent: np.ndarray  # log10 p(frequent | class)
    others: DataFrame  # hash, class and count of every word beyond the exchange: ``word``, ``class``, ``n``
    total: int  # tokens in training
    distinct: int


def _word_counts(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        flush = lambda: pa.RecordBatch.from_pydict({"word": pa.array(list(held), pa.binary()), "n": pa.array(list(held.values()), pa.int64())})
        for batch in batches:
            for text in batch["text"].to_pylist():
                held.update(tokens(text))
                if len(held) > HELD_WORDS:
                    yield flush()
                    held.clear()
        yield flush()

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _steps(ids: np.ndarray, start: int) -> np.ndarray:
    """For each token the last one before it that is not negative in ``ids``."""
    places = np.maximum.accumulate(np.where(ids >= 0, np.arange(len(ids)), -1))
    before = np.where(places >= 0, ids[places], start)
    return np.concatenate([[start], before])[:-1]


def _coded(texts: DataFrame, words: dict[bytes, int]) -> DataFrame:
    """Rows of ``id``, ``learned`` and ``text`` with ``ids`` of the tokens instead: a frequent word's number, or -1 - k for the k-th of ``hashes``."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes, lengths, others = [], [], [0], [0]
            for text in batch["text"].to_pylist():
                own, new = tokens(text), {}
                ids.append(np.fromiter((words[w] if w in words else -1 - new.setdefault(w, len(new)) for w in own), np.int32, len(own)))
                hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, new), np.uint64, len(new)).view(np.int64))
                lengths.append(lengths[-1] + len(own))
                others.append(others[-1] + len(new))
            if ids:
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(parts)) for ends, parts in ((lengths, ids), (others, hashes))]
                yield pa.RecordBatch.from_arrays([batch["id"], batch["learned"], *lists], ["id", "learned", "ids", "hashes"])

    kinds = StructType([texts.schema["id"], texts.schema["learned"]]).add("ids", ArrayType(IntegerType())).add("hashes", ArrayType(LongType()))
    return stored(texts.mapInArrow(code, kinds).withColumn("row", F.monotonically_increasing_id()), "coded-texts")


def _pair_counts(rows: DataFrame, size: int, start: int) -> np.ndarray:
    """How often each of the first ``size`` words (row) was the last of them before each word (column); the last column is for all others."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * (size + 1), np.int32)
        for batch in batches:
            # Each text ends with the token that also stands before the first one, so texts can follow each other.
            ids = batch["ids"].flatten().to_numpy()
            ids = np.where(ids < size, ids, -1)
            np.add.at(pairs, _steps(ids, start) * (size + 1) + np.where(ids < 0, size, ids), 1)
        found = pairs.nonzero()[0]
        for at in range(0, len(found), 1 << 20):
            yield pa.RecordBatch.from_pydict({"pair": found[at:at + (1 << 20)], "n": pairs[found[at:at + (1 << 20)]].astype(np.int64)})

    return _table(rows.select("ids").mapInArrow(count, "pair long, n long"), size, size + 1)


def _table(counts: DataFrame, height: int, width: int) -> np.ndarray:
    found = counts.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(height * width)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(height, width)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each word: every word moves to the class where the training text is likeliest, until none moves."""
    size = len(pairs)
    own = np.arange(size) % classes
    member = np.eye(classes)[own]
    # The last column, all words that aren't clustered, is a class that nothing enters or leaves.
    table = np.concatenate([member.T @ pairs[:, :size] @ member, member.T @ pairs[:, size:]], axis=1)
    columns = np.ascontiguousarray(pairs.T)
    for _ in range(sweeps):
        moved = 0
        for w in range(size):
            twice = pairs[w, w]
            after = np.append(np.bincount(own, pairs[w, :size], classes), pairs[w, size])
            before = np.bincount(own, columns[w], classes)
            old = own[w]
            after[old] -= twice
            before[old] -= twice
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= twice
            flat = _xlogx(table)
            rows, cols = table.sum(1), table.sum(0)[:classes]
            gain = (_xlogx(table + after) - flat).sum(1) + (_xlogx(table[:, :classes] + before[:, None]) - flat[:, :classes]).sum(0)
            corner, a, b = table.diagonal(), after[:classes], before
            gain += _xlogx(corner + a + b + twice) + _xlogx(corner) - _xlogx(corner + a) - _xlogx(corner + b)
            gain -= _xlogx(rows + after.sum() + twice) - _xlogx(rows) + _xlogx(cols + before.sum() + twice) - _xlogx(cols)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
            own[w] = new
            moved += new != old
            table[new] += after
            table[:, new] += before
            table[new, new] += twice
        if not moved:
            break
    return own


def _smooth(table: np.ndarray) -> np.ndarray:
    """p(class | class before) from counts."""
    overall = table.sum(0)
    return (table + PRIOR * overall / overall.sum()) / (table.sum(1, keepdims=True) + PRIOR)


def _join_classes(rows: DataFrame, own: np.ndarray, start: int, table: np.ndarray, numbered: np.ndarray) -> DataFrame:
    """Hash, class and count of every word that has no class in ``own`` yet.

    Its class is the one under which the words with classes around it, and the
    word itself, are likeliest; ``table`` counts the steps between their
    classes, and ``numbered`` has the hashes of the numbered words.
    """
    classes, first = len(table), own[start]

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = batch["ids"], batch["hashes"]
            flat = ids.flatten().to_numpy()
            clustered = (flat >= 0) & (flat < len(own))
            places = np.flatnonzero(~clustered)
            begins = np.repeat(hashes.offsets.to_numpy()[:-1] - hashes.offsets[0].as_py(), ids.value_lengths().to_numpy())
            known = np.where(clustered, own[np.where(clustered, flat, 0)], -1)
            pair = _steps(known, first) * classes + _steps(known[::-1], first)[::-1]
            listed = np.append(hashes.flatten().to_numpy(), 0)
            word = np.where(flat < 0, listed[np.where(flat < 0, begins - 1 - flat, -1)], numbered[np.maximum(flat, 0)])
            word, pair = word[places], pair[places].astype(np.int32)
            order = np.lexsort((pair, word))
            word, pair = word[order], pair[order]
            first_of = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (pair[1:] != pair[:-1]))[:len(word)])
            yield pa.RecordBatch.from_pydict({"word": word[first_of], "pair": pair[first_of], "times": np.diff(np.append(first_of, len(word))).astype(np.int64)})

    steps, sizes = np.log(np.maximum(_smooth(table), 1e-12)), table.sum(0)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, n = batch["seen"], batch["n"].to_numpy()
            pair, times = (seen.flatten().field(f).to_numpy() for f in ("pair", "times"))
            word = np.repeat(np.arange(len(n)), seen.value_lengths().to_numpy()) * classes
            before, after = (np.bincount(word + c, times, len(n) * classes).reshape(-1, classes) for c in (pair // classes, pair % classes))
            fit = before @ steps + after @ steps.T - n[:, None] * np.log(sizes + n[:, None])
            fit[:, sizes == 0] = -np.inf
            yield pa.RecordBatch.from_pydict({"word": batch["word"], "class": fit.argmax(1).astype(np.int32), "n": batch["n"]})

    # The tasks have counted already, so one shuffle by word serves both steps.
    seen = rows.select("ids", "hashes").mapInArrow(around, "word long, pair int, times long").repartition("word")
    seen = seen.groupBy("word", "pair").agg(F.sum("times").alias("times"))
    words = seen.groupBy("word").agg(F.sum("times").alias("n"), F.collect_list(F.struct("pair", "times")).alias("seen"))
    return materialize(words.mapInArrow(choose, "word long, class int, n long"))


def _read_classes(batch: pa.RecordBatch, own: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class and training count of all tokens in rows with classes; -1 and 0 for words that training never had."""
    ids, found, sizes = batch["ids"], batch["found"], batch["n_hashes"].to_numpy()
    begins, flat, parts = np.cumsum(sizes) - sizes, ids.flatten().to_numpy(), found.flatten()
    classes, times = np.full(sizes.sum() + 1, -1), np.zeros(sizes.sum() + 1)
    at = np.repeat(begins, found.value_lengths().fill_null(0).to_numpy()) + parts.field("place").to_numpy()
    classes[at], times[at] = parts.field("class").to_numpy(), parts.field("n").to_numpy()
    other = np.where(flat < 0, np.repeat(begins, ids.value_lengths().to_numpy()) - 1 - flat, -1)
    word = np.maximum(flat, 0)
    return np.where(flat < 0, classes[other], own[word]), np.where(flat < 0, times[other], counts[word])


def _classed(rows: DataFrame, own: np.ndarray, counts: np.ndarray, sizes: np.ndarray, others: DataFrame, total: int, distinct: int) -> DataFrame:
    """Coded rows as ``classes``, one byte a token and 255 for words that training never had, with all sums that need no transitions.

    ``sizes`` are the tokens of each class in training.
    """
    whole = total + 0.5 * (distinct + 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            classes, n = _read_classes(batch, own, counts)
            lengths = batch["ids"].value_lengths().to_numpy()
            ends = np.cumsum(lengths)
            sums = lambda values: pa.array(np.add.reduceat(values, ends - lengths))
            emitted = np.where(classes >= 0, np.log10(np.maximum(n, 1) / np.maximum(sizes[classes], 1)), 0.0)
            texts = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(classes.astype(np.uint8))])
            yield pa.RecordBatch.from_arrays([
                batch["id"], batch["learned"], pa.array(lengths, pa.int64()), sums((n > 0).astype(np.int64)), sums(np.log10((n + 0.5) / whole)), sums(emitted), texts],
                kinds.names)

    kinds = StructType([rows.schema["id"], rows.schema["learned"]]).add("n_tokens", LongType()).add("n_known", LongType())
    kinds = kinds.add("base_score", DoubleType()).add("emitted", DoubleType()).add("classes", BinaryType())
    each = rows.select("row", F.posexplode("hashes").alias("place", "word"))
    found = each.join(others, "word").groupBy("row").agg(F.collect_list(F.struct("place", "class", "n")).alias("found"))
    return rows.select("row", "id", "learned", "ids", F.size("hashes").alias("n_hashes")).join(found, "row", "left").mapInArrow(read, kinds)


def _classes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all tokens in the binary ``texts``, -1 for 255, and the number of tokens of each text."""
    found = np.frombuffer(b"".join(texts.to_pylist()), np.uint8).astype(np.int64)
    return np.where(found == 255, -1, found), np.fromiter((len(t.as_py()) for t in texts), np.int64, len(texts))


def _rated(rows: DataFrame, transitions: np.ndarray, first: int, id_col: str) -> DataFrame:
    """Scores of classed rows."""
    @F.pandas_udf("double")
    def steps(texts: pd.Series) -> pd.Series:
        found, lengths = _classes_of(pa.array(texts, pa.binary()))
        return pd.Series(np.add.reduceat(transitions[_steps(found, first), found], np.cumsum(lengths) - lengths) if len(lengths) else [], dtype=float)

    return rows.select(F.col("id").alias(id_col), "n_tokens", "n_known", "base_score", (F.col("emitted") + steps("classes")).alias("score"))


def learn_and_score(docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text", clustered: int = CLUSTERED_WORDS,
                    classes: int = CLASSES) -> tuple[ClassModel, DataFrame]:
    """The model of the ``learned`` rows, and the scores of all rows as from ``score``; both read each text's words once."""
    assert classes < 255
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(learned, F.lit(False)).alias("learned"), F.col(text_col).alias("text"))
    sizes = Observation()
    counts = _word_counts(texts.where("learned").select("text")).observe(sizes, F.sum("n").alias("total"), F.count("*").alias("distinct"))
    top = counts.orderBy(F.desc(F.col("word") == F.lit(END)), F.desc("n"), "word").limit(max(clustered, NUMBERED_WORDS)).collect()
    if not top:  # nothing learned: the end and unknown words are alike
        none = texts.sparkSession.createDataFrame([], "word long, class int, n long")
        model = ClassModel({END: 0}, np.zeros(1), np.zeros(1, int), np.log10(np.full((1, 2), 0.5)), np.zeros(1), np.zeros(1), none, 0, 1)
        return model, score(docs, model, learned, id_col, text_col)
    words, count = {bytes(r["word"]): i for i, r in enumerate(top)}, np.array([r["n"] for r in top], float)
    total, distinct, start = sizes.get["total"], sizes.get["distinct"], words[END]
    rows = _coded(texts, words)
    known = rows.where("learned")
    clustered = min(clustered, len(words))
    pairs = _pair_counts(known, clustered, start)
    own = exchange(pairs, min(classes, clustered))
    classes, first = int(own.max()) + 1, own[start]
    member = np.eye(classes)[own]
    numbered = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)
    others = _join_classes(known, own, start, member.T @ pairs[:, :-1] @ member, numbered)
    size = np.bincount(own, count[:clustered], classes)
    for r in others.groupBy("class").agg(F.sum("n").alias("n")).collect():
        size[r["class"]] += r["n"]
    if len(words) > clustered:
        joined = others.join(F.broadcast(texts.sparkSession.createDataFrame(pa.table({"word": numbered[clustered:]}))), "word").collect()
        class_of = {r["word"]: r["class"] for r in joined}
        own = np.append(own, [class_of[w] for w in numbered[clustered:].tolist()])
    frequent = np.bincount(own, count, classes)
    classed = stored(_classed(rows, own, count, size, others, total, distinct), "classed-texts")

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(classes * classes, np.int64)
        for batch in batches:
            found, _ = _classes_of(batch["classes"])
            table += np.bincount(_steps(found, first) * classes + found, minlength=len(table))
        yield pa.RecordBatch.from_pydict({"pair": np.arange(len(table)), "n": table})

    table = _table(classed.where("learned").select("classes").mapInArrow(steps, "pair long, n long"), classes, classes)
    unseen = 0.5 / (total + 0.5 * (distinct + 1))
    with np.errstate(divide="ignore", invalid="ignore"):  # a class without words is never met
        transitions = np.log10(np.column_stack([_smooth(table) * (1 - unseen), np.full(classes, unseen)]))
        model = ClassModel(words, count, own, transitions, np.log10(count / frequent[own]), np.log10(frequent / size), others, total, distinct)
    return model, _rated(classed, transitions, first, id_col)


def learn(texts: DataFrame, text_col: str = "text", clustered: int = CLUSTERED_WORDS, classes: int = CLASSES) -> ClassModel:
    """The model of all given texts; a null text has only its end."""
    return learn_and_score(texts, F.lit(True), text_col, text_col, clustered, classes)[0]


def score(docs: DataFrame, model: ClassModel, learned: Column | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``n_tokens``, ``n_known``, ``base_score`` (word counts alone) and ``score`` (log10).

    The model knows all words of its training texts, so ``learned``, the rows
    that it was learned from, makes no difference. Null texts count as empty:
    their end is scored. Repeated rows get repeated results, and an empty table
    gives none.
    """
    own = model.classes
    sizes = np.bincount(own, model.counts) / 10 ** model.frequent
    rows = _coded(docs.select(F.col(id_col).alias("id"), F.lit(False).alias("learned"), F.col(text_col).alias("text")), model.words)
    classed = _classed(rows, own, model.counts, sizes, model.others, model.total, model.distinct)
    return _rated(classed, model.transitions, own[model.words[END]], id_col)
