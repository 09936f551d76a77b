"""Language identification by partial matching: byte context trees with escape probabilities.

For every language a tree holds how often each byte followed the last 0 to 3
bytes. A byte seen after its context costs its share there; otherwise the
escape is paid and the next shorter context decides, down to a uniform byte.
The statistics stay frozen while a text is scored, so its code length is the
exact sum over its bytes, and the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts that each language is learned from, at most.
TEXTS_PER_LANGUAGE = 4_000
ORDER = 3
#: Bytes handled at once, which bounds a task's memory for very long texts.
SLICE = 1 << 20


def _grams(text: bytes) -> np.ndarray:
    """Each byte with the three before it, the byte itself in the highest place; a text begins after line breaks."""
    padded = b"\n" * ORDER + text
    return np.ndarray((len(text),), "<u4", padded, strides=(1,))


class ContextTrees:
    """Frozen trees of all languages: counts by order, kept as sorted arrays."""

    def __init__(self, languages: list[str], language: np.ndarray, gram: np.ndarray, count: np.ndarray):
        self.languages = languages
        self.orders = []
        for order in range(ORDER + 1):
            keys, place = np.unique(gram >> np.uint32(8 * (ORDER - order)), return_inverse=True)
            seen = np.zeros((len(keys), len(languages)))
            np.add.at(seen, (place, language), count)
            contexts, place = np.unique(self._context(keys, order), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, place, seen)
            np.add.at(kinds, place, seen > 0)
            self.orders.append((keys, seen, contexts, total, kinds))
        self.known = self.orders[-1][0]
        self.costs = self._bits(self.known).astype(np.float32)

    @staticmethod
    def _context(keys: np.ndarray, order: int) -> np.ndarray:
        return keys & np.uint32((1 << 8 * order) - 1)

    def _bits(self, grams: np.ndarray) -> np.ndarray:
        """Code length of each gram's last byte, a column per language."""
        p = np.full((len(grams), len(self.languages)), 1 / 256)
        for order, (keys, seen, contexts, total, kinds) in enumerate(self.orders):
            own = grams >> np.uint32(8 * (ORDER - order))
            at = np.searchsorted(keys, own).clip(max=len(keys) - 1)
            count = np.where((keys[at] == own)[:, None], seen[at], 0)
            context = self._context(own, order)
            at = np.searchsorted(contexts, context).clip(max=len(contexts) - 1)
            there = (contexts[at] == context)[:, None]
            n, q = np.where(there, total[at], 0), np.where(there, kinds[at], 0)
            p = np.where(n == 0, p, np.where(count > 0, count, p * q) / np.maximum(n + q, 1))
        return -np.log2(p)

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language needs for the whole text."""
        grams = _grams(text.lower().encode("utf-8", "replace"))
        bits = np.zeros(len(self.languages))
        for start in range(0, len(grams), SLICE):
            own = np.ascontiguousarray(grams[start:start + SLICE])
            at = np.searchsorted(self.known, own).clip(max=len(self.known) - 1)
            new = self.known[at] != own
            bits += np.bincount(at[~new], minlength=len(self.known)) @ self.costs if len(own) > len(self.known) else self.costs[at[~new]].sum(0, dtype=np.float64)
            if new.any():
                some, counts = np.unique(own[new], return_counts=True)
                bits += counts @ self._bits(some)
        return bits

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` for a text without letters."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return "und", 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def learn(texts: DataFrame, text_col: str = "text", language_col: str = "lang", most: int = TEXTS_PER_LANGUAGE) -> ContextTrees:
    """Trees from about ``most`` texts per language, chosen by a hash of the text; rows without text or language are left out."""
    rows = texts.select(F.col(text_col).alias("text"), F.col(language_col).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return ContextTrees([], *np.zeros((3, 0), np.uint32))
    number = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, most / sizes[lang])])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in set(batch["lang"].to_pylist()):
                own = [t.lower().encode("utf-8", "replace") for t, x in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()) if x == lang]
                grams, n = np.unique(np.concatenate([_grams(t) for t in own]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": np.full(len(grams), lang, np.int32), "gram": grams.astype(np.int64), "n": n})

    counts = sample.select("text", number[F.col("lang")].alias("lang")).mapInArrow(count, "lang int, gram long, n long")
    found = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    return ContextTrees(languages, found["lang"].to_numpy(), found["gram"].to_numpy().astype(np.uint32), found["n"].to_numpy())


def identify(text: Column, trees: ContextTrees) -> Column:
    """A struct column of ``lang`` and ``score`` for a text column.

    Null texts and texts without a letter give ``und`` with score 0, and so
    does any text when no language was learned.
    """
    @F.pandas_udf("struct<lang:string,score:double>")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([trees.predict(t) for t in texts], columns=["lang", "score"])

    return of(text)
