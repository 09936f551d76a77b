"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside Spark tasks.

A text is cut into units that the split pattern never crosses; each task
encodes every distinct unit once. The recursive query holds one row per token
position, joins the merge table on neighbouring tokens and contracts the
leftmost pair of lowest rank in each piece until no pair is left. Decoding
joins token rows to the vocabulary and concatenates them in order.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The pattern that cuts texts into pieces before merging, as published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces above so many bytes are merged with a heap, whose cost doesn't grow with the square of the length.
LONG_PIECE = 256
#: Pieces per DuckDB query, pieces and units that a task remembers, and characters handled at once; they bound memory only.
PIECES, REMEMBERED, SLICE = 40_000, 500_000, 1 << 20

# The rows stay in the order of piece and position throughout, so neighbours are found without sorting; a row out of order is an error.
MERGE_SQL = """
with recursive step(done, piece, pos, token) as (
  select false, piece, pos, token from bytes_in
  union all
  (with pairs as (select piece, pos, token, lead(piece) over () as next_piece, lead(pos) over () as next_pos, lead(token) over () as following,
                         lag(piece) over () as last_piece, lag(pos) over () as before
                  from step where not done),
        best as (select piece, min(merged::bigint << 24 | pos) as pick
                 from pairs left join merges on first = token and second = following and next_piece = piece group by piece)
   select pick is null, piece, pos,
          case when (next_piece, next_pos) < (piece, pos) then error('rows out of order')::int
               when pos = (pick & 16777215) then (pick >> 24)::int else token end
   from pairs join best using (piece)
   where pick is null or last_piece is distinct from piece or before is distinct from (pick & 16777215))
)
select piece, pos, token from step where done order by piece, pos
"""

DECODE_SQL = """
select doc, string_agg(chars, '' order by pos) as chars from tokens_in join vocabulary using (token) group by doc
"""


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file, which Spark reads."""
    if "://" not in path:
        path = f"file://{os.path.abspath(path)}"
    content = spark.read.format("binaryFile").load(path).select("content").first()[0]
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, bytes(content).splitlines())}


class Lists:
    """Named lists of integers, kept one after another in a flat array."""

    def __init__(self):
        self.places: dict[str, int] = {}
        self.flat, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def add(self, names: list[str], flat: np.ndarray, sizes: np.ndarray) -> None:
        self.places.update(zip(names, range(len(self.places), len(self.places) + len(names))))
        self.flat = np.concatenate([self.flat, flat.astype(np.int32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def find(self, names: Iterable[str], n: int) -> np.ndarray:
        return np.fromiter(map(self.places.__getitem__, names), np.int64, n)

    def items(self, places: np.ndarray) -> np.ndarray:
        """The lists at the given places, joined."""
        starts = self.ends[places]
        sizes = self.ends[places + 1] - starts
        return self.flat[np.repeat(starts - (sizes.cumsum() - sizes), sizes) + np.arange(sizes.sum())]


class Codec:
    """One task's DuckDB connection with the vocabulary, and the units it has encoded so far."""

    def __init__(self, ranks: dict[bytes, int]):
        import duckdb
        import regex

        self.ranks, self.split = ranks, regex.compile(SPLIT)
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        pairs = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks]
        self.db = duckdb.connect(config={"threads": "1", "memory_limit": "300MB"})
        self._table("merges", dict(zip(("first", "second", "merged"), np.array(pairs, np.int32).reshape(-1, 3).T)))
        # Latin-1 text holds any bytes, one character each.
        self._table("vocabulary", {"token": np.array(list(ranks.values()), np.int32), "chars": [t.decode("latin-1") for t in ranks]})
        self._forget()

    def _table(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"create table {name} as select * from given")
        self.db.unregister("given")

    def _forget(self) -> None:
        # Units list their pieces and pieces their tokens, each in one flat array.
        self.units, self.pieces = Lists(), Lists()

    def _merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the pieces, one after another, and the number of tokens of each."""
        lengths = np.array([len(p) for p in pieces])
        start = pa.table({"piece": np.repeat(np.arange(len(pieces), dtype=np.int32), lengths),
                          "pos": (np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)).astype(np.int32),
                          "token": self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]})
        self.db.register("bytes_in", start)
        out = self.db.execute(MERGE_SQL).fetchnumpy()
        self.db.unregister("bytes_in")
        return np.asarray(out["token"], np.int32), np.bincount(np.asarray(out["piece"]), minlength=len(pieces))

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece, with the next pair on a heap."""
        ranks, size = self.ranks, len(piece)
        ends = list(range(1, size + 1))  # end of the part that starts here; 0: merged away
        before = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def offer(at: int) -> None:
            if ends[at] < size and (rank := ranks.get(piece[at:ends[ends[at]]])) is not None:
                heapq.heappush(heap, (rank, at, ends[ends[at]]))

        for at in range(size):
            offer(at)
        while heap:
            _, at, end = heapq.heappop(heap)
            middle = ends[at]
            if not middle or middle >= size or ends[middle] != end:
                continue
            ends[at], ends[middle] = end, 0
            if end < size:
                before[end] = at
            offer(at)
            if before[at] >= 0:
                offer(before[at])
        tokens, at = [], 0
        while at < size:
            tokens.append(ranks[piece[at:ends[at]]])
            at = ends[at]
        return tokens

    def _learn(self, units: list[str]) -> None:
        """Encode new units: find their pieces and merge those not seen before."""
        # A unit of one piece is that piece, so both can share one string.
        found = [own if len(own := self.split.findall(u)) > 1 else [u] for u in units]
        new = [p for p in dict.fromkeys(chain.from_iterable(found)) if p not in self.pieces.places]
        content = dict(zip(new, (p.encode("utf-8", "replace") for p in new)))
        short = [p for p in new if len(content[p]) <= LONG_PIECE]
        for at in range(0, len(short), PIECES):
            some = short[at:at + PIECES]
            self.pieces.add(some, *self._merge([content[p] for p in some]))
        for p in new:
            if len(content[p]) > LONG_PIECE:
                tokens = self._merge_long(content[p])
                self.pieces.add([p], np.array(tokens, np.int32), np.array([len(tokens)]))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.units.add(units, self.pieces.find(chain.from_iterable(found), sizes.sum()), sizes)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The tokens of each text."""
        texts = [units_of(t) for t in texts]
        if len(self.pieces.places) + len(self.units.places) > REMEMBERED:
            self._forget()
        new = {u for own in texts for u in own if u not in self.units.places}
        if new:
            self._learn(list(new))
        return [self.pieces.items(self.units.items(self.units.find(own, len(own)))) for own in texts]

    def decode(self, docs: list[np.ndarray]) -> list[bytes]:
        """The bytes of each token list."""
        sizes = np.array([len(d) for d in docs])
        flat = np.concatenate(docs) if docs else np.empty(0, np.int32)
        tokens = pa.table({"doc": np.repeat(np.arange(len(docs), dtype=np.int32), sizes), "pos": np.arange(len(flat), dtype=np.int32),
                           "token": flat.astype(np.int32)})
        self.db.register("tokens_in", tokens)
        found = dict(self.db.execute(DECODE_SQL).fetchall())
        self.db.unregister("tokens_in")
        return [found.get(i, "").encode("latin-1") for i in range(len(docs))]


#: A space after white space belongs to the same unit, as the pattern looks across it.
_INNER_SPACE = re.compile(r"\s ")
_UNIT_START = re.compile(r"(?<=\S) ")


def units_of(text: str) -> list[str]:
    """Parts that the split pattern cuts independently: each space after a non-space begins a new one."""
    if not _INNER_SPACE.search(text):
        first, *rest = text.split(" ")
        return [first] * bool(first) + [" " + part for part in rest]
    cuts = [0, *(m.start() for m in _UNIT_START.finditer(text)), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]


def _slices(sizes: list[int], most: int) -> Iterator[slice]:
    """Consecutive slices of about ``most`` in total size, each with one item at least."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


class Tokenizer:
    """Column functions that encode texts to token ids and decode ids to bytes."""

    def __init__(self, spark: SparkSession, path: str):
        # A broadcast object stays with its Python worker, so the tasks of a worker share one codec.
        self.shared = spark.sparkContext.broadcast({"ranks": read_ranks(spark, path)})

    def encode(self, text: Column) -> Column:
        """Token ids of a text; an empty array for a null or empty one."""
        shared = self.shared

        @F.pandas_udf("array<int>")
        def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = codec_of(shared.value)
            for texts in batches:
                texts = ["" if t is None else t for t in texts]
                yield pd.Series([own for part in _slices([len(t) for t in texts], SLICE) for own in codec.encode(texts[part])], dtype=object)

        return ids(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for, as binary."""
        shared = self.shared

        @F.pandas_udf("binary")
        def content(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = codec_of(shared.value)
            for docs in batches:
                docs = [np.empty(0, np.int32) if d is None else d for d in docs]
                yield pd.Series([own for part in _slices([len(d) for d in docs], SLICE // 4) for own in codec.decode(docs[part])], dtype=object)

        return content(ids)

    def round_trip(self, text: Column) -> Column:
        """A struct of ``tokens`` and ``decoded``, both made in one pass by one worker."""
        shared = self.shared

        @F.pandas_udf("struct<tokens:array<int>,decoded:binary>")
        def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            codec = codec_of(shared.value)
            for texts in batches:
                texts, ids, content = ["" if t is None else t for t in texts], [], []
                for part in _slices([len(t) for t in texts], SLICE):
                    own = codec.encode(texts[part])
                    ids += own
                    content += codec.decode(own)
                yield pd.DataFrame({"tokens": pd.Series(ids, dtype=object), "decoded": pd.Series(content, dtype=object)})

        return both(text)


def codec_of(shared: dict) -> Codec:
    if "codec" not in shared:
        shared["codec"] = Codec(shared["ranks"])
    return shared["codec"]


def encoded(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, its token ids ``tokens`` and ``decoded``, the bytes they stand for.

    Null and empty texts have no tokens. Rows are encoded one by one, so
    repeated rows and ids give repeated results; an empty table gives none.
    Other columns are not read.
    """
    both = Tokenizer(docs.sparkSession, path).round_trip(F.col(text_col))
    return docs.select(F.col(id_col).alias("id"), both.alias("both")).select(F.col("id").alias(id_col), "both.tokens", "both.decoded")


def digests(rows: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Token counts and checksums of the ids and of the decoded bytes."""
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return rows.select(id_col, F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
