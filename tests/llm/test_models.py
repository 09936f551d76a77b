"""Learned operators: exact parts by recomputation, the rest by how well they do on texts they have not seen."""

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F

from wormwise.llm import class_ngrams, language_id, quality_model
from wormwise.llm.common import in_fold

fold = lambda i, n: zlib.crc32(str(i).encode()) % n


def words(text):
    return [w.encode().lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [b"\n"]


def test_likelihoods(spark, documents, odd_docs):
    for docs in (spark.createDataFrame(documents[["doc_id", "text"]]), odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])):
        held = in_fold(F.col("doc_id"), 5, 1)
        model = class_ngrams.learn(docs.where(~held), clustered=300, classes=12)
        found = {r.doc_id: r for r in class_ngrams.score(docs, model, ~held).collect()}
        rows = docs.select("doc_id", "text").collect()
        counts = Counter(w for r in rows if fold(r.doc_id, 5) != 1 for w in words(r.text))
        total = counts.total()
        assert model.total == total and len(found) == len(rows)
        base = score = 0
        for r in rows:
            own = words(r.text)
            want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
            got = found[r.doc_id]
            assert (got.n_tokens, got.n_known) == (len(own), sum(counts[w] > 0 for w in own))
            assert math.isclose(got.base_score, want, rel_tol=1e-9)
            if fold(r.doc_id, 5) == 1:
                base, score = base + want, score + got.score
        if len(rows) > 500:
            assert score > base  # classes tell more about unseen texts than word counts alone


def test_scores_equal_a_plain_reading(spark, documents):
    """Word by word from the classes alone: counts, class sizes and steps are taken anew."""
    docs = documents[["doc_id", "text"]][:150]
    given = spark.createDataFrame(docs)
    model, scored = class_ngrams.learn_and_score(given, F.col("doc_id") % 4 != 0, clustered=40, classes=6)
    texts = {r.doc_id: words(r.text) for r in docs.itertuples()}
    counts = Counter(w for i, own in texts.items() if i % 4 for w in own)
    class_of = {xxhash.xxh64_intdigest(w): int(c) for w, c in zip(model.words, model.classes)}
    class_of |= {r["word"] % (1 << 64): r["class"] for r in model.others.collect()}
    class_of = {w: class_of[xxhash.xxh64_intdigest(w)] for w in counts}
    sizes, steps, after = Counter(), Counter(), Counter()
    for w, n in counts.items():
        sizes[class_of[w]] += n
    first = class_of[b"\n"]
    for i, own in texts.items():
        before = first
        for w in own if i % 4 else ():
            steps[before, class_of[w]] += 1
            after[before] += 1
            before = class_of[w]
    total = counts.total()
    unseen = 0.5 / (total + 0.5 * (len(counts) + 1))
    for r in scored.collect():
        score, before = 0, first
        for w in texts[r.doc_id]:
            if w not in counts:
                score += math.log10(unseen)
                continue
            own = class_of[w]
            smoothed = (steps[before, own] + class_ngrams.PRIOR * sizes[own] / total) / (after[before] + class_ngrams.PRIOR)
            score += math.log10(smoothed * (1 - unseen) * counts[w] / sizes[own])
            before = own
        assert math.isclose(r.score, score, rel_tol=1e-9), r.doc_id


def test_class_model_probabilities_add_up(spark):
    texts = ["a b a b c", "b a d", "c c a e f g", "a b"] * 5
    model = class_ngrams.learn(spark.createDataFrame([(t,) for t in texts], "text string"), clustered=5, classes=3)
    steps = 10 ** model.transitions
    assert np.allclose(steps.sum(1), 1)
    assert np.allclose(np.bincount(model.classes, 10 ** model.emissions), 1)


def test_words_beyond_the_frequent_ones_tell_what_follows(spark):
    """Made-up texts: rare words of two kinds, each kind before its own frequent word and never counted as frequent themselves."""
    texts = [f"{kind}{i} {after} {kind}{i + 1} {after}" for i in range(60) for kind, after in (("a", "left"), ("b", "right"))]
    model = class_ngrams.learn(spark.createDataFrame([(t,) for t in texts], "text string"), clustered=3, classes=3)
    assert model.others.count() == model.distinct - 3 == 122
    # The pairs of words are new, and the counts of the words are equal.
    docs = spark.createDataFrame([(1, "a7 left"), (2, "a7 right"), (3, "b9 right"), (4, "b9 left")], "doc_id int, text string")
    found = {r.doc_id: r for r in class_ngrams.score(docs, model).collect()}
    assert math.isclose(found[1].base_score, found[2].base_score)
    assert found[1].score > found[2].score + 0.5 and found[3].score > found[4].score + 0.5


def test_learning_and_scoring_at_once_equals_one_after_the_other(spark, odd_docs):
    learned = F.col("doc_id") % 3 != 1
    model, scored = class_ngrams.learn_and_score(odd_docs, learned, clustered=20, classes=4)
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.n_tokens, r.score)
    both = [sorted(d.collect(), key=key) for d in (scored, class_ngrams.score(odd_docs, model))]
    assert len(both[0]) == odd_docs.count() and all(a[:3] == b[:3] and np.allclose(a[3:], b[3:]) for a, b in zip(*both))


def test_exchange_ends_where_no_move_helps():
    """The likelihood of the training steps, computed anew for each possible move, is highest as it is."""
    rng = np.random.default_rng(0)
    pairs = rng.poisson(rng.gamma(0.3, 4, (30, 31))).astype(float)
    log = lambda x: (x * np.log(np.maximum(x, 1))).sum()

    def fit(own):
        member = np.eye(5)[own]
        table = np.hstack([member.T @ pairs[:, :30] @ member, member.T @ pairs[:, 30:]])
        return log(table) - log(table.sum(1)) - log(table[:, :5].sum(0))

    own = class_ngrams.exchange(pairs, classes=5, sweeps=100)
    best = fit(own)
    assert best > fit(np.arange(30) % 5)
    for w in range(30):
        for c in range(5):
            other = own.copy()
            other[w] = c
            assert fit(other) <= best + 1e-6


def test_code_lengths_equal_a_plain_reading():
    """Byte by byte down the context tree, without arrays."""
    learned, text = {"a": "the cat sat on the mat", "b": "le chat est sur le tapis"}, "that chat, sätt"
    rows = []
    for n, t in enumerate(learned.values()):
        data = b"\n\n\n" + t.encode()
        rows += [(n, int.from_bytes(data[i:i + 4], "little")) for i in range(len(t.encode()))]
    trees = language_id.ContextTrees([*learned], np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.uint32), np.ones(len(rows), int))
    for n, t in enumerate(learned.values()):
        seen = defaultdict(Counter)
        data = b"\n\n\n" + t.encode()
        for i in range(3, len(data)):
            for order in range(4):
                seen[data[i - order:i]][data[i]] += 1
        bits, data = 0.0, b"\n\n\n" + text.encode()
        for i in range(3, len(data)):
            p = 1 / 256
            for order in range(4):
                own = seen.get(data[i - order:i])
                if own:
                    all_ = own.total() + len(own)
                    p = own[data[i]] / all_ if own[data[i]] else p * len(own) / all_
            bits -= math.log2(p)
        assert math.isclose(trees.code_lengths(text)[n], bits, rel_tol=1e-5)


def test_languages_of_unseen_texts(spark, documents, odd_docs, no_docs):
    docs = spark.createDataFrame(documents[["doc_id", "text", "lang"]])
    held = in_fold(F.col("doc_id"), 4, 2)
    trees = language_id.learn(docs.where(~held))
    found = docs.where(held).select("lang", language_id.identify(F.col("text"), trees).alias("f")).collect()
    assert np.mean([r.lang == r.f.lang for r in found]) > 0.98
    odd = odd_docs.select("text", language_id.identify(F.col("text"), trees).alias("f")).collect()
    for r in odd:
        assert (r.f.lang == "und") == (not any(c.isalpha() for c in r.text or "")) and 0 <= r.f.score <= 1
    nothing = language_id.learn(no_docs)
    assert {r.f.lang for r in odd_docs.select(language_id.identify(F.col("text"), nothing).alias("f")).collect()} == {"und"}


def test_quality_of_unseen_texts(spark, data_dir, odd_docs, no_docs):
    root = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held = in_fold(F.col("doc_id"), 5, 0)
    model = quality_model.learn(docs, labels.where(~held))
    found = docs.where(held).join(labels, "doc_id").select("quality", quality_model.probability(F.col("text"), model).alias("p")).where("quality is not null").toPandas()
    ranks, good = found.p.rank(), found.quality == 1
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.95
    assert ((found.p - found.quality) ** 2).mean() < 0.05
    assert all(0 <= r.p <= 1 for r in odd_docs.select(quality_model.probability(F.col("text"), model).alias("p")).collect())
    untaught = quality_model.learn(no_docs, labels.limit(0))
    assert {r.p for r in odd_docs.select(quality_model.probability(F.col("text"), untaught).alias("p")).collect()} == {0.5}
