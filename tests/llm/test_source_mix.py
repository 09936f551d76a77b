import re
from collections import defaultdict
from fractions import Fraction

import pytest

from wormwise.llm import source_mix


def plain_targets(sizes):
    """Exact targets: shares by weight, capped at three times the size, the excess shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, rest = {}, set(order), Fraction(sum(sizes.values()))
    while free:
        share = rest / sum(weight[s] for s in free)
        above = {s for s in free if weight[s] * share > 3 * sizes[s]}
        if not above:
            return target | {s: weight[s] * share for s in free}
        target |= {s: Fraction(3 * sizes[s]) for s in above}
        rest -= sum(3 * sizes[s] for s in above)
        free -= above
    return target


def check(docs):
    sizes, longest = defaultdict(int), defaultdict(int)
    for r in docs.select("source", "text").collect():
        n = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        sizes[r.source] += n
        longest[r.source] = max(longest[r.source], n)
    targets = plain_targets(sizes)
    key = lambda s: (sizes[s], round(float(targets[s]), 3))
    found = source_mix.mix(docs).collect()
    taken = defaultdict(int)
    for r in found:
        assert 0 <= r.copies <= 3
        taken[r.source_size, round(r.target, 3)] += r.copies * r["size"]
    assert len(found) == docs.count()
    assert {*taken} == {key(s) for s in sizes}
    return sizes, longest, targets, taken, key


def test_whole_table_meets_its_targets(spark, documents):
    docs = spark.createDataFrame(documents[["doc_id", "text", "source"]])
    sizes, longest, targets, taken, key = check(docs)
    for s in sizes:
        assert abs(taken[key(s)] - targets[s]) <= longest[s] / 2 + 1


def test_small_sources_repeat_and_odd_rows_pass(spark, odd_docs, no_docs):
    check(odd_docs)
    rows = [(i, "w " * 10, "big") for i in range(300)] + [(1000 + i, "w " * 10, "small") for i in range(3)] + [(2000, None, "void")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    *_, taken, key = check(docs)
    assert taken[key("small")] == 90 and taken[key("void")] == 0
    assert source_mix.mix(no_docs).count() == source_mix.mixed(no_docs).count() == 0


def test_reruns_and_partitions_do_not_matter(odd_docs):
    one = sorted(map(str, source_mix.mixed(odd_docs).select("doc_id", "text").collect()))
    assert one == sorted(map(str, source_mix.mixed(odd_docs.repartition(7)).select("doc_id", "text").collect()))
    assert source_mix.mixed(odd_docs).columns == odd_docs.columns


@pytest.mark.parametrize("salted", [0, 20_000])
def test_mixed_rows_equal_their_copies(spark, documents, monkeypatch, salted):
    """With the broadcast join and with the salted one."""
    monkeypatch.setattr("wormwise.llm.common.BROADCAST_ROWS", salted)
    docs = spark.createDataFrame(documents[["doc_id", "text", "source"]])
    copies = {r.doc_id: r.copies for r in source_mix.mix(docs).collect() if r.copies}
    assert {r.doc_id: r["count"] for r in source_mix.mixed(docs).groupBy("doc_id").count().collect()} == copies
