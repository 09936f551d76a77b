import random
import re
from itertools import combinations

import pytest
import xxhash

from wormwise.llm import graph, simhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(text):
    """The fingerprint bit by bit."""
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, links):
    """Smallest member of each node's component."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_groups_equal_brute_force(spark, odd_docs, documents):
    given = spark.createDataFrame(documents[["doc_id", "text"]])
    for docs in (odd_docs.where("doc_id is not null"), given):
        rows = docs.select("doc_id", "text").collect()
        prints = [(r.doc_id, plain(r.text)) for r in rows]
        distinct = {p for _, p in prints}
        root = roots(distinct, [(a, b) for a, b in combinations(distinct, 2) if (a ^ b).bit_count() <= 2])
        first = {}
        for i, p in prints:
            first[root[p]] = min(i, first.get(root[p], i))
        found = simhash.near_groups(docs).collect()
        assert sorted((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found) == sorted((i, p, first[root[p]]) for i, p in prints)


@pytest.mark.parametrize("full", [simhash.FULL_BAND, 4])
def test_links_join_what_is_within_two_bits(spark, monkeypatch, full):
    """Both ways of linking, for crowded bands and for others, give the brute-force components."""
    monkeypatch.setattr(simhash, "FULL_BAND", full)
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(12)] + [0, (1 << 64) - 1]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for c in centres for _ in range(25)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = graph.components(simhash.links(spark.createDataFrame([(p,) for p in signed], "print long"))).collect()
    root = roots(signed, [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % (1 << 64)).bit_count() <= 2])
    in_links = {n for n in signed if list(root.values()).count(root[n]) > 1}
    assert {r.node: r.root for r in found} == {n: root[n] for n in in_links}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 300)] + [(5000, 5000)]
    random.Random(1).shuffle(edges)
    found = graph.components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert {r.node: r.root for r in found} == {i: 0 if i < 1000 else 1000 for i in [*range(201), *range(1000, 1300)]}
    assert len(found) == 501


def test_first_of_each_group_stays(odd_docs, no_docs):
    prints = {plain(r.text) for r in odd_docs.collect()}
    root = roots(prints, [(a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 2])
    kept = simhash.keep_first(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(root[plain(r.text)] for r in kept.collect()) == sorted(set(root.values()))
    assert simhash.near_groups(no_docs).count() == simhash.keep_first(no_docs).count() == 0
