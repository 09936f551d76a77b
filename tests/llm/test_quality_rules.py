import re
from collections import Counter

from wormwise.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    """The measures by direct counting."""
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    inside = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_measures_equal_direct_counts(spark, odd_docs, documents):
    given = spark.createDataFrame(documents[["doc_id", "text"]])
    for docs in (odd_docs, given):
        rows = docs.select("doc_id", "text").collect()
        found = quality_rules.measured(docs).collect()
        key = lambda r: (str(r[0]), r[1:])
        measures = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found]
        assert sorted(measures, key=key) == sorted([(r.doc_id, *plain(r.text)) for r in rows], key=key)
        assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in found)
        assert not any(r.kept and r.base_failed for r in found)


def test_every_rule_rejects_and_ordinary_text_stays(spark):
    good = "It was a bright cold day in April and the clocks were striking thirteen when he came home from the long walk with a friend"
    bad = {
        "mean word length": " ".join("abcdefghijklmnopqrstuvwxyz" + str(i) for i in range(40)) + " the of and",
        "symbols per word": " ".join(f"{w}###" for w in good.split()),
        "capital letters": good.upper() + " the of and in it",
        "repeated lines": "\n".join(f"{w} of\n{w} of\n{w} of" for w in good.split()),
        "stop words": " ".join(f"zorb{i}" for i in range(30)),
    }
    rows = spark.createDataFrame([("good", good), *bad.items()], "name string, text string")
    for rule in quality_rules.RULES:
        kept = {r.name for r in quality_rules.keep_good(rows, rules=(rule,)).collect()}
        assert "good" in kept and rule.name not in kept, rule.name
    assert [r.name for r in quality_rules.keep_good(rows).collect()] == ["good"]


def test_rows_stay_as_they_are(odd_docs, no_docs):
    assert quality_rules.keep_good(odd_docs).columns == odd_docs.columns
    assert quality_rules.measured(no_docs).count() == quality_rules.keep_good(no_docs).count() == 0


def test_plan_has_no_python_and_no_shuffle(odd_docs, capsys):
    quality_rules.measured(odd_docs.sparkSession.range(3).selectExpr("id as doc_id", "'a b' as text")).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
