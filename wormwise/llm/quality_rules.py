"""Rule-based quality filter: one threshold table, one projection, no user functions.

Each text is measured once (words, their characters, symbols, stop words,
repeated lines, words in repeated passages) and each rule bounds one ratio of
these measures. The table below is the whole rule set; compiling it gives one
Boolean expression that Spark evaluates inside the scan's own tasks, so the
filter needs no shuffle and no Python worker.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wormwise.llm.common import SPACES, let, words

#: Words in a passage that counts as repeated when found again.
PASSAGE = 8

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "are", "with", "as", "be", "this", "by",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "en", "que", "qui", "dans", "pour", "est", "sur",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "ein", "eine", "nicht", "dem", "auch",
    "el", "los", "las", "del", "y", "no", "se", "por", "con", "para", "su", "una", "al",
)


class Rule(NamedTuple):
    """Keep a text only while ``low <= of / per <= high``; ``None`` leaves a side open."""

    name: str
    of: str
    per: str
    low: float | None
    high: float | None


RULES = (
    Rule("mean word length", "word_chars", "n_words", 2.0, 14.0),
    Rule("symbols per word", "n_symbols", "n_words", None, 0.25),
    Rule("capital letters", "n_capitals", "word_chars", None, 0.3),
    Rule("repeated lines", "n_dup_lines", "n_lines", None, 0.5),
    Rule("stop words", "n_stop_words", "n_words", 0.02, None),
)


def _covered_words(windows: Column) -> Column:
    """Words covered by passages whose hash occurs at least twice among ``windows``."""
    def repeated(ordered: Column) -> Column:
        def twin(x: Column, i: Column) -> Column:
            same = lambda j: F.coalesce(F.get(ordered, j)["hash"] == x["hash"], F.lit(False))
            return same(i - 1) | same(i + 1)

        return F.array_sort(F.transform(F.filter(ordered, twin), lambda x: x["at"]))

    def add(done: Column, at: Column) -> Column:
        end = at + PASSAGE
        return F.struct(end.alias("end"), (done["total"] + end - F.greatest(at, done["end"])).alias("total"))

    placed = F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    return F.aggregate(let(F.sort_array(placed), repeated), start, add, lambda done: done["total"])


def repeated_words(tokens: Column) -> Column:
    """Words inside ``PASSAGE``-word windows that the text holds at least twice."""
    def count(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(hashes) - PASSAGE + 1),
                              lambda i: F.xxhash64(F.slice(hashes, i, PASSAGE)))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered_words(w)))

    return F.when(F.size(tokens) <= PASSAGE, 0).otherwise(let(F.transform(tokens, lambda w: F.xxhash64(w)), count))


def measures(text: Column) -> Column:
    """A struct of the counts that the rules compare; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    without = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def counts(tokens: Column, lines: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            without(r"[#*$%&|<>]+").cast("long").alias("n_symbols"),
            without(r"\p{Lu}+").cast("long").alias("n_capitals"),
            F.size(F.filter(tokens, lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
            repeated_words(tokens).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    return let(words(text), lambda tokens: let(lines, lambda kept: counts(tokens, kept)))


def _broken(rule: Rule, m: Column) -> Column:
    """Whether the measures break the rule, compared without dividing, so an empty text breaks no ratio."""
    of, per = m[rule.of].cast("double"), m[rule.per].cast("double")
    sides = [of < rule.low * per] if rule.low is not None else []
    sides += [of > rule.high * per] if rule.high is not None else []
    return sides[0] if len(sides) == 1 else sides[0] | sides[1]


def verdict(m: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """True when the measures keep every rule: enough words, few repeated ones, and each ratio within bounds."""
    kept = ~base_failed(m)
    for rule in rules:
        kept = kept & ~_broken(rule, m)
    return kept


def base_failed(m: Column) -> Column:
    """True for texts under 20 words or with more than 30 % of the words in repeated passages."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, every measure, ``base_failed`` and ``kept``.

    Null and blank texts have no words and fail. Repeated rows are measured
    alike; other columns of ``docs`` are not read, so their names can't clash.
    An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), measures(F.col(text_col)).alias("m"))
    return rows.select(F.col("id").alias(id_col), "m.*", base_failed(F.col("m")).alias("base_failed"),
                       verdict(F.col("m")).alias("kept"))


def keep_good(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text keeps every rule, with their columns unchanged."""
    return docs.where(let(measures(F.col(text_col)), lambda m: verdict(m, rules)))
