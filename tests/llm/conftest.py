import os

import pandas as pd
import pytest

#: Made-up texts: white space of all kinds, repeats, near copies, other scripts, nothing at all.
TEXTS = [
    "The quick brown fox jumps over the lazy dog near the river bank while the sun sets slowly behind the old grey hills today.",
    "the quick brown fox jumps over the lazy dog near the river bank while the sun sets slowly behind the old grey hills today.",
    "one two three four five six seven eight nine " * 6,
    "A line that repeats\nA line that repeats\n\n  \nand ends\x0bhere\tnow\r\nA line that repeats",
    "Größe, naïve café – «été»; 東京 は 大きい 🙂🙂 é don't we'll I'm 12345   \n\n  x",
    "word", "", "   \n\t ", None, None,
    "!!! ### $$$ *** &&& <<<>>> ||| " * 3,
    " non-breaking spaces stay inside words\u0085",
    "lorem ipsum dolor sit amet " * 4000,
    "x" * 5000,
]

#: Columns that user tables may have and that must not disturb any operator.
CLASHES = ("id", "row", "key", "size", "hash", "print", "count", "copies", "word", "tokens", "m", "label")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls, repeated rows, repeated and null ids and clashing column names."""
    rows = [(i, text, ("en", "de", None)[i % 3], ("a", "b", None, "")[i % 4]) for i, text in enumerate(TEXTS)]
    rows += [rows[0], rows[0], (3, "another text under a used id", "en", "a"), (None, "no id here", "en", "b"), (None, None, None, None)]
    return frame(spark, rows)


def frame(spark, rows):
    wide = [(*r, len(r[1] or ""), *["clash"] * len(CLASHES)) for r in rows]
    kinds = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHES)
    return spark.createDataFrame(wide, kinds).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def small(data_dir):
    """Folder of the second smallest tables."""
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def documents(small):
    return pd.read_parquet(os.path.join(small, "documents.parquet"))
