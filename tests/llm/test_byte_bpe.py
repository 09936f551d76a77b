import os
import random

import pytest
import tiktoken
import tiktoken.load

from wormwise.llm import byte_bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def known(spark, path):
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(spark, path), special_tokens={})


def test_ids_equal_the_known_tokenizer(spark, odd_docs, no_docs, documents, path, known):
    given = spark.createDataFrame(documents[["doc_id", "text"]])
    for docs in (odd_docs, given):
        texts = {str(known.encode_ordinary(r.text or "")): (r.text or "").encode() for r in docs.select("text").collect()}
        for r in byte_bpe.encoded(docs, path).collect():
            assert texts[str(r.tokens)] == bytes(r.decoded)
    assert byte_bpe.encoded(no_docs, path).count() == 0


def test_random_strings_and_long_pieces(spark, path, known):
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", " ", " ", "a", "the", "ing", "'s", "'ll", "7", "é", "東", "🙂", "́", "-", "<|endoftext|>", "\x00", "\x1c", "\x85"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(1500)]
    texts += ["ab" * 3000, "=" * 2000, " " * 3000 + "x", "\n" * 700]
    codec = byte_bpe.Codec(byte_bpe.read_ranks(spark, path))
    for text, own in zip(texts, codec.encode(texts)):
        assert own.tolist() == known.encode_ordinary(text), repr(text)
    assert codec.decode(codec.encode(texts)) == [t.encode() for t in texts]
