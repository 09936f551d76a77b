"""The text operators applied to whole tables, each as one row per document, page or match."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wormwise.llm import byte_bpe, class_ngrams, hard_negatives, inner_product, language_id, line_runs, quality_model, quality_rules, secret_scan
from wormwise.llm import simhash, site_tree, source_mix, whitening
from wormwise.llm.common import in_fold, read

#: Probability of good quality from which a text counts as good.
GOOD = 0.3


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = site_tree.extract_text(read(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, root, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    trees = language_id.learn(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), trees).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of every document under word classes and under word counts alone, learned from four fifths of them."""
    docs = read(spark, root, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 1)
    model, scored = class_ngrams.learn_and_score(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
                         "base_score", "score")


def document_tokens(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Token counts of every document, with checksums of its ids and of what they decode to.

    ``ranks`` is a ``.tiktoken`` file, by default the 50k byte vocabulary in the folder ``TOKENIZER_DIR``.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.digests(byte_bpe.encoded(read(spark, root, "documents"), ranks))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products for every hundredth embedding."""
    vectors = read(spark, root, "embeddings").select("vec_id", inner_product.quantized(F.col("embedding")).alias("embedding"))
    return inner_product.top_k(vectors, F.col("vec_id") % 100 == 0)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and a checksum of those written plainly, and all spans."""
    found = read(spark, root, "documents").select("doc_id", secret_scan.secrets(F.col("text")).alias("s"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("s.plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secret_scan.KINDS), F.sha2(listed(F.col("s.plain")), 256).alias("base_sha256"), listed(F.col("s.spans")).alias("spans"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and whether it keeps the quality rules."""
    found = quality_rules.measured(read(spark, root, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The probability of good quality of every document, learned from four fifths of the labels."""
    docs = read(spark, root, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = quality_model.learn(docs, read(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.probability(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and the group of documents that it nearly equals."""
    return simhash.near_groups(read(spark, root, "documents")).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    mixed = source_mix.mix(read(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that five or more share: line counts and a checksum of what stays."""
    docs = line_runs.drop_shared(read(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 32 whitened coordinates of every embedding, one a row."""
    rows, model, error = whitening.whiten(read(spark, root, "embeddings"))
    long_form = rows.select("vec_id", F.posexplode("whitened").alias("at", "whitened"), F.col("deviation").try_cast("long").alias("deviation"))
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return long_form.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                            shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; the labels of every seventh are shifted, so that labels and vectors disagree in places."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read(spark, root, "embeddings").select("vec_id", label.alias("label"), inner_product.quantized(F.col("embedding"), 256).alias("embedding"))
    return hard_negatives.mine(vectors, F.col("vec_id") % 50 == 0)
