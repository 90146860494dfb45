"""The corpus operators over the tables of a folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import (decontaminate, hidden_markov, html_text, language_id, mixing, ngram_ratio, quality_model, simhash,
                         token_counts, url_rules, whitening)
from martkit.llm.text import fold
from martkit.sources.tables import read_table

#: Hosts and path beginnings that are allowed or blocked whatever the mined rules say.
LISTED_URLS = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", fold(F.col("doc_id"), 4, 2).alias("held_out"))
    model = language_id.train(docs.where("not held_out"))
    return language_id.identify(docs, model, "doc_id", "text", "held_out")


def tokens_of_sections(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokens of every line of every document. Ranks are read from ``tokenizer_folder``, by default ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as ranks:
        encoder = token_counts.Encoder(ranks)
    return token_counts.section_tokens(read_table(spark, folder, "documents"), encoder)


def verdict_of_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block the URL of every page."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"), LISTED_URLS)


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, learned from four fifths of the quality labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", fold(F.col("doc_id"), 5, 0).alias("held_out"))
    labels = read_table(spark, folder, "labels").where(~fold(F.col("doc_id"), 5, 0))
    scored = quality_model.score(docs, quality_model.train(docs, labels), "doc_id", "text", "held_out")
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item and the edits between them."""
    return decontaminate.benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def likelihood_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from nine tenths of them."""
    docs = read_table(spark, folder, "documents")
    return hidden_markov.score_texts(docs.select("doc_id", "text", fold(F.col("doc_id"), 10, 0).alias("held_out")))


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return html_text.extract(read_table(spark, folder, "pages"), "page_id", "html", "url").select("page_id", "url", "text", "n_chars")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is kept; documents labelled as good are the trusted ones."""
    return ngram_ratio.judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where("quality = 1"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of sources takes from every document."""
    return mixing.mix(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def whitened_embeddings(spark: SparkSession, folder: str, most: int = 32) -> DataFrame:
    """Up to ``most`` whitened components of every embedding, in units of 1/64, with how much each explains.

    ``deviation`` is exact: the squared distance from the mean, times the squared number of vectors.
    """
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    rows = whitening.usable(read_table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding").select(
        "vec_id", steps.alias("x"))
    model = whitening.fit(rows, "x", most)
    done = whitening.whiten(rows, model, "x")
    n, sums = model.rows, F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<bigint>")
    square = F.zip_with("x", sums, lambda x, s: ((n * x - s) * (n * x - s)).cast("bigint"))
    return done.select("vec_id", F.aggregate(square, F.lit(0).cast("bigint"), lambda a, b: a + b).alias("deviation"),
                       F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(F.lit([float(v) / model.total for v in model.values]).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(whitening.identity_error(done, model)).alias("identity_error"))
