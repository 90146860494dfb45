"""Quality rules: how much a text reads like trusted documents rather than like the raw corpus.

Words, and marks between them, form pairs of neighbours, hashed into buckets. Two
multinomials over the buckets are counted, one over trusted documents and one over all.
The mean log-likelihood ratio of a text's n-grams is compared with a fixed threshold, so
the same text always gets the same verdict. Texts that are too short, or mostly made
of repeated phrases, fail before that.

Everything is DataFrame operations on one row at a time; only bucket counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.text import words

#: Up to this many trusted keys are sent to every task; more are joined by shuffle.
SENT_KEYS = 1_000_000
TOKEN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]+"


def _grams(tokens: Column, buckets: int) -> Column:
    """The bucket of each token together with the one before it."""
    return F.transform(tokens, lambda t, i: F.pmod(F.xxhash64(t, F.get(tokens, i - 1)), F.lit(buckets)).cast("int"))


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))


def log_ratios(docs: DataFrame, trusted: DataFrame, key: str, text: str, buckets: int,
               smoothing: float = 1.0) -> list[float]:
    """For each bucket, the log of its trusted share over its share of all n-grams.

    ``trusted`` has the keys of trusted documents, all of which count. The result's size depends on ``buckets`` alone.
    """
    keys = trusted.select(F.col(key).alias("_key")).where("_key is not null").distinct()
    good = keys.withColumn("_trusted", F.lit(1))
    marked = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(
        F.broadcast(good) if keys.count() <= SENT_KEYS else good, "_key", "left")
    grams = marked.select("_trusted", _tokens(F.col("_text")).alias("t")).select("_trusted", F.explode(_grams(F.col("t"), buckets)).alias("b"))
    counted = grams.groupBy("b").agg(F.count("*").alias("raw"), F.count("_trusted").alias("good"))
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("b")).join(counted, "b", "left").na.fill(0)
    # one row for each bucket, so a single list of fixed length
    lists = every.agg(F.array_sort(F.collect_list(F.struct("b", "raw", "good"))).alias("x"), F.sum("raw").alias("all_raw"),
                      F.sum("good").alias("all_good"))
    more = smoothing * buckets
    return lists.select(F.transform("x", lambda x: F.log((x["good"] + smoothing) / (F.col("all_good") + more))
                                    - F.log((x["raw"] + smoothing) / (F.col("all_raw") + more))).alias("ratios")).first()[0]


def _windows(found: Column) -> Column:
    """The hashes of all runs of three words."""
    return F.when(F.size(found) >= 3, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(found) - 3, F.lit(0))),
        lambda i: F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2)))).otherwise(F.array().cast("array<bigint>"))


def _placed(windows: Column) -> Column:
    """Hashes and places of all windows in order of the hash, or nothing if no two windows are equal."""
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(
        F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))


def _repeated_words(sorted_: Column) -> Column:
    """How many words lie inside windows that occur twice or more, from the sorted windows."""
    twice = F.filter(sorted_, lambda x, k: F.coalesce(x["h"] == F.get(sorted_, k - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get(sorted_, k + 1)["h"], F.lit(False)))
    places = F.sort_array(F.transform(twice, lambda x: x["i"]))
    start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    covered = F.aggregate(places, start, lambda a, p: F.struct((a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last")))
    return covered["n"]


def judge(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", least_ratio: float = -0.2,
          buckets: int = 1 << 17) -> DataFrame:
    """``(key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, ratio)`` for every row.

    ``kept`` is false for texts under 50 words, for texts with over half of their words in
    repeated 3-word phrases, and for texts whose mean log ratio is under ``least_ratio``.
    NULL texts count as empty. Repeated rows repeat their results. Windows are compared by
    64-bit hashes. Without trusted keys all ratios compare with a uniform spread.
    """
    # one text that the planner turns into a constant list, once, outside the rows
    ratios = F.split(F.lit(",".join(map(repr, log_ratios(docs, trusted, key, text, buckets)))), ",").cast("array<double>")
    plain = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key), plain.alias("_text")).select(key, "_text", words(F.col("_text")).alias("_words"), _tokens(F.col("_text")).alias("_tokens"))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measured = rows.select(key, F.size("_words").cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                           F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                           lines.alias("_lines"), _windows(F.col("_words")).alias("_windows"), _grams(F.col("_tokens"), buckets).alias("_grams")).withColumn("_placed", _placed(F.col("_windows")))
    total = F.aggregate("_grams", F.lit(0.0), lambda a, b: a + F.get(ratios, b))
    judged = measured.select(key, "n_words", "word_chars", "n_symbols", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                             _repeated_words(F.col("_placed")).cast("long").alias("n_repeat_words"), (total / F.greatest(F.size("_grams"), F.lit(1))).alias("ratio"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         (~failed & (F.col("ratio") >= least_ratio)).alias("kept"), "ratio")
