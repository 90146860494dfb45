"""Mixing sources to target weights by repeating and dropping whole documents.

Sources have a size (words) and a weight. Targets share the size of the whole corpus
by weight, but no source is repeated more than ``most_repeats`` times: what such a
source cannot take is shared among the others. A document of a source with repetition
rate ``r`` is emitted ``floor(r)`` times, and once more with probability ``r - floor(r)``,
decided by a hash of its key and a seed. A few seeds are tried for each source and the
one that lands nearest the target is used, so a few long documents do not spoil a small source.

Everything is DataFrame operations. Only per-source sums meet in windows and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.text import HASH_STEPS, free_name
from martkit.session import new_work_dir

#: Plans of up to this many sources are sent to every task; larger ones are joined by shuffle.
SENT_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(source: Column, cycle: int = 3) -> Column:
    """Weights 1, 2, ... ``cycle``, repeating, over the sources in code point order, NULL last."""
    return (F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1) % cycle + 1


def targets(sizes: DataFrame, most_repeats: float = 3.0) -> DataFrame:
    """Adds ``target`` to ``sizes(source, source_size, weight)``.

    Sources that reach their limit first come first in the running sums; the level at which
    the rest fills up is the highest one that any such cut gives.
    """
    limit = F.col("source_size") * F.lit(float(most_repeats))
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    return (sizes.withColumn("level", left / F.sum("weight").over(after))
            .withColumn("target", F.least(limit, F.max("level").over(every) * F.col("weight"))).drop("level"))


def _extra(key: Column, seed: Column, rate: Column) -> Column:
    draw = F.pmod(F.xxhash64(key, seed), F.lit(HASH_STEPS)) / HASH_STEPS
    return (draw < rate - F.floor(rate)).cast("long")


def _send(plan: DataFrame) -> DataFrame:
    return F.broadcast(plan) if plan.count() <= SENT_SOURCES else plan


def mixing_plan(sized: DataFrame, most_repeats: float = 3.0, cycle: int = 3, seeds: int = 32) -> DataFrame:
    """``(source, source_size, target, rate, seed)`` for each source of ``sized(key, source, size)``."""
    folder = new_work_dir(sized.sparkSession, "mixing")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rated = targets(sizes.withColumn("weight", cycled_weights(F.col("source"), cycle)), most_repeats).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most_repeats))))
        .otherwise(0.0)).drop("weight")
    rated.write.parquet(f"{folder}/rates")
    rates = _send(sized.sparkSession.read.parquet(f"{folder}/rates"))
    drawn = sized.alias("d").join(rates.alias("r"), F.expr("d.source <=> r.source")).groupBy(F.col("r.source")).agg(
        F.array(*[F.sum(F.col("size") * _extra(F.col("key"), F.lit(i), F.col("rate"))) for i in range(seeds)]).alias("sums"),
        *[F.first(c).alias(c) for c in ("source_size", "target", "rate")])
    off = F.transform("sums", lambda x: F.abs(x + F.col("source_size") * F.floor("rate") - F.col("target")))
    plan = drawn.select("source", "source_size", "target", "rate", (F.array_position(off, F.array_min(off)) - 1).cast("int").alias("seed"))
    plan.write.parquet(f"{folder}/plan")
    return sized.sparkSession.read.parquet(f"{folder}/plan")


def _sized(docs: DataFrame, key: str, source: str, text: str) -> DataFrame:
    folder = new_work_dir(docs.sparkSession, "sizes")
    docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", most_repeats: float = 3.0) -> DataFrame:
    """``(key, size, source_size, target, taken)``: how many words the mix takes from each document.

    Documents without a source form a source of their own, the last one. NULL and blank texts
    have size 0. Repeated rows are drawn alike, as are rows without a key. Without documents
    the result is empty.
    """
    sized = _sized(docs, key, source, text)
    plan = _send(mixing_plan(sized, most_repeats))
    copies = F.floor("rate") + _extra(F.col("key"), F.col("seed"), F.col("rate"))
    return sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source")).select(
        F.col("key").alias(key), "size", "source_size", "target", (F.col("size") * copies).alias("taken"))


def mixed_documents(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                    most_repeats: float = 3.0) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix repeats it."""
    plan = _send(mixing_plan(_sized(docs, key, source, text), most_repeats))
    own, rate, seed, copy = (free_name(docs, name) for name in ("mix_source", "mix_rate", "mix_seed", "mix_copy"))
    plan = plan.select(F.col("source").alias(own), F.col("rate").alias(rate), F.col("seed").alias(seed))
    copies = F.floor(rate) + _extra(F.col(key), F.col(seed), F.col(rate))
    found = docs.join(plan, docs[source].eqNullSafe(plan[own]))
    return found.withColumn(copy, F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).drop(own, rate, seed, copy)
