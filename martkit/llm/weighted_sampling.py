"""Fingerprints whose likeness is the generalised Jaccard similarity of weighted terms.

A text's terms are its words, weighted by how often they occur. Each sample picks one term and a
step of its weight: for a term of weight ``w`` with two gamma variates ``r`` and ``c`` and a uniform
``b``, all drawn from a hash of the term, the step is ``t = floor(ln w / r + b)`` and the term with the
least ``c * exp(-r * (t - b + 1))`` wins. Two texts agree on a sample with a probability equal to the
sum of the lesser weights over the sum of the greater ones.

The variates are drawn so that most terms need no logarithm. With three exponential variates
``x, y, z``, the gamma variates ``c = x + y`` and ``r = ln(c / x) + z`` with ``b = z / r`` have the right
joint distribution, and the value to minimise becomes ``x * q ** t`` with ``q = exp(-r)``: a term that occurs once
has ``t = 0`` and value ``x``. Values are compared as ``1 - exp(-value)``, which for such a term is the
uniform number that ``x`` comes from.

Everything is a DataFrame expression. Words are counted inside their row, so texts aren't
shuffled; only the samples of each row are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.text import words

#: Samples worked out side by side; more make code that the JVM doesn't compile.
TOGETHER = 8
#: Hexadecimal digits of a sample in the fingerprint.
DIGITS = 4


def counted_terms(text: Column) -> Column:
    """An array of ``(term, weight)``: the hash of every different word, and how often it occurs."""
    # a list of one element binds a value that the inner functions read more than once
    hashed = F.array(F.sort_array(F.transform(words(text), lambda w: F.xxhash64(w))))
    ends = F.transform(hashed, lambda s: F.struct(s.alias("s"), F.filter(
        F.sequence(F.lit(0), F.size(s)), lambda i: (i > 0) & ~F.get(s, i).eqNullSafe(F.get(s, i - 1))).alias("ends")))
    return F.flatten(F.transform(ends, lambda e: F.transform(e["ends"], lambda end, j: F.struct(
        F.get(e["s"], end - 1).alias("term"), (end - F.coalesce(F.get(e["ends"], j - 1), F.lit(0))).alias("weight")))))


def _uniform(sample: Column, use: int) -> Column:
    """A number between 0 and 1 that depends on the column ``term``, the sample and what it is used for."""
    return (F.shiftrightunsigned(F.xxhash64("term", sample, F.lit(use)), 11) + 0.5) * 2.0**-53


def _ratio(sample: Column) -> Column:
    """``exp(-r)`` of a term that occurs more than once, otherwise NULL."""
    return F.when(F.col("weight") > 1, _uniform(sample, 2) / (1 + F.log(_uniform(sample, 1)) / F.log1p(-_uniform(sample, 0))))


def _value(sample: Column, ratio: Column) -> Column:
    """What the sample minimises over the terms of a text."""
    step = F.floor(F.log(_uniform(sample, 2) / F.col("weight")) / F.log(ratio))
    return F.when(ratio.isNull(), _uniform(sample, 0)).otherwise(-F.expm1(F.log1p(-_uniform(sample, 0)) * F.pow(ratio, step)))


def fingerprint(docs: DataFrame, keys: list[str], text: str = "text", samples: int = 32) -> DataFrame:
    """``keys`` and ``fingerprint`` for every row: four hexadecimal digits for each of the ``samples``.

    ``samples`` is a multiple of 8. Equal texts have equal fingerprints, and so have all texts
    without words, NULL among them. Rows that agree in keys and text give one row.
    """
    own = [F.col(k).alias(f"key{i}") for i, k in enumerate(keys)]
    groups = [f"key{i}" for i in range(len(keys))] + ["text_hash"]
    terms = docs.select(*own, F.xxhash64(text).alias("text_hash"), F.inline_outer(counted_terms(F.col(text))))
    dealt = terms.select("*", F.explode(F.sequence(F.lit(0), F.lit(samples // TOGETHER - 1))).alias("block"))
    numbers = [F.col("block") * TOGETHER + i for i in range(TOGETHER)]
    drawn = dealt.select(*groups, "block", "term", "weight", *[_ratio(n).alias(f"q{i}") for i, n in enumerate(numbers)])
    least = drawn.groupBy(*groups, "block").agg(*[F.min(_value(n, F.col(f"q{i}"))).alias(f"s{i}") for i, n in enumerate(numbers)])
    digits = F.concat(*[F.right(F.lpad(F.hex(F.xxhash64(f"s{i}")), 16, "0"), F.lit(DIGITS)) for i in range(TOGETHER)])
    joined = least.select(*groups, "block", F.lower(digits).alias("part")).groupBy(*groups).agg(
        F.sort_array(F.collect_list(F.struct("block", "part"))).alias("parts"))
    return joined.select(*[F.col(f"key{i}").alias(k) for i, k in enumerate(keys)], F.array_join("parts.part", "").alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of samples on which two fingerprints of the same length agree, from 0 to 1."""
    places = F.sequence(F.lit(1), F.length(a), F.lit(DIGITS))
    same = F.filter(places, lambda at: F.substr(a, at, F.lit(DIGITS)) == F.substr(b, at, F.lit(DIGITS)))
    return F.size(same) / F.size(places)
