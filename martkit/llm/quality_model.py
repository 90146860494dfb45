"""Quality classifier: histogram gradient-boosted trees over statistics of a document.

Each text becomes a short vector of counts and shares (length, letter case, symbols,
repeated words and lines). Trees of fixed depth are grown on binned values and kept
as flat arrays: node ``i`` has children ``2i + 1`` and ``2i + 2``, so scoring walks all rows
down all trees at once with array lookups.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.text import column_texts, in_pieces, keep_rows, sample_per_class

STATISTICS = ["words", "chars_per_word", "longest_word", "distinct_words", "top_word", "lines", "distinct_lines", "lower",
              "upper", "digits", "blanks", "stops", "symbols", "other_marks", "beyond_ascii", "shouted_words", "repeated_pairs"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER, UPPER, DIGIT, BLANK, STOP, SYMBOL, MARK, BEYOND = range(8)
KINDS = np.full(256, MARK)
for _kind, _bytes in ((LOWER, range(97, 123)), (UPPER, range(65, 91)), (DIGIT, range(48, 58)), (BLANK, b" \t\n\v\f\r"),
                      (STOP, b".,;:"), (SYMBOL, b"#*$%&|<>"), (BEYOND, range(128, 256))):
    KINDS[list(_bytes)] = _kind


def statistics(text: str) -> list[float]:
    """The values of ``STATISTICS`` for one text; all are 0 for an empty one."""
    words = WORD.findall(text)
    if not words:
        return [0.0] * len(STATISTICS)
    n, seen = len(words), Counter(words)
    lines = [x for x in text.split("\n") if x]
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    share = np.bincount(KINDS[data], minlength=8) / len(data)
    pairs = n - 1 - len(set(zip(words, words[1:])))
    return [n, sum(map(len, words)) / n, max(map(len, seen)), len(seen) / n, max(seen.values()) / n, len(lines),
            len(set(lines)) / len(lines), *share, sum(c for w, c in seen.items() if w.isupper()) / n, pairs / n]


@dataclass
class BoostedTrees:
    """``feature``, ``split`` and ``value`` have one row for each tree and one column for each node."""

    base: float
    depth: int
    feature: np.ndarray
    split: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, split, value in zip(self.feature, self.split, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > split[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, bins: int = 48, rate: float = 0.2,
         damping: float = 5.0) -> BoostedTrees:
    """Boosted trees for labels 0 and 1, by Newton steps on the log loss.

    With no rows, or with one label only, the score is that label's smoothed share.
    """
    rows, width = x.shape
    start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    nodes = 2 ** (depth + 1) - 1
    model = BoostedTrees(start, depth, np.zeros((0, nodes), np.int64), np.zeros((0, nodes)), np.zeros((0, nodes)))
    if not rows or len(np.unique(y)) < 2:
        return model
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, f], "left") for f, c in enumerate(cuts)])  # bin b: at most cuts[b]
    total, grown = np.full(rows, start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        feature, split, value = np.zeros(nodes, np.int64), np.full(nodes, np.inf), np.zeros(nodes)
        at = np.zeros(rows, np.int64)
        for level in range(depth):
            first, size = 2 ** level - 1, 2 ** level
            gain, choice = np.zeros(size), [(0, np.inf, bins)] * size
            for f in range(width):
                cell = (at - first) * bins + binned[f]
                g, h = (np.bincount(cell, v, size * bins).reshape(size, bins).cumsum(1) for v in (slope, bend))
                right_g, right_h = g[:, -1:] - g, h[:, -1:] - h
                better = g**2 / (h + damping) + right_g**2 / (right_h + damping) - g[:, -1:]**2 / (h[:, -1:] + damping)
                for k in range(size):
                    b = int(better[k, :len(cuts[f])].argmax())
                    if better[k, b] > gain[k] + 1e-9:
                        gain[k], choice[k] = better[k, b], (f, cuts[f][b], b)
            chosen, edge = np.array([c[0] for c in choice]), np.array([c[2] for c in choice])
            feature[first:first + size], split[first:first + size] = chosen, [c[1] for c in choice]
            k = at - first
            at = 2 * at + 1 + (binned[chosen[k], np.arange(rows)] > edge[k])
        value = rate * np.bincount(at, slope, nodes) / (np.bincount(at, bend, nodes) + damping)
        total += value[at]
        grown.append((feature, split, value))
    model.feature, model.split, model.value = (np.stack(v) for v in zip(*grown))
    return model


def _vectors(texts: list[str]) -> np.ndarray:
    return np.array([statistics(t) for t in texts]).reshape(len(texts), len(STATISTICS))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          per_label: int = 6000) -> BoostedTrees:
    """Trees learned from about ``per_label`` labelled documents of each label (0 and 1).

    Rows with a NULL label or without a document are left out. The sampled keys are few
    by that bound and are sent to all tasks; only statistics come back.
    """
    named = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")).where("_label in (0, 1)")
    few = F.broadcast(sample_per_class(named, "_key", "_label", per_label))

    def measure(batches):
        for batch in in_pieces(batches, text):
            x = _vectors(column_texts(batch, text))
            yield pa.RecordBatch.from_arrays([batch.column("_label"), pa.array(list(x), pa.list_(pa.float64()))], ["y", "x"])

    rows = (docs.select(F.col(key).alias("_key"), text).join(few, "_key").select("_label", text)
            .mapInArrow(measure, "y int, x array<double>").collect())
    rows = sorted((r.y, r.x) for r in rows)
    x = np.array([v for _, v in rows]).reshape(len(rows), len(STATISTICS))
    return grow(x, np.array([y for y, _ in rows], float))


def score(docs: DataFrame, model: BoostedTrees, key: str = "doc_id", text: str = "text", *carried: str) -> DataFrame:
    """``(key, carried..., score)``: how likely each whole text has label 1, from 0 to 1.

    NULL and empty texts share one score. Repeated rows repeat their results.
    """
    def run(batches):
        for batch in in_pieces(batches, text):
            p = model.predict(_vectors(column_texts(batch, text)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (key, *carried)), pa.array(p)], [key, *carried, "score"])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in (key, *carried))
    return docs.select(key, text, *carried).mapInArrow(run, f"{kinds}, score double")


def keep_good(docs: DataFrame, model: BoostedTrees, text: str = "text", least_score: float = 0.3) -> DataFrame:
    """The rows that score at least ``least_score``, with all their columns."""
    return keep_rows(docs, lambda batch: model.predict(_vectors(column_texts(batch, text))) >= least_score, text)
