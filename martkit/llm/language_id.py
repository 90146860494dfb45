"""Language identification: sparse multinomial logistic regression on character n-grams.

Letters are read in lower case, everything else as one blank. The n-grams of one to
three characters are hashed into a fixed number of buckets and weighted by TF-IDF, with
document frequencies counted over all learning rows. Follow-the-regularised-leader with
elastic-net penalties trains the weights on a bounded sample of rows per language,
and a temperature fitted on rows set aside makes the scores honest probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.text import column_texts, in_pieces, keep_rows, sample_per_class

BUCKETS = 1 << 15
UNKNOWN = "und"
#: Which code points are letters. Those after the first four planes, and the last one here, are none.
LETTERS = np.array([*map(str.isalpha, map(chr, range(1 << 18)))])
SCHEMA = "lang_pred string, score double"


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray] | None:
    """Buckets and counts of a text's n-grams, or None if it has no letter."""
    code = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = LETTERS[np.minimum(code, len(LETTERS) - 1)]
    if not letter.any():
        return None
    code = np.where(letter, code, np.uint32(32))
    kept = letter.copy()
    kept[1:] |= letter[:-1]  # of a run of blanks the first stays
    code = np.concatenate([[32], code[kept], [32]]).astype(np.uint32)
    one = code * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (code[1:] + np.uint32(7))) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ (code[2:] + np.uint32(11))) * np.uint32(0xC2B2AE35)
    counts = np.bincount(np.concatenate([one, two, three]) >> np.uint32(17), minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


@dataclass
class LanguageModel:
    labels: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        found = ngram_counts(text)
        if found is None:
            return None
        buckets, counts = found
        x = (1 + np.log(counts)) * self.idf[buckets]
        return buckets, x / max(np.sqrt(x @ x), 1e-12)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        names, scores = [], np.zeros(len(texts))
        for i, text in enumerate(texts):
            found = self.vector(text) if self.labels else None
            if found is None:
                names.append(UNKNOWN)
                continue
            p = _softmax(found[1] @ self.weights[found[0]] / self.temperature)
            best = int(p.argmax())
            names.append(self.labels[best])
            scores[i] = p[best]
        return names, scores


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train_ftrl(vectors: list, labels: np.ndarray, classes: int, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02,
               l2: float = 0.01, passes: int = 2) -> np.ndarray:
    """Weights per bucket and class after some passes of follow-the-regularised-leader."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(z, n):
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    for turn in range(passes):
        for i in np.random.default_rng(turn).permutation(len(vectors)):
            buckets, x = vectors[i]
            zi, ni = z[buckets], n[buckets]
            w = weights(zi, ni)
            error = _softmax(x @ w)
            error[labels[i]] -= 1
            g = x[:, None] * error
            grown = ni + g * g
            z[buckets] = zi + g - (np.sqrt(grown) - np.sqrt(ni)) / alpha * w
            n[buckets] = grown
    return weights(z, n)


def calibrate(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on rows that training did not see."""
    tried = np.geomspace(0.05, 5, 60)
    loss = [-np.log(np.maximum(_softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def train(rows: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 1500) -> LanguageModel:
    """A model of the languages named in ``lang``, learned from the rows that have text and a language.

    Document frequencies cover all rows; weights and temperature come from about
    ``per_language`` rows of each language. Without rows the model knows no language.
    """
    rows = rows.select(key, text, lang).where(F.col(text).isNotNull() & F.col(lang).isNotNull())

    def frequencies(batches):
        seen = np.zeros(BUCKETS + 1, np.int64)
        for batch in in_pieces(batches, text):
            for value in column_texts(batch, text):
                if (found := ngram_counts(value)) is not None:
                    seen[found[0]] += 1
                    seen[-1] += 1
        hit = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(hit.astype(np.int32)), pa.array(seen[hit])], ["bucket", "docs"])

    # one row for each bucket comes back, however many documents there are
    counted = rows.select(text).mapInArrow(frequencies, "bucket int, docs bigint").groupBy("bucket").agg(F.sum("docs")).collect()
    seen = np.zeros(BUCKETS + 1)
    for bucket, docs in counted:
        seen[bucket] = docs
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1

    model = LanguageModel([], idf, np.zeros((BUCKETS, 0)))
    sample = [(k, r[text], model.vector(r[text])) for r in
              sample_per_class(rows, key, lang, per_language).select(text, lang).toLocalIterator() for k in [r[lang]]]
    sample = sorted((x for x in sample if x[2] is not None), key=lambda x: x[:2])
    if not sample:
        return model
    model.labels = sorted({k for k, *_ in sample})
    labels = np.array([model.labels.index(k) for k, *_ in sample])
    vectors = [v for *_, v in sample]
    aside = np.arange(len(vectors)) % 5 == 4
    model.weights = train_ftrl([v for v, out in zip(vectors, aside) if not out], labels[~aside], len(model.labels))
    if aside.any():
        logits = np.stack([x @ model.weights[b] for (b, x), out in zip(vectors, aside) if out])
        model.temperature = calibrate(logits, labels[aside])
    return model


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text", *carried: str) -> DataFrame:
    """``(key, carried..., lang_pred, score)``: the likeliest language of each whole text and its probability.

    A NULL text, and one without a letter, gives ``und`` with score 0. Repeated rows repeat
    their results; columns other than those named are ignored.
    """
    def run(batches):
        for batch in in_pieces(batches, text):
            names, scores = model.predict(column_texts(batch, text))
            kept = [batch.column(c) for c in (key, *carried)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(names, pa.string()), pa.array(scores)],
                                             [key, *carried, "lang_pred", "score"])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in (key, *carried))
    return docs.select(key, text, *carried).mapInArrow(run, f"{kinds}, {SCHEMA}")


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text", least_score: float = 0.4) -> DataFrame:
    """The rows whose language is known with at least ``least_score``, with all their columns."""
    def mask(batch):
        names, scores = model.predict(column_texts(batch, text))
        return (np.array(names, object) != UNKNOWN) & (scores >= least_score)

    return keep_rows(docs, mask, text)
