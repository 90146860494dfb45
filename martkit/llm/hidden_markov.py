"""Language-model scores from a hidden Markov model over the words of a text.

A latent state (in practice a language or a register) emits each word and then moves on.
Vocabularies grow with the corpus, so emissions are tied: a state emits a word class, and
the class emits the word with a probability from the corpus counts. Frequent words are
classes of their own; the others share a class with words of the same ending.

* Words are counted over all learning rows. They are kept as 64-bit hashes.
* Encoded texts (two bytes for each word) are stored once; all later passes read them.
* Baum-Welch starts on a small sample and then runs over all learning rows: each task
  sums expected counts, which are added up by parameter before they reach the driver.
* The scaled forward recursion gives the exact likelihood of every text.
* Counts of frequent words are sent to tasks; their number is bounded by ``1 / share``.
  The counts of all other words meet their occurrences in a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.text import batch_words, hashed_below, in_pieces
from martkit.session import new_work_dir

ENDINGS = 1024


def _hashed(flat: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the distinct words of a batch their hash and ending class, and for each word its place among them."""
    coded = flat.dictionary_encode()
    distinct, digest = coded.dictionary.to_pylist(), xxhash.xxh64_intdigest
    words = np.fromiter((digest(w) for w in distinct), np.uint64, len(distinct)).view(np.int64)
    endings = np.fromiter((digest(w[-3:]) % ENDINGS for w in distinct), np.int64, len(distinct))
    return words, endings, coded.indices.to_numpy()


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """``(word, ending, n)``: how often each word, by its hash, occurs in all texts."""
    def run(batches):
        for batch in in_pieces(batches, text):
            words, endings, place = _hashed(batch_words(batch.column(text))[1])
            if len(words):
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(endings.astype(np.int32)),
                                                  pa.array(np.bincount(place, minlength=len(words)))], ["word", "ending", "n"])

    return docs.select(text).mapInArrow(run, "word bigint, ending int, n bigint").groupBy("word").agg(
        F.min("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent words in order of their hash, with counts and classes, and what is known of each class."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    spread: np.ndarray  # of each class, log10 of the smoothed number of its words; 0 for classes of one word
    ends: int
    tokens: int
    distinct: int

    @property
    def end(self) -> int:
        return len(self.spread) - 1

    def encode(self, batch: pa.RecordBatch, text: str) -> list[pa.Array]:
        """Classes with the end mark, number of tokens and known tokens, log10 counts (all; inside shared classes), rare words."""
        starts, flat = batch_words(batch.column(text))
        words, endings, place = _hashed(flat)
        at = np.minimum(np.searchsorted(self.words, words), max(0, len(self.words) - 1))
        common = self.words[at] == words if len(self.words) else np.zeros(len(words), bool)
        count = np.where(common, self.counts[at] if len(self.words) else 0, 0)
        kind = np.where(common, self.classes[at] if len(self.words) else 0, endings)
        logs = np.where(common, np.log10(count + 0.1), 0.0)
        shared = np.where(kind < ENDINGS, logs - self.spread[kind], 0.0)

        def per_text(values, dtype):
            total = np.concatenate([[0], np.cumsum(values[place], dtype=dtype)])
            return total[starts[1:]] - total[starts[:-1]]

        n = np.diff(starts)
        codes = np.insert(kind[place].astype(np.uint16), starts[1:], self.end)
        rare = ~common[place]
        before = np.concatenate([[0], np.cumsum(rare)])[starts]
        known = per_text(common, np.int64) + (self.ends > 0)
        binary = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(((starts + np.arange(len(starts))) * 2).astype(np.int32)),
                                                             pa.py_buffer(codes)])
        return [binary, pa.array(n + 1), pa.array(known), pa.array(per_text(logs, float) + np.log10(self.ends + 0.1)),
                pa.array(per_text(shared, float)),
                pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), pa.array(words[place[rare]]))]


def build_vocabulary(counts: DataFrame, texts: int, own_classes: int, share: float) -> Vocabulary:
    """Collects words that make up at least ``share`` of all tokens and sums the rest by ending."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = sorted(map(tuple, counts.where(F.col("n") >= max(2.0, tokens * share)).collect()))
    words, endings, n = (np.array([r[i] for r in common], np.int64) for i in range(3))
    classes = endings.copy()
    own = np.lexsort((words, -n))[:own_classes]
    classes[own] = ENDINGS + np.arange(len(own))
    total, kinds = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for ending, of_n, of_words in counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
        total[ending], kinds[ending] = of_n, of_words
    np.subtract.at(total, endings[own], n[own])
    np.subtract.at(kinds, endings[own], 1)
    spread = np.concatenate([np.log10(total + 0.1 * (kinds + 1)), np.zeros(len(own) + 1)])
    return Vocabulary(words, n, classes, spread, texts, int(tokens) + texts, distinct + (texts > 0))


@dataclass
class MarkovModel:
    start: np.ndarray  # of states
    move: np.ndarray  # from state to state
    emit: np.ndarray  # of classes, one row for each class

    @classmethod
    def initial(cls, states: int, weights: np.ndarray) -> MarkovModel:
        """States that differ by random emphasis on classes and like to stay."""
        noise = np.random.default_rng(5).gamma(0.5, 1, (len(weights), states)) + 0.1
        emit = weights[:, None] * noise
        move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(0))

    @classmethod
    def from_counts(cls, counts: np.ndarray, states: int, weights: np.ndarray, prior: float = 50.0) -> MarkovModel:
        """The likeliest parameters; ``prior`` expected words of each state are drawn from the overall class shares."""
        start, move, emit = np.split(counts, [states, states + states * states])
        emit = emit.reshape(-1, states) + prior * weights[:, None]
        move = move.reshape(states, states) + 0.1
        return cls((start + 0.1) / (start + 0.1).sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    def run(self, texts: list[bytes], learn: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """log10 likelihood of each encoded text and, if asked for, the expected counts of all parameters.

        All texts advance together, the longest first, so each step is one matrix product.
        """
        sizes = np.array([len(t) // 2 for t in texts])
        order = np.argsort(-sizes, kind="stable")
        sizes, flat = sizes[order], np.frombuffer(b"".join(texts[i] for i in order), np.uint16)
        first, states = np.concatenate([[0], np.cumsum(sizes)[:-1]]), len(self.start)
        active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")  # texts longer than each step
        seen, scales, alphas = [], [], []
        total, alpha = np.zeros(len(texts)), None
        for t, m in enumerate(active):
            codes = flat[first[:m] + t]
            alpha = (self.start if alpha is None else alpha[:m] @ self.move) * self.emit[codes]
            scale = alpha.sum(1)
            alpha /= scale[:, None]
            total[:m] += np.log10(scale)
            if learn:
                seen.append(codes)
                scales.append(scale)
                alphas.append(alpha)
        out = np.empty(len(texts))
        out[order] = total
        if not learn:
            return out, None
        moves, beta = np.zeros((states, states)), np.zeros((0, states))
        for t in range(len(active) - 1, -1, -1):
            ahead = np.ones((active[t], states))
            if len(beta):
                ahead[:len(beta)] = beta @ self.move.T
                moves += alphas[t][:len(beta)].T @ beta
            alphas[t] *= ahead  # now the probability of each state at this step
            beta = ahead * self.emit[seen[t]] / scales[t][:, None]
        codes, state = np.concatenate(seen), np.concatenate(alphas)
        emits = np.stack([np.bincount(codes, state[:, k], len(self.emit)) for k in range(states)], axis=1)
        return out, np.concatenate([alphas[0].sum(0), (moves * self.move).ravel(), emits.ravel()])


def _chunks(codes: list[bytes], most_tokens: int = 400_000):
    """Runs of texts of similar length with a bounded number of words in all, or single texts."""
    part, size = [], 0
    for i in sorted(range(len(codes)), key=lambda i: -len(codes[i])):
        if part and size + len(codes[i]) // 2 > most_tokens:
            yield part
            part, size = [], 0
        part.append(i)
        size += len(codes[i]) // 2
    if part:
        yield part


def train(encoded: DataFrame, vocabulary: Vocabulary, states: int, sample_texts: int, sample_rounds: int, rounds: int) -> MarkovModel:
    """Baum-Welch over a sample of the encoded learning rows, then over all of them."""
    learning = encoded.where("not held_out")
    n = max(1, vocabulary.ends)
    sample = sorted(bytes(r[0]) for r in learning.where(hashed_below(F.col("row"), min(1.0, sample_texts / n), "hmm")).select("codes").collect())
    weights = np.bincount(np.frombuffer(b"".join(sample), np.uint16), minlength=len(vocabulary.spread)) + 0.1
    weights = weights / weights.sum()
    model = MarkovModel.initial(states, weights)
    for _ in range(sample_rounds if sample else 0):
        counts = sum(model.run([sample[i] for i in part], True)[1] for part in _chunks(sample))
        model = MarkovModel.from_counts(counts, states, weights)

    def expect(model):
        def run(batches):
            counts = 0.0
            for batch in batches:
                codes = batch.column("codes").to_pylist()
                for part in _chunks(codes):
                    counts = counts + model.run([codes[i] for i in part], True)[1]
            if np.ndim(counts):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts), dtype=np.int32)), pa.array(counts)], ["at", "v"])
        return run

    for _ in range(rounds if sample else 0):
        counts = np.zeros(states + states * states + states * len(weights))
        for at, v in learning.select("codes").mapInArrow(expect(model), "at int, v double").groupBy("at").agg(F.sum("v")).collect():
            counts[at] = v
        emitted = counts[states + states * states:].reshape(-1, states).sum(1) + 0.1
        weights = emitted / emitted.sum()
        model = MarkovModel.from_counts(counts, states, weights)
    return model


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", held_out: str = "held_out", states: int = 8,
                own_classes: int = 3000, share: float = 2.0**-18, sample_texts: int = 600, sample_rounds: int = 15,
                rounds: int = 2) -> DataFrame:
    """``(key, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

    ``score`` is the model's log10 probability of the whole text with its end mark, and
    ``base_score`` that of independent words with add-0.1 smoothing. Rows with ``held_out`` are scored
    but not learned from. NULL texts count as empty: their only token is the end. Repeated
    rows repeat their results.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "hmm")
    learning = docs.where(~F.col(held_out))
    word_counts(learning, text).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    vocabulary = build_vocabulary(counts, learning.count(), own_classes, share)

    def encode(batches):
        for batch in in_pieces(batches, text):
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "key", "held_out")), *vocabulary.encode(batch, text)],
                                             ["row", "key", "held_out", "codes", "n_tokens", "n_common", "logs", "shared", "rare"])

    kind = docs.schema[key].dataType.simpleString()
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(held_out).alias("held_out"), text)
    numbered.mapInArrow(encode, f"row bigint, key {kind}, held_out boolean, codes binary, n_tokens bigint, n_common bigint, "
                                "logs double, shared double, rare array<bigint>").write.parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")
    model = train(encoded, vocabulary, states, sample_texts, sample_rounds, rounds)

    def likelihood(batches):
        for batch in batches:
            codes, out = batch.column("codes").to_pylist(), np.zeros(batch.num_rows)
            for part in _chunks(codes):
                out[part] = model.run([codes[i] for i in part])[0]
            kept = [c for c in batch.schema.names if c != "codes"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(out)], [*kept, "path"])

    paths = encoded.drop("rare").select("row", "key", "held_out", "codes", "n_tokens", "n_common", "logs", "shared").mapInArrow(
        likelihood, f"row bigint, key {kind}, held_out boolean, n_tokens bigint, n_common bigint, logs double, shared double, path double")
    rare = encoded.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_logs"), F.count("n").alias("n_rare"))
    more = F.coalesce("rare_logs", F.lit(0.0))
    floor = float(np.log10(vocabulary.tokens + 0.1 * (vocabulary.distinct + 1)))
    return paths.join(rare, "row", "left").select(
        F.col("key").alias(key), "held_out", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), (F.col("logs") + more - F.col("n_tokens") * floor).alias("base_score"),
        (F.col("path") + F.col("shared") + more).alias("score"))
