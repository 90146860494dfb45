"""Chat repair, weighted fingerprints and whitening on small made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm import chat_repair, weighted_sampling, whitening
from tests.llm.conftest import invented

MAY_FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns):
    """Cost and edits by trying all edits turn by turn, keeping the best way to each last role."""
    def insert(best):
        for _ in range(4):
            for last, (cost, edits) in list(best.items()):
                for role in MAY_FOLLOW[last].replace("s", ""):
                    best[role] = min(best.get(role, (1 << 30, "")), (cost + 2, edits + "I"))
        return best

    best = insert({"": (0, "")})
    for initial, must_go, cut in turns:
        after = {last: (cost + 3, edits + "D") for last, (cost, edits) in best.items()}
        for last, (cost, edits) in best.items():
            for role in "" if must_go else MAY_FOLLOW[last]:
                ways = [(cost + cut, edits + "K")] * (role == initial) + [(cost + 2 + cut, edits + "R")] * (role != "s")
                after[role] = min([after.get(role, (1 << 30, "")), *ways])
        best = insert(after)
    return min(best[last] for last in ("", "a") if last in best)


def test_cheapest_edits_equal_exhaustive_search():
    rng = random.Random(5)
    for size in [*range(8)] * 200 + [300]:
        turns = tuple((rng.choice("suau?"), rng.random() < .2, rng.random() < .2) for _ in range(size))
        assert chat_repair.cheapest_edits(turns) == plain_repair(turns)


def test_odd_chats_are_repaired(spark):
    # made-up chats: one sound, one without turns, one with missing values and ties
    rows = [(1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello?", "x"), (1, 2, "assistant", "Hello!", "x"), (2, None, None, None, "x"),
            (None, 4, "user", "Who", "x"), (None, None, "tool", "a b.", None), (None, 7, "assistant", " \n", None), (None, 7, None, "I.", None)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: r for r in chat_repair.repair_chats(chats).collect()}
    assert (found[1].audit, found[1].cost, [t.role for t in found[1].repaired]) == ("KKK", 0, ["system", "user", "assistant"])
    assert tuple(found[2])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    odd = found[None]
    assert (odd.gaps, odd.blank, odd.duplicate, odd.truncated) == (2, 1, 0, 1) and len(odd.audit.replace("I", "")) == 4
    assert [t.role for t in odd.repaired] == ["user", "assistant"] * (len(odd.repaired) // 2)
    assert chat_repair.repair_chats(chats.limit(0)).count() == 0


def test_likeness_is_the_generalised_jaccard_similarity(spark, odd_rows):
    base = [invented("en", i, 60) for i in range(6)]
    texts = base + [base[0] + " the the the of", " ".join(base[1].split()[:30]), base[2] + " " + base[3]]
    rows = list(enumerate(texts)) + [(100 + i, t) for i, (_, t) in enumerate(odd_rows)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("term", F.lit("clash"))
    prints = {r.doc_id: r.fingerprint for r in weighted_sampling.fingerprint(docs, ["doc_id"], samples=512).collect()}
    assert len(prints) == len(rows) and len({len(p) for p in prints.values()}) == 1
    assert prints[100] == prints[101] == prints[102] and prints[104] == prints[105] != prints[103]
    pairs = spark.createDataFrame([(i, j, prints[i], prints[j]) for i in range(len(texts)) for j in range(i)], "i int, j int, a string, b string")
    for r in pairs.select("i", "j", weighted_sampling.likeness(F.col("a"), F.col("b")).alias("near")).collect():
        a, b = Counter(texts[r.i].split()), Counter(texts[r.j].split())
        assert r.near == pytest.approx((a & b).total() / (a | b).total(), abs=0.1)
    assert weighted_sampling.fingerprint(docs.limit(0), ["doc_id"]).count() == 0


@pytest.mark.parametrize("values", [range(1, 31), [5] * 10 + [1] * 20, [3] * 30, [1] + [0] * 29, np.logspace(0, -12, 30)])
def test_divide_and_conquer_finds_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(30, 30)))[0]
    matrix = turn @ np.diag(np.asarray(values, float)) @ turn.T
    found, vectors = whitening.eigenvectors(matrix)
    size = np.linalg.norm(matrix)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * size, rtol=0)
    assert np.linalg.norm(matrix @ vectors - vectors * found) < 1e-12 * size
    assert np.allclose(vectors.T @ vectors, np.eye(30), atol=1e-12)


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 6)) + 1000).tolist()  # one direction has no variance
    odd = [None, [], [1.0], [float("nan")] * 6, [1.0, None, 2.0, 3.0, 4.0, 5.0], [float("inf")] * 6, vectors[0]]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors + odd)], "vec_id long, v array<double>")
    kept = whitening.usable(rows, "v")
    model = whitening.fit(kept, "v", 32)
    done = whitening.whiten(kept, model, "v")
    found = np.array([r.whitened for r in done.collect()])
    assert found.shape == (301, 5) and np.allclose(np.cov(found.T, bias=True), np.eye(5), atol=1e-9)
    assert whitening.identity_error(done, model) < 1e-9 and model.values.sum() == pytest.approx(model.total)
    empty = whitening.usable(rows.limit(0), "v")
    assert whitening.whiten(empty, whitening.fit(empty, "v", 32), "v").count() == 0
