"""Language, quality, URL, decontamination and rule operators on small made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martkit.llm import decontaminate, language_id, ngram_ratio, quality_model, url_rules
from tests.llm.conftest import invented


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, invented(lang, i), lang, "x") for i, lang in enumerate(["en", "de", "fr"] * 40)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_languages_are_told_apart_on_unseen_rows(labelled):
    model = language_id.train(labelled.where("doc_id < 90"))
    found = language_id.identify(labelled.where("doc_id >= 90"), model, "doc_id", "text", "lang").collect()
    assert len(found) == 30 and all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in found)


def test_language_of_odd_rows(spark, labelled, odd_rows):
    docs = spark.createDataFrame(odd_rows, "doc_id long, text string")
    model = language_id.train(labelled)
    found = language_id.identify(docs, model).collect()
    assert len(found) == len(odd_rows)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {1, 2, 3, 4}
    assert all(r.score == 0 for r in found if r.lang_pred == "und")
    assert {r.doc_id for r in language_id.keep_identified(docs, model, least_score=0.0).collect()} == {5, 6, None}
    unlearned = language_id.train(labelled.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, unlearned).collect()} == {"und"}


@pytest.mark.parametrize("text, letter", [("\U0001f600\U0001f600 12", False), ("\U00020000", True), ("\U0010ffff \U000e0041", False), ("12 é", True)])
def test_letters_beyond_the_first_plane(text, letter):
    assert (language_id.ngram_counts(text) is not None) == letter


def test_quality_follows_the_labels_and_handles_odd_rows(spark, odd_rows):
    rows = [(i, invented("en", i) if i % 2 else " ".join(w + "&&&" for w in invented("en", i).split())) for i in range(200)]
    docs = spark.createDataFrame(rows + [(1000 + i, t) for i, (_, t) in enumerate(odd_rows)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)] + [(150, None), (99999, 1)], "doc_id long, quality int")
    model = quality_model.train(docs, labels)
    scores = {r.doc_id: r.score for r in quality_model.score(docs, model).collect()}
    assert len(scores) == docs.count()
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(150, 200))
    assert scores[1000] == scores[1001] == scores[1002]
    empty = quality_model.train(docs, labels.limit(0))
    assert {round(r.score, 6) for r in quality_model.score(docs, empty).collect()} == {0.5}


def test_trees_follow_their_flat_arrays():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 3))
    model = quality_model.grow(x, (x[:, 0] * x[:, 1] > 0).astype(float), trees=20)
    def walk(row):
        total = model.base
        for feature, split, value in zip(model.feature, model.split, model.value):
            node = 0
            for _ in range(model.depth):
                node = 2 * node + (2 if row[feature[node]] > split[node] else 1)
            total += value[node]
        return 1 / (1 + np.exp(-total))
    assert np.allclose(model.predict(x), [walk(r) for r in x])
    assert ((model.predict(x) > 0.5) == (x[:, 0] * x[:, 1] > 0)).mean() > 0.9


def edit_distance_to_passage(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return min(row)


def test_edits_to_best_passage_equals_dynamic_programming():
    rng = random.Random(3)
    for _ in range(60):
        item, text = ("".join(rng.choice("abc ") for _ in range(rng.randint(1, n))) for n in (20, 60))
        assert decontaminate.edits_to_best_passage(item, text, 99)[0] == edit_distance_to_passage(item, text)


def test_benchmark_passages_with_and_without_edits(spark, odd_rows):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9)))
    items = [(i, " ".join(word() for _ in range(25))) for i in range(40)]
    filler = lambda: " ".join(word() for _ in range(60))
    def edited(text):
        return "".join("" if rng.random() < 0.02 else c + ("x" if rng.random() < 0.02 else "") for c in text)
    docs = [(100 + i, f"{filler()}\n{t.upper()} {filler()}") for i, t in items] + [(200 + i, f"{filler()} {edited(t)}") for i, t in items]
    docs += [(300 + i, filler()) for i in range(40)] + odd_rows
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items + [(90, None), (91, ""), (92, "ab")], "item_id long, text string")
    found = decontaminate.benchmark_passages(frame, bench, items_per_block=15).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert {(100 + i, i) for i in range(40)} <= pairs and all(r.edits == 0 for r in found if r.doc_id < 200)
    assert len(pairs & {(200 + i, i) for i in range(40)}) >= 38
    assert all(r.doc_id % 100 == r.item_id for r in found) and not any(r.doc_id >= 300 for r in found)
    kept = decontaminate.without_passages(frame, bench)
    assert kept.columns == frame.columns and kept.count() == len(docs) - len({d for d, _ in pairs})
    assert decontaminate.benchmark_passages(frame, bench.limit(0)).count() == 0


@pytest.mark.parametrize("words, rate", [(5, 0.2), (9, 0.2), (15, 0.1), (15, 0.15), (15, 0.2), (40, 0.2)])
def test_edited_passages_are_found_as_often_as_promised(words, rate):
    rng = random.Random(words)
    items = [(i, " ".join(invented("en", 50 * i + rng.randint(0, 49), 60).split()[i % 20:][:words]) + f" {rng.randint(1000, 9999)} word{i}") for i in range(60)]
    def edited(text):
        chars = list(text)
        for at in rng.sample(range(len(chars)), int(len(chars) * rate)):
            chars[at] = rng.choice(["", chars[at] + rng.choice("aeiou"), rng.choice("bcdfg")])
        return "".join(chars)
    texts = [f"{invented('de', i)} {edited(t)} {invented('fr', i)}" for i, t in items]
    def contained(doc, item):
        plain = items[item][1].lower()
        return decontaminate.edits_to_best_passage(plain, texts[doc].lower(), 0)[0] <= int(len(plain) * 0.2)
    assert all(contained(i, i) for i in range(60))
    found = {(d, i) for d, i, *_ in decontaminate.ItemIndex(items, 0.2).matches(pa.array(texts))}
    assert all(contained(*pair) for pair in found) and len(found & {(i, i) for i in range(60)}) >= 57


def test_short_items_are_found_between_word_boundaries(spark):
    items = spark.createDataFrame([(1, "What is pi?"), (2, " Élan vital "), (3, "cat"), (4, " "), (5, None)], "item_id long, text string")
    texts = ["So: what is PI? Ask.", "what is pi", "«élan\tvital»", "élan vitalé", "concatenate, cats", "a cat", "cat", "", None, "ca", "t"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.benchmark_passages(docs, items).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 0, 11), (1, 1, 1, 11), (2, 2, 0, 10), (3, 2, 1, 10), (5, 3, 0, 3), (6, 3, 0, 3)]


@pytest.mark.parametrize("first, last", [(0x4E00, 0x9FFF), (0x3041, 0x3096), (0x0E01, 0x0E2E), (0x20000, 0x2A6DF)])
def test_passages_in_scripts_without_blanks_are_found(first, last):
    rng = random.Random(first)
    # made-up characters in a row, not real sentences
    text = lambda n: "".join(chr(rng.randint(first, last)) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([8, 15, 30, 60, 150] * 6)]
    docs = pa.array([text(100) + t + text(100) for _, t in items] + [text(300)])
    found = decontaminate.ItemIndex(items, 0.2).matches(docs)
    assert [x[:3] for x in found] == [(i, i, 0) for i in range(30)]


def test_rule_counts_equal_a_plain_count_and_junk_is_rejected(spark, odd_rows):
    rng = random.Random(6)
    good = [(i, "\n".join(" ".join(rng.choice("abcdefgh") + rng.choice("xyz") * rng.randint(1, 3) for _ in range(30)) for _ in range(3))) for i in range(60)]
    junk = [(100 + i, t.replace(" ", "%%% ")) for i, t in good[:20]]
    repeated = [(200, "one two three four\n" * 30), (201, "a b c a b c a b c x")]
    rows = good + junk + repeated + [(300 + i, t) for i, (_, t) in enumerate(odd_rows)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in ngram_ratio.judge(docs, spark.createDataFrame([(i,) for i in range(60)], "doc_id long")).collect()}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = list(zip(words, words[1:], words[2:]))
        often, r = Counter(runs), found[key]
        inside = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(words) < 50 or 2 * len(inside) > len(words))
    assert all(found[i].kept for i in range(60) if not found[i].base_failed)
    assert not any(found[100 + i].kept for i in range(20)) and not found[200].kept


def test_urls_by_listed_and_mined_rules(spark):
    rules = {"com/": "allow", "bad.com/x/": "block"}
    urls = ["http://a.bad.com/x/1", "https://BAD.com/x/2?q", "http://notbad.com/x/1", "http://bad.com/x", "http://bad.com", None, "bad.com/x/", "ftp://e.org/x/1#f"]
    rows = [(i, u) for i, u in enumerate(urls)] + [(100 + i, f"http://h{i}.bad.com/x/{i}") for i in range(50)] + [(200 + i, f"http://h{i}.net/y/{i}") for i in range(50)]
    found = {r.page_id: r for r in url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules, min_support=0.05).collect()}
    assert [found[i].rule for i in range(8)] == ["bad.com/x/", "bad.com/x/", "com/", "com/", None, None, None, None]
    assert [found[i].verdict for i in range(8)][:4] == ["block", "block", "allow", "allow"]
    assert (found[1].host, found[1].path) == ("bad.com", "/x/2") and (found[5].host, found[5].path) == ("", "") == (found[6].host, found[6].path)
    assert found[5].verdict == found[6].verdict == "allow"
    assert found[7].verdict == "block" and found[7].mined == ["path:x"]  # nearly all URLs with this part are blocked
    assert all(found[200 + i].verdict == "allow" for i in range(50))
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_deep_parts_of_a_path_can_make_a_rule(spark):
    rules = {"com/": "allow", "bad.com/": "block"}
    deep = "/a/b/c/d/e/f/g/h"
    urls = [f"http://h{i}.bad.com{deep}/casino/x" for i in range(30)] + [f"http://h{i}.com{deep}/news/x" for i in range(30)]
    urls += [f"http://h.org{deep}/casino/x/{i}" for i in range(9)] + [f"http://h.org{deep}/news/x/{i}" for i in range(9)]
    found = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules, min_support=0.05).collect()
    assert [r.verdict for r in sorted(found)[60:]] == ["block"] * 9 + ["allow"] * 9


def test_every_trusted_document_counts(spark, monkeypatch):
    # made-up words; the ratio is compared with a plain count
    docs = [(i, " ".join(f"w{(i * k) % 7}" for k in range(60))) for i in range(12)]
    frame, trusted = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(i,) for i in range(5)], "doc_id long")
    grams = {i: list(zip(t.split(), [None, *t.split()])) for i, t in docs}
    every, good = Counter(g for x in grams.values() for g in x), Counter(g for i in range(5) for g in grams[i])
    n = 1 << 12
    def ratio(g):
        return math.log((good[g] + 1) / (good.total() + n)) - math.log((every[g] + 1) / (every.total() + n))
    for most in (0, 100):  # joined by shuffle, and sent
        monkeypatch.setattr(ngram_ratio, "SENT_KEYS", most)
        for r in ngram_ratio.judge(frame, trusted, buckets=n).collect():
            expected = sum(map(ratio, grams[r.doc_id])) / 60
            assert math.isclose(r.ratio, expected, rel_tol=1e-9) and r.kept == (not r.base_failed and expected >= -0.2)


def test_a_missed_recall_is_reported():
    with pytest.warns(UserWarning, match="are found in"):
        decontaminate.tables_needed(["some short words, made up"], 0.6, 0.999)


def test_open_urls_do_not_speak_against_a_rule_but_bound_it(spark):
    rules = {"com/": "allow", "com/casino/": "block", "net/es/": "block"}
    urls = [f"http://h{i}.com/casino/{i}" for i in range(40)] + [f"http://h{i}.com/news/{i}" for i in range(40)]
    urls += [f"http://h{i}.org/casino/{i}" for i in range(20)] + [f"http://h{i}.net/es/{i}" for i in range(20)] + [f"http://h{i}.net/de/{i}" for i in range(60)]
    found = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules, min_support=0.05).collect()
    verdicts = {r.page_id: r.verdict for r in found}
    assert all(verdicts[i] == "block" for i in range(80, 100))  # 20 open URLs, 40 blocked ones with the same part
    assert all(verdicts[i] == "allow" for i in range(120, 180))  # the bare ending would match 60 open URLs


def test_mined_rules_match_as_subsets(spark):
    rules = [["host:a", "path:x"], ["path:y"]]
    rows = [(["host:a", "path:x", "top:com"],), (["host:a"],), (["path:y"],), ([],)]
    frame = spark.createDataFrame(rows, "tokens array<string>")
    assert [r[0] for r in frame.select(url_rules.matched_rule(F.col("tokens"), rules)).collect()] == [rules[0], None, rules[1], None]


def test_short_items_are_found_edited_as_well():
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefghijklmnoprstuvwz") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    items, texts = [], []
    for size in range(8, 24):
        for _ in range(6):
            item = " ".join(rng.sample(words, 8))[:size].strip()
            changed = decontaminate._edited(item, int(len(item) * 0.2), rng).strip() or item
            items.append((len(items), item))
            texts.append(" ".join(rng.sample(words, 30)) + f" {changed}. " + " ".join(rng.sample(words, 30)))
    found = {(d, i): e for d, i, e, _ in decontaminate.ItemIndex(items, 0.2).matches(pa.array(texts))}
    assert sum((i, i) in found for i, _ in items) >= 0.95 * len(items)
    for d, text in enumerate(texts[::4]):
        for i, item in items:
            edits = decontaminate.edits_to_best_words(item, text, True, True)
            assert found.get((4 * d, i)) == (edits if edits <= int(len(item) * 0.2) else None)
