"""Near-duplicates, mixing, language-model scores, page text and token counts on small made-up rows."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from martkit.llm import components, hidden_markov, html_text, mixing, simhash, token_counts
from tests.llm.conftest import invented

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_fingerprint(text, size=3):
    words = WORD.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes) and hashes)


def plain_groups(fps, most):
    root = list(range(len(fps)))
    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= most and root[i] != root[j]:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_near_duplicates_equal_brute_force(spark, odd_rows):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["Ab", "cd", "éf", "gh", "ij"]) for _ in range(rng.randint(0, 12))) for _ in range(150)]
    long = invented("en", 3, 400).split()
    texts += [" ".join(long[:i] + ["new"] + long[i:]) for i in range(0, 400, 20)] + [t for _, t in odd_rows]
    rows = [(i * 3 % 1000, t, "x") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp string")).collect()}
    fps = [plain_fingerprint(t) for _, t, _ in rows]
    root = plain_groups(fps, 3)
    least = {}
    for (key, *_), r in zip(rows, root):
        least[r] = min(key, least.get(r, key))
    assert all(found[key].fp % 2**64 == fp and found[key].component_id == least[r] for (key, *_), fp, r in zip(rows, fps, root))


@pytest.mark.parametrize("spread", [2, 6, 64])
def test_index_links_what_brute_force_links(spread):
    rng = np.random.default_rng(spread)
    base = rng.integers(0, 1 << 63, 4, dtype=np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 64, (600, spread), dtype=np.uint64))
    fps = np.unique(base[rng.integers(0, 4, 600)] ^ np.bitwise_xor.reduce(flips, axis=1))
    fps = fps[np.argsort(simhash.gray_rank(fps))]
    assert simhash.link_sorted(fps, np.array([0, len(fps)]), 3).tolist() == plain_groups(fps.tolist(), 3)


def test_one_document_of_each_group_stays(spark):
    text = invented("de", 2, 80)
    rows = [(3, text, "b"), (1, text, "a"), (1, text, "a"), (9, invented("fr", 1, 80), "c"), (None, "alone here now", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(kept.collect(), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_keys_do_not_decide_what_is_a_copy(spark):
    texts = [invented(lang, i, 60) for i, lang in enumerate(["en", "de", "fr", "en", "de"])]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[2]), (7, texts[2]), (5, texts[3]), (5, texts[4]), (5, texts[4])]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (5, texts[3]), (5, texts[4])]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)


def test_long_chains_are_one_group(spark, tmp_path):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)]
    found = dict(map(tuple, components.connected_groups(spark.createDataFrame(links, "a long, b long"), str(tmp_path / "g")).collect()))
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_mixing_targets_and_repeats(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None, "é"]), "w " * rng.randint(1, 40)) for i in range(3000)] + [(5000, "tiny", "w w"), (5001, "none", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = {r.doc_id: r for r in mixing.mix(docs).collect()}
    assert len(found) == len(rows) and found == {r.doc_id: r for r in mixing.mix(docs).collect()}
    size, order = Counter(), sorted({s for _, s, _ in rows if s is not None}) + [None]
    for _, s, t in rows:
        size[s] += len((t or "").split())
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(size.values()))
    while True:  # share by weight, fix those above their limit, share the rest again
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * size[s]}
        if not over:
            break
        target |= {s: 3.0 * size[s] for s in over}
        left, free = left - sum(3.0 * size[s] for s in over), free - over
    target |= share
    taken = Counter()
    for key, s, t in rows:
        r = found[key]
        assert r.size == len((t or "").split()) and r.source_size == size[s] and math.isclose(r.target, target[s], abs_tol=1e-6)
        assert r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0)
        taken[s] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 20 for s in order)
    copies = Counter(r.doc_id for r in mixing.mixed_documents(docs).collect())
    assert all(copies[k] == r.taken // r.size for k, r in found.items() if r.size)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_columns_named_like_helpers_stay(spark):
    rows = [(i, "ab"[i % 2], invented("en", i, 20 + i), i, i, i, i) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, mix_rate int, mix_seed int, Mix_source int, own_hash int")
    for kept in (mixing.mixed_documents(docs), simhash.keep_one_of_each(docs)):
        assert kept.columns == docs.columns and set(map(tuple, kept.collect())) <= set(rows)


def test_likelihood_is_exact_and_base_scores_are_smoothed_counts(spark, odd_rows):
    rows = [(i, invented(lang, i, 20), i % 10 == 0) for i, lang in enumerate(["en", "de"] * 40)] + [(1000 + i, t, True) for i, (_, t) in enumerate(odd_rows)]
    found = {r.doc_id: r for r in hidden_markov.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), states=3).collect()}
    counts = Counter(w for _, t, out in rows if not out for w in WORD.findall((t or "").translate(LOWER)) + ["\n"])
    total, below = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    for key, text, _ in rows:
        words, r = WORD.findall((text or "").translate(LOWER)) + ["\n"], found[key]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.1) / below) for w in words), rel_tol=1e-9, abs_tol=1e-9)
        assert r.score < 0 and math.isfinite(r.score)


def test_forward_recursion_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(1)
    model = hidden_markov.MarkovModel(*(x / x.sum(-1, keepdims=True) for x in (rng.random(2), rng.random((2, 2)))), rng.random((4, 2)))
    texts = [np.array(x, np.uint16) for x in ([3], [0, 1, 2, 3], [2, 2, 3])]
    def by_paths(codes):
        total = 0.0
        for path in np.ndindex(*[2] * len(codes)):
            p = model.start[path[0]] * model.emit[codes[0], path[0]]
            for a, b, c in zip(path, path[1:], codes[1:]):
                p *= model.move[a, b] * model.emit[c, b]
            total += p
        return math.log10(total)
    scores, counts = model.run([t.tobytes() for t in texts], True)
    assert np.allclose(scores, [by_paths(t) for t in texts])
    assert np.isclose(counts[:2].sum(), 3) and np.isclose(counts[2:6].sum(), 5) and np.isclose(counts[6:].sum(), 8)


# a page made up for the test
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies, yes</div>
<main><article><h1>Head &amp; line</h1><p>First <b>part</b>,
 with   commas, and <a href=x>a link</a>.<p>Unclosed<br>second<ul><li>one<li>two</ul><script>var x="</p>";</script><form>Sign up</form></article>
<section id="comments"><p>Great article, really, I liked it, thanks</p></section></main><aside>More</aside><footer>&copy; us</footer></body></html>"""


def test_main_text_of_a_page():
    assert html_text.main_text(PAGE) == "Head & line\n\nFirst part, with commas, and a link.\n\nUnclosed second\n\none\n\ntwo"
    assert html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""
    assert html_text.main_text("just text") == "just text"


@pytest.mark.parametrize("around", ["<article>{}</article>", "<main><div>{}</div></main>", "<div><div>{}</div></div>", "{}"])
def test_all_sections_of_a_text_are_kept(around):
    # made-up prose
    long, short = invented("en", 1, 40).replace(" ", ", ", 3), invented("en", 2, 15)
    sections = ["<p>" + long + "</p>"] * 10, ["<h3>Heading</h3>", f"<p>{short}</p>"], ["<ul><li>one</li><li>two</li></ul>"], ["<table><tr><td>cell</td></tr></table>"]
    body = "".join(f"<section>{''.join(x)}</section>" for x in sections) + "<h3>End</h3><ol><li>three</li></ol>"
    page = f"<body><nav>Menu</nav><div><a href=/a>first link</a> <a href=/b>second link</a></div>{around.format(body)}<footer>us</footer></body>"
    assert html_text.main_text(page).split("\n\n") == [long] * 10 + ["Heading", short, "one", "two", "cell", "End", "three"]


def test_a_headline_above_the_article_is_kept():
    assert html_text.main_text("<div><h1>Head</h1><article><p>Some text, here.</p></article></div>") == "Head\n\nSome text, here."


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar wide", "with-comments", "page has_banner", "sidebar-right", "widget-content"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_layout_names_do_not_drop_the_text(name, tag):
    page = f"""<div class="{name}"><{tag}><p>A longer text, with some words in it.</p></{tag}><div class="left-sidebar">Aside</div>
        <div id="comments-area"><article class="comment-body">Made-up comment</article></div></div><div class="ad-300x250">Buy</div>"""
    assert html_text.main_text(page) == "A longer text, with some words in it."


# made-up sentences for the pages below
LONG, SHORT = "Some longer words, one after another, that make up a whole sentence here. " * 4, "A short text, but the page's own."


def test_an_open_anchor_or_link_does_not_swallow_the_text():
    blocks = [LONG.strip(), "Second, with more words.", "Third, with more words."]
    for anchor in ("<a name=top>", "<a href=/x>"):
        page = f"<div class=a><p>{anchor}</p>" + "".join(f"<div><p>{b}</p></div>" for b in blocks) + "</div>"
        assert html_text.main_text(page).split("\n\n") == blocks


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("name", ["comments", "comments-area", "sidebar"])
def test_long_comments_beside_a_short_text_go(tag, name):
    page = f"<body><{tag}><p>{SHORT}</p></{tag}><div class={name}><div><p>{LONG}</p><p>{LONG}</p></div></div></body>"
    assert html_text.main_text(page) == SHORT


@pytest.mark.parametrize("tag", ["article", "div class=text"])
def test_the_points_decide_what_belongs_to_the_text(tag, monkeypatch):
    end = tag.split()[0]
    page = f"<body><div class=box><p>Win a prize</p></div><div><{tag}><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></{end}></div></body>"
    assert html_text.main_text(page) == "\n\n".join([LONG.strip()] * 3)
    monkeypatch.setattr(html_text, "_value", lambda n: float(n.kind == ("div", "box")))
    assert html_text.main_text(page).startswith("Win a prize")


def test_extraction_of_odd_pages(spark, odd_rows):
    found = html_text.extract(spark.createDataFrame(odd_rows, "page_id long, html string")).collect()
    assert len(found) == len(odd_rows) and all(r.n_chars == len(r.text) for r in found)
    assert [r.text for r in found if r.page_id == 1] == [""]


@pytest.fixture(scope="module")
def encoder():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken")) as ranks:
        return token_counts.Encoder(ranks)


def test_section_tokens_add_up_to_the_whole(spark, encoder, odd_rows):
    rows = [(i, t, "Title é") for i, (_, t) in enumerate(odd_rows)] + [(50, "a\n\n\n\nb  \n c日本\n", None)]
    found = token_counts.section_tokens(spark.createDataFrame(rows, "doc_id long, text string, title string"), encoder, fields=("title", "text")).collect()
    for key, text, title in rows:
        own, whole = [r for r in found if r.doc_id == key], f"{title or ''}\n{text or ''}"
        assert sum(r.n_tokens for r in own) == len(encoder.spans(whole)[0]) and sum(r.n_chars for r in own) == len(whole)
        assert len(own) == whole.count("\n") + 1 and all(0 <= r.n_shared <= r.n_tokens for r in own)


@pytest.mark.parametrize("blank", [" ", "\n", " \t"])
def test_very_long_blanks_are_encoded_like_short_ones(encoder, blank, monkeypatch):
    whole = [f"Some words{blank * 600}and more, {blank * 700}", f"{blank * 500}one", blank * 501]
    expected = [encoder.spans(text) for text in whole]
    monkeypatch.setattr(token_counts, "LONG_BLANK", re.compile(r"\s{400,}"))
    assert all(np.array_equal(a, b) for text, spans in zip(whole, expected) for a, b in zip(encoder.spans(text), spans))
    monkeypatch.undo()
    assert encoder.spans(blank * 1_000_000 + "x")[1][-1] == len(blank) * 1_000_000 + 1


def test_crossing_tokens_go_where_most_of_them_lies():
    tokens, shared = token_counts.share_out(np.array([0, 2, 6]), np.array([2, 6, 8]), np.array([0, 3, 5, 5, 8]))
    assert tokens.tolist() == [1, 1, 0, 1] and shared.tolist() == [0, 1, 0, 0]


def test_deeply_nested_pages_are_read_in_full():
    # a made-up page whose blocks are never closed
    page = "<article><p>First words, and more.</p>" + "<div></i></section>" * 30_000 + "<p>Last words, and more.</p>"
    assert html_text.main_text(page).startswith("First words, and more.")
