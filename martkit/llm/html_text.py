"""Main text of web pages by tree scoring.

Each block of text passes points for its length and its commas to its parent and, halved,
to its grandparent; the share of the text that is link text discounts them. The container with
the most points shows where the text is. If it stands in an article or in the main part of the page, that is
kept in full, whatever sections it is split into. Otherwise the text grows upwards as long as the
parent adds prose: parts of the same kind, or a good share of the points. Siblings stay
if they score well themselves, or are paragraphs or headings with few links. Menus, headers, footers, sidebars,
notices, adverts, forms and reader comments are recognised by their tag, role, class or id and never count.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from martkit.llm.text import column_texts, in_pieces

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
DROPPED = {"aside", "button", "footer", "form", "head", "header", "iframe", "nav", "noscript", "object", "script", "select", "style",
           "svg", "template", "textarea", "title", "dialog", "menu"}
BLOCKS = {"address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
          "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary",
          "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | DROPPED
#: A start tag ends open elements of these kinds, up to the nearest other block.
ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: A class or id that names an element as an aside: ``cookie-notice`` and ``comments-area`` do, ``has-sidebar`` does not.
ASIDE_NAME = re.compile(
    r"(?!(?:has|have|no|not|with|without|hide|show|category|tag)[_-])(?:[^\W_]+[_-]+)*"
    r"(?:ads?|advert[^\W_]*|banner|breadcrumbs?|comments?|commentlist|cookies?|consent|disqus|disclaimer|footer|header|masthead|menu|modal"
    r"|nav(?:bar|igation)?|newsletter|notices?|pagination|popup|promo[^\W_]*|related|replies|respond|share|sharing|sidebar|side-bar|signup|social"
    r"|sponsor[^\W_]*|subscribe|toolbar|widgets?)"
    r"(?:[_-]+(?:area|articles?|bars?|blocks?|body|bottom|box|btns?|buttons?|container|content|form|icons?|inner|items?|left|links?|lists?|posts?"
    r"|primary|right|secondary|section|slot|text|thread|top|unit|wrap|wrapper|[^\W_]*\d[^\W_]*))*", re.I)
ASIDE_ROLE = {"alert", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar", "navigation", "search"}
#: Articles may be reader comments, which their own class tells.
COMMENT_NAME = re.compile(r"comment|repl(?:y|ies)", re.I)
BONUS = {"article": 25.0, "main": 25.0}
#: Share of the best points that makes a sibling, or what a parent adds, part of the text.
PART = 0.2
#: Characters from which a block other than a paragraph counts as prose when asides are told from layout.
SENTENCE = 25
#: Kept when they stand beside the text, such as a headline above it.
PROSE = {"p", "blockquote", "pre", "h1", "h2", "h3", "h4", "h5", "h6"}


class Node:
    __slots__ = ("tag", "kind", "parent", "depth", "dropped", "aside", "points", "prose", "size", "links")

    def __init__(self, tag: str, parent: Node | None, dropped: bool, aside: bool = False, name: str = ""):
        self.tag, self.kind, self.parent, self.dropped, self.aside = tag, (tag, name), parent, dropped, aside
        self.points, self.prose, self.size, self.links = BONUS.get(tag, 0.0), 0.0, 0, 0
        self.depth = parent.depth + 1 if parent else 0


class PageTree(HTMLParser):
    """The block elements of a page, and its text blocks in page order as ``(element, text, link characters)``."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("#page", None, False)
        self.nodes, self.blocks, self.parts, self.linked = [self.root], [], [], 0
        self.link = None  # the element in which a link was opened
        self.open = Counter()  # how many elements of each kind are open
        self.feed(html)
        self.close()
        self.end_block()
        self.drop_asides()

    def drop_asides(self):
        """Drop what its class or id calls an aside.

        Some names belong to the layout around the text. If all prose, or all of it in articles and the main part, stands in
        asides, the outermost one with most of it is taken for layout, until some prose is left.
        """
        main, outer = set(), {}
        for n in self.nodes:
            if id(n.parent) in main or n.tag in BONUS and not n.aside:
                main.add(id(n))
        prose = [(n, len(text) - linked) for n, text, linked in self.blocks if len(text) - linked >= (1 if n.tag == "p" else SENTENCE)]
        prose = prose or [(n, len(text)) for n, text, _ in self.blocks]
        prose = [x for x in prose if id(x[0]) in main] or prose
        while prose:
            for n in self.nodes:  # parents come before their children
                outer[id(n)] = outer.get(id(n.parent)) or (n if n.aside else None)
            held = Counter()
            for n, size in prose:
                held[outer[id(n)]] += size
            if None in held:
                break
            max(held, key=lambda n: (held[n], -n.depth)).aside = False
        for n in self.nodes[1:]:
            n.dropped = n.dropped or n.aside or n.parent.dropped
        self.blocks = [x for x in self.blocks if not x[0].dropped]

    def end_block(self):
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text and not self.at.dropped:
                self.blocks.append((self.at, text, min(self.linked, len(text))))
            self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.link = self.at if any(k == "href" for k, _ in attrs) else None
        elif tag == "br":
            self.parts.append(" ")
        if tag not in BLOCKS:
            return
        self.end_block()
        if self.at.tag == "p":
            self.leave()
        while self.at.tag in ENDS_OPEN.get(tag, ()):
            self.leave()
        if tag in VOID:
            return
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden", "aria-hidden")}
        off = (self.at.dropped or tag in DROPPED or "hidden" in named or named.get("aria-hidden") == "true"
               or named.get("role", "").lower() in ASIDE_ROLE)
        names = [x for k in ("class", "id") for x in named.get(k, "").split() if ASIDE_NAME.fullmatch(x)]
        aside = tag not in ("html", "body", "main") and any(tag != "article" or COMMENT_NAME.search(x) for x in names)
        self.at = Node(tag, self.at, off, aside, named.get("class", ""))
        self.nodes.append(self.at)
        self.open[tag] += 1

    def leave(self):
        if self.link is self.at:  # a link that was never closed ends with the block around it
            self.link = None
        self.open[self.at.tag] -= 1
        self.at = self.at.parent

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag):
        if tag == "a":
            self.link = None
        if tag not in BLOCKS:
            return
        self.end_block()
        if not self.open[tag]:  # an end tag without a start is ignored
            return
        while self.at.tag != tag:
            self.leave()
        self.leave()

    def handle_data(self, data):
        self.parts.append(data)
        self.linked += len(data) if self.link else 0


def score(page: PageTree):
    """Pass the points of all blocks to the elements around them, and add up prose, text and links upwards."""
    for node, text, linked in page.blocks:
        up = node if node.tag in ("#page", "body", "article", "main", "section", "div", "td") else node.parent
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        up.points += points
        if up.parent:
            up.parent.points += points / 2
        node.prose, node.size, node.links = node.prose + points, node.size + len(text), node.links + linked
    for n in reversed(page.nodes[1:]):  # children come after their parents
        n.parent.prose, n.parent.size, n.parent.links = n.parent.prose + n.prose, n.parent.size + n.size, n.parent.links + n.links


def _value(n: Node) -> float:
    return n.points * (1 - n.links / n.size)


def _top(best: Node, children: dict[int, list[Node]]) -> Node:
    """The element that holds the whole text whose best container is ``best``."""
    way = [best]
    while way[-1].parent:
        way.append(way[-1].parent)
    for tag in BONUS:
        if around := [n for n in way if n.tag == tag]:
            return around[-1]
    top = best
    for n, up in zip(way, way[1:]):
        alike = any(c is not n and c.kind == n.kind and c.links <= c.size / 2 for c in children[id(up)])
        if alike or up.prose - n.prose >= PART * n.prose:
            top = up
    return top


def main_text(html: str) -> str:
    """The page's main text: its blocks in page order, joined by an empty line."""
    page = PageTree(html)
    score(page)
    scored = [n for n in page.nodes if n.size and not n.dropped]
    if not scored:
        return ""
    children: dict[int, list[Node]] = {id(n): [] for n in page.nodes}
    for n in scored:
        if n.parent:
            children[id(n.parent)].append(n)
    best = max(scored, key=lambda n: (_value(n), n.depth))
    top = _top(best, children)
    whole = {id(top if top.tag in BONUS else best)} - {id(n) for n in scored if n.tag in ("#page", "html", "body")}
    partly = {id(top)}  # branches of these that are lists of links are left out
    n = top
    while n.parent:
        for c in children[id(n.parent)]:
            few_links = c is not n and c.links < c.size / 4
            if n is top and few_links and (c.tag in PROSE or c.kind == n.kind or _value(c) >= PART * _value(best) and n.tag not in BONUS):
                whole.add(id(c))
            elif c.tag == "h1" and few_links:
                whole.add(id(c))
        n = n.parent
    for n in scored:  # parents come before their children
        if id(n.parent) in whole:
            whole.add(id(n))
        elif id(n.parent) in partly and (n.tag in PROSE or n.links <= n.size / 2):
            partly.add(id(n))
    return "\n\n".join(text for node, text, _ in page.blocks if id(node) in whole or id(node) in partly)


def extract(pages: DataFrame, key: str = "page_id", html: str = "html", *carried: str) -> DataFrame:
    """``(key, carried..., text, n_chars)`` for every page; NULL and empty pages give empty text.

    Repeated rows repeat their results; other columns are ignored. Broken markup is read as
    browsers do: unclosed paragraphs end at the next block, stray end tags are ignored.
    """
    def run(batches):
        for batch in in_pieces(batches, html):
            texts = [main_text(x) for x in column_texts(batch, html)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (key, *carried)), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], [key, *carried, "text", "n_chars"])

    kinds = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in (key, *carried))
    return pages.select(key, html, *carried).mapInArrow(run, f"{kinds}, text string, n_chars bigint")
