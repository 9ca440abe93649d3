"""Extract the main text of web pages: the article, without what surrounds it.

Every element and every block of text of a page is a node with features: the text
and link density of its subtree, words in its tag and attributes and in those around
it, its depth, and how it compares with its siblings. Boosted trees score each node.
Decoding then chooses for each subtree to keep it, to drop it, or to let its children
decide, whichever explains the scores best, so nothing is kept inside a dropped
element and nothing dropped inside a kept one.

No page comes with labels. The model learns from pages whose markup names the article:
their texts are put into page layouts made up of usual elements, where the place of
the article is known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.boosting import BoostedTrees, fit_trees
from claimwise.llm.texts import bound_batches

SAMPLE_PAGES = 400
LAYOUTS = 900
SPLIT_COST = 2.0  # in log odds, of judging an element's children apart
UNSEEN = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "select", "button", "textarea", "title"}
# What a head can hold; anything else ends it, as its end tag may be left out.
HEAD_PARTS = {"base", "head", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr",
}
# An element that a following one of the same kind closes.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table"}
# Kinds of words in tags, ids, classes and roles.
WORDS = (
    "article main content post entry story body text",
    "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toc tabs skip",
    "header masthead banner logo topbar top",
    "footer copyright legal colophon bottom",
    "aside sidebar widget related recommended popular trending complementary rail more",
    "notice cookie cookies consent alert modal popup overlay message warning gdpr",
    "ad ads adv advert adverts advertisement sponsor sponsored promo promotion adsbygoogle banner outbrain taboola",
    "form search login signup subscribe newsletter register",
    "comment comments commentlist reply replies respond disqus discussion reactions feedback",
    "share social sharing follow tags meta byline",
)
_KINDS = {word: {k for k, x in enumerate(WORDS) if word in x.split()} for line in WORDS for word in line.split()}
_SPLIT = re.compile(r"[^a-z]+|(?<=[a-z])(?=[A-Z])")
_OPEN_END = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")


class Page(HTMLParser):
    """The elements of a page and its blocks of text, as nodes in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.kinds, self.texts, self.linked, self.labels = ["#page"], [-1], [set()], [""], [0], [None]
        self.open, self.unseen, self.links, self.parts = [0], [], 0, []
        self.feed(_OPEN_END.sub("", html))
        self.close()
        self._end_block()

    def _add(self, tag: str, kinds: set[int], text: str = "", linked: int = 0, label: str | None = None) -> int:
        for column, x in zip(
            (self.tags, self.parents, self.kinds, self.texts, self.linked, self.labels),
            (tag, self.open[-1], kinds, text, linked, label),
        ):
            column.append(x)
        return len(self.tags) - 1

    def _end_block(self) -> None:
        text = " ".join("".join(x for x, _ in self.parts).split())
        if text:
            self._add("#text", set(), text, sum(len(x.strip()) for x, link in self.parts if link))
        self.parts = []

    def handle_starttag(self, tag, attrs):
        if self.unseen[:1] == ["head"] and (tag == "body" or len(self.unseen) == 1 and tag not in HEAD_PARTS):
            self.unseen = []
        if self.unseen or tag in UNSEEN:
            if tag not in VOID and (self.unseen in ([], ["head"]) or tag == self.unseen[-1]):
                self.unseen.append(tag)
            return
        if tag == "a":
            self.links += 1
        if tag in INLINE:
            if tag == "br":
                self.parts.append((" ", False))
            return
        self._end_block()
        self.links = int(tag == "a")
        names = [self.tags[i] for i in self.open]
        if "p" in names:  # a block ends a paragraph
            del self.open[names.index("p"):]
        elif tag in CLOSED_BY:
            for i in range(len(names) - 1, -1, -1):
                if names[i] in CLOSED_BY[tag]:
                    del self.open[i:]
                elif names[i] in SCOPES:
                    break
        values = dict(attrs)
        words = {tag}.union(*(_SPLIT.split((values.get(x) or "").lower()) for x in ("id", "class", "role")))
        node = self._add(tag, set().union(*(_KINDS[w] for w in words if w in _KINDS)), label=values.get("data-label"))
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag == "svg":  # HTML elements, unlike this one, stay open
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.unseen:
            if tag in self.unseen:
                del self.unseen[len(self.unseen) - 1 - self.unseen[::-1].index(tag):]
            return
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE:
            return
        self._end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[i]] == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        if self.unseen == ["head"] and data.strip():
            self.unseen = []
        if not self.unseen:
            self.parts.append((data, self.links > 0))


def node_features(page: Page) -> np.ndarray:
    """One row for each node; a node comes after its parent."""
    n, parents = len(page.tags), page.parents
    own = np.zeros((n, 4))  # text, linked text, sentence ends and commas, blocks
    for i, text in enumerate(page.texts):
        if text:
            own[i] = len(text), page.linked[i], sum(map(text.count, ".,;!?")), 1
    before = np.concatenate(([0], np.cumsum(own[:, 0])[:-1]))
    for i in range(n - 1, 0, -1):
        own[parents[i]] += own[i]
    depth, around, place, siblings = np.zeros(n), np.zeros((n, len(WORDS))), np.zeros(n), np.zeros(n)
    self_kinds = np.zeros((n, len(WORDS)))
    for i in range(n):
        self_kinds[i, list(page.kinds[i])] = 1
        if i:
            depth[i] = depth[parents[i]] + 1
            place[i] = siblings[parents[i]]
            siblings[parents[i]] += 1
            around[i] = np.maximum(around[parents[i]], self_kinds[i])
    up = np.maximum(np.array(parents), 0)
    text, total = own[:, 0], max(own[0, 0], 1.0)
    tags = np.array([[t == "#text", t in ("h1", "h2", "h3"), t == "p", t in ("ul", "ol", "li")] for t in page.tags], float)
    numbers = np.stack([
        np.log1p(text), own[:, 1] / np.maximum(text, 1), own[:, 2] / np.maximum(text, 1), np.log1p(text / np.maximum(own[:, 3], 1)),
        text / total, before / total, text / np.maximum(text[up], 1), depth, place, siblings[up],
    ], axis=1)
    return np.concatenate((numbers, tags, self_kinds, around), axis=1)


def decode(parents: list[int], odds: np.ndarray) -> np.ndarray:
    """Which nodes to keep: the best choice of kept and dropped subtrees for the nodes' log odds."""
    n = len(parents)
    whole, best, below = np.clip(odds, -4, 4), np.zeros(n), np.zeros(n)
    whole[0] = 0.0
    for i in range(n - 1, -1, -1):
        below[i] -= SPLIT_COST * (below[i] > 0)
        best[i] = max(abs(whole[i]), below[i])
        if i:
            whole[parents[i]] += whole[i]
            below[parents[i]] += best[i]
    state = np.zeros(n, np.int64)  # 1: kept with all below it, -1: dropped, 0: its children decide
    for i in range(n):
        above = state[parents[i]] if i else 0
        state[i] = above or (0 if below[i] > abs(whole[i]) + 1e-9 else 1 if whole[i] > 0 else -1)
    return state > 0


# Elements that usually hold each part of a page.
MAIN_PARTS = (
    "article", "main", "div class=content", "div class=post", "div class=entry-content", "div class=story-body",
    "div id=article", "section class=text", "div", "section", "article class=post",
)
SIDE_PARTS = {
    "links": ("nav", "ul class=menu", "div class=navbar", "div id=navigation", "div class=breadcrumbs", "div class=pagination"),
    "short": (
        "header", "div class=header", "div id=masthead", "footer", "div class=footer", "div id=footer", "div class=copyright",
        "div class=notice", "div class=cookie-banner", "div class=alert", "div id=consent", "div class=newsletter",
        "div class=ad", "div class=advert", "div class=sponsored", "div class=promo", "div class=share", "div class=ads",
        "form", "form class=search", "div class=login", "div class=subscribe",
    ),
    "mixed": ("aside", "div class=sidebar", "div class=widget", "div class=related-posts", "aside class=sidebar"),
    "long": ("section class=comments", "div id=comments", "ol class=comment-list", "div class=replies", "div class=comment"),
}


def made_up_page(articles: list[list[str]], sides: list[str], rng: np.random.Generator) -> str:
    """A page with one of the articles and other parts around and within it; ``data-label`` tells them apart."""

    def some(texts: list, most: int) -> list:
        return [texts[i] for i in rng.integers(0, len(texts), rng.integers(1, most + 1))]

    def side() -> str:
        kind = str(rng.choice(list(SIDE_PARTS)))
        part = str(rng.choice(SIDE_PARTS[kind]))
        short = [" ".join(x.split()[: rng.integers(1, 25)]) for x in some(sides, 6)]
        long = [str(rng.choice(x)) for x in some(articles, 4)]
        if kind == "links":
            inside = "".join(f"<li><a href=x>{x}</a></li>" for x in short)
        elif kind == "short":
            inside = " ".join(short[:2]) if rng.random() < 0.6 else f"<p>{short[0]}</p>"
        else:
            lines = long if kind == "long" or rng.random() < 0.3 else [f"<a href=x>{x}</a>" for x in short]
            inside = "".join(f"<div><p>{x}</p></div>" if rng.random() < 0.5 else f"<p>{x}</p>" for x in lines)
        return f"<{part} data-label=0>{inside}</{part.split()[0]}>"

    article = articles[rng.integers(len(articles))]
    title = " ".join(article[0].split()[: rng.integers(1, 15)])
    blocks = [f"<h1>{title}</h1>"]
    for x in article[1:]:
        if rng.random() < 0.15:
            blocks.append(f"<h2>{' '.join(x.split()[: rng.integers(1, 6)])}</h2>")
        blocks.append(f"<p>{' '.join(x.split()[:4]) if rng.random() < 0.1 else x}</p>")
    if rng.random() < 0.3:
        blocks.insert(int(rng.integers(1, len(blocks) + 1)), side())
    part = str(rng.choice(MAIN_PARTS))
    inside = "".join([
        *(side() for _ in range(rng.integers(0, 4))),
        f"<{part} data-label=1>{''.join(blocks)}</{part.split()[0]}>",
        *(side() for _ in range(rng.integers(0, 4))),
    ])
    for _ in range(rng.integers(0, 3)):
        inside = f"<div class={rng.choice(['page', 'wrapper', 'container', 'row'])}>{inside}</div>"
    return f"<body>{inside}</body>"


def train_extractor(pages: DataFrame, html: str = "html", sample: int = SAMPLE_PAGES, seed: int = 0) -> BoostedTrees | None:
    """Fit the node model on texts from about ``sample`` pages; None if no page marks its article.

    Pages are chosen among those that mark it, by a hash of their content. Only blocks of up to 1000 characters
    of them reach the driver, 40 of each page at most; extraction itself has no such limits.
    """

    @F.pandas_udf("inside array<string>, outside array<string>")
    def texts(batch: pd.Series) -> pd.DataFrame:
        rows = []
        for source in batch:
            page, parts, within = Page(source), ([], []), [False]
            for i in range(1, len(page.tags)):
                within.append(within[page.parents[i]] or page.tags[i] in ("article", "main"))
                if page.texts[i]:
                    parts[within[i]].append(re.sub("[<>&]", " ", page.texts[i][:1000]))
            rows.append((parts[True][:40], parts[False][:40]))
        return pd.DataFrame(rows, columns=["inside", "outside"])

    known = pages.where(F.col(html).rlike(r"(?i)<(article|main)[\s/>]"))
    share = min(1.0, sample / max(1, known.count()))
    place = F.pmod(F.xxhash64(html, F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    got = known.where(place < share).select(texts(html).alias("t")).select("t.*").collect()
    articles = sorted([x for x in got if len(x.inside) > 1])
    if not articles:
        return None
    sides = [t for x in articles for t in x.outside] or ["-"]
    rng, rows, truth = np.random.default_rng(seed), [], []
    for _ in range(LAYOUTS):
        page = Page(made_up_page([x.inside for x in articles], sides, rng))
        labels = [None]
        for i in range(1, len(page.tags)):
            labels.append(page.labels[i] or labels[page.parents[i]])
        told = np.array([x is not None for x in labels])
        rows.append(node_features(page)[told])
        truth.append(np.array([x == "1" for x in labels])[told])
    return fit_trees(np.concatenate(rows), np.concatenate(truth).astype(float))


def extract_main_text(pages: DataFrame, model: BoostedTrees | None, html: str = "html") -> DataFrame:
    """The pages with ``text`` and ``n_chars`` (its code points); these replace columns of that name.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by line feeds in page order. A NULL or empty page, or one without
    a main part, has an empty text. Without a model all visible text is kept.
    """

    def extract(sources: list[str]) -> list[str]:
        parsed = [Page(x) for x in sources]
        rows = [node_features(x) for x in parsed]
        ends = np.cumsum([len(x) for x in rows])
        odds = model.log_odds(np.concatenate(rows)) if model else np.ones(ends[-1])
        return [
            "\n".join(t for t, kept in zip(page.texts, decode(page.parents, own)) if kept and t)
            for page, own in zip(parsed, np.split(odds, ends[:-1]))
        ]

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            sources = [x or "" for x in batch]
            yield pd.Series([t for k in range(0, len(sources), 200) for t in extract(sources[k : k + 200])], dtype=object)

    bound_batches(pages.sparkSession)
    return pages.withColumn("text", extracted(F.col(html))).withColumn("n_chars", F.length("text").cast("long"))
