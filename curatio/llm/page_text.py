"""Extract the main text of web pages with two passes of block rules.

The page is cut into blocks of running text. The first pass decides the clear cases: long
blocks are content if many of their words are common in the whole corpus, as in prose of any
language, and boilerplate if they are mostly links. Short blocks and those with few common
words stay open. In the second pass they take the label of the nearest decided neighbours,
those in the same article first.

Elements and class names are evidence. A marked menu, advert or form is left out, unless it
holds most of the page's text: then the mark is about the layout and says nothing.
"""

from __future__ import annotations

import re
from collections.abc import Set
from dataclasses import dataclass, replace
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curatio.llm.columns import restored, whole_row

#: Elements that start and end a block of text.
_BLOCK = set(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section select summary "
    "table tbody td tfoot th thead title tr ul".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
_ASIDE = set("aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split())
_ARTICLE = {"article", "main"}
#: Words in class, id or role that mark page furniture.
_FURNITURE = set(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies copyright dialog disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo promoted related replies reply search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
#: What a start tag ends, if it is still open: elements, looked for up to the next of the containers.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr"}, {"table"}),
}
#: Words of the corpus that count as common.
COMMON = 1000
_WORD = re.compile(r"[^\W\d_]+")
#: Shortest text that is judged alone, the share of common words in prose, and the link share of a menu.
LONG, PROSE, LINKED = 70, 0.25, 0.4
#: Share of a page's text from which on a mark is about the layout: if an article is inside it, and if the page has no other one.
HOLDS_ARTICLE, HOLDS_PAGE = 0.5, 0.75


@dataclass
class Block:
    text: str
    linked: int
    marks: tuple[int, ...]  # numbers of the marked elements around it that may prove to be layout
    furniture: bool
    article: int  # number of the article, 0 outside


class _Blocks(HTMLParser):
    """Collects a page's blocks; copes with elements that are never closed."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, int, int, bool]] = []
        self.count: dict[str, int] = {}
        self.furniture = self.hidden = self.seen = 0
        self.articles: list[int] = []
        self.marks: list[int] = []
        self.parts: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.linked, tuple(self.marks), self.furniture > 0, self.articles[-1] if self.articles else 0))
        self.parts, self.linked = [], 0

    def end_implied(self, tag: str) -> None:
        """Close what this start tag ends by HTML's rules."""
        ended, within = _ENDS.get(tag, (set(), set()))
        for name in [x[0] for x in reversed(self.open)]:
            if name == "p" and tag in _BLOCK or name in ended:
                self.close_to(name)
            elif name in within or not ended and name in _BLOCK:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK:
            self.flush()
            self.end_implied(tag)
        elif tag == "br":
            self.parts.append(" ")
        if tag in _VOID:
            return
        if tag == "body":
            self.close_to("head")
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().split()
        marked = tag == "form" or tag not in ("html", "body") and not _FURNITURE.isdisjoint(named)
        furniture = tag in _ASIDE and tag != "form" or tag == "header" and not self.articles
        hidden = (furniture or marked) and tag not in _BLOCK  # a script or advert in the middle of a sentence
        self.seen += 1
        article, mark = self.seen * (tag in _ARTICLE and not marked), self.seen * marked
        self.open.append((tag, furniture, article, mark, hidden))
        self.hidden += hidden
        self.count[tag] = self.count.get(tag, 0) + 1
        self.furniture += furniture
        self.articles += [article] * bool(article)
        self.marks += [mark] * bool(mark)

    def close_to(self, tag: str) -> None:
        if not self.count.get(tag):
            return
        while True:
            name, furniture, article, mark, hidden = self.open.pop()
            self.hidden -= hidden
            self.count[name] -= 1
            self.furniture -= furniture
            if article:
                self.articles.pop()
            if mark:
                self.marks.pop()
            if name == tag:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK:
            self.flush()
        self.close_to(tag)

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        self.parts.append(data)
        if self.count.get("a"):
            self.linked += len(data)


def page_blocks(html: str) -> list[Block]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


def without_layout(blocks: list[Block]) -> list[Block]:
    """The blocks with marks only where they single out a part of the page; a block that keeps one is furniture."""
    size = lambda chosen: sum(len(b.text) - b.linked for b in chosen if not b.furniture)
    whole, layout = size(blocks), set()
    for mark in {m for b in blocks for m in b.marks}:
        inside = [b for b in blocks if mark in b.marks]
        # Articles are numbered in page order, so one inside the marked element has a larger number.
        holds = any(b.article > mark for b in inside)
        elsewhere = any(b.article and mark not in b.marks for b in blocks)
        if holds and size(inside) > HOLDS_ARTICLE * whole or not elsewhere and size(inside) > HOLDS_PAGE * whole:
            layout.add(mark)
    return [replace(b, furniture=b.furniture or not layout.issuperset(b.marks)) for b in blocks]


def first_pass(block: Block, common: Set[str]) -> bool | None:
    """True for content, False for boilerplate, None if the block cannot be judged alone."""
    if block.linked > LINKED * len(block.text):
        return None if block.article else False
    words = _WORD.findall(block.text.lower())
    return True if len(block.text) >= LONG and words and sum(w in common for w in words) >= PROSE * len(words) else None


def _nearest(labels: list[bool | None], alone: bool) -> list[bool]:
    """Give open blocks the label of the nearest decided one; content wins a tie, and ``alone`` stands where none is decided."""
    n = len(labels)
    before, after = [(n + 1, alone)] * n, [(n + 1, alone)] * n
    for near, order in ((before, range(n)), (after, range(n - 1, -1, -1))):
        last = (n + 1, alone)
        for i in order:
            last = (0, labels[i]) if labels[i] is not None else (last[0] + 1, last[1])
            near[i] = last
    return [b[1] if b[0] < a[0] else a[1] if a[0] < b[0] else a[1] or b[1] for b, a in zip(before, after, strict=True)]


def second_pass(labels: list[bool | None], articles: list[int]) -> list[bool]:
    """Decide open blocks by their neighbours: in an article by those in it, else by any."""
    labels = list(labels)
    for article in set(articles) - {0}:
        inside = [i for i, a in enumerate(articles) if a == article]
        for i, label in zip(inside, _nearest([labels[i] for i in inside], True), strict=True):
            labels[i] = label
    return _nearest(labels, False)


def main_text(html: str | None, common: Set[str]) -> str:
    """The page's content blocks in page order, parted by an empty line; empty for null."""
    if not html:
        return ""
    blocks = [b for b in without_layout(page_blocks(html)) if not b.furniture]
    keep = second_pass([first_pass(b, common) for b in blocks], [b.article for b in blocks])
    return "\n\n".join(b.text for b, k in zip(blocks, keep, strict=True) if k)


def common_words(pages: DataFrame, html_col: str) -> frozenset[str]:
    """The COMMON most frequent words of all pages: a list of fixed length, made of the function words of their languages."""
    text = F.lower(F.regexp_replace(html_col, "<[^>]*>", " "))
    words = pages.select(F.explode(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    most = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(COMMON)
    return frozenset(r["word"] for r in most.collect())


def extract(pages: DataFrame, *, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace the html column by the page's main text in ``text_col``.

    Every row gives one row, repeated ones too. A null or empty page, and one without
    content, has an empty text. Elements that are never closed end where HTML's rules end them.
    """
    common = pages.sparkSession.sparkContext.broadcast(common_words(pages, html_col))

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(lambda html: main_text(html, common.value), na_action=None)

    columns = [c for c in pages.columns if c.lower() != html_col.lower()]
    return restored(pages.select(whole_row(pages).alias("page")), "page", columns, texts(F.col("page").getField(html_col)).alias(text_col))
