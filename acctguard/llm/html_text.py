"""The main text of web pages, by scoring the page's element tree.

Every paragraph earns points for its length and its commas and passes them
to its parent and, halved, to the element above.  An element's points are
discounted by the share of its text that lies in links.  The best container
is kept together with what stands beside it, if that has few links and reads
like text, or scores well.  Farther out, only headings of the first rank and
long sentences are taken for parts of the article.  The text blocks are joined
in page order.

Elements named like menus or comments are left out, unless the page's text
itself lies in them.  Names that articles use as well, such as "search", count
only where no long sentence stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text never belongs to an article.
LEFT_OUT = frozenset(
    "head script style noscript template iframe object svg canvas nav footer aside form button select option textarea "
    "dialog menu audio video title".split()
)
#: Beginnings of words in the class, id or role of menus, notices, adverts, reader comments and the like.
BOILERPLATE = (
    "ad$ ads$ advert breadcrumb comment consent cookie copyright discussion$ disqus footer gdpr menu modal$ nav$ navbar navigation "
    "newsletter notice outbrain pagination popup promo$ promotion replies$ responses$ share$ sharing sidebar sponsor subscribe taboola teaser"
)
#: The same for words that the parts of an article may be named after as well.
DOUBTFUL = "banner complementary$ contentinfo$ header masthead related search social toolbar widget"
#: Words of names that make a header the article's own.
OWN_PARTS = frozenset("article content entry post story".split())
#: Characters of a sentence that no menu or label has.
LONG_SENTENCE = 60
#: A new element of these kinds ends an open one of the same row.
ENDS_OPEN = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose text is meant to be read on, however short.
PROSE = HEADINGS | {"p", "pre", "blockquote"}
SIBLING_SHARE = 0.2
#: Another article beside the best one is part of it only if it scores about as well.
ARTICLE_SHARE = 0.5
#: Text with a smaller share in links belongs to the article it stands beside.
FEW_LINKS = 0.25

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE_END = re.compile(r"[.!?:;\u2026\u3002\uff01\uff1f][\"'\u201d\u2019\u00bb)\]]*$")


def _any_word(words: str) -> re.Pattern:
    return re.compile(r"\b(?:" + "|".join(w.replace("$", r"\b") for w in words.split()) + ")")


_BOILERPLATE, _DOUBTFUL = _any_word(BOILERPLATE), _any_word(DOUBTFUL)


def _is_sentence(text: str, linked: int, least: int = 0) -> bool:
    return len(text) >= least and linked < FEW_LINKS * len(text) and bool(_SENTENCE_END.search(text))


class Element:
    """An element with its points, its text length and the part of it in links.

    ``out``: its text is never read; ``unlikely``: its name speaks against
    it; ``doubtful``: so it does if no long sentence is inside.  ``prose``
    counts the text that reads like text.
    """

    __slots__ = ("tag", "parent", "out", "unlikely", "doubtful", "points", "size", "linked", "prose")

    def __init__(self, tag: str, parent: Element | None, out: bool, name: str = ""):
        self.tag, self.parent, self.out = tag, parent, out
        words = " ".join(_NAME_WORD.findall(name)).lower() if name else ""
        self.unlikely = bool(_BOILERPLATE.search(words))
        self.doubtful = not self.unlikely and bool(_DOUBTFUL.search(words)) and OWN_PARTS.isdisjoint(words.split())
        self.points, self.size, self.linked, self.prose = 0.0, 0, 0, 0

    def score(self) -> float:
        return self.points * (1 - self.linked / self.size) if self.size else 0.0

    def line(self) -> Iterator[Element]:
        """The element and all that it lies in, from the inside out."""
        x: Element | None = self
        while x:
            yield x
            x = x.parent


class PageReader(HTMLParser):
    """Collects a page's text blocks, each with the element that holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None, False)
        self.blocks: list[tuple[Element, str, int]] = []
        self.articles: list[Element] = []
        self.parts: list[str] = []
        self.linked = self.links = 0

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            holder = self.at
            while holder.parent and holder.tag not in BLOCKS:
                holder = holder.parent
            if text and not self.at.out:
                self.blocks.append((holder, text, min(self.linked, len(text))))
            self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            elif tag == "br":
                self.parts.append(" ")
            return
        if tag in BLOCKS or tag in LEFT_OUT:
            self.end_block()
            self._close_before(tag)
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        page_header = tag == "header" and not self._inside("article", "main")
        out = self.at.out or tag in LEFT_OUT or page_header
        self.links += tag == "a"
        self.at = Element(tag, self.at, out, "" if tag in ("html", "body", "article", "main") else named)
        if tag in ("article", "main") and not out:
            self.articles.append(self.at)

    def _inside(self, *tags: str) -> bool:
        x = self.at
        while x and x.tag not in tags:
            x = x.parent
        return x is not None

    def _close_before(self, tag: str) -> None:
        """End what HTML ends by itself: a paragraph before any block, a list item before the next."""
        x = self.at
        while x.parent and (x.tag == "p" or x.tag not in BLOCKS):
            if x.tag == "p":
                self._leave(x)
                break
            x = x.parent
        ends = ENDS_OPEN.get(tag, ())
        x = self.at
        while x.parent and x.tag not in ("ul", "ol", "dl", "table", "select"):
            if x.tag in ends:
                self._leave(x)
                break
            x = x.parent

    def _leave(self, element: Element) -> None:
        while self.at is not element.parent:
            self.links -= self.at.tag == "a"
            self.at = self.at.parent

    def handle_endtag(self, tag: str) -> None:
        x = self.at
        while x.parent and x.tag != tag:
            x = x.parent
        if x.parent:
            if tag in BLOCKS or tag in LEFT_OUT:
                self.end_block()
            self._leave(x)

    def handle_data(self, data: str) -> None:
        if not self.at.out:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def _points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


def _likely_blocks(page: PageReader) -> list[tuple[Element, str, int]]:
    """The blocks outside of elements that are left out for their name.

    An element stays in spite of its name if it holds an article or most of
    the page's points, and no article stands free beside it: long comments
    don't push out the article they are on.  What lies inside it is then
    judged by itself.
    """
    for holder, text, linked in page.blocks:
        if _is_sentence(text, linked, LONG_SENTENCE):
            for x in holder.line():
                x.doubtful = False
    total = sum(_points(text) for _, text, _ in page.blocks)
    spared: set[Element] = set()

    def outermost(x: Element) -> Element | None:
        found = None
        for y in x.line():
            if (y.unlikely or y.doubtful) and y not in spared:
                found = y
        return found

    while True:
        around = [outermost(x) for x in page.articles]
        more = set() if None in around else {x for x in around if x}
        held: dict[Element, float] = {}
        free = []
        for block in page.blocks:
            x = outermost(block[0])
            if x:
                held[x] = held.get(x, 0.0) + _points(block[1])
            else:
                free.append(block)
        standing = [x for x, y in zip(page.articles, around) if y is None]
        more |= {x for x, points in held.items() if points > total / 2 and all(y in x.line() for y in standing)}
        if not more:
            return free
        spared |= more


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, one to a line; empty for a null or empty page."""
    if not html:
        return ""
    page = PageReader()
    page.feed(html)
    page.close()
    page.end_block()
    blocks = _likely_blocks(page)
    containers: dict[Element, None] = {}
    for holder, text, linked in blocks:
        prose = holder.tag in PROSE or _is_sentence(text, linked)
        for x in holder.line():
            x.size += len(text)
            x.linked += linked
            x.prose += prose * len(text)
        points = _points(text)
        # text right inside a container counts for that container itself
        near = holder.parent if holder.tag in HEADINGS | {"p", "pre", "blockquote", "li", "td", "dd"} and holder.parent else holder
        near.points += points
        containers[near] = None
        if near.parent:
            near.parent.points += points / 2
            containers[near.parent] = None
    if not containers:
        return ""
    articles = [x for x in containers if x.tag in ("article", "main")]
    best = max(articles or containers, key=Element.score)
    enough = best.score()
    outside = set(best.line()) - {best}
    titled = any(holder.tag == "h1" and best in holder.line() for holder, _, _ in blocks)

    def is_kept(holder: Element, text: str, linked: int) -> bool:
        beside = None
        for x in holder.line():
            if x is best:
                return True
            if x in outside:
                break
            beside = x
        if beside and beside.tag == "article" and best.tag in ("article", "main"):
            return beside.score() >= ARTICLE_SHARE * enough
        if x is best.parent:
            # text right in the parent stands beside the best container by itself
            return _is_sentence(text, linked) if beside is None else belongs(beside)
        return (holder.tag == "h1" and not titled) or _is_sentence(text, linked, LONG_SENTENCE)

    def belongs(x: Element) -> bool:
        reads_on = x.linked < FEW_LINKS * x.size and 2 * x.prose >= x.size
        return x.tag in HEADINGS or reads_on or (x in containers and x.score() >= SIBLING_SHARE * enough)

    return "\n".join(block[1] for block in blocks if is_kept(*block))


def extract_text(pages: DataFrame, html: str = "html", result: str = "text") -> DataFrame:
    """``pages`` with the main text of the whole ``html`` in a column ``result``, in place of the html.

    Character references are decoded and white space inside a block is one
    space.  A page without any article text gives an empty string.
    """
    kept = pages.drop(result) if result != html else pages
    names = [c for c in kept.columns if c != html]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                text = pa.array([main_text(x.as_py()) for x in part[html]], pa.string())
                yield pa.record_batch([part[n] for n in names] + [text], names + [result])

    schema = T.StructType([f for f in kept.schema if f.name != html] + [T.StructField(result, T.StringType())])
    return kept.mapInArrow(run, schema)
