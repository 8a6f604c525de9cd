"""The main text of web pages.

A page becomes a tree in which every paragraph passes points for its length and commas on to
its ancestors, fewer the further up.  An element's points are discounted by the share of its
text that is in links.  The best element, or the <article> around it, is the article, together
with those of its siblings that score well or read like prose.  Parts that are never article text, such as menus
and comments, are left out wherever they stand; those that are only named like them, and forms, unless they hold
most of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that end an open paragraph.
BLOCKS = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
PARAGRAPHS = frozenset("p pre blockquote li td dd div section article".split())
#: Elements that hold no article text.
LEFT_OUT = frozenset(
    "head title script style noscript template iframe object svg canvas nav menu footer aside button select textarea input dialog".split()
)
#: Words in the class, id or role of an element that tell the same, unless it has most of the page's text.
LEFT_OUT_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies
    footer header login masthead menu modal nav navbar navigation newsletter notice notices pagination pager
    popup promo promoted related share sharing sidebar signup skip social sponsor sponsored subscribe
    toolbar widget widgets""".split()
)
#: Words for what readers write, which may be more than the article.
READER_NAMES = frozenset("comment comments disqus replies reply".split())
#: With these, a header is one of the article.
ARTICLE_NAMES = frozenset("article entry post story".split())
#: Share of a page's text from which an element is kept whatever its name.
MOST = 0.8
#: Elements nested deeper are read as if they stood there.
DEEPEST = 500
#: Elements whose content is not markup.
_RAW = re.compile(r"script|style|title|textarea", re.I)
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_CONTAINERS = frozenset(("html", "body", "main", "article"))
#: An element of these opens after closing an open one of the same kind.
_SIBLINGS = {"li": "li", "tr": "tr", "td": "td", "th": "td", "dt": "dd", "dd": "dd", "option": "option"}


class Element:
    __slots__ = ("commas", "doubtful", "length", "linked", "name", "out", "parent", "points")

    def __init__(self, name: str, parent: Element | None, out: bool, doubtful: bool = False):
        self.name, self.parent, self.out, self.doubtful = name, parent, out, doubtful
        self.length = self.linked = self.commas = 0
        self.points = 0.0


class PageTree:
    """Elements of a page in order, and its text as (element, text) in order."""

    def __init__(self, html: str):
        self.open = [Element("", None, False)]
        self.elements = list(self.open)
        self.pieces: list[tuple[Element, str]] = []
        self.links = 0
        self.names = Counter([""])
        at, last = 0, html.rfind(">")
        if (comment := html.find("<!--", last + 1)) >= 0:
            html = html[:comment]
        while at <= last and (token := _TOKEN.search(html, at)):
            self.text(html[at : token.start()])
            at = token.end()
            if (tag := token["tag"]) is None:
                continue
            tag = tag.lower()
            if token["end"]:
                self.end(tag)
            elif _RAW.fullmatch(tag):
                end = re.compile(rf"</{tag}[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            else:
                self.start(tag, token["attrs"])
        self.text(html[at:])
        self._judge()

    def _judge(self) -> None:
        """Leave out elements with doubtful names that hold a smaller part of the page's text."""
        plain = {e: 0 if e.out else e.length - e.linked for e in self.elements}
        for e in reversed(self.elements[1:]):  # children come after their parents
            plain[e.parent] += plain[e]
        for e in self.elements[1:]:
            e.out |= e.parent.out or e.doubtful and plain[e] < MOST * plain[self.elements[0]]

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._close("p", BLOCKS - {"p"})
        elif tag in _SIBLINGS:
            self._close(tag, {"ul", "ol", "dl", "table", "select"})
        if tag not in INLINE:
            self.pieces.append((self.open[-1], " "))
        if tag in VOID or len(self.open) > DEEPEST:
            return
        parent = self.open[-1]
        out, doubtful = self._left_out(tag, attributes)
        element = Element(tag, parent, parent.out or out, doubtful)
        self.open.append(element)
        self.names[tag] += 1
        self.elements.append(element)
        self.links += tag == "a"

    def _left_out(self, tag: str, attributes: str) -> tuple[bool, bool]:
        """Whether an element holds no article text, and whether its name says so."""
        if tag in LEFT_OUT or tag == "header" and not self.names["article"]:
            return True, False
        if tag in _CONTAINERS:
            return False, False
        doubtful = tag == "form"
        for name, *values in _ATTRIBUTE.findall(attributes):
            name, value = name.lower(), unescape("".join(values)).lower()
            if name in ("class", "id", "role"):
                # A paragraph is named for what it is about, so only whole names count.
                words = set(re.split(r"\s+" if tag == "p" else r"[\s_-]+", value))
                if not READER_NAMES.isdisjoint(words):
                    return True, False
                if "header" in words and not ARTICLE_NAMES.isdisjoint(words):
                    words.discard("header")
                doubtful |= not LEFT_OUT_NAMES.isdisjoint(words)
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True, False
        return False, doubtful

    def _close(self, tag: str, within: frozenset[str] | set[str]) -> None:
        """Close the innermost open ``tag`` unless an element of ``within`` is nearer."""
        if not self.names[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            name = self.open[i].name
            if name == tag:
                self.links -= sum(e.name == "a" for e in self.open[i:])
                self.names.subtract(e.name for e in self.open[i:])
                del self.open[i:]
                return
            if name in within:
                return

    def end(self, tag: str) -> None:
        if tag not in INLINE:
            self.pieces.append((self.open[-1], " "))
        self._close(tag, BLOCKS - {tag} if tag in INLINE or tag == "p" else frozenset())

    def text(self, data: str) -> None:
        if not data:
            return
        data = unescape(data) if "&" in data else data
        element = self.open[-1]
        self.pieces.append((element, data))
        n = len(data) - data.count(" ") if data.isspace() else len(data)
        element.length += n
        element.linked += n * (self.links > 0)
        element.commas += data.count(",")


def _score(tree: PageTree) -> None:
    for element in reversed(tree.elements):  # children come after their parents
        if element.out:
            continue
        if element.name in PARAGRAPHS and element.length - element.linked > 0:
            points = 1 + element.commas + min(3.0, element.length / 100)
            element.points += points / 4
            above, share = element.parent, 1
            while above is not None and share <= 4:
                above.points += points / share
                above, share = above.parent, share + 1
        if element.parent is not None:
            element.parent.length += element.length
            element.parent.linked += element.linked
            if element.name in INLINE:
                element.parent.commas += element.commas


def _density(element: Element) -> float:
    return element.linked / max(1, element.length)


def main_text(html: str | None) -> str:
    """The article of a page, its white space made single spaces; empty if there is none."""
    if not html:
        return ""
    tree = PageTree(html)
    _score(tree)
    inside = [e for e in tree.elements if not e.out and e.points > 0]
    best = max(inside, key=lambda e: e.points * (1 - _density(e)), default=None)
    if best is None:
        best = tree.elements[0]  # text without paragraphs, parted by line breaks at most
    least = best.points * (1 - _density(best)) / 5
    around = best
    while around is not None and around.name != "article":
        around = around.parent
    best = around or best  # the page says how far the article reaches
    kept, parents = {best}, {best.parent}
    above = best.parent
    while around is None and above is not None and above.name not in _CONTAINERS:  # a story may be in several blocks
        above = above.parent
        parents.add(above)
    if best.parent is not None:
        for e in tree.elements[1:]:
            if e.parent in parents and not e.out and _density(e) < 0.3:
                heading = len(e.name) == 2 and e.name[0] == "h"
                if e.points * (1 - _density(e)) >= least or heading or e.name == "p" and e.length:
                    kept.add(e)
    within: dict[Element, bool] = {}
    for e in tree.elements:
        within[e] = not e.out and (e in kept or within.get(e.parent, False))
    return " ".join("".join(text for e, text in tree.pieces if within[e] or text == " ").split())


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with the html replaced by ``text``, the main text of each page.

    A null or empty page, and one without an article, has empty text.  All other columns stay
    as they are, save one named ``text``, which is replaced; repeated rows give equal texts.
    """
    others = [c for c in pages.columns if c not in (html_column, "text")]
    rows = pages.select(*others, F.col(html_column).alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch["text"]], pa.string())
            yield batch.set_column(len(others), "text", texts)

    return rows.mapInArrow(extract, rows.schema)


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
