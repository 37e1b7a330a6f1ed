"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered by the share of its text and tags
that are links. The densities of an element's block children are summed, and the element with the largest
sum lies in the article. An ``article`` or ``main`` element around it is taken whole. Otherwise the choice is widened
to the parent while a neighbour is a heading, holds written text, or is at least as dense as the thinnest element from
the body to the choice; neighbours that are mostly links are left out.
Elements that by name or class are menus, headers, footers, sidebars, notices, adverts, forms, scripts,
styles or reader comments take no part, unless the article is inside them.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprice.llm.corpus import read_corpus

#: Comments, elements whose content is no markup, tags, and declarations. A quote opens a value only right after ``=``.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|iframe|template)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)

#: A tag that closes itself. A slash at the end of an address without quotes is part of the address.
CLOSED = re.compile(r"""(?:^|[\s"'])/$""")

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr br".split()
)
#: Elements that an element of the same kind, or a new block for ``p``, ends.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
WRITTEN = HEADINGS | frozenset("p blockquote pre ul ol dl table figure".split())
BOILERPLATE_TAGS = frozenset("head nav header footer aside form button select menu dialog svg object".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer form gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice notices popup promo promotion related reply replies search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside those names in a compound, such as ``cookie-notice-box`` or ``site-footer``.
PLACE_WORDS = frozenset(
    "area bar bottom box button buttons container fixed global group inner item items left links list main mobile page "
    "post primary reader recent right secondary section site slot sticky top unit user wrap wrapper".split()
)


class Element:
    """One element with the totals of its subtree and the range of its text pieces."""

    __slots__ = (
        *("tag", "parent", "children", "dropped", "start", "end"),
        *("chars", "tags", "link_chars", "link_tags", "density", "written"),
    )

    def __init__(self, tag: str, parent: Element | None, dropped: bool, start: int):
        self.tag, self.parent, self.dropped, self.start, self.end = tag, parent, dropped, start, start
        self.children: list[Element] = []
        self.chars = self.link_chars = self.link_tags = 0
        self.tags = 0
        self.density = 0.0
        self.written = tag in WRITTEN

    def inside(self, tags: tuple[str, ...]) -> bool:
        """Whether the element or one around it has one of the tags."""
        here: Element | None = self
        while here is not None and here.tag not in tags:
            here = here.parent
        return here is not None


def _is_boilerplate(tag: str, attributes: str, titles: bool) -> bool:
    """Whether an element is no part of an article; ``titles`` is true for the header of an article."""
    if tag in BOILERPLATE_TAGS and not titles:
        return True
    if tag in ("html", "body", "article", "main") or not attributes:
        return False
    for name in " ".join("".join(found) for found in LABELS.findall(attributes)).lower().split():
        words = {word for word in re.split(r"[^a-z]+", name) if len(word) > 1}
        if not BOILERPLATE_NAMES.isdisjoint(words) and words <= BOILERPLATE_NAMES | PLACE_WORDS:
            return True
    return bool(HIDDEN.search(attributes))


def _parse(page: str) -> tuple[Element, list[str | None]]:
    """The element tree of a page and its text pieces in order; None separates blocks."""
    root = Element("body", None, False, 0)
    pieces: list[str | None] = []
    here, at, links = root, 0, 0
    opened: Counter = Counter()
    # No tag can end behind the last ">", so what looks like one there is text.
    last = page.rfind(">") + 1
    page = page[:last] + page[last:].split("<!--")[0].replace("<", "&lt;")

    def leave(element: Element) -> Element:
        element.end = len(pieces)
        opened[element.tag] -= 1
        return element.parent

    def add(text: str) -> None:
        if text:
            text = html.unescape(text)
            pieces.append(text)
            size = len("".join(text.split()))
            here.chars += size
            here.link_chars += size if links else 0

    for found in MARKUP.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag in ("", "html", "body"):
            continue
        if tag not in INLINE:
            pieces.append(None)
        elif tag == "br":
            pieces.append(" ")
        if found["end"]:
            up = here if opened[tag] else root
            while up is not root and up.tag != tag:
                up = up.parent
            if up is not root:
                while here is not up.parent:
                    links -= here.tag == "a"
                    here = leave(here)
            continue
        ends = CLOSES.get(tag, set() if tag in INLINE else {"p"})
        up = here if any(opened[end] for end in ends) else root
        while up is not root and up.tag not in ends and (up.tag in INLINE or up.tag == "p"):
            up = up.parent
        if up is not root and up.tag in ends:
            while here is not up.parent:
                links -= here.tag == "a"
                here = leave(here)
        dropped = _is_boilerplate(tag, found["attributes"], here.inside(("article", "main")) if tag == "header" else False)
        child = Element(tag, here, dropped, len(pieces))
        here.children.append(child)
        if tag not in EMPTY and not CLOSED.search(found["attributes"]):
            here = child
            opened[tag] += 1
            links += tag == "a"
    add(page[at:])
    while here is not None:
        here = leave(here)
    _drop_boilerplate(root, pieces)
    return root, pieces


def _drop_boilerplate(root: Element, pieces: list[str | None]) -> None:
    """Blank the text of boilerplate, but keep elements whose label is wrong because the article is inside them.

    Such an element holds the page's ``main``, its only ``article`` with text, or most of the text without links while nothing
    written stands elsewhere. The largest part of a page may well be its reader comments.
    """
    order = [root]
    for element in order:
        order.extend(element.children)
    if not any(element.dropped for element in order):
        return
    plain = {element: element.chars - element.link_chars for element in order}
    holds = {element: {element.tag} & {"article", "main"} for element in order}
    for element in reversed(order[1:]):
        plain[element.parent] += plain[element]
        holds[element.parent] |= holds[element]
    elsewhere, written, seen = False, False, [(root, False)]
    for element, inside in seen:
        inside = inside or element.tag == "article"
        elsewhere = elsewhere or (inside and element.chars > 0)
        written = written or (element.tag in WRITTEN - HEADINGS and plain[element] > 0)
        seen.extend((child, inside) for child in element.children if not child.dropped)
    for element in order:
        if element.dropped and (element.tag == "form" or element.tag not in BOILERPLATE_TAGS):
            most = 2 * plain[element] > plain[root] and (not (elsewhere or written) or element.inside(("article",)))
            element.dropped = not (most or "main" in holds[element] or ("article" in holds[element] and not elsewhere))
        if element.dropped:
            pieces[element.start : element.end] = [piece and "" for piece in pieces[element.start : element.end]]


def _measure(root: Element) -> list[Element]:
    """Fill in subtree totals and densities; returns the elements that take part, parents first."""
    order = [root]
    for element in order:
        element.children = [c for c in element.children if not c.dropped]
        order.extend(element.children)
    for element in reversed(order):
        for child in element.children:
            element.chars += child.chars
            element.link_chars += child.link_chars
            element.tags += child.tags + 1
            element.link_tags += child.link_tags + (child.tag == "a")
            element.written |= child.written
    whole = max(root.chars, 1)
    for element in order:
        if element.chars:
            chars, tags, linked = element.chars, max(element.tags, 1), element.link_chars
            base = math.log(chars / max(chars - linked, 1) * linked + root.link_chars / whole * chars + math.e)
            value = chars / max(linked, 1) * tags / max(element.link_tags, 1)
            element.density = max(chars / tags * math.log(max(value, 1.0)) / math.log(max(base, 1.0 + 1e-9) + 1e-9), 0.0)
    return order


def _article(root: Element) -> tuple[Element, list[Element]]:
    """The element that holds the article, and the lists of links in it that are no part of the article."""
    order = _measure(root)
    best = max(order, key=lambda e: sum(c.density for c in e.children if c.tag not in INLINE))
    around = [best]
    while around[-1] is not root:
        around.append(around[-1].parent)
    threshold = min(e.density for e in around)
    whole = [e for e in around if e.tag == "article"][-1:] or [e for e in around if e.tag == "main"][:1]
    best, links = whole[0] if whole else best, []
    for element in around[around.index(best) : -1]:
        beside = [c for c in element.parent.children if c is not element and c.chars and c.tag not in INLINE]
        linked = [c for c in beside if 2 * c.link_chars > c.chars and c.tag not in HEADINGS and c.tag != "p"]
        text = [c for c in beside if c not in linked]
        if any(c.density >= threshold or (c.written and not whole) for c in text):
            best = element.parent
        elif text:
            break
        links += linked
    return best, links


def main_text(page: str | None) -> str:
    """The article of one page: a line for each block, white space inside a block as single spaces.

    NULL, empty and text-free pages give an empty text. Text without any markup is returned whole.
    """
    root, pieces = _parse(page or "")
    best, links = _article(root)
    for element in links:
        pieces[element.start : element.end] = [None] * (element.end - element.start)
    blocks: list[list[str]] = [[]]
    for piece in pieces[best.start : best.end]:
        if piece is None:
            blocks.append([])
        else:
            blocks[-1].append(piece)
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def extract_text(page: str | Column) -> Column:
    """Main text of an HTML column, never NULL."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) for page in batch], dtype=object)

    return extract(F.col(page) if isinstance(page, str) else page)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of ``pages``: ``page_id, url, text, n_chars``."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", extract_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
