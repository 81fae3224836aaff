"""Main text of web pages by composite text density.

Every element gets a density: characters per tag, raised where they are not
link text and compared with how much of the whole page is.  An element's sum
of child densities is largest for the element that holds the article's
paragraphs.  The lowest density on the path from there up to the body is the
threshold for content: below it, link lists, teasers and notes are left aside.
An <article> or <main> around that element bounds the text; without one, its
parent does.  Bare text, paragraphs and headings inside these bounds stay
however short they are.

Elements that are never part of an article, by their tag or by a whole name in
their class, id or role, are taken out before anything is counted.  Where such a
name is only a part of a longer one, as in "comment-list" or "with-sidebar", the
element goes too, unless the page's main text is in it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    # A quote opens a value right after "=" only; elsewhere it is a character like any other.
    r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^<>])*+)>",
    re.DOTALL)
_PARTS = re.compile(r"[a-z]+")
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
_NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.IGNORECASE)

NO_CONTENT = frozenset(
    "aside button canvas datalist dialog footer form head iframe input label menu nav noscript "
    "object select svg template textarea".split())
RAW_TEXT = frozenset("script style textarea title noscript iframe template".split())
EMPTY = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split())
# An opening tag ends an open element of these kinds that no enclosing one shields.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
        "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SHIELDS = frozenset("article body div dl main ol section table td th ul".split())
FRAMES = SHIELDS.union(ENDS, *ENDS.values())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
GROUPS = frozenset(
    "article blockquote center details div dl fieldset figure ol section table ul".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement adverts advertising banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu nav "
    "navbar navigation newsletter notice notices pager pagination popup promo promoted promotion "
    "related reply replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split())
MAIN_TEXT_SHARE = 0.1  # of the densest element's sum, from which text elsewhere is the main text


@dataclass
class Element:
    """An element with its text and the counts of its whole subtree."""

    tag: str
    parent: Element | None = None
    dropped: bool = False
    doubtful: bool = False
    parts: list[Element | str] = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    lines: int = 0
    link_lines: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    def children(self) -> Iterator[Element]:
        return (p for p in self.parts if isinstance(p, Element))


def _boilerplate(tag: str, attributes: str, parent: Element) -> tuple[bool, bool]:
    """Whether an element is boilerplate for certain, and whether its names hint at it."""
    if tag in NO_CONTENT or tag in RAW_TEXT:
        return True, False
    if tag == "header" and parent.tag not in ("article", "section", "main"):
        return True, False
    if not attributes or tag in ("html", "body", "article", "main"):
        return False, False
    # Of attributes that repeat, the first counts.
    given = {name.lower(): value.strip("\"'") for name, value in
             reversed(_ATTRIBUTE.findall(attributes))}
    names = " ".join(given.get(a, "") for a in ("class", "id", "role")).lower()
    return (not BOILERPLATE_NAMES.isdisjoint(names.split())
            or given.get("hidden", "until-found").lower() != "until-found"
            or bool(_NOT_SHOWN.search(given.get("style", ""))),
            not BOILERPLATE_NAMES.isdisjoint(_PARTS.findall(names)))


class _Page:
    """The open elements of a page that is being read, innermost in ``now``."""

    def __init__(self) -> None:
        self.now = self.root = Element("html")
        self.open = Counter()
        # Per open element, the innermost block and the innermost frame around it or itself.
        self.blocks, self.frames = [self.root], [self.root]

    def push(self, element: Element) -> None:
        self.now = element
        self.open[element.tag] += 1
        self.blocks.append(element if element.tag in BLOCKS else self.blocks[-1])
        self.frames.append(element if element.tag in FRAMES else self.frames[-1])

    def close(self, element: Element) -> None:
        """Close ``element``, which is open and not the root, and all within it."""
        while self.now is not element.parent:
            self.open[self.now.tag] -= 1
            self.now = self.now.parent
            self.blocks.pop()
            self.frames.pop()

    def make_room(self, tag: str) -> None:
        """Close what a new element of this kind ends."""
        if (tag in BLOCKS or tag in ENDS) and self.blocks[-1].tag == "p":
            self.close(self.blocks[-1])
        ends = ENDS.get(tag, ())
        if self.frames[-1].tag in ends and self.frames[-1].parent:
            self.close(self.frames[-1])
            if tag == "tr" and self.frames[-1].tag == "tr":  # the cell was in a row
                self.close(self.frames[-1])


def parse(page: str) -> Element:
    """The page's elements under one root; unclosed and stray tags are tolerated."""
    state, at = _Page(), 0
    while True:
        now = state.now
        mark = _MARKUP.search(page, at)
        text = page[at:mark.start() if mark else len(page)]
        if text and not now.dropped:
            now.parts.append(html.unescape(text))
        if not mark:
            return state.root
        at = mark.end()
        if not mark[2]:
            continue
        tag = mark[2].lower()
        if mark[1]:
            if state.open[tag]:
                while state.now.tag != tag:
                    state.close(state.now)
                state.close(state.now)
            continue
        if tag == "html":
            continue
        state.make_room(tag)
        now = state.now
        certain, doubtful = _boilerplate(tag, mark[3], now)
        element = Element(tag, now, now.dropped or certain, doubtful)
        if not element.dropped:
            now.parts.append(element)
        if tag in RAW_TEXT:
            end = re.compile(f"</{tag}[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in EMPTY:
            state.push(element)


def _measure(root: Element) -> list[Element]:
    """Fill in counts, densities and their sums; return all elements, parents first."""
    order = [root]
    for element in order:
        order.extend(element.children())
    for element in reversed(order):
        own = sum(len("".join(p.split())) for p in element.parts if isinstance(p, str))
        below = list(element.children())
        element.lines = element.link_lines = 0
        element.chars = own + sum(c.chars for c in below)
        element.tags = len(below) + sum(c.tags for c in below)
        element.link_chars = (element.chars if element.tag == "a"
                              else sum(c.link_chars for c in below))
        element.link_tags = sum((c.tag == "a") + c.link_tags for c in below)
        # A table row is one line; links between blocks are lines of their own.
        if element.tag != "tr" and any(c.lines for c in below):
            alone = [c for c in below if c.chars and not c.lines and not own]
            element.lines = sum(c.lines for c in below) + len(alone) + (own > 0)
            element.link_lines = sum(c.link_lines for c in below) + sum(
                c.link_chars == c.chars for c in alone)
        elif element.chars and element.tag in BLOCKS:
            element.lines, element.link_lines = 1, int(element.link_chars == element.chars)
    linked = root.link_chars / max(root.chars, 1)
    for element in reversed(order):
        chars, links, tags = element.chars, element.link_chars, max(element.tags, 1)
        element.density = 0.0
        if chars:
            # Links weigh by their share here and in the page; without any, nothing is scaled.
            base = log(chars / max(chars - links, 1) * links + linked * chars + e)
            unlinked = chars / max(links, 1) * tags / max(element.link_tags, 1)
            element.density = chars / tags * max(0.0, log(unlinked)) / max(1.0, log(base))
        element.density_sum = sum(c.density for c in element.children())
    return order


def _without_doubtful(root: Element, order: list[Element]) -> list[Element]:
    """The elements left once doubtful ones are gone, but for those around the main text."""
    if not any(x.doubtful for x in order):
        return order
    best = max(order, key=lambda x: x.density_sum)
    path, above = set(), best
    while above:
        path.add(id(above))
        above = above.parent
    # How many doubtful elements around the densest text an element is in, and for each
    # such depth the densest text outside of all further ones.
    depth, densest = {id(None): 0}, Counter()
    for element in order:
        around = depth.get(id(element.parent))
        if around is not None and (id(element) in path or not element.doubtful):
            depth[id(element)] = around = around + element.doubtful
            densest[around] = max(densest[around], sum(
                c.density for c in element.children() if not c.doubtful))
    kept = min((d for d, text in densest.items() if text >= MAIN_TEXT_SHARE * best.density_sum),
               default=depth[id(best)])
    for element in order:
        element.doubtful &= id(element) not in path or depth[id(element)] > kept
    for element in order:
        element.parts = [p for p in element.parts if isinstance(p, str) or not p.doubtful]
    return _measure(root)


def content_root(root: Element) -> Element:
    """The element that bounds the main text; what does not belong to it is marked dropped."""
    order = _without_doubtful(root, _measure(root))
    best = max(order, key=lambda x: x.density_sum)
    if not best.density_sum:
        return root  # no element below the body has text
    threshold, path, bounds = best.density, {id(best)}, None
    above: Element | None = best
    while above:
        path.add(id(above))
        if above.parent:
            threshold = min(threshold, above.density)
        if above.tag in ("article", "main"):
            bounds = above
        above = above.parent
    named = bounds is not None
    bounds = bounds or best.parent or best
    left = [bounds]
    while left:
        element = left.pop()
        # Without a tag that names the article, thin groups beside it are not known to be its own.
        beside = not named and element is not best and id(element) in path
        before = None
        for part in element.children():
            # What follows a heading of the article belongs to it, like a list of sources.
            headed, before = not beside and before in HEADINGS, part.tag
            if not headed and id(part) not in path and part.density < threshold and (
                    part.tag in GROUPS or part.tag == "td" and id(element) in path - {id(best)}):
                part.dropped = beside or 3 * part.link_lines >= max(part.lines, 1)
            if not part.dropped:
                left.append(part)
    return bounds


def main_text(page: str | None) -> str:
    """The article's text: a line for each block, white space in it made single spaces."""
    lines: list[list[str]] = [[]]

    left: list[Element | str | None] = [content_root(parse(page or ""))]
    while left:
        part = left.pop()
        if part is None:
            lines.append([])
        elif isinstance(part, str):
            lines[-1].append(part)
        elif part.tag == "br":
            lines[-1].append(" ")
        elif not part.dropped:
            if part.tag in BLOCKS:
                lines.append([])
                left.append(None)
            left.extend(reversed(part.parts))
    return "\n".join(filter(None, (" ".join("".join(x).split()) for x in lines)))


def extract_text(pages: DataFrame, *, html: str = "html", name: str = "text") -> DataFrame:
    """Add the string column ``name``: the main text of each whole page, empty if none.

    A null page counts as empty.  A column of that name is replaced.
    """
    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    return pages.withColumn(name, extract(F.col(html)))
