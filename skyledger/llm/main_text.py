"""Main text of web pages by scoring the element tree.

Every paragraph earns points for its length and commas and passes them to its
ancestors, half as many with each level. A container's points are discounted by
the share of its text that stands in links. The best container is kept, or the
whole article or main element around it, with those siblings that look like
further parts of the same text. Without such an element, titles, leads, tables
and lists may stand anywhere around the container, so everything around it is
kept but for groups of links. Parts that never belong to it (navigation,
headers and footers of the page, side bars, forms, scripts, notices, adverts,
comments) are dropped before scoring.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, functions as F

#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never part of the main text.
DROPPED = frozenset(
    "script style noscript template svg annotation iframe object canvas video audio head title nav aside footer form button select "
    "textarea dialog menu".split())
#: Elements that end one block of text and begin another.
BLOCKS = frozenset(
    "address article blockquote body br center dd details div dl dt figcaption figure footer h1 h2 h3 h4 h5 h6 header hr html li "
    "main ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that a new element of the same group closes, up to the nearest border.
CLOSED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
             "option": ({"option"}, {"select"})}
#: Words in a class, id or role that mark parts around the main text.
AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|gdpr|popup|modal|overlay|newsletter|subscribe|"
    r"nav\w*|menu|breadcrumbs?|sidebar|side|aside|footer|masthead|comments?|disqus|replies|respond|share|sharing|social|related|"
    r"recommend\w*|widget|toolbar|pagination|pager|login|signup|search|complementary|contentinfo|alert|hidden)(?:$|[\s_-])", re.I)
#: Names inside an article mark such parts only if all their words are of this kind or of the kind above.
PLAIN = re.compile(r"(?:area|bar|block|box|buttons?|container|content|form|inner|item|links?|list|section|slot|unit|wrap|wrapper)$", re.I)
#: Containers that are the main text by definition are never dropped for their class.
MAIN = frozenset({"article", "main", "body", "html"})
TEXT = frozenset("p h1 h2 h3 h4 h5 h6".split())
SPACE = re.compile(r"\s+")


def _marked(names: str, tag: str, in_article: bool) -> bool:
    """Whether the class, id or role of an element marks a part around the main text.

    Titles and paragraphs of an article often carry ids made of their own words, such as
    "side-effects"; they are never marked, and other elements there only by whole names.
    """
    if not in_article:
        return bool(AROUND.search(names))
    if tag in TEXT:
        return False
    return any(AROUND.search(name) and all(AROUND.search(w) or PLAIN.match(w) for w in re.split("[_-]+", name) if w) for name in names.split())


class _Element:
    __slots__ = ("name", "parent", "parts", "dropped", "points", "letters", "linked")

    def __init__(self, name: str, parent: _Element | None, dropped: bool) -> None:
        self.name, self.parent, self.dropped = name, parent, dropped
        self.parts: list[_Element | str] = []
        self.points, self.letters, self.linked = 0.0, 0, 0


class _Tree(HTMLParser):
    """Builds the tree of a page, forgiving about tags that are left open or closed twice."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Element("", None, False)
        self.elements = [self.root]
        #: Open elements from the root on, and the depths at which each name is open.
        self.path = [self.root]
        self.depths: dict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS and tag != "br":
            self._close({"p"}, {"table", "td", "th", "button", "object"})
        if tag in CLOSED_BY:
            self._close(*CLOSED_BY[tag])
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" or k == "style" and re.search(r"display\s*:\s*none", v or "")
                     for k, v in attrs)
        in_article = bool(self.depths["article"] or self.depths["main"])
        header = tag == "header" and not in_article
        dropped = self.at.dropped or tag in DROPPED or header or tag not in MAIN and (hidden or _marked(marks, tag, in_article))
        element = _Element(tag, self.at, dropped)
        self.at.parts.append(element)
        self.elements.append(element)
        if tag not in EMPTY:
            self.depths[tag].append(len(self.path))
            self.path.append(element)
            self.at = element

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, {"table", "td", "th"} - {tag} if tag not in ("table", "tr", "tbody", "body", "html", "article", "main") else set())

    def handle_data(self, data: str) -> None:
        if not self.at.dropped:
            self.at.parts.append(data)

    def _close(self, names: set[str], borders: set[str]) -> None:
        """Close the innermost open element of these names, unless a border lies deeper."""
        deepest = lambda group: max((self.depths[n][-1] for n in group if self.depths[n]), default=0)
        depth = deepest(names)
        if depth and depth >= deepest(borders):
            while len(self.path) > depth:
                self.depths[self.path.pop().name].pop()
            self.at = self.path[-1]


def _score(elements: list[_Element]) -> None:
    """Points, letters and linked letters of every element, children before parents."""
    for element in reversed(elements):
        own = sum(len(SPACE.sub("", p)) for p in element.parts if isinstance(p, str))
        element.letters += own
        if element.name == "a":
            element.linked = element.letters
        if element.name in ("p", "pre", "blockquote", "li", "td", "div", "section", "article", "main", "body") and own:
            commas = sum(p.count(",") for p in element.parts if isinstance(p, str))
            element.points += 1 + commas + min(own / 100, 30)
        if element.parent is not None and not element.dropped:
            element.parent.letters += element.letters
            element.parent.linked += element.linked
            element.parent.points += element.points / 2


def _worth(element: _Element) -> float:
    return element.points * (1 - element.linked / element.letters) if element.letters else 0.0


def _blocks(elements: list[_Element]) -> Iterator[str]:
    """Text blocks below some elements, in page order and without recursion."""
    text: list[str] = []
    todo: list[_Element | str | None] = list(reversed(elements))
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            text.append(part)
        elif part is None or part.name in BLOCKS:
            if block := SPACE.sub(" ", "".join(text)).strip():
                yield block
            text = []
        if isinstance(part, _Element) and not part.dropped:
            todo += [None] * (part.name in BLOCKS) + part.parts[::-1]
    if block := SPACE.sub(" ", "".join(text)).strip():
        yield block


def extract(html: str) -> str:
    """Main text of a page: blocks in page order, one per line; empty if there is none."""
    tree = _Tree()
    tree.feed(html)
    if not re.match(r"<[a-zA-Z/!?]", tree.rawdata):  # a tag that the page breaks off in is no text
        tree.close()
    _score(tree.elements)
    containers = [e for e in tree.elements if not e.dropped and e.name not in ("p", "a", "li", "td", "tr", "b", "i", "span")]
    best = max(containers, key=_worth)
    while best.parent is not None and (best.name in ("h1", "h2", "h3") or _worth(best.parent) > 0.75 * _worth(best)):
        best = best.parent
    least = max(2.0, 0.2 * _worth(best))
    above = [best]
    while above[-1].parent is not None:
        above.append(above[-1].parent)
    if not any(e.name in ("main", "article") for e in above):
        for inner, outer in zip(above, above[1:]):
            for e in outer.parts:
                if isinstance(e, _Element) and e is not inner and e.linked > 0.5 * e.letters:
                    e.dropped = True
        return "\n".join(_blocks(above[-1:]))
    for name in ("main", "article"):
        best = next((e for e in reversed(above) if e.name == name), best)
    siblings = [best]
    if best.parent is not None:
        siblings = [e for e in best.parent.parts if e is best or isinstance(e, _Element) and not e.dropped and (
            _worth(e) >= least or e.name in ("h1", "h2", "h3", "p") and e.linked < 0.3 * e.letters)]
    return "\n".join(_blocks(siblings))


def main_text(html: Column) -> Column:
    """Main text of a column of whole pages; NULL and empty pages give an empty text."""
    return F.pandas_udf(lambda pages: pages.map(extract), "string")(F.coalesce(html, F.lit("")))
