"""Main text of web pages.

Each page becomes a tree.  Subtrees that are page furniture by their tag, role or name (menus,
adverts, forms, reader comments and so on) are left out.  Every paragraph of the rest passes points
for its length and commas to the elements around it, the nearest getting most; an element's points
are discounted by the share of its text that is links.  The element with most points holds the
article.  Siblings that have a fair part of its points, or are prose themselves, belong to it too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.llm.columns import from_texts

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset("p pre blockquote li dd dt td th figcaption".split())
LISTS = frozenset("ul ol dl table".split())
ARTICLE = frozenset("article main".split())
#: An opening tag closes an element of these that is still open: (what may be closed, what it can't reach past).
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "a": ({"a"}, {"td", "li"}), "option": ({"option"}, {"select"}),
}
FURNITURE_TAGS = frozenset(
    "head script style noscript template svg math canvas nav aside footer form button select textarea input iframe object audio video dialog menu".split()
)
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar status".split())
#: Words in class and id names that mark furniture.
FURNITURE_NAMES = frozenset(
    """ad adbox ads adsbygoogle adsense adslot adunit advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies disqus
    footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination paywall popup
    promo promotion related replies respond search share sharing shoutbox sidebar sidenav signup skip social sponsor sponsored
    subscribe subscription toolbar topbar topnav widget widgets""".split()
)
#: The same, unless they stand inside an article, where they hold its title.
HEADER_NAMES = frozenset("header pageheader siteheader".split())
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

#: Points for an article or main tag, and how many levels of ancestors a paragraph's points reach.
TAG_POINTS, LEVELS = 25.0, 4


class _Page(HTMLParser):
    """Elements in page order (each after its parent) and the text pieces between tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.dropped, self.link, self.article = ["#page"], [0], [False], [False], [False]
        self.open = [0]
        self.times: Counter[str] = Counter()  # open elements by tag
        self.breaks = 0
        self.pieces: list[tuple[int, int, str]] = []  # element, breaks before it, text

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.breaks += 1
            if tag not in VOID:
                self._close({"p"}, {"table", "button", "object"})
        if tag in VOID:
            return
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        above = self.open[-1]
        self.tag.append(tag)
        self.parent.append(above)
        self.link.append(self.link[above] or tag == "a")
        inside = self.article[above]
        furniture = _is_furniture(tag, attrs, inside)
        self.dropped.append(self.dropped[above] or furniture)
        self.article.append(inside or tag in ARTICLE and not furniture)
        self.open.append(len(self.tag) - 1)
        self.times[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.breaks += 1
            self._close({tag}, set())
        elif self.times[tag]:
            for depth in range(len(self.open) - 1, 0, -1):
                name = self.tag[self.open[depth]]
                if name == tag:
                    self._leave(depth)
                    return
                if name not in INLINE:
                    return

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash doesn't close an element in HTML

    def handle_data(self, data: str) -> None:
        at = self.open[-1]
        if not self.dropped[at]:
            self.pieces.append((at, self.breaks, data))

    def _leave(self, depth: int) -> None:
        self.times.subtract(self.tag[i] for i in self.open[depth:])
        del self.open[depth:]

    def _close(self, tags: set[str], barriers: set[str]) -> None:
        if not any(self.times[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.tag[self.open[depth]]
            if name in tags:
                self._leave(depth)
                return
            if name in barriers:
                return


def _is_furniture(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    if tag in FURNITURE_TAGS or tag == "header" and not in_article:
        return True
    if not attrs or tag in ("html", "body"):
        return False
    for name, value in attrs:
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "role" and value and value.lower() in FURNITURE_ROLES:
            return True
        if name == "style" and value and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
            return True
        if name in ("class", "id") and value:
            for part in value.split():
                words = [w.lower() for w in _NAME_WORDS.findall(part)]
                if words and words[0] in ("has", "with", "no", "without"):
                    continue  # tells about the layout around the element
                if FURNITURE_NAMES.intersection(words) or not in_article and HEADER_NAMES.intersection(words):
                    return True
    return False


def main_text(html: str | None) -> str:
    """The article of a page as one line of text; empty if there is none.

    White space inside a block becomes one space, and blocks are joined by one space in page order.
    """
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    tag, parent = page.tag, page.parent
    n = len(tag)
    chars, linked, links, points, commas = [0] * n, [0] * n, [0] * n, [0.0] * n, [0] * n
    for at, _, text in page.pieces:
        size = len(text.strip())
        chars[at] += size
        linked[at] += size * page.link[at]
        commas[at] += text.count(",") + text.count("、") + text.count("،")
    for i in range(n - 1, 0, -1):
        up = parent[i]
        links[i] += tag[i] == "a"
        if tag[i] in INLINE:
            commas[up] += commas[i]
        elif chars[i]:
            # The text of elements below has left its points there; only a paragraph has points of its own.
            if tag[i] in PARAGRAPHS or not points[i]:
                own, share = 1 + commas[i] + min(chars[i] / 100, 3), 1.0
                at = i if tag[i] not in PARAGRAPHS else up
                for level in range(LEVELS):
                    points[at] += own * share
                    share = 1 / (2 * (level + 1))
                    if not at:
                        break
                    at = parent[at]
        chars[up] += chars[i]
        linked[up] += linked[i]
        links[up] += links[i]

    def score(i: int) -> float:
        bonus = TAG_POINTS if tag[i] in ARTICLE and chars[i] else 0.0
        return (points[i] + bonus) * (1 - linked[i] / max(chars[i], 1))

    candidates = [i for i in range(n) if not page.dropped[i] and chars[i] and tag[i] not in INLINE and tag[i] not in PARAGRAPHS]
    if not candidates:
        return ""
    best = max(candidates, key=lambda i: (score(i), -i))
    enough = score(best) * 0.2

    def belongs(i: int) -> bool:
        if i == best:
            return True
        if tag[i] in HEADINGS:
            return tag[i] == "h1"
        if tag[i] in PARAGRAPHS:
            return chars[i] > 80 and linked[i] < 0.25 * chars[i]
        return tag[i] not in INLINE and score(i) >= enough and linked[i] < 0.5 * chars[i]

    kept = [False] * n
    for i in range(n):
        menu = tag[i] in LISTS and links[i] >= 3 and linked[i] > 0.8 * chars[i]
        kept[i] = not page.dropped[i] and not menu and (i and kept[parent[i]] or (i == best or best and i and parent[i] == parent[best]) and belongs(i))
    out: list[str] = []
    last = -1
    for at, breaks, text in page.pieces:
        if kept[at]:
            if breaks != last:
                out.append(" ")
                last = breaks
            out.append(text)
    return " ".join("".join(out).split())


def extract_main_text(pages: DataFrame, html: str = "html", result: str = "text") -> DataFrame:
    """Add the string column ``result``, the main text of the page in the column ``html``.

    Pages of any length are read whole.  Null and empty pages, and pages that are furniture only,
    give an empty text.  Every row comes back once; a column already named ``result`` is replaced.
    """

    def extract(texts: Sequence[str | None]) -> list[tuple[str]]:
        return [(main_text(t),) for t in texts]

    return pages.withColumn(result, from_texts(F.col(html), "text string", lambda: extract).getField("text"))
