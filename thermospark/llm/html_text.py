"""The main text of HTML pages by composite text density.

Every node of a page's tree gets its characters per tag, lowered where much of
the text stands in links. Densities are summed over a node's children; the node
with the largest sum is the core of the article, and it grows towards the body
for as long as the parent is at least as dense as the body itself. Blocks beside it
that are as dense as the thinnest node on the way to the body belong to it too.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that begin a new block of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "figcaption", "figure",
    "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section",
    "summary", "table", "tr", "ul",
}
# Elements that part words without beginning a block.
SPACES = {"br", "td", "th"}
# Elements whose end a later one implies.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = {"ul", "ol", "dl", "table", "div", "section", "article", "body", "select"}
# Elements that never hold an article's text.
DROPPED = {
    "aside", "button", "canvas", "dialog", "embed", "footer", "form", "head", "iframe", "label", "menu", "nav", "noscript",
    "object", "script", "select", "style", "svg", "template", "textarea", "title",
}
DROPPED_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "menu", "navigation", "search"}
# Classes and ids that mark page furniture: one of these names, alone or with words that only say what kind of box it is.
DROPPED_NAMES = re.compile(
    r"(?<!\S)(?:(?:site|page|main|top|bottom|left|right|global|primary|secondary|post|article|entry|user|reader|social|cookie)[-_])*"
    r"(?:ads?|adverts?|advertisements?|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|nav|navbar|navigation|newsletter|notices?|"
    r"popup|promo|related|replies|share|sharing|sidebar|social|sponsored|sponsors?|subscribe|toolbar|widget)"
    r"(?:[-_](?:area|banner|bar|block|box|buttons?|container|content|footer|form|header|inner|items?|left|links?|list|menu|posts?|right|section|slot|thread|unit|wrap|wrapper|\d+))*(?!\S)"
)
ARTICLES = {"article", "main"}


class Page(HTMLParser):
    """A page's tree as parallel lists; a node's parent always comes before it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.marked, self.texts = ["html"], [0], [False], []
        self.within = [False]  # whether a node is an article or inside one
        self.open, self.count = [0], Counter()  # open nodes, and how many of each tag

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![...]>`` has no meaning in a page; like browsers, take it for a comment up to the next ``>``."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.close_within({"p"}, {"button", "td", "th", *HOLDERS})
        if tag in CLOSES:
            self.close_within(CLOSES[tag], HOLDERS)
        if tag == "html" or tag == "body" and self.count["seen body"]:
            return
        self.count["seen body"] += tag == "body"
        names = dict(attrs)
        named = f"{names.get('class') or ''} {names.get('id') or ''}".lower()
        inside = self.within[self.open[-1]]
        furniture = bool(DROPPED_NAMES.search(named))
        marked = (
            tag in DROPPED
            or tag == "header" and not inside
            or (names.get("role") or "").lower() in DROPPED_ROLES
            or "hidden" in names
            or tag not in ("main", "html", "body") and furniture
        )
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.marked.append(marked)
        self.within.append(inside or tag in ARTICLES)
        if tag in ARTICLES and not inside and not marked:  # a wrapper named after its sidebar or menu still holds the article
            for i in self.open:
                self.marked[i] &= self.tags[i] in DROPPED
        if tag in SPACES:
            self.handle_data(" ")
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)
            self.count[tag] += 1

    def close(self, depth: int | None = None) -> None:
        """Close all nodes from ``depth`` on; without it, end the page."""
        if depth is None:
            super().close()
            return
        for i in self.open[depth:]:
            self.count[self.tags[i]] -= 1
        del self.open[depth:]

    def close_within(self, tags: set[str], limits: set[str]) -> None:
        if not any(self.count[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                self.close(depth)
                return
            if tag in limits:
                return

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1) if self.count[tag] else ():
            if self.tags[self.open[depth]] == tag:
                self.close(depth)
                return

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], len(self.tags), data))

    def main_text(self) -> str:
        """The chosen subtree's text, a line per block."""
        n, parents, tags = len(self.tags), self.parents, self.tags
        gone = self.marked
        link = [False] * n
        for i in range(1, n):
            gone[i] |= gone[parents[i]]
            link[i] = tags[i] == "a" or link[parents[i]]
        chars, linked, below, links, sums = [0] * n, [0] * n, [0] * n, [0] * n, [0.0] * n
        for node, _, text in self.texts:
            if not gone[node]:
                size = 0 if text.isspace() else len(text)
                chars[node] += size
                linked[node] += size * link[node]
        for i in range(n - 1, 0, -1):
            if not gone[i]:
                for counts, own in ((chars, 0), (linked, 0), (below, 1), (links, tags[i] == "a")):
                    counts[parents[i]] += counts[i] + own
        body = next((i for i, tag in enumerate(tags) if tag == "body"), 0)
        share = linked[body] / max(chars[body], 1)

        def density(i: int) -> float:
            """Characters per tag; in a page with links, scaled by the logarithm that weighs text against link text."""
            size, text_links = chars[i], linked[i]
            if gone[i] or not size:
                return 0.0
            plain = size / max(below[i], 1)
            base = log(log(size / max(size - text_links, 1) * text_links + share * size + e))
            ratio = size / max(text_links, 1) * max(below[i], 1) / max(links[i], 1)
            return plain * log(ratio) / base if base > 0 else plain

        dense = [density(i) for i in range(n)]
        for i in range(1, n):
            if tags[i] in BLOCKS:
                sums[parents[i]] += dense[i]
        best = max(range(n), key=lambda i: (sums[i], -i)) if any(sums) else body
        while best not in (0, body) and tags[best] not in ARTICLES and parents[best] not in (0, body):
            if dense[parents[best]] < dense[body]:
                break
            best = parents[best]
        # What else is as dense as the path from the core to the body belongs to the text: the blocks beside it, or other articles.
        path, least = best, dense[best]
        while path not in (0, body):
            path = parents[path]
            least = min(least, dense[path]) if chars[path] else least
        if tags[best] in ARTICLES:
            beside = [i for i in range(1, n) if tags[i] in ARTICLES and not self.within[parents[i]]]
        else:
            beside = [i for i in range(1, n) if parents[i] == parents[best] and tags[i] in BLOCKS] if parents[best] in (0, body) else []
        return self.text_below({best, *(i for i in beside if chars[i] and dense[i] >= least)}, gone)

    def text_below(self, tops: set[int], gone: list[bool]) -> str:
        inside = [False] * len(self.tags)
        block = [0] * len(self.tags)
        for i in range(len(self.tags)):
            inside[i] = i in tops or i > 0 and inside[self.parents[i]]
            block[i] = i if self.tags[i] in BLOCKS or not i else block[self.parents[i]]
        lines, last, seen = [[]], None, 0
        for node, count, text in self.texts:
            broken = any(self.tags[i] in BLOCKS for i in range(seen, count))
            seen = count
            if inside[node] and not gone[node]:
                if block[node] != last or broken:
                    lines.append([])
                lines[-1].append(text)
            last = block[node]
        return "\n".join(filter(None, (" ".join("".join(line).split()) for line in lines)))


def page_text(html: str | None) -> str:
    """The article of one page; empty for null, empty or text-free pages."""
    if not html:
        return ""
    page = Page()
    page.feed(html + "-->" * (html.rfind("<!--") > html.rfind("-->")))  # an open comment lasts to the end
    page.close()
    return page.main_text()


def main_text(html: Column) -> Column:
    """The main text of an HTML column, without menus, adverts, forms, scripts, comments and other page furniture.

    Null, empty and text-free pages give an empty text. Unclosed and unknown
    tags, and malformed declarations, are read as browsers do. Time grows with a
    page's length, however deep its elements are nested.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([page_text(page.as_py()) for page in pages], pa.string())

    return extract.asNondeterministic()(html)
