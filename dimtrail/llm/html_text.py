"""Main text of web pages by composite text density.

Every element gets its number of characters per tag, lowered where much of its text is links.
The element whose children's densities add up to most holds the article; other parts of the
page count if they are at least as dense as every element between it and the body.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A comment, tag or declaration.  Quotes enclose a value only right after "=" and if the tag goes
#: on or ends behind them.  What has begun always matches, so no stretch is read again and again.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)"""
                   r"""((?:[^=>]++|=\s*+(?:(?:"[^"]*+"|'[^']*+')(?=[\s/>])|[^\s>]*+))*+)(?:>|\Z)|<[!?][^>]*+>""", re.S)
RAW = ("script", "style", "textarea", "title", "noscript", "template", "iframe", "svg")
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em",
          "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br", "img"}
#: Elements that hold no part of the article, unless they are wrapped around all of it.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head", "object",
         "audio", "video", "canvas"}
#: Words in class, id or role that name the parts around an article, or a wrapper of both.
AROUND = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|"
                    r"disqus|footer|menu|nav|navbar|navigation|newsletter|notice|popup|promo|"
                    r"related|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)"
                    r"(?:$|[\s_-])", re.I)
ARTICLE = {"article", "main"}
LITTLE = 250   # characters; an article with less is none if a part left out holds ten times as much
NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: An opening tag ends open elements of these names, up to the enclosing element named last.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}),
        "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}),
        "th": ({"td", "th"}, {"tr"}), "option": ({"option"}, {"select"})}


class Open:
    """The open elements, also by name, so that a tag finds the one it closes at once."""

    def __init__(self, root: Element):
        self.path, self.named = [root], defaultdict(list)

    def innermost(self, names: set[str]) -> Element | None:
        return max((self.named[n][-1] for n in names if self.named[n]), key=lambda e: e.depth,
                   default=None)

    def enter(self, element: Element) -> None:
        self.path.append(element)
        self.named[element.name].append(element)

    def close(self, element: Element) -> None:
        while self.path[-1] is not element:
            self.named[self.path.pop().name].pop()
        self.named[self.path.pop().name].pop()


class Element:
    __slots__ = ("name", "parent", "depth", "children", "parts", "around", "tags", "chars",
                 "link_tags", "link_chars", "density", "total")

    def __init__(self, name: str, parent: Element | None, around: bool = False):
        self.name, self.parent, self.around = name, parent, around
        self.depth = parent.depth + 1 if parent else 0
        self.children: list[Element] = []
        self.parts: list[Element | str] = []   # child elements and texts in page order
        self.tags = self.chars = self.link_tags = self.link_chars = 0
        self.density = self.total = 0.0


def parse(page: str) -> Element:
    """The block elements of a page; inline elements only count as links or not."""
    root = node = Element("body", None)
    opened = Open(root)
    at, link = 0, 0
    position, size = 0, page.rfind(">") + 1   # no tag ends behind the last ">"

    def text(piece: str) -> None:
        if piece:
            node.parts.append(piece)
            n = len("".join(piece.split()))
            node.chars += n
            node.link_chars += n if link else 0

    while position < size:
        m = TOKEN.search(page, position, size)
        if not m:
            break
        text(page[at:m.start()])
        at = position = m.end()
        closing, name, rest = m[1], (m[2] or "").lower(), m[3] or ""
        if not name:
            if m[0].startswith("<!--") and not m[0].endswith("-->"):
                at = len(page)
            continue
        if name in RAW and not closing:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = position = end.end() if end else len(page)
        elif name in INLINE:
            if name == "a":
                link = 0 if closing else 1
                node.link_tags += link
            elif name == "br":
                node.parts.append(" ")
        elif closing:
            if found := opened.innermost({name}):
                opened.close(found)
                node, link = found.parent, 0
        elif name in ("html", "body") or name in VOID:
            node.tags += name in VOID
        else:
            ends, within = ENDS.get(name, (set(), set()))
            ended, limit = opened.innermost(ends), opened.innermost(within)
            if name not in ENDS and node.name == "p":
                ended = node
            if ended and (limit is None or limit.depth < ended.depth):
                opened.close(ended)
                node = ended.parent
            named = " ".join(x for found in NAMED.findall(rest) for x in found)
            around = name in ASIDE or bool(AROUND.search(named)) or (
                name == "header" and not opened.innermost(ARTICLE))
            child = Element(name, node, around)
            node.children.append(child)
            node.parts.append(child)
            opened.enter(child)
            node, link = child, 0
    text(page[at:])
    return root


def _inside(node: Element | None, names: set[str]) -> Element | None:
    while node is not None and node.name not in names:
        node = node.parent
    return node


def open_wrappers(root: Element) -> None:
    """Look into named parts that turn out to be wrapped around the article.

    These hold an article or main element, or most of the page's text outside links, while the
    rest of the page has next to none.  Their own parts are then judged in the same way.
    """
    nodes = [root]
    for node in nodes:
        nodes.extend(node.children)
    plain, inside = {}, {}   # text outside links; the same within article elements
    for node in reversed(nodes):
        plain[node] = node.chars - node.link_chars + sum(plain[c] for c in node.children)
        inside[node] = (plain[node] if node.name in ARTICLE and not node.around
                        else sum(inside[c] for c in node.children))
    article, turn = 0, count()
    by_article, by_text = [], []   # parts left out, those with most text first

    def look_into(top: Element, within: bool) -> None:
        nonlocal article
        stack = [(top, within)]
        while stack:
            node, within = stack.pop()
            within = within or node.name in ARTICLE
            article += (node.chars - node.link_chars) * within
            for c in node.children:
                if c.around:
                    heappush(by_article, (-inside[c], next(turn), c, within))
                    heappush(by_text, (-plain[c], next(turn), c, within))
                else:
                    stack.append((c, within))

    def wrappers(parts: list, least: int) -> list[tuple[Element, bool]]:
        found = []
        while parts and (-parts[0][0] > max(10 * article, least) or not parts[0][2].around):
            _, _, c, within = heappop(parts)
            if c.around:
                found.append((c, within))
        return found

    look_into(root, False)
    while article < LITTLE:
        found = wrappers(by_article, 0) or wrappers(by_text, plain[root] // 2)
        if not found:
            return
        for c, _ in found:
            c.around = False
        for c, within in found:
            look_into(c, within)


def _in_order(root: Element) -> list[Element]:
    """Elements that may hold the article, parents first."""
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        node.children = [c for c in node.children if not c.around]
        found.append(node)
        stack.extend(reversed(node.children))
    return found


def measure(nodes: list[Element]) -> None:
    """Composite text density of each element and the sum over its children."""
    for node in reversed(nodes):
        for c in node.children:
            node.tags += c.tags + 1
            node.chars += c.chars
            node.link_tags += c.link_tags
            node.link_chars += c.link_chars
    body = nodes[0]
    linked = body.link_chars / max(1, body.chars)
    for node in reversed(nodes):
        chars, links = node.chars, node.link_chars
        if chars:
            base = math.log(chars * links / max(1, chars - links) + linked * chars + math.e)
            ratio = chars / max(1, links) * max(1, node.tags) / max(1, node.link_tags)
            node.density = chars / max(1, node.tags) * math.log(max(ratio, 1.0) + 1) / math.log(
                base + 1)
        node.total = sum(c.density for c in node.children)


def main_elements(root: Element) -> list[Element]:
    """The elements that hold the main text, in page order.

    An article may be cut into several article elements side by side; those that are not mostly
    links all count, however dense they are.
    """
    open_wrappers(root)
    nodes = _in_order(root)
    measure(nodes)
    best = max(nodes, key=lambda n: n.total)
    best = _inside(best, ARTICLE) or best
    threshold, up = best.density, best
    while up is not None:
        threshold, up = min(threshold, up.density), up.parent
    parts = [c for c in best.parent.children if c is best or (
        c.name == best.name == "article" and 2 * c.link_chars < c.chars)] if best.parent else [best]
    holders, up = set(), best
    while up is not None:
        holders.add(up)
        up = up.parent
    chosen, stack, parts = [], [root], set(parts)
    while stack:
        node = stack.pop()
        if node in parts or (node.density >= threshold and node not in holders):
            chosen.append(node)
        else:
            stack.extend(reversed(node.children))
    return chosen


def main_text(page: str | None) -> str:
    """Blocks of the main text joined by empty lines; empty if there is none."""
    blocks: list[str] = []
    run: list[str] = []

    def end() -> None:
        block = " ".join(html.unescape("".join(run)).split())
        if block:
            blocks.append(block)
        run.clear()

    for element in main_elements(parse(page or "")):
        stack: list[Element | str | None] = [element]
        while stack:
            part = stack.pop()
            if isinstance(part, str):
                run.append(part)
                continue
            end()
            if part is not None and not part.around:
                stack.append(None)
                stack.extend(reversed(part.parts))
        end()
    return "\n\n".join(blocks)


def extracted_text(page: str) -> Column:
    """The main text of the page in column ``page``; empty for a null or empty page."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None).astype(object)
    return extract(F.col(page))
