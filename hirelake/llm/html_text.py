"""Extraction of the main text of web pages.

The page becomes a tree. Each paragraph passes points for its length and its commas to its
parent and half of them to its grandparent; the share of a container's text that lies in
links discounts its points. The container with the most points, those in article or main elements
first, is in the article: the article
is the article or main element around it or, if the page has none, the container with all
siblings that have text and are not mostly links. Navigation, forms, scripts, adverts, notices
and reader comments are dropped before by element, role and class name, however much text they
hold. A class name drops no element around the article, nor the page's only text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
DROPPED = frozenset(
    "aside button canvas dialog footer form head header iframe menu nav noscript object script "
    "select style svg template textarea title".split())
# Words of class and id names that mark the parts around an article.
AROUND = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer header hidden masthead menu modal nav navbar navigation "
    "newsletter notice notices pagination popup promo promotion related respond share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split())
# Elements that such names say nothing about: they name what else the page has.
NEVER_BY_NAME = frozenset("html body main article".split())
# Words beside them that tell how a page is laid out, such as in "with-sidebar" or "comments-open".
LAYOUT = frozenset("closed disabled enabled has no open with without".split())
# Roles of such parts.
AROUND_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure "
    "h1 h2 h3 h4 h5 h6 hgroup hr html li main ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split())
# What is left of a tag where a page breaks off.
UNFINISHED_TAG = re.compile(r"<[/!a-zA-Z][^<>]*\Z")
# Start tags that end an open element of the same group.
ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Open elements inside which ENDS_OPEN looks no further.
SCOPES = frozenset("ul ol dl table".split())
# Blocks that give points, and the points of their plain existence.
SCORED = frozenset("p pre blockquote td li dd h1 h2 h3 h4 h5 h6".split())
BASE_POINTS, CHARS_PER_POINT, MOST_LENGTH_POINTS = 1.0, 100, 3.0


class Node:
    __slots__ = ("tag", "parent", "children", "points", "around", "named", "length", "linked", "inside")

    def __init__(self, tag: str, parent: "Node | None", around: bool = False, named: bool = False):
        self.tag, self.parent, self.around, self.named = tag, parent, around, named
        self.children: list[Node | str] = []
        self.points, self.length, self.linked = 0.0, 0, 0
        self.inside = parent is not None and parent.inside  # an article or main element


class TreeBuilder(HTMLParser):
    """Builds the element tree, closing elements whose end tags were left out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.here = Node("#root", None)
        self.named: list[Node] = []

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._end({"p"}, BLOCKS - {"p"})
        if tag in ENDS_OPEN:
            self._end(ENDS_OPEN[tag], SCOPES)
        named = _is_named(attrs)
        node = Node(tag, self.here, tag in DROPPED or tag not in ("html", "body") and _is_around(attrs),
                    named and tag not in NEVER_BY_NAME)
        if node.named:
            self.named.append(node)
        if tag in ("article", "main") and not named:
            node.inside = True
            # What lies around an article is no part beside it.
            holder = self.here
            while holder is not None:
                holder.named = False
                holder = holder.parent
        self.here.children.append(node)
        if tag not in VOID:
            self.here = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._end({tag}, frozenset())

    def handle_data(self, data):
        self.here.children.append(data)

    def _end(self, tags: set[str], stops: frozenset[str]) -> None:
        node = self.here
        while node.parent is not None:
            if node.tag in tags:
                self.here = node.parent
                return
            if node.tag in stops:
                return
            node = node.parent


def _is_around(attrs: list[tuple[str, str | None]]) -> bool:
    for name, value in attrs:
        if name == "role" and value and value.lower() in AROUND_ROLES or name == "hidden":
            return True
    return False


def _is_named(attrs: list[tuple[str, str | None]]) -> bool:
    names = [re.split(r"[^a-z]+", name) for key, value in attrs if key in ("class", "id") and value
             for name in value.lower().split()]
    return any(not AROUND.isdisjoint(words) and LAYOUT.isdisjoint(words) for words in names)


def _measure(root: Node) -> None:
    """Count the characters of every element, and those of them in links."""
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        node.length = node.linked = 0
        if not node.around:
            found.append(node)
            for child in node.children:
                if isinstance(child, Node):
                    stack.append(child)
                else:
                    node.length += len(child.strip())
    for node in reversed(found):
        if node.tag == "a":
            node.linked = node.length
        if node.parent is not None:
            node.parent.length += node.length
            node.parent.linked += node.linked


def _link_share(node: Node) -> float:
    """Characters in links over all characters."""
    return node.linked / node.length if node.length else 0.0


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one to a line; empty without any."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(UNFINISHED_TAG.sub("", html))
    builder.close()
    named = [node for node in builder.named if node.named and not node.around]
    for node in named:
        node.around = True
    _measure(builder.root)
    if not builder.root.length:
        for node in named:
            node.around = False
        _measure(builder.root)
    containers = _score(builder.root)
    if not containers:
        return "\n".join(_blocks([builder.root]))
    best = max((node.inside, node.points * (1 - _link_share(node)), -i, node) for i, node in enumerate(containers))[3]
    node = best
    while node is not None and node.tag not in ("article", "main"):
        node = node.parent
    if node is not None or best.parent is None:
        return "\n".join(_blocks([node or best]))
    return "\n".join(_blocks([child for child in best.parent.children
                              if child is best or isinstance(child, Node) and child.length and _link_share(child) < 0.5]))


def _score(root: Node) -> list[Node]:
    """Give every container its points; containers with points in page order."""
    scored: dict[int, Node] = {}
    stack = [root]
    while stack:
        node = stack.pop()
        if node.around:
            continue
        if node.tag in SCORED and (text := _own_text(node).strip()):
            points = BASE_POINTS + text.count(",") + min(len(text) / CHARS_PER_POINT, MOST_LENGTH_POINTS)
            for share, holder in ((1.0, node.parent), (0.5, node.parent.parent)):
                if holder is not None:
                    holder.points += share * points
                    scored[id(holder)] = holder
        stack.extend(child for child in reversed(node.children) if isinstance(child, Node))
    return list(scored.values())


def _own_text(node: Node) -> str:
    """The text of a block without that of blocks inside it."""
    parts, stack = [], [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            parts.append(item)
        elif item is node or not item.around and item.tag not in BLOCKS:
            stack.extend(reversed(item.children))
    return "".join(parts)


def _blocks(nodes: list[Node]) -> Iterator[str]:
    """The text of each block, white space turned into single spaces."""
    parts: list[str] = []

    def flush() -> Iterator[str]:
        if text := " ".join("".join(parts).split()):
            yield text
        parts.clear()

    stack: list[Node | str | None] = list(reversed(nodes))
    while stack:
        item = stack.pop()
        if item is None:  # a block ends
            yield from flush()
        elif isinstance(item, str):
            parts.append(item)
        elif item.tag == "br":
            parts.append(" ")
        elif not item.around:
            if item.tag in BLOCKS:
                yield from flush()
                stack.append(None)
            stack.extend(reversed(item.children))
    yield from flush()


def extract(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of column ``html`` in column ``text``.

    Works page by page: repeated rows give repeated results, NULL and empty pages and pages
    without an article's text give an empty text."""
    rest = [c for c in pages.columns if c not in (html, text)]
    schema = T.StructType([pages.schema[c] for c in rest] + [T.StructField(text, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column(len(rest)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    return pages.select(*rest, html).mapInArrow(run, schema)
