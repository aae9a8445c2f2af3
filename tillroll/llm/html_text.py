"""The visible text of HTML pages, laid out as a browser would.

Markup is read into a tree, closing what authors may leave open, and the tree is
written as text: blocks on lines of their own, paragraphs apart, list items with
marks and indents, and table cells in aligned columns. All that is visible is kept,
menus and footers too; what a browser hides is left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.llm.words import text_or_empty

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)"""
    # Attributes: quotes count where a value starts, and one left open runs to the end.
    r"""((?:[^>"'=]++|=\s*+"[^"]*+(?:"|\Z)|=\s*+'[^']*+(?:'|\Z)|[="'])*+)(?:>|\Z)""",
    re.S,
)
_HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_SPACE = re.compile(r"[ \t\n\r\f]+")

# Elements without content, whose content is no markup, and that are never shown.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset("head script style title template noscript datalist iframe noembed noframes audio video canvas object desc metadata".split())
# Blocks, and those with an empty line before and after.
BLOCKS = frozenset(
    "address article aside body center details dialog dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header"
    " hr html legend li main menu nav ol optgroup p pre search section summary table ul".split()
)
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol menu dl table pre blockquote figure hr".split())
BLOCKS |= {"blockquote", "option"}
LISTS = frozenset("ul ol menu".split())
# An element that starts closes these open ones, up to the nearest of the limits.
CLOSES = {
    "li": ("li", LISTS),
    "option": ("option", frozenset(["select"])),
    "dt": ("dt dd", frozenset(["dl"])),
    "dd": ("dt dd", frozenset(["dl"])),
    "td": ("td th", frozenset(["table", "tr"])),
    "th": ("td th", frozenset(["table", "tr"])),
    "tr": ("tr td th caption", frozenset(["table"])),
    **{part: ("thead tbody tfoot tr td th caption colgroup", frozenset(["table"])) for part in ("thead", "tbody", "tfoot")},
    "body": ("head", frozenset()),
}
_DEEPEST = 150  # further elements become children of this level, as browsers do


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes = tag, attributes
        self.children: list[Node | str] = []

    def attribute(self, name: str) -> str | None:
        for key, value in _ATTRIBUTE.findall(self.attributes):
            if key.lower() == name:
                return unescape(value.strip("\"'"))
        return None

    def visible(self) -> bool:
        if self.tag in HIDDEN:
            return False
        if not self.attributes:
            return self.tag != "dialog"
        lowered = self.attributes.lower()
        if "hidden" in lowered and self.attribute("hidden") is not None:
            return False
        if "style" in lowered and _HIDING.search(self.attribute("style") or ""):
            return False
        return self.tag != "dialog" or self.attribute("open") is not None


def _close(path: list[Node], tags: str | frozenset[str], limits: frozenset[str]) -> None:
    """Closes the outermost open element among ``tags`` that lies inside the nearest limit."""
    names = tags.split() if isinstance(tags, str) else tags
    cut = None
    for i in range(len(path) - 1, 0, -1):
        if path[i].tag in limits:
            break
        if path[i].tag in names:
            cut = i
    if cut:
        del path[cut:]


def tree(html: str) -> Node:
    root = Node("html")
    path, at = [root], 0
    while found := _MARKUP.search(html, at):
        if found.start() > at:
            path[-1].children.append(unescape(html[at : found.start()]))
        at = found.end()
        closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            if tag == "br":
                path[-1].children.append(Node("br"))
            elif any(n.tag == tag for n in path[1:]):
                while path.pop().tag != tag:
                    pass
            continue
        if tag in CLOSES:
            _close(path, *CLOSES[tag])
        elif tag in BLOCKS and path[-1].tag != "table":
            _close(path, "p", frozenset(["td", "th", "li", "table"]))
            if path[0].children and isinstance(path[0].children[-1], Node) and tag != "html":
                _close(path, "head", frozenset())
        node = Node(tag, attributes)
        path[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(html, at)
            node.children.append(unescape(html[at : end.start() if end else len(html)]))
            at = end.end() if end else len(html)
        elif tag not in VOID and not attributes.endswith("/") and len(path) < _DEEPEST:
            path.append(node)
    if at < len(html):
        path[-1].children.append(unescape(html[at:]))
    return root


class Page:
    """Text written line by line."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.indent, self.mark, self.gap = "", "", False

    def end_line(self, gap: bool = False) -> None:
        text = _SPACE.sub(" ", "".join(self.inline)).strip(" ")
        self.inline = []
        if text:
            self.put(text)
        self.gap = self.gap or gap

    def put(self, text: str) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines.append((self.indent[: len(self.indent) - len(self.mark)] + self.mark if self.mark else self.indent) + text)
        self.mark = ""

    def write(self, node: Node) -> None:
        closed = node.tag == "details" and node.attribute("open") is None
        for child in node.children:
            if closed and (isinstance(child, str) or child.tag != "summary"):
                continue
            if isinstance(child, str):
                self.inline.append(child)
            elif child.visible():
                self.element(child)

    def element(self, node: Node) -> None:
        tag = node.tag
        if tag == "br":
            self.end_line()
        elif tag not in BLOCKS:
            self.write(node)
            if tag in ("td", "th"):  # a cell outside a table
                self.inline.append(" ")
        else:
            gap = tag in SPACED and not (tag in LISTS and self.indent)
            self.end_line(gap)
            if tag in LISTS:
                self.items(node)
            elif tag == "table":
                self.table(node)
            elif tag == "pre":
                for line in _plain(node).strip("\n").split("\n"):
                    self.put(line.rstrip())
            else:
                self.write(node)
            self.end_line(gap)

    def items(self, node: Node) -> None:
        number, outer = 0, self.indent
        for child in node.children:
            if isinstance(child, str) or child.tag != "li":
                self.write(_around(child))
            elif child.visible():
                self.end_line()
                number += 1
                self.mark = f"{number}. " if node.tag == "ol" else "- "
                self.indent = outer + " " * len(self.mark)
                self.write(child)
                self.end_line()
                self.indent, self.mark = outer, ""

    def table(self, node: Node) -> None:
        rows = []
        for part in _rows(node):
            if part.tag == "caption":
                self.put(_line(part)) if _line(part) else None
            else:
                cells = (_around(c) if isinstance(c, str) else c for c in part.children if not isinstance(c, str) or c.strip())
                rows.append([_line(c) for c in cells if c.visible()])
        widths = [max(len(r[i]) for r in rows if i < len(r)) for i in range(max(map(len, rows), default=0))]
        for row in rows:
            if any(row):
                self.put("  ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip())


def _around(child: Node | str) -> Node:
    node = Node("span")
    node.children.append(child)
    return node


def _rows(node: Node) -> Iterator[Node]:
    """Rows and captions of a table; what stands outside any row makes a row of its own."""
    for child in node.children:
        if isinstance(child, str):
            if child.strip():
                yield _around(_around(child))
        elif child.visible():
            if child.tag in ("thead", "tbody", "tfoot"):
                yield from _rows(child)
            elif child.tag in ("tr", "caption"):
                yield child
            elif child.tag not in ("col", "colgroup"):
                yield _around(child)


def _plain(node: Node) -> str:
    """Text with its own white space."""
    return "".join(
        c if isinstance(c, str) else "\n" if c.tag == "br" else _plain(c) if c.visible() else "" for c in node.children
    )


def _line(node: Node) -> str:
    """All text of a node in one line."""
    page = Page()
    page.write(node)
    page.end_line()
    return " ".join(line.strip() for line in page.lines if line)


def visible_text(html: str) -> str:
    """The page as text. Broken markup is read as far as it goes; a page without text gives ''."""
    page = Page()
    page.write(tree(html))
    page.end_line()
    return "\n".join(page.lines)


@F.pandas_udf(StringType())
def _visible(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield batch.map(visible_text)


def page_text(html: str | Column) -> Column:
    """The visible text of a column of pages; null gives an empty text."""
    return _visible(text_or_empty(html))
