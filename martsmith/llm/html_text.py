"""Render HTML pages as plain text laid out like the page.

A tree builder makes up for tags that authors leave out (a ``<li>`` ends the item
before it, a block ends an open paragraph), and the renderer walks the tree:
blocks stand on lines of their own, paragraphs and headings have a blank line
around them, list items get their marker and indent, and table cells line up in
columns.  What a browser wouldn't show is left out.  All other text comes out whole.

Pages are rendered where they are read; nothing is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm.text import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript title object iframe audio video canvas svg datalist".split())
HEAD_ONLY = frozenset("base link meta title style script noscript template".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = SPACED | frozenset(
    "html body div section article aside main nav header footer address form fieldset li dt dd details summary "
    "figcaption caption legend center tr".split()
)
# A start tag ends these open elements, unless one of the second set is open inside.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
}
_PARAGRAPH_ENDS = ({"p"}, {"td", "th", "table", "button", "li"})
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
_SPACES = re.compile(r"[\x20\x09-\x0D]+")

# Columns wider than this don't push the next column further out.
WIDEST_COLUMN = 40


class _Tree(HTMLParser):
    """Elements are [tag, children]; texts are strings.  Unseen elements get no children."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = ["html", []]
        self.open = [self.root]
        self.unseen = 0
        self.names: Counter[str] = Counter()  # open elements by tag, so that most searches end at once

    def _close(self, ends: set[str], barrier: set[str] | frozenset[str] = frozenset()) -> None:
        if not any(self.names[t] for t in ends):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in ends:
                for tag, children in self.open[i:]:
                    self.names[tag] -= 1
                    self.unseen -= children is None
                del self.open[i:]
                return
            if self.open[i][0] in barrier:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.names["title"] and tag != "body":
            return  # a title holds text only
        if self.names["head"] and tag not in HEAD_ONLY:
            self._close({"head"})
        if tag in IMPLIED_ENDS:
            self._close(*IMPLIED_ENDS[tag])
        elif tag in BLOCKS:
            self._close(*_PARAGRAPH_ENDS)
        given = dict(attrs)
        hidden = tag in UNSEEN or "hidden" in given or bool(_HIDDEN_STYLE.search(given.get("style") or ""))
        if tag in VOID:
            if not self.unseen and not hidden:
                self.open[-1][1].append([tag, []])
            return
        element = [tag, None if hidden else []]
        if not self.unseen and not hidden:
            self.open[-1][1].append(element)
        self.open.append(element)
        self.names[tag] += 1
        self.unseen += hidden
        if self.unseen and not hidden:
            element[1] = []

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):  # other elements can't close themselves
            self._close({tag})

    def handle_endtag(self, tag: str) -> None:
        if self.names["title"] and tag not in ("title", "head"):
            return
        if tag == "p" and not self.names["p"]:
            self.handle_starttag("p", [])
        self._close({tag}, {"table"} if tag not in ("table", "body", "html") else frozenset())

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._close({"head"})  # text begins the body
        if not self.unseen:
            self.open[-1][1].append(data)


class _Writer:
    """Text with collapsed white space; breaks and spaces wait until more text comes."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space, self.indent, self.marker = 0, False, 0, ""

    def write(self, text: str, keep: bool = False) -> None:
        body = text if keep else _SPACES.sub(" ", text)
        self.space |= not keep and body[:1] == " "
        body = body if keep else body.strip(" ")
        if not body:
            return
        if self.breaks or not self.parts:
            start = "\n" * self.breaks * bool(self.parts)
            self.parts.append(start + " " * max(0, self.indent - len(self.marker)) + self.marker)
            self.marker = ""
        elif self.space:
            self.parts.append(" ")
        self.parts.append(body.replace("\n", "\n" + " " * self.indent) if keep else body)
        self.breaks, self.space = 0, not keep and text[-1:] in " \t\n\r\f\v"

    def end_line(self, lines: int = 1) -> None:
        self.breaks = max(self.breaks, lines)

    def text(self) -> str:
        return "".join(self.parts)


def _table(rows: list[list[str]]) -> str:
    """Cells side by side; a cell's further lines stand below its first."""
    widths: dict[int, int] = {}
    cells = [[cell.split("\n") for cell in row] for row in rows if any(row)]
    for row in cells:
        for i, lines in enumerate(row):
            widths[i] = max(widths.get(i, 0), min(WIDEST_COLUMN, max(map(len, lines))))
    out = []
    for row in cells:
        for k in range(max(map(len, row))):
            line = "  ".join((lines[k] if k < len(lines) else "").ljust(widths[i]) for i, lines in enumerate(row))
            out.append(line.rstrip())
    return "\n".join(out)


def render(html: str | None) -> str:
    """The visible text of a page."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    writers, tables, lists = [_Writer()], [], []
    todo: list = [("open", tree.root)]
    pre = 0
    while todo:
        step, node = todo.pop()
        out = writers[-1]
        if isinstance(node, str):
            out.write(node, keep=pre > 0)
            continue
        tag, children = node
        gap = 2 if tag in SPACED and not lists else 1
        if step == "open":
            if tag == "br":
                out.breaks += 1
                continue
            if tag in BLOCKS:
                out.end_line(gap)
            if tag in ("ul", "ol"):
                lists.append(0 if tag == "ol" else None)
                out.indent += 3 if tag == "ol" else 2
            elif tag == "li":
                if lists and lists[-1] is not None:
                    lists[-1] += 1
                out.marker = f"{lists[-1]}. " if lists and lists[-1] is not None else "- "
            elif tag == "pre":
                pre += 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th") and tables:
                writers.append(_Writer())
            todo.append(("close", node))
            todo += [("open", child) for child in reversed(children)]
            continue
        if tag in ("ul", "ol"):
            lists.pop()
            out.indent -= 3 if tag == "ol" else 2
        elif tag == "li":
            out.marker = ""
        elif tag == "pre":
            pre -= 1
        elif tag in ("td", "th") and tables:
            cell = writers.pop().text()
            if not tables[-1]:
                tables[-1].append([])
            tables[-1][-1].append(cell)
        elif tag == "table":
            out.write(_table(tables.pop()), keep=True)
        if tag in BLOCKS:
            out.end_line(2 if tag in SPACED and not lists else 1)
    return writers[0].text()


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the column ``text``, replaced if there is one.

    Null and empty pages have an empty text; equal pages have equal texts.
    """

    @F.pandas_udf("string")
    def rendered(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(render)

    return pages.withColumn("text", rendered(html))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's visible text."""
    return extract_text(read_table(spark, folder, "pages").select("page_id", "html")).drop("html")
