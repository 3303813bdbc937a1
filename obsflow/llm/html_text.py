"""HTML extraction: the visible text of a page, laid out as a reader sees it."""

from __future__ import annotations

import re
from bisect import bisect_left
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from obsflow.llm.frames import map_text

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head title script style template noscript iframe object svg canvas audio video datalist".split())
BLOCK = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre section summary
table tbody tfoot thead tr ul caption""".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())
# An opening tag ends these open elements, unless one of the limits stands between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"tbody", "thead", "tfoot", "tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "thead": ({"tbody", "tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "body": ({"head"}, set()),
}
_CLOSES_P = BLOCK - {"li", "dt", "dd", "option", "optgroup", "tr", "tbody", "thead", "tfoot", "caption", "body", "html"}
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")
MAX_DEPTH = 400
# Inputs whose value isn't shown as text.
UNWRITTEN = frozenset("hidden password checkbox radio file image range color".split())
# The most columns and rows a table cell can span.
MAX_SPAN = {"colspan": 1000, "rowspan": 65534}
# Cells over this length don't widen their column.
WIDE = 40


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag, self.attrs, self.children = tag, attrs, []


class TreeBuilder(HTMLParser):
    """Builds a tree from tags as they are written: missing end tags are implied, stray ones
    ignored. Below ``MAX_DEPTH`` elements join their parent's level; no text is lost."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {})
        self.open = [self.root]

    def _end(self, tags, limits) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in limits:
                return
            if self.open[i].tag in tags:
                del self.open[i:]
                if tags == {"p"}:
                    return
                self._end(tags, limits)
                return

    def handle_starttag(self, tag, attrs):
        if tag in _CLOSES_P:
            self._end({"p"}, {"td", "th", "li", "table", "button"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        elif self.open[-1].tag == "head" and tag not in ("title", "meta", "link", "script", "style", "base", "noscript", "template"):
            self.open.pop()
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in VOID and len(self.open) < MAX_DEPTH:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        # Only drawings and formulas have elements that end where they begin.
        if self.open[-1].tag == tag and any(node.tag in ("svg", "math") for node in self.open):
            self.open.pop()

    def handle_endtag(self, tag):
        if tag == "br":
            self.handle_starttag("br", [])
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if tag not in ("table", "body", "html") and self.open[i].tag in ("td", "th", "table"):
                return

    def handle_data(self, data):
        if self.open[-1].tag == "head" and data.strip():
            self.open.pop()
        self.open[-1].children.append(data)


def visible(node: Node) -> bool:
    """Whether the element is shown: by its tag, its ``hidden`` attribute and its own style."""
    return not (node.tag in HIDDEN or "hidden" in node.attrs or _UNSEEN.search(node.attrs.get("style") or "")
                or node.tag == "dialog" and "open" not in node.attrs)


class Layout:
    """Lines of text with the blank lines that block elements ask for between them."""

    def __init__(self):
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.gap = 0
        self.prefix = ""

    def break_line(self, blank: int = 0) -> None:
        line = _SPACE.sub(" ", "".join(self.parts)).strip(" ")
        self.parts = []
        if line:
            self.add(self.prefix + line)
            self.prefix = " " * len(self.prefix)
        self.gap = max(self.gap, blank)

    def add(self, line: str) -> None:
        if self.lines:
            self.lines += [""] * self.gap
        self.gap = 0
        self.lines.append(line)


def _span(cell: Node, name: str) -> int:
    """Columns or rows a cell covers; a ``rowspan`` of 0 reaches to the last row."""
    found = re.match(r"\s*(\d{1,9})", cell.attrs.get(name) or "1")
    n = int(found[1]) if found else 1
    return min(n, MAX_SPAN[name]) or (MAX_SPAN[name] if name == "rowspan" else 1)


def _table(node: Node, depth: int) -> list[str]:
    """Rows with their cells lined up in columns, also beside cells that cover several."""
    rows: list[list[tuple[int, int, str]]] = []  # column, the one after its last, text
    captions: list[str] = []
    covered: dict[int, int] = {}  # rows that a cell further up still covers, by column

    def add_row(row: Node) -> None:
        cells, column = [], 0
        above = {c: n - 1 for c, n in covered.items() if n > 1}
        for cell in row.children:
            if isinstance(cell, str):
                text, columns, height = _SPACE.sub(" ", cell.strip()), 1, 1
                if not text:
                    continue
            elif visible(cell):
                text = " ".join(line.strip() for line in render(cell, depth + 1) if line.strip())
                columns, height = _span(cell, "colspan"), _span(cell, "rowspan")
            else:
                continue
            while column in covered:
                column += 1
            cells.append((column, column + columns, text))
            if height > 1:
                above |= dict.fromkeys(range(column, column + columns), height - 1)
            column += columns
        covered.clear()
        covered.update(above)
        rows.append(cells)

    def gather(part: Node) -> None:
        for child in part.children:
            if isinstance(child, str):
                if child.strip():
                    captions.append(child.strip())
            elif visible(child):
                if child.tag in ("tbody", "thead", "tfoot"):
                    covered.clear()
                    gather(child)
                elif child.tag == "tr":
                    add_row(child)
                else:
                    captions.extend(render(child, depth + 1))

    gather(node)
    # A column begins where the cells before it end, but for those too wide to wait for.
    columns = sorted({column for row in rows for column, _, _ in row})
    reach: dict[int, list[tuple[int, int]]] = {}
    for column, end, text in {(c, e, len(t)) for row in rows for c, e, t in row if len(t) <= WIDE}:
        reach.setdefault(bisect_left(columns, end), []).append((column, text))
    begins: dict[int, int] = {}
    at = 0
    for i, column in enumerate(columns):
        begins[column] = at = max([at + 2 if i else 0, *(begins[c] + n + 2 for c, n in reach.get(i, []))])
    lines = []
    for row in rows:
        line = ""
        for column, _, text in row:
            if text:
                if line and len(line) + 2 > begins[column]:  # after a wide cell the row goes on below
                    lines.append(line)
                    line = ""
                line = line.ljust(begins[column]) + text
        if line:
            lines.append(line)
    return captions + lines


def render(node: Node, depth: int = 0) -> list[str]:
    """Lines of the element's visible text."""
    out = Layout()
    # Elements are walked with a stack of their own, so nesting can't exhaust Python's.
    stack: list = [("open", node, "", 0)]
    while stack:
        what, item, indent, number = stack.pop()
        if what == "close":
            out.break_line(1 if item.tag in SPACED else 0)
            out.prefix = indent
            continue
        if isinstance(item, str):
            out.parts.append(item)
            continue
        if item is not node and not visible(item):
            continue
        tag = item.tag
        if tag == "br":
            out.break_line()
        elif tag == "img":
            out.parts.append(item.attrs.get("alt") or "")
        elif tag == "input":
            if (item.attrs.get("type") or "").lower() not in UNWRITTEN:
                out.parts.append(f" {item.attrs.get('value') or item.attrs.get('placeholder') or ''} ")
        elif tag == "table" and depth < 8 and item is not node:
            out.break_line(1)
            for line in _table(item, depth + 1):
                out.add(line)
            out.gap = 1
        elif tag in ("pre", "textarea"):
            out.break_line(1)
            for line in _plain(item).strip("\n").split("\n"):
                out.add(line.rstrip())
            out.gap = 1
        else:
            if tag in BLOCK:
                nested = tag in ("ul", "ol") and out.prefix
                out.break_line(1 if tag in SPACED and not nested else 0)
                stack.append(("close", item, out.prefix, 0))
                if tag == "li":
                    out.prefix = " " * len(out.prefix) + (f"{number}. " if number else "- ")
            elif tag in ("td", "th") and item is not node:
                out.parts.append(" ")
            count = 0
            following = []
            for child in item.children:
                if tag == "ol" and isinstance(child, Node) and child.tag == "li":
                    count += 1
                following.append(("open", child, "", count))
            stack.extend(reversed(following))
    out.break_line()
    return out.lines


def _plain(node: Node) -> str:
    """All visible text of an element as it is written."""
    parts, stack = [], [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            parts.append(item)
        elif item is node or visible(item):
            parts.append("\n" if item.tag == "br" else "")
            stack.extend(reversed(item.children))
    return "".join(parts)


def page_text(html: str) -> tuple[str | None, str]:
    """Title (None without one) and visible text of a page."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    title, stack = None, [builder.root]
    while stack and title is None:
        item = stack.pop()
        if item.tag == "title":
            title = _SPACE.sub(" ", _plain(item)).strip() or None
        stack.extend(c for c in reversed(item.children) if isinstance(c, Node))
    return title, "\n".join(render(builder.root))


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace ``html`` by ``title`` and ``text``.

    Text is what a reader without scripts and embedded media sees, with what forms are filled
    with: list items carry their marks, paragraphs and headings stand apart, table cells line
    up. After a cell of over 40 characters, its row goes on in the next line. A null page has
    null title and text; an empty one an empty text.
    """
    def one(value: bytes | None):
        return (None, None) if value is None else page_text(value.decode("utf-8", "replace"))

    return map_text(pages, html, lambda: one, {"title": "string", "text": "string"})
