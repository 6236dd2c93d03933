"""Visible text of web pages, laid out roughly as a browser shows it.

A page is read once from start to end. The open elements form the tree's
current branch; tags that HTML lets authors leave out are implied, so
``<li>a<li>b`` gives two items. What is open decides how text is laid out:
paragraphs are set apart by a blank line, list items are marked and indented,
and table cells are padded so that columns line up. Hidden elements give no text.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.texts import map_texts
from tallyho.sources.tables import table_path

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"'=]++|=\s*+\"[^\"]*\"|=\s*+'[^']*'|[=\"'])*+)>", re.S
)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
SPACE = re.compile(r"[ \t\n\f\r]+")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea xmp noembed noframes iframe".split())
HIDDEN = frozenset("head script style title template noscript noembed noframes iframe datalist".split())
IN_HEAD = frozenset("html head title meta link base style script noscript template".split())
# Elements with a blank line around them, and those that only begin a line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre table ul ol dl figure".split())
LINES = frozenset(
    "address article aside body center dd details dialog div dt fieldset figcaption footer form header hgroup hr legend li main "
    "menu nav option optgroup section summary caption search".split()
)
CELLS, ROWS, SECTIONS = frozenset(("td", "th")), frozenset(("tr",)), frozenset(("thead", "tbody", "tfoot"))
# A start tag ends the named open elements, but none outside the innermost of the second set.
IMPLIED_ENDS = {
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu"))),
    "dt": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "dd": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "option": (frozenset(("option",)), frozenset(("select",))),
    "optgroup": (frozenset(("option", "optgroup")), frozenset(("select",))),
    **{t: (CELLS, frozenset(("tr", "table"))) for t in CELLS},
    "tr": (CELLS | ROWS | {"caption"}, frozenset(("table",))),
    **{t: (CELLS | ROWS | SECTIONS | {"caption"}, frozenset(("table",))) for t in SECTIONS},
    **{t: (frozenset(("p",)), CELLS | {"table", "li", "dd", "button", "caption"}) for t in (SPACED | LINES) - {"li", "dt", "dd", "option", "optgroup", "caption", "body"}},
}
# Columns line up as far as this many characters; longer cells push the rest of their row on.
CELL_WIDTH = 60
# Tables inside more tables than this are laid out as plain lines.
NESTED_TABLES = 8


class Flow:
    """Lines of text under construction."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.blank = self.space = False
        self.indent, self.mark = 0, ""

    def text(self, text: str, exact: bool) -> None:
        if exact:
            for i, part in enumerate(text.split("\n")):
                if i:
                    self.lines.append("".join(self.line).rstrip())
                    self.line = []
                if part:
                    self._open()
                    self.line.append(part)
            return
        words = SPACE.sub(" ", text)
        if words.strip(" "):
            if not self.line:
                self._open()
            elif self.space or words[0] == " ":
                self.line.append(" ")
            self.line.append(words.strip(" "))
            self.space = words[-1] == " "
        elif words:
            self.space = True

    def _open(self) -> None:
        if not self.line:
            if self.blank and self.lines:
                self.lines.append("")
            self.line.append("  " * self.indent + self.mark)
            self.blank, self.space, self.mark = False, False, ""

    def end_line(self, blank: bool = False) -> None:
        if self.line:
            self.lines.append("".join(self.line).rstrip())
            self.line = []
        self.blank |= blank
        self.space = False

    def add_lines(self, lines: list[str]) -> None:
        for line in lines:
            if line:
                self._open()
                self.line.append(line)
            self.end_line()
            if not line:
                self.lines.append("")


class Grid:
    """A table under construction: cells as (row, column, lines)."""

    def __init__(self, outer: Flow):
        self.outer, self.cells = outer, []
        self.row, self.column = -1, 0
        self.taken: dict[int, int] = {}

    def place(self, lines: list[str], across: int, down: int) -> None:
        while self.taken.get(self.column, 0) > self.row:
            self.column += 1
        self.cells.append((self.row, self.column, lines))
        if down > 1:
            self.taken |= dict.fromkeys(range(self.column, self.column + across), self.row + down)
        self.column += across

    def render(self) -> list[str]:
        width: dict[int, int] = {}
        rows: dict[int, list[tuple[int, list[str]]]] = {}
        for row, column, lines in self.cells:
            width[column] = max(width.get(column, 0), min(CELL_WIDTH, max(map(len, lines), default=0)))
            rows.setdefault(row, []).append((column, lines))
        at, left = {}, 0
        for column in sorted(width):
            at[column] = left
            left += width[column] + 2 * (width[column] > 0)
        out = []
        for cells in rows.values():
            for i in range(max(len(lines) for _, lines in cells)):
                line = ""
                for column, lines in cells:
                    if i < len(lines) and lines[i]:
                        line = (line + "  " if line else "").ljust(at[column]) + lines[i]
                out.append(line.rstrip())
        return out


class Page:
    """The open elements of a page and the flow that text goes to."""

    def __init__(self) -> None:
        self.open: list[tuple[str, bool, object]] = []
        self.counts: dict[str, int] = {}
        self.flow = Flow()
        self.grids: list[Grid] = []
        self.hidden = 0
        self.lists: list[int | None] = []

    def text(self, text: str) -> None:
        if self.counts.get("head") and SPACE.sub("", text) and self.open[-1][0] == "head":
            self.close_to("head")
        if not self.hidden:
            self.flow.text(unescape(text).replace("\xa0", " ") if "&" in text or "\xa0" in text else text, bool(self.counts.get("pre")))

    def start(self, tag: str, rest: str) -> None:
        if self.counts.get("head") and tag not in IN_HEAD and self.open[-1][0] == "head":
            self.close_to("head")
        if tag in IMPLIED_ENDS:
            self.end_implied(*IMPLIED_ENDS[tag])
        values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(rest)} if rest and rest != "/" else {}
        hides = tag in HIDDEN or "hidden" in values or (tag == "dialog" and "open" not in values) or bool(HIDING_STYLE.search(values.get("style", "")))
        if tag in VOID:
            if not self.hidden and tag in ("br", "hr"):
                if tag == "br" and not self.flow.line:
                    self.flow.blank = True
                self.flow.end_line()
            return
        self.hidden += hides
        self.counts[tag] = self.counts.get(tag, 0) + 1
        state: object = None
        if not self.hidden:
            if tag in SPACED or tag in LINES:
                self.flow.end_line(tag in SPACED and not (tag in ("ul", "ol") and self.lists))
            if tag in ("ul", "ol", "menu"):
                self.lists.append(_number(values.get("start"), 1) if tag == "ol" else None)
                self.flow.indent += len(self.lists) > 1
            elif tag == "li":
                number = self.lists[-1] if self.lists else None
                self.flow.mark = "- " if number is None else f"{number}. "
                if number is not None:
                    self.lists[-1] = number + 1
            elif tag == "table" and len(self.grids) < NESTED_TABLES:
                state = Grid(self.flow)
                self.grids.append(state)
            elif tag == "tr" and self.grids:
                self.grids[-1].row += 1
                self.grids[-1].column = 0
            elif tag in CELLS and self.grids:
                state = self.flow, _number(values.get("colspan"), 1, 1000), _number(values.get("rowspan"), 1, 65534)
                self.flow = Flow()
            elif tag in CELLS or tag == "tr":
                self.flow.end_line()
        self.open.append((tag, hides, state))

    def end_implied(self, ended: frozenset[str], within: frozenset[str]) -> None:
        if not any(self.counts.get(t) for t in ended):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in within:
                found = next((j for j in range(i + 1, len(self.open)) if self.open[j][0] in ended), None)
                break
        else:
            found = next((j for j in range(len(self.open)) if self.open[j][0] in ended), None)
        while found is not None and len(self.open) > found:
            self.close()

    def end(self, tag: str) -> None:
        """An end tag without its start is ignored, and so is one that would end a table cell from inside."""
        if not self.counts.get(tag):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                while len(self.open) > i:
                    self.close()
                return
            if self.open[i][0] in CELLS and tag not in CELLS | ROWS | SECTIONS | {"table", "body", "html"}:
                return

    def close_to(self, tag: str) -> None:
        while self.open and self.close() != tag:
            pass

    def close(self) -> str:
        tag, hides, state = self.open.pop()
        self.counts[tag] -= 1
        if not self.hidden:
            if isinstance(state, Grid):
                self.grids.pop()
                self.flow.add_lines(state.render())
            elif isinstance(state, tuple):
                self.flow.end_line()
                cell, (self.flow, across, down) = self.flow, state
                self.grids[-1].row = max(self.grids[-1].row, 0)
                self.grids[-1].place(cell.lines, across, down)
            elif tag in CELLS or tag == "tr":
                self.flow.end_line()
            if tag in ("ul", "ol", "menu"):
                self.flow.end_line()
                self.flow.indent -= len(self.lists) > 1
                self.lists.pop()
            if tag in SPACED or tag in LINES:
                self.flow.end_line(tag in SPACED and not (tag in ("ul", "ol") and self.lists))
            if tag == "li":
                self.flow.mark = ""
        self.hidden -= hides
        return tag


def _number(text: str | None, other: int, most: int = 1 << 31) -> int:
    return min(int(text), most) if text and text.isascii() and text.isdigit() and int(text[:12]) else other


def visible_text(html: str) -> str:
    """The visible text of one page, its lines joined by ``\\n``."""
    page, at, size = Page(), 0, len(html)
    last = html.rfind(">")
    while at < size:
        match = TAG.search(html, at, last + 1) if at <= last else None
        if match is None:
            page.text(html[at:].partition("<!--")[0])
            break
        if match.start() > at:
            page.text(html[at : match.start()])
        if match[0].startswith("<!--") and not match[0].endswith("-->"):
            break
        at = match.end()
        tag = (match[2] or "").lower()
        if tag and match[1]:
            page.end(tag)
        elif tag:
            page.start(tag, match[3])
            if tag in RAW:
                end = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(html, at)
                page.text(html[at : end.start() if end else size])
                at = end.start() if end else size
    while page.open:
        page.close()
    page.flow.end_line()
    return "\n".join(page.flow.lines).strip("\n")


def extract_text(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """The columns named in ``keep``, then ``text`` of every page.

    Null and empty pages have an empty text. Repeated rows give equal texts, and
    an empty table gives no rows.
    """
    def compute(texts: list[bytes]) -> list[pa.Array]:
        return [pa.array([visible_text(t.decode()) for t in texts], pa.string())]

    return map_texts(pages.select(*keep, F.col(html).alias("text")), keep, compute, "text string")


def html_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of all pages."""
    return extract_text(spark.read.parquet(table_path(tables_dir, "pages")), ["page_id", "url"])
