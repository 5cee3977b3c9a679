"""Table cells and links of one HTML page, for use inside Spark tasks.

A small event-driven pass over the markup with the standard-library parser: it tracks
the stack of open tables so that every row belongs to its nearest table and text of a
nested table is not counted in the cell around it. Truncated markup yields what
precedes the cut.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

_WS = re.compile(r"\s+")


def _clean(parts: list[str]) -> str:
    return _WS.sub(" ", "".join(parts)).strip()


class _Cell:
    __slots__ = ("tag", "css", "text", "bold", "after_br", "seen_br", "href", "in_bold")

    def __init__(self, tag: str, css: str | None):
        self.tag, self.css = tag, css
        self.text: list[str] = []
        self.bold: list[str] = []
        self.after_br: list[str] = []
        self.seen_br = False
        self.href: str | None = None
        self.in_bold = 0


class _Table:
    __slots__ = ("no", "nested", "rows", "row", "cell", "row_css", "row_classes")

    def __init__(self, no: int, nested: bool):
        self.no = no
        self.nested = nested
        self.rows: list[list[_Cell]] = []
        self.row: list[_Cell] | None = None
        self.cell: _Cell | None = None
        self.row_css: str | None = None
        self.row_classes: list[str | None] = []


class PageParser(HTMLParser):
    """Collects (table_no, row_no, cell_no, tag, class, text, href, bold, after_br, row class, nested) cells
    and (link_no, href, onclick) links."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[_Table] = []
        self.done: list[_Table] = []
        self.links: list[tuple[int, str, str | None]] = []
        self.tables = 0

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "a" and a.get("href") is not None:
            self.links.append((len(self.links), a.get("href"), a.get("onclick")))
        if tag == "table":
            self.stack.append(_Table(self.tables, nested=bool(self.stack)))
            self.tables += 1
            return
        if not self.stack:
            return
        t = self.stack[-1]
        if tag == "tr":
            self._close_row(t)
            t.row = []
            t.row_css = a.get("class")
        elif tag in ("td", "th"):
            self._close_cell(t)
            if t.row is None:
                t.row = []
            t.cell = _Cell(tag, a.get("class"))
        elif t.cell is not None:
            if tag == "b" or tag == "strong":
                t.cell.in_bold += 1
            elif tag == "br":
                t.cell.seen_br = True
                t.cell.text.append(" ")
            elif tag == "a" and t.cell.href is None and a.get("href") is not None:
                t.cell.href = a.get("href")

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if not self.stack:
            return
        t = self.stack[-1]
        if tag == "table":
            self._close_row(t)
            self.done.append(self.stack.pop())
        elif tag == "tr":
            self._close_row(t)
        elif tag in ("td", "th"):
            self._close_cell(t)
        elif t.cell is not None and tag in ("b", "strong") and t.cell.in_bold:
            t.cell.in_bold -= 1

    def handle_data(self, data):
        if not self.stack:
            return
        c = self.stack[-1].cell
        if c is None:
            return
        c.text.append(data)
        if c.in_bold:
            c.bold.append(data)
        if c.seen_br:
            c.after_br.append(data)

    def _close_cell(self, t: _Table):
        if t.cell is not None:
            if t.row is None:
                t.row = []
            t.row.append(t.cell)
            t.cell = None

    def _close_row(self, t: _Table):
        self._close_cell(t)
        if t.row is not None:
            t.rows.append(t.row)
            t.row_classes.append(t.row_css)
            t.row = None
            t.row_css = None

    def finish(self):
        self.close()
        while self.stack:
            t = self.stack.pop()
            self._close_row(t)
            self.done.append(t)

    def cells(self):
        for t in sorted(self.done, key=lambda x: x.no):
            row_no = 0
            for row, row_css in zip(t.rows, t.row_classes):
                texts = [_clean(c.text) for c in row]
                if not any(texts):
                    continue
                for cell_no, (c, text) in enumerate(zip(row, texts)):
                    yield (t.no, row_no, cell_no, c.tag, c.css, text, c.href,
                           _clean(c.bold) or None, _clean(c.after_br) if c.seen_br else None, row_css, t.nested)
                row_no += 1


def parse_page(html: str):
    """(cells, links, tables, error) of one page."""
    p = PageParser()
    try:
        p.feed(html or "")
        p.finish()
    except Exception as exc:  # malformed markup is reported per page, never fails the job
        return [], [], 0, f"{type(exc).__name__}: {exc}"[:200]
    return list(p.cells()), p.links, p.tables, None
