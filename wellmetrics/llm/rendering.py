"""Visible text of HTML pages, laid out as a reader sees it.

A small tree builder closes elements that HTML lets authors leave open, drops what browsers do not show, and
writes the rest: blocks on lines of their own with blank lines between paragraphs, list items with their mark and
indentation, and table cells in aligned columns.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Generator, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

# Elements that are never shown, and those whose content is text up to their end tag.
_HIDDEN = {"head", "script", "style", "template", "noscript", "iframe", "object", "svg", "math", "datalist", "select", "canvas", "audio", "video"}
_RAW = {"script", "style", "textarea", "title", "iframe", "xmp", "noembed", "noframes"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Blocks with a blank line around them, and blocks that only start a new line.
_SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "table", "ul", "ol", "dl", "figure", "hr"}
_BLOCKS = _SPACED | {
    "html", "body", "div", "section", "article", "header", "footer", "nav", "main", "aside", "address", "form",
    "fieldset", "li", "dt", "dd", "tr", "thead", "tbody", "tfoot", "caption", "figcaption", "details", "summary",
}
# What an opening tag closes if it is open, and the elements that keep it from reaching further out.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, set()),
    "option": ({"option"}, {"select"}),
}
_SCOPE = {"table", "td", "th", "caption", "html"}
# An attribute's name and value. A quote delimits a value only where the value begins; elsewhere it is a letter like others.
_ATTRIBUTE = (
    r"([^ \t\n\r\f/>][^ \t\n\r\f/>=]*)"
    r"(?:[ \t\n\r\f]*=[ \t\n\r\f]*(\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)|[^ \t\n\r\f>\"'][^ \t\n\r\f>]*)?)?"
)
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[ \t\n\r\f/]+|{_ATTRIBUTE})*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S
)
_ATTRIBUTES = re.compile(_ATTRIBUTE)
_HIDING_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
_START = re.compile(r"\s*(\d+)")
_SPACE = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Element:
    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def read_attributes(source: str) -> dict[str, str]:
    """Names, in lower case, and values of a tag's attributes; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for name, value in _ATTRIBUTES.findall(source):
        if value[:1] in ("'", '"'):
            value = value[1:].removesuffix(value[0])
        found.setdefault(name.lower(), unescape(value))
    return found


def is_hidden(attributes: dict[str, str]) -> bool:
    """Whether browsers leave out an element with these attributes. ``aria-hidden`` only concerns screen readers."""
    if attributes.get("hidden", "until-found").lower() != "until-found":
        return True
    return bool(_HIDING_STYLE.search(attributes.get("style", "")))


def build_tree(html: str) -> Element:
    """The visible elements and texts of a page; hidden ones are left out with all they hold."""
    root = Element("html")
    open_elements, hidden_from = [root], 0
    open_names = Counter()
    at = 0

    def close(names: set[str], stop: set[str], once: bool = False) -> None:
        """Closes the innermost open element of these names with all in it, then further ones unless ``once``; none beyond ``stop``."""
        nonlocal hidden_from
        depth = len(open_elements) - 1
        while depth and any(open_names[n] for n in names):
            name = open_elements[depth].name
            if name in names:
                open_names.subtract(e.name for e in open_elements[depth:])
                del open_elements[depth:]
                hidden_from = hidden_from if hidden_from < depth + 1 else 0
            if name in stop or (once and name in names):
                return
            depth -= 1

    def add(text: str) -> None:
        if text and not hidden_from:
            open_elements[-1].children.append(unescape(text))

    while match := _TOKEN.search(html, at):
        add(html[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        name = match[2].lower()
        if match[1]:
            close({name}, set() if name in _SCOPE else _SCOPE, once=True)
            continue
        if name in _CLOSES:
            close(*_CLOSES[name])
        elif name in _BLOCKS:
            close({"p"}, _SCOPE | {"li", "div", "blockquote"})
            close({"head"}, set())
        element = Element(name, read_attributes(match[3]))
        hides = name in _HIDDEN or is_hidden(element.attributes)
        if not hidden_from and not hides:
            open_elements[-1].children.append(element)
        if name in _RAW:
            end = re.compile(rf"</{name}[\s/>]", re.I).search(html, at)
            stop = end.start() if end else len(html)
            if not hidden_from and not hides:
                element.children.append(unescape(html[at:stop]))
            closing = html.find(">", stop)
            at = len(html) if not end or closing < 0 else closing + 1
        elif name not in _VOID:
            open_elements.append(element)
            open_names[name] += 1
            if hides and not hidden_from:
                hidden_from = len(open_elements)
    add(html[at:])
    return root


def _width(text: str) -> int:
    """Columns on a fixed-width display: wide letters take two, combining marks none."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


class Page:
    """Lines of text in the making."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def text(self, text: str) -> None:
        self.line.append(text)

    def end_line(self) -> None:
        line = _SPACE.sub(" ", "".join(self.line)).strip(" ")
        self.line = []
        if line:
            self.add(line)

    def add(self, line: str) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines.append(line)

    def space(self) -> None:
        self.end_line()
        self.gap = True


def _finished(task: Generator) -> object:
    """The result of a task that hands over further tasks and waits for their results. They wait in a list, so elements may be nested to
    any depth."""
    waiting, result = [task], None
    while waiting:
        try:
            waiting.append(waiting[-1].send(result))
            result = None
        except StopIteration as done:
            waiting.pop()
            result = done.value
    return result


def _render(element: Element, page: Page) -> Generator:
    number = int(m[1]) if element.name == "ol" and (m := _START.match(element.attributes.get("start", ""))) else 1
    for child in element.children:
        if isinstance(child, str):
            page.text(child)
        elif child.name == "br":
            page.end_line()
        elif child.name == "table":
            page.space()
            for line in (yield _table(child)):
                page.add(line)
            page.gap = True
        elif child.name == "pre":
            page.space()
            for line in (yield _plain(child)).strip("\n").split("\n"):
                page.add(line.rstrip())
            page.gap = True
        elif child.name == "li":
            page.end_line()
            mark = f"{number}. " if element.name == "ol" else "- "
            number += 1
            inner = yield _lines(child)
            for i, line in enumerate(inner):
                page.add((mark if i == 0 else " " * len(mark)) + line if line else line)
        elif child.name in _BLOCKS:
            nested = child.name in ("ul", "ol") and element.name == "li"
            around = page.space if child.name in _SPACED and not nested else page.end_line
            around()
            yield _render(child, page)
            around()
        else:
            yield _render(child, page)


def _lines(element: Element) -> Generator:
    page = Page()
    yield _render(element, page)
    page.end_line()
    return page.lines


def _plain(element: Element) -> Generator:
    parts = []
    for child in element.children:
        parts.append(child if isinstance(child, str) else "\n" if child.name == "br" else (yield _plain(child)))
    return "".join(parts)


def _rows(element: Element) -> Iterator[Element]:
    for child in element.children:
        if isinstance(child, Element):
            if child.name in ("thead", "tbody", "tfoot"):
                yield from _rows(child)
            else:
                yield child


def _table(table: Element) -> Generator:
    """One line per row with cells in aligned columns; captions and stray content stand on their own lines."""
    rows: list[list[str] | str] = []
    for row in _rows(table):
        if row.name == "tr":
            cells = [c for c in row.children if isinstance(c, Element)]
            texts = []
            for cell in cells:
                texts.append(" ".join(line for line in (yield _lines(cell)) if line))
            rows.append(texts)
        else:
            rows += [line for line in (yield _lines(row)) if line]
    widths: list[int] = []
    for row in rows:
        if isinstance(row, list) and len(row) > 1:
            widths += [0] * (len(row) - len(widths))
            widths[: len(row)] = [max(w, _width(cell)) for w, cell in zip(widths, row, strict=False)]
    lines = []
    for row in rows:
        if isinstance(row, list):
            padded = [cell + " " * (w - _width(cell)) for cell, w in zip(row, widths, strict=False)]
            row = "  ".join(padded if len(row) > 1 else row).rstrip()
        if row:
            lines.append(row)
    return lines


def visible_text(html: str | None) -> str:
    """The text that a reader of the page sees; empty for null, empty or wholly hidden pages."""
    return "\n".join(_finished(_lines(build_tree(html)))) if html else ""


def render_pages(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """``(<id>, text, n_lines)`` for every row of ``pages``: the page's visible text and its line count.

    Broken markup is read as far as it goes; other columns are ignored and repeated rows each give a row.
    """
    kind = dict(pages.dtypes)[id_column]

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [visible_text(page.as_py()) for page in part.column(1)]
                lines = pa.array([t.count("\n") + 1 if t else 0 for t in texts], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(texts, pa.string()), lines], [id_column, "text", "n_lines"]
                )

    return pages.select(id_column, html_column).mapInArrow(render, f"`{id_column}` {kind}, text string, n_lines int")
