"""Link extraction from forum directory web pages.

A directory page lists local forums under ``h5`` headings, each followed by
a table whose body rows hold the links. Pages are parsed where they sit, one
Arrow batch of pages at a time in ``mapInPandas``; the per-page parser is the
standard library's lenient ``html.parser``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

LINK_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("ord", T.LongType()),
    T.StructField("heading", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("text", T.StringType()),
])


@dataclass
class _Table:
    """An open table that follows a heading; ``place`` is the heading's position on the page."""

    heading: str
    place: int
    depth: int
    links: list[tuple[str, str]] = field(default_factory=list)


class _DirectoryParser(HTMLParser):
    """Collect (heading, href, text) for each h5 whose next sibling element is a table.

    Tables may lie in one another, each under its own heading; a link belongs
    to every open table that has it in a body row.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.tables: list[_Table] = []
        self.sections: dict[str, _Table] = {}
        self.headings = 0
        self.heading: list[str] | None = None
        self.h5_depth = -1
        self.waiting: str | None = None
        self.link: list[str] | None = None
        self.href: str | None = None
        self.targets: list[_Table] = []

    def _close(self, tag: str) -> None:
        if tag in self.stack:
            while self.stack:
                popped = self.stack.pop()
                if popped == "a":
                    self._end_link()
                if popped == tag:
                    break

    def _end_link(self) -> None:
        if self.link is not None:
            for table in self.targets:
                table.links.append((self.href, "".join(self.link).strip()))
            self.link = self.href = None

    def _in_body_row(self, table: _Table) -> bool:
        inner = self.stack[table.depth + 1:]
        return "tr" in inner and "thead" not in inner and "tfoot" not in inner

    def handle_starttag(self, tag, attrs):
        if self.waiting is not None:
            # The first element after a heading decides whether it heads a table.
            if tag == "table":
                self.tables.append(_Table(self.waiting, self.headings, len(self.stack)))
            self.waiting = None
        if tag == "h5":
            self.heading, self.h5_depth = [], len(self.stack)
            self.headings += 1
        if tag in ("a", "td", "th", "tr") and self.link is not None:
            # An unclosed link ends where the next link or cell begins.
            self._close("a")
        if tag not in VOID:
            self.stack.append(tag)
        if tag == "a":
            href = dict(attrs).get("href")
            targets = [t for t in self.tables if self._in_body_row(t)]
            if href is not None and targets:
                self.link, self.href, self.targets = [], href, targets

    def handle_endtag(self, tag):
        self._close(tag)
        if tag == "h5" and self.heading is not None:
            self.waiting = "".join(self.heading).strip()
            self.heading = None
            return
        while self.tables and len(self.stack) <= self.tables[-1].depth:
            self._finish_table()
        if self.waiting is not None and len(self.stack) < self.h5_depth:
            self.waiting = None

    def handle_data(self, data):
        if self.heading is not None:
            self.heading.append(data)
        if self.link is not None:
            self.link.append(data)

    def _finish_table(self) -> None:
        table = self.tables.pop()
        earlier = self.sections.get(table.heading)
        if earlier is None or earlier.place < table.place:
            self.sections[table.heading] = table

    def close(self):
        super().close()
        self._end_link()
        while self.tables:
            self._finish_table()

    def rows(self) -> list[tuple[str, str, str]]:
        tables = sorted(self.sections.values(), key=lambda t: t.place)
        return [(t.heading, href, text) for t in tables for href, text in t.links]


def extract_links(html: str | None) -> list[tuple[str, str, str]]:
    """(heading, href, text) rows of one page, in page order."""
    if not html:
        return []
    p = _DirectoryParser()
    p.feed(html)
    p.close()
    return p.rows()


def _extract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            for i, (heading, href, text) in enumerate(extract_links(html)):
                out.append((int(page_id), i, heading, href, text))
        yield pd.DataFrame(out, columns=["page_id", "ord", "heading", "href", "text"])


def directory_links(pages: DataFrame) -> DataFrame:
    """One row per link found under an h5 heading's table, per page."""
    return pages.select("page_id", "html").mapInPandas(_extract_batches, LINK_SCHEMA)
