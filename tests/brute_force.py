"""Pure-Python reference implementations of the steps SQL cannot express, using standard library parsers."""

import csv
import io
import math
import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from urllib.parse import urljoin

from plantstack.functions.text import MISSING_MARKERS


@dataclass
class Element:
    tag: str
    attributes: dict = field(default_factory=dict)
    content: list = field(default_factory=list)

    def children(self, tag=None):
        return [
            node
            for node in self.content
            if isinstance(node, Element) and tag in (None, node.tag)
        ]

    def descendants(self):
        return [
            node for child in self.children() for node in (child, *child.descendants())
        ]

    def _raw_text(self):
        if self.tag in ("br", "script", "style"):
            return "\0" if self.tag == "br" else ""
        return "".join(
            node if isinstance(node, str) else node._raw_text() for node in self.content
        )

    def text(self):
        return "\n".join(
            re.sub(r"\s+", " ", line).strip() for line in self._raw_text().split("\0")
        ).strip()

    def value(self):
        return next(
            (
                node.text()
                for node in self.descendants()
                if re.search("[0-9]", node.text())
            ),
            self.text(),
        )

    def link(self, base_url):
        href = next(
            (
                node.attributes.get("href")
                for node in self.descendants()
                if node.tag == "a"
            ),
            None,
        )
        return None if href is None else urljoin(base_url, href)


class _TreeBuilder(HTMLParser):
    PARENTS = {
        "td": ["tr"],
        "th": ["tr"],
        "tr": ["tbody", "thead", "tfoot"],
        "tbody": [],
        "thead": [],
        "tfoot": [],
    }

    def __init__(self):
        super().__init__()
        self.path = [Element("document")]

    def _depth_of(self, tags):
        for depth in reversed(range(len(self.path))):
            if self.path[depth].tag in tags:
                return depth
            if self.path[depth].tag == "table":
                break
        return None

    def handle_starttag(self, tag, attributes):
        if tag in self.PARENTS and self._depth_of(["table"]):
            parents = self.PARENTS[tag] or ["table"]
            if self._depth_of(parents) is None:
                self.handle_starttag(parents[0], [])
            del self.path[self._depth_of(parents) + 1 :]
        element = Element(tag, dict(attributes))
        self.path[-1].content.append(element)
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        if depth := self._depth_of([tag]):
            del self.path[depth:]

    def handle_data(self, data):
        self.path[-1].content.append(data)


def parse_first_table(html):
    """Return the headers and rows of `td` elements from a page's first table, or None if it has no table."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    table = next(
        (node for node in builder.path[0].descendants() if node.tag == "table"), None
    )
    if table is None:
        return None
    headers = [
        th.text()
        for thead in table.children("thead")
        for tr in thead.children("tr")
        for th in tr.children("th")
    ]
    rows = [
        cells
        for tbody in table.children("tbody")
        for tr in tbody.children("tr")
        if (cells := tr.children("td"))
    ]
    return [text or f"col_{i}" for i, text in enumerate(headers)], rows


def extract_page_records(page):
    headers, rows = parse_first_table(page["html"]) or ([], [])
    for cells in rows:
        column_names = (
            headers
            if len(headers) == len(cells)
            else [f"col_{i}" for i in range(len(cells))]
        )
        links = {
            "plant_url": cells[0].link(page["url"]),
            "wikidata_url": cells[-1].link(page["url"]),
        }
        yield dict(zip(column_names, (cell.value() for cell in cells))) | links


def extracted_rows(pages):
    return [
        (page["page_id"], row_no, list(record), list(record.values()))
        for page in pages
        for row_no, record in enumerate(extract_page_records(page))
    ]


@dataclass
class CsvFile:
    header: list
    records: list

    def column(self, name):
        return [
            cells[self.header.index(name)] if name in self.header else None
            for cells in self.records
        ]

    def capacities(self):
        return [_parse_number(text) for text in self.column("Output_MW")]


def _parse_number(text):
    try:
        value = (
            float(text) if text and set(text) <= set("0123456789+-.eE ") else math.nan
        )
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def read_csv(content):
    """Parse CSV content into a header and padded records with nulls for missing fields. Return None if unreadable."""
    try:
        lines = list(
            filter(
                None,
                csv.reader(
                    io.StringIO((content or "").removeprefix("\ufeff"), ""), strict=True
                ),
            )
        )
    except csv.Error:
        return None
    if not lines or max(map(len, lines)) > len(lines[0]):
        return None
    padded = [cells + [""] * (len(lines[0]) - len(cells)) for cells in lines[1:]]
    return CsvFile(
        lines[0],
        [
            [None if cell in ("", *MISSING_MARKERS) else cell for cell in cells]
            for cells in padded
        ],
    )


def filter_by_kind(files, kind):
    return [
        file
        for file in files
        if re.fullmatch(rf"plants_{kind}_.*\.csv", file["file_name"])
    ]


def newest(files, kind):
    oldest_first = sorted(
        filter_by_kind(files, kind),
        key=lambda file: (file["modified_at"], file["file_name"]),
    )
    return list({file["folder"]: file for file in oldest_first}.values())


def parse_readable_files(files):
    return [(file, parsed) for file in files if (parsed := read_csv(file["content"]))]
