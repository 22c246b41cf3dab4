"""Parse the first table of an HTML page, recovering from malformed markup the way browsers do.

This module only extracts structure and text. Value selection and column naming are handled by Spark expressions in
`plantstack.operators.extract`.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from html import escape, unescape
from html.entities import html5
from urllib.parse import urljoin

from plantstack.functions.text import WHITE_SPACE

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""

# Matches one markup token and its trailing text. `tag` is set only for ordinary tags, and end tags keep their slash.
# `ends_cell` is set if a cell or row boundary follows immediately, which lets most cells take a fast path.
_TOKEN = re.compile(
    rf"""
    <(?: (?P<raw_text>script|style|template|textarea|title|iframe|noembed|noframes|xmp)(?=[\s/>])
         {_ATTRIBUTES} >?+ (?P<literal>.*?) (?:</(?P=raw_text)(?=[\s/>])[^>]*+>?|\Z)
       | (?P<tag>/?[a-z][^\s/>]*+) (?P<attributes>{_ATTRIBUTES}) >
       | /?[a-z].*                      # a tag in which the page is cut off
       | !--(?:-?>|.*?(?:--!?>|\Z))     # a comment
       | [!?/][^>]*+>?                  # a doctype or the like
    )
    (?P<text>(?:[^<]++|<(?![a-z!?]|/.))*+)
    (?:(?:</td>)?(?=(?P<ends_cell><)(?:td|/?tr)>))?
    """,
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_IN_ATTRIBUTE = re.compile(r"&#\w+;?|&[A-Za-z0-9]++(?:;|(?!=))")
_DIGIT = re.compile("[0-9]")
_SPACES = re.compile(f"[{WHITE_SPACE}]+")

# Self-closing syntax (`/>`) only closes an element inside SVG and MathML.
_FOREIGN = re.compile(
    r"<(svg|math)(?=[\s/>])(?:[^<>]*+(?<=/)>|.*?(?:</\1|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_SELF_CLOSED = re.compile(
    r"<(?!br\b)([a-z][^\s/<>]*+)[^<>]*+(?<=/)>", re.IGNORECASE | re.ASCII
)

# Python's int conversion rejects thousands of digits, and eight already make a numeric character reference invalid.
OVERLONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_SECTIONS = {"thead", "tbody", "tfoot"}
_CELLS = {"td", "th", "caption"}
_TABLE_PARTS = {*_SECTIONS, *_CELLS, "tr", "col", "colgroup"}
_CELL_ENDS = {*_TABLE_PARTS, "/tr", "/table"}
_VOID = {
    "area",
    "base",
    "br",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_WITHOUT_CONTENT = {*_VOID, "html", "head", "body", ""}
_BLOCKS = [
    "p",
    "div",
    "ul",
    "ol",
    "dl",
    "pre",
    "blockquote",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
]

# Maps each start tag to the open elements it implicitly closes. A list item closes nothing outside its own list.
_IMPLIED_ENDS = {
    **{tag: [tag] for tag in ("a", "button", "nobr")},
    **dict.fromkeys(_BLOCKS, ["p"]),
    **dict.fromkeys(["dd", "dt"], ["dd", "dt", "p"]),
    "li": ["li", "p"],
}
_LISTS = ("ul", "ol", "dl")

# Formatting elements, which are reopened if an enclosing element closes first.
_FORMATTING = {
    "a",
    "b",
    "big",
    "code",
    "em",
    "font",
    "i",
    "nobr",
    "s",
    "small",
    "strike",
    "strong",
    "tt",
    "u",
}

# Placeholder for `br` until whitespace is collapsed. Browsers drop NUL from text, so it is safe to use as a sentinel.
_BREAK = "\0"

Token = tuple[str, str, str, str, str, str]


def _normalize_whitespace(text: str) -> str:
    if _BREAK in text:
        return "\n".join(map(_normalize_whitespace, text.split(_BREAK))).strip("\n")
    return _SPACES.sub(" ", text).strip(" ")


def _decode_attribute_entity(entity: re.Match) -> str:
    name = entity[0][1:]
    return unescape(entity[0]) if name[0] == "#" or name in html5 else entity[0]


def _resolve_url(href: str, page_url: str, prefix_cache: dict[str, str]) -> str:
    """Resolve `href` against `page_url`.

    `urljoin` is slow, so links that differ only in a trailing number share one cached result.
    """
    prefix = href.rstrip("0123456789")
    try:
        if prefix == href:
            return urljoin(page_url, href)
        if prefix not in prefix_cache:
            prefix_cache[prefix] = urljoin(page_url, prefix + "0")[:-1]
    except ValueError:
        return href
    return prefix_cache[prefix] + href[len(prefix) :]


def _extract_link(
    attributes: str | None, page_url: str, prefix_cache: dict[str, str]
) -> str | None:
    """Return the absolute URL from the attributes of an `a` tag, or None if there is no `href`."""
    for name, *value_groups in _ATTRIBUTE.findall(attributes or ""):
        if name.lower() == "href":
            href = _ENTITY_IN_ATTRIBUTE.sub(
                _decode_attribute_entity, "".join(value_groups)
            )
            return _resolve_url(href.strip(" \t\n\f\r"), page_url, prefix_cache)
    return None


class _OpenTagStack(list):
    """Stack of a cell's open elements, outermost first. Depths are indexed by tag name to avoid linear scans."""

    def __init__(self) -> None:
        self.depths = defaultdict(list)

    def open(self, tag: str) -> None:
        self.depths[tag].append(len(self))
        self.append(tag)

    def close(self, tag: str, scope_tags: tuple[str, ...] = ()) -> list[str]:
        """Close the innermost `tag` and its descendants, and return the formatting tags among those descendants.

        Does nothing if `tag` is not open or one of `scope_tags` is open inside it.
        """
        depths, inner_tags = self.depths[tag], []
        if depths and all(
            self.depths[scope_tag][-1:] < depths[-1:] for scope_tag in scope_tags
        ):
            while (closed := self.pop()) != tag:
                self.depths[closed].pop()
                inner_tags.append(closed)
            depths.pop()
        return [name for name in reversed(inner_tags) if name in _FORMATTING]


def _track_nested_tables(tag: str, nested_tables: list[str]) -> None:
    """Track the last structural tag of each open nested table. Outside a cell, `table` replaces the open table."""
    if tag == "/table":
        nested_tables.pop()
    elif tag == "table" and nested_tables[-1] in _CELLS:
        nested_tables.append(tag)
    elif tag.lstrip("/") in _TABLE_PARTS:
        nested_tables[-1] = tag


def _read_cell(
    cell_text: str, end_tags: tuple[str, str], tokens: Iterator[Token]
) -> tuple[tuple, Token | None]:
    """Parse the rest of a cell that starts with `cell_text`, and return the cell and its terminating token.

    A cell is a tuple of its text, the text of its first child element containing a digit, and the attributes of its
    first `a` tag. A child's text includes its descendants' text, so the first descendant with a digit is always a
    direct child.
    """
    anchor_attrs, child_texts, open_tags, nested_tables, to_reopen = (
        None,
        [],
        _OpenTagStack(),
        [],
        [],
    )

    def open_elements(*tags: str) -> None:
        if tags and not open_tags:
            child_texts.append([])
        for name in tags:
            (nested_tables.append if name == "table" else open_tags.open)(name)

    for token in tokens:
        raw_text_tag, literal, tag, attributes, text, _ = token
        tag = tag.lower()
        if not nested_tables and (tag in _CELL_ENDS or tag in end_tags):
            break
        if tag == "a" and anchor_attrs is None:
            anchor_attrs = attributes
        if raw_text_tag.lower() in ("xmp", "textarea"):
            literal = literal if raw_text_tag.lower() == "xmp" else unescape(literal)
            if open_tags or nested_tables:
                text = escape(literal) + text
            else:
                cell_text += literal
                child_texts.append([literal])
        elif tag in ("br", "/br"):
            text = _BREAK + text
        elif nested_tables:
            _track_nested_tables(tag, nested_tables)
        elif tag.startswith("/"):
            to_reopen = [
                name
                for name in dict.fromkeys(open_tags.close(tag[1:]) + to_reopen)
                if name != tag[1:]
            ]
        elif tag not in _WITHOUT_CONTENT:
            for implied_end in _IMPLIED_ENDS.get(tag, ()):
                to_reopen += open_tags.close(
                    implied_end, _LISTS if implied_end in ("li", "dd", "dt") else ()
                )
            open_elements(tag)
        if text:
            if to_reopen and not nested_tables:
                open_elements(*dict.fromkeys(to_reopen))
                to_reopen = []
            text = unescape(text)
            cell_text += text
            if open_tags or nested_tables:
                child_texts[-1].append(text)
    else:
        token = None
    numeric_text = next(filter(_DIGIT.search, map("".join, child_texts)), None)
    return (
        _normalize_whitespace(cell_text),
        numeric_text and _normalize_whitespace(numeric_text),
        anchor_attrs,
    ), token


def _read_table(
    tokens: Iterator[Token], stop_after_theads: int | None
) -> tuple[list[str], list[list[tuple]]]:
    """Parse the tokens after a `table` start tag, and return the headers and body rows.

    Parsing stops at the end of the table, or after `stop_after_theads` `thead` sections if that is set.
    """
    headers, rows = [], []
    section, row, n_theads = "tbody", None, 0
    token = next(tokens, None)
    while token and (n_theads != stop_after_theads or section == "thead"):
        _, _, tag, _, text, ends_cell = token
        tag = tag.lower()
        if tag in _CELLS:
            if ends_cell:
                cell = (_normalize_whitespace(unescape(text)), None, None)
                token = next(tokens)
            else:
                cell, token = _read_cell(
                    unescape(text), ("/" + tag, "/" + section), tokens
                )
            if tag == "td" and section == "tbody":
                if row is None:
                    rows.append(row := [])
                row.append(cell)
            elif tag == "th" and section == "thead":
                headers.append(cell[0])
            elif tag == "caption":
                section, row = "tbody", None
            continue
        if tag in ("tr", "/tr"):
            row = None
        elif tag in ("table", "/table"):
            break
        elif tag in _TABLE_PARTS or tag == "/" + section:
            section = tag if tag in _SECTIONS else "tbody"
            row = None
            n_theads += tag == "thead"
        token = next(tokens, None)
    return headers, rows


def read_first_table(
    html: str | None, page_url: str, headers_only: bool = False
) -> tuple[list, list] | None:
    """Return the header texts and body rows of a page's first table, or None if it has no table.

    Each row holds the texts of its `td` cells, the texts of their numeric children, and the first link in its first
    and last cells. With `headers_only`, no rows are returned and parsing stops once no more headers can follow.
    """
    html = OVERLONG_NUMBER.sub(r"&#\1", html or "").replace(_BREAK, "")
    html = _FOREIGN.sub(lambda match: _SELF_CLOSED.sub(r"\g<0></\1>", match[0]), html)
    tokens = (
        (match.groups("") for match in _TOKEN.finditer(html))
        if headers_only
        else iter(_TOKEN.findall(html))
    )
    if not any(tag.lower() == "table" for _, _, tag, *_ in tokens):
        return None
    if headers_only:
        return (
            _read_table(tokens, stop_after_theads=html.lower().count("<thead"))[0],
            [],
        )

    headers, rows = _read_table(tokens, stop_after_theads=None)
    cache: dict[str, str] = {}
    return headers, [
        (
            texts,
            numeric_texts,
            _extract_link(anchors[0], page_url, cache),
            _extract_link(anchors[-1], page_url, cache),
        )
        for texts, numeric_texts, anchors in (zip(*row) for row in rows)
    ]
