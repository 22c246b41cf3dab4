"""Main content extraction from web pages using composite text density.

Each element's density is its characters per tag, penalized by its link ratio. The container whose children have the
largest density sum is the main content. The minimum density on the path from that container to the body is the
threshold for including neighbouring sections and for dropping link lists inside it (Sun, Song and Liao, "DOM Based
Content Extraction via Text Density", 2011). Semantic markup only adjusts the counts: text in elements marked as
boilerplate is not counted, and density sums around the headline get a higher weight.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, length, lit

from plantstack.functions.text import WHITE_SPACE
from plantstack.llm.batches import slice_batches
from plantstack.llm.corpus import unpack_row, pack_row
from plantstack.sources.html_table import OVERLONG_NUMBER

# HTML tags grouped by layout behaviour.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup main menu "
    "nav ol section table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | _CONTAINER_TAGS
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Open blocks that each start tag implicitly closes, in addition to `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_AD_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup related replies share "
    "sidebar social subscribe".split()
)
# Keywords after these words are ignored: they describe an element's contents or topic, not its role (`no-sidebar`).
_QUALIFIER_WORDS = frozenset("category has no tag with without".split())
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COLLAPSIBLE_WHITESPACE_PATTERN = re.compile(
    f"[{WHITE_SPACE}]{{2,}}|[{WHITE_SPACE.replace(' ', '')}]"
)

# A neighbouring section needs this fraction of the main content's density sum to be included. A container is a link
# list if links make up more than `_LINK_LIST_RATIO` of its text.
_RELATED_CONTENT_RATIO = 0.25
_LINK_LIST_RATIO = 2 / 3

# Density sum multipliers for elements inside the article with the headline, or otherwise for the headline's parent.
_ARTICLE_WEIGHT = 8
_HEADLINE_WEIGHT = 2.5

# Some sites wrap the whole page in a form. A form with fewer non-link characters than this is treated as a real form.
_WRAPPER_FORM_MIN_CHARS = 400


@lru_cache(maxsize=1024)
def _attribute_keywords(names: str) -> frozenset[str]:
    """Extract lowercase keywords from class, id or role names, truncating each name at its first qualifier word."""
    split_names = (
        map(str.lower, _WORD_PATTERN.findall(name)) for name in names.split()
    )
    return frozenset(
        word
        for words in split_names
        for word in takewhile(lambda word: word not in _QUALIFIER_WORDS, words)
    )


class _Element:
    """A DOM element. Its counts cover only the element itself until `_compute_densities` aggregates its subtree."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: "_Element | None"
    ):
        self.tag = tag
        self.parent = parent
        self.kind = (tag, attributes.get("class"))
        self.block = self if tag in _BLOCK_TAGS else parent.block
        self.article = self if tag == "article" else parent and parent.article
        is_link = tag == "a" and "href" in attributes
        self.in_link = is_link or bool(parent and parent.in_link)
        self.is_unseen = tag in _NON_CONTENT_TAGS or bool(parent and parent.is_unseen)
        self.is_named_furniture = False
        if attributes:
            self.is_unseen |= "hidden" in attributes or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
            keywords = _attribute_keywords(
                " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
            )
            self.is_named_furniture = not keywords.isdisjoint(
                _BOILERPLATE_KEYWORDS if self.block is self else _AD_KEYWORDS
            )
        self.is_furniture = self.is_named_furniture or tag in _BOILERPLATE_TAGS
        self.landmarks = {tag} if tag in ("main", "article", "h1") else set()
        self.is_link, self.is_content = is_link, False
        self.own_chars = self.prose_chars = self.chars = self.link_chars = self.tags = (
            self.link_tags
        ) = 0
        self.density = self.density_sum = self.best_sum = 0.0


class _PageParser(HTMLParser):
    """Parse a page into `elements` in document order and `texts`, a list of (element, text) pairs.

    A text of None marks a block boundary.
    """

    def __init__(self, html: str):
        super().__init__()
        self.current = _Element("body", {}, None)
        self.elements = [self.current]
        self.texts = []
        self.n_open = Counter()
        # HTMLParser would raise on `<![`, which starts a comment, and on overlong numeric character references.
        # Skip `close()`, which would emit the unfinished tag or comment of a truncated page as text.
        self.feed(OVERLONG_NUMBER.sub(r"&#\1", html).replace("<![", "<! [") + "\n")

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            while (
                self.current.block.tag == "p"
                or self.current.block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(self.current.block.tag)
            self.texts.append((self.current, None))
        elif tag == "a":
            self.handle_endtag("a")
        elif tag == "br":
            self.handle_data(" ")
        self.elements.append(_Element(tag, dict(attributes), self.current))
        if tag not in _VOID_TAGS:
            self.current = self.elements[-1]
            self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_depth = self.n_open[tag] - 1
        if tag == "br":
            self.handle_data(" ")
        elif tag == "p" and target_depth < 0:
            self.texts.append((self.current, None))
        while self.n_open[tag] > target_depth >= 0:
            if self.current.block is self.current:
                self.texts.append((self.current, None))
            self.n_open[self.current.tag] -= 1
            self.current = self.current.parent

    def handle_data(self, data: str) -> None:
        if not self.current.is_unseen:
            self.texts.append((self.current, data))
            self.current.own_chars += len(data.strip())


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_share: float
) -> float:
    """Return characters per tag, scaled by a log factor that is large for plain text and near zero for links."""
    if not chars:
        return 0.0
    plain_chars = max(chars - link_chars, 1)
    tags = max(tags, 1)
    link_chars = max(link_chars, 1)
    base = math.log(chars / plain_chars * link_chars + page_link_share * chars + math.e)
    return chars / tags * math.log(chars / link_chars * tags / max(link_tags, 1), base)


def _wraps_content(element: _Element, body: _Element) -> bool:
    """Return whether an element marked as boilerplate actually wraps the main content."""
    has_most_text = (
        element.tag != "header" and 2 * element.prose_chars > body.prose_chars
    )
    if element.tag == "form" and not element.is_named_furniture and not body.landmarks:
        return has_most_text and element.prose_chars >= _WRAPPER_FORM_MIN_CHARS
    return (
        "main" in element.landmarks
        or "h1" in element.landmarks
        and ("article" in element.landmarks or has_most_text)
    )


def _is_title(element: _Element) -> bool:
    """Return whether an element is an article's `h1` or, if the article has none, the `h2` in its header."""
    article = element.article
    if element.tag not in ("h1", "h2") or not article or article.is_furniture:
        return False
    in_header = element.parent.tag == "header" and element.parent.parent is article
    return element.tag == "h1" or in_header and "h1" not in article.landmarks


def _propagate_boilerplate(elements: list[_Element]) -> None:
    """Propagate the boilerplate flag to descendants, clearing it on main content wrappers and article titles."""
    for element in reversed(elements):
        element.prose_chars += 0 if element.in_link else element.own_chars
        if element.parent:
            element.parent.prose_chars += element.prose_chars
            element.parent.landmarks |= element.landmarks
    for element in elements[1:]:
        is_boilerplate = element.is_furniture and not _wraps_content(
            element, elements[0]
        )
        element.is_furniture = (
            is_boilerplate or element.parent.is_furniture
        ) and not _is_title(element)


def _compute_densities(elements: list[_Element]) -> None:
    """Compute the subtree counts and densities of every element, bottom-up."""
    text_elements = [
        element
        for element in elements
        if element.own_chars and not element.is_furniture
    ]
    n_chars = sum(element.own_chars for element in text_elements)
    link_share = sum(
        element.own_chars for element in text_elements if element.in_link
    ) / max(n_chars, 1)
    for element in text_elements:
        element.chars, element.link_chars = (
            element.own_chars,
            element.own_chars * element.in_link,
        )
        if element.tag in _CONTAINER_TAGS:
            element.density_sum = composite_density(
                element.chars, 0, element.link_chars, 0, link_share
            )
    for element in reversed(elements):
        if element.is_unseen or element.is_furniture and not element.chars:
            continue
        counts = element.chars, element.tags, element.link_chars, element.link_tags
        element.density = composite_density(*counts, link_share)
        element.best_sum = max(element.best_sum, element.density_sum)
        if parent := element.parent:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.tags += element.tags + 1
            parent.link_tags += element.link_tags + element.is_link
            parent.density_sum += element.density
            parent.best_sum = max(parent.best_sum, element.best_sum)


def _find_densest_container(elements: list[_Element]) -> _Element:
    """Return the container with the largest weighted density sum. Ties go to the last in document order."""
    body = elements[0]
    headline_parents = {
        element.parent for element in elements if element.tag == "h1" and element.chars
    } - {body}

    def weighted_sum(element: _Element) -> float:
        if element.article and "h1" in element.article.landmarks:
            return element.density_sum * _ARTICLE_WEIGHT
        return element.density_sum * (
            _HEADLINE_WEIGHT if element in headline_parents else 1
        )

    return max(
        (element for element in reversed(elements) if element.tag in _CONTAINER_TAGS),
        key=weighted_sum,
    )


def _mark_content(elements: list[_Element]) -> None:
    """Mark the densest container, the rest of its article and their descendants as content, excluding link lists."""
    densest = _find_densest_container(elements)
    path = [densest]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(element.density for element in path)
    # Content can continue in siblings with the same tag and class, unless an `article` element delimits it.
    path_kinds = (
        {} if densest.article else {element.parent: element.kind for element in path}
    )

    content_root = densest.article or densest
    content_root.is_content = True
    if "h1" not in content_root.landmarks:
        preceding = reversed(elements[: elements.index(content_root)])
        if title := next(
            (
                other
                for other in preceding
                if other.tag == "h1" and other.chars > other.link_chars
            ),
            None,
        ):
            title.is_content = True
    for element in elements[1:]:
        is_dense = element.density >= threshold
        if element.parent.is_content:
            is_link_list = (
                element.tag in _CONTAINER_TAGS
                and element.link_chars > _LINK_LIST_RATIO * element.chars
            )
            element.is_content = is_dense or not is_link_list
        elif (
            is_dense
            and path_kinds.get(element.parent) == element.kind
            and element not in path_kinds
        ):
            element.is_content |= (
                element.best_sum >= _RELATED_CONTENT_RATIO * densest.density_sum
            )


def main_text(html: str) -> str:
    """Return the text of a page's main content, one block per line."""
    page = _PageParser(html)
    _propagate_boilerplate(page.elements)
    _compute_densities(page.elements)
    _mark_content(page.elements)
    blocks = [[]]
    for element, text in page.texts:
        if text is None:
            blocks.append([])
        elif element.is_content and not element.is_furniture:
            blocks[-1].append(text)
    lines = (
        _COLLAPSIBLE_WHITESPACE_PATTERN.sub(" ", "".join(block)).strip(" ")
        for block in blocks
        if block
    )
    return "\n".join(filter(None, lines))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace each page's `html` with its main `text` and `n_chars`, its length in code points, without a shuffle.

    Character references are decoded, whitespace and line breaks within a block collapse to one space, and blocks are
    joined with newlines in document order. Null or empty pages, and pages without content, produce the empty string.
    Malformed or truncated markup is parsed as far as possible, at any nesting depth. Every input row produces one
    output row and keeps its other columns, except that existing `text` and `n_chars` columns are overwritten.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            texts = pa.array(
                [main_text(html) for html in batch["html"].to_pylist()],
                batch["html"].type,
            )
            yield batch.append_column("text", texts).drop_columns("html")

    packed_row = pack_row().withField("html", lit("")).alias("row")
    input_df = pages.select(
        packed_row, expr("make_valid_utf8(coalesce(html, '')) AS html")
    )
    text_df = input_df.mapInArrow(
        extract_batches, input_df.withColumnRenamed("html", "text").schema
    )
    return unpack_row(
        text_df.withColumn("n_chars", length("text").cast("bigint")), "text", "n_chars"
    ).drop("html")
