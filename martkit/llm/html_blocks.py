"""Split HTML pages into flat lists of text blocks and extract numeric features for each block."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "in_longest_run",
    "is_title",
    "is_paragraph",
    "in_furniture",
    "container_mark",
)

# HTML tags, grouped by how they affect text rendering.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"blockquote", "figcaption", "p", "pre"}
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """address article aside body caption center dd details dialog div dl dt fieldset figure footer
    form header hgroup hr html legend li main menu nav ol section summary table tbody td tfoot th
    thead tr ul""".split()
)
INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Tags, roles and class/id keywords that identify page sections.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion foot footer form gdpr legal login masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply respond responses search share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
HEADER_NAMES = frozenset({"head", "header"})
ARTICLE_NAMES = frozenset({"article", "entry", "post", "story"})
MAIN_NAMES = frozenset({"content", "main"})
PART_NAMES = HEADER_NAMES | {
    "excerpt",
    "intro",
    "lead",
    "meta",
    "summary",
    "teaser",
    "title",
}

NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
MARKUP_START_PATTERN = re.compile(r"<[a-zA-Z/!?]")
OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{100,};?")

# A text run ends at a title or at a non-paragraph block whose link density exceeds this threshold.
RUN_BREAK_LINK_DENSITY = 0.15

# An element without a title must exceed this fraction of the page's prose to count as the article.
MARKED_SHARE = 0.15

# The main container is the innermost multi-block element with more than this fraction of the
# longest run. It is expanded past structural article tags and up to its enclosing marked section.
MAIN_SHARE = 0.75
ARTICLE_PART_TAGS = frozenset("blockquote dl figure li ol section ul".split())


@dataclass(eq=False)
class Element:
    """A block-level or hidden HTML element, annotated with its inferred role in the page."""

    tag: str
    names: frozenset[str]
    parent: Element | None
    unseen: bool = False
    in_article: bool = False
    furniture: bool = False
    mark: int = 0
    container_mark: int = 0


@dataclass
class Block:
    """Whitespace-normalized text between two block-level tags."""

    text: str
    words: int
    link_density: float
    element: Element
    in_longest_run: bool = False


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("", frozenset(), None)]
        self.open: list[tuple[str, Element]] = [("", self.elements[0])]
        self.open_tags: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.in_link, self.linked_chars = False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            current_tag = self.open[-1][1].tag
            if (
                current_tag == "p"
                or current_tag == tag
                and tag in ("li", "dt", "dd", "td", "th")
            ):
                self.handle_endtag(current_tag)
        if tag in VOID_TAGS or tag in ("head", "body", "html"):
            if tag == "br":
                self.parts.append(" ")
            return
        attributes = dict(attrs)
        element = self.open[-1][1]
        # Ignore heading ids, which are usually slugs of the heading text (e.g. "related-work").
        label_attrs = (
            ("class",) if tag in HEADING_TAGS else ("class", "id", "role", "itemprop")
        )
        labels = " ".join(filter(None, map(attributes.get, label_attrs)))
        names = frozenset([tag, *map(str.lower, NAME_WORD_PATTERN.findall(labels))])
        hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        is_invisible = element.unseen or tag in INVISIBLE_TAGS or bool(hidden)
        if tag in BLOCK_TAGS or is_invisible:
            element = Element(tag, names, element, is_invisible)
            self.elements.append(element)
        if tag == "a":
            self.in_link = "href" in attributes
        self.open.append((tag, element))
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        elif tag == "a":
            self.in_link = False
        if not self.open_tags[tag]:
            return
        can_close_blocks = tag in BLOCK_TAGS or tag in INVISIBLE_TAGS
        while can_close_blocks or self.open[-1][0] not in BLOCK_TAGS:
            closed_tag, _ = self.open.pop()
            self.open_tags[closed_tag] -= 1
            self.in_link &= closed_tag != "a"
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1].unseen:
            self.parts.append(data)
            if self.in_link:
                self.linked_chars += len("".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        """Drop any unterminated trailing tag or comment, as browsers do; flush the last block."""
        if not MARKUP_START_PATTERN.match(self.rawdata):
            super().close()
        self.end_block()

    def end_block(self) -> None:
        if words := "".join(self.parts).split():
            text = " ".join(words)
            link_density = self.linked_chars / (len(text) - len(words) + 1)
            self.blocks.append(Block(text, len(words), link_density, self.open[-1][1]))
        self.parts, self.linked_chars = [], 0


def extract_block_features(html: str) -> list[tuple[str, tuple[float, ...]]]:
    """Return the text and ``FEATURES`` values of each visible block, in document order."""
    parser = _BlockParser()
    parser.feed(OVERLONG_REFERENCE_PATTERN.sub("\ufffd", html))
    parser.close()
    blocks = parser.blocks
    _mark_boilerplate(parser.elements, blocks)
    _mark_articles(parser.elements, blocks)
    _mark_longest_run(blocks)
    _mark_main_container(parser.elements, blocks)
    text_features = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]

    def get_markup_features(element: Element) -> tuple[float, ...]:
        tag_flags = (element.tag == "h1", element.tag in PARAGRAPH_TAGS)
        return *tag_flags, element.furniture, element.container_mark

    return [
        (
            block.text,
            (
                *curr,
                *prev,
                *next_,
                block.in_longest_run,
                *get_markup_features(block.element),
            ),
        )
        for block, prev, curr, next_ in zip(
            blocks, text_features, text_features[1:], text_features[2:]
        )
    ]


def _count_prose_words(block: Block) -> int:
    return (
        0 if block.element.furniture else round(block.words * (1 - block.link_density))
    )


def _subtree_totals(
    elements: list[Element], counts: Iterable[tuple[Element, int]]
) -> dict[Element, int]:
    """Sum the counts for each element and all of its descendants."""
    totals = dict.fromkeys(elements, 0)
    for element, count in counts:
        totals[element] += count
    for element in elements[:0:-1]:
        totals[element.parent] += totals[element]
    return totals


def _mark_boilerplate(elements: list[Element], blocks: list[Block]) -> None:
    """Flag elements marked up as boilerplate (menus, ads, comments, etc.) and their descendants.

    Names such as ``has-sidebar`` are ignored on wrappers that contain the article and most of the
    page, since they don't describe the text. Article headers are not treated as page headers.
    """
    word_counts = _subtree_totals(
        elements, ((block.element, block.words) for block in blocks)
    )
    first_by_tag = {e.tag: e for e in elements[::-1] if e.tag in ("main", "article")}
    landmarks = [*first_by_tag.values(), *(e for e in elements if e.tag == "h1")]
    landmark_counts = _subtree_totals(elements, ((e, 1) for e in landmarks))
    for element in elements[1:]:
        parent, names = element.parent, element.names
        is_article = bool(names & ARTICLE_NAMES) or element.tag == "main"
        element.in_article = parent.in_article or is_article
        is_wrapper = (
            landmark_counts[element]
            and 2 * word_counts[element] > word_counts[elements[0]]
        )
        has_boilerplate_name = (
            names & BOILERPLATE_NAMES or names & HEADER_NAMES and not element.in_article
        )
        is_boilerplate = element.tag in BOILERPLATE_TAGS or bool(
            has_boilerplate_name and not is_wrapper
        )
        element.furniture = is_boilerplate or parent.furniture and element.tag != "main"


def _mark_articles(elements: list[Element], blocks: list[Block]) -> None:
    """Set ``mark`` from the markup (2 = article, 1 = main area) and propagate it to descendants."""
    prose_counts = _subtree_totals(
        elements, ((block.element, _count_prose_words(block)) for block in blocks)
    )
    title_counts = _subtree_totals(
        elements, ((e, 1) for e in elements if e.tag == "h1")
    )
    for element in elements[1:]:
        candidate_mark = (
            2
            if element.names & ARTICLE_NAMES
            else int(bool(element.names & MAIN_NAMES))
        )
        is_titled = (
            element.tag in ("article", "main")
            and title_counts[element]
            and prose_counts[element]
        )
        is_large = prose_counts[element] > MARKED_SHARE * prose_counts[elements[0]]
        is_part = element.tag in PARAGRAPH_TAGS or element.names & PART_NAMES
        is_eligible = is_titled or is_large and not is_part
        element.mark = max(element.parent.mark, candidate_mark if is_eligible else 0)


def _mark_longest_run(blocks: list[Block]) -> None:
    """Flag the run of highest-mark blocks with the most prose, weighting titled runs double."""
    max_mark = max((block.element.mark for block in blocks), default=0)
    runs: list[list[Block]] = [[]]
    for block in blocks:
        element = block.element
        is_title = block.element.tag == "h1"
        if (
            is_title
            or block.link_density > RUN_BREAK_LINK_DENSITY
            and element.tag not in PARAGRAPH_TAGS
        ):
            runs.append([])
        if (is_title or element.mark == max_mark) and not element.furniture:
            runs[-1].append(block)

    def score_run(run: list[Block]) -> int:
        return sum(map(_count_prose_words, run)) * (
            2 if run and run[0].element.tag == "h1" else 1
        )

    for block in max(runs, key=score_run):
        block.in_longest_run = True


def _mark_main_container(elements: list[Element], blocks: list[Block]) -> None:
    """Set ``container_mark`` on the non-boilerplate elements of the main container.

    The value is 1 if the container is unmarked and spans the whole page, otherwise 2.
    """
    run_counts = [
        (block.element, _count_prose_words(block))
        for block in blocks
        if block.in_longest_run
    ]
    prose_counts = _subtree_totals(
        elements, (pair for pair in run_counts if pair[0].tag != "h1")
    )
    title_word_counts = _subtree_totals(
        elements, (pair for pair in run_counts if pair[0].tag == "h1")
    )
    block_counts = _subtree_totals(elements, ((block.element, 1) for block in blocks))
    threshold = MAIN_SHARE * prose_counts[elements[0]]
    main = next(
        (
            e
            for e in reversed(elements)
            if block_counts[e] > 1 and prose_counts[e] > threshold
        ),
        elements[0],
    )
    while main.tag in ARTICLE_PART_TAGS and not (main.mark or title_word_counts[main]):
        main = main.parent
    while main.mark and main.parent.mark == main.mark:
        main = main.parent
    main.container_mark = (
        1 if block_counts[main] == len(blocks) and not main.mark else 2
    )
    for element in elements[1:]:
        element.container_mark |= element.parent.container_mark
    for element in elements:
        element.container_mark *= not element.furniture
