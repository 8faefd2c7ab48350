"""Parse an HTML page into text blocks and the hashed element subtrees that contain them."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from hashlib import blake2b
from html.parser import HTMLParser
from itertools import accumulate, compress

# Tag names grouped by their HTML semantics.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noframes noscript object script select style svg template
    textarea title video""".split()
)
# Maps a start tag to the open sibling tags that it implicitly closes.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
AD_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts".split()
)
BOILERPLATE_WORDS = AD_WORDS | frozenset(
    """aside banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright crumbs
    footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo recommended related replies reply share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
# Generic words ignored when matching keywords, as in "comment-list" or "related-posts".
LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box buttons container form icons inline item left links
    list posts right section slot top unit wrapper""".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())

# Minimum non-link characters for a block to count as prose. Paragraphs that end in sentence
# punctuation count regardless of length.
MIN_PROSE_CHARS = 80


@dataclass(eq=False)
class Element:
    tag: str
    # Nearest block-level ancestor.
    outer: Element | None
    # Hash of the tag and class path from the root, which identifies a position in the site layout.
    slot: int
    # One of "article", "main", "furniture", "likely furniture", "hinted furniture" and "".
    # The "furniture" roles denote boilerplate, in decreasing order of confidence.
    role: str
    is_unread: bool
    # The element spans the block indices from ``first`` (inclusive) to ``end`` (exclusive).
    first: int
    end: int = 0
    # Whether this element or an ancestor is marked as an article or main section.
    is_in_article: bool = False
    parts: list[str] = field(default_factory=list)
    hash: int = 0
    # The outline is a structural hash of the slot and distinct child outlines, ignoring text.
    inner_outlines: set[int] = field(default_factory=set)
    outline: int = 0


def parse_page(html: str, use_markup: bool = True) -> dict:
    """Parse a page into text ``blocks``, their ``subtrees`` and a content hash (``version``).

    With ``use_markup``, ``furniture`` lists the indices of blocks that are marked as boilerplate or
    fall outside the marked article. ``outline`` is set only for subtrees that may be outside the
    article; they are confirmed to be outside it if ``has_core`` is true. It is never set inside a
    marked article or main section, or for prose on a page that marks neither.
    """
    page = _PageParser()
    page.read(html)
    all_true = [True] * len(page.blocks)
    all_false = [False] * len(page.blocks)
    is_kept, is_in_article = (
        _classify_blocks_by_markup(page) if use_markup else (all_true, all_false)
    )
    is_title = page.inside(page.with_tags("h1"))
    is_in_core = _core_mask(page, all_true, is_title)
    marked_elements = page.with_role("article") + page.with_role("main")
    may_be_article = (
        page.inside(marked_elements)
        if marked_elements
        else _extend_core_with_prose(page, is_in_core)
    )
    article_elements, core_elements, content_elements, article_candidates = (
        set(_elements_over_threshold(page.elements, mask))
        for mask in (is_in_article, is_in_core, is_kept, may_be_article)
    )
    peripheral_elements = (
        set(page.elements) - article_candidates - core_elements
        if any(is_title)
        else set()
    )
    subtrees = [
        {
            "hash": element.hash,
            "outline": element.outline if element in peripheral_elements else None,
            "slot": element.slot,
            "in_article": element in article_elements,
            "first": element.first,
            "end": element.end,
        }
        for element in page.elements
        # Skip descendants of fully removed elements, since they cannot affect the result.
        if element.outer in content_elements or element.outer.outer is None
    ]
    return {
        "version": _hash(*compress(page.blocks, is_kept)),
        "has_core": any(is_in_core),
        "blocks": page.blocks,
        "furniture": [index for index, kept in enumerate(is_kept) if not kept],
        "subtrees": subtrees,
    }


class _PageParser(HTMLParser):
    """Lenient HTML parser that tolerates missing, misplaced and extra end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[str] = []
        self.unlinked_chars: list[int] = []
        self.elements: list[Element] = []
        self._container = Element("", None, 0, "", False, 0)
        self._open = [self._container]
        self._open_tags: dict[str, list[Element]] = defaultdict(
            list, {"": [self._container]}
        )
        self._text: list[str] = []
        self._unlinked = 0

    def read(self, html: str) -> None:
        # Truncate numeric character references to eight digits. That is already beyond the Unicode
        # range, and Python refuses to convert integers with thousands of digits.
        self.feed(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html))
        # Treat an unterminated tag or comment as markup instead of flushing it as text.
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._close_through("")

    def with_tags(self, *tags: str) -> list[Element]:
        return [element for element in self.elements if element.tag in tags]

    def with_role(self, role: str) -> list[Element]:
        return [element for element in self.elements if element.role == role]

    def inside(self, elements: Iterable[Element]) -> list[bool]:
        """Return a mask of the blocks contained in any of the given elements."""
        depth_deltas = [0] * (len(self.blocks) + 1)
        for element in elements:
            depth_deltas[element.first] += 1
            depth_deltas[element.end] -= 1
        return [depth > 0 for depth in accumulate(depth_deltas[:-1])]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        if (is_block or tag in ("br", "hr")) and not self._open[-1].is_unread:
            self._end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        while is_block and self._is_ended_by(tag):
            self._close_through(self._container.tag)
        attributes = {name: value or "" for name, value in attrs}
        normalized_classes = re.sub(r"\d+", "", attributes.get("class", ""))
        is_in_article = self._container.is_in_article
        names = _class_and_id_words(attributes, is_in_article)
        role = (
            _classify_element(tag, attributes, names, is_in_article) if is_block else ""
        )
        is_inline_ad = not is_block and any(
            _name_matches_keywords(AD_WORDS, name) for name in names
        )
        is_skipped = tag in SKIPPED_TAGS or is_inline_ad or _is_hidden(attributes)
        element = Element(
            tag=tag,
            outer=self._container,
            slot=(
                _hash(str(self._container.slot), tag, normalized_classes)
                if is_block
                else 0
            ),
            role=role,
            is_unread=is_skipped or self._open[-1].is_unread,
            first=len(self.blocks),
            is_in_article=is_in_article or role in ("article", "main"),
        )
        self._open.append(element)
        self._open_tags[tag].append(element)
        if is_block:
            self._container = element

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag in ("p", "br"):
                self._end_block()
            return
        is_in_current_block = self._open_tags[tag][-1].outer is self._container
        if is_in_current_block or tag in BLOCK_TAGS or tag in SKIPPED_TAGS:
            self._close_through(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._text.append(data)
            if not self._open_tags["a"] and re.search(r"\w", data):
                self._unlinked += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do, because the base class may raise."""
        return self.parse_bogus_comment(i, report)

    def _is_ended_by(self, tag: str) -> bool:
        if self._open[-1].is_unread and not self._container.is_unread:
            return False
        return (
            self._container.tag == "p"
            or self._container.tag in IMPLICITLY_CLOSED_BY.get(tag, ())
        )

    def _close_through(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            self._open_tags[element.tag].pop()
            if element is self._container:
                if not element.is_unread:
                    self._end_block()
                self._finish(element)
            if element.tag == tag:
                return

    def _finish(self, element: Element) -> None:
        """Compute a closed element's hashes and add it to its parent if it contains text.

        The content hash excludes attributes, which vary between pages that share a template.
        """
        element.end, element.hash = len(self.blocks), _hash(element.tag, *element.parts)
        element.outline = _hash(
            str(element.slot), *map(str, sorted(element.inner_outlines))
        )
        if element.outer:
            self._container = element.outer
            if element.end > element.first:
                element.outer.parts.append(str(element.hash))
                element.outer.inner_outlines.add(element.outline)
                self.elements.append(element)

    def _end_block(self) -> None:
        if block := " ".join("".join(self._text).split()):
            self.blocks.append(block)
            self.unlinked_chars.append(self._unlinked)
            self._container.parts.append(block)
        self._text, self._unlinked = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _class_and_id_words(
    attributes: dict[str, str], is_in_article: bool
) -> list[set[str]]:
    """Tokenize each class name and the id into a set of lowercase words.

    Inside an article, ids other than "comments" are ignored because they only repeat headings.
    """
    element_id = attributes.get("id", "")
    use_id = element_id == "comments" or not is_in_article
    names = f"{attributes.get('class', '')} {element_id if use_id else ''}"
    # Drop names such as "has-sidebar" or "tag-cookies", which do not describe the element's role.
    names = re.sub(r"(?<!\S)(has|with|without|no|tag|category)[-_]\S*", "", names)
    # Also drop digits and any letters that follow them, as in the generated name "css-7ad3".
    names = re.sub(r"\d[A-Za-z\d]*", "", names)
    return [
        set(map(str.lower, re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)))
        for name in names.split()
    ]


def _name_matches_keywords(keywords: frozenset[str], name_words: set[str]) -> bool:
    """Check whether a name has at least one non-layout word and all such words are keywords.

    For example, "share-buttons" matches the boilerplate keywords but "market-share" does not.
    """
    return set() < name_words - LAYOUT_WORDS <= keywords


def _classify_element(
    tag: str, attributes: dict[str, str], names: list[set[str]], is_in_article: bool
) -> str:
    role = attributes.get("role", "").lower()
    words = set().union(*names)
    if tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES:
        return "furniture"
    if "main" in (tag, role):
        return "main"
    is_site_header = "header" in {tag, *words} and not (
        is_in_article or words & ARTICLE_WORDS
    )
    if (
        tag == "form"
        or is_site_header
        or any(_name_matches_keywords(BOILERPLATE_WORDS, name) for name in names)
    ):
        return "likely furniture"
    if "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
        return "article"
    return "hinted furniture" if words & BOILERPLATE_WORDS and not is_in_article else ""


def _classify_blocks_by_markup(page: _PageParser) -> tuple[list[bool], list[bool]]:
    """Return two masks based on the markup: blocks that may be content, and article blocks."""
    # An element that contains the title or main section and most of the text is a layout wrapper,
    # even if its name suggests boilerplate.
    titles = page.with_tags("h1")
    is_in_core = _core_mask(page, [True] * len(page.blocks), page.inside(titles))
    hinted_boilerplate = _elements_over_threshold(
        page.with_role("hinted furniture"), (not in_core for in_core in is_in_core)
    )
    candidates = page.with_role("likely furniture") + hinted_boilerplate
    large_candidates = _elements_over_threshold(
        candidates, page.unlinked_chars, sum(page.unlinked_chars) / 2
    )
    wrappers = set(
        _elements_over_threshold(
            large_candidates, page.inside(titles + page.with_role("main"))
        )
    )
    boilerplate = page.with_role("furniture") + [
        element for element in candidates if element not in wrappers
    ]
    is_kept = [not is_boilerplate for is_boilerplate in page.inside(boilerplate)]

    is_title = _and_masks(is_kept, page.inside(titles))
    articles = _elements_over_threshold(page.with_role("article"), is_kept)
    # If any article has a title, treat the untitled ones as teasers.
    if articles := _elements_over_threshold(articles, is_title) or articles:
        is_in_article = _and_masks(is_kept, page.inside(articles))
        if any(_and_masks(is_title, is_in_article)):
            return is_in_article, is_in_article
        return [
            in_title or in_article
            for in_title, in_article in zip(is_title, is_in_article)
        ], is_in_article
    if main_elements := _elements_over_threshold(page.with_role("main"), is_kept):
        is_in_main = _and_masks(is_kept, page.inside(main_elements))
        return is_in_main, is_in_main
    if any(is_in_core := _core_mask(page, is_kept, is_title)):
        is_kept = _and_masks(is_kept, _extend_core_with_prose(page, is_in_core))
    # Without a marked article, treat link-only blocks outside paragraphs and titles as navigation.
    is_paragraph = page.inside(page.with_tags("p", "h1"))
    is_text = (
        in_paragraph or chars > 0
        for in_paragraph, chars in zip(is_paragraph, page.unlinked_chars)
    )
    return _and_masks(is_kept, is_text), [False] * len(page.blocks)


def _prose_mask(page: _PageParser) -> list[bool]:
    is_sentence = (block.endswith((".", "!", "?")) for block in page.blocks)
    is_paragraph = _and_masks(page.inside(page.with_tags("p")), is_sentence)
    return [
        in_paragraph or chars >= MIN_PROSE_CHARS
        for in_paragraph, chars in zip(is_paragraph, page.unlinked_chars)
    ]


def _extend_core_with_prose(page: _PageParser, is_in_core: list[bool]) -> list[bool]:
    """Extend the core mask with prose blocks and with non-core subtrees that contain prose."""
    is_prose = _prose_mask(page)
    core_elements = set(_elements_over_threshold(page.elements, is_in_core))
    is_in_prose_subtree = page.inside(
        element
        for element in _elements_over_threshold(page.elements, is_prose)
        if element not in core_elements
    )
    return list(map(any, zip(is_in_core, is_prose, is_in_prose_subtree)))


def _core_mask(
    page: _PageParser, is_eligible: list[bool], is_title: list[bool]
) -> list[bool]:
    """Return a mask of the page core: the innermost element with a title and most of the text.

    Other elements in the same layout slot are treated as additional sections of the core. Only
    blocks flagged in ``is_eligible`` count toward the text length. A page may have no core.
    """
    is_body = _and_masks(is_eligible, (not in_title for in_title in is_title))
    body_chars = [
        chars * in_body for chars, in_body in zip(page.unlinked_chars, is_body)
    ]
    candidates = _elements_over_threshold(
        _elements_over_threshold(page.elements, is_title),
        body_chars,
        sum(body_chars) / 2,
    )
    return page.inside(
        element
        for element in page.elements
        if candidates and element.slot == candidates[0].slot
    )


def _elements_over_threshold(
    elements: list[Element], block_values: Iterable[int], threshold: float = 0
) -> list[Element]:
    """Return the elements whose ``block_values`` sum to more than ``threshold``."""
    prefix_sums = list(accumulate(block_values, initial=0))
    return [
        element
        for element in elements
        if prefix_sums[element.end] - prefix_sums[element.first] > threshold
    ]


def _and_masks(left: Iterable[bool], right: Iterable[bool]) -> list[bool]:
    return [a and b for a, b in zip(left, right)]


def _hash(*parts: str) -> int:
    digest = blake2b("\n".join(parts).encode(), digest_size=8).digest()
    return int.from_bytes(digest, signed=True)
