"""Parse an HTML page into leaf text blocks, each linked to its enclosing element.

The parser makes one linear-time pass and tolerates unclosed tags, stray end tags and truncation.
"""

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main "
    "menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose content is not rendered as page text.
SKIPPED_TAGS = (
    "script style title textarea select noscript template svg iframe video audio canvas object"
).split()
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
# Maps an open tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"button", "label"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Tags and class, id or role tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "nav aside footer header form menu dialog button label".split()
)
BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs header masthead topbar banner footer "
    "contentinfo copyright sidebar side aside widget complementary related recommended share "
    "social ad ads advert adverts advertisement sponsor sponsored promo cookie cookies consent "
    "notice alert popup modal newsletter subscribe signup login search comment comments reply "
    "replies discussion pagination dialog hidden".split()
)
CONTENT_WORDS = frozenset("main article content post entry story".split())
PATH_BUCKETS = 64

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
      | <(?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*)
        (?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_CLOSING_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in SKIPPED_TAGS
}
_NAME_ATTRIBUTES = re.compile(
    r"""\s(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN = re.compile(r"\shidden(?:\s|=|$)", re.IGNORECASE)
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_SECOND_BREAK = re.compile(r"\s*<br\b", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names like "has-sidebar" and "tag-social" describe an element's contents or topic, not its role.
_QUALIFIER = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S+", re.IGNORECASE
)
# A keyword with an optional position prefix or container suffix, e.g. "topnav" or "commentlist".
_COMPOUND_NAME = re.compile(
    "(?:top|bottom|left|right|main|sub|site|page|user)?"
    f"({'|'.join(sorted(BOILERPLATE_WORDS | CONTENT_WORDS, reverse=True))})"
    "(?:area|bar|block|body|box|container|list|slot|unit|wrap|wrapper)?"
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. `path` is a bitmask of hashed tags and name tokens from the root."""

    tag: str
    words: frozenset[str]
    parent: "Element | None"
    path: int = 0
    # Number of child block elements and text runs, and of non-link characters in the subtree.
    children: int = 0
    prose: int = 0
    has_title: bool = False
    in_furniture: bool = False
    # Strongest content landmark on the path: 2 for <article>, 1 for <main> or a content token.
    landmark: int = 0
    # Whether it is inside the element with the most direct prose, and inside the headline container.
    in_densest: bool = False
    under_headline: bool = False


@dataclass(slots=True)
class Block:
    text: str
    link_share: float
    element: Element
    # Number of preceding <hr> tags.
    section: int
    # Whether the markup alone labels this as main content; None if the page marks no main content.
    marked_main: bool | None = None

    @property
    def container(self) -> Element:
        """The nearest enclosing element with multiple children, at most two levels above `element`."""
        element = self.element
        for _ in range(2):
            if element.children == 1 and element.parent:
                element = element.parent
        return element


def hash_bucket(name: str, num_buckets: int) -> int:
    return zlib.crc32(name.encode()) % num_buckets


def extract_text_blocks(page: str | None) -> list[Block]:
    """Return visible text blocks in page order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.read(page or "")
    _annotate_regions(parser.elements, parser.blocks)
    _mark_article(parser.blocks)
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.elements = [Element("html", frozenset(), None)]
        self.blocks: list[Block] = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._in_link = False
        self._link_chars = 0
        self._section = 0
        # Tag and nesting depth of the currently open hidden inline element.
        self._hidden_tag, self._hidden_depth = "", 0

    def read(self, page: str) -> None:
        pos = 0
        while markup := _MARKUP.search(page, pos):
            self._text(page[pos : markup.start()])
            pos = markup.end()
            is_end, tag, attributes = markup.groups("")
            tag = tag.lower()
            if tag in BLOCK_TAGS:
                self._end(tag) if is_end else self._start(tag, attributes)
            elif tag == "br":
                self._flush() if _SECOND_BREAK.match(page, pos) else self._text(" ")
            elif tag == "hr":
                self._flush()
                self._section += 1
            elif tag in _CLOSING_TAG_PATTERNS:
                if not is_end and not attributes.endswith("/"):
                    pos = _CLOSING_TAG_PATTERNS[tag].search(page, pos).end()
            elif tag not in VOID_TAGS:
                self._inline(tag, bool(is_end), attributes)
        self._text(page[pos:])
        self._flush()

    def _inline(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        if self._hidden_depth:
            self._hidden_depth += (tag == self._hidden_tag) * (-1 if is_end else 1)
        elif _is_hidden(attributes):
            self._hidden_tag, self._hidden_depth = tag, 1

    def _text(self, raw_text: str) -> None:
        if raw_text and not self._hidden_depth:
            self._parts.append(html.unescape(raw_text))
            self._link_chars += len(self._parts[-1]) * self._in_link

    def _flush(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_density = min(self._link_chars / len(text), 1)
                self.blocks.append(
                    Block(text, link_density, self._open[-1], self._section)
                )
                self._open[-1].children += 1
            self._parts, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        self._flush()
        while tag in IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
            self._close()
        self._hidden_depth = 0
        tokens = (
            _extract_name_tokens(tag, attributes)
            if attributes and tag != "body"
            else frozenset()
        )
        element = Element(tag, tokens, self._open[-1], self._open[-1].path)
        for name in (tag, *tokens):
            element.path |= 1 << hash_bucket(name, PATH_BUCKETS)
        element.parent.children += 1
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        self._flush()
        while self._open_tags[tag] and self._close() != tag:
            pass

    def _close(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._in_link, self._hidden_depth = False, 0
        return tag


def _is_hidden(attributes: str) -> bool:
    if _HIDDEN.search(attributes) and _HIDDEN.search(_QUOTED.sub("", attributes)):
        return True
    return bool(_NOT_DISPLAYED.search(attributes))


def _extract_name_tokens(tag: str, attributes: str) -> frozenset[str]:
    """Return tokens describing an element's role. Skip heading ids, which only repeat the text."""
    name_attrs = _NAME_ATTRIBUTES.findall(attributes)
    names = " ".join(
        value for attr, value in name_attrs if attr != "id" or tag not in HEADING_TAGS
    )
    tokens = {token.lower() for token in _NAME_WORD.findall(_QUALIFIER.sub("", names))}
    tokens = {
        match[1] if (match := _COMPOUND_NAME.fullmatch(token)) else token
        for token in tokens
    }
    return frozenset(tokens | {"hidden"} if _is_hidden(attributes) else tokens)


def _annotate_regions(elements: list[Element], blocks: list[Block]) -> None:
    """Aggregate prose lengths up the tree, then propagate region flags down to descendants."""
    root, *descendants = elements
    prose_by_container = Counter()
    for block in blocks:
        prose_chars = round(len(block.text) * (1 - block.link_share))
        block.element.prose += prose_chars
        prose_by_container[block.container] += prose_chars
    for element in reversed(descendants):
        element.parent.prose += element.prose
        element.parent.has_title |= element.has_title or element.tag in ("h1", "main")
    densest = max(elements, key=prose_by_container.__getitem__)
    candidates = (
        _find_heading_container(element)
        for element in descendants
        if element.tag in ("h1", "h2")
    )
    headline_container = max(
        candidates, key=lambda element: element.prose, default=None
    )
    has_main_article = any(
        element.tag == "article" and element.has_title for element in descendants
    )
    for element in elements:
        parent = element.parent or element
        is_article = element.tag == "article"
        has_content_hint = element.tag == "main" or not element.words.isdisjoint(
            CONTENT_WORDS
        )
        # Articles outside the one containing the page title are teasers or comments.
        is_secondary = (
            has_main_article
            and is_article
            and parent.landmark < 2
            and not element.has_title
        )
        element.landmark = max(parent.landmark, 2 if is_article else has_content_hint)
        element.in_furniture = (
            parent.in_furniture or is_secondary or _is_boilerplate(element, root)
        )
        element.in_densest = parent.in_densest or element is densest
        element.under_headline = parent.under_headline or element is headline_container


def _find_heading_container(heading: Element) -> Element:
    """Return the heading's parent, or its grandparent if the parent wraps only the heading."""
    parent = heading.parent
    return parent.parent if parent.parent and parent.children == 1 else parent


def _mark_article(blocks: list[Block]) -> None:
    """Set `marked_main` from the strongest landmark with over a third of non-boilerplate text."""
    char_counts = Counter()
    for block in blocks:
        char_counts[block.element.landmark] += len(block.text) * (
            not block.element.in_furniture
        )
    for level in (2, 1):
        if (
            3
            * sum(count for landmark, count in char_counts.items() if landmark >= level)
            > char_counts.total()
        ):
            for block in blocks:
                element = block.element
                block.marked_main = (
                    element.landmark >= level and not element.in_furniture
                )
            return


def _is_boilerplate(element: Element, root: Element) -> bool:
    hints = (element.words & BOILERPLATE_WORDS) | ({element.tag} & BOILERPLATE_TAGS)
    if not hints or (hints == {"header"} and element.parent.landmark):
        return False
    # A form or a "sidebar-layout" wrapper can contain the entire page.
    wraps_page = element.has_title and 2 * element.prose > root.prose
    return not wraps_page or element.tag in BOILERPLATE_TAGS - {"form"}
