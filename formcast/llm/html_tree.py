"""Parse possibly malformed HTML into a tree of block elements and text nodes.

Inline markup only fragments text and does not help identify the main content, so it is flattened
into the surrounding text. Only link counts are retained.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML block-level, void and heading elements.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Raw text elements, plus other elements whose content is not rendered as text.
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "iframe",
    "noembed",
    "noframes",
)
_SKIPPED_TAGS = {
    *_RAW_TEXT_TAGS,
    *"audio button canvas noscript object select svg template video".split(),
}
# Tags, ARIA roles and class name keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS.union(
    """banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies copyright
    disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination
    popup related replies reply share sharing sidebar social subscribe widget""".split()
)
# Tags and keywords that indicate main content. A header there belongs to the article.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Class names that describe an element's features or topic rather than its role.
_METADATA_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with)[-_]\S*|comments-(?:open|closed))"
)
# Start tag -> (open tags it implicitly closes, scope tags that prevent this if nested deeper).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """A block element, or a text node if ``tag`` is empty. Counts exclude descendants."""

    tag: str
    parent: int
    classes: str = ""
    is_furniture: bool = False
    text: str = ""
    link_chars: int = 0
    links: int = 0

    @property
    def kind(self) -> tuple[str, str]:
        """The tag and classes, used to group elements with the same role."""
        return self.tag, self.classes


def parse(html: str) -> list[Node]:
    """Return the nodes in document order, body first. ``parent`` is an index into this list."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    # Don't flush a truncated tag or comment left in the buffer, since it is not text.
    if not re.match("<[a-zA-Z/!?]", builder.rawdata):
        builder.close()
    builder.end_text()
    return builder.nodes


@dataclass(slots=True)
class _OpenElement:
    tag: str
    block: int
    is_unshown: bool
    is_link: bool


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", -1)]
        self._stack = [_OpenElement("body", 0, False, False)]
        self._depths = defaultdict(list)
        self._pieces = []
        self._link_chars = 0
        self._links = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in _BLOCK_TAGS:
            self._end_nearest(("p",), _SKIPPED_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._end_nearest(*_IMPLIED_END_TAGS[tag])
        parent = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        boilerplate_markers = self._furniture_marks(tag, attributes)
        is_advert = tag not in _BLOCK_TAGS and not boilerplate_markers.isdisjoint(
            _ADVERT_WORDS
        )
        is_skipped = (
            parent.is_unshown
            or tag in _SKIPPED_TAGS
            or _is_hidden(attributes)
            or is_advert
        )
        is_link = tag == "a" and "href" in attributes
        block_index = parent.block
        # Treat a custom element as a block only if it is marked as boilerplate.
        if not is_skipped and (
            tag in _BLOCK_TAGS or (boilerplate_markers and "-" in tag)
        ):
            self.end_text()
            name = (
                "main" if attributes.get("role") == "main" and tag != "article" else tag
            )
            self.nodes.append(
                Node(
                    name,
                    block_index,
                    attributes.get("class", ""),
                    bool(boilerplate_markers),
                )
            )
            block_index = len(self.nodes) - 1
        self._links += is_link and not is_skipped
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(tag, block_index, is_skipped, is_link or parent.is_link)
        )

    def handle_endtag(self, tag):
        if tag == "br" or (tag == "p" and not self._depths["p"]):
            self.handle_data(" ")
        elif tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS or "-" in tag:
            self._end_nearest(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        elif self._depths[tag]:
            # A misnested inline tag can't close a block, unless it hides the block or is a link.
            inline = self._stack[self._depths[tag][-1]]
            if inline.block == self._stack[-1].block or inline.is_unshown or tag == "a":
                self._end_nearest((tag,))

    def handle_data(self, data):
        current = self._stack[-1]
        if not current.is_unshown:
            self._pieces.append(data)
            if current.is_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_text(self):
        """Flush any text buffered since the last block boundary into a text node."""
        if text := " ".join("".join(self._pieces).split()):
            counts = {
                "link_chars": min(self._link_chars, len(text)),
                "links": self._links,
            }
            self.nodes.append(Node("", self._stack[-1].block, text=text, **counts))
        else:
            self.nodes[self._stack[-1].block].links += self._links
        self._pieces, self._link_chars, self._links = [], 0, 0

    def _furniture_marks(self, tag, attributes):
        markers, words = _BOILERPLATE_TAGS & {tag}, set()
        if attributes:
            # A heading's id is derived from its text, so it says nothing about its role.
            names = f"{attributes.get('class', '')} {'' if tag in HEADING_TAGS else attributes.get('id', '')}"
            words = set(
                map(
                    str.lower,
                    _NAME_WORD_PATTERN.findall(_METADATA_CLASS_PATTERN.sub("", names)),
                )
            )
            words.update(
                attributes.get(name, "").lower() for name in ("aria-label", "itemprop")
            )
            if attributes.get("aria-hidden") == "true":
                markers |= {"hidden"}
            markers |= _BOILERPLATE_WORDS & words | _BOILERPLATE_ROLES & {
                attributes.get("role", "").lower()
            }
        if "header" in markers and (
            words & _CONTENT_WORDS or self._nearest(_CONTENT_WORDS)
        ):
            return markers - {"header"}
        return markers

    def _nearest(self, tags):
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _end_nearest(self, tags, scope_tags=()):
        depth = self._nearest(tags)
        if not depth or depth < self._nearest(scope_tags):
            return
        if self._stack[depth - 1].block != self._stack[-1].block:
            self.end_text()
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes
        and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )
