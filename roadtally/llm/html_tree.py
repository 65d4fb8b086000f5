"""A lenient HTML parser that produces the element tree and text blocks needed for content extraction."""

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

# Tag names grouped by their role in HTML.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd figcaption caption address summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header hgroup hr legend main "
    "menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea iframe noscript noembed noframes".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Maps a start tag to (tags it implicitly closes, container tags that limit the scope of that search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, BLOCK_TAGS),
}
_IMPLIED_PARAGRAPH_END = ({"p"}, BLOCK_TAGS)

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]*+ (?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*+(\d{8,}|(?<=0{8})\d*)")


@dataclass(slots=True)
class Element:
    """An HTML element. ``parent`` is an index into the page's element list, in which parents precede their children."""

    tag: str
    parent: int
    attributes: dict[str, str]


@dataclass(slots=True)
class TextRun:
    """Decoded text between two tags, with the indices of its enclosing element and innermost enclosing block element."""

    text: str
    element: int
    block: int


def parse_html(page: str) -> tuple[list[Element], list[list[TextRun]]]:
    """Parse a page into its elements (root first) and a list of text runs per block, both in document order.

    Unclosed elements are closed with their parent, unmatched end tags are ignored, and a truncated page keeps its text.
    Runtime is linear in the page length, regardless of nesting depth.
    """
    builder = _TreeBuilder()
    for text, is_end_tag, tag, raw_attributes in _tokenize(page):
        builder.add_text(text)
        if tag in BLOCK_TAGS:
            builder.end_block()
        if tag == "br":
            builder.add_text(" ")
        elif is_end_tag:
            builder.close(tag)
        elif tag and tag not in _DOCUMENT_TAGS:
            builder.open(tag, raw_attributes)
    return builder.elements, [block for block in builder.blocks if block]


def _tokenize(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, tag name, raw attributes). Comments, scripts, etc. get an empty tag name."""
    position = 0
    while match := _MARKUP_PATTERN.search(page, position):
        text = page[position : match.start()]
        position = match.end()
        is_end_tag = bool(match[1])
        tag = (match[2] or "").lower()
        if tag in _RAW_TEXT_TAGS:
            if not is_end_tag and not match[3].endswith("/"):
                end_match = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                    page, position
                )
                position = end_match.start() if end_match else len(page)
            tag = ""
        yield text, is_end_tag, tag, match[3] or ""
    yield page[position:], False, "", ""


def _decode_char_refs(text: str) -> str:
    """Decode character references. Long numeric ones are truncated first because ``int`` rejects thousands of digits."""
    return (
        html.unescape(
            _LONG_CHAR_REF_PATTERN.sub(lambda match: f"&#0{match[1][:8]}", text)
        )
        if "&" in text
        else text
    )


class _TreeBuilder:
    def __init__(self):
        self.elements = [Element("body", 0, {})]
        self.blocks: list[list[TextRun]] = [[]]
        # Open elements as (element index, innermost block index) pairs, and their stack depths by tag.
        self.stack = [(0, 0)]
        self.depths: dict[str, list[int]] = {}

    def add_text(self, text: str) -> None:
        if text:
            self.blocks[-1].append(TextRun(_decode_char_refs(text), *self.stack[-1]))

    def end_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._close_implied(*_IMPLIED_PARAGRAPH_END)
        if tag in _IMPLIED_END_TAGS:
            self._close_implied(*_IMPLIED_END_TAGS[tag])
        if (
            tag in _VOID_TAGS
            or raw_attributes.endswith(("'/", '"/', " /"))
            or raw_attributes == "/"
        ):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        (parent, block), element_index = self.stack[-1], len(self.elements)
        self.elements.append(Element(tag, parent, attributes))
        self.depths.setdefault(tag, []).append(len(self.stack))
        self.stack.append(
            (element_index, element_index if tag in BLOCK_TAGS else block)
        )

    def close(self, tag: str) -> None:
        self._close_from(
            self._innermost(HEADING_TAGS if tag in HEADING_TAGS else {tag})
        )

    def _close_implied(self, tags_to_close: set[str], scope_tags: set[str]) -> None:
        depth = self._innermost(tags_to_close)
        if depth and depth >= self._innermost(scope_tags):
            self._close_from(depth)

    def _innermost(self, tags: set[str]) -> int:
        return max(
            (self.depths[tag][-1] for tag in self.depths.keys() & tags), default=0
        )

    def _close_from(self, depth: int) -> None:
        while depth and len(self.stack) > depth:
            tag = self.elements[self.stack.pop()[0]].tag
            self.depths[tag].pop()
            if not self.depths[tag]:
                del self.depths[tag]
