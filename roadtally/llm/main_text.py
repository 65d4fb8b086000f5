"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors, decaying with
distance. A container's score is discounted by its link density. The highest-scoring container is kept, along with
any siblings that score well or look like prose.
"""

import re
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from roadtally.llm.batches import Columns, with_batch_columns, encode_utf8
from roadtally.llm.html_tree import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    TextRun,
    parse_html,
)

# Tags, ARIA roles and class/id words that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer discussion disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies reply respond share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Class/id words that indicate main content, and those that describe page state rather than the element itself.
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
STATE_WORDS = frozenset("has no with without is category tag".split())

# Fraction of a paragraph's score added to its parent, its grandparent and so on.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score multipliers for elements marked as content and for the article containing the page's headline.
CONTENT_BONUS = 1.5
HEADLINE_BONUS = 25
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 3
PROSE_LENGTH = 80
PROSE_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.5

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_ARTICLE_TAGS = ("article", "main")
# Tags that can be part of an article but never a complete one.
_FRAGMENT_TAGS = PARAGRAPH_TAGS | frozenset(
    "blockquote dl figure ol tbody tr ul".split()
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text extracted from each row's full ``html``, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document order
    with a blank line. Null or empty pages, and pages with no article, yield an empty string; malformed markup is
    parsed best-effort. Score ties go to the first container. Rows are processed independently: duplicate rows, null
    ids and other columns pass through, but existing ``text`` and ``n_chars`` columns are overwritten.
    """
    return with_batch_columns(
        pages, _extract_batch, "text string, n_chars long", text=encode_utf8("html")
    )


def _extract_batch(batch: pa.RecordBatch) -> Columns:
    texts = [
        extract_page_text(page.decode(errors="replace"))
        for page in batch["text"].to_pylist()
    ]
    return {"text": texts, "n_chars": list(map(len, texts))}


@dataclass(slots=True)
class _Paragraph:
    text: str
    element: int
    link_length: int


def extract_page_text(html: str) -> str:
    """Return the main text of a single HTML page."""
    elements, blocks = parse_html(html)
    paragraphs = _build_paragraphs(elements, blocks, _flag_boilerplate(elements))
    if not paragraphs:
        return ""
    tree = _ScoredTree(elements, paragraphs)
    best_idx = tree.best_container()
    content_roots = {best_idx, *tree.good_siblings(best_idx)}
    is_content = [best_idx == 0]
    for idx, element in enumerate(elements[1:], 1):
        is_content.append(
            idx in content_roots
            or is_content[element.parent]
            and not tree.is_link_list(idx)
        )
    return "\n\n".join(
        paragraph.text for paragraph in paragraphs if is_content[paragraph.element]
    )


def _extract_name_words(element: Element) -> set[str]:
    words = set()
    for (
        name
    ) in f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}".split():
        name_words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        words |= set() if name_words & STATE_WORDS else name_words
    return words


def _is_article(element: Element) -> bool:
    return (
        element.tag in _ARTICLE_TAGS or element.attributes.get("role") in _ARTICLE_TAGS
    )


def _flag_boilerplate(elements: list[Element]) -> list[bool]:
    """Flag each element that is hidden or inside boilerplate such as menus, ads and comments.

    Weak signals (a form tag or a boilerplate class/id word) are ignored for an element that wraps ``main`` or a
    headline with paragraphs. Headings in a header inside an article are kept.
    """
    subtree_tags = [{element.tag} & {"main", "h1", "p"} for element in elements]
    for idx in range(len(elements) - 1, 0, -1):
        subtree_tags[elements[idx].parent] |= subtree_tags[idx]

    is_boilerplate = [False]
    in_article = [False]
    in_header = [False]
    for element, tags in zip(elements[1:], subtree_tags[1:]):
        attributes = element.attributes
        parent = element.parent
        words = _extract_name_words(element) if attributes else set()
        has_strong_signal = (
            element.tag in BOILERPLATE_TAGS
            or attributes.get("role") in BOILERPLATE_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        is_header = (
            element.tag == "header"
            or "header" in words
            and element.tag not in HEADING_TAGS
        )
        wraps_page = (
            "main" in tags
            or {"h1", "p"} <= tags
            and (element.tag == "form" or bool(words & CONTENT_WORDS))
        )
        has_weak_signal = (
            element.tag == "form"
            or bool(words & BOILERPLATE_WORDS)
            or is_header
            and not in_article[parent]
        )
        is_boilerplate.append(
            is_boilerplate[parent]
            or has_strong_signal
            or has_weak_signal
            and not wraps_page
        )
        in_article.append(in_article[parent] or _is_article(element))
        in_header.append(
            element.tag not in HEADING_TAGS
            and (in_header[parent] or is_header and not wraps_page)
        )
    return [
        boilerplate_flag or header_flag
        for boilerplate_flag, header_flag in zip(is_boilerplate, in_header)
    ]


def _build_paragraphs(
    elements: list[Element], blocks: list[list[TextRun]], is_boilerplate: list[bool]
) -> list[_Paragraph]:
    in_link = [False]
    for element in elements[1:]:
        in_link.append(
            in_link[element.parent]
            or element.tag == "a"
            and "href" in element.attributes
        )
    paragraphs = []
    for block in blocks:
        runs = [run for run in block if not is_boilerplate[run.element]]
        if text := " ".join("".join(run.text for run in runs).split()):
            link_text = " ".join(
                "".join(run.text for run in runs if in_link[run.element]).split()
            )
            paragraphs.append(_Paragraph(text, runs[0].block, len(link_text)))
    return paragraphs


class _ScoredTree:
    """An element tree annotated with each element's text length, link text length and content score."""

    def __init__(self, elements: list[Element], paragraphs: list[_Paragraph]):
        self.elements = elements
        self.length = [0] * len(elements)
        self.link_length = [0] * len(elements)
        self.sentences = {
            paragraph.element
            for paragraph in paragraphs
            if paragraph.text[-1] in '.!?"”»。'
        }
        raw_scores: dict[int, float] = defaultdict(float)
        for paragraph in paragraphs:
            self.length[paragraph.element] += len(paragraph.text)
            self.link_length[paragraph.element] += paragraph.link_length
            self._pass_up(paragraph, raw_scores)
        for idx in range(len(elements) - 1, 0, -1):
            self.length[elements[idx].parent] += self.length[idx]
            self.link_length[elements[idx].parent] += self.link_length[idx]
        headline_idx = next(
            (
                paragraph.element
                for paragraph in paragraphs
                if elements[paragraph.element].tag == "h1"
            ),
            0,
        )
        self.headlined = self._enclosing_article(headline_idx)
        self.score = {
            idx: raw_score * self._weight(idx)
            for idx, raw_score in sorted(raw_scores.items())
        }
        self.top = max(self.score, key=self.score.get)

    def _pass_up(self, paragraph: _Paragraph, raw_scores: dict[int, float]) -> None:
        text = paragraph.text
        container = paragraph.element
        score = (
            min(len(text) / 25, 1)
            + sum(map(text.count, ",，、،"))
            + min(len(text) / 100, 3)
        )
        if self.elements[container].tag in PARAGRAPH_TAGS:
            container = self.elements[container].parent
        for weight in ANCESTOR_SCORE_WEIGHTS:
            raw_scores[container] += score * weight
            if container == 0:
                break
            container = self.elements[container].parent

    def _weight(self, idx: int) -> float:
        element = self.elements[idx]
        is_content = _is_article(element) or bool(
            element.attributes and _extract_name_words(element) & CONTENT_WORDS
        )
        bonus = (
            HEADLINE_BONUS
            if idx == self.headlined
            else CONTENT_BONUS if is_content else 1
        )
        return bonus * (1 - self.link_density(idx))

    def _enclosing_article(self, idx: int) -> int | None:
        while idx and self.elements[idx].tag != "article":
            idx = self.elements[idx].parent
        return idx or None

    def link_density(self, idx: int) -> float:
        return self.link_length[idx] / max(self.length[idx], 1)

    def is_link_list(self, idx: int) -> bool:
        """Return whether an element within the article is a container or list made up mostly of links."""
        is_container = self.elements[idx].tag in ("div", "section", "ul", "ol", "table")
        return is_container and self.link_density(idx) > MENU_LINK_DENSITY

    def best_container(self) -> int:
        """Return the top-scoring element, expanded to its enclosing ``article`` and any wrappers that add no text."""
        best_idx = self._enclosing_article(self.top) or self.top
        while best_idx and (
            self.elements[best_idx].tag in _FRAGMENT_TAGS
            or self.length[self.elements[best_idx].parent] == self.length[best_idx]
        ):
            best_idx = self.elements[best_idx].parent
        return best_idx

    def good_siblings(self, best_idx: int) -> list[int]:
        """Return the siblings that continue the best container's content, plus headings that precede a kept one."""
        parent = self.elements[best_idx].parent
        siblings = [
            i
            for i, element in enumerate(self.elements)
            if i and element.parent == parent and self.length[i]
        ]
        selected, should_keep = [], False
        for idx in reversed(siblings if best_idx else []):
            if self.elements[idx].tag not in HEADING_TAGS:
                should_keep = idx == best_idx or self._continues(idx, best_idx)
            if should_keep:
                selected.append(idx)
        return selected

    def _continues(self, idx: int, best_idx: int) -> bool:
        element = self.elements[idx]
        best_element = self.elements[best_idx]
        if self.link_density(idx) >= PROSE_LINK_DENSITY:
            return False
        if element.tag in _FRAGMENT_TAGS:
            return (
                self.length[idx] >= PROSE_LENGTH
                or idx in self.sentences
                and not _is_article(best_element)
            )
        if _is_article(best_element) and element.tag != best_element.tag:
            return False
        signature, best_signature = (
            (node.tag, node.attributes.get("class")) for node in (element, best_element)
        )
        is_similar = (
            signature == best_signature
            and signature != ("div", None)
            and element.tag not in ("td", "article")
        )
        return is_similar or self.score.get(idx, 0) >= max(
            MIN_SIBLING_SCORE, SIBLING_SCORE_RATIO * self.score[self.top]
        )
