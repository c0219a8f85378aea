"""Extract the main article from the text slots of a page's wrapper expression."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

from ridgepole.llm.html_tokens import HEADINGS, TextBlock, Element
from ridgepole.llm.wrappers import PROSE_TAGS, TEXT, Slot, Term

# Tags and class, id and role keywords that sites use to mark content and boilerplate.
CONTENT_WORDS = frozenset("article main content post entry story".split())
HEADER_WORDS = frozenset("header masthead banner topbar".split())
BOILERPLATE_TAGS = frozenset("nav menu aside footer dialog".split())
BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar "
    "footer foot contentinfo copyright legal disclaimer "
    "sidebar side aside rail complementary widget related recommended share sharing social tags "
    "notice alert cookie cookies consent gdpr popup modal dialog "
    "ad ads advert adverts advertisement adsbygoogle sponsor sponsored promo "
    "form fieldset search newsletter subscribe signup login "
    "comment comments commentlist reply replies respond responses discussion".split()
)
# Leading text that identifies a container as boilerplate.
BOILERPLATE_TITLE = re.compile(
    r"[\W\d]*((reader |user )?comments?|replies|responses|leave a (comment|reply)"
    r"|related( articles| posts| stories)?)[\W\d]*",
    re.IGNORECASE,
)

_MAX_LINK_DENSITY = 0.6
_LABEL_CHARS = 40
_TEMPLATE_WEIGHT = 0.05
_CONTENT_BONUS = 4
_MIN_CONTINUATION = 0.15
# In a varying slot, text counts as template text only if at least this many pages all contain it.
_MIN_PAGES_AMONG_PROSE = 5


class _AnnotatedBlock(NamedTuple):
    block: TextBlock
    tag: str
    is_constant: bool
    is_menu: bool

    def is_noise(self, pages_are_duplicates: bool) -> bool:
        is_menu_item = self.is_menu and (
            self.block.link_chars or len(self.block.text) < _LABEL_CHARS
        )
        return bool(is_menu_item) or self.is_constant and not pages_are_duplicates


def extract_article_text(page: Term) -> str:
    """Return the article's text blocks in document order, joined by blank lines.

    The body is the container whose slots hold the most prose that varies across the site. The
    article runs from the headline to the end of the body, excluding boilerplate, link lists and
    template text.
    """
    _prune_boilerplate(page)
    if not page.children:
        return ""
    blocks = _collect_blocks(*_find_article_body(page))
    # Mostly constant text means the pages duplicate one article, so no template can be inferred.
    constant_chars = sum(len(b.block.text) for b in blocks if b.is_constant)
    pages_are_duplicates = 2 * constant_chars > sum(len(b.block.text) for b in blocks)
    if not any(b.tag == "h1" for b in blocks):
        preceding = [
            b for b in _collect_blocks(page) if b.block.number < blocks[0].block.number
        ]
        h1_indices = [
            i
            for i, b in enumerate(preceding)
            if b.tag == "h1" and not b.is_noise(pages_are_duplicates)
        ]
        blocks = preceding[max(h1_indices, default=len(preceding)) :] + blocks
    return "\n\n".join(
        b.block.text for b in _remove_noise(blocks, pages_are_duplicates)
    )


def _get_tag(term: Term) -> str:
    return TEXT if term.slot else term.sources[0].tag


@lru_cache(maxsize=4096)
def _label_words(label: str) -> frozenset[str]:
    """Tokenize a label, ignoring names that only describe a layout or a topic."""
    cleaned_label = re.sub(
        r"\.(has|no|with|without|is|tag|category)[-_][^.]*|:.*", "", label
    )
    return frozenset(re.findall("[a-z]+", cleaned_label))


def _prune_boilerplate(page: Term) -> None:
    """Remove boilerplate from a page in place, along with any elements left empty."""
    queue = [(page, False)]
    for term, in_content in queue:
        in_content = in_content or _is_content(term)
        term.children = [
            c for c in term.children if c.slot or not _is_boilerplate(c, in_content)
        ]
        queue += [(child, in_content) for child in term.children if not child.slot]
    for term, _ in reversed(queue):
        term.children = [
            child for child in term.children if child.slot or child.children
        ]


def _is_boilerplate(term: Term, in_content: bool) -> bool:
    tag = _get_tag(term)
    words = _label_words(term.label)
    if tag in BOILERPLATE_TAGS or "hidden" in term.sources[0].names:
        return True
    is_header = not HEADER_WORDS.isdisjoint(words)
    has_boilerplate_label = is_header or not BOILERPLATE_WORDS.isdisjoint(words)
    if tag in HEADINGS or not (has_boilerplate_label or _has_boilerplate_title(term)):
        return False
    # Labels can be misleading, so a label alone never removes the headline or the main element.
    subtree_tags = set(map(_get_tag, term.walk()))
    if is_header and not in_content and CONTENT_WORDS.isdisjoint(words):
        return "main" not in subtree_tags
    return subtree_tags.isdisjoint(
        {"main", *(HEADINGS if "header" in words else ["h1"])}
    )


def _has_boilerplate_title(term: Term) -> bool:
    """Return whether every source element of the term starts with a boilerplate title."""
    if _get_tag(term) not in ("div", "section") or _is_content(term):
        return False
    first_children = (element.children[0] for element in term.sources)
    titles = (
        c.children[0] if isinstance(c, Element) and c.tag in HEADINGS else c
        for c in first_children
    )
    return all(
        isinstance(t, TextBlock) and BOILERPLATE_TITLE.fullmatch(t.text) for t in titles
    )


def _is_prose(term: Term, parent: Term) -> bool:
    is_section_or_text = _get_tag(term) == "section" or all(
        child.slot for child in term.children
    )
    return (
        _get_tag(term) in PROSE_TAGS
        or is_section_or_text
        and len(term.sources) > len(parent.sources)
    )


def _find_article_body(page: Term) -> list[Term]:
    """Find the top-scoring container, expanded to its article element or siblings that continue it."""
    terms = page.walk()
    prose_chars = _count_prose_chars(terms)
    parents = {id(child): term for term in terms for child in term.children}
    path = [
        max(
            _iter_body_candidates(page),
            key=lambda candidate: _score_body_candidate(*candidate, prose_chars),
        )[0]
    ]
    while path[-1] is not page:
        path.append(parents[id(path[-1])])
    path.reverse()
    while len(path[-1].sources) > 1:
        path = path[:-1]
    articles = [term for term in path if _get_tag(term) == "article"]
    body = path[-1]
    if articles or body is page:
        return articles[-1:] or [page]
    matching_siblings = (term for term in path[-2].children if term.label == body.label)
    is_article_part = (
        _is_content(body) or body.repeated or path[-2].label.endswith(":h1")
    )
    min_chars = 0 if is_article_part else _MIN_CONTINUATION * prose_chars[id(body)]
    return [term for term in matching_siblings if prose_chars[id(term)] >= min_chars]


def _is_content(term: Term) -> bool:
    return not CONTENT_WORDS.isdisjoint(_label_words(term.label))


def _iter_body_candidates(page: Term) -> Iterator[tuple[Term, bool]]:
    """Yield each candidate body element and whether it or an ancestor is marked as content."""
    stack = [(page, False)]
    while stack:
        term, in_content = stack.pop()
        in_content = in_content or _is_content(term)
        if _get_tag(term) not in PROSE_TAGS:
            yield term, in_content
        stack += [
            (child, in_content) for child in reversed(term.children) if child.children
        ]


def _score_body_candidate(
    candidate: Term, in_content: bool, prose_chars: dict[int, float]
) -> float:
    has_headline = any(_get_tag(child) == "h1" for child in candidate.children)
    return (
        prose_chars[id(candidate)]
        / len(candidate.sources)
        * _CONTENT_BONUS ** (in_content + has_headline)
    )


def _count_prose_chars(terms: list[Term]) -> dict[int, float]:
    """Map each term's ``id`` to its mean non-link prose length per page, discounting template text."""
    prose_chars = {}
    for term in reversed(terms):
        if slot := term.slot:
            weight = _TEMPLATE_WEIGHT if slot.pages > 1 and not slot.varies else 1
            prose_chars[id(term)] = weight * (slot.chars - slot.link_chars) / slot.pages
        else:
            prose_chars[id(term)] = sum(
                prose_chars[id(c)] for c in term.children if _is_prose(c, term)
            )
    return prose_chars


def _collect_blocks(*terms: Term) -> list[_AnnotatedBlock]:
    """Return the text blocks under ``terms`` in document order, annotated from their slot statistics."""
    blocks = []
    for parent in (descendant for term in terms for descendant in term.walk()):
        for child in parent.children:
            if slot := child.slot:
                tag, is_menu = (
                    _get_tag(parent),
                    slot.link_chars > _MAX_LINK_DENSITY * slot.chars,
                )
                blocks += (
                    _AnnotatedBlock(b, tag, _is_constant(b, slot), is_menu)
                    for b in child.sources
                )
    return sorted(blocks, key=lambda b: b.block.number)


def _is_constant(block: TextBlock, slot: Slot) -> bool:
    has_enough_pages = slot.pages >= (_MIN_PAGES_AMONG_PROSE if slot.varies else 2)
    return (
        has_enough_pages
        and bool(slot.constants)
        and zlib.crc32(block.text.encode()) in slot.constants
    )


def _remove_noise(
    blocks: list[_AnnotatedBlock], pages_are_duplicates: bool
) -> list[_AnnotatedBlock]:
    """Drop link lists and template text, but keep any ``h1`` and the headings of retained text."""
    retained, should_keep = [], False
    for block in reversed(blocks):
        is_heading = block.tag in HEADINGS or block.tag in ("th", "dt")
        should_keep = (
            not block.is_noise(pages_are_duplicates)
            or block.tag == "h1"
            or is_heading
            and should_keep
        )
        if should_keep:
            retained.append(block)
    return retained[::-1]
