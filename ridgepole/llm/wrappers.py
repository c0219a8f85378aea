"""Wrapper induction: union-free regular expressions over the tags and text of a site's pages.

Following Crescenzi, Mecca and Merialdo (2001), the first page is the initial wrapper and each later
page is aligned with it. A tag mismatch becomes a repeated group if the extra element repeats an
earlier one, and an optional term otherwise. A text mismatch becomes a text slot.

Pages can be nested arbitrarily deeply, so all expression traversals are iterative.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

from ridgepole.llm.html_tokens import HEADINGS, TextBlock, Element

TEXT = "#text"
# Tags that make up body text. These may always repeat.
PROSE_TAGS = HEADINGS | {
    TEXT,
    *"p blockquote pre ul ol li dl dt dd figure figcaption".split(),
}

_MAX_GROUP_TERMS = 16
_MIN_RECORDS = 3


@dataclass(slots=True)
class Slot:
    """Statistics for a text position. ``constants`` holds hashes of texts common to all pages."""

    pages: int
    blocks: int
    chars: int
    link_chars: int
    constants: set[int]
    varies: bool = False

    def add(self, other: Slot) -> None:
        """Merge in another slot, treating it as part of the same page while ``pages`` is zero."""
        if self.pages:
            self.varies |= other.varies or self.constants != other.constants
            self.constants &= other.constants
        else:
            self.constants |= other.constants
        self.pages += other.pages
        self.blocks += other.blocks
        self.chars += other.chars
        self.link_chars += other.link_chars


@dataclass(slots=True)
class Term:
    """An expression tree node: either an element with its child terms, or a text position.

    A ``repeated`` term belongs to a repeated group, shared with the previous term if ``joined``.
    In a single page's expression, ``sources`` holds the elements or text blocks it represents.
    """

    label: str
    children: list[Term]
    slot: Slot | None = None
    optional: bool = False
    repeated: bool = False
    joined: bool = False
    sources: list[Element | TextBlock] = field(default_factory=list)

    def walk(self) -> list[Term]:
        """Return this term and its descendants in breadth-first order."""
        terms = [self]
        for term in terms:
            terms += term.children
        return terms

    def shape(self) -> str:
        """Return a signature of the labels and nesting. Equal shapes align without mismatches."""
        return " ".join(f"{term.label} {len(term.children)}" for term in self.walk())

    def pattern(self) -> str:
        """Render the expression, using #slot for variable text and #text for constant text."""
        patterns_by_id: dict[int, str] = {}
        for term in reversed(self.walk()):
            if term.slot:
                patterns_by_id[id(term)] = "#slot" if term.slot.varies else TEXT
                continue
            groups: list[list[Term]] = []
            for child in term.children:
                groups += [] if child.joined else [[]]
                groups[-1].append(child)
            content = "".join(_group_pattern(group, patterns_by_id) for group in groups)
            patterns_by_id[id(term)] = f"<{term.label}>{content}</>"
        return patterns_by_id[id(self)]

    def dumps(self) -> str:
        """Serialize the expression to JSON, omitting ``sources``."""
        return json.dumps(list(map(_fields, self.walk())), separators=(",", ":"))

    @staticmethod
    def loads(text: str) -> Term:
        """Deserialize an expression produced by ``dumps``."""
        rows = json.loads(text)
        terms = [_deserialize_term(*fields) for _, *fields in rows]
        start = 1
        for term, row in zip(terms, rows):
            term.children = terms[start : start + row[0]]
            start += row[0]
        return terms[0]


def build_page_expression(root: Element) -> Term:
    """Build a page's wrapper, collapsing prose and runs of similar records into repeated groups."""
    nodes: list[Element | TextBlock] = [root]
    for node in nodes:
        nodes += getattr(node, "children", ())
    terms_by_node_id: dict[int, Term] = {}
    for node in reversed(nodes):
        terms_by_node_id[id(node)] = _build_term(node, terms_by_node_id)
    expression = terms_by_node_id[id(root)]
    expression.label = root.tag
    for term in expression.walk():
        if term.slot:
            term.slot.pages = 1
    return expression


def generalise(wrapper: Term, other: Term) -> None:
    """Generalise ``wrapper`` in place to also cover ``other``, which must not be reused."""
    merge_queue = [(wrapper, other)]
    for pair in merge_queue:
        _merge_terms(*pair, merge_queue)


def _merge_terms(
    wrapper: Term, other: Term, merge_queue: list[tuple[Term, Term]]
) -> None:
    """Merge two terms and append the child pairs that still need merging to ``merge_queue``."""
    wrapper.sources += other.sources
    wrapper.optional |= other.optional
    if wrapper.slot:
        wrapper.slot.add(other.slot)
        return
    merged: list[Term] = []
    last_indices = [0, 0]
    for pair in _align_terms(wrapper.children, other.children):
        sides = [side for side, term in enumerate(pair) if term]
        term, repeated = pair[sides[0]], any(pair[side].repeated for side in sides)
        group_starts = [last_indices[side] for side in sides if pair[side].joined]
        term.repeated, term.joined = repeated, False
        if len(sides) == 2:
            merge_queue.append(pair)
            merged.append(term)
        elif not _try_merge_repeat(merged, term, merge_queue):
            term.optional = True
            merged.append(term)
        if group_starts:
            _mark_repeated_from(merged, min(group_starts))
        for side in sides:
            last_indices[side] = len(merged) - 1
    wrapper.children = merged


def match_wrapper(page: Term, wrapper: Term) -> None:
    """Annotate a page's terms with the slots and repeat flags of the matching wrapper terms."""
    pairs = [(page, wrapper)]
    for page_term, wrapper_term in pairs:
        page_term.repeated |= wrapper_term.repeated
        page_term.slot = wrapper_term.slot
        repeated_by_label = {
            term.label: term for term in wrapper_term.children if term.repeated
        }
        for wrapper_child, page_child in _align_terms(
            wrapper_term.children, page_term.children
        ):
            if page_child and (
                wrapper_child := wrapper_child
                or repeated_by_label.get(page_child.label)
            ):
                pairs.append((page_child, wrapper_child))


def _build_term(node: Element | TextBlock, terms_by_node_id: dict[int, Term]) -> Term:
    """Build the term for a node, popping its children's terms from ``terms_by_node_id``."""
    if isinstance(node, TextBlock):
        slot = Slot(
            0, 1, len(node.text), node.link_chars, {zlib.crc32(node.text.encode())}
        )
        return Term(TEXT, [], slot, sources=[node])
    terms = [terms_by_node_id.pop(id(child)) for child in node.children]
    label = ".".join((node.tag, *node.names))
    # Distinguish containers of the h1 from other elements with the same label, and identify an
    # unnamed div or td by its first child.
    if any(term.label.startswith("h1") or term.label.endswith(":h1") for term in terms):
        label += ":h1"
    elif label in ("div", "td"):
        label += ":" + getattr(node.children[0], "tag", "text")
    if len(terms) < 2:
        return Term(label, terms, sources=[node])
    counts = Counter(term.label for term in terms)
    children = []
    merge_queue = []
    for child, term in zip(node.children, terms):
        may_repeat = (
            getattr(child, "tag", TEXT) in PROSE_TAGS
            or counts[term.label] >= _MIN_RECORDS
        )
        if not (may_repeat and _try_merge_repeat(children, term, merge_queue)):
            children.append(term)
    for pair in merge_queue:
        _merge_terms(*pair, merge_queue)
    return Term(label, children, sources=[node])


def _align_terms(
    left: list[Term], right: list[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Align two sequences by label, preserving order and pairing unmatched terms with None."""
    labels = [[term.label for term in side] for side in (left, right)]
    if labels[0] == labels[1]:
        yield from zip(left, right)
        return
    i = j = 0
    for start, _, size in SequenceMatcher(None, *labels).get_matching_blocks():
        # Match each shared label as early as possible so that its repeats come after the match.
        for label in labels[0][start : start + size]:
            left_index = labels[0].index(label, i)
            right_index = labels[1].index(label, j)
            yield from _pad_unmatched(left[i:left_index], right[j:right_index])
            yield left[left_index], right[right_index]
            i, j = left_index + 1, right_index + 1
    yield from _pad_unmatched(left[i:], right[j:])


def _pad_unmatched(
    left: list[Term], right: list[Term]
) -> list[tuple[Term | None, Term | None]]:
    return [(term, None) for term in left] + [(None, term) for term in right]


def _try_merge_repeat(
    terms: list[Term], term: Term, merge_queue: list[tuple[Term, Term]]
) -> bool:
    """Queue ``term`` as a repeat of a recent term with its label; return whether one was found."""
    for i in reversed(range(max(len(terms) - _MAX_GROUP_TERMS, 0), len(terms))):
        if terms[i].label == term.label:
            merge_queue.append((terms[i], term))
            _mark_repeated_from(terms, i)
            return True
    return False


def _mark_repeated_from(terms: list[Term], start: int) -> None:
    terms[start].repeated = True
    for term in terms[start + 1 :]:
        term.repeated = term.joined = True


def _group_pattern(group: list[Term], patterns_by_id: dict[int, str]) -> str:
    patterns = [patterns_by_id.pop(id(term)) for term in group]
    if len(group) > 1:
        return "(" + "".join(f"({pattern})?" for pattern in patterns) + ")+"
    (term,), (pattern,) = group, patterns
    quantifier = ("", "?", "+", "*")[term.optional + 2 * term.repeated]
    return f"({pattern}){quantifier}" if quantifier else pattern


def _fields(term: Term) -> list:
    slot = term.slot
    slot_fields = slot and [
        slot.pages,
        slot.blocks,
        slot.chars,
        slot.link_chars,
        int(slot.varies),
    ]
    flags = map(int, (term.optional, term.repeated, term.joined))
    return [
        len(term.children),
        term.label,
        slot_fields and slot_fields + sorted(slot.constants),
        *flags,
    ]


def _deserialize_term(label: str, slot_fields: list | None, *flags: int) -> Term:
    slot = slot_fields and Slot(
        *slot_fields[:4], constants=set(slot_fields[5:]), varies=bool(slot_fields[4])
    )
    return Term(label, [], slot, *map(bool, flags))
