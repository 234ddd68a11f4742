"""Shallow text features for classifying the blocks of a web page.

The base features come from Kohlschütter, Fankhauser and Nejdl, "Boilerplate Detection using Shallow Text
Features" (WSDM 2010): the word count and link density of a block and its neighbours. Aggregating
these over blocks that share a parent locates the page's densest text, its *core*. Markup hints
(tags and attributes) are additional scored features and never exclude a block on their own.
"""

import re
from collections import Counter

import numpy as np

from boletim.llm.html_blocks import Block, Element

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "group_share",
    "group_link_density",
    "in_core",
    "in_story",
    "in_article",
    "position",
    "is_like_core",
    "is_heading",
    "is_paragraph",
    "furniture",
    "notice_density",
    "follows_comments",
)

_LIST_TAGS = frozenset("blockquote dl figure ol table tbody tfoot thead tr ul".split())
_PARAGRAPH_TAGS = frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
# Patterns for legal notices and adverts, and for comment section headings.
_NOTICE_PATTERN = re.compile(
    r"©|copyright|rights reserved|cookies|advertisement|sponsored|newsletter|subscribe"
)
_COMMENTS_PATTERN = re.compile(
    r"\b(?:comments|replies|responses|coment[aá]rios|commentaires|kommentare)\b"
)
_MAX_HEADING_WORDS = 3


def block_features(blocks: list[Block]) -> np.ndarray:
    """Return the feature matrix for a page, with one row of ``FEATURES`` per block.

    A *group* is the set of blocks sharing a parent. The *story* is the smallest element containing both
    the core and the title. ``in_article`` is 0 unless the core or an ancestor is marked up as an article;
    it is then that element's article score, negated for blocks outside it. ``position`` is -1 before
    the title, 0 at the title, 1 up to the end of the core and 2 after it.
    """
    if not blocks:
        return np.zeros((0, len(FEATURES)))
    page = _Page(blocks)
    rows = []
    follows_comments = False
    padded_stats = [
        (0, 0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0),
    ]
    for index, (block, group) in enumerate(zip(blocks, page.groups)):
        text = block.text.lower()
        if (
            index > page.start
            and block.words <= _MAX_HEADING_WORDS
            and not block.link_density
        ):
            follows_comments = follows_comments or bool(
                block.element.heading and _COMMENTS_PATTERN.search(text)
            )
        rows.append(
            (
                *padded_stats[index + 1],
                *padded_stats[index],
                *padded_stats[index + 2],
                page.weights[group] / page.weights[page.core],
                page.linked[group] / page.words[group],
                page.core.holds(index),
                page.story.holds(index),
                page.article.article * (1 if page.article.holds(index) else -1),
                (
                    0
                    if index == page.title
                    else -1 if index < page.start else 1 if index < page.core.end else 2
                ),
                _tag_and_depth(block) == page.core_shape,
                block.element.heading > 0,
                block.element.block.tag in _PARAGRAPH_TAGS,
                page.furniture[block.element],
                len(_NOTICE_PATTERN.findall(text)) / block.words,
                follows_comments,
            )
        )
    return np.array(rows, np.float64)


class _Page:
    """Locates the title, block groups and core of a page in time linear in its size."""

    def __init__(self, blocks: list[Block]):
        self._blocks = blocks
        self._elements = _collect_ancestors(blocks)
        unlinked_words = [block.words * (1 - block.link_density) for block in blocks]
        self._plain_before = np.cumsum([0, *unlinked_words]).tolist()
        self.title = self._find_title()
        self.furniture = self._inherited_furniture(self._is_wrapper)

        group_roots = {}
        for element in self._elements:
            is_group_root = element.article or (
                element.end - element.first > 1 and element.tag not in _LIST_TAGS
            )
            group_roots[element] = (
                element
                if is_group_root or not element.parent
                else group_roots[element.parent]
            )
        self.groups = [group_roots[block.element] for block in blocks]
        self.weights = Counter()
        self.words = Counter()
        self.linked = Counter()
        for block, group, n_unlinked in zip(blocks, self.groups, unlinked_words):
            boost = (1 + group.article) * (2 if group.holds(self.title) else 1)
            self.weights[group] += (
                boost * n_unlinked * (1 - self.furniture[block.element]) ** 2 + 1e-3
            )
            self.words[group] += block.words
            self.linked[group] += block.words - n_unlinked

        self.core = self.story = self.article = max(self.weights, key=self.weights.get)
        while (
            self.story.parent and self.title >= 0 and not self.story.holds(self.title)
        ):
            self.story = self.story.parent
        article_elements = (
            element
            for element in self._elements
            if element.article and element.holds_all(self.core)
        )
        self.article = max(
            article_elements,
            key=lambda element: (element.article, element.depth),
            default=self.core,
        )
        self.start = self.title if 0 <= self.title < self.core.end else self.core.first
        core_indices = (
            index for index, group in enumerate(self.groups) if group is self.core
        )
        self.core_shape = _tag_and_depth(
            blocks[max(core_indices, key=lambda index: unlinked_words[index])]
        )

    def _share(self, element: Element) -> float:
        return (self._plain_before[element.end] - self._plain_before[element.first]) / (
            self._plain_before[-1] or 1
        )

    def _find_title(self) -> int:
        """Return the block index of the first highest-ranking h1 or h2 heading, or -1 if there is none.

        Headings that are neither links nor inside a small boilerplate element are preferred.
        """
        boilerplate_scores = self._inherited_furniture(
            lambda element: self._share(element) > 0.5
        )
        headings = (
            (
                boilerplate_scores[block.element] + block.link_density > 0.5,
                block.element.heading,
                index,
            )
            for index, block in enumerate(self._blocks)
            if 0 < block.element.heading <= 2
            and not _COMMENTS_PATTERN.fullmatch(block.text.lower().rpartition(" ")[2])
        )
        return min(headings, default=(-1,))[-1]

    def _is_wrapper(self, element: Element) -> bool:
        """Return whether the element contains the title and most of the text, which overrides its boilerplate hints."""
        if self.title < 0:
            return self._share(element) > 0.8 and element.furniture < 1
        return element.holds(self.title) and self._share(element) > 0.5

    def _inherited_furniture(self, is_exempt) -> dict[Element | None, float]:
        scores = {None: 0.0}
        for element in self._elements:
            own_score = (
                element.furniture
                if element.furniture and not is_exempt(element)
                else 0.0
            )
            scores[element] = max(own_score, scores[element.parent])
        return scores


def _collect_ancestors(blocks: list[Block]) -> list[Element]:
    """Return every element that contains a block, with parents before their children."""
    seen = {}
    for block in blocks:
        element, ancestors = block.element, []
        while element and element not in seen:
            ancestors.append(element)
            element = element.parent
        seen.update(dict.fromkeys(reversed(ancestors)))
    return list(seen)


def _tag_and_depth(block: Block) -> tuple[str, int]:
    return block.element.block.tag, block.element.block.depth
