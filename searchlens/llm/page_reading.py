"""Extract the main text of a page using its host's wrapper (the induced site template).

The wrapper identifies which slots vary between pages, which contain links, which nodes are record lists, and which text
belongs to the template. The main text comes from the region where varying prose is concentrated, or that the markup
declares as the article. When an element's name only suggests boilerplate, these content statistics decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from searchlens.llm.page_structure import (
    CONTAINER_TAGS,
    FURNITURE,
    HEADING_TAGS,
    HINTED,
    MAIN,
    NAMED,
    get_tag,
    strip_element_names,
)
from searchlens.llm.wrappers import (
    SLOT,
    Block,
    TemplateNode,
    align_nodes,
    text_fingerprint,
)

# Structural elements of an article, whose text may legitimately repeat across articles on the same site.
_STRUCTURE_TAGS = HEADING_TAGS | frozenset("caption dd dt li td th".split())
_PROSE_TAGS = _STRUCTURE_TAGS | frozenset("blockquote figcaption p pre".split())
# Weights relative to varying prose: one for template text and links, one for teasers, comments and likely boilerplate.
_TEMPLATE_WEIGHT = 0.01
_ASIDE_WEIGHT = 0.25
_WORD_PATTERN = re.compile(r"\w+")


class _ContentStats(NamedTuple):
    """A node's average character counts: total (``chars``), ``varying`` prose and ``fixed`` prose.

    ``bulk`` is the node's weight with each record list counted only as much as its ``heaviest`` block.
    """

    chars: float = 0
    varying: float = 0
    fixed: float = 0
    bulk: float = 0
    n_record_lists: int = 0
    heaviest: float = 0


class _AlignedPart:
    """A page node paired with the wrapper node it aligns to. ``weight`` is its average amount of varying prose."""

    def __init__(
        self,
        part: TemplateNode,
        model: TemplateNode,
        parent_tag: str = "",
        in_article: bool = False,
    ):
        self.part = part
        self.model = model
        self.tag = parent_tag if part.label == SLOT else get_tag(part)
        self._inner_tag = parent_tag if part.is_group() else self.tag
        self._in_article = in_article
        self._is_list = self._is_aside = (
            model.repeated
            and self.tag in CONTAINER_TAGS
            and self.tag not in ("td", "tr")
        )
        self.fixed_chars = (
            sum(fingerprint >> 32 for fingerprint in model.fixed)
            if model.pages > 1
            else 0
        )
        self.children: list[_AlignedPart] = []

    @classmethod
    def of_page(cls, page: TemplateNode, wrapper: TemplateNode) -> _AlignedPart:
        """Align a page with its wrapper and return the root of the aligned tree, with boilerplate removed."""
        nodes = [root := cls(page, wrapper)]
        for node in nodes:
            if page_children := node.part.children:
                node.children = [
                    cls(
                        page_node,
                        wrapper_node or page_node,
                        node._inner_tag,
                        node._in_article or node.tag == "article",
                    )
                    for page_node, wrapper_node in align_nodes(
                        page_children, node.model.children_like(page_children)
                    )
                    if page_node and page_node.role != FURNITURE
                ]
                nodes += node.children
        if any(node.part.role in (NAMED, HINTED) for node in nodes):
            content_nodes = [root]
            for node in content_nodes:
                content_nodes += [
                    child
                    for child in node.children
                    if child.part.role not in (NAMED, HINTED)
                ]
            content_labels = {node.part.label for node in content_nodes}
            for node in reversed(nodes):
                node._gather_evidence(content_labels)
            root._judge_suspects()
        for node in reversed(nodes):
            node._weigh()
        return root

    def usual_chars(self) -> float:
        return self.model.chars / self.model.pages

    def _is_linked(self) -> bool:
        return self.tag not in HEADING_TAGS and all(
            block.n_links for block in self.part.blocks
        )

    def is_menu(self) -> bool:
        """Return whether this slot is outside running text and consists only of several, mostly one-word, links."""
        if not self._is_linked() or (self.tag in _PROSE_TAGS and self.tag != "li"):
            return False
        n_links = sum(block.n_links for block in self.part.blocks)
        return (
            n_links > 1
            and sum(
                len(_WORD_PATTERN.findall(block.text)) for block in self.part.blocks
            )
            < 2 * n_links
        )

    def _slot_weight(self) -> float:
        downweighted_chars = (
            self.usual_chars() if self._is_linked() else self.fixed_chars
        )
        return self.usual_chars() - (1 - _TEMPLATE_WEIGHT) * downweighted_chars

    def _gather_evidence(self, content_labels: set[str]) -> None:
        """Compute content statistics. Repeated containers count as records unless their label is in ``content_labels``."""
        if self.part.label == SLOT:
            is_prose = self.tag in _PROSE_TAGS and not self._is_linked()
            weight = self._slot_weight()
            prose_chars = (
                is_prose * (self.usual_chars() - self.fixed_chars),
                is_prose * self.fixed_chars,
            )
            self._evidence = _ContentStats(
                self.usual_chars(),
                *prose_chars,
                weight,
                0,
                weight / len(self.part.blocks),
            )
            return
        boilerplate = (
            node
            for child in self.part.children
            if child.role == FURNITURE
            for node in child.walk()
        )
        child_stats = [
            _ContentStats(sum(node.chars for node in boilerplate)),
            *(child._evidence for child in self.children),
        ]
        *additive_fields, max_weights = zip(*child_stats)
        stats = _ContentStats(*map(sum, additive_fields), max(max_weights))
        is_record = (
            self._is_list
            and self.tag != "section"
            and self.part.label not in content_labels
        )
        if is_record or (self._in_article and self.tag == "article"):
            stats = stats._replace(bulk=stats.heaviest, n_record_lists=1)
        self._evidence = stats

    def _judge_suspects(self) -> None:
        """Prune boilerplate candidates, except the page body and ``HINTED`` nodes that consist mostly of prose.

        A candidate is the body if it far outweighs the confirmed content around it. Prose excludes links and record
        lists, and some of it must vary between pages, unless it exceeds all varying prose on the page, in which case
        the pages are duplicates.
        """
        scopes = [(self, 0.0)]
        for scope, confirmed_weight in scopes:
            nodes, candidates = [scope], []
            for node in nodes:
                if node.part.label == SLOT and node.tag not in HEADING_TAGS:
                    confirmed_weight += node._evidence.bulk
                nodes += [child for child in node.children if not child.part.role]
                scopes += [
                    (child, 0.0) for child in node.children if child.part.role == MAIN
                ]
                candidates += [
                    child
                    for child in node.children
                    if child.part.role in (NAMED, HINTED)
                ]
            for candidate in candidates:
                chars, varying, fixed, bulk, n_record_lists, _ = candidate._evidence
                prose_chars = (
                    varying + fixed if varying or fixed > self._evidence.varying else 0
                )
                is_body = _ASIDE_WEIGHT * bulk > confirmed_weight
                if is_body or (
                    candidate.part.role == HINTED
                    and not n_record_lists
                    and 2 * prose_chars > chars
                ):
                    candidate._is_aside |= not is_body
                    scopes.append((candidate, confirmed_weight))
                else:
                    candidate.children = []

    def _weigh(self) -> None:
        part = self.part
        if part.label == SLOT:
            self.weight, self.has_main = self._slot_weight(), False
            self.has_title = self.tag == "h1" and not self.fixed_chars
            return
        # With hundreds of nested lists, a weight can underflow to 0 even though the node contains text.
        self.children = [
            child for child in self.children if child.weight > 0 or child.children
        ]
        self.weight = sum(child.weight for child in self.children) * (
            _ASIDE_WEIGHT if self._is_aside else 1
        )
        self.has_title = any(child.has_title for child in self.children)
        self.has_main = not part.repeated and (
            part.role == MAIN or any(child.has_main for child in self.children)
        )

    def region(self) -> _AlignedPart:
        """Find the main region: descend to the marked article, or while one container has the title or most prose."""
        region = self
        while (inner := region._inner_region()) is not None:
            region = inner
        return region

    def _inner_region(self) -> _AlignedPart | None:
        main_children = [
            child
            for child in self.children
            if child.has_main and (child.has_title or self.tag != "article")
        ]
        if main_children:
            return max(main_children, key=lambda child: (child.has_title, child.weight))
        if self.part.role == MAIN:
            return None
        for child in sorted(self.children, key=lambda child: not child.has_title):
            min_weight = self.weight * (1 / 3 if child.has_title else 2 / 3)
            if child.tag == "h1" and any(
                sibling.tag == "p" for sibling in self.children
            ):
                break
            if child.tag in CONTAINER_TAGS and child.weight >= min_weight:
                return child
        return None

    def slots(self) -> Iterator[_AlignedPart]:
        stack = [self]
        while stack:
            node = stack.pop()
            if node.part.label == SLOT:
                yield node
            stack += node.children[::-1]


def _strip_boilerplate(slots: list[_AlignedPart], region: _AlignedPart) -> list[Block]:
    """Trim a region that is not delimited by markup to the blocks from its first varying text to its last.

    Within that range, links and template text are kept if they are part of the article's structure or paragraphs.
    """
    # If most of the region is identical across pages, they are duplicates of one article and reveal no template.
    pages_differ = sum(slot.usual_chars() - 2 * slot.fixed_chars for slot in slots) > 0
    content_blocks, ambiguous_blocks = [], []
    for slot in slots:
        has_template_text = (
            pages_differ
            and slot.fixed_chars
            and 2 * slot.model.pages >= region.model.pages
        )
        is_all_fixed = has_template_text and slot.fixed_chars >= slot.usual_chars()
        for block in slot.part.blocks:
            is_template = (
                has_template_text and text_fingerprint(block.text) in slot.model.fixed
            )
            if not is_template and (not block.n_links or slot.tag in HEADING_TAGS):
                content_blocks.append(block)
            elif slot.tag in (_STRUCTURE_TAGS if is_all_fixed else _PROSE_TAGS):
                ambiguous_blocks.append(block)
    if not content_blocks:
        return []
    first = min(content_blocks)
    last = max(content_blocks)
    return content_blocks + [
        block for block in ambiguous_blocks if first < block < last
    ]


def read_main_text(page: TemplateNode, wrapper: TemplateNode) -> str:
    """Return the text of a page's title and main region, one block per line in document order."""
    root = _AlignedPart.of_page(
        strip_element_names(page, page.names() - wrapper.names()), wrapper
    )
    region = root.region()
    slots = [slot for slot in region.slots() if not slot.is_menu()]
    if not region.has_title:
        slots += [slot for slot in root.slots() if slot.has_title][-1:]
    if region.part.role == MAIN:
        blocks = [block for slot in slots for block in slot.part.blocks]
    else:
        blocks = _strip_boilerplate(slots, region)
    return "\n".join(block.text for block in sorted(blocks))
