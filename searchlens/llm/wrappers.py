"""Wrappers: union-free regular expressions over the tokens of pages (Crescenzi, Mecca and Merialdo, 2001).

A wrapper is a sequence of text slots, elements and groups, each of which may be optional or repeated; there are no
alternatives. A single page is a wrapper that matches only itself, and wrappers are generalised by aligning them:

- where texts differ, the slot is variable, and the texts common to all pages belong to the template;
- where one side has more occurrences of a node, that node is repeated;
- where a node appears on only one side, that node is optional.

Tags are balanced, so the alignment proceeds level by level and never pairs a start tag without its end tag. Pages
may nest deeper than Python's recursion limit, so traversal uses explicit stacks.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

SLOT = "#text"


class Block(NamedTuple):
    """Text between block tags, with its position in the page. ``n_links`` is 0 unless the text is almost all links."""

    position: int
    text: str
    n_links: int


def text_fingerprint(text: str) -> int:
    """Pack the text's length into the high bits and its CRC-32 checksum into the low 32 bits."""
    return len(text) << 32 | zlib.crc32(text.encode())


class TemplateNode:
    """A wrapper tree node: a slot, an element, or a group labelled with its members' labels in parentheses.

    ``pages`` counts the pages that contain the node. A slot also tracks ``chars``, ``link_chars`` and, in ``fixed``,
    the fingerprints of the texts common to all those pages. The slots of a single page hold its ``blocks``. An
    element's ``role`` and ``name`` come from its attributes, and both are included in its label.
    """

    def __init__(
        self,
        label: str,
        role: str = "",
        name: str = "",
        children: list[TemplateNode] | None = None,
    ):
        self.label = label
        self.role = role
        self.name = name
        self.children = children or []
        self.optional = self.repeated = False
        self.pages, self.chars, self.link_chars = 1, 0, 0
        self.fixed: set[int] = set()
        self.blocks: list[Block] = []
        self._places: dict[str, list[int]] | None = None
        self._names: set[str] | None = None

    def is_group(self) -> bool:
        return self.label.startswith("(")

    def absorb(self, other: TemplateNode, same_page: bool = False) -> TemplateNode:
        """Merge ``other`` into this node so it matches both. ``other`` must have the same label and is consumed."""
        stack, self._names = [(self, other)], None
        while stack:
            node, other = stack.pop()
            node.optional |= other.optional
            node.repeated |= other.repeated
            node.chars += other.chars
            node.link_chars += other.link_chars
            if same_page:
                node.fixed |= other.fixed
                node.blocks += other.blocks
            else:
                node.fixed &= other.fixed
                node.pages += other.pages
            if node.children or other.children:
                pairs, node.children, node._places = (
                    align_nodes(node.children, other.children),
                    [],
                    None,
                )
                for left, right in pairs:
                    if left and right:
                        stack.append((left, right))
                    else:
                        (left or right).optional = True
                    node.children.append(left or right)
        return self

    def children_like(self, nodes: list[TemplateNode]) -> list[TemplateNode]:
        """Return the children needed to align ``nodes``, avoiding the cost of aligning the host's other layouts."""
        if len(self.children) <= len(nodes):
            return self.children
        if self._places is None:
            self._places = {}
            for index, child in enumerate(self.children):
                for label in _member_labels([child]):
                    self._places.setdefault(label, []).append(index)
        indices = {
            index
            for label in _member_labels(nodes)
            for index in self._places.get(label, ())
        }
        # Include the child after each run as a separator, so that separate runs do not become adjacent.
        indices |= {index + 1 for index in indices} - {len(self.children)}
        return [self.children[index] for index in sorted(indices)]

    def walk(self) -> Iterator[TemplateNode]:
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children[::-1]

    def names(self) -> set[str]:
        """Return the names of all elements. The result is cached, so the wrapper must be fully built."""
        if self._names is None:
            self._names = {node.name for node in self.walk()}
        return self._names

    def layout(self) -> str:
        """Return a structural signature. Pages with equal signatures merge to the same result in any order."""
        return "|".join(
            f"{node.label} {node.name} {node.repeated:d} {len(node.children)}"
            for node in self.walk()
        )

    def __str__(self) -> str:
        """Render the wrapper as an expression, such as ``<ul>(<li>#text</li>)+</ul>(<p>#text</p>)?``."""
        inner = "".join(map(str, self.children))
        if self.label == SLOT:
            inner = SLOT
        elif self.label and not self.is_group():
            inner = f"<{self.label}>{inner}</{self.label.partition('.')[0]}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


def _labels(nodes: list[TemplateNode]) -> list[str]:
    return [node.label for node in nodes]


def _member_labels(nodes: list[TemplateNode]) -> set[str]:
    return {
        label
        for node in nodes
        for label in (
            _member_labels(node.children) if node.is_group() else [node.label]
        )
    }


def group_label(members: list[TemplateNode]) -> str:
    return f"({' '.join(_labels(members))})"


def _make_group(members: list[TemplateNode]) -> TemplateNode:
    group = TemplateNode(group_label(members), children=members)
    group.pages = max(member.pages for member in members)
    return group


def _find_first_repeat(labels: list[str], width: int, start: int) -> int | None:
    """Return the first index at or after ``start`` where a sequence of ``width`` labels occurs twice in a row.

    The first occurrence must span one of the anchors spaced ``width`` apart, so only labels around those are compared.
    """
    for anchor in range(start + width - 1, len(labels) - width, width):
        first = anchor + 1
        while first > start and labels[first - 1] == labels[first - 1 + width]:
            first -= 1
        rest = range(anchor + 1, first + width)
        if (
            first <= anchor
            and first + 2 * width <= len(labels)
            and all(labels[i] == labels[i + width] for i in rest)
        ):
            return first
    return None


def collapse_repeats(nodes: list[TemplateNode]) -> list[TemplateNode]:
    """Collapse a page's runs of same-label nodes into repeated nodes, and repeating sequences into repeated groups."""
    labels, width = _labels(nodes), 1
    while 2 * width <= len(nodes):
        collapsed, end = [], 0
        while (start := _find_first_repeat(labels, width, end)) is not None:
            collapsed += nodes[end:start]
            end = start + 2 * width
            while labels[end : end + width] == labels[start : start + width]:
                end += width
            for index in range(start + width, end):
                nodes[start + (index - start) % width].absorb(
                    nodes[index], same_page=True
                )
            collapsed.append(
                nodes[start]
                if width == 1
                else _make_group(nodes[start : start + width])
            )
            collapsed[-1].repeated = True
        if collapsed:
            labels = _labels(nodes := collapsed + nodes[end:])
        width += 1
    return nodes


def _add_matching_groups(
    nodes: list[TemplateNode], other_nodes: list[TemplateNode]
) -> list[TemplateNode]:
    """Group single occurrences of sequences that are groups in ``other_nodes``, so the two sides can be aligned."""
    for member_labels in [
        _labels(other.children) for other in other_nodes if other.is_group()
    ]:
        labels, grouped, start = _labels(nodes), [], 0
        while start < len(nodes):
            is_match = labels[start : start + len(member_labels)] == member_labels
            grouped.append(
                _make_group(nodes[start : start + len(member_labels)])
                if is_match
                else nodes[start]
            )
            start += len(member_labels) if is_match else 1
        nodes = grouped
    return nodes


def align_nodes(
    left: list[TemplateNode], right: list[TemplateNode]
) -> list[tuple[TemplateNode | None, TemplateNode | None]]:
    """Pair nodes with equal labels in order, longest common runs first. Unmatched nodes are paired with None."""
    if _labels(left) == _labels(right):
        return list(zip(left, right))
    left, right = _add_matching_groups(left, right), _add_matching_groups(right, left)
    pairs, left_end, right_end = [], 0, 0
    # With autojunk, frequent labels such as paragraphs could not start a match in sequences of 200 nodes or more.
    matcher = SequenceMatcher(None, _labels(left), _labels(right), autojunk=False)
    for left_start, right_start, size in matcher.get_matching_blocks():
        pairs += [(node, None) for node in left[left_end:left_start]]
        pairs += [(None, node) for node in right[right_end:right_start]]
        left_end, right_end = left_start + size, right_start + size
        pairs += zip(left[left_start:left_end], right[right_start:right_end])
    return pairs


def to_json(wrapper: TemplateNode) -> str:
    """Serialize the nodes in pre-order, each with its child count. The list is flat, as JSON parsers limit nesting."""

    def serialize_node(node: TemplateNode) -> list:
        stats = [node.pages, node.chars, node.link_chars, sorted(node.fixed)]
        return [
            node.label,
            node.role,
            node.name,
            int(node.optional),
            int(node.repeated),
            *stats,
            len(node.children),
        ]

    return json.dumps(
        [serialize_node(node) for node in wrapper.walk()], separators=(",", ":")
    )


def from_json(serialized: str) -> TemplateNode:
    stack: list[TemplateNode] = []
    for (
        *node_args,
        optional,
        repeated,
        pages,
        chars,
        link_chars,
        fixed,
        n_children,
    ) in reversed(json.loads(serialized)):
        node = TemplateNode(
            *node_args, children=[stack.pop() for _ in range(n_children)]
        )
        node.optional, node.repeated = bool(optional), bool(repeated)
        node.pages, node.chars, node.link_chars, node.fixed = (
            pages,
            chars,
            link_chars,
            set(fixed),
        )
        stack.append(node)
    return stack.pop()
