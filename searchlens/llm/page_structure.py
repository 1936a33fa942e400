"""Parse a page's HTML tokens into a single-page wrapper (template tree), classifying each node by its markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection

from searchlens.llm.html_tokens import (
    END,
    START,
    TEXT,
    parse_attributes,
    decode_character_references,
    tokens,
)
from searchlens.llm.wrappers import (
    SLOT,
    Block,
    TemplateNode,
    collapse_repeats,
    group_label,
    text_fingerprint,
)

# Node roles: marked up as main content, or as the boilerplate around it.
MAIN, FURNITURE = "main", "furniture"
# Boilerplate candidates, matched on one of several names (NAMED) or part of one (HINTED). Their text decides later.
NAMED, HINTED = "named", "hinted"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)

# Elements that start a new block of text. All others are inline.
_BLOCK_TAGS = HEADING_TAGS | CONTAINER_TAGS
_BLOCK_TAGS |= frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup hr li "
    "menu nav ol p pre summary template tfoot th thead ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer label menu nav object select svg template video".split()
)
# Boilerplate elements that precede the article and would enclose it if their end tag were missing.
_LEADING_TAGS = frozenset("aside header nav".split())
# Words in a class, id or ARIA role that indicate menus, footers, sidebars, notices, adverts, forms and reader comments.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright disclaimer foot footer login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
# ARIA roles for notices, menus and forms. These words are too common in class names to match there.
_BOILERPLATE_ROLES = frozenset("alert alertdialog dialog menubar search".split())
_NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"(?<![\w?&;-])(?:class|hidden|id|role|style)\b", re.IGNORECASE
)
# Modifier classes such as "has-sidebar", "tag-social" and "comments-open" describe the content, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|no|with|tag|category)[-_]\S*|[a-z]+[-_](?:open|closed|enabled|disabled)(?!\S))"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Prefix signatures grow with each nested role. Any that exceed this length are replaced by a fingerprint.
_MAX_PREFIX_SIGNATURE_CHARS = 256
_MAX_LINK_DENSITY = 0.7


def _split_name(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}


def _classify_element(
    tag: str, source: str, in_main: bool, in_heading: bool
) -> tuple[str, str, bool]:
    """Return an element's name, its role, and whether that role is tentative."""
    attrs = parse_attributes(source) if source else {}
    # An id in a heading is usually an anchor generated from its text, such as "related-work".
    name_attrs = ("class", "role") if in_heading else ("class", "id", "role")
    names_by_attr = [
        _MODIFIER_CLASS_PATTERN.sub("", attrs.get(attribute, "")).split()
        for attribute in name_attrs
    ]
    name = "".join(
        _NAME_WORD_PATTERN.findall(
            next((names[0] for names in names_by_attr if names), "")
        )
    )
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
        attrs.get("style", "")
    )
    if (
        tag in _BOILERPLATE_TAGS
        or attrs.get("role", "").lower() in _BOILERPLATE_ROLES
        or is_hidden
    ):
        return name, FURNITURE, False

    keywords = _BOILERPLATE_WORDS if in_main else _BOILERPLATE_WORDS | {"header"}
    tokenized_names = [
        [words for words in map(_split_name, names) if words]
        for names in (*names_by_attr, [tag])
    ]
    is_main = tag in ("article", "main") or attrs.get("role") == "main"
    if tag == "form" or any(
        names and all(words <= keywords for words in names) for names in tokenized_names
    ):
        return name, FURNITURE, True
    if any(words <= keywords for names in tokenized_names for words in names):
        return name, NAMED, True
    if any(words & keywords for names in tokenized_names for words in names) and (
        in_main or not is_main
    ):
        return name, HINTED, True
    return name, MAIN if is_main else "", False


class _TreeBuilder:
    """Build a tree from a stream of tags, recovering from commonly omitted tags as a browser would."""

    def __init__(self, html: str, classification_cache: dict):
        self.root = TemplateNode("")
        self.pieces: list[str] = []
        self.link_pieces: list[str] = []
        self.in_link = False
        self._n_links = 0
        self._in_code = False
        # The open inline boilerplate element: its tag, once per nesting level, and the block depth where it opened.
        self.muted_by: list[str] = []
        self._muted_depth = 0
        self._html = html
        self._descriptions = classification_cache
        self._tag_counts: Counter | None = None
        self._open = [self.root]
        self._tags = [""]
        self._guessed = [False]
        # Track the tags inside each open element to avoid a subtree traversal per level on deeply nested pages.
        self._inner_tags = [set()]
        self._n_open = dict.fromkeys(["", *_BLOCK_TAGS], 0)
        self._n_blocks = self._main_depth = 0

    def _is_balanced(self, tag: str) -> bool:
        """Return whether the page closes this tag as often as it opens it. Only then is it trusted to enclose blocks."""
        if self._tag_counts is None:
            self._tag_counts = Counter(
                token[:2] for token in tokens(self._html) if not token[2].endswith("/")
            )
        return self._tag_counts[START, tag] <= self._tag_counts[END, tag]

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            slot = TemplateNode(SLOT)
            slot.chars, slot.link_chars = len(text), len(
                " ".join("".join(self.link_pieces).split())
            )
            n_links = (
                max(self._n_links, 1)
                if slot.link_chars > _MAX_LINK_DENSITY * slot.chars
                else 0
            )
            slot.fixed, slot.blocks = {text_fingerprint(text)}, [
                Block(self._n_blocks, text, n_links)
            ]
            self._open[-1].children.append(slot)
            self._n_blocks += 1
        self.pieces, self.link_pieces, self._n_links = [], [], 0

    def close_to(self, depth: int) -> None:
        self.end_block()
        if depth < self._muted_depth or (
            self.muted_by and not self._is_balanced(self.muted_by[0])
        ):
            self.muted_by = []
        while len(self._open) > depth:
            node = self._open.pop()
            tag = self._tags.pop()
            inner_tags = self._inner_tags.pop()
            self._main_depth -= node.role == MAIN
            self._n_open[tag] -= 1
            if self._open:
                self._inner_tags[-1] |= inner_tags
            if self._guessed.pop():
                node.role = self._second_guess(node.role, tag, inner_tags)
            elif (
                tag == "header"
                and not self._n_open["article"]
                and HEADING_TAGS.isdisjoint(inner_tags)
            ):
                node.role = FURNITURE
            _finalize_element(node, tag)

    def _second_guess(self, role: str, tag: str, inner_tags: set[str]) -> str:
        """Revise a tentative role based on the element's descendants.

        An element enclosing the main content is a layout container regardless of its name. One with a title and prose
        may be too.
        """
        if "main" in inner_tags or {"h1", "article"} <= inner_tags:
            return ""
        may_be_layout = "p" in inner_tags and (
            "h1" in inner_tags or (tag == "form" and not self._main_depth)
        )
        return NAMED if role == FURNITURE and may_be_layout else role

    def start(self, tag: str, source: str) -> None:
        # Most inline tags are links with unique URLs, so omit their attributes from the cache key unless they include
        # a name or style that could affect the role.
        needs_attrs = tag in _BLOCK_TAGS or (
            source and _NAMING_ATTRIBUTE_PATTERN.search(source)
        )
        cache_key = (
            tag,
            source if needs_attrs else "",
            self._main_depth > 0,
            tag in HEADING_TAGS or self._tags[-1] in HEADING_TAGS,
        )
        name, role, is_tentative = self._descriptions.get(
            cache_key
        ) or self._descriptions.setdefault(cache_key, _classify_element(*cache_key))
        is_empty = tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and source.endswith("/") and tag != "a"
        )
        if tag not in _BLOCK_TAGS:
            # Inside a sentence or code snippet, an element's name is only used for styling.
            if is_tentative and (
                self._in_code or self._n_open["pre"] or any(map(str.strip, self.pieces))
            ):
                role = ""
            if tag == "br":
                self.pieces.append(" ")
            elif not is_empty and (
                self.muted_by[-1] == tag if self.muted_by else role == FURNITURE
            ):
                self._muted_depth = (
                    self._muted_depth if self.muted_by else len(self._open)
                )
                self.muted_by.append(tag)
            if tag == "a" and "href" in source.lower():
                self.in_link, self._n_links = True, self._n_links + 1
            self._in_code |= tag == "code"
            return
        # An inline element that encloses the article is not boilerplate, regardless of its name.
        if role == MAIN or tag == "h1":
            self.muted_by = []
        depth = len(self._open)
        if role == MAIN:
            unclosed = (
                leading_tag
                for leading_tag in _LEADING_TAGS
                if self._n_open[leading_tag] and not self._is_balanced(leading_tag)
            )
            depth = min(map(self._tags.index, unclosed), default=depth)
        while self._tags[depth - 1] == "p" or self._tags[
            depth - 1
        ] in _IMPLIED_END_TAGS.get(tag, ()):
            depth -= 1
        self.close_to(depth)
        if not is_empty:
            self._open[-1].children.append(node := TemplateNode(tag, role, name))
            self._open.append(node)
            self._tags.append(tag)
            self._guessed.append(is_tentative)
            self._inner_tags.append({tag})
            self._n_open[tag] += 1
            self._main_depth += role == MAIN

    def end(self, tag: str) -> None:
        if tag not in _BLOCK_TAGS:
            self.in_link &= tag != "a"
            self._in_code &= tag != "code"
            if self.muted_by and self.muted_by[-1] == tag:
                self.muted_by.pop()
        elif not self._n_open[tag]:
            self.end_block()
        else:
            depth = len(self._tags) - 1
            while self._tags[depth] != tag:
                depth -= 1
            self.close_to(depth)
            self.in_link = False


def _prefix_signature(first_child: TemplateNode) -> str:
    """Return a signature for an unnamed container, based on its first child.

    This keeps a page's menu, article and footer from being treated as repeats of the same element.
    """
    if first_child.label == SLOT:
        return "a" if 2 * first_child.link_chars > first_child.chars else "text"
    signature = (
        _prefix_signature(first_child.children[0])
        if first_child.is_group()
        else first_child.label.rpartition(".")[2]
    )
    return (
        signature
        if len(signature) <= _MAX_PREFIX_SIGNATURE_CHARS
        else str(text_fingerprint(signature))
    )


def _finalize_element(node: TemplateNode, tag: str) -> None:
    """Collapse an element's repeated children and set its label.

    The label includes the role because adjacent siblings with equal labels are collapsed.
    """
    if len(node.children) > 1:
        node.children = collapse_repeats(node.children)
    suffix = node.name or (
        _prefix_signature(node.children[0])
        if tag in CONTAINER_TAGS and node.children
        else ""
    )
    if node.role:
        suffix = f"{suffix}-{node.role}" if suffix else node.role
    node.label = f"{tag}.{suffix}" if suffix else tag


def get_tag(node: TemplateNode) -> str:
    return node.label.partition(".")[0]


def strip_element_names(wrapper: TemplateNode, names: Collection[str]) -> TemplateNode:
    """Return a single-layout wrapper with the given element names removed. The input is mutated; do not reuse it."""
    if not names:
        return wrapper
    root = TemplateNode("", children=wrapper.children)
    root.pages = wrapper.pages
    for node in reversed(list(root.walk())):
        if node.is_group():
            node.label = group_label(node.children)
        elif node.label != SLOT:
            node.name = "" if node.name in names else node.name
            _finalize_element(node, get_tag(node))
    return root


def build_page_wrapper(
    html: str, classification_cache: dict | None = None
) -> TemplateNode:
    """Build the wrapper for one page. Share ``classification_cache`` across pages to classify identical tags once."""
    builder = _TreeBuilder(
        html, {} if classification_cache is None else classification_cache
    )
    for kind, tag, source in tokens(html):
        if kind == TEXT:
            if not builder.muted_by:
                builder.pieces.append(decode_character_references(source))
                if builder.in_link:
                    builder.link_pieces.append(builder.pieces[-1])
        elif kind == END:
            builder.end(tag)
        elif tag not in _DOCUMENT_TAGS:
            builder.start(tag, source)
    builder.close_to(0)
    return builder.root
