"""Tokenize HTML into a stream of tags and text. Accepts any string and runs in linear time."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

START, END, TEXT = range(3)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
         |(?P<opaque>script|style|title|textarea|noscript|noframes|noembed|iframe)(?=[\s>])(?![^>]*[\s"'][\w-]*/>)
          .*?(?:</(?P=opaque)(?![^\s/>])[^>]*>?|\Z)
         |(?P<slash>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
         |[!?/][^>]*>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Python refuses to parse integers with thousands of digits, and no valid code point has eight or more digits.
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#(?=[0-9]{8})0*([0-9]{1,8})[0-9]*")


def decode_character_references(text: str) -> str:
    return (
        unescape(_OVERLONG_REFERENCE_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def tokens(html: str) -> Iterator[tuple[int, str, str]]:
    """Yield (token type, lowercase tag name, raw attributes or text) tuples.

    Comments, declarations and elements with no visible text, such as scripts and styles, are skipped.
    """
    position = 0
    for match in _MARKUP_PATTERN.finditer(html):
        start, end = match.span()
        if start > position:
            yield TEXT, "", html[position:start]
        position = end
        _, slash, tag, raw_attributes = match.groups()
        if tag:
            yield END if slash else START, tag.lower(), raw_attributes
    if position < len(html):
        yield TEXT, "", html[position:]


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a start tag's attributes into a dict keyed by lowercase name. Duplicate names keep the first value."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
    return {
        name.lower(): decode_character_references("".join(values))
        for name, *values in matches
    }
