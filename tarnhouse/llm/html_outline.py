"""Lenient parsing of possibly malformed HTML into nested block elements and their text blocks."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Tags that don't end a text block.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label link
    mark meta nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u
    var wbr""".split()
)
# Void tags and page-level wrappers, which end a text block without creating an element.
_BREAK_TAGS = frozenset("area base body br col embed head hr html param track".split())
# Maps a start tag to the open elements it implicitly closes, where HTML makes end tags optional.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe widget""".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Matches either markup with no visible text, or a tag (capturing its slash, name and attributes).
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?
         |(script|style|title|textarea)(?![\w-]).*?(?:</\1\s*>|\Z)
         |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Elements whose content is skipped entirely.
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_CLASS_ID_ROLE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]*)"""
)
_HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|display\s*:\s*none"""
)
_DIGITS = b"0123456789"


class Element:
    """A block-level element.

    `role` is a hash of the host and the tags and class/id/role keywords on the element's DOM path.
    `is_furniture` flags boilerplate, and `parts` counts direct child elements and text blocks.
    """

    __slots__ = ("tag", "parent", "role", "is_furniture", "parts")

    def __init__(
        self, tag: str, parent: Element | None, role: int, is_boilerplate: bool
    ):
        self.tag = tag
        self.parent = parent
        self.role = role
        self.is_furniture = is_boilerplate
        self.parts = 0


class TextBlock(NamedTuple):
    element: Element
    text: str
    link_chars: int

    def token(self) -> int:
        """Hash the text together with its element's role, ignoring digits in the text."""
        return _hash_token(self.text, self.element.role)


def parse_outline(host: str, html: str) -> tuple[list[Element], list[TextBlock]]:
    """Parse a page into its elements (root first) and text blocks, both in document order."""
    current = Element("", None, _hash_token(host, 0, b""), False)
    elements, blocks = [current], []
    open_tags: dict[str, int] = {}
    segments = _MARKUP_PATTERN.split(html)
    text_buffer, link_chars, in_link, skipped_tag = [segments[0]], 0, False, None

    def flush_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(map(unescape, text_buffer)).split()):
            blocks.append(TextBlock(current, text, min(link_chars, len(text))))
            current.parts += 1
        text_buffer.clear()
        link_chars = 0

    for slash, tag, attributes, text in zip(
        *(segments[offset::5] for offset in range(2, 6))
    ):
        tag = tag.lower() if tag else None
        if skipped_tag:
            if not (
                slash and (tag == skipped_tag or tag == current.tag and tag != "p")
            ):
                continue
            skipped_tag = None
        if tag in _SKIPPED_TAGS:
            if not slash and not attributes.endswith("/"):
                skipped_tag = tag
                continue
        elif tag == "a":
            in_link = not slash
        elif tag and tag not in _INLINE_TAGS:
            if text_buffer:
                flush_block()
            if slash:
                target_depth = open_tags.get(tag, 0) - 1
                while open_tags.get(tag, 0) > target_depth >= 0:
                    open_tags[current.tag] -= 1
                    current, in_link = current.parent, False
            elif tag not in _BREAK_TAGS:
                while current.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                    open_tags[current.tag] -= 1
                    current = current.parent
                current.parts += 1
                current = _child(current, tag, attributes, open_tags)
                open_tags[tag] = open_tags.get(tag, 0) + 1
                elements.append(current)
        if text:
            text_buffer.append(text)
            link_chars += len(text) * in_link
    flush_block()
    return elements, blocks


def _child(
    parent: Element, tag: str, attributes: str, open_tags: dict[str, int]
) -> Element:
    keywords: list[str] = []
    is_boilerplate = tag in _BOILERPLATE_TAGS
    if attributes:
        attributes = attributes.lower()
        keywords = re.findall(
            "[a-z]+", " ".join(_CLASS_ID_ROLE_PATTERN.findall(attributes))
        )
        is_boilerplate |= not _BOILERPLATE_KEYWORDS.isdisjoint(keywords) or bool(
            _HIDDEN_PATTERN.search(attributes)
        )
    if tag == "header" or "header" in keywords:
        is_boilerplate |= not (open_tags.get("article") or open_tags.get("main"))
    return Element(
        tag,
        parent,
        _hash_token(" ".join([tag, *keywords]), parent.role, b""),
        is_boilerplate,
    )


def _hash_token(text: str, seed: int, ignored_bytes: bytes = _DIGITS) -> int:
    return xxh3_64_intdigest(text.encode().translate(None, ignored_bytes), seed) >> 1
