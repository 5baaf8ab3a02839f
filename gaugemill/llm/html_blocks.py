"""Parse an HTML page into blocks of visible text, tolerating malformed and truncated markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Zones inferred from the markup, ordered from least to most likely to be the page's main text.
FURNITURE, ARTICLE_IN_FURNITURE, UNMARKED, MAIN, ARTICLE = range(5)
_HIDDEN = -1

# HTML element categories.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("a dd dt li option td th tr".split())
_HIDDEN_TAGS = frozenset("audio button canvas object select svg template video".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Words in a class, id or role that commonly identify boilerplate around an article.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu nav navbar navigation
    newsletter notice popup promo related share sidebar social sponsor sponsored subscribe
    widget""".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(iframe|noscript|script|style|textarea|title)(?=[\s>]).*?(?:</\1\s*>|\Z)
    | <(?P<end>/)?(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME = re.compile("[a-z]+")
# Python refuses to parse integers with thousands of digits, which are not valid code points anyway.
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{1000,};?")


class Block(NamedTuple):
    """A span of text between block-level tags."""

    markup: str
    """The tags since the previous block, as space-separated tokens."""
    text: str
    zone: int
    slot: int
    """Layout slot id, shared by blocks nested in the same elements and classes."""
    tag: str


class _Element(NamedTuple):
    tag: str
    zone: int
    slot: int
    block_tag: str


def parse_blocks(html: str, slot_ids: dict[tuple[int, str], int]) -> list[Block]:
    """Return the page's blocks in document order.

    ``slot_ids`` maps each nesting path to an id. It is updated in place and shared across pages.
    """
    html = _OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html)
    blocks, tokens, text_parts = [], [], []
    stack = [_Element("", UNMARKED, 0, "")]
    open_tags = Counter()

    def flush_block() -> None:
        if text := " ".join("".join(map(unescape, text_parts)).split()):
            _, zone, slot, tag = next(e for e in reversed(stack) if e.zone != _HIDDEN)
            blocks.append(Block(" ".join(tokens), text, zone, slot, tag))
            tokens.clear()
        text_parts.clear()

    def close_element(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    position = 0
    for match in _MARKUP.finditer(html):
        if match.start() > position and stack[-1].zone != _HIDDEN:
            text_parts.append(html[position : match.start()])
        position = match.end()
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        if text_parts and tag in _BLOCK_TAGS:
            flush_block()
        if match["end"]:
            tokens.append(f"</{tag}>")
            close_element(tag)
            continue
        if tag in _BLOCK_TAGS and tag != "br":
            close_element("p")
        if tag in _CLOSED_BY_SIBLING and tag in (stack[-1].tag, stack[-1].block_tag):
            close_element(tag)
        token, element = _open_element(tag, match["attributes"], stack[-1], slot_ids)
        tokens.append(token)
        if tag not in _VOID_TAGS and not match["attributes"].endswith("/"):
            stack.append(element)
            open_tags[tag] += 1
    if stack[-1].zone != _HIDDEN:
        text_parts.append(html[position:])
    flush_block()
    return blocks


def _open_element(
    tag: str, raw_attrs: str, parent: _Element, slot_ids: dict[tuple[int, str], int]
) -> tuple[str, _Element]:
    """Return the token for a start tag and the element it opens."""
    attrs = dict(_ATTRIBUTE.findall(raw_attrs.lower())) if raw_attrs else {}
    token = f"<{'.'.join([tag, *_NAME.findall(attrs.get('class', ''))])}>"
    zone = _classify_zone(tag, attrs, parent.zone)
    if tag in _BLOCK_TAGS:
        slot = slot_ids.setdefault((parent.slot, token), len(slot_ids) + 1)
        return token, _Element(tag, zone, slot, tag)
    # Hide inline boilerplate so that each block belongs to a single zone.
    return token, _Element(
        tag, _HIDDEN if zone < parent.zone else parent.zone, *parent[2:]
    )


def _classify_zone(tag: str, attrs: dict[str, str], parent_zone: int) -> int:
    style = attrs.get("style", "").replace(" ", "")
    if (
        parent_zone == _HIDDEN
        or tag in _HIDDEN_TAGS
        or "hidden" in attrs
        or "display:none" in style
    ):
        return _HIDDEN
    role = attrs.get("role", "").strip("\"'")
    if tag == "main" or role == "main":
        return max(parent_zone, MAIN)
    if tag in ("html", "body") or (tag == "header" and parent_zone == ARTICLE):
        return parent_zone
    names = _NAME.findall(f"{attrs.get('class', '')} {attrs.get('id', '')} {role}")
    has_boilerplate_name = not _BOILERPLATE_NAMES.isdisjoint(names)
    if tag == "article" or role == "article":
        return (
            ARTICLE_IN_FURNITURE
            if has_boilerplate_name or parent_zone < UNMARKED
            else ARTICLE
        )
    if (
        has_boilerplate_name
        or tag in _BOILERPLATE_TAGS
        or ("header" in names and parent_zone != ARTICLE)
    ):
        return FURNITURE
    return parent_zone
