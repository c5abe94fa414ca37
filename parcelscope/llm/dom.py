"""Lenient HTML parsing into trees of block-level elements with text blocks as leaves."""

import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np

# Block-level tags grouped by node kind. All other tags are treated as inline.
_BLOCK_TAGS = {
    "box": "div section center details dialog fieldset figure hgroup search",
    "article": "article main",
    "furniture": "nav menu header footer aside form",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p blockquote pre address figcaption caption summary hr",
    "list": "ul ol dl table thead tbody tfoot tr",
    "item": "li dt dd td th",
    "control": "button label legend select option",
}
KINDS = ("page", "text", *_BLOCK_TAGS)

# Tag names and class, id and role keywords that indicate an element's purpose.
_CUE_WORDS = {
    "content": "article main content post entry story text body prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toc",
    "header": "header masthead topbar",
    "footer": "footer foot contentinfo copyright legal colophon",
    "sidebar": "aside sidebar side rail widget complementary related recommended popular trending",
    "notice": "notice cookie cookies consent gdpr banner alert modal popup dialog overlay",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion",
    "form": "form search login signup subscribe newsletter button label select",
    "comments": "comment comments reply replies respond responses discussion thread",
    "sharing": "share sharing social tags meta byline",
    "hidden": "hidden",
}
CUES = tuple(_CUE_WORDS)

# Prefixes and suffixes attached to cue words in compound names such as `sitefooter` and `adbox`.
_AFFIXES = re.compile(
    "^(?:top|bottom|left|right|site|page|main|user|reader)"
    "|(?:box|bar|list|area|slot|unit|block|wrap|wrapper|container|section)$"
)

# An inset is an inline element excluded from the surrounding text. Media elements always qualify,
# since their text is fallback content. Inline and custom elements qualify if they have an inset cue.
_MEDIA_TAGS = {"video", "audio", "canvas", "object"}
_INLINE_TAGS = {"span", "a", "ins", "small", "font", "b", "strong", "i", "em"}
_INSET_CUES = ("notice", "advert", "hidden")

# Elements whose content is never part of the page's text.
_SKIPPED_TAGS = "script style title textarea template noscript iframe svg".split()

# Elements implicitly closed by each start tag, in addition to any open paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
_AUTO_CLOSED_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}

_TAG_TO_KIND = {
    tag: KINDS.index(kind) for kind, tags in _BLOCK_TAGS.items() for tag in tags.split()
}
_WORD_TO_CUE = {
    word: 1 << CUES.index(cue)
    for cue, words in _CUE_WORDS.items()
    for word in words.split()
}
_TEXT, _BOX, _CONTROL = map(KINDS.index, ("text", "box", "control"))
_INSET_MASK = sum(1 << CUES.index(cue) for cue in _INSET_CUES)

# Each alternative matches up to its terminator or the end of input, keeping the search linear.
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*>?)",
    re.S,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I) for tag in _SKIPPED_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

# Character references far outside the Unicode range, which can exceed Python's int parsing limit.
_LONG_NUMBER = re.compile(r"&#[0-9]{100,};?")


class DomTrees(NamedTuple):
    """DOM nodes for a batch of pages in document order; node `i`'s subtree is `[i, end[i])`.

    A page's root is its own parent. `cues` is a bitmask over `CUES`. Only text nodes have `text`;
    `link_chars` counts its characters inside links and `inline_tags` the tags around or within it.
    """

    parent: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    cues: np.ndarray
    link_chars: np.ndarray
    inline_tags: np.ndarray
    text: list[str]

    def is_a(self, kind: str) -> np.ndarray:
        """Return a boolean mask of nodes of the given kind (see `KINDS`)."""
        return self.kind == KINDS.index(kind)

    def has(self, cue: str) -> np.ndarray:
        """Return a boolean mask of nodes that have the given cue set directly (see `CUES`)."""
        return self.cues & (1 << CUES.index(cue)) > 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in `mask`, falling back to the root."""
        ancestors = np.where(mask, np.arange(len(mask)), self.parent)
        while (ancestors != (next_ancestors := ancestors[ancestors])).any():
            ancestors = next_ancestors
        return ancestors


@lru_cache(maxsize=4096)
def _word_cue(word: str) -> int:
    return _WORD_TO_CUE.get(word) or _WORD_TO_CUE.get(_AFFIXES.sub("", word), 0)


def _name_cues(names: str) -> int:
    return sum({_word_cue(word.lower()) for word in _WORD.findall(names)})


def _attribute_cues(attributes: str) -> int:
    cues = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        # Skip longer labels, which are free-text descriptions rather than element names.
        is_short_label = name == "aria-label" and value.count(" ") < 2
        if name in ("class", "id", "role", "itemprop") or is_short_label:
            cues |= _name_cues(value)
        elif name == "hidden" or (name == "style" and _INVISIBLE.search(value)):
            cues |= _WORD_TO_CUE["hidden"]
    return cues


def _inline_cues(tag: str, attributes: str) -> int:
    """Return the cue bitmask if an inline or custom element needs its own node, otherwise 0."""
    if tag in _MEDIA_TAGS:
        return _WORD_TO_CUE["hidden"]
    if "-" in tag:
        return _name_cues(tag) | _attribute_cues(attributes)
    return (
        _attribute_cues(attributes) & _INSET_MASK
        if attributes and tag in _INLINE_TAGS
        else 0
    )


class _OpenElement(NamedTuple):
    """An unclosed element. For insets, `interrupted` saves the enclosing `block`'s text state."""

    tag: str
    node: int
    block: str
    interrupted: tuple[list[str], int, int] | None = None


class _PageParser:
    """Parser that appends one page's nodes to `nodes`, each as a list in `DomTrees` field order."""

    def __init__(self, nodes: list[list]) -> None:
        self._nodes = nodes
        self._open = [_OpenElement("", len(nodes), "")]
        self._open_tags = Counter()
        self._pieces = []
        self._in_link = False
        self._link_chars = 0
        self._inline_tags = 0
        nodes.append([len(nodes), 0, KINDS.index("page"), 0, 0, 0, ""])

    def read(self, html: str) -> None:
        position = 0
        while match := _MARKUP.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            is_end, tag, attributes = match.groups("")
            tag = tag.lower()
            if tag in _TAG_TO_KIND:
                if is_end or tag == "hr":
                    self._end_block()
                    self._close(tag)
                else:
                    self._start(
                        tag, _WORD_TO_CUE.get(tag, 0) | _attribute_cues(attributes)
                    )
            elif (
                tag in _END_TAG_PATTERNS
                and not is_end
                and not (tag == "svg" and attributes.endswith("/"))
            ):
                position = _END_TAG_PATTERNS[tag].search(html, position).end()
            elif tag == "br":
                self._pieces.append(" ")
            elif tag:
                if is_end and self._open_tags[tag]:
                    self._close(tag)
                elif is_end or attributes.endswith("/"):
                    self._inline_tags += not is_end
                else:
                    self._start_inline(tag, _inline_cues(tag, attributes))
                self._in_link = not is_end if tag == "a" else self._in_link
        self._add_text(html[position:])
        while self._open:
            self._pop()

    def _add_text(self, raw: str) -> None:
        self._pieces.append(
            unescape(_LONG_NUMBER.sub("&#0;", raw)) if "&" in raw else raw
        )
        if self._in_link:
            self._link_chars += len(self._pieces[-1])

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                parent = self._open[-1][1]
                end = len(self._nodes) + 1
                link_chars = min(self._link_chars, len(text))
                self._nodes.append(
                    [parent, end, _TEXT, 0, link_chars, self._inline_tags, text]
                )
            self._pieces, self._link_chars = [], 0
        self._inline_tags = 0

    def _start(self, tag: str, cues: int) -> None:
        self._end_block()
        implied_ends = _IMPLIED_END_TAGS.get(tag, ())
        is_control = _TAG_TO_KIND.get(tag) == _CONTROL
        while (top := self._open[-1].block) in implied_ends or (
            top in _AUTO_CLOSED_TAGS and not is_control
        ):
            self._pop()
        self._push(_OpenElement(tag, len(self._nodes), tag), cues)

    def _start_inline(self, tag: str, cues: int) -> None:
        """Open a node for an inset or a custom element with cues; otherwise just count the tag.

        Nested elements with the same tag also become insets, so end tags match the right start tag.
        """
        block = self._open[-1].block
        if cues and not cues & _INSET_MASK and block not in _AUTO_CLOSED_TAGS:
            self._start(tag, cues)
        elif cues & _INSET_MASK or self._open_tags[tag]:
            saved_state = self._pieces, self._link_chars, self._inline_tags
            self._pieces, self._link_chars, self._inline_tags = [], 0, 0
            self._push(_OpenElement(tag, len(self._nodes), block, saved_state), cues)
        else:
            self._inline_tags += 1

    def _push(self, element: _OpenElement, cues: int) -> None:
        kind = _TAG_TO_KIND.get(element.tag, _BOX)
        self._nodes.append([self._open[-1].node, 0, kind, cues, 0, 0, ""])
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` element and any unclosed descendants."""
        self._in_link = False
        remaining = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > remaining:
            self._pop()

    def _pop(self) -> None:
        self._end_block()
        tag, node, _, saved_state = self._open.pop()
        self._open_tags[tag] -= 1
        self._nodes[node][1] = len(self._nodes)
        if saved_state:
            self._pieces, self._link_chars, self._inline_tags = saved_state


def parse_pages(pages: Iterable[str]) -> DomTrees:
    """Parse one or more HTML pages into DOM trees.

    Character references are decoded and whitespace, including line breaks, is collapsed to single
    spaces. Unclosed elements end with their parent, and unmatched end tags are ignored. Inline ads,
    notices, media and hidden elements get their own nodes without splitting the enclosing block.
    """
    nodes: list[list] = []
    for html in pages:
        _PageParser(nodes).read(html)
    *numeric_fields, text = zip(*nodes)
    return DomTrees(*map(np.array, numeric_fields), list(text))
