"""Split an HTML page into leaf blocks: the runs of visible text between block-level tags, with their ancestors."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML elements by category.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Inline elements do not form blocks and cannot be labelled, so their text is dropped if they have one of these names.
_ADVERT_NAMES = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)

_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|is|tag|category)[-_]\S+")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_TRUNCATED_MARKUP_PATTERN = re.compile(r"<[a-zA-Z/!?]")
_EMPTY_NAMES = frozenset()


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element spanning blocks ``first:beyond``. ``names`` holds its class, id, role and itemprop tokens."""

    tag: str
    names: frozenset[str]
    parent: "Element | None"
    first: int
    beyond: int | None = None

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and then each of its ancestors."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True)
class Block:
    text: str
    linked_chars: int
    element: Element


def leaf_blocks(html: str) -> list[Block]:
    """Return non-blank blocks in document order, with entities decoded and whitespace collapsed. Accepts any string."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\ufeff"))
    if not _TRUNCATED_MARKUP_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks


def _names(attributes: dict) -> frozenset[str]:
    raw_names = " ".join(
        attributes.get(key) or ""
        for key in ("class", "id", "role", "itemprop")
        if key in attributes
    )
    return (
        frozenset(
            map(
                str.lower,
                _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", raw_names)),
            )
        )
        if raw_names
        else _EMPTY_NAMES
    )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        # Stack of (open tag, nearest block-level element including itself, whether its text is skipped).
        self._open = [("", Element("body", _EMPTY_NAMES, None, 0), False)]
        self._open_tags = Counter()
        self._parts = []
        self._linked_chars = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        attributes, (_, element, skip_text) = dict(attrs), self._open[-1]
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _INLINE_TAGS and tag not in _NON_CONTENT_TAGS:
            self._end_implied(tag)
            _, element, skip_text = self._open[-1]
            if not skip_text:
                self.end_block()
            effective_tag = "main" if attributes.get("role") == "main" else tag
            element = Element(
                effective_tag, _names(attributes), element, len(self.blocks)
            )
        else:
            skip_text = skip_text or bool(_names(attributes) & _ADVERT_NAMES)
        if tag not in _VOID_TAGS:
            is_hidden = "hidden" in attributes or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
            self._open.append(
                (tag, element, skip_text or is_hidden or tag in _NON_CONTENT_TAGS)
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag, element, skip_text = self._open[-1]
            if element is not self._open[-2][1]:
                if not skip_text:
                    self.end_block()
                element.beyond = len(self.blocks)
            self._open.pop()
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._parts.append(data)
            self._linked_chars += len(data.strip()) if self._open_tags["a"] else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(text, min(self._linked_chars, len(text)), self._open[-1][1])
            )
        self._parts, self._linked_chars = [], 0

    def _end_implied(self, tag: str) -> None:
        while (
            innermost_tag := self._open[-1][1].tag
        ) == "p" or innermost_tag in _IMPLIED_END_TAGS.get(tag, ()):
            if self._open[-1][0] in _NON_CONTENT_TAGS:
                return
            self.handle_endtag(innermost_tag)
