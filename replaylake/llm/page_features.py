"""Leaf block features for main text extraction, based on text, ancestors and position relative to the headline.

No feature hard-codes the meaning of a tag or an element name. Training determines which ones indicate an article.
"""

from collections.abc import Container, Iterator
from itertools import accumulate, pairwise

from replaylake.llm.html_blocks import Block, Element

_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Names on these elements get separate weights because they usually describe a topic or state, not the element's role.
_TOPIC_NAMED_TAGS = frozenset("article body html main section".split())


def extract_block_features(
    blocks: list[Block], known_features: Container[str] | None = None
) -> Iterator[list[str]]:
    """Yield the feature names for each block of a page.

    A block inherits the deduplicated features of all its ancestors. If ``known_features`` is given, only those are
    inherited, which keeps the running time linear regardless of nesting depth.
    """
    page = _PageFeatureExtractor(blocks, known_features)
    for index, block in enumerate(blocks):
        text, element = block.text, block.element
        word_bin = min((text.count(" ") + 1).bit_length(), 7)
        link_bin = _bucket_into_thirds(block.linked_chars, len(text))
        side = page.side_of(index)
        yield [
            *page.inherited(element),
            *page.headline_ancestors_without(index),
            f"links={link_bin}",
            f"tag={element.tag} links={link_bin}",
            f"tag={element.tag} {side}",
            f"words={word_bin} links={link_bin}",
            f"words={word_bin} sentence={text[-1] in '.!?…。'}",
            f"copyright={'©' in text}",
            f"{side} {page.headline_kind}",
            f"blocks={min(len(blocks), 4)}",
            *page.surroundings(element),
        ]


def _bucket_into_thirds(count: int, total: int) -> int:
    return -(-3 * count // max(total, 1))


class _PageFeatureExtractor:
    def __init__(self, blocks: list[Block], known_features: Container[str] | None):
        self._blocks, self._known = blocks, known_features
        self._linked = [0, *accumulate(block.linked_chars for block in blocks)]
        self._running = [
            0,
            *accumulate(len(block.text) - block.linked_chars for block in blocks),
        ]
        self._inherited: dict[Element | None, frozenset[str]] = {None: frozenset()}
        self._surroundings: dict[Element, list[str]] = {}
        self._headline = self._find_headline()
        self.headline_kind = (
            "none" if self._headline is None else blocks[self._headline].element.tag
        )
        self._left_behind = self._ancestors_left_behind()

    def side_of(self, index: int) -> str:
        if self._headline is None or index > self._headline:
            return "below"
        return "headline" if index == self._headline else "above"

    def headline_ancestors_without(self, index: int) -> frozenset[str]:
        """Return the features of the elements that contain the headline but not the block at ``index``."""
        return self._left_behind[index]

    def inherited(self, element: Element) -> frozenset[str]:
        uncached = []
        while element not in self._inherited:
            uncached.append(element)
            element = element.parent
        features = self._inherited[element]
        for element in reversed(uncached):
            features = self._inherited[element] = self._joined(
                features, self._own(element)
            )
        return features

    def surroundings(self, element: Element) -> list[str]:
        """Return features for the parent element's share of the page's non-link text and for its link density."""
        parent = element.parent or element
        if parent not in self._surroundings:
            share_bin, link_bin = self._measures(parent)
            self._surroundings[parent] = [
                f"parent share={share_bin}",
                f"parent={parent.tag} links={link_bin}",
            ]
        return self._surroundings[parent]

    def _own(self, element: Element) -> list[str]:
        tag, span = element.tag, self._span(element)
        relation = (
            "around"
            if self._headline is not None and self._headline in span
            else "apart"
        )
        tag_group = tag if tag in _TOPIC_NAMED_TAGS else "other"
        features = [
            f"{relation} {tag}",
            *[f"{relation} {tag_group}.{name}" for name in element.names],
        ]
        if element.parent:
            features.append(f"{relation} {element.parent.tag}>{tag}")
        if tag in _TOPIC_NAMED_TAGS:
            first_block, (share_bin, _) = self._blocks[span.start], self._measures(
                element
            )
            features.append(f"{relation} {tag} share={share_bin}")
            features.append(
                f"{relation} {tag} opens={first_block.element.tag} link={first_block.linked_chars > 0}"
            )
        return features

    def _joined(
        self, features: frozenset[str], candidates: list[str]
    ) -> frozenset[str]:
        new = [
            name
            for name in candidates
            if name not in features and (self._known is None or name in self._known)
        ]
        return features.union(new) if new else features

    def _span(self, element: Element) -> range:
        return range(
            element.first,
            len(self._blocks) if element.beyond is None else element.beyond,
        )

    def _measures(self, element: Element) -> tuple[int, int]:
        span = self._span(element)
        unlinked, linked = (
            cumsum[span.stop] - cumsum[span.start]
            for cumsum in (self._running, self._linked)
        )
        return (
            16 * unlinked // (self._running[-1] + 1)
        ).bit_length(), _bucket_into_thirds(linked, unlinked + linked)

    def _find_headline(self) -> int | None:
        """Return the index of the top-level heading whose section has the most non-link text."""
        headings = [
            i
            for i, block in enumerate(self._blocks)
            if block.element.tag in _HEADING_TAGS
        ]
        if not headings:
            return None
        top_tag = min(self._blocks[i].element.tag for i in headings)
        sections = pairwise(
            [
                *(i for i in headings if self._blocks[i].element.tag == top_tag),
                len(self._blocks),
            ]
        )
        return max(
            sections,
            key=lambda section: self._running[section[1]] - self._running[section[0]],
        )[0]

    def _ancestors_left_behind(self) -> list[frozenset[str]]:
        features_by_block = [features := frozenset()] * len(self._blocks)
        if self._headline is not None:
            for child, parent in pairwise(
                self._blocks[self._headline].element.lineage()
            ):
                child_span, (share_bin, _) = self._span(child), self._measures(child)
                keys = (
                    child.tag,
                    f"share={share_bin}",
                    *[f".{name}" for name in child.names],
                )
                features = self._joined(features, [f"outside {key}" for key in keys])
                parent_span = self._span(parent)
                for i in (
                    *range(parent_span.start, child_span.start),
                    *range(child_span.stop, parent_span.stop),
                ):
                    features_by_block[i] = features
        return features_by_block
