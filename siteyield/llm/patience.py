"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence

IndexPair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[IndexPair]:
    """Return index pairs of matching words, strictly increasing in both sequences.

    The common prefix and suffix are matched first. Of the remaining words, those that occur exactly
    once on each side are candidate anchors. Their longest increasing subsequence is kept, and the
    gaps between anchors are aligned the same way. A gap with no anchors falls back to the longest
    common subsequence.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                text_span
                and template_span
                and text[text_span[end]] == template[template_span[end]]
            ):
                pairs.append((text_span[end], template_span[end]))
                text_span, template_span = text_span[rest], template_span[rest]
        text_index, template_index = _index_word_positions(
            text, text_span
        ), _index_word_positions(template, template_span)
        unique_words = (
            word
            for word, positions in text_index.items()
            if len(positions) == len(template_index.get(word, ())) == 1
        )
        anchors = longest_increasing_subsequence(
            (text_index[word][0], template_index[word][0]) for word in unique_words
        )
        if not anchors:
            matches = (
                (i, j)
                for i in text_span
                for j in reversed(template_index.get(text[i], ()))
            )
            pairs += longest_increasing_subsequence(matches)
            continue
        pairs += anchors
        text_start = text_span.start
        template_start = template_span.start
        for text_end, template_end in (*anchors, (text_span.stop, template_span.stop)):
            if text_start < text_end and template_start < template_end:
                gaps.append(
                    (range(text_start, text_end), range(template_start, template_end))
                )
            text_start = text_end + 1
            template_start = template_end + 1
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Iterable[IndexPair]) -> list[IndexPair]:
    """Find the longest subsequence with strictly increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    pile_nodes: list[tuple | None] = [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        pile_nodes[pile + 1 : pile + 2] = [(pair, pile_nodes[pile])]
    subsequence, node = [], pile_nodes[-1]
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _index_word_positions(
    words: Sequence[Hashable], span: range
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for position in span:
        positions[words[position]].append(position)
    return positions
