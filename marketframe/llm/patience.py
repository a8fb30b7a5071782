"""Patience diff: align two sequences on the elements that occur exactly once in each."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise

Match = tuple[int, int]


def find_matching_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[range]:
    """Return the index ranges in `left` that align with contiguous blocks in `right`, in order."""
    blocks: list[range] = []
    previous = None
    for i, j in align(left, right):
        start = blocks.pop().start if previous == (i - 1, j - 1) else i
        blocks.append(range(start, i + 1))
        previous = i, j
    return blocks


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return index pairs of matching elements, increasing on both sides."""
    matches: list[Match] = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and left[i_end - 1] == right[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        left_index, right_index = _index_unique_elements(
            left, i, i_end
        ), _index_unique_elements(right, j, j_end)
        anchors = _longest_increasing_subsequence(
            [(pos, right_index[x]) for x, pos in left_index.items() if x in right_index]
        )
        if anchors:
            matches += anchors
            gap_bounds = pairwise([(i - 1, j - 1), *anchors, (i_end, j_end)])
            gaps += [
                (low[0] + 1, high[0], low[1] + 1, high[1]) for low, high in gap_bounds
            ]
    return sorted(matches)


def _index_unique_elements(
    elements: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    """Map each element that occurs exactly once in the range to its position, in order."""
    positions: dict[Hashable, int | None] = {}
    for pos in range(start, end):
        positions[elements[pos]] = None if elements[pos] in positions else pos
    return {element: pos for element, pos in positions.items() if pos is not None}


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence with increasing right indices, using patience sorting."""
    pile_tops: list[Match] = []
    predecessors: dict[Match, Match | None] = {}
    for match in matches:
        pile = bisect_left(pile_tops, match[1], key=lambda top: top[1])
        predecessors[match] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [match]
    subsequence = []
    match = pile_tops[-1] if pile_tops else None
    while match:
        subsequence.append(match)
        match = predecessors[match]
    return subsequence[::-1]
