"""Patience diff: align two sequences on the items that occur exactly once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from itertools import groupby, pairwise


def find_common_blocks(
    earlier: Sequence[Hashable], later: Sequence[Hashable]
) -> list[range]:
    """Return the ranges of ``later`` that align with a contiguous run of ``earlier``."""
    matches = enumerate(align(earlier, later))
    runs = groupby(
        matches, lambda match: (match[1][0] - match[0], match[1][1] - match[0])
    )
    run_indices = ([j for _, (_, j) in run] for _, run in runs)
    return [range(run[0], run[-1] + 1) for run in run_indices]


def find_moved_runs(
    earlier: Sequence[Hashable],
    later: Sequence[Hashable],
    blocks: Iterable[range],
    runs: Iterable[range],
) -> list[range]:
    """Return the ``runs`` of ``later`` that occur in ``earlier`` but not within an aligned block.

    An alignment is monotonic, so it matches only one of two swapped or repeated passages.
    """
    block_ends = {idx: block.stop for block in blocks for idx in block}
    earlier_items = set(earlier)
    unaligned = [
        run
        for run in runs
        if block_ends.get(run.start, 0) < run.stop
        and earlier_items.issuperset(later[run.start : run.stop])
    ]
    widths = {len(run) for run in unaligned}
    shared_runs = {
        tuple(later[run.start : run.stop]) for run in unaligned
    }.intersection(
        tuple(earlier[idx : idx + width])
        for width in widths
        for idx in range(len(earlier))
    )
    return [
        run for run in unaligned if tuple(later[run.start : run.stop]) in shared_runs
    ]


def align(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[tuple[int, int]]:
    """Return index pairs of matching items, strictly increasing in both sequences."""
    matches = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        i, a_end, j, b_end = gaps.pop()
        while i < a_end and j < b_end and a[i] == b[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < a_end and j < b_end and a[a_end - 1] == b[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        anchors = [
            (i + x, j + y)
            for x, y in _longest_increasing_subsequence(
                _find_anchors(a[i:a_end], b[j:b_end])
            )
        ]
        if anchors:
            matches += anchors
            gap_bounds = pairwise([(i - 1, j - 1), *anchors, (a_end, b_end)])
            gaps += [
                (x + 1, x_end, y + 1, y_end) for (x, y), (x_end, y_end) in gap_bounds
            ]
    return sorted(matches)


def _find_anchors(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return index pairs of the items that occur exactly once in each sequence.

    If there are none, fall back to the first occurrence of each common item.
    """
    first_in_a, first_in_b = (
        {item: idx for idx, item in reversed(list(enumerate(seq)))} for seq in (a, b)
    )
    common = first_in_a.keys() & first_in_b.keys()
    occurrences = Counter([*a, *b])
    unique = [item for item in common if occurrences[item] == 2]
    return sorted((first_in_a[item], first_in_b[item]) for item in unique or common)


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, tail_nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        tail_nodes[pile : pile + 1] = [(pair, tail_nodes[pile - 1] if pile else None)]
    longest = []
    node = tail_nodes[-1] if tail_nodes else None
    while node:
        pair, node = node
        longest.append(pair)
    return longest[::-1]
