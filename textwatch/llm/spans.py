"""Spans of a text, as (kind, start, end) with the end exclusive."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable


def overlap_test(spans: Iterable[tuple[str, int, int]]) -> Callable[[int, int], bool]:
    """A function that tells whether a stretch (start, end) overlaps any of the spans.

    Spans are merged first, so that each question takes a binary search, however many there are.
    """
    starts: list[int] = []
    ends: list[int] = []
    for start, end in sorted((s, e) for _, s, e in spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def overlaps(start: int, end: int) -> bool:
        at = bisect_right(ends, start)
        return at < len(starts) and starts[at] < end

    return overlaps
