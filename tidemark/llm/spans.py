"""Spans found in texts: how they are ordered and written down."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable
from itertools import accumulate

Span = tuple[str, int, int]  # kind, start, end; code points, end exclusive


def written(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: Iterable[Span]) -> str:
    return hashlib.sha256(written(spans).encode()).hexdigest()


def outside(new: Iterable[Span], taken: list[Span]) -> list[Span]:
    """The new spans that overlap none of ``taken`` and no earlier new one."""
    taken, kept = sorted((s, e) for _, s, e in taken), []
    at, last = 0, 0
    for kind, start, end in sorted(new, key=lambda s: (s[1], s[2])):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start >= last and (at == len(taken) or taken[at][0] >= end):
            kept.append((kind, start, end))
            last = end
    return kept


def clear_of(spans: Iterable[tuple[int, int]], taken: Iterable[Span]) -> list[tuple[int, int]]:
    """The spans that overlap none of ``taken``."""
    taken = sorted((start, end) for _, start, end in taken)
    starts = [start for start, _ in taken]
    reach = list(accumulate((end for _, end in taken), max))

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return not before or reach[before - 1] <= start

    return [span for span in spans if free(*span)]


def beyond(new: Iterable[Span], known: Iterable[Span]) -> list[Span]:
    """The new spans that no known one of their kind covers; known ones of a kind are disjoint."""
    known = sorted(known)

    def covered(kind: str, start: int, end: int) -> bool:
        at = bisect_left(known, (kind, start + 1)) - 1
        return at >= 0 and known[at][0] == kind and known[at][2] >= end

    return [span for span in new if not covered(*span)]
