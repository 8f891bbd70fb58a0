"""Minimum bin slack packing (Gupta and Ho, 1999): minimise unused space one window at a time."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import Counter, deque
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Segment, Segment]:
        """Split the segment into its first ``length`` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


def solve_bounded_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Choose a count for each ``(length, available)`` to maximise the sum within ``capacity``.

    Reachable sums are tracked in a bitset, where bit ``s`` marks the sum ``s``. Counts are split
    into chunks of 1, 2, 4 and so on (binary decomposition), which can combine to any count.
    Lengths that come earlier in ``length_counts`` are preferred.
    """
    capacity_mask = (2 << capacity) - 1
    reachable, chunks = 1, []
    for length, available in length_counts:
        remaining = min(available, capacity // length)
        chunk_size = 1
        while remaining:
            chunk_size = min(chunk_size, remaining)
            chunks.append((reachable, length, chunk_size))
            reachable |= (reachable << length * chunk_size) & capacity_mask
            remaining = remaining - chunk_size
            chunk_size = 2 * chunk_size
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    selected = Counter()
    for reachable_before, length, chunk_size in reversed(chunks):
        if not reachable_before >> total & 1:
            selected[length] += chunk_size
            total -= length * chunk_size
    return selected


class SegmentPool:
    """A buffer of segments awaiting packing. No segment may be longer than a window."""

    def __init__(self):
        self.tokens = 0
        self._lengths: list[int] = []
        self._pieces: dict[int, deque[Segment]] = {}

    def add(self, segment: Segment) -> None:
        """Append ``segment`` to the FIFO queue for its length."""
        length = len(segment.ids)
        if length not in self._pieces:
            insort(self._lengths, length)
        self._pieces.setdefault(length, deque()).append(segment)
        self.tokens += length

    def take_window(self, capacity: int, max_slack: int) -> list[Segment]:
        """Remove and return the longest segment and those that best fill the rest of its window.

        Starting with the longest saves short segments for later gaps. If the unused capacity
        exceeds ``max_slack``, the longest remaining segment is split to fill it.
        """
        window = [self._take(self._lengths[-1])]
        slack = capacity - len(window[0].ids)
        candidate_lengths = (
            self._lengths[i]
            for i in reversed(range(bisect_right(self._lengths, slack)))
        )
        length_counts = (
            (length, len(self._pieces[length])) for length in candidate_lengths
        )
        for length in solve_bounded_subset_sum(length_counts, slack).elements():
            window.append(self._take(length))
            slack -= length
        if slack > max_slack and self.tokens:
            prefix, remainder = self._take(self._lengths[-1]).cut(slack)
            window.append(prefix)
            self.add(remainder)
        return window

    def _take(self, length: int) -> Segment:
        segment = self._pieces[length].popleft()
        if not self._pieces[length]:
            del (
                self._pieces[length],
                self._lengths[bisect_right(self._lengths, length) - 1],
            )
        self.tokens -= length
        return segment
