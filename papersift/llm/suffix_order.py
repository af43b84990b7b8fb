"""Linear-time suffix sorting by grouping: no renaming, no recursion."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence


def suffix_order(text: Sequence[int]) -> list[int]:
    """Start positions of all suffixes of ``text`` in sorted order.

    First the suffixes are grouped by their longest prefix that is a Lyndon word. Groups start as
    first symbols and are taken from the largest down: each member points at the nearest position
    before it with a smaller group, whose own prefix therefore goes on with this group's word, and
    moves that position up behind the rest of its group, further the more members point at it. Then
    one pass over the result puts every suffix into the next free place of its group when the suffix
    that follows its Lyndon prefix is reached.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, before = [0] * n, [0] * n, [-1] * n
    end: dict[int, int] = {}
    start = 0
    for k, i in enumerate(order):
        if text[i] != text[order[start]]:
            start = k
        place[i], group[i], end[start] = k, start, k
    top = n - 1
    while top >= 0:
        low = group[order[top]]
        times: dict[int, int] = defaultdict(int)
        for i in sorted(order[low : top + 1]) if low < top else (order[low],):
            p = i - 1
            while p >= 0 and group[p] >= low:
                p = before[p]
            before[i] = p
            if p >= 0:
                times[p] += 1
        by_times: dict[int, list[int]] = defaultdict(list)
        for p, k in times.items():
            by_times[k].append(p)
        for k in sorted(by_times, reverse=True):
            moved: dict[int, int] = {}
            for p in by_times[k]:
                g = group[p]
                last = end[g]
                moved.setdefault(g, last)
                other, at = order[last], place[p]
                order[at], place[other] = other, at
                order[last], place[p] = p, last
                end[g] = last - 1
            for g, last in moved.items():
                first = end[g] + 1
                for at in range(first, last + 1):
                    group[order[at]] = first
                end[first] = last
        top = low - 1
    free = list(range(n))  # free[g]: the next place of the group that starts at g
    done = [0] * n
    for k in range(-1, n):
        follower, stop = (done[k], before[done[k]]) if k >= 0 else (n, -1)
        j = follower - 1
        while j > stop:
            done[free[group[j]]] = j
            free[group[j]] += 1
            j = before[j]
    return done
